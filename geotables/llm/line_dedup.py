"""Delete later copies of runs of lines that repeat across or within documents.

Lines become ids, documents sequences of ids, and the suffixes of all sequences are
ranked by distributed prefix doubling: the rank of a suffix by its first 2n lines is the
order of (its rank by n lines, the rank of the suffix n lines on).  Only suffixes that
share their first lines with another are carried on.  Equal ranks are the suffix array's
intervals of a common prefix.

A line is deleted if a run of consecutive lines around it, with ``min_words`` words or
more in all, also starts at an earlier place; documents are ordered by id.  Each such
run is covered by the shortest runs with enough words that begin or end at its lines, so
suffixes need ranks for that many lines only, which bounds the number of rounds by the
logarithm of ``min_words``.  The earliest copy of each line stays.

Blank lines stay and do not break a run.  Null texts stay null.  Rows that repeat an id
and its text are one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from geotables.operators.skew import attach_classes
from geotables.operators.positions import with_positions
from geotables.session import reliable_checkpoint

SUFFIX = "at int, rank long, runs array<int>"
SUFFIX_TYPE = pa.struct([("at", pa.int32()), ("rank", pa.int64()), ("runs", pa.list_(pa.int32()))])
PAIR_TYPE = pa.struct([("at", pa.int32()), ("rank", pa.int64()), ("next", pa.int64()), ("runs", pa.list_(pa.int32()))])
BLOCK_TYPE = pa.struct([("start", pa.int32()), ("lines", pa.int32()), ("first", pa.int64()), ("last", pa.int64())])


def shortest_runs(words: list[int], min_words: int) -> set[tuple[int, int]]:
    """(start, number of lines) of the shortest runs with enough words that begin or end at each line."""
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    runs = {(a, int(end) - a) for a, end in enumerate(ends) if end < len(total)}
    return runs | {(int(a), b + 1 - int(a)) for b, a in enumerate(starts) if a >= 0}


def _suffixes(min_words: int):
    """Suffixes of a text's non-blank lines: line id as first rank, and the lengths of the runs that start there."""

    @F.arrow_udf(f"array<struct<{SUFFIX}>>")
    def suffixes(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            lines = [line for line in (text.as_py() or "").split("\n") if line and not line.isspace()]
            runs: list[list[int]] = [[] for _ in lines]
            for start, n in shortest_runs([len(line.split()) for line in lines], min_words):
                runs[start].append(n)
            ids = [xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) - (1 << 63) for line in lines]
            out.append([{"at": i, "rank": r, "runs": n} for i, (r, n) in enumerate(zip(ids, runs))])
        return pa.array(out, pa.list_(SUFFIX_TYPE))

    return suffixes


def _double(step: int):
    """From a document's suffixes ranked by ``step`` lines: their pairs for the next round, and the runs settled now."""

    @F.arrow_udf(
        "struct<pairs:array<struct<at:int,rank:long,next:long,runs:array<int>>>,"
        "blocks:array<struct<start:int,lines:int,first:long,last:long>>>"
    )
    def doubled(documents: pa.Array) -> pa.Array:
        pairs, blocks = [], []
        for document in documents:
            suffixes = document.as_py()
            ranks = {s["at"]: s["rank"] for s in suffixes}
            pairs.append([s | {"next": ranks[s["at"] + step]} for s in suffixes if s["at"] + step in ranks])
            blocks.append([
                {"start": s["at"], "lines": n, "first": s["rank"], "last": ranks[s["at"] + n - step]}
                for s in suffixes for n in s["runs"] if step <= n < 2 * step and s["at"] + n - step in ranks
            ])
        columns = [pa.array(pairs, pa.list_(PAIR_TYPE)), pa.array(blocks, pa.list_(BLOCK_TYPE))]
        return pa.StructArray.from_arrays(columns, ["pairs", "blocks"])

    return doubled


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Suffixes that share ``keys`` with another, with the order of their keys as new ``rank``."""
    shared = suffixes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    order = reliable_checkpoint(with_positions(shared, keys, "_order"))
    found = attach_classes(suffixes, order, keys, "_n", "inner")
    return found.select("doc_id", "doc", "at", F.col("_order").alias("rank"), "runs")


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Later copies of repeated runs in ``docs`` (``doc_id, doc, text``): ``doc, start, lines``.

    ``doc`` is a unique key.  Lines are counted without the blank ones.
    """
    suffixes = docs.select("doc_id", "doc", F.explode(_suffixes(min_words)("text")).alias("s")).select("doc_id", "doc", "s.*")
    ranked, keys, step, blocks = reliable_checkpoint(suffixes), ["rank"], 1, None
    while True:
        ranked = _ranked(ranked, keys)
        by_document = ranked.groupBy("doc_id", "doc").agg(F.collect_list(F.struct("at", "rank", "runs")).alias("s"))
        doubled = reliable_checkpoint(by_document.select("doc_id", "doc", _double(step)("s").alias("d")).select("doc_id", "doc", "d.*"))
        settled = doubled.select("doc_id", "doc", F.explode("blocks").alias("b")).select("doc_id", "doc", "b.*")
        blocks = settled if blocks is None else blocks.unionByName(settled)
        ranked = doubled.select("doc_id", "doc", F.explode("pairs").alias("p")).select("doc_id", "doc", "p.*")
        keys, step = ["rank", "next"], 2 * step
        if not ranked.where(F.exists("runs", lambda n: n >= step)).take(1):
            break
    same, place = ["lines", "first", "last"], F.struct("doc_id", "doc", "start")
    intervals = blocks.groupBy(*same).agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_earliest")).where("_n > 1")
    copies = attach_classes(blocks, reliable_checkpoint(intervals), same, "_n", "inner")
    return copies.where(place != F.col("_earliest")).select("doc", "start", "lines")


@F.arrow_udf(StringType())
def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, runs):
        text, found = text.as_py(), found.as_py()
        if text is not None and found:
            gone = {i for run in found for i in range(run["start"], run["start"] + run["lines"])}
            kept, i = [], 0
            for line in text.split("\n"):
                blank = not line or line.isspace()
                if blank or i not in gone:
                    kept.append(line)
                i += not blank
            text = "\n".join(kept)
        out.append(text)
    return pa.array(out, pa.string())


def drop_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` with all its columns, later copies of repeated runs deleted from ``text``."""
    keyed = docs.select(
        F.xxhash64(doc_id, text).alias("doc"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.struct("*").alias("row")
    )
    unique = keyed.select("doc_id", "doc", "text")
    runs = repeated_runs(unique, min_words).groupBy("doc").agg(F.collect_set(F.struct("start", "lines")).alias("runs"))
    joined = keyed.select("doc", "row").join(runs, "doc", "left")
    return joined.select("row", _without(F.col("row")[text], "runs").alias("_text")).select(
        *[(F.col("_text") if c == text else F.col("row")[c]).alias(c) for c in docs.columns]
    )
