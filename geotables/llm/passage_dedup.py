"""Delete every byte of a passage of ``LENGTH`` bytes that already stands at an earlier place.

Places are ordered by document id and offset, matches never cross documents, and passages
are looked up in the texts as given, not in what earlier deletions leave.

The order of all suffixes by their first 100 bytes would answer this, but it takes a row
for each byte.  So suffixes start in bundles: neighbouring ones whose first 100 bytes hold
the same *anchor*, the ``ANCHOR`` bytes with the smallest hash among those they hold.  Equal
passages choose the same anchor, wherever they stand.  Bundles are then ranked by more and
more bytes, and after each round those alone with their rank drop out:

1. by the anchor;
2. by all bytes of the bundle.  A later copy of a whole bundle is settled: all its bytes
   go.  The first copy goes on if other bundles hold its anchor, which happens where copied
   passages begin and end;
3. what is left suffix by suffix, by their first 100 bytes.  The bundles of one anchor meet
   in one task, in the order of their places.  If there are more than ``TOGETHER``, their
   suffixes are dealt by rank instead.

Grouping uses partial sums, and ranks shared by more than a hundredth of all rows are
looked up without a shuffle, so frequent passages do not meet in one task.

Null counts as the empty text.  Rows that repeat an id and its text are one document, and
rows that repeat an id with other texts are ordered by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotables.operators.skew import attach_classes
from geotables.session import reliable_checkpoint, ship_package

LENGTH = 100
ANCHOR = 32
BYTES = 1 << 20  # of text hashed at once
TOGETHER = 5000  # different bundles of one anchor that one task compares
BUNDLE = "id {id}, doc long, start long, n int, anchor long, whole long"
MULTIPLIER = 0x9E3779B97F4A7C15
_U = np.uint64
_CODES = np.random.Generator(np.random.PCG64(12)).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[_U(1)], np.full(n - 1, _U(base), np.uint64)]))


_UP, _DOWN = (_powers(m, BYTES + 2 * LENGTH) for m in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)))


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of LENGTH bytes where its anchor starts; and the hash of the ANCHOR bytes from each place on."""
    total = np.concatenate([[_U(0)], np.cumsum(_CODES[data] * _UP[: len(data)])])
    hashes = (total[ANCHOR:] - total[:-ANCHOR]) * _DOWN[: len(data) - ANCHOR + 1]
    hashes = (hashes ^ hashes >> _U(31)) * _U(0xBF58476D1CE4E5B9)
    least = hashes >> _U(32) << _U(32) | np.arange(len(hashes), dtype=np.uint64)
    span, places = 1, LENGTH - ANCHOR + 1
    while span < places:
        step = min(span, places - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    return (least & _U(0xFFFFFFFF)).astype(np.int64), hashes.view(np.int64)


def bundles(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Bundles of suffixes with LENGTH bytes or more: text number, start, number of suffixes, and hashes of the anchor and of all bytes.  A long text is hashed in pieces."""
    pieces = [(i, at, t[at : at + BYTES + LENGTH - 1]) for i, t in enumerate(texts) for at in range(0, len(t) - LENGTH + 1, BYTES)]
    done = 0
    while done < len(pieces):
        some, size = [], 0
        while done < len(pieces) and (not some or size + len(pieces[done][2]) < BYTES):
            some.append(pieces[done])
            size, done = size + len(some[-1][2]), done + 1
        data = b"".join(piece for *_, piece in some)
        anchor, hashes = _anchors(np.frombuffer(data, np.uint8))
        ends = np.cumsum([len(piece) for *_, piece in some])
        piece = np.searchsorted(ends, np.arange(len(anchor)), side="right")
        inside = np.arange(len(anchor)) + LENGTH <= ends[piece]
        first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(piece, prepend=-1) | np.diff(inside, prepend=False))
        n = np.diff(first, append=len(anchor))
        first, n = first[inside[first]], n[inside[first]]
        whole = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (first + n + LENGTH - 1).tolist())]
        text, at = (np.array(column, np.int64) for column in list(zip(*some))[:2])
        begins = np.concatenate([[0], ends[:-1]]) - at
        yield (
            text[piece[first]], first - begins[piece[first]], n.astype(np.int32),
            hashes[anchor[first]], np.array(whole, np.uint64).view(np.int64),
        )


def _bundle_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, *columns in bundles([t or b"" for t in batch["text"].to_pylist()]):
            keys = [batch[c].take(pa.array(text)) for c in ("id", "doc")]
            yield pa.record_batch([*keys, *map(pa.array, columns)], ["id", "doc", "start", "n", "anchor", "whole"])


def _later_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of bundles ordered by anchor and place: the spans of suffixes whose first LENGTH bytes came before."""
    last, seen = None, set()
    for batch in batches:
        rows = []
        for i, (anchor, text, start, n) in enumerate(zip(*(batch[c].to_pylist() for c in ("anchor", "text", "start", "n")))):
            if anchor != last:
                last, seen = anchor, set()
            ranks = [xxhash.xxh3_64_intdigest(text[k : k + LENGTH]) for k in range(n)]
            again = np.array([rank in seen for rank in ranks])
            seen.update(ranks)
            edges = np.flatnonzero(np.diff(again, prepend=False, append=False)).tolist()
            rows += [(i, start + a, start + b + LENGTH - 1) for a, b in zip(edges[::2], edges[1::2])]
        which, start, end = (pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3))
        yield pa.record_batch([batch["id"].take(which), batch["doc"].take(which), start, end], ["id", "doc", "start", "end"])


def _suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single suffixes of bundles, with a hash of their first LENGTH bytes."""
    for batch in batches:
        texts, n = batch["text"].to_pylist(), batch["n"].to_numpy()
        which, k = np.repeat(np.arange(len(n)), n), np.concatenate([np.arange(0), *map(np.arange, n)])
        ranks = [xxhash.xxh3_64_intdigest(texts[i][a : a + LENGTH]) for i, a in zip(which.tolist(), k.tolist())]
        keys = [batch[c].take(pa.array(which)) for c in ("id", "doc", "anchor")]
        new = [pa.array(batch["start"].to_numpy()[which] + k), pa.array(np.array(ranks, np.uint64).view(np.int64))]
        yield pa.record_batch([*keys, *new], ["id", "doc", "anchor", "start", "rank"])


def _with_bytes(bundles: DataFrame, docs: DataFrame) -> DataFrame:
    """``bundles`` with their part of the text."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array([[t[s["start"] : s["start"] + s["n"] + LENGTH - 1] for s in b] for t, b in found], pa.list_(pa.binary()))

    members = F.struct(*[c for c in bundles.columns if c not in ("id", "doc")])
    by_document = bundles.groupBy("id", "doc").agg(F.collect_list(members).alias("b"))
    texts = docs.select(F.col("id").alias("_id"), F.col("doc").alias("_doc"), "text")
    joined = by_document.join(texts, (F.col("doc") == F.col("_doc")) & F.col("id").eqNullSafe(F.col("_id")))
    parts = joined.select("id", "doc", "b", F.arrow_udf(cut, "array<binary>")("text", "b").alias("t")).dropDuplicates(["id", "doc"])
    return parts.select("id", "doc", F.explode(F.arrays_zip("b", "t")).alias("s")).select("id", "doc", "s.b.*", F.col("s.t").alias("text"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Places ``start`` to ``end`` in ``docs`` (``id, doc, text``) of which every byte lies in a repeated passage."""
    kind = docs.schema["id"].dataType.simpleString()
    place, count = F.struct("id", "doc", "start"), F.count(F.lit(1))
    by_anchor = docs.select("id", "doc", "text").mapInArrow(_bundle_rows, BUNDLE.format(id=kind))
    anchors = reliable_checkpoint(by_anchor.groupBy("anchor").agg(count.alias("_n")).where("_n > 1"))
    found = reliable_checkpoint(attach_classes(by_anchor, anchors, ["anchor"], "_n", "inner").drop("_n"))

    first = F.min(F.struct("id", "doc", "start", "n")).alias("first")
    kinds = reliable_checkpoint(found.groupBy("anchor", "whole").agg(count.alias("_n"), first))
    copies = attach_classes(found, kinds.where("_n > 1"), ["anchor", "whole"], "_n", "inner")
    settled = copies.where(place != F.struct("first.id", "first.doc", "first.start"))
    whole = settled.select("id", "doc", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))

    several = reliable_checkpoint(kinds.groupBy("anchor").agg(count.alias("kinds")).where("kinds > 1"))
    unsettled = attach_classes(kinds.select("anchor", "first"), several, ["anchor"], "kinds", "inner")
    parts = reliable_checkpoint(_with_bytes(unsettled.select("first.*", "anchor", "kinds"), docs))
    grouped = parts.where(F.col("kinds") <= TOGETHER).repartition("anchor").sortWithinPartitions("anchor", "id", "doc", "start")
    few = grouped.mapInArrow(_later_suffixes, f"id {kind}, doc long, start long, end long")
    single = parts.where(F.col("kinds") > TOGETHER).mapInArrow(_suffixes, f"id {kind}, doc long, anchor long, start long, rank long")
    single = reliable_checkpoint(single)
    ranks = single.groupBy("anchor", "rank").agg(count.alias("_n"), F.min(place).alias("first")).where("_n > 1")
    many = attach_classes(single, reliable_checkpoint(ranks), ["anchor", "rank"], "_n", "inner").where(place != F.col("first"))
    return whole.unionByName(few).unionByName(many.select("id", "doc", "start", (F.col("start") + LENGTH).alias("end")))


def _without(texts: pa.Array, found: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, spans in zip(texts.to_pylist(), found.to_pylist()):
        merged: list[list[int]] = []
        for span in sorted(spans or [], key=lambda s: s["start"]):
            if merged and span["start"] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], span["end"])
            else:
                merged.append([span["start"], span["end"]])
        edges = [0, *(edge for span in merged for edge in span), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append([{"start": a, "end": b} for a, b in merged])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], ["kept", "removed"])


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: all its columns in ``row``, the bytes ``kept`` of its text, and the ranges ``removed``.

    The bytes that stay may begin or end within a character.
    """
    ship_package(docs.sparkSession)
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    keyed = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, data).alias("doc"), F.struct("*").alias("row"))
    spans = repeated_passages(docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, data).alias("doc"), data.alias("text"))).groupBy("id", "doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = spans.withColumnsRenamed({"id": "_id", "doc": "_doc"})
    joined = keyed.join(spans, (F.col("doc") == F.col("_doc")) & F.col("id").eqNullSafe(F.col("_id")), "left")
    cut = F.arrow_udf(_without, "struct<kept:binary,removed:array<struct<start:long,end:long>>>")
    left = F.coalesce(F.col("row")[text].cast("binary"), F.lit(b""))
    return joined.select("row", cut(left, "spans").alias("r")).select("row", "r.*")
