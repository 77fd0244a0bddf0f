"""Pack documents into as few training sequences of fixed length as possible.

Texts are encoded and closed with an end token.  Only documents longer than a sequence
are cut, into full pieces after a first one that may be shorter.

Packing works on the histogram of piece lengths, which has no more entries than a
sequence has tokens, however many documents there are:

1. Dominance reduction (Martello and Toth): the longest piece is settled for good when
   one way to fill its sequence is provably as good as any other.  That is so when no
   other piece fits beside it, when one piece fills the rest exactly, or when only one
   more piece can fit, so the longest that fits is best.
2. Best fit for the remainder: from the longest piece down, each sequence takes the
   pieces that leave the least room.

Both steps settle all pieces of equal lengths at once.  The result is a list of patterns
with the number of sequences that use each.  Pieces are numbered by length across the
cluster and look up their place by number.

Null and empty texts are an end token alone.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotables.llm.tokens import load_encoding
from geotables.operators.positions import with_positions
from geotables.session import reliable_checkpoint

END_TOKEN = 2
PIECES = "piece int, start long, length long, ids_crc32 long"
Pattern = tuple[int, list[int]]  # number of sequences, lengths of their pieces


def cut_points(size: int, capacity: int) -> list[int]:
    """Starts and end of the pieces of a document of ``size`` tokens."""
    return [0, *range(size % capacity or capacity, size + 1, capacity)]


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = 1024, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every piece of every document: ``doc_id, piece, start, length, ids_crc32``."""

    @F.arrow_udf(f"array<struct<{PIECES}>>")
    def cut(texts: pa.Array) -> pa.Array:
        encode = load_encoding(vocabulary).encode_to_numpy
        rows, ends = [], [0]
        for value in texts:
            ids = np.append(encode(value.as_py() or ""), END_TOKEN).astype("<u4")
            at = cut_points(len(ids), capacity)
            for i, (a, b) in enumerate(zip(at, at[1:])):
                rows.append((i, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            ends.append(len(rows))
        names, kinds = ["piece", "start", "length", "ids_crc32"], [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names))

    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(cut(text)).alias("p")).select("doc_id", "p.*")


def _settle(counts: np.ndarray, lengths: list[int]) -> Pattern:
    """Take as many equal sequences of ``lengths`` as there are pieces for."""
    used = np.bincount(lengths, minlength=len(counts))
    times = int((counts[used > 0] // used[used > 0]).min())
    counts -= used * times
    return times, lengths


def dominant(counts: np.ndarray, capacity: int) -> Iterator[Pattern]:
    """Settle the longest piece while one filling of its sequence dominates all others."""
    while len(left := np.flatnonzero(counts)):
        longest, least = int(left[-1]), int(left[0])
        room = capacity - longest
        own = counts[longest]
        fits = left[left <= room]
        fits = fits[(fits != longest) | (own > 1)]
        if not len(fits):
            yield _settle(counts, [longest])
            continue
        second = least if counts[least] > 1 else int(left[1])
        if fits[-1] == room or least + second > room:
            yield _settle(counts, [longest, int(fits[-1])])
        else:
            return


def best_fit(counts: np.ndarray, capacity: int) -> Iterator[Pattern]:
    """Fill sequences from the longest piece down, each time with the piece that leaves the least room."""
    while len(left := np.flatnonzero(counts)):
        lengths, room = [int(left[-1])], capacity - int(left[-1])
        free = counts.copy()
        free[lengths[0]] -= 1
        while len(fits := np.flatnonzero(free[: room + 1])):
            lengths.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        yield _settle(counts, lengths)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold all pieces of a histogram of lengths from 1 to ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    return [*dominant(counts, capacity), *best_fit(counts, capacity)]


def _places(plan: list[Pattern], histogram: dict[int, int]) -> np.ndarray:
    """Rows of (first piece number, first sequence, offset), by piece number.

    Piece numbers run through all pieces by length; each row covers the pieces up to the next row's.
    """
    number, total = {}, 0
    for length in sorted(histogram):
        number[length] = total
        total += histogram[length]
    rows, sequence = [], 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((number[length], sequence, offset))
            number[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece``, ``length``) with ``sequence_id`` and ``offset``."""
    # Numbering reads its input twice, to find ranges and to sort; texts are encoded once.
    numbered = with_positions(reliable_checkpoint(pieces), ["length", "doc_id", "piece"], "_number")
    histogram = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    places = _places(plan_sequences(histogram, capacity), histogram)

    @F.arrow_udf("sequence_id long, offset long")
    def place(numbers: pa.Array) -> pa.Array:
        n = numbers.to_numpy(zero_copy_only=False)
        row = places[np.searchsorted(places[:, 0], n, side="right") - 1]
        columns = [pa.array(row[:, 1] + n - row[:, 0]), pa.array(row[:, 2])]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return numbered.withColumn("_place", place("_number")).select(*pieces.columns, "_place.*")
