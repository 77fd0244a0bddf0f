"""Compress vectors to a few bytes: each part of a vector becomes the index of a codebook entry near it.

Codebooks are trained by Lloyd's rounds in whole numbers, so results do not depend on the
order of sums.  A part lives with the others of its (position, entry, salt), its owner.
In each round

* every owner adds up its members where they lie; only the sums travel, one row for each
  entry and task, and give the next codebooks, which are small and go to all tasks;
* every member looks for its nearest entry.  Members that keep theirs stay in place and
  those that change it move to their new owner, which is all that is shuffled.

An entry that holds many parts has several owners, as many as it would fill partitions,
so equal vectors in any number do not meet in one task.

Rows whose vector is null, has another length than the first vector's, or holds null, not
finite or very large components (``LARGEST``) are left out.  Repeated rows are coded each.
With fewer vectors than entries, the codebooks have one entry for each vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotables.session import reliable_checkpoint, ship_package

LARGEST = 1 << 25  # a component once scaled; the squared distances of 2048 such components fit a long
ROWS = 256  # compared at once with all entries where floating point would not be exact


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each part's nearest entry; the lower index wins a tie."""
    largest = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0))
    if 4 * parts.shape[1] * int(largest) ** 2 < 1 << 53:  # all products and sums are exact
        x, c = parts.astype(np.float64), book.astype(np.float64)
        distance = (x * x).sum(1)[:, None] + ((c * c).sum(1) - 2 * (x @ c.T))
        to = distance.argmin(1)
        return to, distance[np.arange(len(x)), to].astype(np.int64)
    found = []
    for i in range(0, len(parts), ROWS):
        distance = ((parts[i : i + ROWS, None].astype(np.int64) - book) ** 2).sum(2)
        found.append((distance.argmin(1), distance.min(1)))
    return tuple(map(np.concatenate, zip(*found)))


def _judge(books: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Set ``entry`` to the nearest one, ``moved`` to whether it is another than before, and ``error`` to its distance."""

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, before = batch["position"].to_numpy(), batch["entry"].to_numpy()
            parts = batch["part"].flatten().to_numpy().reshape(-1, books.shape[2])
            entry, error = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
            for p in np.unique(position):
                at = np.flatnonzero(position == p)
                entry[at], error[at] = nearest(parts[at], books[p])
            new = {"entry": pa.array(entry), "error": pa.array(error), "moved": pa.array(entry != before)}
            names = batch.schema.names
            yield pa.record_batch([new.get(n, c) for n, c in zip(names, batch.columns)], names)

    return judged


def _updated(members: DataFrame, books: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The codebooks after a round (unused entries stay) and the members of each (position, entry)."""
    sums = [F.sum(F.get("part", F.lit(i))) for i in range(books.shape[2])]
    books, sizes = books.copy(), []
    for position, entry, n, *total in members.groupBy("position", "entry").agg(F.count(F.lit(1)), *sums).collect():
        books[position, entry] = [t // n for t in total]
        sizes.append((position, entry, n))
    return books, sizes


def _migrated(members: DataFrame, sizes: list[tuple[int, int, int]]) -> DataFrame:
    """Members at their owners: only those whose entry changed are shuffled."""
    spark = members.sparkSession
    partitions, total = int(spark.conf.get("spark.sql.shuffle.partitions")), sum(n for *_, n in sizes)
    owners = spark.createDataFrame([(p, e, -(-n * partitions // total)) for p, e, n in sizes], "position int, entry int, salts int")
    moving = members.where("moved").join(F.broadcast(owners), ["position", "entry"])
    salted = moving.withColumn("salt", F.pmod(F.xxhash64("row"), "salts"))
    return members.where("not moved").unionByName(salted.repartition("position", "entry", "salt").select(members.columns))


def compress_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
    parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector, and return the codebooks: an array of (part, entry, component).

    The table has the columns of ``vectors`` but for the vector, in ``kept``, with ``code``
    (one entry index for each part) and ``error`` (squared distances added up).  Components
    become whole numbers, ``floor(scale * x)``.  The first entries are the parts of the
    vectors with the smallest ids.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False))

    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = F.struct(*[F.col(c) for c in vectors.columns if c != vector])
    known = vectors.where(F.forall(vector, usable) & (F.size(vector) > 0))
    known = known.select(F.col(vec_id).alias("id"), kept.alias("kept"), whole.alias("whole"))
    first = [r["whole"] for r in known.select("id", "whole").orderBy("id", "whole").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width = length // parts
    start = np.array([w for w in first if len(w) == length], np.int64).reshape(-1, parts, width)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))

    cut = known.where(F.size("whole") == length).withColumn("row", F.monotonically_increasing_id())
    members = cut.select(
        "row", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("position"),
        F.lit(-1).alias("entry"), F.lit(False).alias("moved"), F.lit(0).cast("long").alias("error"), "kept", "whole",
    ).select(
        "row", "position", "entry", "moved", "error", F.when(F.col("position") == 0, F.col("kept")).alias("kept"),
        F.slice("whole", F.col("position") * width + 1, F.lit(width)).alias("part"),
    )
    judged = reliable_checkpoint(members.mapInArrow(_judge(books), members.schema))
    for _ in range(rounds if first else 0):
        books, sizes = _updated(judged, books)
        members = _migrated(judged, sizes)
        judged = reliable_checkpoint(members.mapInArrow(_judge(books), members.schema))
    codes = judged.groupBy("row").agg(
        F.any_value("kept", True).alias("kept"),
        F.array_sort(F.collect_list(F.struct("position", "entry")))["entry"].alias("code"),
        F.sum("error").alias("error"),
    )
    return codes.select("kept", "code", "error"), books
