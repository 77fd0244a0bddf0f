"""Joins that spread hot keys over several tasks.

A key may hold a large share of a table (one entity can account for a third of
all measurement lines).  A plain shuffle join sends all of that key's rows to
one task.  Two joins avoid that:

``salted_join``     finds the keys that hold more rows than a shuffle partition
                    does on average.  There are fewer of them than partitions, so
                    their table can be broadcast.  Each gets as many salts as it
                    fills partitions, and the other side's rows are repeated once
                    per salt.
``attach_classes``  joins rows to a table that has one row per key and already
                    knows how many rows each key has; its hot rows are broadcast.

In a salted join, null keys match nothing and are spread like hot ones.  Salts come from a
hash of the whole row, so a repeated task assigns the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
ROWS_PER_TASK = 500_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt_by(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """``df`` shuffled by ``keys`` into parts of about ``ROWS_PER_TASK`` rows; it has about ``n_rows``.

    Grouping by the keys, alone or with more columns, then needs no shuffle, and the memory
    of a task stays the same however many rows there are.  A grouping that shuffles by itself
    uses a fixed number of parts, which grow with the table.
    """
    parts = max(int(df.sparkSession.sparkContext.defaultParallelism), -(-n_rows // ROWS_PER_TASK))
    return df.repartition(parts, *keys)


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def hot_keys(df: DataFrame, keys: Sequence[str], parts: int | None = None) -> DataFrame:
    """Non-null keys with more rows than an average one of ``parts`` partitions, and how many such they fill."""
    parts = parts or _partitions(df)
    counts = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") * parts > total).select(
        *keys, F.ceil(F.col("_n") * parts / total).cast("int").alias("_salts")
    )


def salted_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    parts: int | None = None,
) -> DataFrame:
    """``large.join(small, keys, how)`` with the hot keys of ``large`` spread in proportion to their rows.

    ``how`` is ``inner`` or ``left`` (the large side is the preserved side).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    parts = parts or _partitions(large)
    keys = list(keys)
    hot = F.broadcast(hot_keys(large, keys, parts))
    no_key = F.greatest(F.lit(False), *[F.col(k).isNull() for k in keys])
    salts = F.when(no_key, F.lit(parts)).otherwise(F.coalesce("_salts", F.lit(1)))
    salted_large = (
        large.withColumn("_row", _row_hash(large))
        .join(hot, keys, "left")
        .withColumn("_salt", F.pmod("_row", salts).cast("int"))
        .drop("_salts", "_row")
    )
    salted_small = (
        small.join(hot, keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)))
        .drop("_salts")
    )
    return salted_large.join(salted_small, [*keys, "_salt"], how).drop("_salt")


def attach_classes(
    rows: DataFrame, classes: DataFrame, keys: Sequence[str], size: str, how: str = "left"
) -> DataFrame:
    """``rows`` with the columns of ``classes``, a stored table with one row per ``keys`` and the class's ``size``.

    Classes with more than a hundredth of all rows, at most a hundred of them, are
    broadcast, so their rows are never shuffled.  All others meet in a hash join.  Keys
    are not null.
    """
    keys = list(keys)
    total = classes.agg(F.sum(size).alias("n")).first()["n"] or 0
    is_hot = F.col(size) > total * HOT_SHARE
    hot = F.broadcast(classes.where(is_hot))
    cold = rows.join(hot.select(*keys), keys, "left_anti").join(classes.where(~is_hot), keys, how)
    columns = [*rows.columns, *[c for c in classes.columns if c not in keys]]
    return rows.join(hot, keys).select(columns).unionByName(cold.select(columns))
