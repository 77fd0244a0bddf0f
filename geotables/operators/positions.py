"""Dense row positions and first-seen category ranks without a single-task window.

A global ``row_number()`` with no partition runs in one task.  Here the rows are
range-partitioned on the sort key (balanced by Spark's sampled bounds), sorted
within each partition and numbered inside it; the per-partition counts are then
turned into offsets.  The range-partitioned rows are checkpointed first, so the
counts and the numbering read the same materialised partitions even when an
executor is lost.  The offsets table has one row per partition, which bounds
its broadcast.

The sort key must be unique for positions to be well defined (and for the range
bounds to spread a hot key); all callers order by a unique key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotables.session import reliable_checkpoint


BROADCAST_CATEGORIES = 100_000


def _order_exprs(order_by: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in order_by:
        out.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return out


def with_positions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row by ``order_by`` (ascending, nulls first)."""
    order = _order_exprs(order_by)
    # Without an explicit count, adaptive execution coalesces adjacent range
    # partitions of a small input, which keeps their order.
    ranged_input = (
        df.repartitionByRange(*order) if num_partitions is None else df.repartitionByRange(num_partitions, *order)
    )
    ranged = reliable_checkpoint(
        ranged_input
        .sortWithinPartitions(*order)
        .withColumn("_pos_part", F.spark_partition_id())
        .withColumn("_pos_mono", F.monotonically_increasing_id())
    )
    counts = ranged.groupBy("_pos_part").agg(
        F.count(F.lit(1)).alias("_pos_n"), F.min("_pos_mono").alias("_pos_first")
    )
    # One row per partition: a single-partition window over a bounded table.
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pos_part",
        "_pos_first",
        F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_pos_part")
        .withColumn(name, F.col("_pos_offset") + F.col("_pos_mono") - F.col("_pos_first"))
        .drop("_pos_part", "_pos_mono", "_pos_first", "_pos_offset")
    )


def categories_first_seen(
    df: DataFrame,
    category: str,
    order_by: str,
    first_name: str = "first_seen",
    index_name: str = "category_index",
) -> DataFrame:
    """Distinct categories (null is one) with their first ordering value and 0-based rank.

    The grouping is a partial-then-final aggregate, so a category holding a
    third of the rows costs no more than any other; only the small per-category
    table is ranked.
    """
    firsts = df.groupBy(category).agg(F.min(order_by).alias(first_name))
    ranked = with_positions(firsts, [first_name], name="_cat_pos")
    return ranked.select(
        category, first_name, F.col("_cat_pos").cast("int").alias(index_name)
    )


def attach_categories(
    df: DataFrame,
    categories: DataFrame,
    category: str,
    columns: Sequence[str],
) -> DataFrame:
    """Attach per-category columns to every row, matching null to null.

    The category table is broadcast if it has few rows; an estimate of its size would
    follow the table it was taken from.  Beyond that the join shuffles.
    """
    cats = categories.select(F.col(category).alias("_cat_key"), *[F.col(c) for c in columns])
    if cats.count() <= BROADCAST_CATEGORIES:
        cats = F.broadcast(cats)
    return df.join(cats, df[category].eqNullSafe(cats["_cat_key"]), "left").drop("_cat_key")


def with_group_positions(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group by ``order_by``.

    Rows are numbered over all groups, which spreads a dominant group over many tasks,
    and each group's first number is taken off.
    """
    numbered = with_positions(df, [*groups, *order_by], name="_row_at").withColumn("_group", F.struct(*groups))
    firsts = numbered.groupBy("_group").agg(F.min("_row_at").alias("_first_row_at"))
    placed = attach_categories(numbered, firsts, "_group", ["_first_row_at"])
    return placed.withColumn(name, F.col("_row_at") - F.col("_first_row_at")).drop("_row_at", "_group", "_first_row_at")
