"""Approximate per-group statistics with mergeable sketches.

Both aggregates build a sketch per task and merge sketches after the shuffle, so
their memory per group is bounded whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotables.functions.numbers import parse_number


def approx_distinct_per_group(
    df: DataFrame, group: Sequence[str], value: str, rsd: float = 0.01, name: str = "approx_ids"
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per group (relative s.d. ``rsd``)."""
    return df.groupBy(*group).agg(F.approx_count_distinct(value, rsd).alias(name))


def approx_quantiles_per_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Sequence[float] = (0.5, 0.9),
    names: Sequence[str] = ("p50", "p90"),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of the numeric cells of ``value`` per non-null group.

    Each estimate is a value of the group; its rank is within ``n / accuracy`` of
    the exact rank.  ``n_values`` is exact.  Groups without any number are left out.
    """
    nums = df.select(*group, parse_number(value).alias("_v")).where(F.col("_v").isNotNull())
    for g in group:
        nums = nums.where(F.col(g).isNotNull())
    agg = nums.groupBy(*group).agg(
        F.percentile_approx("_v", list(quantiles), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n_values"),
    )
    return agg.select(
        *group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "n_values"
    )
