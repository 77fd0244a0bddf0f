"""Means of doubles that come out the same however the rows are divided.

A double is a whole number times a power of two.  The whole numbers are added up per power
as decimals, which is exact in any order and combines within tasks before the shuffle.
What is left of a group is one sum for each power of two in it, some 2,100 at most; these are
put together exactly and divided, with one rounding at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotables.functions.numbers import parse_number

DIGITS = 53  # bits of a double's whole number


def _scaled(value: Column, power: Column) -> Column:
    """``value / 2**power``, in two steps because the factor alone may be out of range."""
    half = F.floor(power / 2)
    return value * F.pow(F.lit(2.0), -half) * F.pow(F.lit(2.0), half - power)


def whole_numbers(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """A row per cell of the text columns ``values``: its column's number ``which``, and ``whole * 2**power``.

    Both are null for cells that are not numbers, or beyond the range of doubles.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("which"), parse_number(v).alias("x")) for i, v in enumerate(values)]))
    rows = df.select(*keys, cells.alias("cell")).select(*keys, "cell.*")
    known = F.col("x").isNotNull() & (F.abs("x") < float("inf"))
    # The logarithm may be off by one next to a power of two, for which a bit is spare.
    power = F.when(F.col("x") == 0, 0).otherwise(F.greatest(F.floor(F.log2(F.abs("x"))).cast("int") - DIGITS, F.lit(-1074)))
    rows = rows.select(*keys, "which", F.when(known, F.col("x")).alias("x"), F.when(known, power).alias("power"))
    return rows.select(*keys, "which", "power", _scaled(F.col("x"), F.col("power")).cast("long").cast("decimal(20,0)").alias("whole"))


def exact_ratio(total: int, power: int, n: int) -> float:
    """``total * 2**power / n``.  Division of whole numbers rounds once, to the nearest double."""
    return (total << power) / n if power >= 0 else total / (n << -power)


def _mean_of_sums(sums: pa.Array, counts: pa.Array) -> pa.Array:
    means = []
    for powers, n in zip(sums.to_pylist(), counts.to_pylist()):
        if not n:
            means.append(None)
            continue
        least = min(p["power"] for p in powers)
        total = sum(int(p["total"]) << (p["power"] - least) for p in powers)
        means.append(exact_ratio(total, least, n))
    return pa.array(means, pa.float64())


def exact_means(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key (null is one), the exact mean of each of the text columns ``values`` and how many numbers went into it.

    Cells that are not numbers, and numbers beyond the range of doubles, are left out.
    """
    rows = whole_numbers(df, keys, values)
    sums = rows.groupBy(*keys, "which", "power").agg(F.sum("whole").alias("total"), F.count("whole").alias("n"))
    parts, out = [], [F.col(k) for k in keys]
    for i, value in enumerate(values):
        mine = (F.col("which") == i) & F.col("power").isNotNull()
        parts += [
            F.collect_list(F.when(mine, F.struct("power", "total"))).alias(f"_sums{i}"),
            F.coalesce(F.sum(F.when(mine, F.col("n"))), F.lit(0)).alias(f"n_{value}"),
        ]
        out.append(F.arrow_udf(_mean_of_sums, "double")(f"_sums{i}", f"n_{value}").alias(value))
    return sums.groupBy(*keys).agg(*parts).select(*out, *[f"n_{v}" for v in values])
