"""Relational building blocks: casting, one row per key, means per key, left joins.

All joins here are equi-joins on exact text keys; a null key never matches, as
in SQL.  Aggregations run as partial (map-side) then final hash aggregates, so
a hot key that holds a large share of the rows is pre-combined inside each task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotables.functions.numbers import is_bad_cell, parse_number
from geotables.operators.skew import salted_join


def cast_measures(df: DataFrame, measures: Sequence[str], flag_column: str | None = "bad_cells") -> DataFrame:
    """Replace text measure columns with doubles.

    Numbers become doubles; null, empty and non-numeric text become null.  When
    ``flag_column`` is given, it counts the cells of the row that held text that
    is not a number.
    """
    out = df
    if flag_column:
        bad: Column = F.lit(0)
        for c in measures:
            bad = bad + is_bad_cell(c).cast("int")
        out = out.withColumn(flag_column, bad.cast("int"))
    return out.withColumns({c: parse_number(c) for c in measures})


def cast_strictly(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Text measures as doubles; reading a cell with text that is not a number raises an error.

    Null and empty cells become null.
    """

    def number(c: str) -> Column:
        message = F.concat(F.lit(f"not a number in {c}: "), F.col(c))
        return F.when(is_bad_cell(c), F.raise_error(message).cast("double")).otherwise(parse_number(c))

    return df.withColumns({c: number(c) for c in measures})


def one_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key.

    Without ``order_by`` the kept row is the smallest of the non-key columns taken
    together, so every run and every task retry picks the same row.  With
    ``order_by`` it is the row with the smallest ordering value.  Null keys form
    one group, as in ``GROUP BY``.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    payload = F.struct(*[F.col(c) for c in rest])
    if order_by:
        order = F.struct(*[F.col(c) for c in order_by])
        picked = F.min_by(payload, order)
    else:
        picked = F.min(payload)
    return (
        df.groupBy(*keys)
        .agg(picked.alias("_row"))
        .select(*[F.col(k) for k in keys], *[F.col("_row")[c].alias(c) for c in rest])
    )


def mean_by_key(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Mean of the numeric cells of each measure per key, under the same names.

    Non-numeric cells are skipped; a group without any number gives null.  Null
    keys form one group.
    """
    return df.groupBy(*keys).agg(*[F.avg(parse_number(c)).alias(c) for c in measures])


def enrich(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffix: str = "_right",
    how: str = "left",
) -> DataFrame:
    """Join ``right`` onto ``left`` on shared key names.

    The keys appear once; a right column whose name clashes with a left column
    gets ``suffix``.  All left rows survive a left join; repeated right rows give
    repeated output rows.
    """
    keys = list(on)
    renamed = right.select(
        *[F.col(c) for c in keys],
        *[F.col(c).alias(c + suffix if c in left.columns else c) for c in right.columns if c not in keys],
    )
    if how in ("left", "inner"):
        # Keys that hold a large share of the left rows are spread over several tasks.
        return salted_join(left, renamed, keys, how)
    return left.join(renamed, keys, how)


def enrich_with_all(left: DataFrame, rights: Sequence[DataFrame], on: Sequence[str], suffix: str = "_right") -> DataFrame:
    """Left-join several tables on the same keys, one after the other, as ``enrich`` does for one."""
    for right in rights:
        left = enrich(left, right, on, suffix)
    return left


def left_join_mapped_keys(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    right_columns: Sequence[str],
) -> DataFrame:
    """Left join where the key columns have different names (and types) per side.

    Each right key is compared with the left key written as text, so a number
    key matches its decimal spelling only.  The left key names survive and the
    right key columns are not returned.  Keys that hold a large share of the left
    rows are spread over several tasks.
    """
    if len(left_on) != len(right_on):
        raise ValueError("left_on and right_on must have the same length")
    aliases = [f"_k{i}" for i in range(len(left_on))]
    keyed_left = left.withColumns({a: F.col(lk).cast("string") for a, lk in zip(aliases, left_on)})
    keyed_right = right.select(
        *[F.col(rk).cast("string").alias(a) for a, rk in zip(aliases, right_on)],
        *[F.col(c) for c in right_columns],
    )
    return salted_join(keyed_left, keyed_right, aliases, "left").drop(*aliases)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples; null is one value."""
    return df.select(*keys).distinct()


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by``; planned as a top-k, not a full sort."""
    return df.orderBy(*order_by).limit(n)


def with_literal(df: DataFrame, name: str, value) -> DataFrame:
    """``df`` with a constant column; the name and value may be any text, non-ASCII included."""
    return df.withColumn(name, F.lit(value))
