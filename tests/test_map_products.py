"""Products cut by month, tile and file size, and means that do not depend on the order of rows."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from geotables import tables as T
from geotables.operators.exact_means import exact_means
from geotables.plans import layers

EDGE = "edge_no long, type string, relation long, source_lat double, source_long double, target_lat double, target_long double"


def test_a_month_equals_the_layers_of_its_relations_alone(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["A", "B", None, ""]), rng.choice([None, *range(9)]), 1.0, 2.0, rng.choice([None, 3.0]), 4.0) for i in range(400)]
    relations = spark.createDataFrame(rows, EDGE)
    # Most relations fall in one month.
    days = [(i, rng.choice(["2024/1/5"] * 12 + ["2024/02/29", "2023/2/29", "2024-03-01", "2025/1/31", None])) for i in range(450)]
    dates = spark.createDataFrame(days, "edge_no long, observed_on string")
    monthly = layers.relation_layers_by_month(relations, dates)
    found = {str(r[0]) for r in monthly.select("month").distinct().collect()}
    assert found == {"2024-01-01", "2024-02-01", "2025-01-01"}
    for month, day in (("2024-01-01", "2024/1/5"), ("2025-01-01", "2025/1/31")):
        alone = layers.relation_layers(relations.join(dates.where(F.col("observed_on") == day), "edge_no", "left_semi"))
        own = monthly.where(F.col("month") == month).select(alone.columns)
        assert sorted(map(repr, own.collect())) == sorted(map(repr, alone.collect()))


@pytest.mark.parametrize("parts", [1, 7])
def test_means_are_exact_in_any_order(spark, parts):
    rng = random.Random(parts)
    odd = ["0.1", "0.2", "0.3", " -1.5 ", "1e308", "1.7e308", "-1e308", "5e-324", "2.5e-320", "1e400", "-0", "N/A", "", None, "１", "1e16", "1", "-1e16", "4", "8", "1023.9999999999999"]
    rows = [(rng.choice("abcdefgh"), rng.choice(odd), repr(rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300))) for _ in range(3000)]
    rows += [(None, "0.1", None), ("tenths", "0.1", "x"), ("tenths", "0.2", "x"), ("tenths", "0.3", "x"), ("same", "1.7e308", "0.1"), ("same", "1.7e308", "0.1")]
    rng.shuffle(rows)
    found = exact_means(spark.createDataFrame(rows, "id string, a string, b string").repartition(parts), ["id"], ["a", "b"])
    assert found.columns == ["id", "a", "b", "n_a", "n_b"]

    def numbers(cells):
        kept = [float(c) for c in cells if c and c.isascii() and c not in ("N/A", "x", "1e400")]
        return (float(sum(map(Fraction, kept)) / len(kept)) if kept else None), len(kept)

    for r in found.collect():
        own = [x for x in rows if x[0] == r["id"]]
        (a, n_a), (b, n_b) = (numbers(x[i] for x in own) for i in (1, 2))
        assert (r["a"], r["b"], r["n_a"], r["n_b"]) == (a, b, n_a, n_b)
