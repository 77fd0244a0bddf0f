"""Layered products keep every relation once in its type layer and once in the node layer."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from geotables import tables as T
from geotables.operators import files as daily
from geotables.plans import daily as products

TYPES = ["loc", "", None, "A->B"]


def _relations(spark, folder):
    """Made-up relations: ten rows of each awkward type name."""
    picked = F.element_at(F.array(*[F.lit(t) for t in TYPES]), (F.col("edge_no") % 4 + 1).cast("int"))
    rows = spark.range(40).withColumnRenamed("id", "edge_no")
    base = T.relations(spark, data_dir("sf0.001")).limit(1).drop("edge_no", "type")
    rows.withColumn("type", picked).crossJoin(F.broadcast(base)).write.parquet(os.path.join(folder, "relations.parquet"))


def test_alignment_without_usable_files_is_empty(spark, workdir):
    root = data_dir("sf0.001")
    none = daily.usable_files(T.daily_files(spark, root)).where("false")
    aligned = daily.align_to_roster(none, T.daily_rows(spark, root), daily.roster_ids(T.roster(spark, root)))
    products.write_aligned(spark, aligned, workdir, "run")
    assert products.read_aligned(spark, workdir).count() == 0


def test_large_roster_splits_a_file_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(daily, "PAD_ROWS_PER_TASK", 20)
    files = spark.createDataFrame([(1, "a"), (2, "b")], "file_id long, path string")
    cells = ", ".join(f"{c} string" for c in T.CELL_COLUMNS)
    rows = spark.createDataFrame([(1, 2, None, "7", *[None] * 4), (1, 3, None, "x", *[None] * 4)], f"file_id long, line_no long, {cells}")
    ids = spark.range(100).select(F.col("id").cast("string").alias("id"))
    got = daily.align_to_roster(files, rows, ids, block=10).collect()
    assert Counter((r["file_id"], r["id"]) for r in got) == {(f, str(i)): 1 for f in (1, 2) for i in range(100)}
    assert [r["line_no"] for r in got if r["line_no"]] == [2]


def _header_only_files(spark, n_files, n_ids):
    """Files without lines, no lines, and roster IDs to align them to."""
    files = spark.range(n_files).select(F.col("id").alias("file_id"), F.concat(F.lit("f"), F.col("id")).alias("path"))
    cells = ", ".join(f"{c} string" for c in T.CELL_COLUMNS)
    rows = spark.createDataFrame([], f"file_id long, line_no long, {cells}")
    return files, rows, spark.range(n_ids).select(F.col("id").cast("string").alias("id"))


def test_empty_rows_are_made_in_generated_code(spark):
    aligned = daily.align_to_roster(*_header_only_files(spark, 2, 50))
    assert aligned.count() == 100
    plan = aligned._jdf.queryExecution().executedPlan().toString()
    assert "array_except" in plan and "lambda" not in plan


def test_aligned_rows_take_less_than_a_byte_each(spark, workdir):
    files, rows, ids = _header_only_files(spark, 2, 100_000)
    path = products.write_aligned(spark, daily.align_to_roster(files, rows, ids), workdir, "run")
    size = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, names in os.walk(path) for f in names)
    assert size < 200_000
    back = products.read_aligned(spark, workdir)
    assert back.select("file_id", "id").distinct().count() == back.count() == 200_000


@pytest.mark.parametrize("block", [1, 4096])
def test_alignment_to_map_nodes_compares_ids_as_text_and_places_as_numbers(spark, block):
    files = spark.createDataFrame([(1, "a"), (2, "b")], "file_id long, path string")
    cells = [
        ("7", "35.50", " 1.395e2 "),  # the first node
        ("7", "35.5", "139.5"),  # again
        ("7", "36", "139.5"),  # the same ID elsewhere
        ("07", "35.5", "139.5"),
        (" 7", "35.5", "139.5"),
        ("7", "N/A", "139.5"),
        (None, "35.5", None),
    ]
    lines = [(1, n, None, i, "v", None, lat, long) for n, (i, lat, long) in enumerate(cells)]
    rows = spark.createDataFrame(lines, "file_id long, line_no long, date string, id string, value1 string, value2 string, lat string, long string")
    relations = spark.createDataFrame(
        [(7, 35.5, 139.5), (7, 35.5, 139.5), (7, 36.0, 139.5), (8, -0.0, 0.0), (8, 0.0, 0.0), (8, None, 1.0)],
        "source_id long, source_lat double, source_long double",
    )
    got = daily.align_to_map_nodes(files, rows, daily.map_nodes(relations), block).collect()
    found = Counter((r["file_id"], r["source_id"], r["source_lat"], r["line_no"]) for r in got)
    assert found == Counter([
        (1, 7, 35.5, 0), (1, 7, 35.5, 1), (1, 7, 36.0, 2), (1, 8, 0.0, None),
        (2, 7, 35.5, None), (2, 7, 36.0, None), (2, 8, 0.0, None),
    ])
