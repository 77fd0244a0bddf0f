"""Physical-plan properties that matter at scale.

* No Python evaluation nodes: every job stays in JVM expressions (only the
  workbook reader decodes files in Python, and it is not planned here).
* No cartesian products or nested-loop joins.
* Filters and column pruning reach the Parquet scan.
* No window runs over all rows in one partition.
"""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from geotables.operators import skew
from geotables.plans import comparisons
from geotables import queries as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bracket_groups(text: str) -> list[str]:
    """Top-level ``[...]`` groups of a plan line."""
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start + 1:i])
    return groups


def global_windows(plan: str) -> list[str]:
    """Window nodes without a partition spec (Spark leaves empty specs out of the node string)."""
    found = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        groups = bracket_groups(line[line.index("Window [") + len("Window "):])
        if len(groups) == 2 and ("ASC" in groups[1] or "DESC" in groups[1]):
            found.append(line.strip())
    return found


def test_global_window_detection_sees_the_bounded_offset_window(spark):
    plan = plan_text(Q.feature_ids(spark, data_dir("sf0.001")))
    windows = global_windows(plan)
    assert windows and all("_pos_" in w for w in windows)


def test_filter_and_projection_reach_the_scan(spark):
    plan = plan_text(Q.filter_by_type(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,A->B)]" in plan
    scan = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "source_lat" not in scan and "target_type" not in scan

    plan = plan_text(Q.entity_summary(spark, data_dir("sf0.001")))
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "line_no" not in schema and "date" not in schema


def test_summary_shuffles_each_input_once(spark):
    """With broadcasts off (as for large inputs), the summary needs exactly three shuffles.

    Measurements and attributes are aggregated map-side before their shuffle, and
    both joins reuse the id partitioning of their inputs.
    """
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(Q.entity_summary(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("partial_avg") == 2 and "partial_min" in plan


def test_tasks_of_the_reconciliation_keep_their_size_as_the_lines_grow(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    cells = "date string, id string, value1 string, value2 string, lat string, long string"
    lines = spark.createDataFrame([(n, "2024/1/1", str(n), "1", "2", None, None) for n in range(300)], f"line_no long, {cells}")
    rows = spark.createDataFrame([], f"file_id long, line_no long, {cells}")
    files = spark.createDataFrame([], "file_id long, path string, header string, byte_size long, modified_at timestamp_ntz")
    found = comparisons.measurement_daily_reconciliation(lines, files, rows)
    assert found.rdd.getNumPartitions() == 30
    assert found.where("status = 'only_measurements'").count() == 300
