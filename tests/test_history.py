"""What was known on past days, tiles of lines, and suggested IDs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from conftest import data_dir
from geotables import queries as Q
from geotables import tables as T
from geotables.operators import skew
from geotables.plans import history, suggestions
from oracle import compare, duckdb_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_values_known_when_a_relation_was_observed(spark, scale):
    compare(Q.relation_values_at_date(spark, data_dir(scale)), data_dir(scale), history.RELATION_VALUES_AT_DATE_SQL)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_history_of_the_summary(spark, scale):
    compare(Q.summary_history(spark, data_dir(scale)), data_dir(scale), history.SUMMARY_HISTORY_SQL)


def test_a_replaced_file_leaves_nothing_behind_and_later_files_change_no_earlier_day(spark):
    head = T.EXPECTED_DAILY_HEADER
    arrivals = [(1, "a", head, (1, 0)), (2, "b", head, (2, 0)), (3, "a", head, (3, 1)), (4, "a", "ID,DATE", (3, 2)), (5, "b", None, (5, 0))]
    files = [(i, path, header, dt.datetime(2024, 1, *at)) for i, path, header, at in arrivals]
    rows = [(1, "x", "1e300", "1"), (1, "x", "N/A", None), (2, "x", "0.1", "2"), (3, "x", "9", "9"), (2, None, "1", "1"), (4, "x", "5", "5")]
    files = spark.createDataFrame(files, "file_id long, path string, header string, modified_at timestamp_ntz")
    rows = spark.createDataFrame(rows, "file_id long, id string, value1 string, value2 string")
    found = history.summary_history(files, rows)
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 5)]
    expected = [("x", days[0], 1, 2, 1e300, 1.0), ("x", days[1], 2, 3, 5e299, 1.5), ("x", days[2], 1, 1, 0.1, 2.0), ("x", days[3], 0, 0, None, None)]
    assert sorted(map(tuple, found.collect())) == expected
    early = history.summary_history(files.where("modified_at < '2024-01-03'"), rows)
    assert sorted(map(tuple, early.collect())) == expected[:2]
    assert [tuple(r) for r in history.means_on(found, dt.date(2024, 1, 4)).collect()] == expected[2:3]
    assert history.means_on(found, days[3]).count() == 0


def _place(long, lat):
    r = math.radians(lat)
    return (long + 180) / 360 * 1024, (1 - math.log(math.tan(r) + 1 / math.cos(r)) / math.pi) / 2 * 1024


def _length_inside(a, b, x, y, margin):
    """Length of the part of a line within a tile grown by ``margin``; None if there is no such part."""
    low, high = 0.0, 1.0
    for start, end, least in ((a[0], b[0], x), (a[1], b[1], y)):
        step = end - start
        if step == 0:
            if not least - margin <= start <= least + 1 + margin:
                return None
            continue
        t = sorted(((least - margin - start) / step, (least + 1 + margin - start) / step))
        low, high = max(low, t[0]), min(high, t[1])
    return math.dist(a, b) * (high - low) if low <= high else None


def test_suggested_ids(spark):
    assert [suggestions.plain_id(t) for t in (" 7 ", "007", "７", "000", "", None, "　Ａ0", "0a")] == ["7", "7", "7", "0", None, None, "A0", "a"]
    root = data_dir("odd")
    _, roster = duckdb_rows(root, "SELECT workbook, sheet_row, id FROM roster WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM attributes WHERE id IS NOT NULL)")
    _, known = duckdb_rows(root, "SELECT DISTINCT id FROM attributes WHERE id IS NOT NULL")
    expected = []
    for row in roster:
        own = [k for (k,) in known if suggestions.plain_id(k) is not None and suggestions.plain_id(k) == suggestions.plain_id(row[2])]
        expected += [(*row, k, len(own)) for k in own or [None]]
    assert sorted(map(repr, map(tuple, Q.roster_id_suggestions(spark, root).collect()))) == sorted(map(repr, expected))


def test_tasks_of_the_history_keep_their_size_as_the_lines_grow(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    lines = [(1, n, "2024/1/1", str(n), "1", "2", None, None) for n in range(200)]
    listing = [(1, "a", T.EXPECTED_DAILY_HEADER, 1, dt.datetime(2024, 1, 2))]
    rows = spark.createDataFrame(lines, "file_id long, line_no long, date string, id string, value1 string, value2 string, lat string, long string")
    files = spark.createDataFrame(listing, "file_id long, path string, header string, byte_size long, modified_at timestamp_ntz")
    found = history.summary_history(files, rows)
    assert found.rdd.getNumPartitions() == 60
    assert found.count() == 200
