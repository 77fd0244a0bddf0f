"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import math

from geotables.functions.geometry import line_bbox, line_centroid, web_mercator_xy
from geotables.functions.numbers import is_bad_cell, parse_number, parse_slash_date


def test_numbers_follow_the_ascii_decimal_rule(spark):
    cells = [
        ("1", 1.0, False), (" 7 ", 7.0, False), ("-1.5", -1.5, False), ("2e3", 2000.0, False),
        ("+.5", 0.5, False), ("1.", 1.0, False), ("", None, False), (None, None, False),
        ("abc", None, True), ("N/A", None, True), ("１２０", None, True), ("12,5", None, True),
        ("　", None, True), ("1d", None, True), ("1e", None, True), ("\t1", None, True),
        ("1\n", None, True), ("0x10", None, True),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cells], "c string")
    got = df.select("c", parse_number("c").alias("n"), is_bad_cell("c").alias("bad")).collect()
    by_cell = {r["c"]: (r["n"], r["bad"]) for r in got}
    for cell, number, bad in cells:
        assert by_cell[cell] == (number, bad), cell


def test_slash_dates_need_a_real_calendar_day(spark):
    cells = {
        "2024/1/5": "2024-01-05", "2024/02/29": "2024-02-29", "2023/2/29": None, "2024/2/30": None,
        "2024-01-05": None, "2024/001/5": None, "24/1/5": None, "2024/13/1": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cells], "c string")
    got = {r["c"]: (r["d"].isoformat() if r["d"] else None) for r in df.select("c", parse_slash_date("c").alias("d")).collect()}
    assert got == cells


def test_web_mercator_matches_the_formula(spark):
    df = spark.createDataFrame([(139.7671784, 35.6814279), (0.0, 90.0), (10.0, None)], "lon double, lat double")
    x, y = web_mercator_xy("lon", "lat")
    rows = df.select(x.alias("x"), y.alias("y")).collect()
    assert abs(rows[0]["x"] - 15558811.129) < 1e-3
    assert abs(rows[0]["y"] - 4256874.419) < 1e-3
    assert rows[1]["x"] is None and rows[1]["y"] is None
    assert rows[2]["x"] is None


def test_line_centroid_and_bbox_null_the_whole_line(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 6.0), (1.0, 1.0, 1.0, 1.0), (1.0, None, 3.0, 4.0)], "a double, b double, c double, d double")
    cx, cy = line_centroid("a", "b", "c", "d")
    b = line_bbox("a", "b", "c", "d")
    rows = df.select(cx, cy, *b).collect()
    assert tuple(rows[0]) == (2.0, 4.0, 1.0, 2.0, 3.0, 6.0)
    assert tuple(rows[1]) == (1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
    assert all(v is None for v in rows[2])
    assert not math.isnan(rows[0][0])


def _python_number(cell):
    import re

    if cell is None:
        return None
    t = cell.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t, flags=re.ASCII):
        return float(t)
    return None


def test_number_rule_matches_a_plain_python_version(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789+-.eE ,") + ["１", "　", "\t", "a", "d"])
    cells = st.lists(st.one_of(st.none(), st.text(alphabet, max_size=8)), min_size=1, max_size=60)

    @settings(max_examples=15, deadline=None)
    @given(cells)
    def check(values):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
        got = {r["i"]: r["n"] for r in df.select("i", parse_number("c").alias("n")).collect()}
        for i, v in enumerate(values):
            assert got[i] == _python_number(v), repr(v)

    check()
