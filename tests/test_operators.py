"""Operators against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from geotables import tables as T
from geotables.operators import files as daily
from geotables.operators import graph
from geotables.operators.graph import connected_components
from geotables.operators.positions import categories_first_seen, with_positions
from geotables.operators.relational import cast_strictly, enrich, left_join_mapped_keys, one_per_key
from geotables.operators.sketches import approx_distinct_per_group, approx_quantiles_per_group


def test_positions_are_dense_and_follow_the_order(spark):
    rng = random.Random(7)
    keys = rng.sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(k, f"r{k}") for k in keys], "k long, v string")
    got = with_positions(df, ["k"], num_partitions=13).select("k", "position").collect()
    expected = {k: i for i, k in enumerate(sorted(keys))}
    assert {r["k"]: r["position"] for r in got} == expected


def test_positions_on_text_put_null_first_in_code_point_order(spark):
    ids = [None, "10", "2", " 7", "1", "007", "髙", "A", "a"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["position"] for r in with_positions(df, ["id"], num_partitions=3).collect()}
    order = [None] + sorted(i for i in ids if i is not None)
    assert got == {k: i for i, k in enumerate(order)}


def test_categories_rank_by_first_appearance_with_null_as_one(spark):
    rows = [(5, "B"), (1, "A"), (9, None), (2, "B"), (3, "a"), (7, None), (4, "A -> B")]
    df = spark.createDataFrame(rows, "edge_no long, type string")
    got = {r["type"]: (r["first_edge_no"], r["category_index"])
           for r in categories_first_seen(df, "type", "edge_no", first_name="first_edge_no").collect()}
    assert got == {"A": (1, 0), "B": (2, 1), "a": (3, 2), "A -> B": (4, 3), None: (7, 4)}


def test_one_per_key_keeps_a_whole_row_and_is_stable(spark):
    rows = [("7", "35.1", "139.1"), ("7", "36.0", "140.0"), ("7", None, "1"), (None, "1", "2"), (None, "3", "4"), ("8", "1", "1")]
    df = spark.createDataFrame(rows, "id string, lat string, long string")
    first = {r["id"]: (r["lat"], r["long"]) for r in one_per_key(df, ["id"]).collect()}
    again = {r["id"]: (r["lat"], r["long"]) for r in one_per_key(df.repartition(5), ["id"]).collect()}
    assert first == again
    assert len(first) == 3
    for k, pair in first.items():
        assert (k, *pair) in rows


def test_enrich_suffixes_clashing_right_columns(spark):
    left = spark.createDataFrame([(1, "7", "a"), (2, None, "b"), (3, "8", "c")], "line_no long, id string, lat string")
    right = spark.createDataFrame([("7", "x"), ("7", "y"), (None, "z")], "id string, lat string")
    got = sorted(tuple(r) for r in enrich(left, right, ["id"]).select("line_no", "id", "lat", "lat_right").collect())
    assert got == [(1, "7", "a", "x"), (1, "7", "a", "y"), (2, None, "b", None), (3, "8", "c", None)]


def test_mapped_keys_match_the_decimal_spelling_only(spark):
    left = spark.createDataFrame([(1, 7), (2, 8)], "edge_no long, source_id long")
    right = spark.createDataFrame([("7", "a"), (" 7 ", "b"), ("007", "c")], "id string, lat string")
    got = sorted(tuple(r) for r in left_join_mapped_keys(left, right, ["source_id"], ["id"], ["lat"]).collect())
    assert got == [(1, 7, "a"), (2, 8, None)]


def _listing(rows):
    return [(fid, path, header, size, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)) for fid, path, header, size, h in rows]


LISTING_SCHEMA = "file_id long, path string, header string, byte_size long, modified_at timestamp_ntz"


def test_upsert_does_not_depend_on_the_order_of_versions(spark):
    rows = _listing([
        (1, "a.csv", "H", 10, 1), (2, "a.csv", "H", 11, 3), (3, "a.csv", "H", 12, 3),
        (4, "b.csv", "H", 10, 2), (5, "b.csv", None, 0, 1),
    ])
    empty = spark.createDataFrame([], LISTING_SCHEMA)
    once, _ = daily.upsert_versions(empty, spark.createDataFrame(rows, LISTING_SCHEMA))
    expected = sorted((r["path"], r["file_id"]) for r in once.collect())
    assert expected == [("a.csv", 3), ("b.csv", 4)]
    for seed in range(3):
        order = rows[:]
        random.Random(seed).shuffle(order)
        state = empty
        for r in order:
            state, _ = daily.upsert_versions(state, spark.createDataFrame([r], LISTING_SCHEMA))
        assert sorted((r["path"], r["file_id"]) for r in state.collect()) == expected


def test_a_large_roster_is_never_shuffled_by_its_blocks(spark, monkeypatch):
    monkeypatch.setattr(daily, "KEY_BYTES_AT_ONCE", 150)
    root = data_dir("sf0.001")
    usable = daily.usable_files(T.daily_files(spark, root))
    aligned = daily.align_to_roster(usable, T.daily_rows(spark, root), daily.roster_ids(T.roster(spark, root)), block=7)
    plan = aligned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("array_except") > 1
    by_block = [line for line in plan.splitlines() if "Join [_block" in line]
    assert len(by_block) > 1 and all("BroadcastHashJoin" in line for line in by_block)


@pytest.mark.parametrize("block, at_once", [(4096, 64 << 20), (7, 64 << 20), (7, 150)])
def test_alignment_equals_a_loop_over_files(spark, monkeypatch, block, at_once):
    monkeypatch.setattr(daily, "KEY_BYTES_AT_ONCE", at_once)
    root = data_dir("sf0.001")
    files, rows, roster = T.daily_files(spark, root), T.daily_rows(spark, root), T.roster(spark, root)
    usable = daily.usable_files(files)
    ids = daily.roster_ids(roster)
    got = sorted(
        (r["file_id"], r["id"], r["line_no"] if r["line_no"] is not None else -1)
        for r in daily.align_to_roster(usable, rows, ids, block=block).collect()
    )
    id_list = [r["id"] for r in ids.collect()]
    expected = []
    by_file = {}
    for r in rows.select("file_id", "id", "line_no").collect():
        by_file.setdefault(r["file_id"], []).append(r)
    for f in usable.select("file_id").collect():
        lines = by_file.get(f["file_id"], [])
        for i in id_list:
            hits = [line for line in lines if line["id"] == i]
            if hits:
                expected += [(f["file_id"], i, line["line_no"]) for line in hits]
            else:
                expected.append((f["file_id"], i, -1))
    assert got == sorted(expected)


@pytest.mark.parametrize("edges_at_once", [250_000, 10])  # settled in one task, and by star operations
def test_components_equal_union_find(spark, monkeypatch, edges_at_once):
    monkeypatch.setattr(graph, "EDGES_AT_ONCE", edges_at_once)
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    edges += [(100 + i, 101 + i) for i in range(30)]  # a long path
    edges += [(7, 7), (None, 5), (300, None)]
    df = spark.createDataFrame(edges, "source_id long, target_id long")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        for v in (a, b):
            if v is not None:
                find(v)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    expected = {v: min(u for u in parent if find(u) == find(v)) for v in parent}
    got = {r["entity_id"]: r["component_id"] for r in connected_components(df).collect()}
    assert got == expected


def test_sketches_stay_within_their_error_bounds(spark):
    root = data_dir("odd")
    rows = T.daily_rows(spark, root)
    approx = {r["file_id"]: r["approx_ids"] for r in approx_distinct_per_group(rows, ["file_id"], "id").collect()}
    exact = {r["file_id"]: r["n"] for r in rows.groupBy("file_id").agg(F.count_distinct("id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n + 1

    m = T.measurements(spark, root)
    q = approx_quantiles_per_group(m, ["id"], "value1").collect()
    from geotables.functions.numbers import parse_number

    values = {}
    for r in m.select("id", parse_number("value1").alias("v")).where("id is not null and v is not null").collect():
        values.setdefault(r["id"], []).append(r["v"])
    assert {r["id"] for r in q} == set(values)
    for r in q:
        vs = sorted(values[r["id"]])
        n = len(vs)
        assert r["n_values"] == n
        for p, qq in ((r["p50"], 0.5), (r["p90"], 0.9)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == p]
            assert ranks and min(abs(k - qq * n) for k in ranks) <= 0.01 * n + 1


def test_salted_join_equals_the_plain_join_with_a_hot_key(spark):
    from geotables.operators.skew import hot_keys, salted_join

    # Made-up rows: key "7" holds most of the large side, null keys are common too.
    large = [(i, "7" if i % 3 else ("8" if i % 2 else None), f"v{i}") for i in range(3000)]
    large += [(5000 + i, str(i % 50), "x") for i in range(500)]
    small = [("7", "a"), ("7", "b"), ("8", "c"), ("9", "d"), (None, "e"), ("3", "f")]
    L = spark.createDataFrame(large, "n long, k string, v string")
    R = spark.createDataFrame(small, "k string, w string")
    assert {r["k"] for r in hot_keys(L, ["k"], 16).collect()} == {"7", "8"}
    for how in ("left", "inner"):
        got = sorted(map(tuple, salted_join(L, R, ["k"], how, parts=7).select("n", "k", "v", "w").collect()), key=repr)
        exp = sorted(map(tuple, L.join(R, ["k"], how).select("n", "k", "v", "w").collect()), key=repr)
        assert got == exp


def test_duplicate_content_ignores_line_numbering_gaps(spark):
    schema = "file_id long, line_no long, date string, id string, value1 string, value2 string, lat string, long string"
    # Made-up files: 1 and 2 hold the same lines (2 with gaps in its numbering), 3 differs in one null cell.
    body = [("2024/1/1", "7", "1", "2", None, "x"), ("2024/1/1", "8", "", " 3", "y", None)]
    rows = [(1, 2 + i, *c) for i, c in enumerate(body)]
    rows += [(2, 10 + 5 * i, *c) for i, c in enumerate(body)]
    rows += [(3, 2, *body[0]), (3, 3, "2024/1/1", "8", "", " 3", "y", "")]
    df = spark.createDataFrame(rows, schema)
    ranks = {(r["file_id"], r["line_no"]): r["_rank"] for r in daily.line_ranks(df).collect()}
    assert ranks[(2, 10)] == 0 and ranks[(2, 15)] == 1 and ranks[(1, 3)] == 1
    prints = {r["file_id"]: (r["n_lines"], r["fp1"], r["fp2"]) for r in daily.content_fingerprints(df).collect()}
    assert prints[1] == prints[2]
    assert prints[1] != prints[3]


def test_strict_cast_raises_on_other_text(spark):
    good = spark.createDataFrame([(" 1.5 ",), ("2e3",), ("",), (None,)], "v string")
    assert [r["v"] for r in cast_strictly(good, ["v"]).collect()] == [1.5, 2000.0, None, None]
    with pytest.raises(Exception, match="not a number in v: 12,5"):
        cast_strictly(good.unionByName(spark.createDataFrame([("12,5",)], "v string")), ["v"]).collect()
