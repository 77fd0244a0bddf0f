"""Monthly versions of the relation map: kept, cleared, read and published again."""

from __future__ import annotations

import pytest

from geotables.plans import versions

EDGE = "edge_no long, type string, relation long, source_lat double, source_long double, target_lat double, target_long double"


def _tables(spark, months):
    edges = [(n, "AB"[n % 2], n, 1.0, 2.0, 3.0, 4.0) for n in range(2 * months)]
    days = [(n, f"2024/{n // 2 + 1}/5") for n in range(2 * months)]
    return spark.createDataFrame(edges, EDGE), spark.createDataFrame(days, "edge_no long, observed_on string")


def _lines(spark, out):
    return sorted(map(tuple, versions.kept_lines(spark, out).collect()))


def test_newest_versions_stay_and_publishing_again_changes_nothing(spark, workdir):
    new = versions.publish_months(spark, *_tables(spark, 5), workdir)
    assert len(new) == 5 and list(versions.published_versions(spark, workdir)) == new[-3:]
    assert versions.unneeded_folders(spark, workdir) == []
    before = _lines(spark, workdir)
    assert len(before) == 6 + 8 + 10
    assert versions.publish_months(spark, *_tables(spark, 5), workdir) == []
    assert _lines(spark, workdir) == before


def test_a_later_run_adds_its_months_and_names_what_earlier_runs_left(spark, workdir):
    versions.publish_months(spark, *_tables(spark, 2), workdir, keep=1)
    assert versions.unneeded_folders(spark, workdir, keep=1) == []
    assert versions.publish_months(spark, *_tables(spark, 3), workdir, keep=1) == ["2024-03-01"]
    left = versions.unneeded_folders(spark, workdir, keep=1)
    assert [p.split("/")[-2] for p in left] == ["edges", "styles"]
    with versions.open_version(spark, workdir, "2024-03-01") as lines:
        assert lines.count() == 6


def test_a_version_stays_while_it_is_read(spark, workdir, monkeypatch):
    create, opened = versions._create, []

    def read_the_first(spark, *parts):
        create(spark, *parts)
        if parts[1] == "published" and not opened:
            reader = versions.open_version(spark, workdir, "2024-01-01")
            opened.extend([reader, reader.__enter__()])

    monkeypatch.setattr(versions, "_create", read_the_first)
    versions.publish_months(spark, *_tables(spark, 4), workdir, keep=1)
    reader, lines = opened
    assert list(versions.published_versions(spark, workdir)) == ["2024-04-01"]
    assert lines.count() == 2 and {r["color"] for r in lines.collect()} == {"#1f77b4", "#ff7f0e"}
    assert versions.unneeded_folders(spark, workdir, keep=1) == []
    reader.__exit__(None, None, None)
    assert [p.split("/")[-1] for p in versions.unneeded_folders(spark, workdir, keep=1)] == ["version=2024-01-01"]
    with pytest.raises(FileNotFoundError):
        versions.open_version(spark, workdir, "2024-01-01").__enter__()
