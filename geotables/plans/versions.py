"""The relation map published anew after every month, with its newest versions kept.

A version shows all relations observed up to the end of its month, styled from those alone.
One publishing run stores each relation once, by month, and per version only a small table
with the style of every type; a version is those styles on the months up to its own.

Layout under the output folder::

    edges/<run>/month=<day>/      relations observed in the month
    styles/<run>/version=<day>/   order, colour and strength range of each type
    published/<day>.<run>         an empty file; a version exists while this does
    readers/<day>.<run>.<id>      an empty file while somebody reads the version

A version is published by creating its one empty file, so it is there whole or not at all.
To clear a version, that file goes first, and its styles follow unless a reader has
registered.  A reader registers first and then looks whether the version is still
published, so either the reader finds it gone or its files stay.

A run clears only what it has stored itself.  Files of earlier runs that no kept version
needs are named by :func:`unneeded_folders`, for the owner of the storage to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotables.functions.numbers import parse_slash_date
from geotables.functions.styling import minmax_weight, palette_color
from geotables.operators.positions import attach_categories, with_group_positions
from geotables.plans.layers import LINE_COLUMNS
from geotables.plans.sql import palette, slash_date
from geotables.session import join_path, reliable_checkpoint
from geotables.sinks.products import new_run_id

KEPT_VERSIONS = 3


def _folder(spark: SparkSession, *parts: str):
    """Hadoop path and file system of a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(join_path(*parts))
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, *parts: str) -> list[str]:
    path, fs = _folder(spark, *parts)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def _create(spark: SparkSession, *parts: str) -> None:
    path, fs = _folder(spark, *parts)
    if not fs.createNewFile(path):
        raise FileExistsError(path.toString())


def _delete(spark: SparkSession, *parts: str) -> None:
    path, fs = _folder(spark, *parts)
    fs.delete(path, True)


def published_versions(spark: SparkSession, out: str) -> dict[str, str]:
    """The published versions, oldest first: first day of the month and the run that stored it."""
    return dict(name.split(".", 1) for name in _names(spark, out, "published"))


def version_styles(dated: DataFrame, after: str = "") -> DataFrame:
    """Style of every type in each version: ``version, type, color, lo, hi``.

    ``dated`` holds relations with their ``month``; versions up to ``after`` are left out.
    Types are summed up per month first, so only those sums are repeated for each version.
    """
    monthly = reliable_checkpoint(
        dated.groupBy("month", "type").agg(
            F.min("edge_no").alias("first"), F.min("relation").alias("lo"), F.max("relation").alias("hi")
        )
    )
    months = [r["month"] for r in monthly.select("month").distinct().orderBy("month").collect()]
    months = F.array(*[F.lit(m) for m in months if m > after]).cast("array<string>")
    shown = monthly.withColumn("version", F.explode(F.filter(months, lambda m: m >= F.col("month"))))
    types = shown.groupBy("version", "type").agg(F.min("first").alias("first"))
    ranked = with_group_positions(types, ["version"], ["first"], "rank")
    ranges = shown.groupBy("version").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return ranked.join(ranges, "version").select("version", "type", palette_color("rank").alias("color"), "lo", "hi")


def publish_months(
    spark: SparkSession, relations: DataFrame, dates: DataFrame, out: str, keep: int = KEPT_VERSIONS
) -> list[str]:
    """Publish a version for each month after the newest published one; returns their days.

    Relations without a real day of observation are left out.  After each version, those
    before the newest ``keep`` are cleared.  Without a new month nothing changes.
    """
    month = F.trunc(parse_slash_date("observed_on"), "month").cast("string")
    observed = dates.select("edge_no", month.alias("month")).where("month is not null")
    newest = max(published_versions(spark, out), default="")
    if not observed.where(F.col("month") > newest).take(1):
        return []
    run = new_run_id()
    edges = join_path(out, "edges", run)
    dated = relations.select(*LINE_COLUMNS).join(observed, "edge_no")
    dated.hint("rebalance", "month").write.partitionBy("month").parquet(edges)
    stored = spark.read.parquet(edges).withColumn("month", F.col("month").cast("string"))
    version_styles(stored, newest).write.partitionBy("version").parquet(join_path(out, "styles", run))
    new = [name.split("=")[1] for name in _names(spark, out, "styles", run) if name.startswith("version=")]
    for version in new:
        _create(spark, out, "published", f"{version}.{run}")
        _clear(spark, out, run, keep)
    return new


def _clear(spark: SparkSession, out: str, run: str, keep: int) -> None:
    """Clear the run's own versions that are not among the newest, but for those that are being read."""
    versions = published_versions(spark, out)
    for version in sorted(versions)[:-keep]:
        if versions[version] == run:
            _delete(spark, out, "published", f"{version}.{run}")
    published = published_versions(spark, out)
    read = {name.rsplit(".", 1)[0] for name in _names(spark, out, "readers")}
    for name in _names(spark, out, "styles", run):
        version = name.partition("=")[2]
        if version and version < min(published) and f"{version}.{run}" not in read:
            _delete(spark, out, "styles", run, name)


def unneeded_folders(spark: SparkSession, out: str, keep: int = KEPT_VERSIONS) -> list[str]:
    """Stored folders that neither the newest ``keep`` versions nor a reader needs."""
    versions = published_versions(spark, out)
    needed = {f"{v}.{versions[v]}" for v in sorted(versions)[-keep:]}
    needed |= {name.rsplit(".", 1)[0] for name in _names(spark, out, "readers")}
    runs = {name.split(".", 1)[1] for name in needed}
    found = [join_path(out, "edges", run) for run in _names(spark, out, "edges") if run not in runs]
    for run in _names(spark, out, "styles"):
        if run not in runs:
            found.append(join_path(out, "styles", run))
            continue
        for name in _names(spark, out, "styles", run):
            if name.startswith("version=") and f"{name[8:]}.{run}" not in needed:
                found.append(join_path(out, "styles", run, name))
    return found


def _lines(spark: SparkSession, out: str, version: str, run: str) -> DataFrame:
    edges = spark.read.parquet(join_path(out, "edges", run)).where(F.col("month") <= F.lit(version))
    styles = spark.read.parquet(join_path(out, "styles", run, f"version={version}"))
    styled = attach_categories(edges, styles, "type", ["color", "lo", "hi"])
    return styled.select(
        F.lit(version).cast("date").alias("version"), "edge_no", F.col("type").alias("layer"), "color",
        minmax_weight("relation", F.col("lo"), F.col("hi")).alias("weight"),
        "source_lat", "source_long", "target_lat", "target_long",
    )


@contextmanager
def open_version(spark: SparkSession, out: str, version: str) -> Iterator[DataFrame]:
    """The styled lines of one version; its files stay until the block ends, whatever is published meanwhile."""
    run = published_versions(spark, out).get(version)
    name = f"{version}.{run}.{uuid.uuid4().hex}"
    if run:
        _create(spark, out, "readers", name)
    try:
        if not run or published_versions(spark, out).get(version) != run:
            raise FileNotFoundError(f"version {version} is not published under {out}")
        yield _lines(spark, out, version, run)
    finally:
        if run:
            _delete(spark, out, "readers", name)


def kept_lines(spark: SparkSession, out: str) -> DataFrame | None:
    """The styled lines of all published versions, or None without any; for use while nobody publishes."""
    found = None
    for version, run in published_versions(spark, out).items():
        lines = _lines(spark, out, version, run)
        found = lines if found is None else found.unionByName(lines)
    return found


# ---------------------------------------------------------------- reference SQL

MAP_VERSIONS_SQL = f"""
WITH dated AS (
  SELECT r.edge_no, r.type, r.relation, CAST(date_trunc('month', {slash_date('d.observed_on')}) AS DATE) AS month
  FROM relations r JOIN relation_dates d ON r.edge_no = d.edge_no
),
shown AS (
  SELECT v.month AS version, e.*
  FROM (SELECT DISTINCT month FROM dated WHERE month IS NOT NULL ORDER BY month DESC LIMIT {KEPT_VERSIONS}) v
  JOIN dated e ON e.month <= v.month
),
ranked AS (
  SELECT version, type, row_number() OVER (PARTITION BY version ORDER BY min(edge_no)) - 1 AS rank
  FROM shown GROUP BY version, type
),
ranges AS (SELECT version, min(relation) AS lo, max(relation) AS hi FROM shown GROUP BY version)
SELECT s.version, s.edge_no, s.type AS layer, {palette('k.rank')} AS color,
  CASE WHEN s.relation IS NULL THEN NULL WHEN hi = lo THEN 1.0
       ELSE CAST(s.relation - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) * 10.0 + 1.0 END AS weight
FROM shown s JOIN ranges g ON s.version = g.version
JOIN ranked k ON s.version = k.version AND s.type IS NOT DISTINCT FROM k.type
"""
