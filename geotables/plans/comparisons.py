"""Checks of the daily files: strict numbers, changes between deliveries, agreement with the measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotables.functions.numbers import is_bad_cell, parse_number, parse_slash_date
from geotables.operators.files import lines_of, usable_files
from geotables.operators.relational import cast_measures
from geotables.operators.skew import dealt_by
from geotables.plans.sql import USABLE_FILES_SQL, bad_cell, num, slash_date
from geotables.tables import CELL_COLUMNS

VALUES = ("value1", "value2")


def rejected_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Usable files with a value that is not a number: path, number of such lines, and the first of them."""
    bad = lines_of(usable_files(files), rows).where(is_bad_cell("value1") | is_bad_cell("value2"))
    first = F.min(F.struct("line_no", *VALUES))
    found = bad.groupBy("file_id", "path").agg(F.count(F.lit(1)).alias("bad_lines"), first.alias("_first"))
    return found.select("file_id", "path", "bad_lines", "_first.*")


def strict_daily_values(files: DataFrame, rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Lines with values as doubles, of all usable files but the ``rejected`` ones."""
    accepted = usable_files(files).join(rejected.select("file_id"), "file_id", "left_anti")
    lines = lines_of(accepted, rows).select("file_id", "line_no", "date", "id", *VALUES)
    return cast_measures(lines, VALUES, flag_column=None)


def redelivery_changes(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per later version of a path: contents whose number of lines differs from the version before.

    Equal lines of a file are counted first; each count then stands for its own version
    and for the one that follows.  Null cells equal null only.
    """
    order = Window.partitionBy("path").orderBy("modified_at", "file_id")
    versions = files.select(
        "file_id", "path", F.lag("file_id").over(order).alias("earlier"), F.lead("file_id").over(order).alias("later")
    ).where("earlier is not null or later is not null")
    counts = rows.join(versions, "file_id").groupBy("file_id", "path", "earlier", "later", *CELL_COLUMNS).count()

    def side(version: str, previous: str, before: Column, after: Column) -> Column:
        return F.struct(
            F.col(version).alias("version"), F.col(previous).alias("previous_file_id"),
            before.alias("before"), after.alias("after"),
        )

    none, some = F.lit(0).cast("long"), F.col("count")
    sides = F.array(side("file_id", "earlier", none, some), side("later", "file_id", some, none))
    both = counts.select("path", *CELL_COLUMNS, F.explode(sides).alias("s")).select("path", *CELL_COLUMNS, "s.*")
    return (
        both.where("version is not null and previous_file_id is not null")
        .groupBy(F.col("version").alias("file_id"), "previous_file_id", "path", *CELL_COLUMNS)
        .agg(F.sum("before").alias("n_before"), F.sum("after").alias("n_after"))
        .where("n_before <> n_after")
    )


def measurement_daily_reconciliation(measurements: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per entity and day: lines in the measurements and in usable daily files, and whether their values agree.

    Lines are dealt out by entity and day, so that a busy entity or day is never gathered in one task.
    """

    def dated(lines: DataFrame, measured: int) -> DataFrame:
        values = [parse_number(c).alias(c) for c in VALUES]
        sides = [F.lit(measured).alias("measured"), F.lit(1 - measured).alias("daily")]
        return lines.select("id", parse_slash_date("date").alias("day"), *values, *sides)

    lines = dated(measurements, 1).unionByName(dated(lines_of(usable_files(files), rows), 0))
    known = lines.where("id is not null and day is not null")
    pairs = dealt_by(known, ["id", "day"], measurements.count() + rows.count()).groupBy("id", "day", *VALUES).agg(
        F.sum("measured").alias("measured"), F.sum("daily").alias("daily")
    )
    days = pairs.groupBy("id", "day").agg(
        F.sum("measured").alias("n_measurements"), F.sum("daily").alias("n_daily"),
        F.every((F.col("measured") > 0) == (F.col("daily") > 0)).alias("_same"),
    )
    status = (
        F.when(F.col("n_daily") == 0, "only_measurements").when(F.col("n_measurements") == 0, "only_daily")
        .when(F.col("_same"), "same").otherwise("different")
    )
    return days.select("id", "day", "n_measurements", "n_daily", status.alias("status"))


STRICT_DAILY_VALUES_SQL = f"""
WITH l AS (SELECT d.* FROM daily_rows d JOIN ({USABLE_FILES_SQL}) u ON d.file_id = u.file_id)
SELECT file_id, line_no, date, id, {num('value1')} AS value1, {num('value2')} AS value2 FROM l
WHERE file_id NOT IN (SELECT file_id FROM l WHERE {bad_cell('value1')} OR {bad_cell('value2')})
"""

REDELIVERY_CHANGES_SQL = """
WITH v AS (
  SELECT file_id, path, lag(file_id) OVER (PARTITION BY path ORDER BY modified_at, file_id) AS previous_file_id
  FROM daily_files
), l AS (
  SELECT v.*, r.date, r.id, r.value1, r.value2, r.lat, r.long, 0 AS b, 1 AS a
  FROM v JOIN daily_rows r ON r.file_id = v.file_id
  UNION ALL
  SELECT v.*, r.date, r.id, r.value1, r.value2, r.lat, r.long, 1, 0
  FROM v JOIN daily_rows r ON r.file_id = v.previous_file_id
)
SELECT file_id, previous_file_id, path, date, id, value1, value2, lat, long,
  CAST(sum(b) AS BIGINT) AS n_before, CAST(sum(a) AS BIGINT) AS n_after
FROM l WHERE previous_file_id IS NOT NULL
GROUP BY ALL HAVING sum(b) <> sum(a)
"""

MEASUREMENT_DAILY_RECONCILIATION_SQL = f"""
WITH l AS (
  SELECT id, {slash_date('date')} AS day, {num('value1')} AS v1, {num('value2')} AS v2, true AS m FROM measurements
  UNION ALL
  SELECT id, {slash_date('date')}, {num('value1')}, {num('value2')}, false
  FROM daily_rows WHERE file_id IN (SELECT file_id FROM ({USABLE_FILES_SQL}))
), g AS (
  SELECT id, day, count(*) FILTER (m) AS n_measurements, count(*) FILTER (NOT m) AS n_daily,
    list_sort(list(DISTINCT (v1, v2)) FILTER (m)) AS ms, list_sort(list(DISTINCT (v1, v2)) FILTER (NOT m)) AS ds
  FROM l WHERE id IS NOT NULL AND day IS NOT NULL GROUP BY id, day
)
SELECT id, day, n_measurements, n_daily,
  CASE WHEN n_daily = 0 THEN 'only_measurements' WHEN n_measurements = 0 THEN 'only_daily'
       WHEN ms IS NOT DISTINCT FROM ds THEN 'same' ELSE 'different' END AS status
FROM g
"""
