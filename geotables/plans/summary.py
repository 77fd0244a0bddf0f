"""The entity summary and the time series behind it.

The summary answers: for every roster row, where is the entity and what are its
mean measured values?  Its shape is fixed by the semantics: aggregate the
measurements to one row per ID and pick one attribute row per ID *before*
joining, so the joins never multiply roster rows and a hot ID is combined
map-side inside the aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotables.functions.numbers import parse_number, parse_slash_date
from geotables.operators.files import lines_of, usable_files
from geotables.operators.positions import with_positions
from geotables.operators.relational import cast_measures, mean_by_key, one_per_key
from geotables.plans.sql import (
    MEANS_SQL,
    ONE_ATTRIBUTE_ROW_SQL,
    USABLE_FILES_SQL,
    num,
    slash_date,
)

MEASURES = ("value1", "value2")
SUMMARY_COLUMNS = ("workbook", "sheet_row", "id", "name", "lat", "long", "value1", "value2")


def attribute_per_id(attributes: DataFrame) -> DataFrame:
    """One (lat, long) pair per ID, both taken from the same attribute row."""
    return one_per_key(attributes.select("id", "lat", "long"), ["id"])


def means_per_id(lines: DataFrame) -> DataFrame:
    """Mean of the numeric value cells per exact-text ID (null ID is its own group)."""
    return mean_by_key(lines.select("id", *MEASURES), ["id"], MEASURES)


def summarise(roster: DataFrame, attrs: DataFrame, means: DataFrame) -> DataFrame:
    """Roster rows left-joined to one attribute row and to the means of their ID."""
    return (
        roster.select("workbook", "sheet_row", "id", "name")
        .join(attrs, "id", "left")
        .join(means, "id", "left")
        .select(*SUMMARY_COLUMNS)
    )


def entity_summary(roster: DataFrame, attributes: DataFrame, measurements: DataFrame) -> DataFrame:
    """One row per roster row (repeats and null IDs kept) with coordinates and mean values."""
    return summarise(roster, attribute_per_id(attributes), means_per_id(measurements))


def entity_summary_from_daily(
    roster: DataFrame, attributes: DataFrame, files: DataFrame, rows: DataFrame
) -> DataFrame:
    """The entity summary with means over the lines of the usable current daily files."""
    lines = lines_of(usable_files(files), rows)
    return summarise(roster, attribute_per_id(attributes), means_per_id(lines))


def mean_by_id(measurements: DataFrame) -> DataFrame:
    """Per distinct measurement ID: the means of value1 and value2."""
    return means_per_id(measurements).select("id", *MEASURES)


def sorted_means(measurements: DataFrame) -> DataFrame:
    """The per-ID means with each row's 0-based position by ID (nulls first, code-point order)."""
    ranked = with_positions(means_per_id(measurements), ["id"], name="position")
    return ranked.select("position", "id", *MEASURES)


def daily_entity_means(measurements: DataFrame) -> DataFrame:
    """Per (ID, day) the mean of each value and the number of lines counted.

    Lines with a null ID or a date that is not a real ``yyyy/M/d`` day are left out.
    """
    dated = measurements.select(
        "id", parse_slash_date("date").alias("day"), *MEASURES
    ).where(F.col("id").isNotNull() & F.col("day").isNotNull())
    return dated.groupBy("id", "day").agg(
        F.avg(parse_number("value1")).alias("value1"),
        F.avg(parse_number("value2")).alias("value2"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def cast_measurements(measurements: DataFrame) -> DataFrame:
    """Measurement values as doubles, with a count of non-numeric cells per line."""
    return cast_measures(measurements.select("line_no", *MEASURES), MEASURES).select(
        "line_no", "value1", "value2", "bad_cells"
    )


ENTITY_SUMMARY_SQL = f"""
SELECT r.workbook, r.sheet_row, r.id, r.name, a.lat, a.long, m.value1, m.value2
FROM roster r
LEFT JOIN ({ONE_ATTRIBUTE_ROW_SQL}) a ON r.id = a.id
LEFT JOIN ({MEANS_SQL}) m ON r.id = m.id
"""

ENTITY_SUMMARY_FROM_DAILY_SQL = f"""
WITH lines AS (
  SELECT d.* FROM daily_rows d JOIN ({USABLE_FILES_SQL}) u ON d.file_id = u.file_id
), m AS (
  SELECT id, avg({num('value1')}) AS value1, avg({num('value2')}) AS value2 FROM lines GROUP BY id
)
SELECT r.workbook, r.sheet_row, r.id, r.name, a.lat, a.long, m.value1, m.value2
FROM roster r
LEFT JOIN ({ONE_ATTRIBUTE_ROW_SQL}) a ON r.id = a.id
LEFT JOIN m ON r.id = m.id
"""

MEAN_BY_ID_SQL = MEANS_SQL

SORTED_MEANS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST) - 1 AS BIGINT) AS position, id, value1, value2
FROM ({MEANS_SQL}) m
"""

DAILY_ENTITY_MEANS_SQL = f"""
SELECT id, day, avg({num('value1')}) AS value1, avg({num('value2')}) AS value2, count(*) AS n_lines
FROM (SELECT *, {slash_date('date')} AS day FROM measurements) t
WHERE id IS NOT NULL AND day IS NOT NULL
GROUP BY id, day
"""

CAST_MEASUREMENTS_SQL = f"""
SELECT line_no, {num('value1')} AS value1, {num('value2')} AS value2,
  CAST((CASE WHEN value1 IS NOT NULL AND value1 <> '' AND {num('value1')} IS NULL THEN 1 ELSE 0 END)
     + (CASE WHEN value2 IS NOT NULL AND value2 <> '' AND {num('value2')} IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_cells
FROM measurements
"""

DEDUPE_BY_KEY_SQL = ONE_ATTRIBUTE_ROW_SQL

DISTINCT_KEYS_SQL = "SELECT DISTINCT id FROM roster"

HEAD_ROWS_SQL = """
SELECT line_no, date, id, value1, value2, lat, long FROM measurements ORDER BY line_no LIMIT 5
"""

UNION_ALL_SQL = """
SELECT 'measurements' AS origin, line_no, date, id, value1, value2, lat, long FROM measurements
UNION ALL
SELECT CAST(d.file_id AS VARCHAR) AS origin, d.line_no, d.date, d.id, d.value1, d.value2, d.lat, d.long
FROM daily_rows d JOIN daily_files f ON d.file_id = f.file_id
WHERE f.header = 'DATE,ID,VALUE1,VALUE2,LAT,LONG'
"""

LEFT_ENRICH_SQL = """
SELECT m.line_no, m.id, m.lat, m.long, a.lat AS lat_right, a.long AS long_right
FROM measurements m LEFT JOIN attributes a ON m.id = a.id
"""

LEFT_JOIN_MAPPED_KEYS_SQL = """
SELECT r.edge_no, r.source_id, a.lat, a.long
FROM relations r LEFT JOIN attributes a ON CAST(r.source_id AS VARCHAR) = a.id
"""

WITH_LITERAL_SQL = """
SELECT line_no, date, id, value1, value2, lat, long, 'ああああ' AS "テスト" FROM measurements
"""

ENRICH_SEVERAL_TABLES_SQL = f"""
SELECT m.line_no, m.date, m.id, m.value1, m.value2, m.lat, m.long, a.lat AS lat_right, a.long AS long_right,
  v.value1 AS value1_right, v.value2 AS value2_right
FROM measurements m LEFT JOIN ({ONE_ATTRIBUTE_ROW_SQL}) a ON m.id = a.id LEFT JOIN ({MEANS_SQL}) v ON m.id = v.id
"""
