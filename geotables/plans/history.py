"""What was known on a given day: values beside relations, and the means of past days."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotables.functions.numbers import parse_number, parse_slash_date
from geotables.operators.exact_means import exact_ratio, whole_numbers
from geotables.operators.relational import enrich
from geotables.operators.skew import dealt_by
from geotables.plans.sql import num, slash_date
from geotables.session import reliable_checkpoint
from geotables.tables import EXPECTED_DAILY_HEADER

SPELL = "array<struct<as_of: date, n_files: bigint, n_lines: bigint, value1: double, value2: double>>"


def latest_values(asked: DataFrame, measurements: DataFrame) -> DataFrame:
    """For each (``id``, ``day``) of ``asked``, the latest day up to it with a value1, and that day's mean.

    Questions are made distinct first, so an entity never has more rows here than days.
    """
    known = measurements.select("id", parse_slash_date("date").alias("day"), parse_number("value1").alias("value"))
    known = known.dropna().groupBy("id", "day").agg(F.avg("value").alias("value"))
    asked = asked.select("id", "day").dropna().distinct()
    days = known.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    found = F.when(F.col("value").isNotNull(), F.struct(F.col("day").alias("source_day"), "value"))
    # On one day the value comes before the question.
    before = Window.partitionBy("id").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = days.withColumn("found", F.last(found, ignorenulls=True).over(before)).where("asked and found is not null")
    return answered.select("id", "day", F.col("found.source_day").alias("known_on"), F.col("found.value").alias("value"))


def relation_values_at_date(relations: DataFrame, dates: DataFrame, measurements: DataFrame) -> DataFrame:
    """Every relation with the latest value of both its ends that was known on the day it was observed."""
    observed = dates.select("edge_no", parse_slash_date("observed_on").alias("day"))
    edges = relations.select("edge_no", *[F.col(f"{end}_id").cast("string") for end in ("source", "target")]).join(observed, "edge_no", "left")
    asked = edges.select("day", F.explode(F.array("source_id", "target_id")).alias("id"))
    values = reliable_checkpoint(latest_values(asked, measurements))
    for end in ("source", "target"):
        own = values.select(F.col("id").alias(f"{end}_id"), "day", F.col("known_on").alias(f"{end}_day"), F.col("value").alias(f"{end}_value1"))
        edges = enrich(edges, own, [f"{end}_id", "day"])
    return edges.select("edge_no", F.col("day").alias("observed_on"), "source_day", "source_value1", "target_day", "target_value1")


def standing_files(files: DataFrame) -> DataFrame:
    """``file_id, since, until``: the days on whose evening a usable file was its path's current version.

    ``until`` is the first day on which it no longer was; null if it still is.
    """
    evening = F.max_by(F.struct("file_id", "header"), F.struct("modified_at", "file_id")).alias("file")
    daily = files.groupBy("path", F.to_date("modified_at").alias("since")).agg(evening)
    until = F.lead("since").over(Window.partitionBy("path").orderBy("since"))
    return daily.withColumn("until", until).where(F.col("file.header") == EXPECTED_DAILY_HEADER).select("file.file_id", "since", "until")


def _running_means(changes: pa.Array) -> pa.Array:
    """Each entity's changes, ordered by day, as its state on every day with a change of files."""
    histories = []
    for own in changes.to_pylist():
        least = min((c["power"] for c in own if c["power"] is not None), default=0)
        totals, numbers, files, lines, states = [0, 0], [0, 0], 0, 0, {}
        for i, c in enumerate(own):
            if c["power"] is not None:
                totals[c["which"]] += int(c["total"]) << (c["power"] - least)
                numbers[c["which"]] += c["n"]
            elif c["which"] == 2:
                files, lines = files + c["files"], lines + c["lines"]
            if i + 1 == len(own) or own[i + 1]["day"] != c["day"]:
                means = [exact_ratio(t, least, n) if n else None for t, n in zip(totals, numbers)]
                states[c["day"]] = {"as_of": c["day"], "n_files": files, "n_lines": lines, "value1": means[0], "value2": means[1]}
        histories.append(list(states.values()))
    state = pa.struct({"as_of": pa.date32(), "n_files": pa.int64(), "n_lines": pa.int64(), "value1": pa.float64(), "value2": pa.float64()})
    return pa.array(histories, pa.list_(state))


def summary_history(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Means per entity at the end of every day on which the files that hold it changed.

    A file adds its sums on the day it arrives and takes them back on the day it is
    replaced.  The sums are exact whole numbers, so nothing of a replaced file stays behind.
    They meet per entity only after being added up per day.
    """
    lines = rows.where("id is not null").join(standing_files(files), "file_id")
    keys, n_cells = ["file_id", "since", "until", "id"], 3 * rows.count()
    lines = dealt_by(lines, ["file_id", "id"], n_cells).select(*keys, "value1", "value2", F.lit(None).cast("string").alias("line"))
    held = whole_numbers(lines, keys, ["value1", "value2", "line"]).where("power is not null or which = 2")
    held = held.groupBy(*keys, "which", "power").agg(
        F.sum("whole").alias("total"), F.count("whole").alias("n"), F.count(F.lit(1)).alias("lines")
    )
    turns = F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    events = held.select("*", F.explode(turns).alias("turn")).select("*", "turn.*").drop("turn").where("day is not null")
    changes = dealt_by(events, ["id", "day"], n_cells).groupBy("id", "day", "which", "power").agg(
        F.sum(F.col("total") * F.col("sign")).alias("total"),
        *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("n", "lines")], F.sum("sign").alias("files"),
    )
    change = F.struct("day", "which", "power", "total", "n", "lines", "files")
    states = F.arrow_udf(_running_means, SPELL)(F.array_sort(F.collect_list(change)))
    return dealt_by(changes, ["id"], n_cells).groupBy("id").agg(states.alias("states")).select("id", F.inline("states"))


def means_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The means of all entities as of one day; entities without lines on that day are left out."""
    state = F.struct(*[c for c in history.columns if c != "id"])
    last = history.where(F.col("as_of") <= F.lit(day)).groupBy("id").agg(F.max_by(state, "as_of").alias("state"))
    return last.select("id", "state.*").where("n_files > 0")


# ---------------------------------------------------------------- reference SQL

RELATION_VALUES_AT_DATE_SQL = f"""
WITH known AS (
  SELECT id, {slash_date('date')} AS day, avg({num('value1')}) AS v FROM measurements
  GROUP BY ALL HAVING id IS NOT NULL AND day IS NOT NULL AND v IS NOT NULL
),
edges AS (
  SELECT r.edge_no, CAST(source_id AS VARCHAR) AS s, CAST(target_id AS VARCHAR) AS t, {slash_date('d.observed_on')} AS day
  FROM relations r LEFT JOIN relation_dates d ON r.edge_no = d.edge_no
)
SELECT e.edge_no, e.day AS observed_on, a.day AS source_day, a.v AS source_value1, b.day AS target_day, b.v AS target_value1
FROM edges e ASOF LEFT JOIN known a ON e.s = a.id AND e.day >= a.day ASOF LEFT JOIN known b ON e.t = b.id AND e.day >= b.day
"""

SUMMARY_HISTORY_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(modified_at AS DATE) AS day FROM daily_files),
standing AS (
  SELECT day, file_id FROM (
    SELECT d.day, f.file_id, f.header,
      row_number() OVER (PARTITION BY d.day, f.path ORDER BY f.modified_at DESC, f.file_id DESC) AS place
    FROM days d JOIN daily_files f ON CAST(f.modified_at AS DATE) <= d.day
  ) v WHERE place = 1 AND header = '{EXPECTED_DAILY_HEADER}'
),
held AS (
  SELECT file_id, id, count(*) AS n_lines, sum({num('value1')}) AS s1, count({num('value1')}) AS n1,
    sum({num('value2')}) AS s2, count({num('value2')}) AS n2
  FROM daily_rows WHERE id IS NOT NULL GROUP BY file_id, id
),
states AS (
  SELECT s.day, h.id, list(h.file_id ORDER BY h.file_id) AS files, sum(n_lines) AS n_lines,
    sum(s1) / nullif(sum(n1), 0) AS value1, sum(s2) / nullif(sum(n2), 0) AS value2
  FROM standing s JOIN held h ON s.file_id = h.file_id GROUP BY s.day, h.id
),
grid AS (
  SELECT i.id, d.day, coalesce(s.files, []) AS files, s.n_lines, s.value1, s.value2
  FROM (SELECT DISTINCT id FROM held) i CROSS JOIN days d LEFT JOIN states s ON s.id = i.id AND s.day = d.day
)
SELECT id, day AS as_of, len(files) AS n_files, CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines, value1, value2
FROM (SELECT *, lag(files, 1, []) OVER (PARTITION BY id ORDER BY day) AS before FROM grid) g WHERE files <> before
"""
