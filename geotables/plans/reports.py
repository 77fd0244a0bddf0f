"""Reports on the relation graph and on daily delivery.

Both are grouped aggregates over exploded rows, so a hub entity or a busy day is
combined map-side inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotables.functions.numbers import parse_slash_date
from geotables.operators.files import current_versions, lines_of, roster_ids, usable_files
from geotables.tables import EXPECTED_DAILY_HEADER
from geotables.plans.sql import CURRENT_FILES_SQL, ROSTER_IDS_SQL, USABLE_FILES_SQL, slash_date


def relation_hubs(relations: DataFrame) -> DataFrame:
    """Per entity number: out-degree, in-degree and the total strength of the edges touching it.

    Every edge counts once in its source's out-degree and once in its target's
    in-degree; a self-loop adds its strength to its entity once.
    """
    ends = relations.select(
        "relation",
        F.explode(
            F.array(
                F.struct(F.col("source_id").alias("entity_id"), F.lit(1).alias("out_edge"), F.lit(0).alias("in_edge"),
                         F.lit(True).alias("counts_strength")),
                F.struct(F.col("target_id").alias("entity_id"), F.lit(0).alias("out_edge"), F.lit(1).alias("in_edge"),
                         (F.col("target_id") != F.col("source_id")).alias("counts_strength")),
            )
        ).alias("_e"),
    ).select("relation", "_e.*").where(F.col("entity_id").isNotNull())
    strength = F.when(F.coalesce(F.col("counts_strength"), F.lit(True)), F.col("relation"))
    return ends.groupBy("entity_id").agg(
        F.sum("out_edge").cast("long").alias("out_degree"),
        F.sum("in_edge").cast("long").alias("in_degree"),
        F.sum(strength).alias("total_strength"),
    )


def entity_daily_coverage(roster: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per roster ID and day: how many usable current daily files carry a line for it, and the lines.

    Days come from the line's own ``yyyy/M/d`` date; lines with other dates are
    left out.  Only (ID, day) pairs with at least one line are listed.
    """
    lines = lines_of(usable_files(files), rows).join(roster_ids(roster), "id")
    dated = lines.select("id", "file_id", parse_slash_date("date").alias("day")).where(F.col("day").isNotNull())
    return dated.groupBy("id", "day").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
    )


RELATION_HUBS_SQL = """
WITH e AS (
  SELECT source_id AS entity_id, 1 AS out_edge, 0 AS in_edge, relation AS strength FROM relations
  UNION ALL
  SELECT target_id, 0, 1, CASE WHEN target_id IS DISTINCT FROM source_id THEN relation END FROM relations
)
SELECT entity_id, CAST(sum(out_edge) AS BIGINT) AS out_degree, CAST(sum(in_edge) AS BIGINT) AS in_degree,
  sum(strength) AS total_strength
FROM e WHERE entity_id IS NOT NULL GROUP BY entity_id
"""

ENTITY_DAILY_COVERAGE_SQL = f"""
WITH l AS (
  SELECT d.id, d.file_id, {slash_date('d.date')} AS day
  FROM daily_rows d JOIN ({USABLE_FILES_SQL}) u ON d.file_id = u.file_id
  WHERE d.id IN ({ROSTER_IDS_SQL})
)
SELECT id, day, count(DISTINCT file_id) AS n_files, count(*) AS n_lines FROM l WHERE day IS NOT NULL GROUP BY id, day
"""


DELIVERY_PATH = r"^([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})(?:_copy)?_sample[.]csv\z"


def delivery_gaps(files: DataFrame) -> DataFrame:
    """Per site, the stretches of days without a usable daily file, between the first and last day of any site.

    The days a site delivered, and the day before the first, are each followed by the next
    delivery; what lies between is a gap.
    """
    day = F.try_to_date(F.regexp_extract("path", DELIVERY_PATH, 2), "yyyy-MM-dd")
    usable = F.coalesce(F.col("header") == EXPECTED_DAILY_HEADER, F.lit(False))
    days = current_versions(files.select("file_id", "path", "header", "modified_at")).select(
        F.regexp_extract("path", DELIVERY_PATH, 1).alias("site"), day.alias("day"), usable.alias("usable")
    ).where("site <> '' and day is not null")
    before, after = F.date_sub(days.agg(F.min("day")).scalar(), 1), F.date_add(days.agg(F.max("day")).scalar(), 1)
    delivered = days.where("usable").select("site", "day")
    edges = delivered.unionAll(days.select("site", before.alias("day"))).distinct()
    following = F.lead("day").over(Window.partitionBy("site").orderBy("day"))
    gaps = edges.select("site", F.date_add("day", 1).alias("first_day"), F.date_sub(F.coalesce(following, after), 1).alias("last_day"))
    n_days = (F.datediff("last_day", "first_day") + 1).cast("long")
    return gaps.where("first_day <= last_day").select("site", "first_day", "last_day", n_days.alias("n_days"))


DELIVERY_GAPS_SQL = f"""
WITH p AS (
  SELECT regexp_extract(path, '^([^/]+)/', 1) AS site, header,
    CAST(try_strptime(regexp_extract(path, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS DATE) AS day
  FROM ({CURRENT_FILES_SQL}) c
  WHERE regexp_full_match(path, '[^/]+/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(_copy)?_sample[.]csv')
), d AS (SELECT * FROM p WHERE day IS NOT NULL),
missing AS (
  SELECT s.site, g.day FROM (SELECT DISTINCT site FROM d) s,
    (SELECT CAST(unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day) g
  EXCEPT SELECT site, day FROM d WHERE header = 'DATE,ID,VALUE1,VALUE2,LAT,LONG'
), runs AS (SELECT site, day, day - CAST(row_number() OVER (PARTITION BY site ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT site, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days FROM runs GROUP BY site, run
"""
