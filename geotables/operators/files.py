"""Dated daily file sets: versions, current content, alignment to a roster, coverage.

A daily folder receives files over time.  The listing (``files``: file_id, path,
header, byte_size, modified_at) says which versions exist; the lines
(``rows``: file_id, line_no and six text cells) hold their content.  A path
delivered again replaces its earlier version; the latest ``modified_at`` wins
and ties go to the larger ``file_id``, which makes the outcome independent of
the order in which versions are applied.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotables.functions.numbers import parse_number
from geotables.operators.positions import with_positions
from geotables.session import reliable_checkpoint
from geotables.plans.sql import CURRENT_FILES_SQL, ROSTER_IDS_SQL, USABLE_FILES_SQL, num
from geotables.tables import CELL_COLUMNS, EXPECTED_DAILY_HEADER

VERSION_ORDER = ("modified_at", "file_id")


def _version_key() -> F.Column:
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def current_versions(files: DataFrame) -> DataFrame:
    """The winning version of every path (one listing row per path)."""
    row = F.struct(*[F.col(c) for c in files.columns])
    return files.groupBy("path").agg(F.max_by(row, _version_key()).alias("_v")).select("_v.*")


def replaced_versions(files: DataFrame) -> DataFrame:
    """Listing rows that a later version of the same path replaces, with the winner's file_id."""
    winners = current_versions(files).select(
        "path", F.col("file_id").alias("replaced_by")
    )
    return (
        files.join(winners, "path")
        .where(F.col("file_id") != F.col("replaced_by"))
    )


def upsert_versions(current: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply incoming listing rows to a current-files table keyed by path.

    Returns ``(new_current, replaced)``: the winning row per path over both
    inputs, and every row (old or incoming) that lost to it.
    """
    both = current.unionByName(incoming.select(*current.columns))
    new_current = current_versions(both)
    winners = new_current.select("path", F.col("file_id").alias("replaced_by"))
    replaced = both.join(winners, "path").where(F.col("file_id") != F.col("replaced_by"))
    return new_current, replaced


def usable_files(files: DataFrame, header: str = EXPECTED_DAILY_HEADER) -> DataFrame:
    """Current versions whose header is exactly the expected one."""
    return current_versions(files).where(F.col("header") == F.lit(header))


def lines_of(files: DataFrame, rows: DataFrame) -> DataFrame:
    """The lines of the given files, with the file's path attached.

    The listing side is one row per file; adaptive execution broadcasts it when
    its measured size allows.
    """
    return rows.join(files.select("file_id", "path"), "file_id")


def merge_daily_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Current content of the folder: the lines of each path's winning version, whatever its header."""
    current = current_versions(files)
    return lines_of(current, rows).select("path", "file_id", "line_no", *CELL_COLUMNS)


def roster_ids(roster: DataFrame) -> DataFrame:
    """Distinct non-null roster IDs (exact text)."""
    return roster.select("id").where(F.col("id").isNotNull()).distinct()


# Keys per block when pad rows are generated; bounds every collected list.
KEY_BLOCK = 4096
# Pad rows each task generates, which sets how many tasks share the files.
PAD_ROWS_PER_TASK = 4_000_000
# Bytes of keys that tasks get by broadcast at once.
KEY_BYTES_AT_ONCE = 64 << 20


def align_to_keys(
    usable: DataFrame, rows: DataFrame, keys: DataFrame, on: Mapping[str, str | Column], block: int = KEY_BLOCK
) -> DataFrame:
    """Align every usable file to a list of keys of one or more columns.

    ``keys`` holds distinct rows without nulls; ``on`` says, for each of its columns, which
    line column or expression must equal it.  For each (file, key): the file's lines with
    that key, or one row with a null line_no and null cells when the file has none.  Lines
    without a listed key are dropped.

    The result holds at least one row per (file, key), so its size is the grid of usable
    files by keys.  The grid is never shuffled: keys are numbered and grouped into blocks of
    ``block``, and each (file, block) row is joined to the places in the block that the file
    has, then dealt out; the remaining places become rows in the task that writes them.  A
    task makes about ``PAD_ROWS_PER_TASK`` rows: several small files, or a part of one if
    there are many keys.  The keys reach the tasks by broadcast; more than
    ``KEY_BYTES_AT_ONCE`` of them are taken in as many turns as they need.
    """
    names = keys.columns
    cells = [c for c in CELL_COLUMNS if c not in names]
    files = usable.select("file_id", "path")
    sought = {f"_{k}": F.col(c) if isinstance(c, str) else c for k, c in on.items()}
    lines = rows.select("file_id", "line_no", *cells, *[c.alias(k) for k, c in sought.items()])
    same = reduce(Column.__and__, [F.col(f"_{k}") == F.col(k) for k in names])
    matched = lines.join(keys, same).join(files, "file_id").select("file_id", "path", *names, "line_no", *cells)

    numbered = reliable_checkpoint(
        with_positions(keys, names, name="_n").select(
            *names, F.floor(F.col("_n") / block).cast("long").alias("_block"), (F.col("_n") % block).cast("int").alias("_place")
        )
    )
    width = reduce(Column.__add__, [F.octet_length(F.col(k).cast("string")) for k in names])
    n_keys, longest = numbered.agg(F.count(F.lit(1)), F.max(width)).first()
    n_files = files.count()
    if n_keys == 0 or n_files == 0:
        return matched
    blocks = numbered.groupBy("_block").agg(F.sort_array(F.collect_list(F.struct("_place", *names))).alias("_keys"))
    present = (
        lines.select("file_id", *sought).distinct()
        .join(numbered, same)
        .groupBy("file_id", "_block")
        .agg(F.collect_set("_place").alias("_present"))
    )
    n_blocks = -(-n_keys // block)
    at_once = max(1, KEY_BYTES_AT_ONCE // (block * max(1, longest)))
    if at_once < n_blocks:
        present = reliable_checkpoint(present)
    part = F.floor(F.col("_block") / max(1, PAD_ROWS_PER_TASK // block))

    def pads(first: int) -> DataFrame:
        """Empty rows for the keys of the blocks from ``first`` on that are taken at once."""
        last = min(first + at_once, n_blocks) - 1
        some = F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))).alias("_block")
        here = F.col("_block").between(first, last)
        n_rows = n_files * (last - first + 1) * block
        tasks = max(int(usable.sparkSession.sparkContext.defaultParallelism), -(-n_rows // PAD_ROWS_PER_TASK))
        file_blocks = files.select("file_id", "path", some).join(present.where(here), ["file_id", "_block"], "left")
        with_keys = file_blocks.repartition(tasks, "file_id", part).join(F.broadcast(blocks.where(here)), "_block")
        # Only places are exploded and each key is looked up by its place, all in generated code:
        # a lambda over the keys would be interpreted for every row.
        places = F.sequence(F.lit(0), F.size("_keys") - 1)
        missing = F.when(F.col("_present").isNull(), places).otherwise(F.array_except(places, F.col("_present")))
        key = F.get("_keys", F.col("_place"))
        return with_keys.select("file_id", "path", "_keys", F.explode(missing).alias("_place")).select(
            "file_id",
            "path",
            *[key[k].alias(k) for k in names],
            F.lit(None).cast("long").alias("line_no"),
            *[F.lit(None).cast("string").alias(c) for c in cells],
        )

    empty_rows = reduce(DataFrame.unionByName, map(pads, range(0, n_blocks, at_once)))
    return matched.hint("rebalance", "file_id").unionByName(empty_rows)


def align_to_roster(usable: DataFrame, rows: DataFrame, ids: DataFrame, block: int = KEY_BLOCK) -> DataFrame:
    """Align every usable file to the roster's IDs; see :func:`align_to_keys`."""
    return align_to_keys(usable, rows, ids, {"id": "id"}, block)


def map_nodes(relations: DataFrame) -> DataFrame:
    """The distinct source nodes of the relation map: ID and position, none of them null."""
    return relations.select("source_id", "source_lat", "source_long").dropna().distinct()


def align_to_map_nodes(usable: DataFrame, rows: DataFrame, nodes: DataFrame, block: int = KEY_BLOCK) -> DataFrame:
    """Align every usable file to the map's source nodes by ID and position.

    A line's ID must be the node's number as it is written without padding; its coordinates
    are compared as numbers.
    """
    number = F.col("id").try_cast("long")
    on = {
        "source_id": F.when(number.cast("string") == F.col("id"), number),
        "source_lat": parse_number("lat"),
        "source_long": parse_number("long"),
    }
    aligned = align_to_keys(usable, rows, nodes, on, block)
    return aligned.select("file_id", *nodes.columns, "line_no", "date", "value1", "value2")


def file_coverage(usable: DataFrame, rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Per usable file: lines, roster IDs covered and missed, and lines with unknown IDs."""
    n_ids = ids.agg(F.count(F.lit(1))).scalar()
    known = ids.select("id", F.lit(True).alias("_known"))
    tagged = rows.join(usable.select("file_id"), "file_id").join(known, "id", "left")
    per_file = tagged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.when(F.col("_known"), F.col("id"))).alias("matched_ids"),
        F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).cast("long").alias("unknown_lines"),
    )
    return (
        usable.select("file_id", "path")
        .join(per_file, "file_id", "left")
        .select(
            "file_id",
            "path",
            F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce("matched_ids", F.lit(0)).cast("long").alias("matched_ids"),
            (n_ids - F.coalesce("matched_ids", F.lit(0))).cast("long").alias("missing_ids"),
            F.coalesce("unknown_lines", F.lit(0)).cast("long").alias("unknown_lines"),
        )
    )


def line_ranks(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_rank``: each line's 0-based position inside its file by line_no.

    Files whose line numbers are dense (max - min + 1 = count, the normal case)
    get ``line_no - min`` from one grouped aggregate; only files with gaps are
    ranked by sorting, so the sort never runs over the whole table when the
    numbering is regular.
    """
    stats = rows.groupBy("file_id").agg(
        F.min("line_no").alias("_first"), F.max("line_no").alias("_last"), F.count(F.lit(1)).alias("_n")
    ).withColumn("_dense", F.col("_last") - F.col("_first") + 1 == F.col("_n"))
    tagged = rows.join(stats.select("file_id", "_first", "_dense"), "file_id")
    dense = tagged.where("_dense").withColumn("_rank", F.col("line_no") - F.col("_first")).drop("_first", "_dense")
    gappy = tagged.where(~F.col("_dense")).drop("_first", "_dense")
    ranked = with_positions(gappy, ["file_id", "line_no"], "_global")
    firsts = ranked.groupBy("file_id").agg(F.min("_global").alias("_g0"))
    gappy_ranked = ranked.join(firsts, "file_id").withColumn("_rank", F.col("_global") - F.col("_g0")).drop("_global", "_g0")
    return dense.unionByName(gappy_ranked)


def content_fingerprints(rows: DataFrame) -> DataFrame:
    """Per file with lines: line count and an order-sensitive fingerprint of its cells.

    Each line is hashed together with its rank inside the file (so equal files
    need equal cells line by line in line_no order, whatever their numbering);
    the per-line hashes are combined with XOR and a sum, which are
    order-independent aggregates and so run partially before the shuffle.  No
    file is ever collected into one group.
    """
    ranked = line_ranks(rows.select("file_id", "line_no", *CELL_COLUMNS))
    # Null-safe cell encoding: a null and an empty string hash differently.
    cells = [F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n")) for c in CELL_COLUMNS]
    h1 = F.xxhash64(F.col("_rank"), *cells)
    h2 = F.hash(F.col("_rank"), *cells).cast("long")
    return ranked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(h1).alias("fp1"),
        F.sum(h2).alias("fp2"),
    )


def daily_file_issues(files: DataFrame, rows: DataFrame, header: str = EXPECTED_DAILY_HEADER) -> DataFrame:
    """One row per listing row and issue.

    ``zero_byte``: no header at all.  ``bad_header``: a header other than the
    expected one.  ``header_only``: a header but no lines.  ``replaced``: a later
    version of the same path exists.  ``duplicate_content``: some file at another
    path holds the same lines.
    """
    line_counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
    listed = files.join(line_counts, "file_id", "left")
    simple = listed.select(
        "file_id",
        "path",
        F.array_compact(
            F.array(
                F.when(F.col("header").isNull(), F.lit("zero_byte")),
                F.when(F.col("header").isNotNull() & (F.col("header") != F.lit(header)), F.lit("bad_header")),
                F.when(F.col("header").isNotNull() & F.col("_n").isNull(), F.lit("header_only")),
            )
        ).alias("_issues"),
    ).select("file_id", "path", F.explode("_issues").alias("issue"))

    replaced = replaced_versions(files).select("file_id", "path", F.lit("replaced").alias("issue"))

    prints = content_fingerprints(rows).join(files.select("file_id", "path"), "file_id")
    groups = prints.groupBy("n_lines", "fp1", "fp2").agg(F.count_distinct("path").alias("_paths"))
    dup = (
        prints.join(groups.where(F.col("_paths") > 1), ["n_lines", "fp1", "fp2"])
        .select("file_id", "path", F.lit("duplicate_content").alias("issue"))
    )
    return simple.unionByName(replaced).unionByName(dup)


# ---------------------------------------------------------------- reference SQL

MERGE_DAILY_FILES_SQL = f"""
SELECT c.path, d.file_id, d.line_no, d.date, d.id, d.value1, d.value2, d.lat, d.long
FROM daily_rows d JOIN ({CURRENT_FILES_SQL}) c ON d.file_id = c.file_id
"""

ALIGN_FILES_TO_ROSTER_SQL = f"""
WITH u AS ({USABLE_FILES_SQL}), ids AS ({ROSTER_IDS_SQL}),
m AS (
  SELECT d.file_id, u.path, d.id, d.line_no, d.date, d.value1, d.value2, d.lat, d.long
  FROM daily_rows d JOIN u ON d.file_id = u.file_id JOIN ids ON d.id = ids.id
)
SELECT * FROM m
UNION ALL
SELECT u.file_id, u.path, ids.id, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM u CROSS JOIN ids
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.file_id = u.file_id AND m.id = ids.id)
"""

ALIGN_FILES_TO_MAP_NODES_SQL = f"""
WITH u AS ({USABLE_FILES_SQL}),
nodes AS (
  SELECT DISTINCT source_id, source_lat, source_long FROM relations
  WHERE source_id IS NOT NULL AND source_lat IS NOT NULL AND source_long IS NOT NULL
)
SELECT u.file_id, n.source_id, n.source_lat, n.source_long, d.line_no, d.date, d.value1, d.value2
FROM u CROSS JOIN nodes n
LEFT JOIN daily_rows d ON d.file_id = u.file_id AND d.id = CAST(n.source_id AS VARCHAR)
  AND {num('d.lat')} = n.source_lat AND {num('d.long')} = n.source_long
"""

FILE_COVERAGE_SQL = f"""
WITH u AS ({USABLE_FILES_SQL}), ids AS ({ROSTER_IDS_SQL}),
l AS (
  SELECT d.file_id, d.id, coalesce(d.id IN (SELECT id FROM ids), false) AS known
  FROM daily_rows d JOIN u ON d.file_id = u.file_id
)
SELECT u.file_id, u.path, count(l.file_id) AS n_lines,
  count(DISTINCT CASE WHEN l.known THEN l.id END) AS matched_ids,
  (SELECT count(*) FROM ids) - count(DISTINCT CASE WHEN l.known THEN l.id END) AS missing_ids,
  CAST(coalesce(sum(CASE WHEN l.file_id IS NOT NULL AND NOT l.known THEN 1 ELSE 0 END), 0) AS BIGINT) AS unknown_lines
FROM u LEFT JOIN l ON u.file_id = l.file_id
GROUP BY u.file_id, u.path
"""

DAILY_FILE_VALIDATION_SQL = f"""
WITH n AS (SELECT file_id, count(*) AS n FROM daily_rows GROUP BY file_id),
l AS (
  SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS rk,
         date, id, value1, value2, lat, long
  FROM daily_rows
),
same AS (
  SELECT a.file_id AS fa, b.file_id AS fb, count(*) AS m
  FROM l a JOIN l b ON a.rk = b.rk AND a.file_id <> b.file_id
   AND a.date IS NOT DISTINCT FROM b.date AND a.id IS NOT DISTINCT FROM b.id
   AND a.value1 IS NOT DISTINCT FROM b.value1 AND a.value2 IS NOT DISTINCT FROM b.value2
   AND a.lat IS NOT DISTINCT FROM b.lat AND a.long IS NOT DISTINCT FROM b.long
  GROUP BY a.file_id, b.file_id
)
SELECT file_id, path, 'zero_byte' AS issue FROM daily_files WHERE header IS NULL
UNION ALL SELECT file_id, path, 'bad_header' FROM daily_files
  WHERE header IS NOT NULL AND header <> 'DATE,ID,VALUE1,VALUE2,LAT,LONG'
UNION ALL SELECT f.file_id, f.path, 'header_only' FROM daily_files f
  WHERE header IS NOT NULL AND NOT EXISTS (SELECT 1 FROM daily_rows d WHERE d.file_id = f.file_id)
UNION ALL SELECT file_id, path, 'replaced' FROM daily_files
  WHERE file_id NOT IN (SELECT file_id FROM ({CURRENT_FILES_SQL}) c)
UNION ALL SELECT f.file_id, f.path, 'duplicate_content' FROM daily_files f WHERE EXISTS (
  SELECT 1 FROM same s JOIN n na ON na.file_id = s.fa JOIN n nb ON nb.file_id = s.fb
    JOIN daily_files g ON g.file_id = s.fb
  WHERE s.fa = f.file_id AND s.m = na.n AND na.n = nb.n AND g.path <> f.path)
"""
