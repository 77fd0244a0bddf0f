"""Daily-folder jobs that write products: current-files table, aligned rows.

The current-files table is the folder's state keyed by path.  A run reads the
last committed table (if any), upserts the listing it is given, and commits
the new table together with a record of the versions that were replaced, so
repeated runs over growing listings converge to the same state as one run over
everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotables.operators import files as daily
from geotables.session import join_path
from geotables.sinks import products
from geotables.tables import CELL_COLUMNS

CURRENT_FILES = "current_files"
REPLACED_FILES = "replaced_files"
ALIGNED_DAILY = "aligned_daily"


def upsert_current_files(spark: SparkSession, listing: DataFrame, out: str, run_id: str) -> DataFrame:
    """Upsert ``listing`` into the committed current-files table under ``out``; returns the new table."""
    columns = ["file_id", "path", "header", "byte_size", "modified_at"]
    listing = listing.select(*columns)
    previous = products.current_version(spark, out, CURRENT_FILES)
    existing = spark.read.parquet(previous).select(*columns) if previous else listing.limit(0)
    current, replaced = daily.upsert_versions(existing, listing)
    current_path = products.write_product(
        spark, out, CURRENT_FILES, run_id, lambda p: current.write.mode("errorifexists").parquet(p), "parquet"
    )
    products.write_product(
        spark, out, REPLACED_FILES, run_id,
        lambda p: replaced.select(*columns, "replaced_by").write.mode("errorifexists").parquet(p),
        "parquet",
    )
    return spark.read.parquet(current_path)


def merged_lines(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Lines of the files in a current-files table."""
    return daily.lines_of(current, rows).select("path", "file_id", "line_no", *CELL_COLUMNS)


def write_aligned(spark: SparkSession, aligned: DataFrame, out: str, run_id: str) -> str:
    """Write aligned daily rows partitioned by file (one folder per file_id)."""
    return products.write_product(
        spark, out, ALIGNED_DAILY, run_id,
        lambda p: write_by_file(aligned, p),
        "parquet",
    )


ALIGNED_SCHEMA = (
    "path string, id string, line_no long, date string, value1 string, value2 string, lat string, long string, file_id string"
)


OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Files that a task writing aligned rows keeps open; rows of further files are sorted.
OPEN_FILES_PER_TASK = 100


def write_by_file(aligned: DataFrame, path: str) -> None:
    """Write aligned rows partitioned by file_id.

    The aligned rows come clustered by file (see
    :func:`geotables.operators.files.align_to_roster`), so each task writes the
    folders of its own files and each folder gets about two files (pads and
    lines) instead of one per task.

    Nearly all rows are empty ones whose IDs come in sorted order.  Parquet's second page
    format stores only how each text differs from the one before, which takes a small part
    of the space.  A task keeps the files of several folders open, because Spark otherwise
    sorts all rows by folder first, which spills them to disk.
    """
    compact = {"compression": "zstd", "parquet.writer.version": "v2"}
    conf = aligned.sparkSession.conf
    before = conf.get(OPEN_FILES_SETTING)
    conf.set(OPEN_FILES_SETTING, str(OPEN_FILES_PER_TASK))
    try:
        aligned.write.mode("errorifexists").options(**compact).partitionBy("file_id").parquet(path)
    finally:
        conf.set(OPEN_FILES_SETTING, before)


def read_aligned(spark: SparkSession, out: str) -> DataFrame:
    path = products.require_version(spark, out, ALIGNED_DAILY)
    df = spark.read.schema(ALIGNED_SCHEMA).parquet(path)
    return df.select(
        F.col("file_id").cast("long").alias("file_id"),
        "path", "id", "line_no", "date", "value1", "value2", "lat", "long",
    )
