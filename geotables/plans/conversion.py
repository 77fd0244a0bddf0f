"""Convert a folder of delivered CSV files to UTF-8 with a byte-order mark, file by file.

Records are decoded as they are, so line order and every cell keep their spelling.  Each
delivered file becomes one file under the same path; its records are dealt to one task and
written in order.  The new files count only once the whole set is committed,
so a failed task or run leaves nothing half converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotables.plans.sql import CURRENT_FILES_SQL
from geotables.session import join_path, reliable_checkpoint
from geotables.sinks import products
from geotables.sinks.text_files import write_text_files
from geotables.sources.csv import DIALECT, fail_on_replacement, list_files, path_below, record_text
from geotables.sources.records import csv_records

CONVERTED = "converted_files"
WRITTEN = "_written"  # lists the new files; readers pass over its name
MARK = "﻿"


def convert_files(
    spark: SparkSession, folder: str, pattern: str, out: str, run_id: str, encoding: str = "cp932"
) -> DataFrame:
    """Convert the files under ``folder`` whose names match ``pattern``; returns what became of each.

    Columns: ``path`` (below ``folder``) and ``status``: ``converted``, or ``empty`` for a file
    without a header, which has no counterpart.  Bytes that are not text in ``encoding`` fail
    the run.
    """
    listing = list_files(spark, folder, pattern)
    records = csv_records(spark, folder, pattern, recursive=True)
    texts = fail_on_replacement(records.select("file", "position", record_text(spark, encoding).alias("text")), "conversion")
    lines = texts.select(
        path_below(spark, folder, F.col("file")).alias("path"), "position",
        F.when(F.col("position") == 0, F.concat(F.lit(MARK), "text")).otherwise(F.col("text")).alias("value"),
    )

    def write(target: str) -> None:
        write_text_files(lines, target, "position").write.parquet(join_path(target, WRITTEN))

    written = products.write_product(spark, out, CONVERTED, run_id, write, "csv")
    done = spark.read.schema("path string").parquet(join_path(written, WRITTEN)).select("path", F.lit("converted").alias("status"))
    return listing.select("path").join(done, "path", "left").select("path", F.coalesce("status", F.lit("empty")).alias("status"))


def read_converted(spark: SparkSession, out: str, n_cells: int = 6) -> DataFrame:
    """The data lines of the converted files: ``path, position`` (from 1), ``header`` and ``cell1`` to the last."""
    written = products.require_version(spark, out, CONVERTED)
    path = path_below(spark, written, F.col("file")).alias("path")
    # Stored once: opening many small files takes longer than reading their records.
    records = reliable_checkpoint(csv_records(spark, written, recursive=True).select(path, "position", record_text(spark, "utf-8").alias("text")))
    header = F.regexp_replace("text", f"^{MARK}", "")
    heads = records.where("position = 0").select("path", header.alias("header"))
    names = [f"cell{i}" for i in range(1, n_cells + 1)]
    cells = F.from_csv("text", F.lit(", ".join(f"{n} string" for n in names)), DIALECT | {"multiLine": "true", "mode": "FAILFAST"})
    return records.where("position > 0").join(heads, "path").select("path", "position", "header", cells.alias("c")).select(
        "path", "position", "header", "c.*"
    )


CONVERT_DAILY_FILES_SQL = f"""
SELECT f.path, row_number() OVER (PARTITION BY f.path ORDER BY d.line_no) AS position, f.header,
  d.date AS cell1, d.id AS cell2, d.value1 AS cell3, d.value2 AS cell4, d.lat AS cell5, d.long AS cell6
FROM ({CURRENT_FILES_SQL}) f JOIN daily_rows d ON f.file_id = d.file_id
WHERE f.header IS NOT NULL
"""
