"""Late daily lines, in batch.

A line is late when the day it carries lies more than seven days before the day
in its file's name.  The per-day stream sets such lines aside as a side output;
this is the same set computed over the current daily folder at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotables.functions.numbers import parse_slash_date
from geotables.operators.files import lines_of, usable_files
from geotables.plans.sql import USABLE_FILES_SQL, slash_date
from geotables.streaming.daily import LATE_AFTER_DAYS, PATH_DAY_PATTERN, file_day
from geotables.tables import CELL_COLUMNS


def late_lines(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Lines of usable current files (non-null id, real day) more than seven days older than their file."""
    lines = lines_of(usable_files(files), rows).select(
        "file_id", "path", "line_no", *CELL_COLUMNS,
        parse_slash_date("date").alias("day"), file_day(F.col("path")).alias("file_day"),
    )
    return lines.where(
        F.col("id").isNotNull() & F.col("day").isNotNull()
        & (F.datediff("file_day", "day") > LATE_AFTER_DAYS)
    ).withColumn("days_late", F.datediff("file_day", "day"))


LATE_DAILY_LINES_SQL = f"""
WITH l AS (
  SELECT d.file_id, u.path, d.line_no, d.date, d.id, d.value1, d.value2, d.lat, d.long,
    {slash_date('d.date')} AS day,
    CAST(try_strptime(regexp_extract(u.path, '{PATH_DAY_PATTERN.replace(chr(92) + 'd', '[0-9]')}', 1), '%Y-%m-%d') AS DATE) AS file_day
  FROM daily_rows d JOIN ({USABLE_FILES_SQL}) u ON d.file_id = u.file_id
)
SELECT *, CAST(file_day - day AS INTEGER) AS days_late FROM l
WHERE id IS NOT NULL AND day IS NOT NULL AND file_day - day > {LATE_AFTER_DAYS}
"""
