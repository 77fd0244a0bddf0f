"""Loading the input tables of a run from one folder.

Each table is stored as ``<root>/<name>.parquet``.  Readers select only the
columns a job needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotables.session import join_path, ship_package

# The inputs of the summary and layer jobs.
ROSTER = "roster"
ATTRIBUTES = "attributes"
MEASUREMENTS = "measurements"
DAILY_FILES = "daily_files"
DAILY_ROWS = "daily_rows"
RELATIONS = "relations"
TYPE_STYLES = "type_styles"

INPUT_TABLES = (ROSTER, ATTRIBUTES, MEASUREMENTS, DAILY_FILES, DAILY_ROWS, RELATIONS, TYPE_STYLES)

# The cells of a measurement or daily line, in file order.
CELL_COLUMNS = ("date", "id", "value1", "value2", "lat", "long")

# The header that a daily file must carry to be aligned.
EXPECTED_DAILY_HEADER = "DATE,ID,VALUE1,VALUE2,LAT,LONG"


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table from ``root``.  Jobs start here, so Python workers get this package first."""
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ROSTER)


def attributes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ATTRIBUTES)


def measurements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MEASUREMENTS)


def daily_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DAILY_FILES)


def daily_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DAILY_ROWS)


def relations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RELATIONS)


def type_styles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TYPE_STYLES)
