"""Restart-safe output products.

A product (the summary CSV, the point GeoJSON, the layered relation product,
...) is written whole into a fresh version folder and only then committed by a
small commit record.  Readers resolve a product through its latest commit, so
a run that stops part way leaves at most an uncommitted version that no reader
sees, and a rerun replaces the product by committing a new version; nothing is
ever appended to a committed version or deleted.

Layout under the output root::

    <root>/<product>/_versions/<run_id>/...   data, written by Spark's commit protocol
    <root>/<product>/_commits/<stamp>-<run_id>/part-*.json   one commit record

Both folders start with ``_``, which Spark's file index hides, so listing the
product folder itself with a Spark reader never mixes versions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotables.session import join_path

COMMIT_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("input_key", T.StringType()),
])


def new_run_id() -> str:
    """A run identifier that sorts by start time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, product: str, run_id: str) -> str:
    return join_path(root, product, "_versions", run_id)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def commit(
    spark: SparkSession, root: str, product: str, run_id: str, path: str, fmt: str, input_key: str | None = None
) -> None:
    """Record ``path`` as the current version of ``product``, built from inputs with ``input_key``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    record = spark.createDataFrame([(product, run_id, stamp, path, fmt, input_key)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(join_path(root, product, "_commits", f"{stamp}-{run_id}"))


def write_product(
    spark: SparkSession,
    root: str,
    product: str,
    run_id: str,
    write: Callable[[str], None],
    fmt: str,
    input_key: str | None = None,
) -> str:
    """Write a product version with ``write(path)`` and commit it; returns the version path.

    ``write`` must create ``path`` itself (Spark writers with ``errorifexists``),
    so a version is never appended to.  ``input_key`` identifies the inputs the
    version was built from, so a resumed run can tell whether it is still current.
    """
    path = version_path(root, product, run_id)
    write(path)
    commit(spark, root, product, run_id, path, fmt, input_key)
    return path


def commits(spark: SparkSession, root: str, product: str) -> DataFrame:
    """All commit records of a product (empty when it was never committed)."""
    folder = join_path(root, product, "_commits")
    if not _exists(spark, folder):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(folder)


def current_version(spark: SparkSession, root: str, product: str) -> str | None:
    """Path of the latest committed version of a product, or None.

    Commit records are one tiny row per committed run, so fetching the latest
    one to the driver is bounded.
    """
    latest = commits(spark, root, product).orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).limit(1).collect()
    return latest[0]["path"] if latest else None


def current_input_key(spark: SparkSession, root: str, product: str) -> str | None:
    """The input key recorded with the latest committed version of a product, or None."""
    latest = commits(spark, root, product).orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).limit(1).collect()
    return latest[0]["input_key"] if latest else None


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A key for the current state of input folders: every file's path, size and modification time.

    Only file-system metadata is read (one listing per input), never the data.
    A missing input is part of the key too.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        entries = []
        if fs.exists(p):
            it = fs.listFiles(p, True)
            while it.hasNext():
                status = it.next()
                entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        else:
            entries.append(f"{path}|missing")
        for e in sorted(entries):
            digest.update(e.encode("utf-8"))
            digest.update(b"\n")
    return digest.hexdigest()


def require_version(spark: SparkSession, root: str, product: str) -> str:
    path = current_version(spark, root, product)
    if path is None:
        raise FileNotFoundError(f"product {product!r} has no committed version under {root}")
    return path
