"""Session settings and shared scratch locations.

Jobs never pick a machine-local folder for intermediate data.  Lineage cuts,
staged inputs and product folders created on behalf of a query live under the
shared folder that the cluster names in ``spark.checkpoint.dir``; a folder is
only chosen here when the session has none (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  AQE re-plans joins from measured sizes (a
# size-checked broadcast) and splits skewed join partitions, which covers the
# hot entity keys of the tables.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "geotables",
    shuffle_partitions: int = 8,
    extra: dict | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """A session for local runs and tests; clusters bring their own.

    In local mode the driver JVM runs every task, so its memory is the only
    memory setting that matters.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in RUNTIME_SETTINGS.items():
        builder = builder.config(k, v)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session and make sure a checkpoint folder is known."""
    for k, v in RUNTIME_SETTINGS.items():
        spark.conf.set(k, v)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set, a fresh local folder is made, which suits local runs.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="geotables-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers of the session's executors, once per application."""
    sc = spark.sparkContext
    name = f"geotables-{sc.applicationId}.zip"
    if name in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="geotables-code-"), name)
    with zipfile.ZipFile(archive, "w") as package:
        for folder, _, files in os.walk(here):
            for file in files:
                if file.endswith(".py"):
                    path = os.path.join(folder, file)
                    package.write(path, os.path.relpath(path, os.path.dirname(here)))
    sc.addPyFile(archive)
    _SHIPPED.add(name)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of one job."""
    root = checkpoint_root(spark)
    return join_path(root, "geotables", f"{purpose}-{uuid.uuid4().hex[:12]}")


def join_path(root: str, *parts: str) -> str:
    """Join path segments for local paths and URIs alike."""
    out = root.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    if "://" in path:
        return None
    return os.path.abspath(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and read it back, which cuts its lineage.

    A stored table has its real size.  A plain checkpoint keeps the estimate of its plan,
    and estimates of joins multiply: after some rounds of a loop they alone take minutes.
    The table is deleted when the application ends.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "stored")
    df.write.parquet(path)
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(table)
    return spark.read.schema(df.schema).parquet(path)
