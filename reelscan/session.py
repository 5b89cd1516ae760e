"""Session settings the jobs rely on, and where they keep their files."""

from __future__ import annotations

import os

from pyspark import SparkFiles
from pyspark.sql import SparkSession

# Session option naming the folder that jobs write their tables and files to.
OUTPUT_DIR_CONF = "spark.reelscan.output.dir"


def builder(master: str = "local[*]", app: str = "reelscan") -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: the session option, else the session's warehouse folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:") :]
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the context's, else ``spark.checkpoint.dir``.

    Only when neither is set does it fall back to ``_checkpoints`` under the
    output folder, which is shared storage like the tables themselves.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def storage_of(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that a path belongs to, and the path as it takes it."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), name


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark context.

    Zips the package into the driver's own folder for Spark files, which Spark
    deletes with the context, and adds it with ``addPyFile``: executors fetch
    it from the driver, whatever storage the jobs read and write.
    """
    import zipfile

    import reelscan

    sc = spark.sparkContext
    if getattr(sc, "_reelscan_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(reelscan.__file__))
    folder = os.path.join(SparkFiles.getRootDirectory(), "packages")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"reelscan-{reelscan.__version__}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zipped:
        for parent, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(parent, name)
                    zipped.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    sc._reelscan_shipped = True
