"""Reading documents and keeping intermediate tables where every executor can reach them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscan.session import checkpoint_dir, ship_package

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows handed to Python at a time: documents are long, and a worker holds a few such batches.
TEXTS_PER_BATCH = 1000


def keyed_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, text): ``text_key`` tells rows apart that repeat a ``doc_id`` with another text.

    Sets the session's Arrow batch size to suit long texts, and makes this
    package importable on the workers that read them.
    """
    ship_package(documents.sparkSession)
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"), F.col("text").cast("string").alias("text")
    )


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, or a variant of it that no column of ``rows`` has."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, so that later steps don't compute it again.

    Shuffle files of the write are deleted as soon as it ends.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)
