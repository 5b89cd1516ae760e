"""Stored tables whose runs never touch each other's files.

Every run writes a new version: ``data/version=<v>`` holds its rows,
``keys/version=<v>`` the keys it stands for (videos or requests, for
instance), and a last small file in ``runs`` makes the version count. Readers
take each key's rows from the newest version that names it, so a run replaces
the earlier output of its own keys only, and a run that stops half-way changes
nothing. Without keys, the newest version is the table.

Superseded versions stay until whoever runs the storage deletes their folders;
only those that the same process wrote itself can be dropped with
``drop_superseded``.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscan.session import storage_of

_RUNS = "version string, schema string"
_written: dict[str, list[str]] = defaultdict(list)


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def save_version(
    rows: DataFrame, folder: str, keys: Sequence[str] = (), partition_by: Sequence[str] = (), of: DataFrame | None = None, version: str | None = None
) -> DataFrame:
    """Store ``rows`` as the newest version of the table in ``folder`` and return them read back.

    With ``keys`` the version replaces the rows of its own keys only: those in
    ``rows``, or all in ``of``, so that keys without any rows lose their old ones.
    """
    spark, version = rows.sparkSession, version or new_version()
    data = f"{folder}/data/version={version}"
    writer = rows.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(data)
    stored = spark.read.schema(rows.schema).parquet(data).select(*rows.columns)
    if keys:
        (stored if of is None else of).select(*keys).distinct().write.parquet(f"{folder}/keys/version={version}")
    spark.createDataFrame([(version, rows.schema.json())], _RUNS).coalesce(1).write.mode("append").parquet(f"{folder}/runs")
    _written[folder].append(version)
    return stored


def is_stored(spark: SparkSession, folder: str) -> bool:
    """Whether any version of the table has been completed."""
    files, path = storage_of(spark, f"{folder}/runs")
    return files.exists(path) and not spark.read.schema(_RUNS).parquet(f"{folder}/runs").isEmpty()


def read_current(spark: SparkSession, folder: str, keys: Sequence[str] = ()) -> DataFrame:
    """The table's current rows; ``keys`` must be those it is stored with."""
    runs = spark.read.schema(_RUNS).parquet(f"{folder}/runs")
    newest = runs.orderBy(F.desc("version")).first()
    schema = T.StructType.fromJson(json.loads(newest.schema))
    if not keys:
        return spark.read.schema(schema).parquet(f"{folder}/data/version={newest.version}").select(*schema.names)
    named = T.StructType([schema[key] for key in keys]).add("version", T.StringType())
    owners = spark.read.schema(named).parquet(f"{folder}/keys").join(runs.select("version"), "version")
    owners = owners.groupBy(*keys).agg(F.max("version").alias("version"))
    rows = spark.read.schema(T.StructType([*schema, named["version"]])).parquet(f"{folder}/data")
    # Versions without a current key are not read at all.
    used = [row.version for row in owners.select("version").distinct().collect()]
    return rows.where(F.col("version").isin(used)).join(owners, [*keys, "version"], "left_semi").select(*schema.names)


def drop_superseded(spark: SparkSession, folder: str) -> None:
    """Delete the versions of an unkeyed table that this process wrote, but for its last two, which may still be read."""
    while len(_written[folder]) > 2:
        files, path = storage_of(spark, f"{folder}/data/version={_written[folder].pop(0)}")
        files.delete(path, True)
