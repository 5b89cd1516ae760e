"""Keyed merges into stored tables that are safe to re-run.

A merge reads the stored rows of the keys it touches, combines them with the
incoming rows and stores the outcome as a new version of these keys. Nothing
is overwritten, so a merge that stops half-way leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscan.session import checkpoint_dir
from reelscan.sources.versions import drop_superseded, is_stored, read_current, save_version


def merge_into(
    incoming: DataFrame,
    path: str,
    resolve: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Merge ``incoming`` into the versioned table at ``path`` and return the stored table.

    ``resolve`` maps the union of stored and incoming rows to the rows to keep
    (for example the newest row per key). With ``partition_by`` only the
    partitions present in ``incoming`` are read and stored anew.
    """
    spark = incoming.sparkSession
    combined = incoming
    if is_stored(spark, path):
        stored = read_current(spark, path, partition_by)
        if partition_by:
            # Kept, since finding the partitions would otherwise compute all incoming rows once more.
            checkpoint_dir(spark)
            incoming = incoming.checkpoint()
            touched = incoming.select(*partition_by).distinct()
            stored = stored.join(touched, list(partition_by), "left_semi")
        combined = stored.select(*incoming.columns).unionByName(incoming)
    if partition_by:
        # Rows of one partition meet in one task, else each task would add a file to every partition. Keys that
        # include the partition's columns are resolved there too.
        combined = combined.repartition(*partition_by)
    save_version(resolve(combined), path, partition_by, partition_by)
    if not partition_by:
        drop_superseded(spark, path)
    return read_current(spark, path, partition_by).select(*incoming.columns)


def keep_newest(key: Sequence[str], order: str) -> Callable[[DataFrame], DataFrame]:
    """Resolver: per key the row with the largest ``order``; equal rows are copies."""

    def resolve(df: DataFrame) -> DataFrame:
        cols = df.columns
        return (
            df.groupBy(*key)
            .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols])
        )

    return resolve


def keep_one(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Resolver: one row per key, for tables whose rows per key are identical."""

    def resolve(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(list(key))

    return resolve
