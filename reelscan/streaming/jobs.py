"""Streaming jobs: frames, probes, requests and clips processed as they arrive.

Sources are Structured Streaming file sources over the stored tables, so
new files are picked up batch by batch and progress lives in the checkpoint.
Exactly-once results come from two patterns:

* append-only outputs go through the file sink, whose commit log makes each
  batch's files visible exactly once; de-duplication across batches is kept
  in the state store (``dropDuplicates`` on the key);
* outputs that late rows must revise are maintained in ``foreachBatch`` with
  keyed merges that are idempotent, so replaying a batch after a failure
  changes nothing.

Each ``run_*`` function starts the query with an available-now trigger,
waits for it to drain the source, and returns the maintained table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelscan.operators import frames as frame_ops
from reelscan.operators import packets as packet_ops
from reelscan.operators import pixels as pixel_ops
from reelscan.operators import search as search_ops
from reelscan.operators import timeline
from reelscan.operators.catalogue import CATALOGUE_COLUMNS, latest_probes
from reelscan.operators.upsert import keep_newest, merge_into
from reelscan.plans import inputs
from reelscan.plans.outputs import job_output
from reelscan.session import ship_package, storage_of
from reelscan.sources.tables import read_table, table_path
from reelscan.sources.versions import is_stored, read_current
from reelscan.sources.video_files import cut_uploads, frame_bytes, is_usable, probe_uploads

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SAMPLED_KEYS = ["video_id", "slot_start_us", "frame_no", "ts_us"]


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of table ``name``: its folder of Parquet files, or the single file in ``root``."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files, name = storage_of(spark, path)
    if files.getFileStatus(name).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def _checkpoint(spark: SparkSession, root: str, name: str) -> str:
    """Where stream ``name`` over input ``root`` keeps its progress: beside its output, the same in every session."""
    return job_output(spark, root, f"_progress/{name}")


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream that takes in all files at hand.

    Its state (seen keys, running groups) grows with the stream, so it is kept
    in RocksDB on the executors' disks and not in their memory. A stream that
    already has progress stays with the store it began with.
    """
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, DISK_STATE_STORE)
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_fingerprint_frames(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Fingerprint arriving frames and append each valid (video_id, frame_no) to the table exactly once.

    Invalid rows are skipped; repeats and late copies are removed by a keyed
    de-duplication whose seen keys live in the state store, and the file
    sink's commit log makes appends exactly-once across restarts.
    """
    ship_package(spark)
    out = job_output(spark, root, "stream_fingerprints")
    frames = frame_ops.valid_frames(stream_table(spark, root, "frames", max_files)).dropDuplicates(
        ["video_id", "frame_no"]
    )
    fps = pixel_ops.fingerprints(frames, ["video_id", "frame_no", "ts_us"])
    q = _start(
        spark,
        fps.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", _checkpoint(spark, root, "stream_fingerprints")),
    )
    _drain(q)
    return spark.read.parquet(out)


def run_validate_frames(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Keep the clean frame table and the quarantine current as frames arrive; returns the quarantine.

    Two queries share the source: valid frames, de-duplicated on the key in
    the state store, go to the clean table; failing rows, with their reason
    (unknown videos found by a join with the static catalogue, which Spark
    broadcasts only while its measured size is under the broadcast
    threshold), go to the quarantine. Both use the exactly-once file sink.
    """
    ship_package(spark)
    known = read_table(spark, root, "videos").select("video_id").distinct().withColumn("known", F.lit(True))
    clean_out = job_output(spark, root, "stream_clean_frames")
    quarantine_out = job_output(spark, root, "stream_frame_quarantine")
    src = stream_table(spark, root, "frames", max_files)
    clean = frame_ops.valid_frames(src.select(*frame_ops.FRAME_COLUMNS)).dropDuplicates(["video_id", "frame_no"])
    failing = (
        src.select("video_id", "frame_no", "ts_us", F.length("data").alias("n_bytes"), frame_ops.frame_fault().alias("fault"))
        .join(known, "video_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("fault").isNotNull(), F.col("fault")).when(F.col("known").isNull(), F.lit("unknown_video")),
        )
        .where(F.col("reason").isNotNull())
        .select("video_id", "frame_no", "ts_us", "n_bytes", "reason")
        .dropDuplicates(["video_id", "frame_no"])
    )
    q1 = _start(
        spark,
        clean.writeStream.format("parquet")
        .option("path", clean_out)
        .option("checkpointLocation", _checkpoint(spark, root, "stream_clean_frames")),
    )
    q2 = _start(
        spark,
        failing.writeStream.format("parquet")
        .option("path", quarantine_out)
        .option("checkpointLocation", _checkpoint(spark, root, "stream_frame_quarantine")),
    )
    _drain(q1)
    _drain(q2)
    return spark.read.parquet(quarantine_out)


def run_first_seen_hashes(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """For every distinct frame fingerprint, the frame that arrived first with it and how many frames carry it.

    Frames are de-duplicated on their key in the state store, fingerprinted,
    and aggregated per hash in a stateful streaming aggregation; each batch's
    updated groups are merged into the table by hash.
    """
    ship_package(spark)
    out = job_output(spark, root, "first_seen_hashes")
    frames = frame_ops.valid_frames(stream_table(spark, root, "frames", max_files)).dropDuplicates(
        ["video_id", "frame_no"]
    )
    fps = pixel_ops.fingerprints(frames, ["video_id", "frame_no", "ingested_at"])
    per_hash = fps.groupBy("hash_hex").agg(
        F.min(F.struct("ingested_at", "video_id", "frame_no")).alias("first"), F.count(F.lit(1)).alias("n_seen")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "hash_hex",
            F.col("first.video_id").alias("video_id"),
            F.col("first.frame_no").alias("frame_no"),
            F.col("first.ingested_at").alias("ingested_at"),
            "n_seen",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        merge_into(rows, out, keep_newest(["hash_hex"], "batch_id"))

    q = _start(
        spark,
        per_hash.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", _checkpoint(spark, root, "first_seen_hashes")),
    )
    _drain(q)
    return read_current(spark, out).select("hash_hex", "video_id", "frame_no", "ingested_at", "n_seen")


def run_catalogue_upsert(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Apply arriving probes to the catalogue; the newest probed_at per video wins, whatever the arrival order."""
    out = job_output(spark, root, "stream_catalogue")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(latest_probes(batch.select(*CATALOGUE_COLUMNS)), out, keep_newest(["video_id"], "probed_at"))

    q = _start(
        spark,
        stream_table(spark, root, "videos", max_files)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", _checkpoint(spark, root, "stream_catalogue")),
    )
    _drain(q)
    return read_current(spark, out)


def run_clip_requests(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Serve arriving clip requests by cutting their ranges with audio from the stored packets.

    Each batch is validated against the catalogue; rejected requests go to a
    quarantine and valid ones are cut and written, with their payload, under
    their request id.
    Outputs are keyed by request id and replaced per request, so a request
    resubmitted or replayed after a restart is served once.
    """
    clips_out = job_output(spark, root, "stream_request_clips")
    rejected_out = job_output(spark, root, "stream_request_quarantine")
    packets = read_table(spark, root, "packets")
    videos = read_table(spark, root, "videos")

    def serve(batch: DataFrame, batch_id: int) -> None:
        verdicts = packet_ops.validate_clip_requests(batch, videos)
        rejected = verdicts.where(F.col("verdict") != "ok")
        merge_into(rejected, rejected_out, keep_newest(["request_id"], "verdict"))
        served = packet_ops.ok_requests(verdicts)
        packet_ops.save_clips(packet_ops.extract_ranges(packets, served), packets, clips_out, served)

    q = _start(
        spark,
        stream_table(spark, root, "clip_requests", max_files)
        .writeStream.foreachBatch(serve)
        .option("checkpointLocation", _checkpoint(spark, root, "stream_clip_requests")),
    )
    _drain(q)
    if not is_stored(spark, clips_out):
        return spark.createDataFrame([], "request_id long, video_id long, seq long, ts_us long, kind string, is_key boolean")
    return read_current(spark, clips_out, ["request_id"]).select("request_id", "video_id", "seq", "ts_us", "kind", "is_key")


def run_hourly_ingest_counts(spark: SparkSession, root: str, max_files: int | None = None, watermark: str = "2 hours") -> DataFrame:
    """Arriving frame rows per video per hour of arrival, rows older than the watermark dropped.

    A windowed streaming aggregation in update mode: each batch's changed
    windows replace their stored counts, so the newest hours are included.
    """
    out = job_output(spark, root, "hourly_ingest_counts")
    counts = (
        stream_table(spark, root, "frames", max_files)
        .select("video_id", "ingested_at")
        .withWatermark("ingested_at", watermark)
        .groupBy(F.window("ingested_at", "1 hour").alias("w"), "video_id")
        .agg(F.count(F.lit(1)).alias("n_frames"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "video_id", "n_frames")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Counts of a window only grow, so the largest is the newest, also when a batch is replayed.
        merge_into(batch, out, keep_newest(["window_start", "video_id"], "n_frames"))

    q = _start(
        spark,
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", _checkpoint(spark, root, "hourly_ingest_counts")),
    )
    _drain(q)
    return read_current(spark, out)


def run_search_frames(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Keep every probe's best match per video current while frames arrive, late ones included.

    Per batch: the valid frames of existing slots are histogrammed once and
    merged into a histogram store partitioned by (video, slot). Only the slots
    the batch touched are re-sampled and re-scored from the store, their
    winners replace the old ones, and the touched videos' best matches are
    upserted into the matches table. Every step is a keyed replacement, so a
    replayed batch leaves the same tables.
    """
    ship_package(spark)
    hist_store = job_output(spark, root, "stream_histogram_store")
    winners_out = job_output(spark, root, "stream_slot_winners")
    matches_out = job_output(spark, root, "stream_matches")
    catalogue = inputs.catalogue(spark, root)
    probes = inputs.probe_histograms(spark, root, with_totals=True)
    bound = inputs.probe_count(spark, root)
    probe_ids = inputs.readable_probe_ids(probes)

    def update(batch: DataFrame, batch_id: int) -> None:
        # Repeated frames are dropped by the merge, once their pixels have become counts.
        valid = frame_ops.valid_frames(batch)
        # Every valid frame is stored under its slot start, whether or not the
        # catalogue has that slot now; slot existence is applied when scoring.
        slotted = valid.withColumn("slot_start_us", timeline.slot_start("ts_us"))
        hists = pixel_ops.hs_histograms(slotted, SAMPLED_KEYS, with_totals=True)
        stored = merge_into(
            hists,
            hist_store,
            lambda df: df.dropDuplicates(["video_id", "slot_start_us", "frame_no", "bin"]),
            ["video_id", "slot_start_us"],
        )
        live = timeline.time_slots(catalogue).select("video_id", "slot_start_us")
        touched = slotted.select("video_id", "slot_start_us").distinct().join(
            live, ["video_id", "slot_start_us"], "left_semi"
        )
        slot_hists = stored.join(touched, ["video_id", "slot_start_us"], "left_semi")
        keys = slot_hists.select(*SAMPLED_KEYS).distinct()
        picked = timeline.sample_frames(keys.select("video_id", "slot_start_us", "frame_no", "ts_us"))
        scores = search_ops.score_overlapping(
            slot_hists.join(picked.select("video_id", "frame_no"), ["video_id", "frame_no"], "left_semi"),
            SAMPLED_KEYS,
            probes,
            bound,
        )
        fresh = search_ops.slot_winners(scores).withColumn("batch_id", F.lit(batch_id).cast("long"))
        cleared = touched.crossJoin(search_ops.bounded_broadcast(probe_ids, bound)).select(
            "query_id",
            "video_id",
            "slot_start_us",
            F.lit(None).cast("long").alias("ts_us"),
            F.lit(None).cast("double").alias("score"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        # A touched slot's new winner replaces the old one; a touched slot without
        # a positive score now keeps a cleared row so an older winner cannot survive.
        rows = cleared.join(fresh.select("query_id", "video_id", "slot_start_us"), ["query_id", "video_id", "slot_start_us"], "left_anti").unionByName(fresh)
        winners = merge_into(
            rows, winners_out, keep_newest(["query_id", "video_id", "slot_start_us"], "batch_id"), ["video_id"]
        )
        videos = touched.select("video_id").distinct()
        best = search_ops.best_per_video(
            winners.join(videos, "video_id", "left_semi").where(F.col("score").isNotNull()),
            catalogue.where(F.col("duration_us") > 0).join(videos, "video_id", "left_semi").select("video_id"),
            probe_ids,
            bound,
        ).withColumn("batch_id", F.lit(batch_id).cast("long"))
        merge_into(best, matches_out, keep_newest(["query_id", "video_id"], "batch_id"), ["video_id"])

    q = _start(
        spark,
        stream_table(spark, root, "frames", max_files)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", _checkpoint(spark, root, "stream_search_frames")),
    )
    _drain(q)
    empty = search_ops.best_per_video(
        spark.createDataFrame([], "query_id string, video_id long, slot_start_us long, ts_us long, score double"),
        catalogue.where(F.col("duration_us") > 0).select("video_id"),
        probe_ids,
        bound,
    )
    if not is_stored(spark, matches_out):
        return empty
    stored = read_current(spark, matches_out, ["video_id"]).select("query_id", "video_id", "ts_us", "score")
    # Videos with slots but no frames yet keep the (0, 0.0) answer.
    return stored.unionByName(empty.join(stored.select("query_id", "video_id"), ["query_id", "video_id"], "left_anti"))


def stream_search_frames(spark: SparkSession, root: str) -> DataFrame:
    return run_search_frames(spark, root)


def stream_fingerprint_frames(spark: SparkSession, root: str) -> DataFrame:
    return run_fingerprint_frames(spark, root)


def stream_first_seen_hashes(spark: SparkSession, root: str) -> DataFrame:
    return run_first_seen_hashes(spark, root)


def stream_clip_requests(spark: SparkSession, root: str) -> DataFrame:
    return run_clip_requests(spark, root)


def stream_validate_frames(spark: SparkSession, root: str) -> DataFrame:
    return run_validate_frames(spark, root)


def stream_catalogue_upsert(spark: SparkSession, root: str) -> DataFrame:
    return run_catalogue_upsert(spark, root).select(
        "video_id", "path", "probed_at", "duration_us", "frame_rate", "format"
    )


def stream_hourly_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return run_hourly_ingest_counts(spark, root)


def stream_ingest_video_files(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Check, catalogue, decode and fingerprint video files as they arrive, each once; returns one log row per file.

    Four queries share the source, each with its own progress and the
    exactly-once file sink. Files are told apart by video_id before they are
    cut, so the state holds a key per file, not per frame. The log is stored by
    verdict: its parts ``unusable`` and ``empty`` are the quarantine.
    """
    ship_package(spark)
    files = stream_table(spark, root, "video_files", max_files)
    frames = cut_uploads(files.dropDuplicates(["video_id"]))
    hashes = pixel_ops.fingerprints(frames, ["video_id", "slot_start_us", "frame_no", "ts_us"])
    n_bytes = F.coalesce(F.length("content"), F.lit(0))
    verdict = (
        F.when(~is_usable(), "unusable").when(n_bytes < frame_bytes(), "empty").when(n_bytes % frame_bytes() > 0, "cut_off").otherwise("ok")
    )
    log = files.select("video_id", "path", "stored_at", verdict.alias("verdict")).dropDuplicates(["video_id"])
    parts = {"upload_catalogue": probe_uploads(files), "upload_frames": frames, "upload_fingerprints": hashes, "upload_log": log}
    running = [
        _start(
            spark,
            rows.writeStream.format("parquet")
            .option("path", job_output(spark, root, name))
            .option("checkpointLocation", _checkpoint(spark, root, name))
            .partitionBy(*(["verdict"] if name == "upload_log" else [])),
        )
        for name, rows in parts.items()
    ]
    for query in running:
        _drain(query)
    stored = {name: spark.read.schema(parts[name].schema).parquet(job_output(spark, root, name)) for name in ("upload_fingerprints", "upload_log")}
    counts = stored["upload_fingerprints"].groupBy("video_id").agg(
        F.count("*").alias("n_frames"), F.countDistinct("slot_start_us").alias("n_slots"), F.countDistinct("hash_hex").alias("n_hashes")
    )
    found = stored["upload_log"].select("video_id", "verdict").join(counts, "video_id", "left")
    return found.fillna(0, ["n_frames", "n_slots", "n_hashes"])
