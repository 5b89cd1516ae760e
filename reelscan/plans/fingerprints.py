"""Fingerprint jobs: still images and frames, stored hashes, comparisons and near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscan.operators import hashes as hash_ops
from reelscan.operators import pixels as pixel_ops
from reelscan.operators import similarity as sim_ops
from reelscan.operators.components import connected_components
from reelscan.operators.ordered import previous_row
from reelscan.operators.search import bounded_broadcast
from reelscan.operators.upsert import keep_one, merge_into
from reelscan.plans import inputs
from reelscan.plans.outputs import job_output
from reelscan.sources import images as image_src
from reelscan.sources.sinks import save_table
from reelscan.sources.tables import read_table

WORDS = list(hash_ops.WORDS)


def _images(spark: SparkSession, root: str, alpha: str) -> DataFrame:
    return image_src.read_png_images(read_table(spark, root, "image_files"), alpha=alpha)


def read_png_images(spark: SparkSession, root: str) -> DataFrame:
    return _images(spark, root, "drop")


def read_png_images_black(spark: SparkSession, root: str) -> DataFrame:
    return _images(spark, root, "black")


def image_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable image files with their reason, written as the quarantine table."""
    q = image_src.image_file_quarantine(read_table(spark, root, "image_files"))
    return save_table(q, job_output(spark, root, "image_quarantine"))


def thumbnails_16(spark: SparkSession, root: str) -> DataFrame:
    return pixel_ops.thumbnails(_images(spark, root, "black"), ["path"])


def gray_thumbnails(spark: SparkSession, root: str) -> DataFrame:
    return pixel_ops.gray_thumbnails(_images(spark, root, "black"), ["path"])


def hash_bits(spark: SparkSession, root: str) -> DataFrame:
    return pixel_ops.hash_bits(_images(spark, root, "black"), ["path"])


def fingerprint_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every readable image file, written as a table; unreadable files are quarantined."""
    image_file_quarantine(spark, root)
    return save_table(inputs.image_fingerprints(spark, root), job_output(spark, root, "image_fingerprints"))


def fingerprint_frames(spark: SparkSession, root: str) -> DataFrame:
    return inputs.frame_fingerprints(spark, root)


def upsert_fingerprint_index(spark: SparkSession, root: str) -> DataFrame:
    """Merge the frames' fingerprints into the stored index by (video_id, frame_no).

    Only the partitions (videos) present in the batch are read and rewritten;
    rows per key are identical, so any order of batches, repeats and re-runs
    leaves the same index.
    """
    valid = read_table(spark, root, "frames").where(
        F.col("data").isNotNull()
        & (F.col("width") > 0)
        & (F.col("height") > 0)
        & (F.length("data").cast("long") == F.lit(3) * F.col("width").cast("long") * F.col("height").cast("long"))
    )
    fps = pixel_ops.fingerprints(valid, ["video_id", "frame_no", "ts_us", "ingested_at"]).select(
        "video_id", "frame_no", "ts_us", "hash_hex", "ingested_at"
    )
    return merge_into(
        fps, job_output(spark, root, "fingerprint_index"), keep_one(["video_id", "frame_no"]), ["video_id"]
    ).select("video_id", "frame_no", "ts_us", "hash_hex", "ingested_at")


def export_fingerprints_packed(spark: SparkSession, root: str) -> DataFrame:
    return hash_ops.export_packed(inputs.image_fingerprints(spark, root), ["path"])


def export_fingerprints_line(spark: SparkSession, root: str) -> DataFrame:
    return hash_ops.export_line(inputs.image_fingerprints(spark, root), ["path"])


def export_fingerprints_grid(spark: SparkSession, root: str) -> DataFrame:
    return hash_ops.export_grid(inputs.image_fingerprints(spark, root), ["path"])


def audit_hash_records(spark: SparkSession, root: str) -> DataFrame:
    """A verdict per imported record; invalid records are written to a quarantine table."""
    audit = hash_ops.audit_hash_records(read_table(spark, root, "hash_imports"))
    save_table(audit.where(F.col("verdict") != "valid"), job_output(spark, root, "hash_quarantine"))
    return audit


def import_hash_records(spark: SparkSession, root: str) -> DataFrame:
    return hash_ops.import_hash_records(read_table(spark, root, "hash_imports"))


def _prefixed(df: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    return df.select(*keep, *[F.col(w).alias(f"{prefix}{w}") for w in WORDS])


def verify_imported_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Imported fingerprints against those computed now from the same file path."""
    imported = _prefixed(import_hash_records(spark, root), "a_", ["record_id", "path"])
    current = _prefixed(inputs.image_fingerprints(spark, root), "b_", ["path"])
    d = hash_ops.hamming("a_", "b_")
    return imported.join(current, "path").select(
        "record_id", "path", d.alias("distance"), hash_ops.similarity(d).alias("similarity")
    )


def fingerprint_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(path, hash_hex, w0..w3) of every image file under ``folder`` that Spark's image source decodes.

    The folder counterpart of ``fingerprint_image_files``: files stay in
    storage and are listed, read and decoded by the JVM (PNG, JPEG, BMP, GIF),
    alpha composited onto black, then hashed in the same batch kernel.
    """
    return pixel_ops.fingerprints(image_src.read_image_folder(spark, folder, alpha="black"), ["path"])


def compare_image_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Share of equal bits for each comparison request; null when either file is missing or unreadable."""
    reqs = read_table(spark, root, "compare_requests").select("request_id", "left_path", "right_path").dropDuplicates(
        ["request_id"]
    )
    fps = inputs.stored_image_fingerprints(spark, root)
    left = _prefixed(fps, "a_", ["path"]).withColumnRenamed("path", "left_path")
    right = _prefixed(fps, "b_", ["path"]).withColumnRenamed("path", "right_path")
    d = hash_ops.hamming("a_", "b_")
    return (
        reqs.join(left, "left_path", "left")
        .join(right, "right_path", "left")
        .select("request_id", "left_path", "right_path", d.alias("distance"), hash_ops.similarity(d).alias("similarity"))
    )


def frames_vs_probe_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Distance and similarity of every valid frame to every readable probe."""
    return _frame_probe_distances(spark, root).drop("ts_us")


def _frame_probe_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance, similarity and frame time of every valid frame and readable probe.

    The output is the frame x probe product; the probe side (one row per probe,
    bounded by the probe table's row count) is broadcast.
    """
    frames = _prefixed(inputs.frame_fingerprints(spark, root), "a_", ["video_id", "frame_no", "ts_us"])
    probes = _prefixed(inputs.probe_fingerprints(spark, root), "b_", ["query_id"])
    bound = inputs.probe_count(spark, root)
    d = hash_ops.hamming("a_", "b_")
    return frames.crossJoin(bounded_broadcast(probes, bound)).select(
        "query_id", "video_id", "frame_no", "ts_us", d.alias("distance"), hash_ops.similarity(d).alias("similarity")
    )


def near_duplicate_frames_of_probes(spark: SparkSession, root: str) -> DataFrame:
    """Every valid frame within 15 bits of a readable probe's fingerprint, with distance and similarity.

    The same pairs as ``frames_vs_probe_fingerprints`` limited to 15 bits, found
    by the banded join: frames are scanned once against the broadcast band
    variants of the probes, so the work grows with the frames, not with
    frames times probes.
    """
    frames = inputs.frame_fingerprints(spark, root)
    probes = inputs.probe_fingerprints(spark, root).select("query_id", *WORDS)
    bound = inputs.probe_count(spark, root)
    matches = sim_ops.probe_matches(frames, ["video_id", "frame_no", "ts_us"], probes, bound, 15)
    return matches.select(
        "query_id",
        "video_id",
        "frame_no",
        "ts_us",
        "distance",
        hash_ops.similarity(F.col("distance")).alias("similarity"),
    )


def fingerprint_search_by_video(spark: SparkSession, root: str) -> DataFrame:
    """Per probe and video, the frame with the closest fingerprint (earliest, then lowest frame_no, on ties)."""
    pairs = _frame_probe_distances(spark, root)
    best = pairs.groupBy("query_id", "video_id").agg(
        F.min_by(F.struct("frame_no", "ts_us", "distance"), F.struct("distance", "ts_us", "frame_no")).alias("b")
    )
    return best.select(
        "query_id",
        "video_id",
        F.col("b.frame_no").alias("frame_no"),
        F.col("b.ts_us").alias("ts_us"),
        F.col("b.distance").alias("distance"),
        hash_ops.similarity(F.col("b.distance")).alias("similarity"),
    )


def duplicate_frame_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints shared by two or more frames, with their spread over videos and a representative.

    Counted in two partial aggregations (per hash and video, then per hash), so
    a hash carried by a large share of all frames is combined map-side.
    """
    fps = inputs.frame_fingerprints(spark, root)
    per_video = fps.groupBy("hash_hex", "video_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("frame_no").alias("first_frame")
    )
    return (
        per_video.groupBy("hash_hex")
        .agg(
            F.sum("n").alias("n_frames"),
            F.count(F.lit(1)).alias("n_videos"),
            F.min(F.struct("video_id", "first_frame")).alias("rep"),
        )
        .where(F.col("n_frames") >= 2)
        .select(
            "hash_hex",
            F.col("n_frames").cast("long").alias("n_frames"),
            "n_videos",
            F.col("rep.video_id").alias("rep_video_id"),
            F.col("rep.first_frame").alias("rep_frame_no"),
        )
    )


def duplicate_image_groups(spark: SparkSession, root: str) -> DataFrame:
    return (
        inputs.image_fingerprints(spark, root)
        .groupBy("hash_hex")
        .agg(F.count(F.lit(1)).alias("n_files"), F.min("path").alias("rep_path"))
        .where(F.col("n_files") >= 2)
    )


def identical_file_groups(spark: SparkSession, root: str) -> DataFrame:
    """Byte-identical non-empty files, grouped by SHA-256 of their content."""
    files = read_table(spark, root, "image_files").where(F.length("content") > 0)
    return (
        files.select("path", F.sha2("content", 256).alias("content_sha256"), F.length("content").cast("long").alias("length"))
        .groupBy("content_sha256")
        .agg(F.count(F.lit(1)).alias("n_files"), F.first("length").alias("length"), F.min("path").alias("rep_path"))
        .where(F.col("n_files") >= 2)
    )


def similar_image_pairs(spark: SparkSession, root: str) -> DataFrame:
    pairs = sim_ops.item_pairs(inputs.stored_image_fingerprints(spark, root), "path", 15)
    return pairs.select("path_a", "path_b", "distance", "similarity")


def _frame_hash_pairs(spark: SparkSession, root: str, max_distance: int) -> DataFrame:
    """Near pairs of distinct frame hashes with the number of frames carrying each.

    Frames are counted per hash in one partial aggregation, and the count rides
    through the banded join with its hash, so no join brings it back afterwards.
    """
    fps = inputs.frame_fingerprints(spark, root)
    per_hash = fps.groupBy("hash_hex").agg(
        *[F.first(w).alias(w) for w in WORDS], F.count(F.lit(1)).alias("n")
    )
    pairs = sim_ops.hash_pairs(per_hash, max_distance, 1, payload=["n"])
    return pairs.select("hash_a", "hash_b", "distance", "n_a", "n_b")


def similar_frame_hashes(spark: SparkSession, root: str) -> DataFrame:
    return _frame_hash_pairs(spark, root, 15)


def approx_near_duplicate_frames(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct frame hashes within 8 bits; the banded join is exact, so nothing is missed."""
    fps = inputs.frame_fingerprints(spark, root)
    return sim_ops.hash_pairs(fps, 8, 1)


def near_duplicate_image_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of files linked by near-duplicate pairs, labelled by their smallest path.

    Files with identical hashes are one vertex, so the graph is built on
    distinct hashes and groups of copies never add edges.
    """
    fps = inputs.stored_image_fingerprints(spark, root)
    edges = sim_ops.hash_pairs(fps, 15, 1).select(F.col("hash_a").alias("src"), F.col("hash_b").alias("dst"))
    comps = connected_components(fps.select(F.col("hash_hex").alias("id")), edges)
    labelled = fps.join(comps.withColumnRenamed("id", "hash_hex"), "hash_hex")
    sizes = labelled.groupBy("component").agg(F.min("path").alias("cluster_id"), F.count(F.lit(1)).alias("n_files"))
    return labelled.join(sizes, "component").select("path", "cluster_id", "n_files")


def adjacent_frame_similarity(spark: SparkSession, root: str) -> DataFrame:
    fps = inputs.frame_fingerprints(spark, root)
    with_prev = previous_row(fps, ["video_id"], "ts_us", "frame_no", WORDS)
    d = None
    for w in WORDS:
        c = F.bit_count(F.col(w).bitwiseXOR(F.col(f"prev.{w}")))
        d = c if d is None else d + c
    d = d.cast("int")
    return with_prev.where(F.col("prev").isNotNull()).select(
        "video_id",
        "frame_no",
        F.col("prev.tie").alias("prev_frame_no"),
        d.alias("distance"),
        hash_ops.similarity(d).alias("similarity"),
    )


def static_segments(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of two or more consecutive frames with the same fingerprint."""
    return sim_ops.same_hash_runs(inputs.frame_fingerprints(spark, root)).where("n_frames >= 2")


def image_cleanup_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which image files can go, and the larger, similar file that stands in for each; nothing is deleted."""
    files = read_table(spark, root, "image_files")
    images = image_src.read_png_images(files, keys=["path", "length"], alpha="black")
    sized = images.withColumn("area", F.col("width").cast("long") * F.col("height"))
    prints = pixel_ops.fingerprints(sized, ["path", "length", "area"]).dropDuplicates(["path"])
    ranked = prints.withColumn("rank", F.struct((-F.col("area")).alias("area"), (-F.col("length")).alias("length"), "path"))
    plan = sim_ops.stand_ins(ranked.select("path", "length", "rank", "hash_hex", *WORDS), 15)
    return save_table(
        plan.select("path", "keep", F.col("stand_in.path").alias("kept_path"), "distance", "length"),
        job_output(spark, root, "image_cleanup_plan"),
    )


def video_pairs_shared_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of videos sharing identical frames, with the Jaccard overlap of their distinct fingerprints."""
    per_video = inputs.frame_fingerprints(spark, root).select("video_id", "hash_hex").distinct()
    sizes = per_video.groupBy("video_id").agg(F.count(F.lit(1)).alias("n"))
    shared = (
        sim_ops.pairs_within_groups(per_video, "hash_hex", "video_id")
        .groupBy(F.col("video_id_a").alias("video_a"), F.col("video_id_b").alias("video_b"))
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    return (
        shared.join(sizes.select(F.col("video_id").alias("video_a"), F.col("n").alias("n_a")), "video_a")
        .join(sizes.select(F.col("video_id").alias("video_b"), F.col("n").alias("n_b")), "video_b")
        .select(
            "video_a",
            "video_b",
            "n_shared",
            (F.col("n_a") + F.col("n_b") - F.col("n_shared")).alias("n_union"),
            (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("jaccard"),
        )
    )


def video_pairs_near_footage(spark: SparkSession, root: str, max_distance: int = 8) -> DataFrame:
    """Pairs of videos holding frames within ``max_distance`` bits of each other, with each side's coverage.

    For videos a < b: n_near_a counts a's distinct fingerprints that have a
    counterpart among b's within ``max_distance`` bits (identical ones
    included), n_near_b likewise; coverage is that count over the video's
    distinct fingerprints, and min_distance the closest pair. Near pairs are
    counted where they are found, so a scene that recurs in many videos doesn't
    send each of its pairs on.
    """
    per_video = inputs.frame_fingerprints(spark, root).select("video_id", "hash_hex", *WORDS)
    near = sim_ops.hash_pairs(per_video, max_distance, 0, between="video_id")
    return near.select(
        F.col("video_id_a").alias("video_a"),
        F.col("video_id_b").alias("video_b"),
        "n_a",
        "n_b",
        "n_near_a",
        "n_near_b",
        (F.col("n_near_a") / F.col("n_a")).alias("coverage_a"),
        (F.col("n_near_b") / F.col("n_b")).alias("coverage_b"),
        F.col("min_distance").cast("int").alias("min_distance"),
    )


def approx_distinct_hashes_per_video(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct fingerprints per video (2 % relative standard error)."""
    return (
        inputs.frame_fingerprints(spark, root)
        .groupBy("video_id")
        .agg(
            F.count(F.lit(1)).alias("n_frames"),
            F.approx_count_distinct("hash_hex", 0.02).cast("double").alias("approx_distinct"),
        )
    )


IDENTICAL_FILE_GROUPS_SQL = """
SELECT sha256(content) AS content_sha256, count(*) AS n_files, min(octet_length(content))::BIGINT AS length,
       min(path) AS rep_path
FROM image_files WHERE octet_length(content) > 0
GROUP BY 1 HAVING count(*) >= 2
"""
