"""Search-by-image jobs: histograms, scores, slot winners and best matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelscan.operators import pixels as pixel_ops
from reelscan.operators import search as search_ops
from reelscan.operators.key_filter import with_keys_of
from reelscan.plans import inputs
from reelscan.plans.outputs import job_output
from reelscan.sources.images import read_png_images
from reelscan.sources.sinks import save_table
from reelscan.sources.tables import read_table
from reelscan.sources.versions import save_version

FRAME_KEYS = ["video_id", "frame_no"]
SAMPLED_KEYS = ["video_id", "slot_start_us", "frame_no", "ts_us"]


def probe_hs_histograms(spark: SparkSession, root: str) -> DataFrame:
    return inputs.probe_histograms(spark, root)


def _frame_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Packed histograms of every valid frame; repeated frames are dropped after their pixels have become counts."""
    return pixel_ops.packed_histograms(inputs.valid_pixels(spark, root), FRAME_KEYS).dropDuplicates(FRAME_KEYS)


def _normalized_histograms(spark: SparkSession, root: str) -> DataFrame:
    return pixel_ops.normalize_histograms(_frame_histograms(spark, root), FRAME_KEYS)


def frame_hs_histograms(spark: SparkSession, root: str) -> DataFrame:
    return pixel_ops.bin_rows(_frame_histograms(spark, root), FRAME_KEYS, "counts", "n")


def normalized_histograms(spark: SparkSession, root: str) -> DataFrame:
    return pixel_ops.bin_rows(_normalized_histograms(spark, root), FRAME_KEYS, "shares", "value").where("value > 0")


def dense_normalized_histograms(spark: SparkSession, root: str) -> DataFrame:
    return pixel_ops.dense_histograms(_normalized_histograms(spark, root), FRAME_KEYS)


def hsv_pixels(spark: SparkSession, root: str) -> DataFrame:
    return pixel_ops.hsv_pixels(inputs.clean(spark, root), ["video_id", "frame_no"])


def hsv_planes(spark: SparkSession, root: str) -> DataFrame:
    return pixel_ops.hsv_planes(inputs.clean(spark, root), ["video_id", "frame_no"])


def sampled_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Packed histograms of the sampled frames, carrying slot and time; hardly any other frame is counted."""
    sampled = inputs.sampled(spark, root)
    pixels = with_keys_of(inputs.valid_pixels(spark, root), sampled, FRAME_KEYS)
    return pixel_ops.packed_histograms(pixels, FRAME_KEYS).join(sampled, FRAME_KEYS).dropDuplicates(FRAME_KEYS)


def _sampled_scores(spark: SparkSession, root: str, probes: DataFrame, all_pairs: bool = False) -> DataFrame:
    """Scores of the sampled frames, computed where the frames are read; only scores are shuffled.

    Few other frames are scored: the sampled keys are known before, and marks of them pick the rows.
    """
    keys, sampled = ["video_id", "frame_no"], inputs.sampled(spark, root)
    scores = search_ops.score_images(with_keys_of(inputs.valid_pixels(spark, root), sampled, keys), keys, probes, all_pairs)
    return scores.join(sampled, keys).dropDuplicates([*keys, "query_id"])


def build_histogram_index(spark: SparkSession, root: str) -> DataFrame:
    """Store the sampled frames' histograms, partitioned by video, so later probe sets skip decoding."""
    # Each slot is brought together before its histograms become many rows.
    sampled = sampled_histograms(spark, root).repartition("video_id", "slot_start_us")
    return save_version(
        pixel_ops.bin_rows(sampled, SAMPLED_KEYS, "counts", "n"),
        job_output(spark, root, "histogram_index"),
        keys=["video_id"],
        partition_by=["video_id"],
        of=inputs.catalogue(spark, root),
    ).select("video_id", "slot_start_us", "frame_no", "ts_us", "bin", "n")


def _scored(spark: SparkSession, root: str, index: DataFrame | None = None):
    """Scores of sampled frames sharing a bin with a probe, from pixels or from a stored histogram index."""
    probes = inputs.stored_probe_histograms(spark, root)
    bound = inputs.probe_count(spark, root)
    if index is not None:
        scores = search_ops.score_overlapping(index, SAMPLED_KEYS, probes, bound)
    else:
        scores = _sampled_scores(spark, root, probes)
    return scores, inputs.readable_probe_ids(probes), bound


def frame_probe_scores(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every sampled frame with every readable probe, disjoint pairs included."""
    scores = _sampled_scores(spark, root, inputs.probe_histograms(spark, root), all_pairs=True)
    return scores.select("query_id", "video_id", "frame_no", "ts_us", "score")


def search_slot_maxima(spark: SparkSession, root: str) -> DataFrame:
    scores, probe_ids, bound = _scored(spark, root)
    return search_ops.slot_maxima(search_ops.slot_winners(scores), inputs.slots(spark, root), probe_ids, bound)


def search_with_index(spark: SparkSession, root: str, index: DataFrame) -> DataFrame:
    """The search answered from a stored histogram index instead of decoding frames."""
    per_frame = Window.partitionBy("video_id", "frame_no")
    hists = index.select(
        *SAMPLED_KEYS,
        "bin",
        "n",
        F.sum("n").over(per_frame).alias("total"),
        F.sum(F.col("n") * F.col("n")).over(per_frame).alias("sumsq"),
    )
    scores, probe_ids, bound = _scored(spark, root, hists)
    return search_ops.best_per_video(
        search_ops.slot_winners(scores), inputs.videos_with_slots(spark, root), probe_ids, bound
    )


def search_image_by_video(spark: SparkSession, root: str) -> DataFrame:
    """For each readable probe and catalogued video: the best matching moment and its score.

    Writes the matches table and returns it.
    """
    scores, probe_ids, bound = _scored(spark, root)
    best = search_ops.best_per_video(
        search_ops.slot_winners(scores), inputs.videos_with_slots(spark, root), probe_ids, bound
    )
    return save_table(best, job_output(spark, root, "matches"))


def best_match_in_library(spark: SparkSession, root: str) -> DataFrame:
    scores, probe_ids, _ = _scored(spark, root)
    return search_ops.best_in_library(search_ops.slot_winners(scores), inputs.videos_with_slots(spark, root), probe_ids)


def top_moments_per_probe(spark: SparkSession, root: str) -> DataFrame:
    scores, _, _ = _scored(spark, root)
    return search_ops.top_moments(search_ops.slot_winners(scores), 10)


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each probe's frame scores (rank error below 0.1 %)."""
    scores = frame_probe_scores(spark, root)
    return scores.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.percentile_approx("score", [0.5, 0.9, 0.99], 10_000).alias("q"),
    ).select(
        "query_id",
        "n_scores",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def search_image_files_by_colour(spark: SparkSession, root: str) -> DataFrame:
    """The five image files whose colours correlate best with each probe."""
    images = read_png_images(read_table(spark, root, "image_files"))
    scores = search_ops.score_images(images, ["path"], inputs.probe_histograms(spark, root), all_pairs=True)
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("path"))
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 5)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "path", "score")
    )

