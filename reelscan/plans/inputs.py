"""Shared inputs of the jobs, each derived lazily from the raw tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscan.operators import catalogue as cat_ops
from reelscan.operators import frames as frame_ops
from reelscan.operators import pixels as pixel_ops
from reelscan.operators import timeline
from reelscan.session import checkpoint_dir
from reelscan.sources.images import read_png_images
from reelscan.sources.tables import read_table


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    return cat_ops.latest_video_catalogue(read_table(spark, root, "videos"))


def clean(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.clean_frames(read_table(spark, root, "frames"))


def keys(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.frame_keys(read_table(spark, root, "frames"))


def slots(spark: SparkSession, root: str) -> DataFrame:
    return timeline.time_slots(catalogue(spark, root))


def sampled(spark: SparkSession, root: str) -> DataFrame:
    """(video_id, slot_start_us, frame_no, ts_us) of the frames the search scores."""
    return timeline.sample_frames(timeline.frames_in_slots(keys(spark, root), catalogue(spark, root)))


def valid_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Pixel rows of every valid frame, repeated rows included; turn them into small rows before any shuffle."""
    return frame_ops.valid_frames(read_table(spark, root, "frames")).select(
        "video_id", "frame_no", "width", "height", "data"
    )


def probe_count(spark: SparkSession, root: str) -> int:
    """Rows of the probe table, an upper bound on readable probes (answered from Parquet metadata)."""
    return read_table(spark, root, "probes").count()


def probe_images(spark: SparkSession, root: str, alpha: str = "drop") -> DataFrame:
    """Readable probe pictures as BGR rows keyed by query_id, decoded once per job."""
    return read_png_images(read_table(spark, root, "probes"), keys=["query_id"], alpha=alpha)


def probe_histograms(spark: SparkSession, root: str, with_totals: bool = False) -> DataFrame:
    return pixel_ops.hs_histograms(probe_images(spark, root), ["query_id"], with_totals=with_totals)


def stored_probe_histograms(spark: SparkSession, root: str) -> DataFrame:
    """The probes' histograms with totals, written to the checkpoint folder so that each picture is decoded once per job."""
    checkpoint_dir(spark)
    return probe_histograms(spark, root, with_totals=True).checkpoint()


def readable_probe_ids(probe_hists: DataFrame) -> DataFrame:
    """Query ids of readable probes: every decoded picture has at least one non-empty bin."""
    return probe_hists.select("query_id").distinct()


def image_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """(path, hash_hex, w0..w3) of every readable image file, alpha composited onto black."""
    images = read_png_images(read_table(spark, root, "image_files"), alpha="black")
    return pixel_ops.fingerprints(images, ["path"])


def stored_image_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The image files' fingerprints, kept in the checkpoint folder for jobs that read them more than once."""
    checkpoint_dir(spark)
    return image_fingerprints(spark, root).checkpoint()


def frame_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """(video_id, frame_no, ts_us, hash_hex, w0..w3) of every valid frame.

    Hashes are computed on valid rows before de-duplication, so the shuffle
    that removes repeated rows carries 60-byte fingerprints, not pixels.
    """
    valid = frame_ops.valid_frames(read_table(spark, root, "frames"))
    fps = pixel_ops.fingerprints(valid, ["video_id", "frame_no", "ts_us"])
    return fps.dropDuplicates(["video_id", "frame_no"])


def probe_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return pixel_ops.fingerprints(probe_images(spark, root, alpha="black"), ["query_id"])


def videos_with_slots(spark: SparkSession, root: str) -> DataFrame:
    return catalogue(spark, root).where(F.col("duration_us") > 0).select("video_id")
