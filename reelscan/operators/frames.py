"""Decoded frames: validity checks, the clean frame table and per-video summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscan.operators.key_filter import distinct_by_key

FRAME_KEYS = ("video_id", "frame_no")
FRAME_COLUMNS = ("video_id", "frame_no", "ts_us", "width", "height", "data", "ingested_at")


def _expected_bytes() -> F.Column:
    return F.lit(3) * F.col("width").cast("long") * F.col("height").cast("long")


def frame_fault() -> F.Column:
    """Why a frame row cannot be used, or null: null_data, bad_size or bad_length (first that applies)."""
    return (
        F.when(F.col("data").isNull(), F.lit("null_data"))
        .when((F.col("width") <= 0) | (F.col("height") <= 0), F.lit("bad_size"))
        .when(F.length("data").cast("long") != _expected_bytes(), F.lit("bad_length"))
    )


def is_valid_frame() -> F.Column:
    return (
        F.col("data").isNotNull()
        & (F.col("width") > 0)
        & (F.col("height") > 0)
        & (F.length("data").cast("long") == _expected_bytes())
    )


def valid_frames(frames: DataFrame) -> DataFrame:
    """Rows that pass the checks, duplicates still in (a narrow filter, no shuffle)."""
    return frames.where(is_valid_frame())


def clean_frames(frames: DataFrame) -> DataFrame:
    """Valid frames, one row per (video_id, frame_no), all columns unchanged.

    Rows equal in the key are identical, so any copy may be kept; arrival
    order and lateness never matter. Only repeated frames are shuffled.
    """
    return distinct_by_key(valid_frames(frames.select(*FRAME_COLUMNS)), FRAME_KEYS)


def frame_keys(frames: DataFrame) -> DataFrame:
    """(video_id, frame_no, ts_us) of the clean frames, computed without moving pixel bytes.

    The validity test reads ``data`` only for its length; the de-duplicating
    shuffle carries 24-byte keys.
    """
    return valid_frames(frames).select("video_id", "frame_no", "ts_us").dropDuplicates(list(FRAME_KEYS))


def validate_frames(frames: DataFrame, videos: DataFrame) -> DataFrame:
    """The quarantine: one row per failing (video_id, frame_no) with the first reason.

    Reasons: null_data, bad_size, bad_length, then unknown_video for frames of
    videos missing from ``videos``. The catalogue side is the distinct video
    ids, one small row per video.
    """
    known = videos.select("video_id").distinct().withColumn("known", F.lit(True))
    checked = (
        frames.select(
            "video_id",
            "frame_no",
            "ts_us",
            F.length("data").alias("n_bytes"),
            frame_fault().alias("fault"),
        )
        .join(known, "video_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("fault").isNotNull(), F.col("fault")).when(
                F.col("known").isNull(), F.lit("unknown_video")
            ),
        )
        .where(F.col("reason").isNotNull())
    )
    return checked.select("video_id", "frame_no", "ts_us", "n_bytes", "reason").dropDuplicates(list(FRAME_KEYS))


def describe_videos_from_frames(clean: DataFrame) -> DataFrame:
    """Frame count, time range, implied duration and proxy size of each video.

    duration = last + (last - first) div (n - 1), or last + 1 for one frame; the
    size is that of the lowest frame_no. One aggregate with partial results.
    """
    agg = clean.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.min("ts_us").alias("first_ts_us"),
        F.max("ts_us").alias("last_ts_us"),
        F.min_by(F.struct("width", "height"), F.col("frame_no")).alias("size"),
    )
    duration = F.when(F.col("n_frames") == 1, F.col("last_ts_us") + 1).otherwise(
        F.col("last_ts_us")
        + F.expr("(last_ts_us - first_ts_us) div (n_frames - 1)")
    )
    return agg.select(
        "video_id",
        "n_frames",
        "first_ts_us",
        "last_ts_us",
        duration.alias("duration_us"),
        F.col("size.width").alias("width"),
        F.col("size.height").alias("height"),
    )


CLEAN_FRAMES_SQL = """
SELECT DISTINCT ON (video_id, frame_no) video_id, frame_no, ts_us, width, height, data, ingested_at
FROM frames
WHERE data IS NOT NULL AND width > 0 AND height > 0 AND octet_length(data) = 3 * width * height
"""

VALIDATE_FRAMES_SQL = """
SELECT DISTINCT video_id, frame_no, ts_us, n_bytes, reason FROM (
  SELECT f.video_id, f.frame_no, f.ts_us, octet_length(f.data)::INTEGER AS n_bytes,
         CASE WHEN f.data IS NULL THEN 'null_data'
              WHEN f.width <= 0 OR f.height <= 0 THEN 'bad_size'
              WHEN octet_length(f.data) <> 3 * f.width * f.height THEN 'bad_length'
              WHEN f.video_id NOT IN (SELECT video_id FROM videos) THEN 'unknown_video'
         END AS reason
  FROM frames f)
WHERE reason IS NOT NULL
"""

DESCRIBE_VIDEOS_FROM_FRAMES_SQL = """
WITH c AS (""" + CLEAN_FRAMES_SQL + """)
SELECT video_id, count(*) AS n_frames, min(ts_us) AS first_ts_us, max(ts_us) AS last_ts_us,
       CASE WHEN count(*) = 1 THEN max(ts_us) + 1
            ELSE max(ts_us) + (max(ts_us) - min(ts_us)) // (count(*) - 1) END AS duration_us,
       arg_min(width, frame_no) AS width, arg_min(height, frame_no) AS height
FROM c GROUP BY video_id
"""
