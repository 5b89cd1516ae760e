"""The video catalogue: the latest probe of each video."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOGUE_COLUMNS = (
    "video_id",
    "path",
    "probed_at",
    "duration_us",
    "width",
    "height",
    "frame_rate",
    "format",
    "video_codec",
    "video_bitrate",
    "audio_channels",
    "audio_codec",
    "audio_bitrate",
    "sample_rate",
)


def latest_probes(videos: DataFrame, key: str = "video_id", order: str = "probed_at") -> DataFrame:
    """One row per ``key``: the whole row with the largest ``order``, nulls kept.

    A single hash aggregate with map-side partial results: each task keeps only
    its newest row per key before the shuffle, so a video probed many times
    costs one row per task. Rows equal in (key, order) are identical copies.
    """
    cols = videos.columns
    return (
        videos.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("latest"))
        .select(*[F.col(f"latest.{c}").alias(c) for c in cols])
    )


def latest_video_catalogue(videos: DataFrame) -> DataFrame:
    """The current catalogue: the newest probe of every video, all columns unchanged."""
    return latest_probes(videos.select(*CATALOGUE_COLUMNS))


LATEST_VIDEO_CATALOGUE_SQL = """
SELECT video_id, path, probed_at, duration_us, width, height, frame_rate, format, video_codec,
       video_bitrate, audio_channels, audio_codec, audio_bitrate, sample_rate
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY probed_at DESC) AS rk FROM videos)
WHERE rk = 1
"""
