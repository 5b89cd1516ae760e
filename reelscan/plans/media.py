"""Jobs over the catalogue, frames, packets and clip requests.

Every job takes a session and the folder holding the input tables and returns
a DataFrame. Jobs that maintain a stored table write it under the session's
output folder and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscan.operators import frames as frame_ops
from reelscan.operators import packets as packet_ops
from reelscan.operators import timeline
from reelscan.operators.ordered import previous_row
from reelscan.operators.upsert import keep_newest, merge_into
from reelscan.plans import inputs
from reelscan.plans.outputs import job_output
from reelscan.sources.sinks import save_table
from reelscan.sources.tables import read_table
from reelscan.sources.versions import save_version

# The default export and cut range of the single-clip tools: 25 s to 35 s.
DEFAULT_RANGE_US = (25_000_000, 35_000_000)
# Bytes of a source file's name that go into the name of its clip.
LONGEST_NAME = 150


def latest_video_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Merge every probe into the stored catalogue by video_id; the newest probe wins and re-runs change nothing."""
    return merge_into(
        inputs.catalogue(spark, root),
        job_output(spark, root, "catalogue"),
        keep_newest(["video_id"], "probed_at"),
    )


def validate_frames(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of unusable frame rows, with the first failing reason, written as a table."""
    q = frame_ops.validate_frames(read_table(spark, root, "frames"), read_table(spark, root, "videos"))
    return save_table(q, job_output(spark, root, "frame_quarantine"))


def clean_frames(spark: SparkSession, root: str) -> DataFrame:
    """The clean frame table, written partitioned by video, with the quarantine beside it."""
    validate_frames(spark, root)
    return save_table(
        inputs.clean(spark, root),
        job_output(spark, root, "clean_frames"),
        partition_by=["video_id"],
        spread=[timeline.slot_start("ts_us")],
    ).select(*frame_ops.FRAME_COLUMNS)


def describe_videos_from_frames(spark: SparkSession, root: str) -> DataFrame:
    keys = frame_ops.valid_frames(read_table(spark, root, "frames")).select(
        "video_id", "frame_no", "ts_us", "width", "height"
    )
    return frame_ops.describe_videos_from_frames(keys.dropDuplicates(["video_id", "frame_no"]))


def duration_check(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued duration against the duration implied by the frames, per catalogued video."""
    cat = inputs.catalogue(spark, root).select("video_id", F.col("duration_us").alias("catalogue_duration_us"))
    implied = describe_videos_from_frames(spark, root).select(
        "video_id", F.col("duration_us").alias("frames_duration_us")
    )
    return cat.join(implied, "video_id", "left").select(
        "video_id",
        "catalogue_duration_us",
        "frames_duration_us",
        (F.col("catalogue_duration_us") - F.col("frames_duration_us")).alias("diff_us"),
    )


def frame_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring frames further apart than twice the catalogued frame period."""
    rates = inputs.catalogue(spark, root).where(F.col("frame_rate") > 0).select("video_id", "frame_rate")
    keys = inputs.keys(spark, root).join(rates.select("video_id"), "video_id", "left_semi")
    with_prev = previous_row(keys, ["video_id"], "ts_us", "frame_no")
    gaps = (
        with_prev.where(F.col("prev").isNotNull())
        .join(rates, "video_id")
        .select(
            "video_id",
            F.col("prev.tie").alias("prev_frame_no"),
            "frame_no",
            F.col("prev.t").alias("prev_ts_us"),
            "ts_us",
            (F.col("ts_us") - F.col("prev.t")).alias("gap_us"),
            "frame_rate",
        )
    )
    return gaps.where(F.col("gap_us").cast("double") > F.lit(2_000_000.0) / F.col("frame_rate")).drop("frame_rate")


def video_time_slots(spark: SparkSession, root: str) -> DataFrame:
    return inputs.slots(spark, root)


def sample_frames_per_slot(spark: SparkSession, root: str) -> DataFrame:
    return inputs.sampled(spark, root)


def slot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per slot: frames present, frames sampled and the first frame time."""
    slots = inputs.slots(spark, root)
    keys = inputs.keys(spark, root)
    slotted = timeline.frames_in_slots(keys, inputs.catalogue(spark, root))
    present = slotted.groupBy("video_id", "slot_start_us").agg(
        F.count(F.lit(1)).alias("n_frames"), F.min("ts_us").alias("first_ts_us")
    )
    taken = timeline.sample_frames(slotted).groupBy("video_id", "slot_start_us").agg(
        F.count(F.lit(1)).alias("n_sampled")
    )
    return (
        slots.join(present, ["video_id", "slot_start_us"], "left")
        .join(taken, ["video_id", "slot_start_us"], "left")
        .select(
            "video_id",
            "slot_start_us",
            F.coalesce("n_frames", F.lit(0).cast("long")).alias("n_frames"),
            F.coalesce("n_sampled", F.lit(0).cast("long")).alias("n_sampled"),
            "first_ts_us",
        )
    )


def clip_frame_membership(spark: SparkSession, root: str) -> DataFrame:
    return timeline.clip_membership(inputs.keys(spark, root), inputs.slots(spark, root), closing_frame=True)


def half_open_clip_membership(spark: SparkSession, root: str) -> DataFrame:
    return timeline.clip_membership(inputs.keys(spark, root), inputs.slots(spark, root), closing_frame=False)


def split_video_clips(spark: SparkSession, root: str) -> DataFrame:
    """Cut every catalogued video into 30 s silent clips and write them with a manifest.

    Clip frames are written partitioned by (video_id, clip_start_us) as a new
    version, which replaces the earlier clips of the catalogued videos once it
    is complete; those of other videos stay.
    """
    cat = inputs.catalogue(spark, root)
    frames = frame_ops.valid_frames(read_table(spark, root, "frames")).select(
        "video_id", "frame_no", "ts_us", "width", "height", "data"
    )
    clips = save_version(
        timeline.clip_pixels(frames, timeline.time_slots(cat)),
        job_output(spark, root, "clips"),
        keys=["video_id"],
        partition_by=["video_id", "clip_start_us"],
        of=cat,
    )
    manifest = (
        clips.groupBy("video_id", "clip_start_us")
        .agg(
            F.min("ts_us").alias("first_ts_us"),
            F.max("ts_us").alias("last_ts_us"),
            F.count(F.lit(1)).alias("n_frames"),
        )
        .join(cat, "video_id")
        .select(
            "video_id",
            "clip_start_us",
            "first_ts_us",
            "last_ts_us",
            "n_frames",
            F.concat(
                F.col("clip_start_us").cast("string"), F.lit("-"), F.substring_index(F.col("path"), "/", -1)
            ).alias("name"),
            "width",
            "height",
            "frame_rate",
            "format",
            "video_codec",
            "video_bitrate",
        )
    )
    return save_version(manifest, job_output(spark, root, "clip_manifest"), keys=["video_id"], of=cat)


def select_video_packets(spark: SparkSession, root: str) -> DataFrame:
    return packet_ops.select_stream(
        read_table(spark, root, "packets").select("video_id", "seq", "ts_us", "is_key", "kind"), "video"
    ).select("video_id", "seq", "ts_us", "is_key")


def select_key_frames(spark: SparkSession, root: str) -> DataFrame:
    return packet_ops.select_stream(
        read_table(spark, root, "packets").select("video_id", "seq", "ts_us", "is_key", "kind"), "video", key_only=True
    ).select("video_id", "seq", "ts_us")


def describe_packet_streams(spark: SparkSession, root: str) -> DataFrame:
    return packet_ops.describe_packet_streams(read_table(spark, root, "packets"))


def validate_clip_requests(spark: SparkSession, root: str) -> DataFrame:
    """A verdict per clip request; rejected requests are written to a quarantine table."""
    verdicts = packet_ops.validate_clip_requests(
        read_table(spark, root, "clip_requests"), read_table(spark, root, "videos")
    )
    save_table(verdicts.where(F.col("verdict") != "ok"), job_output(spark, root, "request_quarantine"))
    return verdicts


def _ok_requests(spark: SparkSession, root: str) -> DataFrame:
    return packet_ops.ok_requests(
        packet_ops.validate_clip_requests(read_table(spark, root, "clip_requests"), read_table(spark, root, "videos"))
    )


def extract_clip_with_audio(spark: SparkSession, root: str) -> DataFrame:
    """Packets of every valid request's range with audio, written with their payload under each request id."""
    packets, requests = read_table(spark, root, "packets"), _ok_requests(spark, root)
    cut = packet_ops.extract_ranges(packets, requests)
    return packet_ops.save_clips(cut, packets, job_output(spark, root, "request_clips"), requests).drop("data")


def clip_request_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per served clip request: packet span, counts by kind, key frames and payload bytes.

    The same cut as ``extract_clip_with_audio``; a request whose range holds
    no packet gets no row. Used to bill served clips and to check them
    against the stored clip partitions.
    """
    cut = packet_ops.extract_ranges(read_table(spark, root, "packets"), _ok_requests(spark, root), payload_bytes=True)
    return packet_ops.clip_manifest(cut)


def extract_clips_25s_to_35s(spark: SparkSession, root: str) -> DataFrame:
    """The 25 s to 35 s cut with audio of every video, one clip per video named by start and source file."""
    packets = read_table(spark, root, "packets")
    start, end = DEFAULT_RANGE_US
    ranges = packets.select("video_id").distinct().select(
        "video_id",
        F.col("video_id").alias("range_id"),
        F.lit(start).cast("long").alias("start_us"),
        F.lit(end).cast("long").alias("end_us"),
    )
    cut = packet_ops.extract_ranges(packets, ranges, "range_id").drop("range_id")
    file_name = F.substring_index(F.col("path"), "/", -1)
    # Names of folders are limited in length, and the clip's is one.
    short = F.when(F.octet_length(file_name) > LONGEST_NAME, F.sha1("path")).otherwise(file_name)
    names = inputs.catalogue(spark, root).select("video_id", F.concat(F.lit(f"{start}-"), short).alias("clip_name"))
    named = cut.join(names, "video_id", "left").withColumn(
        "clip_name", F.coalesce("clip_name", F.concat(F.lit(f"{start}-"), F.col("video_id").cast("string")))
    )
    stored = save_version(
        packet_ops.with_payload(named, packets).repartition("video_id"),
        job_output(spark, root, "default_range_clips"),
        keys=["video_id"],
        partition_by=["video_id", "clip_name"],
        of=ranges,
    )
    return stored.select("video_id", "seq", "ts_us", "kind", "is_key")


def keyframe_seek_points(spark: SparkSession, root: str) -> DataFrame:
    return packet_ops.keyframe_seek_points(read_table(spark, root, "packets"), _ok_requests(spark, root))


def frames_for_clip_requests(spark: SparkSession, root: str) -> DataFrame:
    return timeline.frames_in_requests(inputs.keys(spark, root), _ok_requests(spark, root))


def frames_25s_to_35s(spark: SparkSession, root: str) -> DataFrame:
    start, end = DEFAULT_RANGE_US
    # Valid rows, not yet de-duplicated, so the time filter reaches the scan;
    # repeated rows are identical and removed at the end.
    raw = frame_ops.valid_frames(read_table(spark, root, "frames")).select("video_id", "frame_no", "ts_us")
    return timeline.frames_between(raw, start, end).dropDuplicates(["video_id", "frame_no"])


def slots_to_decode_again(spark: SparkSession, root: str) -> DataFrame:
    """The 30-second slots with picture packets that have no usable frame: the work list for repairing the frame table."""
    times = frame_ops.valid_frames(read_table(spark, root, "frames")).select("video_id", "ts_us")
    return packet_ops.slots_without_frames(read_table(spark, root, "packets"), times)


def cut_clips_without_reencoding(spark: SparkSession, root: str) -> DataFrame:
    """A clip with payload per valid request that a player can decode, stored with the source's encoding settings."""
    packets = read_table(spark, root, "packets")
    requests = _ok_requests(spark, root)
    settings = requests.select("request_id", "video_id").join(inputs.catalogue(spark, root), "video_id")
    save_version(settings, job_output(spark, root, "playable_clip_settings"), keys=["request_id"], of=requests)
    cut = packet_ops.playable_cuts(packets, requests)
    return packet_ops.save_clips(cut, packets, job_output(spark, root, "playable_clips"), requests).select(
        "request_id", "seq", "clip_ts_us", "kind", "is_key", "preroll", "data"
    )
