"""What a player needs beside the pictures: segments that can be streamed, with playlists, and preview sheets for its timeline."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscan.operators import pixels as pixel_ops
from reelscan.operators.key_filter import with_keys_of
from reelscan.operators.ordered import first_at_or_after, greatest_before, last_marked, rows_in_ranges
from reelscan.operators.packets import SEQ_BUCKET, distinct_packets
from reelscan.operators.timeline import SLOT_US
from reelscan.plans import inputs
from reelscan.plans.outputs import job_output
from reelscan.session import checkpoint_dir
from reelscan.sources.sinks import write_frame_pngs
from reelscan.sources.tables import read_table
from reelscan.sources.versions import save_version

# Size of a preview tile in pixels, and tiles in a row and column of a sheet.
TILE_WIDTH, TILE_HEIGHT = 48, 27
SHEET_COLUMNS, SHEET_ROWS = 6, 5


def segment_starts(packets: DataFrame, least_us: int = SLOT_US) -> DataFrame:
    """(video_id, segment_no, seq, ts_us) of the key frames that segments of at least ``least_us`` begin with.

    Each segment begins at the first key frame at least ``least_us`` after the
    start of the one before. Such a frame is later than all key frames read
    before it, so only those are considered; among them time never runs back.
    Every one points to the next start after it. Following the pointers from a
    video's first key frame takes few rounds, since each doubles their reach.
    """
    checkpoint_dir(packets.sparkSession)
    keys = distinct_packets(packets.where("kind = 'video' AND is_key AND ts_us IS NOT NULL").select("video_id", "seq", "ts_us"))
    latest = greatest_before(keys, ["video_id"], "seq", "ts_us", SEQ_BUCKET).where("before IS NULL OR ts_us > before").checkpoint()
    wanted = latest.select("video_id", "seq", (F.col("ts_us") + least_us).alias("due_us"))
    jumps = first_at_or_after(latest, wanted, ["video_id"], ["seq"], "ts_us", "due_us", F.col("seq"), name="next")
    jumps = jumps.where("next IS NOT NULL").select("video_id", "seq", "next").checkpoint()
    starts = latest.where("before IS NULL").select("video_id", "seq", F.lit(0).cast("long").alias("segment_no"))
    reach = 1
    while True:
        further = starts.join(jumps, ["video_id", "seq"]).select("video_id", F.col("next").alias("seq"), F.col("segment_no") + reach)
        further = further.checkpoint()
        if further.isEmpty():
            return starts.join(latest, ["video_id", "seq"]).select("video_id", "segment_no", "seq", "ts_us")
        starts = starts.union(further)
        onward = jumps.select("video_id", F.col("seq").alias("next"), F.col("next").alias("then"))
        jumps = jumps.join(onward, ["video_id", "next"]).select("video_id", "seq", F.col("then").alias("next")).checkpoint()
        reach *= 2


def package_videos_for_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Divide every recording into segments of about 30 seconds that play without re-encoding, with a playlist per video.

    A segment holds all packets, in read order, from its key frame up to the
    next segment's. Packets with their payload are stored by video and segment,
    playlists by video; both replace the earlier ones of the same videos only.
    """
    packets = read_table(spark, root, "packets")
    size = F.coalesce(F.length("data"), F.lit(0)).alias("n_bytes")
    read = distinct_packets(packets.select("video_id", "seq", "ts_us", size))
    starts = segment_starts(packets).checkpoint()
    begins = starts.select("video_id", "seq", F.lit(True).alias("begins"))
    placed = last_marked(read.join(begins, ["video_id", "seq"], "left"), ["video_id"], "seq", "seq", F.col("begins"), SEQ_BUCKET, "start")
    held = placed.where("start IS NOT NULL").groupBy("video_id", F.col("start.t").alias("seq"))
    held = held.agg(
        F.max("seq").alias("last_seq"), F.count("*").alias("n_packets"), F.sum("n_bytes").alias("n_bytes"), F.max("ts_us").alias("last_us")
    )
    following = starts.select("video_id", (F.col("segment_no") - 1).alias("segment_no"), F.col("ts_us").alias("next_us"))
    segments = starts.join(held, ["video_id", "seq"]).join(following, ["video_id", "segment_no"], "left").select(
        "video_id",
        "segment_no",
        F.col("seq").alias("first_seq"),
        "last_seq",
        F.col("ts_us").alias("start_us"),
        (F.coalesce("next_us", "last_us") - F.col("ts_us")).alias("duration_us"),
        "n_packets",
        "n_bytes",
    )
    segments = segments.checkpoint()
    everything = packets.select("video_id", "seq", "ts_us", "kind", "is_key", "data")
    cut = rows_in_ranges(everything, segments, ["video_id"], ["segment_no"], "seq", "first_seq", "last_seq", SEQ_BUCKET)
    # Repeated packets meet in the task that writes their segment, so payloads are shuffled once.
    cut = cut.repartition("video_id", "segment_no").dropDuplicates(["video_id", "segment_no", "seq"])
    videos, by_segment = packets.select("video_id"), ["video_id", "segment_no"]
    save_version(cut, job_output(spark, root, "stream_segments"), keys=["video_id"], partition_by=by_segment, of=videos)
    playlist = segments.repartition("video_id").sortWithinPartitions(*by_segment)
    return save_version(playlist, job_output(spark, root, "playlists"), keys=["video_id"], partition_by=["video_id"], of=videos)


def _lay_out_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the tiles of each slot on a black sheet, row by row."""
    for batch in batches:
        sheets = []
        for tiles in batch.column("tiles").to_pylist():
            sheet = np.zeros((SHEET_ROWS * SHEET_COLUMNS, TILE_HEIGHT, TILE_WIDTH, 3), np.uint8)
            sheet[: len(tiles)] = np.frombuffer(b"".join(tiles), np.uint8).reshape(len(tiles), TILE_HEIGHT, TILE_WIDTH, 3)
            sheets.append(sheet.reshape(SHEET_ROWS, SHEET_COLUMNS, TILE_HEIGHT, TILE_WIDTH, 3).swapaxes(1, 2).tobytes())
        yield batch.drop_columns(["tiles"]).append_column("data", pa.array(sheets, pa.binary()))


def build_preview_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The sheets of small pictures that a player shows while the viewer drags along the timeline, one per 30-second slot.

    Frames are scaled down where they are read, so only tiles are shuffled.
    Each sheet is written as a PNG in its video's folder; an index stored by
    video gives every tile's time, sheet and position in pixels.
    """
    frame, sampled = ["video_id", "frame_no"], inputs.sampled(spark, root)
    pixels = with_keys_of(inputs.valid_pixels(spark, root), sampled, frame)
    tiles = pixel_ops.scaled_images(pixels, frame, TILE_WIDTH, TILE_HEIGHT).join(sampled, frame).dropDuplicates(frame)
    in_order = F.array_sort(F.collect_list(F.struct("ts_us", "frame_no", "data")))
    slots = tiles.groupBy("video_id", "slot_start_us").agg(in_order.alias("tiles"))
    slots = slots.select("video_id", "slot_start_us", F.col("tiles.ts_us").alias("tile_ts_us"), F.col("tiles.data").alias("tiles"))
    sheets = slots.mapInArrow(_lay_out_tiles, "video_id long, slot_start_us long, tile_ts_us array<long>, data binary")
    sheets = save_version(sheets, job_output(spark, root, "preview_sheets"), keys=["video_id"])

    named = sheets.select(
        "video_id",
        F.floor(F.col("slot_start_us") / SLOT_US).alias("frame_no"),
        F.col("slot_start_us").alias("ts_us"),
        F.lit(SHEET_COLUMNS * TILE_WIDTH).alias("width"),
        F.lit(SHEET_ROWS * TILE_HEIGHT).alias("height"),
        "data",
    )
    files = write_frame_pngs(named, job_output(spark, root, "preview_images"), keys=["video_id"])
    files = files.select("video_id", F.col("ts_us").alias("slot_start_us"), F.col("path").alias("sheet"))
    each = sheets.select("video_id", "slot_start_us", F.posexplode("tile_ts_us").alias("tile", "ts_us")).join(files, ["video_id", "slot_start_us"])
    index = each.select(
        "video_id",
        "ts_us",
        "sheet",
        (F.col("tile") % SHEET_COLUMNS * TILE_WIDTH).alias("x"),
        (F.floor(F.col("tile") / SHEET_COLUMNS) * TILE_HEIGHT).cast("int").alias("y"),
    )
    save_version(index.repartition("video_id"), job_output(spark, root, "preview_index"), keys=["video_id"], partition_by=["video_id"])
    return sheets
