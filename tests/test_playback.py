"""Segments, playlists and preview sheets against plain loops over the same tables, and segments of clocks that jump."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pytest

from reelscan.functions import pixels as px
from reelscan.functions.png import decode_png
from reelscan.plans import playback
from reelscan.plans.outputs import job_output
from reelscan.sources.versions import read_current

from .conftest import data_root
from .oracles import sampled, table

SCALES = ["sf0.001", "sf0.01", "odd"]


def _segments(packets: pd.DataFrame, least: int = 30_000_000) -> dict[tuple, list]:
    """(video, segment) with its packets, each (seq, ts_us, bytes), found by reading every video in order."""
    out = {}
    for video, rows in packets.drop_duplicates(["video_id", "seq"]).sort_values("seq").groupby("video_id"):
        number, due = -1, None
        for r in rows.itertuples():
            if r.kind == "video" and r.is_key and not pd.isna(r.ts_us) and (due is None or r.ts_us >= due):
                number, due = number + 1, r.ts_us + least
            if number >= 0:
                out.setdefault((video, number), []).append((r.seq, None if pd.isna(r.ts_us) else int(r.ts_us), r.data))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_streaming_segments(spark, scale):
    root, want = data_root(scale), set()
    segments = _segments(table(root, "packets"))
    for (video, number), held in segments.items():
        following = segments.get((video, number + 1))
        end = following[0][1] if following else max(ts for _, ts, _ in held if ts is not None)
        start = held[0][1]
        want.add((video, number, held[0][0], held[-1][0], start, end - start, len(held), sum(len(data or b"") for *_, data in held)))
    rows = playback.package_videos_for_streaming(spark, root).select(
        "video_id", "segment_no", "first_seq", "last_seq", "start_us", "duration_us", "n_packets", "n_bytes"
    )
    rows = rows.collect()
    assert {tuple(r) for r in rows} == want
    assert len(rows) == len(want) > 0
    stored = read_current(spark, job_output(spark, root, "stream_segments"), ["video_id"]).collect()
    payloads = {(video, number, seq): data for (video, number), held in segments.items() for seq, _, data in held}
    assert {(r.video_id, r.segment_no, r.seq): None if r.data is None else bytes(r.data) for r in stored} == payloads
    assert len(stored) == len(payloads)


def test_segments_when_the_clock_jumps(spark):
    # Made up: key frames whose times run back, repeat and leap ahead.
    rng = np.random.default_rng(5)
    rows = [(v, i * 700, int(t), "video", True, b"") for v in range(20) for i, t in enumerate(rng.integers(0, 400, 60) + np.arange(60) * 5)]
    packets = spark.createDataFrame(rows, "video_id long, seq long, ts_us long, kind string, is_key boolean, data binary")
    want = {(*key, held[0][0]) for key, held in _segments(packets.toPandas(), 30).items()}
    got = playback.segment_starts(packets, 30).select("video_id", "segment_no", "seq").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert playback.segment_starts(packets.limit(0)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_preview_sheets(spark, scale):
    root, want, tiles = data_root(scale), {}, {}
    frames = sampled(root).sort_values(["video_id", "ts_us", "frame_no"])
    for (video, slot), rows in frames.groupby(["video_id", "slot_start_us"]):
        sheet = np.zeros((135, 288, 3), np.uint8)
        for i, r in enumerate(rows.itertuples()):
            x, y = i % 6 * 48, i // 6 * 27
            picture = np.frombuffer(r.data, np.uint8).reshape(1, r.height, r.width, 3)
            wx = np.array([[max(0, min(48 * a + 48, r.width * (c + 1)) - max(48 * a, r.width * c)) for a in range(r.width)] for c in range(48)])
            wy = np.array([[max(0, min(27 * a + 27, r.height * (c + 1)) - max(27 * a, r.height * c)) for a in range(r.height)] for c in range(27)])
            total = np.einsum("yh,hwc,xw->yxc", wy, picture[0].astype(np.int64), wx, optimize=True)
            sheet[y : y + 27, x : x + 48] = (2 * total + r.width * r.height) // (2 * r.width * r.height)
            tiles[video, r.ts_us, x, y] = tiles.get((video, r.ts_us, x, y), 0) + 1
        want[video, slot] = (rows.ts_us.tolist(), sheet.tobytes())
    rows = playback.build_preview_sheets(spark, root).collect()
    assert {(r.video_id, r.slot_start_us): (r.tile_ts_us, bytes(r.data)) for r in rows} == want
    assert len(rows) == len(want) > 0
    index = read_current(spark, job_output(spark, root, "preview_index"), ["video_id"]).collect()
    assert {(r.video_id, r.ts_us, r.x, r.y) for r in index} == set(tiles) and len(index) == sum(tiles.values())
    slot = rows[0]
    (path,) = {r.sheet for r in index if r.video_id == slot.video_id and r.ts_us == slot.tile_ts_us[0]}
    with pa.fs.LocalFileSystem().open_input_stream(path) as file:
        width, height, _, rgb = decode_png(file.read())
    assert (width, height) == (288, 135) and rgb[..., ::-1].tobytes() == bytes(slot.data)


def test_wide_tiles_keep_solid_colours():
    assert (px.thumbnails(np.full((1, 13, 17, 3), 77), 17, 13, 48, 27) == 77).all()
