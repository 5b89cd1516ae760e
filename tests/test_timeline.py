"""Slots, sampling, clip membership and the bucketed order lookups on small hand-built frame tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelscan.operators import timeline

KEYS = "video_id long, frame_no long, ts_us long"


def _keys(spark, times, vid=1):
    return spark.createDataFrame([(vid, i, int(t)) for i, t in enumerate(times)], KEYS)


def _cat(spark, rows):
    return spark.createDataFrame(rows, "video_id long, duration_us long")


def test_slot_counts(spark):
    cat = _cat(spark, [(1, 0), (2, 60_000_000), (3, 60_000_001), (4, None), (5, -5)])
    got = {r.video_id: r.n for r in timeline.time_slots(cat).groupBy("video_id").agg(F.count("*").alias("n")).collect()}
    assert got == {2: 2, 3: 3}
    last = timeline.time_slots(cat).where("video_id = 3").agg(F.max("slot_end_us")).collect()[0][0]
    assert last == 60_000_001


def _members(spark, times, duration, closing):
    keys = _keys(spark, [t * 1_000_000 for t in times])
    slots = timeline.time_slots(_cat(spark, [(1, duration)]))
    rows = timeline.clip_membership(keys, slots, closing_frame=closing).collect()
    out = {}
    for r in rows:
        out.setdefault(r.clip_start_us // 1_000_000, []).append(r.ts_us // 1_000_000)
    return {k: sorted(v) for k, v in out.items()}


def test_boundary_frame_in_both_clips(spark):
    assert _members(spark, [29, 30, 31], 90_000_000, True) == {0: [29, 30], 30: [30, 31]}
    assert _members(spark, [0, 70], 90_000_000, True) == {0: [0, 70], 30: [70], 60: [70]}
    assert _members(spark, [29, 30, 31], 90_000_000, False) == {0: [29], 30: [30, 31]}


def test_sampling_drifts_with_frame_times(spark):
    times = [i * 300_000 for i in range(100)]
    keys = _keys(spark, times)
    slotted = timeline.frames_in_slots(keys, _cat(spark, [(1, 30_000_000)]))
    got = sorted(r.ts_us for r in timeline.sample_frames(slotted).collect())
    assert got[:3] == [0, 1_200_000, 2_400_000]
    assert len(got) == 25


def test_frames_between_closing_frame(spark):
    times = [i * 300_000 for i in range(200)]
    keys = _keys(spark, times)
    got = sorted(r.ts_us for r in timeline.frames_between(keys, 25_000_000, 35_000_000).collect())
    assert len(got) == 34 and got[0] == 25_200_000 and got[-1] == 35_100_000
    assert timeline.frames_between(_keys(spark, [1, 2, 3]), 25_000_000, 35_000_000).count() == 0


def _brute_prev(times):
    order = sorted(range(len(times)), key=lambda i: (times[i], i))
    return {order[k]: (order[k - 1] if k else None) for k in range(len(order))}
