"""Streams resume where they stopped, also in a new process, and static runs survive tied times."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelscan.plans import fingerprints
from reelscan.streaming import jobs

RUN = """
import sys
from reelscan.session import builder
from reelscan.streaming import jobs
root, out, name = sys.argv[1:]
spark = (builder("local[2]").config("spark.sql.shuffle.partitions", "2").config("spark.reelscan.output.dir", out)
         .config("spark.checkpoint.dir", out + "/checkpoints").getOrCreate())
print("ROWS", getattr(jobs, name)(spark, root).count())
"""


@pytest.mark.parametrize("name", ["stream_fingerprint_frames", "stream_hourly_ingest_counts"])
def test_new_files_after_a_restart(spark, small_root, scratch_dir, name):
    frames = spark.read.parquet(f"{small_root}/frames.parquet")
    root, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    counts = []
    for part in range(2):
        rows = frames.where(F.pmod(F.xxhash64("video_id", "frame_no"), F.lit(2)) == part)
        rows.coalesce(1).write.mode("append").parquet(f"{root}/frames.parquet")
        env = os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
        run = subprocess.run([sys.executable, "-c", RUN, root, out, name], env=env, capture_output=True, text=True, check=True)
        counts.append(int(run.stdout.split("ROWS")[1]))
    if name == "stream_fingerprint_frames":
        want = fingerprints.fingerprint_frames(spark, root).count()
    else:
        want = frames.select(F.window("ingested_at", "1 hour"), "video_id").distinct().count()
        # Rows older than the watermark of the first run are dropped by the second.
        assert counts[0] <= counts[1] <= want
        return
    assert counts[0] < counts[1] == want


def test_hourly_counts_include_the_newest_hour(spark, small_root):
    got = jobs.stream_hourly_ingest_counts(spark, small_root).agg(F.sum("n_frames"), F.max("window_end")).first()
    frames = spark.read.parquet(f"{small_root}/frames.parquet")
    assert got[0] == frames.count()
    assert got[1] > frames.agg(F.max("ingested_at")).first()[0]


def test_static_runs_with_tied_times(spark, monkeypatch):
    rows = [(1, n, t, h) for n, (t, h) in enumerate([(0, "a"), (5, "a"), (5, "b"), (9, "b"), (10**9, "b")])]
    frames = spark.createDataFrame(rows, "video_id long, frame_no long, ts_us long, hash_hex string")
    monkeypatch.setattr(fingerprints.inputs, "frame_fingerprints", lambda spark, root: frames)
    got = fingerprints.static_segments(spark, "").orderBy("first_frame_no").collect()
    assert [(r.first_frame_no, r.last_frame_no, r.n_frames, r.hash_hex) for r in got] == [(0, 1, 2, "a"), (2, 4, 3, "b")]


def test_video_files_are_taken_in_once_across_restarts(spark, scratch_dir):
    # Made-up files: 2 x 2 pixels, so 12 bytes a frame.
    contents = {1: (2, b"a" * 24 + b"b" * 12), 2: (2, b"c" * 30), 3: (2, b"d" * 5), 4: (None, b"e" * 24), 5: (2, b"")}
    rows = [(v, f"{v}.bgr", datetime(2026, 1, 1), w, w, 0.04, bytearray(c)) for v, (w, c) in contents.items()]
    schema = "video_id long, path string, stored_at timestamp, width int, height int, frame_rate double, content binary"
    root, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    env = os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    for arrived, n in ((rows[:2] + rows[:1], 2), (rows[1:], 5)):
        spark.createDataFrame(arrived, schema).coalesce(1).write.mode("append").parquet(f"{root}/video_files.parquet")
        command = [sys.executable, "-c", RUN, root, out, "stream_ingest_video_files"]
        run = subprocess.run(command, env=env, capture_output=True, text=True, check=True)
        assert int(run.stdout.split("ROWS")[1]) == n
    log = {tuple(r) for r in jobs.stream_ingest_video_files(spark, root).collect()}
    assert log == {(1, "ok", 3, 2, 1), (2, "cut_off", 2, 1, 1), (3, "empty", 0, 0, 0), (4, "unusable", 0, 0, 0), (5, "empty", 0, 0, 0)}
    taken = [spark.read.parquet(*glob.glob(f"{out}/*/{name}")) for name in ("upload_frames", "upload_fingerprints", "upload_catalogue")]
    assert [t.count() for t in taken] == [5, 5, 4]
