"""Streaming jobs over inputs split into files that arrive out of order, across a restart."""

from __future__ import annotations

import os
import pathlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelscan.plans import fingerprints, media, search
from reelscan.plans.outputs import job_output
from reelscan.streaming import jobs

from .helpers import TABLES, assert_same_rows, shuffled_columns

STREAMED = ("frames", "videos", "clip_requests")


def _stage(src: str, dest: str, parts: range, n_parts: int = 4, streamed=STREAMED) -> None:
    """Copy the tables; streamed tables become folders of shuffled parts, written for ``parts`` only."""
    for t in TABLES:
        table = pq.read_table(f"{src}/{t}.parquet")
        if t not in streamed:
            if not os.path.exists(f"{dest}/{t}.parquet"):
                pq.write_table(table, f"{dest}/{t}.parquet")
            continue
        order = np.random.default_rng(len(t)).permutation(table.num_rows)
        # Repeat a few rows in a later part, as a late redelivery would.
        chunks = np.array_split(order, n_parts)
        chunks[-1] = np.concatenate([chunks[-1], chunks[0][:5]])
        os.makedirs(f"{dest}/{t}.parquet", exist_ok=True)
        for i in parts:
            pq.write_table(table.take(pa.array(chunks[i])), f"{dest}/{t}.parquet/part-{i}.parquet")


@pytest.fixture()
def staged(scratch_dir, small_root):
    dest = os.path.join(scratch_dir, "in")
    os.makedirs(dest)
    _stage(small_root, dest, range(2))
    return dest


def _restart_with_rest(small_root, dest):
    _stage(small_root, dest, range(2, 4))


def test_fingerprints_exactly_once_across_restart(spark, small_root, staged):
    jobs.run_fingerprint_frames(spark, staged, max_files=1)
    _restart_with_rest(small_root, staged)
    got = jobs.run_fingerprint_frames(spark, staged, max_files=1).toPandas()
    assert_same_rows(got, fingerprints.fingerprint_frames(spark, staged).toPandas(), list(got.columns))


def test_seen_keys_are_kept_on_disk(spark, staged):
    before = spark.conf.get(jobs.STATE_STORE_CONF)
    jobs.run_first_seen_hashes(spark, staged, max_files=1)
    progress = pathlib.Path(job_output(spark, staged, "_progress/first_seen_hashes"))
    # RocksDB saves its state as zipped snapshots and change logs; the store in memory writes .delta files.
    assert list(progress.glob("state/*/*/*.zip")) or list(progress.glob("state/*/*/*.changelog"))
    assert not list(progress.glob("state/*/*/*.delta"))
    assert spark.conf.get(jobs.STATE_STORE_CONF) == before


def test_search_keeps_up_with_late_frames(spark, small_root, scratch_dir):
    dest = os.path.join(scratch_dir, "in")
    os.makedirs(dest)
    _stage(small_root, dest, range(2), streamed=("frames",))
    jobs.run_search_frames(spark, dest, max_files=1)
    _stage(small_root, dest, range(2, 4), streamed=("frames",))
    got = jobs.run_search_frames(spark, dest, max_files=1).toPandas()
    assert_same_rows(got, search.search_image_by_video(spark, dest).toPandas(), ["query_id", "video_id", "ts_us", "score"])


def test_arriving_pixels_become_counts_where_they_are_read(spark, staged, monkeypatch):
    merged = []

    def stop_at_merge(rows, *args):
        merged.append(shuffled_columns(rows))
        raise InterruptedError

    monkeypatch.setattr(jobs, "merge_into", stop_at_merge)
    with pytest.raises(Exception, match="InterruptedError"):
        jobs.run_search_frames(spark, staged, max_files=1)
    assert merged and not any("data" in columns for columns in merged[0])


def test_validation_and_requests(spark, small_root, scratch_dir):
    dest = os.path.join(scratch_dir, "in")
    os.makedirs(dest)
    arriving = ("frames", "clip_requests")
    _stage(small_root, dest, range(2), streamed=arriving)
    jobs.run_validate_frames(spark, dest, max_files=1)
    jobs.run_clip_requests(spark, dest, max_files=1)
    _stage(small_root, dest, range(2, 4), streamed=arriving)
    q = jobs.run_validate_frames(spark, dest, max_files=1).toPandas()
    assert_same_rows(q, media.validate_frames(spark, dest).toPandas(), list(q.columns))
    r = jobs.run_clip_requests(spark, dest, max_files=1).toPandas()
    assert_same_rows(r, media.extract_clip_with_audio(spark, dest).toPandas(), list(r.columns))


def test_catalogue_upsert_newest_probe_wins(spark, small_root, staged):
    jobs.run_catalogue_upsert(spark, staged, max_files=1)
    _restart_with_rest(small_root, staged)
    c = jobs.stream_catalogue_upsert(spark, staged).toPandas()
    batch = media.latest_video_catalogue(spark, staged).toPandas()
    assert_same_rows(c, batch, list(c.columns))


def test_first_seen_hashes(spark, small_root, staged):
    jobs.run_first_seen_hashes(spark, staged, max_files=1)
    _restart_with_rest(small_root, staged)
    got = jobs.run_first_seen_hashes(spark, staged, max_files=1).toPandas()
    fps = fingerprints.fingerprint_frames(spark, staged).toPandas()
    arrivals = media.clean_frames(spark, staged).select("video_id", "frame_no", "ingested_at").toPandas()
    m = fps.merge(arrivals, on=["video_id", "frame_no"]).sort_values(["hash_hex", "ingested_at", "video_id", "frame_no"])
    first = m.groupby("hash_hex").head(1)
    counts = m.groupby("hash_hex").size().rename("n_seen").reset_index()
    expected = first.merge(counts, on="hash_hex")[["hash_hex", "video_id", "frame_no", "ingested_at", "n_seen"]]
    assert_same_rows(got, expected, ["hash_hex", "video_id", "frame_no", "ingested_at", "n_seen"])
