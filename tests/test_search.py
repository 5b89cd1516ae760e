"""Search by image against the brute-force version, and hand-sized correlation cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from reelscan.plans import search as jobs

from . import oracles
from .helpers import assert_same_rows, shuffled_columns


@pytest.fixture(scope="module")
def maxima(small_root):
    return oracles.slot_maxima(small_root)


def test_slot_maxima_match_brute_force(spark, small_root, maxima):
    got = jobs.search_slot_maxima(spark, small_root).toPandas()
    assert_same_rows(got, maxima, ["query_id", "video_id", "slot_start_us", "ts_us", "score"])


def test_best_per_video_matches_brute_force(spark, small_root, maxima):
    m = maxima.sort_values(["query_id", "video_id", "score", "ts_us"], ascending=[True, True, False, True])
    best = m.groupby(["query_id", "video_id"]).head(1)
    best = best.assign(ts_us=np.where(best.score > 0, best.ts_us, 0))
    got = jobs.search_image_by_video(spark, small_root).toPandas()
    assert_same_rows(got, best, ["query_id", "video_id", "ts_us", "score"])


def test_library_best_and_top_moments(spark, small_root, maxima):
    m = maxima.sort_values(["query_id", "score", "video_id", "ts_us"], ascending=[True, False, True, True])
    lib = m.groupby("query_id").head(1)
    first_video = maxima.video_id.min()
    lib = lib.assign(
        video_id=np.where(lib.score > 0, lib.video_id, first_video), ts_us=np.where(lib.score > 0, lib.ts_us, 0)
    )
    assert_same_rows(jobs.best_match_in_library(spark, small_root).toPandas(), lib, ["query_id", "video_id", "ts_us", "score"])
    pos = m[m.score > 0]
    top = pos.groupby("query_id").head(10).copy()
    top["rank"] = top.groupby("query_id").cumcount() + 1
    assert_same_rows(
        jobs.top_moments_per_probe(spark, small_root).toPandas(),
        top,
        ["query_id", "rank", "video_id", "slot_start_us", "ts_us", "score"],
    )


def test_frame_probe_scores_cover_every_pair(spark, small_root):
    scores = jobs.frame_probe_scores(spark, small_root).toPandas()
    n_frames = len(oracles.sampled(small_root))
    n_probes = len(oracles.probe_pictures(small_root))
    assert len(scores) == n_frames * n_probes
    assert scores.score.between(-1, 1).all()


def test_result_does_not_depend_on_partitioning(spark, small_root):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = jobs.search_image_by_video(spark, small_root).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    seven = jobs.search_image_by_video(spark, small_root).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert_same_rows(one, seven)


def test_search_plan_scores_frames_without_a_join(spark, small_root):
    scores, _, _ = jobs._scored(spark, small_root)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_stored_index_gives_the_same_search(spark, small_root):
    index = jobs.build_histogram_index(spark, small_root)
    assert_same_rows(
        jobs.search_with_index(spark, small_root, index).toPandas(),
        jobs.search_image_by_video(spark, small_root).toPandas(),
    )


@pytest.mark.parametrize("job", [jobs.search_image_by_video, jobs.frame_hs_histograms, jobs.search_slot_maxima])
def test_pixels_are_never_shuffled(spark, small_root, job, monkeypatch):
    monkeypatch.setattr(jobs, "save_table", lambda rows, path: rows)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = shuffled_columns(job(spark, small_root))
        assert shuffled and not any("data" in columns for columns in shuffled)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_few_frames_besides_the_sampled_ones_are_scored(spark, mid_root):
    from reelscan.operators.key_filter import with_keys_of
    from reelscan.plans import inputs

    keys, sampled = ["video_id", "frame_no"], inputs.sampled(spark, mid_root)
    picked = with_keys_of(inputs.valid_pixels(spark, mid_root), sampled, keys).select(*keys).distinct()
    n = sampled.count()
    assert picked.join(sampled, keys, "left_semi").count() == n
    assert n <= picked.count() <= 1.01 * n < inputs.keys(spark, mid_root).count()


def test_histograms_are_shuffled_as_one_row_per_frame(spark, small_root, monkeypatch):
    monkeypatch.setattr(jobs, "save_version", lambda rows, *args, **options: rows)
    for job in (jobs.dense_normalized_histograms, jobs.build_histogram_index):
        shuffled = shuffled_columns(job(spark, small_root))
        assert shuffled and not any("bin" in columns for columns in shuffled)


def test_dense_histograms_hold_the_counts_of_every_bin(spark):
    from reelscan.operators import pixels as pixel_ops

    rows = [(1, [0, 2, 4], [5, 10, 1]), (2, [3], [7]), (3, [0, 1, 2, 3, 4], [3, 1, 2, 1, 5]), (4, [0, 1, 2, 3, 4], [2] * 5)]
    packed = spark.createDataFrame(rows, "id long, bins array<int>, counts array<long>")
    normalized = pixel_ops.normalize_histograms(packed, ["id"], 5)
    dense = {r.id: r.hist for r in pixel_ops.dense_histograms(normalized, ["id"], 5).collect()}
    assert dense == {1: [0.5, 0.0, 1.0, 0.0, 0.1], 2: [0.0, 0.0, 0.0, 1.0, 0.0], 3: [0.5, 0.0, 0.25, 0.0, 1.0]}
