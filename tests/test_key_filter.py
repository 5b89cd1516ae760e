"""Rows picked through marks of their keys: none is lost, and only repeated rows are shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelscan.operators import key_filter
from .helpers import shuffled_columns


def test_one_row_is_left_of_each_key(spark, monkeypatch):
    rows = spark.range(500).selectExpr("id % 7 AS video_id", "id AS frame_no", "concat('pixels ', id) AS data")
    repeated = rows.unionByName(rows.where("frame_no % 10 = 0")).unionByName(rows.where("frame_no % 50 = 0"))
    want = sorted(map(tuple, rows.collect()))
    # With a single word, most rows share a bit with a repeated one.
    for words in (key_filter.WORDS, 1):
        monkeypatch.setattr(key_filter, "WORDS", words)
        assert sorted(map(tuple, key_filter.distinct_by_key(repeated, ["video_id", "frame_no"]).collect())) == want


def test_marks_find_every_wanted_key(spark):
    rows = spark.range(20_000).withColumn("other", F.col("id") % 3)
    wanted = rows.where("id % 40 = 0")
    found = key_filter.with_keys_of(rows, wanted, ["id", "other"])
    assert found.join(wanted, ["id", "other"]).count() == 500 and found.count() < 520


def test_rows_of_single_keys_are_not_shuffled(spark, small_root):
    from reelscan.plans import search

    for job in (search.hsv_planes, search.hsv_pixels):
        with_pixels = [columns for columns in shuffled_columns(job(spark, small_root)) if "data" in columns]
        assert len(with_pixels) <= 2  # the repeated frames' shuffle, in both forms of the plan
