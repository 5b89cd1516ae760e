"""The corpus pipeline: what each stage keeps, and that decisions take effect."""

from __future__ import annotations

import pytest

from reelscan.llm import decontamination, secret_scan

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_take_effect(spark, mid_root):
    documents = spark.read.parquet(f"{mid_root}/documents.parquet")
    docs, sizes = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, mid_root)
        assert docs.schema.names == documents.schema.names
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.5 * sizes[0]
    benchmark = spark.read.parquet(f"{mid_root}/benchmark.parquet")
    assert decontamination.find_leaks(docs, benchmark).count() == 0
    assert secret_scan.scan_secrets(docs).where("size(spans) > 0").count() == 0


def test_run_returns_the_mix(spark, small_root):
    mix = corpus_pipeline.run(spark, small_root)
    assert mix.columns[-1] == "copies"
    assert {r.copies for r in mix.collect()} <= {1, 2}
