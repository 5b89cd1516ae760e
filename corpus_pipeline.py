"""Preparing a corpus of documents for training: from raw documents to a weighted mix.

Each stage takes what the one before has kept. All but the last return the
columns of ``documents``; the last adds ``copies``, how often a document is
taken into the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscan.llm import decontamination, jaccard_join, mixing, quality, secret_scan
from reelscan.llm.tables import stored
from reelscan.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on the labelled ones, rejects."""
    model = quality.train_quality_model(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % similar five-word shingles."""
    return jaccard_join.keep_one_of_similar(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by their kind; every document stays."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of every source up to its target weight, good ones first."""
    return mixing.mixed_copies(docs, mixing.quality_weight())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to shared storage and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
