"""Scoring the quality of texts with a factorisation machine.

A text's features are its words, hashed and weighted by their share, and
measures of its structure and length. Besides a weight, every feature has a
short vector; the products of these vectors stand for pairwise interactions.
Their sum over all pairs equals half of (square of the sum minus sum of the
squares), so a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscan.llm import rolling
from reelscan.llm.tables import keyed_texts
from reelscan.sources.tables import read_table

WORD_BUCKETS = 1 << 15
FACTORS = 8

# Most labelled texts a model is fitted on; they are picked by a hash of their id.
TRAINING_TEXTS = 6_000

_CLASSES = {
    "lower": range(97, 123),
    "upper": range(65, 91),
    "digit": range(48, 58),
    "space": [32, *range(9, 14)],
    "stop": b".,;:!?'\"()-",
    "beyond_ascii": range(128, 256),
}
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _i, _bytes in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_bytes)] = _i

# After the word buckets: the share of each byte class, distinct words, word length, text length, repeated lines.
STRUCTURE = len(_CLASSES) + 1 + 4
FEATURES = WORD_BUCKETS + STRUCTURE


def _structure(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Measures of one text's structure, each between 0 and about 1."""
    if not len(data):
        return np.zeros(STRUCTURE, np.float32)
    shares = np.bincount(_CLASS_OF[data], minlength=len(_CLASSES) + 1) / len(data)
    lines = [line for line in data.tobytes().split(b"\n") if line]
    words = max(1, len(codes))
    rest = [len(np.unique(codes)) / words, min(2.0, len(data) / words / 10), np.log1p(len(data)) / 12, 1 - len(set(lines)) / max(1, len(lines))]
    return np.array([*shares, *rest], np.float32)


def text_features(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indices, values) of the features of every text; word weights have length 1."""
    for _, data, bounds in rolling.text_chunks(batch):
        start, end, words = rolling.word_ranges(data, bounds)
        codes = rolling.word_codes(data, start, end)
        for i in range(len(bounds) - 1):
            own = codes[words[i] : words[i + 1]]
            buckets, counts = np.unique((own % np.uint64(WORD_BUCKETS)).astype(np.int32), return_counts=True)
            weights = (counts / max(1.0, float(np.sqrt((counts**2).sum())))).astype(np.float32)
            yield np.r_[buckets, np.arange(WORD_BUCKETS, FEATURES, dtype=np.int32)], np.r_[weights, _structure(data[bounds[i] : bounds[i + 1]], own)]


@dataclass
class FactorisationMachine:
    """Weights and factor vectors of all features; ``score`` gives the chance of label 1."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def terms(self, index: np.ndarray, value: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Margins of several texts whose features stand one after another from ``rows``, with what the gradient reuses."""
        scaled = self.factors[index] * value[:, None]
        sums = np.add.reduceat(scaled, rows)
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, rows)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[index] * value, rows) + pairs, sums, scaled

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        index, value, rows = _joined(texts)
        return 1 / (1 + np.exp(-np.clip(self.terms(index, value, rows)[0], -30, 30)))


def _joined(texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = [len(i) for i, _ in texts]
    return np.concatenate([i for i, _ in texts]), np.concatenate([v for _, v in texts]), np.r_[0, np.cumsum(sizes[:-1])].astype(np.int64)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, rate: float = 0.1, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by stochastic gradient descent with per-feature step sizes; both labels weigh alike.

    Without texts of both labels every text scores 0.5.
    """
    rng = np.random.default_rng(5)
    model = FactorisationMachine(0.0, np.zeros(FEATURES, np.float32), rng.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32))
    if len(set(labels.tolist())) < 2:
        model.factors[:] = 0
        return model
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    seen_w, seen_v = np.full(FEATURES, 1e-6, np.float32), np.full((FEATURES, FACTORS), 1e-6, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            index, value, rows = _joined([texts[i] for i in batch])
            margin, sums, scaled = model.terms(index, value, rows)
            error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            each = np.repeat(np.arange(len(batch)), np.diff(np.r_[rows, len(index)]))
            slope_v = (error[each] * value)[:, None] * (sums[each] - scaled)
            touched, place = np.unique(index, return_inverse=True)
            grad_w = np.bincount(place, error[each] * value).astype(np.float32) + decay * model.weights[touched]
            grad_v = np.stack([np.bincount(place, column) for column in slope_v.T], axis=1).astype(np.float32) + decay * model.factors[touched]
            seen_w[touched] += grad_w**2
            seen_v[touched] += grad_v**2
            model.weights[touched] -= rate * grad_w / np.sqrt(seen_w[touched])
            model.factors[touched] -= rate / 4 * grad_v / np.sqrt(seen_v[touched])
            model.bias -= rate * float(error.sum())
    return model


def train_quality_model(documents: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> FactorisationMachine:
    """Fit on at most ``most`` documents that ``labels`` (doc_id, quality) marks 0 or 1, picked by a hash of their id."""
    given = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = given.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = list(text_features(batch))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([i for i, _ in features], pa.list_(pa.int32())),
                    pa.array([v for _, v in features], pa.list_(pa.float32())),
                ],
                ["doc_id", "quality", "index", "value"],
            )

    rows = keyed_texts(documents).join(F.broadcast(picked), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    table = rows.mapInArrow(extract, "doc_id long, quality int, index array<int>, value array<float>").toArrow().sort_by("doc_id")
    index, value = (column.combine_chunks() for column in (table["index"], table["value"]))
    texts = [(i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(index, value, strict=True)]
    return fit(texts, table["quality"].to_numpy().astype(np.float32))


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every document; all columns and rows are kept, and a null text counts as empty."""
    keyed_texts(documents)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = [name for name in documents.columns if name != "quality_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score([features])[0] for features in text_features(batch)]
            yield batch.append_column("quality_score", pa.array(scores, pa.float64()))

    kept = documents.select(*columns)
    return kept.mapInArrow(score, T.StructType([*kept.schema, T.StructField("quality_score", T.DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a third of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score from a model that saw no label of the held-out documents."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = train_quality_model(documents, read_table(spark, root, "labels").where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted")
    )
