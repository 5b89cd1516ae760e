"""Nearest vectors by largest inner product, through collision counting on random projections.

Vectors get one more coordinate that makes them equally long, so that the
largest inner product is the smallest distance. A block of vectors is sorted
along each of many random lines. Around a query's own place on every line a
window is widened step by step (virtual rehashing), and vectors that lie in
the windows of enough lines are verified with their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelscan.llm.tables import stored
from reelscan.session import ship_package
from reelscan.sources.tables import read_table

# Most lines that vectors are projected on; they are at right angles, and no more than the vectors have coordinates.
LINES = 64
# Share of the lines on whose windows a vector must lie to be verified.
COLLISIONS = 0.85
# Share of a block's vectors that the windows must bring up before they stop widening.
VERIFIED = 0.12
# Vectors verified for each one asked for, at least; this counts in small blocks.
LEAST_PER_RESULT = 10
# First reach of a window to either side, in standard deviations of the places on a line, and its growth.
REACH, WIDENING = 1.6, 1.15

# Vectors and queries of one block on average; a task holds one block of each.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1_024


class ProjectedBlock:
    """Vectors sorted along every line."""

    def __init__(self, vectors: np.ndarray, longest: float) -> None:
        self.vectors = vectors
        rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        size = vectors.shape[1] + 1
        self.lines = np.linalg.qr(np.random.default_rng(17).standard_normal((size, min(size, LINES))))[0].T
        along = self.lines @ np.c_[vectors, rest].T
        order = np.argsort(along, axis=1, kind="stable")
        self.sorted = np.take_along_axis(along, order, axis=1)
        self.rank = np.empty(order.shape, np.uint32 if len(vectors) > 65_535 else np.uint16)
        np.put_along_axis(self.rank, order, np.arange(len(vectors), dtype=self.rank.dtype)[None], axis=1)
        self.spread = float(along.std(axis=1).mean()) or longest

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Places of at least ``least`` vectors (or all) whose collisions with the query reach the threshold."""
        at = self.lines[:, :-1] @ query
        reach = REACH * self.spread
        while True:
            low = [int(np.searchsorted(line, x - reach)) for line, x in zip(self.sorted, at, strict=True)]
            high = [int(np.searchsorted(line, x + reach, "right")) for line, x in zip(self.sorted, at, strict=True)]
            first = np.array(low).astype(self.rank.dtype)[:, None]
            width = (np.array(high) - np.array(low)).astype(self.rank.dtype)[:, None]
            # A rank below the window wraps around to a large number, so one comparison tests both ends.
            hits = ((self.rank - first) < width).view(np.int8).sum(axis=0, dtype=np.int16)
            found = np.flatnonzero(hits >= COLLISIONS * len(self.lines))
            if len(found) >= min(least, len(hits)):
                return found
            reach *= WIDENING


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors packed into rows of about ``rows`` each, of one length per row."""
    count = max(1, -(-vectors.count() // rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(count))
    packed = F.collect_list(F.struct("vec_id", "embedding")).alias("packed")
    # No more partitions than blocks, since every one of the queries meets every one of the vectors.
    dealt = vectors.groupBy(F.size("embedding").alias("size"), block.alias("block")).agg(packed).coalesce(count)
    return dealt.select(F.col("size").alias(f"{name}_size"), F.col("packed.vec_id").alias(f"{name}_ids"), F.flatten("packed.embedding").alias(name))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) with finite, not all zero components; of rows that repeat a vec_id, the smallest vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    given = given.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return given.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by inner product in double precision.

    ``vectors`` needs vec_id and embedding (an array of numbers); other columns
    are ignored. ``is_query`` picks the queries among them. Returns (query_id,
    rank from 1, vec_id, score), nearest first, ties to the smaller vec_id.
    Null, zero or non-finite vectors take no part; only vectors of equal length
    are compared.
    """
    ship_package(vectors.sparkSession)
    usable = stored(usable_vectors(vectors), "vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    longest = usable.agg(F.max(norm)).first()[0] or 1.0
    blocks = _blocks(usable, BLOCK_VECTORS, "vectors")
    queries = _blocks(usable.where(is_query), BLOCK_QUERIES, "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                query_size, query_ids, queries, size, ids, vectors = (batch.column(i)[row] for i in range(6))
                if query_size != size:
                    continue
                query_ids, ids = query_ids.values.to_numpy(), ids.values.to_numpy()
                block = ProjectedBlock(vectors.values.to_numpy().reshape(len(ids), -1), longest)
                least = max(LEAST_PER_RESULT * k, int(VERIFIED * len(ids)))
                out = []
                for query_id, query in zip(query_ids, queries.values.to_numpy().reshape(len(query_ids), -1), strict=True):
                    found = block.candidates(query, least + 1)
                    found = found[ids[found] != query_id]
                    scores = np.einsum("ij,j->i", block.vectors[found], query)
                    best = np.lexsort((ids[found], -scores))[:k]
                    out.append((np.full(len(best), query_id), ids[found][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    found = queries.crossJoin(blocks).mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, its 20 nearest others."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
