"""Removing long word sequences that already stood earlier in a corpus.

The corpus is read as a de Bruijn graph: every sequence of ``window`` words is
an edge. Edges that follow each other around one anchor form a path. A path
that all its copies walk without branching is compacted to one row by a join;
where the words around an anchor differ, the graph branches, and that path is
opened into its edges, which are joined one by one. The places of paths and
edges in their documents then give the repeated spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscan.llm import repeats, rolling
from reelscan.llm.tables import keyed_texts, stored
from reelscan.sources.tables import read_table

WINDOW = 20
GRAM = 6


def _edges(texts: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """(anchor, doc_id, text_key, start, edge) of every edge of the given paths."""

    def open_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in rolling.text_chunks(batch):
                codes, words = repeats.word_units(data, bounds)
                edges = rolling.mix(rolling.PrefixHashes(codes).rolling(window)).view(np.int64)
                places = rows.column(3)
                owner = np.repeat(np.arange(len(rows)), np.diff(places.offsets.to_numpy()))
                start, count, anchor = (f.to_numpy() for f in places.flatten().flatten())
                each = np.repeat(np.arange(len(start)), count)
                at = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[each]),
                        rows.column(0).take(pa.array(owner[each])),
                        rows.column(1).take(pa.array(owner[each])),
                        pa.array(at.astype(np.int32)),
                        pa.array(edges[words[owner[each]] + at]),
                    ],
                    ["anchor", "doc_id", "text_key", "start", "edge"],
                )

    joined = repeats.with_places(texts, paths, ["start", "count", "anchor"]).where("places IS NOT NULL")
    return joined.mapInArrow(open_paths, "anchor long, doc_id long, text_key int, start int, edge long")


def remove_repeated_spans(documents: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Cut every word that lies in a sequence of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller doc_id, or further up in the
    same one. ``documents`` needs doc_id and text; other columns are ignored.
    Returns, for every row, (doc_id, n_words, kept string with single spaces,
    removed array of (start, end) word ranges). A null text has no words; a
    null doc_id comes before all others; rows that repeat both doc_id and text
    are one place, so neither is cut for the other.
    """
    texts = keyed_texts(documents)
    paths = stored(repeats.repeated_stretches(repeats.find_stretches(texts, repeats.word_units, window, gram)), "paths")
    walked_before = paths.where("copies > 1 AND NOT first").select("doc_id", "text_key", "start", "count")
    edges = stored(_edges(texts, paths.where("first AND contexts > 1"), window), "edges")
    known = edges.groupBy("anchor", "edge").agg(F.count("*").alias("n"), F.min(repeats.place()).alias("earliest"))
    later = edges.join(known.where("n > 1"), ["anchor", "edge"]).where(~repeats.place().eqNullSafe(F.col("earliest")))
    found = walked_before.unionByName(later.select("doc_id", "text_key", "start", F.lit(1).alias("count")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, n_words = [], [], []
            for text, places in zip(batch.column(1), batch.column(2), strict=True):
                words, runs = (text.as_py() or b"").split(), []
                if places.is_valid:
                    start, count = (places.values.field(i).to_numpy().astype(np.int64) for i in range(2))
                    runs = repeats.merged_runs(start, start + count + window - 1)
                edges = [0, *(edge for run in runs for edge in run), len(words)]
                kept.append(b" ".join([w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]]))
                removed.append([{"start": a, "end": b} for a, b in runs])
                n_words.append(len(words))
            ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n_words, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(removed, ranges),
                ],
                ["doc_id", "n_words", "kept", "removed"],
            )

    return (
        repeats.with_places(texts, found, ["start", "count"])
        .select("doc_id", F.col("text").cast("binary"), "places")
        .mapInArrow(cut, "doc_id long, n_words long, kept string, removed array<struct<start:long,end:long>>")
    )


def span_dedup_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, the words removed as repeats of earlier text, and a digest of what is kept."""
    cut = remove_repeated_spans(read_table(spark, root, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
