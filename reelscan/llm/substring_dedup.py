"""Removing every long byte string that occurs in more than one place of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscan.llm import repeats, rolling
from reelscan.llm.suffix_sort import repeated_windows
from reelscan.llm.tables import keyed_texts, stored
from reelscan.sources.tables import read_table

LENGTH = 200
GRAM = 64

# Surroundings of one anchor that a single task sorts; the windows of more crowded anchors meet by their hash instead.
SORTED_TOGETHER = 4096

# Contexts gathered before they are sorted, anchor by anchor; the last anchor waits for its other contexts.
ROWS_SORTED = 5000

_RUNS = "doc_id long, text_key int, start int, count int"
_CONTEXTS = f"anchor long, {_RUNS}, whole long, data binary"


def _open_contexts(texts: DataFrame, places: DataFrame, length: int, sorted_together: int) -> DataFrame:
    """The bytes of stretches that may hold repeats in part, or the hashes of their windows where too many share an anchor."""
    fields = ["start", "count", "anchor", (F.col("contexts") > sorted_together).alias("crowded")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, key, text, wanted in zip(*(batch.column(i) for i in range(4)), strict=True):
                data = text.as_py() or b""
                doc, key = doc_id.as_py(), key.as_py()
                for p in wanted.as_py():
                    piece = data[p["start"] : p["start"] + p["count"] + length - 1]
                    if not p["crowded"]:
                        rows.append((p["anchor"], doc, key, p["start"], p["count"], None, piece))
                        continue
                    codes = rolling.byte_codes(np.frombuffer(piece, np.uint8))
                    hashes = rolling.mix(rolling.PrefixHashes(codes).rolling(length)).view(np.int64)
                    rows += [(p["anchor"], doc, key, p["start"] + i, 1, h, None) for i, h in enumerate(hashes.tolist())]
            if rows:
                names = ["anchor", "doc_id", "text_key", "start", "count", "whole", "data"]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names
                )

    joined = repeats.with_places(texts, places, fields).where("places IS NOT NULL")
    return joined.select("doc_id", "text_key", F.col("text").cast("binary"), "places").mapInArrow(cut, _CONTEXTS)


def _sort_contexts(contexts: DataFrame, length: int, gram: int) -> DataFrame:
    """Runs of windows that several contexts of an anchor hold, from a suffix sort of each anchor's contexts."""

    def runs(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        data = table["data"].combine_chunks().cast(pa.large_binary())
        bounds = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
        units = np.frombuffer(data.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        counts = table["count"].to_numpy()
        member, offset = repeated_windows(units, bounds - bounds[0], table["anchor"].to_numpy(), counts, length, gram)
        order = np.lexsort((offset, member))
        member, offset = member[order], offset[order]
        new = np.ones(len(member), bool)
        new[1:] = (member[1:] != member[:-1]) | (offset[1:] != offset[:-1] + 1)
        first = np.flatnonzero(new)
        owner = pa.array(member[first])
        return pa.RecordBatch.from_arrays(
            [
                table["doc_id"].combine_chunks().take(owner),
                table["text_key"].combine_chunks().take(owner),
                pa.array((table["start"].to_numpy()[member[first]] + offset[first]).astype(np.int32)),
                pa.array(np.diff(np.r_[first, len(member)]).astype(np.int32)),
            ],
            ["doc_id", "text_key", "start", "count"],
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            anchors = batch.column(0).to_numpy()
            if not len(anchors):
                continue
            whole = int(np.searchsorted(anchors, anchors[-1]))  # rows before the last anchor, which may go on
            ended = whole or (waiting and waiting[-1].column(0)[-1].as_py() != anchors[-1])
            if ended and sum(map(len, waiting)) + whole >= ROWS_SORTED:
                yield runs(pa.Table.from_batches([*waiting, batch.slice(0, whole)]))
                waiting, batch = [], batch.slice(whole)
            waiting.append(batch)
        if waiting:
            yield runs(pa.Table.from_batches(waiting))

    dealt = contexts.where("data IS NOT NULL").drop("whole").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(scan, _RUNS)


def remove_repeated_substrings(
    documents: DataFrame, length: int = LENGTH, gram: int = GRAM, sorted_together: int = SORTED_TOGETHER
) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts anywhere else.

    ``documents`` needs doc_id and text; other columns are ignored. Returns,
    for every row, (doc_id, kept binary, removed array of (start, end) byte
    ranges). A null text counts as empty, repeated rows are copies of each
    other, and rows with equal or null ids are told apart by their text.
    """
    texts = keyed_texts(documents)
    stretches = stored(
        repeats.repeated_stretches(repeats.find_stretches(texts, repeats.byte_units, length, gram)), "repeats"
    )
    settled = stretches.where("copies > 1").select("doc_id", "text_key", "start", "count")
    contexts = stored(_open_contexts(texts, stretches.where("first AND contexts > 1"), length, sorted_together), "contexts")
    crowded = contexts.where("data IS NULL").drop("data")
    again = crowded.groupBy("anchor", "whole").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    found = (
        settled.unionByName(_sort_contexts(contexts, length, gram))
        .unionByName(crowded.join(again, ["anchor", "whole"]).select("doc_id", "text_key", "start", "count"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, places in zip(batch.column(1), batch.column(2), strict=True):
                data, runs = text.as_py() or b"", []
                if places.is_valid:
                    start, count = (places.values.field(i).to_numpy().astype(np.int64) for i in range(2))
                    runs = repeats.merged_runs(start, start + count + length - 1)
                edges = [0, *(edge for run in runs for edge in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in runs])
            ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, ranges)], ["doc_id", "kept", "removed"]
            )

    return (
        repeats.with_places(texts, found, ["start", "count"])
        .select("doc_id", F.col("text").cast("binary"), "places")
        .mapInArrow(cut, "doc_id long, kept binary, removed array<struct<start:long,end:long>>")
    )


def substring_dedup_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed as repeated elsewhere, and a digest of what is kept."""
    cut = remove_repeated_substrings(read_table(spark, root, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select(
        "doc_id",
        (F.length("kept") + n_removed).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
