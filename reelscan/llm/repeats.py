"""Finding text that occurs in more than one place, without pairing documents.

Every window of ``window`` units (bytes or words) picks an anchor inside
itself, and neighbouring windows with one anchor form a stretch. Equal windows
have equal anchors, so only stretches whose anchor occurs twice can hold a
repeat. Stretches that are equal as a whole are settled by counting; one of
each, where its anchor also stands in other surroundings, must be looked into.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscan.llm import rolling
from reelscan.llm.tables import stored

Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def byte_units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return rolling.byte_codes(data), bounds


def word_units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, words = rolling.word_ranges(data, bounds)
    return rolling.word_codes(data, start, end), words


def find_stretches(texts: DataFrame, units: Units, window: int, gram: int) -> DataFrame:
    """(doc_id, text_key, start, count, anchor, whole) of every stretch of windows in every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in rolling.text_chunks(batch):
                found = rolling.anchored_stretches(*units(data, bounds), window, gram)
                owner = pa.array(found["text"])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0).take(owner),
                        rows.column(1).take(owner),
                        pa.array(found["start"].astype(np.int32)),
                        pa.array(found["count"].astype(np.int32)),
                        pa.array(found["anchor"]),
                        pa.array(found["whole"]),
                    ],
                    ["doc_id", "text_key", "start", "count", "anchor", "whole"],
                )

    return texts.select("doc_id", "text_key", "text").mapInArrow(
        scan, "doc_id long, text_key int, start int, count int, anchor long, whole long"
    )


def place() -> Column:
    """Where a stretch or window stands; places order by document, then by start."""
    return F.struct("doc_id", "start", "text_key")


def repeated_stretches(stretches: DataFrame) -> DataFrame:
    """The stretches whose anchor occurs again, stored.

    Adds ``copies`` (stretches equal as a whole), ``first`` (whether this is
    the first of them) and ``contexts`` (distinct stretches around the anchor).
    """
    anchors = stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    repeated = stored(stretches.join(anchors, "anchor"), "stretches")
    wholes = repeated.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(place()).alias("earliest"))
    contexts = wholes.groupBy("anchor").agg(F.count("*").alias("contexts"))
    return (
        repeated.join(wholes.join(contexts, "anchor"), ["anchor", "whole"])
        .withColumn("first", place().eqNullSafe(F.col("earliest")))
        .drop("earliest")
    )


def with_places(texts: DataFrame, places: DataFrame, fields: list[str]) -> DataFrame:
    """Every text with the array ``places`` of its rows in ``places`` (null if it has none)."""
    owner = [F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text")]
    of_text = places.groupBy(*owner).agg(F.collect_list(F.struct(*fields)).alias("places"))
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text"))
    return texts.join(of_text, same, "left").select("doc_id", "text_key", "text", "places")


def merged_runs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs that ranges cover together."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    return list(zip(starts[new].tolist(), reach[np.r_[new[1:] - 1, len(starts) - 1]].tolist(), strict=True))
