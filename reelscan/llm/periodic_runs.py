"""Finding word sequences that repeat at once, over and over, and cutting them to one period.

A text is read word by word. Whenever a block of 1, 2, 4, ... words is
complete, it becomes a *catcher*: it waits for periods from twice to four
times its length (the single words: 1 to 3). As words are appended, the end of
the text is compared with the words one period before, from the catcher on.
Where they agree for long enough, squares have been caught; they are merged
into one run, as far as its period reaches on both sides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscan.llm import repeats, rolling
from reelscan.llm.tables import keyed_texts

# A run holds its period this often, and this many words, at least.
EXPONENT = 4
SHORTEST = 6

# Words appended at a time: the arrays of comparisons hold about twice as many entries.
PIECE = 1 << 16

RUNS = "array<struct<start:long,length:long,period:long>>"


class SquareCatchers:
    """The periodic runs of a growing sequence of word numbers.

    ``runs`` holds each run of ``exponent`` (3 or more) periods or longer, and
    some that may still grow to that length.
    """

    def __init__(self, exponent: int = EXPONENT) -> None:
        self.exponent = exponent
        self.codes = np.zeros(0, np.uint64)
        self.runs: dict[tuple[int, int], int] = {}  # (start, period): end

    def append(self, codes: np.ndarray) -> None:
        """Add words at the end. Only comparisons that these words complete are made."""
        old = len(self.codes)
        self.codes = np.concatenate([self.codes, codes.astype(np.uint64)])
        for (start, period), end in self.runs.items():
            if end == old:
                self.runs[start, period] = self._matching(end - period, period) + period
        hashes = rolling.PrefixHashes(rolling.mix(self.codes + np.uint64(1)))
        block = 1
        while (2 * self.exponent - 1) * (block - 1) < len(self.codes):
            for least, most in ((1, 1), (2, 2), (3, 3)) if block == 1 else ((2 * block, 4 * block - 1),):
                self._catch(hashes, old, block, least, most)
            block *= 2

    def _catch(self, hashes: rolling.PrefixHashes, old: int, block: int, least: int, most: int) -> None:
        """Compare the catchers of one block length for periods from ``least`` to ``most``, smaller ones being known."""
        # A run's first whole block starts less than a block after the run, so this many words after it agree.
        end_of = lambda catcher, period: catcher + self.exponent * period - block + 1
        size = len(self.codes)
        first = max(0, old - end_of(0, most)) // block * block
        catchers = np.arange(first, max(first, size - end_of(0, least) + 1), block)
        low = np.maximum(least, (old - catchers + block - 1) // self.exponent + 1)
        high = np.minimum(most, (size - catchers + block - 1) // self.exponent)
        number = np.maximum(0, high - low + 1)
        begin = np.cumsum(number) - number
        at = np.repeat(catchers, number)
        period = np.arange(len(at)) + np.repeat(low - begin, number)
        for place in (0, block - 1):
            same = self.codes[at + place] == self.codes[at + place + period]
            at, period = at[same], period[same]
        end = end_of(at, period)
        same = hashes.of(at, end - period) == hashes.of(at + period, end)
        at, period, end = at[same], period[same], end[same]
        known = sorted((start, end) for (start, period), end in self.runs.items() if period <= most) if len(at) else []
        if known:
            # Squares inside a known run of no larger period repeat that run's period.
            known = np.array(known)
            reach = np.concatenate([[0], np.maximum.accumulate(known[:, 1])])
            new = reach[np.searchsorted(known[:, 0], at, "right")] < end
            at, period, end = at[new], period[new], end[new]
        by_period = np.lexsort((at, period))
        done = (0, 0)
        for catcher, step, stop in zip(at[by_period].tolist(), period[by_period].tolist(), end[by_period].tolist(), strict=True):
            if done[0] == step and stop <= done[1]:
                continue
            start, reached = self._matching(catcher, step, back=True), self._matching(catcher, step) + step
            self.runs[start, step] = reached
            done = (step, reached)

    def _matching(self, place: int, period: int, back: bool = False) -> int:
        """How far words from ``place`` on, or back from it, equal those one period later."""
        step = 16
        while True:
            low, high = (max(0, place - step), place) if back else (place, min(len(self.codes) - period, place + step))
            differ = np.flatnonzero(self.codes[low:high] != self.codes[low + period : high + period])
            if len(differ):
                return low + int(differ[-1]) + 1 if back else low + int(differ[0])
            place, step = low if back else high, step * 2
            if low >= high or (back and low == 0):
                return place


def periodic_runs(words: list[bytes], exponent: int = EXPONENT, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, in order of start and period."""
    number = defaultdict(count().__next__)
    codes = np.fromiter(map(number.__getitem__, words), np.uint64, len(words))
    catchers = SquareCatchers(exponent)
    for first in range(0, len(codes), PIECE):
        catchers.append(codes[first : first + PIECE])
    return sorted((start, end - start, period) for (start, period), end in catchers.runs.items() if end - start >= max(shortest, exponent * period))


def collapse_runs(documents: DataFrame, exponent: int = EXPONENT, shortest: int = SHORTEST) -> DataFrame:
    """Cut every periodic run of words to its first period.

    A run is a stretch of at least ``shortest`` words and ``exponent`` times
    its smallest period that can't be extended on either side. ``documents``
    needs doc_id and text; other columns are ignored. Returns, for every row,
    (doc_id, n_words, collapsed, runs): ``collapsed`` is the text with the
    words after each run's first period left out, joined by single spaces, and
    ``runs`` lists (start, length, period) in words. Null and empty texts have
    no words; repeated rows each get their own result; long texts are searched
    as a whole, in pieces of bounded size.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, found = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                runs = periodic_runs(words, exponent, shortest)
                sizes.append(len(words))
                found.append([{"start": start, "length": length, "period": period} for start, length, period in runs])
                if runs:
                    start, length, period = np.array(runs).T
                    edges = [0, *(edge for run in repeats.merged_runs(start + period, start + length) for edge in run), len(words)]
                    words = [word for a, b in zip(edges[::2], edges[1::2], strict=True) for word in words[a:b]]
                kept.append(b" ".join(words))
            run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(found, pa.list_(run))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "collapsed", "runs"])

    texts = keyed_texts(documents).select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(cut, f"doc_id long, n_words long, collapsed string, runs {RUNS}")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines: Column = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(documents).withColumn("longest", longest)
    length, period = -F.col("longest.less"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
