"""Prefix polynomial hashes over bytes or words, and the anchors they pick in every window.

All arithmetic is vectorised and wraps modulo 2**64. A *unit* is a byte or a
word; texts stand one after another in one array of units, with their bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(BASE, -1, 2**64)

# Texts are worked on in chunks of about this many bytes, so that the arrays stay small.
CHUNK_BYTES = 1 << 16

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``size`` places."""
    out = []
    for factor in (BASE, _INVERSE):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(20, int(n).bit_length()))


class PrefixHashes:
    """Hashes of any range of units in constant time, from one running sum."""

    def __init__(self, codes: np.ndarray) -> None:
        up, self.down = powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of units start..end (exclusive); equal ranges have equal hashes wherever they stand."""
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def rolling(self, width: int) -> np.ndarray:
        """Hash of every range of ``width`` units."""
        n = max(0, len(self.sums) - width)
        return (self.sums[width:] - self.sums[:n]) * self.down[:n]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from minima over spans that double in length."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def text_chunks(batch: pa.RecordBatch, text: str = "text", most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their texts as one byte array and the texts' bounds in it; null counts as empty."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield batch.slice(first, last - first), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def word_ranges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run of non-space bytes within a text, and each text's bounds in words."""
    inside = ~_SPACES[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[1:-1]
    edges = edges[edges < len(data)]
    starts[edges] = inside[edges]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    ends[edges] |= inside[edges - 1] & (edges > 0)
    ends[0] = False
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return start, end, np.searchsorted(start, bounds)


def word_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit code of every word, the same wherever it stands."""
    codes = np.zeros(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(start, start[first] + CHUNK_BYTES)))
        base = start[first]
        hashes = PrefixHashes(byte_codes(data[base : end[last - 1]]))
        codes[first:last] = mix(hashes.of(start[first:last] - base, end[first:last] - base))
        first = last
    return codes


STRETCH_FIELDS = ("text", "start", "count", "anchor", "whole")


def anchored_stretches(codes: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Split the window starts of all texts into stretches that share an anchor.

    A window's anchor is its first ``gram`` of units with the smallest hash, so
    equal windows have equal anchors at equal distances. Returns, per stretch:
    ``text`` (index), ``start`` (first window, counted within its text),
    ``count`` (windows), ``anchor`` (hash of the gram) and ``whole`` (hash of
    all units that the stretch's windows cover). A long text is worked on in
    blocks, at whose edges stretches end.
    """
    parts = []
    if len(codes) <= 2 * CHUNK_BYTES:
        parts.append(_stretches(codes, bounds, window, gram))
    else:
        for text, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            for begin in range(low, max(low, high - window + 1), CHUNK_BYTES):
                piece = codes[begin : min(high, begin + CHUNK_BYTES + window - 1)]
                found = _stretches(piece, np.array([0, len(piece)]), window, gram)
                found["text"] = found["text"] + text
                found["start"] = found["start"] + (begin - low)
                parts.append(found)
    return {name: np.concatenate([p[name] for p in parts] or [np.zeros(0, np.int64)]) for name in STRETCH_FIELDS}


def _stretches(codes: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    room = np.diff(bounds) >= window
    if not room.any():
        return {name: np.zeros(0, np.int64) for name in STRETCH_FIELDS}
    hashes = PrefixHashes(codes)
    grams = mix(hashes.rolling(gram))
    places = np.arange(len(grams), dtype=np.uint64)
    ordered = (grams >> np.uint64(32) << np.uint64(32)) | places
    chosen = (sliding_min(ordered, window - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    usable = np.zeros(len(codes) + 1, np.int8)
    opened, closed = bounds[:-1][room], bounds[1:][room] - window + 1
    usable[opened] += 1
    usable[closed] -= 1
    usable = np.cumsum(usable[: len(chosen)], dtype=np.int8).astype(bool)
    new = np.ones(len(chosen), bool)
    new[1:] = chosen[1:] != chosen[:-1]
    new[opened] = True
    first = np.flatnonzero(new & usable)
    ends = np.ones(len(chosen), bool)
    ends[:-1] = new[1:]
    ends[closed - 1] = True
    last = np.flatnonzero(ends & usable)
    text = np.searchsorted(bounds, first, "right") - 1
    return {
        "text": text,
        "start": first - bounds[text],
        "count": last - first + 1,
        "anchor": grams[chosen[first]].view(np.int64),
        "whole": mix(hashes.of(first, last + window)).view(np.int64),
    }
