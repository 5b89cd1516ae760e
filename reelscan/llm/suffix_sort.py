"""Sorting suffixes by hashes of their prefixes, to see which windows around an anchor are equal.

Two suffixes are compared by binary search: hashes of equally long prefixes
tell how far they agree, and the next byte decides. Python's merge sort needs
few such comparisons. Neighbours in the sorted order then hold the common
extensions of all members, which are verified byte by byte.
"""

from __future__ import annotations

from functools import cmp_to_key

import numpy as np

from reelscan.llm.rolling import PrefixHashes, byte_codes, mix

_WRAP = (1 << 64) - 1


class Suffixes:
    """Suffixes of one byte array, each from its position over its own length."""

    def __init__(self, data: np.ndarray, positions: np.ndarray, lengths: np.ndarray) -> None:
        self.data, self.positions, self.lengths = data, positions, lengths
        self.hashes = PrefixHashes(byte_codes(data))
        self._sums, self._down = self.hashes.sums.tolist(), self.hashes.down[: len(data) + 1].tolist()
        self._at, self._len, self._bytes = positions.tolist(), lengths.tolist(), data.tobytes()

    def compare(self, a: int, b: int) -> int:
        """Order of suffixes a and b: negative, zero or positive."""
        sums, down = self._sums, self._down
        p, q = self._at[a], self._at[b]
        low, high = 0, min(self._len[a], self._len[b])
        while low < high:
            half = (low + high + 1) // 2
            if (sums[p + half] - sums[p]) * down[p] & _WRAP == (sums[q + half] - sums[q]) * down[q] & _WRAP:
                low = half
            else:
                high = half - 1
        if low == min(self._len[a], self._len[b]):
            return self._len[a] - self._len[b]
        return self._bytes[p + low] - self._bytes[q + low]

    def order(self, groups: np.ndarray) -> np.ndarray:
        """Members sorted within each of the contiguous groups that start at ``groups``."""
        out: list[int] = []
        for low, high in zip(groups[:-1].tolist(), groups[1:].tolist(), strict=True):
            out += sorted(range(low, high), key=cmp_to_key(self.compare))
        return np.array(out, np.int64)

    def common(self, order: np.ndarray) -> np.ndarray:
        """How far each member agrees with the one before it in the order, verified on the bytes."""
        a, b = order[:-1], order[1:]
        p, q = self.positions[a], self.positions[b]
        low, high = np.zeros(len(a), np.int64), np.minimum(self.lengths[a], self.lengths[b])
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self.hashes.of(p, p + half) == self.hashes.of(q, q + half)
            low, high = np.where(same, half, low), np.where(same, high, np.maximum(half - 1, low))
        offset = np.arange(low.sum()) - np.repeat(np.cumsum(low) - low, low)
        differs = self.data[np.repeat(p, low) + offset] != self.data[np.repeat(q, low) + offset]
        if differs.any():
            owner = np.repeat(np.arange(len(low)), low)[differs]
            np.minimum.at(low, owner, offset[differs])
        return np.r_[0, low]


def repeated_windows(
    data: np.ndarray, bounds: np.ndarray, anchors: np.ndarray, counts: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """(member, offset) of every window that another member with the same anchor also holds.

    Member i is ``data[bounds[i]:bounds[i + 1]]``; its first ``counts[i]``
    windows count. Members with equal anchors stand together.
    """
    members = len(anchors)
    grams = mix(PrefixHashes(byte_codes(data)).rolling(gram)).view(np.int64)
    hits = np.flatnonzero(grams == np.repeat(anchors, np.diff(bounds))[: len(grams)])
    at = hits[np.searchsorted(hits, bounds[:-1])]
    lead = at - bounds[:-1]
    groups = np.r_[np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]), members]
    fresh = np.zeros(members, bool)
    fresh[groups[:-1]] = True
    ahead = Suffixes(data, at, bounds[1:] - at)
    behind = Suffixes(data[::-1].copy(), len(data) - at, lead)
    sides = [(s.order(groups), s) for s in (ahead, behind)]
    sides = [(order, s.common(order)) for order, s in sides]
    found_member, found_offset = [], []
    for before in range(int(lead.max()) + 1):
        holds = np.flatnonzero((before <= lead) & (before > lead - counts))
        classes = np.zeros((2, members), np.int64)
        for side, ((order, common), needed) in enumerate(zip(sides, (window - before, before), strict=True)):
            classes[side][order] = np.cumsum(fresh | (common < needed))
        key = (classes[0] * (members + 1) + classes[1])[holds]
        _, inverse, copies = np.unique(key, return_inverse=True, return_counts=True)
        again = holds[copies[inverse] > 1]
        found_member.append(again)
        found_offset.append(lead[again] - before)
    return np.concatenate(found_member), np.concatenate(found_offset)
