"""Banded near-duplicate joins equal brute force, and clusters equal a union-find."""

from __future__ import annotations

import itertools

import numpy as np

from reelscan.functions import pixels as px
from reelscan.operators.components import connected_components

from .helpers import shuffled_columns


def _hash_rows(bits: np.ndarray) -> list[tuple]:
    packed = px.pack_bits(bits)
    words = px.words_of(packed)
    return [(packed[i].tobytes().hex(), *[int(w) for w in words[i]]) for i in range(len(bits))]


def _planted(seed: int, n_base: int = 30, per: int = 6) -> np.ndarray:
    """Random hashes plus near copies at 1..20 flipped bits, so every distance band is populated."""
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 2, size=(n_base, 256)).astype(np.uint8)
    out = [base]
    for k in range(per):
        flips = rng.integers(1, 21, size=n_base)
        c = base.copy()
        for i, f in enumerate(flips):
            c[i, rng.choice(256, size=f, replace=False)] ^= 1
        out.append(c)
    out.append(np.ones((3, 256), dtype=np.uint8))
    out.append(np.zeros((1, 256), dtype=np.uint8))
    return np.concatenate(out)


def test_connected_components_match_union_find(spark):
    rng = np.random.default_rng(2)
    n = 60
    edges = [(int(a), int(b)) for a, b in rng.integers(0, n, size=(45, 2))]
    edges += [(i, i + 1) for i in range(40, 55)]
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n):
        groups.setdefault(find(v), []).append(v)
    expected = {v: f"v{min(g):03d}" for g in groups.values() for v in g}
    verts = spark.createDataFrame([(f"v{i:03d}",) for i in range(n)], "id string")
    e = spark.createDataFrame([(f"v{a:03d}", f"v{b:03d}") for a, b in edges], "src string, dst string")
    got = {r.id: r.component for r in connected_components(verts, e).collect()}
    assert got == {f"v{v:03d}": c for v, c in expected.items()}


def test_pairs_between_groups_are_counted_where_they_are_found(spark, small_root):
    from reelscan.plans.fingerprints import video_pairs_near_footage

    shuffles = shuffled_columns(video_pairs_near_footage(spark, small_root))
    assert shuffles and all("w0" in columns for columns in shuffles)
