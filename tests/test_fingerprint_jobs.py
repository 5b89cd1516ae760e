"""Fingerprint jobs over the image and frame tables against per-image computation."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from reelscan.plans import fingerprints as jobs

from . import oracles
from .conftest import data_root
from .helpers import assert_same_rows


def test_image_file_hashes_match_per_file(spark, mid_root):
    got = {r.path: r.hash_hex for r in jobs.fingerprint_image_files(spark, mid_root).collect()}
    assert got == oracles.image_file_hashes(mid_root)


def test_frame_hashes_match_per_frame(spark, small_root):
    fr = oracles.clean_frames(small_root)
    expected = {
        (r.video_id, r.frame_no): oracles.image_hash(np.frombuffer(r.data, np.uint8).reshape(r.height, r.width, 3))
        for r in fr.itertuples()
    }
    got = {(r.video_id, r.frame_no): r.hash_hex for r in jobs.fingerprint_frames(spark, small_root).collect()}
    assert got == expected


def test_similar_image_pairs_equal_brute_force(spark, mid_root):
    hashes = oracles.image_file_hashes(mid_root)
    bits = {p: np.unpackbits(np.frombuffer(bytes.fromhex(h), np.uint8), bitorder="little") for p, h in hashes.items()}
    expected = set()
    for a, b in itertools.combinations(sorted(bits), 2):
        d = int((bits[a] != bits[b]).sum())
        if d <= 15:
            expected.add((a, b, d))
    got = [(r.path_a, r.path_b, r.distance) for r in jobs.similar_image_pairs(spark, mid_root).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_clusters_are_components_of_similar_pairs(spark, mid_root):
    pairs = jobs.similar_image_pairs(spark, mid_root).collect()
    files = sorted(oracles.image_file_hashes(mid_root))
    parent = {f: f for f in files}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for p in pairs:
        a, b = find(p.path_a), find(p.path_b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for f in files:
        groups.setdefault(find(f), []).append(f)
    expected = {f: (min(g), len(g)) for g in groups.values() for f in g}
    got = {r.path: (r.cluster_id, r.n_files) for r in jobs.near_duplicate_image_clusters(spark, mid_root).collect()}
    assert got == expected


def test_compare_requests_symmetric_and_null_for_unknown(spark, mid_root):
    rows = jobs.compare_image_pairs(spark, mid_root).collect()
    hashes = oracles.image_file_hashes(mid_root)
    for r in rows:
        if r.left_path in hashes and r.right_path in hashes:
            a = np.unpackbits(np.frombuffer(bytes.fromhex(hashes[r.left_path]), np.uint8))
            b = np.unpackbits(np.frombuffer(bytes.fromhex(hashes[r.right_path]), np.uint8))
            assert r.distance == int((a != b).sum())
            assert r.similarity == (256 - r.distance) / 256
        else:
            assert r.distance is None and r.similarity is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicate_frames_of_probes_equal_filtered_product(spark, scale):
    root = data_root(scale)
    key = ["query_id", "video_id", "frame_no", "ts_us", "distance", "similarity"]
    got = jobs.near_duplicate_frames_of_probes(spark, root).toPandas()
    full = jobs._frame_probe_distances(spark, root).where("distance <= 15").toPandas()
    assert len(got) == len(full) > 0
    assert_same_rows(got, full, key)


def test_video_pairs_near_footage_equal_brute_force(spark):
    from reelscan.plans import inputs

    root = data_root("odd")
    got = jobs.video_pairs_near_footage(spark, root).collect()
    f = inputs.frame_fingerprints(spark, root).select("video_id", "hash_hex").distinct().toPandas()
    sets = {v: sorted(g.hash_hex) for v, g in f.groupby("video_id")}
    bits = {h: np.unpackbits(np.frombuffer(bytes.fromhex(h), np.uint8)) for h in f.hash_hex.unique()}
    expected = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        d = (np.array([bits[h] for h in sets[a]])[:, None, :] != np.array([bits[h] for h in sets[b]])[None, :, :]).sum(2)
        close = d <= 8
        if close.any():
            expected[(a, b)] = (len(sets[a]), len(sets[b]), int(close.any(1).sum()), int(close.any(0).sum()), int(d.min()))
    actual = {(r.video_a, r.video_b): (r.n_a, r.n_b, r.n_near_a, r.n_near_b, r.min_distance) for r in got}
    assert actual == expected and len(actual) > 0
    for r in got:
        assert r.coverage_a == r.n_near_a / r.n_a and r.coverage_b == r.n_near_b / r.n_b


def test_similar_frame_hashes_carry_frame_counts(spark):
    from reelscan.plans import inputs

    root = data_root("odd")
    f = inputs.frame_fingerprints(spark, root).select("hash_hex").toPandas()
    counts = f.hash_hex.value_counts().to_dict()
    bits = {h: np.unpackbits(np.frombuffer(bytes.fromhex(h), np.uint8)) for h in counts}
    expected = set()
    for a, b in itertools.combinations(sorted(counts), 2):
        d = int((bits[a] != bits[b]).sum())
        if 1 <= d <= 15:
            expected.add((a, b, d, counts[a], counts[b]))
    got = {tuple(r) for r in jobs.similar_frame_hashes(spark, root).collect()}
    assert got == expected and len(got) > 0
