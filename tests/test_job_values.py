"""Results of the fingerprint and histogram jobs, value by value, against plain loops over the same tables."""

from __future__ import annotations

import itertools
import math
from functools import cache

import numpy as np
import pytest

from reelscan.functions.png import PngError, decode_png, to_bgr
from reelscan.plans import fingerprints, search

from . import oracles
from .conftest import data_root

SCALES = ["sf0.01", "odd"]


@cache
def frames(root: str) -> dict[tuple, np.ndarray]:
    """(video_id, ts_us, frame_no) of every valid frame with its picture, in this order."""
    rows = oracles.clean_frames(root).itertuples()
    pictures = {(r.video_id, r.ts_us, r.frame_no): np.frombuffer(r.data, np.uint8).reshape(r.height, r.width, 3) for r in rows}
    return dict(sorted(pictures.items()))


@cache
def frame_hashes(root: str) -> dict[tuple, str]:
    return {key: oracles.image_hash(picture) for key, picture in frames(root).items()}


def distance(a: str, b: str) -> int:
    return (int(a, 16) ^ int(b, 16)).bit_count()


def same_rows(got, want) -> None:
    assert {tuple(r) for r in got} == set(want)
    assert len(got) == len(want) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_normalized_histograms(spark, scale):
    root, want = data_root(scale), {}
    for (video, _, frame), picture in frames(root).items():
        counts = oracles.dense_hist(picture)
        want[video, frame] = (counts - counts.min()) / max(counts.max() - counts.min(), 1)
    sparse = search.normalized_histograms(spark, root).collect()
    assert {(r.video_id, r.frame_no, r.bin): r.value for r in sparse} == {
        (*key, b): values[b] for key, values in want.items() for b in np.flatnonzero(values).tolist()
    }
    dense = {(r.video_id, r.frame_no): r.hist for r in search.dense_normalized_histograms(spark, root).collect()}
    assert dense == {key: values.tolist() for key, values in want.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_image_files_by_colour(spark, scale):
    root, images, want = data_root(scale), {}, []
    for r in oracles.table(root, "image_files").itertuples():
        try:
            images[r.path] = oracles.dense_hist(to_bgr(decode_png(r.content)[3], "drop"))
        except PngError:
            continue
    for query, picture in oracles.probe_pictures(root).items():
        probe = oracles.dense_hist(picture)
        best = sorted((-oracles.correlation(colours, probe), path) for path, colours in images.items())[:5]
        want += [(query, i + 1, path, -score) for i, (score, path) in enumerate(best)]
    got = search.search_image_files_by_colour(spark, root).collect()
    same_rows([r[:3] for r in got], [w[:3] for w in want])
    assert {r[:2]: r.score for r in got} == pytest.approx({w[:2]: w[3] for w in want})


@pytest.mark.parametrize("scale", SCALES)
def test_imported_hashes_and_duplicate_files(spark, scale):
    root, groups = data_root(scale), {}
    current = oracles.image_file_hashes(root)
    imported = fingerprints.import_hash_records(spark, root).collect()
    want = {(r.record_id, r.path, distance(r.hash_hex, current[r.path])) for r in imported if r.path in current}
    got = fingerprints.verify_imported_hashes(spark, root).collect()
    same_rows([r[:3] for r in got], want)
    assert all(r.similarity == (256 - r.distance) / 256 for r in got)
    for path, digest in current.items():
        groups.setdefault(digest, []).append(path)
    same_rows(fingerprints.duplicate_image_groups(spark, root).collect(), {(h, len(g), min(g)) for h, g in groups.items() if len(g) > 1})


@pytest.mark.parametrize("scale", SCALES)
def test_frame_groups_and_shared_hashes(spark, scale):
    root, groups, sets, n_frames = data_root(scale), {}, {}, {}
    for (video, _, frame), digest in frame_hashes(root).items():
        groups.setdefault(digest, []).append((video, frame))
        sets.setdefault(video, set()).add(digest)
        n_frames[video] = n_frames.get(video, 0) + 1
    want = {(h, len(g), len({video for video, _ in g}), *min(g)) for h, g in groups.items() if len(g) > 1}
    same_rows(fingerprints.duplicate_frame_groups(spark, root).collect(), want)
    pairs = [(a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in itertools.combinations(sorted(sets), 2)]
    same_rows(fingerprints.video_pairs_shared_hashes(spark, root).collect(), {(*p, p[2] / p[3]) for p in pairs if p[2]})
    counted = fingerprints.approx_distinct_hashes_per_video(spark, root).collect()
    assert {r.video_id: r.n_frames for r in counted} == n_frames
    assert all(abs(r.approx_distinct - len(sets[r.video_id])) <= 0.1 * len(sets[r.video_id]) for r in counted)
    near = fingerprints.approx_near_duplicate_frames(spark, root).select("hash_a", "hash_b", "distance").collect()
    close = ((a, b, distance(a, b)) for a, b in itertools.combinations(sorted(groups), 2))
    same_rows(near, {pair for pair in close if pair[2] <= 8})


@pytest.mark.parametrize("scale", SCALES)
def test_neighbours_and_closest_frames(spark, scale):
    root, want = data_root(scale), set()
    hashes = frame_hashes(root)
    for (a, before), (b, after) in itertools.pairwise(hashes.items()):
        if a[0] == b[0]:
            want.add((b[0], b[2], a[2], distance(before, after), (256 - distance(before, after)) / 256))
    same_rows(fingerprints.adjacent_frame_similarity(spark, root).collect(), want)
    closest = {}
    for query, picture in oracles.probe_pictures(root, "black").items():
        probe = oracles.image_hash(picture)
        for (video, ts, frame), digest in hashes.items():
            found = (distance(probe, digest), ts, frame)
            closest[query, video] = min(closest.get((query, video), found), found)
    want = {(*key, frame, ts, d, (256 - d) / 256) for key, (d, ts, frame) in closest.items()}
    same_rows(fingerprints.fingerprint_search_by_video(spark, root).collect(), want)


def test_score_quantiles(spark, mid_root):
    scores = {}
    for r in search.frame_probe_scores(spark, mid_root).collect():
        scores.setdefault(r.query_id, []).append(r.score)
    rows = search.approx_score_quantiles(spark, mid_root).collect()
    assert {r.query_id: r.n_scores for r in rows} == {query: len(s) for query, s in scores.items()}
    for r in rows:
        ranked, slack = sorted(scores[r.query_id]), 0.01 * r.n_scores
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * r.n_scores)
            low, high = np.searchsorted(ranked, value) + 1, np.searchsorted(ranked, value, "right")
            assert low <= high and low - slack <= rank <= high + slack


def test_fingerprint_index_is_the_same_after_a_second_run(spark, mid_root):
    want = {(video, frame, ts, digest) for (video, ts, frame), digest in frame_hashes(mid_root).items()}
    for _ in range(2):
        same_rows([r[:4] for r in fingerprints.upsert_fingerprint_index(spark, mid_root).collect()], want)
