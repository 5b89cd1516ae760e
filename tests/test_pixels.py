"""Colour, thumbnail, gray and hash arithmetic against straightforward per-pixel versions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from reelscan.functions import kernels
from reelscan.functions import pixels as px


def hsv_one(b, g, r):
    v = max(b, g, r)
    d = v - min(b, g, r)
    if v == r:
        m = g - b
    elif v == g:
        m = b - r + 2 * d
    else:
        m = r - g + 4 * d
    h = 0 if d == 0 else ((60 * m + 361 * d) // (2 * d)) % 180
    s = 0 if v == 0 else (510 * d + v) // (2 * v)
    return h, s, v


@pytest.mark.parametrize(
    "bgr,hsv,bin_,gray",
    [
        ((0, 0, 255), (0, 255, 255), 59, 54),
        ((0, 255, 0), (60, 255, 255), 1019, 182),
        ((255, 0, 0), (120, 255, 255), 2039, 18),
        ((0, 0, 0), (0, 0, 0), 0, 0),
        ((128, 128, 128), (0, 0, 128), 0, 55),
        ((255, 255, 255), (0, 0, 255), 0, 255),
        ((1, 0, 255), (0, 255, 255), 59, 54),
    ],
)
def test_colour_cases(bgr, hsv, bin_, gray):
    b, g, r = (np.array([c]) for c in bgr)
    h, s, v = px.hsv(b, g, r)
    assert (int(h[0]), int(s[0]), int(v[0])) == hsv
    assert int(px.hs_bin(h, s)[0]) == bin_
    assert int(px.gray(np.array([[bgr]], dtype=np.uint8))[0, 0]) == gray


def test_hsv_matches_per_pixel_version_on_all_sampled_colours():
    rng = np.random.default_rng(0)
    cols = rng.integers(0, 256, size=(5000, 3))
    h, s, v = px.hsv(cols[:, 0], cols[:, 1], cols[:, 2])
    for i in range(len(cols)):
        assert (h[i], s[i], v[i]) == hsv_one(*map(int, cols[i]))


def test_histogram_counts_sum_to_pixels():
    rng = np.random.default_rng(1)
    imgs = [rng.integers(0, 256, size=(n * 3,), dtype=np.uint8) for n in (5, 1, 12)]
    owner, bins, counts = px.histogram_counts(np.concatenate(imgs), np.array([5, 1, 12]))
    assert [int(counts[owner == i].sum()) for i in range(3)] == [5, 1, 12]
    assert ((bins >= 0) & (bins < 3000)).all()


def thumb_one(img, w, h):
    out = np.zeros((16, 16, 3), dtype=np.int64)
    for cy in range(16):
        for cx in range(16):
            acc = [0, 0, 0]
            for y in range(h):
                wy = max(0, min(16 * y + 16, h * (cy + 1)) - max(16 * y, h * cy))
                if not wy:
                    continue
                for x in range(w):
                    wx = max(0, min(16 * x + 16, w * (cx + 1)) - max(16 * x, w * cx))
                    for c in range(3):
                        acc[c] += wx * wy * int(img[y, x, c])
            for c in range(3):
                out[cy, cx, c] = (2 * acc[c] + w * h) // (2 * w * h)
    return out


@pytest.mark.parametrize("w,h", [(24, 20), (17, 13), (16, 16), (5, 40)])
def test_thumbnail_matches_per_cell_sum(w, h):
    rng = np.random.default_rng(w * h)
    img = rng.integers(0, 256, size=(h, w, 3), dtype=np.uint8)
    got = px.thumbnails(img[None], w, h)[0]
    assert np.array_equal(got, thumb_one(img, w, h))
    if (w, h) == (16, 16):
        assert np.array_equal(got, img)


def test_linear_light_table():
    for c in (0, 1, 10, 11, 128, 200, 255):
        u = c / 255
        lin = u / 12.92 if u <= 0.04045 else ((u + 0.055) / 1.055) ** 2.4
        assert px.LINEAR_LIGHT[c] == math.floor(65535 * lin + 0.5)
    assert px.LINEAR_LIGHT[0] == 0 and px.LINEAR_LIGHT[255] == 65535


def test_hash_rules():
    means, bits = px.average_hash_bits(np.full((1, 256), 77))
    assert bits.sum() == 256
    cells = np.full((1, 256), 10)
    cells[0, 17] = 138
    means, bits = px.average_hash_bits(cells)
    assert int(means[0]) == 11 and int(bits.sum()) == 1 and bits[0, 17] == 1
    one = np.zeros((1, 256), dtype=np.uint8)
    one[0, 0] = 1
    packed = px.pack_bits(one)
    assert packed[0, 0] == 1 and px.words_of(packed)[0, 0] == 1
    top = np.zeros((1, 256), dtype=np.uint8)
    top[0, 63] = 1
    packed = px.pack_bits(top)
    assert packed[0, 7] == 0x80 and px.words_of(packed)[0, 0] == -(2**63)


def test_half_black_half_white_hash():
    img = np.zeros((16, 16, 3), dtype=np.uint8)
    img[:, 8:] = 255
    cells = px.gray(px.thumbnails(img[None], 16, 16)).reshape(1, 256)
    _, bits = px.average_hash_bits(cells)
    assert px.pack_bits(bits)[0].tobytes().hex() == "00ff" * 16


@pytest.fixture()
def picture_batch():
    """Pictures of random pixels, one of them larger than what is worked on at a time."""
    rng = np.random.default_rng(3)
    sizes = [(3, 2), (5, 4), (20, 10), (1, 1)] + [(4, 4)] * 20
    data = [rng.integers(0, 256, w * h * 3, dtype=np.uint8).tobytes() for w, h in sizes]
    widths, heights = (pa.array(side, pa.int32()) for side in zip(*sizes, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(range(len(sizes))), widths, heights, pa.array(data)], ["id", "width", "height", "data"])


def small_steps(monkeypatch) -> list[int]:
    """Let kernels work on 64 pixels at a time, and note how many they convert at once."""
    seen, convert = [], px.hsv
    monkeypatch.setattr(kernels, "PIXELS_AT_ONCE", 64, raising=False)
    monkeypatch.setattr(px, "hsv", lambda b, g, r: seen.append(len(b)) or convert(b, g, r))
    return seen


def test_planes_are_made_in_small_steps(picture_batch, monkeypatch):
    steps = small_steps(monkeypatch)
    rows = pa.Table.from_batches(kernels.hsv_planes_kernel(["id"])([picture_batch])).to_pylist()
    assert max(steps) <= 64 and [r["id"] for r in rows] == picture_batch.column("id").to_pylist()
    for row, data in zip(rows, picture_batch.column("data").to_pylist(), strict=True):
        want = [hsv_one(*data[i : i + 3]) for i in range(0, len(data), 3)]
        assert list(zip(row["h_plane"], row["s_plane"], row["v_plane"], strict=True)) == want


def test_pixel_rows_are_made_in_small_steps(picture_batch, monkeypatch):
    steps = small_steps(monkeypatch)
    batches = list(kernels.hsv_pixels_kernel(["id"])([picture_batch]))
    assert max(steps) <= 64 and max(b.num_rows for b in batches) <= 64
    want = [
        (r["id"], i % r["width"], i // r["width"], *hsv_one(*r["data"][3 * i : 3 * i + 3]))
        for r in picture_batch.to_pylist()
        for i in range(r["width"] * r["height"])
    ]
    assert [tuple(r.values()) for r in pa.Table.from_batches(batches).to_pylist()] == want
