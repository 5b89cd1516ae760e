"""Vectorised pixel arithmetic on BGR byte arrays.

Every function works on NumPy arrays of many pixels or many images at once and
stays in integers, so results are exact and independent of batching. They are
called from Arrow batch kernels (``mapInArrow``) on executors.
"""

from __future__ import annotations

import math

import numpy as np

# Default joint histogram grid: 50 hue bands by 60 saturation bands.
H_BINS = 50
S_BINS = 60
THUMB = 16
N_BITS = THUMB * THUMB


def hsv(b: np.ndarray, g: np.ndarray, r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit hexcone HSV with hue halved to 0..179, from integer B, G, R arrays."""
    b = b.astype(np.int32)
    g = g.astype(np.int32)
    r = r.astype(np.int32)
    v = np.maximum(np.maximum(b, g), r)
    d = v - np.minimum(np.minimum(b, g), r)
    m = np.where(v == r, g - b, np.where(v == g, b - r + 2 * d, r - g + 4 * d))
    d2 = np.where(d == 0, 1, 2 * d)
    h = np.where(d == 0, 0, ((60 * m + 361 * d) // d2) % 180)
    v2 = np.where(v == 0, 1, 2 * v)
    s = np.where(v == 0, 0, (510 * d + v) // v2)
    return h, s, v


def hs_bin(h: np.ndarray, s: np.ndarray, h_bins: int = H_BINS, s_bins: int = S_BINS) -> np.ndarray:
    """Joint hue-saturation bin index: hue band times ``s_bins`` plus saturation band."""
    return (h * h_bins // 180) * s_bins + (s * s_bins // 256)


def histogram_counts(
    flat_bgr: np.ndarray, n_pixels: np.ndarray, h_bins: int = H_BINS, s_bins: int = S_BINS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse hue-saturation counts of many images stored back to back.

    ``flat_bgr`` holds all images' B, G, R bytes concatenated; ``n_pixels[i]``
    is image i's pixel count. Returns ``(image_index, bin, count)`` for every
    non-empty bin, sorted by image then bin.
    """
    n_bins = h_bins * s_bins
    px = flat_bgr.reshape(-1, 3)
    h, s, _ = hsv(px[:, 0], px[:, 1], px[:, 2])
    bins = hs_bin(h, s, h_bins, s_bins).astype(np.int64)
    owner = np.repeat(np.arange(len(n_pixels), dtype=np.int64), n_pixels)
    keys, counts = np.unique(owner * n_bins + bins, return_counts=True)
    return keys // n_bins, (keys % n_bins).astype(np.int32), counts.astype(np.int64)


def area_weights(size: int, cells: int = THUMB) -> np.ndarray:
    """Overlap of source index x with cell c when ``size`` maps onto ``cells``.

    Weight (c, x) = max(0, min(cells*x + cells, size*(c+1)) - max(cells*x, size*c)),
    i.e. both axes scaled by ``cells * size`` so all weights are integers.
    """
    x = np.arange(size, dtype=np.int64)[None, :]
    c = np.arange(cells, dtype=np.int64)[:, None]
    return np.maximum(0, np.minimum(cells * x + cells, size * (c + 1)) - np.maximum(cells * x, size * c))


def thumbnails(images: np.ndarray, width: int, height: int, cells: int = THUMB, rows: int | None = None) -> np.ndarray:
    """Area-average resize of a stack of (n, height, width, 3) images to ``cells`` columns and as many, or ``rows``, rows.

    Each output byte is (2 * sum(wx * wy * value) + W*H) div (2*W*H): the exact
    area average rounded half up. Returns uint8 of shape (n, rows, cells, 3).
    """
    # Sums are integers below 2**53, which floating-point matrix products give exactly, and much faster.
    wx = area_weights(width, cells).astype(np.float64)
    wy = area_weights(height, rows or cells).astype(np.float64)
    acc = np.einsum("yh,nhwc,xw->nyxc", wy, images.astype(np.float64), wx, optimize=True).astype(np.int64)
    area = width * height
    return ((2 * acc + area) // (2 * area)).astype(np.uint8)


def _linear_light_table() -> np.ndarray:
    # sRGB decoding curve scaled to 16 bits, one entry per byte value.
    out = np.empty(256, dtype=np.int64)
    for c in range(256):
        u = c / 255
        lin = u / 12.92 if u <= 0.04045 else ((u + 0.055) / 1.055) ** 2.4
        out[c] = math.floor(65535 * lin + 0.5)
    return out


LINEAR_LIGHT = _linear_light_table()


def gray(cells_bgr: np.ndarray) -> np.ndarray:
    """Linear-light luminance of BGR cells, (2126 R + 7152 G + 722 B) on the 16-bit curve, to 8 bits."""
    lin = LINEAR_LIGHT[cells_bgr.astype(np.int64)]
    num = 2126 * lin[..., 2] + 7152 * lin[..., 1] + 722 * lin[..., 0] + 1285000
    return (num // 2570000).astype(np.uint8)


def average_hash_bits(gray_cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits of the average hash of (n, 256) gray cells: cell >= rounded mean.

    Returns ``(means, bits)``, bits as uint8 0/1 of shape (n, 256).
    """
    g = gray_cells.reshape(len(gray_cells), -1).astype(np.int64)
    means = (g.sum(axis=1) + g.shape[1] // 2) // g.shape[1]
    return means, (g >= means[:, None]).astype(np.uint8)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack (n, 256) bits into (n, 32) bytes, bit 8k + j at position j of byte k."""
    return np.packbits(bits.astype(np.uint8), axis=1, bitorder="little")


def words_of(packed: np.ndarray) -> np.ndarray:
    """Read (n, 32) packed bytes as four little-endian signed 64-bit words per row."""
    return np.ascontiguousarray(packed).view("<i8").reshape(len(packed), 4)
