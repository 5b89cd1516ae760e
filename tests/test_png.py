"""PNG decoding: every filter type, supported colour types, and the reason codes of unreadable files."""

from __future__ import annotations

import struct
import time
import zlib

import numpy as np
import pytest

from reelscan.functions.png import PNG_SIGNATURE, PngError, decode_png, encode_png_bgr, png_reason, to_bgr


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _filtered(pixels: np.ndarray, filters: list[int]) -> bytes:
    """The rows of ``pixels`` (h, w, c), filtered by the given types in turn, written out the long way."""
    h, w, c = pixels.shape
    bpp = c
    raw = bytearray()
    prev = [0] * (w * c)
    for y in range(h):
        line = [int(v) for v in pixels[y].reshape(-1)]
        ft = filters[y % len(filters)]
        out = []
        for i, x in enumerate(line):
            a = line[i - bpp] if i >= bpp else 0
            b = prev[i]
            cc = prev[i - bpp] if i >= bpp else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, cc)][ft]
            out.append((x - pred) & 0xFF)
        raw.append(ft)
        raw.extend(out)
        prev = line
    return bytes(raw)


def make_png(pixels: np.ndarray, color_type: int, filters: list[int], interlaced: bool = False) -> bytes:
    """Encode ``pixels`` (h, w, c) as an 8-bit PNG file with the given row filters."""
    h, w, _ = pixels.shape
    if interlaced:
        # Which pass each pixel of an 8 x 8 tile belongs to, as the PNG specification draws it.
        tile = ["16462646", "77777777", "56565656", "77777777", "36463646", "77777777", "56565656", "77777777"]
        number = np.array([[int(tile[y % 8][x % 8]) for x in range(w)] for y in range(h)])
        raw = b""
        for n in range(1, 8):
            rows, columns = np.unique(np.nonzero(number == n)[0]), np.unique(np.nonzero(number == n)[1])
            if len(rows):
                raw += _filtered(pixels[np.ix_(rows, columns)], filters)
    else:
        raw = _filtered(pixels, filters)
    header = struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, int(interlaced))
    return PNG_SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")


@pytest.mark.parametrize("filters", [[0], [1], [2], [3], [4], [0, 1, 2, 3, 4]])
@pytest.mark.parametrize("ctype,channels", [(0, 1), (2, 3), (6, 4)])
def test_decode_every_filter_and_colour_type(filters, ctype, channels):
    rng = np.random.default_rng(ctype * 10 + len(filters))
    pix = rng.integers(0, 256, size=(7, 5, channels), dtype=np.uint8)
    w, h, c, out = decode_png(make_png(pix, ctype, filters))
    assert (w, h, c) == (5, 7, channels)
    assert np.array_equal(out, pix)


@pytest.mark.parametrize("width,height", [(1, 1), (1, 9), (9, 1), (3, 5), (8, 8), (13, 17)])
@pytest.mark.parametrize("ctype,channels", [(0, 1), (2, 3), (6, 4)])
@pytest.mark.parametrize("interlaced", [False, True])
def test_decode_interlaced_and_narrow_images(width, height, ctype, channels, interlaced):
    pix = np.random.default_rng(width * height).integers(0, 256, size=(height, width, channels), dtype=np.uint8)
    assert np.array_equal(decode_png(make_png(pix, ctype, [4, 3, 1, 2, 0], interlaced))[3], pix)


def test_large_filtered_image_decodes_quickly():
    filtered = np.random.default_rng(1).integers(0, 256, size=(1080, 1 + 1920 * 3), dtype=np.uint8)
    filtered[:, 0] = 4
    header = struct.pack(">IIBBBBB", 1920, 1080, 8, 2, 0, 0, 0)
    body = _chunk(b"IDAT", zlib.compress(filtered.tobytes(), 1)) + _chunk(b"IEND", b"")
    started = time.process_time()
    decode_png(PNG_SIGNATURE + _chunk(b"IHDR", header) + body)
    assert time.process_time() - started < 3


def test_rgb_to_bgr_and_gray_repeat():
    rgb = np.array([[[255, 0, 0], [1, 2, 3]]], dtype=np.uint8)
    assert to_bgr(decode_png(make_png(rgb, 2, [0]))[3]).tobytes() == bytes([0, 0, 255, 3, 2, 1])
    gray = np.array([[[7], [128]]], dtype=np.uint8)
    assert to_bgr(decode_png(make_png(gray, 0, [1]))[3]).tobytes() == bytes([7, 7, 7, 128, 128, 128])


def test_alpha_drop_and_black():
    rgba = np.array([[[10, 20, 30, 40], [200, 100, 50, 255], [9, 9, 9, 0]]], dtype=np.uint8)
    pix = decode_png(make_png(rgba, 6, [4]))[3]
    assert to_bgr(pix, "drop").tobytes() == bytes([30, 20, 10, 50, 100, 200, 9, 9, 9])
    blended = [(2 * c * 40 + 255) // 510 for c in (30, 20, 10)] + [50, 100, 200] + [0, 0, 0]
    assert to_bgr(pix, "black").tobytes() == bytes(blended)


def test_encode_round_trip():
    rng = np.random.default_rng(3)
    bgr = rng.integers(0, 256, size=(4, 6, 3), dtype=np.uint8)
    w, h, c, pix = decode_png(encode_png_bgr(bgr.tobytes(), 6, 4))
    assert (w, h, c) == (6, 4, 3)
    assert to_bgr(pix).tobytes() == bgr.tobytes()


def test_reasons():
    good = make_png(np.zeros((2, 2, 3), np.uint8), 2, [0])
    assert png_reason(good) is None
    assert png_reason(b"") == "empty"
    # Made-up non-image content under a .png name.
    assert png_reason(b"hello, this is text") == "not_png"
    assert png_reason(good[:-5]) == "corrupt"
    assert png_reason(good[:40]) == "corrupt"
    bad_crc = bytearray(good)
    bad_crc[-9] ^= 0xFF
    assert png_reason(bytes(bad_crc)) == "corrupt"
    sixteen = PNG_SIGNATURE + _chunk(b"IHDR", struct.pack(">IIBBBBB", 2, 2, 16, 2, 0, 0, 0)) + _chunk(b"IEND", b"")
    assert png_reason(sixteen) == "unsupported"
    palette = PNG_SIGNATURE + _chunk(b"IHDR", struct.pack(">IIBBBBB", 2, 2, 8, 3, 0, 0, 0))
    assert png_reason(palette) == "unsupported"
    short_data = PNG_SIGNATURE + _chunk(b"IHDR", struct.pack(">IIBBBBB", 3, 3, 8, 2, 0, 0, 0))
    short_data += _chunk(b"IDAT", zlib.compress(b"\x00" * 10)) + _chunk(b"IEND", b"")
    assert png_reason(short_data) == "corrupt"
    with pytest.raises(PngError):
        decode_png(None)
