"""PNG decoding and encoding for pixel rows.

These helpers run inside Arrow batch kernels on executors: one call per file,
no Spark objects. 8-bit gray (colour type 0), RGB (2) and RGBA (6) images are
decoded, interlaced ones too; every other file gets a reason code.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# The 8-byte signature every PNG file starts with (PNG specification, 5.2).
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Channel count of each supported colour type: gray, RGB, RGBA.
SUPPORTED_CHANNELS = {0: 1, 2: 3, 6: 4}

# All colour types and the bit depths the specification allows for each.
VALID_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}

# Interlaced files hold seven passes: first column, first row, column step, row step (PNG specification, 8.2).
ADAM7 = (
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
)

REASON_EMPTY = "empty"
REASON_NOT_PNG = "not_png"
REASON_UNSUPPORTED = "unsupported"
REASON_CORRUPT = "corrupt"


class PngError(ValueError):
    """A file that is not a readable image; ``reason`` says why."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


def _chunks(content: bytes):
    """Yield (type, data) for every chunk after the signature, checking CRCs."""
    pos = len(PNG_SIGNATURE)
    end = len(content)
    while True:
        if pos + 8 > end:
            raise PngError(REASON_CORRUPT, "truncated chunk header")
        (length,) = struct.unpack_from(">I", content, pos)
        ctype = content[pos + 4 : pos + 8]
        if length > 0x7FFFFFFF or pos + 12 + length > end:
            raise PngError(REASON_CORRUPT, "truncated chunk")
        data = content[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack_from(">I", content, pos + 8 + length)
        if zlib.crc32(ctype + data) & 0xFFFFFFFF != crc:
            raise PngError(REASON_CORRUPT, "bad CRC")
        yield ctype, data
        pos += 12 + length
        if ctype == b"IEND":
            return


def _unfilter(raw: bytes, width: int, height: int, bpp: int) -> np.ndarray:
    """Undo the row filters of an image and return its (height, width, bpp) pixels.

    A pixel depends on those left of it, above it and above left, so the pixels
    of one diagonal are independent of each other and are restored together.
    """
    rows = np.frombuffer(raw, np.uint8).reshape(height, 1 + width * bpp)
    kind = rows[:, :1]
    if kind.max() > 4:
        raise PngError(REASON_CORRUPT, f"filter type {kind.max()}")
    pixels = rows[:, 1:].copy().reshape(height * width, bpp)
    if not kind.any():
        return pixels.reshape(height, width, bpp)
    # Filters 1 to 3 predict from left, from above, and from half their sum.
    use_left, use_above = ((kind == 1) | (kind == 3)).astype(np.int16), ((kind == 2) | (kind == 3)).astype(np.int16)
    halve, paeth = (kind == 3).astype(np.int16), kind == 4
    any_paeth = paeth.any()
    # Row y of the image is row y + 1 here; row 0 stands for the zeros above the image.
    older, last, now = (np.zeros((height + 1, bpp), np.int16) for _ in range(3))
    for t in range(width + height - 1):
        lo, hi = max(0, t - width + 1), min(height, t + 1)
        spot = slice(lo * (width - 1) + t, (hi - 1) * (width - 1) + t + 1, max(width - 1, 1))
        left, above, corner = last[lo + 1 : hi + 1], last[lo:hi], older[lo:hi]
        guess = (left * use_left[lo:hi] + above * use_above[lo:hi]) >> halve[lo:hi]
        if any_paeth:
            to_left, to_above = np.abs(above - corner), np.abs(left - corner)
            to_corner = np.abs(left + above - 2 * corner)
            nearest = np.where(to_above <= to_corner, above, corner)
            nearest = np.where((to_left <= to_above) & (to_left <= to_corner), left, nearest)
            guess = np.where(paeth[lo:hi], nearest, guess)
        pixels[spot] += guess.astype(np.uint8)
        now[lo + 1 : hi + 1] = pixels[spot]
        older, last, now = last, now, older
    return pixels.reshape(height, width, bpp)


def _passes(width: int, height: int, interlace: int) -> list[tuple[slice, slice]]:
    """The (rows, columns) of each non-empty pass over the image, in file order."""
    starts_and_steps = ADAM7 if interlace else ((0, 0, 1, 1),)
    return [(slice(y, None, dy), slice(x, None, dx)) for x, y, dx, dy in starts_and_steps if x < width and y < height]


def decode_png(content: bytes | None) -> tuple[int, int, int, np.ndarray]:
    """Decode a PNG file to ``(width, height, channels, pixels)``.

    ``pixels`` has shape (height, width, channels) in the file's own channel
    order (gray, RGB or RGBA). Raises :class:`PngError` for unreadable files.
    """
    if content is None or len(content) == 0:
        raise PngError(REASON_EMPTY)
    if not content.startswith(PNG_SIGNATURE):
        raise PngError(REASON_NOT_PNG)
    chunks = _chunks(content)
    first = next(chunks, None)
    if first is None or first[0] != b"IHDR" or len(first[1]) != 13:
        raise PngError(REASON_CORRUPT, "missing IHDR")
    width, height, depth, ctype, comp, filt, interlace = struct.unpack(">IIBBBBB", first[1])
    if (
        width == 0
        or height == 0
        or width > 0x7FFFFFFF
        or height > 0x7FFFFFFF
        or depth not in VALID_DEPTHS.get(ctype, ())
        or comp != 0
        or filt != 0
        or interlace not in (0, 1)
    ):
        raise PngError(REASON_CORRUPT, "invalid IHDR")
    if depth != 8 or ctype not in SUPPORTED_CHANNELS:
        raise PngError(REASON_UNSUPPORTED, f"depth {depth}, colour type {ctype}")
    channels = SUPPORTED_CHANNELS[ctype]
    idat = []
    seen_end = False
    for kind, data in chunks:
        if kind == b"IDAT":
            idat.append(data)
        elif kind == b"IEND":
            seen_end = True
    if not seen_end or not idat:
        raise PngError(REASON_CORRUPT, "missing IDAT or IEND")
    passes = _passes(width, height, interlace)
    sizes = [(len(range(height)[rows]), len(range(width)[columns])) for rows, columns in passes]
    expected = sum(h * (1 + w * channels) for h, w in sizes)
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat), expected + 1)
    except zlib.error as exc:
        raise PngError(REASON_CORRUPT, str(exc)) from exc
    if len(raw) != expected or not inflater.eof or inflater.unconsumed_tail:
        raise PngError(REASON_CORRUPT, "image data length")
    pixels = np.empty((height, width, channels), np.uint8)
    start = 0
    for (rows, columns), (h, w) in zip(passes, sizes, strict=True):
        end = start + h * (1 + w * channels)
        pixels[rows, columns] = _unfilter(raw[start:end], w, h, channels)
        start = end
    return width, height, channels, pixels


def png_reason(content: bytes | None) -> str | None:
    """The reason a file is unreadable, or None when it decodes."""
    try:
        decode_png(content)
    except PngError as exc:
        return exc.reason
    return None


def to_bgr(pixels: np.ndarray, alpha: str = "drop") -> np.ndarray:
    """Bring gray, RGB or RGBA pixels to three-channel BGR bytes.

    ``alpha="drop"`` discards transparency; ``alpha="black"`` composites onto
    black as ``(2 * c * a + 255) div 510``, which is c * a / 255 rounded half up.
    """
    channels = pixels.shape[2]
    if channels == 1:
        return np.repeat(pixels, 3, axis=2)
    bgr = pixels[:, :, 2::-1]
    if channels == 4 and alpha == "black":
        a = pixels[:, :, 3:4].astype(np.int32)
        bgr = ((2 * bgr.astype(np.int32) * a + 255) // 510).astype(np.uint8)
    elif alpha not in ("drop", "black"):
        raise ValueError(f"alpha must be 'drop' or 'black', not {alpha!r}")
    return np.ascontiguousarray(bgr, dtype=np.uint8)


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def encode_png_bgr(data: bytes, width: int, height: int) -> bytes:
    """Encode row-major BGR bytes as a lossless 8-bit RGB PNG."""
    bgr = np.frombuffer(data, dtype=np.uint8, count=width * height * 3).reshape(height, width, 3)
    rows = np.empty((height, 1 + width * 3), dtype=np.uint8)
    rows[:, 0] = 0
    rows[:, 1:] = bgr[:, :, ::-1].reshape(height, width * 3)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return (
        PNG_SIGNATURE
        + _chunk(b"IHDR", header)
        + _chunk(b"IDAT", zlib.compress(rows.tobytes(), 6))
        + _chunk(b"IEND", b"")
    )
