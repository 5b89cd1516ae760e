"""Arrow batch kernels for ``DataFrame.mapInArrow``.

Each kernel maps an iterator of ``pyarrow.RecordBatch`` to another, turning
pixel bytes into compact results (histogram rows, fingerprints, planes) so
that only small rows leave the task. Key columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from reelscan.functions import pixels as px
from reelscan.functions.png import PngError, decode_png, to_bgr


def binary_bytes(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Zero-copy view of a binary array's bytes and per-row offsets.

    Returns ``(data, offsets)`` with row i at ``data[offsets[i]:offsets[i+1]]``.
    Null rows have zero length.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = pa.concat_arrays(arr.chunks) if arr.num_chunks != 1 else arr.chunk(0)
    off_type = np.int64 if pa.types.is_large_binary(arr.type) else np.int32
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=off_type, count=len(arr) + 1 + arr.offset)[arr.offset :]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def _contiguous_pixels(batch: pa.RecordBatch, data_col: str) -> np.ndarray:
    data, offsets = binary_bytes(batch.column(data_col))
    return data[offsets[0] : offsets[-1]]


# Pixels that a kernel works on at a time; a batch of many or large images is taken in parts.
PIXELS_AT_ONCE = 1 << 18


def _pixel_counts(batch: pa.RecordBatch) -> np.ndarray:
    width, height = (batch.column(side).to_numpy(zero_copy_only=False).astype(np.int64) for side in ("width", "height"))
    return width * height


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches' images in slices of ``PIXELS_AT_ONCE`` pixels at most, or of one image where it is larger.

    Pixel arithmetic takes many times the memory of the pixels themselves, so
    that a worker's memory must not depend on how many rows come in a batch.
    """
    for batch in batches:
        ends = np.cumsum(_pixel_counts(batch))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + PIXELS_AT_ONCE, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _take(batch: pa.RecordBatch, keys: Sequence[str], index: np.ndarray) -> list[pa.Array]:
    idx = pa.array(index, type=pa.int64())
    return [batch.column(k).take(idx) for k in keys]


def hs_histogram_kernel(keys: Sequence[str], h_bins: int, s_bins: int, with_totals: bool = False):
    """Kernel: rows (keys..., width, height, data) -> (keys..., bin, n), non-empty bins only.

    With ``with_totals`` every row also carries its image's pixel count
    (``total``) and sum of squared bin counts (``sumsq``), the per-image terms
    of the correlation, so no second pass over the histogram is needed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            n_px = _pixel_counts(batch)
            flat = _contiguous_pixels(batch, "data")
            owner, bins, counts = px.histogram_counts(flat, n_px, h_bins, s_bins)
            cols = _take(batch, keys, owner) + [pa.array(bins, pa.int32()), pa.array(counts, pa.int64())]
            names = list(keys) + ["bin", "n"]
            if with_totals:
                sumsq = np.zeros(batch.num_rows, dtype=np.int64)
                np.add.at(sumsq, owner, counts * counts)
                cols += [pa.array(n_px[owner]), pa.array(sumsq[owner])]
                names += ["total", "sumsq"]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return run


def packed_histogram_kernel(keys: Sequence[str], h_bins: int, s_bins: int):
    """Kernel: rows (keys..., width, height, data) -> (keys..., bins, counts), one row per image.

    ``bins`` lists the non-empty bins in ascending order, ``counts`` their pixels.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            owner, bins, counts = px.histogram_counts(_contiguous_pixels(batch, "data"), _pixel_counts(batch), h_bins, s_bins)
            offsets = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in keys] + [pa.ListArray.from_arrays(offsets, pa.array(column)) for column in (bins, counts)],
                names=[*keys, "bins", "counts"],
            )

    return run


def hsv_pixels_kernel(keys: Sequence[str]):
    """Kernel: rows (keys..., width, height, data) -> one row per pixel (keys..., x, y, h, s, v)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            width = batch.column("width").to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(_pixel_counts(batch))
            flat = _contiguous_pixels(batch, "data").reshape(-1, 3)
            # A large image comes alone, and its pixels in several batches.
            for start in range(0, len(flat), PIXELS_AT_ONCE):
                part = flat[start : start + PIXELS_AT_ONCE]
                at = np.arange(start, start + len(part))
                owner = np.searchsorted(ends, at, side="right")
                y, x = np.divmod(at - np.concatenate([[0], ends])[owner], width[owner])
                columns = (x, y, *px.hsv(part[:, 0], part[:, 1], part[:, 2]))
                yield pa.RecordBatch.from_arrays(
                    _take(batch, keys, owner) + [pa.array(column.astype(np.int32)) for column in columns],
                    names=list(keys) + ["x", "y", "h", "s", "v"],
                )

    return run


def hsv_planes_kernel(keys: Sequence[str]):
    """Kernel: rows (keys..., width, height, data) -> (keys..., width, height, h_plane, s_plane, v_plane)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            data, offsets = binary_bytes(batch.column("data"))
            flat = data[offsets[0] : offsets[-1]].reshape(-1, 3)
            planes = np.empty((3, len(flat)), dtype=np.uint8)
            for start in range(0, len(flat), PIXELS_AT_ONCE):
                part = flat[start : start + PIXELS_AT_ONCE]
                planes[:, start : start + len(part)] = px.hsv(part[:, 0], part[:, 1], part[:, 2])
            ends = pa.py_buffer(((offsets - offsets[0]) // 3).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in keys]
                + [batch.column("width"), batch.column("height")]
                + [pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, ends, pa.py_buffer(plane)]) for plane in planes],
                names=list(keys) + ["width", "height", "h_plane", "s_plane", "v_plane"],
            )

    return run


def _scaled_images(batch: pa.RecordBatch, columns: int, rows: int) -> np.ndarray:
    """The images of a batch at one size, (n, rows, columns, 3); images of equal size are scaled together."""
    w, h = (batch.column(side).to_numpy(zero_copy_only=False).astype(np.int64) for side in ("width", "height"))
    data, offsets = binary_bytes(batch.column("data"))
    scaled = np.empty((batch.num_rows, rows, columns, 3), dtype=np.uint8)
    for ww, hh in set(zip(w.tolist(), h.tolist(), strict=True)):
        same = np.nonzero((w == ww) & (h == hh))[0]
        stack = np.stack([data[offsets[i] : offsets[i + 1]].reshape(hh, ww, 3) for i in same.tolist()])
        scaled[same] = px.thumbnails(stack, ww, hh, columns, rows)
    return scaled


def scale_kernel(keys: Sequence[str], columns: int, rows: int):
    """Kernel: rows (keys..., width, height, data) -> (keys..., data) with all images at one size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            pictures = pa.array([picture.tobytes() for picture in _scaled_images(batch, columns, rows)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), pictures], names=[*keys, "data"])

    return run


FINGERPRINT_PARTS = ("thumb", "gray", "bits", "hash")


def _fingerprint_fields(part: str) -> list[tuple[str, pa.DataType]]:
    if part == "thumb":
        return [("data", pa.binary())]
    if part == "gray":
        return [("gray", pa.binary())]
    if part == "bits":
        return [("mean", pa.int32()), ("n_ones", pa.int32()), ("bits", pa.string())]
    return [
        ("hash_hex", pa.string()),
        ("w0", pa.int64()),
        ("w1", pa.int64()),
        ("w2", pa.int64()),
        ("w3", pa.int64()),
    ]


def fingerprint_kernel(keys: Sequence[str], part: str = "hash"):
    """Kernel: rows (keys..., width, height, data) -> thumbnail, gray cells, bits or the packed hash.

    ``part`` picks the stage of the average hash to return: ``thumb`` (16 x 16
    BGR, 768 bytes), ``gray`` (256 bytes), ``bits`` (mean, n_ones, 256-digit
    text) or ``hash`` (hex of the 32 packed bytes and four signed words).
    """
    if part not in FINGERPRINT_PARTS:
        raise ValueError(f"part must be one of {FINGERPRINT_PARTS}")
    fields = _fingerprint_fields(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            n = batch.num_rows
            thumbs = _scaled_images(batch, px.THUMB, px.THUMB)
            out: list[pa.Array]
            if part == "thumb":
                out = [pa.array([t.tobytes() for t in thumbs], pa.binary())]
            else:
                cells = px.gray(thumbs).reshape(n, px.N_BITS)
                if part == "gray":
                    out = [pa.array([c.tobytes() for c in cells], pa.binary())]
                else:
                    means, bits = px.average_hash_bits(cells)
                    if part == "bits":
                        digits = (bits + ord("0")).astype(np.uint8)
                        out = [
                            pa.array(means.astype(np.int32)),
                            pa.array(bits.sum(axis=1).astype(np.int32)),
                            pa.array([d.tobytes().decode("ascii") for d in digits], pa.string()),
                        ]
                    else:
                        packed = px.pack_bits(bits)
                        words = px.words_of(packed)
                        out = [pa.array([p.tobytes().hex() for p in packed], pa.string())] + [
                            pa.array(words[:, k]) for k in range(4)
                        ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in keys] + out,
                names=list(keys) + [f for f, _ in fields],
            )

    return run


def png_decode_kernel(keys: Sequence[str], alpha: str):
    """Kernel: rows (keys..., content) -> (keys..., width, height, channels, data, reason).

    Readable files get BGR ``data`` and a null ``reason``; others get the
    reason code and null pixel columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            widths, heights, chans, datas, reasons = [], [], [], [], []
            for content in batch.column("content").to_pylist():
                try:
                    w, h, c, pix = decode_png(content)
                except PngError as exc:
                    widths.append(None)
                    heights.append(None)
                    chans.append(None)
                    datas.append(None)
                    reasons.append(exc.reason)
                    continue
                widths.append(w)
                heights.append(h)
                chans.append(c)
                datas.append(to_bgr(pix, alpha).tobytes())
                reasons.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in keys]
                + [
                    pa.array(widths, pa.int32()),
                    pa.array(heights, pa.int32()),
                    pa.array(chans, pa.int32()),
                    pa.array(datas, pa.binary()),
                    pa.array(reasons, pa.string()),
                ],
                names=list(keys) + ["width", "height", "channels", "data", "reason"],
            )

    return run


def spark_image_kernel(keys: Sequence[str], alpha: str):
    """Kernel: rows of Spark's image source (keys..., width, height, channels, data) -> BGR rows.

    Spark stores gray images as one byte per pixel, colour as B, G, R and
    transparent images as B, G, R, A; each is brought to three-channel BGR with
    the same alpha rule as PNG decoding.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            widths = batch.column("width").to_numpy(zero_copy_only=False)
            heights = batch.column("height").to_numpy(zero_copy_only=False)
            chans = batch.column("channels").to_numpy(zero_copy_only=False)
            data, offsets = binary_bytes(batch.column("data"))
            out = []
            for i in range(batch.num_rows):
                w, h, c = int(widths[i]), int(heights[i]), int(chans[i])
                pix = data[offsets[i] : offsets[i] + w * h * c].reshape(h, w, c)
                # to_bgr takes R, G, B(, A) order; Spark's rows are B, G, R(, A).
                if c >= 3:
                    pix = np.concatenate([pix[:, :, 2::-1], pix[:, :, 3:]], axis=2)
                out.append(to_bgr(pix, alpha).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in keys]
                + [batch.column("width"), batch.column("height"), batch.column("channels"), pa.array(out, pa.binary())],
                names=list(keys) + ["width", "height", "channels", "data"],
            )

    return run


# Frames scored together in one matrix product; bounds the dense block to CHUNK x bins x 8 bytes.
SCORE_CHUNK_ROWS = 256


class ProbeCounts:
    """The non-empty bins of any number of probes, given out as dense count matrices of bounded size."""

    def __init__(self, probe: np.ndarray, bins: np.ndarray, counts: np.ndarray, ids: Sequence[str], n_bins: int, block: int) -> None:
        order = np.argsort(probe, kind="stable")
        self.probe, self.bins, self.counts = probe[order].astype(np.int32), bins[order].astype(np.int32), counts[order].astype(np.int64)
        self.ids, self.n_bins, self.block = np.array(list(ids), dtype=object), n_bins, block
        self.total = np.bincount(self.probe, self.counts, len(ids)).astype(np.int64)
        self.sumsq = np.bincount(self.probe, self.counts**2, len(ids)).astype(np.int64)

    def matrices(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Blocks of probes, each with its (probes, bins) matrix."""
        for start in range(0, len(self.ids), self.block):
            part = slice(start, min(start + self.block, len(self.ids)))
            low, high = np.searchsorted(self.probe, (part.start, part.stop))
            dense = np.zeros((part.stop - part.start, self.n_bins))
            dense[self.probe[low:high] - start, self.bins[low:high]] = self.counts[low:high]
            yield part, dense


def probe_score_kernel(keys: Sequence[str], shared, h_bins: int, s_bins: int, all_pairs: bool):
    """Kernel: rows (keys..., width, height, data) -> (keys..., query_id, score) against all probes, in one pass.

    ``shared`` is a broadcast ``ProbeCounts``. A batch's histograms are built
    once, densely for a chunk of rows, and multiplied with one block of probes
    after another, so the dot products of every (frame, probe) pair come from
    matrix products. Counts and their products are integers below 2**53, so the
    float64 product is exact. The score is the Pearson correlation from the
    integer sums, in the same operation order as the column expression
    ``correlation``; 1.0 where a variance is zero. Without ``all_pairs`` only
    pairs sharing a non-empty bin (dot product > 0) are kept.
    """
    n_bins = h_bins * s_bins

    def histograms(batch: pa.RecordBatch) -> Iterator[tuple]:
        for start in range(0, batch.num_rows, SCORE_CHUNK_ROWS):
            chunk = batch.slice(start, SCORE_CHUNK_ROWS)
            sides = [chunk.column(side).to_numpy(zero_copy_only=False).astype(np.int64) for side in ("width", "height")]
            n_px = sides[0] * sides[1]
            owner, bins, counts = px.histogram_counts(_contiguous_pixels(chunk, "data"), n_px, h_bins, s_bins)
            saa = np.zeros(chunk.num_rows, dtype=np.int64)
            np.add.at(saa, owner, counts * counts)
            yield chunk, n_px, saa, owner, bins, counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = shared.value
        den_b = (n_bins * probes.sumsq - probes.total * probes.total).astype(np.float64)
        # A single block's matrix is built once per task, not once per batch.
        kept = list(probes.matrices()) if len(probes.ids) <= probes.block else None
        for batch in batches:
            chunks = list(histograms(batch))
            for part, matrix in kept or probes.matrices():
                for chunk, sa, saa, owner, bins, counts in chunks:
                    dense = np.zeros((len(sa), n_bins))
                    dense[owner, bins] = counts
                    sab = (dense @ matrix.T).astype(np.int64)
                    num = (n_bins * sab - sa[:, None] * probes.total[None, part]).astype(np.float64)
                    den_a = (n_bins * saa - sa * sa).astype(np.float64)
                    den = den_a[:, None] * den_b[None, part]
                    with np.errstate(divide="ignore", invalid="ignore"):
                        score = np.where(den == 0, 1.0, num / np.sqrt(den))
                    rows, cols = np.nonzero(np.ones_like(sab) if all_pairs else sab > 0)
                    if len(rows):
                        yield pa.RecordBatch.from_arrays(
                            _take(chunk, keys, rows)
                            + [pa.array(probes.ids[part][cols], pa.string()), pa.array(score[rows, cols], pa.float64())],
                            names=list(keys) + ["query_id", "score"],
                        )

    return run
