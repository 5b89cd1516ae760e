"""Pixel operators on tables of images or frames.

Each takes a DataFrame with key columns plus ``width``, ``height`` and BGR
``data`` and returns a compact table. The arithmetic runs in Arrow batch
kernels; only keys and results leave the task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscan.functions import kernels
from reelscan.functions.pixels import H_BINS, S_BINS
from reelscan.session import ship_package


def _inputs(images: DataFrame, keys: Sequence[str]) -> DataFrame:
    ship_package(images.sparkSession)
    return images.select(*keys, "width", "height", "data")


def _key_fields(images: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [images.schema[k] for k in keys]


def hs_histograms(
    images: DataFrame,
    keys: Sequence[str],
    h_bins: int = H_BINS,
    s_bins: int = S_BINS,
    with_totals: bool = False,
) -> DataFrame:
    """Joint hue-saturation pixel counts: one row (keys..., bin, n) per non-empty bin.

    ``with_totals`` adds each image's ``total`` pixel count and ``sumsq`` (sum
    of squared counts) to every row.
    """
    keys = list(keys)
    extra = [T.StructField("total", T.LongType()), T.StructField("sumsq", T.LongType())] if with_totals else []
    schema = T.StructType(
        _key_fields(images, keys)
        + [T.StructField("bin", T.IntegerType()), T.StructField("n", T.LongType())]
        + extra
    )
    return _inputs(images, keys).mapInArrow(
        kernels.hs_histogram_kernel(keys, h_bins, s_bins, with_totals), schema
    )


def packed_histograms(images: DataFrame, keys: Sequence[str], h_bins: int = H_BINS, s_bins: int = S_BINS) -> DataFrame:
    """The counts of ``hs_histograms`` as one row (keys..., bins, counts) per image, bins ascending.

    For jobs that sort, join or group whole images: these move one short row per image, not one per bin.
    """
    keys = list(keys)
    lists = [T.StructField("bins", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.LongType()))]
    schema = T.StructType(_key_fields(images, keys) + lists)
    return _inputs(images, keys).mapInArrow(kernels.packed_histogram_kernel(keys, h_bins, s_bins), schema)


def bin_rows(packed: DataFrame, keys: Sequence[str], values: str, name: str) -> DataFrame:
    """One row (keys..., bin, ``name``) per listed bin of packed histograms, taken from their list ``values``."""
    return packed.select(*keys, F.inline(F.arrays_zip("bins", values))).toDF(*keys, "bin", name)


def hsv_pixels(images: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per pixel with its 8-bit hue (0..179), saturation and value."""
    keys = list(keys)
    schema = T.StructType(
        _key_fields(images, keys) + [T.StructField(c, T.IntegerType()) for c in ("x", "y", "h", "s", "v")]
    )
    return _inputs(images, keys).mapInArrow(kernels.hsv_pixels_kernel(keys), schema)


def hsv_planes(images: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Separate H, S and V planes, one byte per pixel in row-major order."""
    keys = list(keys)
    schema = T.StructType(
        _key_fields(images, keys)
        + [T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType())]
        + [T.StructField(c, T.BinaryType()) for c in ("h_plane", "s_plane", "v_plane")]
    )
    return _inputs(images, keys).mapInArrow(kernels.hsv_planes_kernel(keys), schema)


def fingerprint_stage(images: DataFrame, keys: Sequence[str], part: str) -> DataFrame:
    """One stage of the 256-bit average hash: ``thumb``, ``gray``, ``bits`` or ``hash``."""
    keys = list(keys)
    extra = {
        "thumb": [T.StructField("data", T.BinaryType())],
        "gray": [T.StructField("gray", T.BinaryType())],
        "bits": [
            T.StructField("mean", T.IntegerType()),
            T.StructField("n_ones", T.IntegerType()),
            T.StructField("bits", T.StringType()),
        ],
        "hash": [T.StructField("hash_hex", T.StringType())]
        + [T.StructField(f"w{k}", T.LongType()) for k in range(4)],
    }[part]
    schema = T.StructType(_key_fields(images, keys) + extra)
    return _inputs(images, keys).mapInArrow(kernels.fingerprint_kernel(keys, part), schema)


def thumbnails(images: DataFrame, keys: Sequence[str]) -> DataFrame:
    """16 x 16 BGR thumbnails by exact area averaging, aspect ratio ignored."""
    return fingerprint_stage(images, keys, "thumb")


def scaled_images(images: DataFrame, keys: Sequence[str], columns: int, rows: int) -> DataFrame:
    """(keys..., data): every image scaled to ``columns`` x ``rows`` pixels by area averaging, aspect ratio ignored."""
    keys = list(keys)
    schema = T.StructType([*_key_fields(images, keys), T.StructField("data", T.BinaryType())])
    return _inputs(images, keys).mapInArrow(kernels.scale_kernel(keys, columns, rows), schema)


def gray_thumbnails(images: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The 256 linear-light gray cells of each image's thumbnail."""
    return fingerprint_stage(images, keys, "gray")


def hash_bits(images: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rounded mean, count of ones and the 256 hash digits of each image."""
    return fingerprint_stage(images, keys, "bits")


def fingerprints(images: DataFrame, keys: Sequence[str]) -> DataFrame:
    """256-bit average-hash fingerprints: lower-case hex of the packed bytes and words w0..w3."""
    return fingerprint_stage(images, keys, "hash")


def normalize_histograms(histograms: DataFrame, keys: Sequence[str], n_bins: int = H_BINS * S_BINS) -> DataFrame:
    """Rescale each packed histogram to [0, 1] over all ``n_bins`` bins: (keys..., bins, shares).

    min runs over every bin, so it is 0 whenever some bin is empty; a flat
    histogram (max = min) maps to zeros and yields no row.
    """
    mn = F.when(F.size("counts") < n_bins, F.lit(0)).otherwise(F.array_min("counts"))
    # The range is repeated beside the counts, since a lambda would search it again for each of them.
    ranges = F.array_repeat(F.struct(F.col("mn"), (F.col("mx") - F.col("mn")).cast("double").alias("width")), F.size("counts"))
    return (
        histograms.select(*keys, "bins", "counts", mn.cast("long").alias("mn"), F.array_max("counts").alias("mx"))
        .where(F.col("mx") > F.col("mn"))
        .select(*keys, "bins", F.zip_with("counts", ranges, lambda n, r: (n - r["mn"]).cast("double") / r["width"]).alias("shares"))
    )


def dense_histograms(normalized: DataFrame, keys: Sequence[str], n_bins: int = H_BINS * S_BINS) -> DataFrame:
    """Dense ``array<double>`` of ``n_bins`` values per image, 0.0 for bins that are not listed.

    Each listed share is followed by the zeros up to the next bin, so that the
    work grows with the listed bins and no value is searched for.
    """
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    following = F.concat(F.slice("bins", F.lit(2), F.size("bins")), F.array(F.lit(n_bins)))
    filled = F.zip_with(
        F.arrays_zip("bins", "shares"), following, lambda x, after: F.concat(F.array(x["shares"]), zeros(after - x["bins"] - 1))
    )
    return normalized.select(*keys, F.concat(zeros(F.col("bins")[0]), F.flatten(filled)).alias("hist"))
