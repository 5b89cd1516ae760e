"""Still images: PNG file rows decoded to BGR pixel rows, the quarantine of unreadable files, and
folders of image files in any format Spark's image source reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscan.functions.kernels import png_decode_kernel, spark_image_kernel
from reelscan.session import ship_package

DECODED_FIELDS = [
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("reason", T.StringType()),
]


def decode_images(
    files: DataFrame, keys: Sequence[str] = ("path",), content: str = "content", alpha: str = "drop"
) -> DataFrame:
    """Decode every file row; readable rows carry BGR ``data`` and a null ``reason``.

    ``alpha="drop"`` discards transparency, ``alpha="black"`` composites it onto
    black. Decoding runs in an Arrow batch kernel, one task per input split,
    and only the key and content columns are sent to it.
    """
    keys = list(keys)
    ship_package(files.sparkSession)
    src = files.select(*keys, F.col(content).alias("content"))
    schema = T.StructType([src.schema[k] for k in keys] + DECODED_FIELDS)
    return src.mapInArrow(png_decode_kernel(keys, alpha), schema)


def read_png_images(
    files: DataFrame, keys: Sequence[str] = ("path",), content: str = "content", alpha: str = "drop"
) -> DataFrame:
    """Readable PNG files as rows (keys..., width, height, channels, data) of BGR bytes."""
    keys = list(keys)
    return (
        decode_images(files, keys, content, alpha)
        .where(F.col("reason").isNull())
        .select(*keys, "width", "height", "channels", "data")
    )


def image_file_quarantine(files: DataFrame) -> DataFrame:
    """Unreadable image files with the first failing reason: empty, not_png, unsupported or corrupt."""
    decoded = decode_images(files, ["path", "length"])
    return decoded.where(F.col("reason").isNotNull()).select("path", "length", "reason")


def read_image_folder(spark: SparkSession, path: str, alpha: str = "drop", recursive: bool = True) -> DataFrame:
    """Readable image files under ``path`` (PNG, JPEG, BMP, GIF) as rows (path, width, height, channels, data).

    Files are listed and decoded by Spark's image data source on the JVM, one
    task per file split; files it cannot decode are dropped. The 1-, 3- and
    4-channel rows it yields are brought to BGR in an Arrow batch kernel.
    ``path`` is the file's URI as Spark lists it.
    """
    ship_package(spark)
    raw = (
        spark.read.format("image")
        .option("dropInvalid", True)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select(
            F.col("image.origin").alias("path"),
            F.col("image.width").alias("width"),
            F.col("image.height").alias("height"),
            F.col("image.nChannels").alias("channels"),
            F.col("image.data").alias("data"),
        )
    )
    schema = T.StructType([T.StructField("path", T.StringType())] + DECODED_FIELDS[:4])
    return raw.mapInArrow(spark_image_kernel(["path"], alpha), schema)
