"""reelscan: video and still-image search, clipping and fingerprinting on Spark.

Videos, frames, packets and image files are DataFrames. Jobs are plain
functions that take and return DataFrames, built from Spark SQL expressions,
joins, aggregates and windows, with Arrow batch kernels only where pixel
bytes or PNG files must be read.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
