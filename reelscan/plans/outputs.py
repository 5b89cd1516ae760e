"""Where a job run over an input folder keeps its tables and files."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from reelscan.session import output_path


def job_output(spark: SparkSession, root: str, name: str) -> str:
    """``<output folder>/<input tag>/<name>``: runs over one input folder share their tables.

    The tag is the input folder's last component plus a short digest of its
    full path, so inputs with equal names never mix.
    """
    norm = root.rstrip("/")
    tag = f"{os.path.basename(norm) or 'root'}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"
    return output_path(spark, f"{tag}/{name}")
