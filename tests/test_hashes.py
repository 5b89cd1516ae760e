"""Stored fingerprint forms: audit verdicts, import, export and exact round trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelscan.functions import pixels as px
from reelscan.operators import hashes

SCHEMA = "record_id long, path string, form string, text string, blob binary, imported_at timestamp"


def _bits(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2, size=256).astype(np.uint8)


def _records(spark):
    b = _bits(1)
    line = "".join(map(str, b))
    grid = "".join(line[16 * y : 16 * y + 16] + "\n" for y in range(16))
    packed = px.pack_bits(b[None])[0].tobytes()
    rows = [
        (1, "a.png", "line", line, None),
        # Whitespace, tabs and CRLF line ends as an older exporter might write them (made up for the test).
        (2, "a.png", "grid", " " + grid.replace("\n", "\r\n") + "\t", None),
        (3, "a.png", "packed", None, packed),
        (4, "a.png", "bits", None, bytes(b)),
        (5, "x.png", "Line", line, None),
        (6, "x.png", "line", None, None),
        (7, "x.png", "line", line[:16], None),
        (8, "x.png", "line", line[:-1] + "2", None),
        (9, "x.png", "packed", None, packed[:31]),
        (10, "x.png", "bits", None, bytes(b[:-1]) + b"\x02"),
        (11, "x.png", "bits", None, bytes(b[:16])),
        (12, "x.png", "packed", None, None),
    ]
    return spark.createDataFrame([r + (None,) for r in rows], SCHEMA), b


def test_audit_verdicts(spark):
    df, _ = _records(spark)
    got = {r.record_id: r.verdict for r in hashes.audit_hash_records(df).collect()}
    assert got == {
        1: "valid", 2: "valid", 3: "valid", 4: "valid", 5: "form", 6: "null", 7: "length",
        8: "symbol", 9: "length", 10: "symbol", 11: "length", 12: "null",
    }


def test_all_forms_import_to_the_same_hash(spark):
    df, b = _records(spark)
    rows = hashes.import_hash_records(df).collect()
    packed = px.pack_bits(b[None])
    words = px.words_of(packed)[0]
    assert sorted(r.record_id for r in rows) == [1, 2, 3, 4]
    for r in rows:
        assert r.hash_hex == packed[0].tobytes().hex()
        assert [r.w0, r.w1, r.w2, r.w3] == [int(w) for w in words]


def test_export_then_import_is_identity(spark):
    rng = np.random.default_rng(5)
    bits = rng.integers(0, 2, size=(20, 256)).astype(np.uint8)
    bits[0] = 1
    bits[1] = 0
    bits[2] = 0
    bits[2, 63] = 1
    packed = px.pack_bits(bits)
    words = px.words_of(packed)
    rows = [(f"p{i}", packed[i].tobytes().hex(), *[int(w) for w in words[i]]) for i in range(20)]
    fps = spark.createDataFrame(rows, "path string, hash_hex string, w0 long, w1 long, w2 long, w3 long")
    line = hashes.export_line(fps, ["path"])
    grid = hashes.export_grid(fps, ["path"])
    packed_df = hashes.export_packed(fps, ["path"])
    back = (
        line.select("path", F.lit("line").alias("form"), F.col("line").alias("text"), F.lit(None).cast("binary").alias("blob"))
        .unionByName(grid.select("path", F.lit("grid").alias("form"), F.col("grid").alias("text"), F.lit(None).cast("binary").alias("blob")))
        .unionByName(packed_df.select("path", F.lit("packed").alias("form"), F.lit(None).cast("string").alias("text"), F.col("packed").alias("blob")))
        .withColumn("record_id", F.monotonically_increasing_id())
        .withColumn("imported_at", F.current_timestamp())
    )
    imported = hashes.import_hash_records(back).select("path", "hash_hex", "w0", "w1", "w2", "w3")
    expected = sorted(rows * 3)
    assert sorted(tuple(r) for r in imported.collect()) == expected
    g = grid.collect()[0].grid
    assert len(g) == 272 and g.endswith("\n") and g.count("\n") == 16
    assert {r.path: bytes(r.packed).hex() for r in packed_df.collect()} == {r[0]: r[1] for r in rows}


def test_similarity_is_exact_and_symmetric(spark):
    df = spark.createDataFrame([(0, 1, 0, 0, -1, 0, 0, 0)], "a_w0 long, a_w1 long, a_w2 long, a_w3 long, b_w0 long, b_w1 long, b_w2 long, b_w3 long")
    r = df.select(hashes.hamming("a_", "b_").alias("d"), hashes.hamming("b_", "a_").alias("e")).collect()[0]
    assert r.d == r.e == 65
    s = df.select(hashes.similarity(hashes.hamming("a_", "b_")).alias("s")).collect()[0].s
    assert s == (256 - 65) / 256
