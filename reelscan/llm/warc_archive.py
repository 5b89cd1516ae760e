"""Web pages as WARC records, with every payload stored once.

An archive is a folder of two tables. ``payloads`` holds each distinct payload
under its SHA-256 digest. ``heads`` holds one row per record: its exact
header, up to the payload's first byte, and the digest of its payload. A
join of both gives the records back, and the digest of every stored payload
is computed again on the way.

``write_warc_files`` exports an archive as WARC/1.1 files, where repeated
payloads are left out of their revisit records; ``read_warc_files`` reads
such files, also those of other writers.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscan.llm.tables import stored
from reelscan.session import checkpoint_dir, ship_package
from reelscan.sources.tables import read_table
from reelscan.sources.video_files import open_storage

# Equal payloads of this many bytes or more are revisits of the first; smaller ones are not worth a reference.
LEAST_REVISIT_BYTES = 100

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_RECORD = "\r\n\r\n"

# Bytes of records that a task hands on at a time while it reads WARC files.
BATCH_BYTES = 1 << 24


def _urn(record: str) -> Column:
    digits = F.md5(F.coalesce(F.col(record).cast("string"), F.lit("")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _head(date: str) -> Column:
    """A record's WARC and HTTP headers; the block of a revisit ends after the HTTP header."""
    revisit = F.col("record_type") == "revisit"
    in_block = F.lit(len(HTTP_HEAD)) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": _urn("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace("url", r"\s", "%20"),
        "WARC-Profile": F.when(revisit, F.lit(SAME_PAYLOAD)),
        "WARC-Refers-To": F.when(revisit, _urn("refers_to")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "payload_digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": in_block.cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END_OF_RECORD), F.lit(HTTP_HEAD))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new archive in ``folder``.

    Of records with equal payloads of ``LEAST_REVISIT_BYTES`` or more, the one
    with the smallest page_id is a response, the others revisit it. A null
    html is an empty payload; a null url gives no target header. Rows that
    repeat a page_id are records of their own, all responses if theirs is the
    smallest. ``date`` is the time of capture that the records name.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    hashed.groupBy("payload_digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")
    records = stored(hashed.select("page_id", "url", "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes")), "records")
    repeated = records.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = stored(repeated.where("n > 1").drop("n"), "repeated-payloads")
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    typed = records.join(repeated, "payload_digest", "left").withColumn("refers_to", refers_to)
    typed = typed.withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
    heads = typed.select("page_id", "record_type", "refers_to", "payload_digest", _head(date).alias("head"))
    heads.write.parquet(f"{folder}/heads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record_type, refers_to, head, payload, payload_bytes, payload_digest) of every record.

    Length and digest are those of the stored bytes; a payload that doesn't
    match the digest it is stored under raises an error.
    """
    found, named = F.sha2("payload", 256), F.col("payload_digest")
    checked = F.when(found == named, found).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), named)))
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    payloads = spark.read.parquet(f"{folder}/payloads").select(named.alias("key"), "payload", size, checked.alias("payload_digest"))
    heads = spark.read.parquet(f"{folder}/heads").withColumnRenamed("payload_digest", "key")
    return heads.join(payloads, "key").select("page_id", "record_type", "refers_to", "head", "payload", "payload_bytes", "payload_digest")


def write_warc_files(spark: SparkSession, archive: str, folder: str) -> None:
    """Write an archive's records as WARC files to a new folder, through Spark's text writer."""
    payload = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise(F.lit(""))
    records = read_archive(spark, archive).select(F.concat("head", payload).alias("record"))
    records.write.option("lineSep", END_OF_RECORD).text(folder)


def _records(file) -> Iterator[tuple[bytes, bytes]]:
    """The (head, payload) of each record of an open WARC file; the HTTP header of a response belongs to the head."""
    while line := file.readline():
        if not line.strip():
            continue
        head, fields = line, {}
        while (line := file.readline()).strip():
            name, _, value = line.partition(b":")
            fields[name.strip().lower()] = value.strip()
            head += line
        head += line
        block = file.read(int(fields[b"content-length"]))
        if fields.get(b"content-type", b"").startswith(b"application/http"):
            http, gap, payload = block.partition(b"\r\n\r\n")
            head, block = head + http + gap, payload
        yield head, block


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, number, head, payload) of the records in all files under ``folder``, numbered within their file.

    Reads plain and gzip files, one file in a task, record by record.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            storage, name = open_storage(path)
            with storage.open_input_stream(name, compression=None) as raw:
                file, rows, size = io.BufferedReader(gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw), [], 0
                for number, (head, payload) in enumerate(_records(file)):
                    rows.append({"path": path, "number": number, "head": head, "payload": payload})
                    size += len(head) + len(payload)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("path", pa.string()), ("number", pa.int64()), ("head", pa.binary()), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    return files.mapInArrow(read, "path string, number long, head binary, payload binary")


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read the archive back: every record's type, what it revisits, and its payload's size and digest."""
    folder = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(read_table(spark, root, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
