"""Demuxed packets: stream selection, stream summaries, clip requests and cuts with audio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscan.operators.catalogue import latest_probes
from reelscan.operators.key_filter import with_keys_of
from reelscan.operators.ordered import DEFAULT_BUCKET_US, first_at_or_after, last_at_or_before, rows_in_ranges
from reelscan.operators.timeline import SLOT_US, slot_start
from reelscan.sources.versions import save_version

PACKET_KEYS = ("video_id", "seq")
# Width of the read-order buckets used to cut packet ranges.
SEQ_BUCKET = 4096


def distinct_packets(packets: DataFrame) -> DataFrame:
    """One row per (video_id, seq); repeated rows are identical copies."""
    return packets.dropDuplicates(list(PACKET_KEYS))


def select_stream(packets: DataFrame, kind: str | None = "video", key_only: bool = False) -> DataFrame:
    """Keep packets of one ``kind`` (exact match, or all when None), optionally key frames only."""
    out = packets
    if kind is not None:
        out = out.where(F.col("kind") == F.lit(kind))
    if key_only:
        out = out.where(F.col("is_key"))
    return distinct_packets(out)


def describe_packet_streams(packets: DataFrame) -> DataFrame:
    """Per video and kind: packet, key-frame and missing-timestamp counts, time range and bytes."""
    return (
        distinct_packets(packets.select("video_id", "seq", "kind", "is_key", "ts_us", F.length("data").alias("_n")))
        .groupBy("video_id", "kind")
        .agg(
            F.count(F.lit(1)).alias("n_packets"),
            F.count_if(F.col("is_key")).alias("n_key"),
            F.count_if(F.col("ts_us").isNull()).alias("n_no_ts"),
            F.min("ts_us").alias("first_ts_us"),
            F.max("ts_us").alias("last_ts_us"),
            F.coalesce(F.sum("_n").cast("long"), F.lit(0).cast("long")).alias("n_bytes"),
        )
    )


def validate_clip_requests(requests: DataFrame, videos: DataFrame) -> DataFrame:
    """A verdict per request id: unknown_video, bad_start, end_before_start, start_past_end or ok.

    The latest probe's duration only rejects when it is positive.
    """
    latest = latest_probes(videos.select("video_id", "probed_at", "duration_us")).select(
        "video_id", "duration_us", F.lit(True).alias("_known")
    )
    verdict = (
        F.when(F.col("_known").isNull(), F.lit("unknown_video"))
        .when(F.col("start_us") < 0, F.lit("bad_start"))
        .when(F.col("end_us").isNotNull() & (F.col("end_us") < F.col("start_us")), F.lit("end_before_start"))
        .when((F.col("duration_us") > 0) & (F.col("start_us") >= F.col("duration_us")), F.lit("start_past_end"))
        .otherwise(F.lit("ok"))
    )
    return (
        requests.select("request_id", "video_id", "start_us", "end_us")
        .dropDuplicates(["request_id"])
        .join(latest, "video_id", "left")
        .select("request_id", "video_id", "start_us", "end_us", verdict.alias("verdict"))
    )


def ok_requests(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("verdict") == "ok").select("request_id", "video_id", "start_us", "end_us")


def extract_ranges(
    packets: DataFrame,
    ranges: DataFrame,
    id_col: str = "request_id",
    bucket: int = DEFAULT_BUCKET_US,
    payload_bytes: bool = False,
) -> DataFrame:
    """Cut each range with its audio, stopping after the first packet of either kind at or past the end.

    first = lowest seq with ts_us >= start_us; last = lowest seq with
    ts_us >= end_us (such packets follow ``first`` because end >= start), or the
    video's last packet when end_us is null or nothing reaches it. Every packet
    with seq in [first, last] is kept, null timestamps included. Ranges with no
    packet at or after start_us give nothing.

    Both bounds come from bucketed nearest-packet lookups and the cut is a
    bucketed range join on seq, so a long video is never one task's work.
    With ``payload_bytes`` each packet also carries its payload length
    ``n_bytes`` (0 when the payload is null), taken before de-duplication so
    the payload itself never reaches a shuffle.
    """
    extra = [F.coalesce(F.length("data"), F.lit(0)).cast("long").alias("n_bytes")] if payload_bytes else []
    uniq = distinct_packets(packets.select("video_id", "seq", "ts_us", "kind", "is_key", *extra))
    spans = _range_spans(uniq, ranges, id_col, bucket)
    return rows_in_ranges(uniq, spans, ["video_id"], [id_col], "seq", "_lo", "_hi", SEQ_BUCKET).select(
        id_col, "video_id", "seq", "ts_us", "kind", "is_key", *(["n_bytes"] if payload_bytes else [])
    )


def _range_spans(uniq: DataFrame, ranges: DataFrame, id_col: str, bucket: int) -> DataFrame:
    """(id_col, video_id, _lo, _hi): the first and last seq of each range that holds a packet."""
    reqs = ranges.select(id_col, "video_id", "start_us", "end_us")
    firsts = first_at_or_after(uniq, reqs, ["video_id"], [id_col], "ts_us", "start_us", F.col("seq"), bucket, "_first")
    bounds = first_at_or_after(uniq, firsts, ["video_id"], [id_col], "ts_us", "end_us", F.col("seq"), bucket, "_stop")
    last_seq = uniq.groupBy("video_id").agg(F.max("seq").alias("_max_seq"))
    return (
        bounds.where(F.col("_first").isNotNull())
        .join(last_seq, "video_id")
        .select(id_col, "video_id", F.col("_first").alias("_lo"), F.coalesce("_stop", "_max_seq").alias("_hi"))
    )


def playable_cuts(packets: DataFrame, requests: DataFrame, bucket: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Cut each request so that a player can decode it: from the key frame before its start, times from zero.

    ``preroll`` marks the packets ahead of the range itself, which are decoded
    but not shown. Returns (request_id, video_id, seq, clip_ts_us, kind, is_key, preroll).
    """
    uniq = distinct_packets(packets.select("video_id", "seq", "ts_us", "kind", "is_key"))
    keys = keyframe_seek_points(packets, requests, bucket).select("request_id", "key_seq")
    spans = (
        _range_spans(uniq, requests, "request_id", bucket)
        .join(keys, "request_id", "left")
        .select("request_id", "video_id", F.col("_lo").alias("first_seq"), F.least("key_seq", "_lo").alias("lo"), F.col("_hi").alias("hi"))
    )
    cut = rows_in_ranges(uniq, spans, ["video_id"], ["request_id", "first_seq"], "seq", "lo", "hi", SEQ_BUCKET)
    starts = cut.groupBy("request_id").agg(F.min("ts_us").alias("zero_us"))
    return cut.join(starts, "request_id").select(
        "request_id",
        "video_id",
        "seq",
        (F.col("ts_us") - F.col("zero_us")).alias("clip_ts_us"),
        "kind",
        "is_key",
        (F.col("seq") < F.col("first_seq")).alias("preroll"),
    )


def slots_without_frames(packets: DataFrame, frame_times: DataFrame, slot_us: int = SLOT_US) -> DataFrame:
    """Slots in which picture packets have no frame of the same time, with how many and the first such time.

    ``frame_times`` holds (video_id, ts_us) of the usable frames.
    """
    pictures = distinct_packets(
        packets.where((F.col("kind") == "video") & F.col("ts_us").isNotNull()).select("video_id", "seq", "ts_us")
    )
    decoded = frame_times.select("video_id", "ts_us").distinct().withColumn("decoded", F.lit(True))
    missing = F.col("decoded").isNull()
    return (
        pictures.join(decoded, ["video_id", "ts_us"], "left")
        .groupBy("video_id", slot_start("ts_us", slot_us).alias("slot_start_us"))
        .agg(
            F.count("*").alias("n_packets"),
            F.count_if(missing).alias("n_missing"),
            F.min(F.when(missing, F.col("ts_us"))).alias("first_missing_ts_us"),
        )
        .where("n_missing > 0")
    )


def with_payload(cut: DataFrame, packets: DataFrame) -> DataFrame:
    """Add each cut packet's payload ``data``, so that a stored clip can be played or muxed.

    Repeated deliveries of a packet are identical; one of them is used. Only
    the payloads of cut packets, and few others, leave the task that reads them.
    """
    payloads = with_keys_of(packets.select("video_id", "seq", "data"), cut, PACKET_KEYS)
    return cut.join(payloads.dropDuplicates(list(PACKET_KEYS)), list(PACKET_KEYS))


def save_clips(cut: DataFrame, packets: DataFrame, folder: str, requests: DataFrame) -> DataFrame:
    """Store each request's clip with its payload, in place of the earlier clips of these requests only."""
    clips = with_payload(cut, packets).repartition("request_id")
    return save_version(clips.select(*cut.columns, "data"), folder, ["request_id"], ["request_id"], of=requests)


def clip_manifest(cut: DataFrame, id_col: str = "request_id") -> DataFrame:
    """One row per cut range: packet span, counts by kind, key frames and payload bytes.

    ``cut`` is the output of ``extract_ranges(..., payload_bytes=True)``.
    first_ts_us and last_ts_us ignore packets without a timestamp; n_no_ts
    counts them. A partial aggregate, so a long clip is combined map-side.
    """
    return cut.groupBy(id_col, "video_id").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ts_us").alias("first_ts_us"),
        F.max("ts_us").alias("last_ts_us"),
        F.count(F.lit(1)).alias("n_packets"),
        F.count_if(F.col("kind") == "video").alias("n_video"),
        F.count_if(F.col("kind") == "audio").alias("n_audio"),
        F.count_if(F.col("is_key")).alias("n_key"),
        F.count_if(F.col("ts_us").isNull()).alias("n_no_ts"),
        F.sum("n_bytes").cast("long").alias("n_bytes"),
    )


def keyframe_seek_points(packets: DataFrame, requests: DataFrame, bucket: int = DEFAULT_BUCKET_US) -> DataFrame:
    """The last video key packet at or before each request's start: largest ts_us, then largest seq."""
    keys = distinct_packets(
        packets.where((F.col("kind") == "video") & F.col("is_key") & F.col("ts_us").isNotNull()).select(
            "video_id", "seq", "ts_us"
        )
    )
    found = last_at_or_before(
        keys,
        requests.select("request_id", "video_id", "start_us"),
        ["video_id"],
        ["request_id"],
        "ts_us",
        "start_us",
        F.struct("ts_us", "seq"),
        bucket,
        "_key",
    )
    return found.select(
        "request_id", "video_id", "start_us", F.col("_key.seq").alias("key_seq"), F.col("_key.ts_us").alias("key_ts_us")
    )


SELECT_VIDEO_PACKETS_SQL = """
SELECT DISTINCT video_id, seq, ts_us, is_key FROM packets WHERE kind = 'video'
"""

SELECT_KEY_FRAMES_SQL = """
SELECT DISTINCT video_id, seq, ts_us FROM packets WHERE kind = 'video' AND is_key
"""

DESCRIBE_PACKET_STREAMS_SQL = """
SELECT video_id, kind, count(*) AS n_packets, count(*) FILTER (WHERE is_key) AS n_key,
       count(*) FILTER (WHERE ts_us IS NULL) AS n_no_ts, min(ts_us) AS first_ts_us, max(ts_us) AS last_ts_us,
       coalesce(sum(coalesce(octet_length(data), 0)), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT ON (video_id, seq) * FROM packets)
GROUP BY video_id, kind
"""

VALIDATE_CLIP_REQUESTS_SQL = """
WITH latest AS (
  SELECT video_id, duration_us FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY probed_at DESC) AS rk FROM videos) WHERE rk = 1
), r AS (SELECT DISTINCT request_id, video_id, start_us, end_us FROM clip_requests)
SELECT r.request_id, r.video_id, r.start_us, r.end_us,
       CASE WHEN l.video_id IS NULL THEN 'unknown_video'
            WHEN r.start_us < 0 THEN 'bad_start'
            WHEN r.end_us IS NOT NULL AND r.end_us < r.start_us THEN 'end_before_start'
            WHEN l.duration_us > 0 AND r.start_us >= l.duration_us THEN 'start_past_end'
            ELSE 'ok' END AS verdict
FROM r LEFT JOIN latest l USING (video_id)
"""

KEYFRAME_SEEK_POINTS_SQL = """
WITH ok AS (SELECT request_id, video_id, start_us FROM (""" + VALIDATE_CLIP_REQUESTS_SQL + """) WHERE verdict = 'ok'),
k AS (SELECT DISTINCT video_id, seq, ts_us FROM packets WHERE kind = 'video' AND is_key AND ts_us IS NOT NULL)
SELECT ok.request_id, ok.video_id, ok.start_us,
       (SELECT seq FROM k WHERE k.video_id = ok.video_id AND k.ts_us <= ok.start_us
        ORDER BY ts_us DESC, seq DESC LIMIT 1) AS key_seq,
       (SELECT ts_us FROM k WHERE k.video_id = ok.video_id AND k.ts_us <= ok.start_us
        ORDER BY ts_us DESC, seq DESC LIMIT 1) AS key_ts_us
FROM ok
"""

EXTRACT_CLIP_WITH_AUDIO_SQL = """
WITH ok AS (SELECT request_id, video_id, start_us, end_us FROM (""" + VALIDATE_CLIP_REQUESTS_SQL + """)
            WHERE verdict = 'ok'),
p AS (SELECT DISTINCT ON (video_id, seq) video_id, seq, ts_us, kind, is_key FROM packets),
b AS (
  SELECT ok.request_id, ok.video_id,
         (SELECT min(seq) FROM p WHERE p.video_id = ok.video_id AND p.ts_us >= ok.start_us) AS lo,
         coalesce((SELECT min(seq) FROM p WHERE p.video_id = ok.video_id AND p.ts_us >= ok.end_us),
                  (SELECT max(seq) FROM p WHERE p.video_id = ok.video_id)) AS hi
  FROM ok)
SELECT b.request_id, p.video_id, p.seq, p.ts_us, p.kind, p.is_key
FROM b JOIN p ON p.video_id = b.video_id AND p.seq BETWEEN b.lo AND b.hi
WHERE b.lo IS NOT NULL
"""

EXTRACT_CLIPS_25S_TO_35S_SQL = """
WITH p AS (SELECT DISTINCT ON (video_id, seq) video_id, seq, ts_us, kind, is_key FROM packets),
v AS (SELECT DISTINCT video_id FROM p),
b AS (
  SELECT v.video_id,
         (SELECT min(seq) FROM p WHERE p.video_id = v.video_id AND p.ts_us >= 25000000) AS lo,
         coalesce((SELECT min(seq) FROM p WHERE p.video_id = v.video_id AND p.ts_us >= 35000000),
                  (SELECT max(seq) FROM p WHERE p.video_id = v.video_id)) AS hi
  FROM v)
SELECT p.video_id, p.seq, p.ts_us, p.kind, p.is_key
FROM b JOIN p ON p.video_id = b.video_id AND p.seq BETWEEN b.lo AND b.hi
WHERE b.lo IS NOT NULL
"""

CLIP_REQUEST_MANIFEST_SQL = """
WITH ok AS (SELECT request_id, video_id, start_us, end_us FROM (""" + VALIDATE_CLIP_REQUESTS_SQL + """)
            WHERE verdict = 'ok'),
p AS (SELECT DISTINCT ON (video_id, seq) video_id, seq, ts_us, kind, is_key,
             coalesce(octet_length(data), 0) AS n_bytes FROM packets),
b AS (
  SELECT ok.request_id, ok.video_id,
         (SELECT min(seq) FROM p WHERE p.video_id = ok.video_id AND p.ts_us >= ok.start_us) AS lo,
         coalesce((SELECT min(seq) FROM p WHERE p.video_id = ok.video_id AND p.ts_us >= ok.end_us),
                  (SELECT max(seq) FROM p WHERE p.video_id = ok.video_id)) AS hi
  FROM ok)
SELECT b.request_id, p.video_id, min(p.seq) AS first_seq, max(p.seq) AS last_seq,
       min(p.ts_us) AS first_ts_us, max(p.ts_us) AS last_ts_us, count(*) AS n_packets,
       count(*) FILTER (WHERE p.kind = 'video') AS n_video, count(*) FILTER (WHERE p.kind = 'audio') AS n_audio,
       count(*) FILTER (WHERE p.is_key) AS n_key, count(*) FILTER (WHERE p.ts_us IS NULL) AS n_no_ts,
       sum(p.n_bytes)::BIGINT AS n_bytes
FROM b JOIN p ON p.video_id = b.video_id AND p.seq BETWEEN b.lo AND b.hi
WHERE b.lo IS NOT NULL
GROUP BY b.request_id, p.video_id
"""

SLOTS_WITHOUT_FRAMES_SQL = """
WITH p AS (SELECT DISTINCT video_id, seq, ts_us FROM packets WHERE kind = 'video' AND ts_us IS NOT NULL),
f AS (SELECT DISTINCT video_id, ts_us, true AS decoded FROM frames
      WHERE data IS NOT NULL AND width > 0 AND height > 0 AND octet_length(data) = 3 * width * height)
SELECT video_id, CAST(floor(ts_us / 30000000) AS BIGINT) * 30000000 AS slot_start_us, count(*) AS n_packets,
       count(*) FILTER (WHERE decoded IS NULL) AS n_missing, min(ts_us) FILTER (WHERE decoded IS NULL) AS first_missing_ts_us
FROM p LEFT JOIN f USING (video_id, ts_us)
GROUP BY ALL HAVING count(*) FILTER (WHERE decoded IS NULL) > 0
"""

PLAYABLE_CUTS_SQL = """
WITH clip AS (SELECT request_id, video_id, min(seq) AS first_seq, max(seq) AS hi FROM (""" + EXTRACT_CLIP_WITH_AUDIO_SQL + """)
              GROUP BY ALL),
k AS (SELECT request_id, key_seq FROM (""" + KEYFRAME_SEEK_POINTS_SQL + """)),
p AS (SELECT DISTINCT ON (video_id, seq) video_id, seq, ts_us, kind, is_key, data FROM packets)
SELECT request_id, p.seq, p.ts_us - min(p.ts_us) OVER (PARTITION BY request_id) AS clip_ts_us,
       p.kind, p.is_key, p.seq < first_seq AS preroll, p.data
FROM clip JOIN k USING (request_id) JOIN p ON p.video_id = clip.video_id AND p.seq BETWEEN least(key_seq, first_seq) AND hi
"""
