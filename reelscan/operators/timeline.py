"""Time slots, sampling, frame ranges and clip membership over frame keys.

All operators here work on the light (video_id, frame_no, ts_us) keys; pixel
bytes are joined back only for the frames that are finally used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelscan.operators.key_filter import with_keys_of
from reelscan.operators.ordered import DEFAULT_BUCKET_US, first_at_or_after, rows_in_ranges

SLOT_US = 30_000_000
STRIDE_US = 1_000_000


def slot_start(ts: str = "ts_us", slot_us: int = SLOT_US) -> F.Column:
    """Start of the slot holding ``ts``: ts rounded down to a multiple of the slot length."""
    return F.col(ts) - F.pmod(F.col(ts), F.lit(slot_us))


def time_slots(catalogue: DataFrame, slot_us: int = SLOT_US) -> DataFrame:
    """Slots 0, slot_us, ... below each positive duration; the last end is capped at the duration."""
    return (
        catalogue.where(F.col("duration_us") > 0)
        .select(
            "video_id",
            "duration_us",
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.col("duration_us") - 1, F.lit(slot_us).cast("long"))
            ).alias("slot_start_us"),
        )
        .select(
            "video_id",
            "slot_start_us",
            F.least(F.col("slot_start_us") + slot_us, F.col("duration_us")).alias("slot_end_us"),
        )
    )


def frames_in_slots(keys: DataFrame, catalogue: DataFrame, slot_us: int = SLOT_US) -> DataFrame:
    """Frame keys with their ``slot_start_us``, for slots that exist (0 <= start < duration).

    Joins one catalogue row per video instead of the slot table, so no slot
    rows are generated for the test.
    """
    durations = catalogue.where(F.col("duration_us") > 0).select("video_id", "duration_us")
    return (
        keys.withColumn("slot_start_us", slot_start("ts_us", slot_us))
        .join(durations, "video_id")
        .where((F.col("slot_start_us") >= 0) & (F.col("slot_start_us") < F.col("duration_us")))
        .drop("duration_us")
    )


def sample_frames(slotted: DataFrame, stride_us: int = STRIDE_US) -> DataFrame:
    """Greedy sampling per slot: the first frame, then the first at least ``stride_us`` after the last taken.

    Sampling is sequential, so each slot's (ts_us, frame_no) pairs are sorted
    and folded JVM-side; a slot holds at most its length times the frame rate.
    """
    grouped = slotted.groupBy("video_id", "slot_start_us").agg(
        F.sort_array(F.collect_list(F.struct("ts_us", "frame_no"))).alias("frames")
    )
    init = F.struct(
        F.lit(None).cast("long").alias("last"),
        F.array().cast("array<struct<ts_us:bigint,frame_no:bigint>>").alias("picked"),
    )

    def step(acc, x):
        take = acc["last"].isNull() | (x["ts_us"] >= acc["last"] + F.lit(stride_us))
        return F.when(
            take, F.struct(x["ts_us"].alias("last"), F.array_append(acc["picked"], x).alias("picked"))
        ).otherwise(acc)

    return grouped.select(
        "video_id",
        "slot_start_us",
        F.explode(F.aggregate("frames", init, step)["picked"]).alias("f"),
    ).select("video_id", "slot_start_us", F.col("f.frame_no").alias("frame_no"), F.col("f.ts_us").alias("ts_us"))


def closing_frames(keys: DataFrame, lookups: DataFrame, ids: list[str], at: str, bucket: int = DEFAULT_BUCKET_US) -> DataFrame:
    """For each lookup row, the first frame (by ts_us, then frame_no) with ts_us >= ``at``.

    Adds ``close_ts_us`` and ``close_frame_no`` (null when no frame follows).
    """
    found = first_at_or_after(
        keys, lookups, ["video_id"], ids, "ts_us", at, F.struct("ts_us", "frame_no"), bucket, "_close"
    )
    return found.withColumn("close_ts_us", F.col("_close.ts_us")).withColumn(
        "close_frame_no", F.col("_close.frame_no")
    ).drop("_close")


def clip_membership(
    keys: DataFrame, slots: DataFrame, slot_us: int = SLOT_US, closing_frame: bool = True
) -> DataFrame:
    """Frames of each clip c: c <= ts_us < c + slot_us, plus (by default) the first frame at or past the end.

    Returns (video_id, clip_start_us, frame_no, ts_us). With ``closing_frame``
    a boundary frame belongs to both neighbouring clips. The closing frame of
    clip c is the first frame of the next non-empty slot after c, found with
    one partial aggregate (first frame per slot) and a window over one row per
    slot, so no window ever holds a video's frames.
    """
    clips = slots.select("video_id", F.col("slot_start_us").alias("clip_start_us"))
    slotted = keys.withColumn("clip_start_us", slot_start("ts_us", slot_us))
    inside = slotted.join(clips, ["video_id", "clip_start_us"]).select("video_id", "clip_start_us", "frame_no", "ts_us")
    return inside.unionByName(_closers(slotted, clips)) if closing_frame else inside


def _closers(slotted: DataFrame, clips: DataFrame) -> DataFrame:
    """(video_id, clip_start_us, frame_no, ts_us) of the first frame after each clip."""
    firsts = slotted.groupBy("video_id", "clip_start_us").agg(F.min(F.struct("ts_us", "frame_no")).alias("first"))
    later = (
        Window.partitionBy("video_id")
        .orderBy(F.col("clip_start_us").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        clips.withColumn("is_clip", F.lit(True))
        .join(firsts, ["video_id", "clip_start_us"], "full")
        .withColumn("close", F.min("first").over(later))
        .where(F.col("is_clip") & F.col("close").isNotNull())
        .select(
            "video_id",
            "clip_start_us",
            F.col("close.frame_no").alias("frame_no"),
            F.col("close.ts_us").alias("ts_us"),
        )
    )


def clip_pixels(frames: DataFrame, slots: DataFrame, slot_us: int = SLOT_US) -> DataFrame:
    """The frames of each clip with all their columns, as ``clip_membership`` deals them out, closing frames included.

    ``frames`` holds valid frames, repeated rows included. A frame's own clip
    follows from its time where it is read, so pixels are shuffled once, to the
    clip they are written to; only the closing frames take a second way.
    """
    clips = slots.select("video_id", F.col("slot_start_us").alias("clip_start_us"))
    slotted = frames.withColumn("clip_start_us", slot_start("ts_us", slot_us))
    keys = slotted.select("video_id", "clip_start_us", "frame_no", "ts_us")
    frame, clip = ["video_id", "frame_no"], ["video_id", "clip_start_us"]
    closers = _closers(keys, clips).drop("ts_us")
    closing = with_keys_of(frames, closers, frame).join(closers, frame)
    dealt = slotted.unionByName(closing).repartition(*clip)
    return dealt.join(clips, clip, "left_semi").dropDuplicates([*clip, "frame_no"])


def frames_in_requests(
    keys: DataFrame, requests: DataFrame, id_col: str = "request_id", bucket: int = DEFAULT_BUCKET_US
) -> DataFrame:
    """Frames of each range request: from start_us through the first frame at or past end_us.

    ``requests`` holds (id, video_id, start_us, end_us) with end_us >= start_us
    or null (to the end). A frame is kept when ts_us >= start_us and it is the
    video's first frame or its predecessor lies before end_us; equivalently it
    lies in [start_us, end_us) or is the first frame at or past end_us.
    Returns (id, video_id, frame_no, ts_us).
    """
    reqs = requests.select(id_col, "video_id", "start_us", "end_us")
    last = keys.groupBy("video_id").agg(F.max("ts_us").alias("_last_ts"))
    spans = reqs.join(last, "video_id").select(
        id_col,
        "video_id",
        "start_us",
        F.when(F.col("end_us").isNull(), F.col("_last_ts"))
        .otherwise(F.least(F.col("end_us") - 1, F.col("_last_ts")))
        .alias("_hi"),
    )
    body = rows_in_ranges(keys, spans, ["video_id"], [id_col], "ts_us", "start_us", "_hi", bucket).select(
        id_col, "video_id", "frame_no", "ts_us"
    )
    bounded = reqs.where(F.col("end_us").isNotNull())
    closers = closing_frames(keys, bounded, [id_col], "end_us", bucket).where(
        F.col("close_ts_us").isNotNull() & (F.col("close_ts_us") >= F.col("start_us"))
    )
    return body.unionByName(
        closers.select(
            id_col, "video_id", F.col("close_frame_no").alias("frame_no"), F.col("close_ts_us").alias("ts_us")
        )
    )


def frames_between(keys: DataFrame, start_us: int, end_us: int | None) -> DataFrame:
    """Every video's frames from ``start_us`` through the first frame at or past ``end_us``.

    With fixed bounds this is a range filter that reaches the Parquet scan,
    plus each video's first frame at or past the end from one partial
    aggregate.
    """
    body = keys.where(F.col("ts_us") >= start_us)
    if end_us is None:
        return body.select("video_id", "frame_no", "ts_us")
    closers = (
        keys.where(F.col("ts_us") >= max(start_us, end_us))
        .groupBy("video_id")
        .agg(F.min(F.struct("ts_us", "frame_no")).alias("c"))
        .select("video_id", F.col("c.frame_no").alias("frame_no"), F.col("c.ts_us").alias("ts_us"))
    )
    return body.where(F.col("ts_us") < end_us).select("video_id", "frame_no", "ts_us").unionByName(closers)


# DuckDB reference SQL over the raw tables (views named after them).
LATEST_PROBE_CTE = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY probed_at DESC) AS rk FROM videos)
  WHERE rk = 1),
keys AS (
  SELECT DISTINCT video_id, frame_no, ts_us FROM frames
  WHERE data IS NOT NULL AND width > 0 AND height > 0 AND octet_length(data) = 3 * width * height),
ordered AS (
  SELECT *, lag(ts_us) OVER (PARTITION BY video_id ORDER BY ts_us, frame_no) AS prev_ts,
         lag(frame_no) OVER (PARTITION BY video_id ORDER BY ts_us, frame_no) AS prev_no
  FROM keys),
slots AS (
  SELECT video_id, slot_start_us, least(slot_start_us + 30000000, duration_us) AS slot_end_us
  FROM (SELECT video_id, duration_us, unnest(range(0, duration_us, 30000000)) AS slot_start_us
        FROM latest WHERE duration_us > 0))
"""

VIDEO_TIME_SLOTS_SQL = "WITH " + LATEST_PROBE_CTE + "SELECT video_id, slot_start_us, slot_end_us FROM slots"

SAMPLE_FRAMES_PER_SLOT_SQL = (
    "WITH RECURSIVE "
    + LATEST_PROBE_CTE
    + """,
slotted AS (
  SELECT k.video_id, k.frame_no, k.ts_us, k.ts_us - k.ts_us % 30000000 AS slot_start_us
  FROM keys k JOIN slots s ON s.video_id = k.video_id AND s.slot_start_us = k.ts_us - k.ts_us % 30000000
  WHERE k.ts_us >= 0),
o AS (SELECT *, row_number() OVER (PARTITION BY video_id, slot_start_us ORDER BY ts_us, frame_no) AS rn FROM slotted),
nxt AS (
  SELECT a.video_id, a.slot_start_us, a.rn, min(b.rn) AS next_rn
  FROM o a JOIN o b ON a.video_id = b.video_id AND a.slot_start_us = b.slot_start_us
                   AND b.ts_us >= a.ts_us + 1000000
  GROUP BY a.video_id, a.slot_start_us, a.rn),
pick(video_id, slot_start_us, rn) AS (
  SELECT video_id, slot_start_us, rn FROM o WHERE rn = 1
  UNION ALL
  SELECT n.video_id, n.slot_start_us, n.next_rn FROM pick p
  JOIN nxt n ON n.video_id = p.video_id AND n.slot_start_us = p.slot_start_us AND n.rn = p.rn)
SELECT o.video_id, o.slot_start_us, o.frame_no, o.ts_us
FROM pick JOIN o USING (video_id, slot_start_us, rn)
"""
)

SLOT_COVERAGE_SQL = (
    "WITH "
    + SAMPLE_FRAMES_PER_SLOT_SQL[len("WITH RECURSIVE ") :].replace(
        "SELECT o.video_id, o.slot_start_us, o.frame_no, o.ts_us\nFROM pick JOIN o USING (video_id, slot_start_us, rn)\n",
        "",
    ).rstrip()
    + """,
sampled AS (SELECT video_id, slot_start_us, count(*) AS n FROM pick GROUP BY ALL),
present AS (SELECT video_id, slot_start_us, count(*) AS n, min(ts_us) AS first_ts FROM slotted GROUP BY ALL)
SELECT s.video_id, s.slot_start_us, coalesce(p.n, 0) AS n_frames, coalesce(x.n, 0) AS n_sampled,
       p.first_ts AS first_ts_us
FROM slots s LEFT JOIN present p USING (video_id, slot_start_us) LEFT JOIN sampled x USING (video_id, slot_start_us)
"""
)
SLOT_COVERAGE_SQL = "WITH RECURSIVE " + SLOT_COVERAGE_SQL[len("WITH ") :]

FRAMES_25S_TO_35S_SQL = (
    "WITH "
    + LATEST_PROBE_CTE
    + """SELECT video_id, frame_no, ts_us FROM ordered
WHERE ts_us >= 25000000 AND (prev_ts IS NULL OR prev_ts < 35000000)
"""
)

CLIP_FRAME_MEMBERSHIP_SQL = (
    "WITH "
    + LATEST_PROBE_CTE
    + """SELECT s.video_id, s.slot_start_us AS clip_start_us, o.frame_no, o.ts_us
FROM slots s JOIN ordered o ON o.video_id = s.video_id
WHERE o.ts_us >= s.slot_start_us AND (o.prev_ts IS NULL OR o.prev_ts < s.slot_start_us + 30000000)
"""
)

HALF_OPEN_CLIP_MEMBERSHIP_SQL = (
    "WITH "
    + LATEST_PROBE_CTE
    + """SELECT s.video_id, s.slot_start_us AS clip_start_us, k.frame_no, k.ts_us
FROM slots s JOIN keys k ON k.video_id = s.video_id
WHERE k.ts_us >= s.slot_start_us AND k.ts_us < s.slot_start_us + 30000000
"""
)

OK_REQUESTS_CTE = """,
ok AS (
  SELECT DISTINCT r.request_id, r.video_id, r.start_us, r.end_us FROM clip_requests r
  JOIN (SELECT DISTINCT video_id FROM videos) v USING (video_id)
  LEFT JOIN latest l USING (video_id)
  WHERE r.start_us >= 0 AND (r.end_us IS NULL OR r.end_us >= r.start_us)
    AND NOT (l.duration_us > 0 AND r.start_us >= l.duration_us))
"""

FRAMES_FOR_CLIP_REQUESTS_SQL = (
    "WITH "
    + LATEST_PROBE_CTE
    + OK_REQUESTS_CTE
    + """SELECT ok.request_id, o.video_id, o.frame_no, o.ts_us
FROM ok JOIN ordered o ON o.video_id = ok.video_id
WHERE o.ts_us >= ok.start_us AND (o.prev_ts IS NULL OR ok.end_us IS NULL OR o.prev_ts < ok.end_us)
"""
)

FRAME_GAPS_SQL = (
    "WITH "
    + LATEST_PROBE_CTE
    + """SELECT o.video_id, o.prev_no AS prev_frame_no, o.frame_no, o.prev_ts AS prev_ts_us, o.ts_us,
       o.ts_us - o.prev_ts AS gap_us
FROM ordered o JOIN latest l USING (video_id)
WHERE l.frame_rate > 0 AND o.prev_ts IS NOT NULL AND (o.ts_us - o.prev_ts)::DOUBLE > 2000000.0 / l.frame_rate
"""
)

DURATION_CHECK_SQL = (
    "WITH "
    + LATEST_PROBE_CTE
    + """, implied AS (
  SELECT video_id, CASE WHEN count(*) = 1 THEN max(ts_us) + 1
                        ELSE max(ts_us) + (max(ts_us) - min(ts_us)) // (count(*) - 1) END AS d
  FROM keys GROUP BY video_id)
SELECT l.video_id, l.duration_us AS catalogue_duration_us, i.d AS frames_duration_us,
       l.duration_us - i.d AS diff_us
FROM latest l LEFT JOIN implied i USING (video_id)
"""
)
