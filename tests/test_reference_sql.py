"""Jobs whose result SQL can state are compared with DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from reelscan.operators import catalogue, frames, hashes, packets, timeline
from reelscan.plans import fingerprints, media

from .conftest import data_root
from .helpers import assert_same_rows, duck

CASES = {
    "latest_video_catalogue": (media.latest_video_catalogue, catalogue.LATEST_VIDEO_CATALOGUE_SQL),
    "validate_frames": (media.validate_frames, frames.VALIDATE_FRAMES_SQL),
    "describe_videos_from_frames": (media.describe_videos_from_frames, frames.DESCRIBE_VIDEOS_FROM_FRAMES_SQL),
    "select_video_packets": (media.select_video_packets, packets.SELECT_VIDEO_PACKETS_SQL),
    "select_key_frames": (media.select_key_frames, packets.SELECT_KEY_FRAMES_SQL),
    "describe_packet_streams": (media.describe_packet_streams, packets.DESCRIBE_PACKET_STREAMS_SQL),
    "validate_clip_requests": (media.validate_clip_requests, packets.VALIDATE_CLIP_REQUESTS_SQL),
    "keyframe_seek_points": (media.keyframe_seek_points, packets.KEYFRAME_SEEK_POINTS_SQL),
    "extract_clip_with_audio": (media.extract_clip_with_audio, packets.EXTRACT_CLIP_WITH_AUDIO_SQL),
    "extract_clips_25s_to_35s": (media.extract_clips_25s_to_35s, packets.EXTRACT_CLIPS_25S_TO_35S_SQL),
    "clip_request_manifest": (media.clip_request_manifest, packets.CLIP_REQUEST_MANIFEST_SQL),
    "audit_hash_records": (fingerprints.audit_hash_records, hashes.AUDIT_HASH_RECORDS_SQL),
    "video_time_slots": (media.video_time_slots, timeline.VIDEO_TIME_SLOTS_SQL),
    "sample_frames_per_slot": (media.sample_frames_per_slot, timeline.SAMPLE_FRAMES_PER_SLOT_SQL),
    "slot_coverage": (media.slot_coverage, timeline.SLOT_COVERAGE_SQL),
    "frames_25s_to_35s": (media.frames_25s_to_35s, timeline.FRAMES_25S_TO_35S_SQL),
    "frames_for_clip_requests": (media.frames_for_clip_requests, timeline.FRAMES_FOR_CLIP_REQUESTS_SQL),
    "clip_frame_membership": (media.clip_frame_membership, timeline.CLIP_FRAME_MEMBERSHIP_SQL),
    "half_open_clip_membership": (media.half_open_clip_membership, timeline.HALF_OPEN_CLIP_MEMBERSHIP_SQL),
    "slots_to_decode_again": (media.slots_to_decode_again, packets.SLOTS_WITHOUT_FRAMES_SQL),
    "cut_clips_without_reencoding": (media.cut_clips_without_reencoding, packets.PLAYABLE_CUTS_SQL),
    "frame_gaps": (media.frame_gaps, timeline.FRAME_GAPS_SQL),
    "duration_check": (media.duration_check, timeline.DURATION_CHECK_SQL),
    "identical_file_groups": (fingerprints.identical_file_groups, fingerprints.IDENTICAL_FILE_GROUPS_SQL),
}

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_root(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    job, sql = CASES[name]
    actual = job(spark, root).toPandas()
    expected = duck(root).execute(sql).df()
    assert_same_rows(actual, expected, list(actual.columns))
