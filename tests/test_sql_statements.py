"""Each job against its SQL statement, at two scales and on the odd-rows copy."""

import pytest

from framepress.plans import batch_jobs, manifest_jobs, report_jobs, status_jobs, stream_jobs, transcript_jobs, video_jobs
from tests.sqlcheck import assert_same, duck

CASES = {
    "seed_quarantine": (manifest_jobs.seed_quarantine, manifest_jobs.SEED_QUARANTINE_SQL),
    "analysis_handoff": (video_jobs.analysis_handoff, video_jobs.ANALYSIS_HANDOFF_SQL),
    "video_timeline": (video_jobs.video_timeline, video_jobs.VIDEO_TIMELINE_SQL),
    "manifest_scan": (manifest_jobs.manifest_scan, manifest_jobs.MANIFEST_SCAN_SQL),
    "manifest_violations": (manifest_jobs.manifest_violations, manifest_jobs.MANIFEST_VIOLATIONS_SQL),
    "parse_flags": (manifest_jobs.parse_flags, manifest_jobs.PARSE_FLAGS_SQL),
    "parse_durations": (manifest_jobs.parse_durations, manifest_jobs.PARSE_DURATIONS_SQL),
    "duration_filter": (manifest_jobs.duration_filter, manifest_jobs.DURATION_FILTER_SQL),
    "unanalyzed_diff": (manifest_jobs.unanalyzed_diff, manifest_jobs.UNANALYZED_DIFF_SQL),
    "result_scan": (transcript_jobs.result_scan, transcript_jobs.RESULT_SCAN_SQL),
    "word_panel": (transcript_jobs.word_panel, transcript_jobs.WORD_PANEL_SQL),
    "sentence_panel": (transcript_jobs.sentence_panel, transcript_jobs.SENTENCE_PANEL_SQL),
    "transcript_text": (transcript_jobs.transcript_text, transcript_jobs.TRANSCRIPT_TEXT_SQL),
    "offset_seconds": (transcript_jobs.offset_seconds, transcript_jobs.OFFSET_SECONDS_SQL),
    "format_panel_values": (transcript_jobs.format_panel_values, transcript_jobs.FORMAT_PANEL_VALUES_SQL),
    "speech_rate_per_file": (transcript_jobs.speech_rate_per_file, transcript_jobs.SPEECH_RATE_PER_FILE_SQL),
    "confidence_by_language": (transcript_jobs.confidence_by_language, transcript_jobs.CONFIDENCE_BY_LANGUAGE_SQL),
    "silence_gaps_per_file": (transcript_jobs.silence_gaps_per_file, transcript_jobs.SILENCE_GAPS_PER_FILE_SQL),
    "duplicate_transcripts": (transcript_jobs.duplicate_transcripts, transcript_jobs.DUPLICATE_TRANSCRIPTS_SQL),
    "audio_candidates": (status_jobs.audio_candidates, status_jobs.AUDIO_CANDIDATES_SQL),
    "image_candidates": (status_jobs.image_candidates, status_jobs.IMAGE_CANDIDATES_SQL),
    "transcription_candidates": (status_jobs.transcription_candidates, status_jobs.TRANSCRIPTION_CANDIDATES_SQL),
    "video_lookup": (status_jobs.video_lookup, status_jobs.VIDEO_LOOKUP_SQL),
    "artifact_inventory": (status_jobs.artifact_inventory, status_jobs.ARTIFACT_INVENTORY_SQL),
    "video_progress": (status_jobs.video_progress, status_jobs.VIDEO_PROGRESS_SQL),
    "resume_actions": (status_jobs.resume_actions, status_jobs.RESUME_ACTIONS_SQL),
    "frame_count_check": (status_jobs.frame_count_check, status_jobs.FRAME_COUNT_CHECK_SQL),
    "orphan_artifacts": (status_jobs.orphan_artifacts, status_jobs.ORPHAN_ARTIFACTS_SQL),
    "stale_running_stages": (status_jobs.stale_running_stages, status_jobs.STALE_RUNNING_STAGES_SQL),
    "requeue_internal_errors": (status_jobs.requeue_internal_errors, status_jobs.REQUEUE_INTERNAL_ERRORS_SQL),
    "requeue_empty_transcripts": (status_jobs.requeue_empty_transcripts, status_jobs.REQUEUE_EMPTY_TRANSCRIPTS_SQL),
    "merge_audio_outcomes": (status_jobs.merge_audio_outcomes, status_jobs.MERGE_AUDIO_OUTCOMES_SQL),
    "merge_image_outcomes": (status_jobs.merge_image_outcomes, status_jobs.MERGE_IMAGE_OUTCOMES_SQL),
    "merge_transcription_outcomes": (status_jobs.merge_transcription_outcomes, status_jobs.MERGE_TRANSCRIPTION_OUTCOMES_SQL),
    "upgrade_status_table": (status_jobs.upgrade_status_table, status_jobs.UPGRADE_STATUS_TABLE_SQL),
    "artifact_paths": (status_jobs.artifact_paths, status_jobs.ARTIFACT_PATHS_SQL),
    "split_object_uris": (status_jobs.split_object_uris, status_jobs.SPLIT_OBJECT_URIS_SQL),
    "utc_stamps": (status_jobs.utc_stamps, status_jobs.UTC_STAMPS_SQL),
    "quota_errors": (status_jobs.quota_errors, status_jobs.QUOTA_ERRORS_SQL),
    "status_counts": (report_jobs.status_counts, report_jobs.STATUS_COUNTS_SQL),
    "stage_run_summary": (report_jobs.stage_run_summary, report_jobs.STAGE_RUN_SUMMARY_SQL),
    "recent_batches": (report_jobs.recent_batches, report_jobs.RECENT_BATCHES_SQL),
    "recent_failed_videos": (report_jobs.recent_failed_videos, report_jobs.RECENT_FAILED_VIDEOS_SQL),
    "recent_done_videos": (report_jobs.recent_done_videos, report_jobs.RECENT_DONE_VIDEOS_SQL),
    "done_batch_videos": (report_jobs.done_batch_videos, report_jobs.DONE_BATCH_VIDEOS_SQL),
    "transcript_audit": (report_jobs.transcript_audit, report_jobs.TRANSCRIPT_AUDIT_SQL),
    "stage_throughput_daily": (report_jobs.stage_throughput_daily, report_jobs.STAGE_THROUGHPUT_DAILY_SQL),
    "storage_by_kind": (report_jobs.storage_by_kind, report_jobs.STORAGE_BY_KIND_SQL),
    "batch_turnaround": (report_jobs.batch_turnaround, report_jobs.BATCH_TURNAROUND_SQL),
    "stage_backlog": (report_jobs.stage_backlog, report_jobs.STAGE_BACKLOG_SQL),
    "state_violations": (report_jobs.state_violations, report_jobs.STATE_VIOLATIONS_SQL),
    "object_names": (status_jobs.object_names, status_jobs.OBJECT_NAMES_SQL),
    "stream_transcripts": (stream_jobs.stream_transcripts, stream_jobs.STREAM_TRANSCRIPTS_SQL),
    "stream_poll_outcomes": (stream_jobs.stream_poll_outcomes, stream_jobs.STREAM_POLL_OUTCOMES_SQL),
    "attempts_histogram": (report_jobs.attempts_histogram, report_jobs.ATTEMPTS_HISTOGRAM_SQL),
    "latest_operation_state": (batch_jobs.latest_operation_state, batch_jobs.LATEST_OPERATION_STATE_SQL),
    "transcript_source": (batch_jobs.transcript_source, batch_jobs.TRANSCRIPT_SOURCE_SQL),
    "error_messages": (batch_jobs.error_messages, batch_jobs.ERROR_MESSAGES_SQL),
    "batch_membership": (batch_jobs.batch_membership, batch_jobs.BATCH_MEMBERSHIP_SQL),
    "batch_failure_cascade": (batch_jobs.batch_failure_cascade, batch_jobs.BATCH_FAILURE_CASCADE_SQL),
    "oldest_submitted_batches": (batch_jobs.oldest_submitted_batches, batch_jobs.OLDEST_SUBMITTED_BATCHES_SQL),
    "batch_packing": (batch_jobs.batch_packing, batch_jobs.BATCH_PACKING_SQL),
    "reconcile_results": (batch_jobs.reconcile_results, batch_jobs.RECONCILE_RESULTS_SQL),
    "collect_batch_results": (batch_jobs.collect_batch_results, batch_jobs.COLLECT_BATCH_RESULTS_SQL),
    "merge_poll_outcomes": (batch_jobs.merge_poll_outcomes, batch_jobs.MERGE_POLL_OUTCOMES_SQL),
    "poll_summary": (batch_jobs.poll_summary, batch_jobs.POLL_SUMMARY_SQL),
    "inline_word_panel": (transcript_jobs.inline_word_panel, batch_jobs.INLINE_WORD_PANEL_SQL),
    "submission_summary": (batch_jobs.submission_summary, batch_jobs.SUBMISSION_SUMMARY_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_statement(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)
