"""Reports over a collection's status, batch and file tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framepress.functions.times import utc_timestamp
from framepress.operators import reports as R
from framepress.sources import tables


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Videos per status for each stage and batches per status, every known status listed."""
    return R.status_counts(tables.video_state(spark, folder), tables.stt_batches(spark, folder))


def failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failed transcriptions per error class, largest first."""
    return R.failure_summary(tables.video_state(spark, folder))


def stage_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage and run: videos selected, succeeded, failed and crashed."""
    return R.stage_run_summary(tables.stage_outcomes(spark, folder))


def recent_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recently submitted batches."""
    return R.recent_batches(tables.stt_batches(spark, folder))


def recent_failed_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 latest failed transcriptions with batch, audio URI and error."""
    return R.recent_failed_videos(tables.video_state(spark, folder))


def recent_done_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 latest done transcriptions and whether their transcript file exists."""
    return R.recent_done_videos(tables.video_state(spark, folder), tables.artifact_files(spark, folder))


def done_batch_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most recent videos of done batches, whatever their own status."""
    return R.done_batch_videos(tables.video_state(spark, folder), tables.stt_batches(spark, folder)).drop("transcript_path")


def transcript_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For the 50 most recent videos of done batches, whether the transcript file exists."""
    return R.transcript_audit(tables.video_state(spark, folder), tables.stt_batches(spark, folder), tables.artifact_files(spark, folder))


def stage_throughput_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and stage: finished, done and failed runs with mean run minutes."""
    return R.stage_throughput_daily(tables.video_state(spark, folder))


def duration_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration percentiles per starting group, for length limits and capacity."""
    return R.duration_percentiles(tables.video_state(spark, folder))


def storage_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per file kind, with the folder holding most files of each kind."""
    return R.storage_by_kind(tables.artifact_files(spark, folder))


def batch_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Per finished batch: minutes to finish, listed URIs, done and failed members."""
    return R.batch_turnaround(tables.stt_batches(spark, folder), tables.video_state(spark, folder))


def stage_backlog(spark: SparkSession, folder: str, as_of: str = "2026-06-30T00:00:00Z") -> DataFrame:
    """Videos waiting per stage and status, by days since their row last changed."""
    return R.stage_backlog(tables.video_state(spark, folder), utc_timestamp(as_of))


def attempts_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Videos per stage by attempts made, with how many of them are failed now."""
    return R.attempts_histogram(tables.video_state(spark, folder))


def state_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every key, not-null, range and status-value rule the status and batch tables break."""
    return R.state_violations(tables.video_state(spark, folder), tables.stt_batches(spark, folder))


# The same results stated in SQL (DuckDB, tables registered as views under their names).
STATUS_COUNTS_SQL = """
WITH known(area, status) AS (
  SELECT a, s FROM (VALUES ('audio'), ('image'), ('transcription')) t(a),
       (VALUES ('waiting_source'), ('waiting_audio'), ('queued'), ('running'), ('done'), ('failed'), ('skipped')) u(s)
  UNION ALL SELECT 'stt_batch', s FROM (VALUES ('submitted'), ('done'), ('failed')) u(s)),
found AS (
  SELECT area, status, count(*) AS n FROM (
    SELECT 'audio' AS area, audio_status AS status FROM video_state
    UNION ALL SELECT 'image', image_status FROM video_state
    UNION ALL SELECT 'transcription', transcription_status FROM video_state
    UNION ALL SELECT 'stt_batch', status FROM stt_batches) GROUP BY area, status)
SELECT coalesce(k.area, f.area) AS area, coalesce(k.status, f.status) AS status, CAST(coalesce(f.n, 0) AS BIGINT) AS count
FROM known k FULL OUTER JOIN found f ON k.area = f.area AND k.status = f.status
"""

STAGE_RUN_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM stage_outcomes),
d AS (SELECT *, row_number() OVER (PARTITION BY stage, run_id, video_id ORDER BY started_at DESC,
                 CASE WHEN ok THEN 2 WHEN NOT ok THEN 1 ELSE 0 END DESC) AS rn FROM o)
SELECT stage, run_id, count(*) AS selected, count(*) FILTER (WHERE ok) AS succeeded,
       count(*) FILTER (WHERE NOT ok) AS failed, count(*) FILTER (WHERE ok IS NULL) AS crashed
FROM d WHERE rn = 1 GROUP BY stage, run_id
"""

RECENT_BATCHES_SQL = """
SELECT batch_id, status, submitted_at, finished_at, error FROM stt_batches ORDER BY submitted_at DESC, batch_id LIMIT 10
"""

RECENT_FAILED_VIDEOS_SQL = """
SELECT video_id, transcription_batch_id, gcs_uri, transcription_error, transcription_finished_at FROM video_state
WHERE transcription_status = 'failed' ORDER BY transcription_finished_at DESC NULLS LAST, video_id LIMIT 20
"""

RECENT_DONE_VIDEOS_SQL = """
WITH t AS (SELECT video_id, transcription_finished_at, transcript_path, sentence_panel_path FROM video_state
           WHERE transcription_status = 'done' ORDER BY transcription_finished_at DESC NULLS LAST, video_id LIMIT 20)
SELECT t.*, EXISTS (SELECT 1 FROM artifact_files a WHERE a.path = t.transcript_path) AS transcript_exists FROM t
"""

DONE_BATCH_VIDEOS_SQL = """
SELECT v.video_id, b.batch_id, b.submitted_at, v.transcription_status, v.gcs_uri
FROM video_state v JOIN stt_batches b ON v.transcription_batch_id = b.batch_id
WHERE b.status = 'done' ORDER BY b.submitted_at DESC, v.video_id LIMIT 50
"""

TRANSCRIPT_AUDIT_SQL = """
WITH t AS (SELECT v.video_id, b.batch_id, b.submitted_at, v.transcription_status, v.transcript_path
           FROM video_state v JOIN stt_batches b ON v.transcription_batch_id = b.batch_id
           WHERE b.status = 'done' ORDER BY b.submitted_at DESC, v.video_id LIMIT 50)
SELECT t.*, EXISTS (SELECT 1 FROM artifact_files a WHERE a.path = t.transcript_path) AS transcript_exists FROM t
"""

STAGE_THROUGHPUT_DAILY_SQL = """
WITH s AS (
  SELECT 'audio' AS stage, audio_status AS status, audio_started_at AS st, audio_finished_at AS fi FROM video_state
  UNION ALL SELECT 'image', image_status, image_started_at, image_finished_at FROM video_state
  UNION ALL SELECT 'transcription', transcription_status, transcription_started_at, transcription_finished_at FROM video_state)
SELECT CAST(fi AT TIME ZONE 'UTC' AS DATE) AS day, stage, count(*) AS finished,
       count(*) FILTER (WHERE status = 'done') AS done, count(*) FILTER (WHERE status = 'failed') AS failed,
       avg((epoch_us(fi) - epoch_us(st)) / 60000000.0) AS mean_minutes
FROM s WHERE fi IS NOT NULL AND status IN ('done', 'failed') GROUP BY 1, 2
"""

STORAGE_BY_KIND_SQL = """
WITH f AS (SELECT kind, video_id, count(*) AS n FROM artifact_files GROUP BY kind, video_id),
top AS (SELECT kind, video_id, n FROM (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n DESC, video_id) AS rn FROM f) WHERE rn = 1),
k AS (SELECT kind, count(*) AS n_files, sum(size_bytes) AS total_bytes, count(*) FILTER (WHERE size_bytes = 0) AS empty_files
      FROM artifact_files GROUP BY kind)
SELECT k.kind, k.n_files, CAST(k.total_bytes AS BIGINT) AS total_bytes, k.empty_files, top.video_id AS top_video_id, top.n AS top_files
FROM k JOIN top USING (kind)
"""

BATCH_TURNAROUND_SQL = """
WITH m AS (SELECT transcription_batch_id AS batch_id, count(*) FILTER (WHERE transcription_status = 'done') AS members_done,
                  count(*) FILTER (WHERE transcription_status = 'failed') AS members_failed
           FROM video_state WHERE transcription_batch_id IS NOT NULL GROUP BY 1)
SELECT b.batch_id, b.status, (epoch_us(b.finished_at) - epoch_us(b.submitted_at)) / 60000000.0 AS turnaround_minutes,
       CAST(len(b.gcs_uris) AS INTEGER) AS n_uris, coalesce(m.members_done, 0) AS members_done,
       coalesce(m.members_failed, 0) AS members_failed
FROM stt_batches b LEFT JOIN m USING (batch_id) WHERE b.finished_at IS NOT NULL
"""

STAGE_BACKLOG_SQL = """
WITH s AS (
  SELECT 'audio' AS stage, audio_status AS status, updated_at FROM video_state
  UNION ALL SELECT 'image', image_status, updated_at FROM video_state
  UNION ALL SELECT 'transcription', transcription_status, updated_at FROM video_state),
d AS (SELECT stage, status, (epoch_us(TIMESTAMPTZ '2026-06-30 00:00:00+00') - epoch_us(updated_at)) / 86400000000.0 AS days
      FROM s WHERE status IN ('waiting_source', 'waiting_audio', 'queued', 'running', 'failed'))
SELECT stage, status, CASE WHEN days < 1 THEN 'under_1d' WHEN days < 7 THEN '1d_to_7d' WHEN days < 30 THEN '7d_to_30d'
                           ELSE '30d_or_more' END AS age, count(*) AS videos
FROM d GROUP BY ALL
"""

ATTEMPTS_HISTOGRAM_SQL = """
WITH s AS (
  SELECT 'audio' AS stage, audio_attempts AS attempts, audio_status AS status FROM video_state
  UNION ALL SELECT 'image', image_attempts, image_status FROM video_state
  UNION ALL SELECT 'transcription', transcription_attempts, transcription_status FROM video_state)
SELECT stage, CASE WHEN attempts >= 4 THEN '4+' ELSE CAST(attempts AS VARCHAR) END AS attempts,
       count(*) AS videos, count(*) FILTER (WHERE status = 'failed') AS failed_now
FROM s GROUP BY ALL
"""

_VIDEO_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT 'video_state' AS table_name, video_id AS key_value, 'not_null:{c}' AS rule FROM video_state WHERE {c} IS NULL"
    for c in R.VIDEO_NOT_NULL
)
_BATCH_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT 'stt_batches', batch_id, 'not_null:{c}' FROM stt_batches WHERE {c} IS NULL" for c in R.BATCH_NOT_NULL
)
_STAGE_STATUS_LIST = ", ".join(f"'{x}'" for x in R.STAGE_STATUSES)

STATE_VIOLATIONS_SQL = f"""
WITH r AS (
  {_VIDEO_NOT_NULL_SQL}
  UNION ALL {_BATCH_NOT_NULL_SQL}
  UNION ALL SELECT 'video_state', video_id, 'bad_status:audio_status' FROM video_state WHERE audio_status NOT IN ({_STAGE_STATUS_LIST})
  UNION ALL SELECT 'video_state', video_id, 'bad_status:image_status' FROM video_state WHERE image_status NOT IN ({_STAGE_STATUS_LIST})
  UNION ALL SELECT 'video_state', video_id, 'bad_status:transcription_status' FROM video_state
            WHERE transcription_status NOT IN ({_STAGE_STATUS_LIST})
  UNION ALL SELECT 'stt_batches', batch_id, 'bad_status:status' FROM stt_batches WHERE status NOT IN ('submitted', 'done', 'failed')
  UNION ALL SELECT 'video_state', video_id, 'negative:audio_attempts' FROM video_state WHERE audio_attempts < 0
  UNION ALL SELECT 'video_state', video_id, 'negative:image_attempts' FROM video_state WHERE image_attempts < 0
  UNION ALL SELECT 'video_state', video_id, 'negative:transcription_attempts' FROM video_state WHERE transcription_attempts < 0
  UNION ALL SELECT 'video_state', video_id, 'negative:frame_count' FROM video_state WHERE frame_count < 0
  UNION ALL SELECT 'video_state', video_id, 'row_count_below_1' FROM video_state WHERE source_row_count < 1)
SELECT table_name, key_value, rule, count(*) AS n FROM r GROUP BY ALL
UNION ALL SELECT 'video_state', video_id, 'duplicate_key', count(*) FROM video_state WHERE video_id IS NOT NULL
          GROUP BY video_id HAVING count(*) > 1
UNION ALL SELECT 'stt_batches', batch_id, 'duplicate_key', count(*) FROM stt_batches WHERE batch_id IS NOT NULL
          GROUP BY batch_id HAVING count(*) > 1
UNION ALL SELECT 'stt_batches', operation_name, 'duplicate_operation_name', count(*) FROM stt_batches
          WHERE operation_name IS NOT NULL GROUP BY operation_name HAVING count(*) > 1
"""
