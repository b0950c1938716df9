"""Status-table jobs: candidates, file checks, merges of worker outcomes and repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framepress.functions import paths as P
from framepress.functions.formatting import uri_list_json
from framepress.functions.errors import is_quota_error
from framepress.functions.times import utc_text, utc_timestamp
from framepress.operators import status as S
from framepress.plans.settings import DEFAULT_LAYOUT, Layout
from framepress.schemas import SCHEMA_VERSION
from framepress.plans import sqltext as Q
from framepress.session import new_run_dir
from framepress.sources import state_store as store
from framepress.sources import tables


def audio_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Videos eligible for audio extraction: queued, or failed with retry on."""
    return S.stage_candidates(tables.video_state(spark, folder), "audio")


def image_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Videos eligible for frame sampling: queued, or failed with retry on."""
    return S.stage_candidates(tables.video_state(spark, folder), "image")


def transcription_candidates(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Videos ready for batch transcription (audio done, under 20 minutes) with their audio file."""
    return S.transcription_candidates(tables.video_state(spark, folder), layout.output_root)


def video_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up every video named by the run's worker outcomes."""
    return S.video_lookup(tables.video_state(spark, folder), tables.stage_outcomes(spark, folder))


def artifact_inventory(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per video: audio file present, frame files counted, transcript present and blank."""
    return S.artifact_inventory(tables.video_state(spark, folder), tables.artifact_files(spark, folder), layout.output_root)


def resume_actions(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per video and stage: reuse, adopt, run or blocked, from status and files on disk."""
    return S.resume_actions(tables.video_state(spark, folder), tables.artifact_files(spark, folder), layout.output_root)


def video_progress(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One overview row per video: statuses, files on disk, next action per stage."""
    return S.video_progress(tables.video_state(spark, folder), tables.artifact_files(spark, folder), layout.output_root)


def frame_count_check(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Videos whose recorded frame count differs from the frame files listed."""
    return S.frame_count_check(tables.video_state(spark, folder), tables.artifact_files(spark, folder), layout.output_root)


def orphan_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Output folders with no status-table row, with their file counts and bytes."""
    return S.orphan_artifacts(tables.video_state(spark, folder), tables.artifact_files(spark, folder))


def stale_running_stages(spark: SparkSession, folder: str, as_of: str = "2026-06-30T00:00:00Z") -> DataFrame:
    """Stages left running for over a day, which no job resumes, for an operator to requeue."""
    return S.stale_running_stages(tables.video_state(spark, folder), utc_timestamp(as_of))


def _publish(spark: SparkSession, out: str, videos: DataFrame, folder: str) -> DataFrame:
    """Write a complete new state into ``out``, with batches and metadata as in ``folder``, and return its
    videos read back (lineage cut at the table)."""
    return store.write_flagged_state(spark, out, videos, tables.stt_batches(spark, folder), store.read_metadata(spark, folder))


def merge_outcomes(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    """Merge one stage's outcomes into a new state.

    Videos whose latest start has more than one distinct outcome are decided
    by a fixed tie-break (success, then failure, then later finish, then run id) and listed
    in ``ambiguous_outcomes`` beside the new state.
    """
    videos = tables.video_state(spark, folder)
    outcomes = tables.stage_outcomes(spark, folder)
    merged = S.merge_stage_outcomes(videos, outcomes, stage)
    out = new_run_dir(spark, f"merge-{stage}")
    written = _publish(spark, out, merged, folder)
    S.ambiguous_outcomes(outcomes, stage).write.mode("errorifexists").parquet(f"{out}/ambiguous_outcomes")
    return written


def merge_audio_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply audio worker outcomes to the status table and return the audio columns."""
    return merge_outcomes(spark, folder, "audio").select(
        "video_id", "audio_status", "audio_output_path", "audio_attempts", "audio_started_at",
        "audio_finished_at", "audio_error", "transcription_status", "updated_at",
    )


def merge_image_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply frame-sampling outcomes to the status table and return the frame columns."""
    return merge_outcomes(spark, folder, "image").select(
        "video_id", "image_status", "image_output_dir", "frame_count", "image_attempts", "image_started_at",
        "image_finished_at", "image_error", "updated_at",
    )


def merge_transcription_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply synchronous transcription outcomes and return the transcription columns."""
    return merge_outcomes(spark, folder, "transcription").select(
        "video_id", "transcription_status", "transcript_path", "text_panel_path", "sentence_panel_path",
        "transcription_attempts", "transcription_finished_at", "transcription_error",
    )


def requeue_internal_errors(spark: SparkSession, folder: str, run_time: Column | None = None) -> DataFrame:
    """Requeue failed transcriptions whose error mentions an internal error."""
    videos = tables.video_state(spark, folder)
    out = S.requeue_internal_errors(videos, run_time if run_time is not None else F.current_timestamp())
    return _publish(spark, new_run_dir(spark, "requeue-internal"), out, folder).select(
        "video_id", "transcription_status", "transcription_error", "transcription_batch_id", "gcs_uri",
        "transcription_started_at", "transcription_finished_at", "changed",
    )


def requeue_empty_transcripts(spark: SparkSession, folder: str, run_time: Column | None = None) -> DataFrame:
    """Requeue done transcriptions whose recorded transcript file is missing or blank."""
    videos = tables.video_state(spark, folder)
    out = S.requeue_empty_transcripts(
        videos, tables.artifact_files(spark, folder), run_time if run_time is not None else F.current_timestamp()
    )
    return _publish(spark, new_run_dir(spark, "requeue-empty"), out, folder).select(
        "video_id", "transcription_status", "transcript_path", "text_panel_path", "sentence_panel_path",
        "transcription_batch_id", "gcs_uri", "changed",
    )


def upgrade_state(spark: SparkSession, videos_path: str, batches_path: str, out_dir: str, recorded_version: int = 0) -> str:
    """Write the stored tables in the current layout, an empty batch table when there was none,
    and a schema version of at least the current one, into ``out_dir``. Running it on its own
    output writes the same rows."""
    videos, batches, _ = store.upgrade_tables(spark, videos_path, batches_path)
    store.write_state(out_dir, videos, batches)
    store.write_schema_version(spark, out_dir, max(recorded_version, SCHEMA_VERSION))
    return out_dir


def upgrade_status_table(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored status and batch tables to the current layout and write them as a new state."""
    out = new_run_dir(spark, "upgrade")
    upgrade_state(spark, tables.table_path(folder, "video_state"), tables.table_path(folder, "stt_batches"), out)
    return spark.read.parquet(f"{out}/{store.VIDEOS_TABLE}").select(
        "video_id", "transcription_batch_id", "transcription_status", "updated_at"
    )


def artifact_paths(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Expected work folders and files of every video, and each video's batch result prefix."""
    v = tables.video_state(spark, folder).select("video_id", "transcription_batch_id")
    vid, root = F.col("video_id"), layout.output_root
    wd = P.work_dir(root, vid)
    return v.select(
        "video_id",
        wd.alias("work_dir"),
        F.concat(wd, F.lit(f"/{P.AUDIO_DIR}/{P.AUDIO_FILE}")).alias("audio_path"),
        F.concat(wd, F.lit(f"/{P.AUDIO_DIR}/{P.AUDIO_LEFT_FILE}")).alias("left_path"),
        F.concat(wd, F.lit(f"/{P.AUDIO_DIR}/{P.AUDIO_RIGHT_FILE}")).alias("right_path"),
        F.concat(wd, F.lit(f"/{P.IMAGE_DIR}")).alias("image_dir"),
        P.result_file(root, vid, P.TRANSCRIPT_FILE).alias("transcript_path"),
        P.result_file(root, vid, P.TEXT_PANEL_FILE).alias("text_panel_path"),
        P.result_file(root, vid, P.SENTENCE_PANEL_FILE).alias("sentence_panel_path"),
        P.result_prefix(layout.bucket_uri, F.col("transcription_batch_id")).alias("result_prefix"),
    )


def split_object_uris(spark: SparkSession, folder: str) -> DataFrame:
    """Every object URI of videos and batches split into bucket and object, malformed ones flagged."""
    v = tables.video_state(spark, folder).select(F.col("gcs_uri").alias("uri"))
    b = tables.stt_batches(spark, folder).select(F.explode("gcs_uris").alias("uri"))
    uris = v.unionByName(b).where(F.col("uri").isNotNull()).distinct()
    u = F.col("uri")
    return uris.select("uri", P.uri_valid(u).alias("valid"), P.uri_bucket(u).alias("bucket"), P.uri_object(u).alias("object"))


def object_names(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded audio object names parsed into stem, UTC stamp, tag and extension."""
    v = tables.video_state(spark, folder).where(F.col("gcs_uri").isNotNull()).select("video_id", "gcs_uri")
    parts = P.object_name_parts(F.col("gcs_uri"))
    return v.select(
        "video_id",
        parts["name"].alias("name"),
        parts["stem"].alias("stem"),
        parts["stamp"].alias("stamp"),
        parts["tag"].alias("tag"),
        parts["ext"].alias("ext"),
        F.coalesce(parts["stem"].startswith(F.concat(F.col("video_id"), F.lit("_"))), F.lit(False)).alias(
            "starts_with_id"
        ),
    )


def uri_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's member list as stored JSON text, with its length and a list-of-strings check."""
    b = tables.stt_batches(spark, folder)
    return b.select(
        "batch_id",
        uri_list_json(F.col("gcs_uris")).alias("uris_json"),
        F.size("gcs_uris").cast("int").alias("n_uris"),
        F.coalesce(F.forall("gcs_uris", lambda x: x.isNotNull()), F.lit(False)).alias("valid"),
    )


def utc_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Status-table times as UTC text to the second with a +00:00 suffix."""
    v = tables.video_state(spark, folder)
    return v.select("video_id", utc_text(F.col("created_at")).alias("created_text"), utc_text(F.col("updated_at")).alias("updated_text"))


def quota_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct recorded error texts flagged when they signal an exhausted quota."""
    b = tables.stt_batches(spark, folder).select(F.col("error"))
    v = tables.video_state(spark, folder).select(F.col("transcription_error").alias("error"))
    texts = b.unionByName(v).where(F.col("error").isNotNull()).distinct()
    return texts.select("error", is_quota_error(F.col("error")).alias("retryable"))


# The same results stated in SQL (DuckDB, tables registered as views under their names), for the default layout.
_ROOT = DEFAULT_LAYOUT.output_root

AUDIO_CANDIDATES_SQL = """
SELECT video_id, nas_path, audio_status, audio_attempts FROM video_state WHERE audio_status IN ('queued', 'failed')
"""

IMAGE_CANDIDATES_SQL = """
SELECT video_id, nas_path, image_status, image_attempts FROM video_state WHERE image_status IN ('queued', 'failed')
"""

TRANSCRIPTION_CANDIDATES_SQL = f"""
SELECT video_id, duration_minutes, transcription_status,
       CASE WHEN audio_output_path IS NOT NULL AND audio_output_path <> '' THEN audio_output_path
            ELSE '{_ROOT}/' || video_id || '/audio_temp/audio_full.wav' END AS audio_path
FROM video_state
WHERE audio_status = 'done' AND duration_minutes < 20 AND transcription_status IN ('queued', 'failed')
"""

VIDEO_LOOKUP_SQL = """
SELECT r.video_id, v.video_id IS NOT NULL AS found, v.nas_path, v.duration_minutes, v.audio_status, v.audio_output_path,
       v.image_status, v.frame_count, v.transcription_status, v.transcript_path, v.text_panel_path, v.sentence_panel_path
FROM (SELECT DISTINCT video_id FROM stage_outcomes) r LEFT JOIN video_state v ON v.video_id = r.video_id
"""

_INVENTORY = f"""
frames AS (
  SELECT split_part(substr(path, {len(_ROOT) + 2}), '/', 1) AS vid, count(*) AS n
  FROM artifact_files
  WHERE starts_with(path, '{_ROOT}/') AND regexp_full_match(substr(path, {len(_ROOT) + 2}), '(?s)[^/]+/image_temp/image_split-[^/]*[.]png')
  GROUP BY 1),
inventory AS (
  SELECT v.video_id, a.path IS NOT NULL AS audio_exists, CAST(coalesce(f.n, 0) AS BIGINT) AS n_frames,
         t.path IS NOT NULL AS transcript_exists,
         CASE WHEN t.path IS NOT NULL THEN t.size_bytes = 0 OR (t.size_bytes <= 256 AND {Q.strip("coalesce(t.text_head, '')")} = '') END AS transcript_blank
  FROM video_state v
  LEFT JOIN artifact_files a ON a.path = '{_ROOT}/' || v.video_id || '/audio_temp/audio_full.wav'
  LEFT JOIN frames f ON f.vid = v.video_id
  LEFT JOIN artifact_files t ON t.path = v.transcript_path)
"""

ARTIFACT_INVENTORY_SQL = f"WITH {_INVENTORY} SELECT * FROM inventory"

VIDEO_PROGRESS_SQL = f"""
WITH {_INVENTORY},
p AS (
  SELECT v.video_id, v.audio_status, v.image_status, v.transcription_status, i.audio_exists, i.n_frames, i.transcript_exists,
    CASE WHEN v.audio_status = 'done' AND i.audio_exists THEN 'reuse'
         WHEN i.audio_exists AND v.audio_status IN ('queued', 'failed') THEN 'adopt'
         WHEN v.audio_status IN ('queued', 'failed') THEN 'run' ELSE 'blocked' END AS audio_action,
    CASE WHEN v.image_status = 'done' AND v.frame_count IS NOT NULL THEN 'reuse'
         WHEN i.n_frames > 0 THEN 'adopt'
         WHEN v.image_status IN ('queued', 'failed') THEN 'run' ELSE 'blocked' END AS image_action,
    CASE WHEN v.transcription_status = 'done' AND v.transcript_path IS NOT NULL AND v.text_panel_path IS NOT NULL
              AND v.sentence_panel_path IS NOT NULL THEN 'reuse'
         WHEN v.transcription_status = 'done' THEN 'blocked'
         WHEN v.transcription_status NOT IN ('queued', 'failed') THEN 'blocked'
         WHEN v.audio_status <> 'done' THEN 'blocked' ELSE 'run' END AS transcription_action,
    v.audio_status = 'done' AND v.image_status = 'done' AND v.transcription_status = 'done' AS complete
  FROM video_state v JOIN inventory i USING (video_id))
SELECT * FROM p
"""

RESUME_ACTIONS_SQL = f"""
WITH progress AS ({VIDEO_PROGRESS_SQL})
SELECT video_id, 'audio' AS stage, audio_action AS action FROM progress
UNION ALL SELECT video_id, 'image', image_action FROM progress
UNION ALL SELECT video_id, 'transcription', transcription_action FROM progress
"""

FRAME_COUNT_CHECK_SQL = f"""
WITH {_INVENTORY}
SELECT v.video_id, v.frame_count, i.n_frames FROM video_state v JOIN inventory i USING (video_id)
WHERE v.image_status = 'done' AND v.frame_count IS NOT NULL AND i.n_frames <> v.frame_count
"""

ORPHAN_ARTIFACTS_SQL = """
SELECT video_id, count(*) AS n_files, sum(size_bytes) AS total_bytes FROM artifact_files
WHERE video_id NOT IN (SELECT video_id FROM video_state) GROUP BY video_id
"""

STALE_RUNNING_STAGES_SQL = """
WITH s AS (
  SELECT video_id, 'audio' AS stage, audio_status AS status, audio_started_at AS started_at FROM video_state
  UNION ALL SELECT video_id, 'image', image_status, image_started_at FROM video_state
  UNION ALL SELECT video_id, 'transcription', transcription_status, transcription_started_at FROM video_state)
SELECT video_id, stage, started_at,
       (epoch_us(TIMESTAMPTZ '2026-06-30 00:00:00+00') - epoch_us(started_at)) / 3600000000.0 AS hours_running
FROM s WHERE status = 'running'
  AND (started_at IS NULL OR started_at < TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL 24 HOUR)
"""

REQUEUE_INTERNAL_ERRORS_SQL = f"""
WITH c AS (SELECT *, transcription_status = 'failed' AND coalesce(contains({Q.ascii_lower("transcription_error")}, 'internal error'), false) AS changed
           FROM video_state)
SELECT video_id,
       CASE WHEN changed THEN 'queued' ELSE transcription_status END AS transcription_status,
       CASE WHEN changed THEN NULL ELSE transcription_error END AS transcription_error,
       CASE WHEN changed THEN NULL ELSE transcription_batch_id END AS transcription_batch_id,
       CASE WHEN changed THEN NULL ELSE gcs_uri END AS gcs_uri,
       CASE WHEN changed THEN NULL ELSE transcription_started_at END AS transcription_started_at,
       CASE WHEN changed THEN NULL ELSE transcription_finished_at END AS transcription_finished_at,
       changed
FROM c
"""

REQUEUE_EMPTY_TRANSCRIPTS_SQL = f"""
WITH c AS (
  SELECT v.*, v.transcription_status = 'done' AND v.transcript_path IS NOT NULL
         AND (a.path IS NULL OR a.size_bytes = 0 OR (a.size_bytes <= 256 AND {Q.strip("coalesce(a.text_head, '')")} = '')) AS changed
  FROM video_state v LEFT JOIN artifact_files a ON a.path = v.transcript_path)
SELECT video_id,
       CASE WHEN changed THEN 'queued' ELSE transcription_status END AS transcription_status,
       CASE WHEN changed THEN NULL ELSE transcript_path END AS transcript_path,
       CASE WHEN changed THEN NULL ELSE text_panel_path END AS text_panel_path,
       CASE WHEN changed THEN NULL ELSE sentence_panel_path END AS sentence_panel_path,
       CASE WHEN changed THEN NULL ELSE transcription_batch_id END AS transcription_batch_id,
       CASE WHEN changed THEN NULL ELSE gcs_uri END AS gcs_uri,
       changed
FROM c
"""

_DECIDING = """
o AS (SELECT DISTINCT * FROM stage_outcomes WHERE stage = '{stage}'),
runs AS (SELECT video_id, count(DISTINCT run_id) AS n_runs FROM o GROUP BY video_id),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY started_at DESC,
                          CAST(ok AS INT) DESC NULLS LAST, coalesce(finished_at, started_at) DESC, run_id DESC) AS rn FROM o) WHERE rn = 1),
m AS (SELECT v.*, d.video_id IS NOT NULL AND v.{stage}_status IN ('queued', 'failed') AS changed, runs.n_runs,
             d.started_at AS d_started, d.finished_at AS d_finished, d.ok AS d_ok, d.output_path AS d_output,
             d.frame_count AS d_frames, d.error AS d_error
      FROM video_state v LEFT JOIN d USING (video_id) LEFT JOIN runs USING (video_id))
"""

MERGE_AUDIO_OUTCOMES_SQL = "WITH " + _DECIDING.format(stage="audio") + """
SELECT video_id,
  CASE WHEN NOT changed THEN audio_status WHEN d_ok THEN 'done' WHEN NOT d_ok THEN 'failed' ELSE 'running' END AS audio_status,
  CASE WHEN changed AND d_ok THEN d_output ELSE audio_output_path END AS audio_output_path,
  CASE WHEN changed THEN audio_attempts + n_runs ELSE audio_attempts END AS audio_attempts,
  CASE WHEN changed THEN d_started ELSE audio_started_at END AS audio_started_at,
  CASE WHEN NOT changed THEN audio_finished_at WHEN d_ok IS NULL THEN NULL ELSE d_finished END AS audio_finished_at,
  CASE WHEN NOT changed THEN audio_error WHEN d_ok = false THEN d_error END AS audio_error,
  CASE WHEN changed AND d_ok AND transcription_status = 'waiting_audio' THEN 'queued' ELSE transcription_status END AS transcription_status,
  CASE WHEN changed THEN coalesce(d_finished, d_started) ELSE updated_at END AS updated_at
FROM m
"""

MERGE_IMAGE_OUTCOMES_SQL = "WITH " + _DECIDING.format(stage="image") + """
SELECT video_id,
  CASE WHEN NOT changed THEN image_status WHEN d_ok THEN 'done' WHEN NOT d_ok THEN 'failed' ELSE 'running' END AS image_status,
  CASE WHEN changed AND d_ok THEN d_output ELSE image_output_dir END AS image_output_dir,
  CASE WHEN changed AND d_ok THEN d_frames ELSE frame_count END AS frame_count,
  CASE WHEN changed THEN image_attempts + n_runs ELSE image_attempts END AS image_attempts,
  CASE WHEN changed THEN d_started ELSE image_started_at END AS image_started_at,
  CASE WHEN NOT changed THEN image_finished_at WHEN d_ok IS NULL THEN NULL ELSE d_finished END AS image_finished_at,
  CASE WHEN NOT changed THEN image_error WHEN d_ok = false THEN d_error END AS image_error,
  CASE WHEN changed THEN coalesce(d_finished, d_started) ELSE updated_at END AS updated_at
FROM m
"""

MERGE_TRANSCRIPTION_OUTCOMES_SQL = "WITH " + _DECIDING.format(stage="transcription") + """
SELECT video_id,
  CASE WHEN NOT changed THEN transcription_status WHEN d_ok THEN 'done' WHEN NOT d_ok THEN 'failed' ELSE 'running' END AS transcription_status,
  CASE WHEN changed AND d_ok THEN d_output ELSE transcript_path END AS transcript_path,
  CASE WHEN changed AND d_ok THEN regexp_extract(d_output, '(?s)^(.*/)', 1) || 'text_panel_google.csv' ELSE text_panel_path END AS text_panel_path,
  CASE WHEN changed AND d_ok THEN regexp_extract(d_output, '(?s)^(.*/)', 1) || 'google_sentence_panel.csv' ELSE sentence_panel_path END AS sentence_panel_path,
  CASE WHEN changed THEN transcription_attempts + n_runs ELSE transcription_attempts END AS transcription_attempts,
  CASE WHEN NOT changed THEN transcription_finished_at WHEN d_ok IS NULL THEN NULL ELSE d_finished END AS transcription_finished_at,
  CASE WHEN NOT changed THEN transcription_error WHEN d_ok = false THEN d_error END AS transcription_error
FROM m
"""

UPGRADE_STATUS_TABLE_SQL = """
SELECT video_id, transcription_batch_id, transcription_status, updated_at FROM video_state
"""

ARTIFACT_PATHS_SQL = f"""
SELECT video_id, '{_ROOT}/' || video_id AS work_dir,
       '{_ROOT}/' || video_id || '/audio_temp/audio_full.wav' AS audio_path,
       '{_ROOT}/' || video_id || '/audio_temp/audio_full_left.wav' AS left_path,
       '{_ROOT}/' || video_id || '/audio_temp/audio_full_right.wav' AS right_path,
       '{_ROOT}/' || video_id || '/image_temp' AS image_dir,
       '{_ROOT}/' || video_id || '/result_temp/script_google.txt' AS transcript_path,
       '{_ROOT}/' || video_id || '/result_temp/text_panel_google.csv' AS text_panel_path,
       '{_ROOT}/' || video_id || '/result_temp/google_sentence_panel.csv' AS sentence_panel_path,
       CASE WHEN transcription_batch_id IS NOT NULL
            THEN '{DEFAULT_LAYOUT.bucket_uri}/stt_results/' || transcription_batch_id || '/' END AS result_prefix
FROM video_state
"""

SPLIT_OBJECT_URIS_SQL = """
WITH u AS (SELECT gcs_uri AS uri FROM video_state UNION SELECT unnest(gcs_uris) FROM stt_batches)
SELECT uri, regexp_full_match(uri, '(?s)gs://[^/]+/.+') AS valid,
       CASE WHEN regexp_full_match(uri, '(?s)gs://[^/]+/.+') THEN split_part(substr(uri, 6), '/', 1) END AS bucket,
       CASE WHEN regexp_full_match(uri, '(?s)gs://[^/]+/.+') THEN substr(uri, 7 + length(split_part(substr(uri, 6), '/', 1))) END AS object
FROM u WHERE uri IS NOT NULL
"""

UTC_STAMPS_SQL = f"""
SELECT video_id, {Q.utc_text("created_at")} AS created_text, {Q.utc_text("updated_at")} AS updated_text FROM video_state
"""

QUOTA_ERRORS_SQL = f"""
WITH e AS (SELECT error FROM stt_batches UNION SELECT transcription_error FROM video_state)
SELECT error, contains({Q.ascii_lower("error")}, 'resource_exhausted') OR contains({Q.ascii_lower("error")}, 'resourceexhausted')
              OR contains({Q.ascii_lower("error")}, 'resource has been exhausted') OR contains({Q.ascii_lower("error")}, 'check quota') AS retryable
FROM e WHERE error IS NOT NULL
"""

OBJECT_NAMES_SQL = """
WITH n AS (SELECT video_id, regexp_extract(gcs_uri, '[^/]*$') AS name FROM video_state WHERE gcs_uri IS NOT NULL),
p AS (SELECT video_id, name,
             CASE WHEN contains(name, '.') THEN regexp_extract(name, '(?s)^(.*)[.][^.]*$', 1) ELSE name END AS base,
             CASE WHEN contains(name, '.') THEN regexp_extract(name, '[^.]*$') END AS ext
      FROM n),
m AS (SELECT *, regexp_matches(base, '(?s)^(.+)_([0-9]{8})_([0-9]{6})_([0-9a-f]{8})$') AS ok FROM p)
SELECT video_id, name,
       CASE WHEN ok THEN regexp_extract(base, '(?s)^(.+)_([0-9]{8})_([0-9]{6})_([0-9a-f]{8})$', 1) END AS stem,
       CASE WHEN ok THEN try_strptime(regexp_extract(base, '(?s)^(.+)_([0-9]{8})_([0-9]{6})_([0-9a-f]{8})$', 2) || ' '
                                      || regexp_extract(base, '(?s)^(.+)_([0-9]{8})_([0-9]{6})_([0-9a-f]{8})$', 3) || ' +0000',
                                      '%Y%m%d %H%M%S %z') END AS stamp,
       CASE WHEN ok THEN regexp_extract(base, '(?s)^(.+)_([0-9]{8})_([0-9]{6})_([0-9a-f]{8})$', 4) END AS tag,
       ext,
       coalesce(ok AND starts_with(regexp_extract(base, '(?s)^(.+)_([0-9]{8})_([0-9]{6})_([0-9a-f]{8})$', 1), video_id || '_'), false)
         AS starts_with_id
FROM m
"""
