"""Jobs that use what a collection already holds: frames with speech, lost transcripts, handing videos on, timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framepress.functions.paths import TRANSCRIPT_FILE, result_file
from framepress.functions.text import bare_word
from framepress.operators import manifest as M
from framepress.operators import recognition as R
from framepress.operators import reports
from framepress.operators import status as S
from framepress.operators import transcripts as TR
from framepress.plans.batch_jobs import write_panels
from framepress.plans.manifest_jobs import initial_state
from framepress.plans.settings import DEFAULT_LAYOUT, Layout
from framepress.plans.sqltext import strip
from framepress.session import new_run_dir
from framepress.sources import state_store as store
from framepress.sources import tables

PHRASES = ["tomorrow", "café", "you know", "first step", "let me know"]


def results_at_hand(spark: SparkSession, folder: str) -> DataFrame:
    """The recognition result of every video that has one, from all polls and result files."""
    return R.results_at_hand(
        tables.video_state(spark, folder), tables.stt_batches(spark, folder), tables.all_polls(spark, folder),
        tables.stored_results(spark, folder), tables.new_results(spark, folder),
    )


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def frame_speech_panel(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Every sampled frame with its time in the video and the word and sentence spoken then."""
    out = new_run_dir(spark, "frame-speech")
    results = _written(spark, results_at_hand(spark, folder).where(F.col("norm").isNotNull()).select("video_id", "norm"), f"{out}/results")
    spoken = _written(spark, R.spoken_words(results), f"{out}/spoken_words")
    frames = R.source_frames(tables.artifact_files(spark, folder), layout.output_root)
    panel = R.words_at_frames(frames.join(results.select("video_id"), "video_id", "left_semi"), spoken)
    return panel.select("video_id", "frame_number", "frame_time", "word_index", "word", "sentence_id")


def restore_transcripts(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Write missing, blank or late transcripts of done videos from results at hand; others must be recognised again.

    The three files of every restored video go below the run's folder, the tables beside them.
    """
    out = new_run_dir(spark, "restore")
    inventory = S.artifact_inventory(
        tables.video_state(spark, folder), tables.artifact_files(spark, folder), layout.output_root, keep=["transcription_status", "transcript_path"]
    )
    found = _written(spark, R.restorable_transcripts(inventory, results_at_hand(spark, folder)), f"{out}/found")
    write_panels(spark, found.where(F.col("action") == "restore").select("video_id", "norm"), out, f"{out}/files_root")
    return found.drop("norm")


def analysis_handoff(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """For each downstream analysis, the fully prepared videos it has not seen yet, with the paths it needs."""
    return reports.analysis_handoff(
        tables.video_state(spark, folder), tables.artifact_files(spark, folder), tables.analyzed_ids(spark, folder), layout.output_root
    )


def video_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's story in order, from seeding to analysis, with the time between steps."""
    return reports.video_timeline(
        tables.video_state(spark, folder), tables.stt_batches(spark, folder), tables.all_polls(spark, folder),
        tables.stage_outcomes(spark, folder), tables.analyzed_ids(spark, folder),
    )


def sync_transcription_outcomes(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """What a synchronous run makes of the service's replies: transcripts and panels are written, every outcome is recorded."""
    out = new_run_dir(spark, "sync-outcomes")
    videos = tables.video_state(spark, folder)
    found = R.synchronous_outcomes(videos, tables.artifact_files(spark, folder), tables.speech_replies(spark, folder), layout.output_root)
    found = _written(spark, found, f"{out}/found")
    write_panels(spark, found.where(F.col("norm").isNotNull()).select("video_id", "norm"), out, f"{out}/files_root")
    ok = F.col("transcription_status") == "done"
    outcomes = found.select(
        "video_id", F.lit("transcription").alias("stage"), F.lit(out).alias("run_id"), F.current_timestamp().alias("started_at"), F.current_timestamp().alias("finished_at"),
        ok.alias("ok"), F.when(ok, result_file(layout.output_root, F.col("video_id"), TRANSCRIPT_FILE)).alias("output_path"),
        F.lit(None).cast("long").alias("frame_count"), F.lit(None).cast("string").alias("gcs_uri"), F.col("transcription_error").alias("error"),
    )
    merged = S.merge_stage_outcomes(videos, _written(spark, outcomes, f"{out}/outcomes"), "transcription")
    store.write_flagged_state(spark, out, merged, tables.stt_batches(spark, folder), store.read_metadata(spark, folder))
    done = F.col("norm").isNotNull()
    return found.select(
        "video_id", "transcription_status", "transcription_error", "transcription_attempts",
        F.when(done, TR.transcript_text(F.col("norm"))).alias("transcript_text"),
        F.when(done, F.size(TR.file_words(F.col("norm")))).cast("long").alias("n_words"),
        F.when(done, TR.sentence_count(F.col("norm"))).alias("n_sentences"),
    )


def rebuild_status_table(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rebuild a lost status table from the manifest, the output folders and result files.

    Writes a complete new state, the ids set aside, and the files of every video
    restored from a result.
    """
    out = new_run_dir(spark, "rebuild")
    rows = tables.manifest_rows(spark, folder)
    classified = M.classified_ids(rows, keep_blank=True)
    classified = _written(spark, classified, f"{out}/classified")
    results = R.results_by_name(TR.arrived_files(tables.stored_results(spark, folder), tables.new_results(spark, folder)))
    found = R.rebuilt_videos(M.seeds_from_classified(classified), tables.artifact_files(spark, folder), results, layout.output_root)
    found = _written(spark, found, f"{out}/found")
    write_panels(spark, found.where(F.col("norm").isNotNull()).select("video_id", "norm"), out, f"{out}/files_root")
    M.seed_quarantine(rows).write.mode("errorifexists").parquet(f"{out}/quarantine")
    metadata = store.metadata_row(M.summary_from_classified(classified), tables.table_path(folder, "manifest_rows"), F.current_timestamp())
    store.write_state(out, initial_state(found, F.current_timestamp()), store.empty_batches(spark), metadata)
    return found.select("video_id", "audio_status", "image_status", "frame_count", "transcription_status", "transcript_source", "result_uri")


def phrase_moments(spark: SparkSession, folder: str, phrases: list[str] | None = None, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Every moment where given phrases are spoken, with the frame that is on screen."""
    out = new_run_dir(spark, "phrases")
    results = results_at_hand(spark, folder).where(F.col("norm").isNotNull()).select("video_id", "norm")
    words = TR.word_panel(results, ["video_id"]).withColumn("bare", bare_word(F.col("text")))
    places = _written(spark, R.phrase_places(words, phrases or PHRASES, F.col("bare")), f"{out}/places")
    frames = R.source_frames(tables.artifact_files(spark, folder), layout.output_root)
    # Frames are three numbers apart, so the one on screen is among three numbers.
    at = F.floor(F.col("onset") * R.SOURCE_FRAME_RATE).cast("long")
    wanted = places.select("phrase", "video_id", "word_index", F.explode(F.array(at, at - 1, at - 2)).alias("frame_number"), "onset")
    shown = wanted.join(frames, ["video_id", "frame_number"]).where(F.col("onset") * R.SOURCE_FRAME_RATE < F.col("frame_number") + 3)
    shown = shown.groupBy("phrase", "video_id", "word_index").agg(F.max("frame_number").alias("frame_number"))
    return places.join(shown, ["phrase", "video_id", "word_index"], "left").select(
        "phrase", "video_id", "word_index", "onset", "offset", "frame_number"
    )


# The same results stated in SQL (DuckDB, tables registered as views under their names).
VIDEO_TIMELINE_SQL = f"""
WITH p AS (SELECT operation_name, min(polled_at) AS answered FROM (SELECT * FROM batch_operations UNION ALL SELECT * FROM new_polls) WHERE done GROUP BY 1),
e AS (SELECT video_id, created_at AS "at", 'added' AS event FROM video_state
      {" ".join(f"UNION SELECT video_id, {s}_started_at, '{s}_started' FROM video_state UNION SELECT video_id, {s}_finished_at, CASE WHEN {s}_status = 'failed' THEN '{s}_failed' ELSE '{s}_finished' END FROM video_state" for s in ("audio", "image", "transcription"))}
      UNION SELECT video_id, started_at, stage || '_started' FROM stage_outcomes
      UNION SELECT video_id, finished_at, stage || CASE WHEN ok = false THEN '_failed' ELSE '_finished' END FROM stage_outcomes
      UNION SELECT v.video_id, b.submitted_at, 'submitted' FROM video_state v JOIN stt_batches b ON b.batch_id = v.transcription_batch_id
      UNION SELECT v.video_id, p.answered, 'answered' FROM video_state v JOIN stt_batches b ON b.batch_id = v.transcription_batch_id JOIN p USING (operation_name)
      UNION SELECT {strip('video_id')}, analyzed_at, 'analysed:' || analysis FROM analyzed_ids),
k AS (SELECT * FROM e WHERE "at" IS NOT NULL AND video_id IN (SELECT video_id FROM video_state))
SELECT video_id, row_number() OVER w AS step, "at", event, (epoch_us("at") - lag(epoch_us("at")) OVER w) / 60e6 AS minutes_since
FROM k WINDOW w AS (PARTITION BY video_id ORDER BY "at", event)
"""

ANALYSIS_HANDOFF_SQL = f"""
WITH f AS (SELECT regexp_extract(path, '^{DEFAULT_LAYOUT.output_root}/([^/]+)/', 1) AS video_id, bool_or(path LIKE '%/audio_temp/audio_full.wav') AS audio,
                  count(*) FILTER (WHERE regexp_matches(path, '/image_temp/image_split-[^/]*[.]png$')) AS n_frames FROM artifact_files GROUP BY 1),
ready AS (SELECT v.video_id, f.n_frames, v.transcript_path FROM video_state v JOIN f USING (video_id) JOIN artifact_files t ON t.path = v.transcript_path
          WHERE audio_status = 'done' AND image_status = 'done' AND transcription_status = 'done' AND f.audio AND f.n_frames > 0
            AND NOT (t.size_bytes = 0 OR (t.size_bytes <= 256 AND {strip("coalesce(t.text_head, '')")} = '')))
SELECT a.analysis, r.video_id, '{DEFAULT_LAYOUT.output_root}/' || r.video_id || '/audio_temp/audio_full.wav' AS audio_path,
       '{DEFAULT_LAYOUT.output_root}/' || r.video_id || '/image_temp' AS image_dir, r.n_frames, r.transcript_path
FROM (SELECT DISTINCT analysis FROM analyzed_ids) a CROSS JOIN ready r
WHERE NOT EXISTS (SELECT 1 FROM analyzed_ids s WHERE s.analysis = a.analysis AND {strip('s.video_id')} = r.video_id)
"""
