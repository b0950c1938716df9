"""Batch jobs: submission bookkeeping and collecting polled recognition results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framepress.operators import batches as B
from framepress.operators import operations as O
from framepress.operators import transcripts as TR
from framepress.operators.status import merge_stage_outcomes
from framepress.plans.settings import DEFAULT_LAYOUT, Layout
from framepress.schemas import STAGES
from framepress.session import new_run_dir
from framepress.sources import export
from framepress.sources import state_store as store
from framepress.sources import tables


def latest_operation_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each operation's latest polled state despite repeated, duplicated and late polls."""
    return O.latest_operation_state(tables.batch_operations(spark, folder))


def transcript_source(spark: SparkSession, folder: str) -> DataFrame:
    """For each file result of finished operations, which transcript source it provides."""
    return O.transcript_sources(tables.batch_operations(spark, folder))


def error_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct operation or file error with the text it records."""
    return O.error_messages(tables.batch_operations(spark, folder))


def batch_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Each URI listed in a batch matched to the videos recording that batch and URI."""
    return B.batch_membership(tables.stt_batches(spark, folder), tables.video_state(spark, folder)).drop("video_status")


def reconcile_results(spark: SparkSession, folder: str) -> DataFrame:
    """Members of finished, error-free operations classed skipped, missing result, file error, missing transcript or done."""
    return B.reconcile_results(
        tables.stt_batches(spark, folder), tables.batch_operations(spark, folder), tables.video_state(spark, folder)
    )


def batch_failure_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Videos of failed operations, not already done, with the error they receive."""
    return B.batch_failure_cascade(
        tables.stt_batches(spark, folder), tables.batch_operations(spark, folder), tables.video_state(spark, folder)
    )


def batch_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Successful uploads packed in id order into batches of up to five."""
    return B.batch_packing(B.latest_uploads(tables.stage_outcomes(spark, folder))).drop("finished_at")


def oldest_submitted_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 oldest submitted batches, which one poll pass checks."""
    return B.oldest_submitted(tables.stt_batches(spark, folder)).select(
        "batch_id", "operation_name", "submitted_at", F.size("gcs_uris").cast("int").alias("n_uris")
    )


def poll_loop_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """The pass in which each submitted batch settles when the ten oldest are polled repeatedly."""
    return B.poll_loop_schedule(
        tables.stt_batches(spark, folder), tables.batch_operations(spark, folder), tables.video_state(spark, folder)
    )


def poll_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of one poll pass over the 50 oldest submitted batches."""
    return B.poll_summary(
        tables.stt_batches(spark, folder), tables.batch_operations(spark, folder), tables.video_state(spark, folder)
    )


def submission_summary(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Counters of one submission run: selected, uploaded, failed, batches sent."""
    return B.submission_summary(tables.video_state(spark, folder), tables.stage_outcomes(spark, folder), layout.output_root)


def merge_submissions(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Record an upload run: fail failed uploads, pack the rest into new submitted batches.

    Videos and the extended batch table are written together under one new run folder.
    """
    videos = tables.video_state(spark, folder)
    batches = tables.stt_batches(spark, folder)
    outcomes = tables.stage_outcomes(spark, folder)
    run_key = F.lit(folder)
    new_videos, new_batches = B.merge_submissions(videos, outcomes, layout.output_root, run_key)
    out = new_run_dir(spark, "submit")
    written = store.write_flagged_state(spark, out, new_videos, store.conform_batches(batches).unionByName(new_batches), store.read_metadata(spark, folder))
    return written.select(
        "video_id", "transcription_status", "transcription_attempts", "gcs_uri", "transcription_error", "transcription_batch_id"
    )


def done_member_files(members: DataFrame, polls: DataFrame, stored: DataFrame) -> DataFrame:
    """Normalised recognition per video for members classed done: inline results from the
    operation, stored results from the result files. Polls and result files that no done
    member needs are dropped before anything is grouped. ``batch_id`` and ``member_index`` say
    which member a result answers."""
    keys = ["video_id", "batch_id", "member_index"]
    done = members.where(F.col("outcome") == "done").select(*keys, "operation_name", "gcs_uri", "source", "result_uri")
    by_inline = done.where(F.col("source").isin("inline", "legacy_inline"))
    needed = polls.join(by_inline.select("operation_name"), "operation_name", "left_semi")
    inline = O.inline_results(O.file_entries(O.latest_snapshots(needed))).withColumnRenamed("audio_uri", "gcs_uri")
    from_inline = by_inline.join(inline, ["operation_name", "gcs_uri"]).select(*keys, "norm")
    by_file = done.where(F.col("source").isin("stored", "legacy_stored"))
    files = TR.normalized_files(stored.join(by_file.select("result_uri"), "result_uri", "left_semi")).select("result_uri", "norm")
    return from_inline.unionByName(by_file.join(files, "result_uri").select(*keys, "norm"))


def once_per_video(files: DataFrame) -> DataFrame:
    """A video answered more than once keeps the result of its first batch and member."""
    return files.groupBy("video_id").agg(F.min_by("norm", F.struct("batch_id", "member_index")).alias("norm"))


def write_panels(spark: SparkSession, files: DataFrame, out_dir: str, export_root: str | None) -> None:
    """Word, sentence and transcript tables of normalised recognition (``video_id``, ``norm``), one row per
    video, under ``out_dir``, and each video's three files under ``export_root`` if given."""
    files.write.mode("errorifexists").parquet(f"{out_dir}/files")
    files = spark.read.parquet(f"{out_dir}/files")
    TR.word_panel(files, ["video_id"]).write.mode("errorifexists").parquet(f"{out_dir}/word_panel")
    words = spark.read.parquet(f"{out_dir}/word_panel")
    TR.sentence_rows(TR.file_sentences(files, ["video_id"]), ["video_id"]).write.mode("errorifexists").parquet(f"{out_dir}/sentence_panel")
    TR.transcripts(files, ["video_id"]).write.mode("errorifexists").parquet(f"{out_dir}/transcripts")
    if export_root is not None:
        bundles = export.export_bundles(
            spark.read.parquet(f"{out_dir}/transcripts"), words, spark.read.parquet(f"{out_dir}/sentence_panel")
        )
        export.export_transcripts(bundles, export_root).write.mode("errorifexists").parquet(f"{out_dir}/exported")


def write_transcripts(
    spark: SparkSession, members: DataFrame, polls: DataFrame, stored: DataFrame, out_dir: str, export_root: str | None
) -> None:
    """Word, sentence and transcript tables of done members under ``out_dir``, and their three files
    under ``export_root`` if given. Done members whose stored result file has not arrived are listed
    in ``missing_downloads``, which ``finish_downloads`` completes."""
    late = members.where((F.col("outcome") == "done") & F.col("source").isin("stored", "legacy_stored")).join(
        stored.select("result_uri"), "result_uri", "left_anti"
    )
    late.select("batch_id", "member_index", "video_id", "operation_name", "gcs_uri", "outcome", "source", "result_uri").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/missing_downloads")
    write_panels(spark, once_per_video(done_member_files(members, polls, stored)), out_dir, export_root)


def finish_downloads(
    spark: SparkSession, earlier_dir: str, polls: DataFrame, stored: DataFrame, out_dir: str, export_root: str | None = None
) -> DataFrame:
    """Transcripts of members whose result file had not arrived when ``earlier_dir`` was written.

    ``earlier_dir`` is the folder of a collection pass or of an earlier call. Writes the
    same transcript tables and files as a pass, and returns the members that still wait.
    """
    waiting = spark.read.parquet(f"{earlier_dir}/missing_downloads")
    write_transcripts(spark, waiting, polls, stored, out_dir, export_root)
    return spark.read.parquet(f"{out_dir}/missing_downloads")


def collect_tables(
    spark: SparkSession,
    batches: DataFrame,
    polls: DataFrame,
    videos: DataFrame,
    stored: DataFrame,
    out_dir: str,
    run_time: Column,
    layout: Layout = DEFAULT_LAYOUT,
    export_files: bool = True,
    export_root: str | None = None,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """One collection pass over every submitted batch.

    Writes, under ``out_dir``: the classified members, the word, sentence and
    transcript tables of done members, the done members whose stored result
    file is missing (``missing_downloads``), the pass counters, and the new videos
    and batches (together with ``metadata``, as one state); exports each done video's three
    files under ``export_root`` (the layout's output root unless given).
    Every stage is written before the next reads it, so a lost executor only
    recomputes from the last written table. Returns the members as written.
    """
    B.submitted_members(batches, polls, videos).write.mode("errorifexists").parquet(f"{out_dir}/members")
    members = spark.read.parquet(f"{out_dir}/members")
    write_transcripts(spark, members, polls, stored, out_dir, (export_root or layout.output_root) if export_files else None)

    cascade = B.batch_failure_cascade(batches, polls, videos)
    B.pass_counters(members, cascade).write.mode("errorifexists").parquet(f"{out_dir}/poll_counters")
    events = B.poll_events(members, cascade)
    store.write_flagged_state(
        spark, out_dir, B.merge_poll_videos(videos, events, layout.output_root, run_time),
        B.merge_poll_batches(batches, members, run_time), metadata,
    )
    return members


def collect_results(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    run_time: Column,
    layout: Layout = DEFAULT_LAYOUT,
    export_files: bool = True,
    export_root: str | None = None,
) -> DataFrame:
    """``collect_tables`` over a collection folder's tables."""
    return collect_tables(
        spark,
        tables.stt_batches(spark, folder),
        tables.batch_operations(spark, folder),
        tables.video_state(spark, folder),
        tables.stored_results(spark, folder),
        out_dir,
        run_time,
        layout,
        export_files,
        export_root,
        store.read_metadata(spark, folder),
    )


def transcript_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the transcript text and both panels of every video with a finished recognition result.

    Members of batches in any status whose operation finished are matched to
    exactly one video; their inline or stored results become word, sentence
    and transcript tables, and each video's three files are written under a
    fresh output root in the shared work folder. Returns one row per video
    with its counts and the file names relative to that root.
    """
    out = new_run_dir(spark, "export")
    members = B.submitted_members(
        tables.stt_batches(spark, folder),
        tables.batch_operations(spark, folder),
        tables.video_state(spark, folder),
        statuses=("submitted", "done", "failed"),
    )
    ready = members.where(F.col("outcome").isin("done", "skipped") & F.col("video_id").isNotNull())
    ready = ready.withColumn("outcome", F.lit("done"))
    files = once_per_video(done_member_files(ready, tables.batch_operations(spark, folder), tables.stored_results(spark, folder)))
    root = f"{out}/files_root"
    write_panels(spark, files, out, root)
    words, sentences = (spark.read.parquet(f"{out}/{t}") for t in ("word_panel", "sentence_panel"))
    done = spark.read.parquet(f"{out}/exported")
    counts = words.groupBy("video_id").agg(F.count(F.lit(1)).alias("n_words"))
    n_sent = sentences.groupBy("video_id").agg(F.count(F.lit(1)).alias("n_sentences"))
    rel = len(root) + 2
    return done.join(counts, "video_id", "left").join(n_sent, "video_id", "left").select(
        "video_id",
        F.substring("transcript_path", rel, 1 << 20).alias("transcript_file"),
        F.substring("text_panel_path", rel, 1 << 20).alias("text_panel_file"),
        F.substring("sentence_panel_path", rel, 1 << 20).alias("sentence_panel_file"),
        F.coalesce(F.col("n_words"), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(F.col("n_sentences"), F.lit(0)).cast("long").alias("n_sentences"),
        "error",
    )


def collect_batch_results(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One collection pass; the per-video files are exported into the run folder, while the
    status table records the layout's paths, as a deployment writing at the output root would."""
    out = new_run_dir(spark, "collect")
    members = collect_results(spark, folder, out, F.current_timestamp(), layout, export_root=f"{out}/files_root")
    return members.select("batch_id", "member_index", "gcs_uri", "video_id", "outcome", "new_batch_status")


def merge_poll_outcomes(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One collection pass; returns every video's transcription columns after it and whether it changed."""
    out = new_run_dir(spark, "poll")
    collect_results(spark, folder, out, F.current_timestamp(), layout, export_root=f"{out}/files_root")
    return store.read_flagged_videos(spark, out).select(
        "video_id", "transcription_status", "transcript_path", "text_panel_path", "sentence_panel_path",
        "transcription_error", "changed",
    )


def collect_transcript_tables(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The word, sentence and transcript tables that one collection pass over all polls writes, as one table.

    ``position`` counts from 1 per video and ``panel``. Members whose stored file has
    not arrived have no rows; the pass lists them for a later one.
    """
    out = new_run_dir(spark, "collect")
    collect_tables(
        spark, tables.stt_batches(spark, folder), tables.all_polls(spark, folder), tables.video_state(spark, folder),
        TR.arrived_files(tables.stored_results(spark, folder), tables.new_results(spark, folder)),
        out, F.current_timestamp(), layout, export_root=f"{out}/files_root", metadata=store.read_metadata(spark, folder),
    )
    time = ["onset", "offset", "duration"]
    words = spark.read.parquet(f"{out}/word_panel").select("video_id", F.lit("word").alias("panel"), F.col("word_index").alias("position"), "text", *time, "sentence_end")
    sentences = spark.read.parquet(f"{out}/sentence_panel").select("video_id", F.lit("sentence").alias("panel"), F.col("sentence_id").alias("position"), "text", *time)
    texts = spark.read.parquet(f"{out}/transcripts").select("video_id", F.lit("transcript").alias("panel"), F.lit(1).cast("long").alias("position"), F.col("transcript_text").alias("text"))
    return words.unionByName(sentences, allowMissingColumns=True).unionByName(texts, allowMissingColumns=True)


def advance_state(
    spark: SparkSession,
    state_dir: str,
    outcomes: DataFrame,
    polls: DataFrame,
    files: DataFrame,
    out_dir: str,
    run_time: Column,
    layout: Layout = DEFAULT_LAYOUT,
    export_root: str | None = None,
) -> DataFrame:
    """Apply a day's work to the state in ``state_dir`` and write one complete new state into ``out_dir``.

    Worker outcomes of all stages come first, then submissions, then what polls and
    result files say of submitted batches. A batch with a result file that has not
    arrived stays submitted, with the reason in its ``error``, and its videos stay as they
    are. The transcript tables and files of done members are written too. An unfinished
    state is refused, and the new one is complete once its batch table is there. Returns the new videos.
    """
    videos, batches = store.read_state(spark, state_dir)
    for stage in STAGES:
        videos = merge_stage_outcomes(videos, outcomes, stage).drop("changed")
    videos.write.mode("errorifexists").parquet(f"{out_dir}/after_stages")
    run_key = F.lit(f"{state_dir}\n{out_dir}")
    videos, added = B.merge_submissions(spark.read.parquet(f"{out_dir}/after_stages"), outcomes, layout.output_root, run_key)
    videos.drop("changed").write.mode("errorifexists").parquet(f"{out_dir}/after_submissions")
    videos = spark.read.parquet(f"{out_dir}/after_submissions")
    batches = batches.unionByName(added)

    B.hold_for_files(B.submitted_members(batches, polls, videos), files).write.mode("errorifexists").parquet(f"{out_dir}/members")
    members = spark.read.parquet(f"{out_dir}/members")
    write_transcripts(spark, members, polls, files, out_dir, export_root or layout.output_root)
    events = B.poll_events(members, B.batch_failure_cascade(batches, polls, videos))
    merged = B.merge_poll_videos(videos, events, layout.output_root, run_time)
    store.write_state(out_dir, merged, B.merge_poll_batches(batches, members, run_time), store.read_metadata(spark, state_dir))
    return store.read_state(spark, out_dir)[0]


def run_status_round(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The status table after one working day: all outcomes, submissions and collected results applied at once."""
    start, out = new_run_dir(spark, "round-start"), new_run_dir(spark, "round")
    store.write_state(start, tables.video_state(spark, folder), tables.stt_batches(spark, folder), store.read_metadata(spark, folder))
    files = TR.arrived_files(tables.stored_results(spark, folder), tables.new_results(spark, folder))
    videos = advance_state(
        spark, start, tables.stage_outcomes(spark, folder), tables.all_polls(spark, folder), files, out,
        F.current_timestamp(), layout, f"{out}/files_root",
    )
    return videos.select(
        "video_id", *[f"{s}_status" for s in STAGES], *[f"{s}_attempts" for s in STAGES],
        "frame_count", "gcs_uri", "transcript_path", "transcription_error",
    )


# The same results stated in SQL (DuckDB, tables registered as views under their names).
_LATEST = """
polls AS (SELECT DISTINCT * FROM batch_operations),
ranked AS (SELECT *, row_number() OVER (PARTITION BY operation_name ORDER BY polled_at DESC, coalesce(done, false) DESC) AS rn,
                  count(*) OVER (PARTITION BY operation_name) AS n_polls FROM polls),
latest AS (SELECT *, CASE WHEN NOT coalesce(done, false) THEN 'pending'
                          WHEN error.code IS NOT NULL AND error.code <> 0 THEN 'failed' ELSE 'done' END AS state
           FROM ranked WHERE rn = 1)
"""

LATEST_OPERATION_STATE_SQL = f"""
WITH {_LATEST}
SELECT operation_name, polled_at, state, error.code AS error_code,
       CASE WHEN state = 'failed' THEN CASE WHEN error.message IS NOT NULL AND error.message <> '' THEN error.message
            ELSE 'Google operation failed with code ' || CAST(error.code AS VARCHAR) || '.' END END AS error_message,
       n_polls, CAST(coalesce(len(file_results), 0) AS BIGINT) AS n_entries
FROM latest
"""

TRANSCRIPT_SOURCE_SQL = f"""
WITH {_LATEST},
e AS (SELECT operation_name, unnest(file_results) AS f FROM latest WHERE state = 'done'),
s AS (SELECT operation_name, f.audio_uri AS audio_uri,
             CASE WHEN coalesce(len(f.inline_result.results), 0) > 0 THEN 'inline'
                  WHEN coalesce(len(f.transcript.results), 0) > 0 THEN 'legacy_inline'
                  WHEN coalesce(f.cloud_storage_uri, '') <> '' THEN 'stored'
                  WHEN coalesce(f.uri, '') <> '' THEN 'legacy_stored' ELSE 'none' END AS source, f
      FROM e)
SELECT operation_name, audio_uri, source,
       CASE WHEN source = 'stored' THEN f.cloud_storage_uri WHEN source = 'legacy_stored' THEN f.uri END AS result_uri
FROM s
"""

ERROR_MESSAGES_SQL = """
WITH e AS (SELECT error AS e FROM batch_operations WHERE error IS NOT NULL
           UNION ALL SELECT f.error FROM (SELECT unnest(file_results) AS f FROM batch_operations) WHERE f.error IS NOT NULL),
p AS (SELECT DISTINCT e.code AS code, e.message AS message FROM e)
SELECT code, message,
       CASE WHEN code IS NOT NULL AND code <> 0 THEN
            CASE WHEN message IS NOT NULL AND message <> '' THEN message
                 ELSE 'Google operation failed with code ' || CAST(code AS VARCHAR) || '.' END END AS text
FROM p
"""

BATCH_MEMBERSHIP_SQL = """
WITH m AS (SELECT batch_id, CAST(unnest(generate_series(1, len(gcs_uris))) AS INTEGER) AS member_index, unnest(gcs_uris) AS gcs_uri
           FROM stt_batches WHERE len(gcs_uris) > 0)
SELECT m.batch_id, m.member_index, m.gcs_uri, count(v.video_id) AS n_matches,
       CASE WHEN count(v.video_id) = 1 THEN min(v.video_id) END AS video_id
FROM m LEFT JOIN video_state v ON v.transcription_batch_id = m.batch_id AND v.gcs_uri = m.gcs_uri
GROUP BY m.batch_id, m.member_index, m.gcs_uri
"""

BATCH_FAILURE_CASCADE_SQL = f"""
WITH {_LATEST}
SELECT v.video_id, b.batch_id,
       CASE WHEN l.error.message IS NOT NULL AND l.error.message <> '' THEN l.error.message
            ELSE 'Google operation failed with code ' || CAST(l.error.code AS VARCHAR) || '.' END AS error
FROM stt_batches b JOIN latest l USING (operation_name) JOIN video_state v ON v.transcription_batch_id = b.batch_id
WHERE b.status = 'submitted' AND l.state = 'failed' AND v.transcription_status <> 'done'
"""

OLDEST_SUBMITTED_BATCHES_SQL = """
SELECT batch_id, operation_name, submitted_at, CAST(len(gcs_uris) AS INTEGER) AS n_uris FROM stt_batches
WHERE status = 'submitted' ORDER BY submitted_at, batch_id LIMIT 50
"""

BATCH_PACKING_SQL = """
WITH u AS (SELECT DISTINCT * FROM stage_outcomes WHERE stage = 'upload'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY started_at DESC,
                       CASE WHEN ok THEN 2 WHEN NOT ok THEN 1 ELSE 0 END DESC, coalesce(gcs_uri, '') DESC) AS rn FROM u) WHERE rn = 1),
g AS (SELECT video_id, gcs_uri, row_number() OVER (ORDER BY video_id) AS r FROM l WHERE ok AND gcs_uri IS NOT NULL AND gcs_uri <> '')
SELECT video_id, gcs_uri, CAST((r - 1) // 5 + 1 AS BIGINT) AS batch_seq, CAST((r - 1) % 5 + 1 AS INTEGER) AS position FROM g
"""

_ERROR_TEXT = """CASE WHEN {e}.code IS NOT NULL AND {e}.code <> 0 THEN
  CASE WHEN {e}.message IS NOT NULL AND {e}.message <> '' THEN {e}.message
       ELSE 'Google operation failed with code ' || CAST({e}.code AS VARCHAR) || '.' END END"""


def _members_sql(batch_filter: str) -> str:
    """CTEs classifying every member of the batches chosen by ``batch_filter`` (a WHERE clause on stt_batches)."""
    return f"""{_LATEST},
members AS (
  SELECT batch_id, operation_name, CAST(unnest(generate_series(1, len(gcs_uris))) AS INTEGER) AS member_index,
         unnest(gcs_uris) AS gcs_uri
  FROM stt_batches WHERE {batch_filter} AND len(gcs_uris) > 0),
matched AS (
  SELECT m.batch_id, m.operation_name, m.member_index, m.gcs_uri, count(v.video_id) AS n_matches,
         CASE WHEN count(v.video_id) = 1 THEN min(v.video_id) END AS video_id,
         CASE WHEN count(v.video_id) = 1 THEN min(v.transcription_status) END AS video_status
  FROM members m LEFT JOIN video_state v ON v.transcription_batch_id = m.batch_id AND v.gcs_uri = m.gcs_uri
  GROUP BY m.batch_id, m.operation_name, m.member_index, m.gcs_uri),
flagged AS (SELECT *, bool_or(n_matches <> 1) OVER (PARTITION BY batch_id) AS batch_bad FROM matched),
entries AS (
  SELECT operation_name, f.audio_uri AS audio_uri, f FROM (
    SELECT operation_name, f, row_number() OVER (PARTITION BY operation_name, f.audio_uri ORDER BY pos) AS rn
    FROM (SELECT operation_name, unnest(file_results) AS f, unnest(generate_series(1, len(file_results))) AS pos
          FROM latest WHERE state = 'done' AND len(file_results) > 0))
  WHERE rn = 1),
classified AS (
  SELECT x.*, coalesce(l.state, 'pending') AS state, l.error AS op_error, e.f AS f,
         CASE WHEN coalesce(len(e.f.inline_result.results), 0) > 0 THEN 'inline'
              WHEN coalesce(len(e.f.transcript.results), 0) > 0 THEN 'legacy_inline'
              WHEN coalesce(e.f.cloud_storage_uri, '') <> '' THEN 'stored'
              WHEN coalesce(e.f.uri, '') <> '' THEN 'legacy_stored' ELSE 'none' END AS source
  FROM flagged x LEFT JOIN latest l ON l.operation_name = x.operation_name
  LEFT JOIN entries e ON e.operation_name = x.operation_name AND e.audio_uri = x.gcs_uri),
outcomes AS (
  SELECT *,
    CASE WHEN state = 'pending' THEN 'pending' WHEN state = 'failed' THEN 'operation_failed'
         WHEN batch_bad THEN 'membership_error' WHEN video_status = 'done' THEN 'skipped'
         WHEN f IS NULL THEN 'missing_result' WHEN f.error.code IS NOT NULL AND f.error.code <> 0 THEN 'file_error'
         WHEN source = 'none' THEN 'missing_transcript' ELSE 'done' END AS outcome,
    CASE WHEN state = 'failed' THEN 'failed' WHEN state = 'done' AND NOT batch_bad THEN 'done' ELSE 'submitted' END
      AS new_batch_status
  FROM classified),
described AS (
  SELECT *,
    CASE outcome WHEN 'operation_failed' THEN {_ERROR_TEXT.format(e="op_error")}
                 WHEN 'membership_error' THEN 'Batch ' || batch_id || ' lists ' || coalesce(gcs_uri, 'null') || ' matching '
                                              || CAST(n_matches AS VARCHAR) || ' videos; expected exactly one.'
                 WHEN 'missing_result' THEN 'Google response missing result for ' || gcs_uri || '.'
                 WHEN 'file_error' THEN {_ERROR_TEXT.format(e="f.error")}
                 WHEN 'missing_transcript' THEN 'Google response missing transcript for ' || gcs_uri || '.' END AS error
  FROM outcomes)"""


RECONCILE_RESULTS_SQL = f"""
WITH {_members_sql("status = 'submitted'")}
SELECT batch_id, member_index, gcs_uri, video_id, outcome, error FROM described WHERE state = 'done'
"""

COLLECT_BATCH_RESULTS_SQL = f"""
WITH {_members_sql("status = 'submitted'")}
SELECT batch_id, member_index, gcs_uri, video_id, outcome, new_batch_status FROM described
"""

MERGE_POLL_OUTCOMES_SQL = f"""
WITH {_members_sql("status = 'submitted'")},
rec AS (
  SELECT video_id, outcome, error FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY member_index) AS rn FROM described
    WHERE video_id IS NOT NULL AND outcome IN ('done', 'missing_result', 'file_error', 'missing_transcript'))
  WHERE rn = 1),
cascade AS (
  SELECT v.video_id, 'failed' AS outcome, {_ERROR_TEXT.format(e="l.error")} AS error
  FROM stt_batches b JOIN latest l USING (operation_name) JOIN video_state v ON v.transcription_batch_id = b.batch_id
  WHERE b.status = 'submitted' AND l.state = 'failed' AND v.transcription_status <> 'done'),
ev AS (
  SELECT video_id, outcome, error FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY CASE WHEN outcome = 'failed' THEN 1 ELSE 0 END) AS rn
    FROM (SELECT * FROM rec UNION ALL SELECT * FROM cascade))
  WHERE rn = 1),
m AS (SELECT v.*, ev.outcome, ev.error AS ev_error, ev.video_id IS NOT NULL AND v.transcription_status <> 'done' AS changed
      FROM video_state v LEFT JOIN ev USING (video_id))
SELECT video_id,
  CASE WHEN NOT changed THEN transcription_status WHEN outcome = 'done' THEN 'done' ELSE 'failed' END AS transcription_status,
  CASE WHEN changed AND outcome = 'done' THEN '{DEFAULT_LAYOUT.output_root}/' || video_id || '/result_temp/script_google.txt'
       ELSE transcript_path END AS transcript_path,
  CASE WHEN changed AND outcome = 'done' THEN '{DEFAULT_LAYOUT.output_root}/' || video_id || '/result_temp/text_panel_google.csv'
       ELSE text_panel_path END AS text_panel_path,
  CASE WHEN changed AND outcome = 'done' THEN '{DEFAULT_LAYOUT.output_root}/' || video_id || '/result_temp/google_sentence_panel.csv'
       ELSE sentence_panel_path END AS sentence_panel_path,
  CASE WHEN NOT changed THEN transcription_error WHEN outcome = 'done' THEN NULL ELSE ev_error END AS transcription_error,
  changed
FROM m
"""

POLL_SUMMARY_SQL = f"""
WITH checked AS (SELECT batch_id FROM stt_batches WHERE status = 'submitted' ORDER BY submitted_at, batch_id LIMIT 50),
{_members_sql("batch_id IN (SELECT batch_id FROM checked)")},
per_batch AS (
  SELECT batch_id, min(state) AS state, min(new_batch_status) AS new_status,
         count(*) FILTER (WHERE outcome = 'done') AS done_videos,
         count(*) FILTER (WHERE outcome IN ('missing_result', 'file_error', 'missing_transcript')) AS failed_videos
  FROM described GROUP BY batch_id),
cascade AS (
  SELECT b.batch_id, count(*) AS n FROM stt_batches b JOIN latest l USING (operation_name)
  JOIN video_state v ON v.transcription_batch_id = b.batch_id
  WHERE b.batch_id IN (SELECT batch_id FROM checked) AND l.state = 'failed' AND v.transcription_status <> 'done'
  GROUP BY b.batch_id),
c AS (
  SELECT count(*) AS checked,
         count(*) FILTER (WHERE coalesce(p.state, 'pending') = 'pending') AS pending,
         count(*) FILTER (WHERE p.new_status = 'done') AS done_batches,
         count(*) FILTER (WHERE p.state = 'failed') AS failed_batches,
         count(*) FILTER (WHERE p.state = 'done' AND p.new_status = 'submitted') AS errored_batches,
         coalesce(sum(p.done_videos), 0) AS done_videos,
         coalesce(sum(p.failed_videos), 0) + coalesce(sum(cascade.n), 0) AS failed_videos
  FROM checked LEFT JOIN per_batch p USING (batch_id) LEFT JOIN cascade USING (batch_id))
SELECT CAST(checked AS BIGINT) AS checked, CAST(pending AS BIGINT) AS pending, CAST(done_batches AS BIGINT) AS done_batches,
       CAST(failed_batches AS BIGINT) AS failed_batches, CAST(errored_batches AS BIGINT) AS errored_batches,
       CAST(done_videos AS BIGINT) AS done_videos, CAST(failed_videos AS BIGINT) AS failed_videos,
       CAST((SELECT count(*) FROM stt_batches WHERE status = 'submitted') - done_batches - failed_batches AS BIGINT) AS still_submitted
FROM c
"""

INLINE_WORD_PANEL_SQL = f"""
WITH {_LATEST},
e AS (SELECT operation_name, f FROM (
        SELECT operation_name, f, row_number() OVER (PARTITION BY operation_name, f.audio_uri ORDER BY pos) AS rn
        FROM (SELECT operation_name, unnest(file_results) AS f, unnest(generate_series(1, len(file_results))) AS pos
              FROM latest WHERE state = 'done' AND len(file_results) > 0))
      WHERE rn = 1),
r AS (SELECT operation_name, f.audio_uri AS audio_uri,
             CASE WHEN coalesce(len(f.inline_result.results), 0) > 0 THEN f.inline_result.results
                  WHEN coalesce(len(f.transcript.results), 0) > 0 THEN f.transcript.results END AS results
      FROM e),
w AS (SELECT operation_name, audio_uri,
             flatten(list_transform(list_filter(results, lambda x: x.alternatives[1].words IS NOT NULL),
                                    lambda x: x.alternatives[1].words)) AS ws
      FROM r WHERE results IS NOT NULL),
u AS (SELECT operation_name, audio_uri, unnest(generate_series(1, len(ws))) AS word_index, unnest(ws) AS w
      FROM w WHERE len(ws) > 0)
SELECT operation_name, audio_uri, CAST(word_index AS BIGINT) AS word_index, w.word AS text,
       coalesce(w.start_offset.seconds, 0) + coalesce(w.start_offset.nanos, 0) / 1e9 AS onset,
       coalesce(w.end_offset.seconds, 0) + coalesce(w.end_offset.nanos, 0) / 1e9 AS "offset",
       (coalesce(w.end_offset.seconds, 0) + coalesce(w.end_offset.nanos, 0) / 1e9)
         - (coalesce(w.start_offset.seconds, 0) + coalesce(w.start_offset.nanos, 0) / 1e9) AS duration,
       coalesce(right(w.word, 1) IN (',', '.', '!', '?'), false) AS sentence_end
FROM u
"""

SUBMISSION_SUMMARY_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM stage_outcomes WHERE stage = 'upload'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY started_at DESC,
                       CASE WHEN ok THEN 2 WHEN NOT ok THEN 1 ELSE 0 END DESC, coalesce(gcs_uri, '') DESC) AS rn FROM u) WHERE rn = 1),
c AS (SELECT video_id FROM video_state WHERE audio_status = 'done' AND duration_minutes < 20
      AND transcription_status IN ('queued', 'failed')),
s AS (SELECT l.*, l.video_id IN (SELECT video_id FROM c) AS cand FROM l)
SELECT count(*) FILTER (WHERE cand) AS selected,
       count(*) FILTER (WHERE cand AND ok AND gcs_uri IS NOT NULL AND gcs_uri <> '') AS uploaded,
       count(*) FILTER (WHERE cand AND NOT ok) AS upload_failed,
       CAST(ceil(count(*) FILTER (WHERE ok AND gcs_uri IS NOT NULL AND gcs_uri <> '') / 5.0) AS BIGINT) AS batches_submitted,
       CAST(0 AS BIGINT) AS rejected_batch_videos,
       count(*) FILTER (WHERE cand AND NOT ok) AS failed_total
FROM s
"""
