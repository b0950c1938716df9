"""Stage runs: select videos, apply the resume rules, do the media or service work, merge the outcomes.

Each run takes the current status table, a listing of the output root (see
``framepress.sources.artifacts.scan_output_root``), the codec or service
callables and a run id, and writes its outcomes and the new status table, with the
``metadata`` row of the state before, into ``out_dir``. Side effects (files, uploads, requests) are materialised once,
written to Parquet, and only then read by later steps, so a recomputed
lineage never repeats them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framepress.functions.errors import is_quota_error
from framepress.functions.paths import AUDIO_DIR, AUDIO_FILE, IMAGE_DIR, TRANSCRIPT_FILE, result_file, work_dir
from framepress.operators import batches as B
from framepress.operators import media as MD
from framepress.operators import services as SV
from framepress.operators import status as S
from framepress.operators import transcripts as TR
from framepress.plans.batch_jobs import collect_tables
from framepress.plans.settings import DEFAULT_LAYOUT, Layout
from framepress.schemas import BATCH_COLUMNS, STAGE_OUTCOMES
from framepress.sources import export
from framepress.sources import state_store as store

OUTCOME_COLUMNS = [f.name for f in STAGE_OUTCOMES.fields]
TRANSCRIPT_PATHS = ["transcript_path", "text_panel_path", "sentence_panel_path"]


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _outcomes(df: DataFrame, stage: str, run_id: Column, run_time: Column) -> DataFrame:
    cols = {
        "stage": F.lit(stage),
        "run_id": run_id,
        "started_at": run_time,
        "finished_at": F.current_timestamp(),
    }
    have = set(df.columns)
    return df.select(
        *[
            (cols[c] if c in cols and c not in have else F.col(c) if c in have else F.lit(None).cast(f.dataType)).alias(c)
            for c, f in zip(OUTCOME_COLUMNS, STAGE_OUTCOMES.fields)
        ]
    )


def _selected(
    spark: SparkSession,
    videos: DataFrame,
    listing: DataFrame,
    stage: str,
    root: str,
    retry_failed: bool,
    limit: int | None,
    out_dir: str,
) -> DataFrame:
    """The chosen videos with their action, written before any work starts.

    The listing describes the output root as it is now; evaluated later it
    would already see this run's own files.
    """
    cands = S.stage_candidates(videos, stage, retry_failed, limit).select("video_id")
    chosen = videos.join(cands, "video_id", "left_semi")
    progress = S.video_progress(chosen, listing, root).select(
        "video_id", F.col(f"{stage}_action").alias("action"), "n_frames"
    )
    return _materialize(spark, progress, f"{out_dir}/selected")


def _finish(spark: SparkSession, videos: DataFrame, batches: DataFrame, outcomes: DataFrame, stage: str, out_dir: str, metadata: DataFrame | None) -> DataFrame:
    written = _materialize(spark, outcomes, f"{out_dir}/outcomes")
    store.write_flagged_state(spark, out_dir, S.merge_stage_outcomes(videos, written, stage), batches, metadata)
    return written


def audio_stage_run(
    spark: SparkSession,
    videos: DataFrame,
    batches: DataFrame,
    listing: DataFrame,
    out_dir: str,
    run_id: str,
    run_time: Column,
    decoder: MD.AudioDecoder = MD.ffmpeg_audio,
    layout: Layout = DEFAULT_LAYOUT,
    retry_failed: bool = True,
    limit: int | None = None,
    partitions: int | None = None,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Extract audio (and stereo channels) for queued videos; adopt files already there.

    Adopted files become done without an attempt; extracted ones count one.
    Returns the outcomes written.
    """
    root = layout.output_root
    actions = _selected(spark, videos, listing, "audio", root, retry_failed, limit, out_dir)
    adopt = actions.where(F.col("action") == "adopt").select(
        "video_id", F.lit(None).cast("string").alias("run_id"), F.lit(True).alias("ok"),
        F.concat(work_dir(root, F.col("video_id")), F.lit(f"/{AUDIO_DIR}/{AUDIO_FILE}")).alias("output_path"),
    )
    todo = videos.join(actions.where(F.col("action") == "run"), "video_id", "left_semi")
    audio = _materialize(spark, MD.extract_audio(todo, root, decoder, partitions), f"{out_dir}/audio")
    tracks = _materialize(spark, MD.split_stereo(audio.where(F.col("error").isNull()), partitions), f"{out_dir}/tracks")
    split_errors = tracks.where(F.col("error").isNotNull()).select("video_id", F.col("error").alias("split_error"))
    ran = audio.join(split_errors, "video_id", "left").select(
        "video_id",
        F.lit(run_id).alias("run_id"),
        (F.col("error").isNull() & F.col("split_error").isNull()).alias("ok"),
        F.col("audio_path").alias("output_path"),
        F.coalesce(F.col("error"), F.col("split_error")).alias("error"),
    )
    outcomes = _outcomes(adopt.unionByName(ran, allowMissingColumns=True), "audio", F.col("run_id"), run_time)
    return _finish(spark, videos, batches, outcomes, "audio", out_dir, metadata)


def frame_stage_run(
    spark: SparkSession,
    videos: DataFrame,
    batches: DataFrame,
    listing: DataFrame,
    out_dir: str,
    run_id: str,
    run_time: Column,
    decoder: MD.FrameDecoder = MD.ffmpeg_frames,
    layout: Layout = DEFAULT_LAYOUT,
    fps: int = 10,
    retry_failed: bool = True,
    limit: int | None = None,
    partitions: int | None = None,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Sample frames for queued videos and record their counts; adopt frame folders already there."""
    root = layout.output_root
    actions = _selected(spark, videos, listing, "image", root, retry_failed, limit, out_dir)
    adopt = (
        actions.where(F.col("action") == "adopt")
        .select(
            "video_id", F.lit(None).cast("string").alias("run_id"), F.lit(True).alias("ok"),
            F.concat(work_dir(root, F.col("video_id")), F.lit(f"/{IMAGE_DIR}")).alias("output_path"),
            F.col("n_frames").cast("long").alias("frame_count"),
        )
    )
    todo = videos.join(actions.where(F.col("action") == "run"), "video_id", "left_semi")
    frames = _materialize(spark, MD.sample_frames(todo, root, decoder, fps, partitions), f"{out_dir}/frames")
    per_video = frames.groupBy("video_id").agg(
        F.count("path").alias("frame_count"), F.max("error").alias("error")
    )
    ran = per_video.select(
        "video_id",
        F.lit(run_id).alias("run_id"),
        F.col("error").isNull().alias("ok"),
        F.when(F.col("error").isNull(), F.concat(work_dir(root, F.col("video_id")), F.lit(f"/{IMAGE_DIR}"))).alias("output_path"),
        F.col("frame_count").cast("long").alias("frame_count"),
        "error",
    )
    outcomes = _outcomes(adopt.unionByName(ran, allowMissingColumns=True), "image", F.col("run_id"), run_time)
    return _finish(spark, videos, batches, outcomes, "image", out_dir, metadata)


def sync_transcription_run(
    spark: SparkSession,
    videos: DataFrame,
    batches: DataFrame,
    listing: DataFrame,
    out_dir: str,
    run_id: str,
    run_time: Column,
    recognizer: MD.Recognizer,
    layout: Layout = DEFAULT_LAYOUT,
    retry_failed: bool = True,
    limit: int | None = None,
    partitions: int | None = None,
    metadata: DataFrame | None = None,
    journal: str | None = None,
    exists: Callable[[str], bool] = os.path.exists,
    export_root: str | None = None,
) -> DataFrame:
    """Recognise runnable videos' audio one file at a time, write panels and transcripts, record outcomes.

    There is no length limit here (that applies to batches only). A missing
    audio file fails the video. To finish a run that broke off without paying again,
    give the same ``journal`` folder to the next one.
    """
    root = layout.output_root
    actions = _selected(spark, videos, listing, "transcription", root, retry_failed, limit, out_dir)
    todo = videos.join(actions.where(F.col("action") == "run"), "video_id", "left_semi").select(
        "video_id",
        F.when(F.col("audio_output_path").isNotNull() & (F.col("audio_output_path") != ""), F.col("audio_output_path"))
        .otherwise(F.concat(work_dir(root, F.col("video_id")), F.lit(f"/{AUDIO_DIR}/{AUDIO_FILE}")))
        .alias("audio_path"),
    )
    recognized = _materialize(spark, MD.transcribe_audio(todo, recognizer, partitions, journal, exists), f"{out_dir}/recognized")
    files = recognized.where(F.col("error").isNull()).select("video_id", TR.normalize_inline(F.col("results")).alias("norm"))
    words = _materialize(spark, TR.word_panel(files, ["video_id"]), f"{out_dir}/word_panel")
    sentences = _materialize(spark, TR.sentence_rows(TR.file_sentences(files, ["video_id"]), ["video_id"]), f"{out_dir}/sentence_panel")
    texts = _materialize(spark, TR.transcripts(files, ["video_id"]), f"{out_dir}/transcripts")
    exported = _materialize(
        spark, export.export_transcripts(export.export_bundles(texts, words, sentences), export_root or root), f"{out_dir}/exported"
    )
    ran = recognized.join(exported.select("video_id", F.col("error").alias("export_error")), "video_id", "left").select(
        "video_id",
        F.lit(run_id).alias("run_id"),
        (F.col("error").isNull() & F.col("export_error").isNull()).alias("ok"),
        F.when(F.col("error").isNull(), result_file(root, F.col("video_id"), TRANSCRIPT_FILE)).alias("output_path"),
        F.coalesce(F.col("error"), F.col("export_error")).alias("error"),
    )
    outcomes = _outcomes(ran, "transcription", F.col("run_id"), run_time)
    return _finish(spark, videos, batches, outcomes, "transcription", out_dir, metadata)


def submit_transcription_batches(
    spark: SparkSession,
    videos: DataFrame,
    batches: DataFrame,
    out_dir: str,
    run_id: str,
    run_time: Column,
    uploader: SV.Uploader,
    submitter: SV.Submitter,
    layout: Layout = DEFAULT_LAYOUT,
    options: SV.RecognitionOptions = SV.RecognitionOptions(),
    batch_size: int = 5,
    partitions: int | None = None,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Upload candidates' audio, pack uploads into batches, submit them and record batches and videos.

    Batch ids are derived from the run and the member URIs and handed to the
    submitter, so a retried submission can be recognised and refused. A
    rejected batch fails its videos. Returns the per-video upload outcomes.
    """
    if not 1 <= batch_size <= 5:
        raise ValueError("batch size must be between 1 and 5")
    root = layout.output_root
    key = F.lit(run_id)
    cands = S.transcription_candidates(videos, root)
    ups = _materialize(spark, SV.audio_upload(cands, uploader, run_time, key, partitions), f"{out_dir}/uploads")
    outcomes = _materialize(
        spark,
        ups.select(
            "video_id", F.lit("upload").alias("stage"), F.lit(run_id).alias("run_id"), "started_at", "finished_at",
            F.col("error").isNull().alias("ok"), F.lit(None).cast("string").alias("output_path"),
            F.lit(None).cast("long").alias("frame_count"), "gcs_uri", "error",
        ),
        f"{out_dir}/outcomes",
    )
    new_videos, new_batches = B.merge_submissions(videos, outcomes, root, key, batch_size)
    new_batches = _materialize(spark, new_batches, f"{out_dir}/packed_batches")
    sent = _materialize(spark, SV.submit_batches(new_batches, submitter, layout.bucket_uri, options, partitions), f"{out_dir}/submitted")
    accepted = new_batches.drop("operation_name", "submitted_at").join(
        sent.where(F.col("error").isNull()).select("batch_id", "operation_name", "submitted_at"), "batch_id"
    ).select(*BATCH_COLUMNS)
    rejected = sent.where(F.col("error").isNotNull()).select(
        F.col("batch_id").alias("transcription_batch_id"), F.col("error").alias("reject_error"), F.col("submitted_at").alias("rejected_at")
    )
    v = new_videos.join(rejected, "transcription_batch_id", "left")
    hit = F.col("reject_error").isNotNull()
    final_videos = v.select(
        *[
            F.when(hit, F.lit("failed")).otherwise(F.col(c)).alias(c) if c == "transcription_status"
            else F.when(hit, F.col("reject_error")).otherwise(F.col(c)).alias(c) if c == "transcription_error"
            else F.when(hit, F.col("rejected_at")).otherwise(F.col(c)).alias(c) if c == "transcription_finished_at"
            else F.when(hit, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c == "transcription_batch_id"
            else F.col(c)
            for c in store.conform_videos(videos).columns
        ]
    )
    store.write_state(out_dir, final_videos, store.conform_batches(batches).unionByName(accepted), metadata)
    return outcomes


def poll_pass(
    spark: SparkSession,
    batches: DataFrame,
    polls: DataFrame,
    videos: DataFrame,
    stored: DataFrame,
    getter: SV.OperationGetter,
    out_dir: str,
    run_time: Column,
    layout: Layout = DEFAULT_LAYOUT,
    n: int = 50,
    partitions: int | None = None,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Fetch the state of the ``n`` oldest submitted batches, then collect every submitted batch."""
    fetched = _materialize(spark, SV.fetch_operations(B.oldest_submitted(batches, n), getter, partitions), f"{out_dir}/fetched")
    new_polls = fetched.where(F.col("fetch_error").isNull()).select(*polls.columns)
    return collect_tables(spark, batches, polls.unionByName(new_polls), videos, stored, f"{out_dir}/collect", run_time, layout, metadata=metadata)


def next_poll_delay(fetched: DataFrame, normal_seconds: int = 120, quota_seconds: int = 600) -> int:
    """Seconds to wait before the next poll pass: longer when any fetch failed on an exhausted quota.

    ``fetched`` is the output of ``fetch_operations``; one aggregate row reaches the driver.
    """
    hit = fetched.agg(F.count_if(F.coalesce(is_quota_error(F.col("fetch_error")), F.lit(False))).alias("n")).first()
    return quota_seconds if hit and hit["n"] > 0 else normal_seconds


def prepare_videos(
    spark: SparkSession,
    videos: DataFrame,
    out_dir: str,
    frame_decoder: MD.FrameDecoder = MD.ffmpeg_frames,
    audio_decoder: MD.AudioDecoder = MD.ffmpeg_audio,
    recognizer: MD.Recognizer | None = None,
    fps: int = 10,
    partitions: int | None = None,
) -> DataFrame:
    """Frames, audio and optionally a transcript for each given video file, with no status table.

    ``videos`` has ``video_id`` and ``nas_path``; outputs go under
    ``out_dir``. One row per video with its frame count, audio file, channel
    count, transcript, the paths of its three transcript files and the first error.
    """
    frames = _materialize(spark, MD.sample_frames(videos, out_dir, frame_decoder, fps, partitions), f"{out_dir}/_frames")
    audio = _materialize(spark, MD.extract_audio(videos, out_dir, audio_decoder, partitions), f"{out_dir}/_audio")
    tracks = _materialize(spark, MD.split_stereo(audio.where(F.col("error").isNull()), partitions), f"{out_dir}/_tracks")
    per_frames = frames.groupBy("video_id").agg(F.count("path").alias("frame_count"), F.max("error").alias("frame_error"))
    split_err = tracks.groupBy("video_id").agg(F.max("error").alias("split_error"))
    out = (
        videos.select("video_id")
        .join(per_frames, "video_id", "left")
        .join(audio.select("video_id", "audio_path", "channels", F.col("error").alias("audio_error")), "video_id", "left")
        .join(split_err, "video_id", "left")
    )
    if recognizer is not None:
        rec = _materialize(
            spark, MD.transcribe_audio(audio.where(F.col("error").isNull()), recognizer, partitions), f"{out_dir}/_recognized"
        )
        files = rec.where(F.col("error").isNull()).select("video_id", TR.normalize_inline(F.col("results")).alias("norm"))
        words = _materialize(spark, TR.word_panel(files, ["video_id"]), f"{out_dir}/_words")
        sentences = _materialize(spark, TR.sentence_rows(TR.file_sentences(files, ["video_id"]), ["video_id"]), f"{out_dir}/_sentences")
        texts = _materialize(spark, TR.transcripts(files, ["video_id"]), f"{out_dir}/_transcripts")
        exported = export.export_transcripts(export.export_bundles(texts, words, sentences), out_dir)
        exported = _materialize(spark, exported, f"{out_dir}/_exported").withColumnRenamed("error", "export_error")
        out = out.join(rec.select("video_id", F.col("error").alias("rec_error")), "video_id", "left")
        out = out.join(texts, "video_id", "left").join(exported, "video_id", "left")
    else:
        absent = ["transcript_text", *TRANSCRIPT_PATHS, "rec_error", "export_error"]
        out = out.withColumns({c: F.lit(None).cast("string") for c in absent})
    return out.select(
        "video_id",
        F.coalesce(F.col("frame_count"), F.lit(0)).cast("long").alias("frame_count"),
        "audio_path",
        "channels",
        "transcript_text",
        *TRANSCRIPT_PATHS,
        F.coalesce("frame_error", "audio_error", "split_error", "rec_error", "export_error").alias("error"),
    )
