"""Status-table operators: candidates, file inventory, resume rules, merges and repairs.

The status table has one row per video. Updates are bulk merges: the current
table and a table of events go in, the new table (all 31 columns) comes out.
Per-video events are reduced to one row per video before the join, so the
join is one-to-one and a video with many events costs no more than its
partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framepress.functions.errors import ascii_lower
from framepress.functions.paths import (
    AUDIO_DIR,
    AUDIO_FILE,
    FRAME_PREFIX,
    IMAGE_DIR,
    SENTENCE_PANEL_FILE,
    TEXT_PANEL_FILE,
    sibling_file,
)
from framepress.functions.text import strip_ws
from framepress.functions.times import hours_between
from framepress.schemas import MAX_BATCH_TRANSCRIPTION_MINUTES, STAGES, VIDEO_COLUMNS

RUNNABLE = ["queued", "failed"]


def stage_candidates(videos: DataFrame, stage: str, retry_failed: bool = True, limit: int | None = None) -> DataFrame:
    """Videos eligible for a stage: queued, plus failed ones on retry.

    With a limit the first ``limit`` by video id are taken (a top-k, so each
    partition keeps at most ``limit`` rows before the final merge).
    """
    statuses = RUNNABLE if retry_failed else ["queued"]
    out = videos.where(F.col(f"{stage}_status").isin(statuses)).select(
        "video_id", "nas_path", f"{stage}_status", f"{stage}_attempts"
    )
    if limit is not None:
        out = out.orderBy("video_id").limit(limit)
    return out


def transcription_candidates(
    videos: DataFrame,
    output_root: str,
    retry_failed: bool = True,
    max_minutes: float = MAX_BATCH_TRANSCRIPTION_MINUTES,
    limit: int | None = None,
) -> DataFrame:
    """Videos ready for batch transcription with the audio file to upload."""
    statuses = RUNNABLE if retry_failed else ["queued"]
    default_audio = F.concat(F.lit(output_root.rstrip("/") + "/"), F.col("video_id"), F.lit(f"/{AUDIO_DIR}/{AUDIO_FILE}"))
    out = videos.where(
        (F.col("audio_status") == "done")
        & (F.col("duration_minutes") < F.lit(max_minutes))
        & F.col("transcription_status").isin(statuses)
    ).select(
        "video_id",
        "duration_minutes",
        "transcription_status",
        F.when(F.col("audio_output_path").isNotNull() & (F.col("audio_output_path") != ""), F.col("audio_output_path"))
        .otherwise(default_audio)
        .alias("audio_path"),
    )
    if limit is not None:
        out = out.orderBy("video_id").limit(limit)
    return out


LOOKUP_COLUMNS = [
    "nas_path",
    "duration_minutes",
    "audio_status",
    "audio_output_path",
    "image_status",
    "frame_count",
    "transcription_status",
    "transcript_path",
    "text_panel_path",
    "sentence_panel_path",
]


def video_lookup(videos: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Working state of each requested id; ``found`` is false (other columns null) for unknown ids."""
    ids = requested_ids.select("video_id").distinct()
    state = videos.select("video_id", F.lit(True).alias("found"), *LOOKUP_COLUMNS)
    joined = ids.join(state, "video_id", "left")
    return joined.select("video_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"), *LOOKUP_COLUMNS)


def _root_prefix(root: str) -> str:
    return root.rstrip("/") + "/"


def folder_facts(files: DataFrame, root: str) -> DataFrame:
    """Per folder id under ``root``: whether the full audio file is listed and how many frames are.

    The folder id is read from each listed path, so any id (including ones
    starting with '_' or '-') is an ordinary folder name. One partial
    aggregation; a folder holding a large share of all files is combined on
    the map side.
    """
    prefix = _root_prefix(root)
    rel = F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
    folder = F.regexp_extract(rel, r"(?s)^([^/]+)/", 1)
    rest = F.regexp_extract(rel, r"(?s)^[^/]+/(.*)\z", 1)
    is_audio = rest == F.lit(f"{AUDIO_DIR}/{AUDIO_FILE}")
    is_frame = rest.rlike(rf"(?s)^{IMAGE_DIR}/{FRAME_PREFIX}[^/]*\.png\z")
    tagged = files.select(folder.alias("folder_id"), is_audio.alias("is_audio"), is_frame.alias("is_frame")).where(
        (F.col("folder_id") != "") & (F.col("is_audio") | F.col("is_frame"))
    )
    return tagged.groupBy("folder_id").agg(
        F.bool_or("is_audio").alias("audio_exists"), F.count_if("is_frame").alias("n_frames")
    )


def blank_text_file(size_bytes: Column, text_head: Column) -> Column:
    """An empty file, or a short one holding only white space."""
    return (size_bytes == 0) | ((size_bytes <= 256) & (F.coalesce(strip_ws(text_head), F.lit("")) == ""))


FRAME_PATH_PATTERN = rf"(?s)/{IMAGE_DIR}/{FRAME_PREFIX}[^/]*\.png\z"


def file_checks(videos: DataFrame, files: DataFrame, path_col: str) -> DataFrame:
    """``(video_id, exists, blank)`` for the file each video records in ``path_col``.

    Paths compare exactly; a null path never matches. Frame files make up
    nearly all of a listing, so recorded paths that do not look like frame
    files are matched only against non-frame listing rows, and the frame rows
    are shuffled only when some recorded path does look like one (checked
    with a cheap existence query first). The result is the same either way.
    """
    listed = files.select(F.col("path").alias("_p"), "size_bytes", "text_head")
    wanted = videos.select("video_id", F.col(path_col).alias("_p")).where(F.col("_p").isNotNull())
    frame_like = F.col("_p").rlike(FRAME_PATH_PATTERN)
    joined = wanted.where(~frame_like).join(listed.where(~frame_like), "_p", "left")
    frame_wanted = wanted.where(frame_like)
    if not frame_wanted.isEmpty():
        joined = joined.unionByName(frame_wanted.join(listed.where(frame_like), "_p", "left"))
    exists = F.col("size_bytes").isNotNull()
    return joined.select(
        "video_id",
        exists.alias("exists"),
        F.when(exists, blank_text_file(F.col("size_bytes"), F.col("text_head"))).alias("blank"),
    )


def artifact_inventory(videos: DataFrame, files: DataFrame, root: str, keep: list[str] | None = None) -> DataFrame:
    """Per status-table video: audio file present, frame files counted, transcript present and blank.

    ``keep`` names status-table columns to carry along, so callers need no second join.
    """
    keep = keep or []
    folders = folder_facts(files, root).withColumnRenamed("folder_id", "video_id")
    transcript = file_checks(videos, files, "transcript_path")
    base = videos.select("video_id", *keep)
    joined = base.join(folders, "video_id", "left").join(transcript, "video_id", "left")
    return joined.select(
        "video_id",
        *keep,
        F.coalesce(F.col("audio_exists"), F.lit(False)).alias("audio_exists"),
        F.coalesce(F.col("n_frames"), F.lit(0)).cast("long").alias("n_frames"),
        F.coalesce(F.col("exists"), F.lit(False)).alias("transcript_exists"),
        F.col("blank").alias("transcript_blank"),
    )


def _actions(v: DataFrame) -> list[Column]:
    runnable = {s: F.col(f"{s}_status").isin(RUNNABLE) for s in STAGES}
    done = {s: F.col(f"{s}_status") == "done" for s in STAGES}
    audio = (
        F.when(done["audio"] & F.col("audio_exists"), "reuse")
        .when(F.col("audio_exists") & runnable["audio"], "adopt")
        .when(runnable["audio"], "run")
        .otherwise("blocked")
    )
    image = (
        F.when(done["image"] & F.col("frame_count").isNotNull(), "reuse")
        .when(F.col("n_frames") > 0, "adopt")
        .when(runnable["image"], "run")
        .otherwise("blocked")
    )
    all_paths = (
        F.col("transcript_path").isNotNull()
        & F.col("text_panel_path").isNotNull()
        & F.col("sentence_panel_path").isNotNull()
    )
    transcription = (
        F.when(done["transcription"] & all_paths, "reuse")
        .when(done["transcription"], "blocked")
        .when(~runnable["transcription"], "blocked")
        .when(~done["audio"], "blocked")
        .otherwise("run")
    )
    return [audio.alias("audio_action"), image.alias("image_action"), transcription.alias("transcription_action")]


def video_progress(videos: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """One overview row per video: statuses, files on disk, next action per stage, completeness."""
    v = artifact_inventory(
        videos,
        files,
        root,
        keep=[
            "audio_status",
            "image_status",
            "transcription_status",
            "frame_count",
            "transcript_path",
            "text_panel_path",
            "sentence_panel_path",
        ],
    )
    return v.select(
        "video_id",
        "audio_status",
        "image_status",
        "transcription_status",
        "audio_exists",
        "n_frames",
        "transcript_exists",
        *_actions(v),
        (
            (F.col("audio_status") == "done")
            & (F.col("image_status") == "done")
            & (F.col("transcription_status") == "done")
        ).alias("complete"),
    )


def resume_actions(videos: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Per video and stage: reuse, adopt, run or blocked, from status and existing files."""
    p = video_progress(videos, files, root)
    return p.select(
        "video_id",
        F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"{s}_action").alias("action")) for s in STAGES])),
    )


def frame_count_check(videos: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Videos marked done for frames whose recorded count differs from the frame files listed."""
    done = videos.where((F.col("image_status") == "done") & F.col("frame_count").isNotNull()).select(
        "video_id", "frame_count"
    )
    folders = folder_facts(files, root).select(F.col("folder_id").alias("video_id"), "n_frames")
    joined = done.join(folders, "video_id", "left").select(
        "video_id", "frame_count", F.coalesce(F.col("n_frames"), F.lit(0)).cast("long").alias("n_frames")
    )
    return joined.where(F.col("n_frames") != F.col("frame_count"))


def orphan_artifacts(videos: DataFrame, files: DataFrame) -> DataFrame:
    """Output folders with no status-table row, with file counts and bytes.

    The listing is aggregated per folder first, so the anti join sees one row per folder.
    """
    per_folder = files.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("total_bytes")
    )
    return per_folder.join(videos.select("video_id"), "video_id", "left_anti")


def stale_running_stages(videos: DataFrame, as_of: Column, max_hours: float = 24.0) -> DataFrame:
    """Stages left running with no start time or a start more than ``max_hours`` before ``as_of``."""
    long = videos.select(
        "video_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("stage"),
                        F.col(f"{s}_status").alias("status"),
                        F.col(f"{s}_started_at").alias("started_at"),
                    )
                    for s in STAGES
                ]
            )
        ),
    )
    hours = hours_between(as_of, F.col("started_at"))
    return long.where(
        (F.col("status") == "running") & (F.col("started_at").isNull() | (hours > F.lit(max_hours)))
    ).select("video_id", "stage", "started_at", hours.alias("hours_running"))


def _mentions(text: Column, phrase: str) -> Column:
    return F.coalesce(ascii_lower(text).contains(phrase.lower()), F.lit(False))


def requeue_by_error(videos: DataFrame, phrase: str, run_time: Column) -> DataFrame:
    """Failed transcriptions whose error contains ``phrase`` (ignoring ASCII case) go back to the queue.

    All 31 columns plus ``changed``; running it again changes nothing.
    """
    changed = (F.col("transcription_status") == "failed") & _mentions(F.col("transcription_error"), phrase)
    reset = {
        "transcription_status": F.lit("queued"),
        "transcription_started_at": F.lit(None).cast("timestamp"),
        "transcription_finished_at": F.lit(None).cast("timestamp"),
        "transcription_error": F.lit(None).cast("string"),
        "transcription_batch_id": F.lit(None).cast("string"),
        "gcs_uri": F.lit(None).cast("string"),
        "updated_at": run_time,
    }
    return _apply(videos.withColumn("changed", changed), reset)


def requeue_internal_errors(videos: DataFrame, run_time: Column) -> DataFrame:
    """Failed transcriptions whose error mentions an internal error go back to the queue."""
    return requeue_by_error(videos, "internal error", run_time)


def requeue_empty_transcripts(videos: DataFrame, files: DataFrame, run_time: Column) -> DataFrame:
    """Done transcriptions whose recorded transcript is missing or blank go back to the queue."""
    checks = file_checks(videos.where(F.col("transcription_status") == "done"), files, "transcript_path")
    v = videos.join(checks, "video_id", "left")
    changed = (
        (F.col("transcription_status") == "done")
        & F.col("transcript_path").isNotNull()
        & (~F.coalesce(F.col("exists"), F.lit(False)) | F.coalesce(F.col("blank"), F.lit(False)))
    )
    null_s = F.lit(None).cast("string")
    null_t = F.lit(None).cast("timestamp")
    reset = {
        "transcription_status": F.lit("queued"),
        "transcription_started_at": null_t,
        "transcription_finished_at": null_t,
        "transcription_error": null_s,
        "transcription_batch_id": null_s,
        "gcs_uri": null_s,
        "transcript_path": null_s,
        "text_panel_path": null_s,
        "sentence_panel_path": null_s,
        "updated_at": run_time,
    }
    return _apply(v.withColumn("changed", changed).drop("exists", "blank"), reset)


def _apply(v: DataFrame, values: dict[str, Column]) -> DataFrame:
    cols = [
        F.when(F.col("changed"), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in VIDEO_COLUMNS
    ]
    return v.select(*cols, F.col("changed"))


def deciding_outcomes(videos: DataFrame, outcomes: DataFrame, stage: str) -> DataFrame:
    """Per eligible video: distinct runs and the run that decides (latest ``started_at``).

    Outcomes count once per identical row and only for videos whose stage
    status is queued or failed; outcomes of other or unknown videos are
    ignored.
    """
    rows = outcomes.where(F.col("stage") == stage).distinct()
    order = F.struct(
        "started_at",
        F.col("ok").cast("int").alias("o"),
        F.coalesce(F.col("finished_at"), F.col("started_at")).alias("f"),
        "run_id",
    )
    per_video = rows.groupBy("video_id").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.max_by(
            F.struct("run_id", "started_at", "finished_at", "ok", "output_path", "frame_count", "gcs_uri", "error"),
            order,
        ).alias("d"),
    )
    eligible = videos.where(F.col(f"{stage}_status").isin(RUNNABLE)).select("video_id")
    return per_video.join(eligible, "video_id", "left_semi")


def ambiguous_outcomes(outcomes: DataFrame, stage: str) -> DataFrame:
    """Videos with more than one distinct outcome row at their latest start for ``stage``."""
    rows = outcomes.where(F.col("stage") == stage).distinct()
    latest = rows.groupBy("video_id").agg(F.max("started_at").alias("started_at"))
    return (
        rows.join(latest, ["video_id", "started_at"], "left_semi")
        .groupBy("video_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def merge_stage_outcomes(videos: DataFrame, outcomes: DataFrame, stage: str) -> DataFrame:
    """The status table after one stage's worker outcomes, all 31 columns plus ``changed``.

    The deciding run sets status ('done', 'failed', or 'running' for a crashed
    run), start and finish times and error; attempts grow by the number of
    distinct runs. An outcome without a run id adopts files found on disk and keeps
    the start time. Success writes the stage outputs; failure keeps old ones.
    Audio success also moves transcription from waiting_audio to queued.
    """
    d = deciding_outcomes(videos, outcomes, stage).select("video_id", "n_runs", "d")
    v = videos.join(d, "video_id", "left")
    has = F.col("d").isNotNull()
    ok, failed, crashed = F.col("d.ok"), ~F.col("d.ok"), F.col("d.ok").isNull()
    null_s, null_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    status = F.when(ok, "done").when(failed, "failed").otherwise("running")
    finished = F.when(crashed, null_t).otherwise(F.col("d.finished_at"))
    error = F.when(failed, F.col("d.error")).otherwise(null_s)
    values = {
        f"{stage}_status": status,
        f"{stage}_attempts": F.col(f"{stage}_attempts") + F.col("n_runs"),
        f"{stage}_started_at": F.when(F.col("d.run_id").isNull(), F.col(f"{stage}_started_at")).otherwise(F.col("d.started_at")),
        f"{stage}_finished_at": finished,
        f"{stage}_error": error,
        "updated_at": F.coalesce(F.col("d.finished_at"), F.col("d.started_at")),
    }
    if stage == "audio":
        values["audio_output_path"] = F.when(ok, F.col("d.output_path")).otherwise(F.col("audio_output_path"))
        values["transcription_status"] = F.when(
            ok & (F.col("transcription_status") == "waiting_audio"), F.lit("queued")
        ).otherwise(F.col("transcription_status"))
    elif stage == "image":
        values["image_output_dir"] = F.when(ok, F.col("d.output_path")).otherwise(F.col("image_output_dir"))
        values["frame_count"] = F.when(ok, F.col("d.frame_count")).otherwise(F.col("frame_count"))
    elif stage == "transcription":
        out = F.col("d.output_path")
        values["transcript_path"] = F.when(ok, out).otherwise(F.col("transcript_path"))
        values["text_panel_path"] = F.when(ok, sibling_file(out, TEXT_PANEL_FILE)).otherwise(F.col("text_panel_path"))
        values["sentence_panel_path"] = F.when(ok, sibling_file(out, SENTENCE_PANEL_FILE)).otherwise(
            F.col("sentence_panel_path")
        )
    else:
        raise ValueError(f"unknown stage {stage!r}")
    return _apply(v.withColumn("changed", has), values)
