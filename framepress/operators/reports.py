"""Reports over the status and batch tables.

Counts are partial aggregations; top-k reports use ordered limits, which keep
at most k rows per partition before the final merge. Joins against the file
listing after a limit broadcast only the limited side, whose size is the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framepress.functions.errors import ascii_lower
from framepress.functions.paths import audio_path, image_dir
from framepress.functions.text import strip_ws
from framepress.functions.times import minutes_between, utc_date
from framepress.operators.status import artifact_inventory
from framepress.schemas import BATCH_STATUSES, STAGE_STATUSES, STAGES

VIDEO_NOT_NULL = [
    "video_id",
    "nas_path",
    "duration_minutes",
    "source_downloaded",
    "source_has_heatmap",
    "source_row_count",
    "audio_status",
    "audio_attempts",
    "image_status",
    "image_attempts",
    "transcription_status",
    "transcription_attempts",
    "created_at",
    "updated_at",
]
BATCH_NOT_NULL = ["batch_id", "operation_name", "status", "gcs_uris", "submitted_at", "created_at", "updated_at"]


def known_statuses(spark: SparkSession) -> DataFrame:
    """Every (area, status) a status report lists, even at zero."""
    rows = [(s, st) for s in STAGES for st in STAGE_STATUSES] + [("stt_batch", st) for st in BATCH_STATUSES]
    schema = T.StructType([T.StructField("area", T.StringType(), False), T.StructField("status", T.StringType(), False)])
    return spark.createDataFrame(rows, schema)


def status_counts(videos: DataFrame, batches: DataFrame | None) -> DataFrame:
    """``(area, status, count)`` for the three stages and for batches, zero-filled.

    Unknown status values are kept with their counts. Without a batch table
    only the stage areas are reported.
    """
    long = videos.select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("area"), F.col(f"{s}_status").alias("status")) for s in STAGES])),
        F.lit(1).alias("w"),
    )
    if batches is not None:
        long = long.unionByName(batches.select(F.lit("stt_batch").alias("area"), "status", F.lit(1).alias("w")))
    known = known_statuses(videos.sparkSession)
    if batches is None:
        known = known.where(F.col("area") != "stt_batch")
    # Known statuses enter with weight 0, so they appear even when no row has them; no join needed.
    rows = long.unionByName(known.withColumn("w", F.lit(0)))
    return rows.groupBy("area", "status").agg(F.sum("w").cast("long").alias("count"))


def failure_class(error: Column) -> Column:
    """One of six classes for a transcription error; patterns ignore ASCII case only."""
    e = ascii_lower(error)
    return (
        F.when(e.contains("too long"), "too_long")
        .when(e.contains("internal error"), "internal_error")
        .when(e.rlike(r"(?s)word.level.confidence"), "old_bad_config_word_confidence")
        .when(e.contains('does not exist in the location named "global"'), "old_bad_config_global")
        .when(error.isNull() | (error == ""), "blank_error")
        .otherwise("other")
    )


def failure_summary(videos: DataFrame) -> DataFrame:
    """Failed transcriptions per error class, largest first, then by class name."""
    failed = videos.where(F.col("transcription_status") == "failed")
    return (
        failed.groupBy(failure_class(F.col("transcription_error")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "reason")
    )


def _outcome_rank(ok: Column) -> Column:
    return F.when(ok, 2).when(~ok, 1).otherwise(0)


def stage_run_summary(outcomes: DataFrame) -> DataFrame:
    """Per stage and run: videos selected, and how their latest-started row in that run ended."""
    rows = outcomes.distinct()
    per_video = rows.groupBy("stage", "run_id", "video_id").agg(
        F.max_by(F.col("ok"), F.struct("started_at", _outcome_rank(F.col("ok")))).alias("ok")
    )
    return per_video.groupBy("stage", "run_id").agg(
        F.count(F.lit(1)).alias("selected"),
        F.count_if(F.col("ok")).alias("succeeded"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("ok").isNull()).alias("crashed"),
    )


def recent_batches(batches: DataFrame, n: int = 10) -> DataFrame:
    return (
        batches.select("batch_id", "status", "submitted_at", "finished_at", "error")
        .orderBy(F.desc("submitted_at"), "batch_id")
        .limit(n)
    )


def recent_failed_videos(videos: DataFrame, n: int = 20) -> DataFrame:
    return (
        videos.where(F.col("transcription_status") == "failed")
        .select("video_id", "transcription_batch_id", "gcs_uri", "transcription_error", "transcription_finished_at")
        .orderBy(F.desc_nulls_last("transcription_finished_at"), "video_id")
        .limit(n)
    )


def _listed(top: DataFrame, files: DataFrame) -> DataFrame:
    """``top`` with ``transcript_exists``; ``top`` is a small limited set, broadcast to the listing. A file may be listed repeatedly."""
    hits = (
        files.select(F.col("path").alias("transcript_path"))
        .join(F.broadcast(top.select("transcript_path").where(F.col("transcript_path").isNotNull()).distinct()), "transcript_path", "left_semi")
        .distinct()
        .withColumn("transcript_exists", F.lit(True))
    )
    return top.join(hits, "transcript_path", "left").withColumn(
        "transcript_exists", F.coalesce(F.col("transcript_exists"), F.lit(False))
    )


def recent_done_videos(videos: DataFrame, files: DataFrame, n: int = 20) -> DataFrame:
    top = (
        videos.where(F.col("transcription_status") == "done")
        .select("video_id", "transcription_finished_at", "transcript_path", "sentence_panel_path")
        .orderBy(F.desc_nulls_last("transcription_finished_at"), "video_id")
        .limit(n)
    )
    return _listed(top, files).select(
        "video_id", "transcription_finished_at", "transcript_path", "sentence_panel_path", "transcript_exists"
    )


def done_batch_videos(videos: DataFrame, batches: DataFrame, n: int = 50) -> DataFrame:
    """Videos of done batches, whatever their own status; newest batch first, then id."""
    done = batches.where(F.col("status") == "done").select(
        F.col("batch_id").alias("transcription_batch_id"), "submitted_at"
    )
    joined = videos.select(
        "video_id", "transcription_batch_id", "transcription_status", "gcs_uri", "transcript_path"
    ).join(done, "transcription_batch_id", "inner")
    return (
        joined.select(
            "video_id",
            F.col("transcription_batch_id").alias("batch_id"),
            "submitted_at",
            "transcription_status",
            "gcs_uri",
            "transcript_path",
        )
        .orderBy(F.desc("submitted_at"), "video_id")
        .limit(n)
    )


def transcript_audit(videos: DataFrame, batches: DataFrame, files: DataFrame, n: int = 50) -> DataFrame:
    top = done_batch_videos(videos, batches, n)
    return _listed(top, files).select(
        "video_id", "batch_id", "submitted_at", "transcription_status", "transcript_path", "transcript_exists"
    )


def stage_throughput_daily(videos: DataFrame) -> DataFrame:
    """Per UTC day and stage: finished runs, done and failed, and mean run minutes."""
    long = videos.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("stage"),
                        F.col(f"{s}_status").alias("status"),
                        F.col(f"{s}_started_at").alias("started_at"),
                        F.col(f"{s}_finished_at").alias("finished_at"),
                    )
                    for s in STAGES
                ]
            )
        )
    ).where(F.col("finished_at").isNotNull() & F.col("status").isin("done", "failed"))
    return long.groupBy(utc_date(F.col("finished_at")).alias("day"), "stage").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count_if(F.col("status") == "done").alias("done"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.avg(minutes_between(F.col("finished_at"), F.col("started_at"))).alias("mean_minutes"),
    )


PERCENTILES = [0.5, 0.9, 0.99]


def duration_percentiles(videos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate duration percentiles per starting group (rank error about 1/accuracy)."""
    grp = (
        F.when(F.col("source_has_heatmap"), "heatmap")
        .when(F.col("source_downloaded"), "downloaded")
        .otherwise("not_downloaded")
    )
    per = videos.groupBy(grp.alias("grp")).agg(
        F.percentile_approx("duration_minutes", PERCENTILES, accuracy).alias("q"),
        F.count(F.lit(1)).alias("n_videos"),
    )
    return per.select(
        "grp",
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in PERCENTILES]).alias("p"), F.col("q").alias("duration_minutes")
            )
        ),
        "n_videos",
    )


def storage_by_kind(files: DataFrame) -> DataFrame:
    """Files and bytes per kind, with the folder holding most files of that kind.

    The top folder is a min over (-count, id) structs, a partial aggregate, so
    no kind's folders are ever gathered in one place.
    """
    per_folder = files.groupBy("kind", "video_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("b"), F.count_if(F.col("size_bytes") == 0).alias("e")
    )
    per_kind = per_folder.groupBy("kind").agg(
        F.sum("n").alias("n_files"),
        F.sum("b").alias("total_bytes"),
        F.sum("e").alias("empty_files"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("video_id").alias("id"))).alias("top"),
    )
    return per_kind.select(
        "kind",
        F.col("n_files").cast("long").alias("n_files"),
        F.col("total_bytes").cast("long").alias("total_bytes"),
        F.col("empty_files").cast("long").alias("empty_files"),
        F.col("top.id").alias("top_video_id"),
        (-F.col("top.neg")).cast("long").alias("top_files"),
    )


def batch_turnaround(batches: DataFrame, videos: DataFrame) -> DataFrame:
    """Per finished batch: minutes from submission to finish, listed URIs, done and failed members."""
    members = (
        videos.where(F.col("transcription_batch_id").isNotNull())
        .groupBy(F.col("transcription_batch_id").alias("batch_id"))
        .agg(
            F.count_if(F.col("transcription_status") == "done").alias("members_done"),
            F.count_if(F.col("transcription_status") == "failed").alias("members_failed"),
        )
    )
    finished = batches.where(F.col("finished_at").isNotNull()).select(
        "batch_id",
        "status",
        minutes_between(F.col("finished_at"), F.col("submitted_at")).alias("turnaround_minutes"),
        F.size("gcs_uris").alias("n_uris"),
    )
    return finished.join(members, "batch_id", "left").select(
        "batch_id",
        "status",
        "turnaround_minutes",
        "n_uris",
        F.coalesce(F.col("members_done"), F.lit(0)).cast("long").alias("members_done"),
        F.coalesce(F.col("members_failed"), F.lit(0)).cast("long").alias("members_failed"),
    )


def _row_rules(table: str, key: str, not_null: list[str], statuses: dict[str, list[str]], nonneg: list[str]) -> list[Column]:
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in not_null]
    rules += [
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(allowed), F.lit(f"bad_status:{c}"))
        for c, allowed in statuses.items()
    ]
    rules += [F.when(F.col(c) < 0, F.lit(f"negative:{c}")) for c in nonneg]
    return rules


def state_violations(videos: DataFrame, batches: DataFrame) -> DataFrame:
    """Every key, uniqueness, not-null, range and status-value rule the tables break.

    Per-row rules become an array of rule names exploded into rows; duplicate
    keys are counted by key. No rows when the tables are clean.
    """
    v_rules = _row_rules(
        "video_state",
        "video_id",
        VIDEO_NOT_NULL,
        {f"{s}_status": STAGE_STATUSES for s in STAGES},
        [f"{s}_attempts" for s in STAGES] + ["frame_count"],
    ) + [F.when(F.col("source_row_count") < 1, F.lit("row_count_below_1"))]
    b_rules = _row_rules("stt_batches", "batch_id", BATCH_NOT_NULL, {"status": BATCH_STATUSES}, [])

    def per_row(df: DataFrame, table: str, key: str, rules: list[Column]) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("key_value"),
            F.explode(F.array_compact(F.array(*rules))).alias("rule"),
        )

    def dupes(df: DataFrame, table: str, key: str, rule: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", F.lit(rule).alias("rule"), "n")
        )

    rows = per_row(videos, "video_state", "video_id", v_rules).unionByName(
        per_row(batches, "stt_batches", "batch_id", b_rules)
    )
    counted = rows.groupBy("table_name", "key_value", "rule").agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.unionByName(dupes(videos, "video_state", "video_id", "duplicate_key"))
        .unionByName(dupes(batches, "stt_batches", "batch_id", "duplicate_key"))
        .unionByName(dupes(batches, "stt_batches", "operation_name", "duplicate_operation_name"))
    )


AGE_BUCKETS = [(1.0, "under_1d"), (7.0, "1d_to_7d"), (30.0, "7d_to_30d")]
WAITING = ["waiting_source", "waiting_audio", "queued", "running", "failed"]


def stage_backlog(videos: DataFrame, as_of: Column) -> DataFrame:
    """Videos not done per stage and status, by days since their row last changed, as of ``as_of``.

    Shows where work piles up and how long it has been waiting.
    """
    long = videos.select(
        "updated_at",
        F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"{s}_status").alias("status")) for s in STAGES])),
    ).where(F.col("status").isin(WAITING))
    days = (F.unix_micros(as_of) - F.unix_micros(F.col("updated_at"))) / F.lit(86_400_000_000.0)
    bucket = F.lit("30d_or_more")
    for limit, name in reversed(AGE_BUCKETS):
        bucket = F.when(days < limit, F.lit(name)).otherwise(bucket)
    return long.groupBy("stage", "status", bucket.alias("age")).agg(F.count(F.lit(1)).alias("videos"))


def attempts_histogram(videos: DataFrame) -> DataFrame:
    """Per stage, videos by attempts made (0, 1, 2, 3, 4+), and how many of them are failed now.

    Many videos at 3 or more attempts point at inputs that keep failing rather than passing faults.
    """
    long = videos.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("stage"),
                        F.col(f"{s}_attempts").alias("attempts"),
                        F.col(f"{s}_status").alias("status"),
                    )
                    for s in STAGES
                ]
            )
        )
    )
    bucket = F.when(F.col("attempts") >= 4, F.lit("4+")).otherwise(F.col("attempts").cast("string"))
    return long.groupBy("stage", bucket.alias("attempts")).agg(
        F.count(F.lit(1)).alias("videos"), F.count_if(F.col("status") == "failed").alias("failed_now")
    )


def analysis_handoff(videos: DataFrame, files: DataFrame, analyzed: DataFrame, root: str) -> DataFrame:
    """Per downstream analysis and fully prepared video that it has not seen: the paths it needs.

    A video is ready when all its stages are done and its audio, frames and a
    transcript with text are on disk. Each ready video carries the analyses that have
    seen it, and only the missing ones become rows, so work done forms no pairs. The list of
    analyses is one row for all videos.
    """
    inventory = artifact_inventory(videos, files, root, keep=[*[f"{s}_status" for s in STAGES], "transcript_path"])
    done = F.lit(True)
    for s in STAGES:
        done = done & (F.col(f"{s}_status") == "done")
    ready = inventory.where(done & F.col("audio_exists") & (F.col("n_frames") > 0) & F.col("transcript_exists") & ~F.col("transcript_blank"))
    seen = analyzed.select(strip_ws(F.col("video_id")).alias("video_id"), "analysis")
    per_video = seen.groupBy("video_id").agg(F.collect_set("analysis").alias("seen"))
    every = analyzed.agg(F.collect_set("analysis").alias("analyses"))
    left = F.array_except("analyses", F.coalesce("seen", F.array().cast("array<string>")))
    return ready.join(per_video, "video_id", "left").crossJoin(F.broadcast(every)).select(
        F.explode(left).alias("analysis"), "video_id", audio_path(root, F.col("video_id")).alias("audio_path"),
        image_dir(root, F.col("video_id")).alias("image_dir"), "n_frames", "transcript_path",
    )


def video_timeline(videos: DataFrame, batches: DataFrame, polls: DataFrame, outcomes: DataFrame, analyzed: DataFrame) -> DataFrame:
    """Every dated event of each video in order: ``step`` from 1, ``at``, ``event`` and minutes since the step before.

    Events are seeding, the start and end of each stage (of the status table and of
    single runs), submission and answer of its recognition batch, and analyses.
    """
    event = lambda at, name: F.struct(at.alias("at"), name.alias("event"))
    own = [event(F.col("created_at"), F.lit("added"))]
    for s in STAGES:
        ended = F.when(F.col(f"{s}_status") == "failed", f"{s}_failed").otherwise(f"{s}_finished")
        own += [event(F.col(f"{s}_started_at"), F.lit(f"{s}_started")), event(F.col(f"{s}_finished_at"), ended)]
    answered = polls.where(F.col("done")).groupBy("operation_name").agg(F.min("polled_at").alias("answered_at"))
    asked = batches.select(F.col("batch_id").alias("transcription_batch_id"), "operation_name", "submitted_at").join(answered, "operation_name", "left")
    in_batch = videos.select("video_id", "transcription_batch_id").join(asked, "transcription_batch_id")
    stage = F.col("stage")
    ended = F.when(~F.col("ok"), F.concat(stage, F.lit("_failed"))).otherwise(F.concat(stage, F.lit("_finished")))
    runs = F.array(event(F.col("started_at"), F.concat(stage, F.lit("_started"))), event(F.col("finished_at"), ended))
    seen = event(F.col("analyzed_at"), F.concat(F.lit("analysed:"), F.col("analysis")))
    others = (
        outcomes.select("video_id", F.inline(runs))
        .unionByName(analyzed.select(strip_ws(F.col("video_id")).alias("video_id"), F.inline(F.array(seen))))
        .join(videos.select("video_id"), "video_id", "left_semi")
    )
    sent = F.array(event(F.col("submitted_at"), F.lit("submitted")), event(F.col("answered_at"), F.lit("answered")))
    events = videos.select("video_id", F.inline(F.array(*own))).unionByName(in_batch.select("video_id", F.inline(sent))).unionByName(others)
    events = events.where(F.col("at").isNotNull() & F.col("event").isNotNull()).distinct()
    in_order = Window.partitionBy("video_id").orderBy("at", "event")
    return events.select(
        "video_id", F.row_number().over(in_order).cast("long").alias("step"), "at", "event",
        minutes_between(F.col("at"), F.lag("at").over(in_order)).alias("minutes_since"),
    )
