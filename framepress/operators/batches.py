"""Recognition batches: packing uploads, matching members, reconciling polled results.

A batch lists up to five audio URIs. Its videos are the status-table rows
recording that batch id and URI. Everything here is a join keyed by
(batch id, URI) or by operation name; per-batch groups are bounded by the
batch size, so no group can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framepress.functions.errors import error_text, missing_result_text, missing_transcript_text
from framepress.functions.paths import SENTENCE_PANEL_FILE, TEXT_PANEL_FILE, TRANSCRIPT_FILE, result_file
from framepress.operators.operations import file_facts, latest_snapshots, operation_state
from framepress.operators.ranking import global_row_number
from framepress.operators.status import _apply, transcription_candidates
from framepress.schemas import BATCH_COLUMNS, DEFAULT_BATCH_SIZE, MAX_BATCH_SIZE, POLL_PASS_BATCHES

def batch_members(batches: DataFrame) -> DataFrame:
    """One row per batch and listed URI, ``member_index`` from 1 in list order."""
    return batches.select("batch_id", F.posexplode("gcs_uris").alias("pos", "gcs_uri")).select(
        "batch_id", (F.col("pos") + 1).cast("int").alias("member_index"), "gcs_uri"
    )


def batch_membership(batches: DataFrame, videos: DataFrame) -> DataFrame:
    """Each listed URI matched to the videos recording that batch and URI.

    Videos are first reduced to one row per (batch, URI) with the match count,
    so the join is one-to-one and both sides shuffle on the same key.
    """
    claims = (
        videos.where(F.col("transcription_batch_id").isNotNull() & F.col("gcs_uri").isNotNull())
        .groupBy(F.col("transcription_batch_id").alias("batch_id"), "gcs_uri")
        .agg(
            F.count(F.lit(1)).alias("n_matches"),
            F.max(F.struct("video_id", "transcription_status")).alias("m"),
        )
    )
    joined = batch_members(batches).join(claims, ["batch_id", "gcs_uri"], "left")
    one = F.col("n_matches") == 1
    return joined.select(
        "batch_id",
        "member_index",
        "gcs_uri",
        F.coalesce(F.col("n_matches"), F.lit(0)).cast("long").alias("n_matches"),
        F.when(one, F.col("m.video_id")).alias("video_id"),
        F.when(one, F.col("m.transcription_status")).alias("video_status"),
    )


def membership_error_text(batch_id: Column, uri: Column, n: Column) -> Column:
    return F.concat(
        F.lit("Batch "), batch_id, F.lit(" lists "), F.coalesce(uri, F.lit("null")), F.lit(" matching "),
        n.cast("string"), F.lit(" videos; expected exactly one."),
    )


def submitted_members(
    batches: DataFrame, polls: DataFrame, videos: DataFrame, statuses: tuple[str, ...] = ("submitted",)
) -> DataFrame:
    """Every member of every submitted batch with its operation's latest state and its outcome.

    Outcomes: pending (no poll, or not done), operation_failed, membership_error
    (some URI of the batch matches not exactly one video), then per member
    skipped, missing_result, file_error, missing_transcript or done.
    ``new_batch_status`` is what the batch becomes. A batch that lists no URI has one
    row with a null ``member_index``.
    """
    submitted = batches.where(F.col("status").isin(*statuses))
    # Polls of other operations, nearly all of a long history, are left out before anything is grouped.
    polls = polls.join(submitted.select("operation_name"), "operation_name", "left_semi")
    states = latest_snapshots(polls, with_results=False).select(
        "operation_name",
        operation_state(F.col("error"), F.col("done")).alias("state"),
        error_text(F.col("error")).alias("op_error"),
    )
    entries = file_facts(polls).select(
        "operation_name", F.col("audio_uri").alias("gcs_uri"), "source", "result_uri", error_text(F.col("error")).alias("file_error"),
        F.lit(True).alias("has_entry"), F.col("error.code").alias("file_code"),
    )
    # A batch without URIs still settles with its operation, so it has one row without a member.
    memberless = submitted.where(F.coalesce(F.size("gcs_uris"), F.lit(0)) <= 0).select("batch_id")
    members = batch_membership(submitted, videos).unionByName(memberless, allowMissingColumns=True)
    bad = F.max(F.coalesce(F.col("n_matches") != 1, F.lit(False)).cast("int")).over(Window.partitionBy("batch_id")) > 0
    m = (
        members.withColumn("batch_bad", bad)
        .join(submitted.select("batch_id", "operation_name"), "batch_id")
        .join(states, "operation_name", "left")
        .join(entries, ["operation_name", "gcs_uri"], "left")
    )
    state = F.coalesce(F.col("state"), F.lit("pending"))
    file_failed = F.col("file_code").isNotNull() & (F.col("file_code") != 0)
    outcome = (
        F.when(state == "pending", "pending")
        .when(state == "failed", "operation_failed")
        .when(F.col("batch_bad"), "membership_error")
        .when(F.col("member_index").isNull(), F.lit(None))
        .when(F.col("video_status") == "done", "skipped")
        .when(F.col("has_entry").isNull(), "missing_result")
        .when(file_failed, "file_error")
        .when(F.col("source") == "none", "missing_transcript")
        .otherwise("done")
    )
    error = (
        F.when(outcome == "operation_failed", F.col("op_error"))
        .when(outcome == "membership_error", membership_error_text(F.col("batch_id"), F.col("gcs_uri"), F.col("n_matches")))
        .when(outcome == "missing_result", missing_result_text(F.col("gcs_uri")))
        .when(outcome == "file_error", F.col("file_error"))
        .when(outcome == "missing_transcript", missing_transcript_text(F.col("gcs_uri")))
    )
    new_status = (
        F.when(state == "failed", "failed")
        .when((state == "done") & ~F.col("batch_bad"), "done")
        .otherwise("submitted")
    )
    return m.select(
        "batch_id",
        "member_index",
        "gcs_uri",
        "video_id",
        "n_matches",
        "operation_name",
        state.alias("state"),
        outcome.alias("outcome"),
        error.alias("error"),
        new_status.alias("new_batch_status"),
        "source",
        "result_uri",
    )


def hold_for_files(members: DataFrame, files: DataFrame) -> DataFrame:
    """``members`` (of ``submitted_members``), where batches with a result file that has not arrived stay submitted.

    A done member whose stored file is not in ``files`` becomes ``waiting_file``, with
    an error that names the file; all other members of its batch become ``held``.
    """
    here = files.select("result_uri", F.lit(True).alias("_here")).distinct()
    needs = (F.col("outcome") == "done") & F.col("source").isin("stored", "legacy_stored")
    m = members.join(here, "result_uri", "left").withColumn("_waits", F.coalesce(needs & F.col("_here").isNull(), F.lit(False)))
    m = m.withColumn("_held", F.max("_waits").over(Window.partitionBy("batch_id")))
    waiting = F.concat(F.lit("Result file "), F.col("result_uri"), F.lit(" has not arrived."))
    changes = {
        "outcome": F.when(F.col("_waits"), "waiting_file").when(F.col("_held"), "held").otherwise(F.col("outcome")),
        "error": F.when(F.col("_waits"), waiting).when(~F.col("_held"), F.col("error")),
        "new_batch_status": F.when(F.col("_held"), "submitted").otherwise(F.col("new_batch_status")),
    }
    return m.select(*[changes.get(c, F.col(c)).alias(c) for c in members.columns])


def reconcile_results(batches: DataFrame, polls: DataFrame, videos: DataFrame) -> DataFrame:
    """Members of submitted batches whose operation finished without error, each classed."""
    m = submitted_members(batches, polls, videos)
    return m.where((F.col("state") == "done") & F.col("member_index").isNotNull()).select("batch_id", "member_index", "gcs_uri", "video_id", "outcome", "error")


def batch_failure_cascade(batches: DataFrame, polls: DataFrame, videos: DataFrame) -> DataFrame:
    """Videos of submitted batches whose operation failed, not already done, with the error."""
    submitted = batches.where(F.col("status") == "submitted").select("batch_id", "operation_name")
    snaps = latest_snapshots(polls.join(submitted, "operation_name", "left_semi"), with_results=False)
    failed_ops = snaps.where(operation_state(F.col("error"), F.col("done")) == "failed").select(
        "operation_name", error_text(F.col("error")).alias("error")
    )
    failed = submitted.join(failed_ops, "operation_name").select(F.col("batch_id").alias("transcription_batch_id"), "error")
    v = videos.where(F.col("transcription_status") != "done").select("video_id", "transcription_batch_id")
    return v.join(failed, "transcription_batch_id").select(
        "video_id", F.col("transcription_batch_id").alias("batch_id"), "error"
    )


def latest_uploads(outcomes: DataFrame) -> DataFrame:
    """Per video, its upload outcome with the latest start (identical rows once; ties: ok true first)."""
    ups = outcomes.where(F.col("stage") == "upload").distinct()
    rank = F.when(F.col("ok"), 2).when(~F.col("ok"), 1).otherwise(0)
    agg = ups.groupBy("video_id").agg(
        F.max_by(
            F.struct("run_id", "started_at", "finished_at", "ok", "gcs_uri", "error"),
            F.struct("started_at", rank.alias("r"), F.coalesce(F.col("gcs_uri"), F.lit("")).alias("u")),
        ).alias("u")
    )
    return agg.select("video_id", "u.*")


def batch_packing(uploads: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Successful uploads packed in video-id order into batches of ``batch_size``; the last may be short.

    ``uploads`` is the output of ``latest_uploads``. Ranks are global but
    computed range partition by range partition.
    """
    if not 1 <= batch_size <= MAX_BATCH_SIZE:
        raise ValueError(f"batch size must be between 1 and {MAX_BATCH_SIZE}")
    good = uploads.where(F.col("ok") & F.col("gcs_uri").isNotNull() & (F.col("gcs_uri") != "")).select(
        "video_id", "gcs_uri", "finished_at"
    )
    ranked = global_row_number(good, ["video_id"])
    return ranked.select(
        "video_id",
        "gcs_uri",
        "finished_at",
        (F.floor((F.col("rank") - 1) / batch_size) + 1).cast("long").alias("batch_seq"),
        (F.pmod(F.col("rank") - 1, F.lit(batch_size)) + 1).cast("int").alias("position"),
    )


def packed_batches(packed: DataFrame, run_key: Column) -> DataFrame:
    """One row per packed batch: a repeatable id from the run and its member URIs, and the URIs in order.

    The id is an MD5 of the run key and the member URIs, so a retried run hands
    the submitter the same id and it can refuse to submit twice.
    """
    per = packed.groupBy("batch_seq").agg(
        F.array_sort(F.collect_list(F.struct("position", "gcs_uri"))).alias("m"),
        F.max("finished_at").alias("submitted_at"),
    )
    uris = F.transform("m", lambda x: x["gcs_uri"])
    return per.select(
        "batch_seq",
        F.md5(F.concat_ws("\n", run_key, F.array_join(uris, "\n"))).alias("batch_id"),
        uris.alias("gcs_uris"),
        "submitted_at",
    )


def merge_submissions(
    videos: DataFrame,
    outcomes: DataFrame,
    output_root: str,
    run_key: Column,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """The status table after an upload run, and the new batch rows.

    Only transcription candidates are affected. A failed upload fails its
    video (one more attempt, batch id cleared, URI kept); successful ones are
    packed, every packed batch is recorded as submitted, and its videos become
    running with the new URI and batch id. Crashed uploads change nothing.
    """
    cands = transcription_candidates(videos, output_root).select("video_id")
    ups = latest_uploads(outcomes).join(cands, "video_id", "left_semi")
    packed = batch_packing(ups, batch_size)
    new_batches = packed_batches(packed, run_key)
    members = packed.join(new_batches.select("batch_seq", "batch_id"), "batch_seq").select(
        "video_id", F.col("batch_id").alias("new_batch_id")
    )
    events = ups.select("video_id", F.col("ok").alias("u_ok"), F.col("finished_at").alias("u_finished"),
                        F.col("gcs_uri").alias("u_uri"), F.col("error").alias("u_error")).join(members, "video_id", "left")
    v = videos.join(events, "video_id", "left")
    failed = ~F.col("u_ok")
    accepted = F.col("new_batch_id").isNotNull()
    changed = F.coalesce(failed | accepted, F.lit(False))
    values = {
        "transcription_status": F.when(accepted, "running").otherwise("failed"),
        "transcription_attempts": F.col("transcription_attempts") + 1,
        "transcription_started_at": F.col("u_finished"),
        "transcription_finished_at": F.when(accepted, F.lit(None).cast("timestamp")).otherwise(F.col("u_finished")),
        "transcription_error": F.when(accepted, F.lit(None).cast("string")).otherwise(F.col("u_error")),
        "gcs_uri": F.when(accepted, F.col("u_uri")).otherwise(F.col("gcs_uri")),
        "transcription_batch_id": F.when(accepted, F.col("new_batch_id")).otherwise(F.lit(None).cast("string")),
        "updated_at": F.col("u_finished"),
    }
    new_videos = _apply(v.withColumn("changed", changed), values)
    batch_rows = new_batches.select(
        "batch_id",
        F.concat(F.lit("pending-submit/"), F.col("batch_id")).alias("operation_name"),
        F.lit("submitted").alias("status"),
        "gcs_uris",
        "submitted_at",
        F.lit(None).cast("timestamp").alias("finished_at"),
        F.lit(None).cast("string").alias("error"),
        F.col("submitted_at").alias("created_at"),
        F.col("submitted_at").alias("updated_at"),
    ).select(*BATCH_COLUMNS)
    return new_videos, batch_rows


def submission_summary(videos: DataFrame, outcomes: DataFrame, output_root: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Counters of one submission run; every packed batch counts as accepted.

    Packing numbers good uploads 1..N without gaps, so the batch count is
    ceil(N / batch_size) and needs no ranking.
    """
    cands = transcription_candidates(videos, output_root).select("video_id", F.lit(True).alias("is_candidate"))
    ups = latest_uploads(outcomes).join(cands, "video_id", "left")
    cand = F.coalesce(F.col("is_candidate"), F.lit(False))
    good = F.col("ok") & F.col("gcs_uri").isNotNull() & (F.col("gcs_uri") != "")
    counts = ups.agg(
        F.count_if(cand).alias("selected"),
        F.count_if(cand & good).alias("uploaded"),
        F.count_if(cand & ~F.col("ok")).alias("upload_failed"),
        F.count_if(good).alias("n_packed"),
    )
    return counts.select(
        F.col("selected").cast("long").alias("selected"),
        F.col("uploaded").cast("long").alias("uploaded"),
        F.col("upload_failed").cast("long").alias("upload_failed"),
        F.ceil(F.col("n_packed") / F.lit(batch_size)).cast("long").alias("batches_submitted"),
        F.lit(0).cast("long").alias("rejected_batch_videos"),
        F.col("upload_failed").cast("long").alias("failed_total"),
    )


def poll_events(members: DataFrame, cascade: DataFrame) -> DataFrame:
    """One event per video from reconciled members and failed operations.

    ``members`` is ``submitted_members``; ``cascade`` is ``batch_failure_cascade``.
    A video listed at several positions keeps its first.
    """
    rec = members.where(F.col("outcome").isin("done", "missing_result", "file_error", "missing_transcript")).where(
        F.col("video_id").isNotNull()
    )
    rec_events = rec.groupBy("video_id").agg(
        F.min_by(F.struct(F.col("outcome").alias("kind"), "error"), "member_index").alias("e")
    )
    fail_events = cascade.select("video_id", F.struct(F.lit("failed").alias("kind"), "error").alias("e"))
    both = rec_events.unionByName(fail_events)
    return both.groupBy("video_id").agg(F.min_by("e", F.when(F.col("e.kind") == "failed", 1).otherwise(0)).alias("e"))


def merge_poll_videos(videos: DataFrame, events: DataFrame, output_root: str, run_time: Column) -> DataFrame:
    """The status table after a poll pass, all 31 columns plus ``changed``. Done videos never change."""
    v = videos.join(events, "video_id", "left")
    has = F.col("e").isNotNull() & (F.col("transcription_status") != "done")
    done = F.col("e.kind") == "done"
    vid = F.col("video_id")
    values = {
        "transcription_status": F.when(done, "done").otherwise("failed"),
        "transcription_finished_at": run_time,
        "transcription_error": F.when(done, F.lit(None).cast("string")).otherwise(F.col("e.error")),
        "transcript_path": F.when(done, result_file(output_root, vid, TRANSCRIPT_FILE)).otherwise(F.col("transcript_path")),
        "text_panel_path": F.when(done, result_file(output_root, vid, TEXT_PANEL_FILE)).otherwise(F.col("text_panel_path")),
        "sentence_panel_path": F.when(done, result_file(output_root, vid, SENTENCE_PANEL_FILE)).otherwise(
            F.col("sentence_panel_path")
        ),
        "updated_at": run_time,
    }
    return _apply(v.withColumn("changed", F.coalesce(has, F.lit(False))), values)


def merge_poll_batches(batches: DataFrame, members: DataFrame, run_time: Column) -> DataFrame:
    """The batch table after a poll pass: failed operations fail, reconciled batches are done,
    batches with a membership error or a missing result file stay submitted with the error recorded."""
    per_batch = members.groupBy("batch_id").agg(
        F.first("new_batch_status").alias("new_status"),
        F.first("state").alias("state"),
        F.min_by("error", F.when(F.col("outcome").isin("membership_error", "waiting_file"), F.col("member_index"))).alias("m_error"),
        F.max(F.when(F.col("outcome") == "operation_failed", F.col("error"))).alias("op_error"),
    )
    b = batches.join(per_batch, "batch_id", "left")
    settled = F.col("new_status").isin("done", "failed")
    errored = (F.col("state") == "done") & (F.col("new_status") == "submitted")
    values = {
        "status": F.when(settled, F.col("new_status")).otherwise(F.col("status")),
        "finished_at": F.when(settled, run_time).otherwise(F.col("finished_at")),
        "error": F.when(F.col("new_status") == "failed", F.col("op_error"))
        .when(F.col("new_status") == "done", F.lit(None).cast("string"))
        .when(errored, F.col("m_error"))
        .otherwise(F.col("error")),
        "updated_at": F.when(settled | errored, run_time).otherwise(F.col("updated_at")),
    }
    return b.select(*[values[c].alias(c) if c in values else F.col(c) for c in BATCH_COLUMNS])


def oldest_submitted(batches: DataFrame, n: int = POLL_PASS_BATCHES) -> DataFrame:
    """The ``n`` oldest submitted batches, which one poll pass checks."""
    return (
        batches.where(F.col("status") == "submitted")
        .orderBy("submitted_at", "batch_id")
        .limit(n)
    )


def poll_summary(batches: DataFrame, polls: DataFrame, videos: DataFrame, n: int = POLL_PASS_BATCHES) -> DataFrame:
    """Counters of one poll pass over the ``n`` oldest submitted batches.

    The checked set is at most ``n`` rows, so its per-batch facts are
    broadcast onto the batch table, which is then counted in one pass.
    """
    checked = oldest_submitted(batches, n)
    # At most n batches are checked, so their ids are a bounded broadcast that
    # keeps only their videos before any aggregation.
    ids = F.broadcast(checked.select(F.col("batch_id").alias("transcription_batch_id")))
    their_videos = videos.join(ids, "transcription_batch_id", "left_semi")
    members = submitted_members(checked, polls, their_videos)
    per_batch = members.groupBy("batch_id").agg(
        F.first("state").alias("state"),
        F.first("new_batch_status").alias("new_status"),
        F.count_if(F.col("outcome") == "done").alias("done_videos"),
        F.count_if(F.col("outcome").isin("missing_result", "file_error", "missing_transcript")).alias("failed_videos"),
    )
    cascade = batch_failure_cascade(checked, polls, their_videos).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("cascaded")
    )
    facts = (
        checked.select("batch_id", F.lit(True).alias("is_checked"))
        .join(per_batch, "batch_id", "left")
        .join(cascade, "batch_id", "left")
    )
    b = batches.select("batch_id", "status").join(F.broadcast(facts), "batch_id", "left")
    chk = F.coalesce(F.col("is_checked"), F.lit(False))
    state = F.coalesce(F.col("state"), F.lit("pending"))
    c = b.agg(
        F.count_if(chk).alias("checked"),
        F.count_if(chk & (state == "pending")).alias("pending"),
        F.count_if(chk & (F.col("new_status") == "done")).alias("done_batches"),
        F.count_if(chk & (state == "failed")).alias("failed_batches"),
        F.count_if(chk & (state == "done") & (F.col("new_status") == "submitted")).alias("errored_batches"),
        F.coalesce(F.sum("done_videos"), F.lit(0)).alias("done_videos"),
        (F.coalesce(F.sum("failed_videos"), F.lit(0)) + F.coalesce(F.sum("cascaded"), F.lit(0))).alias("failed_videos"),
        F.count_if(F.col("status") == "submitted").alias("submitted_total"),
    )
    return c.select(
        *[F.col(x).cast("long").alias(x) for x in ["checked", "pending", "done_batches", "failed_batches", "errored_batches", "done_videos", "failed_videos"]],
        (F.col("submitted_total") - F.col("done_batches") - F.col("failed_batches")).cast("long").alias("still_submitted"),
    )


def poll_phases(n_batches: int, first_unsettled: list[int], window: int) -> list[tuple[int, int, int, int]]:
    """Pass arithmetic of a poll loop, as (start, end, first_pass, step) position ranges.

    Positions 1..n_batches are the initially submitted batches, oldest first;
    ``first_unsettled`` holds the (1-based) positions of the first ``window``
    batches that never settle. Each pass polls the ``window`` oldest batches
    still submitted: the u unsettled ones seen so far plus ``window - u`` new
    ones. While u stays the same, passes advance by a fixed step, so the whole
    schedule is at most ``window`` arithmetic progressions. The loop stops
    after a pass that settles nothing, which happens once u reaches ``window``
    or every batch has been seen.
    """
    p = sorted(first_unsettled)[:window]
    phases = []
    n, k = 0, 0
    while n < n_batches:
        u = sum(1 for x in p if x <= n)
        if u >= window:
            break
        step = window - u
        nxt = p[u] if u < len(p) else None
        target = n_batches if nxt is None else min(nxt, n_batches)
        passes = -(-(target - n) // step)
        end = min(n + passes * step, n_batches)
        phases.append((n, end, k, step))
        n, k = end, k + passes
    return phases


def poll_loop_schedule(batches: DataFrame, polls: DataFrame, videos: DataFrame, window: int = 10) -> DataFrame:
    """The pass in which each initially submitted batch settles under repeated poll passes.

    Batches are ordered by (submitted_at, batch_id) with a distributed global
    rank. Only the positions of the first ``window`` unsettled batches (a
    top-k) and the batch count reach the driver; the pass of every position is
    then a closed-form column expression.
    """
    members = submitted_members(batches, polls, videos)
    outcome = members.groupBy("batch_id").agg(F.first("new_batch_status").alias("new_status"))
    submitted = batches.where(F.col("status") == "submitted").select("batch_id", "submitted_at")
    ranked = global_row_number(
        submitted.join(outcome, "batch_id", "left").withColumn(
            "settles", F.coalesce(F.col("new_status").isin("done", "failed"), F.lit(False))
        ),
        ["submitted_at", "batch_id"],
        name="pos",
    )
    n_batches = ranked.count()
    heads = [r["pos"] for r in ranked.where(~F.col("settles")).orderBy("pos").limit(window).select("pos").collect()]
    phases = poll_phases(n_batches, heads, window)
    pos = F.col("pos")
    settled_pass = F.lit(None).cast("long")
    for start, end, first_pass, step in reversed(phases):
        settled_pass = F.when(
            (pos > start) & (pos <= end), F.lit(first_pass) + F.ceil((pos - F.lit(start)) / F.lit(step))
        ).otherwise(settled_pass)
    settled_pass = F.when(F.col("settles"), settled_pass).cast("long")
    return ranked.select(
        "batch_id",
        settled_pass.alias("settled_pass"),
        F.when(settled_pass.isNotNull(), F.col("new_status")).otherwise(F.lit("submitted")).alias("final_status"),
    )


def pass_counters(members: DataFrame, cascade: DataFrame) -> DataFrame:
    """Counters of one collection pass over the batches in ``members`` (one row)."""
    per_batch = members.groupBy("batch_id").agg(
        F.first("state").alias("state"),
        F.first("new_batch_status").alias("new_status"),
        F.count_if(F.col("outcome") == "done").alias("done_videos"),
        F.count_if(F.col("outcome").isin("missing_result", "file_error", "missing_transcript")).alias("failed_videos"),
        F.lit(0).cast("long").alias("cascaded"),
    )
    cascaded = cascade.groupBy("batch_id").agg(
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("new_status"),
        F.lit(0).cast("long").alias("done_videos"),
        F.lit(0).cast("long").alias("failed_videos"),
        F.count(F.lit(1)).alias("cascaded"),
    )
    rows = per_batch.unionByName(cascaded)
    return rows.agg(
        F.count_if(F.col("state").isNotNull()).alias("checked"),
        F.count_if(F.col("state") == "pending").alias("pending"),
        F.count_if(F.col("new_status") == "done").alias("done_batches"),
        F.count_if(F.col("state") == "failed").alias("failed_batches"),
        F.count_if((F.col("state") == "done") & (F.col("new_status") == "submitted")).alias("errored_batches"),
        F.coalesce(F.sum("done_videos"), F.lit(0)).cast("long").alias("done_videos"),
        (F.coalesce(F.sum("failed_videos"), F.lit(0)) + F.coalesce(F.sum("cascaded"), F.lit(0))).cast("long").alias(
            "failed_videos"
        ),
    )
