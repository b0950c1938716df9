"""Collecting polled batches: every member outcome, the state changes, and a repeat that changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from framepress.operators import batches as B
from framepress.plans.batch_jobs import collect_tables, finish_downloads
from framepress.plans.settings import Layout
from framepress.sources.state_store import read_flagged_videos, read_state
from tests.builders import T0, batches_df, entry, inline_words, polls_df, stored_df, video, videos_df

G = "gs://bucket/stt_inputs/"
RUN_TIME = dt.datetime(2026, 4, 1, 0, 0, 0)
LAYOUT = Layout(output_root="/out", bucket_uri="gs://bucket")


def scenario(spark):
    vids = [
        video("a", gcs_uri=G + "a.wav", transcription_batch_id="B1"),
        video("b", gcs_uri=G + "b.wav", transcription_batch_id="B1"),
        video("c", gcs_uri=G + "c.wav", transcription_batch_id="B2"),
        video("d", gcs_uri=G + "d.wav", transcription_batch_id="B3"),
        video("e", gcs_uri=G + "e.wav", transcription_batch_id="B4"),
        video("f", gcs_uri=G + "f.wav", transcription_batch_id="B5", transcription_status="done"),
        video("g", gcs_uri=G + "g.wav", transcription_batch_id="B5"),
        video("h", gcs_uri=G + "h.wav", transcription_batch_id="B5"),
        video("i", gcs_uri=G + "i.wav", transcription_batch_id="B6"),
        video("j", gcs_uri=G + "j.wav", transcription_batch_id="B6"),
        video("k", gcs_uri=G + "k.wav", transcription_batch_id="B6"),
        video("m", gcs_uri=G + "m.wav", transcription_batch_id="B7"),
    ]
    batches = [
        dict(batch_id="B1", operation_name="op1", gcs_uris=[G + "a.wav", G + "b.wav"]),
        dict(batch_id="B2", operation_name="op2", gcs_uris=[G + "c.wav"]),
        dict(batch_id="B3", operation_name="op3", gcs_uris=[G + "d.wav"]),
        dict(batch_id="B4", operation_name="op4", gcs_uris=[G + "e.wav"]),
        dict(batch_id="B5", operation_name="op5", gcs_uris=[G + "f.wav", G + "g.wav", G + "h.wav"]),
        dict(batch_id="B6", operation_name="op6", gcs_uris=[G + "i.wav", G + "j.wav"]),
        dict(batch_id="B7", operation_name="op7", gcs_uris=[G + "m.wav"]),
        dict(batch_id="B8", operation_name="op8", gcs_uris=[G + "z.wav"], status="done", finished_at=T0),
    ]
    later = T0 + dt.timedelta(minutes=5)
    # Made-up operation states and service error messages for the test.
    polls = [
        # B1: done; a has an inline transcript, b a file error with code 3.
        dict(operation_name="op1", done=True, polled_at=later, file_results=[
            entry(G + "a.wav", inline_result=inline_words("hello", "world.")),
            entry(G + "b.wav", error={"code": 3, "message": "bad audio"})]),
        dict(operation_name="op1", done=False),
        # B2: operation error 13.
        dict(operation_name="op2", done=True, error={"code": 13, "message": "Internal error encountered."}),
        # B3: not done yet.
        dict(operation_name="op3", done=None),
        # B4: empty inline result next to a stored one.
        dict(operation_name="op4", done=True, file_results=[
            entry(G + "e.wav", inline_result={"results": []}, cloud_storage_uri="gs://bucket/stt_results/B4/e.json")]),
        # B5: f already done (skipped), g missing from the results, h without any transcript.
        dict(operation_name="op5", done=True, file_results=[entry(G + "f.wav"), entry(G + "h.wav")]),
        # B6: k also claims i's URI, so the batch cannot be matched.
        dict(operation_name="op6", done=True, file_results=[entry(G + "i.wav"), entry(G + "j.wav")]),
        # B7: operation error with no message.
        dict(operation_name="op7", done=True, error={"code": 9, "message": ""}),
    ]
    vids[10]["gcs_uri"] = G + "i.wav"
    stored = [("gs://bucket/stt_results/B4/e.json", [{"alternatives": [{"transcript": "from gcs.", "confidence": 1.0, "words": [
        {"word": "from", "start_offset": "0s", "end_offset": "0.5s"}, {"word": "gcs.", "start_offset": "0.5s", "end_offset": "1s"}]}],
        "language_code": "en-US"}])]
    return videos_df(spark, vids), batches_df(spark, batches), polls_df(spark, polls), stored_df(spark, stored)


def test_member_outcomes(spark):
    v, b, p, _ = scenario(spark)
    got = {(r.batch_id, r.member_index): (r.video_id, r.outcome, r.error, r.new_batch_status)
           for r in B.submitted_members(b, p, v).collect()}
    assert got[("B1", 1)] == ("a", "done", None, "done")
    assert got[("B1", 2)] == ("b", "file_error", "bad audio", "done")
    assert got[("B2", 1)] == ("c", "operation_failed", "Internal error encountered.", "failed")
    assert got[("B3", 1)] == ("d", "pending", None, "submitted")
    assert got[("B4", 1)] == ("e", "done", None, "done")
    assert got[("B5", 1)] == ("f", "skipped", None, "done")
    assert got[("B5", 2)] == ("g", "missing_result", f"Google response missing result for {G}g.wav.", "done")
    assert got[("B5", 3)] == ("h", "missing_transcript", f"Google response missing transcript for {G}h.wav.", "done")
    assert got[("B6", 1)][0] is None and got[("B6", 1)][1] == "membership_error" and got[("B6", 1)][3] == "submitted"
    assert got[("B6", 2)][:2] == ("j", "membership_error")
    assert got[("B7", 1)] == ("m", "operation_failed", "Google operation failed with code 9.", "failed")
    assert ("B8", 1) not in got
    cascade = {r.video_id: r.error for r in B.batch_failure_cascade(b, p, v).collect()}
    assert cascade == {"c": "Internal error encountered.", "m": "Google operation failed with code 9."}


def test_collect_writes_state_and_repeat_changes_nothing(spark, scratch):
    v, b, p, s = scenario(spark)
    collect_tables(spark, b, p, v, s, f"{scratch}/run1", F.lit(RUN_TIME), LAYOUT, export_root=f"{scratch}/files")
    assert spark.read.parquet(f"{scratch}/run1/missing_downloads").count() == 0
    counters = spark.read.parquet(f"{scratch}/run1/poll_counters").collect()[0]
    assert (counters.checked, counters.pending, counters.done_batches, counters.failed_batches, counters.errored_batches) == (7, 1, 3, 2, 1)
    assert counters.done_videos == 2 and counters.failed_videos == 5
    with open(f"{scratch}/files/e/result_temp/script_google.txt", encoding="utf-8") as fh:
        assert fh.read() == "from gcs."
    videos = {r.video_id: r for r in read_flagged_videos(spark, f"{scratch}/run1").collect()}
    assert videos["a"].transcription_status == "done" and videos["a"].transcript_path == "/out/a/result_temp/script_google.txt"
    assert videos["a"].sentence_panel_path == "/out/a/result_temp/google_sentence_panel.csv"
    assert videos["b"].transcription_status == "failed" and videos["b"].transcription_error == "bad audio"
    assert videos["c"].transcription_status == "failed" and videos["c"].transcription_error == "Internal error encountered."
    assert videos["d"].transcription_status == "running" and not videos["d"].changed
    assert videos["e"].transcription_status == "done"
    assert not videos["f"].changed and videos["g"].transcription_status == "failed" and videos["h"].transcription_status == "failed"
    assert not videos["i"].changed and not videos["j"].changed
    batches = {r.batch_id: r for r in spark.read.parquet(f"{scratch}/run1/transcription_batches").collect()}
    assert [batches[x].status for x in ("B1", "B2", "B3", "B4", "B5", "B6", "B7", "B8")] == [
        "done", "failed", "submitted", "done", "done", "submitted", "failed", "done"]
    assert batches["B2"].error == "Internal error encountered." and batches["B1"].error is None
    assert batches["B6"].error is not None and batches["B3"].error is None
    texts = {r.video_id: r.transcript_text for r in spark.read.parquet(f"{scratch}/run1/transcripts").collect()}
    assert texts == {"a": "hello world.", "e": "from gcs."}
    sentences = spark.read.parquet(f"{scratch}/run1/sentence_panel").collect()
    assert {(r.video_id, r.text) for r in sentences} == {("a", "hello world."), ("e", "from gcs.")}

    v2, b2 = read_state(spark, f"{scratch}/run1")
    collect_tables(spark, b2, p, v2, s, f"{scratch}/run2", F.lit(RUN_TIME), LAYOUT, export_root=f"{scratch}/files2")
    again = read_flagged_videos(spark, f"{scratch}/run2")
    assert again.where("changed").count() == 0
    b3 = spark.read.parquet(f"{scratch}/run2/transcription_batches")
    assert sorted(b3.collect()) == sorted(b2.collect())


def test_late_result_file_gives_the_same_tables(spark, scratch):
    v, b, p, s = scenario(spark)
    collect_tables(spark, b, p, v, s, f"{scratch}/on_time", F.lit(RUN_TIME), LAYOUT, export_root=f"{scratch}/f1")
    collect_tables(spark, b, p, v, s.limit(0), f"{scratch}/early", F.lit(RUN_TIME), LAYOUT, export_root=f"{scratch}/f2")
    assert [r.video_id for r in spark.read.parquet(f"{scratch}/early/missing_downloads").collect()] == ["e"]
    assert finish_downloads(spark, f"{scratch}/early", p, s.limit(0), f"{scratch}/wait").count() == 1
    assert finish_downloads(spark, f"{scratch}/wait", p, s, f"{scratch}/late", f"{scratch}/f2").count() == 0
    for table in ("word_panel", "sentence_panel", "transcripts"):
        on_time = spark.read.parquet(f"{scratch}/on_time/{table}").where("video_id = 'e'").collect()
        assert on_time and sorted(spark.read.parquet(f"{scratch}/late/{table}").collect()) == sorted(on_time)
    with open(f"{scratch}/f2/e/result_temp/script_google.txt", encoding="utf-8") as fh:
        assert fh.read() == "from gcs."


def test_poll_summary_counts(spark):
    v, b, p, _ = scenario(spark)
    s = B.poll_summary(b, p, v).collect()[0]
    assert (s.checked, s.pending, s.done_batches, s.failed_batches, s.errored_batches) == (7, 1, 3, 2, 1)
    assert s.done_videos == 2 and s.failed_videos == 3 + 2 and s.still_submitted == 2


def test_scenario_against_sql_statements(spark, scratch):
    from framepress.plans import batch_jobs, transcript_jobs
    from tests.sqlcheck import assert_same, duck

    v, b, p, s = scenario(spark)
    folder = f"{scratch}/tables"
    for name, df in (("video_state", v), ("stt_batches", b), ("batch_operations", p), ("stored_results", s)):
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    con = duck(folder)
    checks = {
        batch_jobs.reconcile_results: batch_jobs.RECONCILE_RESULTS_SQL,
        batch_jobs.collect_batch_results: batch_jobs.COLLECT_BATCH_RESULTS_SQL,
        batch_jobs.merge_poll_outcomes: batch_jobs.MERGE_POLL_OUTCOMES_SQL,
        batch_jobs.poll_summary: batch_jobs.POLL_SUMMARY_SQL,
        batch_jobs.batch_failure_cascade: batch_jobs.BATCH_FAILURE_CASCADE_SQL,
        batch_jobs.transcript_source: batch_jobs.TRANSCRIPT_SOURCE_SQL,
        batch_jobs.latest_operation_state: batch_jobs.LATEST_OPERATION_STATE_SQL,
        transcript_jobs.inline_word_panel: batch_jobs.INLINE_WORD_PANEL_SQL,
    }
    for job, sql in checks.items():
        assert_same(job(spark, folder), con, sql)
