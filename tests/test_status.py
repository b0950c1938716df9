"""Merges of worker outcomes, repairs, resume rules and table checks on small hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F

from framepress.operators import reports as R
from framepress.operators import status as S
from tests.builders import T0, batches_df, outcomes_df, video, videos_df

LATER = T0 + dt.timedelta(hours=1)


def test_audio_merge(spark):
    v = videos_df(spark, [
        video("ok", audio_status="queued", audio_attempts=0, transcription_status="waiting_audio"),
        video("bad", audio_status="failed", audio_attempts=2, audio_output_path="/old.wav", transcription_status="waiting_audio"),
        video("crash", audio_status="queued", audio_attempts=0),
        video("done", audio_status="done", audio_attempts=1),
        video("two", audio_status="queued", audio_attempts=0, transcription_status="waiting_audio"),
    ])
    o = outcomes_df(spark, [
        dict(video_id="ok", stage="audio", finished_at=LATER, ok=True, output_path="/new.wav"),
        dict(video_id="ok", stage="audio", finished_at=LATER, ok=True, output_path="/new.wav"),
        dict(video_id="bad", stage="audio", finished_at=LATER, ok=False, error="decoder failed"),
        dict(video_id="crash", stage="audio"),
        dict(video_id="done", stage="audio", ok=False, error="ignored"),
        dict(video_id="ghost", stage="audio", ok=True),
        dict(video_id="two", stage="audio", run_id="run-0", ok=False, finished_at=T0, error="first"),
        dict(video_id="two", stage="audio", run_id="run-2", started_at=LATER, finished_at=LATER, ok=True, output_path="/t.wav"),
        dict(video_id="ok", stage="image", ok=False),
    ])
    got = {r.video_id: r for r in S.merge_stage_outcomes(v, o, "audio").collect()}
    assert set(got) == {"ok", "bad", "crash", "done", "two"}
    ok = got["ok"]
    assert (ok.audio_status, ok.audio_attempts, ok.audio_output_path, ok.transcription_status, ok.updated_at) == (
        "done", 1, "/new.wav", "queued", LATER)
    bad = got["bad"]
    assert (bad.audio_status, bad.audio_attempts, bad.audio_output_path, bad.audio_error) == ("failed", 3, "/old.wav", "decoder failed")
    assert bad.transcription_status == "waiting_audio"
    crash = got["crash"]
    assert (crash.audio_status, crash.audio_finished_at, crash.audio_error, crash.updated_at) == ("running", None, None, T0)
    assert not got["done"].changed and got["done"].audio_status == "done"
    two = got["two"]
    assert (two.audio_status, two.audio_attempts, two.audio_started_at) == ("done", 2, LATER)


def test_transcription_merge_sets_sibling_panels(spark):
    v = videos_df(spark, [video("t", transcription_status="queued", transcription_attempts=0)])
    o = outcomes_df(spark, [dict(video_id="t", stage="transcription", ok=True, finished_at=LATER,
                                 output_path="/out/t/result_temp/script_google.txt")])
    r = S.merge_stage_outcomes(v, o, "transcription").collect()[0]
    assert r.text_panel_path == "/out/t/result_temp/text_panel_google.csv"
    assert r.sentence_panel_path == "/out/t/result_temp/google_sentence_panel.csv"


def test_requeue_internal_errors_is_idempotent(spark):
    v = videos_df(spark, [
        video("x", transcription_status="failed", transcription_error="500 INTERNAL ERROR encountered", gcs_uri="gs://b/x", transcription_batch_id="B"),
        video("y", transcription_status="failed", transcription_error="İnternal error"),
        video("z", transcription_status="failed", transcription_error=None),
        video("w", transcription_status="done", transcription_error="internal error"),
    ])
    run = F.lit(LATER)
    once = S.requeue_internal_errors(v, run)
    got = {r.video_id: r for r in once.collect()}
    assert got["x"].changed and got["x"].transcription_status == "queued" and got["x"].gcs_uri is None
    assert got["x"].transcription_attempts == 1 and got["x"].updated_at == LATER
    assert not got["y"].changed and not got["z"].changed and not got["w"].changed
    twice = S.requeue_internal_errors(once.drop("changed"), run)
    assert twice.where("changed").count() == 0


def test_requeue_empty_transcripts(spark):
    v = videos_df(spark, [
        video("gone", transcription_status="done", transcript_path="/o/gone.txt"),
        video("empty", transcription_status="done", transcript_path="/o/empty.txt"),
        video("blank", transcription_status="done", transcript_path="/o/blank.txt"),
        video("fine", transcription_status="done", transcript_path="/o/fine.txt"),
        video("nopath", transcription_status="done", transcript_path=None),
    ])
    files = spark.createDataFrame(
        [("/o/empty.txt", 0, None), ("/o/blank.txt", 5, " \n\t　 "), ("/o/fine.txt", 9, "some text")],
        "path string, size_bytes long, text_head string",
    )
    got = {r.video_id: r.changed for r in S.requeue_empty_transcripts(v, files, F.lit(LATER)).collect()}
    assert got == {"gone": True, "empty": True, "blank": True, "fine": False, "nopath": False}


def test_resume_rules(spark):
    root = "/out"
    v = videos_df(spark, [
        video("a1", audio_status="done"),
        video("a2", audio_status="failed"),
        video("a3", audio_status="done", image_status="queued", frame_count=None),
        video("a4", audio_status="running", image_status="waiting_source", transcription_status="done",
              transcript_path="p", text_panel_path="q", sentence_panel_path="r"),
        video("_x", audio_status="queued", transcription_status="queued"),
    ])
    files = spark.createDataFrame([
        ("/out/a1/audio_temp/audio_full.wav", "a1", "audio", 10),
        ("/out/a2/audio_temp/audio_full.wav", "a2", "audio", 10),
        ("/out/a4/image_temp/image_split-1.png", "a4", "frame", 0),
        ("/out/_x/image_temp/image_split-1.png", "_x", "frame", 3),
        ("/out/_x/image_temp/image_split-2.png", "_x", "frame", 3),
        ("/out/_x/image_temp/other.png", "_x", "other", 3),
    ], "path string, video_id string, kind string, size_bytes long").withColumn("text_head", F.lit(None).cast("string"))
    got = {(r.video_id, r.stage): r.action for r in S.resume_actions(v, files, root).collect()}
    assert got[("a1", "audio")] == "reuse" and got[("a2", "audio")] == "adopt"
    assert got[("a3", "audio")] == "blocked"
    assert got[("a3", "image")] == "run" and got[("a4", "image")] == "adopt" and got[("_x", "image")] == "adopt"
    assert got[("a4", "transcription")] == "reuse" and got[("a4", "audio")] == "blocked"
    assert got[("_x", "transcription")] == "blocked"
    assert got[("a1", "transcription")] == "blocked"
    inv = {r.video_id: r.n_frames for r in S.artifact_inventory(v, files, root).collect()}
    assert inv["_x"] == 2 and inv["a4"] == 1 and inv["a1"] == 0


def test_state_violations(spark, scratch):
    v = videos_df(spark, [
        video("a", audio_status="Done", audio_attempts=-1),
        video("a"),
        video("b", nas_path=None, source_row_count=0, frame_count=-2),
    ])
    b = batches_df(spark, [
        dict(batch_id="B1", operation_name="op", gcs_uris=["u"], status="weird"),
        dict(batch_id="B2", operation_name="op", gcs_uris=["u"]),
    ])
    got = {(r.table_name, r.key_value, r.rule): r.n for r in R.state_violations(v, b).collect()}
    from framepress.plans import report_jobs
    from tests.sqlcheck import duck

    folder = f"{scratch}/tables"
    v.coalesce(1).write.parquet(f"{folder}/video_state.parquet")
    b.coalesce(1).write.parquet(f"{folder}/stt_batches.parquet")
    sql = {(r[0], r[1], r[2]): r[3] for r in duck(folder).sql(report_jobs.STATE_VIOLATIONS_SQL).fetchall()}
    assert sql == got
    assert got == {
        ("video_state", "a", "duplicate_key"): 2,
        ("video_state", "a", "bad_status:audio_status"): 1,
        ("video_state", "a", "negative:audio_attempts"): 1,
        ("video_state", "b", "not_null:nas_path"): 1,
        ("video_state", "b", "row_count_below_1"): 1,
        ("video_state", "b", "negative:frame_count"): 1,
        ("stt_batches", "B1", "bad_status:status"): 1,
        ("stt_batches", "op", "duplicate_operation_name"): 2,
    }


def test_status_counts_zero_filled(spark):
    v = videos_df(spark, [video("a", audio_status="queued", image_status="queued", transcription_status="waiting_audio"),
                          video("b", audio_status="odd")])
    b = batches_df(spark, [dict(batch_id="B1", operation_name="op", gcs_uris=["u"])])
    got = {(r.area, r.status): r["count"] for r in R.status_counts(v, b).collect()}
    assert len(got) == 25 and got[("audio", "odd")] == 1 and got[("audio", "skipped")] == 0
    assert got[("stt_batch", "submitted")] == 1 and got[("stt_batch", "done")] == 0
    assert len(R.status_counts(v, None).collect()) == 22
