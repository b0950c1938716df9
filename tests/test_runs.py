"""Stage runs and submission bookkeeping with small made-up decoders and service clients."""

import datetime as dt
import os
import wave

import numpy as np
from pyspark.sql import functions as F
from framepress.operators import batches as B
from framepress.plans import run_jobs
from framepress.plans.settings import Layout
from tests.builders import T0, batches_df, outcomes_df, video, videos_df

RUN = dt.datetime(2026, 5, 1, 12, 0, 0)


def audio_decoder(video_path, out_path):
    # Made up for the test: one second of stereo silence for any readable source.
    with open(video_path, "rb"):
        pass
    with wave.open(out_path, "wb") as w:
        w.setnchannels(2)
        w.setsampwidth(2)
        w.setframerate(8000)
        w.writeframes(b"\x00\x00" * 2 * 8000)


def frame_decoder(video_path, out_dir, fps):
    # Made up for the test: two frames for any readable source.
    with open(video_path, "rb"):
        pass
    paths = []
    for i in (1, 2):
        p = os.path.join(out_dir, f"image_split-{i}.png")
        with open(p, "wb") as fh:
            fh.write(b"png")
        paths.append(p)
    return paths


def recognizer(audio_path):
    # Made up for the test: the same two words for every file.
    words = [{"word": w, "start_offset": {"seconds": i, "nanos": 0}, "end_offset": {"seconds": i + 1, "nanos": 0}}
             for i, w in enumerate(["hello", "there."])]
    return [{"alternatives": [{"transcript": "hello there.", "confidence": 0.9, "words": words}], "language_code": "en"}]


def _source(tmp, name):
    p = os.path.join(tmp, f"{name}.mp4")
    with open(p, "wb") as fh:
        fh.write(b"made-up video")
    return p


def test_merge_submissions(spark):
    v = videos_df(spark, [
        video(f"v{i}", transcription_status="queued", transcription_attempts=0, gcs_uri="gs://b/old") for i in range(7)
    ] + [video("long", transcription_status="queued", duration_minutes=20.0)])
    later = T0 + dt.timedelta(minutes=1)
    o = outcomes_df(spark, [dict(video_id=f"v{i}", stage="upload", ok=True, finished_at=later, gcs_uri=f"gs://b/new{i}")
                            for i in range(6)] + [
        dict(video_id="v6", stage="upload", ok=False, finished_at=later, error="no audio"),
        dict(video_id="v0", stage="upload", run_id="old", started_at=T0 - dt.timedelta(days=1), ok=False),
        dict(video_id="long", stage="upload", ok=True, finished_at=later, gcs_uri="gs://b/long"),
    ])
    videos, batches = B.merge_submissions(v, o, "/out", F.lit("run-key"))
    got = {r.video_id: r for r in videos.collect()}
    assert not got["long"].changed
    assert got["v6"].transcription_status == "failed" and got["v6"].transcription_attempts == 1
    assert got["v6"].gcs_uri == "gs://b/old" and got["v6"].transcription_batch_id is None
    running = [got[f"v{i}"] for i in range(6)]
    assert all(r.transcription_status == "running" and r.transcription_attempts == 1 for r in running)
    assert [r.gcs_uri for r in running] == [f"gs://b/new{i}" for i in range(6)]
    ids = [r.transcription_batch_id for r in running]
    assert len(set(ids[:5])) == 1 and ids[5] != ids[0]
    rows = {r.batch_id: r for r in batches.collect()}
    assert rows[ids[0]].gcs_uris == [f"gs://b/new{i}" for i in range(5)] and rows[ids[5]].gcs_uris == ["gs://b/new5"]
    assert {r.status for r in rows.values()} == {"submitted"}


def test_submission_run_with_rejected_batch(spark, scratch):
    root = f"{scratch}/out"
    rows = []
    for i in range(7):
        vid = f"v{i}"
        if i != 3:
            os.makedirs(f"{root}/{vid}/audio_temp")
            audio_decoder(_source(scratch, vid), f"{root}/{vid}/audio_temp/audio_full.wav")
        rows.append(video(vid, transcription_status="queued", transcription_attempts=0))
    v = videos_df(spark, rows)
    sent = []

    def uploader(local_path, object_name):
        # Made-up object store.
        return f"gs://b/{object_name}"

    def submitter(request):
        # Made-up service that rejects the second batch.
        sent.append(request["batch_id"])
        if any("v6_" in u for u in request["uris"]):
            raise RuntimeError("quota exceeded")
        return "operations/" + request["batch_id"][:8]

    layout = Layout(output_root=root, bucket_uri="gs://b")
    out = {r.video_id: r for r in run_jobs.submit_transcription_batches(
        spark, v, batches_df(spark, []), f"{scratch}/sub", "run-1", F.lit(RUN), uploader, submitter, layout).collect()}
    assert not out["v3"].ok and "not found" in out["v3"].error
    assert all(out[f"v{i}"].ok for i in (0, 1, 2, 4, 5, 6))
    state = {r.video_id: r for r in spark.read.parquet(f"{scratch}/sub/videos").collect()}
    assert state["v3"].transcription_status == "failed" and state["v3"].transcription_attempts == 1
    assert all(state[f"v{i}"].transcription_status == "running" for i in (0, 1, 2, 4, 5))
    assert state["v6"].transcription_status == "failed" and state["v6"].transcription_error.endswith("quota exceeded")
    assert state["v6"].transcription_batch_id is None
    batches = spark.read.parquet(f"{scratch}/sub/transcription_batches").collect()
    assert len(batches) == 1 and batches[0].operation_name.startswith("operations/") and len(batches[0].gcs_uris) == 5
    assert state["v0"].transcription_batch_id == batches[0].batch_id


def test_poll_pass_fetches_then_collects(spark, scratch):
    from tests.builders import entry, inline_words, polls_df, stored_df

    v = videos_df(spark, [video("a", gcs_uri="gs://b/a.wav", transcription_batch_id="B1"),
                          video("c", gcs_uri="gs://b/c.wav", transcription_batch_id="B2")])
    b = batches_df(spark, [dict(batch_id="B1", operation_name="op1", gcs_uris=["gs://b/a.wav"]),
                           dict(batch_id="B2", operation_name="op2", gcs_uris=["gs://b/c.wav"])])
    no_polls = polls_df(spark, [dict(operation_name="none", done=False)]).where("false")

    def getter(name):
        # Made-up service: op1 finished with an inline transcript, op2 still running.
        if name == "op1":
            return {"done": True, "error": None, "file_results": [entry("gs://b/a.wav", inline_result=inline_words("hi."))]}
        return {"done": False, "error": None, "file_results": None}

    layout = Layout(output_root=f"{scratch}/out", bucket_uri="gs://b")
    members = {r.batch_id: r.outcome for r in run_jobs.poll_pass(
        spark, b, no_polls, v, stored_df(spark, []), getter, f"{scratch}/p", F.lit(RUN), layout).collect()}
    assert members == {"B1": "done", "B2": "pending"}
    with open(f"{scratch}/out/a/result_temp/script_google.txt", encoding="utf-8") as fh:
        assert fh.read() == "hi."
    state = {r.batch_id: r.status for r in spark.read.parquet(f"{scratch}/p/collect/transcription_batches").collect()}
    assert state == {"B1": "done", "B2": "submitted"}


def test_prepare_videos(spark, scratch):
    videos = spark.createDataFrame([("x", _source(scratch, "x")), ("y", "")], "video_id string, nas_path string")
    got = {r.video_id: r for r in run_jobs.prepare_videos(
        spark, videos, f"{scratch}/std", frame_decoder, audio_decoder, recognizer).collect()}
    assert (got["x"].frame_count, got["x"].channels, got["x"].transcript_text, got["x"].error) == (2, 2, "hello there.", None)
    assert got["y"].frame_count == 0 and "blank source path" in got["y"].error
    with open(got["x"].transcript_path, encoding="utf-8") as fh:
        assert fh.read() == "hello there."
    assert os.path.exists(got["x"].text_panel_path) and os.path.exists(got["x"].sentence_panel_path)
    assert got["y"].transcript_path is None


def test_next_poll_delay(spark):
    rows = [("B1", None), ("B2", "429 RESOURCE_EXHAUSTED: check quota")]
    fetched = spark.createDataFrame(rows, "batch_id string, fetch_error string")
    assert run_jobs.next_poll_delay(fetched) == 600
    assert run_jobs.next_poll_delay(fetched.where("fetch_error IS NULL")) == 120


def test_candidates_limit_and_retry(spark):
    from framepress.operators import status as S

    v = videos_df(spark, [video("b", audio_status="queued"), video("a", audio_status="queued"), video("c", audio_status="failed")])
    assert [r.video_id for r in S.stage_candidates(v, "audio", limit=1).collect()] == ["a"]
    assert {r.video_id for r in S.stage_candidates(v, "audio").collect()} == {"a", "b", "c"}
    assert {r.video_id for r in S.stage_candidates(v, "audio", retry_failed=False).collect()} == {"a", "b"}


def test_three_uploads_in_batches_of_two(spark):
    later = T0 + dt.timedelta(minutes=1)
    o = outcomes_df(spark, [dict(video_id=x, stage="upload", ok=True, finished_at=later, gcs_uri=f"gs://b/{x}") for x in "cab"])
    got = {r.video_id: (r.batch_seq, r.position) for r in B.batch_packing(B.latest_uploads(o), batch_size=2).collect()}
    assert got == {"a": (1, 1), "b": (1, 2), "c": (2, 1)}


def test_finished_batch_is_not_polled_again(spark):
    from tests.builders import polls_df

    b = batches_df(spark, [dict(batch_id="B1", operation_name="op1", gcs_uris=["gs://b/a"], status="done", finished_at=T0)])
    v = videos_df(spark, [video("a", gcs_uri="gs://b/a", transcription_batch_id="B1", transcription_status="done")])
    p = polls_df(spark, [dict(operation_name="op1", done=True, file_results=[])])
    assert B.oldest_submitted(b).count() == 0
    assert B.submitted_members(b, p, v).count() == 0
    assert B.poll_summary(b, p, v).collect()[0].checked == 0


def test_merge_submissions_on_tables(spark, data_root):
    from framepress.operators import status as S

    for scale in ("sf0.01", "odd"):
        videos = spark.read.parquet(f"{data_root}/{scale}/video_state.parquet")
        outcomes = spark.read.parquet(f"{data_root}/{scale}/stage_outcomes.parquet")
        new_videos, new_batches = B.merge_submissions(videos, outcomes, "/mnt/vidwork/out", F.lit("run"))
        before = {r.video_id: r for r in videos.collect()}
        cands = {r.video_id for r in S.transcription_candidates(videos, "/mnt/vidwork/out").collect()}
        ups = {r.video_id: r for r in B.latest_uploads(outcomes).collect()}
        batches = {r.batch_id: r.gcs_uris for r in new_batches.collect()}
        members = {}
        for r in new_videos.collect():
            old, up = before[r.video_id], ups.get(r.video_id)
            decided = r.video_id in cands and up is not None and (up.ok is False or (up.ok and up.gcs_uri))
            assert r.changed == bool(decided)
            if not r.changed:
                continue
            assert r.transcription_attempts == old.transcription_attempts + 1
            if up.ok:
                assert r.transcription_status == "running" and r.gcs_uri == up.gcs_uri
                members.setdefault(r.transcription_batch_id, []).append((r.video_id, r.gcs_uri))
            else:
                assert r.transcription_status == "failed" and r.gcs_uri == old.gcs_uri and r.transcription_batch_id is None
        assert set(members) == set(batches)
        for bid, ms in members.items():
            assert len(ms) <= 5 and batches[bid] == [u for _, u in sorted(ms)]
