"""Order, ties, limits and missing values of the status reports, on rows written by hand."""

import datetime as dt

from framepress.operators import batches as B
from framepress.operators import manifest as M
from framepress.operators import reports as R
from tests.builders import T0, batches_df, outcomes_df, video, videos_df

FILES = "path string, kind string"


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def batch_table(spark, rows):
    return batches_df(spark, [{"operation_name": f"op-{r['batch_id']}", "gcs_uris": [], **r} for r in rows])


def test_recent_batches_newest_first_ties_by_id(spark):
    table = batch_table(spark, [{"batch_id": i, "submitted_at": at(h)} for i, h in (("c", 1), ("a", 1), ("b", 2), ("d", 0))])
    assert [r.batch_id for r in R.recent_batches(table, 3).collect()] == ["b", "a", "c"]
    many = batch_table(spark, [{"batch_id": f"b{i:02}", "submitted_at": at(i)} for i in range(12)])
    assert [r.batch_id for r in R.recent_batches(many).collect()] == [f"b{i:02}" for i in range(11, 1, -1)]


def test_oldest_submitted_batches_skip_finished_ones(spark):
    rows = [("c", 1, "submitted"), ("a", 1, "submitted"), ("b", 0, "done"), ("d", 2, "submitted"), ("e", 0, "failed")]
    table = batch_table(spark, [{"batch_id": i, "submitted_at": at(h), "status": s} for i, h, s in rows])
    assert [r.batch_id for r in B.oldest_submitted(table, 2).collect()] == ["a", "c"]


def test_recent_failed_videos_without_time_come_last(spark):
    rows = [("v1", "failed", None), ("v2", "failed", at(1)), ("v3", "done", at(5)), ("v0", "failed", at(1)), ("v4", "failed", at(2))]
    table = videos_df(spark, [video(i, transcription_status=s, transcription_finished_at=t) for i, s, t in rows])
    assert [r.video_id for r in R.recent_failed_videos(table).collect()] == ["v4", "v0", "v2", "v1"]
    assert [r.video_id for r in R.recent_failed_videos(table, 2).collect()] == ["v4", "v0"]


def test_recent_done_videos_tell_whether_the_transcript_exists(spark):
    rows = [("v1", "done", at(1), "/o/1.txt"), ("v2", "done", at(2), "/o/2.txt"), ("v3", "done", None, None), ("v4", "failed", at(9), "/o/1.txt")]
    table = videos_df(spark, [video(i, transcription_status=s, transcription_finished_at=t, transcript_path=p) for i, s, t, p in rows])
    files = spark.createDataFrame([("/o/1.txt", "transcript"), ("/o/1.txt", "transcript"), ("/o/9.txt", "transcript")], FILES)
    found = R.recent_done_videos(table, files).collect()
    assert sorted((r.video_id, bool(r.transcript_exists)) for r in found) == [("v1", True), ("v2", False), ("v3", False)]
    assert {r.video_id for r in R.recent_done_videos(table, files, 1).collect()} == {"v2"}


def test_videos_of_done_batches_whatever_their_own_status(spark):
    batches = batch_table(spark, [{"batch_id": i, "submitted_at": at(h), "status": s} for i, h, s in (("b1", 1, "done"), ("b2", 2, "done"), ("b3", 3, "submitted"))])
    rows = [("v3", "b1", "failed", "/o/3"), ("v1", "b1", "done", "/o/1"), ("v2", "b2", "running", None), ("v4", "b3", "done", "/o/4"), ("v5", None, "done", "/o/5")]
    table = videos_df(spark, [video(i, transcription_batch_id=b, transcription_status=s, transcript_path=p) for i, b, s, p in rows])
    assert [r.video_id for r in R.done_batch_videos(table, batches).collect()] == ["v2", "v1", "v3"]
    files = spark.createDataFrame([("/o/1", "transcript"), ("/o/4", "transcript")], FILES)
    audit = R.transcript_audit(table, batches, files, 2).collect()
    assert sorted((r.video_id, bool(r.transcript_exists)) for r in audit) == [("v1", True), ("v2", False)]


def test_stage_runs_count_each_video_by_its_latest_row(spark):
    rows = [
        ("r1", "v1", False, 0), ("r1", "v1", True, 1), ("r1", "v2", True, 0), ("r1", "v2", False, 1), ("r1", "v3", None, 0),
        ("r1", "v2", False, 1), ("r2", "v1", False, 2),
    ]
    table = outcomes_df(spark, [{"stage": "audio", "run_id": r, "video_id": v, "ok": ok, "started_at": at(h)} for r, v, ok, h in rows])
    found = {r.run_id: (r.selected, r.succeeded, r.failed, r.crashed) for r in R.stage_run_summary(table).collect()}
    assert found == {"r1": (3, 1, 1, 1), "r2": (1, 0, 1, 0)}


def test_unanalysed_videos_by_stripped_id(spark):
    rows = spark.createDataFrame([(" v1 ", "a"), ("v1", "b"), ("v2", "a"), ("v2", "a"), ("v3", "a"), (" ", "a"), (None, "b")], "id string, source_file string")
    seen = spark.createDataFrame([("v3 ",), ("v3",), (None,), ("v9",)], "video_id string")
    found = M.unanalyzed_diff(rows, seen).collect()
    assert sorted((r.video_id, r.n_rows, r.n_sources) for r in found) == [("v1", 2, 2), ("v2", 2, 1)]
