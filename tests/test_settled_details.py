"""Cases that real collections bring up rarely: batches without members, adopted files, odd file names and roots."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from framepress.functions.formatting import uri_list_json
from framepress.functions.paths import local_path
from framepress.operators import batches as B
from framepress.operators import reports, status
from framepress.sources.result_json import read_result_files
from tests.builders import batches_df, outcomes_df, polls_df, video, videos_df

DAY = dt.datetime(2026, 6, 1)


def memberless(spark):
    batches = batches_df(spark, [dict(batch_id=b, operation_name=f"op-{b}", status="submitted", gcs_uris=[], submitted_at=DAY) for b in "fdp"])
    polls = polls_df(spark, [
        dict(operation_name="op-f", polled_at=DAY, done=True, error={"code": 3, "message": "bad"}),
        dict(operation_name="op-d", polled_at=DAY, done=True, file_results=[]),
        dict(operation_name="op-p", polled_at=DAY, done=False),
    ])
    return batches, polls, videos_df(spark, [video("v1")])


def test_batches_without_members_settle_with_their_operation(spark):
    batches, polls, videos = memberless(spark)
    counts = B.poll_summary(batches, polls, videos).first()
    assert (counts.checked, counts.pending, counts.done_batches, counts.failed_batches) == (3, 1, 1, 1)
    schedule = {r.batch_id: r.final_status for r in B.poll_loop_schedule(batches, polls, videos).collect()}
    assert schedule == {"f": "failed", "d": "done", "p": "submitted"}
    merged = B.merge_poll_batches(batches, B.submitted_members(batches, polls, videos), F.lit(DAY))
    found = {r.batch_id: (r.status, bool(r.error)) for r in merged.collect()}
    assert found == {"f": ("failed", True), "d": ("done", False), "p": ("submitted", False)}
    assert B.reconcile_results(batches, polls, videos).count() == 0


def test_adopted_files_keep_the_start_time(spark):
    videos = videos_df(spark, [video("a", audio_status="failed", audio_started_at=DAY), video("b", audio_status="failed", audio_started_at=DAY)])
    later = DAY + dt.timedelta(days=9)
    rows = [dict(video_id=v, stage="audio", run_id=r, started_at=later, finished_at=later, ok=True) for v, r in (("a", "adopted"), ("b", "run"))]
    outcomes = outcomes_df(spark, rows).withColumn("run_id", F.when(F.col("video_id") == "b", F.col("run_id")))
    merged = {r.video_id: r for r in status.merge_stage_outcomes(videos, outcomes, "audio").collect()}
    assert (merged["a"].audio_started_at, merged["b"].audio_started_at) == (DAY, later)
    assert merged["a"].audio_status == merged["b"].audio_status == "done"


def test_result_paths_are_not_percent_encoded(spark, tmp_path):
    (tmp_path / "a b+c%.json").write_text(json.dumps({"results": []}))
    assert read_result_files(spark, str(tmp_path)).first().result_uri.endswith("/a b+c%.json")


def test_line_separators_stay_in_uri_lists(spark):
    uris = ["gs://b/x y", "gs://b/\u0085"]
    row = spark.createDataFrame([(uris,)], "u array<string>").select(uri_list_json(F.col("u")).alias("j")).first()
    assert json.loads(row.j) == uris


def test_roots_of_file_work():
    assert local_path("file:/a/b") == local_path("file:///a/b") == local_path("/a/b") == "/a/b"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        local_path("hdfs://cluster/a")


def test_failure_classes(spark):
    errors = ["Audio is TOO LONG", "Internal Error 13", "internal error", None, "", "  ", "word_level_confidence x"]
    rows = [video(str(i), transcription_status="failed", transcription_error=e) for i, e in enumerate(errors)]
    found = reports.failure_summary(videos_df(spark, [*rows, video("done", transcription_status="done")])).collect()
    assert [tuple(r) for r in found] == [
        ("blank_error", 2), ("internal_error", 2), ("old_bad_config_word_confidence", 1), ("other", 1), ("too_long", 1)
    ]
