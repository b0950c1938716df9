"""Recognition answers kept in a journal, frames named by source number, and a status table rebuilt from files."""

import os
import stat

import pandas as pd
import pytest
from pyspark.sql import functions as F
from framepress.operators import recognition as R
from tests.builders import T0, stored_df, video, videos_df
from tests.test_rounds import stored_words


@pytest.fixture()
def listing(spark):
    rows = [("a", "audio_temp/audio_full.wav", None), ("a", "image_temp/image_split-0.png", None), ("a", "image_temp/image_split-3.png", None),
            ("b", "result_temp/script_google.txt", "Some text"), ("c", "result_temp/script_google.txt", " \n")]
    return spark.createDataFrame([(f"/out/{v}/{p}", v, len(t or "x"), t) for v, p, t in rows], "path string, video_id string, size_bytes long, text_head string")


def test_rebuilt_table_takes_over_what_files_prove(spark, listing):
    statuses = {"audio_status": "queued", "image_status": "queued", "transcription_status": "waiting_audio"}
    seeds = videos_df(spark, [video(v, **statuses) for v in "abcd"]).select("video_id", "nas_path", "duration_minutes", *statuses)
    uri = "gs://bucket/x_audio_full_/{}_audio_full_2026_audio_full_.json"
    files = stored_df(spark, [(uri.format("c"), stored_words("old")), (uri.format("c") + "2", stored_words("later")), (uri.format("b"), stored_words("unused")),
                              (uri.format("d"), stored_words(" ")), (uri.format("C"), stored_words("other"))])
    rows = R.rebuilt_videos(seeds, listing, R.results_by_name(files), "/out").collect()
    assert {r.video_id: (r.audio_status, r.image_status, r.frame_count, r.transcription_status, r.transcript_source, r.result_uri) for r in rows} == {
        "a": ("done", "done", 2, "queued", None, None),
        "b": ("queued", "queued", None, "done", "file", None),
        "c": ("queued", "queued", None, "done", "result", uri.format("c") + "2"),
        "d": ("queued", "queued", None, "waiting_audio", None, None),
    }


def test_synchronous_outcomes_follow_the_replies(spark, listing):
    rows = [video(v, transcription_status=s, audio_output_path=p) for v, s, p in
            [("a", "queued", None), ("x", "failed", "/out/a/audio_temp/audio_full.wav"), ("b", "queued", ""), ("done", "done", None)]]
    path = "/out/a/audio_temp/audio_full.wav"
    schema = "audio_path string, error struct<code:int,message:string>, results " + dict(stored_df(spark, []).dtypes)["results"]
    for reply, status, error in (
        ([(path, None, stored_words("Hi."))], "done", None), ([(path, (0, "fine"), None)], "done", None),
        ([(path, (7, ""), None)], "failed", "Google operation failed with code 7."), ([], "failed", f"No reply for {path}"),
    ):
        found = {r.video_id: r for r in R.synchronous_outcomes(videos_df(spark, rows), listing, spark.createDataFrame(reply, schema), "/out").collect()}
        assert sorted(found) == ["a", "b", "x"] and found["b"].transcription_error == "Audio output does not exist: /out/b/audio_temp/audio_full.wav"
        assert all((found[v].transcription_status, found[v].transcription_error, found[v].transcription_attempts) == (status, error, 2) for v in "ax")
