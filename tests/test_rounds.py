"""Status rounds, manifest refreshes, results found again and frames placed in speech, on rows written by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from framepress.operators import manifest as M
from framepress.operators import recognition as R
from framepress.plans import batch_jobs, manifest_jobs
from framepress.schemas import STAGES
from framepress.sources import state_store as store
from tests.builders import T0, batches_df, entry, inline_words, outcomes_df, polls_df, stored_df, video, videos_df

LATER = T0 + dt.timedelta(hours=1)
now = lambda: F.lit(T0 + dt.timedelta(days=1))


def stored_words(*words):
    """One stored result; each word is text or (text, start, end)."""
    ws = [{"word": w, "start_offset": f"{i}s", "end_offset": f"{i + 1}s"} if isinstance(w, str) else dict(zip(("word", "start_offset", "end_offset"), w))
          for i, w in enumerate(words)]
    return [{"alternatives": [{"transcript": "", "confidence": 0.5, "words": ws}], "language_code": "en"}]


def run_round(spark, scratch, name, videos, batches, outcomes, polls, files):
    start, out = f"{scratch}/{name}-start", f"{scratch}/{name}"
    store.write_state(start, videos_df(spark, videos), batches_df(spark, batches))
    after = batch_jobs.advance_state(
        spark, start, outcomes_df(spark, outcomes), polls_df(spark, polls), stored_df(spark, files), out, now(), export_root=f"{out}/root"
    )
    return {r.video_id: r for r in after.collect()}, {r.batch_id: r for r in store.read_state(spark, out)[1].collect()}


def test_one_round_chains_all_merges_and_holds_batches_without_files(spark, scratch):
    videos = [
        video("new", audio_status="queued", audio_attempts=0, image_status="queued", image_attempts=0, transcription_status="waiting_audio", transcription_attempts=0),
        video("here", gcs_uri="gs://b/here", transcription_batch_id="full"),
        video("wait1", gcs_uri="gs://b/w1", transcription_batch_id="part"),
        video("wait2", gcs_uri="gs://b/w2", transcription_batch_id="part"),
        video("before", transcription_status="done", transcript_path="/kept.txt", gcs_uri="gs://b/old", transcription_batch_id="part"),
        video("bad", gcs_uri="gs://b/bad", transcription_batch_id="broken"),
    ]
    batches = [
        {"batch_id": "full", "operation_name": "op-full", "gcs_uris": ["gs://b/here"]},
        {"batch_id": "part", "operation_name": "op-part", "gcs_uris": ["gs://b/w1", "gs://b/w2"]},
        {"batch_id": "broken", "operation_name": "op-broken", "gcs_uris": ["gs://b/bad"]},
    ]
    outcomes = [
        {"video_id": "new", "stage": "audio", "ok": False, "finished_at": LATER, "error": "tie"},
        {"video_id": "new", "stage": "audio", "ok": True, "finished_at": T0, "output_path": "/a.wav", "run_id": "run-2"},
        {"video_id": "new", "stage": "image", "ok": None},
        {"video_id": "new", "stage": "upload", "ok": True, "finished_at": LATER, "gcs_uri": "gs://b/new"},
        {"video_id": "unknown", "stage": "audio", "ok": True, "finished_at": LATER},
    ]
    polls = [
        {"operation_name": "op-full", "done": True, "file_results": [entry("gs://b/here", cloud_storage_uri="gs://r/here")]},
        {"operation_name": "op-part", "done": True, "file_results": [entry("gs://b/w1", inline_result=inline_words("Hi.")), entry("gs://b/w2", cloud_storage_uri="gs://r/late")]},
        {"operation_name": "op-broken", "done": True, "error": {"code": 3, "message": "no audio"}},
    ]
    files = [("gs://r/here", stored_words("All", "here."))]
    v, b = run_round(spark, scratch, "a", videos, batches, outcomes, polls, files)
    assert sorted(v) == ["bad", "before", "here", "new", "wait1", "wait2"]
    new = v["new"]
    assert (new.audio_status, new.audio_attempts, new.image_status, new.transcription_status, new.gcs_uri) == ("done", 2, "running", "running", "gs://b/new")
    assert v["here"].transcription_status == "done" and v["here"].transcript_path.endswith("/here/result_temp/script_google.txt")
    assert (v["wait1"].transcription_status, v["wait2"].transcription_status, v["before"].transcript_path) == ("running", "running", "/kept.txt")
    assert (v["bad"].transcription_status, v["bad"].transcription_error) == ("failed", "no audio")
    assert (b["full"].status, b["part"].status, b["part"].error, b["broken"].status) == ("done", "submitted", "Result file gs://r/late has not arrived.", "failed")
    assert len(b) == 4
    with open(f"{scratch}/a/root/here/result_temp/script_google.txt") as file:
        assert file.read() == "All here."

    # Repeated rows in another order change nothing; once the file is there, the batch is finished.
    again, _ = run_round(spark, scratch, "b", videos[::-1], batches[::-1], outcomes[::-1] * 2, polls[::-1] * 2, files * 2)
    plain = lambda rows: {i: r.asDict() | {"transcription_batch_id": None} for i, r in rows.items()}
    assert plain(again) == plain(v)
    v, b = run_round(spark, scratch, "c", videos, batches, [], polls, [*files, ("gs://r/late", stored_words("Late."))])
    assert (v["wait1"].transcription_status, v["wait2"].transcription_status, b["part"].status, b["part"].error) == ("done", "done", "done", None)


def test_a_round_does_not_start_from_an_unfinished_state(spark, scratch):
    videos_df(spark, [video("a")]).write.parquet(f"{scratch}/{store.VIDEOS_TABLE}")
    with pytest.raises(store.MissingStateError):
        batch_jobs.advance_state(spark, scratch, outcomes_df(spark, []), polls_df(spark, []), stored_df(spark, []), f"{scratch}/out", now())


def test_a_uri_listed_twice_adds_no_words(spark, scratch):
    tables = {}
    for name, uris in (("once", ["gs://b/x"]), ("twice", ["gs://b/x", "gs://b/x"])):
        out = f"{scratch}/{name}"
        batch_jobs.collect_tables(
            spark, batches_df(spark, [{"batch_id": "b", "operation_name": "op", "gcs_uris": uris}]),
            polls_df(spark, [{"operation_name": "op", "done": True, "file_results": [entry("gs://b/x", inline_result=inline_words("to", "Can", "looks."))]}]),
            videos_df(spark, [video("x", gcs_uri="gs://b/x", transcription_batch_id="b")]), stored_df(spark, []), out, now(), export_root=f"{out}/root",
        )
        tables[name] = [sorted(map(tuple, spark.read.parquet(f"{out}/{t}").collect())) for t in ("word_panel", "sentence_panel", "transcripts")]
    assert tables["once"] == tables["twice"] and [len(t) for t in tables["once"]] == [3, 1, 1]


def test_refresh_adds_releases_and_keeps(spark, scratch):
    waiting = {f"{s}_status": "waiting_source" for s in STAGES}
    rows = [
        ("fresh", "/n/fresh", "3", "yes", "no"), ("gone-on", "/n/new-place", "4.5", "yes", "no"), ("freed", "/n/freed", "5", "yes", "no"),
        ("still", "/n/still", "5", "no", "no"), ("long", "/n/long", "90", "yes", "no"), ("odd", "/n/odd", "5", "perhaps", "no"), ("Freed", "/n/other", "5", "no", "no"),
    ]
    manifest = spark.createDataFrame([(i, p, "A title", d, h, m, "f.csv") for i, p, m, d, h in rows],
                                     "id string, path string, title string, is_downloaded string, has_heatmap string, duration string, source_file string")
    old = [
        video("gone-on", audio_attempts=7, transcription_error="kept", transcription_status="failed"), video("freed", **waiting), video("still", **waiting),
        video("long", **waiting), video("odd", **waiting), video("unlisted", nas_path="/old"),
    ]
    batches = batches_df(spark, [{"batch_id": "b", "operation_name": "op", "gcs_uris": ["gs://b/x"]}])
    change = manifest_jobs.refresh_state(spark, videos_df(spark, old), batches, manifest, f"{scratch}/one", now())
    assert {r.video_id: r.change for r in change.collect()} == {
        "fresh": "added", "Freed": "added", "freed": "released", "gone-on": "kept", "still": "kept", "long": "kept", "odd": "kept", "unlisted": "kept",
    }
    videos, kept_batches = store.read_state(spark, f"{scratch}/one")
    v = {r.video_id: r for r in videos.collect()}
    assert (v["fresh"].transcription_status, v["fresh"].audio_attempts, v["freed"].audio_status) == ("waiting_audio", 0, "queued")
    on = v["gone-on"]
    assert (on.nas_path, on.duration_minutes, on.audio_attempts, on.transcription_status, on.transcription_error) == ("/n/new-place", 4.5, 7, "failed", "kept")
    assert (v["long"].nas_path, v["unlisted"].nas_path, kept_batches.count()) == ("/media/long.mp4", "/old", 1)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/one/quarantine").collect()] == [("odd", "is_downloaded_unknown", 1)]

    again = manifest_jobs.refresh_state(spark, videos, kept_batches, manifest, f"{scratch}/two", F.lit(LATER))
    assert {r.change for r in again.collect()} == {"kept"}
    assert {r.video_id: r for r in store.read_state(spark, f"{scratch}/two")[0].collect()} == v


def test_lost_transcripts_are_found_in_results_at_hand(spark):
    done = lambda i, uri, batch="b": video(i, transcription_status="done", transcript_path=f"/t/{i}", gcs_uri=uri, transcription_batch_id=batch)
    videos = videos_df(spark, [done("inline", "u1"), done("late", "u2"), done("both", "u3"), done("lost", "u4"), done("error", "u5"), done("old", "u1", "gone"), done("none", None), done("silent", "u6")])
    polls = polls_df(spark, [
        {"operation_name": "op", "done": None, "polled_at": T0},
        {"operation_name": "op", "done": True, "polled_at": LATER, "file_results": [
            entry("u1", inline_result=inline_words("One.", "two")), entry("u2", cloud_storage_uri="r2"), entry("u3", uri="r3"), entry("u4", uri="r4"),
            entry("u5", error={"code": 5, "message": "x"}, inline_result=inline_words("no")), entry("u6", uri="r6"),
        ]},
    ])
    batches = batches_df(spark, [{"batch_id": "b", "operation_name": "op", "gcs_uris": ["u1"]}])
    results = R.results_at_hand(videos, batches, polls, stored_df(spark, [("r3", stored_words("old"))]),
                                stored_df(spark, [("r2", stored_words("new"))] * 2 + [("r3", stored_words("newer")), ("r6", stored_words(" "))]))
    assert {r.video_id: (r.source, r.is_late) for r in results.collect()} == {
        "inline": ("inline", None), "late": ("stored", True), "both": ("legacy_stored", False), "lost": ("legacy_stored", None), "silent": ("legacy_stored", True),
    }
    state = videos.select("video_id", "transcription_status", "transcript_path")
    files = state.withColumn("transcript_exists", F.col("video_id").isin("late", "both", "inline")).withColumn("transcript_blank", F.when(F.col("transcript_exists"), F.col("video_id") == "inline"))
    found = R.restorable_transcripts(files, results).drop("norm").collect()
    assert {r.video_id: tuple(r)[1:] for r in found} == {
        "inline": ("blank", "inline", "restore", "One. two", 2, 1), "late": ("late", "stored", "restore", "new", 1, 0),
        "lost": ("missing", "legacy_stored", "recognise", None, None, None), "error": ("missing", "none", "recognise", None, None, None),
        "old": ("missing", "none", "recognise", None, None, None), "none": ("missing", "none", "recognise", None, None, None),
        "silent": ("missing", "legacy_stored", "recognise", " ", 1, 0),
    }


def test_frames_find_the_word_spoken_then(spark):
    rng = random.Random(11)
    results, expected = [], {}
    frames = [(v, n) for v in ("a", "b", "quiet") for n in rng.sample(range(0, 3000), 150)] + [("a", 10**7)]
    for v in ("a", "b"):
        words = []
        for i in range(200):
            start = rng.choice([None, rng.randint(0, 400) / 4])
            end = (start or 0) + rng.choice([0, 0.25, 0.5, 1, 3, 9, 70, 1000]) if rng.random() < 0.95 else None
            words.append((f"{v}{i}" + rng.choice(["", "", ".", ",", "!"]), start, end))
        results.append((v, words))
        sentence, numbered = 1, []
        for i, (text, start, end) in enumerate(words, 1):
            numbered.append((i, text, start or 0.0, end or 0.0, start is not None or i == 1, sentence))
            sentence += text[-1] in ".!?"
        for _, n in [f for f in frames if f[0] == v]:
            spoken = [(-start, i, text, s if s < sentence else None) for i, text, start, end, placed, s in numbered if placed and start <= n / 30 < end]
            expected[v, n] = min(spoken)[1:] if spoken else (None, None, None)
    expected |= {f: (None, None, None) for f in frames if f[0] == "quiet"}
    text = lambda s: None if s is None else f"{s}s"
    files = stored_df(spark, [(v, stored_words(*[(w, text(s), text(e)) for w, s, e in words])) for v, words in results])
    spoken = R.spoken_words(batch_jobs.TR.normalized_files(files).withColumnRenamed("result_uri", "video_id")).cache()
    listing = spark.createDataFrame([(f"/out/{v}/image_temp/image_split-{n}.png",) for v, n in frames] + [("/out/a/image_temp/notes.png",), ("/other/a/image_temp/image_split-1.png",)], "path string")
    found = R.words_at_frames(R.source_frames(listing, "/out"), spoken).collect()
    assert {(r.video_id, r.frame_number): (r.word_index, r.word, r.sentence_id) for r in found} == expected
    silent = R.words_at_frames(R.source_frames(listing, "/out"), spoken.limit(0))
    assert silent.where("word_index is null").count() == len(frames)


def test_phrases_may_overlap(spark):
    words = "you know you know. Know you".split()
    table = spark.createDataFrame([("v", i, float(i), i + 0.5, w) for i, w in enumerate(words, 1)], "video_id string, word_index long, onset double, offset double, text string")
    found = R.phrase_places(table, ["know you know", "you know", "you"], F.lower(F.regexp_replace("text", r"\W", "")))
    assert sorted((r.phrase, r.word_index, r.offset) for r in found.collect()) == [
        ("know you know", 2, 4.5), ("you", 1, 1.5), ("you", 3, 3.5), ("you", 6, 6.5), ("you know", 1, 2.5), ("you know", 3, 4.5),
    ]
