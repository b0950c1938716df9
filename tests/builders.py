"""Small hand-built status, batch and poll tables for tests."""

from __future__ import annotations

import datetime as dt

from framepress.schemas import BATCHES, OPERATION_POLL, STAGE_OUTCOMES, STORED_RESULT_FILE, VIDEOS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def video(video_id: str, **over) -> dict:
    row = {f.name: None for f in VIDEOS.fields}
    row.update(
        video_id=video_id, nas_path=f"/media/{video_id}.mp4", duration_minutes=5.0, source_downloaded=True,
        source_has_heatmap=False, source_row_count=1, audio_status="done", audio_attempts=1,
        image_status="done", image_attempts=1, transcription_status="running", transcription_attempts=1,
        created_at=T0, updated_at=T0,
    )
    row.update(over)
    return row


def _nullable(schema):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def videos_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in VIDEOS.fields) for r in rows], _nullable(VIDEOS))


def batches_df(spark, rows):
    full = []
    for r in rows:
        b = {f.name: None for f in BATCHES.fields}
        b.update(status="submitted", submitted_at=T0, created_at=T0, updated_at=T0)
        b.update(r)
        full.append(tuple(b[f.name] for f in BATCHES.fields))
    return spark.createDataFrame(full, BATCHES)


def polls_df(spark, rows):
    full = []
    for r in rows:
        p = {f.name: None for f in OPERATION_POLL.fields}
        p.update(polled_at=T0)
        p.update(r)
        full.append(tuple(p[f.name] for f in OPERATION_POLL.fields))
    return spark.createDataFrame(full, OPERATION_POLL)


def stored_df(spark, rows):
    return spark.createDataFrame([(u, T0, res) for u, res in rows], STORED_RESULT_FILE)


def outcomes_df(spark, rows):
    full = []
    for r in rows:
        o = {f.name: None for f in STAGE_OUTCOMES.fields}
        o.update(run_id="run-1", started_at=T0)
        o.update(r)
        full.append(tuple(o[f.name] for f in STAGE_OUTCOMES.fields))
    return spark.createDataFrame(full, STAGE_OUTCOMES)


def inline_words(*words):
    """One inline result whose word i runs from i to i + 1 seconds."""
    ws = [{"word": w, "start_offset": {"seconds": i, "nanos": 0}, "end_offset": {"seconds": i + 1, "nanos": 0}}
          for i, w in enumerate(words)]
    return {"results": [{"alternatives": [{"transcript": " ".join(words), "confidence": 0.9, "words": ws}], "language_code": "en-US"}]}


def entry(audio, /, **over):
    e = {"audio_uri": audio, "error": None, "inline_result": None, "transcript": None, "cloud_storage_uri": None, "uri": None}
    e.update(over)
    return e
