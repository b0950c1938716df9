"""Seeding and upgrading state folders."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from framepress.plans.manifest_jobs import QuarantineError, seed_state
from framepress.plans.status_jobs import upgrade_state
from framepress.schemas import VIDEO_COLUMNS
from framepress.sources import state_store as store

# Made-up manifest rows for the test.
ROWS = [
    dict(id="a", path="/m/a.mp4", title="A title", is_downloaded="downloaded", has_heatmap="False", duration="3"),
    dict(id="b", path="/m/b.mp4", title="B title", is_downloaded="y", has_heatmap="True", duration="4"),
    dict(id="c", path="/m/c1.mp4", title="C", is_downloaded="1", has_heatmap="0", duration="5"),
    dict(id="c", path="/m/c2.mp4", title="C", is_downloaded="1", has_heatmap="0", duration="5"),
    dict(id=" ", path="/m/x.mp4", title="X", is_downloaded="1", has_heatmap="0", duration="5"),
]


def test_lenient_seed_writes_full_state(spark, scratch):
    rows = spark.createDataFrame([Row(**r) for r in ROWS])
    out = seed_state(spark, rows, f"{scratch}/seed", F.lit("2026-05-01 00:00:00").cast("timestamp"), "m.csv", strict=False)
    videos = spark.read.parquet(f"{out}/{store.VIDEOS_TABLE}")
    assert videos.columns == VIDEO_COLUMNS
    got = {r.video_id: r for r in videos.collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].audio_attempts == 0 and got["a"].audio_output_path is None and got["a"].created_at == got["a"].updated_at
    assert (got["b"].audio_status, got["b"].transcription_status) == ("done", "done")
    assert spark.read.parquet(f"{out}/{store.BATCHES_TABLE}").count() == 0
    meta = spark.read.parquet(f"{out}/{store.METADATA_TABLE}").collect()
    assert len(meta) == 1 and meta[0].schema_version == 3 and meta[0].total_csv_rows == 5
    assert meta[0].unique_source_video_count == 3 and meta[0].seeded_video_count == 2
    quarantine = {(r.video_id, r.violation) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantine == {("", "blank_id"), ("c", "conflict")}


def test_strict_seed_refuses_and_writes_nothing(spark, scratch):
    import os

    rows = spark.createDataFrame([Row(**r) for r in ROWS])
    with pytest.raises(QuarantineError):
        seed_state(spark, rows, f"{scratch}/strict", F.current_timestamp(), "m.csv", strict=True)
    assert not os.path.exists(f"{scratch}/strict")


def test_upgrade_adds_columns_and_is_idempotent(spark, scratch):
    rows = spark.createDataFrame([Row(**r) for r in ROWS[:2]])
    seeded = seed_state(spark, rows, f"{scratch}/s", F.current_timestamp(), "m.csv", strict=False)
    old = spark.read.parquet(f"{seeded}/{store.VIDEOS_TABLE}").drop("transcription_batch_id")
    old.write.parquet(f"{scratch}/old/videos")
    first = upgrade_state(spark, f"{scratch}/old/videos", f"{scratch}/old/transcription_batches", f"{scratch}/u1")
    v1 = spark.read.parquet(f"{first}/{store.VIDEOS_TABLE}")
    assert v1.columns == VIDEO_COLUMNS and v1.where("transcription_batch_id IS NOT NULL").count() == 0
    assert spark.read.parquet(f"{first}/{store.BATCHES_TABLE}").count() == 0
    assert store.read_schema_version(spark, first) == 3
    second = upgrade_state(spark, f"{first}/{store.VIDEOS_TABLE}", f"{first}/{store.BATCHES_TABLE}", f"{scratch}/u2",
                           store.read_schema_version(spark, first))
    assert sorted(spark.read.parquet(f"{second}/{store.VIDEOS_TABLE}").collect()) == sorted(v1.collect())
    with pytest.raises(store.MissingStateError):
        upgrade_state(spark, f"{scratch}/none/videos", f"{scratch}/none/b", f"{scratch}/u3")


def test_unfinished_state_is_refused_and_metadata_is_kept(spark, scratch):
    rows = spark.createDataFrame([Row(**r) for r in ROWS[:2]])
    seeded = seed_state(spark, rows, f"{scratch}/first", F.current_timestamp(), "m.csv", strict=False)
    videos, batches = store.read_state(spark, seeded)
    store.write_flagged_state(spark, f"{scratch}/next", videos.withColumn("changed", F.lit(True)), batches, store.read_metadata(spark, seeded))
    assert store.read_metadata(spark, f"{scratch}/next").collect() == store.read_metadata(spark, seeded).collect()
    videos.write.parquet(f"{scratch}/half/{store.VIDEOS_TABLE}")
    with pytest.raises(store.MissingStateError, match="did not finish"):
        store.read_state(spark, f"{scratch}/half")
