from pyspark.sql import Row

from framepress.operators import manifest as M

COLS = ["id", "path", "title", "is_downloaded", "has_heatmap", "duration", "source_file"]


def rows(spark, data):
    full = []
    for d in data:
        base = dict(id="x", path="\\\\nas\\x.mp4", title="English title", is_downloaded="downloaded",
                    has_heatmap="False", duration="1", source_file="a.csv")
        base.update(d)
        full.append(Row(**{c: base[c] for c in COLS}))
    return spark.createDataFrame(full)


def eight_rows(spark):
    return rows(spark, [
        dict(id="done", has_heatmap="True", duration="12.5"),
        dict(id="done", has_heatmap="True", duration="12.5"),
        dict(id="queued"),
        dict(id="waiting", is_downloaded="not downloaded", duration="29.999"),
        dict(id="exactly_30", duration="30.0"),
        dict(id="over_30", duration="31"),
        dict(id="non_latin_title", title="abc世界", duration="10"),
        dict(id="bad_duration", duration="P0D"),
    ])


def test_eight_row_seed(spark):
    seeds = {r.video_id: r for r in M.seed_videos(eight_rows(spark)).collect()}
    assert set(seeds) == {"done", "queued", "waiting"}
    assert (seeds["done"].audio_status, seeds["done"].image_status, seeds["done"].transcription_status) == ("done",) * 3
    assert seeds["done"].source_row_count == 2
    assert (seeds["queued"].audio_status, seeds["queued"].transcription_status) == ("queued", "waiting_audio")
    assert seeds["waiting"].audio_status == "waiting_source"
    reasons = {r.video_id: r.excluded_reason for r in M.exclusion_reasons(eight_rows(spark)).collect()}
    assert reasons["exactly_30"] == "gte_30" and reasons["over_30"] == "gte_30"
    assert reasons["non_latin_title"] == "non_latin_title"
    assert reasons["bad_duration"] == "non_numeric_duration"


def test_eight_row_counters(spark):
    s = M.seed_summary(eight_rows(spark)).collect()[0].asDict()
    assert s == dict(
        total_csv_rows=8, unique_source_video_count=7, seeded_video_count=3, excluded_gte_30_count=2,
        excluded_non_latin_title_count=1, excluded_non_numeric_duration_count=1,
        excluded_duration_conflict_count=0, downloaded_no_heatmap_deleted_count=3,
        downloaded_no_heatmap_title_deleted_count=1, existing_done_count=1, queued_downloaded_count=1,
        not_downloaded_count=1,
    )


def test_title_ratios(spark):
    titles = ["Funny video 😂 123!", "💰🚀 123", "Café español über 😂", "𝐓𝐡𝐞 𝟔 𝐁𝐞𝐬𝐭", "abcd世", "abc世", "한국 브이로그"]
    df = rows(spark, [dict(id=f"t{i}", title=t) for i, t in enumerate(titles)])
    got = {r.title: (r.letters, r.non_latin, r.ratio) for r in M.title_script_ratio_table(df).collect()}
    assert got["Funny video 😂 123!"] == (10, 0, 0.0)
    assert got["💰🚀 123"] == (0, 0, 0.0)
    assert got["Café español über 😂"][:2] == (15, 0)
    assert got["𝐓𝐡𝐞 𝟔 𝐁𝐞𝐬𝐭"][:2] == (7, 0)
    assert got["abcd世"] == (5, 1, 0.2)
    assert got["abc世"][2] == 0.25
    assert got["한국 브이로그"][:2] == (6, 6)
    kept = {r.video_id for r in M.title_script_filter(df).collect()}
    assert kept == {"t0", "t1", "t2", "t3", "t4"}


def test_conflicts_and_odd_values(spark):
    df = rows(spark, [
        dict(id=" a　", path="p1"), dict(id="a", path="p2"),
        dict(id="b", duration="1"), dict(id="b", duration="1.0"), dict(id="b", duration="2"),
        dict(id="c", is_downloaded="True"), dict(id="c", is_downloaded="true"),
        dict(id="d", has_heatmap="maybe"), dict(id="d", has_heatmap="Maybe"),
        dict(id="\t "), dict(id=""),
        dict(id="e", duration="nan"), dict(id="f", duration="1_0"), dict(id="g", duration=" 1e1 "),
        dict(id="h", duration="-3"), dict(id="i", duration="３"),
    ])
    v = {(r.video_id, r.column_name, r.violation): r.n_values for r in M.manifest_violations(df).collect()}
    assert v == {("", "id", "blank_id"): 2, ("a", "path", "conflict"): 2, ("c", "is_downloaded", "conflict"): 2,
                 ("d", "has_heatmap", "conflict"): 2, ("d", "has_heatmap", "unknown_flag"): 2}
    reasons = {r.video_id: r.excluded_reason for r in M.exclusion_reasons(df).collect()}
    assert reasons["b"] == "duration_conflict"
    assert reasons["e"] == reasons["f"] == reasons["i"] == "non_numeric_duration"
    assert reasons["g"] is None and reasons["h"] is None
    dedup = {r.video_id: r for r in M.manifest_dedup(df).collect()}
    assert dedup["b"].n_durations == 2 and dedup["b"].row_count == 3
    kept = {r.video_id: r.duration_minutes for r in M.duration_filter(df).collect()}
    assert kept["g"] == 10.0 and kept["h"] == -3.0 and "b" not in kept
    seeded = {r.video_id for r in M.seed_videos(df).collect()}
    assert "a" not in seeded and "c" not in seeded and "d" not in seeded


def test_missing_column_rejected(spark):
    df = spark.createDataFrame([Row(id="a", path="p")])
    try:
        M.manifest_scan(df)
    except ValueError as e:
        assert "title" in str(e)
    else:
        raise AssertionError("missing columns must be rejected")
