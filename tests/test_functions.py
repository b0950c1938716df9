"""Column functions against Python's own behaviour."""

import datetime as dt
import json
import sys

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from framepress.functions.formatting import uri_list_json
from framepress.functions.paths import object_name_parts, uri_bucket, uri_object, uri_valid
from framepress.functions.text import parse_duration_minutes, strip_ws
from framepress.functions.times import utc_date, utc_text
from framepress.plans import status_jobs

ALL_SPACE = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]


def test_strip_matches_python(spark):
    texts = [f"{w}a b{w}" for w in ALL_SPACE] + ["".join(ALL_SPACE) + "x" + "".join(ALL_SPACE), "​x​", "", "  "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(strip_ws(F.col("t")).alias("s")).collect()]
    assert got == [t.strip() for t in texts]


def test_durations_match_python_float_on_plain_numbers(spark):
    texts = ["12", "12.0", ".5", "1.", "1e1", "-3", "+2.5E-1", " 7 ", "nan", "inf", "1_0", "３", "P0D", "", "1e", "--1", "0x10"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.m for r in df.select("t", parse_duration_minutes(F.col("t")).alias("m")).collect()}
    assert got == {"12": 12.0, "12.0": 12.0, ".5": 0.5, "1.": 1.0, "1e1": 10.0, "-3": -3.0, "+2.5E-1": 0.25, " 7 ": 7.0,
                   "nan": None, "inf": None, "1_0": None, "３": None, "P0D": None, "": None, "1e": None, "--1": None,
                   "0x10": None}


def test_uri_json_matches_json_dumps(spark):
    lists = [["gs://b/a.wav", "gs://b/ü ñ.wav"], [], ['q"uote\\back', "tab\tnew\nline"], ["emoji 😀 and 世界"], [None, "x"]]
    df = spark.createDataFrame([(x,) for x in lists], "u array<string>")
    got = [r.j for r in df.select(uri_list_json(F.col("u")).alias("j")).collect()]
    assert got == [json.dumps(x) for x in lists]
    assert [json.loads(g) for g in got] == lists


def test_uri_lists_on_table(spark, data_root):
    folder = f"{data_root}/odd"
    rows = {r["batch_id"]: r["gcs_uris"] for r in pq.read_table(f"{folder}/stt_batches.parquet").to_pylist()}
    for r in status_jobs.uri_lists(spark, folder).collect():
        assert r.uris_json == json.dumps(rows[r.batch_id]) and r.n_uris == len(rows[r.batch_id])
        assert r.valid == all(isinstance(x, str) for x in rows[r.batch_id])


def test_utc_text_and_date(spark):
    stamps = [dt.datetime(2026, 2, 1, 0, 0, 0, 999999, tzinfo=dt.timezone.utc),
              dt.datetime(2026, 6, 30, 23, 59, 59, 1, tzinfo=dt.timezone.utc),
              dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(utc_text(F.col("t")).alias("x"), utc_date(F.col("t")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.x for r in got] == [s.replace(microsecond=0).isoformat() for s in stamps]
    assert [r.d for r in got] == [s.date() for s in stamps]


def test_object_uris_and_names(spark):
    uris = ["gs://bucket/stt_inputs/abc_audio_full_20260207_185028_ebea157f.wav", "gs://b/x", "gs:///x", "gs://b/",
            "s3://b/x", "gs://my_bucket/a b/c", "gs://b/noext_20261301_250000_0123abcd", "gs://b/v.x_20260101_000000_ABCDEF12.wav"]
    df = spark.createDataFrame([(u,) for u in uris], "u string")
    parts = object_name_parts(F.col("u"))
    got = {r.u: r for r in df.select("u", uri_valid(F.col("u")).alias("valid"), uri_bucket(F.col("u")).alias("bucket"),
                                        uri_object(F.col("u")).alias("object"), *[v.alias(k) for k, v in parts.items()]).collect()}
    first = got[uris[0]]
    assert (first.valid, first.bucket, first.object) == (True, "bucket", "stt_inputs/abc_audio_full_20260207_185028_ebea157f.wav")
    assert (first.stem, first.tag, first.ext) == ("abc_audio_full", "ebea157f", "wav")
    assert first.stamp == dt.datetime(2026, 2, 7, 18, 50, 28)
    assert [got[u].valid for u in uris[1:6]] == [True, False, False, False, True]
    assert got["gs://my_bucket/a b/c"].object == "a b/c"
    odd = got["gs://b/noext_20261301_250000_0123abcd"]
    assert odd.ext is None and odd.stem == "noext" and odd.stamp is None
    assert got["gs://b/v.x_20260101_000000_ABCDEF12.wav"].stem is None


def test_uri_json_parsing(spark):
    from framepress.functions.formatting import parse_uri_list_json

    texts = ['["a", "b"]', "[]", '[1]', '"x"', '["a", null]', "not json", '[["a"]]', '{"a": 1}', '["ü \\u00e9"]', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.u for r in df.select(parse_uri_list_json(F.col("t")).alias("u")).collect()]
    assert got == [["a", "b"], [], None, None, None, None, None, None, ["ü é"], None]


def test_old_batch_layout_is_converted(spark):
    from framepress.sources.state_store import conform_batches

    old = spark.createDataFrame([("B1", '["gs://b/x"]'), ("B2", "[3]")], "batch_id string, gcs_uris_json string")
    got = {r.batch_id: r.gcs_uris for r in conform_batches(old).collect()}
    assert got == {"B1": ["gs://b/x"], "B2": None}
