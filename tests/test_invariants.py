"""Results that must not depend on partitioning, and randomized checks against Python."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framepress.functions.formatting import two_decimals
from framepress.functions.text import parse_duration_minutes, strip_ws
from framepress.operators import batches as B
from framepress.operators import manifest as M
from framepress.operators import transcripts as TR
from tests.sqlcheck import spark_rows


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_panels_do_not_depend_on_partitioning(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/odd/stored_results.parquet")
    one, many = stored.coalesce(1), stored.repartition(7)
    for df_a, df_b in [(one, many)]:
        wa = TR.word_panel(TR.normalized_files(df_a), ["result_uri"])
        wb = TR.word_panel(TR.normalized_files(df_b), ["result_uri"])
        _same(wa, wb)
        _same(TR.sentence_panel(wa, ["result_uri"]), TR.sentence_panel(wb, ["result_uri"]))


def test_packing_does_not_depend_on_partitioning(spark, data_root):
    outcomes = spark.read.parquet(f"{data_root}/sf0.01/stage_outcomes.parquet")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = B.batch_packing(B.latest_uploads(outcomes.coalesce(1)))
        a = spark.createDataFrame(a.collect(), a.schema)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = B.batch_packing(B.latest_uploads(outcomes.repartition(5)))
        _same(a, b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_classification_does_not_depend_on_partitioning(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/manifest_rows.parquet")
    _same(M.seed_summary(rows.coalesce(1)), M.seed_summary(rows.repartition(9)))
    _same(M.exclusion_reasons(rows.coalesce(1)), M.exclusion_reasons(rows.repartition(9)))


NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False), min_size=1, max_size=300))
def test_two_decimals_random(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r.t for r in df.select(two_decimals(F.col("x")).alias("t")).collect()] == ["%.2f" % v for v in values]


texts = st.text(alphabet=st.sampled_from(list("0123456789.eE+-_ abc\t 　 ３")), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=200))
def test_strip_and_numbers_random(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(strip_ws(F.col("t")).alias("s"), parse_duration_minutes(F.col("t")).alias("m")).collect()
    for v, r in zip(values, got):
        s = v.strip()
        assert r.s == s
        assert r.m == (float(s) if NUMBER.fullmatch(s) else None)


def test_global_row_number_is_contiguous_and_ordered(spark):
    from framepress.operators.ranking import global_row_number

    keys = [f"k{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, payload long").repartition(5)
    for parts in (1, 3, 16, 2000):
        got = [(r.key, r.rank) for r in global_row_number(df, ["key"], partitions=parts).orderBy("rank").collect()]
        assert [r for _, r in got] == list(range(1, 1001))
        assert [k for k, _ in got] == sorted(keys)
    empty = global_row_number(df.where("false"), ["key"], partitions=4)
    assert empty.count() == 0


def python_sentences(results):
    """Sentence rows of one file, computed with a plain loop over its words."""
    words = []
    for r in results:
        alts = r["alternatives"] or []
        if not alts or alts[0] is None:
            continue
        for w in alts[0]["words"] or []:
            on = float(w["start_offset"][:-1]) if w["start_offset"] else 0.0
            off = float(w["end_offset"][:-1]) if w["end_offset"] else 0.0
            words.append((w["word"], on, off))
    out, cur = [], []
    for w in words:
        cur.append(w)
        if w[0] and w[0][-1] in ".!?":
            dur = 0.0
            for x in cur:
                dur += x[2] - x[1]
            out.append((" ".join(x[0] for x in cur), min(x[1] for x in cur), max(x[2] for x in cur), dur, len(cur)))
            cur = []
    return out


word_st = st.builds(
    lambda t, a, b, miss: {"word": t, "start_offset": None if miss == 1 else f"{a / 8}s",
                           "end_offset": None if miss == 2 else f"{(a + b) / 8}s"},
    st.sampled_from(["hi", "Dr.", "end.\"", "why?", "yes!", "a,", "", "ok", "x.y", "stop."]),
    st.integers(0, 400), st.integers(0, 16), st.integers(0, 8),
)
result_st = st.one_of(
    st.builds(lambda ws: {"alternatives": [{"transcript": "t", "confidence": 0.5, "words": ws}], "language_code": "en"},
              st.lists(word_st, max_size=12)),
    st.just({"alternatives": [], "language_code": "en"}),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(result_st, max_size=4), min_size=1, max_size=12))
def test_sentences_match_plain_loop(spark, files):
    from framepress.schemas import STORED_RESULT_FILE

    rows = [(f"f{i}", None, results) for i, results in enumerate(files)]
    df = spark.createDataFrame(rows, "result_uri string, written_at timestamp, results "
                               + STORED_RESULT_FILE["results"].dataType.simpleString())
    files_df = TR.normalized_files(df)
    got = {}
    for r in TR.sentence_panel(TR.word_panel(files_df, ["result_uri"]), ["result_uri"]).collect():
        got.setdefault(r.result_uri, []).append((r.sentence_id, (r.text, r.onset, r.offset, r.duration, r.n_words)))
    for i, results in enumerate(files):
        want = python_sentences(results)
        have = [v for _, v in sorted(got.get(f"f{i}", []))]
        assert have == want
