"""Word, sentence and transcript tables and the exported files, on small hand-built results."""

import csv
import io
import json
import os

from pyspark.sql import functions as F

from framepress.functions.formatting import two_decimals
from framepress.operators import transcripts as TR
from framepress.schemas import STORED_RESULT_FILE


def _result(words, transcript=None):
    return {"alternatives": [{"transcript": transcript, "confidence": 0.9,
                              "words": [{"word": w, "start_offset": s, "end_offset": e} for w, s, e in words]}],
            "language_code": "en-us"}


def _files(spark, files):
    rows = [(uri, None, results) for uri, results in files]
    df = spark.createDataFrame(rows, "result_uri string, written_at timestamp, results " + STORED_RESULT_FILE["results"].dataType.simpleString())
    return TR.normalized_files(df)


HAND_WORKED = [
    _result([("Hi,", "0s", "0.5s"), ("there.", "1s", "1.250s"), ("Dr.", "2s", "2.125s"), ("Who", "3s", "3.5s")]),
    {"alternatives": [], "language_code": "en-us"},
    _result([("knows?", "4s", "4.5s"), ("trailing", "5s", "5.5s")]),
]


def test_text_only_fallback_and_empty(spark):
    files = _files(spark, [
        ("t", [_result([], " hello world. "), _result([], "second sentence."), {"alternatives": [], "language_code": None}]),
        ("e", []),
        ("w", [_result([], "ignored"), _result([("only", "1s", None)])]),
    ])
    got = {r.result_uri: r.transcript_text for r in TR.transcripts(files, ["result_uri"]).collect()}
    assert got == {"t": "hello world. second sentence.", "e": "", "w": "only"}
    w = TR.word_panel(files, ["result_uri"]).collect()
    assert len(w) == 1 and w[0].onset == 1.0 and w[0].offset == 0.0 and w[0].duration == -1.0


def test_sentence_words_plus_trailing_equal_all_words(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.01/stored_results.parquet")
    files = TR.normalized_files(stored)
    words = TR.word_panel(files, ["result_uri"])
    sentences = TR.sentence_panel(words, ["result_uri"])
    rate = TR.speech_rate(files, ["result_uri"])
    in_sentences = sentences.agg(F.sum("n_words")).collect()[0][0]
    trailing = rate.agg(F.sum("trailing_words")).collect()[0][0]
    assert in_sentences + trailing == words.count()


def test_two_decimals_match_python(spark):
    values = [0.125, 2.675, -0.5, 0.005, 1.005, 2.5, 1234567.891, -0.001, 0.0, 1e-9, 1199.999]
    values += [k / 1000 for k in range(0, 20000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(two_decimals(F.col("x")).alias("t")).collect()]
    assert got == ["%.2f" % v for v in values]


def test_vocabulary_counts(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.01/stored_results.parquet")
    files = TR.normalized_files(stored)
    approx = {r.language_code: (r.n_distinct, r.n_words) for r in TR.vocabulary_size(files).collect()}
    words = files.select(F.inline(F.flatten(F.transform("norm", lambda r: F.transform(
        F.coalesce(r["alt"]["words"], F.array()), lambda w: F.struct(r["language_code"].alias("l"), w["word"].alias("w")))))))
    norm = words.select("l", F.regexp_replace(F.lower("w"), TR.VOCABULARY_TRAILING, "").alias("w")).where("w != ''")
    exact = {r.l: (r.d, r.n) for r in norm.groupBy("l").agg(F.count_distinct("w").alias("d"), F.count("*").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, (d, n) in exact.items():
        assert approx[k][1] == n
        assert abs(approx[k][0] - d) <= 0.05 * d


def test_stored_result_json_reader(spark, scratch):
    doc = {"results": [{"alternatives": [{"transcript": "a b", "words": [
        {"word": "a", "startOffset": "0.500s", "endOffset": "1s"}, {"word": "b", "start_offset": "1s", "end_offset": "2s"}]}],
        "languageCode": "en-US", "unknownField": 1}]}
    path = os.path.join(scratch, "r1.json")
    with open(path, "w") as fh:
        json.dump(doc, fh, indent=2)
    from framepress.sources.result_json import read_result_files
    files = TR.normalized_files(read_result_files(spark, path))
    w = TR.word_panel(files, ["result_uri"]).orderBy("word_index").collect()
    assert [(x.text, x.onset, x.offset) for x in w] == [("a", 0.5, 1.0), ("b", 1.0, 2.0)]


def test_duplicates_and_gaps(spark):
    same = [_result([("same", "0s", "1s"), ("words.", "4s", "5s")])]
    files = _files(spark, [("x", same), ("y", same), ("z", [_result([("other", "0s", "1s")])]), ("e", [])])
    dup = {r.result_uri: r.group_size for r in TR.duplicate_transcripts(TR.transcripts(files, ["result_uri"]), ["result_uri"]).collect()}
    assert dup == {"x": 2, "y": 2}
    gaps = {r.result_uri: r for r in TR.silence_gaps(TR.word_panel(files, ["result_uri"]), ["result_uri"]).collect()}
    assert set(gaps) == {"x", "y"} and gaps["x"].n_long_gaps == 1 and gaps["x"].longest_gap == 3.0


def test_duration_percentiles_rank_error(spark, data_root):
    from framepress.operators.reports import duration_percentiles

    videos = spark.read.parquet(f"{data_root}/sf0.1/video_state.parquet")
    grp = F.when(F.col("source_has_heatmap"), "heatmap").when(F.col("source_downloaded"), "downloaded").otherwise("not_downloaded")
    values = {}
    for r in videos.select(grp.alias("g"), "duration_minutes").collect():
        values.setdefault(r.g, []).append(r.duration_minutes)
    for r in duration_percentiles(videos).collect():
        xs = sorted(values[r.grp])
        n = len(xs)
        assert r.n_videos == n
        below = sum(1 for x in xs if x < r.duration_minutes)
        at_or_below = sum(1 for x in xs if x <= r.duration_minutes)
        target = r.p * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_sentences_cut_in_the_file_equal_those_cut_from_word_rows(spark, data_root):
    files = TR.normalized_files(spark.read.parquet(f"{data_root}/sf0.01/stored_results.parquet"))
    cut = TR.sentence_rows(TR.file_sentences(files, ["result_uri"]), ["result_uri"])
    rows = TR.sentence_panel(TR.word_panel(files, ["result_uri"]), ["result_uri"])
    assert cut.columns == rows.columns and sorted(cut.collect()) == sorted(rows.collect())
