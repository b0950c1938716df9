"""Recognition results to word panels, sentence panels and transcripts.

Results arrive either as stored result files (offsets as text such as
``"1.500s"``) or inline in polled operations (offsets as seconds and
nanoseconds). Both are first normalised to one nested layout per file: for
each result its language and its first alternative, with offsets in seconds.
Every table below is computed from that layout. Only the first alternative of
a result counts, results without alternatives are skipped, and words keep
list order across the results of a file.

A file is one row until its words are exploded. Files are de-duplicated with
one shuffle keyed by the file; the exploded words inherit that partitioning,
so the per-file window and grouping that cut sentences add no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framepress.functions.formatting import python_bool_text, two_decimals
from framepress.functions.text import strip_ws

# Last characters that flag a word in the word panel.
WORD_END_CHARS = [",", ".", "!", "?"]
# Last characters that close a sentence (a comma does not).
SENTENCE_END_CHARS = [".", "!", "?"]


def stored_offset_seconds(text: Column) -> Column:
    """Seconds from offset text like '12.375s'; null or unreadable is 0."""
    return F.coalesce(F.regexp_replace(text, "s$", "").try_cast("double"), F.lit(0.0))


def inline_offset_seconds(d: Column) -> Column:
    """Seconds from a {seconds, nanos} offset; a null offset or part counts 0."""
    return F.coalesce(d["seconds"], F.lit(0)).cast("double") + F.coalesce(d["nanos"], F.lit(0)).cast("double") / F.lit(
        1e9
    )


def _normalize(results: Column, offset) -> Column:
    def one(r: Column) -> Column:
        alt = F.get(r["alternatives"], 0)
        words = F.transform(
            alt["words"],
            lambda w: F.struct(
                w["word"].alias("word"),
                offset(w["start_offset"]).alias("onset"),
                offset(w["end_offset"]).alias("offset"),
                w["start_offset"].isNotNull().alias("has_onset"),
            ),
        )
        return F.struct(
            r["language_code"].alias("language_code"),
            F.when(alt.isNotNull(), F.struct(alt["transcript"].alias("transcript"), words.alias("words"))).alias(
                "alt"
            ),
        )

    return F.coalesce(F.transform(results, one), F.array())


def normalize_stored(results: Column) -> Column:
    """Stored-file results in the normalised layout."""
    return _normalize(results, stored_offset_seconds)


def normalize_inline(results: Column) -> Column:
    """Inline operation results in the normalised layout."""
    return _normalize(results, inline_offset_seconds)


def distinct_files(stored: DataFrame) -> DataFrame:
    """One row per result file; repeated deliveries of a file are identical copies."""
    return stored.dropDuplicates(["result_uri"])


def normalized_files(stored: DataFrame) -> DataFrame:
    """``(result_uri, written_at, norm)`` per distinct stored file."""
    return distinct_files(stored).select("result_uri", "written_at", normalize_stored(F.col("results")).alias("norm"))


def normalized_copies(stored: DataFrame) -> DataFrame:
    """``(result_uri, written_at, norm)`` for every delivered copy, without de-duplication.

    For per-file summaries: compute them on every copy (no shuffle) and
    de-duplicate the small results with ``once_per_file``; copies are identical,
    so the answer is the same and only a few values per file are shuffled.
    """
    return stored.select("result_uri", "written_at", normalize_stored(F.col("results")).alias("norm"))


def once_per_file(per_copy: DataFrame) -> DataFrame:
    return per_copy.dropDuplicates(["result_uri"])


def file_words(norm: Column) -> Column:
    """All words of a normalised file in order, across results."""
    return F.flatten(F.array_compact(F.transform(norm, lambda r: r["alt"]["words"])))


def _last_char_in(text: Column, chars: list[str]) -> Column:
    return F.coalesce(F.substring(text, -1, 1).isin(chars), F.lit(False))


def word_panel(files: DataFrame, keys: Sequence[str], norm_col: str = "norm") -> DataFrame:
    """One row per word: ``keys``, word_index from 1, text, onset, offset, duration, sentence_end.

    Duration is offset minus onset and is not clamped.
    """
    exploded = files.select(*keys, F.posexplode(file_words(F.col(norm_col))).alias("pos", "w"))
    return exploded.select(
        *keys,
        (F.col("pos") + 1).cast("long").alias("word_index"),
        F.col("w.word").alias("text"),
        F.col("w.onset").alias("onset"),
        F.col("w.offset").alias("offset"),
        (F.col("w.offset") - F.col("w.onset")).alias("duration"),
        _last_char_in(F.col("w.word"), WORD_END_CHARS).alias("sentence_end"),
    )


def with_sentence_ids(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``words`` with the number of the sentence each one is in, from 1 per file; null after the last closed sentence."""
    closes = _last_char_in(F.col("text"), SENTENCE_END_CHARS).cast("int")
    before = Window.partitionBy(*keys).orderBy("word_index").rowsBetween(Window.unboundedPreceding, -1)
    number = (F.coalesce(F.sum("_closes").over(before), F.lit(0)) + 1).cast("long")
    numbered = words.withColumn("_closes", closes).withColumn("_number", number).withColumn("_closed", F.sum("_closes").over(Window.partitionBy(*keys)))
    return numbered.withColumn("sentence_id", F.when(F.col("_number") <= F.col("_closed"), F.col("_number"))).drop("_closes", "_number", "_closed")


def sentence_count(norm: Column) -> Column:
    """How many sentences of a normalised file are closed, counted in place."""
    return F.size(F.filter(file_words(norm), lambda w: _last_char_in(w["word"], SENTENCE_END_CHARS))).cast("long")


def arrived_files(stored: DataFrame, late: DataFrame) -> DataFrame:
    """All result files, ``late`` ones only where ``stored`` has none of that URI."""
    return stored.unionByName(late.join(stored.select("result_uri"), "result_uri", "left_anti").select(stored.columns))


def sentence_panel(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Words cut into sentences after a final '.', '!' or '?'.

    sentence_id counts from 1 per file; a sentence's duration is the sum of its
    word durations, added in word order. Words after the last closing word
    belong to no sentence and are left out.
    """
    tagged = with_sentence_ids(words, keys).where(F.col("sentence_id").isNotNull())
    grouped = tagged.groupBy(*keys, "sentence_id").agg(
        F.array_sort(F.collect_list(F.struct("word_index", "text", "duration"))).alias("ws"),
        F.min("onset").alias("onset"),
        F.max("offset").alias("offset"),
        F.count(F.lit(1)).alias("n_words"),
    )
    return grouped.select(
        *keys,
        "sentence_id",
        F.array_join(F.transform("ws", lambda x: F.coalesce(x["text"], F.lit(""))), " ").alias("text"),
        "onset",
        "offset",
        F.aggregate("ws", F.lit(0.0), lambda acc, x: acc + x["duration"]).alias("duration"),
        "n_words",
    )


def file_sentences(files: DataFrame, keys: Sequence[str], norm_col: str = "norm") -> DataFrame:
    """Per file the list ``sentences`` of what ``sentence_panel`` has as rows, cut in the file's own word list.

    No word leaves its file's row, so nothing is sorted or shuffled, and a list is a
    small part of the result that it comes from. ``sentence_rows`` turns lists into rows.
    """
    ends = F.array_compact(F.transform("_words", lambda w, i: F.when(_last_char_in(w["word"], SENTENCE_END_CHARS), i + 1)))
    spans = F.zip_with(F.concat(F.array(F.lit(0)), "_ends"), "_ends", lambda start, end: F.struct(start.alias("start"), end.alias("end")))
    parts = F.transform(F.filter(spans, lambda s: s["end"].isNotNull()), lambda s: F.slice("_words", s["start"] + 1, s["end"] - s["start"]))

    def sentence(part: Column, i: Column) -> Column:
        return F.struct(
            (i + 1).cast("long").alias("sentence_id"),
            F.array_join(F.transform(part, lambda w: F.coalesce(w["word"], F.lit(""))), " ").alias("text"),
            F.array_min(F.transform(part, lambda w: w["onset"])).alias("onset"),
            F.array_max(F.transform(part, lambda w: w["offset"])).alias("offset"),
            F.aggregate(part, F.lit(0.0), lambda acc, w: acc + (w["offset"] - w["onset"])).alias("duration"),
            F.size(part).cast("long").alias("n_words"),
        )

    words = files.select(*keys, file_words(F.col(norm_col)).alias("_words"))
    return words.withColumn("_ends", ends).select(*keys, F.transform(parts, sentence).alias("sentences"))


def sentence_rows(lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per sentence of ``file_sentences``.

    The outer form keeps Spark from testing for empty lists beforehand, which would cut every file's sentences again.
    """
    return lists.select(*keys, F.inline_outer("sentences")).where(F.col("sentence_id").isNotNull())


def transcript_text(norm: Column) -> Column:
    """All words joined with one space; when that is empty, the stripped non-empty
    transcripts of each result's first alternative, joined with one space."""
    words = F.array_join(F.transform(file_words(norm), lambda w: F.coalesce(w["word"], F.lit(""))), " ")
    parts = F.transform(F.filter(norm, lambda r: r["alt"].isNotNull()), lambda r: strip_ws(r["alt"]["transcript"]))
    fallback = F.array_join(F.filter(parts, lambda t: t.isNotNull() & (t != "")), " ")
    return F.when(words != "", words).otherwise(F.coalesce(fallback, F.lit("")))


def transcripts(files: DataFrame, keys: Sequence[str], norm_col: str = "norm") -> DataFrame:
    return files.select(*keys, transcript_text(F.col(norm_col)).alias("transcript_text"))


def result_scan(stored: DataFrame) -> DataFrame:
    """One row per distinct result file with its result, word and text-only counts.

    Counted on every delivered copy, then de-duplicated (copies are identical).
    """
    files = stored
    first_alts = F.transform(F.col("results"), lambda r: F.get(r["alternatives"], 0))
    return files.select(
        "result_uri",
        "written_at",
        F.size("results").cast("long").alias("n_results"),
        F.aggregate(
            first_alts, F.lit(0).cast("long"), lambda acc, a: acc + F.coalesce(F.size(a["words"]), F.lit(0))
        ).alias("n_words"),
        F.size(
            F.filter(
                first_alts,
                lambda a: a.isNotNull()
                & (F.coalesce(F.size(a["words"]), F.lit(0)) <= 0)
                & (F.coalesce(strip_ws(a["transcript"]), F.lit("")) != ""),
            )
        )
        .cast("long")
        .alias("n_text_only"),
    ).dropDuplicates(["result_uri"])


def offset_values(stored: DataFrame) -> DataFrame:
    """Each distinct stored offset text (and null, if present) with its seconds."""
    words = stored.select(
        F.explode(F.flatten(F.array_compact(F.transform("results", lambda r: F.get(r["alternatives"], 0)["words"])))).alias(
            "w"
        )
    )
    raw = words.select(F.inline(F.array(F.struct(F.col("w.start_offset").alias("raw_value")), F.struct(F.col("w.end_offset").alias("raw_value")))))
    return raw.distinct().withColumn("seconds", stored_offset_seconds(F.col("raw_value")))


def formatted_word_panel(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Word panel values as printed in exported files: two decimals, True/False."""
    return words.select(
        *keys,
        "word_index",
        two_decimals(F.col("onset")).alias("onset_text"),
        two_decimals(F.col("offset")).alias("offset_text"),
        two_decimals(F.col("duration")).alias("duration_text"),
        python_bool_text(F.col("sentence_end")).alias("sentence_end_text"),
    )


def speech_rate(files: DataFrame, keys: Sequence[str], norm_col: str = "norm") -> DataFrame:
    """Per file with words: counts, spoken time, span, words per minute, sentences and trailing words.

    Computed on each file's word array in place, so no shuffle beyond the
    de-duplication of files.
    """
    ws = file_words(F.col(norm_col))
    closes = F.transform(ws, lambda w: _last_char_in(w["word"], SENTENCE_END_CHARS))
    n_words = F.size(ws).cast("long")
    span = F.array_max(F.transform(ws, lambda w: w["offset"])) - F.array_min(F.transform(ws, lambda w: w["onset"]))
    last_close_from_end = F.array_position(F.reverse(closes), True)
    out = files.select(
        *keys,
        n_words.alias("n_words"),
        F.aggregate(ws, F.lit(0.0), lambda acc, w: acc + (w["offset"] - w["onset"])).alias("speech_seconds"),
        span.alias("span_seconds"),
        F.size(F.filter(closes, lambda c: c)).cast("long").alias("n_sentences"),
        F.when(last_close_from_end > 0, last_close_from_end - 1).otherwise(n_words).cast("long").alias("trailing_words"),
    )
    return out.where(F.col("n_words") > 0).select(
        *keys,
        "n_words",
        "speech_seconds",
        "span_seconds",
        F.when(F.col("span_seconds") > 0, F.col("n_words") * 60.0 / F.col("span_seconds")).alias("words_per_minute"),
        "n_sentences",
        "trailing_words",
    )


# Characters removed from the end of a word before counting vocabulary.
VOCABULARY_TRAILING = r"""[,.!?;"'\x{201c}\x{201d}\x{2018}\x{2019}]+$"""


def vocabulary_size(files: DataFrame, norm_col: str = "norm", rsd: float = 0.02) -> DataFrame:
    """Approximate distinct words per result language, and the exact word count.

    HyperLogLog++ sketches merge on the map side, so a dominant language is no
    hot spot. ``rsd`` 0.02 keeps the error well inside 5% at 95% confidence.
    """
    per_result = F.flatten(
        F.transform(
            F.col(norm_col),
            lambda r: F.transform(
                F.coalesce(r["alt"]["words"], F.array()),
                lambda w: F.struct(r["language_code"].alias("language_code"), w["word"].alias("word")),
            ),
        )
    )
    words = files.select(F.inline(per_result))
    normed = words.select(
        "language_code", F.regexp_replace(F.lower(F.col("word")), VOCABULARY_TRAILING, "").alias("w")
    ).where(F.col("w") != "")
    return normed.groupBy("language_code").agg(
        F.approx_count_distinct("w", rsd).alias("n_distinct"), F.count(F.lit(1)).alias("n_words")
    )


def confidence_by_language(stored: DataFrame) -> DataFrame:
    """Per result language: results with a first alternative, their mean confidence, and how many
    are below 0.5 or carry no confidence — a quick read of recognition quality per language.

    Each copy of a file is reduced to its list of (language, confidence) pairs
    first; only those small lists are de-duplicated by file.
    """
    pairs = stored.select(
        "result_uri",
        F.transform(
            F.filter("results", lambda r: F.get(r["alternatives"], 0).isNotNull()),
            lambda r: F.struct(
                r["language_code"].alias("language_code"), F.get(r["alternatives"], 0)["confidence"].alias("c")
            ),
        ).alias("p"),
    ).dropDuplicates(["result_uri"])
    firsts = pairs.select(F.inline("p"))
    return firsts.groupBy("language_code").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.avg("c").alias("mean_confidence"),
        F.count_if(F.col("c") < 0.5).alias("n_low"),
        F.count_if(F.col("c").isNull()).alias("n_missing"),
    )


def silence_gaps(words: DataFrame, keys: Sequence[str], min_gap: float = 2.0) -> DataFrame:
    """Per file with at least two words: pauses longer than ``min_gap`` seconds between
    consecutive words (onset minus the previous word's offset), the longest pause and the
    total paused time. Long pauses point at dropped audio or missed speech.
    """
    w = Window.partitionBy(*keys).orderBy("word_index")
    gaps = words.select(*keys, (F.col("onset") - F.lag("offset").over(w)).alias("gap")).where(F.col("gap").isNotNull())
    return gaps.groupBy(*keys).agg(
        F.count_if(F.col("gap") > min_gap).alias("n_long_gaps"),
        F.max("gap").alias("longest_gap"),
        F.sum(F.when(F.col("gap") > 0, F.col("gap")).otherwise(F.lit(0.0))).alias("paused_seconds"),
    )


def duplicate_transcripts(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Files whose non-empty transcript equals another file's, with the shared text hash and
    the group size. Groups are counted by hash and joined back, so a large group is never
    gathered in one place and no pairs are formed.
    """
    hashed = texts.where(F.col("transcript_text") != "").select(
        *keys, F.sha2(F.col("transcript_text"), 256).alias("text_hash")
    )
    sizes = hashed.groupBy("text_hash").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return hashed.join(sizes, "text_hash").select(*keys, "text_hash", "group_size")
