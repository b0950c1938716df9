"""Transcript jobs over stored recognition result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framepress.operators import operations as O
from framepress.operators import transcripts as TR
from framepress.plans.sqltext import strip
from framepress.sources import tables

KEY = ["result_uri"]


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return TR.normalized_files(tables.stored_results(spark, folder))


def result_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored result file once, with its result, word and text-only counts."""
    return TR.result_scan(tables.stored_results(spark, folder))


def word_panel(spark: SparkSession, folder: str) -> DataFrame:
    """One timed row per recognised word of each stored result file."""
    return TR.word_panel(_files(spark, folder), KEY)


def sentence_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's words cut into sentences at '.', '!' or '?', with times and numbering."""
    return TR.sentence_rows(TR.once_per_file(TR.file_sentences(_copies(spark, folder), KEY)), KEY)


def _copies(spark: SparkSession, folder: str) -> DataFrame:
    return TR.normalized_copies(tables.stored_results(spark, folder))


def transcript_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's transcript: its words joined, or its segment transcripts when it has no words."""
    return TR.once_per_file(TR.transcripts(_copies(spark, folder), KEY))


def offset_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored offset text with its value in seconds."""
    return TR.offset_values(tables.stored_results(spark, folder))


def format_panel_values(spark: SparkSession, folder: str) -> DataFrame:
    """Word panel values as printed in the exported panel files."""
    return TR.formatted_word_panel(TR.word_panel(_files(spark, folder), KEY), KEY)


def speech_rate_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: words, spoken time, time span, words per minute, sentences and trailing words."""
    return TR.once_per_file(TR.speech_rate(_copies(spark, folder), KEY))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate vocabulary size and exact word count per result language."""
    return TR.vocabulary_size(_files(spark, folder))


def confidence_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Recognition confidence per result language: mean, low and missing counts."""
    return TR.confidence_by_language(tables.stored_results(spark, folder))


def silence_gaps_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: long pauses between consecutive words, the longest and the total paused time."""
    return TR.silence_gaps(TR.word_panel(_files(spark, folder), KEY), KEY)


def duplicate_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose non-empty transcript equals another file's, with the group size."""
    return TR.duplicate_transcripts(TR.once_per_file(TR.transcripts(_copies(spark, folder), KEY)), KEY)


def inline_word_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Word panel of results returned inline in finished operations."""
    return O.inline_word_panel(tables.batch_operations(spark, folder))


# The same results stated in SQL (DuckDB, tables registered as views under their names).
_FILES = """
files AS (SELECT DISTINCT ON (result_uri) result_uri, written_at, results FROM stored_results),
fw AS (SELECT result_uri, results,
              flatten(list_transform(list_filter(results, lambda r: r.alternatives[1].words IS NOT NULL),
                                     lambda r: r.alternatives[1].words)) AS ws
       FROM files),
words AS (
  SELECT result_uri, word_index, w.word AS text,
         coalesce(TRY_CAST(regexp_replace(w.start_offset, 's$', '') AS DOUBLE), 0) AS onset,
         coalesce(TRY_CAST(regexp_replace(w.end_offset, 's$', '') AS DOUBLE), 0) AS "offset",
         coalesce(right(w.word, 1) IN (',', '.', '!', '?'), false) AS sentence_end
  FROM (SELECT result_uri, unnest(generate_series(1, len(ws))) AS word_index, unnest(ws) AS w FROM fw WHERE len(ws) > 0))
"""

RESULT_SCAN_SQL = f"""
WITH files AS (SELECT DISTINCT ON (result_uri) result_uri, written_at, results FROM stored_results)
SELECT result_uri, written_at, CAST(len(results) AS BIGINT) AS n_results,
       CAST(coalesce(list_sum(list_transform(results, lambda r: coalesce(len(r.alternatives[1].words), 0))), 0) AS BIGINT) AS n_words,
       CAST(len(list_filter(results, lambda r: r.alternatives[1] IS NOT NULL
                                       AND coalesce(len(r.alternatives[1].words), 0) = 0
                                       AND coalesce({strip("r.alternatives[1].transcript")}, '') <> '')) AS BIGINT) AS n_text_only
FROM files
"""

WORD_PANEL_SQL = f"""
WITH {_FILES}
SELECT result_uri, CAST(word_index AS BIGINT) AS word_index, text, onset, "offset", "offset" - onset AS duration, sentence_end
FROM words
"""

SENTENCE_PANEL_SQL = f"""
WITH {_FILES},
tagged AS (
  SELECT *, "offset" - onset AS duration,
         1 + coalesce(sum(CASE WHEN right(text, 1) IN ('.', '!', '?') THEN 1 ELSE 0 END)
                      OVER (PARTITION BY result_uri ORDER BY word_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sentence_id,
         sum(CASE WHEN right(text, 1) IN ('.', '!', '?') THEN 1 ELSE 0 END) OVER (PARTITION BY result_uri) AS n_closed
  FROM words)
SELECT result_uri, CAST(sentence_id AS BIGINT) AS sentence_id, string_agg(coalesce(text, ''), ' ' ORDER BY word_index) AS text,
       min(onset) AS onset, max("offset") AS "offset", sum(duration) AS duration, count(*) AS n_words
FROM tagged WHERE sentence_id <= n_closed GROUP BY result_uri, sentence_id
"""

TRANSCRIPT_TEXT_SQL = f"""
WITH {_FILES},
t AS (
  SELECT result_uri,
         array_to_string(list_transform(ws, lambda x: coalesce(x.word, '')), ' ') AS from_words,
         array_to_string(list_filter(list_transform(list_filter(results, lambda r: r.alternatives[1] IS NOT NULL),
                                                    lambda r: {strip("r.alternatives[1].transcript")}),
                                     lambda x: x IS NOT NULL AND x <> ''), ' ') AS from_segments
  FROM fw)
SELECT result_uri, CASE WHEN coalesce(from_words, '') <> '' THEN from_words ELSE coalesce(from_segments, '') END AS transcript_text FROM t
"""

OFFSET_SECONDS_SQL = """
WITH w AS (SELECT unnest(flatten(list_transform(list_filter(results, lambda r: r.alternatives[1].words IS NOT NULL),
                                                lambda r: r.alternatives[1].words))) AS w FROM stored_results),
v AS (SELECT w.start_offset AS raw_value FROM w UNION SELECT w.end_offset FROM w)
SELECT raw_value, coalesce(TRY_CAST(regexp_replace(raw_value, 's$', '') AS DOUBLE), 0) AS seconds FROM v
"""

FORMAT_PANEL_VALUES_SQL = f"""
WITH {_FILES}
SELECT result_uri, CAST(word_index AS BIGINT) AS word_index, printf('%.2f', onset) AS onset_text,
       printf('%.2f', "offset") AS offset_text, printf('%.2f', "offset" - onset) AS duration_text,
       CASE WHEN sentence_end THEN 'True' ELSE 'False' END AS sentence_end_text
FROM words
"""

SPEECH_RATE_PER_FILE_SQL = f"""
WITH {_FILES},
s AS (
  SELECT result_uri, count(*) AS n_words, sum("offset" - onset) AS speech_seconds, max("offset") - min(onset) AS span_seconds,
         count(*) FILTER (WHERE right(text, 1) IN ('.', '!', '?')) AS n_sentences,
         count(*) - coalesce(max(word_index) FILTER (WHERE right(text, 1) IN ('.', '!', '?')), 0) AS trailing_words
  FROM words GROUP BY result_uri)
SELECT result_uri, n_words, speech_seconds, span_seconds,
       CASE WHEN span_seconds > 0 THEN n_words * 60.0 / span_seconds END AS words_per_minute,
       n_sentences, CAST(trailing_words AS BIGINT) AS trailing_words
FROM s
"""

CONFIDENCE_BY_LANGUAGE_SQL = """
WITH files AS (SELECT DISTINCT ON (result_uri) result_uri, results FROM stored_results),
r AS (SELECT unnest(results) AS r FROM files)
SELECT r.language_code AS language_code, count(*) AS n_results, avg(r.alternatives[1].confidence) AS mean_confidence,
       count(*) FILTER (WHERE r.alternatives[1].confidence < 0.5) AS n_low,
       count(*) FILTER (WHERE r.alternatives[1].confidence IS NULL) AS n_missing
FROM r WHERE r.alternatives[1] IS NOT NULL GROUP BY 1
"""

SILENCE_GAPS_PER_FILE_SQL = f"""
WITH {_FILES},
g AS (SELECT result_uri, onset - lag("offset") OVER (PARTITION BY result_uri ORDER BY word_index) AS gap FROM words)
SELECT result_uri, count(*) FILTER (WHERE gap > 2.0) AS n_long_gaps, max(gap) AS longest_gap,
       sum(CASE WHEN gap > 0 THEN gap ELSE 0 END) AS paused_seconds
FROM g WHERE gap IS NOT NULL GROUP BY result_uri
"""

DUPLICATE_TRANSCRIPTS_SQL = f"""
WITH t AS ({TRANSCRIPT_TEXT_SQL}),
h AS (SELECT result_uri, sha256(transcript_text) AS text_hash FROM t WHERE transcript_text <> ''),
s AS (SELECT text_hash, count(*) AS group_size FROM h GROUP BY text_hash HAVING count(*) > 1)
SELECT h.result_uri, h.text_hash, s.group_size FROM h JOIN s USING (text_hash)
"""
