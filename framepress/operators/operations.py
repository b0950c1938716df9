"""Polled operation states of recognition batches.

Polling produces one snapshot per poll; the same snapshot may arrive twice
and snapshots may arrive late. Each operation is reduced to its latest known
state in one partial aggregation keyed by operation: the latest snapshot is
a ``max_by`` over (polled_at, done, row fingerprint), so ties are broken the
same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framepress.functions.errors import error_text
from framepress.operators.transcripts import normalize_inline, word_panel

SNAPSHOT_COLUMNS = ["operation_name", "polled_at", "done", "error", "file_results"]


def row_fingerprint(df: DataFrame, cols: list[str]) -> Column:
    """Two independent hashes (xxHash64 and Murmur3, 96 bits together) of the whole row.

    Used to count distinct snapshots of an operation without shuffling them and
    to break ties the same way on every run; hashing the columns directly
    avoids serialising large nested results to text.
    """
    cs = [F.col(c) for c in cols]
    return F.struct(F.xxhash64(*cs).alias("h1"), F.hash(*cs).alias("h2"))


def operation_state(error: Column, done: Column) -> Column:
    return (
        F.when(~F.coalesce(done, F.lit(False)), F.lit("pending"))
        .when(error["code"].isNotNull() & (error["code"] != 0), F.lit("failed"))
        .otherwise(F.lit("done"))
    )


def without_transcripts(results: Column) -> Column:
    """File results reduced to ``audio_uri``, transcript ``source``, ``result_uri`` and ``error``."""

    def facts(entry: Column) -> Column:
        source = transcript_source(entry)
        return F.struct(
            entry["audio_uri"].alias("audio_uri"),
            source.alias("source"),
            stored_uri(entry, source).alias("result_uri"),
            entry["error"].alias("error"),
        )

    return F.transform(results, facts)


def latest_snapshots(polls: DataFrame, with_results: bool = True, with_transcripts: bool = True) -> DataFrame:
    """Per operation: its latest snapshot (``polled_at``, ``done``, ``error``, ``n_entries`` and,
    with ``with_results``, ``file_results``) and ``n_polls``, the number of distinct snapshots.

    Among different snapshots polled at the same time one with ``done`` true
    wins. Without ``with_results`` only the entry count travels through the
    aggregation, not the results themselves; without ``with_transcripts`` the
    results travel as ``without_transcripts`` gives them.
    """
    fp = row_fingerprint(polls, SNAPSHOT_COLUMNS)
    carried = ["polled_at", "done", "error", "n_entries"] + (["file_results"] if with_results else [])
    rows = polls.select(
        *SNAPSHOT_COLUMNS, fp.alias("fp"), F.coalesce(F.size("file_results"), F.lit(0)).cast("long").alias("n_entries")
    )
    if not with_transcripts:
        rows = rows.withColumn("file_results", without_transcripts(F.col("file_results")))
    if not with_results:
        rows = rows.drop("file_results")
    order = F.struct("polled_at", F.coalesce(F.col("done"), F.lit(False)).alias("d"), "fp")
    agg = rows.groupBy("operation_name").agg(
        F.count_distinct("fp").alias("n_polls"),
        F.max_by(F.struct(*carried), order).alias("s"),
    )
    return agg.select("operation_name", *[F.col(f"s.{c}").alias(c) for c in carried], "n_polls")


def latest_operation_state(polls: DataFrame) -> DataFrame:
    """Each operation's latest state: pending, failed (with its error text) or done."""
    s = latest_snapshots(polls, with_results=False)
    state = operation_state(F.col("error"), F.col("done"))
    return s.select(
        "operation_name",
        "polled_at",
        state.alias("state"),
        F.col("error.code").alias("error_code"),
        F.when(state == "failed", error_text(F.col("error"))).alias("error_message"),
        "n_polls",
        "n_entries",
    )


def transcript_source(entry: Column) -> Column:
    """Which transcript a file result provides: inline, legacy inline, stored, legacy stored or none."""
    return (
        F.when(F.coalesce(F.size(entry["inline_result"]["results"]), F.lit(0)) > 0, F.lit("inline"))
        .when(F.coalesce(F.size(entry["transcript"]["results"]), F.lit(0)) > 0, F.lit("legacy_inline"))
        .when(F.coalesce(entry["cloud_storage_uri"], F.lit("")) != "", F.lit("stored"))
        .when(F.coalesce(entry["uri"], F.lit("")) != "", F.lit("legacy_stored"))
        .otherwise(F.lit("none"))
    )


def stored_uri(entry: Column, source: Column) -> Column:
    return F.when(source == "stored", entry["cloud_storage_uri"]).when(source == "legacy_stored", entry["uri"])


def _first_entries(state: DataFrame) -> DataFrame:
    """One row per (operation, audio URI) of finished, error-free operations.

    ``state`` is the output of ``latest_snapshots``. When a URI is listed more
    than once the first entry counts. Grouping by (operation, URI) reuses the
    operation-keyed partitioning, so it adds no exchange.
    """
    done = state.where(operation_state(F.col("error"), F.col("done")) == "done")
    exploded = done.select("operation_name", F.posexplode("file_results").alias("pos", "entry"))
    return exploded.groupBy("operation_name", F.col("entry.audio_uri").alias("audio_uri")).agg(
        F.min_by("entry", "pos").alias("entry")
    )


def file_entries(state: DataFrame) -> DataFrame:
    """Every file result of finished operations (``entry``) with its transcript ``source``."""
    return _first_entries(state).withColumn("source", transcript_source(F.col("entry")))


def file_facts(polls: DataFrame) -> DataFrame:
    """Every file result of finished operations: ``source``, ``result_uri`` and ``error``, but no transcript."""
    return _first_entries(latest_snapshots(polls, with_transcripts=False)).select(
        "operation_name", "audio_uri", "entry.source", "entry.result_uri", "entry.error"
    )


def transcript_sources(polls: DataFrame) -> DataFrame:
    """For every file result of finished operations, the transcript source used."""
    return file_facts(polls).drop("error")


def inline_results(entries: DataFrame) -> DataFrame:
    """Normalised results of entries whose transcript came inline (current or legacy field)."""
    inline = entries.where(F.col("source").isin("inline", "legacy_inline"))
    results = F.when(F.col("source") == "inline", F.col("entry.inline_result.results")).otherwise(
        F.col("entry.transcript.results")
    )
    return inline.select("operation_name", "audio_uri", normalize_inline(results).alias("norm"))


def inline_word_panel(polls: DataFrame) -> DataFrame:
    """Word panel of results returned inline, offsets from seconds and nanoseconds."""
    files = inline_results(file_entries(latest_snapshots(polls)))
    return word_panel(files, ["operation_name", "audio_uri"])


def error_messages(polls: DataFrame) -> DataFrame:
    """Each distinct (code, message) of operation and file errors with the text it records."""
    op_errors = polls.where(F.col("error").isNotNull()).select(F.col("error").alias("e"))
    file_errors = polls.select(F.explode("file_results").alias("f")).where(F.col("f.error").isNotNull()).select(
        F.col("f.error").alias("e")
    )
    pairs = op_errors.unionByName(file_errors).select(F.col("e.code").alias("code"), F.col("e.message").alias("message"))
    return pairs.distinct().select("code", "message", error_text(F.struct("code", "message")).alias("text"))
