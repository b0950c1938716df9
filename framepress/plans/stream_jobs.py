"""Streaming jobs run over a collection's tables until everything available is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framepress.plans.batch_jobs import LATEST_OPERATION_STATE_SQL
from framepress.plans.transcript_jobs import WORD_PANEL_SQL
from framepress.session import new_run_dir
from framepress.sources import tables
from framepress.streaming import polls, transcripts


def _single_file_source(folder: str, name: str) -> str:
    """A glob naming exactly one table file, so a file stream can watch it inside its folder."""
    path = tables.table_path(folder, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Word panel kept by the transcript stream after it has read every stored result."""
    out = new_run_dir(spark, "stream-transcripts")
    q = transcripts.start_transcript_stream(spark, _single_file_source(folder, "stored_results"), f"{out}/tables", f"{out}/checkpoint")
    q.awaitTermination()
    return transcripts.read_stream_output(spark, f"{out}/tables", "word_panel")


def stream_poll_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Latest operation states kept by the poll stream after it has read every poll."""
    out = new_run_dir(spark, "stream-polls")
    q = polls.start_poll_stream(spark, _single_file_source(folder, "batch_operations"), f"{out}/tables", f"{out}/checkpoint")
    q.awaitTermination()
    return polls.current_poll_states(spark, f"{out}/tables")


# The same results stated in SQL (DuckDB, tables registered as views under their names):
# once every row has been read, a stream's tables equal the batch results.

STREAM_TRANSCRIPTS_SQL = WORD_PANEL_SQL

STREAM_POLL_OUTCOMES_SQL = f"""
SELECT operation_name, polled_at, state, error_code, error_message, n_polls FROM ({LATEST_OPERATION_STATE_SQL})
"""
