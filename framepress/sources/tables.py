"""Reading the working tables of a collection from a folder of Parquet files.

A collection folder holds one Parquet table per name:

- ``manifest_rows``: raw manifest rows, every value as text, with ``source_file``;
- ``video_state``: the per-video status table (31 columns);
- ``stt_batches``: recognition batches with their member URIs;
- ``batch_operations``: polled operation snapshots, one row per poll;
- ``stored_results``: recognition result files fetched from the object store;
- ``artifact_files``: a listing of the output root, one row per file;
- ``stage_outcomes``: worker results of a run, to be merged into the status table;
- ``analyzed_ids``: videos already analysed downstream;
- ``new_polls``, ``new_results``: operation snapshots and result files that arrived since;
- ``speech_replies``: what the recognition service answered for single audio files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "manifest_rows",
    "video_state",
    "stt_batches",
    "batch_operations",
    "stored_results",
    "artifact_files",
    "stage_outcomes",
    "analyzed_ids",
    "new_polls",
    "new_results",
    "speech_replies",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a collection folder. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def manifest_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "manifest_rows")


def video_state(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "video_state")


def stt_batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stt_batches")


def batch_operations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "batch_operations")


def stored_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_results")


def artifact_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "artifact_files")


def stage_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stage_outcomes")


def analyzed_ids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "analyzed_ids")


def all_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Every operation snapshot so far."""
    return batch_operations(spark, folder).unionByName(read_table(spark, folder, "new_polls"))


def new_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "new_results")


def speech_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "speech_replies")
