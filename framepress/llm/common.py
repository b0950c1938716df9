"""Helpers shared by the corpus operators: text rules, settled tables, size-checked broadcasts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framepress.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
SMALL_ROWS = 50_000
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was.

    ``lower`` does just that for pure ASCII text and is much faster; text with
    other letters goes through ``translate``, which leaves them alone.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Python steps that run within it get at most ``BATCH_ROWS`` rows at a time.

    Whole texts can be long, and a batch is held in memory on both sides.
    """
    before = int(spark.conf.get(BATCH_SETTING))
    spark.conf.set(BATCH_SETTING, min(before, BATCH_ROWS) if before > 0 else BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def settled(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then start from files that every executor can read, whatever
    executors are lost, and values such as row ids no longer change.
    """
    path = new_run_dir(df.sparkSession, label)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a join side for broadcast if it has at most ``SMALL_ROWS`` narrow rows; otherwise leave the join to the planner."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= SMALL_ROWS else df
