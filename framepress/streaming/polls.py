"""Keeping each recognition operation's latest polled state from a stream of polls.

Identical snapshots are dropped by a streaming ``dropDuplicates`` on
(operation, row fingerprint); a streaming aggregation then keeps, per
operation, the count of distinct snapshots and the latest one (``max_by`` over
polled_at, done, fingerprint). Both live in the checkpointed state store, so a
late snapshot never replaces a newer one and a restart neither loses nor
double-counts. Each micro-batch writes the operations it changed under
``batch_id=<id>``; the current state of an operation is its row from the
highest batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framepress.functions.errors import error_text
from framepress.operators.operations import SNAPSHOT_COLUMNS, operation_state, row_fingerprint
from framepress.schemas import OPERATION_POLL


def _write_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    return write


def start_poll_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(OPERATION_POLL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    polls = reader.parquet(source).select(*SNAPSHOT_COLUMNS)
    fp = row_fingerprint(polls, SNAPSHOT_COLUMNS)
    distinct = polls.withColumn("fp", fp).dropDuplicates(["operation_name", "fp"])
    order = F.struct("polled_at", F.coalesce(F.col("done"), F.lit(False)).alias("d"), "fp")
    states = distinct.groupBy("operation_name").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.max_by(F.struct("polled_at", "done", "error"), order).alias("s"),
    )
    writer = (
        states.writeStream.outputMode("update")
        .foreachBatch(_write_updates(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def current_poll_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest state per operation from the stream's updates."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    latest = updates.groupBy("operation_name").agg(
        F.max_by(F.struct("n_polls", "s"), "batch_id").alias("u")
    )
    state = operation_state(F.col("u.s.error"), F.col("u.s.done"))
    return latest.select(
        "operation_name",
        F.col("u.s.polled_at").alias("polled_at"),
        state.alias("state"),
        F.col("u.s.error.code").alias("error_code"),
        F.when(state == "failed", error_text(F.col("u.s.error"))).alias("error_message"),
        F.col("u.n_polls").alias("n_polls"),
    )
