"""Turning recognition result files into panels as they arrive.

The source is a folder of result-file rows (``result_uri``, ``written_at``,
``results``). A streaming ``dropDuplicates`` on ``result_uri`` remembers every
file already seen in the checkpointed state store, so a file delivered again
adds nothing, even after a restart. Each micro-batch then builds the word,
sentence and transcript tables of its new files with the same batch operators
and writes them under ``batch_id=<id>``; a replayed micro-batch overwrites
only its own output, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framepress.operators import transcripts as TR
from framepress.schemas import STORED_RESULT_FILE

KEY = ["result_uri"]


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("result_uri", TR.normalize_stored(F.col("results")).alias("norm")).persist()
        try:
            words = TR.word_panel(files, KEY)
            words.write.mode("overwrite").parquet(f"{out_dir}/word_panel/batch_id={batch_id}")
            written = batch.sparkSession.read.parquet(f"{out_dir}/word_panel/batch_id={batch_id}")
            TR.sentence_panel(written, KEY).write.mode("overwrite").parquet(f"{out_dir}/sentence_panel/batch_id={batch_id}")
            TR.transcripts(files, KEY).write.mode("overwrite").parquet(f"{out_dir}/transcripts/batch_id={batch_id}")
        finally:
            files.unpersist()

    return write


def start_transcript_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream. Without ``processing_time`` it processes what is available and stops."""
    reader = spark.readStream.schema(STORED_RESULT_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(source).dropDuplicates(["result_uri"])
    writer = files.writeStream.foreachBatch(_write_batch(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_stream_output(spark: SparkSession, out_dir: str, table: str = "word_panel") -> DataFrame:
    """One of the stream's tables, all micro-batches together."""
    return spark.read.parquet(f"{out_dir}/{table}").drop("batch_id")
