"""Streams fed file by file, stopped and resumed, end equal to the batch jobs."""

import os

import pyarrow.parquet as pq

from framepress.operators import operations as O
from framepress.operators import transcripts as TR
from framepress.streaming import polls, transcripts
from tests.sqlcheck import spark_rows


def _split(src: str, dest: str, parts: int, start: int = 0):
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    names = []
    for i, lo in enumerate(range(0, table.num_rows, step)):
        name = f"{dest}/part-{start + i:03d}.parquet"
        pq.write_table(table.slice(lo, step), name)
        names.append(name)
    return table


def _rows(df):
    return sorted(spark_rows(df), key=repr)


def test_transcript_stream_resumes_without_repeats(spark, data_root, scratch):
    table_path = f"{data_root}/sf0.01/stored_results.parquet"
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    table = _split(table_path, src, 3)
    transcripts.start_transcript_stream(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # More files arrive, including a second delivery of files already processed.
    pq.write_table(table.slice(0, 40), f"{src}/part-100.parquet")
    pq.write_table(table.slice(100, 50), f"{src}/part-101.parquet")
    transcripts.start_transcript_stream(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = transcripts.read_stream_output(spark, out, "word_panel")
    want = TR.word_panel(TR.normalized_files(spark.read.parquet(table_path)), ["result_uri"])
    assert _rows(got) == _rows(want.select(*got.columns))
    sentences = transcripts.read_stream_output(spark, out, "sentence_panel")
    want_s = TR.sentence_panel(want, ["result_uri"])
    assert _rows(sentences) == _rows(want_s.select(*sentences.columns))
    texts = transcripts.read_stream_output(spark, out, "transcripts")
    want_t = TR.transcripts(TR.normalized_files(spark.read.parquet(table_path)), ["result_uri"])
    assert _rows(texts) == _rows(want_t.select(*texts.columns))


def test_poll_stream_ignores_repeats_and_late_rows(spark, data_root, scratch):
    table_path = f"{data_root}/odd/batch_operations.parquet"
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    table = pq.read_table(table_path)
    # Newest polls first, so older snapshots arrive late.
    table = table.sort_by([("polled_at", "descending")])
    os.makedirs(src)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{src}/part-000.parquet")
    polls.start_poll_stream(spark, src, out, ckpt).awaitTermination()
    pq.write_table(table.slice(half), f"{src}/part-001.parquet")
    pq.write_table(table.slice(0, 10), f"{src}/part-002.parquet")
    polls.start_poll_stream(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = polls.current_poll_states(spark, out)
    want = O.latest_operation_state(spark.read.parquet(table_path)).select(*got.columns)
    assert _rows(got) == _rows(want)
