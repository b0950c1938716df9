"""Object-store uploads and recognition batch requests through caller-supplied clients.

The clients are plain callables, so a cloud SDK, an in-house gateway or a
test double can be used. Calls run on executors, spread round-robin over
``partitions`` tasks; the partition count caps how many calls run at once.
Every call's failure is returned in an ``error`` column for that row only.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framepress.functions.paths import RESULT_PREFIX_FOLDER
from framepress.functions.times import utc_text
from framepress.operators.spreading import spread
from framepress.schemas import FILE_RESULT, ERROR, MAX_BATCH_SIZE

Uploader = Callable[[str, str], str]
Submitter = Callable[[dict[str, Any]], str]
OperationGetter = Callable[[str], dict[str, Any]]

UPLOAD_FOLDER = "stt_inputs"


@dataclass(frozen=True)
class RecognitionOptions:
    """Settings sent with every recognition request."""

    language_code: str = "en-US"
    model: str = "chirp_3"
    word_offsets: bool = True
    punctuation: bool = True
    adaptation: bool = False
    phrase_hints: tuple[str, ...] = field(default_factory=tuple)
    inline_output: bool = False

    def request(self, batch_id: str, uris: list[str], output_prefix: str) -> dict[str, Any]:
        if not 1 <= len(uris) <= MAX_BATCH_SIZE:
            raise ValueError(f"a batch holds 1 to {MAX_BATCH_SIZE} files, got {len(uris)}")
        if self.inline_output and len(uris) != 1:
            raise ValueError("inline output needs exactly one file")
        req: dict[str, Any] = {
            "batch_id": batch_id,
            "uris": list(uris),
            "language_code": self.language_code,
            "model": self.model,
            "enable_word_time_offsets": self.word_offsets,
            "enable_automatic_punctuation": self.punctuation,
        }
        if self.inline_output:
            req["inline_output"] = True
        else:
            req["output_uri_prefix"] = output_prefix
        hints = [h for h in self.phrase_hints if h and h.strip()]
        if self.adaptation and hints:
            req["phrase_hints"] = hints
        return req


def object_name(video_id: Column, audio_path: Column, run_time: Column, run_key: Column) -> Column:
    """``stt_inputs/<video_id>_<stem>_<yyyyMMdd_HHmmss>_<8 hex>[.ext]`` for an upload.

    The tag is a hash of the video id and the run key rather than a random
    value, so a retried task uploads to the same name.
    """
    base = F.substring_index(audio_path, "/", -1)
    has_dot = F.instr(base, ".") > 0
    stem = F.when(has_dot, F.regexp_extract(base, r"(?s)^(.*)\.[^.]*\z", 1)).otherwise(base)
    ext = F.when(has_dot, F.concat(F.lit("."), F.substring_index(base, ".", -1))).otherwise(F.lit(""))
    stamp = F.regexp_replace(F.substring(utc_text(run_time), 1, 19), r"[-:]", "")
    stamp = F.concat(F.substring(stamp, 1, 8), F.lit("_"), F.substring(stamp, 10, 6))
    tag = F.substring(F.sha2(F.concat_ws("\n", video_id, run_key), 256), 1, 8)
    return F.concat(F.lit(UPLOAD_FOLDER + "/"), video_id, F.lit("_"), stem, F.lit("_"), stamp, F.lit("_"), tag, ext)


UPLOAD_ROWS = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("audio_path", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("gcs_uri", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
    ]
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _uploads(uploader: Uploader):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for vid, path, name in zip(pdf["video_id"], pdf["audio_path"], pdf["object_name"]):
                started = _now()
                try:
                    if not path or not os.path.exists(path):
                        raise FileNotFoundError(f"audio file not found: {path}")
                    out.append((vid, path, name, uploader(path, name), started, _now(), None))
                except Exception as e:  # one upload's failure is its row's error
                    out.append((vid, path, name, None, started, _now(), f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(out, columns=[f.name for f in UPLOAD_ROWS.fields])

    return run


def audio_upload(
    candidates: DataFrame, uploader: Uploader, run_time: Column, run_key: Column, partitions: int | None = None
) -> DataFrame:
    """Copy each candidate's audio (``video_id``, ``audio_path``) to the object store under a unique name."""
    src = candidates.select(
        "video_id", "audio_path", object_name(F.col("video_id"), F.col("audio_path"), run_time, run_key).alias("object_name")
    )
    src = spread(src, partitions)
    return src.mapInPandas(_uploads(uploader), UPLOAD_ROWS)


SUBMIT_ROWS = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("operation_name", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
    ]
)


def _submits(submitter: Submitter, options: RecognitionOptions, bucket_uri: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for bid, uris in zip(pdf["batch_id"], pdf["gcs_uris"]):
                try:
                    prefix = f"{bucket_uri.rstrip('/')}/{RESULT_PREFIX_FOLDER}/{bid}/"
                    req = options.request(bid, list(uris), prefix)
                    out.append((bid, submitter(req), _now(), None))
                except Exception as e:  # one batch's failure is its row's error
                    out.append((bid, None, _now(), f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(out, columns=[f.name for f in SUBMIT_ROWS.fields])

    return run


def submit_batches(
    batches: DataFrame,
    submitter: Submitter,
    bucket_uri: str,
    options: RecognitionOptions = RecognitionOptions(),
    partitions: int | None = None,
) -> DataFrame:
    """One recognition request per batch (``batch_id``, ``gcs_uris``); the operation name or the error.

    The request carries the batch id so the service side can refuse a
    duplicate when a task is retried.
    """
    src = batches.select("batch_id", "gcs_uris")
    src = spread(src, partitions)
    return src.mapInPandas(_submits(submitter, options, bucket_uri), SUBMIT_ROWS)


FETCH_ROWS = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("operation_name", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("done", T.BooleanType()),
        T.StructField("error", ERROR),
        T.StructField("file_results", T.ArrayType(FILE_RESULT)),
        T.StructField("fetch_error", T.StringType()),
    ]
)


def _fetches(getter: OperationGetter):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for bid, op in zip(pdf["batch_id"], pdf["operation_name"]):
                polled = _now()
                try:
                    state = getter(op)
                    out.append((bid, op, polled, state.get("done"), state.get("error"), state.get("file_results"), None))
                except Exception as e:  # one operation's failure is its row's error
                    out.append((bid, op, polled, None, None, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(out, columns=[f.name for f in FETCH_ROWS.fields])

    return run


def fetch_operations(batches: DataFrame, getter: OperationGetter, partitions: int | None = None) -> DataFrame:
    """The current state of each batch's operation, as a new poll row (pending, failed or done with results)."""
    src = batches.select("batch_id", "operation_name")
    src = spread(src, partitions)
    return src.mapInPandas(_fetches(getter), FETCH_ROWS)
