"""Table layouts and fixed vocabularies of the status store."""

from __future__ import annotations

from pyspark.sql import types as T

SCHEMA_VERSION = 3

# Stage status values, in the order reports list them.
STAGE_STATUSES = ["waiting_source", "waiting_audio", "queued", "running", "done", "failed", "skipped"]
# Recognition batch status values, in report order.
BATCH_STATUSES = ["submitted", "done", "failed"]
STAGES = ["audio", "image", "transcription"]

# Manifest columns a source CSV must carry.
MANIFEST_COLUMNS = ["id", "path", "title", "is_downloaded", "has_heatmap", "duration"]

# Limits and defaults of the workflow.
MAX_DURATION_MINUTES = 30.0
MAX_NON_LATIN_TITLE_RATIO = 0.20
MAX_BATCH_TRANSCRIPTION_MINUTES = 20.0
DEFAULT_BATCH_SIZE = 5
MAX_BATCH_SIZE = 5
FRAME_RATE = 10
POLL_PASS_BATCHES = 50

VIDEOS = T.StructType(
    [
        T.StructField("video_id", T.StringType(), False),
        T.StructField("nas_path", T.StringType(), False),
        T.StructField("duration_minutes", T.DoubleType(), False),
        T.StructField("source_downloaded", T.BooleanType(), False),
        T.StructField("source_has_heatmap", T.BooleanType(), False),
        T.StructField("source_row_count", T.LongType(), False),
        T.StructField("audio_status", T.StringType(), False),
        T.StructField("audio_output_path", T.StringType(), True),
        T.StructField("audio_attempts", T.LongType(), False),
        T.StructField("audio_started_at", T.TimestampType(), True),
        T.StructField("audio_finished_at", T.TimestampType(), True),
        T.StructField("audio_error", T.StringType(), True),
        T.StructField("image_status", T.StringType(), False),
        T.StructField("image_output_dir", T.StringType(), True),
        T.StructField("frame_count", T.LongType(), True),
        T.StructField("image_attempts", T.LongType(), False),
        T.StructField("image_started_at", T.TimestampType(), True),
        T.StructField("image_finished_at", T.TimestampType(), True),
        T.StructField("image_error", T.StringType(), True),
        T.StructField("transcription_status", T.StringType(), False),
        T.StructField("transcript_path", T.StringType(), True),
        T.StructField("text_panel_path", T.StringType(), True),
        T.StructField("sentence_panel_path", T.StringType(), True),
        T.StructField("gcs_uri", T.StringType(), True),
        T.StructField("transcription_batch_id", T.StringType(), True),
        T.StructField("transcription_attempts", T.LongType(), False),
        T.StructField("transcription_started_at", T.TimestampType(), True),
        T.StructField("transcription_finished_at", T.TimestampType(), True),
        T.StructField("transcription_error", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("updated_at", T.TimestampType(), False),
    ]
)
VIDEO_COLUMNS = [f.name for f in VIDEOS.fields]

BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("operation_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("gcs_uris", T.ArrayType(T.StringType()), False),
        T.StructField("submitted_at", T.TimestampType(), False),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("updated_at", T.TimestampType(), False),
    ]
)
BATCH_COLUMNS = [f.name for f in BATCHES.fields]

SEED_COUNTERS = [
    "total_csv_rows",
    "unique_source_video_count",
    "seeded_video_count",
    "excluded_gte_30_count",
    "excluded_non_latin_title_count",
    "excluded_non_numeric_duration_count",
    "excluded_duration_conflict_count",
    "downloaded_no_heatmap_deleted_count",
    "downloaded_no_heatmap_title_deleted_count",
    "existing_done_count",
    "queued_downloaded_count",
    "not_downloaded_count",
]

METADATA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("schema_version", T.LongType(), False),
        T.StructField("csv_path", T.StringType(), False),
        T.StructField("seeded_at", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.LongType(), False) for c in SEED_COUNTERS]
)

# Nested layout of a recognition result as stored in result files: offsets are text such as "1.500s".
STORED_WORD = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("start_offset", T.StringType()),
        T.StructField("end_offset", T.StringType()),
    ]
)
STORED_RESULTS = T.ArrayType(
    T.StructType(
        [
            T.StructField(
                "alternatives",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("transcript", T.StringType()),
                            T.StructField("confidence", T.DoubleType()),
                            T.StructField("words", T.ArrayType(STORED_WORD)),
                        ]
                    )
                ),
            ),
            T.StructField("language_code", T.StringType()),
        ]
    )
)
STORED_RESULT_FILE = T.StructType(
    [
        T.StructField("result_uri", T.StringType(), False),
        T.StructField("written_at", T.TimestampType(), False),
        T.StructField("results", STORED_RESULTS, False),
    ]
)

# Offsets returned inline by the service: seconds and nanoseconds.
DURATION = T.StructType([T.StructField("seconds", T.LongType()), T.StructField("nanos", T.IntegerType())])
INLINE_WORD = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("start_offset", DURATION),
        T.StructField("end_offset", DURATION),
    ]
)
INLINE_RESULTS = T.ArrayType(
    T.StructType(
        [
            T.StructField(
                "alternatives",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("transcript", T.StringType()),
                            T.StructField("confidence", T.DoubleType()),
                            T.StructField("words", T.ArrayType(INLINE_WORD)),
                        ]
                    )
                ),
            ),
            T.StructField("language_code", T.StringType()),
        ]
    )
)
ERROR = T.StructType([T.StructField("code", T.IntegerType()), T.StructField("message", T.StringType())])
FILE_RESULT = T.StructType(
    [
        T.StructField("audio_uri", T.StringType()),
        T.StructField("error", ERROR),
        T.StructField("inline_result", T.StructType([T.StructField("results", INLINE_RESULTS)])),
        T.StructField("transcript", T.StructType([T.StructField("results", INLINE_RESULTS)])),
        T.StructField("cloud_storage_uri", T.StringType()),
        T.StructField("uri", T.StringType()),
    ]
)
OPERATION_POLL = T.StructType(
    [
        T.StructField("operation_name", T.StringType(), False),
        T.StructField("polled_at", T.TimestampType(), False),
        T.StructField("done", T.BooleanType()),
        T.StructField("error", ERROR),
        T.StructField("file_results", T.ArrayType(FILE_RESULT)),
    ]
)

# Normalised recognition: per result, its language and its first alternative
# (null when it has none) with offsets already in seconds.
NORMALIZED_RESULTS = T.ArrayType(
    T.StructType(
        [
            T.StructField("language_code", T.StringType()),
            T.StructField(
                "alt",
                T.StructType(
                    [
                        T.StructField("transcript", T.StringType()),
                        T.StructField(
                            "words",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("word", T.StringType()),
                                        T.StructField("onset", T.DoubleType()),
                                        T.StructField("offset", T.DoubleType()),
                                    ]
                                )
                            ),
                        ),
                    ]
                ),
            ),
        ]
    )
)

STAGE_OUTCOMES = T.StructType(
    [
        T.StructField("video_id", T.StringType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("started_at", T.TimestampType(), False),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("frame_count", T.LongType()),
        T.StructField("gcs_uri", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

ARTIFACT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("video_id", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
        T.StructField("channels", T.IntegerType()),
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("text_head", T.StringType()),
    ]
)
