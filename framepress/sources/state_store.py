"""The status store on Parquet: videos, batches and one metadata row per run folder.

Parquet tables cannot be updated in place, so every run that changes state
writes complete new tables into a new folder (``errorifexists``). The batch table
is written last, so a folder without it was left unfinished and is refused. Nothing
here deletes or overwrites an existing path.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framepress.functions.formatting import parse_uri_list_json
from framepress.schemas import BATCH_COLUMNS, BATCHES, METADATA, SCHEMA_VERSION, SEED_COUNTERS, VIDEO_COLUMNS, VIDEOS

VIDEOS_TABLE = "videos"
VERSION_TABLE = "schema_version"
BATCHES_TABLE = "transcription_batches"
METADATA_TABLE = "state_metadata"


class MissingStateError(FileNotFoundError):
    """The status table does not exist, or its run did not finish."""


def empty_batches(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], BATCHES)


def conform_videos(videos: DataFrame) -> DataFrame:
    """The 31 status-table columns in schema order; absent ones are added as null."""
    have = set(videos.columns)
    return videos.select(
        *[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in VIDEOS.fields]
    )


def conform_batches(batches: DataFrame) -> DataFrame:
    """The batch columns in schema order. Older layouts keep the member list as JSON text
    (``gcs_uris_json``); it is parsed, and a value that is not a list of strings becomes null
    so the table check reports it."""
    if "gcs_uris" not in batches.columns and "gcs_uris_json" in batches.columns:
        batches = batches.withColumn("gcs_uris", parse_uri_list_json(F.col("gcs_uris_json")))
    have = set(batches.columns)
    return batches.select(
        *[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in BATCHES.fields]
    )


def metadata_row(counters: DataFrame, csv_path: str, seeded_at: Column) -> DataFrame:
    """One metadata row from a one-row DataFrame holding the twelve seed counters."""
    return counters.select(
        F.lit(1).cast("long").alias("id"),
        F.lit(SCHEMA_VERSION).cast("long").alias("schema_version"),
        F.lit(csv_path).alias("csv_path"),
        seeded_at.alias("seeded_at"),
        *[F.col(c).cast("long").alias(c) for c in SEED_COUNTERS],
    ).select(*[f.name for f in METADATA.fields])


def write_state(out_dir: str, videos: DataFrame, batches: DataFrame, metadata: DataFrame | None = None) -> str:
    """Write a complete state into a new folder and return the folder."""
    conform_videos(videos).select(*VIDEO_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/{VIDEOS_TABLE}")
    _finish_state(out_dir, batches, metadata)
    return out_dir


def _finish_state(out_dir: str, batches: DataFrame, metadata: DataFrame | None) -> None:
    if metadata is not None:
        metadata.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/{METADATA_TABLE}")
    conform_batches(batches).select(*BATCH_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/{BATCHES_TABLE}")


def write_flagged_state(
    spark: SparkSession, out_dir: str, videos: DataFrame, batches: DataFrame, metadata: DataFrame | None = None
) -> DataFrame:
    """Write a complete state whose videos carry a ``changed`` flag, and return the videos as written.

    The status table is written once, partitioned by ``changed``: readers of
    the state see the 31 columns (``conform_videos`` drops the flag), and the
    rows a run changed can be read alone by partition pruning.
    """
    cols = [*VIDEO_COLUMNS, "changed"]
    videos.select(*cols).write.mode("errorifexists").partitionBy("changed").parquet(f"{out_dir}/{VIDEOS_TABLE}")
    _finish_state(out_dir, batches, metadata)
    return read_flagged_videos(spark, out_dir)


def read_flagged_videos(spark: SparkSession, state_dir: str) -> DataFrame:
    """A state's videos with the ``changed`` flag of the run that wrote them (false when unflagged)."""
    videos = spark.read.parquet(f"{state_dir}/{VIDEOS_TABLE}")
    if "changed" not in videos.columns:
        return videos.withColumn("changed", F.lit(False))
    # Partition values are read back as text.
    return videos.withColumn("changed", F.col("changed").cast("boolean"))


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def read_videos(spark: SparkSession, path: str) -> DataFrame:
    df = _read(spark, path)
    if df is None:
        raise MissingStateError(f"no status table at {path}")
    return df


def read_state(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """Videos and batches of a finished state folder, brought to the current layout.

    Older layouts without a batch table are read by ``upgrade_tables``.
    """
    videos = conform_videos(read_videos(spark, f"{state_dir}/{VIDEOS_TABLE}"))
    batches = _read(spark, f"{state_dir}/{BATCHES_TABLE}")
    if batches is None:
        raise MissingStateError(f"{state_dir} has no batch table: the run that wrote it did not finish")
    return videos, conform_batches(batches)


def read_metadata(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The metadata row of a state folder, to be handed to the next state; none where none was recorded."""
    return _read(spark, f"{state_dir}/{METADATA_TABLE}")


def upgrade_tables(spark: SparkSession, videos_path: str, batches_path: str) -> tuple[DataFrame, DataFrame, bool]:
    """Stored videos and batches in the current layout, and whether the batch table existed.

    Present values pass through unchanged; missing columns (older layouts
    lack ``transcription_batch_id``) are added as null; a missing batch table
    becomes an empty one. Applying it to its own output changes nothing.
    """
    videos = conform_videos(read_videos(spark, videos_path))
    batches = _read(spark, batches_path)
    if batches is None:
        return videos, empty_batches(spark), False
    return videos, conform_batches(batches), True


def read_schema_version(spark: SparkSession, state_dir: str) -> int:
    """The schema version recorded in a state folder; 0 when none is recorded."""
    for table, col in ((VERSION_TABLE, "schema_version"), (METADATA_TABLE, "schema_version")):
        df = _read(spark, f"{state_dir}/{table}")
        if df is not None and col in df.columns:
            row = df.agg(F.max(col)).first()
            if row and row[0] is not None:
                return int(row[0])
    return 0


def write_schema_version(spark: SparkSession, out_dir: str, version: int) -> None:
    spark.createDataFrame([(int(version),)], "schema_version bigint").coalesce(1).write.mode("errorifexists").parquet(
        f"{out_dir}/{VERSION_TABLE}"
    )
