"""Manifest jobs: validate, classify and seed a collection's videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framepress.operators import manifest as M
from framepress.plans.sqltext import FALSE_SQL, KNOWN_SQL, TRUE_SQL, number, strip
from framepress.session import new_run_dir
from framepress.sources import state_store as store
from framepress.sources import tables
from framepress.schemas import VIDEO_COLUMNS


class QuarantineError(ValueError):
    """A strict seeding run found manifest problems."""


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest row with its six required columns as stored text (null becomes '')."""
    return M.manifest_scan(tables.manifest_rows(spark, folder))


def manifest_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem that would stop a strict seeding run: blank ids, disagreeing duplicates, unknown flag words."""
    return M.manifest_violations(tables.manifest_rows(spark, folder))


def manifest_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stripped id with row count, duration facts and the highest non-Latin title share."""
    return M.manifest_dedup(tables.manifest_rows(spark, folder))


def parse_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct flag word of the manifest with its boolean reading, null when unknown."""
    return M.parse_flags_table(tables.manifest_rows(spark, folder))


def parse_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct duration text with its minutes, null when it is not a plain number."""
    return M.parse_durations_table(tables.manifest_rows(spark, folder))


def title_script_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct title with its NFKC letter counts and non-Latin share."""
    return M.title_script_ratio_table(tables.manifest_rows(spark, folder))


def duration_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Videos whose rows agree on one numeric duration below 30 minutes."""
    return M.duration_filter(tables.manifest_rows(spark, folder))


def title_script_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Videos whose highest non-Latin title share is at most 0.20."""
    return M.title_script_filter(tables.manifest_rows(spark, folder))


def exclusion_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every video with the first exclusion reason that applies, or null when it is kept."""
    return M.exclusion_reasons(tables.manifest_rows(spark, folder))


def seed_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Kept videos with their agreed values, parsed flags and starting stage statuses."""
    return M.seed_videos(tables.manifest_rows(spark, folder))


def seed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The seeding funnel in one row: rows, ids, seeded, each exclusion and the starting groups."""
    return M.seed_summary(tables.manifest_rows(spark, folder))


def unanalyzed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of all manifest files not yet analysed downstream, with row and source-file counts."""
    return M.unanalyzed_diff(tables.manifest_rows(spark, folder), tables.analyzed_ids(spark, folder))


def initial_state(seeds: DataFrame, run_time: Column) -> DataFrame:
    """Seeded videos as fresh status-table rows: attempts 0, outputs, times and errors null."""
    zero = F.lit(0).cast("long")
    values = {
        "audio_attempts": zero,
        "image_attempts": zero,
        "transcription_attempts": zero,
        "created_at": run_time,
        "updated_at": run_time,
    }
    have = set(seeds.columns)
    return store.conform_videos(
        seeds.select(*[c for c in seeds.columns], *[v.alias(k) for k, v in values.items() if k not in have])
    ).select(*VIDEO_COLUMNS)


def seed_state(
    spark: SparkSession,
    rows: DataFrame,
    out_dir: str,
    run_time: Column,
    csv_path: str,
    strict: bool = True,
) -> str:
    """Validate and classify manifest rows and write a fresh state into ``out_dir``.

    Ids with blank text, conflicting values or unknown flag words are
    quarantined (written with their reasons); in strict mode any quarantine
    fails the run before anything is written. The state holds the seeded
    videos, an empty batch table and the metadata row with the twelve
    counters and schema version.
    """
    violations = M.manifest_violations(rows)
    if strict and not violations.isEmpty():
        raise QuarantineError("manifest has violations; see manifest_violations")
    classified = M.classified_ids(rows, keep_blank=True).persist()
    try:
        seeds = M.seeds_from_classified(classified)
        counters = M.summary_from_classified(classified)
        store.write_state(
            out_dir,
            initial_state(seeds, run_time),
            store.empty_batches(spark),
            store.metadata_row(counters, csv_path, run_time),
        )
    finally:
        classified.unpersist()
    violations.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return out_dir


def seed_status_table(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Seed a new status table from the collection's manifest (lenient by default) and return its seed columns."""
    out = new_run_dir(spark, "seed")
    seed_state(spark, tables.manifest_rows(spark, folder), out, F.current_timestamp(), tables.table_path(folder, "manifest_rows"), strict)
    return spark.read.parquet(f"{out}/{store.VIDEOS_TABLE}").select(*M.SEED_COLUMNS)


def state_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seeded videos as a fresh status table and return its starting counters and outputs."""
    out = new_run_dir(spark, "state")
    seed_state(spark, tables.manifest_rows(spark, folder), out, F.current_timestamp(), tables.table_path(folder, "manifest_rows"), strict=False)
    return spark.read.parquet(f"{out}/{store.VIDEOS_TABLE}").select(
        "video_id",
        "audio_attempts",
        "image_attempts",
        "transcription_attempts",
        "audio_output_path",
        "frame_count",
        "transcript_path",
        "transcription_error",
    )


def seed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The ids that a lenient seeding run sets aside, with one reason each."""
    return M.seed_quarantine(tables.manifest_rows(spark, folder))


def refresh_state(
    spark: SparkSession, videos: DataFrame, batches: DataFrame, rows: DataFrame, out_dir: str, run_time: Column, metadata: DataFrame | None = None
) -> DataFrame:
    """Bring a running state up to a newer manifest and write it, with its batches, into ``out_dir``.

    Ids with a violation are left as they are and listed in ``quarantine``. Returns
    ``video_id`` and ``change`` (added, released or kept) as written beside the state.
    """
    refreshed = M.refresh_videos(store.conform_videos(videos), M.seed_videos(rows), run_time)
    refreshed.write.mode("errorifexists").parquet(f"{out_dir}/refreshed")
    M.seed_quarantine(rows).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    refreshed = spark.read.parquet(f"{out_dir}/refreshed")
    store.write_state(out_dir, refreshed, batches, metadata)
    return refreshed.select("video_id", "change")


# The same results stated in SQL (DuckDB, tables registered as views under their names).

SEED_QUARANTINE_SQL = f"""
WITH r AS (SELECT {strip('id')} AS video_id, {strip('path')} AS p, {strip('is_downloaded')} AS d, {strip('has_heatmap')} AS h FROM manifest_rows),
g AS (SELECT video_id, count(*) AS n_rows, count(DISTINCT p) > 1 AS pc, count(DISTINCT d) > 1 AS dc, count(DISTINCT h) > 1 AS hc,
             bool_or(lower(d) NOT IN ({KNOWN_SQL})) AS du, bool_or(lower(h) NOT IN ({KNOWN_SQL})) AS hu FROM r GROUP BY video_id)
SELECT * FROM (SELECT video_id, CASE WHEN video_id = '' THEN 'blank_id' WHEN pc THEN 'path_conflict' WHEN dc THEN 'is_downloaded_conflict'
       WHEN du THEN 'is_downloaded_unknown' WHEN hc THEN 'has_heatmap_conflict' WHEN hu THEN 'has_heatmap_unknown' END AS reason, n_rows FROM g)
WHERE reason IS NOT NULL
"""

MANIFEST_SCAN_SQL = """
SELECT coalesce(id, '') AS id, coalesce(path, '') AS path, coalesce(title, '') AS title,
       coalesce(is_downloaded, '') AS is_downloaded, coalesce(has_heatmap, '') AS has_heatmap,
       coalesce(duration, '') AS duration
FROM manifest_rows
"""

MANIFEST_VIOLATIONS_SQL = f"""
WITH r AS (
  SELECT {strip("coalesce(id, '')")} AS video_id, {strip("coalesce(path, '')")} AS p,
         {strip("coalesce(is_downloaded, '')")} AS d, {strip("coalesce(has_heatmap, '')")} AS h
  FROM manifest_rows),
long AS (
  SELECT video_id, 'path' AS column_name, p AS value FROM r WHERE video_id <> ''
  UNION ALL SELECT video_id, 'is_downloaded', d FROM r WHERE video_id <> ''
  UNION ALL SELECT video_id, 'has_heatmap', h FROM r WHERE video_id <> ''),
per AS (
  SELECT video_id, column_name, count(DISTINCT value) AS n_distinct,
         count(DISTINCT CASE WHEN column_name <> 'path' AND lower(value) NOT IN ({KNOWN_SQL}) THEN value END) AS n_unknown
  FROM long GROUP BY video_id, column_name)
SELECT '' AS video_id, 'id' AS column_name, 'blank_id' AS violation, count(*) AS n_values
FROM r WHERE video_id = '' HAVING count(*) > 0
UNION ALL SELECT video_id, column_name, 'conflict', n_distinct FROM per WHERE n_distinct > 1
UNION ALL SELECT video_id, column_name, 'unknown_flag', n_unknown FROM per WHERE n_unknown > 0
"""

PARSE_FLAGS_SQL = f"""
SELECT DISTINCT column_name, raw_value,
       CASE WHEN lower({strip("raw_value")}) IN ({TRUE_SQL}) THEN true
            WHEN lower({strip("raw_value")}) IN ({FALSE_SQL}) THEN false END AS value
FROM (SELECT 'is_downloaded' AS column_name, coalesce(is_downloaded, '') AS raw_value FROM manifest_rows
      UNION ALL SELECT 'has_heatmap', coalesce(has_heatmap, '') FROM manifest_rows)
"""

PARSE_DURATIONS_SQL = f"""
SELECT raw_value, {number("s")} AS minutes
FROM (SELECT raw_value, {strip("raw_value")} AS s FROM (SELECT DISTINCT coalesce(duration, '') AS raw_value FROM manifest_rows))
"""

DURATION_FILTER_SQL = f"""
WITH r AS (SELECT {strip("coalesce(id, '')")} AS vid, {strip("coalesce(duration, '')")} AS s FROM manifest_rows),
n AS (SELECT vid, {number("s")} AS d FROM r WHERE vid <> '')
SELECT vid AS video_id, min(d) AS duration_minutes FROM n GROUP BY vid
HAVING bool_and(d IS NOT NULL) AND count(DISTINCT d) = 1 AND min(d) < 30
"""

UNANALYZED_DIFF_SQL = f"""
WITH m AS (SELECT {strip("coalesce(id, '')")} AS vid, source_file FROM manifest_rows),
a AS (SELECT DISTINCT {strip("video_id")} AS vid FROM analyzed_ids)
SELECT vid AS video_id, count(*) AS n_rows, count(DISTINCT source_file) AS n_sources
FROM m WHERE vid <> '' AND vid NOT IN (SELECT vid FROM a) GROUP BY vid
"""
