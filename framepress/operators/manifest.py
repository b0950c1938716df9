"""From raw manifest rows to classified, seedable videos.

A manifest has one or more rows per video. Ids are stripped of Unicode white
space and stay case-sensitive. Rows of one id must agree on path and flags
(as stripped text) and on the duration (as a number). Each id then gets the
first exclusion reason that applies, and the kept ones their starting stage
statuses. All of it is one aggregation keyed by id, fully combinable on the
map side, so a hot id costs no more than its partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framepress.functions.text import (
    is_known_flag,
    parse_flag,
    parse_number,
    strip_ws,
    title_counts,
    title_ratio,
)
from framepress.schemas import MANIFEST_COLUMNS, MAX_DURATION_MINUTES, MAX_NON_LATIN_TITLE_RATIO, SEED_COUNTERS, STAGES, VIDEO_COLUMNS
from framepress.sources.manifest_csv import ManifestError

FLAG_COLUMNS = ["is_downloaded", "has_heatmap"]
AGREEING_COLUMNS = ["path", "is_downloaded", "has_heatmap"]


def manifest_scan(raw: DataFrame) -> DataFrame:
    """The six required columns of every manifest row, as stored; null becomes ''.

    Extra columns are ignored; a missing required column is an error.
    """
    missing = [c for c in MANIFEST_COLUMNS if c not in raw.columns]
    if missing:
        raise ManifestError(f"manifest is missing required column(s): {', '.join(missing)}")
    return raw.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in MANIFEST_COLUMNS])


def prepared_rows(rows: DataFrame, with_titles: bool = True) -> DataFrame:
    """Per manifest row: stripped id and values, parsed duration and title letter share."""
    scan = manifest_scan(rows)
    out = scan.select(
        strip_ws(F.col("id")).alias("video_id"),
        strip_ws(F.col("path")).alias("path_s"),
        strip_ws(F.col("is_downloaded")).alias("is_downloaded_s"),
        strip_ws(F.col("has_heatmap")).alias("has_heatmap_s"),
        parse_number(strip_ws(F.col("duration"))).alias("duration_value"),
        F.col("title"),
    )
    if with_titles:
        out = out.withColumn("title_ratio", title_ratio(title_counts(F.col("title"))))
    return out.drop("title")


def _fact_aggregates(with_titles: bool = True) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("row_count"),
        F.bool_or(F.col("duration_value").isNull()).alias("any_non_numeric"),
        F.min("duration_value").alias("min_duration"),
        F.max("duration_value").alias("max_duration"),
        F.bool_or(~is_known_flag(F.col("is_downloaded_s")) | ~is_known_flag(F.col("has_heatmap_s"))).alias(
            "any_unknown_flag"
        ),
    ]
    for c in AGREEING_COLUMNS:
        aggs += [F.min(f"{c}_s").alias(f"{c}_min"), F.max(f"{c}_s").alias(f"{c}_max")]
    if with_titles:
        aggs.append(F.max("title_ratio").alias("max_title_ratio"))
    return aggs


def id_facts(rows: DataFrame, with_titles: bool = True, keep_blank: bool = False) -> DataFrame:
    """One row per stripped id with everything classification needs.

    Agreement is tested as min == max of the stripped text, which needs no
    per-id set and so stays bounded for an id with millions of rows. With
    ``keep_blank`` the rows of blank ids form one more group, keyed ''.
    """
    p = prepared_rows(rows, with_titles)
    if not keep_blank:
        p = p.where(F.col("video_id") != "")
    return p.groupBy("video_id").agg(*_fact_aggregates(with_titles))


def _has_violation() -> Column:
    conflict = F.lit(False)
    for c in AGREEING_COLUMNS:
        conflict = conflict | (F.col(f"{c}_min") != F.col(f"{c}_max"))
    return conflict | F.col("any_unknown_flag")


def _reason(max_duration: float, max_ratio: float) -> Column:
    return (
        F.when(F.col("any_non_numeric"), F.lit("non_numeric_duration"))
        .when(F.col("min_duration") != F.col("max_duration"), F.lit("duration_conflict"))
        .when(F.col("min_duration") >= F.lit(max_duration), F.lit("gte_30"))
        .when(F.col("max_title_ratio") > F.lit(max_ratio), F.lit("non_latin_title"))
    )


def manifest_dedup(rows: DataFrame) -> DataFrame:
    """One row per stripped id: row count, duration facts and highest non-Latin title share.

    ``n_durations`` counts distinct numeric values compared as numbers. Spark
    plans the single distinct count as a two-level aggregation on
    (id, value) then id, so it also combines on the map side.
    """
    p = prepared_rows(rows).where(F.col("video_id") != "")
    return p.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.bool_or(F.col("duration_value").isNull()).alias("any_non_numeric"),
        F.count_distinct("duration_value").alias("n_durations"),
        F.min("duration_value").alias("min_duration"),
        F.max("duration_value").alias("max_duration"),
        F.max("title_ratio").alias("max_title_ratio"),
    )


def manifest_violations(rows: DataFrame) -> DataFrame:
    """Every problem that stops a strict load.

    Blank ids give one row in total; each other id and column gives a
    ``conflict`` row when its rows hold more than one stripped text, and each
    flag column an ``unknown_flag`` row counting distinct unknown texts.
    Distinct values are found by grouping (id, column, value) first, so no
    per-id set is ever built.
    """
    p = prepared_rows(rows, with_titles=False)
    blank = (
        p.where(F.col("video_id") == "")
        .agg(F.count(F.lit(1)).alias("n_values"))
        .where(F.col("n_values") > 0)
        .select(
            F.lit("").alias("video_id"),
            F.lit("id").alias("column_name"),
            F.lit("blank_id").alias("violation"),
            F.col("n_values"),
        )
    )
    long = p.where(F.col("video_id") != "").select(
        "video_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_s").alias("value"))
                    for c in AGREEING_COLUMNS
                ]
            )
        ),
    )
    per_column = (
        long.distinct()
        .groupBy("video_id", "column_name")
        .agg(
            F.count(F.lit(1)).alias("n_distinct"),
            F.count_if((F.col("column_name") != "path") & ~is_known_flag(F.col("value"))).alias("n_unknown"),
        )
    )
    found = per_column.select(
        "video_id",
        "column_name",
        F.inline(
            F.array_compact(
                F.array(
                    F.when(
                        F.col("n_distinct") > 1,
                        F.struct(F.lit("conflict").alias("violation"), F.col("n_distinct").alias("n_values")),
                    ),
                    F.when(
                        F.col("n_unknown") > 0,
                        F.struct(F.lit("unknown_flag").alias("violation"), F.col("n_unknown").alias("n_values")),
                    ),
                )
            )
        ),
    )
    return blank.unionByName(found)


def seed_quarantine(rows: DataFrame) -> DataFrame:
    """The ids that a lenient seeding run sets aside: ``reason``, the first that applies, and ``n_rows`` of the id.

    All rows with a blank id are one, with ``video_id`` ''. A path or flag conflicts
    when an id's rows hold more than one stripped text; a flag is unknown when a text is no flag word.
    """
    differ = lambda c: F.min(f"{c}_s") != F.max(f"{c}_s")
    reasons = F.when(F.col("video_id") == "", "blank_id").when(differ("path"), "path_conflict")
    for c in FLAG_COLUMNS:
        reasons = reasons.when(differ(c), f"{c}_conflict").when(F.bool_or(~is_known_flag(F.col(f"{c}_s"))), f"{c}_unknown")
    found = prepared_rows(rows, with_titles=False).groupBy("video_id").agg(reasons.alias("reason"), F.count(F.lit(1)).alias("n_rows"))
    return found.where(F.col("reason").isNotNull())


STATUSES = [f"{stage}_status" for stage in STAGES]


def refresh_videos(videos: DataFrame, seeds: DataFrame, run_time: Column) -> DataFrame:
    """A running status table brought up to a newer manifest: its 31 columns and ``change`` per video.

    ``added`` videos are seeds that the table lacks. ``released`` ones waited for their
    source in all three stages and take the statuses of their seed. All others are
    ``kept``. Facts about the source come from the seed where there is one; attempts,
    times, outputs and errors stay. ``updated_at`` changes only with a value.
    """
    source = [c for c in SEED_COLUMNS if c not in ("video_id", *STATUSES)]
    new = seeds.select("video_id", F.lit(True).alias("_seeded"), *[F.col(c).alias(f"_new_{c}") for c in SEED_COLUMNS[1:]])
    v = videos.withColumn("_known", F.lit(True)).join(new, "video_id", "full")
    waits = lambda prefix: F.array(*[F.col(prefix + c) for c in STATUSES]) == F.array(*[F.lit("waiting_source")] * len(STATUSES))
    released = F.col("_seeded") & waits("") & ~waits("_new_")
    v = v.withColumn("change", F.when(F.col("_known").isNull(), "added").when(released, "released").otherwise("kept"))
    moved = ~F.struct(*source).eqNullSafe(F.struct(*[F.col(f"_new_{c}").alias(c) for c in source]))
    values = {c: F.when(F.col("_seeded"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in source}
    values |= {c: F.when(F.col("change") == "kept", F.col(c)).otherwise(F.col(f"_new_{c}")) for c in STATUSES}
    values |= {f"{s}_attempts": F.coalesce(F.col(f"{s}_attempts"), F.lit(0)) for s in STAGES}
    values["created_at"] = F.coalesce(F.col("created_at"), run_time)
    values["updated_at"] = F.when((F.col("change") != "kept") | (F.col("_seeded") & moved), run_time).otherwise(F.col("updated_at"))
    return v.select(*[values.get(c, F.col(c)).alias(c) for c in VIDEO_COLUMNS], "change")


def parse_flags_table(rows: DataFrame) -> DataFrame:
    """Each distinct (flag column, raw text) with its boolean reading, null when unknown."""
    scan = manifest_scan(rows)
    long = scan.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in FLAG_COLUMNS]))
    )
    return long.distinct().withColumn("value", parse_flag(F.col("raw_value")))


def parse_durations_table(rows: DataFrame) -> DataFrame:
    """Each distinct raw duration text with its minutes, null when not a plain number."""
    return (
        manifest_scan(rows)
        .select(F.col("duration").alias("raw_value"))
        .distinct()
        .withColumn("minutes", parse_number(strip_ws(F.col("raw_value"))))
    )


def title_script_ratio_table(rows: DataFrame) -> DataFrame:
    """Each distinct title with its NFKC letter counts and non-Latin share.

    Titles are de-duplicated before the Python step so each is examined once.
    """
    titles = manifest_scan(rows).select("title").distinct()
    counts = titles.withColumn("c", title_counts(F.col("title")))
    return counts.select(
        "title",
        F.col("c.letters").alias("letters"),
        F.col("c.non_latin").alias("non_latin"),
        title_ratio(F.col("c")).alias("ratio"),
    )


def duration_filter(rows: DataFrame, max_duration: float = MAX_DURATION_MINUTES) -> DataFrame:
    """Ids whose rows all give one numeric duration below the limit, with that value."""
    facts = id_facts(rows, with_titles=False)
    return facts.where(
        ~F.col("any_non_numeric")
        & (F.col("min_duration") == F.col("max_duration"))
        & (F.col("min_duration") < F.lit(max_duration))
    ).select("video_id", F.col("min_duration").alias("duration_minutes"))


def title_script_filter(rows: DataFrame, max_ratio: float = MAX_NON_LATIN_TITLE_RATIO) -> DataFrame:
    """Ids whose highest non-Latin title share is at most the limit, with that share."""
    p = prepared_rows(rows).where(F.col("video_id") != "")
    return (
        p.groupBy("video_id")
        .agg(F.max("title_ratio").alias("max_title_ratio"))
        .where(F.col("max_title_ratio") <= F.lit(max_ratio))
    )


def classified_ids(
    rows: DataFrame,
    max_duration: float = MAX_DURATION_MINUTES,
    max_ratio: float = MAX_NON_LATIN_TITLE_RATIO,
    keep_blank: bool = False,
) -> DataFrame:
    """Per stripped id: facts, exclusion reason, violation flag and parsed flags.

    With ``keep_blank`` the blank-id rows form one group keyed '' so a single
    pass also yields the total row count.
    """
    facts = id_facts(rows, keep_blank=keep_blank)
    return facts.select(
        "*",
        _reason(max_duration, max_ratio).alias("excluded_reason"),
        _has_violation().alias("has_violation"),
        parse_flag(F.col("is_downloaded_min")).alias("source_downloaded"),
        parse_flag(F.col("has_heatmap_min")).alias("source_has_heatmap"),
    )


def exclusion_reasons(
    rows: DataFrame,
    max_duration: float = MAX_DURATION_MINUTES,
    max_ratio: float = MAX_NON_LATIN_TITLE_RATIO,
) -> DataFrame:
    """Every non-blank id with the first exclusion reason that applies, or null."""
    return classified_ids(rows, max_duration, max_ratio).select("video_id", "excluded_reason")


def starting_statuses(heatmap: Column, downloaded: Column) -> list[Column]:
    """Audio, image and transcription statuses a new video starts with."""
    def pick(done: str, queued: str, waiting: str) -> Column:
        return F.when(heatmap, F.lit(done)).when(downloaded, F.lit(queued)).otherwise(F.lit(waiting))

    return [
        pick("done", "queued", "waiting_source").alias("audio_status"),
        pick("done", "queued", "waiting_source").alias("image_status"),
        pick("done", "waiting_audio", "waiting_source").alias("transcription_status"),
    ]


SEED_COLUMNS = [
    "video_id",
    "nas_path",
    "duration_minutes",
    "source_downloaded",
    "source_has_heatmap",
    "source_row_count",
    "audio_status",
    "image_status",
    "transcription_status",
]


def seeds_from_classified(classified: DataFrame) -> DataFrame:
    kept = classified.where(
        (F.col("video_id") != "") & F.col("excluded_reason").isNull() & ~F.col("has_violation")
    )
    return kept.select(
        "video_id",
        F.col("path_min").alias("nas_path"),
        F.col("min_duration").alias("duration_minutes"),
        "source_downloaded",
        "source_has_heatmap",
        F.col("row_count").alias("source_row_count"),
        *starting_statuses(F.col("source_has_heatmap"), F.col("source_downloaded")),
    )


def seed_videos(
    rows: DataFrame,
    max_duration: float = MAX_DURATION_MINUTES,
    max_ratio: float = MAX_NON_LATIN_TITLE_RATIO,
) -> DataFrame:
    """Kept videos with their agreed values, parsed flags and three starting statuses."""
    return seeds_from_classified(classified_ids(rows, max_duration, max_ratio))


def summary_from_classified(classified: DataFrame) -> DataFrame:
    """The twelve seeding counters from ids classified with ``keep_blank``."""
    named = F.col("video_id") != ""
    ok = named & ~F.col("has_violation")
    reason = F.col("excluded_reason")
    dl, hm = F.col("source_downloaded"), F.col("source_has_heatmap")
    seeded = ok & reason.isNull()
    dropped_dl = ok & dl & ~hm
    return classified.agg(
        F.sum("row_count").alias("total_csv_rows"),
        F.count_if(named).alias("unique_source_video_count"),
        F.count_if(seeded).alias("seeded_video_count"),
        F.count_if(ok & (reason == "gte_30")).alias("excluded_gte_30_count"),
        F.count_if(ok & (reason == "non_latin_title")).alias("excluded_non_latin_title_count"),
        F.count_if(ok & (reason == "non_numeric_duration")).alias("excluded_non_numeric_duration_count"),
        F.count_if(ok & (reason == "duration_conflict")).alias("excluded_duration_conflict_count"),
        F.count_if(dropped_dl & reason.isin("gte_30", "non_latin_title")).alias("downloaded_no_heatmap_deleted_count"),
        F.count_if(dropped_dl & (reason == "non_latin_title")).alias("downloaded_no_heatmap_title_deleted_count"),
        F.count_if(seeded & hm).alias("existing_done_count"),
        F.count_if(seeded & ~hm & dl).alias("queued_downloaded_count"),
        F.count_if(seeded & ~hm & ~dl).alias("not_downloaded_count"),
    ).select(F.coalesce(F.col("total_csv_rows"), F.lit(0)).alias("total_csv_rows"), *SEED_COUNTERS[1:])


def seed_summary(
    rows: DataFrame,
    max_duration: float = MAX_DURATION_MINUTES,
    max_ratio: float = MAX_NON_LATIN_TITLE_RATIO,
) -> DataFrame:
    """The seeding funnel in one row. Ids with a violation count only as unique ids."""
    return summary_from_classified(classified_ids(rows, max_duration, max_ratio, keep_blank=True))


def unanalyzed_diff(rows: DataFrame, analyzed: DataFrame) -> DataFrame:
    """Ids of all manifest files not yet analysed downstream, with row and source-file counts.

    The analysed side is reduced to distinct stripped ids before the anti join,
    so repeated analyses do not inflate the shuffle.
    """
    ids = rows.select(strip_ws(F.col("id")).alias("video_id"), "source_file").where(F.col("video_id") != "")
    done = analyzed.select(strip_ws(F.col("video_id")).alias("video_id")).distinct()
    per_id = ids.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_sources")
    )
    return per_id.join(done, "video_id", "left_anti")
