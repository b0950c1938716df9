"""Reading manifest CSV files of any size, as delivered by the download tooling.

A quoted value may hold line breaks, so a line is not a record, and where a block
of a file begins nobody knows yet whether that is inside quotes. Files are read as
plain lines all the same, so that Spark can split them: each block counts its
quotes, the counts before it in its file tell how it begins, and from there on every
line knows whether it begins a record. Only these counts, one row per block, are
brought into order across a file.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framepress.functions.paths import input_path, plain_path
from framepress.schemas import MANIFEST_COLUMNS
from framepress.session import new_run_dir

# Some exports name the duration column after its source API field.
DURATION_ALIASES = ["duration", "contentDetails.duration"]
BYTE_ORDER_MARK = "\ufeff"
LONGEST_VALUE = 2**31 - 1


class ManifestError(ValueError):
    """A manifest file lacks a header or a required column, or ends within quotes."""


@F.pandas_udf(T.ArrayType(T.StringType()))
def quoted_values(records: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The values of records that hold quotes; null for null."""
    csv.field_size_limit(LONGEST_VALUE)
    for batch in records:
        yield batch.map(lambda text: None if text is None else next(csv.reader([text])))


def values(record: Column) -> Column:
    """A record's values, exactly as written; only records with quotes leave the JVM."""
    quoted = F.contains(record, F.lit('"'))
    return F.coalesce(quoted_values(F.when(quoted, record)), F.split(record, ","))


def one_slash(path: Column) -> Column:
    """``path`` with one slash after its scheme, as listings and scans write different numbers."""
    return F.regexp_replace(path, "^([^/:]+):/+", "$1:/")


def csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every record of the files: ``file`` (path), ``is_first`` (of its file) and ``record``, without its line end.

    Records end with LF or CRLF; empty lines between records are no records. A
    file whose last quoted value never ends is an error.
    """
    copy = new_run_dir(spark, "manifest-lines")
    spark.read.option("lineSep", "\n").text(paths).select(
        one_slash(input_path()).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        F.regexp_count("value", F.lit('"')).alias("quotes"),
    ).write.parquet(copy)
    lines = spark.read.parquet(copy)

    blocks_before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    open_file = blocks.groupBy("file").agg(F.sum("quotes").alias("n")).where("n % 2 = 1").first()
    if open_file:
        raise ManifestError(f"{open_file.file}: a quoted value never ends")
    carried = blocks.select("file", "block", F.coalesce(F.sum("quotes").over(blocks_before), F.lit(0)).alias("carried"))

    in_block = Window.partitionBy("file", "block").orderBy("line")
    quotes_before = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begun = (
        lines.join(carried, ["file", "block"])
        .withColumn("begins", (F.col("carried") + quotes_before) % 2 == 0)
        .withColumn("is_first", (F.col("block") == 0) & (F.row_number().over(in_block) == 1))
        .withColumn("start", F.max(F.when(F.col("begins"), F.col("line"))).over(in_block))
    )
    # Lines before a block's first record belong to the last one begun in an earlier block.
    last = begun.groupBy("file", "block").agg(F.max("start").alias("last"))
    earlier = last.select("file", "block", F.last("last", ignorenulls=True).over(blocks_before).alias("earlier"))
    place = F.struct(F.col("block"), F.col("line"), F.col("value"))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(place)), lambda p: p["value"]), "\n")
    return (
        begun.join(earlier, ["file", "block"])
        .groupBy("file", F.coalesce("start", "earlier").alias("start"))
        .agg(F.max("is_first").alias("is_first"), F.regexp_replace(text, r"\r\z", "").alias("record"))
        .where("record <> '' or is_first")
        .drop("start")
    )


def read_manifest_csv(spark: SparkSession, paths: str | list[str], source: Column | None = None) -> DataFrame:
    """All records of one or more headed UTF-8 manifest files, every value as text.

    Columns are found by the names in each file's header, so files may order them
    differently; other columns are ignored. Values keep their white space, line
    breaks and backslashes; an empty or absent one is empty text. Repeated records
    are kept. ``source_file`` names the file that a row came from: the last part of
    its path, or ``source``, an expression over the path in column ``file``. A byte
    order mark is accepted. A file without a header, or without a required column,
    is a ``ManifestError``.
    """
    copy = new_run_dir(spark, "manifest-records")
    csv_records(spark, paths).write.parquet(copy)
    records = spark.read.parquet(copy)
    title = values(F.ltrim("record", F.lit(BYTE_ORDER_MARK)))
    headers = records.where("is_first").select("file", title.alias("names"))
    # A scan skips empty files, their listing does not.
    listed = spark.createDataFrame([(f,) for f in spark.read.text(paths).inputFiles()], "file string")
    files = listed.select(one_slash(plain_path(F.col("file"))).alias("file"))
    place = lambda name: F.array_position("names", F.lit(name))
    places = {c: place(c) for c in MANIFEST_COLUMNS}
    places["duration"] = F.coalesce(*[F.nullif(place(c), F.lit(0)) for c in DURATION_ALIASES], F.lit(0))
    found = files.join(headers, "file", "left").select("file", *[F.coalesce(p, F.lit(0)).cast("int").alias(f"at_{c}") for c, p in places.items()])
    missing = F.filter(F.array(*[F.when(F.col(f"at_{c}") == 0, c) for c in MANIFEST_COLUMNS]), lambda c: c.isNotNull())
    bad = found.select("file", missing.alias("missing")).where(F.size("missing") > 0).orderBy("file").first()
    if bad and len(bad.missing) == len(MANIFEST_COLUMNS):
        raise ManifestError(f"{bad.file}: no header row")
    if bad:
        raise ManifestError(f"{bad.file}: manifest is missing required column(s): {', '.join(bad.missing)}")
    name = F.element_at(F.split("file", "/"), -1) if source is None else source
    return (
        records.where("not is_first")
        .withColumn("values", values(F.col("record")))
        .join(found, "file")
        .select(name.alias("source_file"), *[F.coalesce(F.get("values", F.col(f"at_{c}") - 1), F.lit("")).alias(c) for c in MANIFEST_COLUMNS])
    )
