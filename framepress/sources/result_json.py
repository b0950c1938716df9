"""Reading recognition result files (JSON) fetched from the object store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framepress.functions.paths import input_path
from pyspark.sql import types as T

# Result files spell offsets either way; both spellings are read and the first present wins.
_WORD = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("startOffset", T.StringType()),
        T.StructField("endOffset", T.StringType()),
        T.StructField("start_offset", T.StringType()),
        T.StructField("end_offset", T.StringType()),
    ]
)
_FILE = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "alternatives",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("transcript", T.StringType()),
                                        T.StructField("confidence", T.DoubleType()),
                                        T.StructField("words", T.ArrayType(_WORD)),
                                    ]
                                )
                            ),
                        ),
                        T.StructField("languageCode", T.StringType()),
                        T.StructField("language_code", T.StringType()),
                    ]
                )
            ),
        )
    ]
)


def _word(w: Column) -> Column:
    return F.struct(
        w["word"].alias("word"),
        F.coalesce(w["start_offset"], w["startOffset"]).alias("start_offset"),
        F.coalesce(w["end_offset"], w["endOffset"]).alias("end_offset"),
    )


def read_result_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Result files as ``(result_uri, written_at, results)`` rows, unknown fields ignored.

    Each file is one JSON document; ``result_uri`` is its path and
    ``written_at`` its modification time, both from the file metadata.
    """
    raw = spark.read.schema(_FILE).option("multiLine", True).json(paths)
    results = F.transform(
        F.col("results"),
        lambda r: F.struct(
            F.transform(
                r["alternatives"],
                lambda a: F.struct(
                    a["transcript"].alias("transcript"),
                    a["confidence"].alias("confidence"),
                    F.transform(a["words"], _word).alias("words"),
                ),
            ).alias("alternatives"),
            F.coalesce(r["language_code"], r["languageCode"]).alias("language_code"),
        ),
    )
    return raw.select(
        input_path().alias("result_uri"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.coalesce(results, F.array()).alias("results"),
    )
