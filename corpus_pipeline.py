"""From raw documents to token files, in five stages.

Toxic documents go, one document of each group of near copies stays, documents that
contain benchmark items go, sources are mixed by weight, and the result is written as
token files. Each stage takes the session, the documents that the stage before
kept, and the folder of tables, and returns a DataFrame; all but the last return the
columns of the documents. Every stage's result is written before the next starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framepress.llm import leaks, mixing, near_copies, token_store, tokenizing, toxicity
from framepress.llm.common import settled, small_side
from framepress.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written with a number ``_row`` of each row's own, as ids may be missing or repeated."""
    return settled(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity; the labels of ``folder`` teach the score."""
    weights = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), weights) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of similar documents: the one with the smallest id, and of several or none the first.

    Rows without words are not compared and stay.
    """
    rows = numbered(docs)
    groups = near_copies.linked_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    others = settled(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_row"), "component_id"), "near-copies")
    members = others.unionByName(others.select(F.col("component_id").alias("_row"), "component_id").distinct())
    members = settled(rows.select("_row", "doc_id").join(small_side(members), "_row"), "near-copy-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = members.groupBy("component_id").agg(F.min(order)["_row"].alias("_row")).select("_row")
    extra = settled(members.select("_row").join(kept, "_row", "left_anti"), "extra-near-copies")
    return rows.join(small_side(extra), "_row", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item, whatever their ids.

    Rows are told apart by a hash of their text, as equal texts hold the same items.
    """
    text = F.xxhash64("text")
    found = leaks.find_leaks(docs.select(text.alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    found = settled(found.select(F.col("doc_id").alias("_leaking")).distinct(), "leaking-texts")
    return docs.join(small_side(found), text == F.col("_leaking"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix; one that is taken twice is there twice."""
    mixed = mixing.mix_sources(docs.withColumnRenamed("mix", "_own_mix")).where("mix.copies > 0")
    mixed = mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
    return mixed.select(*[F.col("_own_mix").alias(c) if c == "mix" else c for c in docs.columns])


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, as read back: place, length and checksum of each."""
    definition = tokenizing.read_definition(tokenizing.default_tokenizer("word_bpe_49k.json"))
    return token_store.read_tokens(spark, token_store.write_tokens(docs, definition, end_id=2))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", mix),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns what the last one does."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), name)
    return docs
