"""Exact de-duplication that keeps frequent texts out of the shuffle.

A text that makes up a large part of the corpus would send all its rows to one
task. A Misra-Gries summary (``DataFrame.freqItems``) therefore names every
digest that may hold more than ``support`` of all rows. Their exact sizes and
surviving rows are then counted with map-side sums; these winners, at most
``1 / support`` of them, are broadcast, and their copies are marked where they
lie. All other digests are grouped by an ordinary shuffle, in which no group is
larger than ``support`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framepress.llm.common import ascii_lower, settled


def mark_copies(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which texts are equal, and which row stays.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    equals an empty one. The row with the largest ``doc_id`` stays (null ids come
    last); of rows that repeat that id as well, exactly one stays. Other columns
    are ignored. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the folded text in UTF-8); an empty table gives no rows.
    """
    rows = settled(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.sha2(ascii_lower(F.coalesce("text", F.lit(""))).cast("binary"), 256).alias("digest"),
        ),
        "digests",
    )
    survivor = F.max(F.struct("doc_id", "row"))
    candidates = rows.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    winners = (
        rows.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(survivor.alias("stays"), F.count(F.lit(1)).alias("group_size"))
        .crossJoin(F.broadcast(rows.agg(F.count(F.lit(1)).alias("total"))))
        .where(F.col("group_size") > support * F.col("total"))
        .drop("total")
    )
    winners = F.broadcast(settled(winners, "frequent-digests"))
    same = Window.partitionBy("digest")
    frequent = rows.join(winners, "digest")
    others = rows.join(winners, "digest", "left_anti").select(
        "digest", "doc_id", "row", survivor.over(same).alias("stays"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    return frequent.unionByName(others).select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
