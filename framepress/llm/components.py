"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framepress.llm.common import settled


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Per node ``a`` of edges (``a``, ``b``), ``m``: the smallest of itself and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of ``edges`` (``a``, ``b``) that is not a root.

    Each round ties a node's larger neighbours, then its smaller ones, to the smallest
    node it knows (Kiveris et al. 2014), until only stars are left. Loops and nulls
    are ignored. A node with very many neighbours is summed map-side before joins.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = settled(edges, "edges"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = settled(larger, "edges")
        joined = larger.join(_to_smallest(larger), "a")
        smaller = joined.select("a", F.col("m").alias("b")).unionByName(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges, before = settled(smaller.distinct(), "edges"), now
