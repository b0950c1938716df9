"""Documents linked by the Jaccard similarity of their word n-grams.

1. Every text becomes the set of its word runs. Texts with equal sets are copies;
   one stands for all.
2. Each set gets min-hash bands, so many that a pair at the threshold misses all of
   them about once in a million times. Sets that share a band, directly or through
   others, form a block: linked documents always lie in one block.
3. Within a block a signature tree finds the exact links. A block too large for
   one task is cut into slices, and each pair of slices is joined by a task.
4. Links are followed to the smallest document each one reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framepress.llm.common import settled, small_side
from framepress.llm.components import components
from framepress.llm.shingles import mixed, shingle_sets
from framepress.llm.signature_tree import linked_groups

HASHES = 192
MISSES = 2e-6
SLICE_BYTES = 12 * 2**20
_random = np.random.default_rng(7)
FACTORS = _random.integers(2**20, 2**31, HASHES).astype("u4") * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 2**32, HASHES).astype("u4")


def band_rows(percent: int) -> int:
    """The most hashes a band may combine if a pair at the threshold is to miss all bands at most ``MISSES`` often."""
    fits = [r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (HASHES // r) <= MISSES]
    return max(fits, default=1)


def bands(members: np.ndarray, rows: int) -> list[int]:
    """Hashes of ``rows`` min-hash values each."""
    short = (members >> np.uint64(32)).astype("u4")
    least = np.full(HASHES, 2**32 - 1, "u4")
    for at in range(0, len(short), 2048):
        least = np.minimum(least, (short[at : at + 2048, None] * FACTORS + OFFSETS).min(0))
    n = HASHES // rows
    groups = mixed(least[: n * rows].reshape(n, rows).astype("u8") + np.arange(1, rows + 1, dtype="u8") * np.uint64(2**33))
    return mixed(groups.sum(1, dtype="u8") + np.arange(n, dtype="u8")).view("i8").tolist()


def describe_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, set size, ``whole`` (two hashes that only equal sets share), bands and text bytes of each document."""
    rows = band_rows(percent)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(batch["text"].tolist(), words)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "n_shingles": [len(s) for s in sets],
                    "whole": [s.sum(dtype="u8").tobytes() + mixed(s ^ np.uint64(99)).sum(dtype="u8").tobytes() for s in sets],
                    "bands": [bands(s, rows) if len(s) else [] for s in sets],
                    "bytes": [len(t) if t else 0 for t in batch["text"]],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(describe, "doc_id long, n_shingles long, whole binary, bands array<long>, bytes long")


def blocks(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``block`` and ``bytes`` of the documents that share a band with another one."""
    keys = settled(sets.select("doc_id", F.explode("bands").alias("band")), "bands")
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = keys.join(shared, "band").where("doc_id <> least").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    found = components(pairs)
    members = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    return members.select(F.col("node").alias("doc_id"), F.col("root").alias("block")).join(sets.select("doc_id", "bytes"), "doc_id")


def exact_links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) that tie together what is similar within each block."""
    sizes = members.groupBy("block").agg(F.ceil(F.sum("bytes") / SLICE_BYTES).cast("int").alias("slices"))
    # Document x of slice s takes part in the tasks (s, j) and (i, s).
    own = F.pmod(F.xxhash64("doc_id"), F.greatest("slices", F.lit(1)))
    tasks = F.transform(F.sequence(F.lit(0), F.greatest("slices", F.lit(1)) - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    placed = settled(members.join(sizes, "block").select("doc_id", "block", F.explode(tasks).alias("task")), "block-tasks")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].to_numpy()
        found = pd.Series(linked_groups(shingle_sets(group["text"].tolist(), words), percent))
        least = pd.Series(ids).groupby(found).transform("min").to_numpy()
        return pd.DataFrame({"a": ids, "b": least})[ids != least]

    texts = docs.select("doc_id", "text").join(small_side(placed), "doc_id")
    return texts.groupBy("block", "task").applyInPandas(link, "a long, b long")


def linked_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its set size and the component of similar documents it is in.

    A document's set holds its distinct runs of ``words`` words (all its words, if
    fewer); white space parts words and A-Z are lower-cased. Documents link when
    100 * shared runs >= ``percent`` * all runs of both. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.
    Null texts and texts without words link with nothing. A row with a null
    ``doc_id`` is not compared and gets a null component. Rows that repeat an id are
    one document if their texts are equal. Other columns are ignored.
    """
    sets = settled(describe_sets(docs, words, percent), "word-sets")
    compared = sets.where("doc_id is not null and n_shingles > 0")
    first = compared.groupBy("whole").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = settled(first.where("n > 1").select("whole", "first"), "repeated-sets")
    repeated = small_side(repeated)
    sets = settled(sets.join(repeated, "whole", "left").withColumn("first", F.coalesce("first", "doc_id")), "word-sets-and-copies")
    single = sets.where("doc_id = first and n_shingles > 0").dropDuplicates(["doc_id"])
    links = components(exact_links(docs, blocks(single), words, percent))
    return sets.join(small_side(links), F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first")).alias("component_id")
    )
