"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight
(Efraimidis and Spirakis), so taking documents in ascending key order prefers
good ones. A source whose target exceeds its size is first taken whole as often
as it fits (complete epochs); the rest of its target is filled with the
documents of smallest key.

A source may hold a large part of the corpus, so its documents are never sorted
in one task. Keys fall into equal-width buckets, about the square root of the
source's row count per unit of key: the bucket sums say in which bucket the
budget runs out, and only the documents of that bucket are sorted. Rows equal in
id and text share a key; they are counted, not sorted, and where the budget runs
out among them only as many are taken as it allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framepress.llm.common import WORD, settled, small_side
from framepress.operators.ranking import global_row_number

LEAST_WEIGHT = 0.25


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: str = "text") -> Column:
    """A quality weight from 0.25 to 1: one minus the share of words that carry runs of symbols."""
    symbols = F.regexp_count(text, F.lit(r"[#$%&*|<>{}\\^~=]+"))
    share = symbols / F.greatest(word_count(text), F.lit(1))
    return F.greatest(F.lit(LEAST_WEIGHT), 1 - F.coalesce(share, F.lit(0.0)))


def sampling_key(weight: Column, seed: int) -> Column:
    """An exponential draw with rate ``weight``, fixed by the document's id and text."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / F.lit(float(2**53))
    return -F.log(unit) / weight


def source_targets(sizes: DataFrame, cycle: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``cycle`` repeating, and share
    ``share`` times all words by weight. No target exceeds ``most`` times its
    source's size; what is above goes to the others by weight. With sources sorted
    by limit per weight, those at their limit come first, so the level that the
    rest share is found in one pass. One row per source passes through one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    level = (share * F.col("all_words") - F.col("limits_before")) / F.col("weight_left")
    return (
        sizes.withColumn("weight", F.get(weights, ((F.row_number().over(by_name) - 1) % len(cycle))))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(whole))
        .withColumn("limits_before", F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit"))
        .withColumn("weight_left", F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(F.when(level <= F.col("ratio"), level)).over(whole))
        .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
        .drop("weight", "limit", "ratio", "all_words", "limits_before", "weight_left", "level")
    )


def source_cuts(keyed: DataFrame, cycle: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source, how often all of it is taken and up to which key once more.

    ``keyed`` has ``source``, ``size`` and ``key`` per document. Returns ``source``,
    ``source_size``, ``target``, ``epochs``, ``cut`` (null: nothing more), and
    ``cut_taken`` of the ``cut_rows`` rows whose key is the cut itself.
    """
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = settled(
        source_targets(sizes, cycle, share, most)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")),
        "mix-targets",
    )
    same = keyed["source"].eqNullSafe(F.col("t.source"))
    bucketed = keyed.join(small_side(targets).alias("t"), same).select(
        keyed["source"], "size", "key", "rest", F.floor(F.col("key") * F.sqrt("n")).alias("bucket")
    )
    in_order = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        bucketed.groupBy("source", "bucket", "rest")
        .agg(F.sum("size").alias("words"), F.max("key").alias("top"))
        .withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
        .withColumn("top_before", F.max("top").over(in_order))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
        .select(F.col("source").alias("s"), F.col("bucket").alias("b"), "before", "top_before")
    )
    last = settled(last, "mix-last-buckets")
    running = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("rest") - F.col("before") - F.coalesce(F.sum("words").over(running), F.lit(0))
    fitting = F.when(F.col("size") > 0, F.floor(room / F.col("size") + 0.5)).when(room >= 0, F.col("n")).otherwise(0)
    at_cut = F.struct("key", F.least("n", "fitting").alias("taken"), F.col("n").alias("rows"))
    cuts = (
        bucketed.join(small_side(last), F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .groupBy("source", "key", "rest", "before", "top_before")
        .agg(F.max("size").alias("size"), F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
        .withColumn("fitting", fitting)
        .groupBy("source")
        .agg(F.max(F.when(F.col("fitting") >= 1, at_cut)).alias("inside"), F.max("top_before").alias("top_before"))
        .select(
            F.col("source").alias("s"),
            F.coalesce("inside.key", "top_before").alias("cut"),
            F.coalesce("inside.taken", F.lit(0)).alias("cut_taken"),
            F.coalesce("inside.rows", F.lit(0)).alias("cut_rows"),
        )
    )
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "epochs", "cut", "cut_taken", "cut_rows"
    )


def first_of_equal_rows(rows: DataFrame) -> DataFrame:
    """Of ``rows``, whose keys all are their source's cut, mark with ``_more`` = 1 as many per source as its budget allows.

    The rows of a source are equal in id and text, so it does not matter which are
    taken. They are numbered over many tasks, as one row may be repeated very often.
    """
    rows = rows.withColumn("_source", F.col("_cut.source")).withColumn("_row", F.monotonically_increasing_id())
    ranked = global_row_number(rows, ["_source", "_row"], "_rank")
    first = ranked.groupBy("_source").agg(F.min("_rank").alias("_first")).withColumnRenamed("_source", "_of")
    return (
        ranked.join(small_side(first), F.col("_source").eqNullSafe(F.col("_of")))
        .withColumn("_more", F.when(F.col("_rank") - F.col("_first") < F.col("_cut.cut_taken"), 1).otherwise(0))
        .drop("_source", "_row", "_rank", "_first", "_of")
    )


def mix_sources(
    docs: DataFrame, cycle: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``text``) with the share each document has in the mix.

    Adds ``mix``, a struct of ``size`` (words), ``source_size``, ``target`` (words
    wanted of the source), ``copies`` (how often the mix takes the document) and
    ``taken`` (words taken, repeats counted). Documents are taken whole, so a
    source's words differ from its target by half a document at most. A null
    source is a source of its own; a null or empty text has size 0. Repeated rows
    count each, and the mix may take only some of them. Draws depend on content and
    ``seed`` alone, so reruns agree. All other columns pass through, but for one
    named ``mix``.
    """
    docs = docs.drop("mix")
    size, key = word_count(), sampling_key(text_quality(), seed)
    keyed = settled(docs.select("source", size.alias("size"), key.alias("key")), "mix-keys")
    found = settled(source_cuts(keyed, cycle, share, most), "mix-cuts")
    cuts = found.select(F.struct("*").alias("_cut"))
    joined = docs.join(small_side(cuts), F.col("source").eqNullSafe(F.col("_cut.source")))
    drawn = joined.withColumn("_more", F.when(key <= F.col("_cut.cut"), 1).otherwise(0))
    if not found.where("cut_taken < cut_rows").isEmpty():
        divided = F.coalesce((key == F.col("_cut.cut")) & (F.col("_cut.cut_taken") < F.col("_cut.cut_rows")), F.lit(False))
        drawn = drawn.where(~divided).unionByName(first_of_equal_rows(joined.where(divided)))
    copies = F.col("_cut.epochs") + F.col("_more")
    mix = F.struct(
        F.col("_size").alias("size"),
        F.col("_cut.source_size").alias("source_size"),
        F.col("_cut.target").alias("target"),
        copies.alias("copies"),
        (copies * F.col("_size")).alias("taken"),
    )
    return drawn.withColumn("_size", size).withColumn("mix", mix).drop("_cut", "_size", "_more")
