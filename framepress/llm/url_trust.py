"""URL filtering by rules, and by trust and distrust spread over links between hosts.

Rules judge part of the pages, links the rest. Hosts with pages that a rule allows
are trusted seeds, by the number of those pages. Blocked seeds are only hosts that a
rule blocks as a whole: a blocked section says nothing about the other pages. Trust
follows links (who is linked by good hosts is likely good); distrust follows them
backwards (who links to bad hosts is likely bad). Both are personalised PageRanks
over the host graph. Only rank that reached a host over links judges it: it is
blocked when its distrust exceeds its trust plus its own share of all pages. A host
that no link ties to a seed is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framepress.llm.common import ascii_lower, settled, small_side

ABSOLUTE_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/"'?#\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per ``host``, the ``rules`` (``rule``, ``verdict``) for it and its parent domains, longest first."""
    split = rules.select(
        F.substring_index("rule", "/", 1).alias("domain"),
        F.struct(
            F.length("rule").alias("length"), "rule", "verdict", F.expr("substring(rule, instr(rule, '/'))").alias("path")
        ).alias("r"),
    )
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return (
        hosts.select("host", F.explode(parents).alias("domain"))
        .join(split, "domain")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("r"), asc=False).alias("rules"))
    )


def link_rank(links: DataFrame, seeds: DataFrame, rounds: int, follow: float) -> DataFrame:
    """Personalised PageRank: ``host``, ``rank`` and ``by_links``, the part of the rank that came over links.

    ``links`` has ``src``, ``dst`` and ``part`` (the part of ``src``'s rank that goes
    to ``dst``, 1 in all); ``seeds`` has ``host`` and ``seed``, 1 in all. Rank that
    reaches a host without links returns to the seeds.
    """
    rank = seeds.select("host", F.col("seed").alias("rank"), F.lit(0.0).alias("by_links"))
    for i in range(rounds):
        passed = rank.join(links, rank["host"] == links["src"]).groupBy("dst").agg((follow * F.sum(F.col("rank") * F.col("part"))).alias("rank"))
        lost = passed.agg((1 - F.coalesce(F.sum("rank"), F.lit(0.0))).alias("lost"))
        returned = seeds.crossJoin(F.broadcast(lost)).select("host", (F.col("seed") * F.col("lost")).alias("rank"))
        came = passed.select(F.col("dst").alias("host"), "rank", F.col("rank").alias("by_links"))
        both = came.unionByName(returned.withColumn("by_links", F.lit(0.0)))
        rank = both.groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("by_links").alias("by_links"))
        if i % 3 == 2:
            rank = settled(rank, "host-ranks")
    return rank


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], rounds: int = 12, follow: float = 0.85) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``, ``html``) with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` holds pairs like ``("example.net/en/", "allow")``. A rule fits its host
    and all subdomains if the url's path starts with the rule's; the longest wins.
    Where none fits, ``rule`` is null and ``verdict`` is the link method's for the
    host. A null url, or one without ``://``, has an empty host and path and is
    allowed. Links are the absolute ones in ``html``; null html has none. Repeated
    rows are judged each; other columns are ignored.
    """
    spark = pages.sparkSession
    urls = settled(pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")), "urls")
    rule_table = spark.createDataFrame(list(rules), "rule string, verdict string")
    found = settled(host_rules(urls.select("host").distinct(), rule_table), "host-rules")
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    ruled = urls.join(small_side(found), "host", "left").select("page_id", "host", "path", F.get(fitting, F.lit(0)).alias("r"))
    ruled = settled(ruled, "ruled-urls")

    counts = ruled.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("r.verdict") == "allow").alias("good"), F.count_if((F.col("r.verdict") == "block") & (F.col("r.path") == "/")).alias("bad")
    )
    totals = counts.agg(F.sum("pages").alias("all_pages"), F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    hosts = settled(
        counts.crossJoin(F.broadcast(totals)).select(
            "host", (F.col("pages") / F.col("all_pages")).alias("share"), F.expr("try_divide(good, all_good)").alias("good"), F.expr("try_divide(bad, all_bad)").alias("bad")
        ),
        "host-seeds",
    )
    targets = F.explode(F.regexp_extract_all("html", F.lit(ABSOLUTE_LINK), F.lit(1)))
    links = pages.select(url_host(F.col("url")).alias("src"), targets.alias("dst")).withColumn("dst", ascii_lower(F.col("dst")))
    links = settled(links.where("src <> dst and src <> ''").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")), "host-links")

    def parts(start: str, end: str) -> DataFrame:
        out = links.groupBy(F.col(start).alias("src")).agg(F.sum("n").alias("all"))
        named = links.select(F.col(start).alias("src"), F.col(end).alias("dst"), "n")
        return settled(named.join(out, "src").select("src", "dst", (F.col("n") / F.col("all")).alias("part")), "link-parts")

    trust = link_rank(parts("src", "dst"), hosts.where("good > 0").select("host", F.col("good").alias("seed")), rounds, follow)
    distrust = link_rank(parts("dst", "src"), hosts.where("bad > 0").select("host", F.col("bad").alias("seed")), rounds, follow)
    none = F.lit(0.0)
    blocked = (
        hosts.join(trust.select("host", F.col("by_links").alias("trust")), "host", "left")
        .join(distrust.select("host", F.col("by_links").alias("distrust")), "host", "left")
        .where((F.col("host") != "") & (F.coalesce("distrust", none) > F.coalesce("trust", none) + F.col("share")))
        .select("host", F.lit("block").alias("by_links"))
    )
    blocked = settled(blocked, "blocked-hosts")
    return ruled.join(small_side(blocked), "host", "left").select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", "by_links", F.lit("allow")).alias("verdict")
    )
