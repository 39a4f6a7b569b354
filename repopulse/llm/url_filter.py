"""URL filtering by host rules and by trust that spreads along links.

Rules decide the pages they fit.  For the others, hosts with allowed pages
pass trust on along their links, and hosts with blocked pages pass distrust
back to those who link to them: two personalised PageRanks over the graph of
hosts, one of them reversed.  A host with more distrust than its threshold
allows is blocked.
"""

from __future__ import annotations

from itertools import count
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.sources.workspace import checkpointed, publish

#: An absolute link, or one without scheme; the host is the first group.
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment; both are empty without ``://``."""
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL.

    ``rules`` maps a rule, a host with the start of a path, to its verdict.  It
    fits its host and all subdomains if the path begins like the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        own, slash, start = rule.partition("/")
        fits.append(F.when(((host == own) | host.endswith("." + own)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source``, ``target`` and ``links``: how often pages of one host link to another."""
    host, _ = host_and_path(F.col(url_col))
    links = pages.select(host.alias("source"), F.explode(F.array_distinct(F.regexp_extract_all(html_col, F.lit(_LINK), 1))).alias("target"))
    links = links.withColumn("target", F.translate("target", _UPPER, _LOWER)).where("source != '' AND source != target")
    return links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.7, least: float = 1e-3) -> DataFrame:
    """Personalised PageRank of every host that the seeds reach.

    ``seeds`` has ``host`` and ``weight``; ``links`` has ``source``, ``target``
    and ``links``.  The sum over all walks is built up by their length.  Each
    link passes on ``damping`` of a walk's weight, so the walks of a length
    carry at most a known share of their own seed's weight.  Walks go on until
    that share is below ``least`` and they reach no new host, so that distant
    hosts get their rank too, however small, and whatever other seeds there are.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("all"))
    arcs = checkpointed(links.join(out, "source").select("source", "target", (damping * F.col("links") / F.col("all")).alias("share")))
    walks = checkpointed(seeds.where("weight > 0").select("host", ((1 - damping) * F.col("weight")).alias("weight")))
    ranks = walks
    for length in count(1):
        walks = checkpointed(walks.join(arcs, F.col("host") == F.col("source")).groupBy(F.col("target").alias("host")).agg(F.sum(F.col("weight") * F.col("share")).alias("weight")))
        if walks.isEmpty():
            break
        settled = length >= log(least, damping) and walks.join(ranks, "host", "left_anti").isEmpty()
        ranks = ranks.union(walks)
        if length % 10 == 0:  # keeps the plan short
            ranks = checkpointed(ranks.groupBy("host").agg(F.sum("weight").alias("weight")))
        if settled:
            break
    return ranks.groupBy("host").agg(F.sum("weight").alias("rank"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", html_col: str = "html", threshold: float = 0.5) -> DataFrame:
    """Allow or block every page.

    ``rules`` maps rules to ``allow`` or ``block``.  A host's share of pages
    that rules allow or block is its weight as a seed.  A page that no rule
    fits is blocked if distrust makes up more than ``threshold`` of its host's
    trust and distrust; hosts without either are allowed, and so are pages
    without a host.

    Returns ``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and
    ``distrust``.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocking = [r for r, verdict in rules.items() if verdict == "block"]
    by_rule = F.when(F.col("rule").isin(blocking), "block").when(F.col("rule").isNotNull(), "allow")
    judged = judged.withColumn("by_rule", by_rule)
    seeds = checkpointed(judged.where("host != ''").groupBy("host").agg(*(F.avg(F.coalesce((F.col("by_rule") == v).cast("double"), F.lit(0.0))).alias(v) for v in ("allow", "block"))))
    links = checkpointed(host_links(pages, url_col, html_col))
    trust = spread(seeds.select("host", F.col("allow").alias("weight")), links).withColumnRenamed("rank", "trust")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    distrust = spread(seeds.select("host", F.col("block").alias("weight")), back).withColumnRenamed("rank", "distrust")
    hosts = trust.join(distrust, "host", "full").select("host", F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
    hosts = publish(hosts, "url_filter", "hosts")
    judged = judged.join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    spoiled = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    return judged.select(id_col, "host", "path", "rule", F.coalesce("by_rule", F.when(spoiled, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
