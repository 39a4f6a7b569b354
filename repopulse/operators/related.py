"""Repositories related by the people who work on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.sources.workspace import checkpointed


def contributors(commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Distinct ``(repo, login)`` of commit authors and pull-request openers, without bots."""
    authors = commits.where("sha IS NOT NULL").select(F.col("repo_full_name").alias("repo"), F.col("author_login").alias("login"))
    openers = pull_requests.where("pr_number IS NOT NULL").select("repo_full_name", "user_login")
    people = authors.union(openers).where(F.col("login").isNotNull() & ~F.col("login").endswith("[bot]"))
    return people.distinct()


def _best(df: DataFrame, groups: list[str], order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each group, with their ``position``."""
    return df.withColumn("position", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("position") <= n)


def related_repositories(members: DataFrame, n: int = 10, busy: int = 1000) -> DataFrame:
    """For each repository the ``n`` others with the greatest Jaccard similarity of their ``members``.

    Pairs are counted through the logins they share, but not through busy
    logins, those of more than ``busy`` repositories, whose pairs would grow
    with the square of that number.  Two repositories that share nothing but
    ``s`` busy logins have the similarity ``s / (size + other size - s)``: for
    all repositories with the same busy logins, the smallest others are the
    most similar.  One short list per such set and ``s`` therefore holds every
    partner that can reach the first ``n``, and the result is exact.
    """
    members = checkpointed(members)
    busy_logins = members.groupBy("login").agg(F.count(F.lit(1)).alias("repos")).select("login", (F.col("repos") > busy).alias("is_busy"))
    marked = members.join(busy_logins, "login")
    repos = checkpointed(marked.groupBy("repo").agg(F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list(F.when(F.col("is_busy"), F.col("login")))).alias("busy")))

    ordinary = marked.where(~F.col("is_busy")).join(repos, "repo").select("login", "repo", "size", "busy")
    other = ordinary.select("login", *(F.col(c).alias(f"other_{c}") for c in ("repo", "size", "busy")))
    met = ordinary.join(other, "login").where("repo < other_repo").withColumn("also", F.size(F.array_intersect("busy", "other_busy")))
    pairs = met.groupBy("repo", "other_repo", "size", "other_size", "also").agg(F.count(F.lit(1)).alias("met"))
    shared = (F.col("met") + F.col("also")).alias("shared")
    sides = F.explode(F.array(F.struct("repo", F.col("other_repo").alias("related")), F.struct(F.col("other_repo").alias("repo"), F.col("repo").alias("related"))))
    total = (F.col("size") + F.col("other_size")).alias("total")
    close = pairs.select(sides.alias("side"), shared, total).select("side.repo", "side.related", "shared", "total")

    # One more than n, since a repository may find itself in its list.
    smallest = _best(repos.where(F.size("busy") > 0), ["busy"], ["size", "repo"], n + 1).select(F.col("busy").alias("other_busy"), F.col("repo").alias("related"), F.col("size").alias("other_size"))
    sets = repos.where(F.size("busy") > 0).select("busy").distinct().select("busy", F.explode("busy").alias("login"))
    linked = sets.join(sets.select(F.col("busy").alias("other_busy"), "login"), "login").groupBy("busy", "other_busy").agg(F.count(F.lit(1)).alias("shared"))
    lists = _best(linked.join(smallest, "other_busy"), ["busy", "shared"], ["other_size", "related"], n + 1)
    far = repos.join(lists, "busy").where("repo != related").select("repo", "related", "shared", total)

    # A pair may come both ways, the second time without its ordinary logins: twice n rows hold the first n partners.
    similarity = F.col("shared") / (F.col("total") - F.col("shared"))
    found = _best(close.union(far).withColumn("similarity", similarity), ["repo"], [F.desc("similarity"), "related"], 2 * n)
    once = found.groupBy("repo", "related").agg(F.max("shared").alias("shared_contributors"), F.max("similarity").alias("similarity"))
    return _best(once, ["repo"], [F.desc("similarity"), "related"], n).select(
        F.col("repo").alias("repo_full_name"), F.col("related").alias("related_repo"), "position", "shared_contributors", "similarity"
    )
