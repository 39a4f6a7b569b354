"""What the collected exports leave out, and what they list more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.operators.ranking import running_sum
from repopulse.sources.workspace import checkpointed


def missing_item_ranges(pull_requests: DataFrame, issues: DataFrame, events: DataFrame) -> DataFrame:
    """Runs of issue and pull-request numbers that no export ever listed, up to the greatest known one.

    Both share one sequence per repository, whose names match in any letter
    case.  A number is known, but not listed, if only an event names it.
    ``with_events`` counts those, which are pull requests.
    """
    parts = [(pull_requests, "pr_number", True), (issues, "issue_number", True), (events, "pr_number", False)]
    numbers = [df.select(F.lower("repo_full_name").alias("repo_full_name"), F.col(number).alias("number"), F.lit(listed).alias("listed")).where("number >= 1") for df, number, listed in parts]
    known = numbers[0].union(numbers[1]).union(numbers[2]).groupBy("repo_full_name", "number").agg(F.max("listed").cast("int").alias("listed"))
    known = checkpointed(known)
    # Listed numbers fence the gaps; 0 and the number after the last one fence the sequence.
    ends = known.groupBy("repo_full_name").agg(F.max("number").alias("last"))
    fences = ends.select("repo_full_name", F.explode(F.array(F.lit(0).cast("long"), F.col("last") + 1)).alias("number"), F.lit(1).alias("listed"))
    placed = running_sum(known.unionByName(fences), [F.col("number")], ["repo_full_name"], "listed", "gap")
    # A fence ends the gap before it and begins the next one; the numbers between two fences lie in one gap.
    sides = F.when(F.col("listed") == 1, F.array(F.struct((F.col("gap") - 1).alias("gap"), F.lit("end").alias("side")), F.struct("gap", F.lit("start").alias("side"))))
    rows = placed.select("repo_full_name", "number", F.explode(F.coalesce(sides, F.array(F.struct("gap", F.lit("event").alias("side"))))).alias("s"))
    gaps = rows.groupBy("repo_full_name", "s.gap").agg(
        (F.max(F.when(F.col("s.side") == "start", F.col("number"))) + 1).alias("first_number"),
        (F.max(F.when(F.col("s.side") == "end", F.col("number"))) - 1).alias("last_number"),
        F.count_if(F.col("s.side") == "event").alias("with_events"),
    )
    missing = (F.col("last_number") - F.col("first_number") + 1).alias("missing_numbers")
    return gaps.where("last_number >= first_number").select("repo_full_name", "first_number", "last_number", missing, "with_events")


def inherited_commits(commits: DataFrame, repositories: DataFrame) -> DataFrame:
    """Commits that repositories share with the one among them that was created first, their origin.

    Names match in any letter case.  Repositories that no export describes
    come last, and equal ages go by name.
    """
    name = F.lower("repo_full_name").alias("repo_full_name")
    held = checkpointed(commits.where(F.col("sha").isNotNull()).select(name, "sha").distinct())
    created = repositories.groupBy(F.lower("full_name").alias("repo_full_name")).agg(F.min("created_at").alias("created_at"))
    ages = held.groupBy("repo_full_name").agg(F.count(F.lit(1)).alias("commits")).join(created, "repo_full_name", "left")
    ages = checkpointed(ages)
    several = held.join(held.groupBy("sha").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("sha"), "sha", "left_semi")
    dated = checkpointed(several.join(ages.select("repo_full_name", "created_at"), "repo_full_name"))
    oldest = F.min(F.struct(F.col("created_at").isNull().alias("unknown"), "created_at", "repo_full_name"))["repo_full_name"]
    origins = dated.groupBy("sha").agg(oldest.alias("origin_repo"))
    inherited = dated.join(origins, "sha").where("origin_repo != repo_full_name").groupBy("repo_full_name", "origin_repo").agg(F.count(F.lit(1)).alias("inherited_commits"))
    return inherited.join(ages.select("repo_full_name", "commits"), "repo_full_name").select(
        "repo_full_name", "origin_repo", "inherited_commits", "commits", (F.col("inherited_commits") / F.col("commits")).alias("inherited_share")
    )
