"""Silver layer: cleaned, typed projections of the raw exports.

Each function is a single projection and filter, so it fuses into the scan's
whole-stage-codegen span and Catalyst pushes the filter into Parquet.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse import DEFAULT_AS_OF
from repopulse.functions import as_date, hours_between, weekday_sunday0
from repopulse.operators.dedup import current_repositories

UNKNOWN = "Unknown"
NO_DESCRIPTION = "No description"


def stg_repositories(raw_repositories: DataFrame, as_of: date | str = DEFAULT_AS_OF, current: bool = True) -> DataFrame:
    """Current, unarchived repositories, renamed and typed.

    ``archived`` must be false (NULL is dropped too).  Missing description and
    language are filled; ``repo_age_days`` counts calendar days from the
    creation date to ``as_of``.  With ``current`` the exports are first reduced
    to each repository's row in its latest export file.
    """
    repos = current_repositories(raw_repositories) if current else raw_repositories
    return repos.where(F.col("archived") == F.lit(False)).select(
        F.col("full_name").alias("repo_id"),
        "owner_login",
        "license_name",
        "watchers_count",
        "default_branch",
        "has_wiki",
        "has_pages",
        "created_at",
        "updated_at",
        "pushed_at",
        F.col("stargazers_count").cast("int").alias("stargazers_count"),
        F.col("forks_count").cast("int").alias("forks_count"),
        F.col("open_issues_count").cast("int").alias("open_issues_count"),
        F.coalesce("description", F.lit(NO_DESCRIPTION)).alias("description"),
        F.coalesce("language", F.lit(UNKNOWN)).alias("language"),
        F.datediff(as_date(as_of), F.to_date("created_at")).cast("long").alias("repo_age_days"),
    )


def stg_commits(raw_commits: DataFrame) -> DataFrame:
    """Commits with a sha; author defaulted, weekday (Sunday 0) and hour added.

    Every raw row is kept, repeats included.  ``committer_login`` keeps its
    NULLs; the message is cut to its first 200 characters (code points).
    """
    return raw_commits.where(F.col("sha").isNotNull()).select(
        F.col("sha").alias("commit_sha"),
        F.col("repo_full_name").alias("repo_id"),
        "committer_login",
        F.coalesce("author_login", F.lit(UNKNOWN)).alias("author_login"),
        "author_date",
        "committer_date",
        weekday_sunday0(F.col("author_date")).alias("day_of_week"),
        F.hour("author_date").cast("long").alias("hour_of_day"),
        F.substring("message", 1, 200).alias("message"),
    )


def stg_pull_requests(raw_pull_requests: DataFrame) -> DataFrame:
    """Pull requests with a number; merged and draft flags and hours to close.

    Hours run from creation to ``merged_at`` when set, else to ``closed_at``,
    else NULL, counting hour boundaries crossed.
    """
    created, merged, closed = F.col("created_at"), F.col("merged_at"), F.col("closed_at")
    return raw_pull_requests.where(F.col("pr_number").isNotNull()).select(
        F.col("repo_full_name").alias("repo_id"),
        F.coalesce("user_login", F.lit(UNKNOWN)).alias("author_login"),
        F.col("pr_number").cast("int").alias("pr_number"),
        "created_at",
        "updated_at",
        "closed_at",
        "merged_at",
        merged.isNotNull().alias("is_merged"),
        F.coalesce("draft", F.lit(False)).alias("is_draft"),
        F.when(merged.isNotNull(), hours_between(created, merged))
        .when(closed.isNotNull(), hours_between(created, closed))
        .alias("time_to_close_hours"),
    )


def stg_issues(raw_issues: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Real issues (``is_pull_request`` false, NULL dropped) with a number, typed.

    Adds hours from creation to closing; title, state and labels are dropped
    (``keep`` names raw columns to carry along after the standard ones).
    """
    kept = raw_issues.where((F.col("is_pull_request") == F.lit(False)) & F.col("issue_number").isNotNull())
    return kept.select(
        F.col("repo_full_name").alias("repo_id"),
        F.col("issue_number").cast("int").alias("issue_number"),
        F.col("comments").cast("int").alias("comments"),
        "created_at",
        "updated_at",
        "closed_at",
        "is_pull_request",
        hours_between(F.col("created_at"), F.col("closed_at")).alias("time_to_close_hours"),
        *(keep or []),
    )
