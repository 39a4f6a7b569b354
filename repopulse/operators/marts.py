"""Gold layer: dimensions and the daily activity fact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import DEFAULT_AS_OF
from repopulse.functions import as_date, date_id, hours_between
from repopulse.operators.staging import UNKNOWN


def dim_repository(stg_repos: DataFrame) -> DataFrame:
    """Fourteen descriptive columns per current, unarchived repository.

    ``repo_name`` is a copy of the whole ``repo_id`` (owner included).
    """
    return stg_repos.select(
        "repo_id",
        F.col("repo_id").alias("repo_name"),
        "owner_login",
        "description",
        "language",
        "license_name",
        F.col("stargazers_count").alias("stars_count"),
        "forks_count",
        "watchers_count",
        "created_at",
        "repo_age_days",
        "default_branch",
        "has_wiki",
        "has_pages",
    )


def contributor_repos(activities: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Number and first time of the activities of each login in each repository (and by ``extra`` columns).

    ``activities`` has ``login``, ``repo_id`` and ``at``; the placeholder login
    ``Unknown`` is left out.
    """
    known = activities.where(F.col("login") != UNKNOWN)
    return known.groupBy(F.col("login").alias("contributor_id"), "repo_id", *(extra or [])).agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("activities"))


def contributors(pairs: DataFrame) -> DataFrame:
    """One row per login from its :func:`contributor_repos`."""
    return pairs.groupBy("contributor_id").agg(
        F.min("first_at").alias("first_contribution_at"),
        F.count("repo_id").alias("repos_contributed_to"),
        F.sum("activities").alias("total_activities"),
    )


def dim_contributor(stg_commits: DataFrame, stg_prs: DataFrame) -> DataFrame:
    """One row per login: first activity, distinct repositories, activity count.

    Activities are commits (at ``author_date``) and pull requests (at
    ``created_at``); issues do not count.  Repeated rows count as separate
    activities.
    """
    commits = stg_commits.select(F.col("author_login").alias("login"), "repo_id", F.col("author_date").alias("at"))
    opened = stg_prs.select(F.col("author_login").alias("login"), "repo_id", F.col("created_at").alias("at"))
    return contributors(contributor_repos(commits.unionByName(opened)))


def date_spine(spark: SparkSession, as_of: date | str = DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    """One row per day from ``years`` years before ``as_of`` to ``as_of``, both included."""
    end = as_date(as_of)
    return spark.range(1).select(
        F.explode(F.sequence(F.add_months(end, -12 * years), end)).alias("full_date")
    )


def activity_calendar(commits: DataFrame, pull_requests: DataFrame, issues: DataFrame, years: int = 5) -> DataFrame:
    """One row per day of the ``years`` years that end on the last day with activity; none without activity.

    Takes raw exports; rows without their key, and issues not known to be
    real ones, are no activity.
    """
    real = issues.where("issue_number IS NOT NULL AND NOT is_pull_request")
    latest = (
        commits.where("sha IS NOT NULL").select(F.max("committer_date").alias("t"))
        .union(pull_requests.where("pr_number IS NOT NULL").select(F.max("created_at")))
        .union(real.select(F.greatest(F.max("created_at"), F.max("closed_at"))))
    )
    end = F.col("_end")
    return latest.agg(F.to_date(F.max("t")).alias("_end")).select(F.explode(F.sequence(F.add_months(end, -12 * years), end)).alias("full_date"))


def dim_date(spine: DataFrame, true_weekday: bool = False) -> DataFrame:
    """Calendar attributes per day, keyed by the YYYYMMDD ``date_id``.

    ``day_of_week`` holds the day of the month (the calendar's historical
    meaning of that column) unless ``true_weekday`` is set; ``is_weekend`` is
    right either way.
    """
    d = F.col("full_date")
    dow = (F.dayofweek(d) - 1) if true_weekday else F.dayofmonth(d)
    return spine.select(
        date_id(d).alias("date_id"),
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.weekofyear(d).cast("long").alias("week_of_year"),
        dow.cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.quarter(d).cast("long").alias("quarter"),
    )


def daily_commits(stg_commits: DataFrame) -> DataFrame:
    """Commits and distinct non-NULL committers per repository and committer date."""
    return (
        stg_commits.where(F.col("committer_date").isNotNull())
        .groupBy("repo_id", F.to_date("committer_date").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("commits_count"), F.count_distinct("committer_login").alias("unique_committers"))
    )


def daily_prs(stg_prs: DataFrame) -> DataFrame:
    """Pull requests opened per creation date, how many of them were ever merged,
    and their mean hours from creation to ``closed_at``."""
    closed_hours = F.when(F.col("closed_at").isNotNull(), hours_between(F.col("created_at"), F.col("closed_at")))
    return (
        stg_prs.where(F.col("created_at").isNotNull())
        .groupBy("repo_id", F.to_date("created_at").alias("activity_date"))
        .agg(
            F.count(F.lit(1)).alias("prs_opened"),
            F.count_if(F.col("is_merged")).alias("prs_merged"),
            F.avg(closed_hours).alias("avg_pr_close_hours"),
        )
    )


def daily_issues_opened(stg_iss: DataFrame) -> DataFrame:
    """Issues opened per creation date and their mean hours to close."""
    return (
        stg_iss.where(F.col("created_at").isNotNull())
        .groupBy("repo_id", F.to_date("created_at").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("issues_opened"), F.avg("time_to_close_hours").alias("avg_issue_close_hours"))
    )


def daily_issues_closed(stg_iss: DataFrame) -> DataFrame:
    """Issues closed per closing date."""
    return (
        stg_iss.where(F.col("closed_at").isNotNull())
        .groupBy("repo_id", F.to_date("closed_at").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("issues_closed"))
    )


def daily_issues(opened: DataFrame, closed: DataFrame) -> DataFrame:
    """Issues opened and closed per repository and day, aligned: missing counts are 0, a missing mean stays NULL."""
    keys = ["repo_id", "activity_date"]
    return opened.join(closed, keys, "full_outer").select(
        *keys,
        F.coalesce("issues_opened", F.lit(0)).alias("issues_opened"),
        F.coalesce("issues_closed", F.lit(0)).alias("issues_closed"),
        "avg_issue_close_hours",
    )


def activity_dates(*daily: DataFrame) -> DataFrame:
    """Distinct (repo_id, activity_date) pairs with any activity in the given daily tables."""
    keys = [d.select("repo_id", "activity_date") for d in daily]
    stacked = keys[0]
    for k in keys[1:]:
        stacked = stacked.unionByName(k)
    return stacked.distinct()


_FACT_COUNTS = ["commits_count", "unique_committers", "prs_opened", "prs_merged", "issues_opened", "issues_closed"]
_FACT_MEANS = ["avg_pr_close_hours", "avg_issue_close_hours"]


def fact_repo_activity(stg_commits: DataFrame, stg_prs: DataFrame, stg_iss: DataFrame) -> DataFrame:
    """Daily activity per repository, one row per (repo_id, activity_date) with any activity.

    The four daily aggregates are stacked and folded with one more group-by
    instead of a distinct key list and three outer joins: counts add up (0
    where a source has none) and each mean comes from the only source that
    has it (NULL otherwise).  Unknown and archived repositories stay.
    """
    parts = [daily_commits(stg_commits), daily_prs(stg_prs), daily_issues_opened(stg_iss), daily_issues_closed(stg_iss)]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.groupBy("repo_id", "activity_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _FACT_COUNTS],
        *[F.max(c).alias(c) for c in _FACT_MEANS],
    ).select(
        "repo_id",
        "activity_date",
        date_id(F.col("activity_date")).alias("date_id"),
        "commits_count",
        "unique_committers",
        "prs_opened",
        "prs_merged",
        "avg_pr_close_hours",
        "issues_opened",
        "issues_closed",
        "avg_issue_close_hours",
    )
