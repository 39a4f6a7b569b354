"""Published tables of the batch pipeline, one job per table.

Every job reads the raw exports from ``data_dir`` and returns its result as a
DataFrame; jobs that publish a table write it under the workspace (see
:mod:`repopulse.sources.workspace`) and return it read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import checks, dedup, marts, scoring
from repopulse.plans.silver import Layers
from repopulse.sources.raw import RAW_TABLES
from repopulse.sources.workspace import new_run_dir, open_folders, publish


def stg_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, unarchived repositories, cleaned and typed."""
    return Layers(spark, data_dir).stg_repositories


def stg_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits with a sha, cleaned, every export row kept."""
    return Layers(spark, data_dir).stg_commits


def stg_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests with a number, flagged and with hours to close."""
    return Layers(spark, data_dir).stg_pull_requests


def stg_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real issues with a number, typed, with hours to close."""
    return Layers(spark, data_dir).stg_issues


def dim_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repository dimension, written as a table."""
    return publish(Layers(spark, data_dir).dim_repository, "dim_repository")


def dim_contributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contributor dimension, written as a table."""
    layers = Layers(spark, data_dir)
    return publish(marts.dim_contributor(layers.stg_commits, layers.stg_pull_requests), "dim_contributor")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar of the five years up to the last day with activity, written as a table."""
    raw = Layers(spark, data_dir).raw
    return publish(marts.dim_date(marts.activity_calendar(raw.commits, raw.pull_requests, raw.issues)), "dim_date")


def fact_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily activity fact, written as a table."""
    return publish(Layers(spark, data_dir).fact_repo_activity, "fact_repo_activity")


def scoring_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and ranks of the active current repositories, written as a table."""
    return publish(Layers(spark, data_dir).scoring_repositories, "scoring_repositories")


def current_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per repository, written as a table."""
    return publish(Layers(spark, data_dir).current_repositories, "current_repositories")


def current_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of each pull request, written as a table."""
    return publish(Layers(spark, data_dir).pull_requests, "current_pull_requests")


def distinct_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per commit, from its earliest export, written as a table."""
    return publish(dedup.distinct_commits(Layers(spark, data_dir).raw.commits), "distinct_commits")


# ---------------------------------------------------------------- checks


def _raw_tables(layers: Layers) -> dict[str, DataFrame]:
    return {name: layers.raw.table(name) for name in RAW_TABLES}


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys of the raw exports found on more than one row."""
    return checks.duplicate_keys(_raw_tables(Layers(spark, data_dir)))


def check_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a NULL key column, per table and export file."""
    return checks.missing_keys(_raw_tables(Layers(spark, data_dir)))


def check_weekday_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit weekday values outside 0..6 in the commit staging table."""
    return checks.check_accepted_values(Layers(spark, data_dir).stg_commits, "day_of_week", list(range(7)))


def check_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests and issues closed at or before creation."""
    layers = Layers(spark, data_dir)
    return checks.check_chronology(layers.stg_pull_requests, layers.stg_issues)


def _scores(layers: Layers) -> DataFrame:
    # Materialised once: every check reads the same scored table.
    return publish(layers.scoring_repositories, "scoring_repositories")


def check_merge_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored repositories with more merged than opened pull requests."""
    return checks.check_merge_rate(Layers(spark, data_dir).scoring_repositories)


def check_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-one repositories scored below the maximum."""
    return checks.check_ranking(_scores(Layers(spark, data_dir)))


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known active repositories without a score, once per fact row."""
    layers = Layers(spark, data_dir)
    return checks.check_completeness(layers.dim_repository, layers.fact_repo_activity, layers.scoring_repositories)


def check_score_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored repositories missing from the repository dimension."""
    layers = Layers(spark, data_dir)
    return checks.check_relationships(layers.scoring_repositories, "repo_id", layers.dim_repository, "repo_id").select("repo_id")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 declared checks over bronze, silver and gold, one failure count each.

    The repository dimension, the daily fact and the scores are written once
    and read back by every check that needs them.
    """
    layers = Layers(spark, data_dir)
    dim = publish(layers.dim_repository, "quality_report", "dim_repository")
    fact = publish(layers.fact_repo_activity, "quality_report", "fact_repo_activity")
    scores = publish(scoring.scoring_repositories(dim, fact, layers.as_of), "quality_report", "scoring_repositories")
    tables = {
        **_raw_tables(layers),
        "stg_repositories": layers.stg_repositories,
        "stg_commits": layers.stg_commits,
        "stg_pull_requests": layers.stg_pull_requests,
        "stg_issues": layers.stg_issues,
        "dim_repository": dim,
        "scoring_repositories": scores,
    }
    return checks.quality_report(tables, fact)


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw row; write clean and set-aside rows; count set-aside rows by reason."""
    layers = Layers(spark, data_dir)
    run = new_run_dir(spark, "quarantine_raw_rows")
    repos = layers.raw.repositories
    counts = []
    for name in RAW_TABLES:
        # One pass per table writes both outcomes: status=clean and status=quarantined.
        flagged = checks.quarantine_reasons(name, layers.raw.table(name), repos)
        status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
        with open_folders(spark, 2):
            flagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{run}/{name}")
        stored = flagged.schema.add("status", "string")
        set_aside = spark.read.schema(stored).parquet(f"{run}/{name}").where(F.col("status") == "quarantined")
        counts.append(checks.quarantine_counts(set_aside, name))
    return reduce(DataFrame.unionByName, counts)


def daily_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and distinct committers per repository and committer date."""
    return marts.daily_commits(Layers(spark, data_dir).stg_commits)


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository in the daily fact: 30-day sums and mean close time, and lifetime totals."""
    layers = Layers(spark, data_dir)
    return scoring.recent_activity(layers.fact_repo_activity, layers.as_of)


def daily_prs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests opened per repository and creation date, those ever merged, and mean hours to close."""
    return marts.daily_prs(Layers(spark, data_dir).stg_pull_requests)


def daily_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues opened and closed per repository and day, with the mean hours to close of those opened."""
    stg = Layers(spark, data_dir).stg_issues
    return marts.daily_issues(marts.daily_issues_opened(stg), marts.daily_issues_closed(stg))


def activity_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repository-and-day pairs with any commit, pull request or issue activity."""
    layers = Layers(spark, data_dir)
    stg = layers.stg_issues
    return marts.activity_dates(
        marts.daily_commits(layers.stg_commits), marts.daily_prs(layers.stg_pull_requests),
        marts.daily_issues_opened(stg), marts.daily_issues_closed(stg),
    )
