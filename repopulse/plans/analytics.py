"""Analytics jobs over the deduplicated exports, one function per report.

Dates follow the shipped exports: ``as_of`` is 2024-01-30, the 30-day window
starts on 2023-12-31 and the last quarter on 2023-11-01.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import DEFAULT_AS_OF
from repopulse.operators import activity, collection, commit_details, history, related, revisions, scoring
from repopulse.plans.silver import Layers
from repopulse.sources.workspace import publish

AS_OF = DEFAULT_AS_OF
RECENT_START = AS_OF - timedelta(days=30)
QUARTER_START = date(2023, 11, 1)
ACTIVITY_START = date(2023, 1, 30)
BACKFILL_DATES = activity.weekly_dates(date(2023, 11, 7), AS_OF)
HISTORY_DATES = activity.weekly_dates(date(2023, 1, 31), AS_OF)
RANK_BEFORE = date(2024, 1, 2)


def pr_close_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile hours to close pull requests, per repository."""
    return activity.pr_close_time_percentiles(Layers(spark, data_dir).pull_requests)


def pr_merge_rate_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: merged, closed unmerged and open pull requests, and the merge rate."""
    return activity.pr_merge_rate_by_author(Layers(spark, data_dir).pull_requests)


def pr_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests first exported open that later closed or merged, per repository."""
    return activity.pr_state_transitions(Layers(spark, data_dir).raw.pull_requests)


def pr_commit_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed pull request: its author's commits in the repository while it was open."""
    layers = Layers(spark, data_dir)
    return activity.pr_commit_window(layers.pull_requests, layers.commit_events)


def issue_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-issue backlog per repository for each day of the last quarter."""
    return activity.issue_backlog_daily(Layers(spark, data_dir).issues, QUARTER_START, AS_OF)


def issue_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues per normalised label and creation month, with those still open."""
    return activity.issue_label_counts(Layers(spark, data_dir).issues)


def rolling_7d_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per repository and active day, and over the seven days ending that day."""
    return activity.rolling_7d_commits(Layers(spark, data_dir).commit_events)


def commit_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository days with commits far above the trailing four-week level."""
    return activity.commit_spike_detection(Layers(spark, data_dir).commit_events, ACTIVITY_START, AS_OF)


def top_committers_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most active commit authors of each repository."""
    return activity.top_committers_per_repo(Layers(spark, data_dir).commit_events)


def repo_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest authors holding half of each repository's commits, and its top author."""
    return activity.repo_bus_factor(Layers(spark, data_dir).commit_events)


def first_time_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose first commit to a repository falls in the last 30 days."""
    return activity.first_time_contributors(Layers(spark, data_dir).commit_events, RECENT_START)


def bot_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each repository's commits authored by bot accounts."""
    return activity.bot_activity_share(Layers(spark, data_dir).commit_events)


def commit_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits by weekday and hour of authoring."""
    return activity.commit_hour_heatmap(Layers(spark, data_dir).commit_events)


def commit_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly commits by stated change type."""
    return activity.commit_type_breakdown(Layers(spark, data_dir).commits)


def late_commit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: commits older than everything loaded before, which a high-water mark skips."""
    layers = Layers(spark, data_dir)
    return activity.late_commit_report(layers.raw.commits, layers.commit_events)


def contributor_monthly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active contributors per month."""
    layers = Layers(spark, data_dir)
    return activity.contributor_monthly_active(layers.commit_events, layers.pull_requests)


def contributor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of commit authors by first-commit month."""
    return activity.contributor_retention_cohorts(Layers(spark, data_dir).commit_events)


def activity_rollup_language_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits by language and month with subtotals and a grand total."""
    layers = Layers(spark, data_dir)
    return activity.activity_rollup_language_month(layers.current_repositories, layers.commit_events)


def owner_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: repositories, archived ones, stars and recently active ones."""
    layers = Layers(spark, data_dir)
    return activity.owner_summary(layers.current_repositories, layers.commit_events, RECENT_START)


def stale_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unarchived repositories without a commit in the last 90 days."""
    layers = Layers(spark, data_dir)
    return activity.stale_repositories(layers.current_repositories, layers.commit_events, QUARTER_START)


def orphan_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows naming repositories absent from the repository exports."""
    raw = Layers(spark, data_dir).raw
    tables = {"raw_commits": raw.commits, "raw_pull_requests": raw.pull_requests, "raw_issues": raw.issues}
    return activity.orphan_activity(tables, raw.repositories)


def weekly_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly activity per repository from the daily fact."""
    return activity.weekly_activity_rollup(Layers(spark, data_dir).fact_repo_activity)


def language_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten scored repositories within each language."""
    return activity.language_leaderboard(Layers(spark, data_dir).scoring_repositories)


def score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and ranks recomputed weekly over the last quarter, each seeing only its past."""
    layers = Layers(spark, data_dir)
    scores = scoring.scores_over_time(layers.dim_repository, layers.fact_repo_activity, BACKFILL_DATES)
    return publish(scores.select("as_of", "repo_id", "score_global", "repo_rank"), "score_backfill")


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank change of each repository between the start of January 2024 and as_of."""
    layers = Layers(spark, data_dir)
    scores = scoring.scores_over_time(layers.dim_repository, layers.fact_repo_activity, [RANK_BEFORE, AS_OF])
    before = scores.where(F.col("as_of") == F.lit(RANK_BEFORE)).select("repo_id", F.col("repo_rank").alias("rank_before"))
    after = scores.where(F.col("as_of") == F.lit(AS_OF)).select("repo_id", F.col("repo_rank").alias("rank_after"))
    return before.join(after, "repo_id", "full_outer").withColumn("rank_change", F.col("rank_before") - F.col("rank_after"))


def repo_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and current runs of consecutive commit days per repository."""
    return activity.activity_streaks(Layers(spark, data_dir).commit_events, AS_OF)


def commit_message_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distribution of the lengths of commit messages' first lines."""
    return commit_details.message_lengths(Layers(spark, data_dir).raw.commits)


def code_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines changed per repository and month, and its share of all changes of the month."""
    layers = Layers(spark, data_dir)
    return commit_details.monthly_churn(layers.commit_events, layers.raw.table("raw_commit_stats"))


def commit_issue_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues and pull requests mentioned in commit messages, dead mentions included."""
    raw = Layers(spark, data_dir).raw
    return commit_details.issue_mentions(raw.commits, raw.pull_requests, raw.issues)


def pr_review_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting times for a first review, and merges without one, per repository."""
    layers = Layers(spark, data_dir)
    return activity.pr_review_latency(layers.pull_requests, layers.raw.table("raw_pull_request_events"))


def repository_star_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars and star gain of every repository at every export."""
    return history.star_history(Layers(spark, data_dir).raw.repositories)


def repo_weekly_scores_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank of every repository in each week of the year, each seeing only its past."""
    layers = Layers(spark, data_dir)
    scores = scoring.scores_over_time(layers.dim_repository, layers.fact_repo_activity, HISTORY_DATES)
    return publish(scores.select("as_of", "repo_id", "score_global", "repo_rank"), "repo_weekly_scores_history")


def score_option_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How ranks change with exact ties, and with unknown close times scored worst."""
    return scoring.compare_options(publish(Layers(spark, data_dir).scoring_repositories, "score_option_comparison", "scores"))


def score_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each repository's rank depends on the weights of the sub-scores."""
    return scoring.weight_sensitivity(publish(Layers(spark, data_dir).scoring_repositories, "score_weight_sensitivity", "scores"))


def missing_item_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue and pull-request numbers that no export listed, for the collector to fetch again."""
    raw = Layers(spark, data_dir).raw
    return collection.missing_item_ranges(raw.pull_requests, raw.issues, raw.table("raw_pull_request_events"))


def inherited_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that repositories, such as forks, carry from older ones."""
    raw = Layers(spark, data_dir).raw
    return collection.inherited_commits(raw.commits, raw.repositories)


def open_time_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pull requests and issues still open after so many days, per repository."""
    layers = Layers(spark, data_dir)
    return activity.open_time_survival(layers.pull_requests, layers.issues, AS_OF)


def activity_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the daily fact, with the exports between which it was known."""
    raw = Layers(spark, data_dir).raw
    return publish(revisions.activity_revisions(raw.commits, raw.pull_requests, raw.issues), "activity_revisions")


def related_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each repository, the ten others whose contributors overlap most with its own."""
    raw = Layers(spark, data_dir).raw
    return related.related_repositories(related.contributors(raw.commits, raw.pull_requests))
