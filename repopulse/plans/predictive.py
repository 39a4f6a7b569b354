"""Predictive jobs: clusters, merge probabilities, close-time estimates and commit forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import models
from repopulse.plans.silver import Layers
from repopulse.sources.workspace import checkpointed

#: Pull requests opened before this day train the merge model; later ones test it.
MERGE_SPLIT = date(2023, 12, 1)


def repo_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories clustered by their lifetime activity profile."""
    profiles = models.activity_profiles(Layers(spark, data_dir).fact_repo_activity)
    clustered, _ = models.cluster_repositories(profiles)
    return clustered


def pr_merge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge probability of each open pull request from history known when it opened."""
    layers = Layers(spark, data_dir)
    features = checkpointed(models.merge_features(layers.pull_requests, layers.commit_events, layers.current_repositories))
    model, _ = models.train_merge_classifier(features, MERGE_SPLIT)
    return models.score_open_prs(model, features)


def issue_close_time_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected hours to close for each open issue."""
    layers = Layers(spark, data_dir)
    features = checkpointed(models.issue_features(layers.issues, layers.current_repositories, layers.fact_repo_activity, layers.as_of))
    model, _ = models.train_close_time_regressor(features)
    return models.predict_open_issue_hours(model, features)


def daily_commit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily commits per active repository for the two weeks after as_of."""
    layers = Layers(spark, data_dir)
    return models.forecast_daily_commits(layers.commit_events, layers.as_of)
