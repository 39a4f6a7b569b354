"""Predictive jobs: activity clusters, merge prediction, close-time regression, commit forecasts.

Features are built with DataFrame aggregations (history features with the
segmented running sums of :mod:`repopulse.operators.ranking`, so no window
holds a whole prolific author or repository), and models are Spark ML
estimators that train with distributed passes over the data.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import as_date, hours_between, normalise_label
from repopulse.operators.ranking import running_sum

# ---------------------------------------------------------------- clusters

PROFILE_FEATURES = [
    "active_days", "commits_per_day", "committers_per_day", "prs_opened", "merge_ratio",
    "issues_opened", "resolution_ratio", "pr_close_hours", "issue_close_hours",
]


def activity_profiles(fact: DataFrame) -> DataFrame:
    """Per repository: lifetime activity rates from the daily fact (close times 0 when unknown)."""
    p = fact.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.avg("commits_count").alias("commits_per_day"),
        F.avg("unique_committers").alias("committers_per_day"),
        F.sum("prs_opened").alias("prs_opened"),
        F.sum("prs_merged").alias("_merged"),
        F.sum("issues_opened").alias("issues_opened"),
        F.sum("issues_closed").alias("_closed"),
        F.avg("avg_pr_close_hours").alias("pr_close_hours"),
        F.avg("avg_issue_close_hours").alias("issue_close_hours"),
    )
    return p.select(
        "repo_id", F.col("active_days").cast("double"), "commits_per_day", "committers_per_day",
        F.col("prs_opened").cast("double"),
        F.when(F.col("prs_opened") > 0, F.col("_merged") / F.col("prs_opened")).otherwise(0.0).alias("merge_ratio"),
        F.col("issues_opened").cast("double"),
        F.when(F.col("issues_opened") > 0, F.col("_closed") / F.col("issues_opened")).otherwise(0.0).alias("resolution_ratio"),
        F.coalesce("pr_close_hours", F.lit(0.0)).alias("pr_close_hours"),
        F.coalesce("issue_close_hours", F.lit(0.0)).alias("issue_close_hours"),
    )


def cluster_repositories(profiles: DataFrame, k: int = 4, seed: int = 7) -> tuple[DataFrame, PipelineModel]:
    """K-means clusters of repositories on log-scaled, standardised activity profiles.

    Returns the profiles with ``cluster`` and ``distance`` (to the cluster
    centre in the scaled space) and the fitted pipeline.
    """
    logged = profiles.select("repo_id", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in PROFILE_FEATURES])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(logged)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(logged)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    dist = F.sqrt(F.aggregate(
        F.zip_with(vector_to_array("_x"), F.element_at(centre_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, v: acc + v,
    ))
    out = scored.select("repo_id", F.col("cluster").cast("int"), dist.alias("distance")).join(profiles, "repo_id")
    return out, model


# ---------------------------------------------------------------- merge prediction

MERGE_FEATURES = [
    "is_draft", "author_prior_prs", "author_prior_merged", "repo_prior_prs", "repo_prior_merged",
    "author_repo_prior_commits", "log_stars",
]


def _prior_counts(prs: DataFrame, group: str, prefix: str) -> DataFrame:
    """For each pull request: earlier pull requests of the same ``group`` and how many merged before it opened."""
    opens = prs.select(group, "repo_full_name", "pr_number", F.col("created_at").alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("o"), F.lit(0).alias("m"))
    merges = prs.where(F.col("merged_at").isNotNull()).select(
        group, F.lit(None).cast("string").alias("repo_full_name"), F.lit(None).cast("long").alias("pr_number"),
        F.col("merged_at").alias("t"), F.lit(0).alias("kind"), F.lit(0).alias("o"), F.lit(1).alias("m"),
    )
    events = opens.unionByName(merges)
    order = [F.col("t"), F.col("kind"), F.col("repo_full_name"), F.col("pr_number")]
    summed = running_sum(running_sum(events, order, [group], "o", "_opened"), order, [group], "m", "_merged").where(F.col("kind") == 1)
    return summed.select(
        "repo_full_name", "pr_number",
        (F.col("_opened") - 1).cast("double").alias(f"{prefix}_prior_prs"),
        F.col("_merged").cast("double").alias(f"{prefix}_prior_merged"),
    )


def merge_features(prs: DataFrame, commits: DataFrame, repos: DataFrame) -> DataFrame:
    """Features known when each pull request opened, plus ``label`` (merged) for closed ones.

    History counts use only earlier events: pull requests opened and merged
    before this one opened (by author and by repository) and the author's
    commits to the repository before it opened.  A pull request of an unknown
    account has no author history.
    """
    known = prs.where(F.col("user_login").isNotNull())
    by_author = _prior_counts(known.withColumnRenamed("user_login", "_g"), "_g", "author")
    by_repo = _prior_counts(prs.withColumn("_g", F.col("repo_full_name")), "_g", "repo")
    commit_events = commits.where(F.col("author_login").isNotNull()).select(
        F.concat_ws("\u0000", "repo_full_name", "author_login").alias("_g"), F.col("author_date").alias("t"),
        F.lit(0).alias("kind"), F.lit(None).cast("long").alias("pr_number"), F.lit(1).alias("w"),
    )
    pr_events = known.select(
        F.concat_ws("\u0000", "repo_full_name", "user_login").alias("_g"), F.col("created_at").alias("t"),
        F.lit(1).alias("kind"), "pr_number", F.lit(0).alias("w"),
    )
    seen = running_sum(commit_events.unionByName(pr_events), [F.col("t"), F.col("kind"), F.col("pr_number")], ["_g"], "w", "_c")
    prior_commits = seen.where(F.col("kind") == 1).select(
        F.split("_g", "\u0000", 2)[0].alias("repo_full_name"), "pr_number", F.col("_c").cast("double").alias("author_repo_prior_commits")
    )
    stars = repos.select(F.col("full_name").alias("repo_full_name"), F.log1p(F.coalesce("stargazers_count", F.lit(0))).alias("log_stars"))
    return (
        prs.select("repo_full_name", "pr_number", "created_at", "closed_at", "merged_at", F.coalesce("draft", F.lit(False)).cast("double").alias("is_draft"))
        .join(by_author, ["repo_full_name", "pr_number"], "left")
        .join(by_repo, ["repo_full_name", "pr_number"])
        .join(prior_commits, ["repo_full_name", "pr_number"], "left")
        .join(stars, "repo_full_name", "left")
        .fillna(0.0, ["author_prior_prs", "author_prior_merged", "author_repo_prior_commits", "log_stars"])
        .withColumn("label", F.when(F.col("closed_at").isNotNull(), F.col("merged_at").isNotNull().cast("double")))
    )


def train_merge_classifier(features: DataFrame, split_at: date) -> tuple[PipelineModel, float]:
    """Logistic regression trained on pull requests closed and opened before ``split_at``.

    Returns the model and its area under the ROC curve on the closed pull
    requests opened from ``split_at`` on (a time-based hold-out).
    """
    labelled = features.where(F.col("label").isNotNull())
    cut = F.lit(split_at).cast("timestamp_ntz")
    train = labelled.where(F.col("created_at") < cut)
    held = labelled.where(F.col("created_at") >= cut)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=MERGE_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(held))
    return model, auc


def score_open_prs(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Merge probability of every pull request that is still open."""
    open_prs = features.where(F.col("closed_at").isNull())
    return model.transform(open_prs).select(
        "repo_full_name", "pr_number", vector_to_array("probability")[1].alias("merge_probability")
    )


# ---------------------------------------------------------------- close-time regression

ISSUE_FEATURES = ["comments", "label_count", "repo_open_issues", "repo_commits_30d", "labels_hashed"]


def issue_features(issues: DataFrame, repos: DataFrame, fact: DataFrame, as_of: date) -> DataFrame:
    """Per issue: comments, labels (hashed), repository backlog and recent commits; ``target`` = log1p hours for closed ones."""
    labels = F.array_distinct(F.filter(F.transform("labels", normalise_label), lambda x: x.isNotNull()))
    recent = fact.where(F.col("activity_date") >= F.date_sub(as_date(as_of), 30)).groupBy(F.col("repo_id").alias("repo_full_name")).agg(
        F.sum("commits_count").cast("double").alias("repo_commits_30d")
    )
    backlog = repos.select(F.col("full_name").alias("repo_full_name"), F.coalesce("open_issues_count", F.lit(0)).cast("double").alias("repo_open_issues"))
    hours = hours_between(F.col("created_at"), F.col("closed_at"))
    return (
        issues.select(
            "repo_full_name", "issue_number", "closed_at",
            F.coalesce("comments", F.lit(0)).cast("double").alias("comments"),
            labels.alias("norm_labels"), F.size(labels).cast("double").alias("label_count"),
            F.when(F.col("closed_at").isNotNull(), F.log1p(F.greatest(hours, F.lit(0)).cast("double"))).alias("target"),
        )
        .join(backlog, "repo_full_name", "left")
        .join(recent, "repo_full_name", "left")
        .fillna(0.0, ["repo_open_issues", "repo_commits_30d"])
    )


def train_close_time_regressor(features: DataFrame, seed: int = 11) -> tuple[PipelineModel, dict]:
    """Linear regression of log1p close hours; returns the model and hold-out errors (in hours).

    ``mae`` is the model's mean absolute error on a random 20% hold-out,
    ``baseline_mae`` that of predicting the training median for everyone.
    """
    closed = features.where(F.col("target").isNotNull())
    train, held = closed.randomSplit([0.8, 0.2], seed=seed)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="norm_labels", outputCol="labels_hashed", numFeatures=64),
        VectorAssembler(inputCols=ISSUE_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="target", regParam=0.05, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    median = train.select(F.percentile_approx("target", 0.5)).first()[0]
    errs = model.transform(held).select(
        F.avg(F.abs(F.expm1("prediction") - F.expm1("target"))).alias("mae"),
        F.avg(F.abs(F.expm1(F.lit(float(median))) - F.expm1("target"))).alias("baseline_mae"),
    ).first()
    return model, {"mae": errs["mae"], "baseline_mae": errs["baseline_mae"]}


def predict_open_issue_hours(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Expected hours to close for every open issue."""
    return model.transform(features.where(F.col("closed_at").isNull())).select(
        "repo_full_name", "issue_number", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_close_hours")
    )


# ---------------------------------------------------------------- forecasts


def forecast_daily_commits(commits: DataFrame, as_of: date, horizon: int = 14, weeks: int = 8) -> DataFrame:
    """Daily commits per repository for the ``horizon`` days after ``as_of``.

    Seasonal-naive by weekday: each future day gets the repository's mean
    commits on that weekday over the ``weeks`` weeks ending at ``as_of``
    (days without commits count as 0).  Repositories with no commit in that
    window are not forecast.
    """
    end = as_date(as_of)
    start = F.date_sub(end, 7 * weeks - 1)
    daily = commits.select("repo_full_name", F.to_date("author_date").alias("d")).where(
        (F.col("d") >= start) & (F.col("d") <= end)
    ).groupBy("repo_full_name", "d").agg(F.count(F.lit(1)).alias("n"))
    by_weekday = daily.groupBy("repo_full_name", F.dayofweek("d").alias("wd")).agg((F.sum("n") / F.lit(float(weeks))).alias("predicted_commits"))
    active = daily.select("repo_full_name").distinct()
    future = active.select("repo_full_name", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias("forecast_date"))
    return future.join(by_weekday, (future["repo_full_name"] == by_weekday["repo_full_name"]) & (F.dayofweek(future["forecast_date"]) == by_weekday["wd"]), "left").select(
        future["repo_full_name"], "forecast_date", F.coalesce("predicted_commits", F.lit(0.0)).alias("predicted_commits")
    )


def forecast_error(forecast: DataFrame, commits: DataFrame) -> dict:
    """Errors of a forecast against the commits that happened, next to those of a zero forecast.

    ``rmse`` is the daily root-mean-square error (the measure a mean forecast
    minimises); ``total_mae`` the mean absolute error of each repository's
    total over the horizon.
    """
    actual = commits.groupBy("repo_full_name", F.to_date("author_date").alias("forecast_date")).agg(F.count(F.lit(1)).alias("actual"))
    joined = forecast.join(actual, ["repo_full_name", "forecast_date"], "left").fillna(0, ["actual"])
    daily = joined.agg(
        F.sqrt(F.avg((F.col("predicted_commits") - F.col("actual")) ** 2)).alias("rmse"),
        F.sqrt(F.avg(F.col("actual") ** 2)).alias("zero_rmse"),
    )
    totals = joined.groupBy("repo_full_name").agg(F.sum("predicted_commits").alias("p"), F.sum("actual").alias("a")).agg(
        F.avg(F.abs(F.col("p") - F.col("a"))).alias("total_mae"), F.avg(F.col("a")).alias("zero_total_mae")
    )
    return {**daily.first().asDict(), **totals.first().asDict()}


