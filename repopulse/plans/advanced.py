"""Approximate and graph jobs over the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import approx, graph, scoring
from repopulse.plans.silver import Layers
from repopulse.sources.workspace import checkpointed


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct commit authors per repository."""
    return approx.approx_distinct_authors(Layers(spark, data_dir).raw.commits)


def approx_close_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile close hours per repository."""
    return approx.approx_close_time_quantiles(Layers(spark, data_dir).pull_requests)


def approx_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with at least about 1% of all authored commits."""
    return approx.heavy_hitter_authors(Layers(spark, data_dir).commit_events)


def approx_scoring_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository scores from sampled decile boundaries instead of a global sort."""
    layers = Layers(spark, data_dir)
    base = checkpointed(scoring.base_metrics(layers.dim_repository, scoring.recent_activity(layers.fact_repo_activity, layers.as_of)))
    ranked = scoring.weighted_score(scoring.sub_scores(approx.approx_decile_ranks(base)))
    return ranked.select("repo_id", "rank_commits", "rank_prs", "rank_contributors", "rank_reaction_time", "score_global")


def contributor_repo_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories grouped into components linked by shared commit authors."""
    return graph.repo_components(graph.author_repo_edges(Layers(spark, data_dir).raw.commits))


def contributor_repo_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of authors and repositories."""
    return graph.weighted_pagerank(Layers(spark, data_dir).commit_events)
