"""Silver and gold tables as the jobs share them.

:class:`Layers` builds each cleaned table and mart once per job from the raw
exports in a folder, so a job that needs several of them reads every raw
table once and Spark can reuse the shared exchanges.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from repopulse import DEFAULT_AS_OF
from repopulse.operators import dedup, marts, scoring, staging
from repopulse.sources.raw import RawTables


class Layers:
    """Lazy silver and gold DataFrames over one folder of raw exports."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)
        self.as_of = as_of

    @cached_property
    def current_repositories(self) -> DataFrame:
        return dedup.current_repositories(self.raw.repositories)

    @cached_property
    def commits(self) -> DataFrame:
        """Distinct commits: one per (repo_full_name, sha) from its earliest export."""
        return dedup.distinct_commits(self.raw.commits)

    @cached_property
    def commit_events(self) -> DataFrame:
        """Distinct commits without their message, for reports that never read it.

        The message is the last tie-break of the row choice, so every other
        column equals that of :attr:`commits`, and the scan skips the largest
        column.
        """
        return dedup.distinct_commits(self.raw.commits.drop("message"))

    @cached_property
    def pull_requests(self) -> DataFrame:
        """Latest state of each pull request."""
        return dedup.current_pull_requests(self.raw.pull_requests)

    @cached_property
    def issues(self) -> DataFrame:
        """Latest state of each real issue."""
        return dedup.current_issues(self.raw.issues)

    @cached_property
    def stg_repositories(self) -> DataFrame:
        return staging.stg_repositories(self.raw.repositories, self.as_of)

    @cached_property
    def stg_commits(self) -> DataFrame:
        return staging.stg_commits(self.raw.commits)

    @cached_property
    def stg_pull_requests(self) -> DataFrame:
        return staging.stg_pull_requests(self.raw.pull_requests)

    @cached_property
    def stg_issues(self) -> DataFrame:
        return staging.stg_issues(self.raw.issues)

    @cached_property
    def dim_repository(self) -> DataFrame:
        return marts.dim_repository(self.stg_repositories)

    @cached_property
    def fact_repo_activity(self) -> DataFrame:
        return marts.fact_repo_activity(self.stg_commits, self.stg_pull_requests, self.stg_issues)

    @cached_property
    def scoring_repositories(self) -> DataFrame:
        return scoring.scoring_repositories(self.dim_repository, self.fact_repo_activity, self.as_of)
