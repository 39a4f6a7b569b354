"""Loads, incremental silver maintenance and repository history as jobs.

The two-run jobs replay the exports as the weekly loader sees them: run 1 has
the files taken on or before :data:`FIRST_RUN_THROUGH`, run 2 the later ones
(or all files, when the loader rereads everything).  Each run commits a
version of a :class:`~repopulse.sources.tables.VersionedTable` under a fixed
run id.  The jobs that keep a table take the ``folder`` that holds it: called
again with the same folder after a stop, they skip the runs already committed
and never apply one twice.  Without it they start a new table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import export_date
from repopulse.operators import history, staging
from repopulse.plans.silver import Layers
from repopulse.sources import loads
from repopulse.sources.raw import RAW_KEYS
from repopulse.sources.tables import VersionedTable
from repopulse.sources.workspace import new_run_dir, publish

FIRST_RUN_THROUGH = date(2023, 10, 30)


def exported_through(df: DataFrame, last: date) -> DataFrame:
    """Rows of export files taken on or before ``last``."""
    return df.where(export_date(F.col("export_file")) <= F.lit(last))


def exported_after(df: DataFrame, last: date) -> DataFrame:
    """Rows of export files taken after ``last``."""
    return df.where(export_date(F.col("export_file")) > F.lit(last))


def _table(spark: SparkSession, job: str, name: str, folder: str | None = None) -> VersionedTable:
    return VersionedTable(spark, f"{folder or new_run_dir(spark, job)}/{name}")


# ---------------------------------------------------------------- bronze loads


def load_replace_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace loads: the table holds exactly the rows of the latest file set."""
    raw = Layers(spark, data_dir).raw.repositories
    table = _table(spark, "load_replace_repositories", "raw_repositories")
    loads.load_replace(table, exported_through(raw, FIRST_RUN_THROUGH), run_id="run-1")
    loads.load_replace(table, exported_after(raw, FIRST_RUN_THROUGH), run_id="run-2")
    return table.read()


def _append_new(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    raw = Layers(spark, data_dir).raw.table(name)
    table = _table(spark, f"load_append_new_{name}", name)
    keys = RAW_KEYS[name]
    loads.load_append_new(table, exported_through(raw, FIRST_RUN_THROUGH), keys, run_id="run-1")
    loads.load_append_new(table, raw, keys, run_id="run-2")
    return table.read()


def load_append_new_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-new load of commits keyed by sha, replayed over two runs."""
    return _append_new(spark, data_dir, "raw_commits")


def load_append_new_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-new load of pull requests keyed by (repository, number), over two runs."""
    return _append_new(spark, data_dir, "raw_pull_requests")


def load_append_new_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-new load of issues keyed by (repository, number), over two runs."""
    return _append_new(spark, data_dir, "raw_issues")


def load_upsert_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert of the later issue files into a table holding the earlier ones."""
    raw = Layers(spark, data_dir).raw.issues
    table = _table(spark, "load_upsert_issues", "raw_issues")
    keys = RAW_KEYS["raw_issues"]
    loads.load_replace(table, exported_through(raw, FIRST_RUN_THROUGH), run_id="run-1")
    loads.load_upsert(table, exported_after(raw, FIRST_RUN_THROUGH), keys, run_id="run-2")
    return table.read()


# ---------------------------------------------------------------- silver maintenance


def stg_commits_incremental(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Commit staging kept by appending only commits newer than its latest author date."""
    raw = Layers(spark, data_dir).raw.commits
    table = _table(spark, "stg_commits_incremental", "stg_commits", folder)
    table.commit(staging.stg_commits(exported_through(raw, FIRST_RUN_THROUGH)), "replace", "run-1")
    fresh = history.incremental_append(table.read(), staging.stg_commits(raw), "author_date")
    table.commit(fresh, "append", "run-2")
    return table.read()


def stg_issues_incremental_merge(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Issue staging kept by merging rows updated after its latest update time."""
    raw = Layers(spark, data_dir).raw.issues
    table = _table(spark, "stg_issues_incremental_merge", "stg_issues", folder)
    table.commit(staging.stg_issues(exported_through(raw, FIRST_RUN_THROUGH)), "replace", "run-1")
    # Keep the export file and label text next to each cleaned row to break ties on updated_at.
    tagged = raw.withColumn("_labels", F.array_join("labels", "\u001f"))
    source = staging.stg_issues(tagged, keep=["export_file", "_labels"])
    nxt = history.incremental_merge(table.read(), source, ["repo_id", "issue_number"], "updated_at", ["export_file", "_labels"])
    table.commit(nxt, "replace", "run-2")
    return table.read()


# ---------------------------------------------------------------- repository history


def repository_snapshot(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Type-2 history of repositories, brought up to the latest export."""
    return history.update_history(_table(spark, "repository_snapshot", "snap_repositories", folder), Layers(spark, data_dir).raw.repositories)


def repository_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes that changed in each repository version after the first."""
    raw = Layers(spark, data_dir).raw.repositories
    return history.change_log(history.snapshot_history(raw))


def commits_by_language_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly commits by the language their repository declared at commit time."""
    layers = Layers(spark, data_dir)
    snap = publish(history.snapshot_history(layers.raw.repositories), "commits_by_language_as_of", "snap_repositories")
    tagged = history.language_at_commit(layers.commit_events, snap)
    return tagged.groupBy("language", F.trunc("author_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("commits"))
