"""The contributor dimension, kept up to date from new exports alone.

Distinct repositories per login cannot be added up, but the pairs of login and
repository can: the first activity of a pair is the earliest of all exports and
its activities are their sum.  A table of pairs in key buckets therefore takes
each export once, late ones included, and the dimension is a count over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import marts
from repopulse.plans.maintenance import FIRST_RUN_THROUGH, exported_through
from repopulse.sources.ledger import LOADED_IN, LedgerTable, TableExports
from repopulse.sources.raw import RawTables
from repopulse.sources.workspace import new_run_dir

_PAIR = ["contributor_id", "repo_id"]


class ContributorExports(TableExports):
    """Exported activities, read as pairs of contributor and repository per file."""

    def read(self, names: list[str]) -> DataFrame:
        return marts.contributor_repos(super().read(names), ["export_file"])


def activities(commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Who did something where and when, with the export that says so."""
    place = F.col("repo_full_name").alias("repo_id")
    authored = commits.where("sha IS NOT NULL").select(F.col("author_login").alias("login"), place, F.col("author_date").alias("at"), "export_file")
    opened = pull_requests.where("pr_number IS NOT NULL").select(F.col("user_login").alias("login"), place, F.col("created_at").alias("at"), "export_file")
    return authored.union(opened)


def _add_up(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Pairs with what new exports add to them, and the last export and run that did."""
    rows = incoming if current is None else current.unionByName(incoming)
    return rows.groupBy(*_PAIR).agg(
        F.min("first_at").alias("first_at"), F.sum("activities").alias("activities"), F.max("export_file").alias("export_file"), F.max(LOADED_IN).alias(LOADED_IN)
    )


def contributor_table(spark: SparkSession, folder: str) -> LedgerTable:
    """The table of pairs under ``folder``."""
    return LedgerTable(spark, f"{folder.rstrip('/')}/contributor_repos", _PAIR, merge=_add_up)


def dim_contributor_incremental(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The contributor dimension after two runs, of which the second reads only the exports that came after the first.

    ``folder`` names the table to go on with; without it a new one is built.
    """
    raw = RawTables(spark, data_dir)
    table = contributor_table(spark, folder or new_run_dir(spark, "dim_contributor_incremental"))
    done = activities(raw.commits, raw.pull_requests)
    for exports in (exported_through(done, FIRST_RUN_THROUGH), done):
        table.load(ContributorExports(exports))
    return marts.contributors(table.table.read())
