"""Refreshes and histories that go on after a stop end where one uninterrupted run does."""

import datetime as dt
import tempfile

import duckdb
from repopulse.plans import contributors, maintenance
from repopulse.sources.tables import VersionedTable


def _rows(df):
    return sorted(map(str, df.collect()))


def test_incremental_tables_skip_finished_runs(spark, small_dir):
    for job, name in ((maintenance.stg_commits_incremental, "stg_commits"), (maintenance.stg_issues_incremental_merge, "stg_issues")):
        folder = tempfile.mkdtemp(prefix="incremental-")
        first = _rows(job(spark, small_dir, folder))
        assert _rows(job(spark, small_dir, folder)) == first
        assert len(VersionedTable(spark, f"{folder}/{name}").versions()) == 2
