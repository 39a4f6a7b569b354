"""Loads, incremental maintenance and repository history."""

import datetime as dt

import pytest
from repopulse.plans import maintenance
from repopulse.sources.raw import RAW_SCHEMAS
from repopulse.sources.tables import VersionedTable
from repopulse.sources.workspace import new_run_dir

JOBS = [
    "load_replace_repositories", "load_append_new_commits", "load_append_new_pull_requests", "load_append_new_issues",
    "load_upsert_issues", "stg_commits_incremental", "stg_issues_incremental_merge", "repository_snapshot",
    "repository_change_log", "commits_by_language_as_of",
]


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def _repos(spark, rows):
    schema = RAW_SCHEMAS["raw_repositories"]
    full = [dict(dict.fromkeys(schema.fieldNames()), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in full], schema)


def test_versioned_table_rerun_is_idempotent(spark):
    table = VersionedTable(spark, new_run_dir(spark, "test_versions") + "/t")
    df = spark.createDataFrame([(1,), (2,)], "k long")
    assert table.commit(df, "replace", "r1").row_count == 2
    assert table.commit(df, "append", "r2").row_count == 4
    assert table.commit(df, "append", "r2").row_count == 4
    assert table.read().count() == 4
    with pytest.raises(ValueError):
        table.commit(df, "merge", "r3")
