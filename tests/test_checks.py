"""Quality checks equal their reference SQL, and each finds a planted violation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repopulse.operators import checks
from repopulse.plans import jobs
from tests.conftest import sf_dir

CHECKS = [
    "check_duplicate_keys", "check_missing_keys", "check_weekday_values", "check_chronology", "quarantine_raw_rows",
]


def test_checks_find_planted_violations(spark):
    scores = spark.createDataFrame(
        [("a/x", 3, 1, 16.6, 1), ("a/y", 1, 2, 8.3, 2), ("b/z", 1, 0, 8.3, 1)],
        "repo_id string, total_prs_lifetime_lifetime long, total_merged_lifetime long, score_global double, repo_rank long",
    )
    assert [r.repo_id for r in checks.check_merge_rate(scores).collect()] == ["a/y"]
    assert [r.repo_id for r in checks.check_ranking(scores).collect()] == ["b/z"]
    dim = spark.createDataFrame([("a/x",), ("a/y",)], "repo_id string")
    assert [r.repo_id for r in checks.check_relationships(scores, "repo_id", dim, "repo_id").collect()] == ["b/z"]
    fact = spark.createDataFrame([("a/x",), ("a/x",), ("a/x",), ("a/y",), ("zz",)], "repo_id string")
    assert checks.check_completeness(dim, fact, scores.where("repo_id <> 'a/x'")).count() == 3
    dup = spark.createDataFrame([("k",), ("k",), (None,), (None,), ("j",)], "c string")
    assert checks.check_unique(dup, ["c"]).collect()[0]["count"] == 2
    assert checks.check_not_null(dup, "c").count() == 2
    days = spark.createDataFrame([(0,), (7,), (7,), (None,)], "day_of_week long")
    assert [tuple(r) for r in checks.check_accepted_values(days, "day_of_week", list(range(7))).collect()] == [(7, 2)]
    t = dt.datetime(2024, 1, 20, 9)
    prs = spark.createDataFrame([(4, t, t), (5, t, None)], "pr_number int, created_at timestamp_ntz, closed_at timestamp_ntz")
    iss = spark.createDataFrame([], "issue_number int, created_at timestamp_ntz, closed_at timestamp_ntz")
    rows = checks.check_chronology(prs, iss).collect()
    assert [(r.entity_id, r.entity_type) for r in rows] == [(4, "pull_request")]


def test_one_pass_over_a_table_equals_its_single_checks(spark):
    """Made-up staged commits with repeated, NULL and impossible values; known counts are taken as they are."""
    rows = [("s1", 0), ("s1", 9), ("s2", None), (None, 9), (None, 3), ("s3", 8), ("s3", 1), ("s3", 1)]
    df = spark.createDataFrame(rows, "commit_sha string, day_of_week long")
    expected = {
        "unique:stg_commits.commit_sha": checks.check_unique(df, ["commit_sha"]).count(),
        "not_null:stg_commits.commit_sha": checks.check_not_null(df, "commit_sha").count(),
        "not_null:stg_commits.day_of_week": checks.check_not_null(df, "day_of_week").count(),
        "accepted_values:stg_commits.day_of_week": checks.check_accepted_values(df, "day_of_week", list(range(7))).count(),
    }
    assert list(expected.values()) == [2, 2, 1, 2]
    assert {r.check_id: r.failures for r in checks.table_checks("stg_commits", df).collect()} == expected
    assert {r.failures for r in checks.table_checks("stg_commits", df.limit(0)).collect()} == {0}
    known = {"not_null:stg_commits.commit_sha": 70, "not_null:stg_commits.day_of_week": 80}
    assert {r.check_id: r.failures for r in checks.table_checks("stg_commits", df, known).collect()} == expected | known
    only_rows = {r.check_id: r.failures for r in checks.table_checks("raw_commits", df.toDF("sha", "d"), {"not_null:raw_commits.sha": 5}).collect()}
    assert only_rows == {"not_null:raw_commits.sha": 5}


def test_quality_report_has_27_checks(spark):
    report = jobs.quality_report(spark, sf_dir("sf0.001"))
    assert report.count() == 27
    assert report.where(F.col("failures").isNull()).count() == 0


def test_quarantine_does_not_sort_rows_to_find_unknown_repositories(spark):
    """Made-up rows; with names too many to broadcast, the join hashes them."""
    rows = spark.createDataFrame([("r/a", "1"), ("r/x", "2"), (None, "3")], "repo_full_name string, sha string")
    names = spark.createDataFrame([("r/a",), ("r/b",)], "full_name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = checks.quarantine_reasons("raw_commits", rows, names)
        plan = flagged._jdf.queryExecution().executedPlan().toString()
        assert {r.sha: r.reasons for r in flagged.collect()} == {"1": [], "2": ["unknown_repository"], "3": ["unknown_repository"]}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    top = plan.split("Exchange")[0]
    assert "ShuffledHashJoin" in top and "Sort" not in top


def test_completeness_joins_the_fact_once(spark, capsys):
    """Repeated rows of a repository count each, names that are NULL or unknown never, and no sort or second join touches the fact."""
    ids = lambda *names: spark.createDataFrame([(n,) for n in names], "repo_id string")
    found = checks.check_completeness(ids("a/x", "a/x", "a/y", None), ids("a/x", "a/x", "a/y", "b/z", None), ids("a/y", "c/c", None))
    found.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert ["ShuffledHashJoin" in line and "LeftSemi" in line for line in joins] == [True, False]
    assert [r.repo_id for r in found.collect()] == ["a/x", "a/x"]
