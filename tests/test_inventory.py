"""Smaller operators: the worked example, CSV helpers, materialisation and the fact's building blocks."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from repopulse.functions import commit_type, hours_between, normalise_label, week_start, weekday_sunday0
from repopulse.operators import marts, scoring, staging

T = dt.datetime


def test_hours_count_boundaries(spark):
    df = spark.createDataFrame([(T(2024, 1, 7, 10, 59), T(2024, 1, 7, 11, 1)), (T(2024, 1, 7, 12), T(2024, 1, 8, 15)), (T(2024, 1, 2, 5), T(2024, 1, 1, 6))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(hours_between(F.col("a"), F.col("b"))).collect()] == [1, 27, -23]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),), (dt.date(2021, 1, 1),)], "d date")
    rows = df.select(weekday_sunday0(F.col("d")).alias("w"), week_start(F.col("d")).alias("m")).collect()
    assert [(r.w, r.m) for r in rows] == [(0, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 8)), (5, dt.date(2020, 12, 28))]
    cal = {r.full_date: r for r in marts.dim_date(marts.date_spine(spark, "2024-01-30")).collect()}
    assert len(cal) == 1827
    assert cal[dt.date(2021, 1, 30)].week_of_year == 4 and cal[dt.date(2024, 1, 28)].day_name == "Sunday"
    assert cal[dt.date(2024, 1, 28)].is_weekend and cal[dt.date(2024, 1, 28)].month_name == "January"


def test_text_helpers(spark):
    # Made-up commit subjects and labels.
    msgs = ["feat(api): add", "  Fix!: x", "Merge branch", "Revert \"y\"", "docs: a\nb", "featx: no", None, "chore : no"]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    assert [r[0] for r in df.select(commit_type(F.col("m"))).collect()] == ["feat", "fix", "merge", "revert", "docs", "other", "other", "other"]
    labels = spark.createDataFrame([(" Bug ",), (" bug",), ("  ",)], "l string")
    assert [r[0] for r in labels.select(normalise_label(F.col("l"))).collect()] == ["bug", "bug", None]


def _worked_example(spark):
    """The small worked example: three active repositories, one archived, one with unknown archive state."""
    repos = spark.createDataFrame(
        [(n, a, "f_20240129.csv", T(2020, 1, 1)) for n, a in [("a/x", False), ("a/y", False), ("b/z", False), ("c/idle", False), ("b/old", True), ("b/unk", None)]],
        "full_name string, archived boolean, export_file string, created_at timestamp_ntz",
    ).withColumns({c: F.lit(None).cast(t) for c, t in [
        ("owner_login", "string"), ("description", "string"), ("language", "string"), ("license_name", "string"), ("default_branch", "string"),
        ("has_wiki", "boolean"), ("has_pages", "boolean"), ("stargazers_count", "long"), ("forks_count", "long"), ("watchers_count", "long"),
        ("open_issues_count", "long"), ("updated_at", "timestamp_ntz"), ("pushed_at", "timestamp_ntz"),
    ]})
    commits = spark.createDataFrame([
        ("c1", "a/x", "ann", "ann", T(2024, 1, 7, 9)), ("c2", "a/x", None, "ann", T(2024, 1, 7, 23, 30)),
        ("c3", "a/x", "bob", "bob", T(2024, 1, 8, 10)), ("c4", "a/y", "ann", None, T(2023, 12, 31)),
        ("c5", "b/z", "bob", "bob", T(2023, 12, 30, 23, 59)), ("c6", "b/old", "cat", "cat", T(2024, 1, 10, 12)),
        (None, "a/x", "ann", "ann", T(2024, 1, 9, 8)),
    ], "sha string, repo_full_name string, author_login string, committer_login string, author_date timestamp_ntz").withColumns(
        {"committer_date": F.col("author_date"), "message": F.lit("m"), "export_file": F.lit("f")}
    )
    prs = spark.createDataFrame([
        ("a/x", 1, "ann", T(2024, 1, 7, 10, 59), T(2024, 1, 7, 11, 1), T(2024, 1, 7, 11, 1)),
        ("a/x", 2, None, T(2024, 1, 7, 12), T(2024, 1, 8, 15), None),
        ("a/y", 3, "bob", T(2024, 1, 15, 8), T(2024, 1, 17, 8), T(2024, 1, 17, 8)),
        ("b/z", 4, "cat", T(2024, 1, 20, 9), None, None),
    ], "repo_full_name string, pr_number long, user_login string, created_at timestamp_ntz, closed_at timestamp_ntz, merged_at timestamp_ntz").withColumns(
        {"draft": F.lit(None).cast("boolean"), "updated_at": F.col("created_at"), "export_file": F.lit("f")}
    )
    issues = spark.createDataFrame([
        ("a/x", 10, False, T(2024, 1, 7, 8), T(2024, 1, 9, 8, 30)), ("a/x", 11, True, T(2024, 1, 7, 10, 59), None),
        ("a/y", 12, False, T(2024, 1, 15, 9), None),
    ], "repo_full_name string, issue_number long, is_pull_request boolean, created_at timestamp_ntz, closed_at timestamp_ntz").withColumns(
        {"comments": F.lit(0).cast("long"), "updated_at": F.col("created_at")}
    )
    return repos, commits, prs, issues


def test_worked_example(spark):
    repos, commits, prs, issues = _worked_example(spark)
    sc, sp, si = staging.stg_commits(commits), staging.stg_pull_requests(prs), staging.stg_issues(issues)
    fact = marts.fact_repo_activity(sc, sp, si)
    got = {(r.repo_id, r.activity_date): r for r in fact.collect()}
    assert len(got) == 8
    ax = got[("a/x", dt.date(2024, 1, 7))]
    assert (ax.commits_count, ax.unique_committers, ax.prs_opened, ax.prs_merged, ax.avg_pr_close_hours, ax.issues_opened, ax.issues_closed, ax.avg_issue_close_hours) == (2, 1, 2, 1, 14.0, 1, 0, 48.0)
    assert got[("a/y", dt.date(2023, 12, 31))].unique_committers == 0
    assert got[("a/x", dt.date(2024, 1, 9))].issues_closed == 1
    dim = marts.dim_repository(staging.stg_repositories(repos, "2024-01-30"))
    scores = {r.repo_id: r for r in scoring.scoring_repositories(dim, fact, "2024-01-30").collect()}
    assert set(scores) == {"a/x", "a/y", "b/z"}
    assert [scores[k].repo_rank for k in ("a/x", "a/y", "b/z")] == [1, 2, 2]
    assert [(scores["a/x"][f"rank_{m}"]) for m in ("commits", "prs", "contributors", "reaction_time")] == [3, 2, 3, 2]
    assert [(scores["b/z"][f"rank_{m}"]) for m in ("commits", "prs", "contributors", "reaction_time")] == [1, 1, 2, 3]
    assert abs(scores["a/x"].score_global - 16.666667) < 1e-6
    contributors = {r.contributor_id: (r.repos_contributed_to, r.total_activities) for r in marts.dim_contributor(sc, sp).collect()}
    assert contributors == {"ann": (2, 3), "bob": (3, 3), "cat": (2, 2)}
    opened, closed = marts.daily_issues_opened(si), marts.daily_issues_closed(si)
    aligned = {(r.repo_id, r.activity_date): (r.issues_opened, r.issues_closed) for r in marts.daily_issues(opened, closed).collect()}
    assert aligned[("a/x", dt.date(2024, 1, 9))] == (0, 1)
    dates = marts.activity_dates(marts.daily_commits(sc), marts.daily_prs(sp), opened, closed)
    assert dates.count() == 8
