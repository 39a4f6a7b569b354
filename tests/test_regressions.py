"""Small made-up tables whose results are worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from repopulse.functions.text import commit_type
from repopulse.operators import activity


def test_an_issue_closed_before_its_creation_was_never_open(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    issues = spark.createDataFrame([("r", day(1), None), ("r", day(8), day(3))], "repo_full_name string, created_at timestamp_ntz, closed_at timestamp_ntz")
    rows = activity.issue_backlog_daily(issues, dt.date(2024, 1, 1), dt.date(2024, 1, 10)).collect()
    assert len(rows) == 10 and {r.open_issues for r in rows} == {1}
    assert [r.backlog_date.day for r in rows if r.closed_today] == [3]


def test_only_the_first_line_types_a_commit(spark):
    rows = spark.createDataFrame([("  fix: a",), ("\nfix: b",), ("feat(x)!: c",), ("docs(x): d\nfix: e",)], "m string")
    assert [r[0] for r in rows.select(commit_type(F.col("m"))).collect()] == ["fix", "other", "other", "docs"]
