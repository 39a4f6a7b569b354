"""Analytics reports equal their reference SQL."""

import pytest

from repopulse.plans import analytics, reference_sql
from tests.conftest import sf_dir
from tests.oracle import assert_matches_sql

REPORTS = [
    "pr_close_time_percentiles", "pr_merge_rate_by_author", "pr_state_transitions", "pr_commit_window", "issue_backlog_daily",
    "issue_label_counts", "rolling_7d_commits", "commit_spike_detection", "top_committers_per_repo", "repo_bus_factor",
    "first_time_contributors", "bot_activity_share", "commit_hour_heatmap", "commit_type_breakdown", "late_commit_report",
    "contributor_monthly_active", "contributor_retention_cohorts", "activity_rollup_language_month", "owner_summary", "stale_repositories",
    "orphan_activity_report", "repo_activity_streaks", "missing_item_ranges", "inherited_commits", "open_time_survival", "activity_revisions",
    "related_repositories",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_matches_reference_sql(spark, name, scale):
    data = sf_dir(scale)
    assert_matches_sql(getattr(analytics, name)(spark, data), reference_sql(name), data)
