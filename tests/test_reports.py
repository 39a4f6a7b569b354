"""Reports over small made-up exports, with results worked out by hand."""

import datetime as dt
import itertools
import random

from repopulse.operators import activity, marts, related, scoring
from repopulse.plans import warehouse

COMMIT = "repo_full_name string, sha string, author_date timestamp_ntz, message string, export_file string"


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, v) for v in r[:3]])


def test_only_others_review_a_pull_request(spark):
    prs = spark.createDataFrame(
        [("r", 1, "ann", at(1, 10), at(3)), ("r", 2, "ann", at(1), at(2)), ("r", 3, None, at(1), None), ("s", 1, "bo", at(1), None)],
        "repo_full_name string, pr_number long, user_login string, created_at timestamp_ntz, merged_at timestamp_ntz",
    )
    events = spark.createDataFrame([
        ("r", 1, "commented", "ann", at(1, 11)), ("r", 1, "approved", "bo", at(1, 14)), ("r", 1, "merged", "ann", at(3)),
        ("r", 2, "approved", None, at(4)), ("r", 2, "merged", "bo", at(2)), ("r", 3, "commented", "ann", at(1, 1)), ("r", 3, "commented", "ann", at(1, 1)),
    ], "repo_full_name string, pr_number long, event string, actor_login string, created_at timestamp_ntz")
    assert rows(activity.pr_review_latency(prs, events)) == [("r", 3, 3, 4, 72, 2, 1, 1), ("s", 1, 0, None, None, 0, 0, 0)]


def test_calendar_ends_on_the_last_active_day(spark):
    commits = spark.createDataFrame([("a", dt.datetime(2024, 2, 28)), (None, dt.datetime(2025, 1, 1))], "sha string, committer_date timestamp_ntz")
    prs = spark.createDataFrame([(1, None)], "pr_number long, created_at timestamp_ntz")
    issues = spark.createDataFrame([(1, False, at(1), dt.datetime(2024, 2, 29, 5)), (2, None, at(1), dt.datetime(2026, 1, 1))], "issue_number long, is_pull_request boolean, created_at timestamp_ntz, closed_at timestamp_ntz")
    days = [r[0] for r in marts.activity_calendar(commits, prs, issues).collect()]
    assert (min(days), max(days), len(days)) == (dt.date(2019, 2, 28), dt.date(2024, 2, 29), 1828)
    assert marts.activity_calendar(commits.limit(0), prs, issues.limit(0)).isEmpty()


def test_unknown_close_times_can_score_worst(spark):
    base = spark.createDataFrame([(f"r{i:02}", i, i, i, None if i < 5 else float(i)) for i in range(20)], "repo_id string, commits_30d long, prs_merged_30d long, unique_committers_30d long, avg_pr_close_hours_30d double")
    compared = {r.repo_id: r for r in scoring.compare_options(scoring.score(base)).collect()}
    by_score = sorted(compared.values(), key=lambda r: r.repo_rank)
    assert all(r.exact_rank <= r.repo_rank for r in by_score)
    # The lowest decile of everything: first by number, and now also by close time.
    assert compared["r00"].strict_score == 0 and compared["r00"].strict_rank == 19
    assert compared["r00"].score_global > 0


def test_published_tables_replace_earlier_ones(spark, small_dir):
    first = rows(warehouse.publish_warehouse(spark, small_dir))
    spark.sql("DROP TABLE gold.dim_date")
    assert rows(warehouse.publish_warehouse(spark, small_dir)) == first and len(first) == 13
    counts = {(schema, name): n for schema, name, n in first}
    assert spark.sql("SELECT count(*) FROM gold.scoring_repositories").first()[0] == counts["gold", "scoring_repositories"] > 0


def test_weights_move_ranks_as_brute_force_says(spark):
    rng = random.Random(3)
    deciles = {f"r{k}": [rng.randint(1, 4) for _ in range(4)] for k in range(40)}
    table = spark.createDataFrame([(r, *d) for r, d in deciles.items()], "repo_id string, rank_commits long, rank_prs long, rank_contributors long, rank_reaction_time long")
    found = {r.repo_id: tuple(r)[1:] for r in scoring.weight_sensitivity(table, 8).collect()}
    weights = [w for w in itertools.product(range(9), repeat=4) if sum(w) == 8]
    totals = [{r: sum(a * b for a, b in zip(w, d)) for r, d in deciles.items()} for w in weights]
    for repo in deciles:
        ranks = [1 + sum(other > total[repo] for other in total.values()) for total in totals]
        assert found[repo][:3] == (ranks[weights.index((2, 2, 2, 2))], min(ranks), max(ranks)) and abs(found[repo][3] - sum(ranks) / len(ranks)) < 1e-9


def test_related_repositories_are_exact_with_and_without_busy_logins(spark):
    """Some logins work on most repositories, and many repositories have nobody else."""
    rng = random.Random(5)
    teams = {f"r{k:02}": {f"p{rng.randint(0, 30)}" for _ in range(rng.randint(0, 4))} | {h for h in ("h1", "h2", "h3") if rng.random() < 0.6} for k in range(70)}
    members = spark.createDataFrame([(r, p) for r, team in teams.items() for p in team], "repo string, login string")
    expected = set()
    for repo, team in teams.items():
        others = sorted((-len(team & t) / len(team | t), other, len(team & t)) for other, t in teams.items() if other != repo and team & t)
        expected |= {(repo, other, i + 1, shared, -minus) for i, (minus, other, shared) in enumerate(others[:4])}
    for busy in (1000, 12, 0):
        assert {tuple(r) for r in related.related_repositories(members, 4, busy).collect()} == expected


def test_metrics_over_time_equal_those_of_each_date(spark):
    """Made-up activity with long pauses, some of it before the first and after the last date."""
    rng = random.Random(8)
    schema = "repo_id string, activity_date date, commits_count long, prs_merged long, unique_committers long, prs_opened long, issues_opened long, issues_closed long, avg_pr_close_hours double"
    days = {(f"r{rng.randint(0, 12)}", dt.date(2023, 6, 1) + dt.timedelta(rng.choice([rng.randint(0, 40), rng.randint(0, 260)]))) for _ in range(150)}
    fact = spark.createDataFrame([(r, d, *(rng.randint(0, 9) for _ in range(6)), rng.choice([None, float(rng.randint(1, 99))])) for r, d in sorted(days)], schema)
    dates = [dt.date(2023, 7, 4), dt.date(2023, 7, 11), dt.date(2023, 7, 18), dt.date(2023, 10, 3), dt.date(2024, 1, 30)]
    found = scoring.activity_over_time(fact, dates)
    for day in dates:
        alone = scoring.recent_activity(fact.where(fact.activity_date <= day), day)
        assert rows(found.where(found.as_of == day).select(alone.columns)) == rows(alone)
