"""Approximate, graph and predictive jobs, checked against exact or brute-force versions."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from repopulse.operators import approx, graph, models
from repopulse.plans import advanced, jobs, predictive, reference_sql
from repopulse.plans.silver import Layers
from tests.conftest import sf_dir
from tests.oracle import duckdb_rows


def test_approx_distinct_authors_within_tolerance(spark):
    data = sf_dir("sf0.01")
    got = {r.repo_full_name: r.approx_authors for r in advanced.approx_distinct_authors(spark, data).collect()}
    _, exact = duckdb_rows(
        "SELECT repo_full_name, count(DISTINCT author_login) FROM raw_commits WHERE sha IS NOT NULL AND author_login IS NOT NULL GROUP BY 1", data
    )
    assert set(got) == {r[0] for r in exact}
    for repo, n in exact:
        assert abs(got[repo] - n) <= max(1, 0.05 * n)


def test_approx_quantiles_are_values_near_the_exact_rank(spark):
    data = sf_dir("sf0.01")
    got = {r.repo_full_name: r for r in advanced.approx_close_time_quantiles(spark, data).collect()}
    _, rows = duckdb_rows(
        "WITH p AS (" + reference_sql("_prs") + ") SELECT repo_full_name, date_diff('hour', created_at, coalesce(merged_at, closed_at)) "
        "FROM p WHERE closed_at IS NOT NULL", data,
    )
    values = defaultdict(list)
    for repo, h in rows:
        values[repo].append(h)
    assert set(got) == set(values)
    for repo, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[repo].closed_prs == n
        for p, v in ((0.5, got[repo].p50_hours), (0.9, got[repo].p90_hours)):
            exact_pos = math.ceil(p * n) - 1
            positions = [i for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(i - exact_pos) for i in positions) <= math.ceil(0.01 * n)


def test_heavy_hitters(spark):
    data = sf_dir("sf0.01")
    got = {r.author_login: r.approx_commits for r in advanced.approx_top_authors(spark, data).collect()}
    _, rows = duckdb_rows(
        "WITH c AS (" + reference_sql("_commits") + ") SELECT author_login, count(*) FROM c WHERE author_login IS NOT NULL GROUP BY 1", data
    )
    total = sum(c for _, c in rows)
    for login, c in rows:
        if c >= 0.01 * total:
            assert login in got and abs(got[login] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert login not in got


def test_approx_deciles_equal_exact_when_sample_covers_all(spark):
    data = sf_dir("sf0.01")
    got = sorted(map(tuple, advanced.approx_scoring_deciles(spark, data).collect()))
    exact = jobs.scoring_repositories(spark, data).select("repo_id", "rank_commits", "rank_prs", "rank_contributors", "rank_reaction_time", "score_global").collect()
    assert [r[:5] for r in got] == sorted(r[:5] for r in exact)


def test_approx_deciles_from_a_sample_stay_within_one(spark):
    layers = Layers(spark, sf_dir("sf0.01"))
    from repopulse.operators import scoring

    base = scoring.base_metrics(layers.dim_repository, scoring.recent_activity(layers.fact_repo_activity)).checkpoint()
    sampled = {r.repo_id: r for r in approx.approx_decile_ranks(base, sample_size=600).collect()}
    exact = {r.repo_id: r for r in scoring.decile_ranks(base).collect()}
    for repo, e in exact.items():
        for name in ("commits", "prs", "contributors", "reaction_time"):
            assert abs(sampled[repo][f"rank_{name}"] - e[f"rank_{name}"]) <= 1


def _components_by_union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_author = defaultdict(list)
    for author, repo in edges:
        by_author[author].append(repo)
        find(repo)
    for repos in by_author.values():
        for other in repos[1:]:
            a, b = find(repos[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for repo in parent:
        groups[find(repo)].append(repo)
    return {repo: (min(members), len(members)) for members in groups.values() for repo in members}


def test_components_match_union_find(spark):
    raw = spark.read.parquet(f"{sf_dir('sf0.01')}/raw_commits.parquet")
    edges = graph.author_repo_edges(raw)
    expected = _components_by_union_find([(r.author_login, r.repo_full_name) for r in edges.collect()])
    got = {r.repo_full_name: (r.component_id, r.component_size) for r in graph.repo_components(edges).collect()}
    assert got == expected


def test_components_of_a_long_chain_a_hub_and_loops(spark):
    chain = [(i, i + 1) for i in range(1, 400)]
    hub = [(1000, 1000 + i) for i in range(1, 300)]
    links = spark.createDataFrame(chain + hub + [(5000, 5000), (6001, 6000), (6000, 6001), (None, 7000)], "a long, b long")
    got = {r.node: r.component for r in graph.connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 401)} | {1000 + i: 1000 for i in range(300)} | {6000: 6000, 6001: 6000}


def test_pagerank_matches_power_iteration(spark):
    layers = Layers(spark, sf_dir("sf0.001"))
    got = {(r.node_type, r.node_id): r.rank for r in graph.weighted_pagerank(layers.commits).collect()}
    pairs = layers.commits.where(F.col("author_login").isNotNull()).groupBy("author_login", "repo_full_name").count().collect()
    nodes = sorted({("login", p.author_login) for p in pairs} | {("repo", p.repo_full_name) for p in pairs})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for p in pairs:
        a, b = index[("login", p.author_login)], index[("repo", p.repo_full_name)]
        w[a, b] = w[b, a] = p["count"]
    step = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * step.T @ r
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for n, i in index.items():
        assert abs(got[n] - r[i]) < 1e-9


def test_clusters_assign_each_repository_to_its_nearest_centre(spark):
    profiles = models.activity_profiles(Layers(spark, sf_dir("sf0.01")).fact_repo_activity)
    clustered, model = models.cluster_repositories(profiles, k=4)
    centres = np.array(model.stages[-1].clusterCenters())
    scaled = model.transform(profiles.select("repo_id", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in models.PROFILE_FEATURES]))
    rows = {r.repo_id: r for r in clustered.collect()}
    assert len(rows) == profiles.count()
    for r in scaled.select("repo_id", "_x").collect():
        x = r["_x"].toArray()
        d = np.linalg.norm(centres - x, axis=1)
        assert rows[r.repo_id].cluster == int(np.argmin(d))
        assert abs(rows[r.repo_id].distance - d.min()) < 1e-6


def test_merge_classifier_scores_every_open_pull_request(spark):
    data = sf_dir("sf0.01")
    scored = predictive.pr_merge_classifier(spark, data)
    _, open_prs = duckdb_rows("WITH p AS (" + reference_sql("_prs") + ") SELECT count(*) FROM p WHERE closed_at IS NULL", data)
    assert scored.count() == open_prs[0][0]
    assert scored.where((F.col("merge_probability") < 0) | (F.col("merge_probability") > 1)).count() == 0


def test_merge_features_count_only_earlier_history(spark):
    t = dt.datetime
    prs = spark.createDataFrame(
        [("a/x", 1, "ann", None, t(2024, 1, 1), t(2024, 1, 2), t(2024, 1, 2)),
         ("a/x", 2, "ann", None, t(2024, 1, 3), None, None),
         ("b/y", 3, "ann", True, t(2024, 1, 1, 12), t(2024, 1, 5), None)],
        "repo_full_name string, pr_number long, user_login string, draft boolean, created_at timestamp_ntz, closed_at timestamp_ntz, merged_at timestamp_ntz",
    )
    commits = spark.createDataFrame([("a/x", "ann", t(2023, 12, 31)), ("a/x", "ann", t(2024, 1, 4))], "repo_full_name string, author_login string, author_date timestamp_ntz")
    repos = spark.createDataFrame([("a/x", 10)], "full_name string, stargazers_count long")
    f = {r.pr_number: r for r in models.merge_features(prs, commits, repos).collect()}
    assert (f[1].author_prior_prs, f[1].author_prior_merged, f[1].author_repo_prior_commits) == (0, 0, 1)
    assert (f[2].author_prior_prs, f[2].author_prior_merged, f[2].repo_prior_prs) == (2, 1, 1)
    assert f[3].is_draft == 1.0 and f[3].label == 0.0 and f[2].label is None


def test_close_time_regressor_beats_the_median_on_held_out_issues(spark):
    layers = Layers(spark, sf_dir("sf0.01"))
    features = models.issue_features(layers.issues, layers.current_repositories, layers.fact_repo_activity, layers.as_of)
    _, errors = models.train_close_time_regressor(features)
    assert errors["mae"] <= errors["baseline_mae"]


def test_forecast_beats_zero_on_the_following_two_weeks(spark):
    layers = Layers(spark, sf_dir("sf0.01"))
    fc = models.forecast_daily_commits(layers.commits, dt.date(2024, 1, 16))
    err = models.forecast_error(fc, layers.commits)
    assert err["rmse"] < err["zero_rmse"] and err["total_mae"] < err["zero_total_mae"]
    assert fc.groupBy("repo_full_name").count().where("count <> 14").count() == 0


def test_pagerank_sweeps_move_no_names(spark, monkeypatch):
    """Made-up commits: names are joined before the first sweep and after the last one."""
    seen, store = [], graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: seen.append(df.dtypes) or store(df))
    commits = spark.createDataFrame([("ann", "r/a"), ("bo", "r/a"), ("bo", "r/b")], "author_login string, repo_full_name string")
    ranks = graph.weighted_pagerank(commits).collect()
    assert len(ranks) == 4 and abs(sum(r["rank"] for r in ranks) - 1) < 1e-9
    assert sum(any(kind == "string" for _, kind in columns) for columns in seen) <= 3 < len(seen)
