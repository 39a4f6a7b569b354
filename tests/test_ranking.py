"""The distributed ranking helpers equal their single-window forms, whatever the partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from repopulse.operators.ranking import ntile_of_position, rank_desc, running_sum, with_positions
from repopulse.plans.silver import Layers
from tests.conftest import sf_dir


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    # Made-up metrics: many ties, some NULLs, one group holding most rows.
    return [(f"g{0 if rnd.random() < 0.6 else rnd.randint(1, 4)}", f"r{i:04d}", None if rnd.random() < 0.1 else float(rnd.randint(0, 5))) for i in range(n)]


@pytest.mark.parametrize("n,parts", [(1, 3), (7, 2), (10, 4), (23, 5), (401, 7)])
def test_ntile_from_positions_equals_window_ntile(spark, n, parts):
    df = spark.createDataFrame(_rows(n, n), "g string, id string, v double")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    w = Window.partitionBy("g").orderBy(*order)
    exact = {r.id: r.d for r in df.select("id", F.ntile(10).over(w).alias("d")).collect()}
    for small in (False, True):
        placed = with_positions(df, order, groups=["g"], partitions=parts, small=small)
        got = {r.id: r.d for r in placed.select("id", ntile_of_position(F.col("_pos"), F.col("_n"), 10).alias("d")).collect()}
        assert got == exact


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_running_sum_equals_window_sum(spark, parts):
    df = spark.createDataFrame([(g, i, float(v or 0)) for i, (g, _, v) in enumerate(_rows(parts, 300))], "g string, t long, w double")
    got = {r.t: r.s for r in running_sum(df, [F.col("t")], ["g"], "w", "s", partitions=parts).collect()}
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact = {r.t: r.s for r in df.select("t", F.sum("w").over(w).alias("s")).collect()}
    assert got == exact


def test_rank_from_histogram_equals_window_rank(spark):
    df = spark.createDataFrame(_rows(5, 200), "g string, id string, v double")
    got = {r.id: r.k for r in rank_desc(df, "v", "k", groups=["g"]).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    exact = {r.id: r.k for r in df.select("id", F.rank().over(w).alias("k")).collect()}
    assert got == exact


def test_scores_do_not_depend_on_shuffle_partitions(spark):
    data = sf_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, Layers(spark, data).scoring_repositories.collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_fact_totals_equal_silver_counts(spark):
    layers = Layers(spark, sf_dir("sf0.01"))
    totals = layers.fact_repo_activity.agg(*[F.sum(c).alias(c) for c in ("commits_count", "prs_opened", "issues_opened", "issues_closed")]).first()
    assert totals.commits_count == layers.stg_commits.where(F.col("committer_date").isNotNull()).count()
    assert totals.prs_opened == layers.stg_pull_requests.count()
    assert totals.issues_opened == layers.stg_issues.count()
    assert totals.issues_closed == layers.stg_issues.where(F.col("closed_at").isNotNull()).count()
