"""States derived in one grouping equal those of loading every export in turn."""

import pytest
from pyspark.sql import functions as F

from repopulse.plans import jobs, warehouse
from repopulse.sources import replay

# Made-up exports: keys that return, vanish and repeat within a file, and keys with a NULL part.
WEEKS = {
    "x_20240101.csv": [("a", 1, "p"), ("a", 1, "p"), ("a", None, "q"), ("b", 1, "r")],
    "x_20240108.csv": [("a", 1, "s"), ("a", None, "q"), ("c", 1, "t"), ("c", 1, "u")],
    "x_20240115.csv": [("b", 1, "v"), ("b", 1, "w"), ("b", 1, "w"), (None, 1, "x"), ("c", 1, "y")],
}


def test_unknown_strategies_and_empty_tables(spark):
    empty = spark.createDataFrame([], "sha string, export_file string")
    for derive in (replay.loaded_rows, replay.load_report):
        with pytest.raises(ValueError):
            derive(empty, ["sha"], "merge")
        assert derive(empty, ["sha"], "upsert").count() == 0


def test_scores_by_strategy(spark, small_dir):
    found = warehouse.load_strategy_comparison(spark, small_dir)
    by_choice = {c: sorted(map(tuple, found.where(F.col("choice") == c).drop("choice").collect())) for c in warehouse.LOAD_CHOICES}
    scores = jobs.scoring_repositories(spark, small_dir).select(found.columns[1:])
    assert by_choice["full_refresh"] == sorted(map(tuple, scores.collect()))
    merged = {c: sum(r[5] for r in rows) for c, rows in by_choice.items()}
    # A pull request merged after its first export counts only where later exports replace earlier ones.
    assert 0 < merged["append_new"] < merged["upsert"] <= merged["full_refresh"]
