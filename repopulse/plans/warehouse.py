"""Full rebuilds of the warehouse: tables that SQL can query by name, and one warehouse per load strategy."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import DEFAULT_AS_OF
from repopulse.operators import marts, scoring
from repopulse.plans.silver import Layers
from repopulse.sources import replay
from repopulse.sources.raw import RAW_KEYS, RAW_TABLES, RawTables
from repopulse.sources.workspace import new_run_dir, write_parquet


def write_warehouse(spark: SparkSession, bronze: dict[str, DataFrame], folder: str, as_of: date = DEFAULT_AS_OF) -> dict[tuple[str, str], str]:
    """Write bronze, and silver and gold rebuilt from it, below ``folder``; returns the path of each ``(schema, table)``."""
    written: dict[tuple[str, str], str] = {}

    def put(schema: str, name: str, df: DataFrame) -> DataFrame:
        written[schema, name] = f"{folder}/{schema}/{name}.parquet"
        return write_parquet(df, written[schema, name])

    for name in RAW_TABLES:
        put("bronze", name, bronze[name])
    layers = Layers(spark, f"{folder}/bronze", as_of)
    repos = put("silver", "stg_repositories", layers.stg_repositories)
    commits = put("silver", "stg_commits", layers.stg_commits)
    prs = put("silver", "stg_pull_requests", layers.stg_pull_requests)
    issues = put("silver", "stg_issues", layers.stg_issues)
    dim = put("gold", "dim_repository", marts.dim_repository(repos))
    put("gold", "dim_contributor", marts.dim_contributor(commits, prs))
    put("gold", "dim_date", marts.dim_date(marts.activity_calendar(layers.raw.commits, layers.raw.pull_requests, layers.raw.issues)))
    fact = put("gold", "fact_repo_activity", marts.fact_repo_activity(commits, prs, issues))
    put("gold", "scoring_repositories", scoring.scoring_repositories(dim, fact, as_of))
    return written


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ``bronze``, ``silver`` and ``gold`` schemas and report the rows of each table.

    Every run writes its tables to a folder of its own.  The names point to the
    new tables only once all of them are written, so a run that stops before
    changes nothing that readers see, and no row of an earlier load remains.
    """
    raw = RawTables(spark, data_dir)
    written = write_warehouse(spark, {name: raw.table(name) for name in RAW_TABLES}, new_run_dir(spark, "publish_warehouse"))
    for schema in {schema for schema, _ in written}:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for (schema, name), path in written.items():
        spark.sql(f"DROP TABLE IF EXISTS {schema}.{name}")
        spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet")
    report = [(schema, name, spark.table(f"{schema}.{name}").count()) for schema, name in written]
    return spark.createDataFrame(report, "schema_name string, table_name string, row_count long")


#: How commits, pull requests and issues are loaded under each choice; repositories always hold the rows of all files.
LOAD_CHOICES = {"append_new": "append", "upsert": "upsert", "full_refresh": "replace"}


def warehouse_after_loads(
    spark: SparkSession, exports: dict[str, DataFrame], folder: str, strategies: dict[str, str], full_refresh: bool = False, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the warehouse that weekly loads of all exports by these strategies end in, and return its scores.

    ``strategies`` names the one of each raw table; ``full_refresh`` rebuilds
    every table from all files in each run instead.  The table ``loads`` beside
    the layers says how many rows each table held after each run.
    """
    chosen = {name: "replace" if full_refresh else strategies[name] for name in RAW_TABLES}
    bronze = {name: replay.loaded_rows(exports[name], RAW_KEYS[name], how) for name, how in chosen.items()}
    loads = [replay.load_report(exports[name], RAW_KEYS[name], how).select(F.lit(name).alias("table_name"), "*") for name, how in chosen.items()]
    if full_refresh:
        loads = [df.withColumn("mode", F.when(F.col("mode") == "REPLACE", "FULL").otherwise(F.col("mode"))) for df in loads]
    write_parquet(reduce(DataFrame.unionByName, loads), f"{folder}/loads")
    return spark.read.parquet(write_warehouse(spark, bronze, folder, as_of)["gold", "scoring_repositories"])


def load_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores that each way of loading the weekly exports leads to, one row per choice and repository."""
    raw, run = RawTables(spark, data_dir), new_run_dir(spark, "load_strategy_comparison")
    exports = {name: raw.table(name) for name in RAW_TABLES}
    found = []
    for choice, how in LOAD_CHOICES.items():
        strategies = dict.fromkeys(RAW_TABLES, how) | {"raw_repositories": "replace"}
        scores = warehouse_after_loads(spark, exports, f"{run}/{choice}", strategies, choice == "full_refresh")
        found.append(scores.select(
            F.lit(choice).alias("choice"), "repo_id", "commits_30d", "prs_merged_30d", "avg_pr_close_hours_30d", "total_prs_lifetime_lifetime",
            "total_merged_lifetime", "total_issues_closed_lifetime", "score_global", "repo_rank",
        ))
    return reduce(DataFrame.unionByName, found)
