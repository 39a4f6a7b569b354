"""Data-quality checks.

Each ``check_*`` function returns the violating rows; an empty result is a
pass.  :func:`quality_report` runs the declared checks over bronze, silver and
gold tables as one Spark job and returns one failure count per check, so only
counts ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.sources.raw import RAW_KEYS


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-NULL values (or value tuples) that occur more than once, with their counts."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("count")).where("count > 1")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Non-NULL values outside ``values``, with their row counts."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(values)).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL ``col`` that matches no ``parent.field``."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_chronology(stg_prs: DataFrame, stg_iss: DataFrame) -> DataFrame:
    """Pull requests and issues closed at or before their creation time."""
    def bad(df: DataFrame, id_col: str, kind: str) -> DataFrame:
        return df.where(F.col("closed_at").isNotNull() & (F.col("closed_at") <= F.col("created_at"))).select(
            F.col(id_col).cast("int").alias("entity_id"), F.lit(kind).alias("entity_type"), "created_at", "closed_at"
        )

    return bad(stg_prs, "pr_number", "pull_request").unionByName(bad(stg_iss, "issue_number", "issue"))


def check_merge_rate(scores: DataFrame) -> DataFrame:
    """Scored repositories with more merged than opened pull requests over their lifetime."""
    return scores.where(F.col("total_merged_lifetime") > F.col("total_prs_lifetime_lifetime")).select(
        "repo_id", "total_prs_lifetime_lifetime", "total_merged_lifetime"
    )


def check_ranking(scores: DataFrame) -> DataFrame:
    """Rank-one repositories whose score is below the maximum score."""
    best = scores.select(F.max("score_global")).scalar()
    return scores.where((F.col("repo_rank") == 1) & (F.col("score_global") < best)).select("repo_id", "score_global", "repo_rank")


def check_completeness(dim: DataFrame, fact: DataFrame, scores: DataFrame) -> DataFrame:
    """Known repositories with activity but no score, once per fact row.

    Those without a score are found first, among one row per repository, so
    that the many rows of the fact are joined only once.
    """
    unscored = dim.select("repo_id").join(scores.select("repo_id"), "repo_id", "left_anti")
    return fact.select("repo_id").join(unscored.hint("shuffle_hash"), "repo_id", "left_semi")


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Natural keys of raw export tables found on two or more rows.

    ``key_text`` is the single key, or ``repo_full_name#number`` for the
    composite keys; ``files`` counts the distinct export files holding the key.
    """
    parts = []
    for name, df in tables.items():
        keys = RAW_KEYS[name]
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        text = F.col(keys[0]) if len(keys) == 1 else F.concat(F.col(keys[0]), F.lit("#"), F.col(keys[1]).cast("string"))
        parts.append(
            df.where(present)
            .groupBy(text.alias("key_text"))
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("export_file").alias("files"))
            .where("occurrences >= 2")
            .select(F.lit(name).alias("table_name"), "key_text", "occurrences", "files")
        )
    return reduce(DataFrame.unionByName, parts)


def missing_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose declared key column is NULL, counted per table and export file."""
    key_col = {"raw_repositories": "full_name", "raw_commits": "sha", "raw_pull_requests": "pr_number", "raw_issues": "issue_number"}
    parts = [
        df.where(F.col(key_col[name]).isNull())
        .groupBy("export_file")
        .agg(F.count(F.lit(1)).alias("null_rows"))
        .select(F.lit(name).alias("table_name"), "export_file", "null_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- quality report

#: Declared checks: columns without repeated values, columns without NULLs, and the values that a column may take.
_UNIQUE = {
    "raw_repositories": "full_name", "stg_repositories": "repo_id", "dim_repository": "repo_id", "scoring_repositories": "repo_id",
    "stg_pull_requests": "pr_number", "stg_issues": "issue_number", "stg_commits": "commit_sha",
}
_NOT_NULL = {
    "raw_commits": ["sha"], "raw_pull_requests": ["pr_number"], "raw_issues": ["issue_number"], "stg_pull_requests": ["repo_id"],
    "stg_commits": ["day_of_week"], "scoring_repositories": ["score_global", "repo_rank"],
}
_ACCEPTED = {"stg_commits": {"day_of_week": range(7)}}
#: Rules on single rows, by what holds for a row that breaks them.
_ROW_RULES = {
    "stg_pull_requests": {"chronological_coherence": "closed_at <= created_at"},
    "stg_issues": {"chronological_coherence": "closed_at <= created_at"},
    "scoring_repositories": {"merge_rate_coherence": "total_merged_lifetime > total_prs_lifetime_lifetime"},
}
CHECKED_TABLES = list(dict.fromkeys([*_UNIQUE, *_NOT_NULL]))


def row_checks(table: str) -> dict[str, str]:
    """The declared checks of a table that look at one row at a time, with the SQL condition of a failing row.

    A table that watches these conditions (see
    :class:`~repopulse.sources.tables.VersionedTable`) knows their counts once it is written.
    """
    columns = [c for c in (_UNIQUE.get(table), *_NOT_NULL.get(table, [])) if c]
    return {f"not_null:{table}.{c}": f"{c} IS NULL" for c in columns} | _ROW_RULES.get(table, {})


def table_checks(table: str, df: DataFrame, known: dict[str, int] | None = None) -> DataFrame:
    """All declared checks of one table from a single pass: ``(check_id, failures)``.

    Checks on values group the rows by value; those on rows are added up in
    the same grouping, unless ``known`` gives their counts.
    """
    known = {check: n for check, n in (known or {}).items() if check in row_checks(table)}
    open_rows = {check: condition for check, condition in row_checks(table).items() if check not in known}
    by_value = {f"unique:{table}.{_UNIQUE[table]}": (_UNIQUE[table], F.col("_n") > 1)} if table in _UNIQUE else {}
    for column, values in _ACCEPTED.get(table, {}).items():
        by_value[f"accepted_values:{table}.{column}"] = (column, ~F.col("_value").isin([str(v) for v in values]))
    failures = {check: F.lit(n) for check, n in known.items()}
    if open_rows or by_value:
        flags = [F.expr(condition).alias(f"_r{k}") for k, condition in enumerate(open_rows.values())]
        values = [F.struct(F.lit(check).alias("_check"), F.col(column).cast("string").alias("_value")) for check, (column, _) in by_value.items()]
        if len(values) > 1:  # a row appears once per check on values; its own flags count at the first
            rows = df.select(*flags, F.posexplode(F.array(*values)).alias("_at", "_v")).select("*", "_v.*")
        else:
            column = F.col(_UNIQUE[table]) if values else F.lit(None)
            rows = df.select(*flags, F.lit(0).alias("_at"), F.lit(next(iter(by_value), "")).alias("_check"), column.alias("_value"))
        groups = rows.groupBy("_check", "_value").agg(F.count(F.lit(1)).alias("_n"), *(F.count_if((F.col("_at") == 0) & F.col(f"_r{k}")).alias(f"_r{k}") for k in range(len(flags))))
        failures |= {check: F.coalesce(F.sum(f"_r{k}"), F.lit(0)) for k, check in enumerate(open_rows)}
        failures |= {check: F.count_if((F.col("_check") == check) & F.col("_value").isNotNull() & fails) for check, (_, fails) in by_value.items()}
    else:
        groups = df.sparkSession.range(1)
    totals = groups.agg(*(n.cast("long").alias(f"_f{k}") for k, n in enumerate(failures.values())))
    listed = F.array(*(F.struct(F.lit(check).alias("check_id"), F.col(f"_f{k}").alias("failures")) for k, check in enumerate(failures)))
    return totals.select(F.inline(listed))


def quality_report(t: dict[str, DataFrame], fact: DataFrame, known: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """One row per declared check: ``(check_id, failures)``.

    ``t`` maps the names in :data:`CHECKED_TABLES` to bronze, silver and gold
    tables, each of which is read once for its own checks; ``known`` gives the
    counts that were taken when a table was written.
    """
    dim, scores = t["dim_repository"], t["scoring_repositories"]
    between = {
        "relationships:scoring_repositories.repo_id": check_relationships(scores, "repo_id", dim, "repo_id"),
        "ranking_consistency": check_ranking(scores),
        "scoring_completeness": check_completeness(dim, fact, scores),
    }
    parts = [table_checks(name, t[name], (known or {}).get(name)) for name in CHECKED_TABLES]
    parts += [df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(check).alias("check_id"), "failures") for check, df in between.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("check_id").agg(F.sum("failures").alias("failures"))


# ---------------------------------------------------------------- quarantine


def quarantine_reasons(name: str, df: DataFrame, repo_names: DataFrame | None) -> DataFrame:
    """Add ``reasons`` (array of strings) to every raw row; an empty array means clean.

    ``missing_key`` for a NULL key, ``unknown_repository`` when the named
    repository is in no repository export (exact match),
    ``closed_not_after_created`` for pull requests and issues closed at or
    before creation.  Repository rows are only tested for a missing key.
    """
    key_col = {"raw_repositories": "full_name", "raw_commits": "sha", "raw_pull_requests": "pr_number", "raw_issues": "issue_number"}[name]
    checks: list[Column] = [F.when(F.col(key_col).isNull(), F.lit("missing_key"))]
    rows = df
    if name != "raw_repositories":
        # One flag per distinct repository name, joined back to the rows: the
        # flag table is as small as the set of names, never as the rows.  It is
        # hashed, so that no task sorts its rows for the join.
        names = df.select("repo_full_name").distinct()
        known = names.join(
            repo_names.select(F.col("full_name").alias("repo_full_name")).distinct().withColumn("_known", F.lit(True)),
            "repo_full_name",
            "left",
        )
        rows = df.join(known.hint("shuffle_hash"), "repo_full_name", "left").select(*df.columns, "_known")
        checks.append(F.when(F.col("_known").isNull(), F.lit("unknown_repository")))
    if name in ("raw_pull_requests", "raw_issues"):
        checks.append(F.when(F.col("closed_at").isNotNull() & (F.col("closed_at") <= F.col("created_at")), F.lit("closed_not_after_created")))
    return rows.select(*df.columns, F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("reasons"))


def quarantine_counts(flagged: DataFrame, name: str) -> DataFrame:
    """Set-aside rows counted per export file and reason (a row counts under each reason)."""
    return (
        flagged.where(F.size("reasons") > 0)
        .select("export_file", F.explode("reasons").alias("reason"))
        .groupBy("export_file", "reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "export_file", "reason", "row_count")
    )
