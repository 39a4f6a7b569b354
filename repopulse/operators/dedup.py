"""Reduce repeated export rows to one row per entity.

Exports list the same entity many times (every week it changed, repeats
inside a file, overlapping windows).  All reductions here are aggregations
with ``max``/``min`` over a struct of the row on the entity key:
Spark combines them map-side before the shuffle (sort-based, because the
buffer is a struct, so they spill safely).  A hot repository never lands
whole in a single task: commit, pull-request and issue keys include the sha
or number, and a repository itself has at most a few rows per export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pick_row(df: DataFrame, keys: list[str], order: Column, latest: bool = True) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order`` value.

    Rows tied on ``order`` are told apart by their remaining columns, scalar
    ones first and in schema order (NULL lowest), so reruns and partitionings
    pick the same row.  Each row is shuffled once, as a single struct; map
    columns cannot be ordered and are not supported.
    """
    rest = [c for c in df.columns if c not in keys]
    nested = [c for c in rest if isinstance(df.schema[c].dataType, (T.ArrayType, T.StructType))]
    row = F.struct(order.alias("_order"), *[c for c in rest if c not in nested], *nested)
    pick = F.max if latest else F.min
    return (
        df.groupBy(*keys)
        .agg(pick(row).alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def current_repositories(raw_repositories: DataFrame) -> DataFrame:
    """Each repository's row from its latest export file (archived ones included).

    Export file names end in the date they were taken, so the largest name is
    the latest export; ``updated_at`` plays no part because it can go
    backwards between exports.  Rows of one name within one file are copies.
    """
    return pick_row(raw_repositories, ["full_name"], F.col("export_file"))


def distinct_commits(raw_commits: DataFrame) -> DataFrame:
    """One row per commit ``(repo_full_name, sha)``, from its earliest export file.

    Rows without a sha are dropped.  A fork listing the same sha under another
    repository stays a separate commit.
    """
    return pick_row(raw_commits.where(F.col("sha").isNotNull()), ["repo_full_name", "sha"], F.col("export_file"), latest=False)


def current_pull_requests(raw_pull_requests: DataFrame) -> DataFrame:
    """Latest known state of each pull request ``(repo_full_name, pr_number)``.

    The row with the latest ``updated_at``; ties go to the latest export file.
    Rows without a number are dropped.
    """
    prs = raw_pull_requests.where(F.col("pr_number").isNotNull())
    return pick_row(prs, ["repo_full_name", "pr_number"], F.struct("updated_at", "export_file"))


def current_issues(raw_issues: DataFrame, real_only: bool = True) -> DataFrame:
    """Latest known state of each issue ``(repo_full_name, issue_number)``.

    With ``real_only`` only rows flagged ``is_pull_request = false`` count.
    Ties on ``updated_at`` go to the latest export file, then to the larger
    label text so that the choice is reproducible.
    """
    issues = raw_issues.where(F.col("issue_number").isNotNull())
    if real_only:
        issues = issues.where(F.col("is_pull_request") == F.lit(False))
    order = F.struct("updated_at", "export_file", F.array_join("labels", "\u001f").alias("_labels"))
    return pick_row(issues, ["repo_full_name", "issue_number"], order)
