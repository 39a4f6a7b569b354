"""The daily activity fact as it stood after every weekly export.

An export changes a day's figures by what it adds and by what it takes back: a
later state of a pull request replaces the earlier one.  All such changes are
worked out from one pass over the exports and added up by date, so no export is
replayed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import export_date, hours_between
from repopulse.operators.dedup import pick_row

COUNTS = ["commits_count", "unique_committers", "prs_opened", "prs_merged", "issues_opened", "issues_closed"]
#: Means, each kept as a sum of hours and the number of closed items behind it.
MEANS = {"avg_pr_close_hours": ("pr_hours", "prs_closed"), "avg_issue_close_hours": ("issue_hours", "issues_timed")}
_PARTS = [*COUNTS, *(p for pair in MEANS.values() for p in pair)]
_DAY = ["repo_id", "activity_date"]
FIGURES = ["commits_count", "unique_committers", "prs_opened", "prs_merged", "avg_pr_close_hours", "issues_opened", "issues_closed", "avg_issue_close_hours"]


def _changes(rows: DataFrame, day: str, **parts: Column) -> DataFrame:
    """What each row adds to a day's figures, and takes back when it is replaced."""
    values = [F.coalesce(parts.get(p, F.lit(0)).cast("long"), F.lit(0)).alias(p) for p in _PARTS]
    dated = rows.select(F.col("repo_full_name").alias("repo_id"), F.to_date(day).alias("activity_date"), "_from", "_to", *values).where("activity_date IS NOT NULL")
    taken = dated.where("_to IS NOT NULL").select(*_DAY, F.col("_to").alias("known_from"), *((-F.col(p)).alias(p) for p in _PARTS))
    return dated.select(*_DAY, F.col("_from").alias("known_from"), *_PARTS).unionByName(taken)


def _states(raw: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """The rows that were an item's latest state after some export, with the dates of that export and of the one that replaced them."""
    rows = pick_row(raw.where(F.col(keys[1]).isNotNull()), [*keys, "export_file"], order).withColumn("_from", export_date(F.col("export_file")))
    exports = Window.partitionBy(*keys).orderBy("_from")
    newest = F.max("updated_at").over(exports.rowsBetween(Window.unboundedPreceding, -1))
    states = rows.withColumn("_newest", newest).where("_newest IS NULL OR updated_at >= _newest")
    return states.withColumn("_to", F.lead("_from").over(exports))


def activity_revisions(commits: DataFrame, pull_requests: DataFrame, issues: DataFrame) -> DataFrame:
    """Every version of each repository-day's figures, with the export dates between which it was known.

    Takes the raw exports.  A commit counts as its earliest export has it, a
    pull request or issue as the latest state known by then.  ``known_to`` is
    NULL for figures that still hold.
    """
    firsts = pick_row(commits.where(F.col("sha").isNotNull()).drop("message"), ["repo_full_name", "sha"], F.col("export_file"), latest=False)
    firsts = firsts.select("repo_full_name", "committer_login", "committer_date", export_date(F.col("export_file")).alias("_from"), F.lit(None).cast("date").alias("_to"))
    seen = firsts.where("committer_login IS NOT NULL").groupBy("repo_full_name", "committer_login", F.to_date("committer_date").alias("_day")).agg(F.min("_from").alias("_from"), F.min("_to").alias("_to"))
    prs = _states(pull_requests, ["repo_full_name", "pr_number"], F.col("updated_at"))
    real = _states(issues.where(F.col("is_pull_request") == F.lit(False)), ["repo_full_name", "issue_number"], F.struct("updated_at", F.array_join("labels", "\u001f")))
    hours, closed = hours_between(F.col("created_at"), F.col("closed_at")), F.col("closed_at").isNotNull()
    changes = reduce(DataFrame.unionByName, [
        _changes(firsts, "committer_date", commits_count=F.lit(1)),
        _changes(seen, "_day", unique_committers=F.lit(1)),
        _changes(prs, "created_at", prs_opened=F.lit(1), prs_merged=F.col("merged_at").isNotNull(), pr_hours=hours, prs_closed=closed),
        _changes(real, "created_at", issues_opened=F.lit(1), issue_hours=hours, issues_timed=closed),
        _changes(real, "closed_at", issues_closed=F.lit(1)),
    ])
    by_export = changes.groupBy(*_DAY, "known_from").agg(*(F.sum(p).alias(p) for p in _PARTS))
    exports = Window.partitionBy(*_DAY).orderBy("known_from")
    known = by_export.select(*_DAY, "known_from", *(F.sum(p).over(exports.rowsBetween(Window.unboundedPreceding, 0)).alias(p) for p in _PARTS))
    means = [F.when(F.col(n) > 0, F.col(total) / F.col(n)).alias(mean) for mean, (total, n) in MEANS.items()]
    figures = known.select(*_DAY, "known_from", F.struct(*COUNTS, *means).alias("f")).select(*_DAY, "known_from", F.struct(*(F.col(f"f.{c}").alias(c) for c in FIGURES)).alias("f"))
    nothing = F.struct(*(F.lit(None).cast("double").alias(c) if c in MEANS else F.lit(0).cast("long").alias(c) for c in FIGURES))
    changed = figures.withColumn("_before", F.coalesce(F.lag("f").over(exports), nothing)).where(~F.col("f").eqNullSafe(F.col("_before")))
    return changed.select(*_DAY, "known_from", F.lead("known_from").over(exports).alias("known_to"), "f.*")
