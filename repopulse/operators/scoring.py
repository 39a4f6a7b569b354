"""Repository scoring: 30-day activity deciles mapped to 0-100 and ranked.

Each repository gets four deciles over all scored repositories: recent
commits, merged pull requests and committer-days ascending, and mean pull
request close time descending (faster is better).  Ties are broken by
``repo_id`` so the result is reproducible, NULLs sort last, and a repository
without a closed recent pull request therefore gets the best reaction decile.  Deciles become sub-scores ``(d - 1) * 100 / 9``;
the global score weighs the four equally.  Stars, forks and the two ratios are
carried along but do not affect the score.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse import DEFAULT_AS_OF
from repopulse.functions import as_date
from repopulse.operators.ranking import ntile_of_position, rank_desc, with_positions
from repopulse.sources.workspace import checkpointed

DIM_COLUMNS = [
    "repo_id", "repo_name", "owner_login", "description", "language", "license_name", "stars_count",
    "forks_count", "watchers_count", "created_at", "repo_age_days", "default_branch", "has_wiki", "has_pages",
]
RECENT_COLUMNS = [
    "commits_30d", "prs_merged_30d", "unique_committers_30d", "avg_pr_close_hours_30d",
    "total_prs_lifetime_lifetime", "total_merged_lifetime", "total_issues_lifetime", "total_issues_closed_lifetime",
]
#: Sums over the recent days and over all time, with the columns of the daily fact that they add up.
RECENT_SUMS = {"commits_30d": "commits_count", "prs_merged_30d": "prs_merged", "unique_committers_30d": "unique_committers"}
LIFETIME_SUMS = {
    "total_prs_lifetime_lifetime": "prs_opened", "total_merged_lifetime": "prs_merged",
    "total_issues_lifetime": "issues_opened", "total_issues_closed_lifetime": "issues_closed",
}
#: (decile column, metric column, ascending?) in the order the score adds them up.
METRICS = [
    ("commits", "commits_30d", True),
    ("prs", "prs_merged_30d", True),
    ("contributors", "unique_committers_30d", True),
    ("reaction_time", "avg_pr_close_hours_30d", False),
]
#: Weights of the four sub-scores in ``score_global``.
DEFAULT_WEIGHTS = (0.25, 0.25, 0.25, 0.25)
SCORE_COLUMNS = (
    [f"rank_{m}" for m, _, _ in METRICS] + [f"score_{m}" for m, _, _ in METRICS] + ["score_global", "repo_rank"]
)
OUTPUT_COLUMNS = DIM_COLUMNS + RECENT_COLUMNS + ["pr_merge_ratio", "issue_resolution_ratio"] + SCORE_COLUMNS


def recent_activity(fact: DataFrame, as_of: date | str | Column = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per repository: sums over fact rows dated ``as_of - days`` or later, plus lifetime totals.

    The window has no upper bound (later rows count too) and so covers
    ``days + 1`` dates.  Monthly committers are a sum of daily distinct counts
    and the close time a mean of daily means.
    """
    recent = F.col("activity_date") >= F.date_sub(as_date(as_of), days)
    return fact.groupBy("repo_id").agg(
        *[F.sum(F.when(recent, F.col(c)).otherwise(F.lit(0))).cast("long").alias(name) for name, c in RECENT_SUMS.items()],
        F.avg(F.when(recent, F.col("avg_pr_close_hours"))).alias("avg_pr_close_hours_30d"),
        *[F.sum(c).cast("long").alias(name) for name, c in LIFETIME_SUMS.items()],
    )


def activity_over_time(fact: DataFrame, as_of_dates: list[date], days: int = 30) -> DataFrame:
    """:func:`recent_activity` as of each of several dates, seeing only rows dated on or before it.

    A row of the fact is repeated for the dates that find it recent, some
    five if they are weekly.  Lifetime totals are running sums over one row
    per repository and date, and a date without recent rows takes them from
    the date before.
    """
    dates = F.array(*[F.lit(d) for d in sorted(as_of_dates)])
    later = fact.withColumn("_seen", F.array_min(F.filter(dates, lambda d: d >= F.col("activity_date")))).where("_seen IS NOT NULL")
    until = F.date_add("activity_date", days)
    counted = later.withColumn("as_of", F.explode(F.filter(dates, lambda d: (d == F.col("_seen")) | ((d > F.col("_seen")) & (d <= until)))))
    recent, first = F.col("as_of") <= until, F.col("as_of") == F.col("_seen")
    dated = counted.groupBy("repo_id", "as_of").agg(
        *[F.sum(F.when(recent, F.col(c)).otherwise(F.lit(0))).cast("long").alias(name) for name, c in RECENT_SUMS.items()],
        F.avg(F.when(recent, F.col("avg_pr_close_hours"))).alias("avg_pr_close_hours_30d"),
        *[F.sum(F.when(first, F.col(c))).cast("long").alias(name) for name, c in LIFETIME_SUMS.items()],
    )
    in_time = Window.partitionBy("repo_id").orderBy("as_of")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = dated.withColumns({name: F.sum(name).over(so_far) for name in LIFETIME_SUMS} | {"_next": F.lead("as_of").over(in_time)})
    filled = filled.withColumn("_day", F.explode(F.filter(dates, lambda d: (d >= F.col("as_of")) & (F.col("_next").isNull() | (d < F.col("_next"))))))
    own = F.col("_day") == F.col("as_of")
    return filled.select(
        F.col("_day").alias("as_of"), "repo_id", *[F.when(own, F.col(name)).otherwise(F.lit(0)).alias(name) for name in RECENT_SUMS],
        F.when(own, F.col("avg_pr_close_hours_30d")).alias("avg_pr_close_hours_30d"), *LIFETIME_SUMS,
    )


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den)).otherwise(F.lit(0.0))


def base_metrics(dim: DataFrame, recent: DataFrame) -> DataFrame:
    """Inner join of the dimension with the activity metrics, plus the two ratios.

    Repositories that were never active get no row.
    """
    return dim.join(recent, "repo_id").withColumns({
        "pr_merge_ratio": _ratio("total_merged_lifetime", "total_prs_lifetime_lifetime"),
        "issue_resolution_ratio": _ratio("total_issues_closed_lifetime", "total_issues_lifetime"),
    })


def _missing_first(metric: str, missing: str) -> Column:
    """Whether a row precedes all others in a decile order because its mean close time is unknown."""
    if missing not in ("best", "worst"):
        raise ValueError(f"missing must be 'best' or 'worst', not {missing!r}")
    return F.col(metric).isNull() & F.lit(missing == "worst" and metric == "avg_pr_close_hours_30d")


def _sort_key(metric: str, ascending: bool) -> Column:
    """A double that sorts ascending in the metric's decile order (NULL stays NULL, sorted last)."""
    value = F.col(metric).cast("double")
    return value if ascending else -F.round(value, 6)


def decile_ranks(df: DataFrame, n: int = 10, groups: list[str] | None = None, missing: str = "best", metrics: list[tuple[str, str, bool]] = METRICS) -> DataFrame:
    """Add ``rank_<metric>``: the metric's ``ntile(n)`` over all rows (per group), ties by ``repo_id``.

    All four metrics are stacked into one long table and positioned with a
    single range-partitioned sort instead of four global windows.  ``groups``
    are few, such as the dates of a report.
    Repositories without a recent close time get the best deciles for it, or
    the worst with ``missing="worst"``.
    """
    groups = list(groups or [])
    long = None
    for name, metric, ascending in metrics:
        part = df.select(*groups, "repo_id", F.lit(name).alias("_metric"), _missing_first(metric, missing).alias("_first"), _sort_key(metric, ascending).alias("_key"))
        long = part if long is None else long.unionByName(part)
    placed = with_positions(long, [F.col("_first").desc(), F.col("_key").asc_nulls_last(), F.col("repo_id").asc()], groups=[*groups, "_metric"], small=True)
    deciles = placed.select(*groups, "repo_id", "_metric", ntile_of_position(F.col("_pos"), F.col("_n"), n).alias("_d"))
    wide = deciles.groupBy(*groups, "repo_id").agg(
        *[F.max(F.when(F.col("_metric") == name, F.col("_d"))).alias(f"rank_{name}") for name, _, _ in metrics]
    )
    return df.join(wide, [*groups, "repo_id"])


def sub_scores(df: DataFrame, n: int = 10) -> DataFrame:
    """Map each decile to 0..100 as ``(d - 1) * 100 / (n - 1)`` in doubles."""
    return df.withColumns({f"score_{m}": (F.col(f"rank_{m}") - 1) * 100.0 / float(n - 1) for m, _, _ in METRICS})


def weighted_score(df: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS) -> DataFrame:
    """``score_global``: weighted sum of the sub-scores, added left to right."""
    total = None
    for w, (m, _, _) in zip(weights, METRICS):
        term = F.lit(float(w)) * F.col(f"score_{m}")
        total = term if total is None else total + term
    return df.withColumn("score_global", total)


def rank_by_score(df: DataFrame, score: str = "score_global", groups: list[str] | None = None, n: int = 10) -> DataFrame:
    """``repo_rank`` = 1 + rows with a greater score; ties share a rank.

    The score is a function of four ``n``-tiles, so it takes at most ``n``^4
    values: up to deciles, the histogram behind the rank is small enough to broadcast.
    """
    return rank_desc(df, score, "repo_rank", groups=groups, small=n <= 10)


def score(base: DataFrame, n: int = 10, weights: tuple[float, ...] = DEFAULT_WEIGHTS, groups: list[str] | None = None) -> DataFrame:
    """Deciles, sub-scores, global score and rank for a table of base metrics.

    The base table (one row per repository, or per date and repository) is
    checkpointed first: the decile sort, the histogram of scores and the
    final joins all read it, so the activity aggregation upstream runs once.
    """
    base = checkpointed(base)
    return (
        base.transform(lambda d: decile_ranks(d, n, groups))
        .transform(lambda d: sub_scores(d, n))
        .transform(lambda d: weighted_score(d, weights))
        .transform(lambda d: rank_by_score(d, groups=groups, n=n))
    )


def scoring_repositories(dim: DataFrame, fact: DataFrame, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """The scored repository table: dimension columns, metrics, deciles, scores and rank."""
    base = base_metrics(dim, recent_activity(fact, as_of))
    return score(base).select(*OUTPUT_COLUMNS)


def compare_options(scores: DataFrame) -> DataFrame:
    """Ranks of a scored table beside those with exact ties, and with unknown close times scored worst.

    The four deciles weigh the same, so their sum orders repositories like
    the score does, but without splitting ties by rounding.
    """
    strict = decile_ranks(scores.select("repo_id", "avg_pr_close_hours_30d"), missing="worst", metrics=METRICS[3:])
    others = F.col("rank_commits") + F.col("rank_prs") + F.col("rank_contributors")
    sums = scores.select("repo_id", "score_global", "repo_rank", others.alias("_others"), (others + F.col("rank_reaction_time")).alias("_exact")).join(
        strict.select("repo_id", F.col("rank_reaction_time").alias("_reaction")), "repo_id"
    )
    sums = sums.withColumn("_strict", F.col("_others") + F.col("_reaction"))
    ranked = rank_by_sum(rank_by_sum(sums, "_exact", "exact_rank"), "_strict", "strict_rank")
    strict_score = (F.col("_strict") - 4) * 100.0 / 36.0
    return ranked.select("repo_id", "score_global", "repo_rank", "exact_rank", strict_score.alias("strict_score"), "strict_rank")


def rank_by_sum(df: DataFrame, total: str, out: str) -> DataFrame:
    """``out`` = 1 + rows with a greater sum of deciles, which takes at most 37 values."""
    return rank_desc(df, total, out, small=True)


def weight_sensitivity(scores: DataFrame, steps: int = 20) -> DataFrame:
    """Best, worst and mean rank of every repository over all weightings of the four deciles in ``steps`` equal parts.

    Repositories with the same deciles share their ranks, so only the at most
    10,000 combinations are ranked under each weighting, by whole numbers.
    ``equal_rank`` is the rank if all four weigh the same.
    """
    deciles = [f"rank_{name}" for name, _, _ in METRICS]
    combinations = checkpointed(scores.groupBy(*deciles).agg(F.count(F.lit(1)).alias("_n")))
    part = scores.sparkSession.range(steps + 1)
    weights = part.toDF("a").join(part.toDF("b"), F.expr(f"a + b <= {steps}")).join(part.toDF("c"), F.expr(f"a + b + c <= {steps}"))
    weights = weights.select(F.array("a", "b", "c", F.lit(steps) - F.col("a") - F.col("b") - F.col("c")).alias("_w"))
    listed = combinations.withColumn("_w", F.explode(weights.select(F.collect_list("_w")).scalar()))
    total = sum((F.get("_w", F.lit(k)) * F.col(d) for k, d in enumerate(deciles)), F.lit(0))
    above = Window.partitionBy("_w").orderBy(F.desc("_total")).rangeBetween(Window.unboundedPreceding, -1)
    ranked = listed.withColumn("_total", total).withColumn("_rank", 1 + F.coalesce(F.sum("_n").over(above), F.lit(0)))
    equal = F.array(*[F.lit(steps // 4).cast("long")] * 4)
    ranks = ranked.groupBy(*deciles).agg(
        F.max(F.when(F.col("_w") == equal, F.col("_rank"))).alias("equal_rank"), F.min("_rank").alias("best_rank"), F.max("_rank").alias("worst_rank"), F.avg("_rank").alias("mean_rank")
    )
    return scores.select("repo_id", *deciles).join(F.broadcast(ranks), deciles).select("repo_id", "equal_rank", "best_rank", "worst_rank", "mean_rank")


def scores_over_time(dim: DataFrame, fact: DataFrame, as_of_dates: list[date]) -> DataFrame:
    """Scores and ranks recomputed for several ``as_of`` dates in one job.

    Every date sees only the activity dated on or before it.  The deciles and
    ranks are computed per date with the same distributed sort.
    """
    return score(base_metrics(dim, activity_over_time(fact, as_of_dates)), groups=["as_of"])
