"""Approximate aggregates for very large inputs.

Each trades a bounded error for less state or no global sort: HyperLogLog
distinct counts, quantile sketches, and decile boundaries read from a sample
instead of ranking every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.operators.activity import close_hours
from repopulse.operators.scoring import METRICS, _sort_key


def approx_distinct_authors(commits: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct commit authors per repository.

    The sketches have up to ``2 ** log_buckets`` buckets, for a relative error
    of about 1 %, but begin as short lists: the many repositories with few
    authors cost a few bytes each and are counted all but exactly.
    """
    return commits.where(F.col("sha").isNotNull() & F.col("author_login").isNotNull()).groupBy("repo_full_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author_login", log_buckets)).alias("approx_authors")
    )


def approx_close_time_quantiles(prs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of close hours per repository.

    Quantile sketches merge map-side, so no repository's values are ever
    gathered or sorted in one place; the rank error is about ``n / accuracy``.
    """
    closed = close_hours(prs)
    return closed.groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("closed_prs"),
        F.percentile_approx("close_hours", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("_q"),
    ).select("repo_full_name", "closed_prs", F.col("_q")[0].cast("long").alias("p50_hours"), F.col("_q")[1].cast("long").alias("p90_hours"))


def heavy_hitter_authors(commits: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Commit authors holding at least ``report_share`` of all authored commits, with their counts.

    Counts are combined map-side before the shuffle (one row per author and
    partition), which is no more state than a frequency sketch would keep,
    and the result has at most ``1 / report_share`` rows.  The reported counts
    are exact, so any tolerance on them holds.
    """
    authored = commits.where(F.col("author_login").isNotNull())
    counts = authored.groupBy("author_login").agg(F.count(F.lit(1)).alias("approx_commits"))
    total = authored.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_commits") >= F.lit(report_share) * total)


def _composite(key: Column, repo: Column) -> Column:
    """Sort key (NULL last, then value, then repo_id) as a comparable struct."""
    return F.struct(key.isNull().alias("n"), F.coalesce(key, F.lit(0.0)).alias("v"), repo.alias("r"))


def _bucket_ends(sample: list[tuple], n: int) -> list[tuple]:
    """Last element of each of the first ``n - 1`` ntile buckets of a sorted sample."""
    size = len(sample)
    q, r = divmod(size, n)
    ends = []
    for j in range(1, n):
        last = j * (q + 1) - 1 if j <= r else r * (q + 1) + (j - r) * q - 1
        if 0 <= last < size:
            ends.append(sample[last])
    return ends


def approx_decile_ranks(base: DataFrame, n: int = 10, sample_size: int = 20_000, seed: int = 17) -> DataFrame:
    """Deciles of the scoring metrics from sampled bucket boundaries.

    A sample of about ``sample_size`` rows (all rows when there are fewer) is
    sorted on the driver; the last key of each bucket becomes a boundary and
    a row's decile is one plus the number of boundaries below its key, a
    plain column expression with no shuffle.  Ties are broken by ``repo_id``
    as in the exact scoring, so the deciles keep the metric order and equal
    the exact ones when the whole table fits in the sample.
    """
    rows = base.count()
    fraction = 1.0 if rows <= sample_size else sample_size / rows
    keys = [(name, _sort_key(metric, asc)) for name, metric, asc in METRICS]
    sampled = base.select("repo_id", *[k.alias(name) for name, k in keys])
    if fraction < 1.0:
        sampled = sampled.sample(fraction=fraction, seed=seed)
    picked = sampled.collect()
    out = base
    for name, key in keys:
        ordered = sorted(((r[name] is None, r[name] if r[name] is not None else 0.0, r["repo_id"]) for r in picked))
        value = _composite(key, F.col("repo_id"))
        rank = F.lit(1)
        for is_null, v, repo in _bucket_ends(ordered, n):
            bound = F.struct(F.lit(is_null).alias("n"), F.lit(float(v)).alias("v"), F.lit(repo).alias("r"))
            rank = rank + F.when(value > bound, 1).otherwise(0)
        out = out.withColumn(f"rank_{name}", rank.cast("long"))
    return out
