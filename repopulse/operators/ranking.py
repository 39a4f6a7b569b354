"""Global ranks and deciles without a single-partition window.

``ntile`` and ``rank`` over an un-partitioned window move every row to one
task.  Here deciles come from row positions in a range-partitioned sort, and
ranks from a histogram of the ranked values:

* :func:`with_positions` sorts once with ``repartitionByRange``, tags each row
  with its partition and its index inside it, and checkpoints that, so the
  sampled range bounds cannot move between the two reads that follow.  A tiny
  per-partition count table gives each partition's offset; offset plus index is
  the row's 0-based position (per group, when groups are given).
* :func:`ntile_of_position` turns a position into the ``ntile(n)`` bucket.
* :func:`rank_desc` counts rows per distinct value, takes a running sum over
  that small table and joins it back: rank = 1 + rows with a greater value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.sources.workspace import checkpointed


def with_positions(df: DataFrame, order: list[Column], groups: list[str] | None = None, partitions: int | None = None, small: bool = False) -> DataFrame:
    """Add ``_pos`` (0-based position in ``order`` within its group) and ``_n`` (group size).

    ``order`` must make the order total (end it with a unique key) for the
    positions to be reproducible.  ``small=True`` states that the groups are
    few, whatever the number of rows: the table of offsets, which has fewer
    rows than partitions and groups together, is then broadcast, and the
    sorted rows are not shuffled again.
    """
    spark = df.sparkSession
    groups = list(groups or [])
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups] + list(order)
    tagged = checkpointed(
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    stats = tagged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_start"))
    by_part = Window.partitionBy(*groups).orderBy("_part")
    whole = Window.partitionBy(*groups)
    stats = stats.select(
        "_part",
        *groups,
        "_start",
        (F.sum("_cnt").over(by_part) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(whole).alias("_n"),
    )
    if small or not groups:
        stats = F.broadcast(stats)
    joined = tagged.join(stats, ["_part", *groups])
    return joined.withColumn("_pos", F.col("_offset") + F.col("_mid") - F.col("_start")).drop(
        "_part", "_mid", "_start", "_offset"
    )


def ntile_of_position(pos: Column, total: Column, n: int) -> Column:
    """``ntile(n)`` bucket (1-based) of a 0-based position among ``total`` rows.

    The first ``total mod n`` buckets hold one row more than the others.
    """
    q = F.floor(total / n).cast("long")
    r = (total % n).cast("long")
    big = r * (q + 1)
    return (
        F.when(pos < big, F.floor(pos / (q + 1)) + 1)
        .when(q > 0, r + F.floor((pos - big) / q) + 1)
        .cast("long")
    )


def rank_desc(df: DataFrame, value: str, out: str, groups: list[str] | None = None, small: bool = False) -> DataFrame:
    """Add ``out`` = 1 + number of rows (in the same group) with a strictly greater ``value``.

    Ties share a rank and leave a gap, like SQL ``rank()`` over a descending
    order.  Work is proportional to the number of distinct values per group;
    ``small=True`` states that this table is bounded (for instance a score
    with a fixed set of possible values) so it is broadcast back.
    """
    groups = list(groups or [])
    hist = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    above = Window.partitionBy(*groups).orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(*groups, F.col(value).alias("_v"), (F.coalesce(F.sum("_c").over(above), F.lit(0)) + 1).cast("long").alias(out))
    if small:
        ranks = F.broadcast(ranks)
    cond = [df[value].eqNullSafe(ranks["_v"])] + [df[g].eqNullSafe(ranks[g]) for g in groups]
    return df.join(ranks, cond).select(df["*"], ranks[out])


def top_by_rank(df: DataFrame, value: str, out: str, k: int, groups: list[str] | None = None) -> DataFrame:
    """Rows whose descending rank within their group is at most ``k`` (ties at the edge kept)."""
    return rank_desc(df, value, out, groups).where(F.col(out) <= k)


def running_sum(df: DataFrame, order: list[Column], groups: list[str], weight: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over the rows of the same group up to and including this one.

    A segmented prefix sum that stays balanced when one group holds a large
    share of the rows: rows are range-partitioned on ``groups + order`` (a hot
    group spans several partitions), summed locally per (partition, group),
    and each partition's slice of a group adds the totals of the same group
    in earlier partitions, taken from a table with one row per (partition,
    group).  ``order`` must make the order total.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups] + list(order)
    tagged = checkpointed(
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    local = Window.partitionBy("_part", *groups).orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tagged.withColumn("_local", F.sum(weight).over(local))
    totals = tagged.groupBy("_part", *groups).agg(F.sum(weight).alias("_t"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *groups, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_before"))
    return summed.join(offsets, ["_part", *groups]).withColumn(out, F.col("_before") + F.col("_local")).drop(
        "_part", "_mid", "_local", "_before"
    )
