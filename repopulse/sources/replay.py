"""What a bronze table holds after its exports were loaded one date after another, without loading them so often.

The date at which a key was first or last exported decides which of its rows
remain, so one grouping by key stands for any number of weekly loads.  Keys
with a NULL part match nothing: their rows are always added and never replaced.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import export_date
from repopulse.sources.loads import MODES


def _dated(exports: DataFrame, keys: list[str], strategy: str) -> tuple[DataFrame, Column]:
    """The exports with the date of their load as ``_run``, and whether a row's key is complete."""
    if strategy not in MODES:
        raise ValueError(f"unknown load strategy {strategy!r}")
    return exports.withColumn("_run", export_date(F.col("export_file"))), reduce(and_, (F.col(k).isNotNull() for k in keys))


def loaded_rows(exports: DataFrame, keys: list[str], strategy: str) -> DataFrame:
    """The rows of a table after one load per export date.

    ``append`` keeps a key's rows of the first date that has it, ``upsert``
    those of the last, ``replace`` all rows of all dates.
    """
    rows, complete = _dated(exports, keys, strategy)
    if strategy == "replace":
        return exports
    pick = F.min if strategy == "append" else F.max
    decided = rows.where(complete).withColumn("_kept", pick("_run").over(Window.partitionBy(*keys))).where("_run = _kept")
    return decided.select(exports.columns).unionByName(rows.where(~complete).select(exports.columns))


def load_report(exports: DataFrame, keys: list[str], strategy: str) -> DataFrame:
    """``export_date``, ``mode`` and ``row_count`` of the table after each of its loads."""
    rows, complete = _dated(exports, keys, strategy)
    added = F.col("_n")
    if strategy == "replace":
        sizes = rows.groupBy("_run").agg(F.count(F.lit(1)).alias("_n"))
    else:
        of_key = Window.partitionBy(*keys).orderBy("_run")
        before = F.lag("_n").over(of_key)
        change = F.when(before.isNull(), added).otherwise(F.lit(0) if strategy == "append" else added - before)
        by_key = rows.where(complete).groupBy(*keys, "_run").agg(F.count(F.lit(1)).alias("_n")).select("_run", change.alias("_n"))
        sizes = by_key.unionByName(rows.where(~complete).groupBy("_run").agg(F.count(F.lit(1)).alias("_n")))
    # One row per date from here on.
    dates = Window.orderBy("_run")
    mode = F.when(F.row_number().over(dates) == 1, "CREATE").otherwise(MODES[strategy])
    return sizes.groupBy("_run").agg(F.sum("_n").alias("_n")).select(F.col("_run").alias("export_date"), mode.alias("mode"), F.sum("_n").over(dates).alias("row_count"))
