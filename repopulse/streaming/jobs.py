"""Streaming ingestion and state maintenance from landing export files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.functions import export_date, utc_instant
from repopulse.operators import history
from repopulse.sources.tables import VersionedTable


_DAY_US = 86_400_000_000
#: Keys that a stream remembers for good lie on disk, not on the heap; a batch saves only what it changed.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, keeps its checkpoint and writes its tables."""

    landing: str
    checkpoint: str
    output: str


def export_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Export files arriving in ``landing`` (Parquet), oldest first, ``files_per_batch`` per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop.

    Every batch opens and saves each partition of the state, however few rows
    it brings.  State on disk needs no small partitions, so there are no more
    of them than tasks that run at once.
    """
    spark = SparkSession.active()
    conf = spark.conf
    settings = _STATE | {_PARTITIONS: str(min(int(conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism))}
    saved = {k: conf.get(k, None) for k in settings}
    for k, v in settings.items():
        conf.set(k, v)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for k, v in saved.items():
            conf.unset(k) if v is None else conf.set(k, v)
    if query.exception() is not None:
        raise query.exception()


def _append_batch(output: str):
    """A foreachBatch sink that appends each batch as its own folder, overwritten on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id:08d}")

    return write


def _read_batches(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema.add("batch", T.LongType())).parquet(output)


# ---------------------------------------------------------------- commits


def stream_commit_ingest(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    """Append each commit once, at its first arrival, to an append-only table.

    Rows without a sha are dropped; a commit is ``(repo_full_name, sha)``.
    The set of commits already seen lives in the streaming state store.
    """
    stream = export_stream(spark, paths.landing, schema).where(F.col("sha").isNotNull())
    first = stream.dropDuplicates(["repo_full_name", "sha"])
    _run(first.writeStream.format("parquet").option("path", paths.output).outputMode("append"), paths.checkpoint)
    return spark.read.schema(schema).parquet(paths.output)


@dataclass
class StreamResult:
    table: DataFrame
    late_rows: int


def stream_daily_commit_counts(spark: SparkSession, paths: StreamPaths, schema: T.StructType, delay: timedelta = timedelta(days=3)) -> StreamResult:
    """Daily commit counts per repository by committer date, with a watermark of ``delay``.

    A commit counts once, at its first arrival, whatever dates later copies
    state.  The watermark is the largest date of all earlier batches minus
    ``delay``; rows before it are dropped and counted, rows on it stay.  Each
    batch appends one narrow row per commit: when it arrived in time, if it
    did, and how many of its rows were late.  The first of a commit's rows
    counts, and the watermark too is found in them after a restart.
    """
    behind = delay // timedelta(microseconds=1)
    commits = export_stream(spark, paths.landing, schema).where(F.col("sha").isNotNull() & F.col("committer_date").isNotNull())
    timed = commits.select("repo_full_name", "sha", F.unix_micros(utc_instant(F.col("committer_date"))).alias("at"))
    stored = T.StructType.fromDDL("repo_full_name string, sha string, at long, newest long, late long")
    newest: dict[int, int | None] = {}

    def add(batch: DataFrame, batch_id: int) -> None:
        if not newest and batch_id:
            newest[-1] = _read_batches(spark, paths.output, stored).where(F.col("batch") < batch_id).agg(F.max("newest")).first()[0]
        known = [at for at in newest.values() if at is not None]
        late = F.col("at") < F.lit(max(known) - behind) if known else F.lit(False)
        seen = Observation()
        arrived = batch.observe(seen, F.max("at").alias("newest")).groupBy("repo_full_name", "sha")
        _append_batch(paths.output)(arrived.agg(F.min(F.when(~late, F.col("at"))).alias("at"), F.max("at").alias("newest"), F.count_if(late).alias("late")), batch_id)
        newest[batch_id] = seen.get.get("newest")

    _run(timed.writeStream.foreachBatch(add), paths.checkpoint)
    arrivals = _read_batches(spark, paths.output, stored)
    first = arrivals.where("at IS NOT NULL").groupBy("repo_full_name", "sha").agg(F.min(F.struct("batch", "at"))["at"].alias("at"))
    day = F.date_from_unix_date(((F.col("at") - F.pmod("at", F.lit(_DAY_US))) / _DAY_US).cast("int"))
    table = first.groupBy("repo_full_name", day.alias("activity_date")).agg(F.count(F.lit(1)).alias("commits"))
    return StreamResult(table, arrivals.agg(F.sum("late")).first()[0] or 0)


# ---------------------------------------------------------------- latest state per key


def arrival_order(extra: list | None = None):
    """Order that prefers the latest ``updated_at``, then the earlier export file (the earlier arrival).

    Export files arrive in the order of the date in their names, so negating
    that date ranks an earlier arrival higher among equal timestamps.
    """
    return F.struct(F.col("updated_at"), (-F.unix_date(export_date(F.col("export_file")))).alias("_arrival"), *(extra or []))


def _latest_state(spark: SparkSession, paths: StreamPaths, stream: DataFrame, keys: list[str], order) -> DataFrame:
    """The row of each key that ranks highest by ``order`` among all rows seen so far.

    Each batch appends the best row that its export has for a key.  These
    slices are the state: it is never rewritten, and the best row of all
    slices is worked out once, when the run ends.
    """
    rest = [c for c in stream.columns if c not in keys]

    def best(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_r")).select(*keys, "_r.*")

    append = _append_batch(paths.output)
    _run(stream.writeStream.foreachBatch(lambda batch, batch_id: append(best(batch), batch_id)), paths.checkpoint)
    return best(_read_batches(spark, paths.output, T.StructType(stream.schema.fields)))


def stream_issue_latest_state(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    """Latest known state of every real issue; a row replaces the stored one only if strictly newer."""
    issues = export_stream(spark, paths.landing, schema).where(
        (F.col("is_pull_request") == F.lit(False)) & F.col("issue_number").isNotNull()
    )
    # Equal timestamps within one file: the larger label text, so reruns agree.
    order = arrival_order([F.array_join("labels", "\u001f")])
    return _latest_state(spark, paths, issues, ["repo_full_name", "issue_number"], order)


def stream_open_pr_gauge(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    """Per repository: pull requests, open ones and merged ones, from each pull request's latest state."""
    prs = export_stream(spark, paths.landing, schema).where(F.col("pr_number").isNotNull())
    prs = prs.select("repo_full_name", "pr_number", "updated_at", "closed_at", "merged_at", "export_file")
    state = _latest_state(spark, paths, prs, ["repo_full_name", "pr_number"], arrival_order())
    return state.groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if(F.col("closed_at").isNull()).alias("open_prs"),
        F.count_if(F.col("merged_at").isNotNull()).alias("merged_prs"),
    )


# ---------------------------------------------------------------- repository history


def stream_repository_snapshot(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    """Type-2 repository history maintained as each export file arrives.

    Every micro-batch goes through :func:`repopulse.operators.history.apply_exports`,
    which names the table's versions for the exports, so a replayed batch
    changes nothing and closed versions are never rewritten.
    """
    table = VersionedTable(spark, paths.output)

    def apply(batch: DataFrame, batch_id: int) -> None:
        history.apply_exports(table, batch)

    _run(export_stream(spark, paths.landing, schema).writeStream.foreachBatch(apply), paths.checkpoint)
    return table.read()
