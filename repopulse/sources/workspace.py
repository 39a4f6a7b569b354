"""Where jobs write: a folder under the cluster's shared checkpoint directory.

Results, bronze tables and streaming checkpoints go below
``<spark.checkpoint.dir>/repopulse``.  On a cluster that setting must name a
shared file system; only a local-mode session without it gets a fresh
temporary folder, so the same code runs unchanged in tests.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: How stored tables are compressed: a third smaller than by Spark's default, at about the same speed.
COMPRESSION = "zstd"
_LOCAL_ROOTS: dict[int, str] = {}


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for everything the library writes."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on a shared file system")
        root = _LOCAL_ROOTS.setdefault(id(sc), tempfile.mkdtemp(prefix="repopulse-"))
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/") + "/repopulse"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one invocation of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{workspace_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing what a failed attempt left) and read it back."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


@contextmanager
def open_folders(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task write to up to ``most`` partition folders side by side.

    Otherwise Spark sorts all rows of a task by their folder before it writes
    them, in memory or on disk.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def publish(df: DataFrame, job: str, table: str | None = None) -> DataFrame:
    """Materialise a job's result table in a fresh folder and return it from storage.

    Reading the written table back cuts the lineage, so a lost executor
    never forces the whole job to be recomputed from the raw exports.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/{table or job}"
    return write_parquet(df, path)


def materialize(df: DataFrame, layer: str, name: str, kind: str = "table") -> DataFrame:
    """Publish a model in its layer: a temporary view ``<layer>_<name>`` or a table rebuilt in the workspace."""
    if kind == "view":
        df.createOrReplaceTempView(f"{layer}_{name}")
        return df
    if kind != "table":
        raise ValueError(f"unknown materialization {kind!r}")
    return publish(df, layer, name)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the workspace's checkpoint folder (resolved first if the session has none)."""
    workspace_root(df.sparkSession)
    return df.checkpoint()
