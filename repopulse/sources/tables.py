"""Bronze tables on plain Parquet with atomic, restartable commits.

Parquet folders cannot be merged into, deleted from or overwritten while they
are being read.  A :class:`VersionedTable` therefore writes every new state
(or appended slice) to a folder of its own and then records the version in a
small JSON manifest.  A version becomes visible only once its manifest line
exists, so a job stopped half-way leaves the previous version intact, and a
rerun with the same ``run_id`` finds its version already committed instead of
applying the change twice.

A :class:`KeyedTable` also spreads its rows over buckets by key.  An update
writes only the buckets whose keys it touches; the new version refers to the
folders of all others as they are.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.sources.workspace import COMPRESSION

_MANIFEST = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("row_count", T.LongType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
])


class VersionedTable:
    """A table stored under ``path`` as data folders plus a version manifest.

    ``watched`` names conditions in SQL.  A commit counts the rows that meet
    them while it writes these rows, and keeps the table's totals with the new
    version, so that nobody has to read the table to know them.
    """

    def __init__(self, spark: SparkSession, path: str, watched: dict[str, str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.watched = watched or {}
        self._known: list[Row] | None = None

    @property
    def _manifest_path(self) -> str:
        return f"{self.path}/_manifest"

    def versions(self, refresh: bool = False) -> list[Row]:
        """Committed versions, oldest first (one small row per commit).

        The manifest is read once per object and then kept up to date by
        :meth:`commit`; a table has one writer at a time.
        """
        if self._known is not None and not refresh:
            return list(self._known)
        try:
            rows = self.spark.read.schema(_MANIFEST).json(self._manifest_path).collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                rows = []
            else:
                raise
        self._known = sorted(rows, key=lambda r: r.version)
        return list(self._known)

    def head(self) -> Row | None:
        found = self.versions()
        return found[-1] if found else None

    def exists(self) -> bool:
        return self.head() is not None

    def row_count(self) -> int | None:
        head = self.head()
        return None if head is None else head.row_count

    def read(self, version: Row | None = None) -> DataFrame | None:
        """The table at its latest (or a given) version; ``None`` if never written."""
        head = version or self.head()
        if head is None:
            return None
        schema = T.StructType.fromJson(json.loads(head.schema_json))
        if not head.paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*head.paths)

    def commit(self, df: DataFrame, mode: str, run_id: str | None = None) -> Row:
        """Replace the table with ``df`` or append ``df`` to it, atomically.

        ``mode`` is ``"replace"`` or ``"append"``.  Appends add a folder and
        never rewrite earlier ones.  Returns the committed manifest row.
        """
        if mode not in ("replace", "append"):
            raise ValueError(f"unknown commit mode {mode!r}")
        run_id = run_id or uuid.uuid4().hex
        if done := self.committed(run_id):
            return done
        head = self.head()
        folder = f"{self.path}/data/{run_id}"
        counts = self._write_watched(df, folder)
        added = self.spark.read.parquet(folder).count()
        if mode == "append" and head is not None:
            before = head.counts or {}
            counts = {name: before[name] + n for name, n in counts.items() if name in before}
            paths, total = list(head.paths) + [folder], head.row_count + added
        else:
            paths, total = [folder], added
        return self.record([(run_id, mode, paths, total)], df.schema, counts)[0]

    def _write_watched(self, df: DataFrame, folder: str) -> dict[str, int]:
        """Write ``df`` and count the rows that meet the watched conditions on their way."""
        seen = Observation()
        if self.watched:
            df = df.observe(seen, *(F.count_if(F.expr(condition)).alias(f"c{k}") for k, condition in enumerate(self.watched.values())))
        df.write.mode("overwrite").parquet(folder, compression=COMPRESSION)
        found = seen.get if self.watched else {}
        return {name: found.get(f"c{k}") or 0 for k, name in enumerate(self.watched)}

    def committed(self, run_id: str) -> Row | None:
        """The version that ``run_id`` committed, if it did."""
        return next((v for v in self.versions() if v.run_id == run_id), None)

    def _record(self, run_id: str, mode: str, paths: list[str], row_count: int, schema: T.StructType) -> Row:
        """Make a written version visible."""
        return self.record([(run_id, mode, paths, row_count)], schema)[0]

    def record(self, written: list[tuple[str, str, list[str], int]], schema: T.StructType, counts: dict[str, int] | None = None) -> list[Row]:
        """Make several written versions visible at once, each given as run id, mode, folders and row count."""
        head = self.head()
        first = head.version + 1 if head else 1
        rows = [Row(version=k, run_id=run_id, mode=mode, paths=paths, row_count=n, schema_json=json.dumps(schema.jsonValue()), counts=counts) for k, (run_id, mode, paths, n) in enumerate(written, first)]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").json(self._manifest_path)
        self._known = [*self.versions(), *rows]
        return rows


#: Rows of a bucket on average, before a table gets twice as many buckets.
BUCKET_ROWS = 250_000
_BUCKET = "_bucket"
#: Takes rows and the columns that are equal for one key, and returns the rows that stay.
Choice = Callable[[DataFrame, list[str]], DataFrame]


class KeyedTable(VersionedTable):
    """A versioned table in buckets by key.

    Rows with the same key lie in one bucket; rows with a NULL in their key
    belong to no entity and are spread by all of their columns.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], bucket_rows: int = BUCKET_ROWS):
        super().__init__(spark, path)
        self.keys, self.bucket_rows = keys, bucket_rows

    def _buckets(self) -> tuple[int, dict[int, str]]:
        """How many buckets the table has, and the folders of those with rows."""
        head = self.head()
        folders = {int(m[2]): m[0] for p in (head.paths if head else ()) if (m := re.fullmatch(rf".*/of-(\d+)/{_BUCKET}=(\d+)", p))}
        return (int(re.search(r"/of-(\d+)/", head.paths[0])[1]) if folders else 0), folders

    def _placed(self, df: DataFrame, buckets: int) -> DataFrame:
        complete = reduce(and_, (F.col(k).isNotNull() for k in self.keys))
        return df.withColumn(_BUCKET, F.pmod(F.when(complete, F.xxhash64(*self.keys)).otherwise(F.xxhash64(*df.columns)), F.lit(buckets)).cast("int"))

    def _write(self, df: DataFrame, run_id: str, buckets: int, choose: Choice | None = None) -> tuple[dict[int, str], int]:
        folder = f"{self.path}/data/{run_id}/of-{buckets}"
        placed = self._placed(df, buckets).repartition(_BUCKET)
        if choose:  # rows that share bucket and key are in one task already
            placed = choose(placed, [_BUCKET, *self.keys])
        placed.write.mode("overwrite").partitionBy(_BUCKET).parquet(folder, compression=COMPRESSION)
        try:
            counts = self.spark.read.parquet(folder).groupBy(_BUCKET).count().collect()
        except AnalysisException as err:  # no row at all
            if "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            counts = []
        return {r[_BUCKET]: f"{folder}/{_BUCKET}={r[_BUCKET]}" for r in counts}, sum(r["count"] for r in counts)

    def commit(self, df: DataFrame, mode: str = "replace", run_id: str | None = None) -> Row:
        """Replace the table with ``df``."""
        if mode != "replace":
            raise ValueError("rows are added to a keyed table by an update")
        run_id = run_id or uuid.uuid4().hex
        if done := self.committed(run_id):
            return done
        return self._replace(df, run_id, df.count())

    def _replace(self, df: DataFrame, run_id: str, rows: int, choose: Choice | None = None) -> Row:
        """Write the table anew, with buckets for about so many rows."""
        buckets = 1 + rows // self.bucket_rows
        folders, total = self._write(df, run_id, 1 << (buckets - 1).bit_length(), choose)
        return self._record(run_id, "replace", list(folders.values()), total, df.schema)

    def update(self, incoming: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame], run_id: str | None = None, choose: Choice | None = None) -> Row:
        """Commit ``merge(rows, incoming)``, which changes no key that is not in ``incoming``.

        ``merge`` gets the rows of the buckets that ``incoming`` touches and
        returns all rows that these hold from now on.  ``choose`` may then drop
        some by comparing those of one key, which costs no further shuffle.
        ``incoming`` is read more than once, so it should be stored.
        """
        run_id = run_id or uuid.uuid4().hex
        if done := self.committed(run_id):
            return done
        head, (buckets, folders) = self.head(), self._buckets()
        if not folders or head.row_count > 2 * buckets * self.bucket_rows:
            # The merge is not run just to count its rows.
            return self._replace(merge(self.read(), incoming), run_id, (head.row_count if head else 0) + incoming.count(), choose)
        touched = {r[0] for r in self._placed(incoming, buckets).select(_BUCKET).distinct().collect()}
        if not touched:
            return self._record(run_id, "update", head.paths, head.row_count, T.StructType.fromJson(json.loads(head.schema_json)))
        old = [folders[b] for b in sorted(touched & folders.keys())]
        schema = T.StructType.fromJson(json.loads(head.schema_json))
        current = self.spark.read.schema(schema).parquet(*old) if old else self.spark.createDataFrame([], schema)
        written, added = self._write(merge(current, incoming).select(*schema.names), run_id, buckets, choose)
        kept = {b: p for b, p in folders.items() if b not in touched}
        return self._record(run_id, "update", [*kept.values(), *written.values()], head.row_count - current.count() + added, schema)
