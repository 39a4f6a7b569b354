"""Declared schemas of the four raw export entities and how to read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _B, _L, _TS = T.StringType(), T.BooleanType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_repositories": _schema(
        ("full_name", _S), ("owner_login", _S), ("description", _S), ("language", _S),
        ("license_name", _S), ("default_branch", _S), ("has_wiki", _B), ("has_pages", _B),
        ("archived", _B), ("stargazers_count", _L), ("forks_count", _L), ("watchers_count", _L),
        ("open_issues_count", _L), ("created_at", _TS), ("updated_at", _TS), ("pushed_at", _TS),
        ("export_file", _S),
    ),
    "raw_commits": _schema(
        ("sha", _S), ("repo_full_name", _S), ("author_login", _S), ("committer_login", _S),
        ("author_date", _TS), ("committer_date", _TS), ("message", _S), ("export_file", _S),
    ),
    "raw_pull_requests": _schema(
        ("repo_full_name", _S), ("pr_number", _L), ("user_login", _S), ("draft", _B),
        ("created_at", _TS), ("updated_at", _TS), ("closed_at", _TS), ("merged_at", _TS),
        ("export_file", _S),
    ),
    "raw_issues": _schema(
        ("repo_full_name", _S), ("issue_number", _L), ("title", _S), ("state", _S),
        ("labels", T.ArrayType(_S, True)), ("comments", _L), ("is_pull_request", _B),
        ("created_at", _TS), ("updated_at", _TS), ("closed_at", _TS), ("export_file", _S),
    ),
}

#: Natural key of each raw entity, as the loader declares it.
RAW_KEYS: dict[str, list[str]] = {
    "raw_repositories": ["full_name"],
    "raw_commits": ["sha"],
    "raw_pull_requests": ["repo_full_name", "pr_number"],
    "raw_issues": ["repo_full_name", "issue_number"],
}

RAW_TABLES = list(RAW_SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy accessors for the four raw export tables stored as Parquet in one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def repositories(self) -> DataFrame:
        return self._read("raw_repositories")

    @property
    def commits(self) -> DataFrame:
        return self._read("raw_commits")

    @property
    def pull_requests(self) -> DataFrame:
        return self._read("raw_pull_requests")

    @property
    def issues(self) -> DataFrame:
        return self._read("raw_issues")

    def table(self, name: str) -> DataFrame:
        return self._read(name)
