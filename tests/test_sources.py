"""CSV export reading and the weekly ingest rules, on small files the tests write."""

import gzip
import os
import random
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import types as T
from repopulse.sources.tables import KeyedTable

SCHEMA = T.StructType([
    T.StructField("k", T.StringType()), T.StructField("m", T.StringType()), T.StructField("z", T.LongType()),
    T.StructField("n", T.TimestampNTZType()), T.StructField("export_file", T.StringType()),
])


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_a_first_update_runs_its_merge_once(spark):
    """It may be as large as the table, so it is not run just to choose the number of buckets."""
    merged = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            merged.add(len(frame))
            yield frame

    rows = spark.createDataFrame([(str(k), k) for k in range(200)], "k string, z int")
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), ["k"], bucket_rows=50)
    first = table.update(rows, lambda current, new: new.mapInPandas(counted, new.schema))
    assert first.row_count == merged.value == 200 and len(first.paths) == 8
