"""Exact duplicates by an extendible-hash index on shared files.

The index has an entry for every different text.  Its directory is as long as a
power of two and is looked up by the first bits of a text's hash.  While a
bucket holds more entries than it may, the directory doubles and that bucket
splits; the others stay, and several places of the directory then lead to them.
Files hold whole ranges of buckets, each written by the task that owns it.

Texts with the same hash are chained: they get an entry each, told apart by
comparing their bytes.  Copies that one task reads are combined before they
move, so a text that fills a third of the table is no burden to its owner.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.sources.workspace import publish

#: Entries that a bucket may hold.
CAPACITY = 10_000
#: How often the directory may double beyond the depth at which buckets are half full on average.
SPLITS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text that is compared: A to Z in lower case, NULL as an empty text."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def _place(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory(entries: DataFrame, size: int, capacity: int = CAPACITY) -> tuple[DataFrame, int]:
    """``place`` and ``bucket`` for every place of the directory in use, and the directory's depth in bits.

    Starts with buckets that are over half full if the ``size`` entries spread
    evenly, and splits each one until it holds at most ``capacity`` or the
    directory has doubled SPLITS times.  A bucket is named for its first place.
    """
    first = ceil(log2(max(1, size / capacity)))
    depth = first + SPLITS
    places = entries.groupBy(_place(F.col("key"), depth).alias("place")).agg(F.count(F.lit(1)).alias("n"))
    bucket = F.col("place")
    for doubled in range(SPLITS - 1, -1, -1):  # from the last doubling back: a bucket is the widest range that is not overfull
        start = F.shiftleft(F.shiftrightunsigned("place", SPLITS - doubled), SPLITS - doubled)
        held = F.sum("n").over(Window.partitionBy(F.shiftrightunsigned("place", SPLITS - doubled)))
        bucket = F.when(held <= capacity, start).otherwise(bucket)
    return places.select("place", bucket.alias("bucket")), depth


def build_index(texts: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, DataFrame, int]:
    """The stored index of a table of ``id`` and ``text``, its directory and the directory's depth.

    An entry has ``bucket``, ``key`` (the hash), ``text_sha256``, ``keep_id``
    (the largest id) and ``group_size``.
    """
    compared = texts.groupBy(F.xxhash64("text").alias("key"), "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = publish(compared.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "exact_duplicates", "entries")
    places, depth = directory(entries, entries.count(), capacity)
    places = publish(places, "exact_duplicates", "directory")
    placed = entries.withColumn("place", _place(F.col("key"), depth)).join(places, "place").drop("place")
    owned = placed.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key", "text_sha256")
    return publish(owned, "exact_duplicates", "index"), places, depth


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The group of equal texts of every document.

    Texts are equal if they are the same once A to Z are in lower case; NULL
    and empty texts are equal.  Returns one row per document: ``id_col``;
    ``keep_id``, the largest id of its group; ``group_size``; ``kept``, whether
    the document is the one that stays; and ``text_sha256``, the digest of the
    compared text in UTF-8.  A missing id is smaller than all others.  Nothing
    tells rows with the same id and text apart, so they stay or go together.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    index, places, depth = build_index(texts, capacity)
    hashed = texts.select("id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    sought = hashed.withColumn("place", _place(F.col("key"), depth)).join(places, "place")
    found = sought.join(index, ["bucket", "key", "text_sha256"])
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
