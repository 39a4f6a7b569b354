"""Web archives: write captures as WARC files, read them back, and assemble each capture's records.

A capture is a request, a response and metadata, joined by the record ids that
they name in ``WARC-Concurrent-To``.  Here request and metadata name the
response; other archives may link them otherwise.  A capture whose payload another one already stored is a revisit: its record has the payload's
digest and refers to the stored response.
"""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.graph import connected_components
from repopulse.sources.workspace import checkpointed, publish

#: Payload bytes in a file, about: a file is read by one task.
FILE_BYTES = 128 << 20
_CRLF = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "record_id string, type string, target_uri string, date string, concurrent_to array<string>, refers_to string, payload_digest string, payload_bytes long, block binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base32, the usual spelling in archives."""
    bits = [F.lpad(F.conv(F.substring(F.sha1(payload), start, 5), 16, 32), 4, "0") for start in range(1, 40, 5)]
    return F.translate(F.upper(F.concat(*bits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(capture: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat(F.lit(f"{kind} "), F.coalesce(capture.cast("string"), F.lit("")))), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: str | Column, record_id: Column, block: Column, *fields: Column) -> Column:
    """A record without its closing line breaks; ``fields`` that are NULL are left out."""
    head = F.concat_ws(_CRLF, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind if isinstance(kind, Column) else F.lit(kind)), F.concat(F.lit("WARC-Record-ID: "), record_id), *fields, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(head, F.lit(_CRLF * 2), block)


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write compressed WARC files of about ``file_bytes`` payload bytes to the new folder ``path``, three records per page.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is stored and the others revisit it.  Ids are unique
    and sortable.  The metadata record tells the capture's id, the payload's
    size and, for a revisit, the id of the stored page.  A NULL payload is an
    empty one; a NULL URL leaves out the target.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\x00-\x20]", "%20").alias("url"), payload.alias("payload"))
    digests = publish(pages.select("id", payload_digest(F.col("payload")).alias("digest"), F.octet_length("payload").alias("size")), "warc", "digests")
    stored = checkpointed(digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    first_one = F.when((F.col("size") >= least_bytes) & (F.col("id") > F.col("stored")), F.col("stored"))
    known = digests.join(stored, "digest", "left").select("id", "digest", first_one.alias("stored"))
    files = 1 + (digests.agg(F.sum("size")).first()[0] or 0) // file_bytes
    files = max(files, pages.sparkSession.sparkContext.defaultParallelism)
    pages = pages.repartition(files, "id").join(known, "id")

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value))

    first, own = F.col("stored").isNull(), _record_id(F.col("id"), "response")
    shared = [field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), field("WARC-Target-URI", F.col("url"))]
    digest, size = F.col("digest"), F.octet_length("payload").cast("string")
    host, target = (F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^#]*)", k) for k in (1, 2))
    request = F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)), F.lit(f" HTTP/1.1{_CRLF}Host: "), host, F.lit(_CRLF * 2))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=UTF-8{_CRLF}Content-Length: "), size, F.lit(_CRLF * 2), F.when(first, F.col("payload")).otherwise(""))
    about = F.concat_ws(_CRLF, field("capture-id", F.col("id").cast("string")), field("payload-bytes", size), field("stored-as", F.col("stored").cast("string")), F.lit(""))
    of_revisit = [F.when(~first, x) for x in (field("WARC-Profile", _SAME_PAYLOAD), field("WARC-Refers-To", _record_id(F.col("stored"), "response")))]
    records = F.array(
        _record("request", _record_id(F.col("id"), "request"), request, *shared, field("WARC-Concurrent-To", own), field("Content-Type", "application/http; msgtype=request")),
        _record(F.when(first, "response").otherwise("revisit"), own, answer, *shared, *of_revisit, field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)), field("Content-Type", "application/http; msgtype=response")),
        _record("metadata", _record_id(F.col("id"), "metadata"), about, *shared, field("WARC-Concurrent-To", own), field("Content-Type", "application/warc-fields")),
    )
    # Two line breaks end a record, and so they can serve as the writer's line separator.
    pages.select(F.explode(records)).write.option("lineSep", _CRLF * 2).option("compression", "gzip").text(path)


def records(data: bytes) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """The header fields, each a list of values under its name in lower case, and the block of every record of an archive."""
    stream = gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"no record begins at {line[:40]!r}")
            continue
        fields: dict[str, list[str]] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        yield fields, stream.read(int(fields["content-length"][0]))


def read_records(spark: SparkSession, path: str, blocks: tuple[str, ...] = ("request", "response", "revisit", "metadata")) -> DataFrame:
    """All records of the archives in a folder, which may be compressed.

    ``payload_digest`` and ``payload_bytes`` are computed from a response's
    payload; a revisit has its header's digest and no size.  Blocks are only
    returned for the record types in ``blocks``.  Each file is read by one
    task, so archives should stay below some hundred megabytes.
    """

    def parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for frame in frames:
            for data in frame["content"]:
                rows, held = [], 0
                for named, block in records(data):
                    fields = {name: values[0] for name, values in named.items()}
                    kind, digest, size = fields.get("warc-type", ""), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
                    if kind == "response":
                        payload = block.partition(b"\r\n\r\n")[2] if "http" in fields.get("content-type", "") else block
                        digest, size = b32encode(sha1(payload).digest()).decode(), len(payload)
                    keep = block if kind in blocks else None
                    rows.append((fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-date"), named.get("warc-concurrent-to", []), fields.get("warc-refers-to"), digest, size, keep))
                    held += len(keep or b"")
                    if held > 16_000_000 or len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInPandas(parsed, RECORD_SCHEMA)


def assemble_captures(found: DataFrame) -> DataFrame:
    """One nested row per capture: the records that name each other as concurrent, in either direction or through others.

    Columns: ``capture`` (the record id of its response or revisit, else the
    one that its records name) and the arrays ``requests``, ``responses`` (with
    revisits) and ``metadata``, by record id.  Records of other types are left
    out; repeated records stay.  Records that have no id and name none form one
    capture.
    """
    kinds = {"requests": ["request"], "responses": ["response", "revisit"], "metadata": ["metadata"]}
    found = found.where(F.col("type").isin([k for kind in kinds.values() for k in kind]))
    # Nearly always the records of a capture name the same one; only where they don't, groups are joined.
    group = F.coalesce(F.get("concurrent_to", F.lit(0)), "record_id")
    grouped = found.withColumn("group", group)
    links = publish(grouped.select("group", "record_id", "concurrent_to"), "warc", "links")
    touched = links.select("group", F.explode(F.array_append(F.coalesce("concurrent_to", F.array().cast("array<string>")), F.col("record_id"))).alias("other"))
    groups = links.select(F.col("group").alias("other")).distinct()
    joined = checkpointed(touched.where(F.col("other") != F.col("group")).join(groups, "other", "left_semi").select("group", "other"))
    if not joined.isEmpty():
        places = checkpointed(connected_components(joined)).toDF("group", "component")
        grouped = grouped.join(places, "group", "left").withColumn("group", F.coalesce("component", "group")).drop("component")
    whole = F.struct("record_id", *(c for c in found.columns if c != "record_id"))
    captures = grouped.groupBy("group").agg(*(F.sort_array(F.collect_list(F.when(F.col("type").isin(kind), whole))).alias(name) for name, kind in kinds.items()))
    return captures.select(F.coalesce(F.get("responses", F.lit(0))["record_id"], "group").alias("capture"), *kinds)
