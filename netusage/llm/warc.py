"""Web archive records kept as a table of chunks.

A record is one or more rows of (record_id, copy, chunk).  Chunk 0 carries the
record's WARC and HTTP headers; each chunk carries a slice of the payload, the
SHA-1 of the payload up to its end, and one over the digests of all slices so
far, which tells their order without their bytes.  The header and the slices in order, closed by two
line ends, are the record of a WARC 1.1 file.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.llm.common import stored, to_batches

CHUNKS = pa.schema(
    [
        ("record_id", pa.string()),
        ("copy", pa.int64()),
        ("chunk", pa.int32()),
        ("header", pa.binary()),
        ("data", pa.binary()),
        ("data_sha1", pa.string()),
        ("payload_sha1", pa.string()),
        ("order_sha1", pa.string()),
    ]
)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def header(page_id: int | None, url: str | None, size: int, sha1: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """WARC and HTTP headers of a record; a revisit has no payload behind them."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "WARC-Refers-To": record_name(refers_to) if revisit else "",
        "WARC-Profile": SAME_PAYLOAD if revisit else "",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else size)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def write_archive(pages: DataFrame, path: str, least_shared: int = 1000, chunk_bytes: int = 1 << 20) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as chunks below ``path``.

    The payload is the html in UTF-8; null is empty.  Of records with equal
    payloads of ``least_shared`` bytes or more, the one with the largest page_id
    is the response and the others revisit it.  Rows that repeat that page_id
    are responses too; a row without page_id is one only where no other has the
    payload.  ``copy`` tells records of one page_id apart.  An empty table gives an empty archive.

    Spark slices each payload; the digests are carried from slice to slice, so
    no Python worker holds more than a few slices of ``chunk_bytes``.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.length("payload"), "sha1": F.sha1("payload")})
    shared = rows.where(F.col("size") >= least_shared).groupBy("sha1")
    shared = stored(shared.agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    revisit = F.expr("size >= %d and first is not null and not page_id <=> first" % least_shared)
    rows = rows.join(shared, "sha1", "left").withColumn("revisit", revisit)
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    data = rows.withColumns({"data": F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload")), "copy": F.monotonically_increasing_id()})
    last = F.greatest(F.ceil(F.length("data") / chunk_bytes) - 1, F.lit(0)).cast("int")
    slices = data.withColumn("chunk", F.explode(F.sequence(F.lit(0), last)))
    part = F.substring("data", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))
    slices = slices.select("page_id", "url", "size", "sha1", "first", "revisit", "copy", "chunk", part.alias("data"))

    def seal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks():
            payload = order = None
            for batch in batches:
                for page_id, url, size, sha1, first, revisit, copy, chunk, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    head = None
                    if chunk == 0:  # the slices of a record follow each other
                        payload, order = hashlib.sha1(), hashlib.sha1()
                        head = header(page_id, url, size, sha1, first, revisit, date)
                    own = hashlib.sha1(part).hexdigest()
                    payload.update(part)
                    order.update(own.encode())
                    yield record_name(page_id), copy, chunk, head, part, own, payload.hexdigest(), order.hexdigest()

        yield from to_batches(chunks(), CHUNKS)

    columns = "record_id string, copy long, chunk int, header binary, data binary, data_sha1 string, payload_sha1 string, order_sha1 string"
    slices.mapInArrow(seal, columns).write.parquet(path)


def read_archive(chunks: DataFrame) -> DataFrame:
    """One row per record of a written archive, checked against its digests.

    Columns: page_id, payload_bytes, payload_digest (of the full payload, also
    for revisits), record_type, refers_to and url.  A damaged, missing or
    misplaced chunk fails the read.
    """
    intact = F.sha1("data") == F.col("data_sha1")
    slices = chunks.select(
        "record_id", "copy", "chunk", "payload_sha1", "order_sha1",
        F.col("header").cast("string").alias("header"),
        F.length("data").alias("bytes"),
        F.when(intact, F.col("data_sha1")).otherwise(F.raise_error(F.concat(F.lit("damaged chunk of "), "record_id"))).alias("own"),
    )
    records = slices.groupBy("record_id", "copy").agg(
        F.max("header").alias("header"),
        F.sum("bytes").alias("stored"),
        F.max_by("payload_sha1", "chunk").alias("digest"),
        F.max_by("order_sha1", "chunk").alias("order"),
        F.array_sort(F.collect_list(F.struct("chunk", "own"))).alias("parts"),
    )
    field = lambda pattern: F.nullif(F.regexp_extract("header", pattern, 1), F.lit(""))
    one = records.select(
        field(r"WARC-Record-ID: <urn:page:(-?\d+)>").cast("long").alias("page_id"),
        field(r"HTTP/1.1 200 OK\r\n[^\r]*\r\nContent-Length: (\d+)").cast("long").alias("payload_bytes"),
        field(r"WARC-Payload-Digest: sha1:(\w+)").alias("payload_digest"),
        field(r"WARC-Type: (\w+)").alias("record_type"),
        field(r"WARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        field(r"WARC-Target-URI: ([^\r]*)").alias("url"),
        "stored", "digest",
        (F.sha1(F.array_join("parts.own", "").cast("binary")) == F.col("order")).alias("ordered"),
    )
    whole = F.expr("ordered and (record_type = 'revisit' or (stored = payload_bytes and digest = payload_digest))")
    checked = F.when(whole, F.col("payload_digest")).otherwise(F.raise_error(F.lit("a record lacks chunks or has them out of order")))
    return one.withColumn("payload_digest", checked).drop("stored", "digest", "ordered")
