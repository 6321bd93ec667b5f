"""Training sequences of power-of-two length, none of which crosses a document."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.llm.common import documents, to_batches
from netusage.llm.tokens import encoder

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]
)


def binary_lengths(n: int, longest: int) -> Iterator[int]:
    """``n`` as full sequences of ``longest``, then the powers of two of what remains, largest first."""
    for _ in range(n // longest):
        yield longest
    rest = n % longest
    while rest:
        yield (power := 1 << (rest.bit_length() - 1))
        rest -= power


def pack(docs: DataFrame, vocabulary: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Split every document's ids into sequences of at most ``longest`` ids (a power of two).

    Each document is encoded whole and ends with ``end_id``; its length is
    written as a sum of powers of two, one sequence for each.  Sequences of one
    length form a bucket from which batches are drawn without padding.  A null
    or empty text is the end id alone, repeated rows are packed each for
    itself, and a null doc_id is kept.

    Columns: doc_id, start (ids of the document before the sequence), length,
    doc_tokens, ids (little-endian unsigned 32-bit), sequence_id (unique,
    ascending by bucket) and offset (always 0).  No shuffle is needed: a
    document, however long, is cut where it is read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)

        def pieces():
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    ids = encode(text.as_py()) + end
                    start, total, doc = 0, len(ids) // 4, doc_id.as_py()
                    for length in binary_lengths(total, longest):
                        yield doc, start, length, total, ids[4 * start : 4 * (start + length)]
                        start += length

        yield from to_batches(pieces(), PIECES)
        encode.forget()

    bucket = F.log2("length").cast("long")
    return documents(docs).mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary").select(
        "*",
        (F.shiftleft(bucket, 57) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder for each length."""
    sequences.write.partitionBy("length").parquet(path)
