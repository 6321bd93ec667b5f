"""Benchmark passages in training documents, found by spaced seeds.

A seed is a mask over neighbouring words; its hash ignores the masked-out ones,
so a passage is found even where words of it were replaced.  Test and training
hashes are joined, and the words around each hit are compared place by place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.llm.common import constants, documents, mix, stored, to_batches, word_hashes

SEEDS = tuple(tuple(i for i, x in enumerate(mask) if x == "1") for mask in ("1111011", "110010100111", "11101000101001", "110100111"))
"""Places of a run of words that a hash takes in."""

PASSAGE = 15
"""Words that must stand side by side, in both texts, with few of them replaced."""

MARGIN = PASSAGE - 1
SPAN = max(s[-1] for s in SEEDS) + 1
WIDTH = SPAN + 2 * MARGIN
FILTER_BITS = 1 << 24
"""Size of the filter of benchmark hashes that every task holds: 2 MB."""

HITS = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("place", pa.int64()), ("words", pa.int64()), ("around", pa.binary())])
HIT_COLUMNS = "id long, key long, place long, words long, around binary"
NO_WORD = bytes(i for i in range(128) if not chr(i).isalnum())
SPACES = bytes.maketrans(NO_WORD, b" " * len(NO_WORD))


def word_list(text: str) -> list[bytes]:
    """Lower-case words; ASCII signs and white space separate them."""
    return text.lower().encode().translate(SPACES).split()


def seed_keys(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each seed, the hashes at all places where it fits."""
    for k, seed in enumerate(SEEDS):
        n, factors = len(words) - seed[-1], constants(20 + k, len(seed))
        if n > 0:
            yield mix(sum(words[i : i + n] * f for i, f in zip(seed, factors, strict=True)))


def hits(ids: str, wanted: np.ndarray | None):
    """Rows of seed hashes with the words around them; ``wanted`` is the benchmark's filter."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for name, text in zip(batch[ids], batch["text"], strict=True):
                    words = word_hashes(word_list(text.as_py() or ""))
                    padded = None
                    for keys in seed_keys(words):
                        found = np.arange(len(keys))
                        if wanted is not None:
                            bits = keys % np.uint64(FILTER_BITS)
                            found = np.flatnonzero(wanted[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1)
                        for i in found.tolist():
                            if padded is None:
                                padded = np.zeros(len(words) + 2 * MARGIN + SPAN, "<u2")
                                padded[MARGIN : MARGIN + len(words)] = words % np.uint64(65_535) + np.uint64(1)
                            yield name.as_py(), int(keys[i].view(np.int64)), i, len(words), padded[i : i + WIDTH].tobytes()

        yield from to_batches(rows(), HITS)

    return read


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Documents that hold passages of benchmark items: one row per (doc_id, item_id).

    ``doc_id`` and ``item_id`` are given when, somewhere, ``PASSAGE`` words in a
    row agree place by place in at least ``least`` of them; items shorter than
    that, but with seven words or more, must agree as a whole.  Shorter items
    can't tell a leak from chance and aren't sought.  Further columns: matched
    (most agreeing words of a passage) and place (its first hit, in words).
    Null texts and rows without id are never leaks; repeated rows give one row.

    Tasks keep only hashes that pass a filter of fixed size made from the
    benchmark's, so little of the corpus is shuffled, however large either is.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    items = stored(items.mapInArrow(hits("item_id", None), HIT_COLUMNS), "benchmark-seeds")
    bits = items.select(F.pmod(F.expr(f"key % {FILTER_BITS} + {FILTER_BITS}"), F.lit(FILTER_BITS)).alias("bit"))
    octets = bits.groupBy((F.col("bit") / 8).cast("int").alias("octet")).agg(F.bit_or(F.expr("shiftleft(1, int(bit % 8))")).alias("set"))
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for octet, value in octets.toLocalIterator():
        wanted[octet] = value
    found = documents(docs).where("doc_id is not null").mapInArrow(hits("doc_id", wanted), HIT_COLUMNS)
    pairs = found.select(F.col("id").alias("doc_id"), "key", "place", "around").join(
        items.select(F.col("id").alias("item_id"), "key", "words", F.col("around").alias("item")), "key"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ours, theirs = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, WIDTH) for c in ("around", "item"))
            same = np.cumsum((ours == theirs) & (theirs > 0), axis=1, dtype=np.int64)
            same = np.concatenate([np.zeros((len(same), 1), np.int64), same], axis=1)
            matched = (same[:, PASSAGE:] - same[:, :-PASSAGE]).max(axis=1)
            needed = least * np.minimum(batch["words"].to_numpy(), PASSAGE)
            columns = [batch["doc_id"], batch["item_id"], batch["place"], pa.array(matched)]
            made = pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "place", "matched"])
            yield made.filter(pa.array(matched >= needed))

    checked = pairs.select("doc_id", "item_id", "place", "words", "around", "item").mapInArrow(
        compare, "doc_id long, item_id long, place long, matched long"
    )
    return checked.groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"), F.min("place").alias("place"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    found = stored(leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(found, docs["doc_id"].cast("long") == found["doc_id"], "left_anti")
