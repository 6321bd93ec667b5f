"""Token-id shards compressed by a grammar of frequent pairs (Re-Pair).

A shard replaces its most frequent pairs of neighbouring symbols by new
symbols, again and again.  It keeps the pair behind each new symbol and the
number of ids that the symbol stands for, so any range of ids can be decoded
without the rest of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netusage.llm.common import documents, to_batches
from netusage.llm.tokens import encoder

SHARDS = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("n_ids", pa.int64()),
        ("first_rule", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("rules", pa.binary()),
        ("rule_lengths", pa.binary()),
        ("symbols", pa.binary()),
    ]
)
SHARD_COLUMNS = (
    "part int, start long, n_ids long, first_rule long, doc_ids array<long>, doc_tokens array<long>,"
    " rules binary, rule_lengths binary, symbols binary"
)
SYMBOLS = 1 << 16
"""Ids and new symbols of a shard fit 16 bits as long as the vocabulary does."""


def runs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of ``pairs`` in the order of their values, where each value begins there, and how often it occurs."""
    if pairs.dtype == np.uint32 and len(pairs) < 1 << 32:
        # Value and place in one integer: a plain sort is several times faster than argsort.
        keyed = pairs.astype(np.uint64) << np.uint64(32)
        keyed |= np.arange(len(pairs), dtype=np.uint64)
        keyed.sort()
        places, ordered = (keyed & np.uint64(0xFFFFFFFF)).view(np.int64), keyed >> np.uint64(32)
    else:
        places = np.argsort(pairs, kind="stable")
        ordered = pairs[places]
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return places, firsts, np.diff(firsts, append=len(pairs))


def maybe_frequent(pairs: np.ndarray, least: int) -> np.ndarray:
    """Places of all pairs that occur ``least`` times, and of a few others: those whose hash is as frequent."""
    # A few pairs to a hash keep the table of counts small, which matters more than the pairs let through.
    bits, width = min(max(len(pairs).bit_length() - 2, 8), 24), 8 * pairs.itemsize
    factor = 0x9E3779B97F4A7C15 >> (64 - width) | 1
    hashes = ((pairs * pairs.dtype.type(factor)) >> pairs.dtype.type(width - bits)).astype(np.int64)
    return np.flatnonzero((np.bincount(hashes) >= least).take(hashes))


def compress(ids: np.ndarray, first_rule: int, least: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules (pairs of symbols), ids behind each rule's symbol, and the shortened sequence.

    Each round counts all neighbouring pairs and replaces the most frequent
    ones, up to half of the symbols left, until none occurs ``least`` times or
    no symbol is left.  ``first_rule`` is the first symbol that is no id.
    """
    # Pairs of 16-bit symbols fit 32 bits, which sort and search twice as fast.
    kind, width = (np.uint32, 16) if first_rule < SYMBOLS else (np.uint64, 32)
    symbols, rules, lengths = ids.astype(kind), np.empty((0, 2), kind), np.empty(0, np.uint64)
    room = max(SYMBOLS - first_rule, 0) or SYMBOLS
    # Once all frequent pairs are replaced, only pairs with a symbol from ``new`` on can be frequent.
    new = 0
    while len(symbols) > 1 and len(rules) < room:
        pairs = (symbols[:-1] << kind(width)) | symbols[1:]
        at = np.flatnonzero((symbols[:-1] >= new) | (symbols[1:] >= new)) if new else maybe_frequent(pairs, least)
        pairs = pairs.take(at)
        if not len(pairs):
            break
        places, firsts, counts = runs(pairs)
        frequent = np.flatnonzero(counts >= least)
        share = (room - len(rules) + 1) // 2
        new = 0 if len(frequent) > share else first_rule + len(rules)
        if len(frequent) > share:
            frequent = np.sort(frequent[np.argsort(-counts[frequent], kind="stable")[:share]])
        if not len(frequent):
            break
        found = pairs[places[firsts[frequent]]]
        ranks = np.full(len(counts), -1, np.int32)
        ranks[frequent] = np.arange(len(frequent), dtype=np.int32)
        rank = np.empty(len(pairs), np.int32)
        rank[places] = np.repeat(ranks, counts)
        hits = np.flatnonzero(rank >= 0)
        rank, hits = rank.take(hits), at.take(hits)
        # Of hits that overlap, every other one is replaced.
        begins = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
        order = np.arange(len(hits)) - np.repeat(begins, np.diff(begins, append=len(hits)))
        replaced = np.flatnonzero((order & 1) == 0)
        hits, rank = hits.take(replaced), rank.take(replaced)
        left, right = found >> kind(width), found & kind((1 << width) - 1)
        symbols[hits] = rank.astype(kind) + kind(first_rule + len(rules))
        left_over = np.ones(len(symbols), bool)
        left_over[hits + 1] = False
        symbols = symbols.take(np.flatnonzero(left_over))
        known = np.concatenate([lengths, [np.uint64(1)]]).astype(np.uint64)
        of = lambda side: known[np.where(side >= first_rule, side.astype(np.int64) - first_rule, len(known) - 1)]
        lengths = np.concatenate([lengths, of(left) + of(right)])
        rules = np.concatenate([rules, np.stack([left, right], axis=1)])
    return rules.astype("<u4"), lengths.astype("<u4"), symbols.astype("<u2" if first_rule + len(rules) <= SYMBOLS else "<u4")


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    symbols = symbols.astype("<u4")
    while (inner := symbols >= first_rule).any():
        places = np.cumsum(inner + 1) - inner - 1
        wider = np.empty(len(symbols) + int(inner.sum()), "<u4")
        wider[places] = symbols
        pairs = rules[symbols[inner] - first_rule]
        wider[places[inner]], wider[places[inner] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = wider
    return symbols


def read_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard, decoding only the symbols that cover them."""
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    first_rule, width = shard["first_rule"], "<u2" if shard["first_rule"] + len(rules) <= SYMBOLS else "<u4"
    symbols = np.frombuffer(shard["symbols"], width)
    sizes = np.concatenate([np.ones(first_rule, np.int64), np.frombuffer(shard["rule_lengths"], "<u4")])
    ends = np.cumsum(sizes[symbols])
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[low - 1]) if low else 0
    # Each symbol is expanded once, then copied to all its places.
    symbols, ends = symbols[low:high], ends[low:high] - before
    used = np.flatnonzero(np.bincount(symbols))
    begins = np.zeros(len(sizes), np.int64)
    begins[used] = np.cumsum(sizes[used]) - sizes[used]
    lengths = sizes[symbols]
    places = np.repeat(begins[symbols] - ends + lengths, lengths)
    places += np.arange(len(places))
    return expand(used, rules, first_rule)[places[start - before : stop - before]]


def write_shards(
    docs: DataFrame, path: str, vocabulary: str, end_id: int = 0, vocabulary_size: int = 50_257, shard_ids: int = 1 << 20
) -> None:
    """Encode all texts, in ascending doc_id order, into compressed shards at ``path``.

    Documents are dealt by ranges of doc_id and written where they land; a shard
    closes after the document that fills it to ``shard_ids`` ids.  Every document
    ends with ``end_id``.  A null text is empty, null doc_ids come first, and
    rows with one doc_id keep the order of their texts.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(vocabulary)

        def shards():
            names, sizes, held, filled, start, part = [], [], [], 0, 0, None

            def close():
                ids = np.frombuffer(b"".join(held), "<u4")
                rules, lengths, symbols = compress(ids, vocabulary_size)
                return part, start, len(ids), vocabulary_size, names, sizes, rules.tobytes(), lengths.tobytes(), symbols.tobytes()

            for batch in batches:
                for row, doc_id, text in zip(*(batch[c] for c in ("part", "doc_id", "text")), strict=True):
                    part = row.as_py()
                    held.append(to_ids(text.as_py()) + end)
                    names.append(doc_id.as_py())
                    sizes.append(len(held[-1]) // 4)
                    filled += sizes[-1]
                    if filled >= shard_ids:
                        yield close()
                        start += filled
                        names, sizes, held, filled = [], [], [], 0
            if held:
                yield close()

        yield from to_batches(shards(), SHARDS)

    ordered = documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select(F.spark_partition_id().alias("part"), "*").mapInArrow(encode, SHARD_COLUMNS).write.parquet(path)


def read_documents(shards: DataFrame) -> DataFrame:
    """One row per document of written shards: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it.  The shards keep their
    start within their part, so only one row per part is summed up in order.
    """
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = shards.join(parts.select("part", before.alias("base")), "part")
    columns = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for i in range(batch.num_rows):
                    shard = {name: batch[name][i].as_py() for name in batch.schema.names}
                    ids, start = read_range(shard, 0, shard["n_ids"]), 0
                    for doc_id, n in zip(shard["doc_ids"], shard["doc_tokens"], strict=True):
                        yield doc_id, shard["base"] + shard["start"] + start, n, crc32(ids[start : start + n])
                        start += n

        yield from to_batches(rows(), columns)

    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
