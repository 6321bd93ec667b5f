"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature holds the low bits of one minimum per hash function.  It is split
into chunks.  By the pigeonhole principle, two signatures that differ in at
most ``2 * chunks - 1`` places differ in at most one place of some chunk; so
each document is indexed under every chunk with any one place left out, and
such a pair always meets.  With ten chunks of six, a pair of similarity 0.8 is
missed with a probability of about 2 in 100,000, a closer pair far more rarely.

Documents that meet are gathered into groups and compared there on their whole
shingle sets, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.llm.common import MIX, constants, documents, mix, shingle_set, stored, to_batches
from netusage.llm.components import components

CHUNKS, PLACES = 10, 6
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1_000_000
"""Most documents and shingles (on average) of a block; two blocks are compared in one task."""

SETS = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("class_id", pa.int64()), ("signature", pa.binary()), ("shingles", pa.binary())]
)
KEYS = pa.schema([("key", pa.int64()), ("class_id", pa.int64())])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest value of each hash function over a set."""
    factors = constants(1, CHUNKS * PLACES)
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[i : i + 1024, None] * factors).min(axis=0))
    return (mix(least) & np.uint64(0xFFFF)).astype("<u2")


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature a key per chunk and place, hashing the chunk without that place."""
    terms = mix((signatures.astype(np.uint64) + np.uint64(1)) * constants(2, CHUNKS * PLACES))
    terms = terms.reshape(len(signatures), CHUNKS, PLACES)
    keys = terms.sum(axis=2, dtype=np.uint64)[:, :, None] - terms
    return mix(keys.reshape(len(signatures), -1) + constants(3, CHUNKS * PLACES)).view(np.int64)


def pack_set(shingles: np.ndarray) -> bytes:
    """The low 48 bits of each hash: enough to compare sets, a quarter smaller."""
    return np.ascontiguousarray(shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unpack_sets(packed: list[bytes]) -> np.ndarray:
    joined = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, 6)
    wide = np.zeros((len(joined), 8), np.uint8)
    wide[:, :6] = joined
    return wide.view("<u8").ravel()


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Each document's distinct shingles, their signature, and a class id that equal sets share."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"].cast(pa.binary()), strict=True):
                    found = shingle_set((text.as_py() or b"").lower().split(), words)
                    same = int(mix(mix(found * MIX).sum(dtype=np.uint64)[None] + np.uint64(len(found))).view(np.int64)[0])
                    yield doc_id.as_py(), len(found), same, signature(found).tobytes() if len(found) else b"", pack_set(found)

        yield from to_batches(rows(), SETS)

    return documents(docs).mapInArrow(read, "doc_id long, n_shingles long, class_id long, signature binary, shingles binary")


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = chunk_keys(np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u2").reshape(batch.num_rows, -1))
            ids = np.repeat(batch["class_id"].to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(ids)], schema=KEYS)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each row to the first one with its key; rows come sorted by key."""
    key = first = None
    for batch in batches:
        keys, ids = batch["key"].to_numpy(), batch["class_id"].to_numpy()
        if not len(keys):
            continue
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0]) != 0)
        starts = np.concatenate([[0], starts])
        firsts = ids[starts].copy()
        if keys[0] == key:
            firsts[0] = first
        key, first = keys[-1], firsts[-1]
        pairs = np.stack([np.repeat(firsts, np.diff(starts, append=len(keys))), ids], axis=1)
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        if len(pairs):
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=LINKS)


def linked(sets: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets whose similarity reaches ``percent``.

    Intersections are counted as products of 0/1 matrices over the shingles
    that at least two sets hold.  The pairs are a spanning forest: fewer than
    there are sets, however many of them are alike.
    """
    sizes = np.array([len(s) // 6 for s in sets])
    _, column, counts = np.unique(unpack_sets(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), counts[column] > 1
    row, column = row[shared], np.cumsum(counts > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int((counts > 1).sum()), 4096):
        inside = slice(*np.searchsorted(column, [low, low + 4096]))
        held = np.zeros((len(sets), int(column[inside][-1]) - low + 1), np.float32)
        held[row[inside], column[inside] - low] = 1
        common += held @ held.T
    near = (100 + percent) * common >= percent * (sizes[:, None] + sizes)
    pairs, todo = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        reached = [start] if todo[start] else []
        todo[start] = False
        while reached:
            new = np.flatnonzero(near[reached.pop()] & todo)
            todo[new] = False
            pairs += [(start, int(j)) for j in new]
            reached += new.tolist()
    return pairs


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Words are runs of bytes without ASCII white space, A-Z in lower case; a
    shingle is ``words`` of them in a row, and a shorter text is one shingle.

    One row per input row: doc_id, n_shingles, component_id (smallest doc_id that
    links lead to) and kept (doc_id is component_id).  A null, empty or blank text
    has no shingles and is linked with nothing.  Rows with equal sets are one
    class and linked; rows without doc_id follow their class, and are kept where
    no row of their component has a doc_id.

    Copies are never compared: each class takes part once, and blocks of classes
    return a spanning forest of their links.
    """
    sets = stored(shingle_sets(docs, words), "shingle-sets")
    filled = sets.where("n_shingles > 0")
    classes = stored(
        filled.groupBy("class_id").agg(
            F.min("doc_id").alias("first_doc"), F.max("n_shingles").alias("size"), F.first("signature").alias("signature")
        ),
        "shingle-classes",
    )

    keys = classes.select("class_id", "signature").mapInArrow(_chunk_keys, "key long, class_id long")
    meetings = keys.repartition("key").sortWithinPartitions("key").mapInArrow(_meetings, "a long, b long").distinct()
    groups = components(meetings).select(F.col("node").alias("class_id"), F.col("component").alias("group"))

    blocks = groups.join(classes.select("class_id", "first_doc", "size"), "class_id")
    sizes = blocks.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    )
    own = F.pmod(F.xxhash64("class_id"), "blocks")
    other = F.explode(F.expr("sequence(0L, greatest(blocks - 1, 0L))"))
    members = (
        blocks.join(sizes, "group")
        .select("*", own.alias("own"), other.alias("other"))
        .where("blocks = 1 or own <> other")
        .select("class_id", "first_doc", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    rows = filled.select("class_id", "doc_id", "shingles").join(members, "class_id")
    rows = rows.where("doc_id <=> first_doc").select("group", "low", "high", "class_id", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links():
            at, ids, sets = None, [], []
            for batch in batches:
                for *place, class_id, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if place != at:
                        yield from ((ids[i], ids[j]) for i, j in (linked(sets, percent) if len(sets) > 1 else ()))
                        at, ids, sets = place, [], []
                    if not ids or ids[-1] != class_id:
                        ids.append(class_id)
                        sets.append(shingles)
            yield from ((ids[i], ids[j]) for i, j in (linked(sets, percent) if len(sets) > 1 else ()))

        yield from to_batches(links(), LINKS)

    place = ["group", "low", "high"]
    links = rows.repartition(*place).sortWithinPartitions(*place, "class_id").mapInArrow(compare, "a long, b long")
    found = components(links).select(F.col("node").alias("class_id"), "component")

    placed = classes.select("class_id", "first_doc").join(found, "class_id")
    roots = placed.groupBy("component").agg(F.min("first_doc").alias("root"))
    moved = placed.join(roots, "component").select("class_id", "root")
    ids = classes.select("class_id", "first_doc").join(moved, "class_id", "left")
    ids = ids.select("class_id", F.coalesce("root", "first_doc").alias("component_id"))
    result = sets.select("doc_id", "n_shingles", F.expr("if(n_shingles > 0, class_id, null)").alias("class_id"))
    result = result.join(ids, "class_id", "left").withColumn(
        "component_id", F.expr("if(class_id is null, doc_id, component_id)")
    )
    return result.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group, with all its columns.

    Rows without doc_id stay, as no result can name them; of rows that repeat
    both doc_id and text, one stays.
    """
    kept = near_duplicates(docs, words, percent).where("kept and doc_id is not null").select(F.col("doc_id").alias("kept_id"))
    kept = stored(kept.distinct(), "kept")
    named = docs.where("doc_id is not null").join(kept, docs["doc_id"].cast("long") == kept["kept_id"], "left_semi")
    return named.dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id is null"))
