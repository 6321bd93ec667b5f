"""Exact nearest vectors by inner product with a vector-approximation file.

The file keeps one byte for each component: the cell that its value falls into.
The cells of a vector bound its inner product with a query from both sides, so
scanning them rules most vectors out.  Exact vectors are read only for those
left, in the order of their upper bounds: first as many as are asked for, then
the ones whose bound still reaches the last score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netusage.llm.common import stored, to_batches

CELLS = 127
"""Cells on either side of zero."""

VECTORS = 16_384
QUERIES = 256
"""Rows of a block; a task holds bounds for one block of queries and one of vectors."""

CELL_BLOCK = pa.schema([("width", pa.int32()), ("ids", pa.binary()), ("steps", pa.binary()), ("cells", pa.binary())])
QUERY_BLOCK = pa.schema([("width", pa.int32()), ("asked", pa.binary()), ("queries", pa.binary())])
OPEN = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("upper", pa.float64())])


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's cell width and its values' cells: a value lies in [cell * width, (cell + 1) * width)."""
    steps = np.maximum(-(-np.abs(vectors).max(axis=1, initial=0) // CELLS), 1)
    return steps, (vectors // steps[:, None]).astype(np.int8)


def bounds(queries: np.ndarray, steps: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product of every query (row) with every vector (column)."""
    queries = queries.astype(np.float64)
    base = (queries @ cells.T.astype(np.float64)) * steps
    # Sums beyond 2**53 are rounded; the bounds give way by more than that.
    rounding = np.abs(queries).sum(axis=1)[:, None] * (steps * 1e-11)
    below = base + np.minimum(queries, 0).sum(axis=1)[:, None] * (steps - 1) - rounding
    above = base + np.maximum(queries, 0).sum(axis=1)[:, None] * (steps - 1) + rounding
    return below, above


def _blocks(size: int, schema: pa.Schema, close):
    """A row per up to ``size`` vectors of one width: the width, their ids and what ``close`` makes of them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(width: int, kept: list) -> tuple:
            ids, vectors = zip(*kept, strict=True)
            return width, np.array(ids, "<i8").tobytes(), *close(np.array(vectors, np.int64).reshape(len(ids), width))

        def rows():
            held: dict[int, list] = {}
            for batch in batches:
                for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["vector"].to_pylist(), strict=True):
                    held.setdefault(len(vector), []).append((vec_id, vector))
                    if len(held[len(vector)]) == size:
                        yield block(len(vector), held.pop(len(vector)))
            yield from (block(width, kept) for width, kept in held.items())

        yield from to_batches(rows(), schema)

    return read


def _cells(vectors: np.ndarray) -> tuple[bytes, bytes]:
    steps, cells = quantise(vectors)
    return steps.astype("<i8").tobytes(), cells.tobytes()


def _scan(k: int):
    """What a block of cells leaves open: vectors whose upper bound reaches the k-th best lower one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, asked, queries, ids, steps, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                asked, ids, steps = (np.frombuffer(x, "<i8") for x in (asked, ids, steps))
                below, above = bounds(
                    np.frombuffer(queries, "<i8").reshape(len(asked), width), steps, np.frombuffer(cells, np.int8).reshape(len(ids), width)
                )
                own = asked[:, None] == ids
                below[own] = above[own] = -np.inf
                place = max(len(ids) - k, 0)
                certain = np.partition(below, place, axis=1)[:, place]
                query, vector = np.nonzero((above >= certain[:, None]) & ~own)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (asked[query], ids[vector], above[query, vector]))), schema=OPEN)

    return scan


def left_open(vectors: DataFrame, asking: DataFrame, k: int) -> DataFrame:
    """Scan the cells of ``vectors`` for every query: (query_id, vec_id, upper) of those that may be among its ``k`` best.

    Both tables hold vec_id and vector.  Of equal vectors only the ``k`` + 1
    with the smallest ids can be in a result, so the file holds no more of them.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    cells = stored(vectors.mapInArrow(_blocks(VECTORS, CELL_BLOCK, _cells), "width int, ids binary, steps binary, cells binary"), "cells")
    buckets = max(cells.count(), 1)
    cells = cells.withColumn("bucket", F.pmod(F.xxhash64("ids"), F.lit(buckets)).cast("int"))
    asking = asking.repartition(asking.count() // QUERIES + 1, "vec_id").mapInArrow(
        _blocks(QUERIES, QUERY_BLOCK, lambda x: (x.astype("<i8").tobytes(),)), "width int, asked binary, queries binary"
    )
    pairs = asking.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).join(cells, ["bucket", "width"])
    pairs = pairs.select("width", "asked", "queries", "ids", "steps", "cells")
    return pairs.mapInArrow(_scan(k), "query_id long, vec_id long, upper double")


def nearest(embeddings: DataFrame, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query vector.

    ``embeddings`` holds vec_id and embedding; rows for which ``queries`` is true
    ask, all rows but their own answer.  Each component x becomes
    floor(scale * x), so scores are whole numbers; ties go to the smaller vec_id.
    Rows without vec_id or vector, and vectors with a null or non-finite
    component, take no part.  Rows that repeat a vec_id count once, with the
    smallest of their vectors.  Only vectors of equal length are compared.  An
    empty table gives an empty result.

    Columns: query_id, rank (from 1), vec_id, score.  Blocks of queries meet
    blocks of cells, so a task holds two blocks whatever the table's size.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = embeddings.where("vec_id is not null and embedding is not null").where(finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.expr(f"transform(embedding, x -> floor({scale} * double(x)))").alias("vector"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    asking = rows.where(queries)

    def exact(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(rows, "vec_id").join(asking.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id")
        score = "aggregate(zip_with(vector, query, (a, b) -> a * b), 0L, (sum, x) -> sum + x)"
        return pairs.select("query_id", "vec_id", F.expr(score).alias("score"))

    # Per query, the place of a vector in the order of upper bounds.
    order = Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id")
    left = stored(left_open(rows, asking, k), "open-vectors")
    first = left.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")
    first = stored(exact(first), "first-scores")
    certain = first.groupBy("query_id").agg(F.min("score").alias("certain"))
    later = left.join(certain, "query_id").where("upper >= certain").join(first, ["query_id", "vec_id"], "left_anti")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = first.unionByName(exact(later)).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
