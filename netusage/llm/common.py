"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.session import run_folder

MIX = np.uint64(0x9E3779B97F4A7C15)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder of the shared storage and read it back.

    Later steps then start from the files: a lost executor costs only the tasks
    it ran, and a table used twice is computed once.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(df: DataFrame) -> DataFrame:
    """The two columns every text operator reads; other columns never reach it."""
    return df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def constants(seed: int, count: int) -> np.ndarray:
    """``count`` odd 64-bit multipliers, the same in every process."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * MIX + np.uint64(seed)) | np.uint64(1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words count as one run."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mix(runs * MIX + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(runs)


def to_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``size`` bytes of binary and text values, or 10,000 rows."""
    kept: list[tuple] = []
    held = 0
    for row in rows:
        kept.append(row)
        held += sum(len(x) for x in row if isinstance(x, bytes | str))
        if held >= size or len(kept) >= 10_000:
            yield _batch(kept, schema)
            kept, held = [], 0
    if kept:
        yield _batch(kept, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
