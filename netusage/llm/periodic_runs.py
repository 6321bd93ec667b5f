"""Periodic runs of words: passages that repeat themselves without a break.

A text is read word by word.  Each earlier place of the same words continues a
diagonal, named by its lag (how far back it is), and adds to its length.  A
diagonal that ends after covering at least its own lag is a run.  A run always
repeats several words in a row, so only places where that many agree count as
earlier ones; most words have none.

A text that repeats one word over and over has a diagonal for every lag.  Such a
text is compared in blocks of doubling length instead, with the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from netusage.llm.common import MIX, documents, mix, to_batches, word_hashes

STEPS_PER_WORD = 50
"""Steps on diagonals, on average a word, from which on blocks are faster."""

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("text", pa.binary())])
RUN_COLUMNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text binary"

Run = tuple[int, int, int]


def diagonal_runs(grams: list[int], gram: int, least: int) -> list[Run]:
    """Runs (start, length, period) from the number of each ``gram`` words in a row; -1 occurs once."""
    found, places, active = [], defaultdict(list), {}
    for i, name in enumerate([*grams, -1]):
        before, active = active, {}
        if name >= 0:
            earlier = places[name]
            active = {i - j: before.get(i - j, gram - 1) + 1 for j in earlier}
            earlier.append(i)
        ended: dict[int, int] = {}
        for lag, matched in before.items():
            if lag not in active and matched + lag >= max(2 * lag, least):
                start = i + gram - 1 - matched - lag
                ended[start] = min(lag, ended.get(start, lag))
        found += [(start, i + gram - 1 - start, lag) for start, lag in ended.items()]
    return found


def block_runs(words: np.ndarray, least: int) -> list[Run]:
    """The same runs, from blocks of 1, 2, 4, ... words, in time that hardly depends on the text.

    A run with a period of 2b to 4b words agrees with itself, one period back,
    in a whole block of b words that begins at a multiple of b.  From there the
    agreement is followed in both directions, block by block.
    """
    n = len(words)
    names = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while 2 << (len(names) - 1) <= n:
        step, last = 1 << (len(names) - 1), names[-1]
        names.append(np.unique(last[:-step] * n + last[step:], return_inverse=True)[1].astype(np.int64))
    starts, ends, lags = [], [], []
    for scale in range(n.bit_length() - 1):
        level = max(scale - 1, 0)
        block, name = 1 << level, names[level]
        for lag in range(1 << scale, min(2 << scale, n // 2 + 1)):
            at = np.arange(-(-lag // block) * block, n - block + 1, block)
            same = name[at] == name[at - lag]
            first = at[same & ~np.concatenate([[False], same[:-1]])]
            starts.append(first)
            ends.append(first)
            lags.append(np.full(len(first), lag))
    if not starts:
        return []
    start, end, lag = map(np.concatenate, (starts, ends, lags))
    for level in reversed(range(len(names))):
        block, last = 1 << level, len(names[level]) - 1
        agrees = lambda at: names[level][np.clip(at, 0, last)] == names[level][np.clip(at - lag, 0, last)]
        end = np.where((end <= last) & agrees(end), end + block, end)
        start = np.where((start - block >= lag) & agrees(start - block), start - block, start)
    start = start - lag
    runs = np.stack([start, end - start, lag], axis=1)[end - start >= np.maximum(2 * lag, least)]
    runs = runs[np.lexsort(runs.T[::-1])]
    return [tuple(r) for r in runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]].tolist()]


def runs_of(words: list[bytes], least: int = 12) -> list[Run]:
    """All runs of a text as (start, length, period), by start, then period."""
    gram = (least + 1) // 2
    if len(words) < least:
        return []
    hashes = word_hashes(words)
    grams = np.zeros(len(words) - gram + 1, np.uint64)
    for i in range(gram):
        grams = mix(grams * MIX + hashes[i : len(words) - gram + 1 + i])
    ordered = np.sort(grams)
    if not (ordered[1:] == ordered[:-1]).any():
        return []
    _, names, counts = np.unique(grams, return_inverse=True, return_counts=True)
    if int((counts * (counts - 1) // 2).sum()) > STEPS_PER_WORD * len(words):
        found = block_runs(hashes, least)
    else:
        found = diagonal_runs(np.where(counts[names] > 1, names, -1).tolist(), gram, least)
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without the repeats: of each run, only the first period stays."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find the periodic runs of every text, and the text without their repeats.

    A run is a stretch of at least ``least`` words that repeats its first words
    (its smallest period) at least twice, and that goes on in no direction.
    Words are bytes without ASCII white space, compared exactly.

    Columns: doc_id, n_words, runs (start, length and period in words, by start,
    then period) and text (UTF-8; the words of no repeat, joined by a space).  A
    null, empty or blank text has no words, no runs and an empty text.  Repeated
    rows are each read for themselves, and a null doc_id is kept.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"].cast(pa.binary()), strict=True):
                    words = (text.as_py() or b"").split()
                    runs = runs_of(words, least)
                    yield doc_id.as_py(), len(words), runs, b" ".join(collapsed(words, runs))

        named = ((i, n, [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], t) for i, n, runs, t in rows())
        yield from to_batches(named, RUNS)

    return documents(docs).mapInArrow(read, RUN_COLUMNS)
