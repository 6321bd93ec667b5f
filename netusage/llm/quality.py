"""Document quality by a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netusage.llm.common import documents, stored

FEATURES = ("length", "upper", "symbols", "stops", "digits", "word_length", "repeats", "distinct", "lines")
UPPER, LOWER, DIGITS = (np.frombuffer(x, np.uint8) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"))
STOPS, SYMBOLS = (np.frombuffer(x, np.uint8) for x in (b".,;:?", b"!#$%&*+/<=>@[\\]^_`{|}~"))
PLAIN = {"size": 120, "words": 20, "upper": 2, "lower": 100, "stops": 2}
"""Counts of twenty words of plain prose.  Every text gets them on top, so that a few words make no extreme rates.
Of 2 to 160 words, twenty gave the least log loss in cross-validation within the documents that are not held out."""


def statistics(text: bytes) -> list[float]:
    """Log rates of what a text (UTF-8) consists of, one value for each of ``FEATURES``."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    upper, lower, digits, stops, symbols = (int(counts[x].sum()) for x in (UPPER, LOWER, DIGITS, STOPS, SYMBOLS))
    size, n, distinct = len(text) + PLAIN["size"], len(words) + PLAIN["words"], len(set(words)) + PLAIN["words"]
    rates = [
        (upper + PLAIN["upper"] + 0.5, lower + PLAIN["lower"] + int(counts[128:].sum()) + 1),
        (symbols + 0.5, n + 1),
        (stops + PLAIN["stops"] + 0.5, n + 1),
        (digits + 0.5, n + 1),
        (size + 1, n + 1),
        (repeats + 0.5, n + 1),
        (distinct + 0.5, n - distinct + 1),
        (int(counts[10]) + 0.5, n + 1),
    ]
    return [np.log1p(size), *(np.log(a / b) for a, b in rates)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the text's statistics, from whole texts; null counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), *((name, pa.float64()) for name in FEATURES)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = np.array([statistics(t.as_py() or b"") for t in batch["text"].cast(pa.binary())])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.T)], schema=schema)

    return documents(docs).mapInArrow(read, "doc_id long, " + ", ".join(f"{x} double" for x in FEATURES))


@dataclasses.dataclass(frozen=True)
class Discriminant:
    """A Gaussian per label: mean, inverse of the covariance's Cholesky factor, log weight."""

    means: np.ndarray
    inverses: np.ndarray
    weights: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of statistics."""
        logs = [
            w - 0.5 * (((x - m) @ inverse.T) ** 2).sum(axis=1)
            for m, inverse, w in zip(self.means, self.inverses, self.weights, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(rows: DataFrame, label: str, to_pooled: float = 0.1, to_diagonal: float = 0.02) -> Discriminant:
    """Fit to all rows that have a label of 0 or 1.

    Spark sums the statistics and their products by label, so the fit sees every
    labelled row and the driver gets two rows of sums.  Each covariance moves
    ``to_pooled`` of the way to the pooled one and ``to_diagonal`` to its own
    diagonal.  A label without rows gets a wide Gaussian and a small weight.
    """
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    sums = rows.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label")).agg(
        F.count("*").alias("n"), *(F.sum(x) for x in FEATURES), *(F.sum(F.col(a) * F.col(b)) for a, b in pairs)
    )
    size = len(FEATURES)
    n, totals, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for k, count, *rest in sums.collect():
        n[k], totals[k] = count, rest[:size]
        products[k][np.triu_indices(size)] = rest[size:]
        products[k] += np.triu(products[k], 1).T
    mean = totals.sum(axis=0) / max(n.sum(), 1)
    means = np.where(n[:, None] > 0, totals / np.maximum(n, 1)[:, None], mean)
    scatter = products - n[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = (scatter.sum(axis=0) + np.eye(size)) / (n.sum() + 1)
    inverses, weights = [], []
    for k in (0, 1):
        own = (scatter[k] + pooled) / (n[k] + 1)
        own = (1 - to_pooled) * own + to_pooled * pooled
        own = (1 - to_diagonal) * own + to_diagonal * np.diag(np.diag(own))
        factor = np.linalg.cholesky(own)
        inverses.append(np.linalg.inv(factor))
        weights.append(np.log((n[k] + 1) / (n.sum() + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(inverses), np.array(weights))


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of documents that no fit uses."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (score >= ``least``).

    Learns ``quality`` from the documents in ``labels`` that are not held out;
    the score depends on the text alone.  Empty and null texts are scored like
    any other, repeated rows alike, and a null doc_id is kept but never learnt
    from.
    """
    rows = stored(text_statistics(docs), "text-statistics")
    model = fit(learning_rows(rows, labels), "quality")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(np.stack([batch[x].to_numpy() for x in FEATURES], axis=1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "score"])

    scored = rows.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def learning_rows(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of labelled documents, without those held out."""
    return rows.where(~held_out()).join(labels.select(F.col("doc_id").cast("long"), "quality"), "doc_id")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    model = fit(learning_rows(text_statistics(docs), labels), "quality")

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics((t or "").encode()) for t in texts]).reshape(-1, len(FEATURES))))

    return docs.where(score(F.col("text").cast("string")) >= least)
