"""Whitening of embeddings by eigenvectors that are refined in mixed precision.

Spark sums the covariance of all distinct vectors.  Its eigenvectors are found
in 32-bit floats and then corrected in 64 bits by Ogita and Aishima's method,
which needs matrix products only and doubles the number of right digits a step.
Eigenvalues too close to be told apart are solved on their own small matrix.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.llm.common import stored

SUMS = pa.schema([("width", pa.int64()), ("i", pa.int64()), ("n", pa.int64()), ("total", pa.int64())])
PRODUCTS = pa.schema([("width", pa.int64()), ("i", pa.int64()), ("j", pa.int64()), ("total", pa.float64())])
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
LARGEST = np.iinfo(np.int64).max


@dataclasses.dataclass
class Fit:
    """What the distinct vectors of one width give: their number and sums, and the components."""

    n: int
    sums: np.ndarray
    axes: np.ndarray = None
    values: np.ndarray = None
    explained: np.ndarray = None
    error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Distances from the mean, exact up to one division."""
        return (self.n * vectors - self.sums) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates along the components, each with variance 1; NaN along those without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.centred(vectors) @ self.axes / np.where(self.values > 0, np.sqrt(self.values), np.nan)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact squared length of n * x - sums; None beyond 64 bits."""
        apart = self.n * vectors - self.sums
        if int(np.abs(apart).max(initial=0)) ** 2 * vectors.shape[1] <= LARGEST:
            return (apart * apart).sum(axis=1).tolist()
        exact = (apart.astype(object) ** 2).sum(axis=1).tolist()
        return [x if x <= LARGEST else None for x in exact]


def clusters(values: np.ndarray, apart: float) -> Iterator[slice]:
    """Stretches of two or more sorted ``values`` with gaps of at most ``apart``."""
    ends = np.flatnonzero(np.abs(np.diff(values)) > apart) + 1
    for low, high in zip([0, *ends.tolist()], [*ends.tolist(), len(values)], strict=True):
        if high - low > 1:
            yield slice(low, high)


def eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    scale = float(np.abs(matrix).max(initial=0)) or 1.0
    matrix = matrix / scale
    found = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1].astype(np.float64)
    size, one = np.linalg.norm(matrix, 2), np.eye(len(matrix))
    for _ in range(steps):
        for solve in (True, False):
            lack = one - found.T @ found
            rotated = found.T @ matrix @ found
            rotated = (rotated + rotated.T) / 2
            values = np.diag(rotated) / (1 - np.diag(lack))
            apart = 2 * (np.linalg.norm(rotated - np.diag(values), 2) + size * np.linalg.norm(lack, 2))
            if solve:
                order = np.argsort(-values, kind="stable")
                found, values = found[:, order], values[order]
                for near in clusters(values, apart):
                    part = np.linalg.qr(found[:, near])[0]
                    inner = part.T @ (matrix @ part - values[near].mean() * part)
                    found[:, near] = part @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]
        gaps = values - values[:, None]
        far = np.abs(gaps) > apart
        change = np.where(far, (rotated + lack * values) / np.where(far, gaps, 1), lack / 2)
        found = found + found @ change
        if np.abs(change).max(initial=0) < 1e-15 * len(matrix):
            break
    found = found + found @ (one - found.T @ found) / 2
    values = np.einsum("ij,ij->j", found, matrix @ found)
    order = np.argsort(-values, kind="stable")
    found = found[:, order] / np.linalg.norm(found[:, order], axis=0)
    signs = np.sign(found[np.abs(found).argmax(axis=0), np.arange(len(matrix))]) if len(matrix) else 1.0
    return values[order] * scale, found * signs


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Width, places in the batch and values of its vectors, one matrix a width."""
    widths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
    starts, flat = np.cumsum(widths) - widths, batch["vector"].flatten().to_numpy()
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        yield width, rows, flat[starts[rows][:, None] + np.arange(width)]


def vector_sums(distinct: DataFrame) -> dict[int, Fit]:
    """Number and sum of the vectors of each width."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, rows, vectors in matrices(batch):
                columns = np.full(width, width), np.arange(width), np.full(width, len(rows)), vectors.sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=SUMS)

    found = distinct.mapInArrow(read, "width long, i long, n long, total long").groupBy("width", "i")
    fits: dict[int, Fit] = {}
    for width, i, n, total in found.agg(F.sum("n"), F.sum("total")).toLocalIterator():
        fits.setdefault(width, Fit(n, np.zeros(width, np.int64))).sums[i] = total
    return fits


def covariances(distinct: DataFrame, place: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Summed products of the coordinates that ``place`` gives the vectors of each width.

    Each task adds up its own products; the driver gets one sum a pair of coordinates.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, _, vectors in matrices(batch):
                placed = place(width, vectors)
                totals[width] = totals.get(width, 0) + placed.T @ placed
        for width, total in totals.items():
            i, j = np.triu_indices(len(total))
            columns = np.full(len(i), width), i, j, total[i, j]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=PRODUCTS)

    found = distinct.mapInArrow(read, "width long, i long, j long, total double").groupBy("width", "i", "j")
    sums: dict[int, dict] = {}
    for width, i, j, total in found.agg(F.sum("total")).toLocalIterator():
        sums.setdefault(width, {})[i, j] = total
    made = {}
    for width, cells in sums.items():
        made[width] = np.zeros((max(cells)[0] + 1,) * 2)
        for (i, j), total in cells.items():
            made[width][i, j] = made[width][j, i] = total
    return made


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project every vector on the main components of all distinct vectors, scaled to variance 1.

    ``vectors`` holds vec_id and vector, an array of whole numbers (quantised
    embeddings).  One row per vector and component: vec_id, component (from 1,
    most variance first), n (distinct vectors), deviation (squared distance from
    the mean, times n squared; null beyond 64 bits), whitened, explained (the
    component's share of the variance) and identity_error (how far the whitened
    vectors' covariance is from the identity, at most, measured on all of them).

    Null and empty vectors, and those with a null component, give no rows; nor
    does an empty table.  Copies count once in the fit and get equal rows.
    Vectors of different length are whitened apart from each other.  Along a
    component without variance, whitened is null.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    rows = rows.where("vector is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    distinct = stored(rows.select("vector").distinct(), "distinct-vectors")
    fits = vector_sums(distinct)
    for width, total in covariances(distinct, lambda width, x: fits[width].centred(x)).items():
        fit, covariance = fits[width], total / fits[width].n
        values, axes = eigenvectors(covariance)
        whole = float(np.trace(covariance))
        values = np.where(values > whole * width * np.finfo(float).eps, values, 0)[:components]
        fit.values, fit.axes, fit.explained = values, axes[:, :components], values / (whole or 1.0)
    placed = covariances(distinct, lambda width, x: np.nan_to_num(fits[width].whitened(x)))
    for width, total in placed.items():
        fits[width].error = float(np.abs(total / fits[width].n - np.diag(fits[width].values > 0)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"]
            for width, places, found in matrices(batch):
                fit = fits[width]
                many, count = len(fit.values), len(places)
                columns = [
                    ids.take(pa.array(np.repeat(places, many))),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), count)),
                    pa.array(np.full(many * count, fit.n)),
                    pa.array(fit.deviations(found), pa.int64()).take(pa.array(np.repeat(np.arange(count), many))),
                    pa.array(fit.whitened(found).ravel(), from_pandas=True),
                    pa.array(np.tile(fit.explained, count)),
                    pa.array(np.full(many * count, fit.error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in WHITENED.split(", ")])

    return rows.mapInArrow(project, WHITENED)
