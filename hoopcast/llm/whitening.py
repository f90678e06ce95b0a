"""Whitening of embeddings: uncorrelated components of variance one.

Components are computed on the scatter of the distinct vectors, so that copies
do not bend them. The scatter is factored by a Cholesky decomposition that
takes the largest remaining variance first and stops where none is left. Plane
rotations then make the columns of the triangular factor orthogonal (one-sided
Jacobi): their squared lengths are the eigenvalues, and the columns of length
one the components. Working on the factor keeps small eigenvalues accurate.

Vectors are read in steps of 1/256, as whole numbers, so sums over any number
of rows are exact and equal on every run. The scatter is summed by Spark; only
its sums, whose size depends on the vectors' length alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.vectors import by_length, matrix
from hoopcast.llm.work_tables import WorkTables

STEPS = 256
COMPONENTS = 4
MOST_STEPS = 1 << 40
LARGEST_LONG = 2.0 ** 63
WHITENED = ("vec_id long, n long, deviation long, whitened array<double>, "
            "explained array<double>, identity_error double")


class Whitening(NamedTuple):
    """Components of vectors of one length; ``vectors`` has one in each column.

    ``sums`` holds the sum of each entry modulo 2 ** 64.
    """

    n: int
    sums: np.ndarray
    mean: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    total: float
    identity_error: float = 0.0

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened components of whole-numbered ``rows``."""
        return (rows - self.mean) @ self.vectors / np.sqrt(self.values)


# ------------------------------------------------------------ decomposition
def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semidefinite ``scatter``.

    Each column takes the largest remaining diagonal entry as its pivot, so the
    rows of ``L`` are triangular in the order of the pivots. It has as many
    columns as ``scatter`` has directions with variance.
    """
    rest = np.array(scatter, np.float64)
    size = len(rest)
    least = size * np.finfo(float).eps * max(rest.diagonal().max(initial=0), 0)
    columns = np.zeros((size, size))
    open_rows = np.ones(size, bool)
    for rank in range(size):
        pivot = int(np.where(open_rows, rest.diagonal(), -np.inf).argmax())
        if not rest[pivot, pivot] > least:
            return columns[:, :rank]
        column = np.where(open_rows, rest[:, pivot], 0) / np.sqrt(rest[pivot, pivot])
        columns[:, rank] = column
        rest -= np.outer(column, column)
        open_rows[pivot] = False
    return columns


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal.

    A sweep turns every pair of columns once. The pairs of one step share no
    column and turn together, dealt as in a tournament where all but one
    player change places.
    """
    rank = factor.shape[1]
    turned = np.column_stack([factor, np.zeros((len(factor), rank % 2))])
    places = np.arange(turned.shape[1])
    half = len(places) // 2
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(places) - 1):
            left, right = places[:half], places[half:][::-1]
            a, b = turned[:, left], turned[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            cosine = np.abs(ab) / np.maximum(np.sqrt(aa) * np.sqrt(bb), np.finfo(float).tiny)
            largest = max(largest, cosine.max(initial=0))
            turn = cosine > np.finfo(float).eps
            slope = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)) * turn
            cos = 1 / np.hypot(1, tangent)
            turned[:, left], turned[:, right] = cos * (a - tangent * b), cos * (tangent * a + b)
            places = np.r_[places[0], places[-1], places[1:-1]]
        if largest <= 16 * np.finfo(float).eps:
            break
    return turned[:, :rank]


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``scatter``, falling, and unit eigenvectors as columns.

    Directions without variance are left out. The largest entry of each vector
    is positive.
    """
    turned = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((turned ** 2).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")
    vectors = turned[:, order] / lengths[order]
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], axis=0)
    return lengths[order] ** 2, vectors * np.sign(largest)


# -------------------------------------------------------------------- sums
def whole_steps(vector: Column) -> Column:
    """A vector in whole steps of 1/256, NULL if it is unusable.

    Unusable are NULL vectors and those with NULL or non-finite entries.
    Entries beyond 2 ** 40 steps count as that many, so that sums stay exact.
    """
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    step = lambda x: F.greatest(F.least(F.floor(x * STEPS), F.lit(MOST_STEPS)), F.lit(-MOST_STEPS))
    return F.when(finite, F.transform(wide, step))


def _scatter(steps: DataFrame, centred: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Sums of ``row.T @ row`` over the ``centred`` rows of each vector length.

    Every task adds up its own rows; Spark adds the tasks' sums entry by entry.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, part in by_length(batch):
                rows = centred(length, matrix(part.column(0)))
                sums[length] = sums.get(length, 0) + rows.T @ rows
        for length, whole in sums.items():
            i, j = np.triu_indices(len(whole))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), length, np.int32)), pa.array(i, pa.int32()),
                 pa.array(j, pa.int32()), pa.array(whole[i, j])], names=["length", "i", "j", "value"])

    cells = (steps.mapInArrow(add, "length int, i int, j int, value double")
             .groupBy("length", "i", "j").agg(F.sum("value").alias("value"))).toPandas()
    found = {}
    for length, part in cells.groupby("length"):
        size = part["j"].max() + 1
        whole = np.zeros((size, size))
        whole[part["i"], part["j"]] = whole[part["j"], part["i"]] = part["value"]
        found[int(length)] = whole
    return found


def _totals(steps: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and sum of each entry, by vector length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in by_length(batch):
                sums = matrix(part.column(0)).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([length] * length, pa.int32()), pa.array(range(length), pa.int32()),
                     pa.array([part.num_rows] * length, pa.int64()), pa.array(sums)],
                    names=["length", "i", "n", "value"])

    rows = (steps.mapInArrow(add, "length int, i int, n long, value long").groupBy("length", "i")
            .agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(20,0)")).alias("value"))
            .toPandas().sort_values("i"))
    return {int(length): (int(part["n"].iloc[0]), [int(x) for x in part["value"]])
            for length, part in rows.groupby("length")}


# --------------------------------------------------------------- operators
def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The first ``components`` components of ``embedding``, by vector length.

    Every distinct vector counts once. Vectors of different lengths are
    separate sets; a set whose vectors are all alike has no component.
    ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity.
    """
    tables = WorkTables(vectors.sparkSession, "whitening")
    steps = tables.write(vectors.select(whole_steps(F.col("embedding")).alias("steps"))
                         .where(F.size("steps") > 0).distinct(), "distinct")
    totals = _totals(steps)
    means = {length: np.array([x / n for x in sums]) for length, (n, sums) in totals.items()}
    fitted = {}
    for length, scatter in _scatter(steps, lambda length, rows: rows - means[length]).items():
        n, sums = totals[length]
        values, found = principal_components(scatter / n)
        low_bits = np.array([x % 2 ** 64 for x in sums], np.uint64).view(np.int64)
        fitted[length] = Whitening(n, low_bits, means[length], found[:, :components],
                                   values[:components], float(np.trace(scatter) / n))
    checked = _scatter(steps, lambda length, rows: fitted[length].apply(rows))
    tables.remove("distinct")
    return {length: w._replace(identity_error=float(
        np.abs(checked[length] / w.n - np.eye(len(w.values))).max(initial=0)) if length in checked else 0.0)
        for length, w in fitted.items()}


def whiten(vectors: DataFrame, fitted: dict[int, Whitening]) -> DataFrame:
    """Whitened components of each usable row of ``vectors`` (``vec_id``, ``embedding``).

    ``explained`` is each component's share of the whole variance and ``n`` the
    number of distinct vectors fitted. ``deviation`` is the squared distance of
    ``n`` times the vector to the sum of all, exact, and NULL where it does not
    fit into a long. NULL vectors, those with NULL or non-finite entries and
    those of a length not fitted have no row; repeated rows have one each.
    Other columns are not read.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in by_length(batch):
                if length not in fitted:
                    continue
                w, rows, count = fitted[length], matrix(part.column(1)), part.num_rows
                apart = rows * w.n - w.sums  # modulo 2 ** 64, like the squares
                rough = (((rows - w.mean) * w.n) ** 2).sum(axis=1)
                lists = lambda values: pa.ListArray.from_arrays(
                    pa.array(np.arange(count + 1) * len(w.values), pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(count, w.n)),
                     pa.array((apart * apart).sum(axis=1), mask=rough >= LARGEST_LONG),
                     lists(w.apply(rows)), lists(np.tile(w.values / (w.total or 1), count)),
                     pa.array(np.full(count, w.identity_error))],
                    names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    steps = vectors.select(F.col("vec_id").cast("long"), whole_steps(F.col("embedding")).alias("steps"))
    return steps.where(F.size("steps") > 0).mapInArrow(project, WHITENED)
