"""Principal components of embeddings, and the embeddings whitened along them.

Jacobi-Davidson iteration: the covariance matrix is never built. Spark multiplies it with a few
directions at a time, in one pass over the stored vectors, and the session works on blocks whose
size depends on the number of dimensions alone. Each step solves the projected correction
equations of all open components together with MINRES, adds the solutions to the search space,
and takes the best approximations from it (Rayleigh-Ritz). Components that are exact to double
precision are locked; the others go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tackroom.sources.lake import Scratch

COMPONENTS = 16
GUARDS = 4  # further directions in a block, so that close components are told apart
INNER_STEPS = 6
SEARCH_BLOCKS = 8  # the search space is cut back beyond this many blocks
STEP = 64  # entries become whole numbers: floor(STEP * entry)
LARGEST = 2**20  # vectors with larger entries are left out, so sums stay within 64 bits
PATIENCE = 40  # rounds without a new exact component before the products' own rounding is allowed for

Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what `vectors` add to the orthonormal columns of `against`."""
    for _ in range(3):
        vectors = vectors - against @ (against.T @ vectors)
        lengths = np.linalg.norm(vectors, axis=0)
        vectors = vectors[:, lengths > 0] / lengths[lengths > 0]
        if not vectors.shape[1]:
            break
        left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, sizes > 1e-10 * sizes[0]]
    return vectors


def minres(times: Product, right: np.ndarray, steps: int, enough: float) -> np.ndarray:
    """Approximate solutions of `times(x) = right`, one system per column, all advanced together.

    Minimal residuals over growing Krylov spaces, by the Lanczos recurrence with Givens rotations.
    """
    solution, size = np.zeros_like(right), np.linalg.norm(right, axis=0)
    start = np.maximum(size, np.finfo(float).tiny)
    before, now = np.zeros_like(right), right / start
    beta, left = np.zeros_like(size), size.copy()
    cos, sin, cos_before, sin_before = np.ones_like(size), np.zeros_like(size), np.ones_like(size), np.zeros_like(size)
    way, way_before = np.zeros_like(right), np.zeros_like(right)
    for _ in range(steps):
        if np.all(np.abs(left) <= enough * size):
            break
        following = times(now) - beta * before
        alpha = np.einsum("ij,ij->j", now, following)
        following -= alpha * now
        beta_after = np.linalg.norm(following, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        far = sin_before * beta
        near = cos * cos_before * beta + sin * alpha
        own = cos * alpha - sin * cos_before * beta
        length = np.maximum(np.hypot(own, beta_after), np.finfo(float).tiny)
        cos_before, sin_before, cos, sin = cos, sin, own / length, beta_after / length
        way_before, way = way, (now - near * way - far * way_before) / length
        solution += cos * left * way
        left = -sin * left
        going_on = beta_after > 1e-14 * np.maximum(np.abs(alpha), np.finfo(float).tiny)
        left = np.where(going_on, left, 0)
        before, now, beta = now, np.where(going_on, following / np.maximum(beta_after, np.finfo(float).tiny), 0), beta_after
    return solution


def largest_eigenpairs(times: Product, dimensions: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix
    that is known by its products with blocks of columns alone."""
    wanted = min(wanted, dimensions)
    block = min(wanted + GUARDS, dimensions)
    locked, values = np.empty((dimensions, 0)), []
    basis, images = np.empty((dimensions, 0)), np.empty((dimensions, 0))
    random = np.random.default_rng(seed)
    new, waited = random.standard_normal((dimensions, block)), 0
    while True:
        new = orthonormal(new, np.hstack([locked, basis]))
        if not new.shape[1]:  # the corrections lead nowhere new
            new = orthonormal(random.standard_normal((dimensions, block)), np.hstack([locked, basis]))
        if new.shape[1]:
            basis, images = np.hstack([basis, new]), np.hstack([images, times(new)])
        inner = basis.T @ images
        found, turn = np.linalg.eigh((inner + inner.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residuals = images - basis * found
        residuals -= locked @ (locked.T @ residuals)
        scale = max([*values, *np.abs(found)], default=0.0)
        rounding = 8 * np.sqrt(dimensions) * np.finfo(float).eps * 2.0 ** max(0, waited - PATIENCE)
        precise = np.linalg.norm(residuals, axis=0) <= rounding * scale
        complete = locked.shape[1] + basis.shape[1] == dimensions  # nothing is left to search
        ready = min(wanted - len(values), basis.shape[1] if complete else int(np.argmin(np.append(precise, False))))
        locked, values = np.hstack([locked, basis[:, :ready]]), [*values, *found[:ready]]
        waited = 0 if ready else waited + 1
        if len(values) == wanted:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        keep = slice(ready, None if basis.shape[1] - ready <= SEARCH_BLOCKS * block else ready + 2 * block)
        basis, images, found, residuals = basis[:, keep], images[:, keep], found[keep], residuals[:, keep]
        count = min(block, basis.shape[1])
        open_, shifts = basis[:, :count], found[:count]

        def project(vectors: np.ndarray) -> np.ndarray:
            vectors = vectors - locked @ (locked.T @ vectors)
            return vectors - open_ * np.einsum("ij,ij->j", open_, vectors)

        new = minres(lambda t: project(times(t) - t * shifts), -project(residuals[:, :count]), INNER_STEPS, 1e-3)


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them numbers of a believable size."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def whole_numbers(vector: Column) -> Column:
    """floor(64 * entry) for each entry."""
    return F.transform(vector, lambda x: F.floor(x * STEP))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class Whitening:
    """What `fit` learned from n different vectors with the sums `sums` per dimension.

    directions: a unit eigenvector of their covariance per column, by falling eigenvalue;
    values: the eigenvalues; explained: their shares of the whole variance; identity_error: how
    far the covariance of the whitened vectors is from the identity at most.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, numbers: np.ndarray) -> np.ndarray:
        """n times the distance from the mean per entry, exactly."""
        return numbers * self.n - self.sums

    def whitened(self, numbers: np.ndarray) -> np.ndarray:
        return self.deviations(numbers) / self.n @ self.directions / np.sqrt(self.values)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], columns: int, kind: str) -> np.ndarray:
    """The sum of `part` over all batches of the column `numbers`, a table with `columns` columns.

    Each task adds up its own batches and Spark adds up the tasks' tables row by row, so the
    session gets one table, whatever the number of vectors.
    """
    names = [f"c{k}" for k in range(columns)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], ["row", *names])

    tables = vectors.select("numbers").mapInArrow(partial, ", ".join(["row long", *[f"{c} {kind}" for c in names]]))
    rows = tables.groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).collect()
    return np.array([r[1:] for r in sorted(rows)])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Principal components of the different vectors in the column `embedding`.

    Equal vectors (as whole numbers) count once. Vectors that are null or empty, or hold null,
    non-finite or huge entries are left out, as are those with another number of dimensions than
    most (ties: than the longest). Directions in which the vectors don't differ are no
    components. The result is None without a usable vector.
    """
    scratch = Scratch(vectors.sparkSession)
    embedding = F.col("embedding").cast("array<double>")
    different = scratch.store(vectors.where(usable(embedding)).select(whole_numbers(embedding).alias("numbers")).distinct(), "different-vectors")
    width = F.size("numbers").alias("width")
    most = different.groupBy(width).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if most is None:
        return None
    dimensions, n = most
    different = different.where(F.size("numbers") == dimensions)
    sums = _total(different, lambda x: x.sum(axis=0)[:, None], 1, "long")[:, 0]
    block = min(components + GUARDS, dimensions)

    def times(directions: np.ndarray) -> np.ndarray:
        # Always as many columns, so that Spark compiles the sums once.
        wide = np.pad(directions, ((0, 0), (0, block - directions.shape[1])))

        def product(numbers: np.ndarray) -> np.ndarray:
            centred = (numbers * n - sums) / n
            return centred.T @ (centred @ wide)

        return _total(different, product, block, "double")[:, : directions.shape[1]] / n

    values, directions = largest_eigenpairs(times, dimensions, components)
    real = values > 1e-12 * max(values[0], np.finfo(float).tiny)
    model = Whitening(n, sums, directions[:, real], values[real], values[real], 0.0)
    variance = _total(different, lambda x: np.square((x * n - sums) / n).sum(keepdims=True), 1, "double")[0, 0] / n
    if not real.any():
        return model

    def moments(numbers: np.ndarray) -> np.ndarray:
        white = model.whitened(numbers)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    *squares, mean = _total(different, moments, int(real.sum()), "double") / n
    error = np.abs(np.array(squares) - np.outer(mean, mean) - np.eye(len(mean))).max()
    scratch.drop("different-vectors")
    return replace(model, explained=model.values / variance, identity_error=float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """The usable rows of `vectors` with a column `white`: `coordinates` along the components,
    each with variance 1 over the vectors of `fit`, and `deviation`, the exact sum of squares of
    n times the distance from the mean per dimension (null beyond 64 bits).

    Rows that `fit` leaves out are left out here. Repeated and missing ids and other columns stay
    as they are; only a column `white` is replaced.
    """

    @arrow_udf("struct<deviation: bigint, coordinates: array<double>>")
    def project(numbers: pa.Array) -> pa.Array:
        matrix = _matrix(numbers)
        apart = model.deviations(matrix)
        if np.square(apart.astype(float)).sum(axis=1).max(initial=0) < 2.0**62:
            squares = np.square(apart).sum(axis=1).tolist()
        else:
            squares = [total if total < 2**63 else None for total in (sum(int(x) ** 2 for x in row) for row in apart)]
        white = model.whitened(matrix)
        offsets = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(squares, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))], ["deviation", "coordinates"]
        )

    embedding = F.col("embedding").cast("array<double>")
    rows = vectors.where(usable(embedding) & (F.size(embedding) == len(model.sums)))
    return rows.withColumn("white", project(whole_numbers(embedding)))
