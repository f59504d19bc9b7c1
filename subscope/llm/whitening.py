"""Whitening of vectors by the leading eigenvectors of their covariance.

The eigenvectors come from a Jacobi-Davidson iteration that never forms the
covariance. All it needs are products of the covariance with a few directions.
Each is one pass over the vectors, in which every task centres its rows, projects
them on the directions and adds up what they contribute.

A search space grows by a correction of each leading direction, which solves the
correction equation, projected away from the directions known so far, by some
steps of MINRES. Those of all directions run side by side, so that a step costs
one pass. Rayleigh-Ritz on the search space gives the next directions. The ones
whose residual is down to rounding are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.files import stored

#: A residual of so many rounding errors of the largest eigenvalue can't get smaller.
ROUNDING = 64 * np.finfo(float).eps
MINRES_STEPS = 6
LARGEST = np.iinfo(np.int64).max

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """The directions of ``new`` that are not among the ``known`` orthonormal ones, made orthonormal."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(3):
        for q in known:
            new = new - q @ (q.T @ new)
        sizes = np.linalg.norm(new, axis=0)
        new = new[:, sizes > 1e-8] / sizes[sizes > 1e-8]
        if not new.shape[1]:
            break
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-8]
    return new


def minres(product: Product, shifts: np.ndarray, known: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve (A - shift) x = right for each column, on the directions orthogonal to the ``known`` ones.

    Each column has a Krylov space of its own, and the x in it with the least
    residual is taken. One call of ``product`` serves a step of all columns.
    """
    away = lambda x: x - known @ (known.T @ x)
    columns = right.shape[1]
    right = away(right)
    size = np.linalg.norm(right, axis=0)
    basis = [right / np.where(size > 0, size, 1)]
    table = np.zeros((columns, steps + 1, steps))
    for k in range(steps):
        new = away(product(basis[k]) - basis[k] * shifts)
        for j in [*range(k + 1)] * 2:  # twice, as rounding undoes a part of the first
            part = (basis[j] * new).sum(0)
            table[:, j, k] += part
            new = new - basis[j] * part
        length = np.linalg.norm(new, axis=0)
        length = np.where(length > 1e-12 * np.abs(table[:, : k + 1, k]).sum(1), length, 0)
        table[:, k + 1, k] = length
        basis.append(np.where(length > 0, new / np.where(length > 0, length, 1), 0))
    out = np.zeros_like(right)
    for c in range(columns):
        weights = np.linalg.lstsq(table[c], np.eye(steps + 1)[0] * size[c], rcond=1e-14)[0]
        out[:, c] = sum(w * basis[k][:, c] for k, w in enumerate(weights))
    return out


def leading(product: Product, dimensions: int, count: int, rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric operator without negative ones, falling, and unit eigenvectors.

    Fewer if all others are zero up to rounding.
    """
    count = min(count, dimensions)
    block = min(dimensions, count + 8)
    most = min(dimensions, 3 * block)
    space = _orthonormal(np.random.default_rng(7).normal(size=(dimensions, block)))
    image = product(space)
    locked, values = np.zeros((dimensions, 0)), np.zeros(0)
    for _ in range(rounds):
        ritz, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        largest = max([*values[:1], ritz[0], 0.0])
        residual = image - space * ritz
        residual -= locked @ (locked.T @ residual)
        done = np.linalg.norm(residual, axis=0) <= ROUNDING * largest * np.sqrt(dimensions)
        fixed = len(done) if done.all() else int(np.argmin(done))
        fixed = min(fixed, count - len(values))
        locked, values = np.hstack([locked, space[:, :fixed]]), np.append(values, ritz[:fixed])
        space, image, ritz, residual = space[:, fixed:], image[:, fixed:], ritz[fixed:], residual[:, fixed:]
        if len(values) == count or not space.shape[1]:
            break
        active = slice(0, count - len(values))
        if space.shape[1] + count - len(values) > most:
            space, image = space[:, :block], image[:, :block]
        open_ = np.flatnonzero(np.linalg.norm(residual[:, active], axis=0) > ROUNDING * largest)
        steps = min(MINRES_STEPS, max(1, dimensions - locked.shape[1] - 1))
        better = minres(product, ritz[open_], np.hstack([locked, space[:, active]]), -residual[:, open_], steps)
        new = _orthonormal(better, locked, space)
        if not new.shape[1]:
            # The search space holds all that can be told apart.
            new = _orthonormal(np.random.default_rng(len(values)).normal(size=(dimensions, 1)), locked, space)
            if not new.shape[1]:
                left = count - len(values)
                locked, values = np.hstack([locked, space[:, :left]]), np.append(values, ritz[:left])
                break
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    else:
        raise ArithmeticError(f"only {len(values)} of {count} eigenvectors were found in {rounds} rounds")
    kept = values > ROUNDING * dimensions * max([*values[:1], 0.0])
    order = np.argsort(-values[kept], kind="stable")
    return values[kept][order], locked[:, kept][:, order]


class Vectors:
    """Vectors of whole numbers with their count, sums and products with their covariance.

    ``rows`` has the columns ``vec_id`` and ``x``, all of one length.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        first = rows.select(F.size("x")).first()
        self.dimensions = first[0] if first else 0
        # Sums as decimals can't overflow, and only one row for each dimension leaves the executors.
        sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(20,0)")).alias("s")).collect()
        self.sums = [int(r["s"]) for r in sorted(sums)]
        self.count = sums[0]["n"] if sums else 0

    def centred(self) -> Callable[[pa.Array], np.ndarray]:
        """A function from vectors to their distances from the mean, as doubles."""
        whole = np.array([s // self.count for s in self.sums], np.int64)
        rest = np.array([s % self.count / self.count for s in self.sums])
        return lambda column: (_matrix(column, len(whole)) - whole) - rest

    def added(self, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        """The sum of ``part(centred rows)`` over all rows, an array of the given shape."""
        centred, size = self.centred(), int(np.prod(shape))

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                total += part(centred(batch["x"])).ravel()
            yield pa.RecordBatch.from_pydict({"place": np.arange(size), "value": total})

        out = np.zeros(size)
        for r in self.rows.select("x").mapInArrow(totals, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
            out[r["place"]] = r["value"]
        return out.reshape(shape)

    def product(self, directions: np.ndarray) -> np.ndarray:
        """The covariance times some directions, in one pass over the vectors."""
        return self.added(lambda x: x.T @ (x @ directions), directions.shape) / self.count


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector in up to ``components`` uncorrelated coordinates of variance 1.

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers (longs).
    Those that are null, or hold a null, are left out; so are those of another
    length than most (of lengths equally frequent, the greatest counts).

    Returns a row for each vector, with ``vec_id``; ``n``, the number of
    vectors; ``deviation``, n squared times its squared distance from the mean,
    exactly (null if too large for a long); and ``whitened``, its coordinates in
    order of falling variance, fewer than asked for if the vectors vary in fewer
    directions. ``explained`` has each coordinate's share of all variance, and
    ``identity_error`` the largest difference between the coordinates'
    covariance and the identity. Rows that repeat, or have no id, count and are
    answered each. Without vectors there are no rows.
    """
    whole = vectors.where("x is not null and not exists(x, v -> v is null)").select("vec_id", "x")
    length = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = Vectors(stored(whole.where(F.size("x") == (length["size"] if length else 0)), "vectors", compression="zstd"))
    n, d, sums = rows.count, rows.dimensions, rows.sums
    values, axes = leading(rows.product, d, components) if n and d else (np.zeros(0), np.zeros((d, 0)))
    scaled, k = axes / np.sqrt(values), len(values)
    spread = rows.added(lambda x: (x * x).sum(0), (d,)).sum() / n if k else 1.0
    moments = rows.added(lambda x: (x @ scaled).T @ (x @ scaled), (k, k)) / n if k else np.zeros((0, 0))
    means = rows.added(lambda x: (x @ scaled).sum(0), (k,)) / n if k else np.zeros(0)
    error = float(np.abs(moments - np.outer(means, means) - np.eye(k)).max(initial=0))
    explained = (values / spread).tolist()
    wholes, rests = np.array([s // n for s in sums] if n else [], np.int64), np.array([s % n for s in sums] if n else [], np.int64)
    centred = rows.centred() if n else None

    def deviations(column: pa.Array) -> pa.Array:
        apart = _matrix(column, d) - wholes
        rough = ((apart * float(n) - rests) ** 2).sum(1)
        exact = ((apart * n - rests) ** 2).sum(1)
        near = (rough > LARGEST * 0.99) & (rough < LARGEST * 1.01)
        for i in np.flatnonzero(near):
            value = sum((int(a) * n - int(r)) ** 2 for a, r in zip(apart[i], rests))
            rough[i], exact[i] = (0, value) if value <= LARGEST else (np.inf, 0)
        return pa.array(exact, pa.int64(), mask=rough > LARGEST)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = (centred(batch["x"]) @ scaled).ravel()
            ends = np.arange(len(batch) + 1, dtype=np.int32)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "n": np.full(len(batch), n), "deviation": deviations(batch["x"]),
                "whitened": pa.ListArray.from_arrays(ends * k, places), "explained": pa.array([explained] * len(batch), pa.list_(pa.float64())),
                "identity_error": np.full(len(batch), error)})

    return rows.rows.mapInArrow(whitened, "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
