"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are only ever multiplied: each pass over them forms u = Xv in
the tasks and sums X'u. The directions v and their counterparts u are kept
orthogonal to all earlier ones, which turns X into a small bidiagonal matrix with
the same leading singular values. A vector u has one entry per row and never
leaves the tasks: as a combination of columns of X, its few weights are enough to
form it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import materialise

_TOLERANCE = 1e-13
_SECOND_START = 8
_LEAST_SHARE = 1e-12
_LARGEST = 2.0 ** 40  # in steps
# Takes the weights of all u so far and of a new one; returns X'u and the products of u with all of them.
Product = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def leading_axes(product: Product, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X, and their right singular vectors as columns."""
    random = np.random.default_rng(1)
    axes, weights, images = (np.zeros((dimensions, 0)) for _ in range(3))
    alphas, betas = [], []
    v, since, restarts = None, 0, 0
    while True:
        if v is None:  # a direction away from all earlier ones
            v = random.normal(size=dimensions)
            for _ in range(2):
                v -= axes @ (axes.T @ v)
            v /= np.linalg.norm(v)
        axes, since = np.column_stack([axes, v]), since + 1
        image, shared = product(np.column_stack([weights, v]))
        alpha = float(np.sqrt(max(shared[-1] - shared[:-1] @ shared[:-1], 0)))
        scale = max([alpha, *alphas])
        if alpha > 1e-10 * scale:
            u = (v - weights @ shared[:-1]) / alpha, (image - images @ shared[:-1]) / alpha
        else:  # X takes v to nothing new
            alpha, u = 0.0, (np.zeros(dimensions), np.zeros(dimensions))
        weights, images = np.column_stack([weights, u[0]]), np.column_stack([images, u[1]])
        alphas.append(alpha)
        rest = u[1]
        for _ in range(2):
            rest = rest - axes @ (axes.T @ rest)
        beta = float(np.linalg.norm(rest))
        left, values, right = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        ended = beta <= 1e-12 * scale
        settled = len(alphas) >= wanted and beta * np.abs(left[-1, :wanted]).max() <= _TOLERANCE * values[0]
        if len(alphas) == dimensions or (settled and not ended and restarts and since >= _SECOND_START):
            return values[:wanted], (axes @ right.T)[:, :wanted]
        if ended or (settled and not restarts):
            # One start finds a single axis among those with equal deviations; the next start finds another.
            v, beta, since, restarts = None, 0.0, 0, restarts + 1
        else:
            v = rest / beta
        betas.append(beta)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors; one array per task leaves the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["sums"])

    found = (rows.select("x").mapInArrow(run, "sums array<double>")
             .select(F.posexplode("sums").alias("i", "total")).groupBy("i").agg(F.sum("total").alias("total")).toPandas())
    return found.sort_values("i")["total"].to_numpy(float)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


@dataclass
class Whitening:
    """Centre and axes of a list of distinct whole-number vectors."""

    n: int
    sums: list[int]
    axes: np.ndarray  # divided by their deviations, one column each
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean; the difference of whole numbers comes first, so large values lose nothing."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], np.int64).T
        return (x - whole) - rest / self.n

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """For each row the exact sum of (n * x - sum) ** 2 over its dimensions."""
        most = 2 * self.n * (int(np.abs(x).max(initial=0)) + max(map(abs, self.sums)) // self.n + 1)
        kind = np.int64 if most ** 2 * len(self.sums) < 1 << 63 else object
        apart = x.astype(kind) * self.n - np.array(self.sums, kind)
        return [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]


def fit_whitening(fitted: DataFrame, components: int) -> Whitening:
    """Fit on distinct vectors ``x`` of whole numbers, all of one length; there must be at least one."""
    totals = (fitted.select(F.posexplode("x").alias("i", "value")).groupBy("i")
              .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n")).orderBy("i").collect())
    n, dimensions = totals[0].n, len(totals)
    model = Whitening(n, [int(r.total) for r in totals], np.zeros((dimensions, 0)), np.zeros(0), 0.0)

    def product(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def part(x: np.ndarray) -> np.ndarray:
            rows = model.centred(x)
            u = rows @ weights
            return np.concatenate([rows.T @ u[:, -1], u.T @ u[:, -1]])
        found = _summed(fitted, part)
        return found[:dimensions], found[dimensions:]

    values, axes = leading_axes(product, dimensions, min(components, dimensions))
    used = values ** 2 > _LEAST_SHARE * values[0] ** 2
    trace = _summed(fitted, lambda x: np.array([(model.centred(x) ** 2).sum()]))[0]
    scaled = axes[:, used] / values[used] * np.sqrt(n)

    def spread(x: np.ndarray) -> np.ndarray:
        z = model.centred(x) @ scaled
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])
    if used.any():
        found = _summed(fitted, spread) / n
        mean, square = found[: used.sum()], found[used.sum():].reshape(used.sum(), -1)
        model.identity_error = float(np.abs(square - np.outer(mean, mean) - np.eye(len(mean))).max())
    model.axes, model.explained = scaled, values[used] ** 2 / trace if trace else values[used]
    return model


def _whitener(model: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    count = len(model.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, n = _matrix(batch.column(1)), batch.num_rows
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(np.arange(n), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), n)), pa.array(np.full(n * count, model.n)),
                    pa.array(model.deviations(x), pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(n), count))),
                    pa.array((model.centred(x) @ model.axes).ravel()), pa.array(np.tile(model.explained, n)),
                    pa.array(np.full(n * count, model.identity_error)),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whiten_vectors(embeddings: DataFrame, components: int = 16, steps: int = 64) -> DataFrame:
    """Coordinates of every vector on the leading principal axes, scaled to unit variance.

    Entries are first rounded down to whole numbers of 1/``steps``. Centre, axes
    and variances are those of the distinct vectors, so copies don't weigh more.
    Returns one row per vector and component: vec_id, component (from 1, by
    falling variance), n (distinct vectors), deviation (exact sum over dimensions
    of (n * x - sum of x) ** 2), whitened, explained (share of all variance) and
    identity_error (greatest entry of the whitened vectors' covariance less the
    identity).

    Vectors that are null or empty, or hold a null, non-finite or 2**40 steps or
    more, are left out. Vectors of different lengths are whitened apart. There are
    at most as many components as there are axes with variance: none for a single
    distinct vector. Repeated rows give repeated results; other columns are ignored.
    """
    entries = F.transform(F.col("embedding").cast("array<double>"), lambda c: c * steps)
    fit = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < _LARGEST))
    rows = materialise(
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("x")).filter(fit & (F.size("x") > 0))
        .select("vec_id", F.transform("x", lambda x: F.floor(x).cast("long")).alias("x")), "whitening_rows")
    distinct = materialise(rows.select("x").distinct(), "whitening_fit")
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    lengths = [row.n for row in distinct.select(F.size("x").alias("n")).distinct().orderBy("n").collect()]
    return reduce(DataFrame.union, [
        rows.filter(F.size("x") == n).mapInArrow(
            _whitener(fit_whitening(distinct.filter(F.size("x") == n), components)), schema)
        for n in lengths], embeddings.sparkSession.createDataFrame([], schema))
