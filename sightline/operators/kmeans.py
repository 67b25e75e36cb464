"""k-means on planar points: restarts on a summary, distributed Lloyd passes, elbow rule.

How a fit runs:

1. **Summary of all points.** Both axes are cut into slices, half of the cuts
   by rank and half evenly spaced. Grouping every point by its two slices gives one row per
   occupied cell: mean position and number of points. The number of slices
   bounds this table, whatever the size of the data.
2. **Starts.** Several greedy k-means++ restarts run on the summary, spread over
   tasks. In each, centres are then moved to places of high cost as long as the
   total falls, which leads out of poor local optima. The starts with the lowest
   costs are compared on all points.
3. **Refinement on all points.** Lloyd iterations run as Spark aggregations:
   each pass assigns every point to its nearest centre, sums counts and
   coordinates per label within its partition and then over all partitions;
   only k rows reach the driver. A centre without points moves to
   a point far from its own centre, so a fit has k centres wherever there are k
   distinct points.
4. **Canonical labels.** Clusters are numbered by centre x then y, so a fit
   always gets the same numbering, also after a save and load.

The passes of the winning start and those over all points together stay within
``max_iter``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.geometry import Centre, with_nearest

SLICES = 100
DEFAULT_RESTARTS = 12
# Starts per k whose cost is compared on all points.
FINALISTS = 6
# Points drawn in each search for a better place of some centre, and how many such searches may fail in a row.
SWAP_POINTS = 8
SWAP_FAILURES = 6


@dataclass
class KMeansFit:
    """A k-means fit with canonical labels, its exact cost and cluster sizes."""

    k: int
    centres: list[Centre]
    sse: float
    n: int
    sizes: dict[int, int] = field(default_factory=dict)
    label_sse: dict[int, float] = field(default_factory=dict)
    iterations: int = 0

    @property
    def mse(self) -> float | None:
        return self.sse / self.n if self.n else None

    @property
    def rms(self) -> float | None:
        return math.sqrt(self.sse / self.n) if self.n else None


def prepare_points(points: DataFrame, x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Keep the two coordinate columns (as ``x``, ``y``) and persist them for repeated passes.

    Pass a materialised table (see ``session.materialise``) so a lost cached
    block is rebuilt from written files, not from the raw input.
    """
    return points.select(F.col(x).alias("x"), F.col(y).alias("y")).persist(
        StorageLevel.MEMORY_AND_DISK
    )


# --- starts -------------------------------------------------------------------

def summarise(points: DataFrame, slices: int = SLICES) -> pd.DataFrame:
    """Mean position ``x, y`` and number ``n`` of the points in each occupied cell.

    ``points`` has columns ``x, y`` (see :func:`prepare_points`). Every point
    counts in one of at most ``slices ** 2`` cells.
    """
    half = slices // 2
    shares = [0.001, *(i / half for i in range(1, half)), 0.999]
    cells = points
    for column, found in zip(("x", "y"), points.approxQuantile(["x", "y"], shares, 0.0005)):
        # Cuts by rank part dense places, evenly spaced ones the sparse outskirts.
        even = np.linspace(found[0], found[-1], half)[1:-1].tolist() if found else [0.0]
        splits = [-math.inf, *sorted({*found, *even}), math.inf]
        cells = Bucketizer(splits=splits, inputCol=column, outputCol=f"{column}_slice").transform(cells)
    return (
        cells.groupBy("x_slice", "y_slice")
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("n"))
        .orderBy("x_slice", "y_slice")
        .select("x", "y", "n")
        .toPandas()
    )


def _starter(summary: pd.DataFrame, max_passes: int,
             base_seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """One start on the summary for each row (k, restart), for ``mapInPandas``.

    Everything it calls is defined inside it, so the function ships to Python
    workers by value and needs nothing installed there but NumPy and pandas.
    """
    X, weight = summary[["x", "y"]].to_numpy(float), summary["n"].to_numpy(float)
    swap_points, swap_failures = SWAP_POINTS, SWAP_FAILURES

    def squared(C: np.ndarray) -> np.ndarray:
        # Plain broadcasting per dimension: no BLAS threads competing between workers.
        return (X[:, 0:1] - C[None, :, 0]) ** 2 + (X[:, 1:2] - C[None, :, 1]) ** 2

    def greedy_plus_plus(k: int, rng: np.random.Generator) -> np.ndarray:
        # Each step keeps the best of 2 + log k candidates drawn by their share of the cost.
        chosen = [int(rng.choice(len(X), p=weight / weight.sum()))]
        closest = squared(X[chosen])[:, 0]
        while len(chosen) < k and closest.any():
            share = closest * weight
            picks = rng.choice(len(X), size=2 + int(math.log(k)), p=share / share.sum())
            left = np.minimum(closest[:, None], squared(X[picks]))
            best = int((left * weight[:, None]).sum(axis=0).argmin())
            chosen.append(int(picks[best]))
            closest = left[:, best]
        return X[chosen]

    def lloyd(C: np.ndarray) -> tuple[np.ndarray, float, int]:
        labels = None
        for passes in range(max_passes + 1):
            distance = squared(C)
            before, labels = labels, distance.argmin(axis=1)
            if passes == max_passes or (before is not None and np.array_equal(labels, before)):
                break
            n = np.bincount(labels, weight, len(C))
            sums = np.column_stack([np.bincount(labels, weight * X[:, axis], len(C)) for axis in (0, 1)])
            C = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], C)
        return C, float((distance.min(axis=1) * weight).sum()), passes

    def swap(C: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float]:
        # The best exchange of any centre for one of a few points drawn by their share of the cost.
        distance = squared(C)
        label = distance.argmin(axis=1)
        rows = np.arange(len(X))
        closest = distance[rows, label]
        distance[rows, label] = np.inf
        second = distance.min(axis=1)
        share = closest * weight
        picks = rng.choice(len(X), size=swap_points, p=share / share.sum())
        costs = np.empty((len(C), swap_points))
        for i, apart in enumerate(squared(X[picks]).T):
            kept = np.minimum(closest, apart)
            costs[:, i] = (kept * weight).sum() + np.bincount(label, (np.minimum(second, apart) - kept) * weight, len(C))
        gone, pick = np.unravel_index(costs.argmin(), costs.shape)
        moved = C.copy()
        moved[gone] = X[picks[pick]]
        return moved, float(costs.min())

    def search(k: int, rng: np.random.Generator) -> tuple[np.ndarray, float, int]:
        best = lloyd(greedy_plus_plus(k, rng))
        failures = 0
        while failures < swap_failures and 1 < len(best[0]) and best[1] > 0:
            moved, cost = swap(best[0], rng)
            # Moving all centres gains more: an exchange that first costs a little may still pay.
            found = lloyd(moved) if cost < 1.1 * best[1] else best
            failures = 0 if found[1] < best[1] * (1 - 1e-6) else failures + 1
            best = found if found[1] < best[1] else best
        return best

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k, restart in zip(batch["k"].tolist(), batch["restart"].tolist()):
                C, cost, passes = search(k, np.random.default_rng([base_seed, k, restart]))
                out.append((k, restart, cost, passes, C[:, 0].tolist(), C[:, 1].tolist()))
            yield pd.DataFrame(out, columns=["k", "restart", "cost", "passes", "cx", "cy"])

    return run


@dataclass
class Start:
    """Start centres of a fit and the Lloyd passes on the summary that led to them."""

    centres: np.ndarray
    passes: int = 0


def find_starts(points: DataFrame, summary: pd.DataFrame, ks: Sequence[int], restarts: int = DEFAULT_RESTARTS,
                seed: int = 42, max_passes: int = 20) -> dict[int, Start]:
    """The best of ``restarts`` starts for every k, all from one parallel job.

    The summary hides how far the points of a cell lie apart, so the best few
    starts on it are compared by their exact cost, in one pass over ``points``.
    """
    ks = sorted({int(k) for k in ks})
    if summary.empty or not ks:
        return {k: Start(np.zeros((0, 2))) for k in ks}
    spark = points.sparkSession
    tasks = min(restarts * len(ks), 4 * spark.sparkContext.defaultParallelism)
    wanted = spark.range(0, restarts * len(ks), 1, tasks).select(
        F.element_at(F.array(*map(F.lit, ks)), (F.col("id") % len(ks) + 1).cast("int")).alias("k"),
        F.floor(F.col("id") / len(ks)).alias("restart"))
    found = wanted.mapInPandas(
        _starter(summary, max_passes, seed),
        "k int, restart int, cost double, passes int, cx array<double>, cy array<double>")
    ranked = found.groupBy("k").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("cost", "restart", "passes", "cx", "cy"))), 1, FINALISTS).alias("starts"))
    finalists = [(row.k, Start(np.column_stack([start.cx, start.cy]), start.passes))
                 for row in ranked.orderBy("k").collect() for start in row.starts]
    stats = _label_stats(points, {i: [(0, *c) for c in start.centres.tolist()] for i, (_, start) in enumerate(finalists)})
    costs = {i: sum(r.sse for r in rows) for i, rows in stats.items()}
    return {k: finalists[min((i for i, (own, _) in enumerate(finalists) if own == k), key=costs.get)][1] for k in ks}


# --- refinement ---------------------------------------------------------------

def _partial_stats(centre_sets: dict[int, list[Centre]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Count, coordinate sums and SSE per (k, label) of one partition, for ``mapInPandas``."""
    places = {k: np.array([c[1:] for c in centres]).T for k, centres in centre_sets.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {k: np.zeros((4, cx.size)) for k, (cx, _) in places.items()}
        for batch in batches:
            x, y = batch["x"].to_numpy(), batch["y"].to_numpy()
            for k, (cx, cy) in places.items():
                distance = (x[:, None] - cx) ** 2 + (y[:, None] - cy) ** 2
                label = distance.argmin(axis=1)
                for total, value in zip(totals[k], (None, x, y, distance.min(axis=1))):
                    total += np.bincount(label, value, cx.size)
        for k, (n, sx, sy, sse) in totals.items():
            yield pd.DataFrame({"k": k, "label": range(len(n)), "n": n.astype("int64"), "sx": sx, "sy": sy, "sse": sse})

    return run


def _label_stats(vectors: DataFrame, centre_sets: dict[int, list[Centre]]) -> dict[int, list]:
    """Per (k, label) with points: count, coordinate sums and SSE, for several centre sets in one job.

    The points are read once for all sets. Array arithmetic is used because
    generated code would be compiled anew for the centres of every pass.
    """
    rows = (
        vectors.select("x", "y")
        .mapInPandas(_partial_stats(centre_sets), "k int, label int, n long, sx double, sy double, sse double")
        .groupBy("k", "label")
        .agg(*(F.sum(c).alias(c) for c in ("n", "sx", "sy", "sse")))
        .filter("n > 0")
        .collect()
    )
    stats: dict[int, list] = {k: [] for k in centre_sets}
    for r in rows:
        stats[r.k].append(r)
    return stats


def canonical(coords: Iterable[Sequence[float]]) -> list[Centre]:
    """Centres numbered by x then y, ascending (coinciding centres are kept once)."""
    ordered = sorted({(float(c[0]), float(c[1])) for c in coords})
    return [(i, cx, cy) for i, (cx, cy) in enumerate(ordered)]


def _far_points(points: DataFrame, centres: list[Centre], wanted: int) -> list[tuple[float, float]]:
    """Up to ``wanted`` points off their centres: the farthest of each label, the farthest first."""
    far = (
        with_nearest(points.select("x", "y"), "x", "y", centres, "label", "d")
        .filter("d > 0")
        .groupBy("label")
        .agg(F.max(F.struct("d", "x", "y")).alias("far"))
        .orderBy(F.desc("far"))
        .limit(wanted)
    )
    return [(r.far.x, r.far.y) for r in far.collect()]


def refine_many(vectors: DataFrame, starts: dict[int, Start], max_iter: int = 40,
                tol: float = 1e-4) -> dict[int, KMeansFit]:
    """Lloyd passes over all points for several k at once, from the given starts.

    Each pass is one Spark aggregation for every k that is still moving; a k
    stops when no centre moves more than ``tol`` or when its passes, those of
    its start included, reach ``max_iter``. Centres that are missing or have no
    points are first replaced by points far from their centres; these steps
    only complete the starts and do not count. Returns each k's fit with the
    exact cost of its final centres.
    """
    centres = {k: canonical(start.centres) for k, start in starts.items()}
    moves = {k: start.passes for k, start in starts.items()}
    done = {k: KMeansFit(k=k, centres=[], sse=0.0, n=0) for k in starts if not centres[k]}
    active = [k for k in starts if centres[k]]
    while active:
        stats = _label_stats(vectors, {k: centres[k] for k in active})
        still = []
        for k in active:
            rows = stats[k]
            used = {int(r.label) for r in rows}
            if len(used) < k:
                kept = [c for c in centres[k] if c[0] in used]
                far = _far_points(vectors, kept, k - len(kept))
                if far or len(kept) < len(centres[k]):
                    centres[k] = canonical([(x, y) for _, x, y in kept] + far)
                    still.append(k)
                    continue
            sizes = {int(r.label): int(r.n) for r in rows}
            sse = {int(r.label): float(r.sse) for r in rows}
            means = {int(r.label): (r.sx / r.n, r.sy / r.n) for r in rows}
            moved = [(lab, *means[lab]) for lab, _, _ in centres[k]]
            shift = max(math.hypot(a[1] - b[1], a[2] - b[2]) for a, b in zip(moved, centres[k]))
            if shift <= tol or moves[k] >= max_iter:
                done[k] = KMeansFit(
                    k=k, centres=centres[k], sse=sum(sse.values()), n=sum(sizes.values()),
                    sizes=sizes, label_sse=sse, iterations=moves[k],
                )
            else:
                centres[k] = canonical([(c[1], c[2]) for c in moved])
                moves[k] += 1
                still.append(k)
        active = still
    return {k: done[k] for k in starts}


def fit(vectors: DataFrame, k: int, max_iter: int = 40, restarts: int = DEFAULT_RESTARTS,
        seed: int = 42, tol: float = 1e-4) -> KMeansFit:
    """Fit k-means for one k on persisted ``x, y`` points (see :func:`prepare_points`)."""
    return fit_many(vectors, [k], max_iter, restarts, seed, tol)[k]


def fit_many(vectors: DataFrame, ks: Sequence[int], max_iter: int = 40, restarts: int = DEFAULT_RESTARTS,
             seed: int = 42, tol: float = 1e-4) -> dict[int, KMeansFit]:
    """Fit every k in ``ks``: started together in one job, refined together pass by pass."""
    starts = find_starts(vectors, summarise(vectors), ks, restarts, seed, max_iter // 2)
    return refine_many(vectors, starts, max_iter, tol)


def refresh(vectors: DataFrame, centres: Sequence[Centre], max_iter: int = 40,
            tol: float = 1e-9) -> tuple[KMeansFit, float]:
    """Lloyd passes from given centres, each of which keeps its label; returns the fit and the cost before.

    A centre without points stays where it is. Stops when no centre moves by more
    than ``tol`` or after ``max_iter`` passes.
    """
    moved = sorted(centres)

    def cost() -> tuple[dict, float]:
        stats = {moved[r.label][0]: r for r in _label_stats(vectors, {0: moved})[0]}
        return stats, float(sum(r.sse for r in stats.values()))

    stats, total = cost()
    before, passes, shift = total, 0, math.inf
    while passes < max_iter and shift > tol:
        last = moved
        moved = [(lab, stats[lab].sx / stats[lab].n, stats[lab].sy / stats[lab].n) if lab in stats else (lab, x, y)
                 for lab, x, y in last]
        shift = max(math.hypot(a[1] - b[1], a[2] - b[2]) for a, b in zip(moved, last))
        passes += 1
        stats, total = cost()
    return KMeansFit(
        k=len(moved), centres=moved, sse=total, n=sum(r.n for r in stats.values()), iterations=passes,
        sizes={lab: int(r.n) for lab, r in stats.items()}, label_sse={lab: r.sse for lab, r in stats.items()}), before


# --- elbow search -------------------------------------------------------------

@dataclass
class ElbowResult:
    """The cost curve of an elbow search and the fit it chose, if any."""

    metric: str
    rows: list[tuple[int, float, float | None, bool]]  # k, cost, gain, chosen
    fits: dict[int, KMeansFit]
    chosen_k: int | None

    @property
    def chosen(self) -> KMeansFit | None:
        return self.fits.get(self.chosen_k) if self.chosen_k is not None else None


def stop_rule(costs: Iterable[tuple[int, float]], threshold: float = 0.01):
    """Apply the elbow stop rule to ``(k, cost)`` pairs in the order given.

    Yields ``(k, cost, gain, stop)``. The first k never stops; a later k stops
    when ``prev > cost`` and ``(prev - cost) / prev < threshold``, where ``prev``
    is the cost of the k before (a rise or a level cost does not stop but
    becomes ``prev``). ``gain`` is ``(prev - cost) / prev``, None for the first
    k or when ``prev`` is 0. Iteration ends after the stopping k.
    """
    prev: float | None = None
    for k, cost in costs:
        gain = None if prev is None or prev == 0 else (prev - cost) / prev
        stop = prev is not None and prev > cost and gain is not None and gain < threshold
        yield k, cost, gain, stop
        if stop:
            return
        prev = cost


def elbow_search(
    vectors: DataFrame,
    ks: Sequence[int],
    metric: str = "sse",
    threshold: float = 0.01,
    max_iter: int = 40,
    restarts: int = DEFAULT_RESTARTS,
    seed: int = 42,
) -> ElbowResult:
    """Fit k in the order given and stop at the first k whose gain is under ``threshold``.

    ``metric`` is ``"sse"`` or ``"rms"``. The points are summarised once for
    all fits; each k is fitted only when it is tried. When nothing stops, no k
    is chosen.
    """
    if metric not in ("sse", "rms"):
        raise ValueError(f"unknown metric {metric!r}; use 'sse' or 'rms'")
    ks = [int(k) for k in ks]
    fits: dict[int, KMeansFit] = {}

    summary = summarise(vectors)

    def costs():
        for k in ks:
            starts = find_starts(vectors, summary, [k], restarts, seed, max_iter // 2)
            f = fits[k] = refine_many(vectors, starts, max_iter)[k]
            yield k, (f.sse if metric == "sse" else (f.rms or 0.0))

    rows = []
    chosen = None
    for k, cost, gain, stop in stop_rule(costs(), threshold):
        rows.append((k, cost, gain, stop))
        if stop:
            chosen = k
    return ElbowResult(metric=metric, rows=rows, fits=fits, chosen_k=chosen)


def label_points(points: DataFrame, fitted: KMeansFit, x: str = "longitude", y: str = "latitude",
                 label_col: str = "label", with_centre: bool = True) -> DataFrame:
    """Label rows with the nearest canonical centre (ties to the smaller label)."""
    labelled = with_nearest(points, x, y, fitted.centres, label_col, "_sq_distance").drop(
        "_sq_distance"
    )
    if not with_centre:
        return labelled
    cx, cy = (F.element_at(F.array(*(F.lit(c[i]) for c in fitted.centres)).cast("array<double>"), F.col(label_col) + 1)
              for i in (1, 2))
    return labelled.withColumn("centre_longitude", cx).withColumn("centre_latitude", cy)
