"""Outlines of point clusters: the smallest convex polygon around their inner points."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.medians import values_at_ranks
from sightline.session import materialise


def hull(points: np.ndarray) -> np.ndarray:
    """Corners of the smallest convex polygon around points (rows of x, y), anticlockwise from the leftmost.

    Points on one line give its two ends, equal points give one.
    """
    points = np.unique(points, axis=0)
    # Of points with the same x only the lowest and the highest can be corners.
    new = np.flatnonzero(np.diff(points[:, 0], prepend=np.nan) != 0)
    lowest, highest = points[new], points[np.append(new[1:], len(points)) - 1]

    def chain(ordered: np.ndarray) -> list[tuple[float, float]]:
        kept: list[tuple[float, float]] = []
        for x, y in ordered.tolist():
            while len(kept) > 1:
                (ax, ay), (bx, by) = kept[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                kept.pop()
            kept.append((x, y))
        return kept

    if len(points) < 2:
        return points
    ring = chain(lowest) + chain(highest[::-1])
    return np.array([p for p, following in zip(ring, ring[1:] + ring[:1]) if p != following])


def _corners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per label the corners of a task's points; memory holds these and one batch."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for label, own in batch.groupby("label"):
            points = own[["longitude", "latitude"]].to_numpy()
            found[label] = hull(np.concatenate([found[label], points]) if label in found else points)
    for label, points in found.items():
        yield pd.DataFrame({"label": label, "longitude": points[:, 0], "latitude": points[:, 1]})


def _outline(own: pd.DataFrame) -> pd.DataFrame:
    corners = hull(own[["longitude", "latitude"]].to_numpy())
    ring = np.append(corners, corners[:1], axis=0)
    # Areas are taken from the first corner, which keeps small clusters far from the origin exact.
    x, y = (ring - ring[0]).T
    area = float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2)
    return pd.DataFrame({"label": [own["label"].iloc[0]], "area": [max(area, 0.0)], "outline": [ring.tolist()]})


def cluster_outlines(assigned: DataFrame, share: float = 0.95) -> DataFrame:
    """Outline each cluster's inner points: ``label, n, n_inner, area, outline``.

    ``assigned`` has ``label``, ``longitude``, ``latitude`` and ``sq_distance`` (to the
    cluster's centre), as :func:`sightline.operators.centres.assign` gives them. The
    inner points are the nearest ``share`` of a cluster, rounded up, and all that tie
    with the last of them. ``outline`` lists [longitude, latitude] anticlockwise, the
    first corner again at the end; ``area`` is in square degrees.

    Each task keeps only the corners of its own points, so one task per cluster can
    join the corners of all tasks, however many points there are.
    """
    points = materialise(assigned.select("label", "longitude", "latitude", "sq_distance"), "outline_points")
    last = f"ceil({Decimal(str(share)):f} * n) - 1"
    # One row per cluster; a saved model has a bounded number of them.
    limits = F.broadcast(values_at_ranks(points, ["label"], "sq_distance", {"limit": last}))
    inner = points.join(limits, "label").filter(F.col("sq_distance") <= F.col("limit"))
    sizes = inner.groupBy("label", "n").agg(F.count("*").alias("n_inner"))
    outlines = (inner.select("label", "longitude", "latitude")
                .mapInPandas(_corners, "label int, longitude double, latitude double")
                .groupBy("label").applyInPandas(_outline, "label int, area double, outline array<array<double>>"))
    return sizes.join(outlines, "label").select("label", "n", "n_inner", "area", "outline")
