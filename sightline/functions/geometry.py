"""Planar distance helpers on coordinate columns (degrees treated as a plane)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A centre as (label, x, y): x is longitude, y latitude unless a job says otherwise.
Centre = tuple[int, float, float]


def squared_distance(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    """``(x - cx)^2 + (y - cy)^2``; NULL when any coordinate is NULL."""
    dx = x - cx
    dy = y - cy
    return dx * dx + dy * dy


def nearest_centre(x: Column, y: Column, centres: Sequence[Centre]) -> Column:
    """A ``struct<d double, label int>`` for the nearest of ``centres``, as one column.

    ``least`` over ``struct(distance, label)`` candidates: the smallest
    distance wins and, on equal distances, the smaller label. Use
    :func:`with_nearest` for large k, which avoids building a struct per
    centre per row. An empty centre list gives NULL.
    """
    if not centres:
        return F.lit(None).cast("struct<d:double,label:int>")
    candidates = [
        F.struct(
            squared_distance(x, y, F.lit(float(cx)), F.lit(float(cy))).alias("d"),
            F.lit(int(label)).alias("label"),
        )
        for label, cx, cy in centres
    ]
    return candidates[0] if len(candidates) == 1 else F.least(*candidates)


def with_nearest(df: DataFrame, x: str, y: str, centres: Sequence[Centre],
                 label_col: str = "label", distance_col: str = "sq_distance") -> DataFrame:
    """Add the nearest centre's label and squared distance to every row.

    One projection computes the k distances as double columns, the next takes
    their ``least`` and the first label (ascending) whose distance equals it,
    so ties go to the smaller label. The centres are literals: the search runs
    in generated code on every executor, with no join and no Python, and the
    plan grows linearly with k. An empty centre list gives NULLs.
    """
    if not centres:
        return df.withColumns(
            {label_col: F.lit(None).cast("int"), distance_col: F.lit(None).cast("double")}
        )
    ordered = sorted(centres)
    names = [f"_dist{i}" for i in range(len(ordered))]
    with_d = df.withColumns(
        {
            n: squared_distance(F.col(x), F.col(y), F.lit(float(cx)), F.lit(float(cy)))
            for n, (_, cx, cy) in zip(names, ordered)
        }
    )
    best = F.col(names[0]) if len(names) == 1 else F.least(*(F.col(n) for n in names))
    with_best = with_d.withColumn(distance_col, best)
    label = F.when(F.col(names[0]) == F.col(distance_col), F.lit(int(ordered[0][0])))
    for (lab, _, _), n in zip(ordered[1:], names[1:]):
        label = label.when(F.col(n) == F.col(distance_col), F.lit(int(lab)))
    return with_best.withColumn(label_col, label.cast("int")).drop(*names)
