"""Counting points in the tiles of a web map."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Beyond this latitude the square map ends.
MAX_LATITUDE = 85.05


def density_tiles(points: DataFrame, deepest: int = 12) -> DataFrame:
    """Count points (``longitude``, ``latitude``) in every map tile of the zoom levels 0 to ``deepest``.

    Returns zoom, x (growing eastwards), y (growing southwards) and n, for tiles
    that hold points. Points off the map are left out. Points are counted once, in
    their deepest tile; only these counts are summed up for the levels above.
    """
    on_map = points.filter(
        F.col("latitude").between(-MAX_LATITUDE, MAX_LATITUDE) & (F.col("longitude") >= -180) & (F.col("longitude") < 180))
    across = 1 << deepest
    x = F.floor(across * (F.col("longitude") + 180) / 360)
    y = F.floor(across * (1 - F.asinh(F.tan(F.radians("latitude"))) / math.pi) / 2)
    tiles = on_map.groupBy(x.cast("int").alias("x"), y.cast("int").alias("y")).agg(F.count("*").alias("n"))
    levels = tiles.select("x", "y", "n", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("zoom"))

    def above(place: str):
        return F.floor(F.col(place) / F.pow(F.lit(2.0), deepest - F.col("zoom"))).cast("int").alias(place)

    return levels.groupBy("zoom", above("x"), above("y")).agg(F.sum("n").alias("n"))
