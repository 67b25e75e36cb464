"""Events: reports that links of time and place connect."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.geometry import squared_distance
from sightline.functions.timefmt import epoch_seconds
from sightline.operators.components import components
from sightline.operators.nearby import BLOCK_ROWS, meet_in_cells
from sightline.session import materialise

# Keeps rounding from putting two rows on the wrong sides of a limit; holds for coordinates up to about 1e8 degrees.
_SLACK = 1e-6


def event_members(reports: DataFrame, degrees: float = 0.25, minutes: float = 60.0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``event_id`` to reports: the least ``report_id`` that a chain of links reaches.

    Two reports are linked when they lie within ``degrees`` and ``minutes`` of each
    other, both inclusive and above 0. ``reports`` has a unique ``report_id``, and
    ``ts``, ``longitude`` and ``latitude`` without NULLs. A report without links is
    an event of its own.

    Time and space are cut into boxes so small that all reports in one are linked.
    Only boxes are then connected, so a place with millions of reports in an hour
    costs one node. Of all reports at one spot of a box, only the first and the
    last can matter to another box.
    """
    seconds = 60.0 * minutes
    side = degrees / math.sqrt(2)
    box = ["_box_time", "_box_x", "_box_y"]
    placed = reports.withColumn("_second", epoch_seconds(F.col("ts"))).withColumns({
        name: F.floor(F.col(value) / (width * (1 - _SLACK)))
        for name, value, width in zip(box, ("_second", "longitude", "latitude"), (seconds, side, side))})
    boxes = materialise(placed.groupBy(*box).agg(F.min("report_id").alias("node")), "event_boxes")
    spots = placed.groupBy(*box, "longitude", "latitude").agg(F.min("_second").alias("first"), F.max("_second").alias("last"))
    spots = materialise(spots.join(boxes, box).drop(*box), "event_spots")
    links = materialise(_links(spots, degrees, seconds, block_rows), "event_links")
    joined = boxes.join(components(links), "node", "left").select(*box, F.coalesce("component", "node").alias("event_id"))
    return placed.join(joined, box).select(*reports.columns, "event_id")


def _links(spots: DataFrame, degrees: float, seconds: float, block_rows: int) -> DataFrame:
    """Pairs of boxes (a, b) with reports within the limits, each pair once.

    A spot is compared with those of its tile. Tiles are four limits wide, so few
    spots lie near enough to a border to be copied to the next tile as well.
    """
    tile = ["tile_time", "tile_x", "tile_y"]
    limits = dict(zip(tile, (seconds, degrees, degrees)))

    def tile_of(value: Column, name: str) -> Column:
        return F.floor(value / (4 * limits[name]))

    def tiles(low: Column, high: Column, name: str) -> Column:
        return F.explode(F.sequence(tile_of(low, name), tile_of(high, name))).alias(name)

    homes = spots.select(
        tile_of(F.col("first"), "tile_time").alias("tile_time"), tile_of(F.col("longitude"), "tile_x").alias("tile_x"),
        tile_of(F.col("latitude"), "tile_y").alias("tile_y"), "node", "first", "last", "longitude", "latitude")
    reach = degrees * (1 + _SLACK)
    # The later spot of a pair stays at home, so copies go forward in time only.
    others = (
        spots.toDF("x", "y", "other_first", "other_last", "other")
        .select("*", tiles(F.col("other_first"), F.col("other_last") + seconds * (1 + _SLACK), "tile_time"))
        .select("*", tiles(F.col("x") - reach, F.col("x") + reach, "tile_x"))
        .select("*", tiles(F.col("y") - reach, F.col("y") + reach, "tile_y")))
    apart = F.greatest(F.col("first") - F.col("other_last"), F.col("other_first") - F.col("last"))
    near = (F.col("node") != F.col("other")) & (apart <= seconds) & (
        squared_distance(F.col("longitude"), F.col("latitude"), F.col("x"), F.col("y")) <= degrees * degrees)
    return meet_in_cells(homes, others, tile, block_rows).filter(near).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
