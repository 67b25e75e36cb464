"""Filling a missing value in from the nearest row that has it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.geometry import squared_distance
from sightline.operators.nearby import BLOCK_ROWS, meet_in_cells
from sightline.session import materialise

# Cell widths in degrees, tried in rising order; None puts all that is left into one cell.
WIDTHS = (*(4.0 ** i for i in range(-10, 5)), None)
CROWD = 500  # the search starts with cells that hold no more donors than this


def borrow_from_nearest(rows: DataFrame, donors: DataFrame, column: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give each row the ``column`` of the nearest donor, and ``sq_distance``, the squared distance to it in degrees.

    Both tables have ``longitude`` and ``latitude`` without NULLs; ``rows`` has no
    ``column``. Of donors at the same distance the least value counts. Without
    donors both new columns are NULL.

    A place looks for donors in its own cell and those around it. What it finds
    within the width of a cell is the nearest; other places look again among wider
    cells. The denser the donors, the smaller the first cells, so a place among
    many donors meets few of them, however many there are.
    """
    place = ["longitude", "latitude"]
    known = materialise(donors.groupBy(*place).agg(F.min(column).alias("value")).toDF("x", "y", "value"), "donor_places")
    seeking = materialise(rows.select(*place).distinct(), "seeking_places")
    if known.isEmpty() or seeking.isEmpty():
        return rows.withColumns({column: F.lit(None).cast(donors.schema[column].dataType), "sq_distance": F.lit(None).cast("double")})
    found = []
    for width in WIDTHS[_first_width(known):]:
        best = materialise(_best_in_reach(seeking, known, width, block_rows), "nearest_donors")
        if width is not None:
            # Just under the width, so rounding can't hide a nearer donor two cells away.
            best = best.filter(F.col("best.sq_distance") <= (width * (1 - 1e-6)) ** 2)
            seeking = materialise(seeking.join(best, place, "left_anti"), "seeking_places")
        found.append(best)
        if width is None or seeking.isEmpty():
            break
    nearest = reduce(DataFrame.union, found)
    return rows.join(nearest, place).select(*rows.columns, F.col("best.value").alias(column), "best.sq_distance")


def _first_width(known: DataFrame) -> int:
    """Position of the widest width, 0.25 degrees at most, whose cells are not crowded with donors."""
    at = WIDTHS.index(0.25)
    while at:
        cells = known.groupBy(*(F.floor(F.col(c) / WIDTHS[at]) for c in ("x", "y"))).count()
        if cells.agg(F.max("count")).first()[0] <= CROWD:
            break
        at -= 1
    return at


def _best_in_reach(seeking: DataFrame, known: DataFrame, width: float | None, block_rows: int) -> DataFrame:
    """For each place the nearest donor of its own and the surrounding cells, if any: longitude, latitude, best."""
    def cell(value: str) -> Column:
        return F.lit(0).cast("long") if width is None else F.floor(F.col(value) / width)

    def around(value: str) -> Column:
        return F.explode(F.array(*(cell(value) + i for i in ((0,) if width is None else (-1, 0, 1)))))

    asking = seeking.select("*", around("longitude").alias("cell_x")).select("*", around("latitude").alias("cell_y"))
    offering = known.select("*", cell("x").alias("cell_x"), cell("y").alias("cell_y"))
    distance = squared_distance(F.col("longitude"), F.col("latitude"), F.col("x"), F.col("y")).alias("sq_distance")
    return meet_in_cells(asking, offering, ["cell_x", "cell_y"], block_rows).groupBy("longitude", "latitude").agg(
        F.min(F.struct(distance, "value")).alias("best"))
