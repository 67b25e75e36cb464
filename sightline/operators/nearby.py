"""Counting neighbours in space and time without listing pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.geometry import squared_distance
from sightline.functions.timefmt import minutes_between
from sightline.session import materialise

BLOCK_ROWS = 1000


def meet_in_cells(homes: DataFrame, others: DataFrame, cell: Sequence[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Join the rows of two tables that share a cell; no task gets a crowded cell whole.

    A cell with many rows is split into blocks on both sides, and each block of one
    side meets each of the other, so a group compares at most about ``block_rows``
    rows with as many. Apart from ``cell`` the tables must have no column in common.
    Filter or aggregate the result at once: it holds all pairs of a cell.
    """
    cell = list(cell)
    blocks = materialise(
        homes.groupBy(*cell).agg(F.ceil(F.count("*") / block_rows).alias("_blocks"))
        .join(others.groupBy(*cell).agg(F.ceil(F.count("*") / block_rows).alias("_other_blocks")), cell), "cell_blocks")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its side, once for every block of the other side."""
        return (rows.join(blocks, cell).withColumn(own[:-1], F.pmod(F.xxhash64(*rows.columns), F.col(own)))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).drop(own, other))

    return dealt(homes, "_blocks", "_other_blocks").join(dealt(others, "_other_blocks", "_blocks"), [*cell, "_block", "_other_block"])


def count_nearby(reports: DataFrame, degrees: float = 0.5, hours: float = 24.0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``n_near`` to reports: how many others lie within ``degrees`` and ``hours``, both inclusive.

    ``reports`` has ``ts``, ``longitude`` and ``latitude``, none of them NULL.
    Reports of one time and place are counted as one spot first. Space and time
    are cut into cells as wide as the limits, so all neighbours of a spot are in
    its own cell or one beside it. Spots meet there in blocks (see
    :func:`meet_in_cells`), and tasks hand on counts only.
    """
    place = ["ts", "longitude", "latitude"]
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # A little wider than the limits, so rounding can't put neighbours two cells apart.
    widths = {"minute": 60 * hours * (1 + 1e-9), "longitude": degrees * (1 + 1e-9), "latitude": degrees * (1 + 1e-9)}
    spots = reports.groupBy(*place).agg(F.count("*").alias("n")).withColumn("minute", minutes_between(start, F.col("ts")))
    spots = materialise(spots.select(
        F.monotonically_increasing_id().alias("spot"), "*", *(F.floor(F.col(c) / w).alias(f"cell_{c}") for c, w in widths.items())), "spots")

    cell = [f"cell_{c}" for c in widths]
    beside = spots
    for c in cell:
        beside = beside.withColumn(c, F.explode(F.array(*(F.col(c) + i for i in (-1, 0, 1)))))
    homes = spots.select(*cell, "spot", "minute", "longitude", "latitude")
    others = beside.select(*cell, F.col("minute").alias("m"), F.col("longitude").alias("x"), F.col("latitude").alias("y"), "n")
    near = (F.abs(F.col("minute") - F.col("m")) <= 60 * hours) & (
        squared_distance(F.col("longitude"), F.col("latitude"), F.col("x"), F.col("y")) <= degrees * degrees)
    counts = meet_in_cells(homes, others, cell, block_rows).filter(near).groupBy("spot").agg(F.sum("n").alias("near"))
    found = spots.join(counts, "spot").select(*place, (F.col("near") - 1).alias("n_near"))
    return reports.join(found, place)
