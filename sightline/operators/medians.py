"""Exact medians and other ranked values of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import materialise


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact median of ``value`` in each group: ``keys``, ``n`` (rows with a value) and ``median``.

    The median is the middle value, or the mean of the two middle ones. NULL
    values are left out; NULL keys form a group. ``keys`` must not be called n or median.
    """
    middle = values_at_ranks(rows, keys, value, {"_low": "(n - 1) div 2", "_high": "n div 2"})
    return middle.select(*keys, "n", ((F.col("_low") + F.col("_high")) / 2).alias("median"))


def values_at_ranks(rows: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, str]) -> DataFrame:
    """The values that stand at given ranks of each group: ``keys``, ``n`` and one column for each of ``ranks``.

    ``ranks`` maps column names to SQL expressions over ``n``, the group's rows with
    a value; ranks count from 0. Equal values of a group are counted first; the
    counts are then cut into sorted ranges, so a group with most of the rows is
    spread over many tasks. Running sums in a range, after those of the group's
    earlier ranges, give each value its ranks.
    """
    keys = list(keys)
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count("*").alias("_rows"))
    ranges = materialise(
        counts.repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()), "median_ranges")
    # One row for each range and group in it.
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*keys, "_range").agg(F.sum("_rows").alias("_part")).select(
        F.struct(*keys, "_range").alias("_group"), F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_part").over(group).alias("n"))
    running = F.sum("_rows").over(Window.partitionBy(*keys, "_range").orderBy("_value"))
    ranked = ranges.withColumn("_end", running).withColumn("_own", F.struct(*keys, "_range")).join(
        totals, F.col("_own").eqNullSafe(F.col("_group")))
    end = F.col("_before") + F.col("_end")

    def at(place: str) -> Column:
        return F.max(F.when((end > F.expr(place)) & (end - F.col("_rows") <= F.expr(place)), F.col("_value")))

    return ranked.groupBy(*keys, "n").agg(*(at(place).alias(name) for name, place in ranks.items()))
