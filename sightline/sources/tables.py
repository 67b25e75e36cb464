"""Readers for the report tables.

Raw inputs are read by column name, as text, and converted here, so a file
whose columns come in another order can never swap latitude and longitude.
Only the columns a job uses are selected, which lets Parquet prune the rest at
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions import parse
from sightline.session import read_table

# Text columns of a raw report line that the cleaning rules look at.
REPORT_TEXT_COLUMNS = ("datetime", "state", "shape", "duration", "latitude", "longitude")
# Delivery columns of a raw report line.
REPORT_DELIVERY_COLUMNS = ("report_id", "source_file", "received_at")


def report_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw report feed: delivery columns plus the six used columns as text."""
    return feed_text(read_table(spark, folder, "report_feed"))


def feed_text(raw: DataFrame) -> DataFrame:
    """Select the delivery columns and the six used columns, by name, as text."""
    return raw.select(
        *REPORT_DELIVERY_COLUMNS,
        *(F.col(c).cast("string").alias(c) for c in REPORT_TEXT_COLUMNS),
    )


def labeled_reports_text(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by an earlier clustering run, every value as text."""
    return read_table(spark, folder, "labeled_reports")


def reload_labeled(raw: DataFrame) -> DataFrame:
    """Restore the types of labelled rows by column name and drop ``prediction``.

    ``duration``, ``latitude``, ``longitude`` and ``diffMins`` (renamed
    ``gap_minutes``) become doubles, ``label`` an int; unparseable values become
    NULL and no row is dropped.
    """
    return raw.select(
        "row_id",
        F.col("state").cast("string").alias("state"),
        F.col("shape").cast("string").alias("shape"),
        parse.decimal("duration").alias("duration"),
        parse.decimal("latitude").alias("latitude"),
        parse.decimal("longitude").alias("longitude"),
        parse.decimal("diffMins").alias("gap_minutes"),
        parse.integer("label").alias("label"),
    )


def labeled_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows with their types restored (see :func:`reload_labeled`)."""
    return reload_labeled(labeled_reports_text(spark, folder))


def centroid_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Saved cluster centres: ``model_id, label, centroid array<double>, fitted_at``."""
    return read_table(spark, folder, "centroid_sets")


def geo_points(spark: SparkSession, folder: str) -> DataFrame:
    """The point extract for the cluster-count search, types as stored."""
    return read_table(spark, folder, "geo_points")


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled rows already in feature space: ``request_id, col1, col2, col3``."""
    return read_table(spark, folder, "score_rows")
