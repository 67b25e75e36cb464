"""Cleaning of raw report lines.

One projection parses the event time and the three numbers and tags every
line with the first rule it fails (or NULL when it is kept). Cleaning, reject
counts, the quarantine table and per-file summaries all derive from that one
tagged projection, so they always agree, and none of them shuffles: cleaning
is a narrow ``select`` + ``filter`` that Parquet sees as a column projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions import parse

# Rejection reasons, in the order the rules are checked.
REJECT_REASONS = (
    "bad_time",
    "no_state",
    "no_shape",
    "bad_duration",
    "bad_latitude",
    "bad_longitude",
    "zero_latitude",
    "zero_duration",
)

CLEAN_COLUMNS = ("ts", "state", "shape", "duration", "latitude", "longitude")


def reject_reason(ts: Column, state: Column, shape: Column, duration: Column,
                  latitude: Column, longitude: Column) -> Column:
    """The first cleaning rule a parsed row fails, or NULL when the row is kept.

    Zero longitude and negative durations are kept; state and shape only have
    to be present and not blank.
    """
    return (
        F.when(ts.isNull(), F.lit("bad_time"))
        .when(parse.is_blank(state), F.lit("no_state"))
        .when(parse.is_blank(shape), F.lit("no_shape"))
        .when(duration.isNull(), F.lit("bad_duration"))
        .when(latitude.isNull(), F.lit("bad_latitude"))
        .when(longitude.isNull(), F.lit("bad_longitude"))
        .when(latitude == 0, F.lit("zero_latitude"))
        .when(duration == 0, F.lit("zero_duration"))
    )


def tag_reports(feed: DataFrame) -> DataFrame:
    """Parse a text feed and add ``reject_reason``.

    Input: ``report_id, source_file, received_at`` (any subset) and the text
    columns ``datetime, state, shape, duration, latitude, longitude``. Output
    keeps every input column, adds ``ts`` and the parsed numbers as
    ``duration_value, latitude_value, longitude_value``, and ``reject_reason``.
    """
    # Behind inline() the parsed values are plain columns: a later filter uses them
    # instead of parsing the text a second time.
    values = F.struct(
        parse.report_time("datetime").alias("ts"),
        parse.decimal("duration").alias("duration_value"),
        parse.decimal("latitude").alias("latitude_value"),
        parse.decimal("longitude").alias("longitude_value"),
    )
    parsed = feed.select("*", F.inline(F.array(values)))
    return parsed.withColumn(
        "reject_reason",
        reject_reason(
            F.col("ts"), F.col("state"), F.col("shape"), F.col("duration_value"),
            F.col("latitude_value"), F.col("longitude_value"),
        ),
    )


def keep_condition() -> Column:
    """True exactly when ``reject_reason`` is NULL, written so each parsed value
    appears once (a NULL number fails its comparison with zero), which keeps
    the pushed-down filter small enough for generated code."""
    return (
        F.col("ts").isNotNull()
        & ~parse.is_blank("state")
        & ~parse.is_blank("shape")
        & (F.col("duration_value") != 0)
        & (F.col("latitude_value") != 0)
        & F.col("longitude_value").isNotNull()
    )


def kept_rows(tagged: DataFrame, *extra: str) -> DataFrame:
    """Cleaned reports from a tagged feed: ``report_id``, ``extra`` columns, then
    ``ts, state, shape, duration, latitude, longitude`` with typed values."""
    return tagged.filter(keep_condition()).select(
        "report_id",
        *extra,
        "ts",
        "state",
        "shape",
        F.col("duration_value").alias("duration"),
        F.col("latitude_value").alias("latitude"),
        F.col("longitude_value").alias("longitude"),
    )


def clean_reports(feed: DataFrame, *extra: str) -> DataFrame:
    """Clean a text feed: parse, drop incomplete or zero rows, keep text as given.

    Repeated lines and repeated report ids stay; ``state`` and ``shape`` keep
    their exact text. ``extra`` names delivery columns to carry along.
    """
    return kept_rows(tag_reports(feed), *extra)


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """Dropped lines with their reason and their raw text, exactly as delivered."""
    return tagged.filter(F.col("reject_reason").isNotNull()).select(
        "report_id",
        "source_file",
        "received_at",
        F.col("reject_reason").alias("reason"),
        "datetime",
        "state",
        "shape",
        "duration",
        "latitude",
        "longitude",
    )


def rejects_by_reason(tagged: DataFrame) -> DataFrame:
    """Number of dropped lines per first failed rule (reasons with no lines are absent)."""
    return (
        tagged.filter(F.col("reject_reason").isNotNull())
        .groupBy(F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Target types accepted by :func:`coerce_column`.
COERCIONS = ("datetime", "string", "numeric")


def coerce_column(df: DataFrame, input_col: str, output_col: str, to_type: str) -> DataFrame:
    """Convert one column to ``datetime``, ``string`` or ``numeric``; failures become NULL.

    ``datetime`` reads the report form ``M/D/YYYY H:MM``, then ISO
    ``YYYY-MM-DD HH:MM``, then a bare ``M/D/YYYY`` (midnight). ``string`` keeps
    NULL as NULL (never the text ``nan``). ``numeric`` reads decimal text and
    keeps numbers as they are (NaN stays NaN). The result replaces
    ``input_col`` when ``output_col`` is the same name. Any other target type
    is an error.
    """
    source = F.col(input_col)
    if to_type == "datetime":
        value = parse.point_time(source.cast("string"))
    elif to_type == "string":
        value = source.cast("string")
    elif to_type == "numeric":
        if isinstance(df.schema[input_col].dataType, (T.DoubleType, T.FloatType)):
            value = source.cast("double")
        else:
            value = parse.decimal(source.cast("string"))
    else:
        raise ValueError(f"unknown target type {to_type!r}; use one of {', '.join(COERCIONS)}")
    return df.withColumn(output_col, value)
