"""Jobs over the point extract: typed columns from text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators.cleaning import coerce_column
from sightline.operators.profiles import column_profile
from sightline.sources import csv, tables

COERCE_POINT_COLUMNS_SQL = r"""
WITH t AS (SELECT *, trim(datetime) AS dt FROM geo_points),
p AS (
  SELECT *,
    TRY_CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 1) AS INTEGER) AS mo,
    TRY_CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 2) AS INTEGER) AS dd,
    TRY_CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 3) AS INTEGER) AS yy,
    TRY_CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 4) AS INTEGER) AS hh,
    TRY_CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 5) AS INTEGER) AS mi,
    TRY_CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1) AS INTEGER) AS dmo,
    TRY_CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2) AS INTEGER) AS ddd,
    TRY_CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) AS INTEGER) AS dyy
  FROM t)
SELECT point_id,
  coalesce(
    CASE WHEN mo BETWEEN 1 AND 12 AND dd BETWEEN 1 AND 31 AND hh BETWEEN 0 AND 24 AND mi BETWEEN 0 AND 59
         THEN make_timestamp(yy, mo, 1, 0, 0, 0) + to_days(dd - 1) + to_hours(hh) + to_minutes(mi) END,
    CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN try_strptime(dt, '%Y-%m-%d %H:%M') END,
    CASE WHEN dmo BETWEEN 1 AND 12 AND ddd BETWEEN 1 AND 31
         THEN make_timestamp(dyy, dmo, 1, 0, 0, 0) + to_days(ddd - 1) END) AS ts,
  shape,
  CASE WHEN regexp_full_match(trim(duration), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(trim(duration) AS DOUBLE)) THEN TRY_CAST(trim(duration) AS DOUBLE) END AS duration,
  latitude, longitude
FROM p
"""


def coerce_point_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Point extract with typed columns: event time, shape text, numeric duration.

    Failures become NULL; latitude and longitude are kept as stored (NaN stays NaN).
    """
    pts = tables.geo_points(spark, folder)
    for column, kind in (("datetime", "datetime"), ("shape", "string"), ("duration", "numeric"),
                         ("latitude", "numeric"), ("longitude", "numeric")):
        pts = coerce_column(pts, column, column, kind)
    return pts.select(
        "point_id", pts["datetime"].alias("ts"), "shape", "duration", "latitude", "longitude"
    )


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profile a point extract in CSV before it is used: the type each column allows, and what is missing.

    See :func:`sightline.operators.profiles.column_profile` for the columns.
    """
    return column_profile(csv.read_csv_text(spark, path))
