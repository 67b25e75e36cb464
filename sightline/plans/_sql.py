"""Shared SQL text for the reference queries that check the report jobs.

The reference queries restate each job's result in plain SQL (DuckDB dialect)
over the raw tables, so tests can compare a Spark job with an independent
formulation. This module holds the parsing and cleaning rules once.
"""

# The raw feed tagged with parsed values and the first cleaning rule each line
# fails (NULL when kept). Used as a CTE named ``tagged``.
TAGGED_FEED_CTE = r"""
feed_parts AS (
  SELECT report_id, source_file, received_at, datetime, state, shape, duration, latitude, longitude,
    TRY_CAST(regexp_extract(trim(datetime), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 1) AS INTEGER) AS t_mo,
    TRY_CAST(regexp_extract(trim(datetime), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 2) AS INTEGER) AS t_dd,
    TRY_CAST(regexp_extract(trim(datetime), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 3) AS INTEGER) AS t_yy,
    TRY_CAST(regexp_extract(trim(datetime), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 4) AS INTEGER) AS t_hh,
    TRY_CAST(regexp_extract(trim(datetime), '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})', 5) AS INTEGER) AS t_mi,
    CASE WHEN regexp_full_match(trim(duration), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(duration) AS DOUBLE) END AS d0,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS la0,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lo0
  FROM report_feed),
feed_parsed AS (
  SELECT *,
    CASE WHEN t_mo BETWEEN 1 AND 12 AND t_dd BETWEEN 1 AND 31 AND t_hh BETWEEN 0 AND 24 AND t_mi BETWEEN 0 AND 59
         THEN make_timestamp(t_yy, t_mo, 1, 0, 0, 0) + to_days(t_dd - 1) + to_hours(t_hh) + to_minutes(t_mi)
    END AS ts,
    CASE WHEN isfinite(d0) THEN d0 END AS duration_value,
    CASE WHEN isfinite(la0) THEN la0 END AS latitude_value,
    CASE WHEN isfinite(lo0) THEN lo0 END AS longitude_value
  FROM feed_parts),
tagged AS (
  SELECT *,
    CASE WHEN ts IS NULL THEN 'bad_time'
         WHEN state IS NULL OR trim(state) = '' THEN 'no_state'
         WHEN shape IS NULL OR trim(shape) = '' THEN 'no_shape'
         WHEN duration_value IS NULL THEN 'bad_duration'
         WHEN latitude_value IS NULL THEN 'bad_latitude'
         WHEN longitude_value IS NULL THEN 'bad_longitude'
         WHEN latitude_value = 0 THEN 'zero_latitude'
         WHEN duration_value = 0 THEN 'zero_duration'
    END AS reject_reason
  FROM feed_parsed)
"""

# Cleaned reports, as a CTE named ``clean`` (needs ``tagged``).
CLEAN_CTE = r"""
clean AS (
  SELECT report_id, source_file, received_at, ts, state, shape,
    duration_value AS duration, latitude_value AS latitude, longitude_value AS longitude
  FROM tagged WHERE reject_reason IS NULL)
"""

# The latest version of each cleaned report, as a CTE named ``latest`` (needs ``clean``).
LATEST_CTE = r"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) AS rn FROM clean)
  WHERE rn = 1)
"""

# Cleaned reports in global time order with index and gap, as a CTE named
# ``gaps`` (needs ``clean``).
GAPS_CTE = r"""
gaps AS (
  SELECT report_id, ts, state, shape, duration, latitude, longitude,
    CAST(row_number() OVER w - 1 AS BIGINT) AS row_index,
    coalesce(epoch(ts) - epoch(lag(ts) OVER w), 0) / 60.0 AS gap_minutes,
    coalesce(lag(ts) OVER w, ts) AS previous_ts
  FROM clean WINDOW w AS (ORDER BY ts, report_id, received_at))
"""

# Labelled rows with types restored by name, as a CTE named ``labeled``.
LABELED_CTE = r"""
labeled AS (
  SELECT row_id, state, shape,
    CASE WHEN regexp_full_match(trim(duration), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(trim(duration) AS DOUBLE)) THEN TRY_CAST(trim(duration) AS DOUBLE) END AS duration,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(trim(latitude) AS DOUBLE)) THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(trim(longitude) AS DOUBLE)) THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(trim(diffMins), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(trim(diffMins) AS DOUBLE)) THEN TRY_CAST(trim(diffMins) AS DOUBLE) END AS gap_minutes,
    CASE WHEN regexp_full_match(trim(label), '[+-]?\d+') THEN TRY_CAST(trim(label) AS INTEGER) END AS label
  FROM labeled_reports)
"""


def nearest_centre_cte(model_id: int = 1, source: str = "clean") -> str:
    """A CTE named ``assigned``: rows of ``source`` with the nearest centre of a model.

    Ties on distance go to the smaller label.
    """
    return rf"""
centres AS (
  SELECT DISTINCT label, centroid[1] AS cx, centroid[2] AS cy
  FROM centroid_sets WHERE model_id = {int(model_id)}),
numbered AS (
  SELECT *, row_number() OVER () AS source_row FROM {source}),
pairs AS (
  SELECT s.*, c.label, (s.longitude - c.cx) * (s.longitude - c.cx)
                      + (s.latitude - c.cy) * (s.latitude - c.cy) AS d
  FROM numbered s, centres c),
assigned AS (
  SELECT * EXCLUDE (label, d, rn, source_row), label, d AS sq_distance FROM (
    SELECT *, row_number() OVER (PARTITION BY source_row ORDER BY d, label) AS rn
    FROM pairs) WHERE rn = 1)
"""
