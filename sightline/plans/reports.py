"""Jobs over the raw report feed: cleaning, global gaps, rejects and feed audits.

Every job takes a Spark session and the folder holding the tables, reads only
the columns it needs, and returns a DataFrame. Jobs that produce a table for
later use write it below the session's shared folder (or ``out_dir``) and
return the written table. Each job's reference SQL sits next to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions import parse
from sightline.operators import cleaning, ordering, versions
from sightline.operators.events import event_members
from sightline.operators.medians import exact_medians
from sightline.operators.nearby import count_nearby
from sightline.operators.nearest import borrow_from_nearest
from sightline.operators.tiles import density_tiles
from sightline.plans._sql import CLEAN_CTE, GAPS_CTE, LATEST_CTE, TAGGED_FEED_CTE
from sightline.session import fresh_path, materialise
from sightline.sources import csv, tables

REPORT_COLUMNS = ("report_id", "ts", "state", "shape", "duration", "latitude", "longitude")
GAP_COLUMNS = (*REPORT_COLUMNS, "row_index", "gap_minutes")


def _write(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    path = out_dir or fresh_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- cleaning -----------------------------------------------------------------

CLEAN_REPORT_FEED_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}
SELECT report_id, ts, state, shape, duration, latitude, longitude FROM clean
"""


def cleaned(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Cleaned reports (not written): ``report_id``, ``extra`` delivery columns,
    ``ts, state, shape, duration, latitude, longitude``."""
    return cleaning.clean_reports(tables.report_feed(spark, folder), *extra)


def clean_report_feed(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw feed and write the cleaned reports sorted by time.

    Reads the six used columns by name, as text; parses the event time
    leniently (days past the month's end and 24:00 roll over) and the numbers
    strictly; drops lines with a missing or blank value, zero latitude or zero
    duration. Repeated lines stay. The table is written sorted by ``ts`` then
    ``report_id`` (one range-partitioned sort, no single-task ordering).
    """
    rows = cleaned(spark, folder).orderBy("ts", "report_id")
    return _write(rows, "clean_report_feed", out_dir)


def import_csv_reports(spark: SparkSession, path: str | Sequence[str], out_dir: str | None = None) -> DataFrame:
    """Clean report deliveries that come as CSV files and write them sorted by time.

    ``path`` names files or folders. Columns are bound by each file's own header,
    so deliveries may order them as they like and add others; a file without a
    needed column fails the job. Cleaning is that of :func:`clean_report_feed`. A
    ``report_id`` that is not a whole number fails the job too.
    """
    feed = csv.read_csv_files(spark, path, ("report_id", *tables.REPORT_TEXT_COLUMNS))
    rows = cleaning.clean_reports(feed.withColumn("report_id", F.col("report_id").cast("long")))
    return _write(rows.orderBy("ts", "report_id"), "import_csv_reports", out_dir)


CLEAN_REJECTS_BY_REASON_SQL = f"""
WITH {TAGGED_FEED_CTE}
SELECT reject_reason AS reason, count(*)::BIGINT AS n FROM tagged
WHERE reject_reason IS NOT NULL GROUP BY 1
"""


def clean_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Count dropped feed lines by the first cleaning rule each fails."""
    return cleaning.rejects_by_reason(cleaning.tag_reports(tables.report_feed(spark, folder)))


QUARANTINE_REPORT_ROWS_SQL = f"""
WITH {TAGGED_FEED_CTE}
SELECT report_id, source_file, received_at, reject_reason AS reason,
       datetime, state, shape, duration, latitude, longitude
FROM tagged WHERE reject_reason IS NOT NULL
"""


def quarantine_report_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned reports and, next to them, every dropped line with its reason.

    The quarantine keeps the raw text of the six used columns exactly as
    delivered, so a dropped line can be inspected and replayed. Both tables are
    written under one folder (``cleaned/`` and ``quarantine/``); the quarantine
    table is returned.
    """
    root = out_dir or fresh_path(spark, "quarantine_report_rows")
    tagged = cleaning.tag_reports(tables.report_feed(spark, folder))
    cleaning.kept_rows(tagged, "source_file", "received_at").write.parquet(f"{root}/cleaned")
    cleaning.rejected_rows(tagged).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


FEED_FILE_SUMMARY_SQL = f"""
WITH {TAGGED_FEED_CTE}
SELECT source_file, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS n_kept,
  count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS n_dropped,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  count(*) FILTER (WHERE reject_reason IS NULL AND received_at > ts + INTERVAL 365 DAY)::BIGINT AS late_rows
FROM tagged GROUP BY source_file
"""


def feed_file_summary(spark: SparkSession, folder: str, late_days: int = 365) -> DataFrame:
    """Per delivered file: lines, kept and dropped lines, arrival window and late lines.

    A kept line is late when it arrived more than ``late_days`` days after its
    event time. One grouped aggregation with map-side partial aggregation.
    """
    tagged = cleaning.tag_reports(tables.report_feed(spark, folder))
    kept = F.col("reject_reason").isNull()
    late = kept & (F.col("received_at") > F.col("ts") + F.make_dt_interval(F.lit(late_days)))
    return tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(~kept).alias("n_dropped"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_if(late).alias("late_rows"),
    )


def strict_parse_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every feed duration as a number, failing the whole job on the first bad one.

    NULL stays NULL and ``NaN`` is accepted; anything else that is not decimal
    text (empty, ``2x``, ``~5``, ``1,5``) stops the job with an error naming
    the value. All values are parsed and written before the table is returned,
    so no caller ever gets a part of it.
    """
    feed = tables.read_table(spark, folder, "report_feed")
    return materialise(
        feed.select("report_id", parse.strict_decimal("duration").alias("duration")), "strict_durations"
    )


# --- global time order --------------------------------------------------------

REPORT_GAPS_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}, {GAPS_CTE}
SELECT report_id, ts, state, shape, duration, latitude, longitude, row_index, gap_minutes FROM gaps
"""


def gaps_frame(spark: SparkSession, folder: str, previous_col: str | None = None) -> DataFrame:
    """Cleaned reports with ``row_index`` and ``gap_minutes`` (not written).

    Order: ``ts``, then ``report_id``, then ``received_at``.
    """
    rows = cleaned(spark, folder, "received_at")
    seq = ordering.sequence_by_time(
        rows, "ts", ("report_id", "received_at"), previous_col=previous_col
    )
    extra = [previous_col] if previous_col else []
    return seq.select(*GAP_COLUMNS, *extra)


def report_gaps(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Number cleaned reports in global time order and add minutes since the previous one.

    ``row_index`` is 0-based and consecutive over the whole table; the first
    report's gap is 0, as are gaps between tied times. The ordering is spread
    over all tasks (see ``operators.ordering``) and the result is written.
    """
    return _write(gaps_frame(spark, folder), "report_gaps", out_dir)


GAP_STATS_BY_STATE_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}, {GAPS_CTE}
SELECT state, count(*)::BIGINT AS n, avg(gap_minutes) AS mean_gap, max(gap_minutes) AS max_gap,
       count(*) FILTER (WHERE gap_minutes = 0)::BIGINT AS zero_gaps
FROM gaps GROUP BY state
"""


def gap_stats_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state (exact text): reports, mean and largest global gap, zero gaps."""
    return gaps_frame(spark, folder).groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("gap_minutes").alias("mean_gap"),
        F.max("gap_minutes").alias("max_gap"),
        F.count_if(F.col("gap_minutes") == 0).alias("zero_gaps"),
    )


MONTHLY_GAP_PROFILE_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}, {GAPS_CTE}
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*)::BIGINT AS n, median(gap_minutes) AS median_gap
FROM gaps GROUP BY 1
"""


def monthly_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: cleaned reports and the exact median of their global gaps.

    A burst of reports shows as many rows and a small median. A gap counts in the
    month of the report that ends it.
    """
    gaps = gaps_frame(spark, folder).select(F.trunc("ts", "month").alias("month"), "gap_minutes")
    return exact_medians(gaps, ["month"], "gap_minutes").withColumnRenamed("median", "median_gap")


LONGEST_QUIET_PERIODS_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}, {GAPS_CTE}
SELECT CAST(row_number() OVER (ORDER BY gap_minutes DESC, ts, row_index) AS INTEGER) AS rank,
       gap_minutes, previous_ts AS gap_start, ts AS gap_end, report_id
FROM gaps WHERE row_index > 0
ORDER BY gap_minutes DESC, ts, row_index LIMIT 20
"""


def longest_quiet_periods(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` longest gaps between consecutive cleaned reports.

    Each row with ``row_index > 0`` closes a gap that began at the previous
    report's time. The top-k runs per task before a single small merge.
    """
    order = [F.col("gap_minutes").desc(), F.col("ts").asc(), F.col("row_index").asc()]
    best = (
        gaps_frame(spark, folder, previous_col="previous_ts")
        .filter(F.col("row_index") > 0)
        .orderBy(*order)
        .limit(top)
    )
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "gap_minutes",
        F.col("previous_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        "report_id",
    )


def approx_gap_quantiles(spark: SparkSession, folder: str,
                         probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of the global gaps, one row per probability.

    ``percentile_approx`` keeps a bounded summary per task and merges them, so
    the cost does not grow with the number of gaps; each value is a gap that
    occurs, with rank error at most ``1 / accuracy`` of the row count. No rows
    in, no rows out.
    """
    probs = [float(p) for p in probabilities]
    values = gaps_frame(spark, folder).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("gap_minutes", probs, accuracy).alias("q"),
    )
    return values.filter(F.col("n") > 0).select(
        F.explode(
            F.arrays_zip(F.array(*(F.lit(p) for p in probs)).alias("p"), F.col("q").alias("value"))
        ).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def approx_distinct_locations_by_state(spark: SparkSession, folder: str, log_entries: int = 14) -> DataFrame:
    """Per state: cleaned reports and the estimated number of distinct locations.

    Theta sketches of 2**``log_entries`` hashes are merged across tasks, so memory
    per state stays fixed however many reports it has. States with fewer distinct
    locations than that are counted exactly.
    """
    rows = cleaned(spark, folder)
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.theta_sketch_agg(F.concat_ws(" ", "latitude", "longitude"), log_entries).alias("_sketch"),
    ).select("state", "n", F.least(F.theta_sketch_estimate("_sketch"), F.col("n")).alias("locations"))


# --- versions -----------------------------------------------------------------

DUPLICATE_REPORT_AUDIT_SQL = """
WITH versions AS (
  SELECT report_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS copies
  FROM report_feed
  GROUP BY report_id, source_file, received_at, datetime, city, state, country, shape, duration,
           duration_text, comments, posted, latitude, longitude)
SELECT report_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       min(first_at) AS first_received_at, max(last_at) AS last_received_at
FROM versions GROUP BY report_id HAVING sum(copies) >= 2
"""


def duplicate_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report ids delivered more than once: lines, distinct versions, first and last arrival.

    Versions compare every column of the raw line (NULL equal to NULL). An id
    with several lines but one version was only re-delivered; more versions
    mean edited resubmissions.
    """
    return versions.duplicate_audit(tables.read_table(spark, folder, "report_feed"))


UPSERT_LATEST_REPORTS_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}
SELECT report_id, received_at, ts, state, shape, duration, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) AS rn FROM clean)
WHERE rn = 1
"""


def upsert_latest_reports(spark: SparkSession, folder: str, out_dir: str | None = None,
                          buckets: int = 64) -> DataFrame:
    """Merge the cleaned feed into a one-current-version-per-report table.

    The latest ``received_at`` wins; a late re-delivery never replaces a newer
    version. The table lives in ``out_dir`` (a fresh folder by default) and is
    hash-bucketed by report id, so later merges rewrite only recent rows of the
    buckets their ids touch. Merging the same lines again changes nothing.
    """
    table = versions.LatestTable(spark, out_dir or fresh_path(spark, "latest_reports"), buckets)
    table.merge(cleaned(spark, folder, "received_at"))
    return table.table()


COUNT_NEARBY_REPORTS_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE},
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) AS rn FROM clean) WHERE rn = 1)
SELECT a.report_id, a.ts, count(*)::BIGINT - 1 AS n_near
FROM latest a JOIN latest b ON b.ts BETWEEN a.ts - INTERVAL 24 HOUR AND a.ts + INTERVAL 24 HOUR
  AND (a.longitude - b.longitude) * (a.longitude - b.longitude) + (a.latitude - b.latitude) * (a.latitude - b.latitude) <= 0.25
GROUP BY a.report_id, a.ts
"""


def count_nearby_reports(spark: SparkSession, folder: str, degrees: float = 0.5, hours: float = 24.0) -> DataFrame:
    """Count for every report the others from the same area and time, to find events that several people reported.

    Works on the latest version of each report, so a report delivered twice is no
    witness of itself.
    """
    latest = upsert_latest_reports(spark, folder).select("report_id", "ts", "longitude", "latitude")
    return count_nearby(latest, degrees, hours).select("report_id", "ts", "n_near")


GROUP_REPORTS_INTO_EVENTS_SQL = f"""
WITH RECURSIVE {TAGGED_FEED_CTE}, {CLEAN_CTE}, {LATEST_CTE},
links AS (SELECT a.report_id AS a, b.report_id AS b FROM latest a JOIN latest b
  ON b.ts BETWEEN a.ts - INTERVAL 60 MINUTE AND a.ts + INTERVAL 60 MINUTE
  AND (a.longitude - b.longitude) * (a.longitude - b.longitude) + (a.latitude - b.latitude) * (a.latitude - b.latitude) <= 0.0625),
reached AS (SELECT report_id AS a, report_id AS b FROM latest UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
members AS (SELECT a AS report_id, min(b) AS event_id FROM reached GROUP BY a)
SELECT event_id, count(*)::BIGINT AS n_reports, min(ts) AS first_ts, max(ts) AS last_ts,
  avg(longitude) AS longitude, avg(latitude) AS latitude
FROM members JOIN latest USING (report_id) GROUP BY event_id
"""


def group_reports_into_events(spark: SparkSession, folder: str, degrees: float = 0.25, minutes: float = 60.0,
                              out_dir: str | None = None) -> DataFrame:
    """Group reports of the same sighting into events, to count events and find those with many witnesses.

    Reports within ``degrees`` and ``minutes`` of each other belong together, and so
    do reports that a chain of such pairs connects, across days and state borders. A
    report delivered several times counts once, in its latest version. Writes the
    event of every report (``members/``) and returns one row per event, named after
    its least report id, with its size, times and mean location (``events/``).
    """
    root = out_dir or fresh_path(spark, "report_events")
    latest = upsert_latest_reports(spark, folder).select("report_id", "ts", "longitude", "latitude")
    members = materialise(event_members(latest, degrees, minutes), "members", f"{root}/members")
    events = members.groupBy("event_id").agg(
        F.count("*").alias("n_reports"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg("longitude").alias("longitude"), F.avg("latitude").alias("latitude"))
    return materialise(events, "events", f"{root}/events")


RECOVER_REPORTS_WITHOUT_STATE_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE},
stateless AS (SELECT *, row_number() OVER () AS i FROM tagged
  WHERE reject_reason = 'no_state' AND trim(shape) <> '' AND duration_value <> 0 AND latitude_value <> 0 AND longitude_value IS NOT NULL),
pairs AS (
  SELECT s.i, c.state, (s.longitude_value - c.longitude) * (s.longitude_value - c.longitude)
                     + (s.latitude_value - c.latitude) * (s.latitude_value - c.latitude) AS d FROM stateless s, clean c),
nearest AS (SELECT i, state, d FROM (SELECT *, row_number() OVER (PARTITION BY i ORDER BY d, state) AS rn FROM pairs) WHERE rn = 1)
SELECT report_id, ts, n.state, shape, duration_value AS duration, latitude_value AS latitude, longitude_value AS longitude,
  d AS sq_distance
FROM stateless s LEFT JOIN nearest n USING (i)
"""


def recover_reports_without_state(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Win back reports that only lack a state, by giving each the state of the nearest cleaned report.

    ``sq_distance`` tells how far away that report is, in squared degrees; there is
    no limit on it. Recovered reports lend their state to no other. Writes the
    cleaned table (``cleaned/``) and, next to it, the recovered reports
    (``recovered/``), which are returned.
    """
    root = out_dir or fresh_path(spark, "recover_reports_without_state")
    tagged = cleaning.tag_reports(tables.report_feed(spark, folder))
    kept = materialise(cleaning.kept_rows(tagged).select(*REPORT_COLUMNS), "cleaned", f"{root}/cleaned")
    # With any state at all, these rows pass every rule.
    stateless = cleaning.kept_rows(tagged.filter(F.col("reject_reason") == "no_state").withColumn("state", F.lit("?"))).drop("state")
    recovered = borrow_from_nearest(stateless, kept.select("state", "longitude", "latitude"), "state")
    return materialise(recovered.select(*REPORT_COLUMNS, "sq_distance"), "recovered", f"{root}/recovered")


REPORT_DENSITY_TILES_SQL = f"""
WITH {TAGGED_FEED_CTE}, {CLEAN_CTE}, {LATEST_CTE}
SELECT z::INTEGER AS zoom, floor(2**z * (longitude + 180) / 360)::INTEGER AS x,
  floor(2**z * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INTEGER AS y, count(*)::BIGINT AS n
FROM latest, range(13) AS r(z)
WHERE latitude BETWEEN -85.05 AND 85.05 AND longitude >= -180 AND longitude < 180 GROUP BY ALL
"""


def report_density_tiles(spark: SparkSession, folder: str, deepest: int = 12) -> DataFrame:
    """Count the reports in every map tile at every zoom level, for a web map that shows where they concentrate.

    A report delivered several times counts once, in its latest version.
    """
    return density_tiles(upsert_latest_reports(spark, folder), deepest)
