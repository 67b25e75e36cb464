"""Re-delivered and resubmitted report lines.

A report can arrive more than once: as an identical re-delivery, or as a later
resubmission under the same id with edited fields. These operators keep one
current version per report and audit the repeats. Both aggregate with partial
(map-side) aggregation, so a report id that holds a huge share of the lines is
collapsed inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources.switched import SwitchedTable

# Columns of the one-version-per-report table, in order.
LATEST_COLUMNS = (
    "report_id", "received_at", "ts", "state", "shape", "duration", "latitude", "longitude",
)


LATEST_SCHEMA = (
    "report_id bigint, received_at timestamp_ntz, ts timestamp_ntz, state string, "
    "shape string, duration double, latitude double, longitude double"
)


def latest_versions(rows: DataFrame, key: str = "report_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Among rows that share that value the choice is still deterministic: the
    greatest row over all remaining columns wins. The rule is associative,
    commutative and idempotent, so merging batches in any grouping or order, or
    merging a batch twice, gives the same table.
    """
    others = [c for c in rows.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    return rows.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in [order, *others]]
    )


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str = "report_id",
                 order: str = "received_at") -> DataFrame:
    """Merge a batch of cleaned rows into a latest-version table (see :func:`latest_versions`)."""
    batch = batch.select(*(current.columns if current is not None else batch.columns))
    union = batch if current is None else current.unionByName(batch)
    return latest_versions(union, key, order)


def duplicate_audit(feed: DataFrame, key: str = "report_id", order: str = "received_at",
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Ids with two or more lines: line count, distinct versions, first and last arrival.

    A version is a distinct line over ``columns`` (all columns by default),
    with NULLs equal to NULLs and text compared exactly.
    """
    cols = list(columns or feed.columns)
    versions = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(key)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min(order).alias("first_received_at"),
            F.max(order).alias("last_received_at"),
        )
        .filter(F.col("n_rows") >= 2)
        .select(key, "n_rows", "n_versions", "first_received_at", "last_received_at")
    )


class LatestTable:
    """A one-version-per-report table in a folder, hash-bucketed by report id.

    A merge touches only the buckets that the batch's ids fall in, and of those only
    the rows that came lately: it merges these with the batch and writes the result
    beside the older rows, which join in once the newer ones are about as many
    (see :class:`sightline.sources.switched.SwitchedTable`). So what a merge writes
    goes by the batch, not by the table; a reader picks the latest of the few
    versions an id may have. The table changes in one step, so a merge that stops
    half way changes nothing. Because the merge rule is idempotent, replaying a batch
    gives the same table. The first merge fixes the number of buckets; later merges go
    by that number whatever ``buckets`` says.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.store = SwitchedTable(spark, path, "bucket")
        self.buckets = buckets

    def merge(self, batch: DataFrame) -> None:
        rows = batch.select(*LATEST_COLUMNS)
        current = self.store.read()
        buckets = self.buckets if current is None else current.select("buckets").first()[0]
        bucket = F.pmod(F.xxhash64("report_id"), F.lit(buckets)).cast("int")
        sizes = {r.bucket: r["count"] for r in rows.groupBy(bucket.alias("bucket")).count().collect()}
        if not sizes:
            return
        recent = self.store.recent(sizes)
        stored = self.store.read_changes(recent)
        merged = merge_latest(None if stored is None else stored.select(*LATEST_COLUMNS), rows)
        # Rows of a bucket meet in one task, which writes one file for it.
        self.store.add(merged.withColumns({"buckets": F.lit(buckets), "bucket": bucket}).repartition("bucket"), sizes, recent)

    def table(self) -> DataFrame:
        """The current rows (none before the first merge)."""
        changes = self.store.changes()
        current = self.store.read_changes(changes)
        if current is None:
            return self.spark.createDataFrame([], LATEST_SCHEMA)
        rows = current.select(*LATEST_COLUMNS)
        # With one change in each bucket no id has a second version.
        return rows if len({c.part for c in changes}) == len(changes) else latest_versions(rows)
