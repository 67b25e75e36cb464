"""Global time order at scale: a 0-based row index and the gap to the previous row.

``Window.orderBy(ts)`` with no partition key moves every row into one task.
This operator gets the same answer with work spread over all tasks:

1. One range-partitioned sort on ``(time, tie columns, unique tie-break)``.
   Spark samples the keys to pick partition bounds; because the key is unique,
   even a single timestamp that holds a third of all rows is split across
   partitions, so no task gets more than its share.
2. Inside each sorted partition, a prefix scan gives every row its position in
   the partition and the time of the row before it (Arrow batches in a
   ``mapInPandas`` step; the scan carries its state from batch to batch, so a
   partition is never collected whole).
3. The scanned rows are written once (a lineage cut, so every later step sees
   the same partitions), then reduced to one row per partition: row count and
   last time. That table has at most as many rows as there are partitions, so
   it is broadcast back; a running sum over it gives each partition's offset
   and the last time of the partition before it.

Only two passes over the data touch disk: the sort's shuffle and the written
scan. Every step after the sort is narrow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.timefmt import minutes_between
from sightline.session import materialise

_PART = "_seq_part"
_POS = "_seq_pos"
_PREV = "_seq_prev"
_TIEBREAK = "_seq_tiebreak"
SCAN_COLUMNS = (_PART, _POS, _PREV)


def _prefix_scan(time_col: str):
    """Append each row's position in its sorted partition and the previous row's time.

    Times stay whole microseconds, which hold any four-digit year.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, last = 0, None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            times = batch.column(time_col)
            first = pa.array([last], times.type)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.arange(seen, seen + n, dtype=np.int64)),
                 pa.concat_arrays([first, times.slice(0, n - 1)])],
                names=[*batch.schema.names, _POS, _PREV],
            )
            seen += n
            last = times[n - 1]

    return scan


def scanned_by_time(df: DataFrame, time_col: str = "ts", tie_cols: Sequence[str] = ("report_id", "received_at")) -> DataFrame:
    """Rows in time order with :data:`SCAN_COLUMNS`: their sorted partition, position in it and the time before.

    To be written before use, since each run may cut the partitions elsewhere;
    :func:`number_scanned` numbers what was written.
    """
    keyed = df.withColumn(_TIEBREAK, F.monotonically_increasing_id())
    ordered = keyed.orderBy(time_col, *tie_cols, _TIEBREAK).drop(_TIEBREAK).withColumn(_PART, F.spark_partition_id())
    scan_schema = T.StructType(
        ordered.schema.fields
        + [
            T.StructField(_POS, T.LongType(), False),
            T.StructField(_PREV, T.TimestampNTZType(), True),
        ]
    )
    return ordered.mapInArrow(_prefix_scan(time_col), scan_schema)


def number_scanned(
    scanned: DataFrame,
    time_col: str = "ts",
    index_col: str = "row_index",
    gap_col: str = "gap_minutes",
    previous_col: str | None = None,
    range_cols: Sequence[str] = (),
) -> DataFrame:
    """Number written rows of :func:`scanned_by_time` and add the gap, without sorting them again.

    ``range_cols`` name time ranges, in order, that may come from different scans.
    """
    # One row per sort partition of a range: bounded by the shuffle partition count, not by data.
    keys = [*range_cols, _PART]
    per_part = scanned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_start"), F.max(time_col).alias("_last")
    )
    w = Window.orderBy(*keys)
    offsets = per_part.select(
        *keys,
        "_start",
        F.coalesce(
            F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(w).alias("_carry"),
    )
    joined = scanned.join(F.broadcast(offsets), keys)
    before = F.when(F.col(_POS) == F.col("_start"), F.col("_carry")).otherwise(F.col(_PREV))
    previous = F.coalesce(before, F.col(time_col))
    out = [c for c in scanned.columns if c not in SCAN_COLUMNS] + [
        (F.col("_offset") + F.col(_POS) - F.col("_start")).alias(index_col),
        minutes_between(previous, F.col(time_col)).alias(gap_col),
    ]
    if previous_col:
        out.append(previous.alias(previous_col))
    return joined.select(*out)


def sequence_by_time(
    df: DataFrame,
    time_col: str = "ts",
    tie_cols: Sequence[str] = ("report_id", "received_at"),
    index_col: str = "row_index",
    gap_col: str = "gap_minutes",
    previous_col: str | None = None,
    work_path: str | None = None,
) -> DataFrame:
    """Number rows in ascending ``(time_col, *tie_cols)`` order and add the gap.

    ``index_col`` is the 0-based position in that global order (consecutive, no
    repeats). ``gap_col`` is minutes since the previous row's time as a double:
    0 for the first row and for tied times. ``previous_col``, when given, keeps
    the previous row's time (the row's own time for the first row). Rows tied on
    every order column take their indices in input-split order. Empty input
    gives no rows. ``time_col`` must not be NULL.
    """
    scanned = materialise(scanned_by_time(df, time_col, tie_cols), "sequence", work_path)
    return number_scanned(scanned, time_col, index_col, gap_col, previous_col)
