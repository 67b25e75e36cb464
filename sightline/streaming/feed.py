"""Structured Streaming jobs over report-feed files as they arrive.

Each job reads a folder of delivered feed files as a stream with a fixed
schema, cleans every line exactly as the batch cleaning does, and keeps its
state and progress in a checkpoint folder, so a stopped job resumes where it
left off. Sinks are exactly-once: the file sink commits each micro-batch
through its metadata log, and the ``foreachBatch`` sinks are idempotent per
batch id (a replayed batch writes the same result again).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.functions.geometry import Centre
from sightline.operators import centres as centre_ops
from sightline.operators import cleaning, ordering, versions
from sightline.sources.switched import SwitchedTable
from sightline.sources.tables import feed_text

# Raw feed schema: a stream never infers it.
FEED_SCHEMA = (
    "report_id bigint, source_file string, received_at timestamp_ntz, datetime string, "
    "city string, state string, country string, shape string, duration string, "
    "duration_text string, comments string, posted string, latitude string, longitude string"
)
CLEAN_STREAM_COLUMNS = (
    "report_id", "source_file", "received_at", "ts", "state", "shape",
    "duration", "latitude", "longitude",
)


def read_feed(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """The feed folder as a stream of raw lines (Parquet files, fixed schema).

    Files are taken in arrival order; ``files_per_batch`` bounds each micro-batch.
    Files of any age are read, also those far older than the newest.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def cleaned_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Arriving lines cleaned as the batch job cleans them, with delivery columns kept."""
    return cleaning.clean_reports(
        feed_text(read_feed(spark, source_dir, files_per_batch)), "source_file", "received_at"
    ).select(*CLEAN_STREAM_COLUMNS)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _cleaned_once(merge: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``merge`` for a sink that goes over a micro-batch several times: its lines are parsed only the first time."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge(batch, batch_id)
        finally:
            batch.unpersist()

    return write_batch


def clean_feed(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
               available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Append cleaned lines to a Parquet table, exactly once, resuming from the checkpoint.

    Late lines (arriving long after their event) are kept like any other.
    """
    writer = (
        cleaned_stream(spark, source_dir, files_per_batch).writeStream.format("parquet")
        .option("path", target_dir).option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _run(writer, available_now)


def assign_feed(spark: SparkSession, source_dir: str, centres: Sequence[Centre], target_dir: str,
                checkpoint_dir: str, available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Append each arriving cleaned line with its nearest centre of a saved model."""
    rows = centre_ops.assign(cleaned_stream(spark, source_dir, files_per_batch), centres).select(
        "report_id", "received_at", "ts", "longitude", "latitude", "label", "sq_distance"
    )
    writer = (
        rows.writeStream.format("parquet").option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir).outputMode("append")
    )
    return _run(writer, available_now)


def cluster_counts(spark: SparkSession, source_dir: str, centres: Sequence[Centre], target_dir: str,
                   checkpoint_dir: str, available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Running counts of cleaned lines per cluster, kept in checkpointed state.

    After every micro-batch the updated counts are written to
    ``target_dir/batch=<id>``; a replayed batch overwrites its own folder with
    the same counts. :func:`latest_counts` reads the newest one.
    """
    counts = (
        centre_ops.assign(cleaned_stream(spark, source_dir, files_per_batch), centres)
        .groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target_dir}/batch={batch_id:09d}")

    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


def latest_counts(spark: SparkSession, target_dir: str, centres: Sequence[Centre]) -> DataFrame:
    """Counts per centre from the newest batch written by :func:`cluster_counts` (0 for none)."""
    try:
        written = spark.read.parquet(target_dir)
        newest = written.agg(F.max("batch")).first()[0]
        current = {r.label: r.n for r in written.filter(F.col("batch") == newest).collect()}
    except AnalysisException:
        current = {}
    return spark.createDataFrame(
        [(lab, int(current.get(lab, 0))) for lab, _, _ in centres], "label int, n bigint"
    )


def upsert_feed(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                buckets: int = 64, available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Merge every micro-batch of cleaned lines into the latest-version table.

    A later ``received_at`` replaces the stored version, an earlier one is
    ignored; merging is idempotent, so a replayed batch changes nothing.
    """
    table = versions.LatestTable(spark, table_dir, buckets)

    writer = (
        cleaned_stream(spark, source_dir, files_per_batch).writeStream
        .foreachBatch(_cleaned_once(lambda batch, _: table.merge(batch)))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


# --- gaps kept current as lines arrive -------------------------------------------

GAP_STORE_COLUMNS = (
    "report_id", "received_at", "ts", "state", "shape", "duration", "latitude", "longitude",
)


def _month(ts):
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


class GapStore:
    """Cleaned lines stored by event month, in time order inside each month.

    A micro-batch rewrites only the months its lines fall in: the stored rows of
    those months plus the new rows are put in time order (the distributed
    ordering operator) and written once, and the store switches over to them in one
    step, so a batch that stops half way changes nothing.
    Each row keeps the stream and batch that brought it, so a replayed batch first
    drops its own earlier rows and the result does not change, while a new stream,
    whose batches count from 0 again, only adds rows. Each row also keeps its
    position in its sorted part of the month; global indices and the gaps between
    parts and months come from a table with one row per part when the store is
    read, without sorting again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = SwitchedTable(spark, path, "month")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        # Spark names the running stream here; the name stays the same after a restart from its checkpoint.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        brought_by = f"{stream}/{batch_id}"
        new = batch.select(*GAP_STORE_COLUMNS).withColumn("brought_by", F.lit(brought_by))
        new = new.withColumn("month", _month(F.col("ts")))
        months = [r.month for r in new.select("month").distinct().collect()]  # calendar months
        if not months:
            return
        stored = self.store.read(months)
        rows = new
        if stored is not None:
            rows = stored.filter(F.col("brought_by") != brought_by).select(*new.columns).unionByName(new)
        self.store.replace(ordering.scanned_by_time(rows), months)

    def table(self) -> DataFrame:
        """The whole gap table: global ``row_index`` and ``gap_minutes`` in time order."""
        stored = self.store.read()
        if stored is None:
            return self.spark.createDataFrame(
                [], "report_id bigint, ts timestamp_ntz, state string, shape string, "
                    "duration double, latitude double, longitude double, row_index bigint, "
                    "gap_minutes double",
            )
        return ordering.number_scanned(stored, range_cols=("month",)).select(
            "report_id", "ts", "state", "shape", "duration", "latitude", "longitude", "row_index", "gap_minutes"
        )


def gaps_feed(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
              available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Keep the time-ordered gap table current; late lines rewrite only their months."""
    store = GapStore(spark, store_dir)
    writer = (
        cleaned_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(_cleaned_once(store.merge))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)
