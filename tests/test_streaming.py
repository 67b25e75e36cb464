"""Streaming jobs on a small feed built here, delivered in two arrivals with a restart."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sightline.operators import cleaning, ordering
from sightline.session import fresh_path, shared_root
from sightline.streaming import feed

T0 = dt.datetime(2021, 5, 1)


def line(rid, minutes, when, shape="disk", duration="60", lat="30.0", lon="-97.0"):
    return (rid, f"inbox/{minutes}.csv", T0 + dt.timedelta(minutes=minutes), when, None, "tx", None,
            shape, duration, None, None, None, lat, lon)


FIRST = [
    line(1, 0, "1/2/2000 3:00"),
    line(2, 1, "1/2/2000 3:30", shape="light"),
    line(3, 2, "unknown"),  # dropped: bad time
    line(4, 3, "1/2/2000 3:30", duration="2x"),  # dropped: bad number
]
SECOND = [
    line(2, 10, "1/2/2000 3:30", shape="oval"),  # resubmitted later with an edit
    line(5, 11, "12/31/1999 23:00"),  # late: earlier than everything so far
    line(1, 12, "1/2/2000 3:00"),  # re-delivered copy
    line(6, 13, "2/30/2000 24:00", lat="0"),  # dropped: zero latitude
]


def deliver(spark, inbox, rows, name):
    spark.createDataFrame(rows, feed.FEED_SCHEMA).write.parquet(f"{inbox}/{name}")


def run_twice(spark, start):
    inbox = fresh_path(spark, "test-inbox")
    for name, rows in (("arrival=0", FIRST), ("arrival=1", SECOND)):
        deliver(spark, inbox, rows, name)
        q = start(inbox)
        q.awaitTermination()
        q.stop()


def batch_clean(spark):
    rows = spark.createDataFrame(FIRST + SECOND, feed.FEED_SCHEMA)
    return cleaning.clean_reports(rows, "source_file", "received_at")


def test_clean_stream_equals_batch_after_restart(spark):
    target, ckpt = fresh_path(spark, "t-clean"), fresh_path(spark, "t-clean-ckpt")
    run_twice(spark, lambda inbox: feed.clean_feed(spark, inbox, target, ckpt))
    got = sorted(spark.read.parquet(target).select(*feed.CLEAN_STREAM_COLUMNS).collect())
    want = sorted(batch_clean(spark).select(*feed.CLEAN_STREAM_COLUMNS).collect())
    assert got == want and len(got) == 5


def test_upsert_stream_keeps_latest_version(spark):
    table, ckpt = fresh_path(spark, "t-latest"), fresh_path(spark, "t-latest-ckpt")
    run_twice(spark, lambda inbox: feed.upsert_feed(spark, inbox, table, ckpt, buckets=4))
    from sightline.operators.versions import LatestTable

    got = {r.report_id: r.shape for r in LatestTable(spark, table, 4).table().collect()}
    assert got == {1: "disk", 2: "oval", 5: "disk"}


def test_gap_stream_places_late_rows(spark):
    store, ckpt = fresh_path(spark, "t-gaps"), fresh_path(spark, "t-gaps-ckpt")
    run_twice(spark, lambda inbox: feed.gaps_feed(spark, inbox, store, ckpt))
    rows = sorted(feed.GapStore(spark, store).table().collect(), key=lambda r: r.row_index)
    assert [r.row_index for r in rows] == [0, 1, 2, 3, 4]
    assert rows[0].report_id == 5 and rows[0].gap_minutes == 0.0
    assert [r.gap_minutes for r in rows] == [0.0, 1680.0, 0.0, 30.0, 0.0]


def test_a_new_gap_stream_adds_to_an_existing_store(spark):
    store = fresh_path(spark, "t-gaps")
    for name, rows in (("arrival=0", FIRST), ("arrival=1", SECOND)):
        inbox = fresh_path(spark, "test-inbox")
        deliver(spark, inbox, rows, name)
        feed.gaps_feed(spark, inbox, store, fresh_path(spark, "t-gaps-ckpt")).awaitTermination()
    assert sorted(r.report_id for r in feed.GapStore(spark, store).table().collect()) == [1, 1, 2, 2, 5]
    streams = {r.brought_by.split("/")[0] for r in feed.GapStore(spark, store).store.read().collect()}
    assert len(streams) == 2 and "None" not in streams


def test_a_replayed_gap_batch_changes_nothing(spark):
    store = feed.GapStore(spark, fresh_path(spark, "t-gaps"))
    for _ in range(2):
        store.merge(batch_clean(spark), 0)
    assert store.table().count() == 5


def test_a_gap_batch_that_stops_before_its_last_step_changes_nothing(spark, monkeypatch):
    rows = batch_clean(spark)
    store = feed.GapStore(spark, fresh_path(spark, "t-gaps"))
    store.merge(rows.filter("report_id < 5"), 0)
    before = sorted(store.table().collect())
    with monkeypatch.context() as stopped:
        stopped.setattr(store.store, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.merge(rows.filter("report_id = 5 or report_id = 1"), 1)
    assert sorted(store.table().collect()) == before
    store.merge(rows.filter("report_id = 5"), 1)
    assert store.table().count() == 5


def test_gap_batches_are_written_once_and_give_one_time_order(spark):
    # Made-up lines over five months, many at the same minute; every batch touches every month.
    days = F.expr("timestampadd(MINUTE, (id * 7919 % 300) * 700, TIMESTAMP_NTZ'2020-01-01 00:00:00')")
    rows = spark.range(900).select(
        F.col("id").alias("report_id"), F.lit(T0).cast("timestamp_ntz").alias("received_at"), days.alias("ts"), F.lit("tx").alias("state"),
        F.lit("disk").alias("shape"), *(F.lit(1.0).alias(c) for c in ("duration", "latitude", "longitude")))
    store = feed.GapStore(spark, fresh_path(spark, "t-gaps"))
    copies = Path(shared_root(spark).removeprefix("file:"), "sightline")
    before = set(copies.glob("sequence-*"))
    for batch in range(3):
        store.merge(rows.filter(F.col("report_id") % 3 == batch), batch)
    assert set(copies.glob("sequence-*")) == before
    columns = ("report_id", "ts", "row_index", "gap_minutes")
    want = ordering.sequence_by_time(rows).select(*columns).orderBy("row_index").collect()
    assert store.table().select(*columns).orderBy("row_index").collect() == want


def test_several_files_in_a_batch(spark):
    inbox, store = fresh_path(spark, "test-inbox"), fresh_path(spark, "t-gaps")
    for name, rows in (("arrival=0", FIRST), ("arrival=1", SECOND)):
        deliver(spark, inbox, rows, name)
    feed.gaps_feed(spark, inbox, store, fresh_path(spark, "t-gaps-ckpt"), files_per_batch=None).awaitTermination()
    found = feed.GapStore(spark, store)
    assert found.table().count() == 5
    assert len({r.brought_by for r in found.store.read().collect()}) == 1
