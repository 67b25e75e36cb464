import datetime as dt

import pytest

from sightline.operators import versions
from sightline.session import fresh_path

SCHEMA = versions.LATEST_SCHEMA
T = dt.datetime(2020, 1, 1)


def row(rid, minutes, shape="disk"):
    return (rid, T + dt.timedelta(minutes=minutes), T, "tx", shape, 60.0, 30.0, -97.0)


def test_latest_wins_and_merges_are_idempotent(spark):
    first = spark.createDataFrame([row(1, 0), row(2, 0), row(1, 5, "light")], SCHEMA)
    late = spark.createDataFrame([row(1, 3, "oval"), row(3, 1)], SCHEMA)
    table = versions.LatestTable(spark, fresh_path(spark, "latest-test"), buckets=4)
    table.merge(first)
    table.merge(late)
    once = sorted(table.table().collect())
    table.merge(late)
    table.merge(first)
    assert sorted(table.table().collect()) == once
    shapes = {r.report_id: r.shape for r in once}
    assert shapes == {1: "light", 2: "disk", 3: "disk"}
    all_at_once = versions.latest_versions(first.unionByName(late))
    assert sorted(all_at_once.collect()) == once


def test_a_table_keeps_its_number_of_buckets(spark):
    path = fresh_path(spark, "latest-test")
    rows = spark.createDataFrame([row(i, 0) for i in range(20)], SCHEMA)
    versions.LatestTable(spark, path, buckets=4).merge(rows)
    versions.LatestTable(spark, path, buckets=64).merge(rows)
    assert sorted(r.report_id for r in versions.LatestTable(spark, path).table().collect()) == list(range(20))


def test_merges_write_about_as_much_as_they_bring(spark):
    path = fresh_path(spark, "latest-test")
    table = versions.LatestTable(spark, path, buckets=1)
    for batch in range(8):
        rows = [row(i, batch, f"shape {batch}") for i in range(batch * 10 - (batch > 0), batch * 10 + 10)]
        table.merge(spark.createDataFrame(rows, SCHEMA))
    shapes = {r.report_id: r.shape for r in table.table().collect()}
    assert shapes == {i: f"shape {min((i + 1) // 10, 7)}" for i in range(80)}
    assert table.table().count() == 80
    assert spark.read.parquet(f"{path}/data").count() <= 240  # 360 if each merge wrote the whole table


def test_a_merge_that_stops_before_its_last_step_changes_nothing(spark, monkeypatch):
    table = versions.LatestTable(spark, fresh_path(spark, "latest-test"), buckets=4)
    table.merge(spark.createDataFrame([row(i, 0) for i in range(20)], SCHEMA))
    before = sorted(table.table().collect())
    edited = spark.createDataFrame([row(i, 5, "oval") for i in range(10, 30)], SCHEMA)
    with monkeypatch.context() as stopped:
        stopped.setattr(table.store, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(edited)
    assert sorted(table.table().collect()) == before
    table.merge(edited)
    shapes = {r.report_id: r.shape for r in table.table().collect()}
    assert shapes == {i: "disk" if i < 10 else "oval" for i in range(30)}


def test_duplicate_audit_tells_copies_from_versions(spark):
    df = spark.createDataFrame([row(1, 0), row(1, 0), row(2, 0), row(2, 4, "oval"), row(3, 0)], SCHEMA)
    got = {r.report_id: (r.n_rows, r.n_versions) for r in versions.duplicate_audit(df).collect()}
    assert got == {1: (2, 1), 2: (2, 2)}
