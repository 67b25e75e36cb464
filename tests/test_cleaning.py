import datetime as dt

from pyspark.sql import functions as F

from sightline.operators import cleaning, ordering

FEED_SCHEMA = (
    "report_id bigint, source_file string, received_at timestamp_ntz, datetime string, "
    "state string, shape string, duration string, latitude string, longitude string"
)
T0 = dt.datetime(2020, 1, 1)

# Edge rows: (id, datetime, state, shape, duration, latitude, longitude, expected reason)
EDGE_ROWS = [
    (1, "01/02/2000 03:04", "tx", "disk", "60", "30.0", "-97.0", None),
    (2, "1/2/2000 3:34", "tx", "light", "120", "30.5", "-97.5", None),
    (3, "1/2/2000 3:34", "wa", "light", "30", "47.0", "-122.0", None),
    (4, "1/2/2000 24:00", "wa", "circle", "-5", "47.5", "0", None),
    (5, "02/30/2000 00:00", "ny", "disk", "10", "41.0", "-74.0", None),
    (6, "unknown", "tx", "disk", "60", "30.0", "-97.0", "bad_time"),
    (7, "1/2/2000 4:00", None, "disk", "60", "30.0", "-97.0", "no_state"),
    (8, "1/2/2000 4:00", "tx", "disk", "0", "30.0", "-97.0", "zero_duration"),
    (9, "1/2/2000 4:00", "tx", "disk", "2x", "30.0", "-97.0", "bad_duration"),
    (10, "1/2/2000 4:00", "tx", "disk", "60", "0", "-97.0", "zero_latitude"),
    (11, "1/2/2000 4:00", "tx", "disk", "NaN", "30.0", "-97.0", "bad_duration"),
    (12, "1/2/2000 4:00", "tx", None, "60", "30.0", "-97.0", "no_shape"),
    (13, "1/2/2000 4:00", "  ", "disk", "60", "30.0", "-97.0", "no_state"),
    (14, "1/2/2000 4:00", "tx", "disk", "60", "n/a", "-97.0", "bad_latitude"),
    (15, "1/2/2000 4:00", "tx", "disk", "60", "30.0", "--", "bad_longitude"),
    (16, None, None, None, None, None, None, "bad_time"),
]


def feed(spark, rows=EDGE_ROWS):
    data = [(r[0], "f.csv", T0, *r[1:7]) for r in rows]
    return spark.createDataFrame(data, FEED_SCHEMA)


def test_reasons_follow_rule_order(spark):
    tagged = cleaning.tag_reports(feed(spark)).select("report_id", "reject_reason").collect()
    got = {r.report_id: r.reject_reason for r in tagged}
    assert got == {r[0]: r[7] for r in EDGE_ROWS}


def test_clean_keeps_text_and_types(spark):
    rows = {r.report_id: r for r in cleaning.clean_reports(feed(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[4].ts == dt.datetime(2000, 1, 3) and rows[4].duration == -5.0
    assert rows[4].longitude == 0.0
    assert rows[5].ts == dt.datetime(2000, 3, 1)


def test_gaps_on_edge_rows(spark):
    clean = cleaning.clean_reports(feed(spark), "received_at")
    got = {
        r.report_id: (r.row_index, r.gap_minutes)
        for r in ordering.sequence_by_time(clean).collect()
    }
    assert got == {1: (0, 0.0), 2: (1, 30.0), 3: (2, 0.0), 4: (3, 1226.0), 5: (4, 83520.0)}


def test_empty_input_gives_no_rows(spark):
    empty = cleaning.clean_reports(feed(spark, []), "received_at")
    assert ordering.sequence_by_time(empty).count() == 0


def test_repeated_lines_stay(spark):
    rows = EDGE_ROWS[:1] * 3
    assert cleaning.clean_reports(feed(spark, rows)).count() == 3


def test_coerce_rejects_unknown_types(spark):
    import pytest

    df = spark.createDataFrame([("1",)], "v string")
    with pytest.raises(ValueError):
        cleaning.coerce_column(df, "v", "v", "date")
    assert cleaning.coerce_column(df, "v", "w", "string").first().w == "1"
    nulls = spark.createDataFrame([(None,)], "v string")
    assert cleaning.coerce_column(nulls, "v", "v", "string").first().v is None
    assert F is not None
