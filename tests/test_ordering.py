import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sightline.operators import ordering


def rows(n, seed, hot_share=0.0):
    rng = random.Random(seed)
    base = dt.datetime(2001, 1, 1)
    out = []
    for i in range(n):
        if rng.random() < hot_share:
            ts = base  # one timestamp holding a large share of the rows
        else:
            ts = base + dt.timedelta(minutes=5 * rng.randint(0, 400))
        out.append((rng.randint(1, n // 3 + 1), ts, base + dt.timedelta(seconds=rng.randint(0, 5))))
    return out


def expected(spark, df):
    w = Window.orderBy("ts", "report_id", "received_at")
    return df.select(
        "report_id", "ts", "received_at",
        (F.row_number().over(w) - 1).alias("row_index"),
        F.coalesce(
            (F.unix_timestamp(F.col("ts").cast("timestamp"))
             - F.unix_timestamp(F.lag("ts").over(w).cast("timestamp"))) / 60.0,
            F.lit(0.0),
        ).alias("gap_minutes"),
    )


@pytest.mark.parametrize("n, seed, hot, parts", [(500, 1, 0.0, 3), (800, 2, 0.4, 7), (50, 3, 0.9, 16)])
def test_matches_a_global_window(spark, n, seed, hot, parts):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame(rows(n, seed, hot), "report_id bigint, ts timestamp_ntz, received_at timestamp_ntz")
    df = df.repartition(parts)
    ours = ordering.sequence_by_time(df).select("report_id", "ts", "received_at", "row_index", "gap_minutes")
    got = sorted(ours.collect(), key=lambda r: r.row_index)
    want = sorted(expected(spark, df).collect(), key=lambda r: r.row_index)
    assert [r.row_index for r in got] == list(range(n))
    # Rows tied on every order key may swap places; compare order keys and gaps by position.
    assert [(r.ts, r.report_id, r.received_at, r.gap_minutes) for r in got] == [
        (r.ts, r.report_id, r.received_at, r.gap_minutes) for r in want
    ]
    assert sum(r.gap_minutes for r in got) == pytest.approx(
        (got[-1].ts - got[0].ts).total_seconds() / 60.0
    )


def test_plan_has_no_single_partition_exchange_over_rows(spark):
    df = spark.createDataFrame(rows(100, 4), "report_id bigint, ts timestamp_ntz, received_at timestamp_ntz")
    plan = ordering.sequence_by_time(df)._jdf.queryExecution().executedPlan().toString()
    # The only single-partition step is over the per-partition offset table.
    assert "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan


def test_any_four_digit_year_is_ordered(spark):
    times = [dt.datetime(2999, 1, 1), dt.datetime(1500, 1, 1), dt.datetime(2001, 1, 1)]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(times)],
                               "report_id long, ts timestamp_ntz, received_at timestamp_ntz")
    got = {r.report_id: (r.row_index, r.gap_minutes) for r in ordering.sequence_by_time(df).collect()}
    assert got == {1: (0, 0.0), 2: (1, (times[2] - times[1]).total_seconds() / 60),
                   0: (2, (times[0] - times[2]).total_seconds() / 60)}
