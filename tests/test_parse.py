import datetime as dt

import pytest
from pyspark.sql import functions as F

from sightline.functions import parse


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text, expected",
    [
        ("01/02/2000 03:04", dt.datetime(2000, 1, 2, 3, 4)),
        ("1/2/2000 3:34", dt.datetime(2000, 1, 2, 3, 34)),
        ("  1/2/2000 3:34  ", dt.datetime(2000, 1, 2, 3, 34)),
        ("1/2/2000 3:34:59", dt.datetime(2000, 1, 2, 3, 34)),
        ("1/2/2000 24:00", dt.datetime(2000, 1, 3, 0, 0)),
        ("12/31/1999 24:00", dt.datetime(2000, 1, 1, 0, 0)),
        ("02/30/2000 00:00", dt.datetime(2000, 3, 1, 0, 0)),
        ("2/30/2003 24:45", dt.datetime(2003, 3, 3, 0, 45)),
        ("13/1/2000 1:00", None),
        ("1/32/2000 1:00", None),
        ("1/2/2000 25:00", None),
        ("1/2/2000 1:60", None),
        ("1/2/2000", None),
        ("2000-01-02 03:04", None),
        ("unknown", None),
        ("", None),
        (None, None),
    ],
)
def test_report_time(spark, text, expected):
    assert one(spark, parse.report_time, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2000-01-02 03:04", dt.datetime(2000, 1, 2, 3, 4)),
        ("2000-02-30 03:04", None),
        ("5/1/1996", dt.datetime(1996, 5, 1)),
        ("2/30/1996", dt.datetime(1996, 3, 1)),
        ("1/2/2000 3:34", dt.datetime(2000, 1, 2, 3, 34)),
        ("13/2/2000", None),
        ("unknown", None),
    ],
)
def test_point_time(spark, text, expected):
    assert one(spark, parse.point_time, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("60", 60.0), (" 45.5  ", 45.5), ("-3", -3.0), ("+2", 2.0), (".5", 0.5), ("5.", 5.0),
        ("1e3", 1000.0), ("1E-2", 0.01), ("0", 0.0), ("2x", None), ("~5", None), ("1,5", None),
        ("5-10", None), ("--98.1", None), ("n/a", None), ("NaN", None), ("Infinity", None),
        ("1e999", None), ("1d", None), ("", None), (None, None),
    ],
)
def test_decimal(spark, text, expected):
    assert one(spark, parse.decimal, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("3", 3), (" -2 ", -2), ("3.0", None), ("x", None), ("99999999999", None), (None, None)],
)
def test_integer(spark, text, expected):
    assert one(spark, parse.integer, text) == expected


def test_strict_decimal_accepts_numbers_nan_and_null(spark):
    df = spark.createDataFrame([("1",), (" 2.5 ",), ("NaN",), (None,)], "v string")
    got = [r.r for r in df.select(parse.strict_decimal("v").alias("r")).collect()]
    assert got[:2] == [1.0, 2.5] and got[2] != got[2] and got[3] is None


@pytest.mark.parametrize("bad", ["", "2x", "~5", "1,5"])
def test_strict_decimal_fails_the_job(spark, bad):
    df = spark.createDataFrame([("1",), (bad,)], "v string")
    with pytest.raises(Exception, match="not a number"):
        df.select(parse.strict_decimal("v")).collect()
