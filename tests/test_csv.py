import pytest

from sightline.operators.profiles import column_profile
from sightline.plans import reports
from sightline.sources import csv

# Made up for the test: every sign that CSV gives a meaning.
ODD = [" ca ", 'say "hi"', "a,b", "back\\slash", 'end\\"', "two\nlines", "cr\r\nlf", "漢字 é", "'", '"', "\ttab\t", "#x", "NaN"]
FEED = "datetime string, report_id string, shape string, longitude string, latitude string, duration string, state string"


def test_text_survives_csv(spark, tmp_path):
    rows = [(i, text, text[::-1]) for i, text in enumerate(ODD)]
    csv.write_csv(spark.createDataFrame(rows, "id int, a string, b string"), str(tmp_path / "out"))
    back = csv.read_csv_text(spark, str(tmp_path / "out"))
    assert sorted((int(r.id), r.a, r.b) for r in back.collect()) == rows


def test_files_are_bound_by_their_own_header(spark, tmp_path):
    odd = 'x,"y\n"" z\\'
    rows = [("1/2/2000 3:04", "7", odd, "-1.5", "40", "60", " CA")]
    first = spark.createDataFrame(rows, FEED)
    csv.write_csv(first, str(tmp_path / "in" / "first"))
    other = first.selectExpr("state", "'more' AS notes", "shape", "report_id", "duration", "latitude", "longitude", "datetime")
    csv.write_csv(other, str(tmp_path / "in" / "second"))
    got = reports.import_csv_reports(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert len(got) == 2 and got[0] == got[1]
    assert (got[0].report_id, got[0].state, got[0].shape, got[0].latitude, got[0].longitude) == (7, " CA", odd, 40.0, -1.5)


def test_a_file_without_a_needed_column_fails(spark, tmp_path):
    first = spark.createDataFrame([("1/2/2000 3:04", "7", "disk", "-1.5", "40", "60", "ca")], FEED)
    csv.write_csv(first, str(tmp_path / "in" / "first"))
    csv.write_csv(first.drop("latitude"), str(tmp_path / "in" / "second"))
    with pytest.raises(ValueError, match="second.* has no column latitude"):
        reports.import_csv_reports(spark, str(tmp_path / "in"))


def test_one_value_decides_a_type(spark, tmp_path):
    rows = [(str(i), "1.5", "7", None, "x" if i == 900 else "3", " 9 ") for i in range(1000)]
    rows += [("9223372036854775807", "-Infinity", "9223372036854775808", "", "4", "NaN")]
    frame = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string").repartition(7)
    got = {r.column_name: tuple(r)[1:] for r in column_profile(frame).collect()}
    assert got == {"a": ("bigint", 1001, 0, 1001), "b": ("double", 1001, 0, 1001), "c": ("double", 1001, 0, 1001),
                   "d": ("string", 0, 1001, 0), "e": ("string", 1001, 0, 1000), "f": ("bigint", 1000, 1, 1000)}
    csv.write_csv(frame, str(tmp_path / "typed"))
    assert [t for _, t in csv.read_csv_inferred(spark, str(tmp_path / "typed")).dtypes] == [
        "bigint", "double", "double", "string", "string", "bigint"]
    assert column_profile(frame.limit(0)).filter("inferred_type = 'string' AND n_missing = 0").count() == 6
