import os
import time

import pytest
from pyspark.sql import functions as F

from sightline.plans import reports
from sightline.streaming import feed


def test_location_counts_match_exact_ones(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    got = {r.state: r.locations for r in reports.approx_distinct_locations_by_state(spark, folder).collect()}
    exact = reports.cleaned(spark, folder).groupBy("state").agg(F.count_distinct("latitude", "longitude").alias("n"))
    assert got == {r.state: r.n for r in exact.collect()}


@pytest.mark.parametrize("durations, fails", [(["1", "2x", "3"], True), (["1", None, " 2.5"], False)])
def test_strict_durations_are_whole_or_fail(spark, tmp_path, durations, fails):
    spark.createDataFrame(list(enumerate(durations)), "report_id long, duration string").write.parquet(
        str(tmp_path / "report_feed.parquet"))
    if fails:
        with pytest.raises(Exception, match="not a number"):
            reports.strict_parse_durations(spark, str(tmp_path)).limit(1).collect()
    else:
        assert reports.strict_parse_durations(spark, str(tmp_path)).count() == len(durations)


def test_cleaning_parses_each_line_once(spark, data_dir):
    plan = reports.cleaned(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert not any("regexp" in line.lower() for line in plan.splitlines() if "Filter" in line)


def test_stream_reads_files_of_any_age(spark, data_dir, tmp_path):
    source = tmp_path / "feed"
    source.mkdir()
    rows = spark.read.parquet(str(data_dir / "sf0.001" / "report_feed.parquet")).limit(20).toArrow()
    import pyarrow.parquet as pq

    for i, age_days in enumerate((0, 0, 60)):
        path = source / f"{i}.parquet"
        pq.write_table(rows, path)
        os.utime(path, (time.time() - 86400 * age_days,) * 2)
    query = (feed.read_feed(spark, str(source)).writeStream.format("memory").queryName("old_files")
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination(120)
    assert spark.table("old_files").count() == 60
