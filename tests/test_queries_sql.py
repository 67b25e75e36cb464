"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

import math
from collections import Counter

import duckdb
import pytest

from sightline.plans import centroids, labelled, points, reports

TABLES = ("report_feed", "labeled_reports", "centroid_sets", "geo_points", "score_rows")

CHECKED = [
    (reports, "clean_report_feed"),
    (reports, "report_gaps"),
    (reports, "clean_rejects_by_reason"),
    (reports, "quarantine_report_rows"),
    (reports, "feed_file_summary"),
    (reports, "gap_stats_by_state"),
    (reports, "longest_quiet_periods"),
    (reports, "monthly_gap_profile"),
    (reports, "count_nearby_reports"),
    (reports, "group_reports_into_events"),
    (reports, "recover_reports_without_state"),
    (reports, "report_density_tiles"),
    (reports, "duplicate_report_audit"),
    (reports, "upsert_latest_reports"),
    (centroids, "explode_centroid_coordinates"),
    (centroids, "unpack_centroid_coordinates"),
    (centroids, "assign_given_centroids"),
    (centroids, "report_cluster_counts"),
    (centroids, "state_cluster_counts"),
    (centroids, "yearly_cluster_counts"),
    (centroids, "daily_cluster_bursts"),
    (centroids, "farthest_reports_from_centres"),
    (centroids, "cluster_cost_given_models"),
    (centroids, "join_report_centroids"),
    (centroids, "silhouette_given_models"),
    (labelled, "reload_labeled_reports"),
    (labelled, "shape_frequency_index"),
    (labelled, "shape_mix_by_cluster"),
    (labelled, "split_labeled_reports"),
    (labelled, "shape_duration_by_cluster"),
    (labelled, "prediction_agreement"),
    (labelled, "training_feature_table"),
    (points, "coerce_point_columns"),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("module, name", CHECKED, ids=[n for _, n in CHECKED])
def test_query_matches_reference_sql(spark, folder, duck, module, name):
    df = getattr(module, name)(spark, folder)
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    sql = getattr(module, name.upper() + "_SQL")
    want = Counter(tuple(norm(x) for x in r) for r in duck.execute(sql).fetchall())
    assert got == want


def test_cluster_drift_matches_reference_sql(spark, folder, duck):
    # Means of a few reports often end in a 5 just where rounding would cut, so they are compared by distance.
    got = {tuple(r[:3]): tuple(r[3:]) for r in centroids.cluster_drift_by_year(spark, folder).collect()}
    want = {r[:3]: r[3:] for r in duck.execute(centroids.CLUSTER_DRIFT_BY_YEAR_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in got)
