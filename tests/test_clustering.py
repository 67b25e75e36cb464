"""Jobs whose results SQL can't state, against plain Python over the same rows."""

from collections import Counter

import numpy as np
import pytest

from sightline.plans import centroids, clustering, labelled, reports
from sightline.sources import models


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, folder):
    return {(r.model_id, r.label): r.centroid for r in spark.read.parquet(f"{folder}/centroid_sets.parquet").collect()}


def sse(points, centres):
    return ((points[:, None] - np.array(centres)) ** 2).sum(axis=2).min(axis=1).sum()


def test_centres_survive_text_and_model_files(spark, folder, stored):
    text = centroids.centroid_coordinates_as_text(spark, folder).collect()
    assert {(r.model_id, r.label): [float(c) for c in r.coords] for r in text} == stored
    loaded = centroids.save_load_centroid_models(spark, folder).collect()
    assert {(r.model_id, r.label): [r.longitude, r.latitude] for r in loaded} == stored
    sizes = Counter(model for model, _ in stored)
    assert all(r.k == sizes[r.model_id] for r in loaded)


def test_gap_quantiles_are_gaps_of_the_right_rank(spark, folder):
    gaps = np.sort([r.gap_minutes for r in reports.gaps_frame(spark, folder).collect()])
    for r in reports.approx_gap_quantiles(spark, folder).collect():
        assert r.value == gaps[int(np.ceil(r.p * len(gaps))) - 1]


def test_location_files_hold_every_labelled_row(spark, folder, tmp_path):
    got = labelled.write_cluster_location_files(spark, folder, str(tmp_path / "out")).collect()
    rows = labelled.reload_labeled_reports(spark, folder).filter("label IS NOT NULL").select("label", "latitude", "longitude")
    assert Counter(map(tuple, got)) == Counter(map(tuple, rows.collect()))
    folders = {p.name for p in (tmp_path / "out").iterdir() if p.is_dir()}
    assert folders == {f"label={r.label}" for r in got}


def test_clustered_reports_lie_nearest_their_centre(spark, folder, tmp_path):
    rows = clustering.cluster_report_locations(spark, folder, k=6, out_dir=str(tmp_path / "out")).collect()
    centres = models.load_centres(spark, str(tmp_path / "out" / "model"))
    assert len(centres) == 6 and sorted(r.row_index for r in rows) == list(range(len(rows)))
    for r in rows:
        apart = [(r.longitude - x) ** 2 + (r.latitude - y) ** 2 for _, x, y in centres]
        assert apart[r.label] == pytest.approx(min(apart))
        assert (r.centre_longitude, r.centre_latitude) == centres[r.label][1:]
    assert spark.read.parquet(str(tmp_path / "out" / "summary")).first().sse == pytest.approx(
        sse(np.array([(r.longitude, r.latitude) for r in rows]), [c[1:] for c in centres]))


def test_elbow_stops_at_the_first_small_gain(spark, folder, tmp_path):
    rows = clustering.elbow_search_report_clusters(
        spark, folder, ks=(2, 3, 4, 5, 6), threshold=0.3, out_dir=str(tmp_path / "out")).collect()
    gains = [(a.sse - b.sse) / a.sse for a, b in zip(rows, rows[1:])]
    assert rows[0].gain is None and [r.gain for r in rows[1:]] == pytest.approx(gains)
    assert [r.chosen for r in rows] == [False, *(g < 0.3 for g in gains)] and rows[-1].chosen
    assert len(models.load_centres(spark, str(tmp_path / "out" / "model"))) == rows[-1].k


def test_elbow_of_points_labels_all_of_them(spark, folder, tmp_path):
    rows = clustering.elbow_search_point_clusters_rms(spark, folder, 3, 9, 0.5, out_dir=str(tmp_path / "out")).collect()
    assert [r.k for r in rows] == [3, 4] and [r.chosen for r in rows] == [False, True]
    written = spark.read.option("header", True).csv(str(tmp_path / "out" / "points")).collect()
    points = np.array(clustering.located_points(spark, folder).select("longitude", "latitude").collect())
    assert len(written) == len(points) and {r.cluster for r in written} == set("0123")
    means = [np.mean([(float(r.longitude), float(r.latitude)) for r in written if r.cluster == c], axis=0) for c in "0123"]
    assert np.sqrt(sse(points, means) / len(points)) == pytest.approx(rows[1].rms, rel=1e-3)


def test_point_centres_and_cost_curve(spark, folder):
    centres = clustering.fit_point_centres(spark, folder, k=5).collect()
    assert [r.label for r in centres] == list(range(5))
    assert sum(r.n for r in centres) == clustering.located_points(spark, folder).count()
    points = np.array(reports.cleaned(spark, folder).select("longitude", "latitude").collect())
    curve = clustering.kmeans_cost_curve(spark, folder, ks=(1, 3, 8)).collect()
    assert curve[0].sse == pytest.approx(sse(points, [points.mean(axis=0)]))
    assert [r.k for r in curve] == [1, 3, 8] and curve[0].sse > curve[1].sse > curve[2].sse
    assert all((r.mse, r.rms) == pytest.approx((r.sse / len(points), (r.sse / len(points)) ** 0.5)) for r in curve)
