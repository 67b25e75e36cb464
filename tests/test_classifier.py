import math

import pytest
from pyspark.ml.functions import vector_to_array

from sightline.operators import classify, features
from sightline.plans import labelled
from sightline.plans.points import coerce_point_columns


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def fitted(spark, folder):
    return labelled.fit_cluster_classifier(spark, folder, tol=1e-4)


@pytest.fixture(scope="module")
def saved(fitted, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("classifier") / "model")
    fitted.pipeline().write().save(path)
    return path


@pytest.fixture(autouse=True)
def scoring_fits_nothing(request, monkeypatch):
    if "saved" in request.fixturenames:
        request.getfixturevalue("saved")
        monkeypatch.setattr(classify, "cross_validate", None)
        monkeypatch.setattr(features, "fit_features", None)


def test_points_are_scored_as_before_saving(spark, folder, fitted, saved):
    got = {r.point_id: r for r in labelled.score_points_with_saved_classifier(spark, folder, saved).collect()}
    points = [p for p in coerce_point_columns(spark, folder).collect()
              if None not in tuple(p) and not any(isinstance(v, float) and math.isnan(v) for v in p) and p.duration and p.latitude]
    points.sort(key=lambda p: (p.ts, p.point_id))
    gaps = [0.0, *((b.ts - a.ts).total_seconds() / 60 for a, b in zip(points, points[1:]))]
    rows = spark.createDataFrame([(p.point_id, p.shape, p.duration, g) for p, g in zip(points, gaps)],
                                 "point_id long, shape string, duration double, gap_minutes double")
    scored = classify.predict(fitted.network, fitted.features.transform(rows)).withColumn("f", vector_to_array("features")).collect()
    assert set(got) == {p.point_id for p in points} and len(points) > 20
    unknown = features.unknown_shape_index(fitted.features)
    for r in scored:
        known = r.f[0] < unknown
        assert tuple(got[r.point_id])[1:] == (r.f[0] if known else None, r.f[1], r.f[2], r.prediction if known else None)


def test_unseen_shapes_get_no_prediction(spark, saved):
    rows = spark.createDataFrame([(1, "no such shape", 5.0, 1.0), (2, "light", 5.0, 1.0)],
                                 "id int, shape string, duration double, gap_minutes double")
    got = {r.id: r for r in labelled.SavedClassifier.load(saved).predict(rows).collect()}
    assert got[1].shape_index is None and got[1].prediction is None and got[1].duration_scaled == got[2].duration_scaled
    assert got[2].prediction in range(10)


def test_feature_rows_and_reports_use_the_saved_model(spark, folder, saved):
    rows = labelled.score_feature_rows(spark, folder, model_path=saved).join(spark.read.parquet(f"{folder}/score_rows.parquet"), "request_id")
    for r in rows.collect():
        assert (r.prediction is None) == (r.col2 is None or r.col3 is None or math.isnan(r.col2) or math.isnan(r.col3))
    reports = labelled.predict_report_clusters(spark, folder, model_path=saved).collect()
    assert sorted(r.row_index for r in reports) == list(range(len(reports)))


def test_quality_adds_up(spark, folder, fitted, saved):
    got = {r.label: r for r in labelled.classifier_quality_by_cluster(spark, folder, model_path=saved).collect()}
    pairs = [(r.label, r.prediction) for r in classify.predict(fitted.network, fitted.holdout).collect()]
    assert set(got) == set(range(10)) | {a for a, _ in pairs}
    for label, r in got.items():
        n, predicted = sum(a == label for a, _ in pairs), sum(b == label for _, b in pairs)
        correct = sum(a == b == label for a, b in pairs)
        assert tuple(r)[1:] == (n, predicted, correct, correct / predicted if predicted else None, correct / n if n else None)


def test_training_writes_its_outputs(spark, folder, tmp_path):
    rows = labelled.train_cluster_classifier(spark, folder, tol=1e-6, out_dir=str(tmp_path / "out")).collect()
    split = {r.row_id: r.is_train for r in labelled.split_labeled_reports(spark, folder).collect()}
    assert rows and not any(split[r.row_id] for r in rows) and all(r.prediction in range(10) for r in rows)
    summary = spark.read.parquet(str(tmp_path / "out" / "summary")).first()
    assert summary.holdout_accuracy == pytest.approx(sum(r.label == r.prediction for r in rows) / len(rows))
    written = spark.read.option("header", True).csv(str(tmp_path / "out" / "predictions"))
    assert written.count() == len(rows) and written.columns == ["row_id", "label", "prediction"]
    assert labelled.SavedClassifier.load(str(tmp_path / "out" / "model")).features.stages


def test_hidden_size_with_the_best_folds_is_chosen(spark, folder):
    got = labelled.tune_classifier_hidden_size(spark, folder, hidden_sizes=(4, 8)).collect()
    assert [r.hidden_size for r in got] == [4, 8] and sum(r.chosen for r in got) == 1
    assert max(got, key=lambda r: (r.mean_accuracy, -r.hidden_size)).chosen
