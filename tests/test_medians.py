from statistics import median

import numpy as np
import pytest

from sightline.operators.centres import silhouettes
from sightline.operators.medians import exact_medians
from sightline.plans import clustering
from sightline.sources import models


@pytest.mark.parametrize("partitions", [1, 13])
def test_medians_of_groups_in_many_ranges(spark, partitions):
    random = np.random.default_rng(4)
    rows = [("hot", float(v)) for v in random.integers(0, 500, 3001)] + [(None, 2.0), (None, 5.0), ("one", -1.5), ("one", None), ("none", None)]
    frame = spark.createDataFrame(rows, "k string, v double").repartition(partitions)
    got = {r.k: (r.n, r.median) for r in exact_medians(frame, ["k"], "v").collect()}
    own = [v for k, v in rows if k == "hot"]
    assert got == {"hot": (3001, median(own)), None: (2, 3.5), "one": (1, -1.5)}


def test_silhouette_of_few_points(spark):
    points = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (10.0, 0.0)], "longitude double, latitude double")
    sets = [(1, [(0, 0.0, 0.0), (1, 10.0, 0.0)]), (2, [(0, 0.0, 0.0)]), (3, [(0, 0.0, 0.0), (1, 99.0, 0.0)])]
    assert [tuple(r) for r in silhouettes(points, sets).collect()] == [
        (1, 2, 3, pytest.approx(2 / 3)), (2, 1, 3, None), (3, 1, 3, None)]
    assert [tuple(r) for r in silhouettes(points.limit(0), sets[:1]).collect()] == [(1, 0, 0, None)]


def test_refreshed_clusters_keep_their_numbers(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    got = clustering.refresh_saved_clusters(spark, folder, out_dir=str(tmp_path / "out")).collect()
    saved = {r.label: r.centroid for r in spark.read.parquet(f"{folder}/centroid_sets.parquet").filter("model_id = 1").collect()}
    points = np.array(clustering.cleaned(spark, folder).select("longitude", "latitude").collect())
    own = np.array([saved[i] for i in range(len(saved))])
    costs = []
    for _ in range(41):
        apart = ((points[:, None] - own) ** 2).sum(axis=2)
        label = apart.argmin(axis=1)
        costs.append(apart.min(axis=1).sum())
        before, own = own, np.array([points[label == i].mean(axis=0) if (label == i).any() else c for i, c in enumerate(own)])
    assert [r.label for r in got] == sorted(saved)
    for r in got:
        assert (r.longitude, r.latitude) == pytest.approx(tuple(before[r.label]), abs=1e-6)
        assert r.moved == pytest.approx(np.hypot(*(before[r.label] - saved[r.label])), abs=1e-6)
        assert r.n == (label == r.label).sum()
    summary = spark.read.parquet(str(tmp_path / "out" / "summary")).first()
    assert (summary.sse_before, summary.sse_after) == pytest.approx((costs[0], costs[-1]))
    assert models.load_centres(spark, str(tmp_path / "out" / "model")) == [(r.label, r.longitude, r.latitude) for r in got]
