import math
import random

import pytest

from sightline.operators import kmeans
from sightline.session import materialise


@pytest.mark.parametrize(
    "costs, chosen",
    [
        ([100, 50, 49.8, 10], 4),  # stops at k = 4; k = 5 is never reached
        ([100, 110, 109.5], 4),  # a rise becomes prev
        ([100, 99], None),  # a gain of exactly 1% does not stop
        ([100, 100, 0, 0], None),  # level costs and zeros never divide by zero
        ([100], None),  # the first k never stops
        ([100, 98.5], None),
    ],
)
def test_stop_rule(costs, chosen):
    out = list(kmeans.stop_rule(zip(range(2, 2 + len(costs)), costs), 0.01))
    stops = [k for k, _, _, stop in out if stop]
    assert stops == ([] if chosen is None else [chosen])
    if chosen is not None:
        assert out[-1][0] == chosen
    assert out[0][2] is None


def planted(seed=7, per=60):
    rng = random.Random(seed)
    sites = [(-120 + 12 * gx, 30 + 14 * gy) for gx in range(5) for gy in range(2)]
    rows = []
    for sx, sy in sites:
        for _ in range(per):
            rows.append((sx + rng.uniform(-1, 1), sy + rng.uniform(-1, 1)))
    return sites, rows


def test_fit_recovers_planted_sites(spark):
    sites, rows = planted()
    df = materialise(spark.createDataFrame(rows, "longitude double, latitude double"), "planted")
    pts = kmeans.prepare_points(df)
    fitted = kmeans.fit(pts, 10)
    pts.unpersist()
    assert len(fitted.centres) == 10
    assert [c[0] for c in fitted.centres] == list(range(10))
    assert sorted((c[1], c[2]) for c in fitted.centres) == [(c[1], c[2]) for c in fitted.centres]
    per = len(rows) // len(sites)
    site_means = [
        (sum(x for x, _ in rows[i:i + per]) / per, sum(y for _, y in rows[i:i + per]) / per)
        for i in range(0, len(rows), per)
    ]
    for mx, my in site_means:
        assert min(abs(cx - mx) + abs(cy - my) for _, cx, cy in fitted.centres) < 1e-9
    assert sum(fitted.sizes.values()) == len(rows)
    exact = sum(
        min((x - cx) ** 2 + (y - cy) ** 2 for _, cx, cy in fitted.centres) for x, y in rows
    )
    assert fitted.sse == pytest.approx(exact)


def test_centres_are_means_of_their_rows(spark):
    _, rows = planted(3, 40)
    df = materialise(spark.createDataFrame(rows, "longitude double, latitude double"), "planted")
    pts = kmeans.prepare_points(df)
    fitted = kmeans.fit(pts, 7)
    labelled = kmeans.label_points(df, fitted).groupBy("label").agg({"longitude": "avg", "latitude": "avg"})
    pts.unpersist()
    means = {r.label: (r["avg(longitude)"], r["avg(latitude)"]) for r in labelled.collect()}
    for lab, cx, cy in fitted.centres:
        mx, my = means[lab]
        assert math.isclose(cx, mx, rel_tol=0.01) and math.isclose(cy, my, rel_tol=0.01)


def test_fewer_distinct_points_than_k(spark):
    df = materialise(
        spark.createDataFrame([(1.0, 2.0)] * 5 + [(3.0, 4.0)] * 5, "longitude double, latitude double"), "two"
    )
    pts = kmeans.prepare_points(df)
    fitted = kmeans.fit(pts, 4)
    pts.unpersist()
    assert len(fitted.centres) == 2
    assert fitted.sse == pytest.approx(0.0)


def test_rare_distinct_points_get_their_centres(spark):
    # Ten places hold one point each beside a place with all others.
    rows = spark.range(300_000).selectExpr(
        "double(if(id < 10, id + 1, 0)) AS longitude", "double(if(id < 10, 5 * id, 0)) AS latitude")
    points = kmeans.prepare_points(materialise(rows, "rare"))
    assert len(kmeans.summarise(points)) <= kmeans.SLICES ** 2
    assert kmeans.summarise(points)["n"].sum() == 300_000
    eleven, ten = kmeans.fit(points, 11), kmeans.fit(points, 10)
    points.unpersist()
    assert (len(eleven.centres), eleven.sse) == (11, 0.0)
    # The best ten centres join the two places (0, 0), with nearly all points, and (1, 0).
    assert len(ten.sizes) == 10
    assert ten.sse == pytest.approx(1.0, rel=0.02)


def test_passes_stay_within_their_limit(spark):
    _, rows = planted(5, 50)
    points = kmeans.prepare_points(materialise(spark.createDataFrame(rows, "longitude double, latitude double"), "few"))
    fits = kmeans.fit_many(points, [3, 7, 13], max_iter=6)
    points.unpersist()
    assert all(f.iterations <= 6 and len(f.sizes) == k for k, f in fits.items())


def test_no_points(spark):
    none = materialise(spark.createDataFrame([], "longitude double, latitude double"), "none")
    fitted = kmeans.fit(kmeans.prepare_points(none), 3)
    assert (fitted.centres, fitted.n) == ([], 0)
    assert kmeans.label_points(none, fitted).collect() == []
    assert dict(kmeans.label_points(none, fitted).dtypes)["centre_latitude"] == "double"
