"""Events, borrowed values and outlines against plain Python on small rows made up for the tests."""

import json
from datetime import datetime, timedelta

import numpy as np
import pytest

from sightline.operators.centres import assign
from sightline.operators.events import event_members
from sightline.operators import nearest
from sightline.operators.nearest import borrow_from_nearest
from sightline.operators.outlines import cluster_outlines, hull
from sightline.plans import centroids


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_events_are_chains_of_links(spark, block_rows):
    random = np.random.default_rng(8)
    start = datetime(1969, 12, 31, 20)
    # Steps of half the limits put many pairs exactly on a limit and on the borders of boxes.
    rows = [(1000 - i, start + timedelta(minutes=30 * int(t)), float(x), float(y)) for i, (t, x, y) in enumerate(
        zip(random.integers(0, 40, 300), random.integers(-8, 8, 300) / 8, random.integers(-8, 8, 300) / 8))]
    rows += [(i, start, 0.0, 0.0) for i in range(30)]
    frame = spark.createDataFrame(rows, "report_id long, ts timestamp_ntz, longitude double, latitude double")
    event = {r[0]: r[0] for r in rows}
    links = [(a[0], b[0]) for a in rows for b in rows if abs(a[1] - b[1]) <= timedelta(hours=1)
             and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= 0.0625]
    before = None
    while event != before:
        before = dict(event)
        for a, b in links:
            event[a] = event[b] = min(event[a], event[b])
    got = event_members(frame, block_rows=block_rows)
    assert got.columns == [*frame.columns, "event_id"]
    assert {r.report_id: r.event_id for r in got.collect()} == event
    assert 10 < len(set(event.values())) < 300
    assert event_members(frame.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_nearest_donor_near_and_far(spark, block_rows):
    random = np.random.default_rng(9)
    donors = [(f"s{i % 7}", float(x), float(y)) for i, (x, y) in enumerate(random.integers(-20, 20, (200, 2)) / 8)]
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(random.integers(-60, 60, (60, 2)) / 8)]
    rows += [(60, 170.0, -80.0), (61, 9e5, 3.0), (62, 9e5, 3.0)]
    wanted = spark.createDataFrame(rows, "id long, longitude double, latitude double")
    offered = spark.createDataFrame(donors, "state string, longitude double, latitude double")
    got = {r.id: (r.sq_distance, r.state) for r in borrow_from_nearest(wanted, offered, "state", block_rows).collect()}
    assert got == {i: min(((x - a) ** 2 + (y - b) ** 2, s) for s, a, b in donors) for i, x, y in rows}
    assert {(r.state, r.sq_distance) for r in borrow_from_nearest(wanted, offered.limit(0), "state").collect()} == {(None, None)}
    assert borrow_from_nearest(wanted.limit(0), offered, "state").count() == 0


def test_a_place_among_many_donors_meets_few(spark, monkeypatch):
    random = np.random.default_rng(4)
    donors = [(f"s{i % 7}", float(x), float(y)) for i, (x, y) in enumerate(random.random((8000, 2)) * 0.2)]
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(random.random((50, 2)) * 0.2)]
    meet, met = nearest.meet_in_cells, []

    def counted(*args):
        met.append(meet(*args).count())
        return meet(*args)

    monkeypatch.setattr(nearest, "meet_in_cells", counted)
    got = borrow_from_nearest(spark.createDataFrame(rows, "id long, longitude double, latitude double"),
                              spark.createDataFrame(donors, "state string, longitude double, latitude double"), "state")
    assert {r.id: r.state for r in got.collect()} == {i: min(((x - a) ** 2 + (y - b) ** 2, s) for s, a, b in donors)[1] for i, x, y in rows}
    assert sum(met) < len(rows) * len(donors) / 4


def cross(o, a, b):
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def test_hull_holds_all_points():
    random = np.random.default_rng(3)
    for size in (3, 4, 10, 200):
        points = random.integers(0, 12, (size, 2)).astype(float)
        corners = hull(points)
        assert {tuple(c) for c in corners} <= {tuple(p) for p in points}
        if len(corners) > 2:
            sides = list(zip(corners, np.roll(corners, -1, axis=0)))
            assert all(cross(a, b, p) >= 0 for a, b in sides for p in points)
            assert all(cross(a, b, c) > 0 for (a, b), c in zip(sides, np.roll(corners, -2, axis=0)))
    assert hull(np.array([[1.0, 1], [3, 3], [2, 2], [1, 1]])).tolist() == [[1, 1], [3, 3]]
    assert hull(np.array([[1.0, 5], [1, 2], [1, 3]])).tolist() == [[1, 2], [1, 5]]
    assert hull(np.array([[1.0, 5], [1, 5]])).tolist() == [[1, 5]]


def test_outlines_leave_far_points_out(spark):
    square = [(float(x), float(y)) for x in (-1, 0, 1) for y in (-1, 0, 1)]
    rows = square * 2 + [(2.0, 0.0), (50.0, 0.0)] + [(100.0, 7.0)] * 3
    points = spark.createDataFrame(rows, "longitude double, latitude double").repartition(5)
    got = {r.label: r for r in cluster_outlines(assign(points, [(0, 0.0, 0.0), (4, 100.0, 7.0)])).collect()}
    # 19 of 20 rows are inner ones: 0.95 * 20 is not rounded up any further.
    assert tuple(got[0])[1:] == (20, 19, 5.0, [[-1, -1], [1, -1], [2, 0], [1, 1], [-1, 1], [-1, -1]])
    assert tuple(got[4])[1:] == (3, 3, 0.0, [[100, 7], [100, 7]])


def test_cluster_map_and_its_geojson(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    got = centroids.publish_cluster_map(spark, folder, out_dir=str(tmp_path / "map")).collect()
    rows = centroids.assign_given_centroids(spark, folder).collect()
    assert {r.label for r in got} == {r.label for r in rows}
    for r in got:
        own = sorted((x.sq_distance, x.longitude, x.latitude) for x in rows if x.label == r.label)
        limit = own[-(-len(own) * 95 // 100) - 1][0]
        inner = [x[1:] for x in own if x[0] <= limit]
        assert (r.n, r.n_inner) == (len(own), len(inner))
        ring = [tuple(p) for p in r.outline]
        assert ring[0] == ring[-1] and set(ring) <= set(inner)
        assert all(cross(a, b, p) >= -1e-9 for a, b in zip(ring, ring[1:]) for p in inner)
        assert r.area == pytest.approx(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2, abs=1e-6)
    layer = json.loads((tmp_path / "map" / "clusters.geojson").read_text())
    assert len(layer["features"]) == 2 * len(got)
    assert {(f["properties"]["label"], f["properties"]["n"]) for f in layer["features"]} == {(r.label, r.n) for r in got}
