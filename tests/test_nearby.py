from datetime import datetime, timedelta

import numpy as np
import pytest

from sightline.operators.nearby import count_nearby


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_neighbours_across_cells_and_blocks(spark, block_rows):
    random = np.random.default_rng(6)
    start = datetime(1999, 12, 30)
    # Steps of half the limits put many pairs exactly on a limit and on the borders of cells.
    rows = [(i, start + timedelta(hours=12 * int(t)), float(x), float(y)) for i, (t, x, y) in enumerate(
        zip(random.integers(0, 8, 250), random.integers(-4, 4, 250) / 4, random.integers(-3, 3, 250) / 4))]
    rows += [(250 + i, start, 0.1, 0.1) for i in range(40)]
    frame = spark.createDataFrame(rows, "id long, ts timestamp_ntz, longitude double, latitude double")
    got = {r.id: r.n_near for r in count_nearby(frame, block_rows=block_rows).collect()}
    for i, t, x, y in rows:
        assert got[i] == sum(abs(t - u) <= timedelta(hours=24) and (x - a) ** 2 + (y - b) ** 2 <= 0.25 for _, u, a, b in rows) - 1


def test_no_reports(spark):
    assert count_nearby(spark.createDataFrame([], "ts timestamp_ntz, longitude double, latitude double")).count() == 0
