"""Nearest-centre assignment and k-means against unrolled DuckDB rounds,
hand-made tie cases, and the laws of the converged and fitted results."""

from __future__ import annotations

import numpy as np
import pytest
from loom.operators.summaries import summarise_points
from loom.sources.tables import POINTS, read_table
from tests.compare import duck


def _points(spark, rows):
    return spark.createDataFrame([(n, float(x), float(y)) for n, (x, y) in enumerate(rows)], POINTS)


def _check_fixed_point(spark, data_dir, rows):
    pts = duck(data_dir, "SELECT x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL")
    centres = [(r.cid, r.x, r.y) for r in rows]
    members = {c: [] for c, _, _ in centres}
    for x, y in pts:
        best = min(centres, key=lambda c: (((x - c[1]) ** 2 + (y - c[2]) ** 2) ** 0.5, c[0]))
        members[best[0]].append((x, y))
    assert sum(r.n_points for r in rows) == len(pts)
    for r in rows:
        assert r.n_points >= 1 and len(members[r.cid]) == r.n_points
        mx = sum(p[0] for p in members[r.cid]) / r.n_points
        my = sum(p[1] for p in members[r.cid]) / r.n_points
        assert abs(mx - r.x) <= 1e-6 * max(1.0, abs(mx)) and abs(my - r.y) <= 1e-6 * max(1.0, abs(my))


def _costs(points, summary, centres):
    """The centres' cost over all points and over the weighted summary."""
    best = lambda rows: ((rows[:, None, :2] - np.array(centres)[None]) ** 2).sum(axis=2).min(axis=1)
    return best(points).sum(), best(summary) @ summary[:, 2]


def test_summaries_of_many_equal_points(spark):
    points = spark.range(5000).selectExpr("id as point_id", "double(id % 3) as x", "1.0D as y")
    assert sorted(map(tuple, summarise_points(points, 10).collect())) == [(0, 1, 1667), (1, 1, 1667), (2, 1, 1666)]
    assert summarise_points(points.where("x > 9"), 10).count() == 0
