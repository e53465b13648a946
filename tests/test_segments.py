"""Segments by weekday: shapes, and a grouping no worse than by highest hour."""

from __future__ import annotations

import numpy as np
from compare import data_dir

from voltlake.plans.segments import HOURS, segment_shapes, usage_segments, weekday_shapes


def _check(rows):
    shapes, segment = np.array([r.shape for r in rows]), np.array([r.segment for r in rows])
    assert set(segment) <= set(range(8))

    def cost(groups):
        return sum(((shapes[groups == g] - shapes[groups == g].mean(0)) ** 2).sum() for g in set(groups))

    used = sorted(set(segment))
    centres = np.array([shapes[segment == g].mean(0) for g in used])
    gaps = np.linalg.norm(shapes[:, None] - centres, axis=2)
    own = gaps[np.arange(len(rows)), np.searchsorted(used, segment)]
    assert np.allclose(own, [r.distance for r in rows], atol=1e-6)
    assert (own > gaps.min(1) + 1e-9).mean() <= 0.01
    assert cost(segment) <= cost(shapes.argmax(1) // 3) + 1e-9
    return used


def test_segments_of_stored_readings(spark):
    rows = usage_segments(spark, data_dir("sf0.001")).collect()
    assert rows and np.allclose([np.abs(r.shape).sum() for r in rows], 1)
    _check(rows)


def test_all_segments_are_used_when_every_shape_peaks_at_noon(spark):
    rng = np.random.default_rng(1)
    shapes = rng.random((300, HOURS))
    shapes[:, 12] = 2
    shapes /= shapes.sum(1, keepdims=True)
    df = spark.createDataFrame([(str(k), s.tolist()) for k, s in enumerate(shapes)], "service_point_id string, shape array<double>")
    assert len(_check(segment_shapes(df).collect())) == 8


def test_few_or_no_shapes(spark):
    df = spark.createDataFrame([("a", [1 / HOURS] * HOURS)] * 2, "service_point_id string, shape array<double>")
    assert {r.distance for r in segment_shapes(df).collect()} == {0.0}
    assert segment_shapes(df.limit(0)).count() == 0


def test_only_whole_days_with_usage_have_a_shape(spark):
    rows = [("whole", None, False, h, float(-h)) for h in range(24)] + [("gap", "kWh", False, h, 1.0) for h in range(23)]
    rows += [("zero", "kWh", False, h, 0.0) for h in range(24)] + [("gap", "kWh", True, 23, 1.0)]
    df = spark.createDataFrame(rows, "service_point_id string, channel string, weekend boolean, local_hour int, mean_usage double")
    (row,) = weekday_shapes(df).collect()
    assert (row.service_point_id, row.shape[0], round(row.shape[23], 9)) == ("whole", 0.0, round(-23 / 276, 9))
