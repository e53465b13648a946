"""Forecasts: no look ahead, sensible fallbacks, and errors against the channel median."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest

from voltlake.plans.forecast import FIRST_FORECAST_DAY, forecast, train

START = dt.datetime(2025, 1, 1)


def _days(noise: float, points: int = 60, days: int = 80):
    """Made-up usage: every service point has a level of its own, and each day differs from it by ``noise``."""
    rng = random.Random(7)
    rows = []
    for point in range(points):
        level = rng.lognormvariate(2, 1)
        for day in range(days):
            if rng.random() < 0.8:
                usage = level * rng.lognormvariate(0, noise)
                rows.append(("U", f"P{point}", "kWh" if point % 2 else None, START + dt.timedelta(days=day), usage))
    rows.append(("U", "P1", "kWh", START + dt.timedelta(days=3), 1e9))
    # a service point whose history begins in the last days of training
    rows += [("U", "late", "kWh", START + dt.timedelta(days=day), 5.0) for day in range(55, 62)]
    return rows


SCHEMA = "utility_id string, service_point_id string, channel string, bucket_start timestamp_ntz, total_usage double"


def _forecasts(spark, rows):
    days = spark.createDataFrame(rows, SCHEMA)
    got = forecast(train(days), days.where(f"bucket_start >= timestamp_ntz'{FIRST_FORECAST_DAY}'")).collect()
    return {tuple(r)[:4]: (r.total_usage, r.forecast_usage) for r in got}


def _errors(rows, forecasts):
    channels = {}
    for u, _, c, day, usage in rows:
        if day < FIRST_FORECAST_DAY:
            channels.setdefault((u, c), []).append(usage)
    usual = {k: median(v) for k, v in channels.items()}
    pairs = [(abs(f - a), abs(usual[k[0], k[2]] - a)) for k, (a, f) in forecasts.items()]
    return [median(side) for side in zip(*pairs)]


@pytest.mark.parametrize("noise, gain", [(0.2, 4.0), (3.0, 0.9)])
def test_history_counts_as_far_as_it_helps(spark, noise, gain):
    rows = _days(noise)
    forecasts = _forecasts(spark, rows)
    assert len(forecasts) == sum(r[3] >= FIRST_FORECAST_DAY for r in rows)
    own, common = _errors(rows, forecasts)
    assert own * gain <= common


def test_later_usage_changes_no_forecast(spark):
    rows = _days(0.5, points=12)
    changed = [(*r[:4], r[4] if r[3] < FIRST_FORECAST_DAY else -5e6) for r in rows]
    before, after = _forecasts(spark, rows), _forecasts(spark, changed)
    assert {k: f for k, (_, f) in before.items()} == {k: f for k, (_, f) in after.items()}


def test_new_service_points_and_channels_get_a_forecast(spark):
    day = FIRST_FORECAST_DAY + dt.timedelta(days=2)
    old = [("U", "P", "kWh", START + dt.timedelta(days=k), float(k)) for k in range(5)]
    got = _forecasts(spark, [*old, ("U", "new", "kWh", day, 9.0), ("V", "P", None, day, 9.0)])
    assert got["U", "new", "kWh", day][1] == 2.0 and got["V", "P", None, day][1] == 2.0
    assert _forecasts(spark, [("U", "P", "kWh", day, 9.0)])["U", "P", "kWh", day][1] == 0.0
