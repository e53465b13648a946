"""Cases of usage patterns and deliveries that the landing tables do not hold."""

from __future__ import annotations

import datetime as dt

from voltlake.plans.delivery import drop_trend, interval_gaps, versions
from voltlake.plans.patterns import load_profile
from voltlake.schemas import SERVICE_POINT_COLUMNS

UTC = dt.timezone.utc


def test_load_profile_on_both_clock_change_days(spark):
    # 2025-03-09 has no hour 2 in New York, and 2025-11-02 has hour 1 twice
    rows = [("UTILITY1", "P", "kWh", dt.datetime(2025, 3, 9, h, tzinfo=UTC), 1.0) for h in (6, 7)]
    rows += [("UTILITY1", "P", "kWh", dt.datetime(2025, 11, 2, h, tzinfo=UTC), 2.0) for h in (5, 6, 7)]
    rows += [("UTILITY2", "P", "kWh", dt.datetime(2025, 11, 2, tzinfo=UTC), 4.0), ("UTILITY1", "P", "kWh", dt.datetime(2025, 11, 3, 4, tzinfo=UTC), float("inf"))]
    df = spark.createDataFrame(rows, "utility_id string, service_point_id string, channel string, interval_start_ts timestamp, value double")
    got = {(r.utility_id, r.local_hour): (r.weekend, r.days, r.mean_usage, r.max_value) for r in load_profile(df).collect()}
    assert got == {
        ("UTILITY1", 1): (True, 2, 2.5, 2.0),  # once in March, twice on one day in November
        ("UTILITY1", 3): (True, 1, 1.0, 1.0),
        ("UTILITY1", 2): (True, 1, 2.0, 2.0),
        ("UTILITY2", None): (True, 1, 4.0, 4.0),
    }


def test_a_change_back_is_a_new_version(spark):
    def record(month, city, line=1):
        row = dict.fromkeys(SERVICE_POINT_COLUMNS) | {"utility_id": "U", "service_point_id": "P", "city": city}
        return (*row.values(), f"landing/u/2025-{month:02d}/f.csv", line)

    rows = [record(1, "A"), record(2, "wrong"), record(2, "A", 2), record(3, "B"), record(5, "A"), record(6, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SERVICE_POINT_COLUMNS) + ", src_file string, src_line long")
    got = sorted((r.from_drop, r.to_drop, r.city) for r in versions(df).collect())
    assert got == [("2025-01", "2025-03", "A"), ("2025-03", "2025-05", "B"), ("2025-05", "2025-06", "A"), ("2025-06", None, None)]


def test_days_without_readings_are_filled_in(spark):
    def reading(day, hour, duration, utility="UTILITY1"):
        return utility, "M", "kWh", dt.datetime(2025, *day, hour, tzinfo=UTC), duration

    rows = [reading((1, 3), 0, 3600.0), reading((1, 3), 0, 3600.0), reading((1, 3), 1, 900.0), reading((1, 3), 2, 900.0),
            reading((1, 6), 5, float("inf")), reading((4, 2), 0, 0.5), reading((1, 1), 0, None, "UTILITY2")]
    df = spark.createDataFrame(rows, "utility_id string, meter_id string, channel string, interval_start_ts timestamp, duration_seconds double")
    got = sorted((r.utility_id, r.day.isoformat()[5:], r.interval_seconds, r.expected, r.received, r.missing) for r in interval_gaps(df).collect())
    assert got == [  # the two durations are equally frequent, so the smaller one counts
        ("UTILITY1", "01-03", 900.0, 96, 3, 93), ("UTILITY1", "01-04", 900.0, 96, 0, 96), ("UTILITY1", "01-05", 900.0, 96, 0, 96),
        ("UTILITY1", "01-06", 900.0, 96, 1, 95), ("UTILITY1", "04-02", 900.0, 96, 1, 95), ("UTILITY2", "01-01", None, None, 1, None)]


def test_a_drop_is_judged_by_the_last_one_that_came(spark):
    rows = [("U", "P", "2025-01", 1.0, 2), ("U", "P", "2025-01", 5.0, 1), ("U", None, "2025-01", None, 1),
            ("U", "P", "2025-03", 0.5, 3), ("U", "Q", "2025-03", 7.0, 1), ("V", "P", "2025-02", None, 2), ("V", "P", "2025-03", 1.0, 1)]
    readings = spark.createDataFrame(rows, "utility_id string, service_point_id string, drop string, value double, n long")
    known = spark.createDataFrame([("U", "P")], "utility_id string, service_point_id string")
    got = sorted(tuple(r) for r in drop_trend(readings, known).collect())
    assert got == [
        ("U", "2025-01", 4, 25.0, 25.0, 1.0, 5.0, None, None, None),
        ("U", "2025-03", 4, 0.0, 25.0, 0.5, 7.0, -25.0, 0.0, 4),
        ("V", "2025-02", 2, 100.0, 100.0, None, None, None, None, None),
        ("V", "2025-03", 1, 0.0, 100.0, 1.0, 1.0, -100.0, 0.0, None)]
