"""Column functions on small rows built here, odd spellings included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from voltlake.functions import (
    MASK,
    bucket_bounds,
    mask_pii,
    meter_utility,
    missing_to_null,
    parse_compact_date,
    parse_decimal,
    parse_iso_instant,
    period_unit,
    pii_columns,
    service_point_utility,
)
from voltlake.functions.parsing import add_seconds


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_null_tokens_exact_match(spark):
    got = _one(spark, ["", "null", "NULL", "None", "N/A", "#N/A N/A", "-1.#QNAN", " null", "nul", "x", None],
               missing_to_null)
    assert got == [None] * 7 + [" null", "nul", "x", None]


def test_parse_decimal(spark):
    values = ["9e2", " 12 ", "1.5e-3", "-0", ".5", "5.", "+3", "inf", "-Infinity", "INF",
              "abc", "12,5", "0x1F", "-", "5d", "1f", "NaN", "1.2.3", "", None, "1e400"]
    got = _one(spark, values, parse_decimal)
    assert got[:7] == [900.0, 12.0, 0.0015, -0.0, 0.5, 5.0, 3.0]
    assert got[7] == math.inf and got[8] == -math.inf and got[9] == math.inf
    assert got[10:20] == [None] * 10
    assert got[20] == math.inf


def test_parse_decimal_rejects_infinite_durations(spark):
    got = _one(spark, ["inf", "900", "-900", "1e400"], lambda c: parse_decimal(c, allow_infinite=False))
    assert got == [None, 900.0, -900.0, None]


def test_parse_iso_instant_utc(spark):
    values = [
        "2025-01-30T06:00:00-05:00",
        "2025-01-30T11:00:00Z",
        "2025-01-30T11:00:00",
        "2025-01-30",
        "2025-01-30 06:00:00-05:00",
        "2025-01-30T06:00-05:00",
        "2025-01-30T06:00:00.250+0530",
        "2025-02-30T01:00:00-05:00",
        "2025-01-30T25:00:00-05:00",
        "2025-13-01T00:00:00-05:00",
        "01/15/2025 08:15",
        "bad-ts",
        "2025",
        "06:20:00",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_iso_instant("s"))).collect()]
    base = int(dt.datetime(2025, 1, 30, 11, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got[:3] == [base, base, base]
    assert got[3] == base - 11 * 3600 * 1_000_000
    assert got[4] == base and got[5] == base
    assert got[6] == base - 11 * 3_600_000_000 + 30 * 60_000_000 + 250_000
    assert got[7:] == [None] * 8


def test_parse_compact_date(spark):
    df = spark.createDataFrame([(v,) for v in ["20250123", "20250230", "20251399", "0", "2O250107",
                                               "2025-01-05", " 20250123", None]], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_compact_date("s"))).collect()]
    assert got[0] == int(dt.datetime(2025, 1, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got[1:] == [None] * 7


def test_add_seconds(spark):
    df = spark.createDataFrame(
        [(0, 900.0), (0, None), (None, 900.0), (0, -900.0), (0, 12.5)], "t long, d double"
    ).select(F.timestamp_seconds("t").alias("t"), "d")
    got = [r[0] for r in df.select(F.unix_micros(add_seconds("t", "d"))).collect()]
    assert got == [900_000_000, 0, None, -900_000_000, 12_500_000]


@pytest.mark.parametrize(
    "window,start,end",
    [
        ("D", "2025-01-31 00:00:00", "2025-01-31 23:59:59.999999"),
        ("h", "2025-01-31 01:00:00", "2025-01-31 01:59:59.999999"),
        ("W", "2025-01-27 00:00:00", "2025-02-02 23:59:59.999999"),
        ("M", "2025-01-01 00:00:00", "2025-01-31 23:59:59.999999"),
        ("Q", "2025-01-01 00:00:00", "2025-03-31 23:59:59.999999"),
        ("Y", "2025-01-01 00:00:00", "2025-12-31 23:59:59.999999"),
    ],
)
def test_calendar_buckets(spark, window, start, end):
    df = spark.createDataFrame([("2025-01-30T20:30:00-05:00",)], "s string")
    s, e = bucket_bounds(parse_iso_instant("s"), window)
    row = df.select(s.cast("string"), e.cast("string")).first()
    assert (row[0], row[1]) == (start, end)


def test_week_before_new_year(spark):
    df = spark.createDataFrame([("2025-01-01T10:00:00Z",)], "s string")
    s, _ = bucket_bounds(parse_iso_instant("s"), "W")
    assert df.select(s.cast("string")).first()[0] == "2024-12-30 00:00:00"


def test_unknown_period_rejected():
    with pytest.raises(ValueError):
        period_unit("fortnight")


def test_masking_levels(spark):
    # made-up addresses for the test
    df = spark.createDataFrame(
        [("1 Elm St", None, "Apt 2", "01234", "Albany"), (None, "5", None, "14850-1234", "Ithaca"),
         ("x", None, None, "12", "Troy"), (None, None, None, None, "Utica")],
        "street string, house_num string, house_supp string, zip string, city string",
    )
    ext = mask_pii(df, "external").collect()
    assert [tuple(r) for r in ext] == [
        (MASK, None, MASK, "012**", "Albany"),
        (None, MASK, None, "148**", "Ithaca"),
        (MASK, None, None, "12**", "Troy"),
        (None, None, None, None, "Utica"),
    ]
    assert mask_pii(df, "Internal").collect() == ext  # only exactly 'internal' unmasks
    assert mask_pii(df, " internal").collect() == ext
    assert mask_pii(df, "internal").collect() == df.collect()
    assert pii_columns() == ["street", "house_num", "house_supp", "zip"]


def test_masking_skips_absent_columns(spark):
    df = spark.createDataFrame([("a", "12345")], "city string, zip string")
    assert mask_pii(df).collect()[0] == ("a", "123**")


def test_utility_inference(spark):
    df = spark.createDataFrame(
        [("SP-1", None), ("sp-1", None), (" SP-1", None), ("700", None), (None, "MTR-9"), (None, "mtr-9"),
         ("SP-2", "90"), (None, "90")],
        "sp string, m string",
    )
    got = df.select(service_point_utility("sp"), meter_utility("sp", "m")).collect()
    assert [r[0] for r in got] == ["UTILITY1", "UTILITY2", "UTILITY2", "UTILITY2", "UTILITY2", "UTILITY2",
                                   "UTILITY1", "UTILITY2"]
    assert [r[1] for r in got] == ["UTILITY1", "UTILITY2", "UTILITY2", "UTILITY2", "UTILITY1", "UTILITY2",
                                   "UTILITY1", "UTILITY2"]


def test_bucket_bounds_are_naive_utc(spark):
    df = spark.createDataFrame([("2025-01-30T20:30:00-05:00",)], "s string")
    for window in ("h", "D", "W", "M", "Q", "Y"):
        s, e = bucket_bounds(parse_iso_instant("s"), window)
        types = [f.dataType.simpleString() for f in df.select(s, e).schema.fields]
        assert types == ["timestamp_ntz", "timestamp_ntz"]
