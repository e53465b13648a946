"""A hand-written 22-record fixture landed from CSV files, with expected results.

The rows are made up for the test.  Each one exercises a rule: a repeated
instant in another spelling (first record wins), a peak tie decided by file
order, a negative pit, a reading that falls on the next UTC day, an all-null
bucket, an unparseable start, a conflicting utility 2 duplicate, a second
channel, an orphan premise, and an orphan meter with a pre-2020 date.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from voltlake.functions.privacy import MASK
from voltlake.plans import experience, product, quality, standardized
from voltlake.sources.landing import read_csv_drops

FEEDS = {
    ("utility1", "service_points"): (
        "SERVICE_POINT_ID,SERVICE_POINT_NUMBER,SERVICE_POINT_STREET, SERVICE_POINT_CITY ,"
        "SERVICE_POINT_ZIP,SERVICE_POINT_STATE\n"
        "SP-1,11,1 Elm St,Albany,01234,NY\n"
        "SP-1,11,9 Oak St,Troy,12180,NY\n"
        "SP-2,12,null,Utica,,NY\n"
    ),
    ("utility1", "meters"): "meter_id,meter_type\nMTR-1,AMI\nMTR-1,AMR\nMTR-2,AMI\n",
    ("utility1", "intervals"): (
        "﻿service_delivery_point_id,meter_id,channel,duration,value,quality,timestamp\n"
        "SP-1,MTR-1,KWH,900,2.0,VAL,2025-01-30T06:00:00-05:00\n"
        "SP-1,MTR-1,KWH,900,9.0,VAL,2025-01-30T11:00:00+00:00\n"
        "SP-1,MTR-1,KVARH,900,2.0,NV,2025-01-30T05:00:00-05:00\n"
        "SP-1,MTR-1,KWH,900,-1.0,NV,2025-01-30T07:00:00-05:00\n"
        "SP-1,MTR-1,KWH,x,4.0,VAL,2025-01-30T20:00:00-05:00\n"
        "SP-2,MTR-2,KWH,900,abc,NV,2025-01-30T06:00:00-05:00\n"
        "SP-2,MTR-2,KWH,900,1.0,NV,junk\n"
    ),
    ("utility2", "service_points"): (
        "premise_id,premise_house_num,premise_street,premise_house_supp,premise_city,premise_zip,premise_region\n"
        "700,5,Pine Rd,Apt 2,Ithaca,14850-1234,NY\n"
    ),
    ("utility2", "meters"): "meter_id,meter_number,meter_type,premise_id\n90,A90,AMI,700\n90,A90,AMI,701\n91,A91,AMI,799\n",
    ("utility2", "intervals"): (
        "meter_id,timestamp,duration,value,quality,channel\n"
        "90,20250123,86400,10,VAL,KWH\n"
        "90,20250123,86400,99,VAL,KWH\n"
        "90,20250123,86400,0,VAL,KVARH\n"
        "91,20250124,86400,500,VAL,KWH\n"
        "92,20191231,86400,7,VAL,KWH\n"
    ),
}


@pytest.fixture(scope="module")
def golden_root(spark):
    drops = tempfile.mkdtemp(prefix="voltlake-golden-csv-")
    root = tempfile.mkdtemp(prefix="voltlake-golden-landing-")
    for (utility, feed), text in FEEDS.items():
        folder = os.path.join(drops, utility, "2025-01")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{utility}_{feed}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
        landed = read_csv_drops(spark, os.path.join(folder, f"{utility}_{feed}.csv"), utility, feed)
        landed.write.parquet(os.path.join(root, f"{utility}_{feed}.parquet"))
    return root


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_csv_landing_keeps_text_and_lines(spark, golden_root):
    sp = spark.read.parquet(os.path.join(golden_root, "utility1_service_points.parquet"))
    assert "service_point_city" in sp.columns
    rows = sp.orderBy("src_line").collect()
    assert [r["src_line"] for r in rows] == [1, 2, 3]
    assert rows[0]["service_point_zip"] == "01234"
    iv = spark.read.parquet(os.path.join(golden_root, "utility1_intervals.parquet"))
    assert iv.columns[0] == "service_delivery_point_id"
    assert sorted(r["src_line"] for r in iv.collect()) == list(range(1, 8))


def test_golden_daily_summary(spark, golden_root):
    got = {
        (r.utility_id, r.service_point_id, r.bucket_start.date().isoformat()): (
            r.total_usage, r.interval_count, r.peak_usage_value, r.peak_usage_ts, r.pit_usage_value, r.pit_usage_ts
        )
        for r in experience.usage_summary_daily(spark, golden_root).collect()
    }
    assert got == {
        ("UTILITY1", "SP-1", "2025-01-30"): (3.0, 3, 2.0, _ts("2025-01-30 11:00"), -1.0, _ts("2025-01-30 12:00")),
        ("UTILITY1", "SP-1", "2025-01-31"): (4.0, 1, 4.0, _ts("2025-01-31 01:00"), 4.0, _ts("2025-01-31 01:00")),
        ("UTILITY1", "SP-2", "2025-01-30"): (0.0, 0, None, None, None, None),
        ("UTILITY2", "700", "2025-01-23"): (10.0, 2, 10.0, _ts("2025-01-23 00:00"), 0.0, _ts("2025-01-23 00:00")),
        ("UTILITY2", "799", "2025-01-24"): (500.0, 1, 500.0, _ts("2025-01-24 00:00"), 500.0, _ts("2025-01-24 00:00")),
        ("UTILITY2", "UNKNOWN_SERVICE_POINT", "2019-12-31"): (
            7.0, 1, 7.0, _ts("2019-12-31 00:00"), 7.0, _ts("2019-12-31 00:00")),
    }


def test_golden_external_masking(spark, golden_root):
    rows = {r.service_point_id: r for r in product.service_points_external(spark, golden_root).collect()}
    assert (rows["SP-1"].city, rows["SP-1"].zip, rows["SP-1"].street, rows["SP-1"].house_num) == (
        "Albany", "012**", MASK, None)
    assert (rows["SP-2"].city, rows["SP-2"].zip, rows["SP-2"].street) == ("Utica", None, None)
    assert (rows["700"].city, rows["700"].zip, rows["700"].street, rows["700"].house_num,
            rows["700"].house_supp) == ("Ithaca", "148**", MASK, MASK, MASK)


def test_golden_layer_volumes(spark, golden_root):
    counts = {r.layer: (r.utility1, r.utility2) for r in quality.dq_layer_counts(spark, golden_root).collect()}
    assert counts == {
        "service_points": (2, 1), "meters": (2, 2), "intervals": (6, 4), "usage_fact": (6, 4),
        "usage_summary": (3, 3),
    }
    feeds = {(r.utility, r.feed): r.records for r in quality.dq_feed_counts(spark, golden_root).collect()}
    assert feeds == {
        ("utility1", "service_points"): 3, ("utility1", "meters"): 3, ("utility1", "intervals"): 7,
        ("utility2", "service_points"): 1, ("utility2", "meters"): 3, ("utility2", "intervals"): 5,
    }


def test_golden_quality_metrics(spark, golden_root):
    assert quality.dq_duplicate_rate(spark, golden_root).first().duplicates == 1
    assert quality.dq_orphan_meters(spark, golden_root).first().orphan_meter_ids == 1
    orphans = quality.dq_orphan_service_points(spark, golden_root).first()
    assert (orphans.orphan_ids, orphans.orphan_rows) == (1, 2)
    nulls = {r.table_name: r.null_service_point_rows for r in quality.dq_null_keys(spark, golden_root).collect()}
    assert nulls["intervals"] == 1
    v = quality.dq_value_profile(spark, golden_root).first()
    assert (v.min_value, v.max_value, v.median_value, v.zeros, v.negatives) == (-1.0, 500.0, 2.0, 1, 1)
    assert v.mean_value == pytest.approx(525 / 9)
    iqr = quality.dq_iqr_outliers(spark, golden_root).first()
    assert (iqr.q1, iqr.q3, iqr.outliers) == (1.0, 7.0, 1)
    t = quality.dq_timestamp_profile(spark, golden_root).first()
    assert (t.null_starts, t.pre_2020) == (1, 1)
    s = quality.dq_summary_profile(spark, golden_root).first()
    assert (s.summary_rows, s.service_points, s.is_empty) == (6, 5, False)
    issues = {r.rule for r in quality.dq_issues(spark, golden_root).collect()}
    assert issues == {"orphan_service_points", "negative_values"}


def test_golden_fact_preserves_rows(spark, golden_root):
    fact = product.usage_fact_external(spark, golden_root)
    internal = product.usage_fact_internal(spark, golden_root)
    assert fact.count() == internal.count() == standardized.standardize_intervals(spark, golden_root).count() == 10
    assert len(fact.columns) == 30
    assert fact.where("street = '1 Elm St' OR zip = '01234'").count() == 0
    assert internal.where("street = '1 Elm St' AND zip = '01234'").count() == 4
