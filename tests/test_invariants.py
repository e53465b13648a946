"""Invariants that hold for any input, checked on the small and odd tables."""

from __future__ import annotations

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from voltlake.functions.privacy import MASK
from voltlake.operators.conform import conform_readings
from voltlake.operators.dedup import first_per_key
from voltlake.plans import experience, product, quality, standardized
from voltlake.plans.layers import Layers
from voltlake.schemas import INTERVAL_KEY, SUMMARY_KEY


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def test_fact_keeps_every_reading_and_masks_only_address(spark, root):
    ext = product.usage_fact_external(spark, root)
    internal = product.usage_fact_internal(spark, root)
    n = standardized.standardize_intervals(spark, root).count()
    assert ext.count() == internal.count() == n
    unmasked = [c for c in ext.columns if c not in ("street", "house_num", "house_supp", "zip")]
    assert ext.select(*unmasked).exceptAll(internal.select(*unmasked)).count() == 0
    for c in ("street", "house_num", "house_supp"):
        assert ext.where(F.col(c).isNotNull() & (F.col(c) != MASK)).count() == 0
    assert ext.where(F.col("zip").isNotNull() & ~F.col("zip").endswith("**")).count() == 0


def test_channel_totals_add_up_to_daily(spark, root):
    daily = experience.usage_summary_daily(spark, root)
    by_channel = experience.usage_summary_by_channel(spark, root).groupBy(*SUMMARY_KEY).agg(
        F.sum("total_usage").alias("t"), F.sum("interval_count").alias("n")
    )
    joined = daily.join(by_channel, list(SUMMARY_KEY), "full")
    assert joined.where(
        F.col("t").isNull() | (F.abs(F.col("t") - F.col("total_usage")) > 1e-6) | (F.col("n") != F.col("interval_count"))
    ).count() == 0


def test_corrected_summary_has_the_same_buckets(spark, root):
    daily = experience.usage_summary_daily(spark, root).select(*SUMMARY_KEY)
    corrected = experience.usage_summary_corrected(spark, root).select(*SUMMARY_KEY)
    assert daily.exceptAll(corrected).count() == 0 and corrected.exceptAll(daily).count() == 0
    assert standardized.last_write_wins_intervals(spark, root).count() == standardized.standardize_intervals(
        spark, root).count()


def test_dedup_does_not_depend_on_partitioning(spark, root):
    raw = Layers(spark, root).raw("utility1", "intervals")
    a = first_per_key(conform_readings(raw.repartition(3), "UTILITY1"), INTERVAL_KEY)
    b = first_per_key(conform_readings(raw.repartition(11), "UTILITY1"), INTERVAL_KEY)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert first_per_key(a, INTERVAL_KEY).exceptAll(a).count() == 0


def test_quarantine_and_ready_cover_every_reading_once(spark, root):
    from voltlake.session import warehouse

    quarantined = quality.orphan_quarantine(spark, root)
    stored = spark.read.parquet(warehouse(spark, root, "product", "intervals_by_disposition"))
    total = standardized.standardize_intervals(spark, root).count()
    assert stored.count() == total
    assert stored.where("disposition = 'ready'").count() + quarantined.count() == total
    assert quarantined.where("reason IS NULL").count() == 0


def test_snapshot_lists_every_section(spark, root):
    snap = quality.dq_snapshot(spark, root)
    sections = {r.section for r in snap.select("section").distinct().collect()}
    assert {"volume", "duplicates", "linkage", "completeness", "values", "timestamps", "summary"} <= sections
    assert snap.where("section = 'issues'").count() == quality.dq_issues(spark, root).count()


def test_approximate_checks_within_their_bounds(spark, root):
    exact = quality.dq_duplicate_rate(spark, root).first()
    approx = quality.dq_duplicate_rate_approx(spark, root).first()
    assert approx.raw_rows == exact.raw_rows
    assert abs(approx.distinct_keys - exact.distinct_keys) <= 0.02 * exact.distinct_keys
    profile = quality.dq_summary_profile(spark, root).first()
    est = quality.summary_distinct_service_points_approx(spark, root).first().service_points_est
    assert abs(est - profile.service_points) <= 0.05 * profile.service_points
    values = [r.value for r in standardized.standardize_intervals(spark, root).select("value").collect()
              if r.value is not None]
    values.sort()
    n = len(values)
    med = quality.dq_value_profile_approx(spark, root).first().median_value
    ranks = [i + 1 for i, v in enumerate(values) if v == med]
    assert any(abs(i - 0.5 * n) <= 0.01 * n for i in ranks)
    q = quality.dq_iqr_outliers_approx(spark, root).first()
    for p, v in ((0.25, q.q1), (0.75, q.q3)):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(i - p * n) <= 0.01 * n for i in ranks)


def test_published_column_types(spark, root):
    summary = experience.usage_summary_daily(spark, root)
    types = {f.name: f.dataType.simpleString() for f in summary.schema.fields}
    assert types == {
        "utility_id": "string", "service_point_id": "string", "bucket_start": "timestamp_ntz",
        "bucket_end": "timestamp_ntz", "total_usage": "double", "interval_count": "bigint",
        "peak_usage_value": "double", "peak_usage_ts": "timestamp_ntz", "pit_usage_value": "double",
        "pit_usage_ts": "timestamp_ntz",
    }
    zip3 = {f.name: f.dataType.simpleString() for f in experience.usage_by_zip3(spark, root).schema.fields}
    assert zip3["bucket_start"] == "timestamp_ntz"
    iv = {f.name: f.dataType.simpleString() for f in standardized.standardize_intervals(spark, root).schema.fields}
    assert iv["interval_start_ts"] == iv["interval_end_ts"] == "timestamp"
