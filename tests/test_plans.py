"""Physical plans stay JVM-side and filter early; published tables change together."""

from __future__ import annotations

import pytest
from compare import data_dir

from voltlake.operators.dedup import pick_per_key
from voltlake.plans import delivery, experience, patterns, quality
from voltlake.plans.layers import U2_READING_KEY, Layers
from voltlake.plans.product import usage_fact
from voltlake.schemas import INTERVAL_KEY
from voltlake.session import use_utc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("which", ["summary", "fact", "intervals"])
def test_no_python_evaluation(spark, which):
    layers = Layers(spark, data_dir("sf0.001"))
    df = {
        "summary": lambda: experience.usage_summary(layers, "D"),
        "fact": lambda: usage_fact(layers, "external"),
        "intervals": lambda: layers.first_intervals,
    }[which]()
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "FileScan parquet" in plan


def test_published_tables_change_together(spark, fresh_warehouse):
    root = data_dir("sf0.001")
    assert quality.published_table(spark, root, "usage_fact") is None
    layers = Layers(spark, root)
    quality.publish(layers)
    fact = quality.published_table(spark, root, "usage_fact")
    assert fact.count() == layers.first_intervals.count()
    assert fact.where("street <> '***MASKED***'").count() == 0
    layers.first_intervals = layers.first_intervals.limit(0)
    quality.publish(layers)
    assert quality.published_table(spark, root, "usage_fact").count() == 0
    assert quality.published_table(spark, root, "usage_summary_daily").count() == 0


def test_zip_areas_leave_out_unread_reading_columns(spark):
    assert "exported_at" not in _plan(experience.usage_by_zip3(spark, data_dir("sf0.001")))


def test_readings_are_sorted_by_their_most_telling_key(spark):
    layers = Layers(spark, data_dir("sf0.001"))
    assert "Sort [interval_start_ts" in _plan(pick_per_key(layers.reading_records("UTILITY1"), INTERVAL_KEY))
    assert "Sort [meter_id" in _plan(pick_per_key(layers.reading_records("UTILITY2"), U2_READING_KEY))


def test_lookups_of_readings_do_not_sort_them(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        fact = usage_fact(Layers(spark, data_dir("sf0.001")), "external")
        fact.collect()
        final = _plan(fact).split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in final and "SortMergeJoin" not in final


def test_gap_report_parses_the_readings_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the first plan shows what is reused
    try:
        plan = _plan(delivery.dq_interval_gaps(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan parquet") == 2  # one of each utility


def test_load_profile_parses_starts_outside_filters(spark):
    plan = _plan(patterns.usage_load_profile(spark, data_dir("sf0.001")))
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not [line for line in filters if "timestamp#" in line]


def test_tasks_read_few_files_of_readings(spark, tmp_path):
    spark.range(0, 16, 1, 16).write.parquet(f"{tmp_path}/t")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as if the table were large for the cluster
    try:
        use_utc(spark)
        assert spark.read.parquet(f"{tmp_path}/t").rdd.getNumPartitions() >= 4
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_shuffles_start_with_many_partitions(spark):
    use_utc(spark)
    # the session itself asks for 8
    exchange = [line for line in _plan(spark.range(10).selectExpr("id % 3 AS k").groupBy("k").count()).splitlines() if "Exchange" in line]
    assert exchange and all(", 200)" in line for line in exchange)


@pytest.mark.parametrize("check", [quality.orphan_meter_count, quality.foreign_key_violations, quality.missing_service_points])
def test_unknown_keys_are_looked_up_after_the_readings_are_counted(spark, check):
    assert "LeftAnti" not in _plan(check(Layers(spark, data_dir("sf0.001"))))
