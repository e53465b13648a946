"""Experience layer: usage summaries per service point and calendar period.

The summary needs only reading columns, so it is computed from the conformed
readings directly; that is the same row set as the fact (one fact row per
reading) without paying for the fact's two lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.calendar import bucket_bounds
from voltlake.operators.rollup import usage_rollup
from voltlake.plans.layers import Layers
from voltlake.plans.product import usage_fact
from voltlake.plans.storage import overwrite
from voltlake.schemas import LINEAGE, SUMMARY_COLUMNS
from voltlake.session import warehouse


def usage_summary(
    layers: Layers, window: str = "D", last_write_wins: bool = False, by_channel: bool = False,
    by_meter: bool = False,
) -> DataFrame:
    columns = ("value", *LINEAGE)
    readings = layers.intervals(last=True, columns=columns) if last_write_wins else layers.readings(*columns)
    extra = (("meter_id",) if by_meter else ()) + (("channel",) if by_channel else ())
    return usage_rollup(readings, window, extra_keys=extra)


def usage_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily total, count, peak and pit per service point; stored."""
    layers = Layers(spark, root)
    path = warehouse(spark, root, "experience", "usage_summary_daily")
    return overwrite(usage_summary(layers, "D"), path).select(*SUMMARY_COLUMNS)


def usage_summary_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC clock hour."""
    return usage_summary(Layers(spark, root), "h")


def usage_summary_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per Monday-to-Sunday UTC week."""
    return usage_summary(Layers(spark, root), "W")


def usage_summary_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC calendar month."""
    return usage_summary(Layers(spark, root), "M")


def usage_summary_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC calendar quarter."""
    return usage_summary(Layers(spark, root), "Q")


def usage_summary_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC calendar year."""
    return usage_summary(Layers(spark, root), "Y")


def usage_summary_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Daily, with channel as a grouping column so units are not added together."""
    return usage_summary(Layers(spark, root), "D", by_channel=True)


def usage_summary_by_meter(spark: SparkSession, root: str) -> DataFrame:
    """Daily usage per service point and meter, to single out one meter of a service point."""
    return usage_summary(Layers(spark, root), "D", by_meter=True)


def usage_summary_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Daily, over readings where the last record in file order per key wins."""
    return usage_summary(Layers(spark, root), "D", last_write_wins=True)


def usage_by_zip3(spark: SparkSession, root: str) -> DataFrame:
    """Daily usage per utility and masked three-digit ZIP area, from the masked fact."""
    layers = Layers(spark, root)
    fact = usage_fact(layers, "external", layers.readings("value"))
    day, _ = bucket_bounds("interval_start_ts", "D")
    return (
        fact.groupBy("utility_id", F.col("zip").alias("zip3"), day.alias("bucket_start"))
        .agg(
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_usage"),
            F.count("value").alias("interval_count"),
            F.count_distinct("service_point_id").alias("service_points"),
            F.count("interval_start_ts").alias("_starts"),
        )
        .where(F.col("_starts") > 0)
        .drop("_starts")
    )


def experience_build(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild from the six feeds to the stored daily experience table.

    Builds the conformed layers, stores the masked fact, rolls the stored fact up per
    UTC day and replaces the stored table, partitioned by utility and bucket
    day, so a rerun never leaves rows of an earlier run behind.
    """
    layers = Layers(spark, root)
    fact = usage_fact(layers, "external")
    fact = overwrite(fact, warehouse(spark, root, "experience", "usage_fact"))
    summary = usage_rollup(fact, "D").withColumn("bucket_day", F.to_date("bucket_start")) \
        .hint("rebalance", "utility_id", "bucket_day")
    path = warehouse(spark, root, "experience", "usage_summary_daily_by_day")
    stored = overwrite(summary, path, partition_by=("utility_id", "bucket_day"))
    return stored.select(*SUMMARY_COLUMNS)
