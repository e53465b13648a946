"""Usage patterns of service points: unusual days, low users and load profiles.

A series is the daily usage of one service point and channel, so units are
never mixed; a missing channel is a channel of its own.  A series has at most one
row per calendar day, so its days fit into one aggregation buffer whatever
the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.privacy import mask_pii
from voltlake.operators.joins import left_lookup
from voltlake.operators.ranking import ranked
from voltlake.plans.experience import usage_summary
from voltlake.plans.layers import Layers
from voltlake.schemas import UNKNOWN_SERVICE_POINT, UTILITY1
from voltlake.session import use_utc

SERIES = ("utility_id", "service_point_id", "channel")
TOLERANCE = 1e-6  # totals are rounded to this
LOCAL_ZONE = "America/New_York"


def is_finite(value: Column) -> Column:
    """Whether a number is neither missing, NaN nor infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def daily_usage(layers: Layers) -> DataFrame:
    """Days of every series that have a finite total over at least one value."""
    return usage_summary(layers, "D", by_channel=True).where((F.col("interval_count") > 0) & is_finite(F.col("total_usage")))


def known_daily_usage(layers: Layers) -> DataFrame:
    """Daily usage of readings that name a service point, with totals rounded to six places."""
    return daily_usage(layers).where(F.col("service_point_id") != UNKNOWN_SERVICE_POINT) \
        .withColumn("total_usage", F.round("total_usage", 6))


def unusual_days(daily: DataFrame) -> DataFrame:
    """Days whose total lies more than 1.5 interquartile ranges beyond the quartiles of their own series.

    The exact quartiles and the days of a series come from the same aggregation, so
    nothing is joined back.
    """
    quartiles = F.percentile("total_usage", F.array(F.lit(0.25), F.lit(0.75)))
    series = daily.groupBy(*SERIES).agg(
        quartiles.alias("q"), F.count("*").alias("days"), F.collect_list(F.struct("bucket_start", "total_usage")).alias("day"))
    q1, q3, total = F.col("q")[0], F.col("q")[1], F.col("total_usage")
    low, high = q1 - 1.5 * (q3 - q1) - TOLERANCE, q3 + 1.5 * (q3 - q1) + TOLERANCE
    return series.select(*SERIES, "q", "days", F.inline("day")) \
        .withColumn("direction", F.when(total > high, "high").when(total < low, "low")).where("direction is not null") \
        .select(*SERIES, "bucket_start", "total_usage", q1.alias("q1"), q3.alias("q3"), "days", "direction")


def usage_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a service point used far more or less than it usually does."""
    return unusual_days(known_daily_usage(Layers(spark, root)))


def rank_by_typical_usage(daily: DataFrame) -> DataFrame:
    """Every series with its median daily total, ranked within its utility and channel, lowest first."""
    typical = daily.groupBy(*SERIES).agg(
        F.count("*").alias("days"), F.round(F.median("total_usage"), 6).alias("typical_usage"),
        F.min("pit_usage_value").alias("lowest_reading"))
    return ranked(typical, ["utility_id", "channel"], "typical_usage", ["service_point_id"]) \
        .withColumnRenamed("rank", "usage_rank").drop("place")


def low_usage_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Locations by typical daily usage, lowest first, with masked addresses.

    Faulty meters and sites for local generation lie at the low end; net
    exporters, with negative usage, come first.
    """
    layers = Layers(spark, root)
    places = mask_pii(layers.service_points, "external").where("service_point_id is not null") \
        .select("utility_id", "service_point_id", "city", "state", "zip")
    return left_lookup(rank_by_typical_usage(known_daily_usage(layers)), places, ["utility_id", "service_point_id"])


def load_profile(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Mean usage and highest value by hour of the local day, weekends apart.

    Utility 1 starts are instants and are shown in ``zone``, daylight saving
    included.  Utility 2 sends local dates without an hour.  The mean is per distinct
    local date, so that 5-minute and 15-minute readings compare; the hour that
    is repeated when clocks go back adds to its day once.

    Readings without a start are dropped after the first aggregation, as a filter before it
    would move down to the records and parse each of them once more.
    """
    start = F.col("interval_start_ts")
    timed = F.col("utility_id") == UTILITY1
    local = F.when(timed, F.from_utc_timestamp(start, zone)).otherwise(start)
    per_day = readings.where(F.col("service_point_id").isNotNull() & is_finite(F.col("value"))) \
        .withColumn("local", local) \
        .groupBy(*SERIES, F.to_date("local").alias("date"), F.when(timed, F.hour("local")).alias("local_hour")) \
        .agg(F.sum("value").alias("usage"), F.max("value").alias("max_value"), F.count(start).alias("starts")).where("starts > 0")
    return per_day.groupBy(*SERIES, (F.weekday("date") >= 5).alias("weekend"), "local_hour").agg(
        F.count("*").alias("days"), (F.sum("usage") / F.count("*")).alias("mean_usage"), F.max("max_value").alias("max_value"))


def usage_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical usage of each service point by local hour, weekdays and weekends apart."""
    use_utc(spark)
    return load_profile(Layers(spark, root).readings("value"))
