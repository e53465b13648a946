"""Usage by place and equipment: the table behind dashboards, and shares of an area's peak hour.

Readings are summed before anything is looked up, so the lookups and the
shuffles after them move one row per meter and month, or per service point and hour, instead of
one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.calendar import bucket_bounds
from voltlake.functions.privacy import mask_pii
from voltlake.operators.joins import left_lookup
from voltlake.plans.layers import Layers
from voltlake.plans.patterns import is_finite
from voltlake.schemas import UNKNOWN_UTILITY
from voltlake.session import materialize

SPLIT = ("utility_id", "month", "channel")  # units and months are never added together
DIMENSIONS = ("city", "meter_type", "meter_category")


def cube(usage: DataFrame) -> DataFrame:
    """Totals of ``usage`` for every subset of city, meter type and meter category.

    ``level`` names the columns that a row is split by.  A missing city is a
    group of its own there; in other levels the column is null because it is added up.
    """
    subsets = [[d for k, d in enumerate(DIMENSIONS) if chosen >> k & 1] for chosen in range(1 << len(DIMENSIONS))]
    split = [F.col(c) for c in SPLIT]
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    return usage.groupingSets([split + [F.col(d) for d in own] for own in subsets], *SPLIT, *DIMENSIONS).agg(
        level.alias("level"), F.sum("total").alias("total_usage"), F.sum("values").alias("interval_count"),
        F.count_distinct("service_point_id").alias("service_points")) \
        .select(*SPLIT, "level", *DIMENSIONS, "total_usage", "interval_count", "service_points")


def usage_cube(spark: SparkSession, root: str) -> DataFrame:
    """Monthly usage by city, meter type and meter category, with every subtotal."""
    layers = Layers(spark, root)
    month, _ = bucket_bounds("interval_start_ts", "M")
    monthly = layers.readings("value") \
        .groupBy("utility_id", "service_point_id", "meter_id", "channel", F.to_date(month).alias("month")) \
        .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"), F.count("value").alias("values"),
             F.count("interval_start_ts").alias("starts")).where("starts > 0").drop("starts")
    meters = layers.meters.where("meter_id is not null").select("utility_id", "meter_id", "meter_type", "meter_category")
    city = F.lower(F.trim("city"))
    places = layers.service_points.where("service_point_id is not null") \
        .select("utility_id", "service_point_id", F.when(city != "", city).alias("city"))
    usage = left_lookup(left_lookup(monthly, meters, ["utility_id", "meter_id"]), places, ["utility_id", "service_point_id"])
    return cube(usage.withColumn("utility_id", F.coalesce("utility_id", F.lit(UNKNOWN_UTILITY))))


def peak_shares(hourly: DataFrame) -> DataFrame:
    """What each service point uses in the hour of its area's highest usage.

    ``hourly`` has one row per utility, service point, channel, ``zip`` and ``hour`` with
    its ``usage``.  Of equally high hours the earliest counts.
    """
    area = ["utility_id", "zip", "channel"]
    peaks = hourly.groupBy(*area, "hour").agg(F.round(F.sum("usage"), 6).alias("area_usage")) \
        .groupBy(*area).agg(F.min_by(F.struct("hour", "area_usage"), F.struct(-F.col("area_usage"), "hour")).alias("peak")) \
        .select("utility_id", "zip", F.col("channel").alias("_channel"), "peak")
    # One row per area, so adaptive execution broadcasts it once its size is known.
    met = hourly.join(peaks, (hourly.utility_id == peaks.utility_id) & (hourly.zip == peaks.zip)
                      & hourly.channel.eqNullSafe(peaks._channel)).select(hourly["*"], "peak")
    at_peak = F.sum(F.when(F.col("hour") == F.col("peak.hour"), F.col("usage")))
    return met.groupBy("utility_id", "service_point_id", "channel", "zip").agg(
        F.first("peak").alias("peak"), F.round(F.coalesce(at_peak, F.lit(0.0)), 6).alias("usage_at_peak"),
        F.round(F.max("usage"), 6).alias("own_peak")) \
        .select("utility_id", "service_point_id", "channel", "zip", F.col("peak.hour").alias("peak_hour"),
                "peak.area_usage", "usage_at_peak", "own_peak")


def area_peak_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Usage of each location in its masked ZIP area's peak hour, to choose sites for local generation."""
    layers = Layers(spark, root)
    hour, _ = bucket_bounds("interval_start_ts", "h")
    value = F.when(is_finite(F.col("value")) & F.col("interval_start_ts").isNotNull(), F.col("value"))
    hourly = layers.readings("value").groupBy("utility_id", "service_point_id", "channel", hour.alias("hour")) \
        .agg(F.sum(value).alias("usage")).where("usage is not null and service_point_id is not null")
    places = mask_pii(layers.service_points, "external").where("service_point_id is not null and zip is not null") \
        .select("utility_id", "service_point_id", "zip")
    return peak_shares(materialize(hourly.join(places, ["utility_id", "service_point_id"])))
