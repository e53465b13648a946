"""What the feeds delivered over time: versions, placements, gaps and drops.

Readings are counted per key before anything is joined or windowed, so a meter that sends a
large part of all readings moves as a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.operators.conform import attach_meter_service_point
from voltlake.operators.dedup import last_per_key
from voltlake.operators.joins import key_exists
from voltlake.plans.incremental import drop_of
from voltlake.plans.layers import Layers
from voltlake.plans.patterns import is_finite
from voltlake.schemas import SERVICE_POINT_COLUMNS, SERVICE_POINT_KEY, UTILITY1, UTILITY2

FIRST_DAY, LAST_DAY = dt.date(2025, 1, 1), dt.date(2025, 3, 31)  # the period the feeds cover


def versions(records: DataFrame) -> DataFrame:
    """Validity ranges of conformed service points over the monthly drops that sent them.

    In each drop the last record in file order stands for its key.  A version
    starts with a key's first drop and with every drop that changes any
    column, also back to an earlier state.  ``to_drop`` is the drop that ends it, null for the current version.
    """
    sent = last_per_key(records.withColumn("drop", drop_of()), [*SERVICE_POINT_KEY, "drop"])
    by_drop = Window.partitionBy(*SERVICE_POINT_KEY).orderBy("drop")  # one row per drop
    row = F.struct(*SERVICE_POINT_COLUMNS)
    changed = sent.withColumn("_before", F.lag(row).over(by_drop)).where(~row.eqNullSafe(F.col("_before")))
    return changed.select(*SERVICE_POINT_COLUMNS, F.col("drop").alias("from_drop"), F.lead("drop").over(by_drop).alias("to_drop"))


def service_point_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each service point, to see which address and status held when."""
    layers = Layers(spark, root)
    return versions(layers.service_point_records(UTILITY1).unionByName(layers.service_point_records(UTILITY2)))


def interval_gaps(readings: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Expected and received readings per meter, channel and day.

    ``readings`` are conformed records, repeats included.  A meter's interval is
    its most frequent duration.  Days without readings are filled in between the first and the last
    reading day inside the period from ``first`` to ``last``.  Utility 1
    starts are told apart by time, so a re-sent reading counts once; utility 2
    starts carry only a date, so there every record counts.
    """
    series = ["utility_id", "meter_id", "channel"]
    usable = F.count_if(F.col("meter_id").isNotNull() & F.col("channel").isNotNull() & F.col("interval_start_ts").isNotNull())
    # A filter on the keys themselves would move below the aggregation and parse every record once more.
    starts = readings.groupBy(*series, "interval_start_ts", "duration_seconds").agg(usable.alias("n")).where("n > 0")

    duration = F.col("duration_seconds")
    usual = F.when(is_finite(duration) & (duration >= 1), F.struct(-F.col("n"), "duration_seconds"))  # others are passed over
    lengths = starts.groupBy(*series, "duration_seconds").agg(F.sum("n").alias("n")) \
        .groupBy(*series).agg(F.min_by("duration_seconds", usual).alias("interval_seconds"))

    received = F.when(F.col("utility_id") == UTILITY1, F.count("*")).otherwise(F.sum("n"))
    days = starts.groupBy(*series, "interval_start_ts").agg(F.sum("n").alias("n")) \
        .groupBy(*series, F.to_date("interval_start_ts").alias("day")).agg(received.alias("received"))
    inside = F.when(F.col("day").between(F.lit(first), F.lit(last)), F.col("day"))
    calendar = days.groupBy(*series).agg(
        F.collect_list(F.struct("day", "received")).alias("sent"), F.min(inside).alias("low"), F.max(inside).alias("high"))
    missing = F.array_except(F.sequence("low", "high"), F.transform("sent", lambda day: day["day"]))
    none = F.transform(F.coalesce(missing, F.array().cast("array<date>")), lambda day: F.struct(day.alias("day"), F.lit(0).cast("long").alias("received")))
    filled = calendar.select(*series, F.inline(F.concat("sent", none)))

    expected = F.floor(86400 / F.col("interval_seconds"))
    # Matched as if nulls could occur: a join that rules them out would filter, and so parse, the records for itself.
    lengths = lengths.toDF(*[f"_{name}" for name in series], "interval_seconds")
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in series]
    return filled.join(lengths, same, "left").select(
        *series, "day", "interval_seconds", expected.alias("expected"), "received", (expected - F.col("received")).alias("missing"))


def dq_interval_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing intervals per meter, channel and day."""
    layers = Layers(spark, root)
    return interval_gaps(layers.reading_records(UTILITY1).unionByName(layers.reading_records(UTILITY2)))


def meter_placements(spark: SparkSession, root: str) -> DataFrame:
    """The service points that each meter has measured, and when.

    Utility 1 registers meters without a service point, so readings are the
    only link there.  Registered meters without such readings appear without a service point.
    """
    layers = Layers(spark, root)
    key = ["utility_id", "meter_id"]
    placed = layers.readings().groupBy(*key, "service_point_id").agg(
        F.count("*").alias("readings"), F.min("interval_start_ts").alias("first_start"), F.max("interval_start_ts").alias("last_start")) \
        .where("meter_id is not null and service_point_id is not null")
    meters = layers.meters.where("meter_id is not null").select(*key, F.lit(True).alias("registered"))
    return placed.join(meters, key, "full").select(
        *key, "service_point_id", F.coalesce("readings", F.lit(0)).alias("readings"), "first_start", "last_start",
        F.coalesce("registered", F.lit(False)).alias("registered"))


def drop_trend(readings: DataFrame, service_points: DataFrame) -> DataFrame:
    """Null values, orphans and value range of each monthly drop, beside those of the drop before.

    ``readings`` has ``utility_id, service_point_id, drop, value`` and ``n``, the number of equal records.
    """
    value, n = F.col("value"), F.col("n")
    finite = F.when(is_finite(value), value)
    drop = ["utility_id", "drop"]
    per_point = readings.groupBy(*drop, "service_point_id").agg(
        F.sum(n).alias("n"), F.sum(F.when(value.isNull(), n).otherwise(0)).alias("nulls"),
        F.min(finite).alias("low"), F.max(finite).alias("high"))
    flagged = key_exists(per_point, service_points, ["utility_id", "service_point_id"], "known")
    drops = flagged.groupBy(*drop).agg(
        F.sum("n").alias("readings"), (100.0 * F.sum("nulls") / F.sum("n")).alias("null_value_pct"),
        (100.0 * F.sum(F.when(~F.col("known"), n).otherwise(0)) / F.sum("n")).alias("orphan_pct"),
        F.min("low").alias("min_value"), F.max("high").alias("max_value"))
    before = Window.partitionBy("utility_id").orderBy("drop")  # one row per month
    for name in ("null_value_pct", "orphan_pct", "min_value", "max_value"):
        drops = drops.withColumn(f"last_{name}", F.lag(name).over(before))
    outside = readings.where(is_finite(value)).join(drops.select(*drop, "last_min_value", "last_max_value"), drop) \
        .groupBy(*drop).agg(F.sum(F.when((value < F.col("last_min_value")) | (value > F.col("last_max_value")), n).otherwise(0)).alias("outside"))
    return drops.join(outside, drop, "left").select(
        *drop, "readings", "null_value_pct", "orphan_pct", "min_value", "max_value",
        (F.col("null_value_pct") - F.col("last_null_value_pct")).alias("null_value_change"),
        (F.col("orphan_pct") - F.col("last_orphan_pct")).alias("orphan_change"),
        F.when(F.col("last_min_value").isNotNull(), F.coalesce("outside", F.lit(0))).alias("out_of_range"))


def dq_drop_trend(spark: SparkSession, root: str) -> DataFrame:
    """Compare each monthly reading drop with the one before, to stop a bad delivery before promotion."""
    layers = Layers(spark, root)
    key = ["utility_id", "service_point_id", "meter_id", "drop", "value"]
    counted = [layers.reading_records(utility).withColumn("drop", drop_of()).groupBy(*key).agg(F.count("*").alias("n"))
               for utility in (UTILITY1, UTILITY2)]
    linked = attach_meter_service_point(counted[1], layers.meters)
    return drop_trend(counted[0].unionByName(linked).drop("meter_id"), layers.service_points)
