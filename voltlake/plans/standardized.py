"""Standardized layer jobs: conform each feed, build and store the conformed tables.

Every public function takes the Spark session and the landing root and returns
a DataFrame.  Jobs that store a table write it under the warehouse folder
(:func:`voltlake.session.warehouse`) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.inference import meter_utility, service_point_utility
from voltlake.plans.layers import PUBLISHED, Layers
from voltlake.plans.storage import overwrite
from voltlake.schemas import INTERVAL_COLUMNS, LINEAGE, UTILITY1, UTILITY2
from voltlake.session import warehouse

# -- per-record conform jobs -------------------------------------------------


def conform_u1_service_points(spark: SparkSession, root: str) -> DataFrame:
    """Utility 1 service point records on the common schema, one row per record."""
    return Layers(spark, root).service_point_records(UTILITY1)


def conform_u2_service_points(spark: SparkSession, root: str) -> DataFrame:
    """Utility 2 premise records on the common service point schema."""
    return Layers(spark, root).service_point_records(UTILITY2)


def conform_u1_meters(spark: SparkSession, root: str) -> DataFrame:
    """Utility 1 meter records on the common meter schema (no service point link)."""
    return Layers(spark, root).meter_records(UTILITY1)


def conform_u2_meters(spark: SparkSession, root: str) -> DataFrame:
    """Utility 2 meter records; the premise is the meter's service point."""
    return Layers(spark, root).meter_records(UTILITY2)


def conform_u1_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Utility 1 readings parsed to UTC start/end, duration and value."""
    return Layers(spark, root).reading_records(UTILITY1)


def conform_u2_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Utility 2 readings parsed, each given its meter's service point."""
    return Layers(spark, root).u2_readings_linked()


# -- conformed tables ----------------------------------------------------------


def _store(layers: Layers, name: str, df: DataFrame) -> DataFrame:
    path = warehouse(layers.spark, layers.root, "standardized", name)
    return overwrite(df, path)


def standardize_service_points(spark: SparkSession, root: str) -> DataFrame:
    """Conformed service points of both utilities, first record per key; stored."""
    layers = Layers(spark, root)
    stored = _store(layers, "service_points", layers.service_points)
    return stored.select(*PUBLISHED["service_points"])


def standardize_meters(spark: SparkSession, root: str) -> DataFrame:
    """Conformed meters of both utilities, first record per key; stored."""
    layers = Layers(spark, root)
    stored = _store(layers, "meters", layers.meters)
    return stored.select(*PUBLISHED["meters"])


def standardize_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Conformed readings of both utilities, first record per reading key; stored."""
    layers = Layers(spark, root)
    stored = _store(layers, "intervals", layers.first_intervals)
    return stored.select(*PUBLISHED["intervals"])


def last_write_wins_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Conformed readings where the last record in file order per key wins."""
    return Layers(spark, root).intervals(last=True).select(*INTERVAL_COLUMNS)


def build_standardized(layers: Layers) -> Layers:
    """Write the three conformed tables and point ``layers`` at the stored copies.

    Meters are stored before readings so the utility 2 meter lookup reads the
    stored meter table instead of re-running its dedup.
    """
    layers.service_points = _store(layers, "service_points", layers.service_points)
    layers.meters = _store(layers, "meters", layers.meters)
    layers.first_intervals = _store(layers, "intervals", layers.first_intervals)
    return layers


def standardized_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the conformed tables; return the 18 build checks.

    Checks (metric, scope, count, ts): raw records per feed; conformed rows
    per utility in each table; orphan service point IDs and affected
    readings; readings and meters without a service point; earliest and
    latest reading start.
    """
    from voltlake.plans.quality import feed_counts, orphan_service_point_counts

    layers = build_standardized(Layers(spark, root))
    feeds = feed_counts(layers).select(
        F.lit("feed_records").alias("metric"),
        F.concat_ws("/", "utility", "feed").alias("scope"),
        F.col("records").alias("count"),
        F.lit(None).cast("timestamp").alias("ts"),
    )
    parts = [feeds]
    for name, df in (
        ("service_points", layers.service_points),
        ("meters", layers.meters),
        ("intervals", layers.first_intervals),
    ):
        counts = df.agg(
            F.count_if(F.col("utility_id") == UTILITY1).alias(UTILITY1),
            F.count_if(F.col("utility_id") == UTILITY2).alias(UTILITY2),
        )
        parts.append(
            counts.select(
                F.lit(name).alias("metric"),
                F.inline(F.array(
                    F.struct(F.lit(UTILITY1).alias("scope"), F.col(UTILITY1).alias("count")),
                    F.struct(F.lit(UTILITY2).alias("scope"), F.col(UTILITY2).alias("count")),
                )),
                F.lit(None).cast("timestamp").alias("ts"),
            )
        )
    orphans = orphan_service_point_counts(layers)
    parts.append(
        orphans.select(
            F.inline(F.array(
                F.struct(F.lit("orphan_service_point_ids").alias("metric"), F.col("orphan_ids").alias("count")),
                F.struct(F.lit("orphan_interval_rows").alias("metric"), F.col("orphan_rows").alias("count")),
            )),
        ).select("metric", F.lit("all").alias("scope"), "count", F.lit(None).cast("timestamp").alias("ts"))
    )
    iv = layers.first_intervals.agg(
        F.count_if(F.col("service_point_id").isNull()).alias("nulls"),
        F.min("interval_start_ts").alias("min_start"),
        F.max("interval_start_ts").alias("max_start"),
    )
    mt = layers.meters.agg(F.count_if(F.col("service_point_id").isNull()).alias("nulls"))
    all_scope = F.lit("all").alias("scope")
    no_ts = F.lit(None).cast("timestamp").alias("ts")
    no_count = F.lit(None).cast("long").alias("count")
    parts.append(iv.select(F.lit("intervals_null_service_point").alias("metric"), all_scope, F.col("nulls").alias("count"), no_ts))
    parts.append(mt.select(F.lit("meters_null_service_point").alias("metric"), all_scope, F.col("nulls").alias("count"), no_ts))
    parts.append(iv.select(F.lit("min_start").alias("metric"), all_scope, no_count, F.col("min_start").alias("ts")))
    parts.append(iv.select(F.lit("max_start").alias("metric"), all_scope, no_count, F.col("max_start").alias("ts")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def infer_utility_check(spark: SparkSession, root: str) -> DataFrame:
    """Check the ID-prefix utility inference against the true source utility.

    Every conformed service point and meter with an ID is re-tagged by the
    prefix rule (``SP-`` / ``MTR-`` means utility 1) and compared with the tag
    of the feed it came from.
    """
    layers = Layers(spark, root)
    sp = layers.service_points.where(F.col("service_point_id").isNotNull()).select(
        F.lit("service_point").alias("entity"),
        F.col("utility_id").alias("source_utility"),
        F.col("service_point_id").alias("id"),
        service_point_utility("service_point_id").alias("inferred_utility"),
    )
    mt = layers.meters.where(F.col("meter_id").isNotNull()).select(
        F.lit("meter").alias("entity"),
        F.col("utility_id").alias("source_utility"),
        F.col("meter_id").alias("id"),
        meter_utility("service_point_id", "meter_id").alias("inferred_utility"),
    )
    both = sp.unionByName(mt)
    return both.withColumn("agrees", F.col("inferred_utility") == F.col("source_utility"))


__all__ = [
    "LINEAGE",
    "build_standardized",
    "conform_u1_intervals",
    "conform_u1_meters",
    "conform_u1_service_points",
    "conform_u2_intervals",
    "conform_u2_meters",
    "conform_u2_service_points",
    "infer_utility_check",
    "last_write_wins_intervals",
    "standardize_intervals",
    "standardize_meters",
    "standardize_service_points",
    "standardized_build",
]
