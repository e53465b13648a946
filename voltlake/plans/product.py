"""Product layer: the enriched usage fact, masked for external consumers.

One row per conformed reading: the reading's columns, its meter's attributes
(joined on utility and meter) and its service point's location (joined on
utility and the reading's own service point).  Both are left lookups onto
unique keys, so no reading is added or lost.  Address columns are masked
unless the access level is exactly ``'internal'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.privacy import mask_pii
from voltlake.operators.joins import left_lookup
from voltlake.plans.layers import PUBLISHED, Layers
from voltlake.plans.storage import overwrite
from voltlake.schemas import FACT_COLUMNS, LINEAGE, UNKNOWN_UTILITY
from voltlake.session import warehouse

LIFECYCLE = ("installed_at", "removed_at", "created_at", "updated_at")


def meter_attributes(meters: DataFrame) -> DataFrame:
    return meters.where(F.col("meter_id").isNotNull()).select(
        "utility_id",
        "meter_id",
        "serial_number",
        "meter_type",
        "meter_category",
        F.col("service_point_id").alias("service_point_id_meter"),
        *LIFECYCLE,
    )


def location_attributes(service_points: DataFrame) -> DataFrame:
    return service_points.where(F.col("service_point_id").isNotNull()).select(
        "utility_id",
        "service_point_id",
        "service_point_number",
        "house_num",
        "street",
        "house_supp",
        "city",
        "zip",
        "state",
        *[F.col(c).alias(f"{c}_sp") for c in LIFECYCLE],
    )


def usage_fact(layers: Layers, level: str = "external", intervals: DataFrame | None = None) -> DataFrame:
    """The 30-column fact (plus lineage) at an access level.

    Columns that given ``intervals`` lack are left out, so a job can carry fewer through the lookups.
    """
    iv = layers.first_intervals if intervals is None else intervals
    fact = left_lookup(iv, meter_attributes(layers.meters), ["utility_id", "meter_id"])
    fact = left_lookup(fact, location_attributes(layers.service_points), ["utility_id", "service_point_id"])
    fact = fact.withColumn("utility_id", F.coalesce(F.col("utility_id"), F.lit(UNKNOWN_UTILITY)))
    return mask_pii(fact.select(*[c for c in (*FACT_COLUMNS, *LINEAGE) if c in fact.columns]), level)


def usage_fact_external(spark: SparkSession, root: str) -> DataFrame:
    """Masked usage fact (default access level); stored as the product table."""
    layers = Layers(spark, root)
    path = warehouse(spark, root, "product", "usage_fact_external")
    return overwrite(usage_fact(layers, "external"), path).select(*FACT_COLUMNS)


def usage_fact_internal(spark: SparkSession, root: str) -> DataFrame:
    """Unmasked usage fact, access level exactly ``'internal'``."""
    return usage_fact(Layers(spark, root), "internal").select(*FACT_COLUMNS)


def service_points_external(spark: SparkSession, root: str) -> DataFrame:
    """Conformed service points with street, house number, unit and ZIP masked."""
    sp = Layers(spark, root).service_points.select(*PUBLISHED["service_points"])
    return mask_pii(sp, "external")
