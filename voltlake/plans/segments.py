"""Segments of service points by the shape of their weekday.

A shape is the mean usage of the 24 local hours, scaled so that only its form
counts.  Shapes start in the segment of the three-hour block that holds their
highest hour, and k-means then moves them to the nearest centre until
hardly any shape moves.  Neither step raises the squared distances.  Only the
eight centres leave the tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.dedup import pick_per_key
from voltlake.plans.layers import Layers
from voltlake.plans.patterns import load_profile
from voltlake.schemas import INTERVAL_KEY, UTILITY1
from voltlake.session import materialize

HOURS = 24
SEGMENTS = 8
SETTLED = 0.002  # share of shapes that may still lie nearer to another centre


def weekday_shapes(profile: DataFrame) -> DataFrame:
    """``shape`` of every service point and channel with usage in all local hours of a weekday."""
    hours = F.array_sort(F.collect_list(F.struct("local_hour", "mean_usage")))
    size = F.aggregate("usage", F.lit(0.0), lambda total, v: total + F.abs(v))
    return profile.where("not weekend and local_hour is not null").groupBy("service_point_id", "channel") \
        .agg(hours.getField("mean_usage").alias("usage")) \
        .withColumn("size", size).where((F.size("usage") == HOURS) & (F.col("size") > 0)) \
        .select("service_point_id", "channel", F.transform("usage", lambda v: v / F.col("size")).alias("shape"))


def _distance(centre: list[float]) -> Column:
    gaps = F.zip_with("shape", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)


def _nearest(centres: dict[int, list[float]]) -> Column:
    """The segment with the nearest centre, the first of equally near ones."""
    return F.array_min(F.array(*[
        F.struct(_distance(centre).alias("d"), F.lit(k).alias("k")) for k, centre in sorted(centres.items())])).getField("k")


def segment_shapes(shapes: DataFrame) -> DataFrame:
    """Add ``segment`` and the ``distance`` to its centre, the mean of its shapes.

    A segment that no shape starts in takes the shape farthest from its centre,
    so all eight are used wherever there are eight different shapes.
    """
    shapes = materialize(shapes)
    highest = F.array_position("shape", F.array_max("shape")).cast("int") - 1
    segment = F.floor(highest / (HOURS // SEGMENTS)).cast("int")
    while True:
        means = shapes.groupBy(segment.alias("segment")).agg(
            F.count("*").alias("n"), F.array(*[F.avg(F.get("shape", F.lit(h))) for h in range(HOURS)]).alias("centre")).collect()
        if not means:
            return shapes.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})
        centres = {r.segment: r.centre for r in means}
        own = F.element_at(F.create_map(*[part for k, c in centres.items() for part in (F.lit(k), _distance(c))]), segment)
        goal = dict(centres)
        spare = [k for k in range(SEGMENTS) if k not in centres]
        if spare:
            far = shapes.groupBy("shape").agg(F.max(own).alias("d")).where("d > 1e-12").orderBy(F.desc("d"), "shape").limit(len(spare))
            goal.update(zip(spare, [r.shape for r in far.collect()]))
        nearest = _nearest(goal)
        moved = shapes.where(nearest != segment).count()
        if len(goal) == len(centres) and moved <= math.floor(SETTLED * sum(r.n for r in means)):
            return shapes.withColumns({"segment": segment, "distance": F.sqrt(own)})
        segment = nearest


def usage_segments(spark: SparkSession, root: str) -> DataFrame:
    """Utility 1 service points in eight segments by their weekday; utility 2 sends no hours."""
    readings = pick_per_key(Layers(spark, root).reading_records(UTILITY1), INTERVAL_KEY, columns=["value"])
    return segment_shapes(weekday_shapes(load_profile(readings)))
