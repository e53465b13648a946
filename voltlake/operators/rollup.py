"""Usage rollup: totals, peak and lowest ("pit") reading per calendar bucket.

One aggregation computes everything: sum and count of non-null values, and
the peak / pit readings picked with ``min_by`` over an ordering struct (value
first, then the raw record's file position).  That gives a deterministic tie
rule - among equal values the reading whose raw record comes first in file
order wins, even when it is later in time - and needs no self-joins.  The
aggregation is partial on the map side, so a hot service point (for example
all unlinked readings pooled under the unknown sentinel) is combined before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.calendar import bucket_bounds, period_unit, to_naive_utc
from voltlake.schemas import UNKNOWN_SERVICE_POINT, UNKNOWN_UTILITY


def usage_rollup(
    readings: DataFrame,
    window: str = "D",
    extra_keys: Sequence[str] = (),
    order: Sequence[str] = ("src_file", "src_line"),
) -> DataFrame:
    """Summarize readings per (utility_id, service_point_id, *extra_keys, bucket).

    ``readings`` needs ``utility_id``, ``service_point_id``,
    ``interval_start_ts``, ``value`` and the ``order`` columns.  Rows without
    a start are dropped; missing IDs pool under the unknown sentinels.

    Start-less rows form their own (NULL bucket) groups, which are removed
    after aggregating.  A filter on the aggregate cannot be pushed below it,
    so the start's parse expression is not re-evaluated as an early filter.
    """
    period_unit(window)
    extra_keys = list(extra_keys)
    v = F.col("value")
    start_ntz = to_naive_utc("interval_start_ts")
    bucket_start, _ = bucket_bounds("interval_start_ts", window)
    staged = readings.select(
        F.coalesce(F.col("utility_id"), F.lit(UNKNOWN_UTILITY)).alias("utility_id"),
        F.coalesce(F.col("service_point_id"), F.lit(UNKNOWN_SERVICE_POINT)).alias("service_point_id"),
        *extra_keys,
        bucket_start.alias("bucket_start"),
        v.alias("value"),
        start_ntz.alias("ts"),
        *order,
    )
    reading = F.struct(F.col("value").alias("v"), F.col("ts").alias("ts"))
    peak_order = F.when(v.isNotNull(), F.struct((-v).alias("k"), *[F.col(c) for c in order]))
    pit_order = F.when(v.isNotNull(), F.struct(v.alias("k"), *[F.col(c) for c in order]))
    keys = ["utility_id", "service_point_id", *extra_keys, "bucket_start"]
    agg = staged.groupBy(*keys).agg(
        F.coalesce(F.sum(v), F.lit(0.0)).alias("total_usage"),
        F.count(v).alias("interval_count"),
        F.min_by(reading, peak_order).alias("_peak"),
        F.min_by(reading, pit_order).alias("_pit"),
        F.count("ts").alias("_starts"),
    ).where(F.col("_starts") > 0)
    _, span = period_unit(window)
    return agg.select(
        "utility_id",
        "service_point_id",
        *extra_keys,
        "bucket_start",
        (F.col("bucket_start") + F.expr(span) - F.expr("INTERVAL 1 MICROSECOND")).alias("bucket_end"),
        "total_usage",
        "interval_count",
        F.col("_peak.v").alias("peak_usage_value"),
        F.col("_peak.ts").alias("peak_usage_ts"),
        F.col("_pit.v").alias("pit_usage_value"),
        F.col("_pit.ts").alias("pit_usage_ts"),
    )
