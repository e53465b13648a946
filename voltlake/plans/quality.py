"""Data-quality jobs over every layer, each returning a DataFrame.

Checks that compare ID sets (orphans, linkage) pre-aggregate the large side
per key before joining, so a hot key (a chatty meter, unlinked readings)
crosses the shuffle as one partial-count row per map task, and nothing is
collected as a set on the driver.  Rates divide by all rows and are NULL
for an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.nulls import missing_to_null
from voltlake.functions.parsing import parse_decimal
from voltlake.operators.joins import key_exists
from voltlake.operators.quantiles import ValueHistogram, approx_quantile_columns
from voltlake.operators.rollup import usage_rollup
from voltlake.plans.layers import PUBLISHED, Layers
from voltlake.plans.storage import overwrite, read_if_exists
from voltlake.schemas import UTILITY1, UTILITY2
from voltlake.session import materialize, warehouse
from voltlake.sources.feeds import FEED_NAMES, UTILITIES

DUPLICATE_KEY = ("meter_id", "timestamp", "channel")


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.lit(100.0) * part / whole)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- raw feeds ---------------------------------------------------------------


def feed_counts(layers: Layers) -> DataFrame:
    """Raw records per feed, before any cleaning (always six rows)."""
    return _union([
        layers.raw(u, f).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(u).alias("utility"), F.lit(f).alias("feed"), "records"
        )
        for u in UTILITIES
        for f in FEED_NAMES
    ])


def _raw_u2_keys(layers: Layers) -> DataFrame:
    raw = layers.raw("utility2", "intervals")
    return raw.select(*[missing_to_null(c).alias(c) for c in DUPLICATE_KEY], "value")


def duplicate_rate(layers: Layers) -> DataFrame:
    """Surplus raw utility 2 readings on (meter, date text, channel)."""
    per_key = _raw_u2_keys(layers).groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    return _duplicate_columns(totals)


def _duplicate_columns(totals: DataFrame) -> DataFrame:
    dup = F.col("raw_rows") - F.col("distinct_keys")
    return totals.select(
        "raw_rows", "distinct_keys", dup.alias("duplicates"), _pct(dup, F.col("raw_rows")).alias("duplicate_pct")
    )


# HLL sketch size (log2 of buckets): typical relative error about 0.2%.
HLL_LG_K = 18


def key_hash(*cols: str) -> Column:
    """64-bit hash of a composite key where NULL parts stay distinguishable.

    Spark's hash functions skip NULL inputs, so (NULL, 'a') and ('a', NULL)
    would hash alike; each part is paired with its NULL flag instead.
    """
    parts = []
    for c in cols:
        parts += [F.coalesce(F.col(c), F.lit("")), F.col(c).isNull()]
    return F.xxhash64(*parts)


def duplicate_rate_approx(layers: Layers, lg_k: int = HLL_LG_K) -> DataFrame:
    """As :func:`duplicate_rate`, with an HLL sketch estimate of the distinct keys.

    The sketch is a mergeable binary buffer, so map tasks combine their own
    sketches and only those move through the shuffle.
    """
    keys = _raw_u2_keys(layers)
    totals = keys.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(key_hash(*DUPLICATE_KEY), lg_k)).alias("distinct_keys"),
    )
    return _duplicate_columns(totals)


def conflicting_duplicates(layers: Layers) -> DataFrame:
    """Repeated raw utility 2 reading keys, their record count and distinct values."""
    keys = _raw_u2_keys(layers).withColumn("v", parse_decimal("value"))
    per_value = keys.groupBy(*DUPLICATE_KEY, "v").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy(*DUPLICATE_KEY)
        .agg(F.sum("n").cast("long").alias("records"), F.count("v").alias("distinct_values"))
        .where(F.col("records") > 1)
        .withColumn("conflicting", F.col("distinct_values") > 1)
    )


# -- layer volumes -------------------------------------------------------------


def _per_utility(df: DataFrame, layer: str) -> DataFrame:
    counts = df.agg(
        F.count_if(F.col("utility_id") == UTILITY1).alias("utility1"),
        F.count_if(F.col("utility_id") == UTILITY2).alias("utility2"),
    )
    return counts.select(
        F.lit(layer).alias("layer"), "utility1", "utility2", (F.col("utility1") + F.col("utility2")).alias("total")
    )


def layer_counts(layers: Layers, summary: DataFrame | None = None, fact: DataFrame | None = None) -> DataFrame:
    """Rows per utility in each layer; the fact is counted itself, so a lookup that adds or loses rows shows."""
    from voltlake.plans.product import usage_fact

    fact = usage_fact(layers, "external") if fact is None else fact
    iv = _per_utility(layers.first_intervals, "intervals")
    summary = usage_rollup(layers.first_intervals, "D") if summary is None else summary
    return _union([
        _per_utility(layers.service_points, "service_points"),
        _per_utility(layers.meters, "meters"),
        iv,
        _per_utility(fact, "usage_fact"),
        _per_utility(summary, "usage_summary"),
    ])


# -- referential integrity -------------------------------------------------------


def orphan_meter_count(layers: Layers) -> DataFrame:
    """Distinct reading meter IDs that no conformed meter has (bare ID text)."""
    ids = layers.readings().where(F.col("meter_id").isNotNull()).select("meter_id").distinct()
    return _unknown(ids, layers.meters, ["meter_id"]).agg(F.count(F.lit(1)).alias("orphan_meter_ids"))


def _unknown(per_key: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``per_key`` whose key does not occur in ``known``.

    Spark would run an anti join before the aggregation that made ``per_key``, on every reading.
    """
    return key_exists(per_key, known, keys, "known").where(~F.col("known")).drop("known")


def _service_point_use(layers: Layers, keys: list[str]) -> DataFrame:
    """Reading rows per reading service point key, flagged when the key is known."""
    per_key = layers.readings().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return key_exists(per_key, layers.service_points, keys, "known")


def orphan_service_point_counts(layers: Layers) -> DataFrame:
    """Orphan service point IDs (bare text, across utilities) and affected readings."""
    use = _service_point_use(layers, ["service_point_id"])
    orphan = F.col("service_point_id").isNotNull() & ~F.col("known")
    return use.agg(
        F.count_if(orphan).alias("orphan_ids"),
        F.coalesce(F.sum(F.when(orphan | F.col("service_point_id").isNull(), F.col("n"))), F.lit(0))
        .cast("long").alias("orphan_rows"),
    )


def orphans_by_utility(layers: Layers) -> DataFrame:
    """Orphan service point IDs within each utility; utilities with none omitted."""
    use = _service_point_use(layers, ["utility_id", "service_point_id"])
    return (
        use.where(F.col("service_point_id").isNotNull() & ~F.col("known"))
        .groupBy("utility_id")
        .agg(F.count(F.lit(1)).alias("orphan_ids"))
    )


def missing_service_points(layers: Layers) -> DataFrame:
    """Per missing service point: readings, meters and first/last start."""
    per_meter = (
        layers.readings().where(F.col("service_point_id").isNotNull())
        .groupBy("utility_id", "service_point_id", "meter_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("interval_start_ts").alias("first_start"),
            F.max("interval_start_ts").alias("last_start"),
        )
    )
    orphans = _unknown(per_meter, layers.service_points, ["utility_id", "service_point_id"])
    return orphans.groupBy("utility_id", "service_point_id").agg(
        F.sum("n").cast("long").alias("readings"),
        F.count("meter_id").alias("meters"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
    )


def linkage_rate(layers: Layers) -> DataFrame:
    """Readings linked to a known service point (bare ID text), count and percent."""
    use = _service_point_use(layers, ["service_point_id"])
    ready = F.col("service_point_id").isNotNull() & F.col("known")
    agg = use.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("readings"),
        F.coalesce(F.sum(F.when(ready, F.col("n"))), F.lit(0)).cast("long").alias("ready_rows"),
    )
    return agg.withColumn("ready_pct", _pct(F.col("ready_rows"), F.col("readings")))


def meter_linkage_rate(layers: Layers) -> DataFrame:
    """Readings whose (utility, meter) is a conformed meter."""
    per_key = layers.readings().groupBy("utility_id", "meter_id").agg(F.count(F.lit(1)).alias("n"))
    flagged = key_exists(per_key, layers.meters, ["utility_id", "meter_id"], "known")
    agg = flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("readings"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).cast("long").alias("linked"),
    )
    return agg.withColumn("linked_pct", _pct(F.col("linked"), F.col("readings")))


def meter_service_point_coverage(layers: Layers) -> DataFrame:
    """Conformed meters that carry a service point link."""
    agg = layers.meters.agg(
        F.count(F.lit(1)).alias("meters"), F.count("service_point_id").alias("with_service_point")
    )
    return agg.withColumn("pct", _pct(F.col("with_service_point"), F.col("meters")))


def key_violations(layers: Layers) -> DataFrame:
    """Service point keys with a NULL ID or more than one row."""
    return (
        layers.service_points.groupBy("utility_id", "service_point_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("service_point_id").isNull() | (F.col("rows") > 1))
    )


def foreign_key_violations(layers: Layers) -> DataFrame:
    """Reading (utility, meter) keys no conformed meter has, with their reading counts."""
    per_key = layers.readings().groupBy("utility_id", "meter_id").agg(F.count(F.lit(1)).alias("readings"))
    return _unknown(per_key, layers.meters, ["utility_id", "meter_id"])


def null_keys(layers: Layers) -> DataFrame:
    """Rows without a service point in conformed readings and meters."""
    iv = layers.readings().agg(F.count_if(F.col("service_point_id").isNull()).alias("null_service_point_rows"))
    mt = layers.meters.agg(F.count_if(F.col("service_point_id").isNull()).alias("null_service_point_rows"))
    return _union([
        iv.select(F.lit("intervals").alias("table_name"), "null_service_point_rows"),
        mt.select(F.lit("meters").alias("table_name"), "null_service_point_rows"),
    ])


COMPLETENESS_COLUMNS = {
    "intervals": ("service_point_id", "meter_id", "interval_start_ts", "value"),
    "meters": ("meter_id", "service_point_id"),
    "service_points": ("service_point_id", "city", "zip"),
}


def completeness(layers: Layers) -> DataFrame:
    """Percent non-null in the critical columns, flagged when below 100."""
    tables = {
        "intervals": layers.readings("value"),
        "meters": layers.meters,
        "service_points": layers.service_points,
    }
    parts = []
    for name, cols in COMPLETENESS_COLUMNS.items():
        df = tables[name]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in cols])
        stacked = agg.select(
            "_rows",
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in cols])),
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                "column_name",
                _pct(F.col("n"), F.col("_rows")).alias("pct_non_null"),
            )
        )
    return _union(parts).withColumn("complete", F.coalesce(F.col("pct_non_null") == 100.0, F.lit(False)))


# -- value and time profiles -----------------------------------------------------


def _value_stats(hist: ValueHistogram) -> dict:
    """Row, zero and negative counts, min, max and mean from a value histogram."""
    v, c = F.col("v"), F.col("c")
    row = hist.frame.agg(
        F.coalesce(F.sum(c), F.lit(0)).alias("rows"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        (F.sum(v * c) / F.sum(F.when(v.isNotNull(), c))).alias("mean_value"),
        F.coalesce(F.sum(F.when(v == 0, c)), F.lit(0)).alias("zeros"),
        F.coalesce(F.sum(F.when(v < 0, c)), F.lit(0)).alias("negatives"),
    ).first()
    return row.asDict()


def value_profile(layers: Layers, hist: ValueHistogram | None = None) -> DataFrame:
    """Range, mean, exact median, zeros and negatives of reading values.

    One scan of the readings builds the value histogram; everything else is
    read from it.
    """
    hist = hist or ValueHistogram(layers.readings("value"), "value")
    s = _value_stats(hist)
    (median,) = hist.quantiles([0.5])
    rows = s["rows"]
    return layers.spark.createDataFrame(
        [(
            s["min_value"], s["max_value"], s["mean_value"], median, s["zeros"],
            100.0 * s["zeros"] / rows if rows else None, s["negatives"],
        )],
        "min_value double, max_value double, mean_value double, median_value double, "
        "zeros bigint, zero_pct double, negatives bigint",
    )


def value_profile_approx(layers: Layers, accuracy: int = 10000) -> DataFrame:
    """As :func:`value_profile` with an approximate median (rank error 1/accuracy)."""
    (median,) = approx_quantile_columns("value", [0.5], accuracy)
    agg = layers.readings("value").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        median.alias("median_value"),
        F.count_if(F.col("value") == 0).alias("zeros"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("value") < 0).alias("negatives"),
    )
    return agg.select(
        "min_value", "max_value", "mean_value", "median_value", "zeros",
        _pct(F.col("zeros"), F.col("_rows")).alias("zero_pct"), "negatives",
    )


def _outliers(layers: Layers, q1: float | None, q3: float | None) -> DataFrame:
    spark = layers.spark
    if q1 is None or q3 is None:
        rows = layers.readings("value").count()
        return spark.createDataFrame(
            [(None, None, 0, 0.0 if rows else None)], "q1 double, q3 double, outliers bigint, outlier_pct double"
        )
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col("value")
    agg = layers.readings("value").agg(
        F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias("outliers"), F.count(F.lit(1)).alias("_rows")
    )
    return agg.select(
        F.lit(q1).alias("q1"), F.lit(q3).alias("q3"), "outliers",
        _pct(F.col("outliers"), F.col("_rows")).alias("outlier_pct"),
    )


def iqr_outliers(layers: Layers, hist: ValueHistogram | None = None) -> DataFrame:
    """Values beyond 1.5 IQR of the exact quartiles, counted from the value histogram."""
    hist = hist or ValueHistogram(layers.readings("value"), "value")
    q1, q3 = hist.quantiles([0.25, 0.75])
    rows = _value_stats(hist)["rows"]
    if q1 is None:
        outliers = 0
    else:
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        v = F.col("v")
        outliers = hist.frame.agg(
            F.coalesce(F.sum(F.when((v < F.lit(lo)) | (v > F.lit(hi)), F.col("c"))), F.lit(0))
        ).first()[0]
    return layers.spark.createDataFrame(
        [(q1, q3, outliers, 100.0 * outliers / rows if rows else None)],
        "q1 double, q3 double, outliers bigint, outlier_pct double",
    )


def iqr_outliers_approx(layers: Layers, accuracy: int = 10000) -> DataFrame:
    """Values beyond 1.5 IQR of approximate quartiles (rank error 1/accuracy)."""
    qs = approx_quantile_columns("value", [0.25, 0.75], accuracy)
    row = layers.readings("value").agg(qs[0].alias("q1"), qs[1].alias("q3")).first()
    return _outliers(layers, row["q1"], row["q3"])


def channel_profile(layers: Layers) -> DataFrame:
    """Readings, missing values and value range per utility and channel.

    Channels carry different units (kWh, kVARh, kW), so a value profile over
    all of them hides unit-specific problems.
    """
    v = F.col("value")
    return layers.readings("value").groupBy("utility_id", "channel").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(v.isNull()).alias("null_values"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
        F.count_if(v < 0).alias("negatives"),
    )


def drop_lateness(layers: Layers) -> DataFrame:
    """Reading records per utility and monthly drop, and how many arrived late.

    A record is late when its start's UTC month lies before the month of the
    drop folder that delivered it.  Counts raw records (before dedup), since
    lateness is a property of delivery.
    """
    from voltlake.plans.incremental import drop_of

    records = layers.reading_records(UTILITY1).unionByName(layers.reading_records(UTILITY2))
    month = F.date_format(F.col("interval_start_ts").cast("timestamp_ntz"), "yyyy-MM")
    agg = records.withColumn("drop", drop_of()).groupBy("utility_id", "drop").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("interval_start_ts").alias("parsed_starts"),
        F.count_if(month < F.col("drop")).alias("late_records"),
    )
    return agg.withColumn("late_pct", _pct(F.col("late_records"), F.col("parsed_starts")))


def timestamp_profile(layers: Layers) -> DataFrame:
    """Earliest and latest start, floored day span, unparsed and pre-2020 starts."""
    ts = F.col("interval_start_ts")
    agg = layers.readings().agg(
        F.min(ts).alias("min_start"),
        F.max(ts).alias("max_start"),
        F.count_if(ts.isNull()).alias("null_starts"),
        F.count_if(ts < F.lit("2020-01-01 00:00:00").cast("timestamp")).alias("pre_2020"),
    )
    span = F.floor(
        (F.unix_micros("max_start") - F.unix_micros("min_start")) / F.lit(86_400_000_000)
    ).cast("long")
    return agg.select("min_start", "max_start", span.alias("span_days"), "null_starts", "pre_2020")


# -- summary profile ---------------------------------------------------------------


def summary_profile(summary: DataFrame) -> DataFrame:
    """Size, distinct service points, mean daily total and highest peak of a summary."""
    agg = summary.agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.count_distinct("service_point_id").alias("service_points"),
        F.avg("total_usage").alias("mean_total_usage"),
        F.max("peak_usage_value").alias("max_peak_usage"),
    )
    return agg.withColumn("is_empty", F.col("summary_rows") == 0)


def approx_distinct_service_points(summary: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HLL sketch estimate of distinct service points in a summary (0 when empty)."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg("service_point_id", lg_k))
    return summary.agg(F.coalesce(est, F.lit(0)).cast("long").alias("service_points_est"))


# -- issues ----------------------------------------------------------------------------


def issues(layers: Layers) -> DataFrame:
    """Blocking findings: orphan service points, duplicate rate above 50%, negatives."""
    orphans = orphan_service_point_counts(layers).select(
        F.lit("orphan_service_points").alias("rule"), F.col("orphan_ids").cast("double").alias("observed")
    )
    dups = duplicate_rate(layers).select(
        F.lit("duplicate_rate").alias("rule"), F.col("duplicate_pct").alias("observed")
    )
    negatives = layers.readings("value").agg(F.count_if(F.col("value") < 0).alias("n")).select(
        F.lit("negative_values").alias("rule"), F.col("n").cast("double").alias("observed")
    )
    return _union([
        orphans.where(F.col("observed") > 0),
        dups.where(F.col("observed") > 50),
        negatives.where(F.col("observed") > 0),
    ])


# -- jobs (spark, root) -> DataFrame --------------------------------------------------


def dq_feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw records per utility feed."""
    return feed_counts(Layers(spark, root))


def dq_layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per utility in each layer, with the total."""
    return layer_counts(Layers(spark, root))


def dq_duplicate_rate(spark: SparkSession, root: str) -> DataFrame:
    """Raw utility 2 duplicate readings and their share."""
    return duplicate_rate(Layers(spark, root))


def dq_duplicate_rate_approx(spark: SparkSession, root: str) -> DataFrame:
    """Raw utility 2 duplicate share from an approximate distinct-key count."""
    return duplicate_rate_approx(Layers(spark, root))


def dq_conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Repeated raw utility 2 reading keys and how many values each carries."""
    return conflicting_duplicates(Layers(spark, root))


def dq_orphan_meters(spark: SparkSession, root: str) -> DataFrame:
    return orphan_meter_count(Layers(spark, root))


def dq_orphan_service_points(spark: SparkSession, root: str) -> DataFrame:
    return orphan_service_point_counts(Layers(spark, root))


def dq_orphans_by_utility(spark: SparkSession, root: str) -> DataFrame:
    return orphans_by_utility(Layers(spark, root))


def orphan_service_point_report(spark: SparkSession, root: str) -> DataFrame:
    """Ticket list of missing service points."""
    return missing_service_points(Layers(spark, root))


def dq_completeness(spark: SparkSession, root: str) -> DataFrame:
    return completeness(Layers(spark, root))


def dq_null_keys(spark: SparkSession, root: str) -> DataFrame:
    return null_keys(Layers(spark, root))


def dq_meter_linkage_rate(spark: SparkSession, root: str) -> DataFrame:
    return meter_linkage_rate(Layers(spark, root))


def dq_meter_service_point_coverage(spark: SparkSession, root: str) -> DataFrame:
    return meter_service_point_coverage(Layers(spark, root))


def dq_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return value_profile(Layers(spark, root))


def dq_value_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    return value_profile_approx(Layers(spark, root))


def dq_iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return iqr_outliers(Layers(spark, root))


def dq_iqr_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    return iqr_outliers_approx(Layers(spark, root))


def dq_timestamp_profile(spark: SparkSession, root: str) -> DataFrame:
    return timestamp_profile(Layers(spark, root))


def dq_drop_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Late reading records per utility and monthly drop."""
    return drop_lateness(Layers(spark, root))


def dq_channel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Reading value profile per utility and channel."""
    return channel_profile(Layers(spark, root))


def dq_linkage_rate(spark: SparkSession, root: str) -> DataFrame:
    return linkage_rate(Layers(spark, root))


def dq_issues(spark: SparkSession, root: str) -> DataFrame:
    return issues(_built_once(Layers(spark, root)))


def dq_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return key_violations(Layers(spark, root))


def dq_foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_violations(Layers(spark, root))


def dq_summary_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sanity profile of the daily summary."""
    layers = Layers(spark, root)
    return summary_profile(usage_rollup(layers.readings("value", "src_file", "src_line"), "D"))


def summary_distinct_service_points_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct service points of the daily summary."""
    layers = Layers(spark, root)
    return approx_distinct_service_points(usage_rollup(layers.readings("value", "src_file", "src_line"), "D"))


def orphan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split readings into analysis-ready rows and a quarantine with reasons.

    Both parts are written in one pass, as one table partitioned by
    ``disposition`` (``ready`` / ``quarantine``); the quarantined rows are
    returned.  Service points compare as exact text within one utility.
    """
    layers = Layers(spark, root)
    flagged = key_exists(
        layers.first_intervals, layers.service_points, ["utility_id", "service_point_id"], "known"
    )
    reason = (
        F.when(F.col("service_point_id").isNull(), F.lit("no_service_point"))
        .when(~F.col("known"), F.lit("unknown_service_point"))
    )
    split = flagged.withColumn("reason", reason).withColumn(
        "disposition", F.when(F.col("reason").isNull(), F.lit("ready")).otherwise(F.lit("quarantine"))
    ).drop("known")
    path = warehouse(spark, root, "product", "intervals_by_disposition")
    stored = overwrite(split, path, partition_by=("disposition",))
    return stored.where(F.col("disposition") == "quarantine").select(*PUBLISHED["intervals"], "reason")


def _built_once(layers: Layers) -> Layers:
    """Point ``layers`` at conformed tables stored for this job alone, so that its checks share one build."""
    base = warehouse(layers.spark, layers.root, "_jobs", uuid.uuid4().hex)
    layers.service_points = overwrite(layers.service_points, f"{base}/service_points")
    layers.meters = overwrite(layers.meters, f"{base}/meters")
    layers.first_intervals = overwrite(layers.first_intervals, f"{base}/intervals")
    return layers


def publish(layers: Layers) -> None:
    """Publish the masked fact and the daily summary together.

    Both are written as a new version first; one appended log row then makes
    them current, so readers never see one table without the other.
    """
    from voltlake.plans.product import usage_fact

    base, version = warehouse(layers.spark, layers.root, "published"), uuid.uuid4().hex
    overwrite(usage_fact(layers, "external").drop("src_file", "src_line"), f"{base}/{version}/usage_fact")
    overwrite(usage_rollup(layers.first_intervals, "D"), f"{base}/{version}/usage_summary_daily")
    layers.spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(version).alias("version")) \
        .write.mode("append").parquet(f"{base}/versions")


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current ``usage_fact`` or ``usage_summary_daily``; None before anything was published."""
    base = warehouse(spark, root, "published")
    versions = read_if_exists(spark, f"{base}/versions", "published_at timestamp, version string")
    if versions is None:
        return None
    newest = versions.orderBy(F.desc("published_at"), "version").first()
    return spark.read.parquet(f"{base}/{newest.version}/{name}")


def promotion_gate(spark: SparkSession, root: str) -> DataFrame:
    """Publish the masked fact and daily summary only when no blocking rule fires.

    Otherwise nothing is published and earlier published tables stay as they are.
    """
    layers = _built_once(Layers(spark, root))
    n_issues = issues(layers).count()
    promoted = n_issues == 0
    if promoted:
        publish(layers)
    return spark.createDataFrame([(n_issues, promoted)], "issues bigint, promoted boolean")


def dq_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The full data-quality report as one long table.

    Columns: section, metric, scope, value (double), status.  The conformed
    tables and the daily summary are built once, as copies of this report's
    own, and every check reads those; stored production tables stay as they are.
    """
    layers = _built_once(Layers(spark, root))
    summary = materialize(usage_rollup(layers.first_intervals, "D"))
    parts: list[DataFrame] = []

    def add(section: str, df: DataFrame, metrics: list[str], scope: Column | None = None, status: Column | None = None):
        stacked = df.select(
            (scope if scope is not None else F.lit("all")).alias("scope"),
            *([status.alias("_status")] if status is not None else []),
            F.inline(F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
            ])),
        )
        parts.append(stacked.select(
            F.lit(section).alias("section"), "metric", "scope", "value",
            (F.col("_status") if status is not None else F.lit("info")).alias("status"),
        ))

    add("volume", feed_counts(layers), ["records"], scope=F.concat_ws("/", "utility", "feed"))
    add("volume", layer_counts(layers, summary), ["utility1", "utility2", "total"], scope=F.col("layer"))
    add("duplicates", duplicate_rate(layers), ["raw_rows", "distinct_keys", "duplicates", "duplicate_pct"])
    add("linkage", orphan_meter_count(layers), ["orphan_meter_ids"])
    add("linkage", orphan_service_point_counts(layers), ["orphan_ids", "orphan_rows"])
    add("linkage", orphans_by_utility(layers), ["orphan_ids"], scope=F.col("utility_id"))
    add("linkage", meter_service_point_coverage(layers), ["meters", "with_service_point", "pct"])
    add("linkage", linkage_rate(layers), ["readings", "ready_rows", "ready_pct"])
    comp = completeness(layers)
    add(
        "completeness", comp, ["pct_non_null"],
        scope=F.concat_ws(".", "table_name", "column_name"),
        status=F.when(F.col("complete"), F.lit("ok")).otherwise(F.lit("incomplete")),
    )
    hist = ValueHistogram(layers.first_intervals, "value")
    add("values", value_profile(layers, hist), ["min_value", "max_value", "mean_value", "median_value",
                                                  "zeros", "zero_pct", "negatives"])
    add("values", iqr_outliers(layers, hist), ["q1", "q3", "outliers", "outlier_pct"])
    ts = timestamp_profile(layers).select(
        F.unix_micros("min_start").alias("min_start_epoch_us"),
        F.unix_micros("max_start").alias("max_start_epoch_us"),
        "span_days", "null_starts", "pre_2020",
    )
    add("timestamps", ts, ["min_start_epoch_us", "max_start_epoch_us", "span_days", "null_starts", "pre_2020"])
    prof = summary_profile(summary)
    add("summary", prof, ["summary_rows", "service_points", "mean_total_usage", "max_peak_usage"],
        status=F.when(F.col("is_empty"), F.lit("empty")).otherwise(F.lit("ok")))
    add("delivery", drop_lateness(layers), ["records", "late_records", "late_pct"],
        scope=F.concat_ws("/", "utility_id", "drop"))
    add("issues", issues(layers), ["observed"], scope=F.col("rule"), status=F.lit("fail"))
    return _union(parts)


