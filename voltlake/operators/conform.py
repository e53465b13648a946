"""Conform raw feeds to the common service point, meter and interval schemas.

Each utility is described by a mapping from conformed column to source
column (``None`` for columns the utility does not send).  Every mapped cell
goes through :func:`missing_to_null`; text is otherwise kept as sent.  One
output row per raw record; ``src_file`` and ``src_line`` are carried along
as lineage for the file-order rules downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.nulls import missing_to_null
from voltlake.functions.parsing import add_compact_date, add_decimal, add_interval_end, add_iso_instant
from voltlake.schemas import (
    INTERVAL_COLUMNS,
    LINEAGE,
    METER_COLUMNS,
    SERVICE_POINT_COLUMNS,
    UTILITY1,
    UTILITY2,
)

# conformed column -> source column (after header normalization), per utility.
SERVICE_POINT_MAPPING: dict[str, dict[str, str | None]] = {
    UTILITY1: {
        "service_point_id": "service_point_id",
        "service_point_number": "service_point_number",
        "house_num": None,
        "street": "service_point_street",
        "house_supp": None,
        "city": "service_point_city",
        "zip": "service_point_zip",
        "state": "service_point_state",
        "installed_at": "installed_at",
        "removed_at": "removed_at",
        "created_at": "created",
        "updated_at": "updated",
    },
    UTILITY2: {
        "service_point_id": "premise_id",
        "service_point_number": None,
        "house_num": "premise_house_num",
        "street": "premise_street",
        "house_supp": "premise_house_supp",
        "city": "premise_city",
        "zip": "premise_zip",
        "state": "premise_region",
        "installed_at": None,
        "removed_at": None,
        "created_at": "created_date",
        "updated_at": None,
    },
}

METER_MAPPING: dict[str, dict[str, str | None]] = {
    UTILITY1: {
        "meter_id": "meter_id",
        "serial_number": "meter_id",
        "meter_type": "meter_type",
        "meter_category": "meter_category",
        "service_point_id": None,
        "installed_at": None,
        "removed_at": None,
        "created_at": None,
        "updated_at": None,
    },
    UTILITY2: {
        "meter_id": "meter_id",
        "serial_number": "meter_number",
        "meter_type": "meter_type",
        "meter_category": "meter_channel",
        "service_point_id": "premise_id",
        "installed_at": "installed_at",
        "removed_at": "removed_at",
        "created_at": "created",
        "updated_at": "updated",
    },
}

# Text columns of readings; the start, duration and value are parsed.
READING_TEXT_MAPPING: dict[str, dict[str, str | None]] = {
    UTILITY1: {
        "service_point_id": "service_delivery_point_id",
        "meter_id": "meter_id",
        "quality": "quality",
        "channel": "channel",
        "last_update_time": "last_update_time",
        "exported_at": "exported_at",
    },
    UTILITY2: {
        "service_point_id": None,
        "meter_id": "meter_id",
        "quality": "quality",
        "channel": "channel",
        "last_update_time": None,
        "exported_at": None,
    },
}


def _text(source: str | None, present: set[str]) -> Column:
    if source is None or source not in present:
        return F.lit(None).cast("string")
    return missing_to_null(F.col(source))


def _mapped(df: DataFrame, utility: str, mapping: dict[str, str | None], columns: tuple[str, ...]) -> DataFrame:
    present = set(df.columns)
    exprs = [F.lit(utility).alias("utility_id")]
    exprs += [_text(mapping[c], present).alias(c) for c in columns if c != "utility_id"]
    return df.select(*exprs, *LINEAGE)


def conform_service_points(raw: DataFrame, utility: str) -> DataFrame:
    """Service point records of one utility on the common 13-column schema (+ lineage)."""
    return _mapped(raw, utility, SERVICE_POINT_MAPPING[utility], SERVICE_POINT_COLUMNS)


def conform_meters(raw: DataFrame, utility: str) -> DataFrame:
    """Meter records of one utility on the common 10-column schema (+ lineage)."""
    return _mapped(raw, utility, METER_MAPPING[utility], METER_COLUMNS)


def conform_readings(raw: DataFrame, utility: str) -> DataFrame:
    """Reading records of one utility on the 11-column interval schema (+ lineage).

    Utility 1 starts are ISO-8601 instants; utility 2 starts are ``yyyyMMdd``
    dates at 00:00 UTC.  Utility 2 readings carry no service point here; see
    :func:`attach_meter_service_point`.  Parsing runs in staged projections so
    each regular expression is evaluated once per row.
    """
    mapping = READING_TEXT_MAPPING[utility]
    present = set(raw.columns)
    text = {c: _text(src, present) for c, src in mapping.items()}
    staged = raw.select(
        F.lit(utility).alias("utility_id"),
        *[e.alias(c) for c, e in text.items()],
        missing_to_null(F.col("timestamp")).alias("_ts_text"),
        missing_to_null(F.col("duration")).alias("_duration_text"),
        missing_to_null(F.col("value")).alias("_value_text"),
        *LINEAGE,
    )
    if utility == UTILITY1:
        staged = add_iso_instant(staged, "_ts_text", "interval_start_ts")
    else:
        staged = add_compact_date(staged, "_ts_text", "interval_start_ts")
    staged = add_decimal(staged, "_duration_text", "duration_seconds", allow_infinite=False)
    staged = add_decimal(staged, "_value_text", "value", allow_infinite=True)
    staged = add_interval_end(staged, "interval_start_ts", "duration_seconds", "interval_end_ts")
    return staged.select(*INTERVAL_COLUMNS, *LINEAGE)


def attach_meter_service_point(readings: DataFrame, meters: DataFrame, utility: str = UTILITY2) -> DataFrame:
    """Give readings the service point of their meter (``utility``'s conformed meters).

    ``meters`` must hold one row per (utility_id, meter_id).  A NULL or
    unknown meter ID gives a NULL service point; no row is added or lost.
    The lookup joins on (utility_id, meter_id) against the whole meter table,
    so a job that also joins meters for enrichment shares one meter shuffle.
    """
    from voltlake.operators.joins import left_lookup

    lookup = meters.where(F.col("meter_id").isNotNull()).select(
        "utility_id", "meter_id", F.col("service_point_id").alias("_meter_service_point")
    )
    tagged = readings.drop("service_point_id").withColumn("utility_id", F.lit(utility))
    joined = left_lookup(tagged, lookup, ["utility_id", "meter_id"])
    return joined.withColumnRenamed("_meter_service_point", "service_point_id").select(*readings.columns)
