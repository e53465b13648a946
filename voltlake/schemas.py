"""Column lists of the conformed, product and experience tables."""

from __future__ import annotations

UTILITY1 = "UTILITY1"
UTILITY2 = "UTILITY2"
UNKNOWN_UTILITY = "UNKNOWN_UTILITY"
UNKNOWN_SERVICE_POINT = "UNKNOWN_SERVICE_POINT"

# Raw-record lineage kept on conformed rows: landing file and data line.
LINEAGE = ("src_file", "src_line")

SERVICE_POINT_COLUMNS = (
    "utility_id",
    "service_point_id",
    "service_point_number",
    "house_num",
    "street",
    "house_supp",
    "city",
    "zip",
    "state",
    "installed_at",
    "removed_at",
    "created_at",
    "updated_at",
)
SERVICE_POINT_KEY = ("utility_id", "service_point_id")

METER_COLUMNS = (
    "utility_id",
    "meter_id",
    "serial_number",
    "meter_type",
    "meter_category",
    "service_point_id",
    "installed_at",
    "removed_at",
    "created_at",
    "updated_at",
)
METER_KEY = ("utility_id", "meter_id")

INTERVAL_COLUMNS = (
    "utility_id",
    "service_point_id",
    "meter_id",
    "interval_start_ts",
    "interval_end_ts",
    "duration_seconds",
    "value",
    "quality",
    "channel",
    "last_update_time",
    "exported_at",
)
# Starts come first: Spark sorts by the first eight bytes of the first key, and falls back to slow comparisons of whole rows where those are equal.
INTERVAL_KEY = ("interval_start_ts", "meter_id", "service_point_id", "channel", "utility_id")

# Usage fact: base reading columns, location, rest of the reading, meter
# attributes, then service point attributes.
FACT_COLUMNS = (
    "utility_id",
    "service_point_id",
    "meter_id",
    "interval_start_ts",
    "interval_end_ts",
    "duration_seconds",
    "value",
    "channel",
    "quality",
    "city",
    "zip",
    "state",
    "street",
    "house_num",
    "house_supp",
    "last_update_time",
    "exported_at",
    "serial_number",
    "meter_type",
    "meter_category",
    "service_point_id_meter",
    "installed_at",
    "removed_at",
    "created_at",
    "updated_at",
    "service_point_number",
    "installed_at_sp",
    "removed_at_sp",
    "created_at_sp",
    "updated_at_sp",
)

SUMMARY_KEY = ("utility_id", "service_point_id", "bucket_start")
SUMMARY_COLUMNS = (
    "utility_id",
    "service_point_id",
    "bucket_start",
    "bucket_end",
    "total_usage",
    "interval_count",
    "peak_usage_value",
    "peak_usage_ts",
    "pit_usage_value",
    "pit_usage_ts",
)
