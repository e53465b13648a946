"""Reference SQL (DuckDB dialect) for the usage summaries and the product fact."""

from __future__ import annotations

from voltlake.plans.standardized_sql import end_ts, with_conformed

_SPANS = {
    "day": "INTERVAL 1 DAY",
    "hour": "INTERVAL 1 HOUR",
    "week": "INTERVAL 7 DAY",
    "month": "INTERVAL 1 MONTH",
    "quarter": "INTERVAL 3 MONTH",
    "year": "INTERVAL 1 YEAR",
}


def rollup(unit: str, source: str = "std_intervals", extra: str = "") -> str:
    """Summary of ``source`` per service point (+ ``extra`` column) and ``unit`` bucket."""
    extra_sel = f"{extra}, " if extra else ""
    return with_conformed(f"""
, staged AS (
  SELECT coalesce(utility_id, 'UNKNOWN_UTILITY') AS utility_id,
         coalesce(service_point_id, 'UNKNOWN_SERVICE_POINT') AS service_point_id, {extra_sel}
         date_trunc('{unit}', interval_start_ts) AS bucket_start, value, interval_start_ts AS ts,
         src_file, src_line
  FROM {source} WHERE interval_start_ts IS NOT NULL)
SELECT utility_id, service_point_id, {extra_sel} bucket_start,
  bucket_start + {_SPANS[unit]} - INTERVAL 1 MICROSECOND AS bucket_end,
  coalesce(sum(value), 0.0) AS total_usage, count(value) AS interval_count,
  max(value) AS peak_usage_value,
  arg_min(ts, (-value, src_file, src_line)) FILTER (WHERE value IS NOT NULL) AS peak_usage_ts,
  min(value) AS pit_usage_value,
  arg_min(ts, (value, src_file, src_line)) FILTER (WHERE value IS NOT NULL) AS pit_usage_ts
FROM staged GROUP BY ALL
""")


USAGE_SUMMARY_DAILY_SQL = rollup("day")
USAGE_SUMMARY_HOURLY_SQL = rollup("hour")
USAGE_SUMMARY_WEEKLY_SQL = rollup("week")
USAGE_SUMMARY_MONTHLY_SQL = rollup("month")
USAGE_SUMMARY_QUARTERLY_SQL = rollup("quarter")
USAGE_SUMMARY_YEARLY_SQL = rollup("year")
USAGE_SUMMARY_BY_CHANNEL_SQL = rollup("day", extra="channel")
USAGE_SUMMARY_CORRECTED_SQL = rollup("day", source="lww_intervals")
USAGE_SUMMARY_BY_METER_SQL = rollup("day", extra="meter_id")
EXPERIENCE_BUILD_SQL = USAGE_SUMMARY_DAILY_SQL


def _fact(masked: bool) -> str:
    street = "CASE WHEN s.street IS NOT NULL THEN '***MASKED***' END" if masked else "s.street"
    num = "CASE WHEN s.house_num IS NOT NULL THEN '***MASKED***' END" if masked else "s.house_num"
    supp = "CASE WHEN s.house_supp IS NOT NULL THEN '***MASKED***' END" if masked else "s.house_supp"
    zip_ = "CASE WHEN s.zip IS NOT NULL THEN substr(s.zip, 1, 3) || '**' END" if masked else "s.zip"
    return f"""
SELECT coalesce(i.utility_id, 'UNKNOWN_UTILITY') AS utility_id, i.service_point_id, i.meter_id,
  i.interval_start_ts, {end_ts('i.interval_start_ts', 'i.duration_seconds')} AS interval_end_ts,
  i.duration_seconds, i.value, i.channel, i.quality,
  s.city, {zip_} AS zip, s.state, {street} AS street, {num} AS house_num, {supp} AS house_supp,
  i.last_update_time, i.exported_at,
  m.serial_number, m.meter_type, m.meter_category, m.service_point_id AS service_point_id_meter,
  m.installed_at, m.removed_at, m.created_at, m.updated_at,
  s.service_point_number, s.installed_at AS installed_at_sp, s.removed_at AS removed_at_sp,
  s.created_at AS created_at_sp, s.updated_at AS updated_at_sp
FROM std_intervals i
LEFT JOIN std_meters m ON m.utility_id = i.utility_id AND m.meter_id = i.meter_id
LEFT JOIN std_service_points s ON s.utility_id = i.utility_id AND s.service_point_id = i.service_point_id
"""


USAGE_FACT_EXTERNAL_SQL = with_conformed(_fact(True))
USAGE_FACT_INTERNAL_SQL = with_conformed(_fact(False))

SERVICE_POINTS_EXTERNAL_SQL = with_conformed("""
SELECT * EXCLUDE (src_file, src_line) REPLACE (
  CASE WHEN house_num IS NOT NULL THEN '***MASKED***' END AS house_num,
  CASE WHEN street IS NOT NULL THEN '***MASKED***' END AS street,
  CASE WHEN house_supp IS NOT NULL THEN '***MASKED***' END AS house_supp,
  CASE WHEN zip IS NOT NULL THEN substr(zip, 1, 3) || '**' END AS zip)
FROM std_service_points
""")

USAGE_BY_ZIP3_SQL = with_conformed("""
SELECT coalesce(i.utility_id, 'UNKNOWN_UTILITY') AS utility_id,
  CASE WHEN s.zip IS NOT NULL THEN substr(s.zip, 1, 3) || '**' END AS zip3,
  date_trunc('day', i.interval_start_ts) AS bucket_start,
  coalesce(sum(i.value), 0.0) AS total_usage, count(i.value) AS interval_count,
  count(DISTINCT i.service_point_id) AS service_points
FROM std_intervals i
LEFT JOIN std_service_points s ON s.utility_id = i.utility_id AND s.service_point_id = i.service_point_id
WHERE i.interval_start_ts IS NOT NULL
GROUP BY ALL
""")
