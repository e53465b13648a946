"""Reference SQL (DuckDB dialect) for usage by place and equipment."""

from __future__ import annotations

from voltlake.plans.experience_sql import USAGE_FACT_EXTERNAL_SQL

USAGE_CUBE_SQL = f"""
SELECT utility_id, month, channel,
  concat_ws(',', CASE WHEN grouping(town) = 0 THEN 'city' END, CASE WHEN grouping(meter_type) = 0 THEN 'meter_type' END,
            CASE WHEN grouping(meter_category) = 0 THEN 'meter_category' END) AS level,
  town AS city, meter_type, meter_category, coalesce(sum(value), 0.0) AS total_usage, count(value) AS interval_count,
  count(DISTINCT service_point_id) AS service_points
FROM (SELECT *, CAST(date_trunc('month', interval_start_ts) AS DATE) AS month, nullif(lower(trim(city)), '') AS town
      FROM ({USAGE_FACT_EXTERNAL_SQL}) WHERE interval_start_ts IS NOT NULL)
GROUP BY utility_id, month, channel, CUBE (town, meter_type, meter_category)
"""

AREA_PEAK_CONTRIBUTION_SQL = f"""
WITH fact AS (
  SELECT *, date_trunc('hour', interval_start_ts) AS hour FROM ({USAGE_FACT_EXTERNAL_SQL})
  WHERE service_point_id IS NOT NULL AND zip IS NOT NULL AND interval_start_ts IS NOT NULL AND isfinite(value)),
area AS (
  SELECT * FROM (SELECT utility_id, zip, channel, hour, round(sum(value), 6) AS area_usage FROM fact GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY utility_id, zip, channel ORDER BY area_usage DESC, hour) = 1),
own AS (SELECT utility_id, service_point_id, channel, zip, hour, round(sum(value), 6) AS usage FROM fact GROUP BY ALL)
SELECT o.utility_id, o.service_point_id, o.channel, o.zip, a.hour AS peak_hour, a.area_usage,
  coalesce(sum(o.usage) FILTER (WHERE o.hour = a.hour), 0) AS usage_at_peak, max(o.usage) AS own_peak
FROM own o JOIN area a ON a.utility_id = o.utility_id AND a.zip = o.zip AND a.channel IS NOT DISTINCT FROM o.channel
GROUP BY ALL
"""
