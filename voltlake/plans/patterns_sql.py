"""Reference SQL (DuckDB dialect) for the usage pattern jobs."""

from __future__ import annotations

from voltlake.plans.experience_sql import SERVICE_POINTS_EXTERNAL_SQL, USAGE_SUMMARY_BY_CHANNEL_SQL
from voltlake.plans.standardized_sql import with_conformed

_DAILY = f"""
SELECT * REPLACE (round(total_usage, 6) AS total_usage) FROM ({USAGE_SUMMARY_BY_CHANNEL_SQL})
WHERE interval_count > 0 AND isfinite(total_usage) AND service_point_id <> 'UNKNOWN_SERVICE_POINT'
"""

USAGE_ANOMALIES_SQL = f"""
WITH ranged AS (
  SELECT utility_id, service_point_id, channel, bucket_start, total_usage,
    quantile_cont(total_usage, 0.25) OVER series AS q1, quantile_cont(total_usage, 0.75) OVER series AS q3,
    count(*) OVER series AS days
  FROM ({_DAILY}) WINDOW series AS (PARTITION BY utility_id, service_point_id, channel))
SELECT *, CASE WHEN total_usage > q3 THEN 'high' ELSE 'low' END AS direction FROM ranged
WHERE total_usage > q3 + 1.5 * (q3 - q1) + 0.000001 OR total_usage < q1 - 1.5 * (q3 - q1) - 0.000001
"""

LOW_USAGE_RANKING_SQL = f"""
WITH typical AS (
  SELECT utility_id, service_point_id, channel, count(*) AS days, round(median(total_usage), 6) AS typical_usage,
    min(pit_usage_value) AS lowest_reading
  FROM ({_DAILY}) GROUP BY ALL)
SELECT t.*, rank() OVER (PARTITION BY t.utility_id, t.channel ORDER BY typical_usage) AS usage_rank, s.city, s.state, s.zip
FROM typical t LEFT JOIN ({SERVICE_POINTS_EXTERNAL_SQL}) s
  ON s.utility_id = t.utility_id AND s.service_point_id = t.service_point_id
"""

USAGE_LOAD_PROFILE_SQL = with_conformed("""
, local AS (
  SELECT utility_id, service_point_id, channel, value,
    CASE WHEN utility_id = 'UTILITY1' THEN interval_start_ts AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York'
         ELSE interval_start_ts END AS local_ts
  FROM std_intervals WHERE service_point_id IS NOT NULL AND interval_start_ts IS NOT NULL AND isfinite(value))
SELECT utility_id, service_point_id, channel, dayofweek(local_ts) IN (0, 6) AS weekend,
  CASE WHEN utility_id = 'UTILITY1' THEN hour(local_ts) END AS local_hour, count(DISTINCT CAST(local_ts AS DATE)) AS days,
  sum(value) / count(DISTINCT CAST(local_ts AS DATE)) AS mean_usage, max(value) AS max_value
FROM local GROUP BY ALL
""")
