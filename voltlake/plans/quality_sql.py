"""Reference SQL (DuckDB dialect) for the data-quality jobs."""

from __future__ import annotations

from voltlake.plans.experience_sql import USAGE_SUMMARY_DAILY_SQL
from voltlake.plans.standardized_sql import clean, number, with_conformed

DQ_FEED_COUNTS_SQL = """
SELECT 'utility1' AS utility, 'service_points' AS feed, count(*) AS records FROM utility1_service_points
UNION ALL SELECT 'utility1', 'meters', count(*) FROM utility1_meters
UNION ALL SELECT 'utility1', 'intervals', count(*) FROM utility1_intervals
UNION ALL SELECT 'utility2', 'service_points', count(*) FROM utility2_service_points
UNION ALL SELECT 'utility2', 'meters', count(*) FROM utility2_meters
UNION ALL SELECT 'utility2', 'intervals', count(*) FROM utility2_intervals
"""

_RAW_U2_KEYS = (
    f"SELECT {clean('meter_id')} AS meter_id, {clean('\"timestamp\"')} AS ts, "
    f"{clean('channel')} AS channel, value FROM utility2_intervals"
)

DQ_DUPLICATE_RATE_SQL = f"""
WITH k AS ({_RAW_U2_KEYS}),
t AS (SELECT (SELECT count(*) FROM k) AS raw_rows,
             (SELECT count(*) FROM (SELECT DISTINCT meter_id, ts, channel FROM k)) AS distinct_keys)
SELECT raw_rows, distinct_keys, raw_rows - distinct_keys AS duplicates,
  CASE WHEN raw_rows > 0 THEN 100.0 * (raw_rows - distinct_keys) / raw_rows END AS duplicate_pct
FROM t
"""

DQ_CONFLICTING_DUPLICATES_SQL = f"""
WITH k AS (SELECT meter_id, ts AS "timestamp", channel, {number('value', True)} AS v FROM ({_RAW_U2_KEYS}))
SELECT meter_id, "timestamp", channel, count(*) AS records, count(DISTINCT v) AS distinct_values,
  count(DISTINCT v) > 1 AS conflicting
FROM k GROUP BY ALL HAVING count(*) > 1
"""


def _per_utility(layer: str, source: str) -> str:
    return (
        f"SELECT '{layer}' AS layer, count(*) FILTER (WHERE utility_id = 'UTILITY1') AS utility1, "
        f"count(*) FILTER (WHERE utility_id = 'UTILITY2') AS utility2, "
        f"count(*) FILTER (WHERE utility_id IN ('UTILITY1', 'UTILITY2')) AS total FROM {source}"
    )


DQ_LAYER_COUNTS_SQL = with_conformed(
    " UNION ALL ".join([
        _per_utility("service_points", "std_service_points"),
        _per_utility("meters", "std_meters"),
        _per_utility("intervals", "std_intervals"),
        _per_utility(
            "usage_fact",
            "(SELECT coalesce(i.utility_id, 'UNKNOWN_UTILITY') AS utility_id FROM std_intervals i "
            "LEFT JOIN std_meters m ON m.utility_id = i.utility_id AND m.meter_id = i.meter_id "
            "LEFT JOIN std_service_points s ON s.utility_id = i.utility_id "
            "AND s.service_point_id = i.service_point_id)",
        ),
        _per_utility(
            "usage_summary",
            "(SELECT DISTINCT coalesce(utility_id, 'UNKNOWN_UTILITY') AS utility_id, "
            "coalesce(service_point_id, 'UNKNOWN_SERVICE_POINT') AS sp, "
            "date_trunc('day', interval_start_ts) AS d FROM std_intervals WHERE interval_start_ts IS NOT NULL)",
        ),
    ])
)

DQ_ORPHAN_METERS_SQL = with_conformed("""
SELECT count(*) AS orphan_meter_ids FROM (
  SELECT DISTINCT meter_id FROM std_intervals WHERE meter_id IS NOT NULL
  EXCEPT SELECT meter_id FROM std_meters WHERE meter_id IS NOT NULL)
""")

_ORPHAN_IDS = """
orphan_ids AS (
  SELECT DISTINCT service_point_id FROM std_intervals WHERE service_point_id IS NOT NULL
  EXCEPT SELECT service_point_id FROM std_service_points WHERE service_point_id IS NOT NULL)
"""

DQ_ORPHAN_SERVICE_POINTS_SQL = with_conformed(f""",
{_ORPHAN_IDS}
SELECT (SELECT count(*) FROM orphan_ids) AS orphan_ids,
  (SELECT count(*) FROM std_intervals WHERE service_point_id IS NULL
      OR service_point_id IN (SELECT service_point_id FROM orphan_ids)) AS orphan_rows
""")

DQ_ORPHANS_BY_UTILITY_SQL = with_conformed("""
SELECT utility_id, count(*) AS orphan_ids FROM (
  SELECT DISTINCT utility_id, service_point_id FROM std_intervals i
  WHERE service_point_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM std_service_points s WHERE s.utility_id = i.utility_id AND s.service_point_id = i.service_point_id))
GROUP BY utility_id
""")

ORPHAN_SERVICE_POINT_REPORT_SQL = with_conformed("""
SELECT utility_id, service_point_id, count(*) AS readings, count(DISTINCT meter_id) AS meters,
  min(interval_start_ts) AS first_start, max(interval_start_ts) AS last_start
FROM std_intervals i
WHERE service_point_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM std_service_points s WHERE s.utility_id = i.utility_id AND s.service_point_id = i.service_point_id)
GROUP BY ALL
""")

DQ_COMPLETENESS_SQL = with_conformed(""",
c AS (
  SELECT 'intervals' AS table_name, 'service_point_id' AS column_name, count(service_point_id) AS n, count(*) AS r FROM std_intervals
  UNION ALL SELECT 'intervals', 'meter_id', count(meter_id), count(*) FROM std_intervals
  UNION ALL SELECT 'intervals', 'interval_start_ts', count(interval_start_ts), count(*) FROM std_intervals
  UNION ALL SELECT 'intervals', 'value', count(value), count(*) FROM std_intervals
  UNION ALL SELECT 'meters', 'meter_id', count(meter_id), count(*) FROM std_meters
  UNION ALL SELECT 'meters', 'service_point_id', count(service_point_id), count(*) FROM std_meters
  UNION ALL SELECT 'service_points', 'service_point_id', count(service_point_id), count(*) FROM std_service_points
  UNION ALL SELECT 'service_points', 'city', count(city), count(*) FROM std_service_points
  UNION ALL SELECT 'service_points', 'zip', count(zip), count(*) FROM std_service_points)
SELECT table_name, column_name, CASE WHEN r > 0 THEN 100.0 * n / r END AS pct_non_null,
  coalesce(CASE WHEN r > 0 THEN 100.0 * n / r END = 100, false) AS complete
FROM c
""")

DQ_NULL_KEYS_SQL = with_conformed("""
SELECT 'intervals' AS table_name, count(*) FILTER (WHERE service_point_id IS NULL) AS null_service_point_rows FROM std_intervals
UNION ALL SELECT 'meters', count(*) FILTER (WHERE service_point_id IS NULL) FROM std_meters
""")

DQ_METER_LINKAGE_RATE_SQL = with_conformed(""",
l AS (SELECT count(*) AS readings, count(m.meter_id) AS linked FROM std_intervals i
      LEFT JOIN std_meters m ON m.utility_id = i.utility_id AND m.meter_id = i.meter_id)
SELECT readings, linked, CASE WHEN readings > 0 THEN 100.0 * linked / readings END AS linked_pct FROM l
""")

DQ_METER_SERVICE_POINT_COVERAGE_SQL = with_conformed(""",
m AS (SELECT count(*) AS meters, count(service_point_id) AS with_service_point FROM std_meters)
SELECT meters, with_service_point, CASE WHEN meters > 0 THEN 100.0 * with_service_point / meters END AS pct FROM m
""")

DQ_VALUE_PROFILE_SQL = with_conformed("""
SELECT min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
  quantile_cont(value, 0.5) AS median_value, count(*) FILTER (WHERE value = 0) AS zeros,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE value = 0) / count(*) END AS zero_pct,
  count(*) FILTER (WHERE value < 0) AS negatives
FROM std_intervals
""")

DQ_IQR_OUTLIERS_SQL = with_conformed(""",
q AS (SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM std_intervals)
SELECT q1, q3,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (
    WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) / count(*) END AS outlier_pct
FROM std_intervals, q GROUP BY q1, q3
""")

DQ_TIMESTAMP_PROFILE_SQL = with_conformed("""
SELECT min(interval_start_ts) AS min_start, max(interval_start_ts) AS max_start,
  CAST(floor((epoch_us(max(interval_start_ts)) - epoch_us(min(interval_start_ts))) / 86400000000) AS BIGINT) AS span_days,
  count(*) FILTER (WHERE interval_start_ts IS NULL) AS null_starts,
  count(*) FILTER (WHERE interval_start_ts < TIMESTAMP '2020-01-01') AS pre_2020
FROM std_intervals
""")

DQ_CHANNEL_PROFILE_SQL = with_conformed("""
SELECT utility_id, channel, count(*) AS readings, count(*) FILTER (WHERE value IS NULL) AS null_values,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
  count(*) FILTER (WHERE value < 0) AS negatives
FROM std_intervals GROUP BY ALL
""")

DQ_DROP_LATENESS_SQL = with_conformed(""",
r AS (SELECT utility_id, regexp_extract(src_file, '(?:^|/)([0-9]{4}-[0-9]{2})/', 1) AS "drop",
        interval_start_ts FROM (SELECT * FROM u1_readings UNION ALL BY NAME SELECT * FROM u2_parsed)),
a AS (SELECT utility_id, "drop", count(*) AS records, count(interval_start_ts) AS parsed_starts,
        count(*) FILTER (WHERE strftime(interval_start_ts, '%Y-%m') < "drop") AS late_records
      FROM r GROUP BY ALL)
SELECT *, CASE WHEN parsed_starts > 0 THEN 100.0 * late_records / parsed_starts END AS late_pct FROM a
""")

DQ_LINKAGE_RATE_SQL = with_conformed(f""",
{_ORPHAN_IDS},
l AS (SELECT count(*) AS readings,
        count(*) FILTER (WHERE service_point_id IS NOT NULL
                         AND service_point_id NOT IN (SELECT service_point_id FROM orphan_ids)) AS ready_rows
      FROM std_intervals)
SELECT readings, ready_rows, CASE WHEN readings > 0 THEN 100.0 * ready_rows / readings END AS ready_pct FROM l
""")

DQ_KEY_VIOLATIONS_SQL = with_conformed("""
SELECT utility_id, service_point_id, count(*) AS rows FROM std_service_points
GROUP BY ALL HAVING service_point_id IS NULL OR count(*) > 1
""")

DQ_FOREIGN_KEY_VIOLATIONS_SQL = with_conformed("""
SELECT utility_id, meter_id, count(*) AS readings FROM std_intervals i
WHERE NOT EXISTS (SELECT 1 FROM std_meters m WHERE m.utility_id = i.utility_id AND m.meter_id = i.meter_id)
GROUP BY ALL
""")

_SUMMARY = USAGE_SUMMARY_DAILY_SQL

DQ_SUMMARY_PROFILE_SQL = f"""
SELECT count(*) AS summary_rows, count(DISTINCT service_point_id) AS service_points,
  avg(total_usage) AS mean_total_usage, max(peak_usage_value) AS max_peak_usage, count(*) = 0 AS is_empty
FROM ({_SUMMARY})
"""

DQ_ISSUES_SQL = f"""
WITH o AS ({DQ_ORPHAN_SERVICE_POINTS_SQL}), d AS ({DQ_DUPLICATE_RATE_SQL}), v AS ({DQ_VALUE_PROFILE_SQL})
SELECT 'orphan_service_points' AS rule, CAST(orphan_ids AS DOUBLE) AS observed FROM o WHERE orphan_ids > 0
UNION ALL SELECT 'duplicate_rate', duplicate_pct FROM d WHERE duplicate_pct > 50
UNION ALL SELECT 'negative_values', CAST(negatives AS DOUBLE) FROM v WHERE negatives > 0
"""

ORPHAN_QUARANTINE_SQL = with_conformed("""
SELECT utility_id, service_point_id, meter_id, interval_start_ts,
  CASE WHEN interval_start_ts IS NOT NULL THEN make_timestamp(epoch_us(interval_start_ts)
       + CAST(round(coalesce(duration_seconds, 0) * 1000000) AS BIGINT)) END AS interval_end_ts,
  duration_seconds, value, quality, channel, last_update_time, exported_at,
  CASE WHEN service_point_id IS NULL THEN 'no_service_point' ELSE 'unknown_service_point' END AS reason
FROM std_intervals i
WHERE service_point_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM std_service_points s WHERE s.utility_id = i.utility_id AND s.service_point_id = i.service_point_id)
""")

PROMOTION_GATE_SQL = f"""
SELECT count(*) AS issues, count(*) = 0 AS promoted FROM ({DQ_ISSUES_SQL})
"""

STANDARDIZED_BUILD_SQL = with_conformed(f""",
{_ORPHAN_IDS}
SELECT 'feed_records' AS metric, 'utility1/service_points' AS scope, (SELECT count(*) FROM utility1_service_points) AS count, CAST(NULL AS TIMESTAMP) AS ts
UNION ALL SELECT 'feed_records', 'utility1/meters', (SELECT count(*) FROM utility1_meters), NULL
UNION ALL SELECT 'feed_records', 'utility1/intervals', (SELECT count(*) FROM utility1_intervals), NULL
UNION ALL SELECT 'feed_records', 'utility2/service_points', (SELECT count(*) FROM utility2_service_points), NULL
UNION ALL SELECT 'feed_records', 'utility2/meters', (SELECT count(*) FROM utility2_meters), NULL
UNION ALL SELECT 'feed_records', 'utility2/intervals', (SELECT count(*) FROM utility2_intervals), NULL
UNION ALL SELECT 'service_points', 'UTILITY1', (SELECT count(*) FROM std_service_points WHERE utility_id = 'UTILITY1'), NULL
UNION ALL SELECT 'service_points', 'UTILITY2', (SELECT count(*) FROM std_service_points WHERE utility_id = 'UTILITY2'), NULL
UNION ALL SELECT 'meters', 'UTILITY1', (SELECT count(*) FROM std_meters WHERE utility_id = 'UTILITY1'), NULL
UNION ALL SELECT 'meters', 'UTILITY2', (SELECT count(*) FROM std_meters WHERE utility_id = 'UTILITY2'), NULL
UNION ALL SELECT 'intervals', 'UTILITY1', (SELECT count(*) FROM std_intervals WHERE utility_id = 'UTILITY1'), NULL
UNION ALL SELECT 'intervals', 'UTILITY2', (SELECT count(*) FROM std_intervals WHERE utility_id = 'UTILITY2'), NULL
UNION ALL SELECT 'orphan_service_point_ids', 'all', (SELECT count(*) FROM orphan_ids), NULL
UNION ALL SELECT 'orphan_interval_rows', 'all', (SELECT count(*) FROM std_intervals WHERE service_point_id IS NULL
      OR service_point_id IN (SELECT service_point_id FROM orphan_ids)), NULL
UNION ALL SELECT 'intervals_null_service_point', 'all', (SELECT count(*) FROM std_intervals WHERE service_point_id IS NULL), NULL
UNION ALL SELECT 'meters_null_service_point', 'all', (SELECT count(*) FROM std_meters WHERE service_point_id IS NULL), NULL
UNION ALL SELECT 'min_start', 'all', NULL, (SELECT min(interval_start_ts) FROM std_intervals)
UNION ALL SELECT 'max_start', 'all', NULL, (SELECT max(interval_start_ts) FROM std_intervals)
""")
