"""Reference SQL (DuckDB dialect) for the delivery jobs."""

from __future__ import annotations

from voltlake.plans.standardized_sql import with_conformed

_DROP = r"regexp_extract(src_file, '(?:^|/)([0-9]{4}-[0-9]{2})/', 1)"
_STATE = "(service_point_number, house_num, street, house_supp, city, zip, state, installed_at, removed_at, created_at, updated_at)"

SERVICE_POINT_HISTORY_SQL = with_conformed(f"""
, sent AS (
  SELECT *, {_DROP} AS drop_month FROM sp_records
  QUALIFY row_number() OVER (PARTITION BY utility_id, service_point_id, drop_month ORDER BY src_file DESC, src_line DESC) = 1),
compared AS (
  SELECT *, row_number() OVER by_drop AS place, lag({_STATE.replace('(', 'row(')}) OVER by_drop AS earlier
  FROM sent WINDOW by_drop AS (PARTITION BY utility_id, service_point_id ORDER BY drop_month))
SELECT * EXCLUDE (src_file, src_line, drop_month, place, earlier), drop_month AS from_drop,
  lead(drop_month) OVER (PARTITION BY utility_id, service_point_id ORDER BY drop_month) AS to_drop
FROM compared WHERE place = 1 OR {_STATE.replace('(', 'row(')} IS DISTINCT FROM earlier
""")

DQ_INTERVAL_GAPS_SQL = with_conformed("""
, usable AS (
  SELECT *, CAST(interval_start_ts AS DATE) AS day FROM reading_records
  WHERE meter_id IS NOT NULL AND channel IS NOT NULL AND interval_start_ts IS NOT NULL),
lengths AS (
  SELECT utility_id, meter_id, channel, duration_seconds AS interval_seconds FROM usable
  WHERE duration_seconds >= 1 GROUP BY utility_id, meter_id, channel, duration_seconds
  QUALIFY row_number() OVER (PARTITION BY utility_id, meter_id, channel ORDER BY count(*) DESC, duration_seconds) = 1),
days AS (
  SELECT utility_id, meter_id, channel, day,
    CASE WHEN utility_id = 'UTILITY1' THEN count(DISTINCT interval_start_ts) ELSE count(*) END AS received
  FROM usable GROUP BY utility_id, meter_id, channel, day),
spans AS (
  SELECT utility_id, meter_id, channel, min(day) AS low, max(day) AS high FROM days
  WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' GROUP BY ALL),
calendar AS (
  SELECT utility_id, meter_id, channel, CAST(unnest(generate_series(low, high, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
  UNION SELECT utility_id, meter_id, channel, day FROM days)
SELECT c.*, interval_seconds, CAST(floor(86400 / interval_seconds) AS BIGINT) AS expected, coalesce(received, 0) AS received,
  CAST(floor(86400 / interval_seconds) AS BIGINT) - coalesce(received, 0) AS missing
FROM calendar c LEFT JOIN days USING (utility_id, meter_id, channel, day) LEFT JOIN lengths USING (utility_id, meter_id, channel)
""")

METER_PLACEMENTS_SQL = with_conformed("""
, placed AS (
  SELECT utility_id, meter_id, service_point_id, count(*) AS readings, min(interval_start_ts) AS first_start,
    max(interval_start_ts) AS last_start
  FROM std_intervals WHERE meter_id IS NOT NULL AND service_point_id IS NOT NULL GROUP BY ALL)
SELECT p.*, EXISTS (SELECT 1 FROM std_meters m WHERE m.utility_id = p.utility_id AND m.meter_id = p.meter_id) AS registered
FROM placed p
UNION ALL
SELECT utility_id, meter_id, NULL, 0, NULL, NULL, true FROM std_meters m
WHERE meter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM placed p WHERE p.utility_id = m.utility_id AND p.meter_id = m.meter_id)
""")

DQ_DROP_TREND_SQL = with_conformed(f"""
, r AS (
  SELECT utility_id, {_DROP} AS drop_month, value, isfinite(value) AS finite, NOT EXISTS (
    SELECT 1 FROM std_service_points s WHERE s.utility_id = i.utility_id AND s.service_point_id = i.service_point_id) AS orphan
  FROM reading_records i),
drops AS (
  SELECT utility_id, drop_month, count(*) AS readings, 100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS null_value_pct,
    100.0 * count(*) FILTER (WHERE orphan) / count(*) AS orphan_pct, min(value) FILTER (WHERE finite) AS min_value,
    max(value) FILTER (WHERE finite) AS max_value
  FROM r GROUP BY ALL),
paired AS (
  SELECT d.*, b.null_value_pct AS null_before, b.orphan_pct AS orphan_before, b.min_value AS low, b.max_value AS high
  FROM drops d LEFT JOIN drops b ON b.utility_id = d.utility_id AND b.drop_month = (
    SELECT max(drop_month) FROM drops x WHERE x.utility_id = d.utility_id AND x.drop_month < d.drop_month))
SELECT utility_id, drop_month AS "drop", readings, null_value_pct, orphan_pct, min_value, max_value,
  null_value_pct - null_before AS null_value_change, orphan_pct - orphan_before AS orphan_change,
  CASE WHEN low IS NOT NULL THEN (
    SELECT count(*) FROM r WHERE r.utility_id = p.utility_id AND r.drop_month = p.drop_month AND finite AND (value < low OR value > high)
  ) END AS out_of_range
FROM paired p
""")
