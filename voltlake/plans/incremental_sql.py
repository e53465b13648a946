"""Reference SQL (DuckDB dialect) for the incremental merges.

Applying monthly drops in order, each key ends with its last record in file
order over all drops.  For readings, a utility 2 record's service point is
that of its meter as stored after the record's own drop: the meter's last
record in a drop at or before it.
"""

from __future__ import annotations

from voltlake.plans.standardized_sql import (
    CONFORM_U1_METERS_SQL,
    CONFORM_U1_SERVICE_POINTS_SQL,
    CONFORM_U2_METERS_SQL,
    CONFORM_U2_SERVICE_POINTS_SQL,
    CONFORMED_CTES,
    end_ts,
)

_DROP = r"regexp_extract(src_file, '(?:^|/)([0-9]{4}-[0-9]{2})/', 1)"

SERVICE_POINT_UPSERT_SQL = f"""
WITH r AS ({CONFORM_U1_SERVICE_POINTS_SQL} UNION ALL BY NAME {CONFORM_U2_SERVICE_POINTS_SQL})
SELECT * EXCLUDE (src_file, src_line) FROM r
QUALIFY row_number() OVER (PARTITION BY utility_id, service_point_id ORDER BY src_file DESC, src_line DESC) = 1
"""

METER_UPSERT_SQL = f"""
WITH r AS ({CONFORM_U1_METERS_SQL} UNION ALL BY NAME {CONFORM_U2_METERS_SQL})
SELECT * EXCLUDE (src_file, src_line) FROM r
QUALIFY row_number() OVER (PARTITION BY utility_id, meter_id ORDER BY src_file DESC, src_line DESC) = 1
"""

_RECORDS = f"""
WITH {CONFORMED_CTES},
drops AS (SELECT DISTINCT {_DROP} AS d FROM utility1_intervals
          UNION SELECT DISTINCT {_DROP} FROM utility2_intervals),
meters_asof AS (
  SELECT d.d, m.meter_id, m.service_point_id FROM drops d
  JOIN meter_records m ON m.utility_id = 'UTILITY2' AND {_DROP.replace('src_file', 'm.src_file')} <= d.d
  QUALIFY row_number() OVER (PARTITION BY d.d, m.meter_id ORDER BY m.src_file DESC, m.src_line DESC) = 1),
u2_asof AS (
  SELECT r.* REPLACE (m.service_point_id AS service_point_id)
  FROM u2_parsed r LEFT JOIN meters_asof m
    ON m.d = {_DROP.replace('src_file', 'r.src_file')} AND m.meter_id = r.meter_id),
recs AS (SELECT * FROM u1_readings UNION ALL BY NAME SELECT * FROM u2_asof)
"""

INTERVAL_UPSERT_SQL = f"""{_RECORDS}
SELECT utility_id, service_point_id, meter_id, interval_start_ts,
  {end_ts('interval_start_ts', 'duration_seconds')} AS interval_end_ts,
  duration_seconds, value, quality, channel, last_update_time, exported_at
FROM recs
QUALIFY row_number() OVER (
  PARTITION BY utility_id, service_point_id, meter_id, interval_start_ts, channel
  ORDER BY src_file DESC, src_line DESC) = 1
"""

#: A drop changes a day's total by the difference between its readings and those stored before.
USAGE_SUMMARY_PUBLISH_SQL = f"""{_RECORDS}
, brought AS (
  SELECT *, {_DROP} AS "drop" FROM recs WHERE interval_start_ts IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY "drop", utility_id, service_point_id, meter_id, interval_start_ts, channel
    ORDER BY src_file DESC, src_line DESC) = 1),
steps AS (
  SELECT *, lag(value) OVER readings AS old_value, row_number() OVER readings = 1 AS is_new FROM brought
  WINDOW readings AS (PARTITION BY utility_id, service_point_id, meter_id, interval_start_ts, channel ORDER BY "drop")),
days AS (
  SELECT "drop", utility_id, coalesce(service_point_id, 'UNKNOWN_SERVICE_POINT') AS service_point_id,
    date_trunc('day', interval_start_ts) AS bucket_start, count_if(is_new) AS added,
    count_if(NOT is_new AND value IS DISTINCT FROM old_value) AS corrected,
    sum(coalesce(value, 0) - coalesce(old_value, 0)) AS more, count(value) - count(old_value) AS more_values
  FROM steps GROUP BY ALL),
totals AS (
  SELECT *, sum(more) OVER day AS new_total, sum(more_values) OVER day AS new_count, row_number() OVER day > 1 AS known
  FROM days WINDOW day AS (PARTITION BY utility_id, service_point_id, bucket_start ORDER BY "drop"))
SELECT "drop", utility_id, service_point_id, bucket_start, added, corrected,
  CASE WHEN known THEN round(new_total - more, 6) END AS old_total, CAST(CASE WHEN known THEN new_count - more_values END AS BIGINT) AS old_count,
  round(new_total, 6) AS new_total, CAST(new_count AS BIGINT) AS new_count
FROM totals WHERE added + corrected > 0
"""

INTERVAL_DROP_STREAM_SQL = INTERVAL_UPSERT_SQL

LANDING_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{u}' AS utility, '{f}' AS feed, src_file, count(*) AS records, max(src_line) AS max_line "
    f"FROM {u}_{f} GROUP BY src_file"
    for u in ("utility1", "utility2")
    for f in ("service_points", "meters", "intervals")
)

LANDING_STREAM_SQL = LANDING_LOAD_SQL
