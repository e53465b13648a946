"""Reference SQL (DuckDB dialect) for the conform and standardize jobs.

Written independently of the Spark plans - window ``row_number`` dedup instead
of ``min_by`` aggregation, native ``TRY_CAST`` parsing - so tests can compare
the two.  The landing tables are visible under their own names
(``utility1_intervals``, ...).  Timestamps come out as naive UTC.
"""

from __future__ import annotations

from voltlake.functions.nulls import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def clean(col: str) -> str:
    """Cell text, NULL when it is a null token."""
    return f"(CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END)"


_DEC = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
_INF = r"^\s*[+-]?(?i:inf|infinity)\s*$"
_ISO = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]{1,9})?)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)


def number(col: str, infinite: bool) -> str:
    c = clean(col)
    finite = (
        f"(CASE WHEN regexp_matches({c}, '{_DEC}') THEN "
        f"TRY_CAST(regexp_extract({c}, '{_DEC}', 1) AS DOUBLE) END)"
    )
    finite = f"(CASE WHEN isfinite({finite}) THEN {finite} END)"
    if not infinite:
        return finite
    inf = (
        f"(CASE WHEN regexp_matches({c}, '{_INF}') THEN "
        f"(CASE WHEN ltrim({c}) LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END)"
    )
    return f"coalesce({finite}, {inf})"


def iso_instant(col: str) -> str:
    c = clean(col)
    off = f"regexp_extract({c}, '{_ISO}', 4)"
    offd = f"replace({off}, ':', '')"
    offset = (
        f"(CASE WHEN {off} IN ('', 'Z') THEN '+00:00' WHEN length({offd}) = 3 THEN {offd} || ':00' "
        f"ELSE substr({offd}, 1, 3) || ':' || substr({offd}, 4, 2) END)"
    )
    hm = f"regexp_extract({c}, '{_ISO}', 2)"
    sec = f"regexp_extract({c}, '{_ISO}', 3)"
    canonical = (
        f"regexp_extract({c}, '{_ISO}', 1) || ' ' || (CASE WHEN {hm} = '' THEN '00:00' ELSE {hm} END) "
        f"|| (CASE WHEN {sec} = '' THEN ':00' ELSE {sec} END) || {offset}"
    )
    return (
        f"(CASE WHEN regexp_matches({c}, '{_ISO}') THEN "
        f"(TRY_CAST({canonical} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"
    )


def compact_date(col: str) -> str:
    c = clean(col)
    return (
        f"(CASE WHEN regexp_matches({c}, '^[0-9]{{8}}$') THEN "
        f"CAST(TRY_CAST(substr({c},1,4) || '-' || substr({c},5,2) || '-' || substr({c},7,2) AS DATE) AS TIMESTAMP) END)"
    )


def end_ts(start: str, dur: str) -> str:
    return (
        f"(CASE WHEN {start} IS NOT NULL THEN make_timestamp(epoch_us({start}) + "
        f"CAST(round(coalesce({dur}, 0) * 1000000) AS BIGINT)) END)"
    )


CONFORM_U1_SERVICE_POINTS_SQL = f"""
SELECT 'UTILITY1' AS utility_id, {clean('service_point_id')} AS service_point_id,
  {clean('service_point_number')} AS service_point_number, CAST(NULL AS VARCHAR) AS house_num,
  {clean('service_point_street')} AS street, CAST(NULL AS VARCHAR) AS house_supp,
  {clean('service_point_city')} AS city, {clean('service_point_zip')} AS zip,
  {clean('service_point_state')} AS state, {clean('installed_at')} AS installed_at,
  {clean('removed_at')} AS removed_at, {clean('created')} AS created_at, {clean('updated')} AS updated_at,
  src_file, src_line
FROM utility1_service_points
"""

CONFORM_U2_SERVICE_POINTS_SQL = f"""
SELECT 'UTILITY2' AS utility_id, {clean('premise_id')} AS service_point_id,
  CAST(NULL AS VARCHAR) AS service_point_number, {clean('premise_house_num')} AS house_num,
  {clean('premise_street')} AS street, {clean('premise_house_supp')} AS house_supp,
  {clean('premise_city')} AS city, {clean('premise_zip')} AS zip, {clean('premise_region')} AS state,
  CAST(NULL AS VARCHAR) AS installed_at, CAST(NULL AS VARCHAR) AS removed_at,
  {clean('created_date')} AS created_at, CAST(NULL AS VARCHAR) AS updated_at, src_file, src_line
FROM utility2_service_points
"""

CONFORM_U1_METERS_SQL = f"""
SELECT 'UTILITY1' AS utility_id, {clean('meter_id')} AS meter_id, {clean('meter_id')} AS serial_number,
  {clean('meter_type')} AS meter_type, {clean('meter_category')} AS meter_category,
  CAST(NULL AS VARCHAR) AS service_point_id, CAST(NULL AS VARCHAR) AS installed_at,
  CAST(NULL AS VARCHAR) AS removed_at, CAST(NULL AS VARCHAR) AS created_at,
  CAST(NULL AS VARCHAR) AS updated_at, src_file, src_line
FROM utility1_meters
"""

CONFORM_U2_METERS_SQL = f"""
SELECT 'UTILITY2' AS utility_id, {clean('meter_id')} AS meter_id, {clean('meter_number')} AS serial_number,
  {clean('meter_type')} AS meter_type, {clean('meter_channel')} AS meter_category,
  {clean('premise_id')} AS service_point_id, {clean('installed_at')} AS installed_at,
  {clean('removed_at')} AS removed_at, {clean('created')} AS created_at, {clean('updated')} AS updated_at,
  src_file, src_line
FROM utility2_meters
"""

_U1_READINGS = f"""
SELECT 'UTILITY1' AS utility_id, {clean('service_delivery_point_id')} AS service_point_id,
  {clean('meter_id')} AS meter_id, {iso_instant('"timestamp"')} AS interval_start_ts,
  {number('duration', False)} AS duration_seconds, {number('value', True)} AS value,
  {clean('quality')} AS quality, {clean('channel')} AS channel,
  {clean('last_update_time')} AS last_update_time, {clean('exported_at')} AS exported_at, src_file, src_line
FROM utility1_intervals
"""

_U2_READINGS = f"""
SELECT 'UTILITY2' AS utility_id, CAST(NULL AS VARCHAR) AS service_point_id,
  {clean('meter_id')} AS meter_id, {compact_date('"timestamp"')} AS interval_start_ts,
  {number('duration', False)} AS duration_seconds, {number('value', True)} AS value,
  {clean('quality')} AS quality, {clean('channel')} AS channel,
  CAST(NULL AS VARCHAR) AS last_update_time, CAST(NULL AS VARCHAR) AS exported_at, src_file, src_line
FROM utility2_intervals
"""

_INTERVAL_COLS = (
    "utility_id, service_point_id, meter_id, interval_start_ts, "
    "{end} AS interval_end_ts, duration_seconds, value, quality, channel, last_update_time, exported_at"
)


def _with_end(prefix: str = "") -> str:
    return _INTERVAL_COLS.format(end=end_ts(f"{prefix}interval_start_ts", f"{prefix}duration_seconds"))


# Common table expressions every derived query starts from.
CONFORMED_CTES = f"""
sp_records AS ({CONFORM_U1_SERVICE_POINTS_SQL} UNION ALL BY NAME {CONFORM_U2_SERVICE_POINTS_SQL}),
std_service_points AS (
  SELECT * FROM sp_records
  QUALIFY row_number() OVER (PARTITION BY utility_id, service_point_id ORDER BY src_file, src_line) = 1),
meter_records AS ({CONFORM_U1_METERS_SQL} UNION ALL BY NAME {CONFORM_U2_METERS_SQL}),
std_meters AS (
  SELECT * FROM meter_records
  QUALIFY row_number() OVER (PARTITION BY utility_id, meter_id ORDER BY src_file, src_line) = 1),
u1_readings AS ({_U1_READINGS}),
u2_parsed AS ({_U2_READINGS}),
u2_readings AS (
  SELECT r.* REPLACE (m.service_point_id AS service_point_id)
  FROM u2_parsed r LEFT JOIN std_meters m ON m.utility_id = 'UTILITY2' AND m.meter_id = r.meter_id),
reading_records AS (SELECT * FROM u1_readings UNION ALL BY NAME SELECT * FROM u2_readings),
ranked_readings AS (
  SELECT *,
    row_number() OVER (PARTITION BY utility_id, service_point_id, meter_id, interval_start_ts, channel
                       ORDER BY src_file, src_line) AS first_rank,
    row_number() OVER (PARTITION BY utility_id, service_point_id, meter_id, interval_start_ts, channel
                       ORDER BY src_file DESC, src_line DESC) AS last_rank
  FROM reading_records),
std_intervals AS (SELECT * EXCLUDE (first_rank, last_rank) FROM ranked_readings WHERE first_rank = 1),
lww_intervals AS (SELECT * EXCLUDE (first_rank, last_rank) FROM ranked_readings WHERE last_rank = 1)
"""


def with_conformed(select: str) -> str:
    return f"WITH {CONFORMED_CTES}\n{select}"


CONFORM_U1_INTERVALS_SQL = f"""
WITH r AS ({_U1_READINGS})
SELECT {_with_end()}, src_file, src_line FROM r
"""

CONFORM_U2_INTERVALS_SQL = with_conformed(f"SELECT {_with_end()}, src_file, src_line FROM u2_readings")

STANDARDIZE_SERVICE_POINTS_SQL = with_conformed(
    "SELECT * EXCLUDE (src_file, src_line) FROM std_service_points"
)
STANDARDIZE_METERS_SQL = with_conformed("SELECT * EXCLUDE (src_file, src_line) FROM std_meters")
STANDARDIZE_INTERVALS_SQL = with_conformed(f"SELECT {_with_end()} FROM std_intervals")
LAST_WRITE_WINS_INTERVALS_SQL = with_conformed(f"SELECT {_with_end()} FROM lww_intervals")

INFER_UTILITY_CHECK_SQL = with_conformed("""
SELECT 'service_point' AS entity, utility_id AS source_utility, service_point_id AS id,
  CASE WHEN starts_with(service_point_id, 'SP-') THEN 'UTILITY1' ELSE 'UTILITY2' END AS inferred_utility,
  (CASE WHEN starts_with(service_point_id, 'SP-') THEN 'UTILITY1' ELSE 'UTILITY2' END) = utility_id AS agrees
FROM std_service_points WHERE service_point_id IS NOT NULL
UNION ALL
SELECT 'meter', utility_id, meter_id,
  CASE WHEN starts_with(coalesce(service_point_id, meter_id), 'SP-')
         OR starts_with(coalesce(service_point_id, meter_id), 'MTR-') THEN 'UTILITY1' ELSE 'UTILITY2' END,
  (CASE WHEN starts_with(coalesce(service_point_id, meter_id), 'SP-')
         OR starts_with(coalesce(service_point_id, meter_id), 'MTR-') THEN 'UTILITY1' ELSE 'UTILITY2' END) = utility_id
FROM std_meters WHERE meter_id IS NOT NULL
""")
