"""DuckDB SQL for the standardised sources, a second statement of the rules.

These common table expressions restate the parsing rules of
``roadlens.operators.standardise`` in plain SQL over the raw tables
(registered as views under their table names).  Queries' SQL statements are
built by prefixing these to a query body; the tests run both engines over the
same Parquet files and compare.
"""

from __future__ import annotations

# Day from the first ten characters, yyyy-MM-dd or yyyy/MM/dd.
def day_sql(col: str) -> str:
    head = f"substr({col}, 1, 10)"
    return (
        f"CASE WHEN regexp_matches({head}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
        f"OR regexp_matches({head}, '^\\d{{4}}/\\d{{2}}/\\d{{2}}$') "
        f"THEN TRY_CAST(replace({head}, '/', '-') AS DATE) END"
    )


def clock_minute_sql(col: str) -> str:
    pat = "'(\\d{2}):(\\d{2})(?::(\\d{2}))?$'"
    h = f"TRY_CAST(NULLIF(regexp_extract({col}, {pat}, 1), '') AS INTEGER)"
    m = f"TRY_CAST(NULLIF(regexp_extract({col}, {pat}, 2), '') AS INTEGER)"
    return f"CASE WHEN {h} <= 23 AND {m} <= 59 THEN {h} * 60 + {m} END"


def round_hour_sql(ts: str) -> str:
    return (
        f"(TIMESTAMP '1970-01-01 00:00:00' + to_hours(CAST(round_even(epoch_us({ts}) / 3600000000.0, 0) AS BIGINT)))"
    )


def floor_hour_sql(ts: str) -> str:
    return f"(TIMESTAMP '1970-01-01 00:00:00' + to_hours(CAST(floor(epoch_us({ts}) / 3600000000.0) AS BIGINT)))"


def geo_sql(col: str, idx: int) -> str:
    # JSON functions only ever see valid JSON (or NULL).
    col = f"(CASE WHEN json_valid({col}) THEN {col} END)"
    ok = (
        f"(json_type({col}) = 'OBJECT' "
        f"AND json_type({col}, '$.coordinates') = 'ARRAY' "
        f"AND json_array_length({col}, '$.coordinates') = 2 "
        f"AND json_type({col}, '$.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"AND json_type({col}, '$.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))"
    )
    return f"CASE WHEN {ok} THEN CAST(json_extract({col}, '$.coordinates[{idx}]') AS DOUBLE) END"


_WALL = (
    "'^(\\d{4})([-/])(\\d{2})[-/](\\d{2})"
    "(?:[T ](\\d{2}):(\\d{2})(?::(\\d{2})(\\.\\d+)?)?(?:Z|[+-]\\d{2}:?\\d{2})?)?$'"
)


def wall_clock_sql(col: str, keep_fraction: bool = True) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({col}, {_WALL}, {i})"

    day = f"TRY_CAST({g(1)} || '-' || {g(3)} || '-' || {g(4)} AS DATE)"
    h = f"COALESCE(TRY_CAST(NULLIF({g(5)}, '') AS INTEGER), 0)"
    m = f"COALESCE(TRY_CAST(NULLIF({g(6)}, '') AS INTEGER), 0)"
    s = f"COALESCE(TRY_CAST(NULLIF({g(7)}, '') AS INTEGER), 0)"
    frac = (
        f"COALESCE(TRY_CAST(NULLIF(rpad(substr({g(8)}, 2, 6), 6, '0'), '000000') AS BIGINT), 0)"
        if keep_fraction else "0"
    )
    same_sep = f"(substr({col}, 5, 1) = substr({col}, 8, 1))"
    return (
        f"CASE WHEN regexp_matches({col}, {_WALL}) AND {same_sep} AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
        f"THEN CAST({day} AS TIMESTAMP) + to_microseconds(CAST({h} AS BIGINT) * 3600000000 "
        f"+ CAST({m} AS BIGINT) * 60000000 + CAST({s} AS BIGINT) * 1000000 + {frac}) END"
    )


COUNTS_CLOCK_SQL = f"CAST({day_sql('count_date')} AS TIMESTAMP) + to_minutes({clock_minute_sql('start_time')})"

STD_COUNTS = f"""std_counts AS (
  SELECT count_id, {round_hour_sql('(' + COUNTS_CLOCK_SQL + ')')} AS timestamp, location_name,
         latitude AS lat, longitude AS lon, total_traffic_volume
  FROM tmc_counts)"""

STD_ERA5 = f"""std_era5 AS (
  SELECT grid_id, {round_hour_sql(wall_clock_sql('timestamp', keep_fraction=False))} AS timestamp,
         {geo_sql('geo', 0)} AS lon, {geo_sql('geo', 1)} AS lat,
         CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m - 273.15 END AS temp_c,
         sqrt(u_component_of_wind_10m * u_component_of_wind_10m + v_component_of_wind_10m * v_component_of_wind_10m) AS wind_speed,
         total_precipitation
  FROM era5_hourly)"""

STD_STATIONS = f"""std_stations AS (
  SELECT station_id,
         CASE WHEN local_hour BETWEEN 0 AND 23 THEN CAST({day_sql('local_date')} AS TIMESTAMP) + to_hours(local_hour) END AS timestamp,
         x AS lon, y AS lat, temperature, total_precipitation
  FROM station_hourly)"""

_KSI_H = "(CAST(time AS BIGINT) // 100)"
_KSI_M = "(CAST(time AS BIGINT) % 100)"
KSI_CLOCK_SQL = (
    f"CASE WHEN time >= 0 AND {_KSI_H} <= 23 AND {_KSI_M} <= 59 "
    f"THEN CAST({day_sql('date')} AS TIMESTAMP) + to_minutes({_KSI_H} * 60 + {_KSI_M}) END"
)

STD_KSI = f"""std_ksi AS (
  SELECT ksi_id, accnum, {round_hour_sql('(' + KSI_CLOCK_SQL + ')')} AS datetime,
         {geo_sql('geometry', 0)} AS lon, {geo_sql('geometry', 1)} AS lat,
         neighbourhood_158, injury, acclass
  FROM ksi_persons)"""

STD_COLLISIONS = f"""std_collisions AS (
  SELECT collision_id, {round_hour_sql(wall_clock_sql('occurrencedate'))} AS timestamp,
         x AS lon, y AS lat, neighbourhood, fatalities
  FROM police_collisions)"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    s_lat = f"sin(radians({lat2} - {lat1}) / 2)"
    s_lon = f"sin(radians({lon2} - {lon1}) / 2)"
    a = f"({s_lat} * {s_lat} + cos(radians({lat1})) * cos(radians({lat2})) * {s_lon} * {s_lon})"
    return f"(6371.0 * (2.0 * asin(CASE WHEN sqrt({a}) > 1.0 THEN 1.0 ELSE sqrt({a}) END)))"


def weather_summary_sql(t: str) -> str:
    return (
        f"CASE WHEN {t} IS NULL THEN 'Unknown' "
        f"WHEN {t} <= 0 THEN 'Snowy, ' || printf('%.1f', {t}) || '°C' "
        f"WHEN {t} >= 20 THEN 'Sunny, ' || printf('%.1f', {t}) || '°C' "
        f"ELSE 'Rainy, ' || printf('%.1f', {t}) || '°C' END"
    )


def level_sql(v: str) -> str:
    return f"CASE WHEN {v} > 100 THEN 'High' WHEN {v} > 50 THEN 'Medium' WHEN {v} > 0 THEN 'Low' END"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes)
