"""The merged five-source table: counts joined to grid weather, station
weather, serious collisions and police collisions on (floored hour, position
rounded to 3 decimals), then gaps forward-filled.

Plan shape: every source is a narrow projection and range filter of its scan;
the four left joins share the key (datetime_hour, lat_round, lon_round), so
after the first exchange the later joins keep that partitioning and only the
right sides shuffle.  The fill is bucketed (``roadlens.operators.fill``), so no
window runs over the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.functions import spatial as S
from roadlens.functions import temporal as T
from roadlens.operators.fill import forward_fill, quantile_buckets
from roadlens.operators.standardise import with_count_clock, with_geojson_point
from roadlens.plans.standardised import STUDY_END, STUDY_START, in_study_range
from roadlens.session import stored
from roadlens.sources import read_table
from roadlens.sources.sinks import write_table
from roadlens.plans.standard_sql import (
    COUNTS_CLOCK_SQL, KSI_CLOCK_SQL, day_sql, floor_hour_sql, geo_sql, wall_clock_sql,
)

KEYS = ["datetime_hour", "lat_round", "lon_round"]
MERGED_COLUMNS = [
    "datetime_hour", "lat_round", "lon_round", "location_name", "temperature_2m",
    "total_precipitation_x", "u_component_of_wind_10m", "v_component_of_wind_10m",
    "temperature", "total_precipitation_y", "neighbourhood_158", "injury", "acclass",
    "neighbourhood", "fatalities",
]
ORDER = ["count_id", "grid_id", "station_id", "ksi_id", "collision_id"]
# Revised counts can share a count_id with another key or name; these break
# such ties so that the fill is deterministic.
TIE_BREAK = ["datetime_hour", "lat_round", "lon_round", "location_name"]
VALUES = MERGED_COLUMNS[3:]


def _keyed(df: DataFrame, t, lat, lon, start: str | None, end: str | None, filter_on=None) -> DataFrame:
    """Add the join keys; keep rows whose time lies in the study range."""
    out = df.withColumns({
        "datetime_hour": T.floor_hour(t),
        "lat_round": S.round_half_even(lat, 3),
        "lon_round": S.round_half_even(lon, 3),
    })
    if start is not None:
        out = out.filter(in_study_range(filter_on if filter_on is not None else t, start, end))
    return out


def merged_sources(spark: SparkSession, data_dir: str, start: str | None = STUDY_START,
                   end: str | None = STUDY_END) -> dict[str, DataFrame]:
    """The five keyed, range-filtered sources with the columns the join keeps.

    With ``start=None`` no date filter is applied.
    """
    tmc = with_count_clock(read_table(spark, data_dir, "tmc_counts"))
    counts = _keyed(
        tmc, F.col("_clock"), F.col("latitude"), F.col("longitude"), start, end,
        filter_on=T.parse_day("count_date").cast("timestamp_ntz"),
    ).select("count_id", *KEYS, "location_name", "loaded_at", "total_traffic_volume")

    era5_raw = with_geojson_point(read_table(spark, data_dir, "era5_hourly"), "geo")
    era5 = _keyed(era5_raw, T.parse_wall_clock("timestamp", keep_fraction=False), F.col("lat"), F.col("lon"),
                  start, end).select(
        "grid_id", *KEYS, "temperature_2m", F.col("total_precipitation").alias("total_precipitation_x"),
        "u_component_of_wind_10m", "v_component_of_wind_10m",
    )

    st_raw = read_table(spark, data_dir, "station_hourly")
    stations = _keyed(st_raw, T.day_at_hour("local_date", "local_hour"), F.col("y"), F.col("x"), start, end).select(
        "station_id", *KEYS, "temperature", F.col("total_precipitation").alias("total_precipitation_y"),
    )

    ksi_raw = with_geojson_point(read_table(spark, data_dir, "ksi_persons"), "geometry")
    ksi = _keyed(ksi_raw, T.day_at_hhmm("date", "time"), F.col("lat"), F.col("lon"), start, end).select(
        "ksi_id", "accnum", *KEYS, "neighbourhood_158", "injury", "acclass",
    )

    pol_raw = read_table(spark, data_dir, "police_collisions")
    police = _keyed(pol_raw, T.parse_wall_clock("occurrencedate"), F.col("y"), F.col("x"), start, end).select(
        "collision_id", *KEYS, "neighbourhood", "fatalities",
    )
    return {"counts": counts, "era5": era5, "stations": stations, "ksi": ksi, "police": police}


def joined_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts left-joined to the four other sources; every match makes a row.
    Rows with a NULL key are dropped (before the joins, which is equivalent)."""
    src = merged_sources(spark, data_dir)
    counts = src["counts"].na.drop(subset=KEYS).drop("loaded_at", "total_traffic_volume")
    out = counts
    for name in ("era5", "stations", "ksi", "police"):
        right = src[name].na.drop(subset=KEYS)
        if name == "ksi":
            right = right.drop("accnum")
        out = out.join(right, KEYS, "left")
    return out


def merged_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table, gaps filled from the last earlier row in the order
    (count_id, grid_id, station_id, ksi_id, collision_id), nulls first."""
    rows = stored(joined_unfilled(spark, data_dir))
    # Buckets follow count_id, the leading order column.
    buckets = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = quantile_buckets(rows, "count_id", buckets)
    filled = forward_fill(rows, VALUES, ORDER + TIE_BREAK)
    return filled.select(*MERGED_COLUMNS)


def merged_dataset_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged rows (with count_id), gaps filled only from earlier rows of
    the same rounded position, ordered by hour then the source ids."""
    rows = stored(joined_unfilled(spark, data_dir))
    order = ["datetime_hour", *ORDER, "location_name"]
    # Day buckets inside each place: a busy site is spread over many tasks.
    day = F.datediff(F.col("datetime_hour").cast("date"), F.lit("1970-01-01").cast("date"))
    filled = forward_fill(rows, VALUES, order, partition_cols=["lat_round", "lon_round"], bucket=day)
    return filled.select("count_id", *MERGED_COLUMNS)


def write_merged_dataset(df: DataFrame, path: str) -> None:
    """Write the merged table, replacing any earlier output."""
    write_table(df, path)


def collisions_at_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per count with a key, serious and police collisions at the same floored
    hour and rounded position (no date filter).  Collisions are aggregated by
    key before the join, so nothing multiplies."""
    src = merged_sources(spark, data_dir, start=None, end=None)
    # A revised count may carry another key; the latest load (then the greater
    # volume, then the greater key) decides, so every count_id gives one row.
    counts = src["counts"].na.drop(subset=KEYS).groupBy("count_id").agg(
        F.max_by(F.struct(*KEYS), F.struct("loaded_at", "total_traffic_volume", *KEYS)).alias("_k")
    ).select("count_id", *[F.col("_k." + k).alias(k) for k in KEYS])
    ksi = src["ksi"].na.drop(subset=KEYS).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("ksi_persons"), F.count_distinct("accnum").alias("ksi_collisions"),
    )
    police = src["police"].na.drop(subset=KEYS).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("police_collisions"),
        F.coalesce(F.sum("fatalities"), F.lit(0)).cast("bigint").alias("fatalities"),
    )
    out = counts.join(ksi, KEYS, "left").join(police, KEYS, "left")
    return out.select(
        "count_id", *KEYS,
        F.coalesce("ksi_persons", F.lit(0)).alias("ksi_persons"),
        F.coalesce("ksi_collisions", F.lit(0)).alias("ksi_collisions"),
        F.coalesce("police_collisions", F.lit(0)).alias("police_collisions"),
        F.coalesce("fatalities", F.lit(0)).cast("bigint").alias("fatalities"),
    )


# The same rules in DuckDB SQL (raw tables as views), which the tests run.

_IN_RANGE = "BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00'"
_STATION_CLOCK = (
    f"CASE WHEN local_hour BETWEEN 0 AND 23 THEN CAST({day_sql('local_date')} AS TIMESTAMP) + to_hours(local_hour) END"
)


def _merged_ctes(date_filter: bool) -> str:
    def rng(expr: str) -> str:
        return f"WHERE {expr} {_IN_RANGE}" if date_filter else ""

    era5_t = wall_clock_sql("timestamp", keep_fraction=False)
    police_t = wall_clock_sql("occurrencedate")
    return f"""WITH
c AS (SELECT count_id, {floor_hour_sql('(' + COUNTS_CLOCK_SQL + ')')} AS datetime_hour,
             round_even(latitude * 1000, 0) / 1000 AS lat_round, round_even(longitude * 1000, 0) / 1000 AS lon_round,
             location_name, loaded_at, total_traffic_volume
      FROM tmc_counts {rng('CAST(' + day_sql('count_date') + ' AS TIMESTAMP)')}),
e AS (SELECT grid_id, {floor_hour_sql(era5_t)} AS datetime_hour,
             round_even({geo_sql('geo', 1)} * 1000, 0) / 1000 AS lat_round, round_even({geo_sql('geo', 0)} * 1000, 0) / 1000 AS lon_round,
             temperature_2m, total_precipitation AS total_precipitation_x, u_component_of_wind_10m, v_component_of_wind_10m
      FROM era5_hourly {rng(era5_t)}),
s AS (SELECT station_id, {floor_hour_sql(_STATION_CLOCK)} AS datetime_hour,
             round_even(y * 1000, 0) / 1000 AS lat_round, round_even(x * 1000, 0) / 1000 AS lon_round,
             temperature, total_precipitation AS total_precipitation_y
      FROM station_hourly {rng(_STATION_CLOCK)}),
k AS (SELECT ksi_id, accnum, {floor_hour_sql('(' + KSI_CLOCK_SQL + ')')} AS datetime_hour,
             round_even({geo_sql('geometry', 1)} * 1000, 0) / 1000 AS lat_round, round_even({geo_sql('geometry', 0)} * 1000, 0) / 1000 AS lon_round,
             neighbourhood_158, injury, acclass
      FROM ksi_persons {rng('(' + KSI_CLOCK_SQL + ')')}),
p AS (SELECT collision_id, {floor_hour_sql(police_t)} AS datetime_hour,
             round_even(y * 1000, 0) / 1000 AS lat_round, round_even(x * 1000, 0) / 1000 AS lon_round,
             neighbourhood, fatalities
      FROM police_collisions {rng(police_t)})"""


_MERGED_JOIN = """,
j AS (SELECT c.count_id, e.grid_id, s.station_id, k.ksi_id, p.collision_id,
             c.datetime_hour, c.lat_round, c.lon_round, c.location_name,
             e.temperature_2m, e.total_precipitation_x, e.u_component_of_wind_10m, e.v_component_of_wind_10m,
             s.temperature, s.total_precipitation_y, k.neighbourhood_158, k.injury, k.acclass,
             p.neighbourhood, p.fatalities
      FROM c
      LEFT JOIN e USING (datetime_hour, lat_round, lon_round)
      LEFT JOIN s USING (datetime_hour, lat_round, lon_round)
      LEFT JOIN k USING (datetime_hour, lat_round, lon_round)
      LEFT JOIN p USING (datetime_hour, lat_round, lon_round)
      WHERE c.datetime_hour IS NOT NULL AND c.lat_round IS NOT NULL AND c.lon_round IS NOT NULL)
"""


def _fill_sql(partition: str, order: str, with_id: bool) -> str:
    win = f"OVER ({partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    cols = ", ".join(f"last_value({c} IGNORE NULLS) {win} AS {c}" for c in VALUES)
    head = "count_id, " if with_id else ""
    return f"SELECT {head}datetime_hour, lat_round, lon_round, {cols} FROM j"


_ORDER_SQL = "count_id NULLS FIRST, grid_id NULLS FIRST, station_id NULLS FIRST, ksi_id NULLS FIRST, collision_id NULLS FIRST"

_TIE_SQL = ", datetime_hour NULLS FIRST, lat_round NULLS FIRST, lon_round NULLS FIRST, location_name NULLS FIRST"

MERGED_DATASET_SQL = _merged_ctes(True) + _MERGED_JOIN + _fill_sql("", _ORDER_SQL + _TIE_SQL, False)

MERGED_DATASET_BY_SITE_SQL = _merged_ctes(True) + _MERGED_JOIN + _fill_sql(
    "PARTITION BY lat_round, lon_round", "datetime_hour NULLS FIRST, " + _ORDER_SQL + ", location_name NULLS FIRST", True
)

COLLISIONS_AT_COUNTS_SQL = _merged_ctes(False) + """,
cc AS (SELECT count_id,
              arg_max(datetime_hour, (loaded_at, total_traffic_volume, datetime_hour, lat_round, lon_round)) AS datetime_hour,
              arg_max(lat_round, (loaded_at, total_traffic_volume, datetime_hour, lat_round, lon_round)) AS lat_round,
              arg_max(lon_round, (loaded_at, total_traffic_volume, datetime_hour, lat_round, lon_round)) AS lon_round
       FROM c WHERE datetime_hour IS NOT NULL AND lat_round IS NOT NULL AND lon_round IS NOT NULL
       GROUP BY count_id),
kk AS (SELECT datetime_hour, lat_round, lon_round, count(*) AS n, count(DISTINCT accnum) AS a FROM k
       WHERE datetime_hour IS NOT NULL AND lat_round IS NOT NULL AND lon_round IS NOT NULL GROUP BY ALL),
pp AS (SELECT datetime_hour, lat_round, lon_round, count(*) AS n, COALESCE(sum(fatalities), 0) AS f FROM p
       WHERE datetime_hour IS NOT NULL AND lat_round IS NOT NULL AND lon_round IS NOT NULL GROUP BY ALL)
SELECT cc.count_id, cc.datetime_hour, cc.lat_round, cc.lon_round,
       CAST(COALESCE(kk.n, 0) AS BIGINT) AS ksi_persons, CAST(COALESCE(kk.a, 0) AS BIGINT) AS ksi_collisions,
       CAST(COALESCE(pp.n, 0) AS BIGINT) AS police_collisions, CAST(COALESCE(pp.f, 0) AS BIGINT) AS fatalities
FROM cc LEFT JOIN kk USING (datetime_hour, lat_round, lon_round) LEFT JOIN pp USING (datetime_hour, lat_round, lon_round)
"""
