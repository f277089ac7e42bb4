"""Give every source a position (lon, lat) and an hour.

Each function is one narrow projection over its source: no shuffle, and the
projection prunes the columns the scan reads.  ``hour_key`` chooses how the
source time becomes an hour: ``"round"`` (nearest hour, halves to even) for the
nearest-weather join, ``"floor"`` for the exact five-source join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadlens.functions import labels as L
from roadlens.functions import spatial as S
from roadlens.functions import temporal as T


def _hour(ts: Column, hour_key: str) -> Column:
    if hour_key == "round":
        return T.round_hour(ts)
    if hour_key == "floor":
        return T.floor_hour(ts)
    if hour_key == "none":
        return ts
    raise ValueError(f"hour_key must be 'round', 'floor' or 'none', not {hour_key!r}")


def with_count_clock(tmc: DataFrame, name: str = "_clock") -> DataFrame:
    """Add the count clock: day of ``count_date`` plus hour and minute of
    ``start_time``.  The clock text is cut out in its own step so the regular
    expression runs once per row."""
    staged = tmc.withColumn("_hhmm", T.last_clock("start_time"))
    return staged.withColumn(name, T.at_minute(T.parse_day("count_date"), T.clock_text_minute("_hhmm"))).drop("_hhmm")


def with_geojson_point(df: DataFrame, text_col: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add ``lon`` and ``lat`` from a GeoJSON point text (parsed once)."""
    staged = df.withColumn("_coords", S.geojson_coordinates(text_col))
    ok = F.size("_coords") == 2
    return staged.withColumns({
        lon: F.when(ok, F.element_at("_coords", 1)),
        lat: F.when(ok, F.element_at("_coords", 2)),
    }).drop("_coords")


def standardise_counts(tmc: DataFrame, hour_key: str = "round") -> DataFrame:
    """Counts with lon, lat and the count clock turned into an hour.

    The clock is the day of ``count_date`` plus hour and minute of
    ``start_time`` (seconds dropped).  Identity, name and volume are copied.
    """
    clock = F.col("_clock")
    return with_count_clock(tmc).select(
        "count_id",
        _hour(clock, hour_key).alias("timestamp"),
        "location_name",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        "total_traffic_volume",
    )


def count_hour_keys(tmc: DataFrame) -> DataFrame:
    """Both hour keys of every count: floored and rounded."""
    return with_count_clock(tmc, "clock").select(
        "count_id",
        "clock",
        T.floor_hour("clock").alias("floored_hour"),
        T.round_hour("clock").alias("rounded_hour"),
    )


def standardise_era5(era5: DataFrame, hour_key: str = "round") -> DataFrame:
    """Grid points with an hour, Celsius temperature and wind speed."""
    ts = T.parse_wall_clock("timestamp", keep_fraction=False)
    return with_geojson_point(era5, "geo", "_lon", "_lat").select(
        "grid_id",
        _hour(ts, hour_key).alias("timestamp"),
        F.col("_lon").alias("lon"),
        F.col("_lat").alias("lat"),
        L.kelvin_to_celsius("temperature_2m").alias("temp_c"),
        L.wind_speed("u_component_of_wind_10m", "v_component_of_wind_10m").alias("wind_speed"),
        "total_precipitation",
    )


def standardise_stations(stations: DataFrame) -> DataFrame:
    """Station observations with lon, lat and their hourly timestamp."""
    return stations.select(
        "station_id",
        T.day_at_hour("local_date", "local_hour").alias("timestamp"),
        F.col("x").alias("lon"),
        F.col("y").alias("lat"),
        "temperature",
        "total_precipitation",
    )


def standardise_ksi(ksi: DataFrame, hour_key: str = "round") -> DataFrame:
    """Serious-collision persons with lon, lat and collision hour."""
    ts = T.day_at_hhmm("date", "time")
    return with_geojson_point(ksi, "geometry", "_lon", "_lat").select(
        "ksi_id",
        "accnum",
        _hour(ts, hour_key).alias("datetime"),
        F.col("_lon").alias("lon"),
        F.col("_lat").alias("lat"),
        "neighbourhood_158",
        "injury",
        "acclass",
    )


def standardise_collisions(collisions: DataFrame, hour_key: str = "round") -> DataFrame:
    """Police reports with lon, lat and occurrence hour (zone dropped)."""
    ts = T.parse_wall_clock("occurrencedate")
    return collisions.select(
        "collision_id",
        _hour(ts, hour_key).alias("timestamp"),
        F.col("x").alias("lon"),
        F.col("y").alias("lat"),
        "neighbourhood",
        "fatalities",
    )
