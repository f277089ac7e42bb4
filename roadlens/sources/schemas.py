"""Declared schemas of the raw source extracts.

Reading with a declared schema (rather than inferring one) keeps a job's plan
stable when a file carries an unexpected type, and lets the reader skip the
inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TMC_COUNTS = _schema(
    ("count_id", LongType()),
    ("centreline_id", LongType()),
    ("location_name", StringType()),
    ("count_date", StringType()),
    ("start_time", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("total_traffic_volume", LongType()),
    ("loaded_at", TimestampNTZType()),
)

ERA5_HOURLY = _schema(
    ("grid_id", LongType()),
    ("timestamp", StringType()),
    ("geo", StringType()),
    ("temperature_2m", DoubleType()),
    ("total_precipitation", DoubleType()),
    ("u_component_of_wind_10m", DoubleType()),
    ("v_component_of_wind_10m", DoubleType()),
)

STATION_HOURLY = _schema(
    ("station_id", LongType()),
    ("station_name", StringType()),
    ("local_date", StringType()),
    ("local_hour", IntegerType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
    ("temperature", DoubleType()),
    ("total_precipitation", DoubleType()),
)

KSI_PERSONS = _schema(
    ("ksi_id", LongType()),
    ("accnum", LongType()),
    ("date", StringType()),
    ("time", IntegerType()),
    ("geometry", StringType()),
    ("neighbourhood_158", StringType()),
    ("invtype", StringType()),
    ("injury", StringType()),
    ("acclass", StringType()),
)

POLICE_COLLISIONS = _schema(
    ("collision_id", LongType()),
    ("event_unique_id", StringType()),
    ("occurrencedate", StringType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
    ("neighbourhood", StringType()),
    ("fatalities", IntegerType()),
)

SCORE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("submitted_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("location", StringType()),
    ("temperature", StringType()),
    ("wind_speed", StringType()),
    ("hour", StringType()),
    ("day_of_week", StringType()),
    ("month", StringType()),
    ("weather", StringType()),
)

GAZETTEER = _schema(
    ("place_id", LongType()),
    ("place_name", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("kind", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "tmc_counts": TMC_COUNTS,
    "era5_hourly": ERA5_HOURLY,
    "station_hourly": STATION_HOURLY,
    "ksi_persons": KSI_PERSONS,
    "police_collisions": POLICE_COLLISIONS,
    "score_requests": SCORE_REQUESTS,
    "gazetteer": GAZETTEER,
}

# The five sources the preprocessing jobs and the profiles work on.
SOURCE_TABLES = ("tmc_counts", "era5_hourly", "station_hourly", "ksi_persons", "police_collisions")
