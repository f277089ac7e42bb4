"""The congestion dataset: every count with the nearest same-hour grid
weather within 2 km, a congestion label and calendar and weather features.

Plan shape: both sources are narrow projections of their scans; grid weather
is de-duplicated and copied into the cells it can reach; one shuffle joins
the counts' hours and places to weather on (hour, cell); the nearest point of each
is an aggregate on the join's own partitioning and joined back to the counts;
labels and features are narrow projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.functions import labels as L
from roadlens.functions import temporal as T
from roadlens.operators.nearest import candidate_pairs, nearest_point, reckoned_once
from roadlens.operators import standardise as ST
from roadlens.operators.ingest import placed_counts
from roadlens.plans import inputs
from roadlens.plans.counts import VALIDATED_CTES, upsert_count_revisions
from roadlens.sources.sinks import write_csv, write_table
from roadlens.sources.tables import read_csv_table
from roadlens.plans.standard_sql import (
    STD_COUNTS, STD_ERA5, haversine_sql, level_sql, round_hour_sql, weather_summary_sql, with_ctes,
)

MAX_KM = 2.0

CONGESTION_COLUMNS = [
    "timestamp", "location_name", "lat", "lon", "temp_c", "wind_speed",
    "total_traffic_volume", "congestion_level", "hour", "day_of_week", "month",
    "weather_summary",
]


def distinct_weather(era5_std: DataFrame) -> DataFrame:
    """Grid weather with exact repeats removed.

    The grid extract guarantees that rows sharing (grid_id, timestamp) are
    copies, so de-duplicating on that key gives the distinct rows while
    hashing two columns instead of the whole row.
    """
    return era5_std.dropDuplicates(["grid_id", "timestamp"])


def weather_points(era5_std: DataFrame) -> DataFrame:
    """Distinct grid weather rows with a time and a position."""
    return distinct_weather(
        reckoned_once(era5_std.select("grid_id", "timestamp", "lat", "lon", "temp_c", "wind_speed"))
        .filter(F.col("timestamp").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )


def nearest_weather(counts_std: DataFrame, era5_std: DataFrame, max_km: float = MAX_KM,
                    payload: tuple[str, ...] = ("temp_c", "wind_speed")) -> DataFrame:
    """Counts (duplicates kept) with their nearest weather point's key,
    distance, candidate count and ``payload`` columns."""
    return nearest_point(counts_std, weather_points(era5_std), "grid_id", list(payload), max_km)


def label_and_features(matched: DataFrame) -> DataFrame:
    """Add congestion label, calendar and weather text; drop unlabelled rows."""
    return (
        matched.withColumn("congestion_level", L.congestion_level("total_traffic_volume"))
        .filter(F.col("congestion_level").isNotNull())
        .select(
            "timestamp", "location_name", "lat", "lon", "temp_c", "wind_speed",
            "total_traffic_volume", "congestion_level",
            F.hour("timestamp").alias("hour"),
            T.day_name("timestamp").alias("day_of_week"),
            F.month("timestamp").alias("month"),
            L.weather_summary("temp_c").alias("weather_summary"),
        )
    )


def build_congestion_dataset(counts_std: DataFrame, era5_std: DataFrame, max_km: float = MAX_KM) -> DataFrame:
    counts_cols = counts_std.select("timestamp", "location_name", "lat", "lon", "total_traffic_volume")
    return label_and_features(nearest_weather(counts_cols, era5_std, max_km))


def congestion_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled congestion rows: nearest same-hour grid weather within 2 km."""
    return build_congestion_dataset(inputs.counts(spark, data_dir), inputs.era5(spark, data_dir))


def current_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled congestion rows of the current version of every count."""
    return build_congestion_dataset(placed_counts(upsert_count_revisions(spark, data_dir)), inputs.era5(spark, data_dir))


def write_congestion_dataset(df: DataFrame, path: str) -> None:
    """Write the labelled table sorted by timestamp, replacing earlier output.

    The sort is a range shuffle; ties keep no particular order.
    """
    write_table(df.orderBy(F.asc_nulls_last("timestamp")), path)


def congestion_csv(spark: SparkSession, counts_path: str, era5_path: str, out_path: str) -> DataFrame:
    """Build the labelled table from CSV extracts of counts and grid weather,
    publish it as CSV at ``out_path``, and return the published rows."""
    counts = ST.standardise_counts(read_csv_table(spark, counts_path, "tmc_counts"))
    rows = build_congestion_dataset(counts, ST.standardise_era5(read_csv_table(spark, era5_path, "era5_hourly")))
    write_csv(rows, out_path)
    return read_csv_table(spark, out_path, rows.schema)


def nearest_weather_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each count row, the nearest same-hour grid point within 2 km."""
    counts = inputs.counts(spark, data_dir).select("count_id", "timestamp", "lat", "lon")
    out = nearest_point(counts, weather_points(inputs.era5(spark, data_dir)), "grid_id", [], MAX_KM)
    return out.select("count_id", "timestamp", "grid_id", "distance_km", "candidates")


def pairs_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every same-hour (count row, distinct weather row) pair within 2 km."""
    counts = inputs.counts(spark, data_dir).select("count_id", "timestamp", "lat", "lon")
    weather = distinct_weather(inputs.era5(spark, data_dir))
    pairs = candidate_pairs(counts, weather, MAX_KM)
    return pairs.select(
        F.col("p_count_id").alias("count_id"),
        F.col("p_timestamp").alias("timestamp"),
        F.col("q_grid_id").alias("grid_id"),
        "distance_km",
    )


def same_hour_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour with both counts and weather: rows of each and their product,
    the all-pairs cost a plain hour join would pay."""
    c = (inputs.counts(spark, data_dir).filter(F.col("timestamp").isNotNull())
         .groupBy(F.col("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("count_rows")))
    w = (inputs.era5(spark, data_dir).filter(F.col("timestamp").isNotNull())
         .groupBy(F.col("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("weather_rows")))
    return c.join(w, "hour").select(
        "hour", "count_rows", "weather_rows", (F.col("count_rows") * F.col("weather_rows")).alias("pairs")
    )


def common_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hours present in both counts and grid weather."""
    c = inputs.counts(spark, data_dir).select(F.col("timestamp").alias("hour")).filter(F.col("hour").isNotNull())
    w = inputs.era5(spark, data_dir).select(F.col("timestamp").alias("hour")).filter(F.col("hour").isNotNull())
    return c.intersect(w)


def weather_in_count_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid weather rows whose hour has at least one count (never multiplied)."""
    hours = inputs.counts(spark, data_dir).select("timestamp").filter(F.col("timestamp").isNotNull())
    return inputs.era5(spark, data_dir).join(hours, "timestamp", "left_semi").select(
        "grid_id", "timestamp", "lon", "lat", "temp_c", "wind_speed", "total_precipitation"
    )


def unmatched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows the nearest join leaves without weather, with the first
    reason that applies: no_time, no_position, no_weather_hour, too_far."""
    counts = inputs.counts(spark, data_dir).select("count_id", "location_name", "timestamp", "lat", "lon")
    weather = weather_points(inputs.era5(spark, data_dir))
    # Whether a count matches depends only on its (hour, position).
    places = counts.select("timestamp", "lat", "lon").distinct()
    matched = (
        candidate_pairs(places, weather, MAX_KM)
        .select(F.col("p_timestamp").alias("timestamp"), F.col("p_lat").alias("lat"), F.col("p_lon").alias("lon"))
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    weather_hours = weather.select("timestamp").distinct().withColumn("_has_weather", F.lit(True))
    keyed = counts.join(matched, ["timestamp", "lat", "lon"], "left").join(weather_hours, "timestamp", "left")
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("no_time"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_position"))
        .when(F.col("_has_weather").isNull(), F.lit("no_weather_hour"))
        .otherwise(F.lit("too_far"))
    )
    return keyed.filter(F.col("_matched").isNull()).select(
        "count_id", "location_name", "timestamp", reason.alias("reason")
    )


def grid_point_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many counts each grid point serves in the nearest join, how far
    away they are and how often it had competition."""
    counts = inputs.counts(spark, data_dir).select("count_id", "timestamp", "lat", "lon")
    near = nearest_point(counts, weather_points(inputs.era5(spark, data_dir)), "grid_id", [], MAX_KM)
    return near.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("counts"),
        F.count_distinct("lat", "lon").alias("sites"),
        F.avg("distance_km").alias("mean_km"),
        F.max("distance_km").alias("max_km"),
        F.count_if(F.col("candidates") > 1).alias("contested"),
    )


# The same rules in DuckDB SQL (raw tables as views), which the tests run: the same rows by brute force,
# pairing each count with every weather row of its hour before the distance
# filter, so it also checks the cell pruning.

_NEAREST = (
    STD_ERA5,
    """w AS (SELECT DISTINCT grid_id, timestamp, lat, lon, temp_c, wind_speed FROM std_era5
             WHERE timestamp IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)""",
    """c AS (SELECT count_id, timestamp, location_name, lat, lon, total_traffic_volume, count(*) AS copies
             FROM std_counts WHERE timestamp IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
             GROUP BY ALL)""",
    f"""p AS (SELECT c.*, w.grid_id, w.temp_c, w.wind_speed,
                    {haversine_sql('c.lat', 'c.lon', 'w.lat', 'w.lon')} AS distance_km
             FROM c JOIN w ON c.timestamp = w.timestamp)""",
    """near AS (SELECT *, count(*) OVER (PARTITION BY count_id, timestamp, location_name, lat, lon, total_traffic_volume) AS candidates,
                       row_number() OVER (PARTITION BY count_id, timestamp, location_name, lat, lon, total_traffic_volume
                                          ORDER BY distance_km, grid_id) AS rn
                FROM p WHERE distance_km <= 2.0)""",
    """best AS (SELECT * FROM near, range(copies) WHERE rn = 1)""",
)
_NEAREST_CTES = with_ctes(STD_COUNTS, *_NEAREST)

_LABELLED = f"""
SELECT timestamp, location_name, lat, lon, temp_c, wind_speed, total_traffic_volume,
       {level_sql('total_traffic_volume')} AS congestion_level,
       CAST(hour(timestamp) AS INTEGER) AS hour, dayname(timestamp) AS day_of_week,
       CAST(month(timestamp) AS INTEGER) AS month, {weather_summary_sql('temp_c')} AS weather_summary
FROM best WHERE total_traffic_volume > 0
"""

CONGESTION_DATASET_SQL = _NEAREST_CTES + _LABELLED

# The same for the current version of every count.
CURRENT_CONGESTION_SQL = ",\n".join([
    VALIDATED_CTES,
    f"""std_counts AS (SELECT count_id, {round_hour_sql('(CAST(count_day AS TIMESTAMP) + to_minutes(start_minute))')} AS timestamp,
                           location_name, latitude AS lat, longitude AS lon, total_traffic_volume FROM current)""",
    *_NEAREST,
]) + _LABELLED

NEAREST_WEATHER_POINT_SQL = _NEAREST_CTES + """
SELECT count_id, timestamp, grid_id, distance_km, CAST(candidates AS BIGINT) AS candidates FROM best
"""
