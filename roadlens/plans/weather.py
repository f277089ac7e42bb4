"""Weather summaries, station gaps and grid-versus-station comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.operators.fill import forward_fill
from roadlens.operators.nearest import candidate_pairs
from roadlens.plans import inputs
from roadlens.plans.congestion import distinct_weather
from roadlens.plans.standardised import weather_distinct_hours
from roadlens.plans.standard_sql import STD_ERA5, STD_STATIONS, haversine_sql, with_ctes


def era5_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature range, precipitation and wind per grid point, from
    de-duplicated hours."""
    hours = distinct_weather(inputs.era5(spark, data_dir).filter(F.col("timestamp").isNotNull()))
    return hours.groupBy("grid_id", F.col("timestamp").cast("date").alias("day")).agg(
        F.count_distinct("timestamp").alias("hours"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        F.avg("temp_c").alias("mean_temp_c"),
        F.sum("total_precipitation").alias("precipitation_m"),
        F.avg("wind_speed").alias("mean_wind_speed"),
    )


def station_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: hours observed, missing, and observed without a
    temperature, and repeated rows."""
    obs = inputs.stations(spark, data_dir).filter(F.col("timestamp").isNotNull())
    per_hour = obs.groupBy("station_id", "timestamp").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("temperature").alias("_temps"),
    )
    per_day = per_hour.groupBy("station_id", F.col("timestamp").cast("date").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("hours_present"),
        F.count_if(F.col("_temps") == 0).cast("int").alias("temp_missing"),
        F.sum("_rows").alias("_rows"),
    )
    return per_day.select(
        "station_id", "day", "hours_present",
        (F.lit(24) - F.col("hours_present")).cast("int").alias("hours_missing"),
        "temp_missing",
        (F.col("_rows") - F.col("hours_present")).cast("bigint").alias("repeated_rows"),
    )


def forward_fill_station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station temperature and precipitation with gaps filled from the same
    station's latest earlier observation, and where the temperature came from.

    Ten stations would give a window only ten tasks; filling inside month
    buckets and carrying values across them spreads each station's history.
    """
    obs = inputs.stations(spark, data_dir).filter(F.col("timestamp").isNotNull())
    hourly = obs.groupBy("station_id", "timestamp").agg(
        F.max("temperature").alias("temperature_filled"),
        F.max("total_precipitation").alias("precipitation_filled"),
    ).withColumn("filled_from", F.when(F.col("temperature_filled").isNotNull(), F.col("timestamp")))
    month = F.year("timestamp") * 12 + F.month("timestamp")
    return forward_fill(
        hourly, ["temperature_filled", "precipitation_filled", "filled_from"], ["timestamp"],
        partition_cols=["station_id"], bucket=month,
    ).select("station_id", "timestamp", "temperature_filled", "precipitation_filled", "filled_from")


def era5_vs_station_temperature(spark: SparkSession, data_dir: str, max_km: float = 5.0) -> DataFrame:
    """Grid minus station temperature at the same hour, for every station and
    grid point within ``max_km``."""
    hours = weather_distinct_hours(spark, data_dir).filter(
        F.col("temp_c").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    stations = hours.filter(F.col("source") == "station").select(
        F.col("point_id").alias("station_id"), "timestamp", "lat", "lon", F.col("temp_c").alias("station_temp"))
    grid = hours.filter(F.col("source") == "era5").select(
        F.col("point_id").alias("grid_id"), "timestamp", "lat", "lon", F.col("temp_c").alias("grid_temp"))
    pairs = candidate_pairs(stations, grid, max_km).withColumn(
        "_diff", F.col("q_grid_temp") - F.col("p_station_temp"))
    return pairs.groupBy(F.col("p_station_id").alias("station_id"), F.col("q_grid_id").alias("grid_id")).agg(
        F.min("distance_km").alias("distance_km"),
        F.count(F.lit(1)).alias("pairs"),
        F.avg("_diff").alias("mean_diff"),
        F.avg(F.abs("_diff")).alias("mean_abs_diff"),
    )


# The same rules in DuckDB SQL (raw tables as views), which the tests run.

ERA5_DAILY_SUMMARY_SQL = with_ctes(STD_ERA5) + """
SELECT grid_id, CAST(timestamp AS DATE) AS day, CAST(count(DISTINCT timestamp) AS BIGINT) AS hours,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(temp_c) AS mean_temp_c,
       sum(total_precipitation) AS precipitation_m, avg(wind_speed) AS mean_wind_speed
FROM (SELECT DISTINCT * FROM std_era5 WHERE timestamp IS NOT NULL) GROUP BY ALL
"""

STATION_HOUR_COVERAGE_SQL = with_ctes(STD_STATIONS) + """,
h AS (SELECT station_id, timestamp, count(*) AS n, count(temperature) AS t FROM std_stations
      WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT station_id, CAST(timestamp AS DATE) AS day, CAST(count(*) AS INTEGER) AS hours_present,
       CAST(24 - count(*) AS INTEGER) AS hours_missing,
       CAST(count(*) FILTER (WHERE t = 0) AS INTEGER) AS temp_missing,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM h GROUP BY ALL
"""

FORWARD_FILL_STATION_GAPS_SQL = with_ctes(STD_STATIONS) + """,
h AS (SELECT station_id, timestamp, max(temperature) AS t, max(total_precipitation) AS p FROM std_stations
      WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT station_id, timestamp,
       last_value(t IGNORE NULLS) OVER w AS temperature_filled,
       last_value(p IGNORE NULLS) OVER w AS precipitation_filled,
       last_value(CASE WHEN t IS NOT NULL THEN timestamp END IGNORE NULLS) OVER w AS filled_from
FROM h WINDOW w AS (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ERA5_VS_STATION_TEMPERATURE_SQL = with_ctes(STD_ERA5, STD_STATIONS) + f""",
e AS (SELECT DISTINCT grid_id, timestamp, lat, lon, temp_c FROM std_era5
      WHERE timestamp IS NOT NULL AND temp_c IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
s AS (SELECT DISTINCT station_id, timestamp, lat, lon, temperature AS temp_c FROM std_stations
      WHERE timestamp IS NOT NULL AND temperature IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
p AS (SELECT s.station_id, e.grid_id, {haversine_sql('s.lat', 's.lon', 'e.lat', 'e.lon')} AS d, e.temp_c - s.temp_c AS diff
      FROM s JOIN e USING (timestamp))
SELECT station_id, grid_id, min(d) AS distance_km, CAST(count(*) AS BIGINT) AS pairs,
       avg(diff) AS mean_diff, avg(abs(diff)) AS mean_abs_diff
FROM p WHERE d <= 5.0 GROUP BY ALL
"""
