"""Collision summaries by neighbourhood and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.functions import temporal as T
from roadlens.operators.nearest import candidate_pairs
from roadlens.plans import congestion, inputs
from roadlens.plans.standard_sql import STD_COLLISIONS, STD_KSI, day_sql, haversine_sql, with_ctes
from roadlens.session import stored
from roadlens.sources import read_table


def ksi_by_neighbourhood_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serious collisions, persons, deaths and pedestrians per neighbourhood
    and year (year from the date alone)."""
    ksi = read_table(spark, data_dir, "ksi_persons").withColumn("year", F.year(T.parse_day("date")))
    ksi = ksi.filter(F.col("year").isNotNull())
    return ksi.groupBy("neighbourhood_158", "year").agg(
        F.count_distinct("accnum").alias("collisions"),
        F.count(F.lit(1)).alias("persons"),
        F.count_distinct(F.when(F.col("acclass") == "Fatal", F.col("accnum"))).alias("fatal_collisions"),
        F.count_if(F.col("injury") == "Fatal").alias("fatal_persons"),
        F.count_if(F.col("invtype") == "Pedestrian").alias("pedestrians"),
    ).withColumn("year", F.col("year").cast("int"))


def collisions_by_neighbourhood_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Police-reported collisions and fatalities per neighbourhood and month."""
    rows = inputs.collisions(spark, data_dir).filter(F.col("timestamp").isNotNull())
    no_position = F.col("lon").isNull() | F.col("lat").isNull() | ((F.col("lon") == 0) & (F.col("lat") == 0))
    return rows.groupBy("neighbourhood", F.trunc(F.col("timestamp").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("collisions"),
        F.coalesce(F.sum("fatalities"), F.lit(0)).cast("bigint").alias("fatalities"),
        F.count_if(F.col("fatalities").isNull()).alias("unknown_fatalities"),
        F.count_if(no_position).alias("no_position"),
    )


def collision_rate_by_weather(spark: SparkSession, data_dir: str, max_km: float = 0.1) -> DataFrame:
    """Collisions per million counted vehicles, by weather band and hour.

    Traffic is added up before collisions are matched, and a collision counts
    once for a band and hour however many intervals it matches, so neither
    inflates the other.
    """
    intervals = stored(congestion.current_congestion(spark, data_dir).select(
        F.substring_index("weather_summary", ",", 1).alias("band"), "hour", "timestamp", "lat", "lon", "total_traffic_volume"))
    traffic = intervals.groupBy("band", "hour").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum("total_traffic_volume").alias("vehicles"))
    places = intervals.drop("total_traffic_volume").distinct()
    police = inputs.collisions(spark, data_dir).select("timestamp", "lat", "lon", F.col("collision_id").alias("id"))
    ksi = inputs.ksi(spark, data_dir).select(F.col("datetime").alias("timestamp"), "lat", "lon", F.col("accnum").alias("id")).distinct()
    out = traffic
    for name, collisions in (("police_collisions", police), ("ksi_collisions", ksi)):
        matched = candidate_pairs(places, collisions, max_km).groupBy(F.col("p_band").alias("band"), F.col("p_hour").alias("hour"))
        out = out.join(matched.agg(F.count_distinct("q_id").alias(name)), ["band", "hour"], "left")
    out = out.fillna(0, ["police_collisions", "ksi_collisions"])
    return out.withColumn("police_per_million", 1000000.0 * F.col("police_collisions") / F.col("vehicles"))


# The same rules in DuckDB SQL (raw tables as views), which the tests run.

KSI_BY_NEIGHBOURHOOD_YEAR_SQL = f"""
SELECT neighbourhood_158, CAST(year({day_sql('date')}) AS INTEGER) AS year,
       CAST(count(DISTINCT accnum) AS BIGINT) AS collisions, CAST(count(*) AS BIGINT) AS persons,
       CAST(count(DISTINCT CASE WHEN acclass = 'Fatal' THEN accnum END) AS BIGINT) AS fatal_collisions,
       CAST(count(*) FILTER (WHERE injury = 'Fatal') AS BIGINT) AS fatal_persons,
       CAST(count(*) FILTER (WHERE invtype = 'Pedestrian') AS BIGINT) AS pedestrians
FROM ksi_persons WHERE {day_sql('date')} IS NOT NULL GROUP BY ALL
"""

COLLISIONS_BY_NEIGHBOURHOOD_MONTH_SQL = with_ctes(STD_COLLISIONS) + """
SELECT neighbourhood, CAST(date_trunc('month', timestamp) AS DATE) AS month, CAST(count(*) AS BIGINT) AS collisions,
       CAST(COALESCE(sum(fatalities), 0) AS BIGINT) AS fatalities,
       CAST(count(*) FILTER (WHERE fatalities IS NULL) AS BIGINT) AS unknown_fatalities,
       CAST(count(*) FILTER (WHERE lon IS NULL OR lat IS NULL OR (lon = 0 AND lat = 0)) AS BIGINT) AS no_position
FROM std_collisions WHERE timestamp IS NOT NULL GROUP BY ALL
"""

_AT_INTERVAL = f"i.lat IS NOT NULL AND {haversine_sql('i.lat', 'i.lon', 'x.lat', 'x.lon')} <= 0.1"

COLLISION_RATE_BY_WEATHER_SQL = with_ctes(
    f"i AS (SELECT *, split_part(weather_summary, ',', 1) AS band FROM ({congestion.CURRENT_CONGESTION_SQL}))",
    STD_COLLISIONS,
    STD_KSI,
    "t AS (SELECT band, hour, count(*) AS intervals, sum(total_traffic_volume) AS vehicles FROM i GROUP BY ALL)",
    f"""p AS (SELECT band, hour, count(DISTINCT collision_id) AS n FROM i JOIN std_collisions x ON i.timestamp = x.timestamp
              WHERE {_AT_INTERVAL} GROUP BY ALL)""",
    f"""k AS (SELECT band, hour, count(DISTINCT accnum) AS n FROM i JOIN std_ksi x ON i.timestamp = x.datetime
              WHERE {_AT_INTERVAL} GROUP BY ALL)""",
) + """
SELECT band, hour, intervals, CAST(vehicles AS BIGINT) AS vehicles, COALESCE(p.n, 0) AS police_collisions,
       COALESCE(k.n, 0) AS ksi_collisions, 1000000.0 * COALESCE(p.n, 0) / vehicles AS police_per_million
FROM t LEFT JOIN p USING (band, hour) LEFT JOIN k USING (band, hour)
"""
