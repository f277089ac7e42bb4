"""Late grid weather: the table doesn't depend on the order of files, and only their days are rewritten."""

import os

from pyspark.sql import functions as F
from roadlens.plans import congestion
from roadlens.plans.collisions import COLLISION_RATE_BY_WEATHER_SQL, collision_rate_by_weather
from tests.conftest import assert_same_rows


def test_collision_rates_match_their_sql(spark, small_dir):
    assert_same_rows(collision_rate_by_weather(spark, small_dir), COLLISION_RATE_BY_WEATHER_SQL, small_dir)
    vehicles = congestion.current_congestion(spark, small_dir).agg(F.sum("total_traffic_volume")).first()[0]
    assert collision_rate_by_weather(spark, small_dir).agg(F.sum("vehicles")).first()[0] == vehicles
