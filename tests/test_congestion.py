from pyspark.sql import functions as F

from roadlens.operators.nearest import candidate_pairs, nearest_point
from roadlens.plans import congestion as C
from roadlens.plans import inputs
from tests.conftest import assert_same_rows


def test_congestion_dataset_matches_brute_force(spark, mid_dir):
    assert_same_rows(C.congestion_dataset(spark, mid_dir), C.CONGESTION_DATASET_SQL, mid_dir)


def test_nearest_weather_point_matches_brute_force(spark, mid_dir):
    assert_same_rows(C.nearest_weather_point(spark, mid_dir), C.NEAREST_WEATHER_POINT_SQL, mid_dir)


def test_congestion_schema(spark, small_dir):
    df = C.congestion_dataset(spark, small_dir)
    assert df.columns == C.CONGESTION_COLUMNS
    types = dict(df.dtypes)
    assert types["timestamp"] == "timestamp_ntz"
    assert types["hour"] == "int" and types["month"] == "int"
    assert types["total_traffic_volume"] == "bigint"


def test_nearest_tie_goes_to_lower_key_and_far_counts_drop(spark):
    probes = spark.createDataFrame(
        [(1, "2020-01-01 08:00:00", 43.65, -79.40), (2, "2020-01-01 08:00:00", 43.65, -79.40),
         (3, "2020-01-01 09:00:00", 43.65, -79.40)],
        "id long, timestamp string, lat double, lon double",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    # Two points at the same distance, north and south; none in hour 09.
    points = spark.createDataFrame(
        [(7, "2020-01-01 08:00:00", 43.66, -79.40), (5, "2020-01-01 08:00:00", 43.64, -79.40)],
        "grid_id long, timestamp string, lat double, lon double",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    got = {r["id"]: r for r in nearest_point(probes, points, "grid_id", []).collect()}
    assert set(got) == {1, 2}
    assert got[1]["grid_id"] == 5 and got[1]["candidates"] == 2


def test_radius_is_inclusive_and_exact(spark):
    probes = spark.createDataFrame([(1, 43.65, -79.4)], "id long, lat double, lon double").withColumn(
        "timestamp", F.lit("2020-01-01 08:00:00").cast("timestamp_ntz"))
    points = spark.createDataFrame(
        [(1, 43.66, -79.4), (2, 43.6679, -79.4), (3, 43.668, -79.4)], "grid_id long, lat double, lon double"
    ).withColumn("timestamp", F.lit("2020-01-01 08:00:00").cast("timestamp_ntz"))
    got = sorted((r["q_grid_id"], round(r["distance_km"], 6)) for r in candidate_pairs(probes, points).collect())
    assert got == [(1, 1.111949), (2, 1.990389)]


def test_cells_wrap_the_antimeridian_and_reach_the_pole(spark):
    ts = F.lit("2020-01-01 08:00:00").cast("timestamp_ntz")
    probes = spark.createDataFrame(
        [(1, 0.0, 179.999), (2, 89.999, 10.0)], "id long, lat double, lon double").withColumn("timestamp", ts)
    points = spark.createDataFrame(
        [(1, 0.0, -179.999), (2, 89.999, -170.0)], "grid_id long, lat double, lon double").withColumn("timestamp", ts)
    got = sorted((r["p_id"], r["q_grid_id"]) for r in candidate_pairs(probes, points).collect())
    assert got == [(1, 1), (2, 2)]


def test_duplicate_counts_give_duplicate_rows(spark):
    ts = F.lit("2020-01-01 08:00:00").cast("timestamp_ntz")
    probes = spark.createDataFrame(
        [(1, 43.65, -79.40)] * 3 + [(2, 43.65, -79.40)], "id long, lat double, lon double").withColumn("timestamp", ts)
    points = spark.createDataFrame(
        [(1, 43.651, -79.40), (2, 43.652, -79.40)], "grid_id long, lat double, lon double").withColumn("timestamp", ts)
    rows = nearest_point(probes, points, "grid_id", []).collect()
    assert sorted(r["id"] for r in rows) == [1, 1, 1, 2]
    assert all(r["grid_id"] == 1 and r["candidates"] == 2 for r in rows)


def test_filters_do_not_parse_again(spark, small_dir):
    plan = C.weather_points(inputs.era5(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert "RLIKE" in plan and filters and not any("RLIKE" in line for line in filters)
