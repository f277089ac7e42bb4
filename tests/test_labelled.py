import math

import pytest
from pyspark.sql import functions as F
from roadlens.ml.split import assign_folds, stratified_split
from roadlens.plans import labelled as LB
from tests.conftest import assert_same_rows

SQL_CASES = ["congestion_null_audit", "distinct_levels", "congestion_share_by_hour_weekday", "volume_by_weather_band",
             "top_congested_sites", "volume_skewness", "level_codes", "annotate_predictions"]


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, small_dir, name):
    assert_same_rows(getattr(LB, name)(spark, small_dir), getattr(LB, name.upper() + "_SQL"), small_dir)


def _labelled(spark, n_per_class):
    rows = [(i, lvl) for lvl, n in n_per_class.items() for i in range(n)]
    df = spark.createDataFrame(rows, "i long, congestion_level string")
    return df.withColumn("row_id", F.xxhash64(F.col("i"), F.col("congestion_level")))


def test_split_sizes_are_exact_and_repeatable(spark):
    df = _labelled(spark, {"High": 7, "Low": 101, "Medium": 1})
    a = {r["row_id"]: r["split"] for r in stratified_split(df).collect()}
    b = {r["row_id"]: r["split"] for r in stratified_split(df.repartition(9)).collect()}
    assert a == b
    got = stratified_split(df).groupBy("congestion_level", "split").count().collect()
    sizes = {(r["congestion_level"], r["split"]): r["count"] for r in got}
    for lvl, n in {"High": 7, "Low": 101, "Medium": 1}.items():
        h = math.ceil(3 * n / 10)
        assert sizes.get((lvl, "test"), 0) == math.ceil(h / 2)
        assert sizes.get((lvl, "eval"), 0) == h - math.ceil(h / 2)
        assert sizes.get((lvl, "train"), 0) == n - h


def test_folds_are_balanced(spark):
    df = _labelled(spark, {"High": 10, "Low": 31})
    got = assign_folds(df).groupBy("congestion_level", "fold").count().collect()
    by = {}
    for r in got:
        by.setdefault(r["congestion_level"], []).append(r["count"])
    assert sorted(by["High"]) == [3, 3, 4] and sorted(by["Low"]) == [10, 10, 11]


def test_adjusted_skewness(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "total_traffic_volume long")
    got = df.agg(LB._adjusted_skew("total_traffic_volume").alias("s")).collect()[0]["s"]
    assert abs(got - 1.763633) < 1e-6
    const = spark.createDataFrame([(5,), (5,), (5,)], "total_traffic_volume long")
    assert const.agg(LB._adjusted_skew("total_traffic_volume").alias("s")).collect()[0]["s"] == 0.0


def test_fallback_volume_needs_opt_in_and_is_spread(spark):
    counts = spark.range(100000).withColumnRenamed("id", "count_id")
    with pytest.raises(ValueError):
        LB.fallback_volume_for(counts)
    got = LB.fallback_volume_for(counts, opt_in=True)
    stats = got.groupBy("volume").count().agg(F.min("volume"), F.max("volume"), F.min("count"), F.max("count"),
                                               F.count(F.lit(1))).collect()[0]
    assert stats[0] == 0 and stats[1] == 199 and stats[4] == 200
    assert 400 <= stats[2] and stats[3] <= 600
    again = LB.fallback_volume_for(counts.repartition(3), opt_in=True)
    assert got.exceptAll(again).count() == 0


def test_split_query_laws(spark, small_dir):
    split = LB.stratified_split(spark, small_dir)
    assert split.count() == LB.congestion_dataset(spark, small_dir).count()
    assert split.select("row_id").distinct().count() == split.count()
    folds = LB.cv_folds(spark, small_dir)
    train = split.filter(F.col("split") == "train")
    assert folds.count() == train.count()
    assert folds.join(split.filter(F.col("split") != "train"), "row_id").count() == 0


def test_encoded_features_have_the_vocabulary_width(spark, small_dir):
    vocab = LB.category_vocabulary(spark, small_dir)
    width = 6 + vocab.count()
    enc = LB.encode_features(spark, small_dir)
    lengths = enc.select(F.size("features").alias("n")).distinct().collect()
    assert [r["n"] for r in lengths] == [width]
    train = enc.filter(F.col("split") == "train").select(F.slice("features", 1, 6).alias("x"))
    means = train.select([F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(6)]).collect()[0]
    assert all(abs(v) < 1e-9 for v in means)
