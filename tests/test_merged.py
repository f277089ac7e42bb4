from pyspark.sql import Window, functions as F

from roadlens.operators.fill import forward_fill, quantile_buckets
from roadlens.plans import merged as M
from roadlens.sources import read_table
from tests.conftest import assert_same_rows


def test_merged_dataset_matches_sql(spark, mid_dir):
    assert_same_rows(M.merged_dataset(spark, mid_dir), M.MERGED_DATASET_SQL, mid_dir)


def test_merged_dataset_by_site_matches_sql(spark, mid_dir):
    assert_same_rows(M.merged_dataset_by_site(spark, mid_dir), M.MERGED_DATASET_BY_SITE_SQL, mid_dir)


def test_collisions_at_counts_matches_sql(spark, mid_dir):
    assert_same_rows(M.collisions_at_counts(spark, mid_dir), M.COLLISIONS_AT_COUNTS_SQL, mid_dir)


def test_merged_columns(spark, small_dir):
    assert M.merged_dataset(spark, small_dir).columns == M.MERGED_COLUMNS


def test_merged_dataset_without_counts_is_empty(spark, small_dir, tmp_path):
    for name in ("tmc_counts", "era5_hourly", "station_hourly", "ksi_persons", "police_collisions"):
        rows = read_table(spark, small_dir, name)
        (rows.limit(0) if name == "tmc_counts" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert M.merged_dataset(spark, str(tmp_path)).count() == 0


def test_forward_fill_small_case(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, None), (4, None), (5, 2)], "k long, v long")
    got = forward_fill(df, ["v"], ["k"], bucket=F.floor(F.col("k") / 2)).orderBy("k").collect()
    assert [r["v"] for r in got] == [None, 1, 1, 1, 2]


def test_bucketed_fill_equals_one_global_window(spark):
    rows = [(i, (i * 7919) % 13 if i % 3 else None, None if i % 5 else f"s{i}") for i in range(1, 400)]
    df = spark.createDataFrame(rows, "k long, a long, b string").repartition(7)
    whole = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", *[F.last(c, True).over(whole).alias(c) for c in ("a", "b")]).orderBy("k").collect()
    bucketed = quantile_buckets(df, "k", 9)
    got = forward_fill(bucketed, ["a", "b"], ["k"]).orderBy("k").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_partitioned_fill_stays_inside_partition(spark):
    df = spark.createDataFrame(
        [("x", 1, 5), ("y", 2, None), ("x", 3, None), ("y", 4, 7), ("y", 5, None)], "p string, k long, v long")
    got = {(r["p"], r["k"]): r["v"] for r in forward_fill(df, ["v"], ["k"], ["p"], bucket=F.col("k")).collect()}
    assert got == {("x", 1): 5, ("x", 3): 5, ("y", 2): None, ("y", 4): 7, ("y", 5): 7}
