"""Queries over the labelled congestion table: audits, shares, skew, label
codes, the stratified split and its folds, feature statistics, stand-in
metrics and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadlens.functions import labels as L
from roadlens.ml import features as FE
from roadlens.ml import metrics as ME
from roadlens.ml.split import assign_folds, stratified_split as split_rows_by_class
from roadlens.operators.ranking import stable_row_ids
from roadlens.plans import inputs
from roadlens.plans.congestion import CONGESTION_COLUMNS, congestion_dataset
from roadlens.plans.counts import lower_median
from roadlens.session import stored
from roadlens.plans.congestion import CONGESTION_DATASET_SQL


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The congestion table with a stable ``row_id``."""
    return stable_row_ids(congestion_dataset(spark, data_dir), CONGESTION_COLUMNS)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with their ``split`` (train, eval, test)."""
    return split_rows_by_class(stored(labelled_rows(spark, data_dir)))


def congestion_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per congestion column: type, rows, non-null, missing and percentage."""
    df = congestion_dataset(spark, data_dir)
    one = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"nn_{c}") for c in df.columns])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("column_type"),
                        F.col(f"nn_{c}").alias("non_null")) for c in df.columns]
    long = one.select("rows", F.explode(F.array(*entries)).alias("e")).select("e.column_name", "e.column_type", "rows",
                                                                               "e.non_null")
    missing = F.col("rows") - F.col("non_null")
    return long.select("column_name", "column_type", "rows", "non_null", missing.alias("missing"),
                       F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * missing / F.col("rows"))
                       .alias("missing_pct"))


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion classes present, with rows and share of all rows."""
    per = congestion_dataset(spark, data_dir).groupBy("congestion_level").agg(F.count(F.lit(1)).alias("rows"))
    return per.select("congestion_level", "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))


def _shares(level: str) -> F.Column:
    return F.avg(F.when(F.col("congestion_level") == level, F.lit(1.0)).otherwise(F.lit(0.0)))


def congestion_share_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of Low, Medium and High intervals by weekday and hour."""
    return congestion_dataset(spark, data_dir).groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("rows"), _shares("Low").alias("low_share"), _shares("Medium").alias("medium_share"),
        _shares("High").alias("high_share"), F.avg("total_traffic_volume").alias("mean_volume"))


def volume_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, High share, temperature and wind by weather band and hour."""
    df = congestion_dataset(spark, data_dir).withColumn("band", L.weather_band("weather_summary"))
    return df.groupBy("band", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("total_traffic_volume").alias("mean_volume"),
        _shares("High").alias("high_share"), F.avg("temp_c").alias("mean_temp_c"),
        F.avg("wind_speed").alias("mean_wind_speed"))


def top_congested_sites(spark: SparkSession, data_dir: str, top: int = 10, min_rows: int = 64) -> DataFrame:
    """The ``top`` site names by share of High intervals, among names with at
    least ``min_rows`` rows.  The global top-k is a per-partition top-k then
    a merge (no full sort)."""
    per = congestion_dataset(spark, data_dir).filter(F.col("location_name").isNotNull()).groupBy("location_name").agg(
        F.count(F.lit(1)).alias("rows"), _shares("High").alias("high_share"),
        F.avg("total_traffic_volume").alias("mean_volume")).filter(F.col("rows") >= min_rows)
    order = [F.desc("high_share"), F.desc("rows"), F.col("location_name").cast("binary")]
    best = per.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "location_name", "rows", "high_share", "mean_volume")


def _adjusted_skew(x: str) -> F.Column:
    n = F.count(F.col(x))
    g1 = F.skewness(F.col(x).cast("double"))
    adjusted = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, F.lit(None).cast("double")).when(F.var_pop(x) == 0, F.lit(0.0)).otherwise(adjusted)


def volume_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted skewness of volume per site name and over all rows."""
    df = congestion_dataset(spark, data_dir)
    sites = df.groupBy("location_name").agg(F.count(F.lit(1)).alias("n"), _adjusted_skew("total_traffic_volume").alias("skewness"))
    everything = df.agg(F.count(F.lit(1)).alias("n"), _adjusted_skew("total_traffic_volume").alias("skewness"))
    return sites.select(F.lit("site").alias("scope"), "location_name", "n", "skewness").unionByName(
        everything.select(F.lit("all").alias("scope"), F.lit("ALL").alias("location_name"), "n", "skewness"))


def level_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels present, their alphabetical codes, the decoded code and rows."""
    per = congestion_dataset(spark, data_dir).groupBy("congestion_level").agg(F.count(F.lit(1)).alias("rows"))
    code = (F.row_number().over(Window.orderBy(F.col("congestion_level").cast("binary"))) - 1).cast("int")
    coded = per.withColumn("code", code)
    decoder = coded.select(F.col("code").alias("_c"), F.col("congestion_level").alias("decoded"))
    return coded.join(decoder, coded["code"] == decoder["_c"]).select("congestion_level", "code", "decoded", "rows")


def annotate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded label, marker colour and display text for rule-made
    predictions (code = hour mod 4, volume = volume / 4)."""
    df = congestion_dataset(spark, data_dir).select(
        (F.col("hour") % 4).cast("int").alias("code"), (F.col("total_traffic_volume") / 4.0).alias("volume"))
    label = L.level_from_code("code")
    return df.select("code", "volume", label.alias("label"), L.marker_colour(label).alias("marker_colour"),
                     L.prediction_text("volume", label).alias("prediction_text"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row's split: 70/15/15 within each class, seeded."""
    return split_rows(spark, data_dir).select("row_id", "congestion_level", "split")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and class."""
    return split_rows(spark, data_dir).groupBy("split", "congestion_level").agg(F.count(F.lit(1)).alias("rows"))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).filter(F.col("split") == "train")


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three stratified cross-validation folds of the training rows."""
    return assign_folds(train_rows(spark, data_dir)).select("row_id", "congestion_level", "fold")


def scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population spread, scale and nulls of the numeric features on
    the training rows."""
    return FE.scaling_stats(train_rows(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slots learned from the training rows."""
    return FE.category_vocabulary(train_rows(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row's numeric feature vector (as an array)."""
    rows = split_rows(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    encoded = FE.encode_arrays(rows, FE.scaling_stats(train), FE.category_vocabulary(train))
    return encoded.select("row_id", "split", "features")


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    held = split_rows(spark, data_dir).filter(F.col("split").isin("eval", "test"))
    predicted = F.greatest(F.lit(1), F.col("total_traffic_volume") + (F.col("hour") * 7 + F.col("month")) % 41 - 20)
    return held.withColumn("predicted", predicted).withColumn("predicted_level", L.congestion_level("predicted"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and RMSE of rule-made volume predictions on eval and test."""
    return ME.regression_metrics(_stand_in(spark, data_dir), "total_traffic_volume", "predicted")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the rule-made levels on eval and test."""
    return ME.classification_metrics(_stand_in(spark, data_dir), "congestion_level", "predicted_level")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, and the summary rows."""
    return ME.classification_report(_stand_in(spark, data_dir), "congestion_level", "predicted_level")


def constant_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the best constants fitted on the training rows: the lower
    median volume (MAE), the mean volume (RMSE) and the majority class."""
    rows = split_rows(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    # Three fitted constants; only these scalars reach the driver.
    med = lower_median(train.withColumn("_g", F.lit(1)), ["_g"], "total_traffic_volume", "c_mae").collect()
    mean = train.agg(F.avg("total_traffic_volume")).collect()[0][0]
    majority = train.groupBy("congestion_level").agg(F.count(F.lit(1)).alias("_n")).orderBy(
        F.desc("_n"), F.col("congestion_level").cast("binary")).limit(1).collect()
    consts = {
        "c_mae": F.lit(float(med[0]["c_mae"]) if med else None).cast("double"),
        "c_mean": F.lit(mean).cast("double"),
        "c_class": F.lit(majority[0]["congestion_level"] if majority else None).cast("string"),
    }
    held = rows.filter(F.col("split").isin("eval", "test")).withColumns(consts)
    vol = F.col("total_traffic_volume").cast("double")
    per = held.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(vol - F.col("c_mae"))).alias("mae"),
        F.sqrt(F.avg((vol - F.col("c_mean")) * (vol - F.col("c_mean")))).alias("rmse"),
        F.avg(F.when(F.col("congestion_level") == F.col("c_class"), 1.0).otherwise(0.0)).alias("accuracy"),
    )
    return per.withColumn("weighted_f1", 2 * F.col("accuracy") * F.col("accuracy") / (1 + F.col("accuracy")))


def fallback_volume_for(counts_std: DataFrame, opt_in: bool = False, seed: int = 42) -> DataFrame:
    """Add a stand-in ``volume`` (0..199) from a seeded hash of count_id, for
    layouts without a volume column.  Refuses unless the caller opts in, so a
    missing target is never silently invented."""
    if not opt_in:
        raise ValueError("the volume column is absent; pass opt_in=True to fill stand-in volumes")
    return counts_std.withColumn("volume", F.pmod(F.xxhash64(F.lit(seed), F.col("count_id")), F.lit(200)).cast("bigint"))


def fallback_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stand-in volumes for every count row, treating the volume column
    as absent (the caller here opts in)."""
    counts = inputs.counts(spark, data_dir).drop("total_traffic_volume")
    return fallback_volume_for(counts, opt_in=True).select("count_id", "volume")


# The same rules in DuckDB SQL (raw tables as views), which the tests run for the queries that do not
# depend on the seeded split; each reads the congestion table as a subquery.

_CD = f"(\n{CONGESTION_DATASET_SQL}\n) cd"

CONGESTION_NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS column_type, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count({c}) AS BIGINT) AS non_null, CAST(count(*) - count({c}) AS BIGINT) AS missing, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count({c})) / count(*) END AS missing_pct FROM {_CD}"
    for c, t in [("timestamp", "timestamp_ntz"), ("location_name", "string"), ("lat", "double"), ("lon", "double"),
                 ("temp_c", "double"), ("wind_speed", "double"), ("total_traffic_volume", "bigint"),
                 ("congestion_level", "string"), ("hour", "int"), ("day_of_week", "string"), ("month", "int"),
                 ("weather_summary", "string")]
)

DISTINCT_LEVELS_SQL = f"""SELECT congestion_level, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER () AS share FROM {_CD} GROUP BY congestion_level"""

CONGESTION_SHARE_BY_HOUR_WEEKDAY_SQL = f"""SELECT day_of_week, hour, CAST(count(*) AS BIGINT) AS rows,
       avg(CASE WHEN congestion_level = 'Low' THEN 1.0 ELSE 0.0 END) AS low_share,
       avg(CASE WHEN congestion_level = 'Medium' THEN 1.0 ELSE 0.0 END) AS medium_share,
       avg(CASE WHEN congestion_level = 'High' THEN 1.0 ELSE 0.0 END) AS high_share,
       avg(total_traffic_volume) AS mean_volume FROM {_CD} GROUP BY ALL"""

VOLUME_BY_WEATHER_BAND_SQL = f"""SELECT split_part(weather_summary, ',', 1) AS band, hour, CAST(count(*) AS BIGINT) AS rows,
       avg(total_traffic_volume) AS mean_volume,
       avg(CASE WHEN congestion_level = 'High' THEN 1.0 ELSE 0.0 END) AS high_share,
       avg(temp_c) AS mean_temp_c, avg(wind_speed) AS mean_wind_speed FROM {_CD} GROUP BY ALL"""

TOP_CONGESTED_SITES_SQL = f"""WITH s AS (
  SELECT location_name, CAST(count(*) AS BIGINT) AS rows,
         avg(CASE WHEN congestion_level = 'High' THEN 1.0 ELSE 0.0 END) AS high_share,
         avg(total_traffic_volume) AS mean_volume
  FROM {_CD} WHERE location_name IS NOT NULL GROUP BY location_name HAVING count(*) >= 64)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY high_share DESC, rows DESC, location_name COLLATE "binary") AS INTEGER) AS rank,
         location_name, rows, high_share, mean_volume FROM s) WHERE rank <= 10"""

_SKEW = ("CASE WHEN count(total_traffic_volume) < 3 THEN NULL WHEN var_pop(total_traffic_volume) = 0 THEN 0.0 "
         "ELSE skewness(total_traffic_volume) END")
VOLUME_SKEWNESS_SQL = f"""SELECT 'site' AS scope, location_name, CAST(count(*) AS BIGINT) AS n, {_SKEW} AS skewness
FROM {_CD} GROUP BY location_name
UNION ALL
SELECT 'all', 'ALL', CAST(count(*) AS BIGINT), {_SKEW} FROM {_CD}"""

LEVEL_CODES_SQL = f"""SELECT congestion_level,
       CAST(row_number() OVER (ORDER BY congestion_level COLLATE "binary") - 1 AS INTEGER) AS code,
       congestion_level AS decoded, CAST(count(*) AS BIGINT) AS rows FROM {_CD} GROUP BY congestion_level"""

ANNOTATE_PREDICTIONS_SQL = f"""WITH a AS (SELECT CAST(hour % 4 AS INTEGER) AS code, total_traffic_volume / 4.0 AS volume FROM {_CD}),
b AS (SELECT *, CASE code WHEN 0 THEN 'High' WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' ELSE 'Unknown' END AS label FROM a)
SELECT code, volume, label,
       CASE label WHEN 'Low' THEN 'green' WHEN 'Medium' THEN 'orange' WHEN 'High' THEN 'red' ELSE 'blue' END AS marker_colour,
       'Traffic Volume: ' || printf('%.2f', volume) || ', Congestion: ' || label AS prediction_text FROM b"""
