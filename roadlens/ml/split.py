"""Seeded, exact stratified splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadlens.operators.ranking import exact_rank

SEED = 42


def stratified_split(df: DataFrame, label: str = "congestion_level", seed: int = SEED,
                     id_col: str = "row_id") -> DataFrame:
    """Add ``split``: per class of n rows, h = ceil(3n/10) are held out,
    ceil(h/2) of them as test and the rest as eval; the others are train.
    Which rows is decided by a hash of the seed and the row id."""
    keyed = df.withColumn("_key", F.xxhash64(F.lit(seed), F.lit("split"), F.col(id_col)))
    ranked = exact_rank(keyed, [label], "_key", id_col)
    n = F.col("_group_rows")
    held = F.floor((n * 3 + 9) / 10)
    test = F.floor((held + 1) / 2)
    split = (
        F.when(F.col("_rank") < test, F.lit("test"))
        .when(F.col("_rank") < held, F.lit("eval"))
        .otherwise(F.lit("train"))
    )
    return ranked.withColumn("split", split).drop("_key", "_rank", "_group_rows")


def assign_folds(train: DataFrame, label: str = "congestion_level", folds: int = 3, seed: int = SEED,
                 id_col: str = "row_id") -> DataFrame:
    """Add ``fold`` = (rank within class by a seeded hash of the id) mod
    ``folds``, so every class is spread evenly over the folds."""
    keyed = train.withColumn("_key", F.xxhash64(F.lit(seed), F.lit("fold"), F.col(id_col)))
    ranked = exact_rank(keyed, [label], "_key", id_col)
    return ranked.withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_key", "_rank", "_group_rows")
