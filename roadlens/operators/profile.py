"""Table profiles computed as aggregates, in long (table, column, value) form.

Each profile is one aggregation pass per table (partial aggregates map-side),
then an ``unpivot`` of that single row into one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, c: str) -> F.Column:
    """NULL, or NaN in a floating column."""
    col = F.col(f"`{c}`")
    return (col.isNull() | F.isnan(col)) if _is_float(df, c) else col.isNull()


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def shape(df: DataFrame, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))


def column_stats(df: DataFrame, table: str) -> DataFrame:
    """One row per column: position, type, rows, non_null (NaN is a value)
    and missing (NaN is missing)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(f"`{c}`")).alias(f"nn{i}"))
        aggs.append(F.count_if(missing(df, c)).alias(f"ms{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
            F.lit(df.schema[c].dataType.simpleString()).alias("column_type"),
            F.col(f"nn{i}").alias("non_null"), F.col(f"ms{i}").alias("missing"))
        for i, c in enumerate(df.columns)
    ]
    return one.select(F.lit(table).alias("table_name"), "rows", F.explode(F.array(*entries)).alias("e")).select(
        "table_name", "rows", "e.*")


def distinct_values(df: DataFrame, table: str) -> DataFrame:
    """Exact distinct non-null values of each column.

    Each column is counted by itself, from a scan of this column only.  Counted
    together, every row would be copied once per column and each copy would be
    as wide as the row, in the tasks' memory too.
    """
    return union_all([
        df.select(F.col(f"`{c}`").alias("value")).where("value IS NOT NULL").distinct().agg(
            F.count(F.lit(1)).alias("distinct_values")).select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "distinct_values")
        for c in df.columns
    ])


def first_rows(df: DataFrame, n: int, order: list[F.Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``row_no`` 1..n.

    A row_number filter plans as a per-partition limit before the exchange,
    so only ``n`` rows per input partition move.
    """
    w = Window.orderBy(*order)
    return df.withColumn("row_no", F.row_number().over(w)).filter(F.col("row_no") <= n)


def seeded_sample(df: DataFrame, group_col: str, value_cols: list[str], n: int, seed: int = 42) -> DataFrame:
    """Up to ``n`` rows per group, chosen by a seeded hash of the values, so
    the choice does not depend on partitioning or order."""
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in value_cols])
    w = Window.partitionBy(group_col).orderBy(key, *[F.asc_nulls_first(c) for c in value_cols])
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") <= n).drop("_pick")
