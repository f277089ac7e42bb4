"""Exact ranks within a few large groups, and stable row ids.

A window partitioned by class alone runs each class in one task.  Here rows
are also cut into buckets by the top bits of their (hashed) sort key; each
(class, bucket) is ranked by its own small window, and a bounded table of
bucket sizes gives every bucket its offset inside the class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def stable_row_ids(df: DataFrame, cols: list[str], name: str = "row_id", seed: int = 42) -> DataFrame:
    """A 64-bit id from the row's contents; exact duplicate rows are told
    apart by their position among their copies, so the ids do not depend on
    partitioning or input order."""
    copies = Window.partitionBy(*cols).orderBy(*[F.asc_nulls_first(c) for c in cols])
    with_copy = df.withColumn("_copy", F.row_number().over(copies))
    return with_copy.withColumn(name, F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy"))).drop("_copy")


def exact_rank(df: DataFrame, group_cols: list[str], key: str, tie: str, bits: int = 10,
               name: str = "_rank") -> DataFrame:
    """0-based rank of each row within ``group_cols`` by (``key``, ``tie``).

    ``key`` must be a signed 64-bit value spread over its range (a hash); its
    top ``bits`` bits choose the bucket, so buckets follow the order.  Also
    adds ``_group_rows``, the size of the row's group.
    """
    bucket = F.shiftright(F.col(key), 64 - bits) + (1 << (bits - 1))
    staged = df.withColumn("_bucket", bucket)
    sizes = staged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = sizes.select(
        *group_cols, "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("_group_rows"),
    )
    # At most (groups x 2**bits) rows: bounded, so it is broadcast.
    joined = staged.join(F.broadcast(offsets), [*group_cols, "_bucket"])
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(key, tie)
    return joined.withColumn(name, F.col("_offset") + F.row_number().over(inside) - 1).drop("_bucket", "_offset")
