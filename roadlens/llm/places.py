"""Rows in one order over a whole table, and running totals along it.

A window over the whole table would pass through one task.  Here the rows are
parted by range, sorted and stored; one total for each part then tells where
the next one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadlens.llm import tables


def in_order(df: DataFrame, *order: str | Column) -> DataFrame:
    """``df`` stored in the given order; a new column ``_place`` grows along it."""
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return tables.keep(rows.withColumn("_place", F.monotonically_increasing_id()), "in-order")


def total_before(rows: DataFrame, amount: Column, name: str) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over all rows with a smaller ``_place``.

    ``_place`` must come from stored rows, as :func:`in_order` gives them.
    """
    parted = rows.withColumns({"_part": F.shiftright("_place", 33), "_amount": amount})
    parts = parted.groupBy("_part").agg(F.sum("_amount").alias("_sum"))
    # One row for each partition in which the rows were stored.
    starts = parts.select("_part", (F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).alias("_start"))
    earlier = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    here = F.coalesce(F.sum("_amount").over(earlier), F.lit(0))
    return parted.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + here).drop(
        "_part", "_amount", "_start")
