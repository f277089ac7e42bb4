"""Forward fill ("last earlier non-null value") that scales.

A window over a whole table, or over one hot partition, runs in a single task.
Here rows are cut into buckets that follow the order (a key range, a day, a
month), each bucket is filled by an ordinary window, and the value that
crosses a bucket boundary is carried by a small table: the last non-null value
of every bucket, itself filled over the *preceding* buckets, joined back and
used where the in-bucket fill found nothing.  The result equals one window
over the whole order, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, functions as F

_B = "_fill_bucket"


def quantile_buckets(df: DataFrame, col: str, buckets: int, rel_error: float = 0.001) -> DataFrame:
    """Add ``_fill_bucket``: the range of ``col`` (numeric) among ``buckets``
    roughly equal ranges found by approximate quantiles, which reads ``df`` once.

    Only the bucket boundaries (``buckets`` numbers) reach the driver.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.stat.approxQuantile(col, probs, rel_error))) or [0.0]  # without rows, any boundary will do
    splits = [float("-inf")] + cuts + [float("inf")]
    tmp = "_fill_key"
    with_key = df.withColumn(tmp, F.coalesce(F.col(col).cast("double"), F.lit(float("-inf"))))
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=_B, handleInvalid="keep").transform(with_key)
    return out.withColumn(_B, F.col(_B).cast("int")).drop(tmp)


def forward_fill(
    df: DataFrame,
    value_cols: list[str],
    order_cols: list[str],
    partition_cols: list[str] | None = None,
    bucket: Column | None = None,
    suffix: str = "",
) -> DataFrame:
    """Fill NULLs in ``value_cols`` with the last earlier non-null value.

    ``order_cols`` give the total order, ascending with NULLs first;
    ``partition_cols`` keep fills apart (empty: one global sequence);
    ``bucket`` must never decrease along that order within a partition.  Without ``bucket`` the frame must
    already hold ``_fill_bucket`` (see :func:`quantile_buckets`).  Filled
    values replace the columns, or go to ``<col><suffix>`` if a suffix is given.
    """
    parts = list(partition_cols or [])
    d = df if bucket is None else df.withColumn(_B, bucket)
    order = [F.asc_nulls_first(c) for c in order_cols]
    inside = Window.partitionBy(*parts, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = d.withColumns({f"_ff_{c}": F.last(c, ignorenulls=True).over(inside) for c in value_cols})

    # The order as a struct: max_by compares it field by field, NULL lowest,
    # which is the ascending, nulls-first order above.
    rank = F.struct(*[F.col(c) for c in order_cols])
    tails = d.groupBy(*parts, _B).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(f"_tail_{c}") for c in value_cols]
    )
    before = Window.partitionBy(*parts).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(
        *parts, _B, *[F.last(f"_tail_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in value_cols]
    )
    if not parts:
        # One row per bucket: a bounded table, safe to broadcast.
        carry = F.broadcast(carry)
    joined = filled.join(carry, [*parts, _B], "left")
    outputs = {
        (c + suffix if suffix else c): F.coalesce(F.col(f"_ff_{c}"), F.col(f"_carry_{c}")) for c in value_cols
    }
    drop = [f"_ff_{c}" for c in value_cols] + [f"_carry_{c}" for c in value_cols] + [_B]
    return joined.withColumns(outputs).drop(*drop)
