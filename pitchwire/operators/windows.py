"""Running totals that stay parallel when one key holds most of the rows.

A plain ``sum().over(partitionBy(key).orderBy(t))`` puts every row of a key in
one task. Here the order axis is cut into blocks: block sums are small, their
prefix per key is a window over few rows, and the running total inside a block
is a window over at most ``block`` rows. The result equals the plain window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str = "total",
    block: int = 4096,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` with
    ``order`` up to and including this row's. ``order`` is a long column whose
    values are unique within a key (for example a tick number)."""
    blk = "_block"
    with_block = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)))
    sums = with_block.groupBy(*keys, blk).agg(F.sum(value).alias("_block_sum"))
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    prefix = sums.select(*keys, blk, F.coalesce(F.sum("_block_sum").over(before), F.lit(0)).alias("_prefix"))
    inside = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        with_block.join(prefix, [*keys, blk])
        .withColumn(out, (F.col("_prefix") + F.sum(value).over(inside)).cast("bigint"))
        .drop(blk, "_prefix")
    )
