"""Distributed prefix scans over a global order.

A running aggregate over one global ordering (for example "the newest fetch
among everything landed before this envelope") would put every row into a
single window partition.  Instead the ordering key is cut into a bounded
number of ranges with about as many rows each: each range computes its running value with a
window partitioned by range, the per-range totals (one row per range, so a
proven size bound) are prefix-combined and broadcast, and the two are merged.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_RANGES = 1024


def running_max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Adds ``out_col``: the max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be an integral column with unique values.
    """
    cuts = ranges > 1 and df.approxQuantile(order_col, [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    if not cuts:  # one range asked for, or no rows
        everything = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out_col, F.max(value_col).over(everything))
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="__order", outputCol="__range").transform(
        df.withColumn("__order", F.col(order_col).cast("double"))
    ).drop("__order")

    per_range = ranged.groupBy("__range").agg(F.max(value_col).alias("__range_max"))
    prefix = per_range.select(
        "__range",
        F.max("__range_max")
        .over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("__before_range"),
    )
    local = F.max(value_col).over(
        Window.partitionBy("__range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranged.withColumn("__local_before", local)
        .join(F.broadcast(prefix), "__range", "left")
        .withColumn(out_col, F.greatest("__local_before", "__before_range"))
        .drop("__range", "__local_before", "__before_range")
    )
