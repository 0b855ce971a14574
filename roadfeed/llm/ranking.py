"""Places in one global order, without putting all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadfeed.session import written

_TASK_BITS = 33  # monotonically_increasing_id keeps the partition above them


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in the given order.

    The rows are sorted by ranges and written once; a row's place is its place in its
    range plus the sizes of the ranges before, of which there are as many as tasks.
    Rows that tie take their places in any order.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = written(ranged.withColumn("__at", F.monotonically_increasing_id()), name)
    part = F.shiftright("__at", _TASK_BITS)
    before = F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = stored.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select("__part", F.coalesce(before, F.lit(0)).alias("__before"))
    place = F.col("__before") + F.col("__at").bitwiseAND(F.lit((1 << _TASK_BITS) - 1))
    return (
        stored.withColumn("__part", part).join(F.broadcast(starts), "__part")
        .withColumn("place", place).drop("__part", "__at", "__before")
    )
