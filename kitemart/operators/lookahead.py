"""Looking ahead in time without sorting all rows of a busy key in one task.

Each key's rows are cut into time slices. A row first looks at the later rows of its own slice; if none of them holds a
value, it takes the first value of the slices after it, which a window over one row for each slice carries back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_slice(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / (seconds * 1_000_000))


def next_value(rows: DataFrame, keys: list[str], order: list[str], value: str, name: str, slice_seconds: int = 3600) -> DataFrame:
    """Add ``name``: the first non-NULL ``value`` among the rows that follow a row within its ``keys``, else NULL.

    Rows follow each other by ``order``, whose first column is a time. Neither the keys nor that time may be NULL. The order
    of rows that are equal in all of it is open. The rows are stored once, as they are read twice.
    """
    backwards = [F.desc(c) for c in order]
    later = Window.partitionBy(*keys, "_slice").orderBy(*backwards).rowsBetween(Window.unboundedPreceding, -1)
    sliced = rows.withColumn("_slice", time_slice(order[0], slice_seconds)).checkpoint()
    near = sliced.withColumn("_near", F.last(value, ignorenulls=True).over(later))
    first = F.min(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_value"))))
    slices = sliced.groupBy(*keys, "_slice").agg(first.alias("_first"))
    later_slices = Window.partitionBy(*keys).orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    far = slices.select(*keys, "_slice", F.last("_first._value", ignorenulls=True).over(later_slices).alias("_far"))
    return near.join(far, [*keys, "_slice"]).withColumn(name, F.coalesce("_near", "_far")).drop("_slice", "_near", "_far")
