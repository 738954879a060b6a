"""Gap-based sessionization that stays balanced when one key has most of the rows.

Rows are split into (key, time block) slices. Inside a slice, a row starts a session
when it is more than ``gap`` after the previous row of the slice. The first row of a
slice looks back to the last row of the nearest earlier slice of its key, found by a
window over the small per-slice summary. Session numbers are the running count of
session starts, again assembled from per-slice counts, so no task ever has to sort
all rows of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _micros(c: str):
    return F.unix_micros(F.col(c).cast("timestamp"))


def session_numbers(df: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
                    block_seconds: int = 86_400) -> DataFrame:
    """One row per distinct non-NULL (key, ts) with its ``session_no``.

    Working on distinct times makes the order inside each slice unique, so every
    step is deterministic and rows that share a time always share a session.
    """
    times = (df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
             .select(key, ts).distinct())
    times = times.withColumn("_us", _micros(ts)).withColumn(
        "_block", F.floor(F.col("_us") / (block_seconds * 1_000_000)))
    gap = gap_seconds * 1_000_000
    in_slice = Window.partitionBy(key, "_block").orderBy("_us")
    times = times.withColumn("_prev", F.lag("_us").over(in_slice))
    summary = times.groupBy(key, "_block").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_us") - F.col("_prev") > gap))
        .alias("_inner_starts"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.max("_last").over(earlier))
    first_starts = F.col("_before").isNull() | (F.col("_first") - F.col("_before") > gap)
    summary = summary.withColumn(
        "_starts", F.col("_inner_starts") + first_starts.cast("long"))
    summary = summary.withColumn(
        "_offset", F.coalesce(F.sum("_starts").over(earlier), F.lit(0)))
    times = times.join(summary.select(key, "_block", "_before", "_offset"), [key, "_block"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    start = prev.isNull() | (F.col("_us") - prev > gap)
    running = Window.partitionBy(key, "_block").orderBy("_us").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    times = times.withColumn(
        "session_no", F.col("_offset") + F.sum(start.cast("long")).over(running))
    return times.select(key, ts, "session_no")


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
               block_seconds: int = 86_400) -> DataFrame:
    """Add ``session_no`` (1, 2, ... in time order per key) to every row.

    Rows with a NULL key or time are dropped. A row more than ``gap_seconds`` after the
    previous row of its key starts a new session; exactly ``gap_seconds`` does not.
    """
    rows = df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
    numbers = session_numbers(rows, key, ts, gap_seconds, block_seconds)
    return rows.join(numbers, [key, ts])


def previous_time(df: DataFrame, key: str, ts: str, block_seconds: int = 86_400) -> DataFrame:
    """Add ``_prev`` = the time of the previous row of the same key in time order.

    Rows with a NULL key or time are dropped; the first row of a key gets NULL. Rows
    at equal times follow each other, so their gaps are 0. The work is split by
    (key, time block) as in :func:`session_numbers`.
    """
    rows = df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
    rows = rows.withColumn("_us", _micros(ts)).withColumn(
        "_block", F.floor(F.col("_us") / (block_seconds * 1_000_000)))
    rows = rows.withColumn("_in", F.lag("_us").over(
        Window.partitionBy(key, "_block").orderBy("_us")))
    summary = rows.groupBy(key, "_block").agg(F.max("_us").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.select(key, "_block", F.max("_last").over(earlier).alias("_before"))
    rows = rows.join(summary, [key, "_block"])
    return rows.withColumn("_prev", F.coalesce("_in", "_before")).drop("_in", "_before", "_block")
