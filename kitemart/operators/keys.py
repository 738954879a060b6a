"""Surrogate keys and key checks.

``assign_ids`` numbers rows 1..N without gaps, sorts or a window over the rows: they are
stored once, each stored partition is numbered on its own, and the ids of a partition are
shifted by the sizes of the partitions before it. A row that stands for many output rows is
cut into chunks, which are spread before they are expanded. A task that is repeated after a
lost executor reads the same stored partition and gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COPIES = "_copies"
_PART = "_part"
# monotonically_increasing_id() holds the partition above these bits and the row in them.
_ROW_BITS = 33


def assign_ids(df: DataFrame, name: str = "id", start: int = 1, copies: str | None = None,
               chunk_rows: int = 10_000) -> DataFrame:
    """Add column ``name`` numbering the output rows ``start .. start + N - 1``.

    With ``copies`` given, each input row stands for that many output rows and the column
    is consumed; rows with less than one copy are left out. The id comes first in the output, followed by the input columns in
    order. Which row gets which id is open.
    """
    cols = [c for c in df.columns if c != copies]
    if copies is None:
        rows = df.withColumn(_COPIES, F.lit(1).cast("long"))
    else:
        many = F.col(copies).cast("long")
        first = F.explode(F.sequence(F.lit(0).cast("long"), many - 1, F.lit(chunk_rows).cast("long")))
        chunks = df.filter(many > 0).withColumn("_first", first)
        rows = chunks.select(*cols, F.least(F.lit(chunk_rows).cast("long"), many - F.col("_first")).alias(_COPIES))
        rows = rows.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.checkpoint(eager=True)
    sizes = rows.select(F.spark_partition_id().alias(_PART), _COPIES).groupBy(_PART).agg(F.sum(_COPIES).alias("_size"))
    # One row for each stored partition.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    if copies is not None:
        rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(_COPIES))))
    placed = rows.select(*cols, F.monotonically_increasing_id().alias("_place"))
    placed = placed.withColumn(_PART, F.shiftright("_place", _ROW_BITS).cast("int"))
    row = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.join(F.broadcast(offsets), _PART).select(
        (F.lit(start) + F.col("_offset") + row).cast("long").alias(name), *cols)


def assign_id_blocks(df: DataFrame, size: str, name: str = "first_id", start: int = 1) -> DataFrame:
    """Add column ``name``, the first of ``size`` ids that belong to the row alone.

    The blocks follow each other without gaps from ``start`` on, in the order of the partitions of ``df``.
    """
    rows = df.checkpoint(eager=True).withColumn("_place", F.monotonically_increasing_id())
    rows = rows.withColumn(_PART, F.shiftright("_place", _ROW_BITS).cast("int"))
    # One row for each stored partition.
    parts = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(_PART).agg(F.sum(size).alias("_size")).select(
        _PART, F.coalesce(F.sum("_size").over(parts), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(_PART).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_before", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return placed.join(F.broadcast(offsets), _PART).select(
        *df.columns, (F.lit(start) + F.col("_offset") + F.col("_before")).cast("long").alias(name))


def has_unique_ids(df: DataFrame, name: str) -> bool:
    """Whether generated ids are all there and differ; ids are moved as bitmaps, not as rows."""
    bits = df.groupBy(F.bitmap_bucket_number(name).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(name)).alias("bits"), F.count(F.lit(1)).alias("rows"))
    bad = F.col("bucket").isNull() | (F.bitmap_count("bits") != F.col("rows"))
    return bits.filter(bad).isEmpty()


def _any_null(keys: list[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def primary_key_check(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, plus one row for all rows with a NULL key part.

    Returns the key columns and ``rows``; an empty result means the key holds.
    """
    has_null = _any_null(keys)
    grouped = df.select(
        *[F.when(~has_null, F.col(k)).alias(k) for k in keys],
        has_null.alias("_null_key"))
    counts = grouped.groupBy(*keys, "_null_key").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("_null_key") | (F.col("rows") > 1)).drop("_null_key")


def foreign_key_check(child: DataFrame, child_col: str, parent: DataFrame,
                      parent_col: str) -> DataFrame:
    """Non-NULL child values with no parent row, and how many child rows hold each."""
    values = (child.filter(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("value")).filter(F.col("value").isNotNull())
    return values.join(parents, "value", "left_anti")


def assign_ids_in_order(df: DataFrame, keys: list[str], name: str = "id",
                        start: int = 1, nulls_last: bool = False) -> DataFrame:
    """Number rows by ascending ``keys`` (NULLs first, or last with ``nulls_last``).

    Rows are dealt out by ranges of the whole sort key, which Spark draws from a sample of
    every partition, and sorted within each; the stored ranges are then numbered one after
    another. Rows that are equal in all ``keys`` are numbered in any order.
    """
    order = [F.col(k).asc_nulls_last() if nulls_last else F.col(k).asc_nulls_first() for k in keys]
    return assign_ids(df.repartitionByRange(*order).sortWithinPartitions(*order), name, start)
