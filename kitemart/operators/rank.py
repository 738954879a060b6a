"""Global row numbers in sort order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kitemart.operators.keys import assign_ids_in_order


def global_row_number(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Add ``name`` = 1..N by ascending ``order_cols``, NULLs first, as the last column."""
    return assign_ids_in_order(df, order_cols, name).select(*df.columns, name)
