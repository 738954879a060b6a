"""Joins that stay balanced when one key holds a large share of the rows.

A key is hot when its rows exceed what one task should handle (``rows_per_task``).
Hot keys are found with one aggregation, whose result never holds more keys than the
input rows divided by ``rows_per_task``. Rows of a hot key on the large side are spread over several salt
values by a deterministic hash of the row, and the matching rows of the keyed side
are repeated once per salt value, so every salted slice joins in its own task. Keys
that are not hot join as usual, and adaptive execution still splits any skew left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"


def hot_keys(df: DataFrame, key: str, rows_per_task: int = 5_000_000) -> dict:
    """Map each hot non-NULL key value to the number of salt values it needs."""
    counts = (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > rows_per_task))
    return {r[key]: int(-(-r["n"] // rows_per_task)) for r in counts.collect()}


def salted_join(big: DataFrame, keyed: DataFrame, big_key: str, keyed_key: str,
                how: str = "inner", hot: dict | None = None, **hot_args) -> DataFrame:
    """Join ``big`` to ``keyed`` on ``big_key = keyed_key``, salting hot keys.

    ``how`` is ``inner`` or ``left`` (``big`` is the preserved side). The result has
    the columns of both inputs, as a plain join would.
    """
    if hot is None:
        hot = hot_keys(big, big_key, **hot_args)
    if not hot:
        return big.join(keyed, big[big_key] == keyed[keyed_key], how)
    salts = F.create_map(*[x for k, s in hot.items() for x in (F.lit(k), F.lit(s))])
    n_salts = F.coalesce(
        F.when(F.col(big_key).isNotNull(), F.try_element_at(salts, F.col(big_key))), F.lit(1))
    big_salted = big.withColumn(
        _SALT, F.pmod(F.xxhash64(*big.columns), n_salts.cast("long")))
    keyed_n = F.coalesce(
        F.when(F.col(keyed_key).isNotNull(), F.try_element_at(salts, F.col(keyed_key))),
        F.lit(1)).cast("long")
    keyed_salted = keyed.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0).cast("long"), keyed_n - 1)))
    cond = (big_salted[big_key] == keyed_salted[keyed_key]) & (
        big_salted[_SALT] == keyed_salted[_SALT])
    joined = big_salted.join(keyed_salted, cond, how)
    return joined.drop(big_salted[_SALT]).drop(keyed_salted[_SALT])
