"""Keyed and global aggregates.

Spark plans every ``groupBy`` as a partial aggregate before the shuffle and a
final one after it, so a key holding a third of the rows is pre-reduced in
each task and ships one row per task, not its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import order_nulls_last


def keyed(df: DataFrame, key, keep_null_keys: bool = False) -> DataFrame:
    """Drop rows whose group key is null unless ``keep_null_keys``."""
    if keep_null_keys:
        return df
    keys = [key] if isinstance(key, str) else list(key)
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(cond)


def group_agg(df: DataFrame, key, keep_null_keys: bool = False, **measures: Column) -> DataFrame:
    """``groupBy(key)`` with named measures, null keys dropped by default."""
    keys = [key] if isinstance(key, str) else list(key)
    return keyed(df, keys, keep_null_keys).groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )


def group_count(df: DataFrame, key, col: str, name: str, keep_null_keys: bool = False) -> DataFrame:
    """Non-null values of ``col`` per key."""
    return group_agg(df, key, keep_null_keys, **{name: F.count(col)})


def arg_extreme_group(sums: DataFrame, key: str, value: str, largest: bool) -> DataFrame:
    """One row holding the key of the group with the largest (or smallest) non-null value.

    Ties go to the smallest key; groups whose value is null are never chosen.
    """
    ordered = sums.where(F.col(value).isNotNull()).orderBy(*order_nulls_last(value, not largest, [key]))
    return ordered.limit(1).select(key)


def metrics_table(one_row: DataFrame, names, value_type: str = "double") -> DataFrame:
    """Turn a one-row frame of named metrics into ``metric, value`` rows, in ``names`` order.

    The typed one-row frame stays available to callers that need exact ids.
    """
    cast = one_row.select(*[F.col(n).cast(value_type).alias(n) for n in names])
    return cast.unpivot([], list(names), "metric", "value")
