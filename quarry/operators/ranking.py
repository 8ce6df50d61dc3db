"""Sorting, top-k and bottom-k with deterministic ties.

Nulls sort last in both directions and ties are broken by the key
ascending, so results never depend on partitioning.  ``orderBy`` directly
followed by ``limit`` plans as ``TakeOrderedAndProject``: each task keeps its
own k best rows and only those reach the final merge, so a top-k over any
amount of data moves k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.lineage import materialize


def order_nulls_last(value: str, ascending: bool, keys=()):
    first = F.asc_nulls_last(value) if ascending else F.desc_nulls_last(value)
    return [first] + [F.asc_nulls_last(k) for k in keys]


def sort_nulls_last(df: DataFrame, value: str, ascending: bool = True, keys=()) -> DataFrame:
    """Whole-table sort on ``value`` with nulls last, then ``keys`` ascending."""
    return df.orderBy(*order_nulls_last(value, ascending, keys))


def top_k(df: DataFrame, value: str, k: int, keys=(), drop=()) -> DataFrame:
    """The ``k`` rows with the highest ``value`` (nulls last, ties by ``keys``)."""
    return df.orderBy(*order_nulls_last(value, False, keys)).limit(k).drop(*drop)


def bottom_k(df: DataFrame, value: str, k: int, keys=(), drop=()) -> DataFrame:
    """The ``k`` rows with the lowest ``value`` (nulls last, ties by ``keys``)."""
    return df.orderBy(*order_nulls_last(value, True, keys)).limit(k).drop(*drop)


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """First ``n`` rows by ``key``: a stable preview instead of printing arbitrary rows."""
    return df.orderBy(F.asc_nulls_last(key)).limit(n)


def argmax_row(df: DataFrame, value: str, key: str) -> DataFrame:
    """One row: the ``key`` and ``value`` of the row with the largest non-null value, ties to the smallest key."""
    return top_k(df.where(F.col(value).isNotNull()).select(key, value), value, 1, keys=[key])


def distributed_rank(spark, df: DataFrame, order, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without moving all rows into one task."""
    ahead = distributed_sum_before(spark, df, order, F.lit(1), name, partitions)
    return ahead.withColumn(name, F.col(name) + 1)


def distributed_sum_before(
    spark, df: DataFrame, order, value: Column, name: str, partitions: int | None = None
) -> DataFrame:
    """Add the sum of the whole numbers ``value`` over all rows ahead in ``order``, 0 for the first row.

    Rows are range-partitioned in ``order`` (partition i holds the i-th
    range), summed up within each partition, and offset by the sums of all
    earlier partitions; only the per-partition sums, one row per partition,
    are combined in a single step.  The rows are written once to the shared
    work folder so both passes read the same data.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_value", value).repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    ranged = materialize(spark, ranged, "distributed_sums")
    sums = ranged.groupBy("_pid").agg(F.sum("_value").alias("_sum"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    ahead = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_ahead", F.coalesce(F.sum("_value").over(ahead), F.lit(0)))
    return (
        summed.join(offsets, "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_ahead")).cast("long"))
        .drop("_pid", "_value", "_ahead", "_offset")
    )
