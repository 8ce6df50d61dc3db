"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.lineage import materialize

#: Bits of a value that one pass tells apart.
DIGIT = 16


def group_medians(spark: SparkSession, rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, count, median): the exact median of the whole numbers ``value`` of every ``key``; nulls are left out.

    No group is ever sorted.  Four passes narrow the middle values down from their
    highest bits to their lowest: each counts the values by their next 16 bits and
    keeps those where the middle falls.  So a pass orders at most 65,536 counts of a
    group, and the rows of a large group stay spread over all tasks.
    """
    values = rows.select(F.col(key), F.col(value).cast("long").alias("_value")).where(F.col(value).isNotNull())
    values = values.groupBy(key, "_value").agg(F.count(F.lit(1)).alias("_rows"))
    values = materialize(spark, values, "medians")
    total = values.groupBy(key).agg(F.sum("_rows").alias("count"))
    middle = F.array_distinct(F.array(F.expr("(count + 1) div 2"), F.expr("count div 2 + 1")))
    # Where the middle lies: the bits known so far, and its place among the values that share them.
    wanted = total.select(key, "count", F.explode(middle).alias("_middle"), F.lit(0).cast("long").alias("_known"))
    wanted = wanted.withColumn("_place", F.col("_middle"))
    for shift in range(64 - DIGIT, -1, -DIGIT):
        known = F.shiftright("_value", shift + DIGIT) if shift + DIGIT < 64 else F.lit(0).cast("long")
        near = values.withColumn("_known", known).join(wanted, [key, "_known"])
        counts = near.groupBy(key, "count", "_middle", "_place", F.shiftright("_value", shift).alias("_known"))
        counts = counts.agg(F.sum("_rows").alias("_rows"))
        upto = F.sum("_rows").over(Window.partitionBy(key, "_middle").orderBy("_known"))
        counts = counts.withColumn("_before", upto - F.col("_rows"))
        here = (F.col("_before") < F.col("_place")) & (F.col("_place") <= F.col("_before") + F.col("_rows"))
        wanted = counts.where(here).select(key, "count", "_middle", "_known", (F.col("_place") - F.col("_before")).alias("_place"))
    return wanted.groupBy(key, "count").agg(F.avg("_known").alias("median"))
