"""Cutting lineage in iterative jobs.

An iterative job that keeps extending one plan makes every step re-derive
all earlier steps, and a lost executor forces recomputation from the start.
Writing each step to a table in the shared work folder (the session's
``spark.checkpoint.dir``) and reading it back gives later steps a short
plan, and the written files survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import scratch_dir


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder under the shared work folder, and read back.

    The next step plans with the true size of the files.  After Spark's own
    ``checkpoint()`` it would go on from the estimate of the step before, which
    joins multiply at every step of a loop until planning runs out of memory.
    """
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
