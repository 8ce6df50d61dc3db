"""Named Parquet tables under a dataset root.

A dataset root holds one ``<name>.parquet`` per table.  Reading is lazy:
Catalyst prunes columns and pushes filters into the Parquet scan, so callers
select what they need and nothing more is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` under ``root``, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
