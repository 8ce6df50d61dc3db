"""Join helpers.

No join here carries a broadcast hint.  Dimension tables (businesses,
reviewers, products) grow with the data, so the choice is left to adaptive
execution, which broadcasts a side only when its measured size at run time
is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise keeps the
sort-merge join, splitting skewed partitions of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_column(df: DataFrame, other: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    """Copy ``col`` from ``other`` by ``key`` (unique in ``other``), never by row position."""
    return df.join(other.select(key, F.col(col).alias(name or col)), on=key, how="left")
