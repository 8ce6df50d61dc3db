"""Writers.  Every writer replaces what is already at its path.

Writes go through Spark's file commit protocol: a failed job leaves no
partial output in place, and a rerun overwrites, so a repeated run ends with
the same files as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.sources.files import CSV_LOSSLESS


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines; null fields are left out of each object."""
    df.write.mode("overwrite").json(path)


def write_text(df: DataFrame, path: str) -> None:
    """One line per row of a single string column."""
    df.write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str, partition_by=None, lossless: bool = True) -> None:
    """CSV with a header row.

    With ``lossless`` (the default) padded, quoted, multi-line and empty
    strings survive a round trip through :func:`quarry.sources.read_csv`,
    and an empty string stays distinct from null.
    """
    writer = df.write.mode("overwrite").option("header", True)
    if lossless:
        writer = writer.options(**CSV_LOSSLESS)
    if partition_by:
        writer = writer.partitionBy(*_as_list(partition_by))
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*_as_list(partition_by))
    writer.parquet(path)


def write_parquet_by_year(df: DataFrame, path: str, year_col: str = "year") -> None:
    """Parquet partitioned by an integer year column; null years land in the default partition.

    Rows are first rebalanced on the year so each year is written by a few
    tasks instead of every task writing a small file into every year.
    """
    balanced = df.hint("rebalance", year_col)
    write_parquet(balanced, path, partition_by=year_col)


def _as_list(cols):
    return [cols] if isinstance(cols, str) else list(cols)
