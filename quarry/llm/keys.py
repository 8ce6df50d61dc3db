"""Telling documents apart, naming values in expressions, and keeping intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import scratch_dir

#: Columns that name one text: its document id and a hash that parts texts sharing an id, or having none.
KEY = ["_doc", "_hash"]


def keyed_texts(documents: DataFrame) -> DataFrame:
    """(_doc, _hash, text) with nulls made empty texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("_doc"), F.xxhash64(text).alias("_hash"), text.alias("text"))


def with_key(documents: DataFrame) -> DataFrame:
    """``documents`` with the two key columns of :func:`keyed_texts` added."""
    return documents.withColumns(
        {
            "_doc": F.coalesce("doc_id", F.lit(-1)).cast("long"),
            "_hash": F.xxhash64(F.coalesce(F.col("text"), F.lit(""))),
        }
    )


def whole_rows(documents: DataFrame) -> DataFrame:
    """(_row, _doc, _hash): every row as one struct beside its key, so that none of its columns can clash."""
    return with_key(documents.select(F.struct("*").alias("_row"), "doc_id", "text")).select("_row", *KEY)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once for a row even if lambdas of ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a fresh folder of the shared work folder and read back.

    Later steps start from the files, so a lost executor costs no earlier step.
    Grouped keys are stored before they are joined back to their rows: only then
    does the join shuffle both sides itself, and Spark can split a hot key.
    """
    path = scratch_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
