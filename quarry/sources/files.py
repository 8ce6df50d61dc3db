"""Readers for row-oriented files: JSON Lines, concatenated JSON objects and CSV.

Every reader takes a path (any Hadoop-compatible URI) and returns a lazy
``DataFrame``.  Pass a schema wherever one is known: inference costs an
extra pass over the input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Options that make CSV text survive a write and a read unchanged: quotes are
# escaped by doubling, and leading and trailing spaces are kept.  Null is an
# empty field and an empty string a quoted one, as other programs expect.
CSV_LOSSLESS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_json_lines(spark: SparkSession, path: str, schema=None, columns=None) -> DataFrame:
    """JSON Lines; the schema is inferred when not given.  ``columns`` projects right after the read."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.json(path)
    return df.select(*columns) if columns else df


def read_json_concatenated(spark: SparkSession, path: str, schema) -> DataFrame:
    """Back-to-back JSON objects, each possibly spread over several lines.

    The file is split into records at every line that starts with the closing
    brace of a top-level object, so splitting stays parallel (no whole-file
    read into one task).  Each piece gets its brace back and is parsed with
    ``from_json`` against the declared schema.  The layout this relies on is
    the usual pretty-printed one: a top-level object's closing brace, and no
    other brace, starts a line.  Use :func:`read_json_lines` for one object
    per line.
    """
    raw = spark.read.text(path, lineSep="\n}")
    body = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    # A piece may end with the brace of a nested object, so its own brace is always added back.
    doc = F.concat(body, F.lit("}"))
    parsed = (
        raw.where(F.length(body) > 0)
        .select(F.from_json(doc, schema).alias("r"))
        .select("r.*")
    )
    return parsed


def read_csv(
    spark: SparkSession,
    path: str,
    schema=None,
    header: bool = True,
    sep: str = ",",
    lossless: bool = False,
) -> DataFrame:
    """CSV with a declared schema (bound by position) or, without one, inferred types.

    ``lossless`` returns every text as it was written, also one with quotes, commas,
    line breaks or padding, or with no characters (a quoted empty field; a bare one is
    null).  One task reads a whole file then, so keep large inputs in many files.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    if lossless:
        # Spark gives bare empty fields this value before it reads it as null; the default would take quoted ones too.
        # It is made up afresh, so that no text can equal it.
        reader = reader.options(**CSV_LOSSLESS, nullValue=f"null-{uuid.uuid4().hex}").option("multiLine", True)
    return reader.csv(path)
