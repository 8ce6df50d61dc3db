"""Prepare a corpus of documents for training: filter, clean, deduplicate, decontaminate and encode it.

Each stage takes the documents that the stage before kept, and its result is
written before the next one starts, so a failed stage can be run again from the
files.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import leaked_questions, line_runs, piece_codec, quality_rules, similar_texts
from quarry.sources import read_table, scratch_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    kept = line_runs.drop_common_lines(spark, docs).select("row.*")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal or nearly equal texts."""
    return similar_texts.keep_one_of_each_class(spark, docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark."""
    return leaked_questions.drop_leaking_documents(spark, docs, read_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, with their spans of source bytes."""
    return piece_codec.encode_documents(docs, piece_codec.model_file())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_common_lines),
    ("near duplicates", one_of_each_text),
    ("benchmark decontamination", without_benchmark),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
