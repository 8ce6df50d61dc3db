"""Readers and writers: concatenated JSON, lossless CSV, year partitions, JSON nulls."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from quarry.sinks import write_csv, write_json_lines, write_parquet_by_year
from quarry.sources import read_csv, read_json_concatenated


def test_concatenated_json_objects(spark, out_dir):
    path = os.path.join(out_dir, "directory.json")
    # Made-up staff names, written as back-to-back pretty-printed objects.
    with open(path, "w") as f:
        f.write('{\n  "first_name": "Ana",\n  "last_name": "Lo } x"\n}\n{\n  "first_name": "Raj",\n  "last_name": null\n}\n')
    rows = read_json_concatenated(spark, path, "first_name string, last_name string").collect()
    assert [tuple(r) for r in rows] == [("Ana", "Lo } x"), ("Raj", None)]


def test_csv_round_trip_keeps_text_exact(spark, out_dir):
    rows = [("a", " padded ", ""), ("b", None, 'quote " and, comma'), ("c", "line\nbreak", "é\U0001f600")]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    path = os.path.join(out_dir, "csv")
    write_csv(df, path)
    back = read_csv(spark, path, schema="k string, v string, w string", header=True, lossless=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_csv_partitioned_layout(spark, out_dir):
    df = spark.createDataFrame([("1", "NV"), ("2", None)], "id string, state string")
    path = os.path.join(out_dir, "by_state")
    write_csv(df, path, partition_by="state")
    dirs = sorted(os.path.basename(p) for p in glob.glob(path + "/state=*"))
    assert dirs == ["state=NV", "state=__HIVE_DEFAULT_PARTITION__"]


def test_year_partitions_with_null_year(spark, out_dir):
    df = spark.createDataFrame([("2001-05-05",), (None,)], "d string").select(F.to_date("d").alias("d"))
    path = os.path.join(out_dir, "years")
    write_parquet_by_year(df.withColumn("year", F.year("d")), path)
    dirs = sorted(os.path.basename(p) for p in glob.glob(path + "/year=*"))
    assert dirs == ["year=2001", "year=__HIVE_DEFAULT_PARTITION__"]
    pruned = spark.read.parquet(path).where(F.col("year") == 2001)
    from tests.oracle import plan_text

    assert "PartitionFilters" in plan_text(pruned) and pruned.count() == 1


def test_json_lines_omit_null_fields(spark, out_dir):
    path = os.path.join(out_dir, "json")
    write_json_lines(spark.createDataFrame([("x",), (None,)], "last_name string"), path)
    lines = sorted(line.strip() for f in glob.glob(path + "/part-*") for line in open(f) if line.strip())
    assert lines == ['{"last_name":"x"}', "{}"]


def test_rewrite_replaces_earlier_output(spark, out_dir):
    path = os.path.join(out_dir, "again")
    write_csv(spark.createDataFrame([("1",), ("2",)], "k string"), path)
    write_csv(spark.createDataFrame([("3",)], "k string"), path)
    assert [r.k for r in read_csv(spark, path, schema="k string", lossless=True).collect()] == ["3"]


def test_concatenated_objects_that_end_with_a_nested_one(spark, out_dir):
    path = os.path.join(out_dir, "nested.json")
    with open(path, "w") as file:
        file.write('{\n  "a": 1,\n  "b": {"c": 2}\n}\n{\n  "a": 3,\n  "b": {\n    "c": 4\n  }\n}\n')
    found = read_json_concatenated(spark, path, "a int, b struct<c: int>")
    assert sorted((row.a, row.b.c) for row in found.collect()) == [(1, 2), (3, 4)]
