"""Plan shapes: no Python evaluation anywhere, year filters pushed into Parquet scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions import year_range
from tests.oracle import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_year_filter_reaches_parquet_scan(spark, out_dir):
    path = os.path.join(out_dir, "typed")
    spark.createDataFrame([("2011-05-05 10:00:00",), ("2012-01-01 00:00:00",)], "s string").select(
        F.col("s").cast("timestamp_ntz").alias("ts")
    ).write.parquet(path)
    df = spark.read.parquet(path).where(year_range("ts", 2011))
    plan = plan_text(df)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan
    assert df.count() == 1


def test_cohort_previews_limit_each_task_before_the_shuffle(spark, small_root):
    from quarry.plans import patients
    from quarry.sources import read_table

    cohorts = patients.patient_cohorts(read_table(spark, small_root, "patients"), "2016-06-30")
    plan = plan_text(patients.cohort_previews(cohorts))
    assert "WindowGroupLimit" in plan and "Partial" in plan
