"""Column expressions on small hand-built rows, including malformed and boundary values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry import functions
from quarry.functions import (
    age_in_years,
    earner_line,
    first_listed_year,
    joined_address,
    latest_date_in_list,
    listed_years,
    non_empty,
    parse_date_text,
    parse_floor_day,
    parse_timestamp,
    product_long,
    threshold_label,
    years_since,
)


def col_values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_timestamp_layout_and_calendar(spark):
    rows = [("2019-02-28 10:11:12",), ("2019-02-30 10:00:00",), ("",), ("n/a",), ("2019-02-28",), (None,),
            ("2019-2-28 10:00:00",), (" 2019-02-28 10:00:00",)]
    got = col_values(spark, rows, "s string", parse_timestamp("s"))
    assert got == [dt.datetime(2019, 2, 28, 10, 11, 12)] + [None] * 7


def test_floor_day_keeps_timestamp_type(spark):
    df = spark.createDataFrame([("2016-03-04 23:59:59",)], "s string").select(parse_floor_day("s").alias("d"))
    assert df.schema["d"].dataType.typeName() == "timestamp_ntz"
    assert df.first()[0] == dt.datetime(2016, 3, 4)


def test_latest_date_in_unsorted_list(spark):
    rows = [("2016-01-01 10:00:00, 2017-05-05 00:00:00, 2016-12-31 23:59:59",),
            ("2015-01-01 00:00:00",), ("",), (None,),
            ("2015-01-01 00:00:00, 2015-01-01 00:00:00",)]
    got = col_values(spark, rows, "s string", latest_date_in_list("s"))
    assert got == [dt.date(2017, 5, 5), dt.date(2015, 1, 1), None, None, dt.date(2015, 1, 1)]


def test_first_listed_year_takes_first_not_smallest(spark):
    rows = [("2015,2012",), ("",), ("20,20",), ("None",), (None,), (" 2014 ,2010",)]
    got = col_values(spark, rows, "s string", first_listed_year("s"))
    assert got == [2015, None, None, None, None, 2014]


def test_listed_years_distinct_and_filtered(spark):
    rows = [("2012,2013,2012",), ("20,20",), ("None",), ("",), (None,)]
    got = col_values(spark, rows, "s string", listed_years("s"))
    assert [sorted(x) if x is not None else None for x in got] == [[2012, 2013], [], [], [], None]


def test_years_since_pinned_date(spark):
    got = col_values(spark, [(2015,), (None,)], "y int", years_since("y", "2016-06-30"))
    assert got == [1, None]


def test_age_on_leap_day_birthdays(spark):
    df = spark.createDataFrame([("2000-02-29",)], "b string").select(parse_date_text("b").alias("b"))
    assert df.select(age_in_years("b", "2019-02-28")).first()[0] == 18
    assert df.select(age_in_years("b", "2019-03-01")).first()[0] == 19
    assert df.select(age_in_years("b", "1999-03-01")).first()[0] == -1


def test_non_empty_counts_whitespace(spark):
    got = col_values(spark, [(" ",), ("",), (None,), ("None",)], "s string", non_empty("s"))
    assert got == [True, False, None, True]


def test_address_null_part_nulls_all_and_empty_keeps_separator(spark):
    rows = [("NV", "Reno", "", "89501"), ("NV", None, "1 Main", "89501")]
    got = col_values(spark, rows, "state string, city string, address string, postal_code string", joined_address())
    assert got == ["NV, Reno, , 89501", None]


def test_earner_line_drops_null_field_with_its_comma(spark):
    rows = [("Ana", "Lo", None, 120000), ("Raj", "Ve", "spark", 150000)]
    got = col_values(spark, rows, "first string, last string, technology string, salary int", earner_line())
    assert got == ["Ana Lo,120000", "Raj Ve,spark,150000"]


def test_threshold_label_boundaries(spark):
    rows = [(50.0,), (51.0,), (None,), (float("nan"),)]
    got = col_values(spark, rows, "r double", threshold_label("r", 50))
    assert got == ["low", "high", "low", "low"]


def test_product_long_does_not_overflow(spark):
    got = col_values(spark, [(2_000_000_000, 3), (None, 3)], "a int, b int", product_long("a", "b"))
    assert got == [6_000_000_000, None]


def test_expressions_stay_in_code_generation(spark):
    df = spark.createDataFrame([("2016-01-01 10:00:00, 2017-05-05 00:00:00", "2015,2012")], "d string, e string")
    out = df.select(latest_date_in_list("d"), first_listed_year("e"), F.length("d"))
    from tests.oracle import plan_text

    plan = plan_text(out)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_date_skips_unreadable_tokens(spark):
    rows = [("2016-01-01 10:00:00, garbage, 2015-12-31 23:00:00",), ("garbage",)]
    got = col_values(spark, rows, "s string", latest_date_in_list("s"))
    assert got == [dt.date(2016, 1, 1), None]


def test_text_that_ends_in_a_line_break_is_no_date(spark):
    frame = spark.createDataFrame([("2020-01-02\n", "2020-01-02 03:04:05\n", "2015\n,2016")], "d string, t string, y string")
    row = frame.select(functions.parse_date_text("d"), functions.parse_timestamp("t"), functions.first_listed_year("y")).first()
    assert tuple(row) == (None, None, None)
