"""Operators: ties, null placement, null keys, join multiplicity and plan shapes."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import arg_extreme_group, argmax_row, bottom_k, group_count, metrics_table, top_k
from quarry.operators.ranking import distributed_rank
from quarry.plans.staff import expand_counts, merge_rosters
from tests.oracle import plan_text


def test_argmin_argmax_skip_null_values_and_break_ties_by_key(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 5)], "k int, v int")
    assert arg_extreme_group(df, "k", "v", largest=True).first()[0] == 2
    assert arg_extreme_group(df, "k", "v", largest=False).first()[0] == 2


def test_top_and_bottom_k_put_nulls_last(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0), ("c", 3.0), ("d", 3.0)], "k string, v double")
    assert [r.k for r in top_k(df, "v", 3, keys=["k"]).collect()] == ["c", "d", "b"]
    assert [r.k for r in bottom_k(df, "v", 4, keys=["k"]).collect()] == ["b", "c", "d", "a"]


def test_top_k_plans_as_take_ordered(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    assert "TakeOrderedAndProject" in plan_text(top_k(df, "v", 10, keys=["id"]))


def test_null_group_keys_dropped_by_default(spark):
    df = spark.createDataFrame([(None, "x"), ("a", "y"), ("a", None)], "k string, c string")
    assert sorted(group_count(df, "k", "c", "n").collect()) == [("a", 1)]
    kept = group_count(df, "k", "c", "n", keep_null_keys=True).collect()
    assert {tuple(r) for r in kept} == {("a", 1), (None, 1)}


def test_roster_merge_multiplies_repeats_and_never_matches_nulls(spark):
    schema = "id int, name string, location string"
    a = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, None, "y"), (3, "c", "z")], schema)
    b = spark.createDataFrame([(1, "a", "x")] * 3 + [(2, None, "y"), (4, "d", "w")], schema)
    rows = merge_rosters(a, b).collect()
    assert len(rows) == 10
    assert sum(1 for r in rows if r.id == 1) == 6
    assert sum(1 for r in rows if r.id == 2) == 2


def test_expand_counts_spreads_large_counts(spark):
    df = spark.createDataFrame([("hot", 25_003), ("cold", 1)], "k string, n long")
    out = expand_counts(df, "n", chunk=1000)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"hot": 25_003, "cold": 1}


def test_argmax_row_returns_key_and_value(spark):
    df = spark.createDataFrame([(7, 10), (3, 10), (9, None)], "order_id int, revenue int")
    assert argmax_row(df, "revenue", "order_id").collect() == [(3, 10)]


def test_metrics_table_keeps_names_and_order(spark):
    one = spark.createDataFrame([(3, 2.5)], "a long, b double")
    assert [tuple(r) for r in metrics_table(one, ["a", "b"]).collect()] == [("a", 3.0), ("b", 2.5)]


def test_distributed_rank_matches_sorted_order(spark):
    df = spark.range(500).withColumn("score", (F.col("id") * 37) % 101)
    ranked = distributed_rank(spark, df, [F.desc("score"), F.asc("id")], partitions=7).orderBy("rank").collect()
    expected = sorted(((r.score, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.score, r.id) for r in ranked] == expected
    assert [r["rank"] for r in ranked] == list(range(1, 501))


def test_reviewer_without_reviews_keeps_null_count_and_sorts_last(spark):
    from quarry.plans.reviews import elite_review_counts

    reviewers = spark.createDataFrame(
        [("u1", "Ann", "2015"), ("u2", "Bo", "2016,2017"), ("u3", "Cy", ""), ("u0", "Di", "None")],
        "user_id string, name string, elite string",
    )
    reviews = spark.createDataFrame([("r1", "u1"), ("r2", "u1"), ("r3", "u2"), ("r4", "u3")], "review_id string, user_id string")
    rows = [tuple(r) for r in elite_review_counts(reviewers, reviews).collect()]
    assert rows == [("u1", "Ann", 2), ("u2", "Bo", 1), ("u0", "Di", None)]


def test_attach_column_by_key_and_split_get(spark):
    from quarry.functions import split_get
    from quarry.operators import attach_column, head_rows

    sales = spark.createDataFrame([(3, 1), (1, 2), (2, 9)], "order_id int, product_id int")
    products = spark.createDataFrame([(1, "pen"), (2, "ink")], "product_id int, name string")
    got = {(r.order_id, r.product) for r in attach_column(sales, products, "product_id", "name", "product").collect()}
    assert got == {(3, "pen"), (1, "ink"), (2, None)}
    assert [r.order_id for r in head_rows(sales, "order_id", 2).collect()] == [1, 2]
    parts = spark.createDataFrame([("a.b.c",), ("x",), (None,)], "s string").select(split_get("s", ".", 1).alias("p"))
    assert [r.p for r in parts.collect()] == ["b", None, None]
