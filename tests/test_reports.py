"""Reports on small tables with expected rows written by hand."""

from __future__ import annotations

import csv
import glob
import os

from pyspark.sql import functions as F

from quarry.plans import graph, quality, reviews, sales, staff
from quarry.sources.schemas import BUSINESSES, REVIEWS


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_states_that_name_no_folder_come_back_as_they_were(spark, out_dir):
    states = [("b1", ""), ("b2", None), ("b3", "\\N"), ("b4", "007"), ("b5", " NV "), ("b6", "a/b, \"c\"\nd")]
    shops = spark.createDataFrame([(i, "", None, "\\N", s, " 01", 1, '"') for i, s in states], BUSINESSES)
    reviews.export_businesses_by_state(shops, out_dir + "/shops")
    back = reviews.read_businesses_by_state(spark, out_dir + "/shops")
    assert rows(back.select(shops.columns)) == rows(shops)


def test_csv_reports_are_plain_csv(spark, small_root, out_dir):
    records = reviews.review_csv_reports_at(spark, small_root, out=out_dir, as_of="2024-01-01")
    lines = []
    for file in glob.glob(os.path.join(out_dir, "elite_reviews", "part-*")):
        with open(file, newline="", encoding="utf-8") as f:
            lines += list(csv.DictReader(f))
    elite = records.where(F.col("report") == "elite_reviews")
    assert {(r["user_id"], float(r["number_of_reviews"] or "nan")) for r in lines if r["number_of_reviews"]} == {
        (r.id, r.value) for r in elite.collect() if r.value is not None}
    assert len(lines) == elite.count() > 0
    assert {r.report for r in records.select("report").distinct().collect()} == {
        "elite_reviews", "worst_businesses", "best_businesses", "count_reviews", "most_useful", "elite_user"}


def test_words_of_any_script_count_once_a_review(spark):
    texts = [("r1", "Gut, GUT und café!", 4.0), ("r1", "Gut, GUT und café!", 4.0), ("r2", "gut_море 5", None), ("r3", None, 1.0), ("r4", "Море", 2.0)]
    table = spark.createDataFrame([(i, "u", "b", s, 0, 0, 0, t, None) for i, t, s in texts], REVIEWS)
    assert rows(reviews.review_word_ratings(table)) == {
        ("gut", 2, 4.0), ("und", 1, 4.0), ("café", 1, 4.0), ("море", 2, 2.0), ("5", 1, None)}


def test_products_are_classed_by_the_revenue_ahead_of_them(spark):
    products = spark.createDataFrame([(1, 10), (2, 5), (3, 1), (4, None), (5, 1)], "product_id long, price int")
    orders = spark.createDataFrame([(1, 8), (2, 2), (2, 1), (3, 5), (4, 9), (5, None), (9, 9)], "product_id long, num_pieces_sold int")
    assert rows(sales.product_revenue_classes(spark, orders, products)) == {
        (1, 80, 0, "A"), (2, 15, 80, "B"), (3, 5, 95, "C"), (4, 0, 100, "C"), (5, 0, 100, "C")}
    assert sales.product_revenue_classes(spark, orders, products.limit(0)).count() == 0


def test_rosters_are_compared_as_sets(spark):
    people = [("inc", 1, "Ana", "X"), ("inc", 1, "Ana", None), ("mp", 1, "Ana", "X"), ("inc", 2, None, "Y"), ("inc", 2, None, "Y"),
              ("mp", 2, None, "Y"), ("inc", 3, "Bo", "Z"), ("mp", 4, "Cy", "Z"), ("other", 5, "Di", "Z")]
    table = spark.createDataFrame(people, "roster string, id long, name string, location string")
    assert rows(staff.roster_reconciliation(table)) == {
        (1, True, True, False, True), (2, True, True, False, False), (3, True, False, None, None), (4, False, True, None, None)}


def test_profile_counts_values_as_stored(spark):
    numbers = spark.createDataFrame([(0.0, ""), (-0.0, None), (float("nan"), "a"), (float("nan"), "A"), (None, "a")], "x double, `odd.name` string")
    profile = quality.source_profile({"numbers": numbers, "empty": numbers.limit(0), "twice": numbers.union(numbers)})
    assert rows(profile) == {
        ("numbers", "x", 5, 1, 2), ("numbers", "odd.name", 5, 1, 3), ("empty", "x", 0, 0, 0), ("empty", "odd.name", 0, 0, 0),
        ("twice", "x", 10, 2, 2), ("twice", "odd.name", 10, 2, 3)}


def test_scores_of_businesses_sum_to_one(spark, small_root):
    assert abs(graph.business_scores_at(spark, small_root).agg(F.sum("score")).first()[0] - 1) < 1e-9
