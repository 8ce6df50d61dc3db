"""Estimated and sampled results checked against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions import parse_timestamp
from quarry.plans import approx
from quarry.sources import read_table
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_daily_unique_products_within_error(spark, medium_root, scale):
    medium_root = medium_root.replace("sf0.01", scale)
    est = {r.date: r.unique_products_estimate for r in approx.daily_unique_products_approx_at(spark, medium_root).collect()}
    exact = dict(duck(medium_root).execute(approx.EXACT_DAILY_UNIQUE_PRODUCTS_SQL).fetchall())
    assert set(est) == set(exact)
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.15 and sum(errors) / len(errors) <= 0.05


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_business_unique_reviewers_within_error(spark, medium_root, scale):
    medium_root = medium_root.replace("sf0.01", scale)
    est = {r.business_id: r.reviewers_estimate
           for r in approx.business_unique_reviewers_approx_at(spark, medium_root).collect()}
    exact = dict(duck(medium_root).execute(approx.EXACT_BUSINESS_UNIQUE_REVIEWERS_SQL).fetchall())
    assert set(est) == set(exact)
    for b, n in exact.items():
        assert abs(est[b] - n) <= (2 if n < 100 else 0.15 * n)
    assert sum(abs(est[b] - n) / max(n, 1) for b, n in exact.items()) / len(exact) <= 0.05


def test_review_length_quantiles_ranks(spark, medium_root):
    reviews = read_table(spark, medium_root, "reviews")
    lengths = {}
    for r in reviews.select(F.year(parse_timestamp("date")).alias("y"), F.length("text").alias("n")).where(
        F.col("y").isNotNull() & F.col("n").isNotNull()
    ).collect():
        lengths.setdefault(r.y, []).append(r.n)
    got = approx.review_length_quantiles_at(spark, medium_root).collect()
    assert {r.year for r in got} == set(lengths)
    for r in got:
        values = sorted(lengths[r.year])
        n = len(values)
        assert r.reviews == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_sample_is_repeatable_distinct_and_sized(spark, medium_root):
    reviews = read_table(spark, medium_root, "reviews")
    one = approx.review_sample_by_year(reviews, 0.2, seed=7)
    two = approx.review_sample_by_year(reviews, 0.2, seed=7)
    ids = [r.review_id for r in one.collect()]
    assert sorted(ids) == sorted(r.review_id for r in two.collect())
    assert len(ids) == len(set(ids))
    other = {r.review_id for r in approx.review_sample_by_year(reviews, 0.2, seed=8).collect()}
    assert other != set(ids)
    population = reviews.select("review_id", F.year(parse_timestamp("date")).alias("year")).where(
        F.col("year").isNotNull()
    ).dropDuplicates(["review_id"]).groupBy("year").count().collect()
    kept = {r.year: r["count"] for r in one.groupBy("year").count().collect()}
    for r in population:
        mean = 0.2 * r["count"]
        assert abs(kept.get(r.year, 0) - mean) <= 4 * math.sqrt(mean) + 1
