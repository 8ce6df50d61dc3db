"""Businesses that share reviewers, with busy reviewers compared apart from the others."""

from __future__ import annotations

import random

import pytest

from quarry.plans import related


def brute_force(rows, k):
    reviewers = {}
    for user, business in rows:
        reviewers.setdefault(business, set()).add(user)
    found = set()
    for one, mine in reviewers.items():
        others = [(len(mine & theirs) / len(mine | theirs), other) for other, theirs in reviewers.items() if other != one and mine & theirs]
        for place, (alike, other) in enumerate(sorted(others, key=lambda pair: (-pair[0], pair[1]))[:k], 1):
            found.add((one, other, place, len(mine & reviewers[other]), alike))
    return found


@pytest.mark.parametrize("busy", [1, 3, 1000])
def test_any_bound_for_busy_reviewers_gives_the_same_result(spark, busy):
    rng = random.Random(busy)
    # Reviewers from one business to nearly all of them, many ties, and repeated reviews.
    rows = [(f"u{u}", f"b{b}") for u in range(40) for b in rng.sample(range(60), rng.choice([1, 2, 5, 20, 55]))]
    frame = spark.createDataFrame(rows + rows[:50] + [(None, "b1")], "user_id string, business_id string")
    found = related.related_businesses(spark, frame, k=4, busy=busy)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, 4))


def test_no_reviews(spark):
    assert related.related_businesses(spark, spark.createDataFrame([], "user_id string, business_id string")).count() == 0
