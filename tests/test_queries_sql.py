"""Every table-bound job against its SQL statement, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import pytest

from quarry.plans import approx, reviews
from tests.oracle import assert_same, plan_text


def test_full_review_year_partition_is_pruned(spark, medium_root, out_dir):
    df = reviews.full_review_for_year_at(spark, medium_root, 2019, out=out_dir + "/full_review")
    assert_same(df, reviews.FULL_REVIEW_FOR_YEAR_SQL, medium_root)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan
