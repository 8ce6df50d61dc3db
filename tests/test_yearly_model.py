"""The rating model judged year by year."""

from __future__ import annotations

from quarry.plans import yearly_model
from quarry.sources import read_table


def test_error_law_and_stored_predictions(spark, large_root, out_dir):
    found = yearly_model.stars_quality_by_year_at(spark, large_root, f"{out_dir}/predictions").collect()
    rated = yearly_model.rated_reviews(read_table(spark, large_root, "reviews")).select("review_id", "year", "stars").collect()
    by_year = {}
    for row in rated:
        by_year.setdefault(row.year, []).append(row.stars)
    kept = spark.read.parquet(f"{out_dir}/predictions").collect()
    assert {row.review_id for row in kept} == {row.review_id for row in rated if row.year > min(by_year)}
    assert {row.year for row in found} == set(by_year) - {min(by_year)}
    for row in found:
        earlier = sorted(stars for year, all_stars in by_year.items() if year < row.year for stars in all_stars)
        median = earlier[(len(earlier) + 1) // 2 - 1]
        errors = [abs(r.predicted_stars - r.stars) for r in kept if r.year == row.year]
        assert (row.training_reviews, row.test_reviews) == (len(earlier), len(by_year[row.year]))
        assert abs(row.model_error - sum(errors) / len(errors)) < 1e-9
        assert abs(row.baseline_error - sum(abs(median - s) for s in by_year[row.year]) / len(errors)) < 1e-9
        if row.training_reviews >= 2500 and row.test_reviews >= 100:
            assert row.model_error <= 0.9 * row.baseline_error


def test_words_of_any_script_count(spark):
    # Made-up reviews: only words outside a-z tell good from bad.
    rows = [(f"a{i}", "2019-05-05 10:00:00", 5.0, "美味しい it was") for i in range(30)]
    rows += [(f"b{i}", "2019-05-05 10:00:00", 1.0, "УЖАСНО it was") for i in range(30)]
    rows += [("c", "2020-01-01 10:00:00", 5.0, "美味しい"), ("d", "2020-01-01 10:00:00", 1.0, "ужасно!"), ("e", "2020-01-01 10:00:00", 1.0, None)]
    reviews = spark.createDataFrame(rows, "review_id string, date string, stars double, text string")
    told = yearly_model.predict_each_year(spark, yearly_model.rated_reviews(reviews)).collect()
    told = {row.review_id: row.predicted_stars for row in told}
    assert told["c"] == 5 and told["d"] == 1 and 1 <= told["e"] <= 5
