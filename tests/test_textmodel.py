"""The star-rating model: held-out accuracy against the median baseline, and model reuse."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.plans import textmodel
from quarry.sources import read_table


def test_beats_median_baseline_on_final_year(spark, medium_root, out_dir):
    reviews = read_table(spark, medium_root, "reviews")
    model_path = os.path.join(out_dir, "model")
    predictions = textmodel.review_stars_from_text(spark, reviews, model_path)
    rows = predictions.collect()
    train, test = textmodel.split_by_year(textmodel.dated_reviews(reviews))
    assert len(rows) == test.count() == len({r.review_id for r in rows})
    assert all(1.0 <= r.predicted_stars <= 5.0 for r in rows)
    median = train.approxQuantile("stars", [0.5], 0.0)[0]
    truth = test.where(F.col("stars").isNotNull())
    baseline = truth.select(F.avg(F.abs(F.col("stars") - median))).first()[0]
    mae = textmodel.mean_absolute_error(predictions, reviews).first()[0]
    assert mae <= 0.9 * baseline
    assert PipelineModel.load(model_path) is not None


def test_without_frequent_words_predicts_the_training_median(spark):
    import datetime as dt

    rows = [(f"r{i}", f"word{i}", float(s), dt.datetime(2020, 1, 1)) for i, s in enumerate([1, 4, 4, 4, 5])]
    train = spark.createDataFrame(rows, "review_id string, body string, stars double, ts timestamp_ntz")
    model = textmodel.fit_stars_model(train, min_doc_share=2.0)
    test = spark.createDataFrame([("t1", "unseen words", None, dt.datetime(2022, 1, 1))],
                                 "review_id string, body string, stars double, ts timestamp_ntz")
    assert [r.predicted_stars for r in textmodel.predict_stars(model, test).collect()] == [4.0]
