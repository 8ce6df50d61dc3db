"""Toxicity scores on texts kept out of learning, measures against plain Python, and odd input."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import toxicity
from quarry.sources import read_table


def test_scores_of_texts_kept_out(spark, large_root):
    documents, labels = (read_table(spark, large_root, name) for name in ("documents", "labels"))
    # Labels of the texts kept out are turned round: they must not matter.
    turned = labels.withColumn("toxic", F.when(toxicity.held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    scored = toxicity.toxicity_scores(spark, documents, turned).cache()
    assert scored.count() == documents.count()
    judged = scored.where("held_out").join(labels, "doc_id").collect()
    toxic = [row for row in judged if row.toxic]
    assert len(toxic) > 50 and sum(row.predicted for row in toxic) >= 0.9 * len(toxic)
    assert sum(row.predicted for row in judged if not row.toxic) <= 0.01 * len(judged)
    # Calibrated: the scores add up to the number of toxic texts.
    assert abs(sum(row.score for row in judged) - len(toxic)) < 0.1 * len(toxic)
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in judged)


def test_measures():
    # Made-up texts, "dolt" standing for an insult.
    texts = ["You DOLT! why?", "", "o do.lt d0lt soo dolt aaa", "a b c d e f g dolt you"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    *_, kinds = toxicity._terms(np.frombuffer(b"dolt", np.uint8), np.array([0, 4]))
    lexicon = toxicity.Lexicon(next(kinds)[1], np.array([3.5]))
    found = dict(zip(toxicity.MEASURES, toxicity.measures(data, offsets, lexicon)))
    assert np.allclose(found["length"], np.log1p([3, 0, 8, 9]))
    assert np.allclose(found["clear"], [1 / 3, 0, 1 / 8, 1 / 9])
    assert np.allclose(found["near_you"], [1 / 3, 0, 0, 1 / 9])
    assert np.allclose(found["heaviest"], [3.5, 0, 3.5, 3.5])
    assert np.allclose(found["shouted"], [1 / 3, 0, 0, 0]) and np.allclose(found["exclaimed"], [1 / 3, 0, 0, 0])
    assert np.allclose(found["hidden"], [0, 0, 1 / 8, 0]) and np.allclose(found["stretched"], [0, 0, 1 / 8, 0])


def test_odd_documents(spark, documents, no_documents, medium_root):
    labels = read_table(spark, medium_root, "labels")
    scored = toxicity.toxicity_scores(spark, documents, labels)
    expected = documents.groupBy("doc_id").count().collect()
    assert sorted(map(str, scored.groupBy("doc_id").count().collect())) == sorted(map(str, expected))
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert toxicity.toxicity_scores(spark, no_documents, labels).count() == 0


@pytest.mark.parametrize("toxic", [[1, 1, 0, None], []])
def test_too_few_labels(spark, toxic):
    # Ids that may be learnt from.
    labels = spark.createDataFrame(list(zip([1, 2, 3, 4], toxic)), "doc_id long, toxic int").where(~toxicity.held_out(F.col("doc_id")))
    texts = spark.createDataFrame([(i, "some words") for i in range(1, 9)], "doc_id long, text string")
    known = [row.toxic for row in labels.collect() if row.toxic is not None]
    scores = {row.score for row in toxicity.toxicity_scores(spark, texts, labels).collect()}
    assert scores == {sum(known) / max(1, len(known))}
