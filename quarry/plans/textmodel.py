"""Predicting a review's star rating from its text.

An MLlib pipeline: the text (null read as empty) is split into word tokens;
words found in at least ``MIN_DOC_SHARE`` of the training reviews form the
vocabulary, and each review becomes a vector of which of them it contains.
A multinomial logistic regression gives each review a probability for each
star rating, and the prediction is the median of that distribution, the
rating that minimises the expected absolute error.

Every stage is a distributed Spark job: the vocabulary is one word-count
aggregate, and the regression is fitted by L-BFGS with one aggregate per
iteration, so training grows linearly with the number of reviews.  Rare
words (invented names, typos) are left out of the vocabulary, which keeps
the model from fitting noise when few reviews are available.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark import StorageLevel
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_timestamp
from quarry.sources import output_dir, read_table

TEST_YEAR = 2022
MIN_DOC_SHARE = 0.02
MAX_ITERATIONS = 30
REGULARISATION = 0.01
# The star ratings predicted, as classes 0..4 of the classifier.
RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)


def dated_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id with a readable date: id, text (null as empty), stars and timestamp."""
    return (
        reviews.select(
            "review_id",
            F.coalesce("text", F.lit("")).alias("body"),
            "stars",
            parse_timestamp("date").alias("ts"),
        )
        .where(F.col("review_id").isNotNull() & F.col("ts").isNotNull())
        .dropDuplicates(["review_id"])
    )


def split_by_year(dated: DataFrame, test_year: int = TEST_YEAR) -> tuple[DataFrame, DataFrame]:
    """(training reviews dated before ``test_year`` with stars, test reviews dated in ``test_year``)."""
    start = F.lit(f"{test_year:04d}-01-01").cast("timestamp_ntz")
    end = F.lit(f"{test_year + 1:04d}-01-01").cast("timestamp_ntz")
    train = dated.where((F.col("ts") < start) & F.col("stars").isNotNull())
    test = dated.where((F.col("ts") >= start) & (F.col("ts") < end))
    return train, test


def tokenizer() -> RegexTokenizer:
    return RegexTokenizer(inputCol="body", outputCol="tokens", pattern=r"\W+", minTokenLength=1)


def vocabulary(train: DataFrame, min_doc_share: float = MIN_DOC_SHARE) -> tuple[int, list[str]]:
    """Words found in at least ``min_doc_share`` of the training reviews.

    Document frequencies come from one aggregate (each review contributes
    each distinct word once, pre-aggregated per task).  The list is bounded
    by the share itself: a review holding at most ``t`` distinct words lets
    at most ``t / min_doc_share`` words reach it, whatever the data size, so
    it is safe to bring to the driver as the model's vocabulary.  Returns the
    number of training reviews and the words.
    """
    tokens = tokenizer().transform(train)
    documents = tokens.count()
    frequencies = (
        tokens.select(F.explode(F.array_distinct("tokens")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("docs"))
        .where(F.col("docs") >= documents * F.lit(min_doc_share))
    )
    return documents, [r.word for r in frequencies.orderBy(F.desc("docs"), "word").collect()]


def stars_pipeline(words: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            tokenizer(),
            CountVectorizerModel.from_vocabulary(words, inputCol="tokens", outputCol="features", binary=True),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                family="multinomial",
                maxIter=MAX_ITERATIONS,
                regParam=REGULARISATION,
            ),
        ]
    )


def rating_label(stars) -> F.Column:
    """Class index 0..4 of a rating, rounding half stars and clipping to the scale."""
    c = stars if isinstance(stars, F.Column) else F.col(stars)
    return F.least(F.lit(len(RATINGS) - 1.0), F.greatest(F.lit(0.0), F.round(c) - RATINGS[0]))


# Stands in for an empty vocabulary: the tokenizer never emits an empty word,
# so the model falls back to its intercepts, the rating distribution of the
# training reviews.
NO_WORDS = [""]


def fit_stars_model(train: DataFrame, min_doc_share: float = MIN_DOC_SHARE) -> PipelineModel | None:
    """Fit vocabulary and classifier (``None`` without training reviews).

    The training set is persisted for the passes over it.
    """
    labelled = train.withColumn("label", rating_label("stars")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        documents, words = vocabulary(labelled, min_doc_share)
        if documents == 0:
            return None
        return stars_pipeline(words or NO_WORDS).fit(labelled)
    finally:
        labelled.unpersist()


def posterior_median(probability: str = "probability") -> F.Column:
    """The rating at which the cumulative class probability first reaches one half."""
    p = vector_to_array(probability)
    cumulative = [F.aggregate(F.slice(p, 1, i + 1), F.lit(0.0), lambda acc, x: acc + x) for i in range(len(RATINGS))]
    return F.coalesce(*[F.when(c >= 0.5, F.lit(r)) for c, r in zip(cumulative, RATINGS)], F.lit(RATINGS[-1]))


def predict_stars(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """review_id and predicted_stars, the posterior median rating in [1, 5]."""
    scored = model.transform(reviews)
    return scored.select("review_id", posterior_median().alias("predicted_stars"))


def review_stars_from_text(
    spark: SparkSession, reviews: DataFrame, model_path: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Train on reviews before ``test_year``, save the fitted model to ``model_path``, score ``test_year``."""
    train, test = split_by_year(dated_reviews(reviews), test_year)
    model = fit_stars_model(train)
    if model is None:
        if not test.isEmpty():
            raise ValueError(f"no rated reviews before {test_year} to learn from")
        return test.select("review_id", F.lit(None).cast("double").alias("predicted_stars"))
    model.write().overwrite().save(model_path)
    return predict_stars(PipelineModel.load(model_path), test)


def mean_absolute_error(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row: MAE of the predictions against the stars of the same review ids."""
    truth = dated_reviews(reviews).select("review_id", "stars").where(F.col("stars").isNotNull())
    joined = predictions.join(truth, "review_id")
    return joined.select(F.avg(F.abs(F.col("predicted_stars") - F.col("stars"))).alias("mae"))


def review_stars_from_text_at(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    path = model_path or output_dir(spark, "review_stars_model")
    return review_stars_from_text(spark, read_table(spark, root, "reviews"), path)
