"""How well ratings can be told from texts, year by year.

Each year's reviews are predicted by a model that has seen all earlier years.
The model counts in how many reviews of each rating a word stands (naive Bayes
over the whole vocabulary, letters of any script).  Such counts add up over the
years, so one pass over the reviews gives the models of all years: the one for a
year is the sum of the counts before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import parse_timestamp
from quarry.operators.lineage import materialize
from quarry.sources import output_dir, read_table

#: The ratings that can be predicted.
RATINGS = (1, 2, 3, 4, 5)
#: A word counts as if this many more reviews with the usual ratings had it.
SHRINK = 10.0
#: Words of a text depend on each other; each counts for this much of the evidence it would be alone.
WEIGHT = 0.5

PREDICTIONS = "review_id string, year int, stars double, predicted_stars double"


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """(review_id, year, stars, text), one row per id that has a date and a rating; a null text is empty."""
    dated = reviews.select(
        "review_id", F.year(parse_timestamp("date")).alias("year"), "stars", F.coalesce("text", F.lit("")).alias("text")
    )
    return dated.where(F.col("year").isNotNull() & F.col("stars").isNotNull()).dropDuplicates(["review_id"])


def words_of(text: str) -> Column:
    """The distinct words of a text in lower case: runs of letters, marks and digits of any script."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))


def _per_rating(rating: Column) -> list[Column]:
    nearest = F.greatest(F.lit(RATINGS[0]), F.least(F.lit(RATINGS[-1]), F.round(rating)))
    return [F.count_if(nearest == r).alias(f"n{r}") for r in RATINGS]


def _before(keys: list[str]) -> list[Column]:
    """For each rating, the reviews of all years before a row's own."""
    past = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return [F.coalesce(F.sum(f"n{r}").over(past), F.lit(0)).alias(f"n{r}") for r in RATINGS]


def _total(columns: list[Column]) -> Column:
    return reduce(lambda one, other: one + other, columns)


def predict_each_year(spark: SparkSession, rated: DataFrame) -> DataFrame:
    """Every review of :func:`rated_reviews` from the second year on, with the rating told from earlier years.

    The prediction is the median of the probabilities of the ratings, which keeps
    the mean absolute error least.  Words never seen before change nothing.
    """
    # A handful of rows, one for each year.
    years = rated.groupBy("year").agg(*_per_rating(F.col("stars")))
    usual = years.select("year", *_before([])).where(_total([F.col(f"n{r}") for r in RATINGS]) > 0)
    usual = materialize(spark, usual.select("year", *(F.col(f"n{r}").alias(f"all{r}") for r in RATINGS)), "yearly_model/years")
    # A rating that nobody has given yet is as likely as half a review of it.
    everything = _total([F.col(f"all{r}") + 0.5 for r in RATINGS])
    share = {r: (F.col(f"all{r}") + 0.5) / everything for r in RATINGS}

    used = rated.select("review_id", "year", "stars", F.explode(words_of("text")).alias("word"))
    counts = used.groupBy("word", "year").agg(*_per_rating(F.col("stars")))
    counts = counts.select("word", "year", *_before(["word"]))
    seen = _total([F.col(f"n{r}") for r in RATINGS])
    weights = counts.where(seen > 0).join(F.broadcast(usual), "year").select(
        "word", "year", *(F.ln((F.col(f"n{r}") + SHRINK * share[r]) / ((seen + SHRINK) * share[r])).alias(f"w{r}") for r in RATINGS)
    )
    # Written first, so that the join shuffles both sides and Spark can split the most frequent words.
    weights = materialize(spark, weights, "yearly_model/words")
    told = used.select("review_id", "year", "word").join(weights, ["word", "year"]).groupBy("review_id")
    told = told.agg(*(F.sum(f"w{r}").alias(f"w{r}") for r in RATINGS))
    scored = rated.drop("text").join(F.broadcast(usual), "year").join(told, "review_id", "left")
    logs = [F.ln(share[r]) + WEIGHT * F.coalesce(f"w{r}", F.lit(0.0)) for r in RATINGS]
    scored = scored.withColumn("_logs", F.array(*logs)).withColumn("_top", F.array_max("_logs"))
    scored = scored.withColumn("_p", F.transform("_logs", lambda x: F.exp(x - F.col("_top"))))
    p = [F.col("_p")[i] for i in range(len(RATINGS))]
    reached = [F.when(2 * _total(p[: i + 1]) >= _total(p), F.lit(float(r))) for i, r in enumerate(RATINGS)]
    return scored.select("review_id", "year", "stars", F.coalesce(*reached).alias("predicted_stars"))


def past_medians(rated: DataFrame) -> DataFrame:
    """(year, training_reviews, median): the median rating of all years before each year."""
    counts = rated.groupBy("year", "stars").agg(F.count(F.lit(1)).alias("n"))
    later = counts.select(F.col("year").alias("later")).distinct()
    past = counts.join(F.broadcast(later), F.col("year") < F.col("later")).groupBy("later", "stars").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy("later").orderBy("stars")
    past = past.withColumn("upto", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(Window.partitionBy("later")))
    reached = F.min(F.when(2 * F.col("upto") >= F.col("total"), F.col("stars")))
    return past.groupBy(F.col("later").alias("year")).agg(F.max("total").alias("training_reviews"), reached.alias("median"))


def stars_quality_by_year(spark: SparkSession, reviews: DataFrame, predictions: str) -> DataFrame:
    """The model's mean absolute error in each year beside that of always guessing the earlier median.

    Every prediction is written to the folder ``predictions``, which replaces what is there.
    """
    rated = materialize(spark, rated_reviews(reviews), "yearly_model/reviews")
    predict_each_year(spark, rated).write.mode("overwrite").parquet(predictions)
    judged = spark.read.schema(PREDICTIONS).parquet(predictions).join(F.broadcast(past_medians(rated)), "year")
    return judged.groupBy("year", "training_reviews").agg(
        F.count(F.lit(1)).alias("test_reviews"),
        F.avg(F.abs(F.col("predicted_stars") - F.col("stars"))).alias("model_error"),
        F.avg(F.abs(F.col("median") - F.col("stars"))).alias("baseline_error"),
    )


def stars_quality_by_year_at(spark: SparkSession, root: str, predictions: str | None = None) -> DataFrame:
    out = predictions or output_dir(spark, "review_stars_predictions")
    return stars_quality_by_year(spark, read_table(spark, root, "reviews"), out)
