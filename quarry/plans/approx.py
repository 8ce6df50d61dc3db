"""Approximate and sampled summaries of the review site and sales.

Distinct counts use HyperLogLog sketches, nearly exact for small groups, whose
per-task sketches merge in a fixed-size shuffle regardless of how many rows
or distinct values a group holds.  Quantiles use Spark's mergeable quantile
summaries (``percentile_approx``).  Samples are drawn by hashing the record
id with a seed, so a record's fate does not depend on partitioning, task
retries or the order of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_date_text, parse_timestamp
from quarry.sources import read_table

# Logarithm of a sketch's registers: 4096 of them give a relative error of about 1.6 %.
SKETCH_BITS = 12
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
# Resolution of the hash-to-unit-interval mapping used for sampling.
HASH_RESOLUTION = 2**31


def _distinct(column: str) -> F.Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)), F.lit(0))


def daily_unique_products_approx(orders: DataFrame) -> DataFrame:
    """Estimated distinct products per order date, each within a few hundredths of the exact count."""
    dated = orders.select(parse_date_text("date").alias("date"), "product_id").where(F.col("date").isNotNull())
    estimate = _distinct("product_id")
    return dated.groupBy("date").agg(estimate.alias("unique_products_estimate"))


def business_unique_reviewers_approx(reviews: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per business, each within a few hundredths of the exact count."""
    return (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(_distinct("user_id").alias("reviewers_estimate"))
    )


def review_length_quantiles(
    reviews: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per review year: exact review count and approximate text-length quantiles (in characters)."""
    sized = reviews.select(
        F.year(parse_timestamp("date")).alias("year"), F.length("text").alias("n_chars")
    ).where(F.col("year").isNotNull() & F.col("n_chars").isNotNull())
    q = F.percentile_approx("n_chars", list(quantiles), accuracy)
    summary = sized.groupBy("year").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return summary.select("year", "reviews", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def top_reviewed_businesses_approx(reviews: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Businesses receiving at least ``share`` of all reviews, with their review counts.

    Counts are exact: partial aggregation already reduces each task to one
    row per business it saw, which is what a frequency sketch would ship,
    and exact counts meet any error bound.  The total is a scalar subquery,
    so no task sees more than its share of the data.
    """
    keyed = reviews.where(F.col("business_id").isNotNull())
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews_estimate"))
    return counts.where(F.col("reviews_estimate") >= total * F.lit(share))


def keep_by_hash(key, fraction: float, seed: int) -> F.Column:
    """True for a pseudo-random ``fraction`` of keys; the same key and seed always give the same answer."""
    h = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(HASH_RESOLUTION))
    return h < F.lit(int(fraction * HASH_RESOLUTION))


def review_sample_by_year(reviews: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable Bernoulli sample of distinct dated reviews, kept independently within each year.

    Rows are sampled before duplicates are removed: copies of one review
    share its hash and therefore its fate, so only the sampled fraction is
    shuffled for deduplication.
    """
    dated = reviews.select(
        "review_id", "business_id", "user_id", "stars", F.year(parse_timestamp("date")).alias("year")
    ).where(F.col("review_id").isNotNull() & F.col("year").isNotNull())
    return dated.where(keep_by_hash(F.col("review_id"), fraction, seed)).dropDuplicates(["review_id"])


# ---------------------------------------------------------------------------
# Bindings to the Parquet tables under a dataset root.


def daily_unique_products_approx_at(spark: SparkSession, root: str) -> DataFrame:
    return daily_unique_products_approx(read_table(spark, root, "product_orders"))


def business_unique_reviewers_approx_at(spark: SparkSession, root: str) -> DataFrame:
    return business_unique_reviewers_approx(read_table(spark, root, "reviews"))


def review_length_quantiles_at(spark: SparkSession, root: str) -> DataFrame:
    return review_length_quantiles(read_table(spark, root, "reviews"))


def top_reviewed_businesses_approx_at(spark: SparkSession, root: str) -> DataFrame:
    return top_reviewed_businesses_approx(read_table(spark, root, "reviews"))


def review_sample_by_year_at(spark: SparkSession, root: str) -> DataFrame:
    return review_sample_by_year(read_table(spark, root, "reviews"))


# ---------------------------------------------------------------------------
# Exact statements (DuckDB) of what the estimates approximate.

EXACT_DAILY_UNIQUE_PRODUCTS_SQL = """
SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, count(DISTINCT product_id) AS unique_products
FROM product_orders WHERE regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') GROUP BY 1
"""

EXACT_BUSINESS_UNIQUE_REVIEWERS_SQL = """
SELECT business_id, count(DISTINCT user_id) AS reviewers FROM reviews
WHERE business_id IS NOT NULL GROUP BY business_id
"""

TOP_REVIEWED_BUSINESSES_SQL = """
SELECT business_id, count(*) AS reviews_estimate FROM reviews WHERE business_id IS NOT NULL
GROUP BY business_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM reviews WHERE business_id IS NOT NULL)
"""
