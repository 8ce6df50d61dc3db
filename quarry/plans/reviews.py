"""Review-site reports and tables.

Inputs are the five review-site sources: ``businesses``, ``reviewers``,
``reviews``, ``tips`` and ``checkins`` (dates as zone-less text).  Each job is
a pure ``DataFrame -> DataFrame`` function; the ``*_at`` companions bind a
job to the Parquet tables under a dataset root, perform the job's write and
return what was written, read back.

The ``*_SQL`` constants state each result in plain SQL over the same tables
(DuckDB dialect) and serve as independent checks of the jobs.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import (
    first_listed_year,
    joined_address,
    latest_date_in_list,
    listed_years,
    non_empty,
    parse_floor_day,
    parse_timestamp,
    years_since,
)
from quarry.operators import bottom_k, group_agg, sort_nulls_last, top_k
from quarry.sinks import write_csv, write_parquet_by_year
from quarry.sources import output_dir, read_csv, read_table

# ---------------------------------------------------------------------------
# Schemas of written outputs, used to read them back with exact types.

TIPS_BY_YEAR_SCHEMA = "user_id string, business_id string, text string, date timestamp_ntz, year int"
LAST_CHECKIN_SCHEMA = "business_id string, last_checkin date, year int"
ELITE_REVIEW_COUNTS_SCHEMA = "user_id string, name string, number_of_reviews bigint"
AVERAGE_STARS_SCHEMA = "business_id string, average_stars double"
REVIEWS_PER_BUSINESS_SCHEMA = "business_id string, reviews_count bigint"
MOST_USEFUL_USERS_SCHEMA = "user_id string, useful_reviews bigint"
YEARS_SINCE_ELITE_SCHEMA = "user_id string, years_since_elite int"
FULL_REVIEW_SCHEMA = (
    "business_id string, user_id string, review_stars double, review_useful bigint, "
    "review_text string, review_date timestamp_ntz, user_name string, user_elite string, "
    "business_name string, business_address string, year int"
)
BUSINESS_CSV_SCHEMA = (
    "business_id string, name string, address string, city string, postal_code string, "
    "is_open bigint, categories string, stated string, state string"
)

# ---------------------------------------------------------------------------
# Tips and check-ins


def tips_by_year(tips: DataFrame) -> DataFrame:
    """Every tip with its date floored to midnight (null when unreadable) and its year."""
    return tips.select(
        "user_id", "business_id", "text", parse_floor_day("date").alias("date")
    ).withColumn("year", F.year("date"))


def last_checkin(checkins: DataFrame) -> DataFrame:
    """Each check-in row with its packed list replaced by the date of its latest check-in."""
    passthrough = [c for c in checkins.columns if c != "date"]
    return checkins.select(
        *passthrough, latest_date_in_list("date").alias("last_checkin")
    ).withColumn("year", F.year("last_checkin"))


def monthly_checkins(checkins: DataFrame) -> DataFrame:
    """Check-ins per business and calendar month, every listed timestamp counting once.

    The list is exploded inside the task holding its row and immediately
    pre-aggregated per (business, month), so even a business with the longest
    list ships one row per month to the shuffle.
    """
    ts = checkins.select(
        "business_id", F.explode(F.split("date", ", ")).alias("token")
    ).select("business_id", parse_timestamp("token").alias("ts"))
    return (
        ts.where(F.col("ts").isNotNull() & F.col("business_id").isNotNull())
        .groupBy("business_id", F.trunc(F.to_date("ts"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("checkins"))
    )


# ---------------------------------------------------------------------------
# Reviewer reports


def elite_reviewers(reviewers: DataFrame) -> DataFrame:
    """Reviewers whose elite field has any content (whitespace and 'None' count)."""
    return reviewers.where(non_empty("elite"))


def user_activity(reviews: DataFrame) -> DataFrame:
    """Per user id in the reviews: reviews with an id (repeats counted) and useful votes."""
    return group_agg(reviews, "user_id", number_of_reviews=F.count("review_id"), useful_reviews=F.sum("useful"))


def elite_review_counts(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review count of every elite reviewer, most first; null for a reviewer with no reviews.

    Reviews are counted per user before the join, so the join sees one row
    per user instead of one per review.
    """
    counts = group_agg(reviews, "user_id", number_of_reviews=F.count("review_id"))
    return elite_counts_from_activity(reviewers, counts)


def elite_counts_from_activity(reviewers: DataFrame, activity: DataFrame) -> DataFrame:
    elite = elite_reviewers(reviewers).select("user_id", "name")
    joined = elite.join(activity.select("user_id", "number_of_reviews"), "user_id", "left")
    return sort_nulls_last(joined, "number_of_reviews", ascending=False, keys=["user_id"])


def most_useful_users(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reviewers whose reviews collected the most useful votes."""
    return most_useful_from_activity(group_agg(reviews, "user_id", useful_reviews=F.sum("useful")), k)


def most_useful_from_activity(activity: DataFrame, k: int = 10) -> DataFrame:
    return top_k(activity.select("user_id", "useful_reviews"), "useful_reviews", k, keys=["user_id"])


def years_since_elite(reviewers: DataFrame, as_of=None) -> DataFrame:
    """Every reviewer with the years elapsed since the first year listed in their elite field."""
    return reviewers.select(
        "user_id", years_since(first_listed_year("elite"), as_of).alias("years_since_elite")
    )


def elite_user_activity(reviewers: DataFrame, reviews: DataFrame, as_of=None) -> DataFrame:
    """Per elite reviewer: reviews written, useful votes, first elite year and years since then."""
    activity = group_agg(
        reviews, "user_id", number_of_reviews=F.count(F.lit(1)), useful_reviews=F.sum("useful")
    )
    elite = elite_reviewers(reviewers).select(
        "user_id", "name", first_listed_year("elite").alias("first_elite_year")
    )
    return elite.join(activity, "user_id", "left").select(
        "user_id",
        "name",
        F.coalesce("number_of_reviews", F.lit(0)).cast("long").alias("number_of_reviews"),
        F.coalesce("useful_reviews", F.lit(0)).cast("long").alias("useful_reviews"),
        "first_elite_year",
        years_since("first_elite_year", as_of).alias("years_since_elite"),
    )


def elite_year_counts(reviewers: DataFrame) -> DataFrame:
    """Reviewers holding elite status in each year listed in their elite field."""
    years = reviewers.select("user_id", F.explode(listed_years("elite")).alias("year"))
    return years.groupBy("year").agg(F.count_distinct("user_id").alias("reviewers"))


def user_review_span(reviews: DataFrame) -> DataFrame:
    """Per reviewer id in the reviews: first and last review time, distinct reviews and businesses."""
    ts = parse_timestamp("date")
    return group_agg(
        reviews,
        "user_id",
        first_review=F.min(ts),
        last_review=F.max(ts),
        reviews=F.count_distinct("review_id"),
        businesses=F.count_distinct("business_id"),
    )


# ---------------------------------------------------------------------------
# Business reports


def business_ratings(reviews: DataFrame) -> DataFrame:
    """Mean rating and review count of every reviewed business, from one aggregate."""
    return group_agg(
        reviews,
        "business_id",
        average_stars=F.avg("stars"),
        reviews_count=F.count("review_id"),
    )


def worst_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the lowest mean rating; no minimum review count."""
    return worst_from_ratings(group_agg(reviews, "business_id", average_stars=F.avg("stars")), k)


def best_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the highest mean rating; no minimum review count."""
    return best_from_ratings(group_agg(reviews, "business_id", average_stars=F.avg("stars")), k)


def worst_from_ratings(ratings: DataFrame, k: int = 10) -> DataFrame:
    return bottom_k(ratings.select("business_id", "average_stars"), "average_stars", k, keys=["business_id"])


def best_from_ratings(ratings: DataFrame, k: int = 10) -> DataFrame:
    return top_k(ratings.select("business_id", "average_stars"), "average_stars", k, keys=["business_id"])


def reviews_per_business(reviews: DataFrame) -> DataFrame:
    """Number of reviews of each reviewed business."""
    return group_agg(reviews, "business_id", reviews_count=F.count("review_id"))


def business_rating_summary(reviews: DataFrame) -> DataFrame:
    """Mean rating and review count side by side for each reviewed business."""
    return business_ratings(reviews).select("business_id", "average_stars", "reviews_count")


def business_yearly_ratings(reviews: DataFrame) -> DataFrame:
    """Review count and mean rating of each business in each calendar year."""
    dated = reviews.select("business_id", "stars", F.year(parse_timestamp("date")).alias("year"))
    return group_agg(
        dated, ["business_id", "year"], reviews_count=F.count(F.lit(1)), average_stars=F.avg("stars")
    )


def city_review_counts(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews, reviewed businesses and mean rating per (state, city) as stored.

    Reviews are reduced to one row per business before joining the business
    directory, so a business holding a large share of the reviews costs one
    joined row, not millions.
    """
    per_business = group_agg(
        reviews,
        "business_id",
        n=F.count(F.lit(1)),
        star_sum=F.sum("stars"),
        star_n=F.count("stars"),
    )
    located = per_business.join(businesses.select("business_id", "state", "city"), "business_id")
    return located.groupBy("state", "city").agg(
        F.sum("n").alias("reviews_count"),
        F.count_distinct("business_id").alias("businesses"),
        (F.sum("star_sum") / F.sum("star_n")).alias("average_stars"),
    )


def business_review_profile(
    businesses: DataFrame, reviews: DataFrame, tips: DataFrame, checkins: DataFrame
) -> DataFrame:
    """One profile row per business: address, review count, mean rating, tip count, latest check-in."""
    ratings = business_ratings(reviews)
    tip_counts = group_agg(tips, "business_id", tips_count=F.count(F.lit(1)))
    latest = group_agg(checkins, "business_id", last_checkin=F.max(latest_date_in_list("date")))
    profile = (
        businesses.select("business_id", "name", joined_address().alias("business_address"))
        .join(ratings, "business_id", "left")
        .join(tip_counts, "business_id", "left")
        .join(latest, "business_id", "left")
    )
    return profile.select(
        "business_id",
        "name",
        "business_address",
        F.coalesce("reviews_count", F.lit(0)).cast("long").alias("reviews_count"),
        "average_stars",
        F.coalesce("tips_count", F.lit(0)).cast("long").alias("tips_count"),
        "last_checkin",
    )


def category_ratings(businesses: DataFrame, reviews: DataFrame, sep: str = ", ") -> DataFrame:
    """Per business category: businesses listing it, their reviews and the mean rating of those reviews.

    Reviews are reduced to one row per business first; the category lists are
    exploded on the business table only (each business counts once per
    category it lists), so no review row is ever multiplied by its categories.
    """
    from quarry.functions.common import regex_escape

    per_business = group_agg(
        reviews, "business_id", n=F.count("review_id"), star_sum=F.sum("stars"), star_n=F.count("stars")
    )
    tokens = F.split("categories", regex_escape(sep))
    listed = F.filter(tokens, lambda c: F.length(F.trim(c)) > 0)
    categories = businesses.select("business_id", F.explode(listed).alias("category")).select(
        "business_id", F.trim("category").alias("category")
    ).distinct()
    joined = categories.join(per_business, "business_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews"),
        (F.sum("star_sum") / F.sum("star_n")).alias("average_stars"),
    )


def category_ratings_at(spark: SparkSession, root: str) -> DataFrame:
    return category_ratings(read_table(spark, root, "businesses"), read_table(spark, root, "reviews"))


# ---------------------------------------------------------------------------
# Denormalised reviews


def review_facts(reviews: DataFrame, keep_id: bool = False) -> DataFrame:
    """The review columns of the denormalised table, date floored to midnight."""
    cols = [F.col("review_id")] if keep_id else []
    return reviews.select(
        *cols,
        "business_id",
        "user_id",
        F.col("stars").alias("review_stars"),
        F.col("useful").alias("review_useful"),
        F.col("text").alias("review_text"),
        parse_floor_day("date").alias("review_date"),
    )


def reviewer_details(reviewers: DataFrame) -> DataFrame:
    return reviewers.select("user_id", F.col("name").alias("user_name"), F.col("elite").alias("user_elite"))


def business_details(businesses: DataFrame) -> DataFrame:
    return businesses.select(
        "business_id", F.col("name").alias("business_name"), joined_address().alias("business_address")
    )


def denormalise(facts: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """Left lookups of reviewer and business details onto review facts, plus the review year.

    Both dimensions grow with the data, so no broadcast is forced: adaptive
    execution broadcasts them when their run-time size allows and otherwise
    splits the partition of a heavily reviewed business across tasks.
    """
    joined = facts.join(reviewer_details(reviewers), "user_id", "left").join(
        business_details(businesses), "business_id", "left"
    )
    lead = ["review_id"] if "review_id" in facts.columns else []
    return joined.select(
        *lead,
        "business_id",
        "user_id",
        "review_stars",
        "review_useful",
        "review_text",
        "review_date",
        "user_name",
        "user_elite",
        "business_name",
        "business_address",
        F.year("review_date").alias("year"),
    )


def full_review(reviews: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every review row, repeats included, with reviewer and business details."""
    return denormalise(review_facts(reviews), reviewers, businesses)


def read_year_partition(spark: SparkSession, path: str, year: int, schema: str = FULL_REVIEW_SCHEMA) -> DataFrame:
    """Rows of one ``year`` partition of a year-partitioned table; other years are never listed or read."""
    return spark.read.schema(schema).parquet(path).where(F.col("year") == F.lit(year))


def review_word_ratings(reviews: DataFrame) -> DataFrame:
    """For every word of the reviews' texts: the reviews that use it and their mean rating.

    A word is a run of letters, marks and digits of any script, in lower case.
    """
    texts = reviews.where(F.col("review_id").isNotNull()).select("review_id", "text", "stars").dropDuplicates(["review_id"])
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    used = texts.select("stars", F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word"))
    return used.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("average_stars"))


# ---------------------------------------------------------------------------
# Writers of the review-site outputs


def write_report_csv(df: DataFrame, path: str) -> None:
    """A report as CSV with a header row, keys included, replacing earlier output."""
    write_csv(df, path)


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_csv(spark, path, schema=schema, header=True, lossless=True)


def export_businesses_by_state(businesses: DataFrame, path: str) -> None:
    """Business directory as CSV, one folder per state; text survives a round trip unchanged.

    No folder can be named for a null or an empty state, so both share the
    default one; the files keep the state as a column too, which tells them apart.

    Rows are rebalanced on the state first, so each state's folder is
    written by a few tasks (a large state split across several) instead of
    every task writing a small file into every state.
    """
    rows = businesses.withColumn("stated", F.col("state")).hint("rebalance", "state")
    write_csv(rows, path, partition_by="state", lossless=True)


def read_businesses_by_state(spark: SparkSession, path: str) -> DataFrame:
    """The directory as it was before :func:`export_businesses_by_state`."""
    files = read_csv(spark, path, schema=BUSINESS_CSV_SCHEMA, header=True, lossless=True)
    return files.withColumn("state", F.col("stated")).drop("stated")


# ---------------------------------------------------------------------------
# Bindings to the Parquet tables under a dataset root.  Each performs its
# job's write into ``out`` (default: the job's folder in the session's shared
# work folder) and returns the written rows read back.


def _csv_report(spark, df, name, schema, out, order=None):
    path = out or output_dir(spark, name)
    write_report_csv(df, path)
    back = read_report_csv(spark, path, schema)
    return back.orderBy(*order) if order else back


def tips_by_year_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or output_dir(spark, "tips_by_year")
    write_parquet_by_year(tips_by_year(read_table(spark, root, "tips")), path)
    return spark.read.schema(TIPS_BY_YEAR_SCHEMA).parquet(path)


def last_checkin_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or output_dir(spark, "last_checkin")
    write_parquet_by_year(last_checkin(read_table(spark, root, "checkins")), path)
    return spark.read.schema(LAST_CHECKIN_SCHEMA).parquet(path)


def elite_review_counts_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = elite_review_counts(read_table(spark, root, "reviewers"), read_table(spark, root, "reviews"))
    order = [F.desc_nulls_last("number_of_reviews"), F.asc_nulls_last("user_id")]
    return _csv_report(spark, df, "elite_review_counts", ELITE_REVIEW_COUNTS_SCHEMA, out, order)


def worst_businesses_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = worst_businesses(read_table(spark, root, "reviews"))
    order = [F.asc_nulls_last("average_stars"), F.asc_nulls_last("business_id")]
    return _csv_report(spark, df, "worst_businesses", AVERAGE_STARS_SCHEMA, out, order)


def best_businesses_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = best_businesses(read_table(spark, root, "reviews"))
    order = [F.desc_nulls_last("average_stars"), F.asc_nulls_last("business_id")]
    return _csv_report(spark, df, "best_businesses", AVERAGE_STARS_SCHEMA, out, order)


def reviews_per_business_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = reviews_per_business(read_table(spark, root, "reviews"))
    return _csv_report(spark, df, "reviews_per_business", REVIEWS_PER_BUSINESS_SCHEMA, out)


def most_useful_users_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = most_useful_users(read_table(spark, root, "reviews"))
    order = [F.desc_nulls_last("useful_reviews"), F.asc_nulls_last("user_id")]
    return _csv_report(spark, df, "most_useful_users", MOST_USEFUL_USERS_SCHEMA, out, order)


def years_since_elite_at(spark: SparkSession, root: str, out: str | None = None, as_of=None) -> DataFrame:
    df = years_since_elite(read_table(spark, root, "reviewers"), as_of)
    return _csv_report(spark, df, "years_since_elite", YEARS_SINCE_ELITE_SCHEMA, out)


def full_review_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or output_dir(spark, "full_review")
    df = full_review(*(read_table(spark, root, n) for n in ("reviews", "reviewers", "businesses")))
    write_parquet_by_year(df, path)
    return spark.read.schema(FULL_REVIEW_SCHEMA).parquet(path)


def full_review_for_year_at(spark: SparkSession, root: str, year: int = 2019, out: str | None = None) -> DataFrame:
    """Write the denormalised table, then read back only ``year``'s partition."""
    path = out or output_dir(spark, "full_review_for_year")
    full_review_at(spark, root, path)
    return read_year_partition(spark, path, year)


def business_csv_by_state_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or output_dir(spark, "business_csv_by_state")
    export_businesses_by_state(read_table(spark, root, "businesses"), path)
    return read_businesses_by_state(spark, path)


def monthly_checkins_at(spark: SparkSession, root: str) -> DataFrame:
    return monthly_checkins(read_table(spark, root, "checkins"))


def elite_user_activity_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return elite_user_activity(read_table(spark, root, "reviewers"), read_table(spark, root, "reviews"), as_of)


def elite_year_counts_at(spark: SparkSession, root: str) -> DataFrame:
    return elite_year_counts(read_table(spark, root, "reviewers"))


def user_review_span_at(spark: SparkSession, root: str) -> DataFrame:
    return user_review_span(read_table(spark, root, "reviews"))


def business_rating_summary_at(spark: SparkSession, root: str) -> DataFrame:
    return business_rating_summary(read_table(spark, root, "reviews"))


def business_yearly_ratings_at(spark: SparkSession, root: str) -> DataFrame:
    return business_yearly_ratings(read_table(spark, root, "reviews"))


def city_review_counts_at(spark: SparkSession, root: str) -> DataFrame:
    return city_review_counts(read_table(spark, root, "reviews"), read_table(spark, root, "businesses"))


def business_review_profile_at(spark: SparkSession, root: str) -> DataFrame:
    return business_review_profile(
        *(read_table(spark, root, n) for n in ("businesses", "reviews", "tips", "checkins"))
    )


def review_word_ratings_at(spark: SparkSession, root: str) -> DataFrame:
    return review_word_ratings(read_table(spark, root, "reviews"))


def review_csv_reports_at(spark: SparkSession, root: str, out: str | None = None, as_of=None) -> DataFrame:
    """Write the six review-site reports as CSV; returns every record of the files as report, id, name and value."""
    base = out or output_dir(spark, "review_csv_reports")
    reports = {
        "elite_reviews": elite_review_counts_at,
        "worst_businesses": worst_businesses_at,
        "best_businesses": best_businesses_at,
        "count_reviews": reviews_per_business_at,
        "most_useful": most_useful_users_at,
        "elite_user": partial(years_since_elite_at, as_of=as_of),
    }
    records = []
    for report, write in reports.items():
        rows = write(spark, root, out=f"{base}/{report}")
        name = F.col("name") if "name" in rows.columns else F.lit(None).cast("string")
        value = F.col(rows.columns[-1]).cast("double")
        records.append(rows.select(F.lit(report).alias("report"), F.col(rows.columns[0]).alias("id"), name.alias("name"), value.alias("value")))
    return reduce(DataFrame.unionByName, records)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB), over tables registered under their names.

_TS = "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def _ts(c: str) -> str:
    return _TS.format(c=c)


_FIRST_ELITE_YEAR = (
    "CASE WHEN regexp_full_match(trim(split_part(elite, ',', 1)), '\\d{4}') "
    "THEN CAST(trim(split_part(elite, ',', 1)) AS INTEGER) END"
)
_ADDRESS = "state || ', ' || city || ', ' || address || ', ' || postal_code"

TIPS_BY_YEAR_SQL = f"""
SELECT user_id, business_id, text, CAST(CAST({_ts('date')} AS DATE) AS TIMESTAMP) AS date,
       CAST(year({_ts('date')}) AS INTEGER) AS year
FROM tips
"""

LAST_CHECKIN_SQL = f"""
WITH latest AS (
  SELECT business_id,
         CAST(list_max(list_transform(string_split(date, ', '), lambda x: {_ts('x')})) AS DATE) AS last_checkin
  FROM checkins)
SELECT business_id, last_checkin, CAST(year(last_checkin) AS INTEGER) AS year FROM latest
"""

ELITE_REVIEW_COUNTS_SQL = """
WITH counts AS (
  SELECT user_id, count(review_id) AS n FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT r.user_id, r.name, CAST(c.n AS BIGINT) AS number_of_reviews
FROM reviewers r LEFT JOIN counts c ON r.user_id = c.user_id
WHERE length(r.elite) > 0
ORDER BY number_of_reviews DESC NULLS LAST, r.user_id ASC
"""

WORST_BUSINESSES_SQL = """
SELECT business_id, avg(stars) AS average_stars FROM reviews WHERE business_id IS NOT NULL
GROUP BY business_id ORDER BY average_stars ASC NULLS LAST, business_id ASC LIMIT 10
"""

BEST_BUSINESSES_SQL = """
SELECT business_id, avg(stars) AS average_stars FROM reviews WHERE business_id IS NOT NULL
GROUP BY business_id ORDER BY average_stars DESC NULLS LAST, business_id ASC LIMIT 10
"""

REVIEWS_PER_BUSINESS_SQL = """
SELECT business_id, CAST(count(review_id) AS BIGINT) AS reviews_count FROM reviews
WHERE business_id IS NOT NULL GROUP BY business_id
"""

MOST_USEFUL_USERS_SQL = """
SELECT user_id, CAST(sum(useful) AS BIGINT) AS useful_reviews FROM reviews WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY useful_reviews DESC NULLS LAST, user_id ASC LIMIT 10
"""

YEARS_SINCE_ELITE_SQL = f"""
SELECT user_id, CAST(year(current_date) - {_FIRST_ELITE_YEAR} AS INTEGER) AS years_since_elite FROM reviewers
"""

FULL_REVIEW_SQL = f"""
SELECT v.business_id, v.user_id, v.stars AS review_stars, v.useful AS review_useful, v.text AS review_text,
       CAST(CAST({_ts('v.date')} AS DATE) AS TIMESTAMP) AS review_date,
       u.name AS user_name, u.elite AS user_elite, b.name AS business_name,
       b.state || ', ' || b.city || ', ' || b.address || ', ' || b.postal_code AS business_address,
       CAST(year({_ts('v.date')}) AS INTEGER) AS year
FROM reviews v LEFT JOIN reviewers u ON v.user_id = u.user_id
LEFT JOIN businesses b ON v.business_id = b.business_id
"""

FULL_REVIEW_FOR_YEAR_SQL = f"SELECT * FROM ({FULL_REVIEW_SQL}) WHERE year = 2019"

BUSINESS_CSV_BY_STATE_SQL = """
SELECT business_id, name, address, city, postal_code, is_open, categories, state
FROM businesses
"""

MONTHLY_CHECKINS_SQL = f"""
WITH t AS (
  SELECT business_id, unnest(string_split(date, ', ')) AS token FROM checkins),
p AS (SELECT business_id, {_ts('token')} AS ts FROM t)
SELECT business_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS checkins
FROM p WHERE ts IS NOT NULL AND business_id IS NOT NULL GROUP BY 1, 2
"""

ELITE_USER_ACTIVITY_SQL = f"""
WITH a AS (
  SELECT user_id, count(*) AS n, sum(useful) AS u FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT r.user_id, r.name, CAST(coalesce(a.n, 0) AS BIGINT) AS number_of_reviews,
       CAST(coalesce(a.u, 0) AS BIGINT) AS useful_reviews,
       {_FIRST_ELITE_YEAR} AS first_elite_year,
       CAST(year(current_date) - {_FIRST_ELITE_YEAR} AS INTEGER) AS years_since_elite
FROM reviewers r LEFT JOIN a ON r.user_id = a.user_id
WHERE length(r.elite) > 0
"""

ELITE_YEAR_COUNTS_SQL = """
WITH t AS (SELECT user_id, trim(unnest(string_split(elite, ','))) AS token FROM reviewers)
SELECT CAST(token AS INTEGER) AS year, count(DISTINCT user_id) AS reviewers
FROM t WHERE regexp_full_match(token, '\\d{4}') GROUP BY 1
"""

USER_REVIEW_SPAN_SQL = f"""
SELECT user_id, min({_ts('date')}) AS first_review, max({_ts('date')}) AS last_review,
       count(DISTINCT review_id) AS reviews, count(DISTINCT business_id) AS businesses
FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""

BUSINESS_RATING_SUMMARY_SQL = """
SELECT business_id, avg(stars) AS average_stars, count(review_id) AS reviews_count
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""

BUSINESS_YEARLY_RATINGS_SQL = f"""
SELECT business_id, CAST(year({_ts('date')}) AS INTEGER) AS year, count(*) AS reviews_count,
       avg(stars) AS average_stars
FROM reviews WHERE business_id IS NOT NULL AND {_ts('date')} IS NOT NULL GROUP BY 1, 2
"""

CITY_REVIEW_COUNTS_SQL = """
SELECT b.state, b.city, count(*) AS reviews_count, count(DISTINCT v.business_id) AS businesses,
       avg(v.stars) AS average_stars
FROM reviews v JOIN businesses b ON v.business_id = b.business_id GROUP BY b.state, b.city
"""

BUSINESS_REVIEW_PROFILE_SQL = f"""
WITH r AS (SELECT business_id, count(review_id) AS n, avg(stars) AS s FROM reviews GROUP BY business_id),
t AS (SELECT business_id, count(*) AS n FROM tips GROUP BY business_id),
c AS (SELECT business_id,
             max(CAST(list_max(list_transform(string_split(date, ', '), lambda x: {_ts('x')})) AS DATE)) AS d
      FROM checkins GROUP BY business_id)
SELECT b.business_id, b.name, {_ADDRESS} AS business_address,
       CAST(coalesce(r.n, 0) AS BIGINT) AS reviews_count, r.s AS average_stars,
       CAST(coalesce(t.n, 0) AS BIGINT) AS tips_count, c.d AS last_checkin
FROM businesses b LEFT JOIN r ON b.business_id = r.business_id
LEFT JOIN t ON b.business_id = t.business_id LEFT JOIN c ON b.business_id = c.business_id
"""


# ---------------------------------------------------------------------------
# The review-site batch job: five JSON Lines sources in, nine outputs out.

# Output names of the batch job and the columns each source contributes.
REVIEW_SITE_OUTPUTS = (
    "tip",
    "checkin",
    "elite_reviews",
    "worst_businesses",
    "best_businesses",
    "count_reviews",
    "most_useful",
    "elite_user",
    "full_review",
)
SOURCE_COLUMNS = {
    "business": ["business_id", "name", "address", "city", "state", "postal_code"],
    "user": ["user_id", "name", "elite"],
    "review": ["review_id", "user_id", "business_id", "stars", "useful", "text", "date"],
    "tip": ["user_id", "business_id", "text", "date"],
    "checkin": None,
}


def review_site_reports(spark: SparkSession, inputs: dict, outputs: dict, as_of=None) -> DataFrame:
    """Read the five review-site JSON Lines sources and write all nine outputs.

    ``inputs`` maps business, user, review, tip and checkin to paths;
    ``outputs`` maps each name of :data:`REVIEW_SITE_OUTPUTS` to a folder.
    Sources are read with declared schemas and cut to the columns the
    reports use.  Sibling reports share one aggregate: worst, best and
    per-business counts come from one per-business aggregate, elite counts
    and most useful users from one per-user aggregate, both over one parse
    of the reviews without their text.  That projection, the two aggregates
    and the reviewer table are persisted (memory, spilling to disk) while
    the outputs are written; the denormalised table reads the reviews with
    their text in its own pass.  Every output replaces earlier content, so a failed or repeated
    run followed by a successful one leaves the same files as one clean run.

    Returns one row per output: its name and the number of rows written,
    counted from the written files.
    """
    from pyspark import StorageLevel

    from quarry.sources import read_json_lines
    from quarry.sources import schemas as S

    schema = {"business": S.BUSINESSES, "user": S.REVIEWERS, "review": S.REVIEWS, "tip": S.TIPS, "checkin": S.CHECKINS}
    src = {
        name: read_json_lines(spark, inputs[name], schema=schema[name], columns=SOURCE_COLUMNS[name])
        for name in SOURCE_COLUMNS
    }
    users = src["user"].persist(StorageLevel.MEMORY_AND_DISK)
    narrow = src["review"].drop("text", "date").persist(StorageLevel.MEMORY_AND_DISK)
    ratings = business_ratings(narrow).persist(StorageLevel.MEMORY_AND_DISK)
    activity = user_activity(narrow).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet_by_year(tips_by_year(src["tip"]), outputs["tip"])
        write_parquet_by_year(last_checkin(src["checkin"]), outputs["checkin"])
        write_report_csv(elite_counts_from_activity(users, activity), outputs["elite_reviews"])
        write_report_csv(worst_from_ratings(ratings), outputs["worst_businesses"])
        write_report_csv(best_from_ratings(ratings), outputs["best_businesses"])
        write_report_csv(ratings.select("business_id", "reviews_count"), outputs["count_reviews"])
        write_report_csv(most_useful_from_activity(activity), outputs["most_useful"])
        write_report_csv(years_since_elite(users, as_of), outputs["elite_user"])
        write_parquet_by_year(full_review(src["review"], users, src["business"]), outputs["full_review"])
    finally:
        for cached in (users, narrow, ratings, activity):
            cached.unpersist()
    csv_schemas = {
        "elite_reviews": ELITE_REVIEW_COUNTS_SCHEMA,
        "worst_businesses": AVERAGE_STARS_SCHEMA,
        "best_businesses": AVERAGE_STARS_SCHEMA,
        "count_reviews": REVIEWS_PER_BUSINESS_SCHEMA,
        "most_useful": MOST_USEFUL_USERS_SCHEMA,
        "elite_user": YEARS_SINCE_ELITE_SCHEMA,
    }
    parquet_schemas = {
        "tip": TIPS_BY_YEAR_SCHEMA,
        "checkin": LAST_CHECKIN_SCHEMA,
        "full_review": FULL_REVIEW_SCHEMA,
    }
    counts = []
    for name in REVIEW_SITE_OUTPUTS:
        if name in csv_schemas:
            written = read_report_csv(spark, outputs[name], csv_schemas[name])
        else:
            written = spark.read.schema(parquet_schemas[name]).parquet(outputs[name])
        counts.append(written.select(F.lit(name).alias("output"), F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result

CATEGORY_RATINGS_SQL = """
WITH r AS (SELECT business_id, count(review_id) AS n, sum(stars) AS s, count(stars) AS k FROM reviews
           WHERE business_id IS NOT NULL GROUP BY business_id),
c AS (SELECT DISTINCT business_id, trim(unnest(string_split(categories, ', '))) AS category FROM businesses)
SELECT c.category, count(*) AS businesses, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS reviews,
       sum(r.s) / sum(r.k) AS average_stars
FROM c LEFT JOIN r ON c.business_id = r.business_id WHERE length(c.category) > 0 GROUP BY c.category
"""

REVIEW_WORD_RATINGS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, text, stars FROM reviews WHERE review_id IS NOT NULL),
w AS (SELECT DISTINCT review_id, stars, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM r)
SELECT word, count(*) AS reviews, avg(stars) AS average_stars FROM w GROUP BY word
"""
