"""Data-quality jobs for raw review-site records: typed ingest with quarantine,
referential checks and duplicate reports.

Validation is a column expression per rule; a row's reasons are collected
into an array, so one pass splits valid rows from quarantined ones.
Quarantined rows keep their raw values and the list of failed rules, so the
source can be corrected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_timestamp
from quarry.sinks import write_parquet, write_parquet_by_year
from quarry.sources import read_json_lines, read_table
from quarry.sources import schemas as S

SOURCES = (
    "businesses", "reviewers", "reviews", "tips", "checkins", "salaries",
    "skills", "rosters", "patients", "products", "product_orders", "sellers",
)
REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]
TYPED_REVIEW_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, useful bigint, funny bigint, "
    "cool bigint, text string, date timestamp_ntz, year int"
)
TYPED_TIP_SCHEMA = (
    "user_id string, business_id string, text string, date timestamp_ntz, compliment_count bigint, year int"
)


def _reasons(rules) -> F.Column:
    """Array of the names of failed rules; ``rules`` maps a name to a 'row is fine' predicate."""
    return F.filter(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules.items()]),
        lambda r: r.isNotNull(),
    )


def with_input_order(df: DataFrame) -> DataFrame:
    """Attach each row's position in its source: file, then offset of its split, then position in the split.

    Row files carry no row number, but a split is read front to back by one
    task, so ``monotonically_increasing_id`` orders rows within a split and
    the split's start offset orders splits within a file.
    """
    return (
        df.withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_block", F.col("_metadata.file_block_start"))
        .withColumn("_row", F.monotonically_increasing_id())
    )


def read_raw(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON Lines with a declared schema; a line that does not fit it is kept as text in ``_corrupt_record``."""
    return read_json_lines(spark, path, schema=f"{schema}, _corrupt_record string")


def readable() -> dict:
    """The rule that every value of a line could be read as its declared type."""
    return {"unreadable_record": F.col("_corrupt_record").isNull()}


def review_rules(df: DataFrame) -> dict:
    return {
        "missing_review_id": F.col("review_id").isNotNull(),
        "missing_user_id": F.col("user_id").isNotNull(),
        "missing_business_id": F.col("business_id").isNotNull(),
        "stars_out_of_range": F.col("stars").isNull() | F.col("stars").between(1, 5),
        "unreadable_date": F.col("date").isNull() | parse_timestamp("date").isNotNull(),
    }


def tip_rules(df: DataFrame) -> dict:
    return {
        "missing_user_id": F.col("user_id").isNotNull(),
        "missing_business_id": F.col("business_id").isNotNull(),
        "unreadable_date": parse_timestamp("date").isNotNull(),
    }


def split_valid(df: DataFrame, rules: dict) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reasons`` array)."""
    checked = df.withColumn("reasons", _reasons(rules))
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    rejected = checked.where(F.size("reasons") > 0)
    return valid, rejected


def latest_per_key(df: DataFrame, key: str, order_cols=("_file", "_block", "_row")) -> DataFrame:
    """One row per ``key``: the one latest in input order.

    An aggregate (``max_by`` over the input position) rather than a window:
    each task first reduces its own copies of a key to one row, so even a
    key whose copies make up a large share of the input never gathers them
    into a single task.
    """
    values = [c for c in df.columns if c != key and c not in order_cols]
    latest = F.max_by(F.struct(*values), F.struct(*order_cols))
    return df.groupBy(key).agg(latest.alias("_latest")).select(key, "_latest.*")


def typed_reviews(valid: DataFrame) -> DataFrame:
    """Valid reviews collapsed to one row per review_id, date parsed, year added."""
    latest = latest_per_key(valid, "review_id")
    return latest.select(
        *[c for c in REVIEW_COLUMNS if c != "date"], parse_timestamp("date").alias("date")
    ).withColumn("year", F.year("date"))


def reviews_ingest(spark: SparkSession, reviews_json: str, out: str, quarantine: str) -> DataFrame:
    """Load raw reviews (JSON Lines, declared schema), quarantine invalid rows, write typed reviews by year.

    Returns the typed table read back.  The result depends only on the
    input, so a rerun writes the same table.
    """
    raw = with_input_order(read_raw(spark, reviews_json, S.REVIEWS))
    valid, rejected = split_valid(raw, readable() | review_rules(raw))
    write_parquet(rejected.drop("_file", "_block", "_row"), quarantine)
    write_parquet_by_year(typed_reviews(valid), out)
    return spark.read.schema(TYPED_REVIEW_SCHEMA).parquet(out)


def typed_tips(valid: DataFrame) -> DataFrame:
    """Valid tips, exact repeats collapsed, date parsed (time kept), year added."""
    distinct = valid.select("user_id", "business_id", "text", "date", "compliment_count").dropDuplicates()
    return distinct.select(
        "user_id", "business_id", "text", parse_timestamp("date").alias("date"), "compliment_count"
    ).withColumn("year", F.year("date"))


def tips_ingest(spark: SparkSession, tips_json: str, out: str, quarantine: str) -> DataFrame:
    """Load raw tips (JSON Lines, declared schema), quarantine invalid rows, write typed tips by year."""
    raw = read_raw(spark, tips_json, S.TIPS)
    valid, rejected = split_valid(raw, readable() | tip_rules(raw))
    write_parquet(rejected, quarantine)
    write_parquet_by_year(typed_tips(valid), out)
    return spark.read.schema(TYPED_TIP_SCHEMA).parquet(out)


def tip_date_rejects(tips: DataFrame) -> DataFrame:
    """Tips whose date is missing or unreadable, with the date text as stored."""
    return tips.where(parse_timestamp("date").isNull()).select(
        "user_id", "business_id", F.col("date").alias("raw_date")
    )


def orphan_reviews(reviews: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews whose reviewer or business is missing from its dimension table.

    Each side is checked with a left join against the distinct dimension
    keys, keeping the fact rows' partitioning for the second lookup; only
    failing reviews are kept and collapsed to one row per review_id.
    """
    users = reviewers.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_u", F.lit(True))
    biz = businesses.select("business_id").where(F.col("business_id").isNotNull()).distinct().withColumn(
        "_b", F.lit(True)
    )
    checked = (
        reviews.select("review_id", "user_id", "business_id")
        .join(users, "user_id", "left")
        .join(biz, "business_id", "left")
        .select(
            "review_id",
            "user_id",
            "business_id",
            F.col("_u").isNull().alias("missing_user"),
            F.col("_b").isNull().alias("missing_business"),
        )
    )
    failing = checked.where(F.col("missing_user") | F.col("missing_business"))
    return failing.groupBy("review_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("business_id").alias("business_id"),
        F.max("missing_user").alias("missing_user"),
        F.max("missing_business").alias("missing_business"),
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids delivered more than once, with their copy count and whether all copies are equal.

    Copies are compared through a hash of the whole row (nulls equal to
    nulls): an id is identical when all its copies share one row hash.
    Per id only a count and two hash bounds travel through the shuffle.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in REVIEW_COLUMNS])
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in REVIEW_COLUMNS])), 256)
    per_id = (
        reviews.where(F.col("review_id").isNotNull())
        .select("review_id", row_hash.alias("_h"), digest.alias("_d"))
        .groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("_h").alias("_h_lo"),
            F.max("_h").alias("_h_hi"),
            F.min("_d").alias("_d_lo"),
            F.max("_d").alias("_d_hi"),
        )
    )
    return per_id.where(F.col("copies") > 1).select(
        "review_id",
        "copies",
        ((F.col("_h_lo") == F.col("_h_hi")) & (F.col("_d_lo") == F.col("_d_hi"))).alias("identical"),
    )


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and distinct values of every column of every table.

    Each table is read once.  Its rows become (column, value) pairs, equal
    pairs are counted within each task before they are shuffled, and a column
    of a table without rows still gets a row of zeros.  Values are compared
    as stored; NaN is one value, and 0.0 equals -0.0.
    """
    pairs = [_column_values(name, table) for name, table in tables.items()]
    values = reduce(DataFrame.unionByName, pairs).groupBy("table_name", "column_name", "value").agg(F.sum("n").alias("n"))
    missing = F.when(F.col("value").isNull(), F.col("n")).otherwise(0)
    return values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(missing).alias("null_count"), F.count("value").alias("distinct_count")
    )


def _column_values(name: str, table: DataFrame) -> DataFrame:
    """(table_name, column_name, value as text, n = 1) per value, and one row per column with n = 0."""

    def text(field) -> Column:
        column = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("float", "double"):
            column = column + F.lit(0.0).cast(field.dataType)
        return column.cast("string")

    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in table.schema])
    found = table.select(F.inline(pairs)).withColumn("n", F.lit(1))
    names = F.array(*[F.lit(column) for column in table.columns])
    empty = table.sparkSession.range(1).select(F.explode(names).alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(0).alias("n"))
    return found.unionByName(empty).withColumn("table_name", F.lit(name))


# ---------------------------------------------------------------------------
# Bindings to the Parquet tables under a dataset root.


def tip_date_rejects_at(spark: SparkSession, root: str) -> DataFrame:
    return tip_date_rejects(read_table(spark, root, "tips"))


def orphan_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    return orphan_reviews(*(read_table(spark, root, n) for n in ("reviews", "reviewers", "businesses")))


def duplicate_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_reviews(read_table(spark, root, "reviews"))


def source_profile_at(spark: SparkSession, root: str) -> DataFrame:
    return source_profile({name: read_table(spark, root, name) for name in SOURCES})


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB).

_TS = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)

TIP_DATE_REJECTS_SQL = f"""
SELECT user_id, business_id, date AS raw_date FROM tips WHERE {_TS.format(c='date')} IS NULL
"""

ORPHAN_REVIEWS_SQL = """
WITH c AS (
  SELECT v.review_id, v.user_id, v.business_id,
         NOT EXISTS (SELECT 1 FROM reviewers u WHERE u.user_id = v.user_id) AS missing_user,
         NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = v.business_id) AS missing_business
  FROM reviews v)
SELECT review_id, min(user_id) AS user_id, min(business_id) AS business_id,
       bool_or(missing_user) AS missing_user, bool_or(missing_business) AS missing_business
FROM c WHERE missing_user OR missing_business GROUP BY review_id
"""

DUPLICATE_REVIEWS_SQL = """
SELECT review_id, count(*) AS copies,
       count(DISTINCT (user_id, business_id, stars, useful, funny, cool, text, date)) = 1
         AND count(DISTINCT (user_id, business_id, stars, useful, funny, cool, text, date)) IS NOT NULL AS identical
FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
"""

TYPED_REVIEWS_SQL = f"""
WITH v AS (
  SELECT * FROM reviews
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND (stars IS NULL OR stars BETWEEN 1 AND 5) AND (date IS NULL OR {_TS.format(c='date')} IS NOT NULL))
SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text,
       {_TS.format(c='date')} AS date, CAST(year({_TS.format(c='date')}) AS INTEGER) AS year
FROM v
"""

TYPED_TIPS_SQL = f"""
SELECT DISTINCT user_id, business_id, text, {_TS.format(c='date')} AS date, compliment_count,
       CAST(year({_TS.format(c='date')}) AS INTEGER) AS year
FROM tips
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND {_TS.format(c='date')} IS NOT NULL
"""
