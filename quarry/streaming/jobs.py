"""Structured Streaming jobs over review-site and sales records.

Every job reads a folder of Parquet files as a stream (new files are new
input, taken in arrival order, ``files_per_batch`` at a time) and keeps its
progress in a checkpoint folder.  Stopping a job at any point and starting it
again with the same checkpoint resumes from the last committed micro-batch:
no input row is lost or counted twice.

Three kinds of output:

* Row outputs (denormalised reviews, tips by year) go to the Parquet file
  sink, which records committed files in its own log, so readers never see
  files of an unfinished batch and a replayed batch is not written twice.
* The denormalised review table is kept current by ``foreachBatch``: a batch
  adds the ids that the table lacks, whichever stream wrote the others, and a
  batch repeated after a failure replaces its own files.
* Keyed results (per business, per day, per seller) live in Spark's
  checkpointed state store; after each micro-batch the complete result is
  written over the result folder by ``foreachBatch``.  A batch replayed
  after a failure yields the same complete result from the same saved
  state, so writing it again leaves the same table.  The result table has
  one row per key, which is small next to the input that streams through.

Deduplication across the whole stream (``dropDuplicates`` on an id) keeps
every id seen in the state store; at scale, run these jobs with the RocksDB
state store provider so that state lives on local disk, not in the JVM heap.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import latest_date_in_list, parse_date_text, parse_timestamp
from quarry.plans.reviews import FULL_REVIEW_SCHEMA, TIPS_BY_YEAR_SCHEMA, denormalise, review_facts, tips_by_year
from quarry.sources import schemas as S

ENRICHED_SCHEMA = f"review_id string, {FULL_REVIEW_SCHEMA}"
# Rows of a batch that one task compares or looks up, or nearly.
TASK_ROWS = 100_000

# ---------------------------------------------------------------------------
# Plumbing


def read_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows where no batch has written one yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for one batch of one stream, the same when the batch is repeated.

    Spark keeps the stream's id beside its progress; a new checkpoint is a new stream.
    """
    stream_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"{stream_id}-{batch_id}"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def replace_table(path: str):
    """A ``foreachBatch`` function that writes each batch's complete result over ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def keyed_result(
    result: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Maintain a keyed streaming aggregate as a Parquet table (see module notes)."""
    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_table(table))
    )
    return _trigger(writer, available_now, interval).start()


def row_files(
    rows: DataFrame,
    out: str,
    checkpoint: str,
    partition_by=None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append rows to Parquet files through the exactly-once file sink."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _trigger(writer, available_now, interval).option("path", out).start()


def run(query: StreamingQuery) -> None:
    """Wait until a stream started with the available-now trigger has consumed its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Review streams


def business_stats(reviews: DataFrame) -> DataFrame:
    """Running distinct-review count and mean rating per business; repeated review ids ignored."""
    fresh = reviews.where(F.col("review_id").isNotNull() & F.col("business_id").isNotNull()).dropDuplicates(
        ["review_id"]
    )
    return fresh.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews_count"), F.avg("stars").alias("average_stars")
    )


def daily_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per calendar day, late rows included however late."""
    fresh = reviews.where(F.col("review_id").isNotNull()).dropDuplicates(["review_id"])
    days = fresh.select(F.to_date(parse_timestamp("date")).alias("day")).where(F.col("day").isNotNull())
    return days.groupBy("day").agg(F.count(F.lit(1)).alias("reviews"))


def event_instant(ts_ntz) -> F.Column:
    """A zone-less wall-clock time as the instant with that UTC reading (for watermarks and windows)."""
    c = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    seconds = (
        F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long") * 86400
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.second(c)
    )
    return F.timestamp_seconds(seconds)


def instant_day(instant) -> F.Column:
    """Calendar day (UTC reading) of an instant made by :func:`event_instant`."""
    days = F.floor(F.unix_seconds(instant) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def daily_counts_with_lateness(reviews: DataFrame, allowed_lateness: str = "30 days") -> DataFrame:
    """Daily distinct-review counts over event time, final once ``allowed_lateness`` has passed.

    The watermark trails the latest event time seen by ``allowed_lateness``.
    A day is emitted once, when the watermark passes its end; rows for a day
    already behind the watermark are dropped, and duplicate review ids are
    dropped while both copies are within the watermark.
    """
    timed = reviews.where(F.col("review_id").isNotNull()).select(
        "review_id", event_instant(parse_timestamp("date")).alias("event_time")
    ).where(F.col("event_time").isNotNull())
    deduped = timed.withWatermark("event_time", allowed_lateness).dropDuplicatesWithinWatermark(["review_id"])
    windows = deduped.groupBy(F.window("event_time", "1 day")).agg(F.count(F.lit(1)).alias("reviews"))
    return windows.select(instant_day(F.col("window.start")).alias("day"), "reviews")


def enriched_reviews(reviews: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """Stream-static lookups: each streamed review with reviewer and business details."""
    return denormalise(review_facts(reviews, keep_id=True), reviewers, businesses)


@contextmanager
def tasks_by_rows(batch: DataFrame) -> Iterator[None]:
    """Within this context, shuffles of ``batch`` are dealt to more tasks the more rows it has.

    Set for the session, not by ``repartition``: only then does Spark still split
    the partition of a heavily reviewed business.  The session's own number is the
    least, and holds again afterwards.
    """
    conf, name = batch.sparkSession.conf, "spark.sql.shuffle.partitions"
    own = conf.get(name)
    conf.set(name, str(max(int(own), -(-batch.count() // TASK_ROWS))))
    try:
        yield
    finally:
        conf.set(name, own)


def add_missing_reviews(
    spark: SparkSession, batch: DataFrame, reviewers: DataFrame, businesses: DataFrame, out: str, maker: str
) -> None:
    """Add one enriched row for each review id of ``batch`` that the table at ``out`` lacks.

    The rows of a batch lie in folders of their own within each year
    (``year=<year>/maker=<batch>``).  A batch added again does not count its own
    earlier rows as stored, and replaces them.
    """
    stored = read_result(spark, out, f"{ENRICHED_SCHEMA}, maker string").where(F.col("maker") != maker)
    fresh = batch.where(F.col("review_id").isNotNull()).join(stored.select("review_id"), "review_id", "left_anti")
    rows = enriched_reviews(fresh.dropDuplicates(["review_id"]), reviewers, businesses)
    writer = rows.withColumn("maker", F.lit(maker)).hint("rebalance", "year").write.mode("overwrite")
    with tasks_by_rows(batch):
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("year", "maker").parquet(out)


# ---------------------------------------------------------------------------
# Tip and check-in streams


def latest_checkins(checkins: DataFrame) -> DataFrame:
    """Latest check-in date per business over every list it has sent."""
    per_row = checkins.select("business_id", latest_date_in_list("date").alias("last"))
    return per_row.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.max("last").alias("last_checkin")
    )


# ---------------------------------------------------------------------------
# Order streams


def daily_unique_products(orders: DataFrame) -> DataFrame:
    """Exact distinct products per order date: distinct (date, product) pairs are kept in state."""
    pairs = orders.select(parse_date_text("date").alias("date"), "product_id").where(
        F.col("date").isNotNull() & F.col("product_id").isNotNull()
    )
    return pairs.dropDuplicates(["date", "product_id"]).groupBy("date").agg(
        F.count(F.lit(1)).alias("unique_products")
    )


def seller_totals(orders: DataFrame) -> DataFrame:
    """Distinct orders and pieces sold per seller; a re-delivered order id counts once."""
    fresh = orders.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    return fresh.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.col("num_pieces_sold").cast("long")), F.lit(0)).alias("pieces_sold"),
    )


# ---------------------------------------------------------------------------
# Runnable jobs: (source folder, output, checkpoint) -> result read back.


def review_business_stats_job(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    run(keyed_result(business_stats(read_stream(spark, source, S.REVIEWS, files_per_batch)), table, checkpoint))
    return read_result(spark, table, "business_id string, reviews_count bigint, average_stars double")


def review_daily_counts_job(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    run(keyed_result(daily_counts(read_stream(spark, source, S.REVIEWS, files_per_batch)), table, checkpoint))
    return read_result(spark, table, "day date, reviews bigint")


def review_late_drop_job(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    allowed_lateness: str = "30 days",
) -> DataFrame:
    """Finalised daily counts, appended to Parquet as each day closes."""
    counts = daily_counts_with_lateness(read_stream(spark, source, S.REVIEWS, files_per_batch), allowed_lateness)
    run(row_files(counts, out, checkpoint))
    return read_result(spark, out, "day date, reviews bigint")


def review_enriched_job(
    spark: SparkSession,
    source: str,
    reviewers: DataFrame,
    businesses: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    rows = enriched_reviews(read_stream(spark, source, S.REVIEWS, files_per_batch), reviewers, businesses)
    run(row_files(rows, out, checkpoint, partition_by="year"))
    return read_result(spark, out, ENRICHED_SCHEMA)


def full_review_incremental_job(
    spark: SparkSession,
    source: str,
    reviewers: DataFrame,
    businesses: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add denormalised rows for review ids not stored yet; a restart adds no row twice."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_missing_reviews(spark, batch, reviewers, businesses, out, batch_name(spark, checkpoint, batch_id))

    stream = read_stream(spark, source, S.REVIEWS, files_per_batch)
    run(_trigger(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), True, None).start())
    return read_result(spark, out, ENRICHED_SCHEMA).drop("maker")


def tip_year_files_job(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    rows = tips_by_year(read_stream(spark, source, S.TIPS, files_per_batch))
    run(row_files(rows, out, checkpoint, partition_by="year"))
    return read_result(spark, out, TIPS_BY_YEAR_SCHEMA)


def checkin_latest_job(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    run(keyed_result(latest_checkins(read_stream(spark, source, S.CHECKINS, files_per_batch)), table, checkpoint))
    return read_result(spark, table, "business_id string, last_checkin date")


def order_daily_unique_products_job(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    stream = read_stream(spark, source, S.PRODUCT_ORDERS, files_per_batch)
    run(keyed_result(daily_unique_products(stream), table, checkpoint))
    return read_result(spark, table, "date date, unique_products bigint")


def order_seller_totals_job(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    run(keyed_result(seller_totals(read_stream(spark, source, S.PRODUCT_ORDERS, files_per_batch)), table, checkpoint))
    return read_result(spark, table, "seller_id bigint, orders bigint, pieces_sold bigint")


# ---------------------------------------------------------------------------
# The same final results in SQL (DuckDB), over the whole input.

_TS = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)
_DATE = "CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"

REVIEW_BUSINESS_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM reviews
           WHERE review_id IS NOT NULL AND business_id IS NOT NULL)
SELECT business_id, count(*) AS reviews_count, avg(stars) AS average_stars FROM r GROUP BY business_id
"""

REVIEW_DAILY_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) review_id, date FROM reviews WHERE review_id IS NOT NULL)
SELECT CAST({_TS.format(c='date')} AS DATE) AS day, count(*) AS reviews FROM r
WHERE {_TS.format(c='date')} IS NOT NULL GROUP BY 1
"""

CHECKIN_LATEST_SQL = f"""
SELECT business_id,
       max(CAST(list_max(list_transform(string_split(date, ', '), lambda x: {_TS.format(c='x')})) AS DATE))
         AS last_checkin
FROM checkins WHERE business_id IS NOT NULL GROUP BY business_id
"""

ORDER_DAILY_UNIQUE_PRODUCTS_SQL = f"""
SELECT {_DATE} AS date, count(DISTINCT product_id) AS unique_products FROM product_orders
WHERE {_DATE} IS NOT NULL AND product_id IS NOT NULL GROUP BY 1
"""

ORDER_SELLER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, seller_id, num_pieces_sold FROM product_orders
           WHERE order_id IS NOT NULL)
SELECT seller_id, count(*) AS orders, CAST(coalesce(sum(num_pieces_sold), 0) AS BIGINT) AS pieces_sold
FROM o WHERE seller_id IS NOT NULL GROUP BY seller_id
"""

TIP_YEAR_FILES_SQL = f"""
SELECT user_id, business_id, text, CAST(CAST({_TS.format(c='date')} AS DATE) AS TIMESTAMP) AS date,
       CAST(year({_TS.format(c='date')}) AS INTEGER) AS year
FROM tips
"""

_ENRICHED = f"""
SELECT v.review_id, v.business_id, v.user_id, v.stars AS review_stars, v.useful AS review_useful,
       v.text AS review_text, CAST(CAST({_TS.format(c='v.date')} AS DATE) AS TIMESTAMP) AS review_date,
       u.name AS user_name, u.elite AS user_elite, b.name AS business_name,
       b.state || ', ' || b.city || ', ' || b.address || ', ' || b.postal_code AS business_address,
       CAST(year({_TS.format(c='v.date')}) AS INTEGER) AS year
FROM {{reviews}} v LEFT JOIN reviewers u ON v.user_id = u.user_id
LEFT JOIN businesses b ON v.business_id = b.business_id
"""

REVIEW_ENRICHED_SQL = _ENRICHED.replace("{reviews}", "reviews")

FULL_REVIEW_INCREMENTAL_SQL = _ENRICHED.replace(
    "{reviews}", "(SELECT DISTINCT ON (review_id) * FROM reviews WHERE review_id IS NOT NULL)"
)
