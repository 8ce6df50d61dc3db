"""Daily review counts from deliveries that arrive one after another.

A day stays open for late reviews until the newest review seen is more than an
allowance past the day's end.  From then on its count is final, and what still
comes for it is dropped and counted as such.  Time is told by deliveries: what a
delivery holds is judged by the deliveries before it, so the result doesn't
depend on how Spark cuts the stream into batches.

The stream keeps one count per delivery and day in Spark's state.  A batch adds
the counts that it changed to a log and leaves the rest alone; counts only grow,
so the largest one of a delivery and day is the current one, also when a batch
is repeated after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import parse_timestamp
from quarry.streaming.jobs import batch_name, read_result, read_stream, run

#: Days that a day stays open after its end.
ALLOWANCE = 30

DELIVERED = "review_id string, date string, delivered_on string"
COUNTS = "delivered_on string, day date, reviews bigint, latest timestamp_ntz"


def delivered_counts(deliveries: DataFrame) -> DataFrame:
    """Reviews and the latest of them per delivery and calendar day; unreadable dates are left out."""
    timed = deliveries.select("delivered_on", parse_timestamp("date").alias("at")).where(F.col("at").isNotNull())
    days = timed.groupBy("delivered_on", F.to_date("at").alias("day"))
    return days.agg(F.count(F.lit(1)).alias("reviews"), F.max("at").alias("latest"))


def closed_days(counts: DataFrame, allowance: int = ALLOWANCE) -> DataFrame:
    """(day, reviews, dropped) for every closed day, from the logged ``counts``."""
    counts = counts.groupBy("delivered_on", "day").agg(F.max("reviews").alias("reviews"), F.max("latest").alias("latest"))
    # One row per delivery, so a single task can order them.
    earlier = Window.orderBy("delivered_on").rowsBetween(Window.unboundedPreceding, -1)
    clock = counts.groupBy("delivered_on").agg(F.max("latest").alias("latest"))
    clock = clock.select("delivered_on", F.max("latest").over(earlier).alias("clock"))
    closes = F.date_add("day", 1 + allowance).cast("timestamp_ntz")
    late = F.coalesce(closes <= F.col("clock"), F.lit(False))
    now = counts.select(F.max("latest")).scalar()
    return (
        counts.join(clock, "delivered_on")
        .where(closes <= now)
        .groupBy("day")
        .agg(
            F.sum(F.when(late, 0).otherwise(F.col("reviews"))).alias("reviews"),
            F.sum(F.when(late, F.col("reviews")).otherwise(0)).alias("dropped"),
        )
    )


def closed_days_job(
    spark: SparkSession,
    source: str,
    log: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    allowance: int = ALLOWANCE,
) -> DataFrame:
    """Take in the deliveries that have arrived in ``source`` and return all days closed so far.

    A job stopped at any point goes on from its checkpoint: no review is lost or counted twice.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_name(spark, checkpoint, batch_id)}")

    counts = delivered_counts(read_stream(spark, source, DELIVERED, files_per_batch))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(add)
    run(writer.trigger(availableNow=True).start())
    return closed_days(read_result(spark, log, f"{COUNTS}, batch string"), allowance)


# ---------------------------------------------------------------------------
# The same result in SQL (DuckDB), over all deliveries.

CLOSED_DAYS_SQL = f"""
WITH r AS (
  SELECT delivered_on, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS moment FROM review_deliveries
  WHERE regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')),
c AS (SELECT delivered_on, max(max(moment)) OVER (ORDER BY delivered_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS clock FROM r WHERE moment IS NOT NULL GROUP BY delivered_on),
d AS (SELECT CAST(moment AS DATE) AS day, coalesce(CAST(moment AS DATE) + {1 + ALLOWANCE} <= clock, false) AS late
      FROM r JOIN c USING (delivered_on) WHERE moment IS NOT NULL)
SELECT day, count(*) FILTER (NOT late) AS reviews, count(*) FILTER (late) AS dropped FROM d
WHERE day + {1 + ALLOWANCE} <= (SELECT max(moment) FROM r) GROUP BY day
"""
