"""What check-in lists tell about a business: its last check-in at any moment, busy runs and quiet spells.

A list is one text of many timestamps, in any order and with repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import parse_timestamp
from quarry.sources import read_table


def _listed_times() -> Column:
    return F.transform(F.split("date", ", "), parse_timestamp)


def review_last_checkin(reviews: DataFrame, checkins: DataFrame) -> DataFrame:
    """For every review, the latest check-in of its business up to the time of the review.

    A business's check-ins and reviews are ordered within each day, so even the
    busiest one is spread over many tasks.  Where a day has no earlier check-in,
    the last one of the days before it counts, which takes one row per business and day.
    """
    reviews = reviews.select("review_id", "business_id", parse_timestamp("date").alias("review_time"))
    reviews = reviews.dropDuplicates(["review_id"]).withColumn("day", F.to_date("review_time"))
    times = checkins.select("business_id", F.explode(_listed_times()).alias("at")).where(F.col("at").isNotNull())
    times = times.withColumn("day", F.to_date("at"))

    last = times.groupBy("business_id", "day").agg(F.max("at").alias("last"))
    asked = reviews.select("business_id", "day", F.lit(None).cast("timestamp_ntz").alias("last"))
    days = last.unionByName(asked.where(F.col("day").isNotNull())).groupBy("business_id", "day").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("business_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("business_id", "day", F.max("last").over(earlier).alias("before"))

    # Check-ins come before reviews of the same second.
    both = reviews.where(F.col("day").isNotNull()).withColumn("at", F.lit(None).cast("timestamp_ntz"))
    both = both.unionByName(times.distinct(), allowMissingColumns=True)
    order = [F.coalesce("at", "review_time"), F.col("at").isNull()]
    upto = Window.partitionBy("business_id", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("today", F.max("at").over(upto)).where(F.col("review_time").isNotNull())
    found = found.join(days, ["business_id", "day"], "left")
    found = found.select("review_id", "business_id", "review_time", F.coalesce("today", "before").alias("last_checkin"))
    undated = reviews.where(F.col("day").isNull()).select("review_id", "business_id", "review_time")
    return found.unionByName(undated.withColumn("last_checkin", F.lit(None).cast("timestamp_ntz")))


def checkin_streaks(checkins: DataFrame) -> DataFrame:
    """The longest run of days with check-ins and the longest quiet spell between them, the earliest of equals.

    Each list is reduced within its row.  A list without readable times has two lengths of 0.
    """
    day, count = F.lit(None).cast("date"), F.lit(0)
    names = ("since", "last", "run_days", "run_start", "quiet_days", "quiet_start")
    start = F.struct(*(value.alias(name) for name, value in zip(names, (day, day, count, day, count, day))))

    def add(seen: Column, today: Column) -> Column:
        gap = F.coalesce(F.datediff(today, seen["last"]), F.lit(0))
        since = F.when(gap == 1, seen["since"]).otherwise(today)
        run, quiet = F.datediff(today, since) + 1, gap - 1
        longer, quieter = run > seen["run_days"], quiet > seen["quiet_days"]
        return F.struct(
            since.alias("since"),
            today.alias("last"),
            F.when(longer, run).otherwise(seen["run_days"]).alias("run_days"),
            F.when(longer, since).otherwise(seen["run_start"]).alias("run_start"),
            F.when(quieter, quiet).otherwise(seen["quiet_days"]).alias("quiet_days"),
            F.when(quieter, F.date_add(seen["last"], 1)).otherwise(seen["quiet_start"]).alias("quiet_start"),
        )

    days = F.array_sort(F.array_distinct(F.transform(F.filter(_listed_times(), F.isnotnull), lambda at: F.to_date(at))))
    found = checkins.select("business_id", F.aggregate(F.coalesce(days, F.array().cast("array<date>")), start, add).alias("found"))
    return found.select("business_id", *(F.col("found")[name].alias(name) for name in names[2:]))


def review_last_checkin_at(spark: SparkSession, root: str) -> DataFrame:
    return review_last_checkin(read_table(spark, root, "reviews"), read_table(spark, root, "checkins"))


def checkin_streaks_at(spark: SparkSession, root: str) -> DataFrame:
    return checkin_streaks(read_table(spark, root, "checkins"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB).

REVIEW_LAST_CHECKIN_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS review_time FROM reviews),
c AS (SELECT DISTINCT business_id, strptime(unnest(string_split(date, ', ')), '%Y-%m-%d %H:%M:%S') AS at FROM checkins)
SELECT review_id, r.business_id, review_time, c.at AS last_checkin
FROM r ASOF LEFT JOIN c ON r.business_id = c.business_id AND r.review_time >= c.at
"""

CHECKIN_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT business_id, CAST(left(unnest(string_split(date, ', ')), 10) AS DATE) AS day FROM checkins),
g AS (SELECT *, day - CAST(row_number() OVER w AS INTEGER) AS run, lag(day) OVER w AS last
      FROM d WINDOW w AS (PARTITION BY business_id ORDER BY day)),
r AS (SELECT business_id, count(*) AS run_days, min(day) AS run_start FROM g GROUP BY business_id, run
      QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY count(*) DESC, min(day)) = 1),
q AS (SELECT business_id, day - last - 1 AS quiet_days, last + 1 AS quiet_start FROM g WHERE day - last > 1
      QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY day - last DESC, day) = 1)
SELECT c.business_id, CAST(coalesce(run_days, 0) AS INTEGER) AS run_days, run_start,
       CAST(coalesce(quiet_days, 0) AS INTEGER) AS quiet_days, quiet_start
FROM checkins c LEFT JOIN r USING (business_id) LEFT JOIN q USING (business_id)
"""
