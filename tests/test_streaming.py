"""Streaming jobs: restarts resume without loss or double counting; lateness; keyed upserts."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from quarry.sources import read_table
from quarry.sources.schemas import BUSINESSES, CHECKINS, PRODUCT_ORDERS, REVIEWERS, REVIEWS
from quarry.streaming import jobs, upsert


def deliver(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def review(rid, business, stars, date, user="u1"):
    return (rid, user, business, stars, 0, 0, 0, "text", date)


def test_business_stats_survive_restart(spark, out_dir):
    src, table, ck = (os.path.join(out_dir, x) for x in ("src", "table", "ck"))
    os.makedirs(src)
    deliver(spark, [review("r1", "b1", 4.0, "2020-01-01 10:00:00"), review("r2", "b1", 2.0, "2020-01-02 10:00:00")],
            REVIEWS, src, "part1")
    first = jobs.review_business_stats_job(spark, src + "/*", table, ck)
    assert {tuple(r) for r in first.collect()} == {("b1", 2, 3.0)}
    # A repeat of r1, a new review, and a row without a business.
    deliver(spark, [review("r1", "b1", 4.0, "2020-01-01 10:00:00"), review("r3", "b2", None, "2020-01-03 10:00:00"),
                    review("r4", None, 5.0, "2020-01-03 10:00:00")], REVIEWS, src, "part2")
    again = jobs.review_business_stats_job(spark, src + "/*", table, ck)
    assert {tuple(r) for r in again.collect()} == {("b1", 2, 3.0), ("b2", 1, None)}


def test_tip_files_written_exactly_once(spark, small_root, out_dir):
    src, out, ck = (os.path.join(out_dir, x) for x in ("src", "out", "ck"))
    tips = read_table(spark, small_root, "tips")
    halves = tips.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.parquet(os.path.join(src, "a"))
    jobs.tip_year_files_job(spark, src + "/*", out, ck)
    jobs.tip_year_files_job(spark, src + "/*", out, ck)
    halves[1].write.parquet(os.path.join(src, "b"))
    written = jobs.tip_year_files_job(spark, src + "/*", out, ck)
    assert written.count() == tips.count()
    assert written.where(F.col("date").isNotNull()).select(F.max(F.hour("date"))).first()[0] == 0


def test_late_rows_behind_the_watermark_are_dropped(spark, out_dir):
    src, out, ck = (os.path.join(out_dir, x) for x in ("src", "out", "ck"))
    os.makedirs(src)
    deliver(spark, [review("a", "b", 5.0, "2020-01-01 09:00:00"), review("b", "b", 5.0, "2020-01-01 10:00:00"),
                    review("c", "b", 5.0, "2020-01-02 10:00:00")], REVIEWS, src, "p1")
    jobs.review_late_drop_job(spark, src + "/*", out, ck, files_per_batch=1, allowed_lateness="2 days")
    deliver(spark, [review("d", "b", 5.0, "2020-01-10 10:00:00")], REVIEWS, src, "p2")
    jobs.review_late_drop_job(spark, src + "/*", out, ck, files_per_batch=1, allowed_lateness="2 days")
    # Arrives after the watermark has moved past 1 January: dropped.
    deliver(spark, [review("e", "b", 5.0, "2020-01-01 11:00:00"), review("f", "b", 5.0, "2020-01-20 10:00:00")],
            REVIEWS, src, "p3")
    final = jobs.review_late_drop_job(spark, src + "/*", out, ck, files_per_batch=1, allowed_lateness="2 days")
    got = {r.day: r.reviews for r in final.collect()}
    assert got == {dt.date(2020, 1, 1): 2, dt.date(2020, 1, 2): 1, dt.date(2020, 1, 10): 1}


def test_upsert_latest_wins_and_replays_change_nothing(spark, out_dir):
    src, store, ck = (os.path.join(out_dir, x) for x in ("src", "store", "ck"))
    os.makedirs(src)
    schema = PRODUCT_ORDERS
    deliver(spark, [(1, 10, 5, "2020-01-01", 1), (2, 11, 5, "2020-01-01", 2), (1, 10, 5, "2020-01-01", 3)],
            schema, src, "p1")
    first = upsert.upsert_stream(spark, src + "/*", store, ck, "order_id", schema, files_per_batch=1)
    assert {tuple(r) for r in first.collect()} == {(1, 10, 5, "2020-01-01", 3), (2, 11, 5, "2020-01-01", 2)}
    deliver(spark, [(2, 11, 5, "2020-01-02", 9), (3, 12, 6, "2020-01-02", 1), (None, 1, 1, "2020-01-02", 1)],
            schema, src, "p2")
    second = {tuple(r) for r in upsert.upsert_stream(spark, src + "/*", store, ck, "order_id", schema).collect()}
    assert second == {(1, 10, 5, "2020-01-01", 3), (2, 11, 5, "2020-01-02", 9), (3, 12, 6, "2020-01-02", 1)}
    # The same batch merged once more, as after a failure between the merge and its commit.
    maker = upsert.current(spark, store, schema).where("batch = 1").first().maker
    batch = spark.read.parquet(os.path.join(src, "p2")).select(
        "*", *(F.col(f"_metadata.{name}").alias(alias) for name, alias in
               (("file_modification_time", "_modified"), ("file_path", "_file"), ("row_index", "_row"))))
    upsert.merge_batch(spark, batch, store, "order_id", schema, maker)
    assert {tuple(r) for r in upsert.read_store(spark, store, schema).collect()} == second
    assert len([name for name in os.listdir(store) if name.startswith("batch=")]) == 2


def test_a_new_checkpoint_adds_to_the_store(spark, out_dir):
    store, schema = os.path.join(out_dir, "store"), PRODUCT_ORDERS
    for number, rows in enumerate(([(i, 1, 1, "2020-01-01", 1) for i in range(10)], [(10, 1, 1, "2020-01-02", 1)])):
        src = os.path.join(out_dir, f"src{number}")
        os.makedirs(src)
        deliver(spark, rows, schema, src, "p")
        out = upsert.upsert_stream(spark, src + "/*", store, os.path.join(out_dir, f"ck{number}"), "order_id", schema)
    assert sorted(r.order_id for r in out.collect()) == list(range(11))


def test_deliveries_in_one_batch_keep_their_order(spark, out_dir):
    src, schema = os.path.join(out_dir, "src"), PRODUCT_ORDERS
    os.makedirs(src)
    # The later delivery has the path that sorts first.
    deliver(spark, [(1, 1, 1, "2020-01-01", 1)], schema, src, "z")
    time.sleep(1.1)
    deliver(spark, [(1, 1, 1, "2020-01-02", 2)], schema, src, "a")
    out = upsert.upsert_stream(spark, src + "/*", os.path.join(out_dir, "store"), os.path.join(out_dir, "ck"), "order_id", schema)
    assert [r.date for r in out.collect()] == ["2020-01-02"]


def test_order_streams_match_batch_results(spark, small_root, out_dir):
    src = os.path.join(out_dir, "src")
    orders = read_table(spark, small_root, "product_orders")
    orders.write.parquet(os.path.join(src, "all"))
    unique = jobs.order_daily_unique_products_job(spark, src + "/*", os.path.join(out_dir, "u"), os.path.join(out_dir, "cu"))
    from quarry.plans import sales

    batch = sales.daily_unique_products(orders).select(F.to_date("date").alias("date"), "unique_products")
    assert sorted(map(tuple, unique.collect())) == sorted(map(tuple, batch.collect()))
    totals = jobs.order_seller_totals_job(spark, src + "/*", os.path.join(out_dir, "t"), os.path.join(out_dir, "ct"))
    distinct = orders.dropDuplicates(["order_id"])
    expected = distinct.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders"),
                                                 F.coalesce(F.sum("num_pieces_sold"), F.lit(0)).cast("long").alias("p"))
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, expected.collect()))


DIMENSIONS = (
    [("u1", "Ana", "2010-01-01 00:00:00", "2015", 0)],
    [("b1", "Cafe", "1 Main St", "Town", "TS", "12345", 1, "Food"), ("b2", "Bar", None, "Town", "TS", "12345", 1, "Food")],
)


def dimensions(spark):
    return spark.createDataFrame(DIMENSIONS[0], REVIEWERS), spark.createDataFrame(DIMENSIONS[1], BUSINESSES)


def test_review_table_gains_only_the_reviews_it_lacks(spark, out_dir):
    out = os.path.join(out_dir, "out")
    deliveries = [
        [review("r1", "b1", 4.0, "2020-01-01 10:00:00"), review("r1", "b1", 4.0, "2020-01-01 10:00:00"), review(None, "b1", 1.0, None)],
        [review("r1", "b1", 4.0, "2020-01-01 10:00:00"), review("r2", "b2", 2.0, "2021-05-01 10:00:00"), review("r3", "b1", 2.0, None)],
    ]
    for number, rows in enumerate(deliveries):
        src = os.path.join(out_dir, f"src{number}")
        os.makedirs(src)
        deliver(spark, rows, REVIEWS, src, "p")
        # Each delivery comes from a stream of its own, with a new checkpoint.
        table = jobs.full_review_incremental_job(spark, src + "/*", *dimensions(spark), out, os.path.join(out_dir, f"ck{number}"))
    expected = [("r1", "TS, Town, 1 Main St, 12345", 2020), ("r2", None, 2021), ("r3", "TS, Town, 1 Main St, 12345", None)]
    columns = ["review_id", "business_address", "year"]
    assert "maker" not in table.columns
    assert sorted(map(tuple, table.select(columns).collect())) == expected
    # The last batch once more, as after a failure between its files and its commit.
    maker = jobs.batch_name(spark, os.path.join(out_dir, "ck1"), 0)
    batch = spark.createDataFrame(deliveries[1], REVIEWS)
    jobs.add_missing_reviews(spark, batch, *dimensions(spark), out, maker)
    again = jobs.read_result(spark, out, jobs.ENRICHED_SCHEMA)
    assert sorted(map(tuple, again.select(columns).collect())) == expected


def test_streams_without_input_give_empty_tables(spark, out_dir):
    src = os.path.join(out_dir, "src")
    os.makedirs(src)
    where = lambda name: (os.path.join(out_dir, name), os.path.join(out_dir, f"ck_{name}"))
    assert jobs.review_business_stats_job(spark, src, *where("stats")).count() == 0
    assert jobs.full_review_incremental_job(spark, src, *dimensions(spark), *where("full")).count() == 0


def test_daily_counts_and_latest_checkins_take_late_rows(spark, out_dir):
    src, visits = os.path.join(out_dir, "src"), os.path.join(out_dir, "visits")
    os.makedirs(src)
    os.makedirs(visits)
    reviews = [[review("a", "b", 5.0, "2020-01-02 09:00:00")], [review("a", "b", 5.0, "2020-01-02 09:00:00"), review("b", "b", 5.0, "2019-01-01 09:00:00")]]
    lists = [[("b1", "2020-01-05 10:00:00, 2020-01-01 10:00:00")], [("b1", "2019-01-01 10:00:00"), ("b2", "2018-01-01 10:00:00")]]
    for number in (0, 1):
        deliver(spark, reviews[number], REVIEWS, src, f"p{number}")
        deliver(spark, lists[number], CHECKINS, visits, f"p{number}")
        days = jobs.review_daily_counts_job(spark, src + "/*", os.path.join(out_dir, "days"), os.path.join(out_dir, "ck_days"))
        latest = jobs.checkin_latest_job(spark, visits + "/*", os.path.join(out_dir, "latest"), os.path.join(out_dir, "ck_latest"))
    assert sorted(map(tuple, days.collect())) == [(dt.date(2019, 1, 1), 1), (dt.date(2020, 1, 2), 1)]
    assert sorted(map(tuple, latest.collect())) == [("b1", dt.date(2020, 1, 5)), ("b2", dt.date(2018, 1, 1))]


def test_tasks_of_a_merge_are_cut_by_rows(spark, monkeypatch):
    monkeypatch.setattr(upsert, "TASK_ROWS", 500)
    arrival = "struct(0L AS batch, timestamp'2020-01-01' AS modified, 'f' AS file, id AS row) AS _arrival"
    rows = spark.range(20_000).selectExpr("id % 10000 AS key", "id AS value", "int(id % 4) AS bucket", arrival)
    latest = upsert.latest_rows(rows, "key", ["value", "_arrival"], 2)
    tasks = latest.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in tasks) <= 500
    assert latest.where("value = key + 10000").count() == latest.count() == 10_000


def test_tasks_of_a_batch_of_reviews_are_cut_by_rows(spark, out_dir, monkeypatch):
    monkeypatch.setattr(jobs, "TASK_ROWS", 500)
    batch = spark.range(20_000).selectExpr("concat('r', id) AS review_id")
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled"]
    before = [spark.conf.get(name) for name in names]
    # Adaptive execution would join such small tasks.
    spark.conf.set(names[1], "false")
    try:
        # Rows carry the number of the task that told their ids apart.
        monkeypatch.setattr(jobs, "enriched_reviews", lambda rows, *_: rows.selectExpr("review_id", "spark_partition_id() AS year"))
        jobs.add_missing_reviews(spark, batch, *dimensions(spark), out_dir, "m")
    finally:
        spark.conf.set(names[1], before[1])
    tasks = spark.read.parquet(out_dir).groupBy("year").count().collect()
    assert sum(row["count"] for row in tasks) == 20_000
    assert max(row["count"] for row in tasks) < 1000
    assert [spark.conf.get(name) for name in names] == before
