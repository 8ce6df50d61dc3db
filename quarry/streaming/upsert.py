"""Keyed stores fed by batches: new keys inserted, known keys replaced.

A store is a Parquet folder of numbered snapshots, one per merged batch, each
partitioned into hash buckets of the key::

    <store>/batch=<number>/maker=<stream and its batch>/bucket=<b>/part-*.parquet

A batch only rewrites the buckets its keys fall into; the current content of
a bucket is its copy in the highest snapshot that holds it.  Snapshots are
numbered by the store, so a stream that starts afresh adds to what is there,
and a batch merged again after a failure finds its own number and replaces its
own snapshot.  Rows carry the position they arrived at (snapshot, time and path
of the file, row in it), and a merge keeps the latest position per key: the row
latest in input order wins, however the input is split into batches.  A copy of
an older row that is delivered again later counts as the latest.

The stream driving the merges is an ordinary Structured Streaming query with
a checkpoint, so a job stopped at any point resumes at the first batch not
yet committed.  Snapshots of earlier batches stay in place until an operator
expires them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.streaming.jobs import batch_name, read_result, read_stream, run

# Hash buckets of a store; pick so that one bucket holds roughly a file's worth of rows.
BUCKETS = 16
# Rows that one task of a merge compares, or nearly.
TASK_ROWS = 250_000


ARRIVAL = "_arrival struct<batch: bigint, modified: timestamp, file: string, row: bigint>"


def _snapshots(spark: SparkSession, store: str, schema: str) -> DataFrame:
    return read_result(spark, store, f"{schema}, {ARRIVAL}, batch bigint, maker string, bucket int")


def current(spark: SparkSession, store: str, schema: str, before: int | None = None) -> DataFrame:
    """The store's rows: for each bucket, its copy in the latest snapshot (optionally before ``before``)."""
    snapshots = _snapshots(spark, store, schema)
    if before is not None:
        snapshots = snapshots.where(F.col("batch") < before)
    latest = snapshots.select("bucket", "batch").distinct().groupBy("bucket").agg(F.max("batch").alias("batch"))
    return snapshots.join(F.broadcast(latest), ["bucket", "batch"], "left_semi")


def snapshot_number(spark: SparkSession, store: str, schema: str, maker: str) -> int:
    """The number of the snapshot that ``maker`` made, or else the next free one."""
    known = _snapshots(spark, store, schema).agg(
        F.max(F.when(F.col("maker") == maker, F.col("batch"))).alias("own"), F.max("batch").alias("last")
    ).first()
    if known["own"] is not None:
        return known["own"]
    return 0 if known["last"] is None else known["last"] + 1


def latest_rows(rows: DataFrame, key: str, values: list[str], least: int) -> DataFrame:
    """The row of each key that arrived last, with its bucket, compared in ``least`` tasks or more.

    Spark deals work by bytes, but short rows take far more memory in a task than
    in files.  So tasks are cut by the number of rows.
    """
    tasks = max(least, -(-rows.count() // TASK_ROWS))
    latest = F.max_by(F.struct(*values), F.col("_arrival"))
    dealt = rows.repartition(tasks, "bucket", key)
    return dealt.groupBy("bucket", key).agg(latest.alias("_latest")).select("bucket", key, "_latest.*")


def merge_batch(
    spark: SparkSession, batch: DataFrame, store: str, key: str, schema: str, maker: str, buckets: int = BUCKETS
) -> None:
    """Merge one batch into ``store``; ``maker`` names the batch, and merging it again changes nothing.

    ``batch`` holds the source columns and ``_modified``, ``_file`` and ``_row``.
    Only the buckets the batch touches are read and rewritten; the bucket
    list is bounded by ``buckets``, so it is broadcast.  Once the latest row per
    key is chosen, rows are gathered by bucket, and a large bucket is written by
    several tasks.
    """
    number = snapshot_number(spark, store, schema, maker)
    columns = [f.strip().split(" ")[0] for f in schema.split(",")]
    arrival = F.struct(
        F.lit(number).cast("long").alias("batch"),
        F.col("_modified").alias("modified"),
        F.col("_file").alias("file"),
        F.col("_row").cast("long").alias("row"),
    )
    incoming = batch.where(F.col(key).isNotNull()).select(
        *columns, arrival.alias("_arrival"), F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
    )
    touched = incoming.select("bucket").distinct()
    previous = current(spark, store, schema, before=number).join(touched, "bucket", "left_semi").drop("batch", "maker")
    both = previous.unionByName(incoming)
    values = [c for c in columns if c != key] + ["_arrival"]
    merged = latest_rows(both, key, values, buckets)
    path = f"{store}/batch={number}/maker={maker}"
    merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def read_store(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The store's current rows with the source columns only."""
    columns = [f.strip().split(" ")[0] for f in schema.split(",")]
    return current(spark, store, schema).select(*columns)


def upsert_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    key: str,
    schema: str,
    files_per_batch: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge every batch arriving in ``source`` into ``store``; returns the store's rows after the run."""
    stream = read_stream(spark, source, schema, files_per_batch).select(
        "*",
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times (its bucket list, its size and its rows): keep it for the merge.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge_batch(spark, batch, store, key, schema, batch_name(spark, checkpoint, batch_id), buckets)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run(query)
    return read_store(spark, store, schema)


# ---------------------------------------------------------------------------
# The final store content in SQL (DuckDB): the latest row per key.

REVIEW_STORE_LATEST_SQL = """
SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM reviews WHERE review_id IS NOT NULL
"""

ORDER_STORE_LATEST_SQL = """
SELECT DISTINCT ON (order_id) order_id, product_id, seller_id, date, num_pieces_sold
FROM product_orders WHERE order_id IS NOT NULL
"""
