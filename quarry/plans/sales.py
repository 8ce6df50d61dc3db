"""Product sales: statistics, daily distinct products, revenue labels and totals.

Inputs: ``products`` (product_id, product_name, price), ``product_orders``
(order_id, product_id, seller_id, date as 'yyyy-MM-dd' text,
num_pieces_sold) and ``sellers``.  Revenue of an order row is
``num_pieces_sold * price`` computed in ``bigint``.

One product may hold a large share of all orders.  Wherever a result only
needs sums, orders are first reduced per product (or per seller and
product) and only then joined to the product table, so the join and its
shuffle see one row per product instead of that product's orders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_date_midnight, parse_date_text, product_long, threshold_label
from quarry.operators import attach_column, group_agg, metrics_table, top_k
from quarry.operators.ranking import distributed_sum_before
from quarry.sinks import write_parquet
from quarry.sources import output_dir, read_csv, read_table

PROFIT_THRESHOLD = 50
TOP_PRODUCTS = 10
# Percent of all revenue that the A products make, and the A and B products together.
CLASS_BOUNDS = (80, 95)

# Names of the sales metrics, in report order.
SALES_METRICS = (
    "products_count",
    "sales_count",
    "sellers_count",
    "average_revenue",
    "best_seller_id",
    "worst_seller_id",
    "best_order_id",
)


def priced_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order row with its product's price and its revenue (null when unknown)."""
    return orders.join(products.select("product_id", "price"), "product_id", "left").withColumn(
        "revenue", product_long("num_pieces_sold", "price")
    )


def sales_profit_level(orders: DataFrame, products: DataFrame, threshold: int = PROFIT_THRESHOLD) -> DataFrame:
    """Every order row, date parsed, labelled 'high' when its revenue exceeds ``threshold``."""
    return priced_orders(orders, products).select(
        "order_id",
        "product_id",
        "seller_id",
        parse_date_midnight("date").alias("date"),
        "num_pieces_sold",
        threshold_label("revenue", threshold).alias("profit_level"),
    )


def daily_profit_level_counts(
    orders: DataFrame, products: DataFrame, threshold: int = PROFIT_THRESHOLD
) -> DataFrame:
    """Per order date, how many sales are labelled high and how many low."""
    labelled = priced_orders(orders, products).select(
        parse_date_text("date").alias("date"), threshold_label("revenue", threshold).alias("label")
    )
    return group_agg(
        labelled,
        "date",
        high_sales=F.count(F.when(F.col("label") == "high", 1)),
        low_sales=F.count(F.when(F.col("label") == "low", 1)),
    )


def daily_unique_products(orders: DataFrame) -> DataFrame:
    """Exact number of distinct products sold on each order date."""
    dated = orders.select(parse_date_midnight("date").alias("date"), "product_id")
    return group_agg(dated, "date", unique_products=F.count_distinct("product_id"))


def _per_product(orders: DataFrame, keys) -> DataFrame:
    """Orders reduced per ``keys`` (which include product_id) before meeting the product table."""
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("num_pieces_sold").cast("long")).alias("_pieces"),
        F.count("num_pieces_sold").alias("_pieces_n"),
    )


def _with_price(reduced: DataFrame, products: DataFrame) -> DataFrame:
    """Join reduced orders to prices; ``_revenue`` is null when the product or price is unknown."""
    joined = reduced.join(products.select("product_id", "price"), "product_id", "left")
    return joined.withColumn("_revenue", product_long("_pieces", "price")).withColumn(
        "_revenue_n", F.when(F.col("price").isNotNull(), F.col("_pieces_n")).otherwise(0)
    )


def sales_daily_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, pieces sold and revenue per order date."""
    dated = orders.withColumn("date", parse_date_text("date")).where(F.col("date").isNotNull())
    priced = _with_price(_per_product(dated, ["date", "product_id"]), products)
    return priced.groupBy("date").agg(
        F.sum("_rows").alias("orders"),
        F.coalesce(F.sum("_pieces"), F.lit(0)).alias("pieces_sold"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).alias("revenue"),
    )


def seller_totals(sellers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every seller with its order rows, pieces sold and revenue; zeros for sellers without orders."""
    priced = _with_price(_per_product(orders, ["seller_id", "product_id"]), products)
    totals = priced.groupBy("seller_id").agg(
        F.sum("_rows").alias("orders"),
        F.sum("_pieces").alias("pieces_sold"),
        F.sum("_revenue").alias("revenue"),
    )
    return sellers.select("seller_id", "seller_name").join(totals, "seller_id", "left").select(
        "seller_id",
        "seller_name",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("pieces_sold", F.lit(0)).cast("long").alias("pieces_sold"),
        F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"),
    )


def product_revenue_top10(orders: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` products earning the most revenue, with pieces sold over the same order rows."""
    reduced = orders.where(F.col("num_pieces_sold").isNotNull()).groupBy("product_id").agg(
        F.sum(F.col("num_pieces_sold").cast("long")).alias("pieces_sold")
    )
    priced = reduced.join(
        products.where(F.col("price").isNotNull()).select("product_id", "product_name", "price"), "product_id"
    ).select("product_id", "product_name", product_long("pieces_sold", "price").alias("revenue"), "pieces_sold")
    return top_k(priced, "revenue", k, keys=["product_id"])


def seller_target_attainment(sellers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: days with orders, and days whose pieces sold reached the seller's daily target.

    Orders are summed per (seller, day) first, so the join with the seller
    table sees one row per seller and day; sellers without orders get zeros.
    """
    daily = (
        orders.select("seller_id", parse_date_text("date").alias("day"), "num_pieces_sold")
        .where(F.col("seller_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("seller_id", "day")
        .agg(F.coalesce(F.sum(F.col("num_pieces_sold").cast("long")), F.lit(0)).alias("pieces"))
    )
    judged = daily.join(sellers.select("seller_id", "daily_target"), "seller_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.count(F.when(F.col("pieces") >= F.col("daily_target"), 1)).alias("target_days"),
    )
    return sellers.select("seller_id", "seller_name", "daily_target").join(judged, "seller_id", "left").select(
        "seller_id",
        "seller_name",
        "daily_target",
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        F.coalesce("target_days", F.lit(0)).cast("long").alias("target_days"),
    )


def seller_target_attainment_at(spark: SparkSession, root: str) -> DataFrame:
    return seller_target_attainment(read_table(spark, root, "sellers"), read_table(spark, root, "product_orders"))


def sales_metrics_row(products: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """The seven sales metrics as one typed row (ids keep their exact integer values).

    Orders are scanned twice: summed up by seller, and joined to their prices.
    Both are reduced to one row of metrics, which the result takes as a scalar
    subquery, so it is one lazy plan with no cross join.  Ties go to the smallest id.
    """

    def least(key: str, value: Column) -> Column:
        return F.min_by(key, F.when(F.col(key).isNotNull() & value.isNotNull(), F.struct(value, F.col(key))))

    pieces = orders.groupBy("seller_id").agg(F.sum("num_pieces_sold").alias("pieces"), F.count("order_id").alias("orders"))
    by_seller = pieces.select(
        F.struct(
            F.coalesce(F.sum("orders"), F.lit(0)).alias("sales_count"),
            least("seller_id", -F.col("pieces")).alias("best_seller_id"),
            least("seller_id", F.col("pieces")).alias("worst_seller_id"),
        )
    )
    revenue = orders.select("order_id", "product_id", "num_pieces_sold").join(
        products.select("product_id", "price"), "product_id", "left"
    ).select("order_id", product_long("num_pieces_sold", "price").alias("revenue"))
    by_order = revenue.select(
        F.struct(F.avg("revenue").alias("average_revenue"), least("order_id", -F.col("revenue")).alias("best_order_id"))
    )
    metrics = orders.sparkSession.range(1).select(
        products.select(F.count("product_id")).scalar().alias("products_count"),
        sellers.select(F.count("seller_id")).scalar().alias("sellers_count"),
        by_seller.scalar().alias("by_seller"),
        by_order.scalar().alias("by_order"),
    )
    return metrics.select("products_count", "sellers_count", "by_seller.*", "by_order.*").select(*SALES_METRICS)


def sales_statistics(products: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """The seven sales metrics as ``metric, value`` rows, values as doubles."""
    return metrics_table(sales_metrics_row(products, orders, sellers), SALES_METRICS)


# ---------------------------------------------------------------------------
# The sales batch job over CSV inputs.


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """A sales CSV with a header row and inferred column types; ids are always ``bigint``."""
    table = read_csv(spark, path, schema=None, header=True, lossless=True)
    return table.withColumns({name: F.col(name).cast("long") for name in table.columns if name.endswith("_id")})


def sales_report(
    spark: SparkSession, products_csv: str, orders_csv: str, sellers_csv: str, outputs: dict
) -> DataFrame:
    """Write statistics, daily distinct products and labelled sales as Parquet; return row counts.

    ``outputs`` maps ``statistics``, ``unique_products`` and ``sales`` to
    folders; each is replaced on a rerun.  The CSV files are parsed once:
    orders and products feed every output and stay persisted (memory,
    spilling to disk) while the outputs are written.  The returned frame
    holds one row per output with the number of rows written there, counted
    from the written files.
    """
    from pyspark import StorageLevel

    products = read_sales_csv(spark, products_csv).persist(StorageLevel.MEMORY_AND_DISK)
    orders = read_sales_csv(spark, orders_csv).persist(StorageLevel.MEMORY_AND_DISK)
    sellers = read_sales_csv(spark, sellers_csv)
    results = {
        "statistics": sales_statistics(products, orders, sellers),
        "unique_products": daily_unique_products(orders),
        "sales": sales_profit_level(orders, products),
    }
    try:
        for name, df in results.items():
            write_parquet(df, outputs[name])
    finally:
        orders.unpersist()
        products.unpersist()
    counts = []
    for name in results:
        written = spark.read.parquet(outputs[name])
        counts.append(written.select(F.lit(name).alias("output"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def full_sales(orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every order row with its product's name and price, its revenue and its seller's name."""
    sold = orders.join(products.select("product_id", "product_name", "price"), "product_id", "left")
    return attach_column(sold, sellers, "seller_id", "seller_name").select(
        "order_id",
        "product_id",
        "seller_id",
        parse_date_midnight("date").alias("date"),
        "num_pieces_sold",
        "product_name",
        "price",
        product_long("num_pieces_sold", "price").alias("revenue"),
        "seller_name",
    )


def product_revenue_classes(
    spark: SparkSession, orders: DataFrame, products: DataFrame, bounds: tuple[int, int] = CLASS_BOUNDS
) -> DataFrame:
    """Every product with its revenue, the revenue of all better ones, and its class A, B or C.

    Products stand in order of revenue, then id.  A product belongs to class A
    while those ahead of it make less than the first bound's share of all
    revenue, to B up to the second bound, and else to C.
    """
    pieces = group_agg(orders, "product_id", pieces=F.sum("num_pieces_sold"))
    revenue = products.join(pieces, "product_id", "left").select(
        "product_id", F.coalesce(product_long("pieces", "price"), F.lit(0)).alias("revenue")
    )
    order = [F.desc("revenue"), F.asc_nulls_last("product_id")]
    ranked = distributed_sum_before(spark, revenue, order, F.col("revenue"), "revenue_before")
    total = ranked.agg(F.sum("revenue")).first()[0] or 0
    share = F.col("revenue_before").cast("decimal(20,0)") * 100
    within = [share < F.lit(bound * Decimal(total)) for bound in bounds]
    return ranked.withColumn("revenue_class", F.when(within[0], "A").when(within[1], "B").otherwise("C"))


# ---------------------------------------------------------------------------
# Bindings to the Parquet tables under a dataset root.


def _tables(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def _written(spark: SparkSession, result: DataFrame, out: str) -> DataFrame:
    write_parquet(result, out)
    return spark.read.parquet(out)


def sales_profit_level_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    result = sales_profit_level(*_tables(spark, root, "product_orders", "products"))
    return _written(spark, result, out or output_dir(spark, "sales_profit_level"))


def daily_profit_level_counts_at(spark: SparkSession, root: str) -> DataFrame:
    return daily_profit_level_counts(*_tables(spark, root, "product_orders", "products"))


def daily_unique_products_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    result = daily_unique_products(read_table(spark, root, "product_orders"))
    return _written(spark, result, out or output_dir(spark, "daily_unique_products"))


def sales_daily_revenue_at(spark: SparkSession, root: str) -> DataFrame:
    return sales_daily_revenue(*_tables(spark, root, "product_orders", "products"))


def seller_totals_at(spark: SparkSession, root: str) -> DataFrame:
    return seller_totals(*_tables(spark, root, "sellers", "product_orders", "products"))


def product_revenue_top10_at(spark: SparkSession, root: str) -> DataFrame:
    return product_revenue_top10(*_tables(spark, root, "product_orders", "products"))


def sales_statistics_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    result = sales_statistics(*_tables(spark, root, "products", "product_orders", "sellers"))
    return _written(spark, result, out or output_dir(spark, "sales_statistics"))


def full_sales_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    result = full_sales(*_tables(spark, root, "product_orders", "products", "sellers"))
    return _written(spark, result, out or output_dir(spark, "full_sales"))


def product_revenue_classes_at(spark: SparkSession, root: str) -> DataFrame:
    return product_revenue_classes(spark, *_tables(spark, root, "product_orders", "products"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB).

_DATE = "CASE WHEN regexp_full_match(o.date, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(o.date, '%Y-%m-%d') AS DATE) END"
_REV = "CAST(o.num_pieces_sold AS BIGINT) * CAST(p.price AS BIGINT)"

SALES_PROFIT_LEVEL_SQL = f"""
SELECT o.order_id, o.product_id, o.seller_id, CAST({_DATE} AS TIMESTAMP) AS date, o.num_pieces_sold,
       CASE WHEN {_REV} > 50 THEN 'high' ELSE 'low' END AS profit_level
FROM product_orders o LEFT JOIN products p ON o.product_id = p.product_id
"""

DAILY_PROFIT_LEVEL_COUNTS_SQL = f"""
SELECT {_DATE} AS date, count(*) FILTER (WHERE {_REV} > 50) AS high_sales,
       count(*) FILTER (WHERE NOT coalesce({_REV} > 50, false)) AS low_sales
FROM product_orders o LEFT JOIN products p ON o.product_id = p.product_id
WHERE {_DATE} IS NOT NULL GROUP BY 1
"""

DAILY_UNIQUE_PRODUCTS_SQL = f"""
SELECT CAST({_DATE} AS TIMESTAMP) AS date, count(DISTINCT o.product_id) AS unique_products
FROM product_orders o WHERE {_DATE} IS NOT NULL GROUP BY 1
"""

SALES_DAILY_REVENUE_SQL = f"""
SELECT {_DATE} AS date, count(*) AS orders, CAST(coalesce(sum(o.num_pieces_sold), 0) AS BIGINT) AS pieces_sold,
       CAST(coalesce(sum({_REV}), 0) AS BIGINT) AS revenue
FROM product_orders o LEFT JOIN products p ON o.product_id = p.product_id
WHERE {_DATE} IS NOT NULL GROUP BY 1
"""

SELLER_TOTALS_SQL = f"""
WITH t AS (
  SELECT o.seller_id, count(*) AS n, sum(o.num_pieces_sold) AS pieces, sum({_REV}) AS revenue
  FROM product_orders o LEFT JOIN products p ON o.product_id = p.product_id GROUP BY o.seller_id)
SELECT s.seller_id, s.seller_name, CAST(coalesce(t.n, 0) AS BIGINT) AS orders,
       CAST(coalesce(t.pieces, 0) AS BIGINT) AS pieces_sold, CAST(coalesce(t.revenue, 0) AS BIGINT) AS revenue
FROM sellers s LEFT JOIN t ON s.seller_id = t.seller_id
"""

PRODUCT_REVENUE_TOP10_SQL = f"""
SELECT o.product_id, p.product_name, CAST(sum({_REV}) AS BIGINT) AS revenue,
       CAST(sum(o.num_pieces_sold) AS BIGINT) AS pieces_sold
FROM product_orders o JOIN products p ON o.product_id = p.product_id
WHERE o.num_pieces_sold IS NOT NULL AND p.price IS NOT NULL
GROUP BY o.product_id, p.product_name ORDER BY revenue DESC, o.product_id ASC LIMIT 10
"""

SALES_STATISTICS_SQL = f"""
WITH r AS (
  SELECT o.order_id, {_REV} AS revenue
  FROM product_orders o LEFT JOIN products p ON o.product_id = p.product_id),
s AS (SELECT seller_id, sum(num_pieces_sold) AS pieces FROM product_orders
      WHERE seller_id IS NOT NULL GROUP BY seller_id)
SELECT * FROM (VALUES
  ('products_count', (SELECT CAST(count(product_id) AS DOUBLE) FROM products)),
  ('sales_count', (SELECT CAST(count(order_id) AS DOUBLE) FROM product_orders)),
  ('sellers_count', (SELECT CAST(count(seller_id) AS DOUBLE) FROM sellers)),
  ('average_revenue', (SELECT avg(revenue) FROM r)),
  ('best_seller_id', (SELECT CAST(seller_id AS DOUBLE) FROM s WHERE pieces IS NOT NULL
                      ORDER BY pieces DESC, seller_id LIMIT 1)),
  ('worst_seller_id', (SELECT CAST(seller_id AS DOUBLE) FROM s WHERE pieces IS NOT NULL
                       ORDER BY pieces ASC, seller_id LIMIT 1)),
  ('best_order_id', (SELECT CAST(order_id AS DOUBLE) FROM r WHERE revenue IS NOT NULL
                     ORDER BY revenue DESC, order_id LIMIT 1))
) AS m(metric, value)
"""


def sales_metrics_typed_at(spark: SparkSession, root: str) -> DataFrame:
    return sales_metrics_row(*_tables(spark, root, "products", "product_orders", "sellers"))


SALES_METRICS_TYPED_SQL = f"""
WITH r AS (
  SELECT o.order_id, {_REV} AS revenue
  FROM product_orders o LEFT JOIN products p ON o.product_id = p.product_id),
s AS (SELECT seller_id, sum(num_pieces_sold) AS pieces FROM product_orders
      WHERE seller_id IS NOT NULL GROUP BY seller_id)
SELECT (SELECT count(product_id) FROM products) AS products_count,
       (SELECT count(order_id) FROM product_orders) AS sales_count,
       (SELECT count(seller_id) FROM sellers) AS sellers_count,
       (SELECT avg(revenue) FROM r) AS average_revenue,
       (SELECT seller_id FROM s WHERE pieces IS NOT NULL ORDER BY pieces DESC, seller_id LIMIT 1) AS best_seller_id,
       (SELECT seller_id FROM s WHERE pieces IS NOT NULL ORDER BY pieces ASC, seller_id LIMIT 1) AS worst_seller_id,
       (SELECT order_id FROM r WHERE revenue IS NOT NULL ORDER BY revenue DESC, order_id LIMIT 1) AS best_order_id
"""

SELLER_TARGET_ATTAINMENT_SQL = f"""
WITH d AS (
  SELECT seller_id, {_DATE.replace('o.date', 'date')} AS day, coalesce(sum(num_pieces_sold), 0) AS pieces
  FROM product_orders WHERE seller_id IS NOT NULL GROUP BY 1, 2),
j AS (SELECT d.seller_id, count(*) AS active_days, count(*) FILTER (WHERE d.pieces >= s.daily_target) AS target_days
      FROM d JOIN sellers s ON d.seller_id = s.seller_id WHERE d.day IS NOT NULL GROUP BY d.seller_id)
SELECT s.seller_id, s.seller_name, s.daily_target, CAST(coalesce(j.active_days, 0) AS BIGINT) AS active_days,
       CAST(coalesce(j.target_days, 0) AS BIGINT) AS target_days
FROM sellers s LEFT JOIN j ON s.seller_id = j.seller_id
"""

FULL_SALES_SQL = f"""
SELECT o.order_id, o.product_id, o.seller_id, CAST({_DATE} AS TIMESTAMP) AS date, o.num_pieces_sold,
       p.product_name, p.price, {_REV} AS revenue, s.seller_name
FROM product_orders o LEFT JOIN products p ON o.product_id = p.product_id LEFT JOIN sellers s ON o.seller_id = s.seller_id
"""

PRODUCT_REVENUE_CLASSES_SQL = """
WITH o AS (SELECT product_id, sum(num_pieces_sold) AS pieces FROM product_orders GROUP BY product_id),
r AS (SELECT p.product_id, CAST(coalesce(o.pieces * p.price, 0) AS BIGINT) AS revenue
      FROM products p LEFT JOIN o ON p.product_id = o.product_id),
b AS (SELECT *, CAST(coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING
                                                 AND 1 PRECEDING), 0) AS BIGINT) AS revenue_before,
             sum(revenue) OVER () AS total FROM r)
SELECT product_id, revenue, revenue_before,
       CASE WHEN 100 * revenue_before < 80 * total THEN 'A' WHEN 100 * revenue_before < 95 * total THEN 'B' ELSE 'C' END
         AS revenue_class
FROM b
"""
