"""Orders looked at together: typical order values, totals at several levels, products sold on one day."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_date_text, product_long
from quarry.operators.selection import group_medians
from quarry.sources import read_table

#: Baskets, out of a thousand, that must hold a set of products for it to be listed.
SUPPORT = 1


def product_median_revenue(spark: SparkSession, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, the orders with a known revenue and the exact median of that revenue."""
    prices = products.where(F.col("price").isNotNull()).select("product_id", "price")
    revenue = orders.join(prices, "product_id").select("product_id", product_long("num_pieces_sold", "price").alias("revenue"))
    return group_medians(spark, revenue, "product_id", "revenue").select(
        "product_id", F.col("count").alias("orders"), F.col("median").alias("median_revenue")
    )


def month_seller_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, pieces and revenue per month and seller, per month, per seller and over all, from one scan.

    Orders are first summed up per month, seller and product, so neither the
    price lookup nor the four levels see single orders.  There is always one row
    for all orders, even if there are none.
    """
    month = F.trunc(parse_date_text("date"), "month").alias("month")
    summed = orders.groupBy(month, "seller_id", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("num_pieces_sold").cast("long")).alias("pieces_sold")
    )
    priced = summed.join(products.select("product_id", "price"), "product_id", "left").select(
        "month", "seller_id", "orders", "pieces_sold", product_long("pieces_sold", "price").alias("revenue")
    )
    nothing = orders.sparkSession.range(1).select(F.lit(0).cast("long").alias("orders"))
    levels = priced.unionByName(nothing, allowMissingColumns=True).groupingSets(
        [("month", "seller_id"), ("month",), ("seller_id",), ()], "month", "seller_id"
    )
    totals = levels.agg(
        F.grouping_id("month", "seller_id").alias("left_out"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("orders", "pieces_sold", "revenue")),
    )
    names = F.array(*map(F.lit, ("month_seller", "month", "seller", "all")))
    return totals.where("orders > 0 OR left_out = 3").select(
        names[F.col("left_out").cast("int")].alias("level"), "month", "seller_id", "orders", "pieces_sold", "revenue"
    )


def products_sold_together(orders: DataFrame, support: int = SUPPORT) -> DataFrame:
    """Sets of two or more products that one seller often sells on one day, of any size.

    A set is listed if at least two baskets and ``support`` in a thousand hold it whole.
    """
    baskets = orders.groupBy("seller_id", "date").agg(F.collect_set("product_id").alias("items")).select("items")
    count = baskets.count()
    if count == 0:
        return orders.sparkSession.createDataFrame([], "products string, size int, baskets bigint")
    least = max(2, -(-count * support // 1000))
    # Half a basket less, so that rounding can't raise the bound.
    model = FPGrowth(minSupport=min(1.0, (least - 0.5) / count)).fit(baskets)
    sets = model.freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= least))
    ids = F.array_join(F.transform(F.array_sort("items"), lambda item: item.cast("string")), ", ")
    return sets.select(ids.alias("products"), F.size("items").alias("size"), F.col("freq").alias("baskets"))


def product_median_revenue_at(spark: SparkSession, root: str) -> DataFrame:
    return product_median_revenue(spark, read_table(spark, root, "product_orders"), read_table(spark, root, "products"))


def month_seller_totals_at(spark: SparkSession, root: str) -> DataFrame:
    return month_seller_totals(read_table(spark, root, "product_orders"), read_table(spark, root, "products"))


def products_sold_together_at(spark: SparkSession, root: str) -> DataFrame:
    return products_sold_together(read_table(spark, root, "product_orders"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB).

PRODUCT_MEDIAN_REVENUE_SQL = """
SELECT product_id, count(*) AS orders, median(CAST(num_pieces_sold AS BIGINT) * price) AS median_revenue
FROM product_orders JOIN products USING (product_id)
WHERE num_pieces_sold IS NOT NULL AND price IS NOT NULL GROUP BY product_id
"""

MONTH_SELLER_TOTALS_SQL = """
WITH o AS (SELECT CAST(date_trunc('month', try_strptime(date, '%Y-%m-%d')) AS DATE) AS month, seller_id, num_pieces_sold,
                  CAST(num_pieces_sold AS BIGINT) * price AS revenue
           FROM product_orders LEFT JOIN products USING (product_id))
SELECT ['month_seller', 'month', 'seller', 'all'][1 + grouping(month, seller_id)] AS level, month, seller_id,
       count(*) AS orders, CAST(coalesce(sum(num_pieces_sold), 0) AS BIGINT) AS pieces_sold,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
FROM o GROUP BY GROUPING SETS ((month, seller_id), (month), (seller_id), ())
"""

PRODUCTS_SOLD_TOGETHER_SQL = """
WITH RECURSIVE b AS MATERIALIZED (
  SELECT DISTINCT seller_id || ' ' || date AS basket, product_id AS item FROM product_orders),
n AS (SELECT greatest(2, ceil(count(DISTINCT basket) / 1000)) AS least FROM b),
f AS MATERIALIZED (SELECT * FROM b WHERE item IN (SELECT item FROM b GROUP BY item HAVING count(*) >= (SELECT least FROM n))),
s(items, last, held) AS (
  SELECT [item], item, list(basket) FROM f GROUP BY item
  UNION ALL
  SELECT list_append(items, item), item, list(basket)
  FROM (SELECT items, last, unnest(held) AS basket FROM s) JOIN f USING (basket) WHERE item > last
  GROUP BY items, item HAVING count(*) >= (SELECT least FROM n))
SELECT array_to_string(items, ', ') AS products, CAST(len(items) AS INTEGER) AS size, len(held) AS baskets
FROM s WHERE len(items) > 1
"""
