"""Businesses that share reviewers: for each one, the others whose reviewers overlap most with its own.

Reviewers with few businesses name all their pairs of businesses.  A busy
reviewer with n businesses would name n * n, so theirs are only looked at where
they can matter:

* Businesses with one busy reviewer in common and no other are alike by
  1 / (reviewers of either - 1), so only the smallest businesses of that
  reviewer can be among the best.
* Businesses with several busy reviewers in common are compared where the best
  matches found so far leave room for them, and never through the busiest
  reviewer of either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.lineage import materialize
from quarry.plans.graph import review_edges
from quarry.sources import read_table

RELATED = 10
#: A reviewer with more businesses than this is busy.
BUSY = 100


def _likeness(shared: Column, one: Column, other: Column) -> Column:
    return shared / (one + other - shared)


def _listed_pairs(edges: DataFrame) -> DataFrame:
    """(a, b, shared) with a < b, once for every reviewer of both; for reviewers with few businesses."""
    lists = edges.groupBy("user_id").agg(F.sort_array(F.collect_list("business_id")).alias("all"))
    firsts = lists.select("all", F.posexplode("all").alias("at", "a"))
    rest = F.slice("all", F.col("at") + 2, F.size("all"))
    return firsts.select("a", F.explode(rest).alias("b"), F.lit(1).cast("long").alias("shared"))


def _ordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _pairs_through_busy(pairs: DataFrame, busy: DataFrame, sizes: DataFrame) -> DataFrame:
    """(a, b, shared): one row for every busy reviewer that both businesses of a pair have.

    The reviewers of the business that has fewer are looked up among those of the other.
    """
    busy_reviewers = sizes.where("busy > 0").select("business_id", "busy")
    for side in ("a", "b"):
        renamed = busy_reviewers.select(F.col("business_id").alias(side), F.col("busy").alias(f"busy_{side}"))
        pairs = pairs.join(renamed, side)
    a_first = F.col("busy_a") <= F.col("busy_b")
    asked = pairs.select(
        "a", "b", F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("business_id"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("other"),
    )
    edges = busy.select("business_id", "user_id")
    held = asked.join(edges, "business_id").select("a", "b", F.col("other").alias("business_id"), "user_id")
    found = held.join(edges, ["business_id", "user_id"])
    return found.select("a", "b", F.lit(1).cast("long").alias("shared"))


def _both_ways(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """(business_id, related_id, shared_reviewers, similarity) for both businesses of every pair."""
    sizes = sizes.select("business_id", "reviewers")
    for side in ("a", "b"):
        pairs = pairs.join(sizes.withColumnsRenamed({"business_id": side, "reviewers": f"size_{side}"}), side)
    alike = _likeness(F.col("shared"), F.col("size_a"), F.col("size_b"))
    ways = F.array(*(F.struct(F.col(x).alias("business_id"), F.col(y).alias("related_id")) for x, y in ("ab", "ba")))
    return pairs.select(F.explode(ways).alias("way"), F.col("shared").alias("shared_reviewers"), alike.alias("similarity")).select(
        "way.*", "shared_reviewers", "similarity"
    )


def _best(related: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("business_id").orderBy(F.desc("similarity"), "related_id"))
    return related.withColumn("position", place).where(F.col("position") <= k)


def related_businesses(spark: SparkSession, reviews: DataFrame, k: int = RELATED, busy: int = BUSY) -> DataFrame:
    """For each business the ``k`` others with the largest share of common reviewers, ties by id.

    The similarity of two businesses is the number of reviewers both have,
    divided by the number that at least one has.  A business has fewer rows if
    fewer others share a reviewer with it.  ``busy`` changes the work, not the result.
    """
    edges = materialize(spark, review_edges(reviews), "related/edges")
    places = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("places"))
    edges = materialize(spark, edges.join(materialize(spark, places, "related/places"), "user_id"), "related/edges")
    sizes = edges.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviewers"),
        F.count_if(F.col("places") > busy).alias("busy"),
        F.max_by("user_id", F.when(F.col("places") > busy, F.struct("places", "user_id"))).alias("busiest"),
    )
    sizes = materialize(spark, sizes, "related/sizes")
    often = edges.where(F.col("places") > busy).join(sizes, "business_id")
    often = materialize(spark, often.select("user_id", "business_id", "reviewers", "busy", "busiest"), "related/busy")

    small = Window.partitionBy("user_id").orderBy("reviewers", "business_id")
    smallest = often.withColumn("place", F.row_number().over(small)).where(F.col("place") <= k + 1)
    beside = often.select("user_id", F.col("business_id").alias("other")).join(smallest, "user_id")
    beside = beside.where("business_id <> other").select(*_ordered("business_id", "other")).distinct()
    listed = _listed_pairs(edges.where(F.col("places") <= busy)).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    known = listed.unionByName(beside.withColumn("shared", F.lit(0).cast("long")))
    known = materialize(spark, known.groupBy("a", "b").agg(F.sum("shared").alias("shared")), "related/known")

    def counted(pairs: DataFrame) -> DataFrame:
        both = pairs.unionByName(_pairs_through_busy(pairs.select("a", "b"), often, sizes))
        return materialize(spark, both.groupBy("a", "b").agg(F.sum("shared").alias("shared")), "related/pairs")

    found = _best(_both_ways(counted(known), sizes), k)
    found = materialize(spark, found, "related/found")

    # What a business could still gain: others that share two or more busy reviewers and nobody else with it.
    worst = found.where(F.col("position") == k).select("business_id", F.col("similarity").alias("floor"))
    open_to_more = sizes.where("busy > 1").join(worst, "business_id", "left").na.fill(0.0, ["floor"])
    open_to_more = open_to_more.where(F.col("busy") / F.col("reviewers") >= F.col("floor"))
    open_to_more = materialize(spark, open_to_more.select("business_id", "floor"), "related/open")
    through = often.where("user_id <> busiest").drop("busiest")
    ask = through.join(open_to_more, "business_id")
    give = through.withColumnsRenamed({"business_id": "other", "reviewers": "other_reviewers", "busy": "other_busy"})
    most = _likeness(F.least("busy", "other_busy"), F.col("reviewers"), F.col("other_reviewers"))
    more = ask.join(give, "user_id").where((F.col("business_id") != F.col("other")) & (most >= F.col("floor")))
    more = more.select(*_ordered("business_id", "other")).distinct().join(known, ["a", "b"], "left_anti")
    more = _both_ways(counted(more.withColumn("shared", F.lit(0).cast("long"))), sizes)
    best = _best(found.drop("position").unionByName(more), k)
    return best.select("business_id", "related_id", "position", "shared_reviewers", "similarity")


def related_businesses_at(spark: SparkSession, root: str) -> DataFrame:
    return related_businesses(spark, read_table(spark, root, "reviews"))


# ---------------------------------------------------------------------------
# The same result in SQL (DuckDB), from all pairs.

RELATED_BUSINESSES_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
n AS (SELECT business_id, count(*) AS reviewers FROM e GROUP BY business_id),
p AS (SELECT a.business_id, b.business_id AS related_id, count(*) AS shared_reviewers
      FROM e a JOIN e b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY 1, 2),
s AS (SELECT p.*, shared_reviewers / (n.reviewers + m.reviewers - shared_reviewers) AS similarity
      FROM p JOIN n ON n.business_id = p.business_id JOIN n m ON m.business_id = p.related_id)
SELECT business_id, related_id,
       CAST(row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, related_id) AS INTEGER) AS position,
       shared_reviewers, similarity
FROM s QUALIFY position <= {RELATED}
"""
