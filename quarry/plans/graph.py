"""The reviewer-business graph: components, centrality and degree profiles.

Nodes are the reviewer ids and business ids of the reviews; each distinct
(reviewer, business) pair is an edge.  Businesses are linked through shared
reviewers, but the business-business graph is never built: a reviewer with
n businesses would add n * n pairs.  Every algorithm here walks the
bipartite edges instead, two hops per step (business -> reviewer ->
business), with one join and one aggregate per hop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.operators.lineage import materialize
from quarry.operators.ranking import distributed_rank
from quarry.sources import read_table

DAMPING = 0.85
# Largest relative error of any score.
TOLERANCE = 1e-6
# Most edges of one business or reviewer that are kept together, or nearly.
PART_EDGES = 50_000
# Most edges that one task of a ranking step reads, or nearly.
TASK_EDGES = 2_000_000


def review_edges(reviews: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) pairs, both non-null."""
    return (
        reviews.select("user_id", "business_id")
        .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .distinct()
    )


def _parts(degree: str) -> Column:
    """In how many parts the edges of a business or reviewer are dealt: one, unless it has very many."""
    return F.ceil(F.col(degree) / PART_EDGES).cast("int")


def _for_parts(frame: DataFrame) -> DataFrame:
    """One row for each part that ``degree`` edges are dealt in."""
    return frame.withColumn("part", F.explode(F.sequence(F.lit(0), _parts("degree") - 1))).drop("degree")


def partitioned_edges(spark: SparkSession, edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The businesses (business_id, business, reviewers) and two persisted copies of the edges (business, user, part).

    Every step of the ranking joins the edges once on each key.  The copies are
    dealt by that key, so a step shuffles one row per business or reviewer,
    never the edges.  A busy business is dealt in parts, which keeps it out of a
    single task.  Numbers stand for the ids, as they take less room in every step.
    """
    edges = materialize(spark, edges, "rank_edges")
    numbered = edges
    nodes = {}
    for key, degree in (("business", "reviewers"), ("user", "businesses")):
        found = edges.groupBy(f"{key}_id").agg(F.count(F.lit(1)).alias(degree))
        # Written once, so every later step sees the same numbers.
        nodes[key] = materialize(spark, found.withColumn(key, F.monotonically_increasing_id()), "rank_nodes")
        numbered = numbered.join(nodes[key], f"{key}_id").drop(f"{key}_id")
    numbered = materialize(spark, numbered, "rank_numbered_edges")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-numbered.count() // TASK_EDGES))
    copies = []
    for key, other, degree in (("business", "user", "reviewers"), ("user", "business", "businesses")):
        parted = numbered.select("business", "user", F.pmod(F.xxhash64(other), _parts(degree)).cast("int").alias("part"))
        copies.append(parted.repartition(tasks, key, "part").persist(StorageLevel.MEMORY_AND_DISK))
    return nodes["business"], copies[0], copies[1]


def business_components(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """Clusters of businesses connected through shared reviewers, named by their smallest business id.

    A business without reviewers is a cluster of its own.
    """
    # The first letters tell businesses from reviewers and put businesses first.
    edges = review_edges(reviews).select(
        F.concat(F.lit("b"), "business_id").alias("a"), F.concat(F.lit("u"), "user_id").alias("b")
    )
    found = connected_components(spark, edges).where(F.col("node").startswith("b"))
    found = found.select(F.substring("node", 2, 2**31 - 1).alias("business_id"), F.substring("component", 2, 2**31 - 1).alias("component"))
    nodes = reviews.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    labels = nodes.join(found, "business_id", "left").withColumn("component", F.coalesce("component", "business_id"))
    labels = materialize(spark, labels, "graph_labels")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("businesses"))
    return labels.join(sizes, "component").select("business_id", "component", "businesses")


def business_centrality(
    spark: SparkSession, reviews: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Rank businesses by PageRank on the graph of businesses linked through common reviewers.

    A walk step goes from a business to one of its reviewers and on to one of
    that reviewer's businesses, each chosen uniformly; with probability
    ``1 - damping`` it restarts at a uniformly chosen business.  Scores sum
    to 1, and each is within ``tolerance`` of itself from its limit, whatever
    the size of the graph.  Returns business_id, score, its number of reviewers
    and its rank (1 = most central, ties by business id).

    The limit solves a linear system.  The walk is as likely to cross a link one
    way as the other, so the system's eigenvalues are real and lie between
    ``1 - damping`` and 1.  Chebyshev's iteration uses that: it needs a quarter
    of the steps of the plain walk.
    """
    businesses, walk, back_walk = partitioned_edges(spark, review_edges(reviews))
    try:
        n = F.lit(max(businesses.count(), 1)).cast("double")
        following = businesses.select("business", "reviewers", (F.lit(1.0) / n).alias("score"), F.lit(0.0).alias("heading"))
        middle, reach = 1 - damping / 2, damping / 2
        length, turn = 1 / middle, 0.0
        error = 1.0
        while error > tolerance:
            scores = following
            sent = scores.select("business", F.col("reviewers").alias("degree"), (F.col("score") / F.col("reviewers")).alias("sent"))
            at_users = walk.join(_for_parts(sent), ["business", "part"]).groupBy("user")
            # A reviewer passes on an equal part of the sum to each business, which is the mean over them.
            at_users = at_users.agg(F.avg("sent").alias("sent"), F.count(F.lit(1)).alias("degree"))
            walked = back_walk.join(_for_parts(at_users), ["user", "part"])
            walked = walked.groupBy("business").agg(F.sum("sent").alias("walked"))
            missing = (1 - damping) / n + damping * F.col("walked") - F.col("score")
            following = scores.join(walked, "business").select(
                "business",
                "reviewers",
                (F.col("score") + length * (missing + turn * F.col("heading"))).alias("score"),
                (missing + turn * F.col("heading")).alias("heading"),
                (F.abs(missing) / F.col("reviewers")).alias("missing"),
                (F.col("reviewers") / F.abs("score")).alias("weight"),
            )
            following = materialize(spark, following, "rank_scores")
            # A walk leaves amounts in proportion to the reviewers as they are, so this bounds the error of every score.
            error = following.select(F.coalesce(F.max("missing") * F.max("weight") / (1 - damping), F.lit(0.0))).first()[0]
            turn = (reach * length) ** 2 / (4 if turn else 2)
            length = 1 / (middle - turn / length)
    finally:
        walk.unpersist()
        back_walk.unpersist()
    ranked = scores.select("business", "score", "reviewers").join(businesses.select("business", "business_id"), "business")
    ranked = ranked.select("business_id", "score", "reviewers")
    return distributed_rank(spark, ranked, [F.desc("score"), F.asc("business_id")])


def bipartite_degrees(reviews: DataFrame) -> DataFrame:
    """How many businesses have each number of distinct reviewers, and users each number of businesses."""
    edges = review_edges(reviews)
    business = edges.groupBy("business_id").agg(F.count(F.lit(1)).alias("degree"))
    user = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))
    return _degree_profile(business, "business").unionByName(_degree_profile(user, "user"))


def _degree_profile(degrees: DataFrame, side: str) -> DataFrame:
    counts = degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("nodes"))
    return counts.select(F.lit(side).alias("side"), "degree", "nodes")


# ---------------------------------------------------------------------------
# Bindings to the Parquet tables under a dataset root.


def review_graph_components_at(spark: SparkSession, root: str) -> DataFrame:
    return business_components(spark, read_table(spark, root, "reviews"))


def business_rank_by_shared_reviewers_at(spark: SparkSession, root: str) -> DataFrame:
    return business_centrality(spark, read_table(spark, root, "reviews"))


def reviewer_business_bipartite_degrees_at(spark: SparkSession, root: str) -> DataFrame:
    return bipartite_degrees(read_table(spark, root, "reviews"))


def business_scores_at(spark: SparkSession, root: str) -> DataFrame:
    """The scores alone, settled further than the ranking needs: nine digits of each are right."""
    ranked = business_centrality(spark, read_table(spark, root, "reviews"), tolerance=TOLERANCE / 1000)
    return ranked.select("business_id", "score")


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB).

REVIEWER_BUSINESS_BIPARTITE_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
b AS (SELECT business_id, count(*) AS degree FROM e GROUP BY business_id),
u AS (SELECT user_id, count(*) AS degree FROM e GROUP BY user_id)
SELECT 'business' AS side, degree, count(*) AS nodes FROM b GROUP BY degree
UNION ALL SELECT 'user', degree, count(*) FROM u GROUP BY degree
"""

REVIEW_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
bb AS (SELECT DISTINCT a.business_id AS src, b.business_id AS dst FROM e a JOIN e b ON a.user_id = b.user_id),
reach(src, dst) AS (
  SELECT src, dst FROM bb
  UNION SELECT r.src, bb.dst FROM reach r JOIN bb ON r.dst = bb.src),
nodes AS (SELECT DISTINCT business_id FROM reviews WHERE business_id IS NOT NULL),
comp AS (
  SELECT n.business_id, coalesce(min(r.dst), n.business_id) AS component
  FROM nodes n LEFT JOIN reach r ON n.business_id = r.src GROUP BY n.business_id)
SELECT business_id, component, count(*) OVER (PARTITION BY component) AS businesses FROM comp
"""
