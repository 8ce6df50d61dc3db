"""Graph jobs on a hand-built graph, against SQL, and against a brute-force PageRank."""

from __future__ import annotations

import numpy as np

from quarry.plans import graph
from quarry.sources import read_table
from tests.oracle import assert_same


def test_components_on_small_graph(spark):
    rows = [("r1", "u1", "b2"), ("r2", "u1", "b1"), ("r3", "u2", "b3"), ("r4", "u2", "b3"),
            ("r5", "u3", "b4"), ("r6", "u3", "b3"), ("r7", None, "b9")]
    reviews = spark.createDataFrame(rows, "review_id string, user_id string, business_id string")
    got = {r.business_id: (r.component, r.businesses) for r in graph.business_components(spark, reviews).collect()}
    assert got == {"b1": ("b1", 2), "b2": ("b1", 2), "b3": ("b3", 2), "b4": ("b3", 2), "b9": ("b9", 1)}


def test_a_long_chain_is_one_component(spark):
    rows = [(f"u{i}", f"b{i + step:03}") for i in range(299) for step in (0, 1)]
    reviews = spark.createDataFrame(rows, "user_id string, business_id string")
    got = {tuple(r) for r in graph.business_components(spark, reviews).select("component", "businesses").collect()}
    assert got == {("b000", 300)}


def test_components_match_sql(spark, medium_root):
    assert_same(graph.review_graph_components_at(spark, medium_root), graph.REVIEW_GRAPH_COMPONENTS_SQL, medium_root)


def test_centrality_matches_power_iteration(spark, small_root):
    reviews = read_table(spark, small_root, "reviews")
    got = graph.business_centrality(spark, reviews).collect()
    edges = {(r.user_id, r.business_id) for r in reviews.collect() if r.user_id and r.business_id}
    businesses = sorted({b for _, b in edges})
    users = sorted({u for u, _ in edges})
    bi = {b: i for i, b in enumerate(businesses)}
    ui = {u: i for i, u in enumerate(users)}
    a = np.zeros((len(users), len(businesses)))
    for u, b in edges:
        a[ui[u], bi[b]] = 1.0
    b_to_u = (a / a.sum(axis=0, keepdims=True)).T
    u_to_b = a / a.sum(axis=1, keepdims=True)
    step = b_to_u @ u_to_b
    n = len(businesses)
    r = np.full(n, 1.0 / n)
    for _ in range(300):
        r = 0.15 / n + 0.85 * (r @ step)
    scores = {row.business_id: row.score for row in got}
    assert np.allclose([scores[b] for b in businesses], r, rtol=1e-5)
    assert abs(sum(scores.values()) - 1.0) < 1e-9
    ranked = sorted(got, key=lambda x: x["rank"])
    assert [x["rank"] for x in ranked] == list(range(1, n + 1))
    assert all(ranked[i].score >= ranked[i + 1].score for i in range(n - 1))


def test_centrality_settles_in_few_steps(spark, monkeypatch):
    rows = [(f"u{i}", f"b{i + step:02}") for i in range(30) for step in (0, 1)]
    reviews = spark.createDataFrame(rows, "user_id string, business_id string")
    hops, for_parts = [], graph._for_parts
    monkeypatch.setattr(graph, "_for_parts", lambda frame: hops.append(1) or for_parts(frame))
    scores = {r.business_id: r.score for r in graph.business_centrality(spark, reviews, tolerance=1e-3).collect()}
    # A plain walk takes some forty steps of two hops.
    assert len(hops) <= 2 * 18
    expected = np.full(31, 1 / 31)
    step = np.zeros((31, 31))
    for i in range(30):
        for a in (i, i + 1):
            step[a, i : i + 2] += 0.5 / (1 if a in (0, 30) else 2)
    for _ in range(300):
        expected = 0.15 / 31 + 0.85 * expected @ step
    assert np.allclose([scores[b] for b in sorted(scores)], expected, rtol=1e-3)


def test_only_busy_nodes_of_the_ranking_are_dealt_in_parts(spark, monkeypatch):
    rows = [(f"u{i % 7}", f"b{i % 5}") for i in range(20)] + [(f"u{i}", "b0") for i in range(7)]
    reviews = spark.createDataFrame(rows, "user_id string, business_id string")
    sizes, for_parts = [], graph._for_parts

    def counted(frame):
        sizes.append((frame.count(), for_parts(frame).count()))
        return for_parts(frame)

    monkeypatch.setattr(graph, "_for_parts", counted)
    whole = {r.business_id: (r.score, r.reviewers) for r in graph.business_centrality(spark, reviews, tolerance=0.1).collect()}
    assert sizes and all(before == after for before, after in sizes)
    sizes.clear()
    monkeypatch.setattr(graph, "PART_EDGES", 2)
    parted = {r.business_id: (r.score, r.reviewers) for r in graph.business_centrality(spark, reviews, tolerance=0.1).collect()}
    assert all(before < after for before, after in sizes)
    assert whole.keys() == parted.keys() and np.allclose([whole[b] for b in whole], [parted[b] for b in whole], rtol=1e-12)


def test_graph_jobs_on_reviews_without_reviewers(spark):
    rows = [("r1", None, "b1"), ("r2", None, "b2")]
    reviews = spark.createDataFrame(rows, "review_id string, user_id string, business_id string")
    got = {r.business_id: (r.component, r.businesses) for r in graph.business_components(spark, reviews).collect()}
    assert got == {"b1": ("b1", 1), "b2": ("b2", 1)}
    assert graph.business_centrality(spark, reviews).count() == 0
