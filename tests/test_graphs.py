"""Threads, influence and components against brute-force answers, on made-up
rows with cycles and missing parents and on the test tables."""

from __future__ import annotations


import numpy as np
import pytest
from pyspark.sql import functions as F

from inkpulse.operators import graph, similarity, threads
from inkpulse.schemas import AUTHOR
from inkpulse.sources.tables import read_tables


def test_thread_roots_with_cycles_and_missing_parents(spark):
    # Made-up reply chains: a deep chain, a reply to a missing comment and a loop.
    rows = [("c0", None), ("c1", "c0"), ("c2", "c1"), ("c3", "c2"), ("c4", "c3"), ("c5", "c4"),
            ("c6", "c5"), ("c7", "c6"), ("c8", "c7"), ("c9", "gone"), ("c10", "c9"),
            ("x1", "x2"), ("x2", "x1"), ("x3", "x1")]
    comments = spark.createDataFrame(
        [(c, "a1", p, ("u1",), "t", None, None) for c, p in rows],
        f"_id STRING, article_id STRING, parent_id STRING, author {AUTHOR.simpleString()}, "
        "content STRING, createdAt TIMESTAMP, flagged BOOLEAN",
    )
    got = {r.comment_id: (r.root_id, r.depth) for r in threads.comment_thread_roots(comments).collect()}
    for i in range(9):
        assert got[f"c{i}"] == ("c0", i)
    assert got["c9"] == ("c9", 0)
    assert got["c10"] == ("c9", 1)
    for c in ("x1", "x2", "x3"):
        assert got[c] == (None, None)


def _power_iteration(edges, damping=0.85, rounds=2000):
    nodes = sorted(set(edges.src) | set(edges.dst))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = edges.groupby("src").w.sum()
    src = np.array([idx[s] for s in edges.src])
    dst = np.array([idx[d] for d in edges.dst])
    share = (edges.w / edges.src.map(out)).to_numpy()
    dangling = np.ones(n, bool)
    dangling[[idx[s] for s in out.index]] = False
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        r = (1 - damping) / n + damping * (
            np.bincount(dst, weights=r[src] * share, minlength=n) + r[dangling].sum() / n)
    return dict(zip(nodes, r))


def test_influence_matches_power_iteration(spark, small_dir):
    t = read_tables(spark, small_dir)
    edges = graph.influence_edges(t.events, t.articles).toPandas()
    expected = _power_iteration(edges)
    got = {r.user_id: r.influence for r in graph.author_influence_rank(t.events, t.articles).collect()}
    assert got.keys() == expected.keys()
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for user, value in expected.items():
        assert got[user] == pytest.approx(value, rel=1e-6)


def test_components_on_made_up_graph(spark):
    pairs = [("b", "a"), ("c", "b"), ("d", "c"), ("e", "d"), ("z", "y"), ("m", "z"), ("q", "r")]
    edges = spark.createDataFrame(pairs, "u STRING, v STRING")
    got = {r.user_id: r.component for r in graph.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "m": "m", "y": "m",
                   "z": "m", "q": "q", "r": "q"}


def test_similar_articles_large_set_path_is_exact(spark, sf_dir):
    articles = read_tables(spark, sf_dir).articles
    by_subsets = similarity.similar_articles(articles, 5).collect()
    by_pairs = similarity.similar_articles(articles, 5, max_enumerated=1).collect()
    assert sorted(map(tuple, by_subsets)) == sorted(map(tuple, by_pairs))


def test_similar_articles_never_pairs_a_popular_tag(spark):
    # Made-up articles: half carry one tag; the index keeps n + 1 rows per subset.
    rows = [(f"p{i:03d}", ("u1",), ["common"] + ([f"t{i % 7}"] if i % 2 else [])) for i in range(60)]
    articles = spark.createDataFrame(rows, f"_id STRING, author {AUTHOR.simpleString()}, tags ARRAY<STRING>")
    got = similarity.similar_articles(articles, 5)
    per_post = got.groupBy("post_id").agg(F.max("rank").alias("k")).collect()
    assert all(r.k == 5 for r in per_post)
    assert len(per_post) == 60
