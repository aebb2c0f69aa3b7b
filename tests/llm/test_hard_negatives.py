"""Hard negatives against all inner products computed in numpy, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from inkpulse.llm.hard_negatives import hard_negatives
from inkpulse.llm.split_tree import SplitTree, distances

SCHEMA = "vec_id bigint, embedding array<double>, label int, id int, leaf string, vector int"


def plain_negatives(rows, anchors):
    known = {}
    for i, v, label, *_ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v):
            v = tuple(np.floor(256 * np.array(v, float))) if v else ()
            known[i] = min(known.get(i, (str(label), v)), (str(label), v))
    width = max((len(v) for _, v in known.values()), default=0)
    ids = np.array(sorted(known))
    labels = np.array([known[i][0] for i in ids])
    vectors = np.array([list(known[i][1]) + [0] * (width - len(known[i][1])) for i in ids])
    out = []
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = vectors @ vectors[a]
        same = np.flatnonzero((labels == labels[a]) & (ids != ids[a]))
        for p in same[np.lexsort((ids[same], -scores[same]))[:5]]:
            fits = np.flatnonzero((labels != labels[a]) & (30 * scores[p] <= 100 * scores) & (100 * scores <= 90 * scores[p]))
            fits = fits[np.lexsort((ids[fits], -scores[fits]))[:10]]
            out += [(ids[a], ids[p], n + 1, ids[x], scores[p], scores[x]) for n, x in enumerate(fits)]
    return sorted(tuple(map(int, row)) for row in out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 8))
    found = [(i, (centres[i % 6] + rng.standard_normal(8) * (i % 4) / 4).round(1).tolist(), i % 5) for i in range(3000)]
    found += [(5000 + i, found[7][1], i % 2) for i in range(400)]
    found += [(6000, None, 1), (6001, found[0][1], None), (6002, [None] * 8, 1), (6003, [float("nan")] * 8, 1),
              (6004, [float("inf")] * 8, 1), (6005, [0.0] * 8, 1), (6006, [0.5, 0.5], 1), (6007, [], 1), (None, found[0][1], 1),
              found[10], (10, found[11][1], 3)]
    return [(*row, 0, "x", 1) for row in found]


def test_equal_to_all_inner_products(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for sample_rows in (300, 10_000):
        got = hard_negatives(vectors, vectors.filter("vec_id % 50 = 0"), sample_rows=sample_rows)
        expected = plain_negatives(rows, np.arange(0, 10_000, 50))
        assert sorted(map(tuple, got.collect())) == expected and expected


def test_vectors_are_never_broadcast(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    plan = hard_negatives(vectors, vectors.filter("vec_id % 50 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_few_or_no_rows(spark, rows):
    for some in ([], rows[:1], rows[3400:3408], rows[:6]):
        vectors = spark.createDataFrame(some, SCHEMA)
        assert sorted(map(tuple, hard_negatives(vectors, vectors).collect())) == plain_negatives(some, np.arange(10_000))


def test_tree_leaves_out_only_leaves_without_a_match():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 4)) * 5
    vectors = centres[rng.integers(0, 30, 4000)] + rng.standard_normal((4000, 4)) * 0.3
    tree = SplitTree(vectors[:1000], leaf_rows=30)
    leaf = tree.leaf_of(vectors)
    for found in tree.ranges(vectors):
        tree.take_in(*found)
    queries, inner, outer = vectors[:50], np.full(50, 2.0), np.full(50, 2.5)
    reached = {(q, n) for n, at in tree.reached(queries, inner, outer) for q in at}
    gap = distances(queries, vectors)
    needed = {(q, leaf[i]) for q, i in zip(*np.nonzero((gap >= 2.0) & (gap <= 2.5)))}
    assert needed <= reached
    assert len(reached) < 0.5 * 50 * tree.leaves
