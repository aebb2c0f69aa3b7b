"""Learned jobs: held-out quality, determinism and shape of their outputs."""

from __future__ import annotations

import numpy as np
import pytest
from inkpulse.operators.evidence import best_tags


def test_best_tags_equal_a_plain_sum_for_any_cut(spark):
    rng = np.random.default_rng(3)
    # Made-up words and tags; "t8" and "t9" always tie.
    prior = {f"t{n}": -float(n % 9 or 8) for n in range(10)}
    lifts = {(f"w{w}", t): float(rng.integers(1, 9)) for w in range(40) for t in prior if t < "t8" and rng.random() < 0.5}
    lifts |= {(f"w{w}", t): 5.0 for w in range(0, 40, 3) for t in ("t8", "t9")}
    prior["t9"] = prior["t8"]
    texts = {n: [f"w{w}" for w in rng.choice(60, n % 12, replace=False)] for n in range(60)}
    weights = spark.createDataFrame([(w, t, x, prior[t]) for (w, t), x in lifts.items()], "word string, tag string, lift double, prior double")
    rows = spark.createDataFrame(list(texts.items()), "id int, words array<string>")
    expected = {}
    for n, words in texts.items():
        sums = {t: prior[t] + sum(lifts.get((w, t), 0) for w in words) for t in prior if any((w, t) in lifts for w in words)}
        expected[n] = sorted((-score, t) for t, score in sums.items())[:3]
    for cut in ({}, {"block_weights": 40, "group_words": 50}):
        got = {n: [] for n in texts}
        for r in best_tags(rows, weights, 3, **cut).collect():
            got[r.id].append((-r.score, r.tag))
        assert {n: sorted(found)[:3] for n, found in got.items()} == expected
    assert best_tags(rows, weights.limit(0), 3).count() == best_tags(rows.limit(0), weights, 3).count() == 0
