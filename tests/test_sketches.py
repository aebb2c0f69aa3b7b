"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from inkpulse.operators import sketches
from inkpulse.plans import analytics, views
from tests.conftest import duck_over


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_distinct_counts_within_error(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    con = duck_over(tables_dir)
    exact = con.execute(sketches.EXACT_ACTIVE_USER_COUNT_SQL).fetchone()[0]
    estimate = analytics.approx_active_user_count(spark, tables_dir).collect()[0].user_count
    assert abs(estimate - exact) <= (2 if exact < 100 else 0.03 * exact)
    exact_viewers = dict(con.execute(sketches.EXACT_DISTINCT_VIEWERS_POST_SQL).fetchall())
    estimated = {r.post_id: r.viewers for r in analytics.approx_distinct_viewers_post(spark, tables_dir).collect()}
    assert estimated.keys() == exact_viewers.keys()
    for post, n in exact_viewers.items():
        assert abs(estimated[post] - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_quantiles_are_members_at_allowed_positions(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    scores = sorted(r.score for r in views.post_scores(spark, tables_dir).collect() if r.score is not None)
    n = len(scores)
    for row in analytics.approx_score_quantiles(spark, tables_dir).collect():
        positions = [i + 1 for i, s in enumerate(scores) if s == row.score]
        assert positions, "estimate is not one of the scores"
        target = math.ceil(row.q * n)
        assert min(abs(p - target) for p in positions) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_heavy_hitters_bounds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    exact = dict(duck_over(tables_dir).execute(sketches.EXACT_POST_VIEWS_SQL).fetchall())
    total = sum(exact.values())
    got = {r.post_id: r.views for r in analytics.approx_heavy_hitter_posts(spark, tables_dir).collect()}
    for post, c in exact.items():
        if c > 0.01 * total:
            assert post in got
        if c < 0.009 * total:
            assert post not in got
    for post, v in got.items():
        assert abs(v - exact[post]) <= 0.001 * total


def test_heavy_hitters_survive_many_small_partitions(spark, sf_dir):
    from inkpulse.sources.tables import read_table
    events = read_table(spark, sf_dir, "events").repartition(37)
    exact = dict(duck_over(sf_dir).execute(sketches.EXACT_POST_VIEWS_SQL).fetchall())
    total = sum(exact.values())
    got = {r.post_id: r.views for r in sketches.approx_heavy_hitter_posts(events).collect()}
    assert {p for p, c in exact.items() if c > 0.01 * total} <= got.keys()
    for post, v in got.items():
        assert abs(v - exact[post]) <= 0.001 * total
