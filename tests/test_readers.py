"""What readers open next, with one reader behind half of all views."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np

from inkpulse.operators.readers import read_next_articles
from tests.compare import assert_same_rows


def plain_next(rows, known, n, gap):
    readers, by_user = {}, {}
    for event, post, user, kind, at in set(rows):
        if kind == "view" and user and post in known:
            by_user.setdefault(user, []).append((at, event, post))
    for user, views in by_user.items():
        views.sort()
        for (at, _, post), (then, _, following) in zip(views, views[1:]):
            if post != following and then - at <= gap:
                readers.setdefault((post, following), set()).add(user)
    out = []
    for post in {p for p, _ in readers}:
        ranked = sorted((-len(u), f) for (p, f), u in readers.items() if p == post)[:n]
        out += [(post, i, f, -count) for i, (count, f) in enumerate(ranked, 1)]
    return out


def test_steps_across_slices_of_time(spark):
    # Made-up views, dense enough that many steps cross an hour or last exactly the gap.
    rng, start = np.random.default_rng(1), datetime(2025, 7, 1)
    rows = [
        (i, f"p{rng.integers(8)}", "bot" if i % 2 else f"u{rng.integers(30)}", "view" if i % 9 else "View",
         start + timedelta(minutes=int(rng.integers(3000)) * 5))
        for i in range(3000)
    ]
    rows += rows[:200] + [(9000, "p1", None, "view", start), (9001, None, "u1", "view", start)]
    events = spark.createDataFrame(rows, "event_id bigint, post_id string, user_id string, kind string, created_at timestamp")
    known = [f"p{i}" for i in range(7)]
    articles = spark.createDataFrame([(p,) for p in known], "_id string")
    for gap in (timedelta(minutes=30), timedelta(minutes=90), timedelta(0)):
        got = read_next_articles(events, articles, n=3, gap=gap)
        assert_same_rows(got.collect(), plain_next(rows, known, 3, gap))
