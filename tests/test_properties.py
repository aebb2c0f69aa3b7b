"""Properties of the engagement views on generated rows (made up for the test):
totals agree between views, the author view equals the raw-join form, scores
never rise with age, and repartitioning changes no count."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkpulse.operators import views
from inkpulse.schemas import AUTHOR

KINDS = st.sampled_from(["view", "like", "share", "View", " like", "click", None])
POSTS = st.sampled_from(["p1", "p2", "p3", "p4", None])
USERS = st.sampled_from(["u1", "u2", "u3", None])
EVENT_ROWS = st.lists(st.tuples(POSTS, USERS, KINDS), min_size=0, max_size=40)
ARTICLE_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["p1", "p2", "p3", "p5"]),
        st.sampled_from(["u1", "u2", "u9", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=50)),
        st.integers(min_value=-10, max_value=500),
    ),
    min_size=0,
    max_size=6,
    unique_by=lambda r: r[0],
)
AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)
PROPERTY_SETTINGS = settings(max_examples=8, deadline=None,
                             suppress_health_check=[HealthCheck.function_scoped_fixture])


def _events(spark, rows):
    return spark.createDataFrame(rows, "post_id STRING, user_id STRING, kind STRING")


def _articles(spark, rows):
    data = [(a, (u,) if u is not None else None, f"t{a}", ["x"], c, AS_OF - timedelta(hours=h))
            for a, u, c, h in rows]
    return spark.createDataFrame(
        data,
        f"_id STRING, author {AUTHOR.simpleString()}, title STRING, tags ARRAY<STRING>, "
        "commentsCount BIGINT, createdAt TIMESTAMP",
    )


def _totals(df):
    row = df.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("views", "likes", "shares")]).first()
    return tuple(row)


@PROPERTY_SETTINGS
@given(rows=EVENT_ROWS)
def test_post_and_user_totals_agree(spark, rows):
    events = _events(spark, rows)
    exact = tuple(sum(1 for _, _, k in rows if k == kind) for kind in ("view", "like", "share"))
    assert _totals(views.event_counts_post(events)) == exact
    assert _totals(views.event_counts_user(events)) == exact
    assert views.event_counts_post(events).count() == len({p for p, _, _ in rows})


@PROPERTY_SETTINGS
@given(rows=EVENT_ROWS, articles=ARTICLE_ROWS)
def test_author_counts_equal_the_raw_join(spark, rows, articles):
    events, arts = _events(spark, rows), _articles(spark, articles)
    authors = {a: u for a, u, _, _ in articles}
    expected = {}
    for post, _, kind in rows:
        if post in authors:
            key = authors[post]
            counts = expected.setdefault(key, [0, 0, 0])
            if kind in ("view", "like", "share"):
                counts[("view", "like", "share").index(kind)] += 1
    got = {r.user_id: [r.views, r.likes, r.shares]
           for r in views.event_counts_author(events, arts).collect()}
    assert got == expected


@PROPERTY_SETTINGS
@given(rows=EVENT_ROWS, articles=ARTICLE_ROWS, later=st.integers(min_value=1, max_value=400))
def test_scores_never_rise_with_age(spark, rows, articles, later):
    events, arts = _events(spark, rows), _articles(spark, articles)
    now = {r.post_id: r.score for r in views.post_scores(events, arts, AS_OF).collect()}
    after = {r.post_id: r.score
             for r in views.post_scores(events, arts, AS_OF + timedelta(hours=later)).collect()}
    for post, score in now.items():
        if score is not None and after[post] is not None:
            assert after[post] <= score + 1e-12


@PROPERTY_SETTINGS
@given(rows=EVENT_ROWS, parts=st.integers(min_value=1, max_value=7))
def test_repartitioning_changes_no_count(spark, rows, parts):
    events = _events(spark, rows)
    once = sorted(map(tuple, views.event_counts_post(events).collect()), key=repr)
    spread = sorted(map(tuple, views.event_counts_post(events.repartition(parts)).collect()), key=repr)
    assert once == spread
