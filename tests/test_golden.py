"""Views and reports on a small hand-built platform, checked row by row and in
order. The ages are chosen so that each decay is a whole number (2 h gives
8, 7 h gives 27). All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from inkpulse.operators import reports, views
from inkpulse.schemas import AUTHOR

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def platform(spark):
    users = spark.createDataFrame(
        [("u1", "ana@example.com", "ana"), ("u2", "beto@example.com", "beto"),
         ("u3", "cami@example.com", "cami")],
        "id STRING, email STRING, username STRING",
    )
    comments = spark.createDataFrame(
        [("c1", ("u2",)), ("c2", ("u2",)), ("c3", ("u3",))],
        f"_id STRING, author {AUTHOR.simpleString()}",
    )
    hour = 3600
    sessions = spark.createDataFrame(
        [("u1", 1 * hour), ("u1", 2 * hour), ("u1", 3 * hour), ("u2", 0), ("u2", -hour),
         ("u3", None), ("u9", hour), (None, hour)],
        "user_id STRING, offset INT",
    ).select(
        "user_id",
        F.when(F.col("offset").isNotNull(),
               F.lit(AS_OF) + F.make_interval(secs=F.col("offset"))).alias("expires_at"),
    )
    articles = spark.createDataFrame(
        [
            ("a1", ("u1",), "A", ["x", "y"], 2, ts("2024-01-30 21:01:00")),
            ("a2", ("u1",), "B", ["y", "y"], 18, ts("2024-01-30 17:00:00")),
            ("a3", ("u2",), "C", ["z"], None, ts("2024-01-30 10:00:00")),
            ("a4", ("u9",), "D", [], 4, ts("2024-01-30 22:00:00")),
            ("a5", ("u9",), "E", None, 2, ts("2024-01-31 02:00:00")),
            ("a6", ("u1",), "F", ["w"], 8, ts("2024-01-30 22:00:00")),
            ("a7", ("u9",), "G", None, 1, ts("2024-01-31 05:00:00")),
        ],
        f"_id STRING, author {AUTHOR.simpleString()}, title STRING, tags ARRAY<STRING>, "
        "commentsCount BIGINT, createdAt TIMESTAMP",
    )
    events = spark.createDataFrame(
        [("a1", "u2", "view"), ("a1", "u2", "view"), ("a1", "u1", "like"), ("a1", "u3", "share"),
         ("a3", "u1", "view"), ("a4", None, "like"), ("a6", "u2", "VIEW"), ("a6", "u2", None),
         ("a9", "u1", "view")],
        "post_id STRING, user_id STRING, kind STRING",
    )
    return {"users": users, "comments": comments, "sessions": sessions,
            "articles": articles, "events": events}


def rows(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return out if order else sorted(out, key=repr)


def test_event_counts(platform):
    e, a = platform["events"], platform["articles"]
    assert rows(views.event_counts_post(e)) == sorted(
        [("a1", 2, 1, 1), ("a3", 1, 0, 0), ("a4", 0, 1, 0), ("a6", 0, 0, 0), ("a9", 1, 0, 0)], key=repr)
    assert rows(views.event_counts_author(e, a)) == sorted(
        [("u1", 2, 1, 1), ("u2", 1, 0, 0), ("u9", 0, 1, 0)], key=repr)
    assert rows(views.event_counts_user(e)) == sorted(
        [("u1", 2, 1, 0), ("u2", 2, 0, 0), ("u3", 0, 0, 1), (None, 0, 1, 0)], key=repr)


def test_comment_counts(platform):
    assert rows(views.comment_counts_received(platform["articles"])) == sorted(
        [("u1", 28), ("u2", None), ("u9", 7)], key=repr)
    assert rows(views.comment_counts_made(platform["comments"])) == sorted(
        [("u2", 2), ("u3", 1)], key=repr)


def test_counts_tag(platform):
    assert rows(views.counts_tag(platform["events"], platform["articles"])) == sorted(
        [("w", 0, 0, 0, 8), ("x", 2, 1, 1, 2), ("y", 2, 1, 1, 2), ("z", 1, 0, 0, None)], key=repr)


def test_post_scores(platform):
    scores = views.post_scores(platform["events"], platform["articles"], AS_OF)
    got = {r.post_id: (r.hours_since_publication, r.score) for r in scores.collect()}
    expected = {"a1": (2, 0.775), "a2": (7, 1.0), "a3": (14, None), "a4": (2, 0.875),
                "a5": (-2, None), "a6": (2, 1.5), "a7": (-5, None)}
    assert got.keys() == expected.keys()
    for post, (hours, score) in expected.items():
        assert got[post][0] == hours
        if score is None:
            assert got[post][1] is None
        else:
            assert got[post][1] == pytest.approx(score, rel=1e-9)


def test_ranked_reports(platform):
    scores = views.post_scores(platform["events"], platform["articles"], AS_OF)
    assert rows(reports.top_tags(scores), order=True) == [(1, "y"), (2, "w"), (3, "x"), (4, "z")]
    assert rows(reports.top_tags_avg(scores), order=True) == [(1, "w"), (2, "y"), (3, "x"), (4, "z")]
    top = rows(reports.top_articles(scores, platform["users"]).orderBy("rank"), order=True)
    assert top == [
        (1, "a6", "u1", "ana", "F"), (2, "a2", "u1", "ana", "B"), (3, "a4", "u9", None, "D"),
        (4, "a1", "u1", "ana", "A"), (5, "a3", "u2", "beto", "C"), (6, "a5", "u9", None, "E"),
        (7, "a7", "u9", None, "G"),
    ]


def test_sessions(platform):
    active = reports.active_users(platform["users"], platform["sessions"], AS_OF)
    assert sorted((r.user_id, r.expiration_time) for r in active.collect()) == [
        ("u1", datetime(2024, 1, 31, 1)), ("u1", datetime(2024, 1, 31, 2)),
        ("u1", datetime(2024, 1, 31, 3)),
    ]
    assert rows(reports.active_user_count(platform["sessions"], AS_OF)) == [(2,)]
    empty = platform["sessions"].limit(0)
    assert rows(reports.active_user_count(empty, AS_OF)) == [(0,)]


def test_top_users(platform):
    top = reports.top_users(platform["users"], platform["events"], platform["articles"])
    assert rows(top.orderBy("rank"), order=True) == [
        (1, "u1", "ana@example.com", "ana", 2, 1, 1, 28),
        (2, "u2", "beto@example.com", "beto", 1, 0, 0, 0),
        (3, "u3", "cami@example.com", "cami", 0, 0, 0, 0),
    ]


def test_conform_strict_rejects_missing_username(spark, platform):
    from inkpulse.schemas import TOP_USER_REPORT
    text = spark.createDataFrame(
        [("1", "u1", "a@example.com", None, "3", None, "1", "")],
        "rank STRING, user_id STRING, email STRING, username STRING, views_received STRING, "
        "likes_received STRING, shares_received STRING, comments_received STRING",
    )
    lenient = reports.conform(text, TOP_USER_REPORT).collect()[0]
    assert (lenient.views_received, lenient.likes_received, lenient.comments_received) == (3, 0, 0)
    assert lenient.username is None
    strict = reports.conform(text, TOP_USER_REPORT, strict=True, required=("username",))
    with pytest.raises(Exception, match="username"):
        strict.collect()


def test_strict_top_articles_fails_on_unknown_author(spark, platform, scratch_dir):
    from inkpulse.plans import reports as report_jobs

    folder = f"{scratch_dir}/tables"
    tables = {
        "blog_accounts": platform["users"],
        "blog_sessions": platform["sessions"],
        "blog_articles": platform["articles"],
        "blog_comments": platform["comments"],
        "engagement_events": platform["events"],
        "blog_devices": spark.createDataFrame([(1, "ios")], "id BIGINT, platform STRING"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    lenient = report_jobs.top_articles(spark, folder, AS_OF, results=scratch_dir).collect()
    assert [r.article_id for r in sorted(lenient, key=lambda r: r.rank)][:3] == ["a6", "a2", "a4"]
    assert any(r.username is None for r in lenient)
    with pytest.raises(Exception, match="username"):
        report_jobs.top_articles(spark, folder, AS_OF, results=scratch_dir, strict=True)
