"""Streaming jobs consume the log in several batches, stop, resume from their
checkpoint and end with the batch answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from inkpulse.operators import quality, views
from inkpulse.sources.ingest import range_predicates
from inkpulse.sources.tables import read_table
from inkpulse.streaming import engagement
from inkpulse.streaming.engagement import StreamRun
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def landing(spark, odd_dir, tmp_path_factory):
    """The log split into six files in event_id order, as it would arrive."""
    events = read_table(spark, odd_dir, "events")
    lo, hi = events.agg(F.min("event_id"), F.max("event_id")).first()
    root = tmp_path_factory.mktemp("landing")
    for i, predicate in enumerate(range_predicates("event_id", lo, hi, 6)):
        events.filter(predicate).orderBy("event_id").coalesce(1).write.parquet(
            str(root / "all" / f"part{i}")
        )
    return events, root


def _arrive(landing, upto: int, into):
    """Copy files in event_id order, each stamped later than the one before,
    since the stream takes new files in order of modification time."""
    events, root = landing
    for i in range(upto):
        target = into / f"file{i}.parquet"
        if not target.exists():
            src = next(p for p in (root / "all" / f"part{i}").iterdir() if p.name.startswith("part-"))
            target.write_bytes(src.read_bytes())
            stamp = 1_700_000_000 + 60 * i
            os.utime(target, (stamp, stamp))


def _run(spark, start, landing, tmp_path, read):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    run = StreamRun(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    _arrive(landing, 3, inbox)
    engagement.run_to_end(start(engagement.event_stream(spark, str(inbox), 1), run))
    _arrive(landing, 6, inbox)
    engagement.run_to_end(start(engagement.event_stream(spark, str(inbox), 1), run))
    engagement.run_to_end(start(engagement.event_stream(spark, str(inbox), 1), run))
    return read(spark, run)


def test_post_counts_resume_without_double_counting(spark, landing, tmp_path):
    got = _run(spark, engagement.start_post_counts, landing, tmp_path, engagement.current_post_counts)
    assert_same_rows(got.collect(), views.event_counts_post(landing[0]).collect())


def test_post_scores_from_stream(spark, landing, tmp_path, odd_dir):
    articles = read_table(spark, odd_dir, "articles")
    got = _run(spark, engagement.start_post_counts, landing, tmp_path,
               lambda s, run: engagement.current_post_scores(s, run, articles, "2026-01-01"))
    expected = views.post_scores(landing[0], articles, "2026-01-01")
    assert_same_rows(got.collect(), expected.collect())


def test_dedup_emits_each_event_once(spark, landing, tmp_path):
    got = _run(spark, engagement.start_event_dedup, landing, tmp_path, engagement.read_sink)
    assert_same_rows(got.collect(), quality.event_dedup(landing[0]).collect())


def test_lake_sink_lands_every_row_once(spark, landing, tmp_path):
    got = _run(spark, engagement.start_events_to_lake, landing, tmp_path,
               lambda s, run: engagement.read_sink(s, run, engagement.EVENTS_WITH_DATE))
    events = landing[0]
    assert got.count() == events.count()
    assert_same_rows(got.drop("event_date").collect(), events.collect())
    assert got.filter(F.col("event_date") != F.to_date("created_at")).count() == 0
    assert any(name.startswith("event_date=") for name in os.listdir(tmp_path / "out"))


def test_hourly_counts_between_on_time_and_all_rows(spark, landing, tmp_path):
    closed = _run(spark, engagement.start_hourly_engagement, landing, tmp_path,
                  lambda spark, run: engagement.current_hourly_engagement(spark, run).collect())
    run = StreamRun(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    for _ in range(2):
        engagement.end_hourly_engagement(engagement.event_stream(spark, str(tmp_path / "inbox"), 1), run)
    got = engagement.current_hourly_engagement(spark, run)
    # Windows are written when they close, most of them before the end, and never again.
    assert closed and set(closed) < set(got.collect())
    assert got.select("post_id", "window_start").distinct().count() == got.count()
    events = landing[0].filter(F.col("post_id").isNotNull())
    earlier = Window.orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    marked = events.withColumn("newest_before", F.max("created_at").over(earlier)).withColumn(
        "on_time",
        F.col("newest_before").isNull()
        | (F.col("created_at") >= F.col("newest_before") - F.expr("INTERVAL 1 HOUR")),
    )
    kinds = ("view", "like", "share")
    bounds = marked.groupBy("post_id", F.date_trunc("hour", "created_at").alias("window_start")).agg(
        *[F.count_if(F.col("kind") == k).alias(f"all_{k}") for k in kinds],
        *[F.count_if((F.col("kind") == k) & F.col("on_time")).alias(f"on_{k}") for k in kinds],
    )
    for r in bounds.join(got, ["post_id", "window_start"], "full_outer").collect():
        on = (r.on_view or 0, r.on_like or 0, r.on_share or 0)
        every = (r.all_view or 0, r.all_like or 0, r.all_share or 0)
        counted = (r.views or 0, r.likes or 0, r.shares or 0)
        assert all(a <= c <= b for a, c, b in zip(on, counted, every)), r
        if any(on):
            assert r.views is not None, r


def test_dedup_loses_nothing_when_files_arrive_newest_first(spark, landing, tmp_path):
    events, root = landing
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for i in range(6):
        src = next(p for p in (root / "all" / f"part{i}").iterdir() if p.name.startswith("part-"))
        target = inbox / f"file{i}.parquet"
        target.write_bytes(src.read_bytes())
        os.utime(target, (1_700_000_000 - 60 * i,) * 2)
    run = StreamRun(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    engagement.run_to_end(engagement.start_event_dedup(engagement.event_stream(spark, str(inbox), 1), run))
    assert_same_rows(engagement.read_sink(spark, run).collect(), quality.event_dedup(events).collect())
