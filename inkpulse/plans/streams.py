"""Jobs that run the streaming engagement pipelines over a warehouse folder's
engagement log until it is consumed, and return their current results.

Each call starts from a fresh output and checkpoint folder under the shared
root unless a run is given; passing the same run again resumes it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from inkpulse.schemas import DEFAULT_AS_OF
from inkpulse.session import run_id, shared_root, use_utc
from inkpulse.sources.tables import TABLE_NAMES, read_table
from inkpulse.streaming import engagement
from inkpulse.streaming.engagement import StreamRun


def log_source(tables_dir: str) -> str:
    """A glob that matches the warehouse folder's engagement log file(s)."""
    return f"{tables_dir.rstrip('/')}/{{{TABLE_NAMES['events']}.parquet}}"


def new_run(spark: SparkSession, name: str) -> StreamRun:
    base = f"{shared_root(spark)}/streams/{name}/{run_id()}"
    return StreamRun(output=f"{base}/output", checkpoint=f"{base}/checkpoint")


def _events(spark: SparkSession, tables_dir: str):
    return engagement.event_stream(use_utc(spark), log_source(tables_dir))


def stream_event_counts_post(spark: SparkSession, tables_dir: str,
                             run: StreamRun | None = None) -> DataFrame:
    run = run or new_run(spark, "post-counts")
    engagement.run_to_end(engagement.start_post_counts(_events(spark, tables_dir), run))
    return engagement.current_post_counts(spark, run)


def stream_post_scores(spark: SparkSession, tables_dir: str,
                       as_of: datetime | str = DEFAULT_AS_OF,
                       run: StreamRun | None = None) -> DataFrame:
    run = run or new_run(spark, "post-scores")
    engagement.run_to_end(engagement.start_post_counts(_events(spark, tables_dir), run))
    articles = read_table(spark, tables_dir, "articles")
    return engagement.current_post_scores(spark, run, articles, as_of)


def stream_hourly_engagement(spark: SparkSession, tables_dir: str,
                             run: StreamRun | None = None) -> DataFrame:
    run = run or new_run(spark, "hourly")
    engagement.run_to_end(engagement.start_hourly_engagement(_events(spark, tables_dir), run))
    engagement.end_hourly_engagement(_events(spark, tables_dir), run)
    return engagement.current_hourly_engagement(spark, run)


def stream_event_dedup(spark: SparkSession, tables_dir: str,
                       run: StreamRun | None = None) -> DataFrame:
    run = run or new_run(spark, "dedup")
    engagement.run_to_end(engagement.start_event_dedup(_events(spark, tables_dir), run))
    return engagement.read_sink(spark, run)


def stream_events_to_lake(spark: SparkSession, tables_dir: str,
                          run: StreamRun | None = None) -> DataFrame:
    run = run or new_run(spark, "events-lake")
    engagement.run_to_end(engagement.start_events_to_lake(_events(spark, tables_dir), run))
    return engagement.read_sink(spark, run, engagement.EVENTS_WITH_DATE)
