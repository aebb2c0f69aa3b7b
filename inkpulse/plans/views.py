"""Jobs that answer the engagement views over a warehouse folder, and the job
that publishes them by name for SQL.

Each job takes the session and the folder holding the platform's tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from inkpulse.operators import views
from inkpulse.schemas import DEFAULT_AS_OF
from inkpulse.session import use_utc
from inkpulse.sources.tables import BlogTables, read_table, read_tables


def event_counts_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.event_counts_post(read_table(use_utc(spark), tables_dir, "events"))


def event_counts_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(use_utc(spark), tables_dir)
    return views.event_counts_author(t.events, t.articles)


def event_counts_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.event_counts_user(read_table(use_utc(spark), tables_dir, "events"))


def comment_counts_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.comment_counts_received(read_table(use_utc(spark), tables_dir, "articles"))


def comment_counts_made(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.comment_counts_made(read_table(use_utc(spark), tables_dir, "comments"))


def counts_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(use_utc(spark), tables_dir)
    return views.counts_tag(t.events, t.articles)


def post_scores(spark: SparkSession, tables_dir: str,
                as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    t = read_tables(use_utc(spark), tables_dir)
    return views.post_scores(t.events, t.articles, as_of)


VIEW_NAMES = (
    "event_counts_post",
    "event_counts_author",
    "event_counts_user",
    "comment_counts_received",
    "comment_counts_made",
    "counts_tag",
    "post_scores",
)


def register_views(spark: SparkSession, tables: BlogTables,
                   as_of: datetime | str | None = None) -> None:
    """Publish the base tables under their upstream names and the seven views.

    Temporary views hold logical plans, so SQL over a view is expanded and
    optimised together with the query that names it.
    """
    for name, df in tables.by_upstream_name().items():
        df.createOrReplaceTempView(name)
    t = {name: spark.table(name) for name in tables.by_upstream_name()}
    definitions = {
        "event_counts_post": views.event_counts_post(t["events"]),
        "event_counts_author": views.event_counts_author(t["events"], t["articles"]),
        "event_counts_user": views.event_counts_user(t["events"]),
        "comment_counts_received": views.comment_counts_received(t["articles"]),
        "comment_counts_made": views.comment_counts_made(t["comments"]),
        "counts_tag": views.counts_tag(t["events"], t["articles"]),
        "post_scores": views.post_scores(t["events"], t["articles"], as_of),
    }
    for name, df in definitions.items():
        df.createOrReplaceTempView(name)


def publish_views(spark: SparkSession, tables_dir: str,
                  as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Register tables and views in a session of their own and count each view by SQL.

    The new session shares the cluster but not the catalogue of temporary
    views, so names registered elsewhere are left alone.
    """
    session = use_utc(spark.newSession())
    register_views(session, read_tables(session, tables_dir), as_of)
    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS view, count(*) AS rows FROM {name}" for name in VIEW_NAMES
    )
    return session.sql(counts)
