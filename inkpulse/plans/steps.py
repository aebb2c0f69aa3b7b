"""The building blocks of the views and reports, each as a job over the
platform's tables that returns its own intermediate result, so a difference
in a report can be traced to one step; plus the lake's single-table sources
and sinks, each landing into a fresh folder and returning what it reads back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkpulse.functions.columns import (
    by_tag,
    decay,
    format_ts,
    hours_since,
    kind_counts,
    now,
    parse_ts,
    top_k,
    trending_score,
    zero_if_null,
)
from inkpulse.operators import reports, views
from inkpulse.operators.normalize import conform_to
from inkpulse.plans import lake
from inkpulse.schemas import ACTIVE_USER_REPORT, DEFAULT_AS_OF, EVENTS, LAKE_LAYOUT
from inkpulse.session import run_id, shared_root, use_utc
from inkpulse.sources.lake import (
    read_ndjson,
    read_result,
    read_snapshot,
    refresh_snapshot,
    write_ndjson,
    write_result,
)
from inkpulse.sources.tables import read_table, read_tables


def _fresh(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/{name}/{run_id()}"


# Sources and sinks

def _ingest(spark: SparkSession, tables_dir: str, table: str, role: str) -> DataFrame:
    spark = use_utc(spark)
    root = _fresh(spark, f"ingest-{table}")
    lake.land(spark, read_table(spark, tables_dir, role), table, root)
    return lake.scan_lake_table(spark, root, table)


def ingest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts table landed in users/users and read back."""
    return _ingest(spark, tables_dir, "users", "accounts")


def ingest_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "sessions", "sessions")


def ingest_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "articles", "articles")


def ingest_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "comments", "comments")


def ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The engagement log landed in event_id ranges and read back."""
    spark = use_utc(spark)
    root = _fresh(spark, "ingest-events")
    lake.land_events_devices(spark, tables_dir, root)
    return lake.scan_lake_table(spark, root, "events")


def ingest_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "devices", "devices")


def sink_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The engagement log written as JSON lines (nulls kept) and read back."""
    spark = use_utc(spark)
    path = _fresh(spark, "ndjson")
    write_ndjson(read_table(spark, tables_dir, "events"), path)
    return read_ndjson(spark, path, EVENTS)


def snapshot_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sessions snapshot refreshed twice in one folder: one copy remains."""
    spark = use_utc(spark)
    root = _fresh(spark, "refresh")
    folder, schema = LAKE_LAYOUT["sessions"]
    sessions = read_table(spark, tables_dir, "sessions")
    refresh_snapshot(spark, sessions, root, folder)
    refresh_snapshot(spark, sessions, root, folder)
    return read_snapshot(spark, root, folder, schema)


def scan_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The articles snapshot read with its declared nested schema."""
    return _ingest(spark, tables_dir, "articles", "articles")


def sink_query_results(spark: SparkSession, tables_dir: str,
                       as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The active users report stored as CSV and read back with its types."""
    spark = use_utc(spark)
    t = read_tables(spark, tables_dir)
    report = conform_to(reports.active_users(t.accounts, t.sessions, as_of), ACTIVE_USER_REPORT)
    path, _ = write_result(report, _fresh(spark, "sink-results"), "active_users")
    return read_result(spark, path, ACTIVE_USER_REPORT)


# Projections, filters and joins

def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with id renamed to user_id, as the reports select them."""
    accounts = read_table(use_utc(spark), tables_dir, "accounts")
    return accounts.select(F.col("id").alias("user_id"), "email", "username")


PROJECT_ALIAS_SQL = "SELECT id AS user_id, email, username FROM blog_accounts"


def project_struct_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's id with the nested author.id."""
    articles = read_table(use_utc(spark), tables_dir, "articles")
    return articles.select(F.col("_id").alias("post_id"), F.col("author.id").alias("author_id"))


PROJECT_STRUCT_FIELD_SQL = "SELECT _id AS post_id, author.id AS author_id FROM blog_articles"


def filter_unexpired(spark: SparkSession, tables_dir: str,
                     as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Sessions expiring strictly after the instant."""
    return reports.unexpired(read_table(use_utc(spark), tables_dir, "sessions"), as_of)


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post counts matched to their articles (unknown posts drop out)."""
    t = read_tables(use_utc(spark), tables_dir)
    authored = t.articles.select(F.col("_id").alias("post_id"), F.col("author.id").alias("author_id"))
    return views.event_counts_post(t.events).join(authored, "post_id")


JOIN_INNER_SQL = f"""
SELECT c.post_id, c.views, c.likes, c.shares, a.author.id AS author_id
FROM ({views.EVENT_COUNTS_POST_SQL}) c JOIN blog_articles a ON a._id = c.post_id
"""


def join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article with its post counts, null where it has no events."""
    t = read_tables(use_utc(spark), tables_dir)
    counts = views.event_counts_post(t.events).withColumnRenamed("post_id", "_id")
    return t.articles.select("_id", "commentsCount").join(counts, "_id", "left").withColumnRenamed(
        "_id", "post_id")


JOIN_LEFT_SQL = f"""
SELECT a._id AS post_id, a.commentsCount, c.views, c.likes, c.shares
FROM blog_articles a LEFT JOIN ({views.EVENT_COUNTS_POST_SQL}) c ON c.post_id = a._id
"""


def unnest_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag element; null or empty tag arrays give none."""
    articles = read_table(use_utc(spark), tables_dir, "articles")
    return by_tag(articles.select(F.col("_id").alias("post_id"), "tags")).drop("tags")


# Aggregations and top-k

def agg_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """views, likes and shares over the whole log (exact kinds only)."""
    return read_table(use_utc(spark), tables_dir, "events").agg(*kind_counts())


def _tag_scores(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    t = read_tables(use_utc(spark), tables_dir)
    return by_tag(views.post_scores(t.events, t.articles, as_of).select("tags", "score"))


def agg_sum(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Total score per tag, the quantity top_tags ranks."""
    return _tag_scores(spark, tables_dir, as_of).groupBy("tag").agg(F.sum("score").alias("total"))


AGG_SUM_SQL = f"""
SELECT tag, sum(score) AS total
FROM (SELECT unnest(tags) AS tag, score FROM ({views.POST_SCORES_SQL}))
GROUP BY tag
"""


def agg_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment rows per author, null author included."""
    return views.comment_counts_made(read_table(use_utc(spark), tables_dir, "comments"))


def agg_avg(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Mean score per tag, the quantity top_tags_avg ranks."""
    return _tag_scores(spark, tables_dir, as_of).groupBy("tag").agg(F.avg("score").alias("mean"))


AGG_AVG_SQL = f"""
SELECT tag, avg(score) AS mean
FROM (SELECT unnest(tags) AS tag, score FROM ({views.POST_SCORES_SQL}))
GROUP BY tag
"""


def agg_count_distinct(spark: SparkSession, tables_dir: str,
                       as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Exact distinct user ids among unexpired sessions."""
    return reports.active_user_count(read_table(use_utc(spark), tables_dir, "sessions"), as_of)


def top_k_posts(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                k: int = 10) -> DataFrame:
    """The k highest scores with their rank, nulls last, ties by post id."""
    t = read_tables(use_utc(spark), tables_dir)
    scores = views.post_scores(t.events, t.articles, as_of).select("post_id", "score")
    return top_k(scores, k, F.desc_nulls_last("score"), F.asc("post_id"))


# Scalar functions, evaluated for every article

def _per_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(use_utc(spark), tables_dir)
    counts = views.event_counts_post(t.events).withColumnRenamed("post_id", "_id")
    return t.articles.select("_id", "createdAt", "commentsCount").join(counts, "_id", "left")


def fn_coalesce_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post counts after the left join, absent counts turned into 0."""
    df = _per_article(spark, tables_dir)
    return df.select(F.col("_id").alias("post_id"),
                     *[zero_if_null(c).alias(c) for c in ("views", "likes", "shares")])


def fn_now(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The evaluation instant next to each article's publication time."""
    df = _per_article(spark, tables_dir)
    return df.select(F.col("_id").alias("post_id"), "createdAt", now(as_of).alias("as_of"))


def fn_hours_since(spark: SparkSession, tables_dir: str,
                   as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Whole hours from publication to the instant, truncated toward zero."""
    df = _per_article(spark, tables_dir)
    return df.select(F.col("_id").alias("post_id"), hours_since("createdAt", as_of).alias("hours"))


def fn_power_decay(spark: SparkSession, tables_dir: str,
                   as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """(hours + 2) ^ 1.5 per article, null where the base is not positive."""
    df = _per_article(spark, tables_dir)
    return df.select(F.col("_id").alias("post_id"),
                     decay(hours_since("createdAt", as_of)).alias("decay"))


def fn_trending_score(spark: SparkSession, tables_dir: str,
                      as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The trending score per article from its counts, counter and age."""
    df = _per_article(spark, tables_dir)
    v, li, s = (zero_if_null(c) for c in ("views", "likes", "shares"))
    score = trending_score(v, li, s, F.col("commentsCount"), hours_since("createdAt", as_of))
    return df.select(F.col("_id").alias("post_id"), score.alias("score"))


def fn_timestamp_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication times as 'yyyy-MM-dd HH:mm:ss' text and parsed back."""
    articles = read_table(use_utc(spark), tables_dir, "articles")
    text = format_ts("createdAt")
    return articles.select(F.col("_id").alias("post_id"), text.alias("created_text"),
                           parse_ts(text).alias("parsed"))


FN_TIMESTAMP_TEXT_SQL = """
SELECT _id AS post_id,
       strftime(createdAt AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_text,
       date_trunc('second', createdAt) AS parsed
FROM blog_articles
"""
