"""Jobs for data quality, summaries, searches and engagement over time.

Each job takes the session and the folder holding the platform's tables, plus
its own parameters with the platform's defaults.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from inkpulse.functions.columns import as_instant, top_k
from inkpulse.operators import (
    graph,
    models,
    profiles,
    quality,
    readers,
    similarity,
    sketches,
    threads,
    timeline,
    views,
)
from inkpulse.schemas import DEFAULT_AS_OF
from inkpulse.session import run_id, shared_root, use_utc
from inkpulse.sources import storage
from inkpulse.sources.tables import read_table, read_tables


def _tables(spark: SparkSession, tables_dir: str):
    return read_tables(use_utc(spark), tables_dir)


# Data quality

def event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_dedup(read_table(use_utc(spark), tables_dir, "events"))


def event_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Classify every distinct event, landing clean rows and quarantined rows.

    The classified log is written once, apart by status, into a new folder of
    this run under ``output``. Its parts then move to the clean table (ok rows,
    event columns) and the quarantine table (other rows, in one folder for each
    reason).
    """
    t = _tables(spark, tables_dir)
    run_folder = f"{output or shared_root(spark) + '/event_quality'}/{run_id()}"
    clean, quarantined, staged = (f"{run_folder}/{name}" for name in ("clean_events", "quarantined_events", "_classified"))
    quality.classify_events(t.events, t.articles, t.accounts).write.partitionBy("status").parquet(staged)
    for name in storage.list_names(spark, staged):
        if name.startswith("status="):
            status = name.removeprefix("status=")
            storage.rename(spark, f"{staged}/{name}", clean if status == "ok" else f"{quarantined}/reason={status}")
    tables = []
    for path, schema in ((clean, t.events.schema), (quarantined, StructType([*t.events.schema, StructField("reason", StringType())]))):
        if not storage.exists(spark, path):
            spark.createDataFrame([], schema).write.parquet(path)
        tables.append(spark.read.schema(schema).parquet(path))
    return tables[0].select("event_id", F.lit("ok").alias("status")).unionByName(
        tables[1].select("event_id", F.col("reason").alias("status"))
    )


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.orphan_references(t.events, t.articles, t.accounts, t.sessions, t.comments,
                                     t.devices)


def event_kind_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_kind_profile(read_table(use_utc(spark), tables_dir, "events"))


def comment_counter_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.comment_counter_drift(t.articles, t.comments)


def tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.tag_variants(read_table(use_utc(spark), tables_dir, "articles"))


def duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_accounts(read_table(use_utc(spark), tables_dir, "accounts"))


def late_event_report(spark: SparkSession, tables_dir: str,
                      threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    return quality.late_event_report(read_table(use_utc(spark), tables_dir, "events"), threshold)


def comment_moderation_by_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.comment_moderation_by_article(read_table(use_utc(spark), tables_dir, "comments"))


def self_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.self_engagement(t.events, t.articles)


# Readers

def read_next_articles(spark: SparkSession, tables_dir: str, n: int = 5,
                       gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    t = _tables(spark, tables_dir)
    return readers.read_next_articles(t.events, t.articles, n, gap)


def traffic_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.traffic_sources(read_table(use_utc(spark), tables_dir, "events"))


def session_device_mix(spark: SparkSession, tables_dir: str,
                       as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, tables_dir)
    return readers.session_device_mix(t.sessions, t.devices, t.accounts, as_of)


# Summaries, searches and leaderboards

def post_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.post_summary(t.events, t.articles, t.accounts)


def user_articles_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.user_articles_summary(t.accounts, t.events, t.articles)


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.user_activity_summary(t.accounts, t.events, t.comments)


def user_public_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.user_public_profile(t.accounts, t.articles, t.events)


def user_search(spark: SparkSession, tables_dir: str, query: str = "", min_posts: int = 0,
                min_views: int = 0, min_likes: int = 0) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.user_search(t.accounts, t.articles, t.events, query, min_posts, min_views,
                                min_likes)


def article_search(spark: SparkSession, tables_dir: str, query: str | None = None,
                   category: str | None = None, username: str | None = None,
                   min_likes: int = 0, min_views: int = 0, order_by: str = "views",
                   min: int = 1, max: int = 20) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.article_search(t.events, t.articles, t.accounts, query, category, username,
                                   min_likes, min_views, order_by, min, max)


def most_active_reader(events: DataFrame) -> str | None:
    """The user id with the most view events (ties by id), or None."""
    best = top_k(
        events.filter((F.col("kind") == "view") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n")),
        1,
        F.desc("n"),
        F.asc("user_id"),
    ).select("user_id").first()
    return best["user_id"] if best else None


def read_history(spark: SparkSession, tables_dir: str, user_id: str | None = None,
                 min_date: datetime | str = datetime(2025, 7, 1),
                 max_date: datetime | str = DEFAULT_AS_OF, min: int = 1,
                 max: int = 20) -> DataFrame:
    """A reader's history page; without a user id, that of the most active reader."""
    events = read_table(use_utc(spark), tables_dir, "events")
    if user_id is None:
        user_id = most_active_reader(events)
    return profiles.read_history(events, user_id, min_date, max_date, min, max)


def top_commenters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.top_commenters(t.comments, t.accounts, k)


def author_leaderboard(spark: SparkSession, tables_dir: str,
                       as_of: datetime | str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.author_leaderboard(views.post_scores(t.events, t.articles, as_of), k)


def top_articles_per_tag(spark: SparkSession, tables_dir: str,
                         as_of: datetime | str = DEFAULT_AS_OF, n: int = 3) -> DataFrame:
    t = _tables(spark, tables_dir)
    return profiles.top_articles_per_tag(views.post_scores(t.events, t.articles, as_of), n)


# Engagement over time

def daily_engagement_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.daily_engagement_post(read_table(use_utc(spark), tables_dir, "events"))


def hourly_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.hourly_kind_counts(read_table(use_utc(spark), tables_dir, "events"))


def tag_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return timeline.tag_trend_daily(t.events, t.articles)


def rolling_7day_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.rolling_7day_views(read_table(use_utc(spark), tables_dir, "events"))


def daily_trending_snapshots(spark: SparkSession, tables_dir: str,
                             first_day: date | str = date(2025, 7, 1),
                             last_day: date | str = date(2025, 12, 31), k: int = 10) -> DataFrame:
    t = _tables(spark, tables_dir)
    return timeline.daily_trending_snapshots(t.events, t.articles, first_day, last_day, k)


def first_engagement_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return timeline.first_engagement_latency(t.events, t.articles)


def user_reading_sessions(spark: SparkSession, tables_dir: str,
                          gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    return timeline.user_reading_sessions(read_table(use_utc(spark), tables_dir, "events"), gap)


def user_retention_cohorts(spark: SparkSession, tables_dir: str,
                           as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, tables_dir)
    return timeline.user_retention_cohorts(t.accounts, t.events, as_instant(as_of))


def device_platform_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return timeline.device_platform_engagement(t.events, t.devices)


def post_engagement_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.post_engagement_funnel(read_table(use_utc(spark), tables_dir, "events"))


def inactive_authors(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                     days: int = 30) -> DataFrame:
    t = _tables(spark, tables_dir)
    return timeline.inactive_authors(t.accounts, t.articles, t.events, as_of, days)


def author_engagement_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return timeline.author_engagement_weekly(t.events, t.articles)


def comment_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.comment_activity_daily(read_table(use_utc(spark), tables_dir, "comments"))


# Threads, graphs, related articles and sketches

def comment_thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.comment_thread_roots(read_table(use_utc(spark), tables_dir, "comments"))


def comment_thread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.comment_thread_stats(read_table(use_utc(spark), tables_dir, "comments"))


def author_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return graph.author_influence_rank(t.events, t.articles)


def user_interaction_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return graph.user_interaction_components(t.comments, t.articles)


def similar_articles(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return similarity.similar_articles(read_table(use_utc(spark), tables_dir, "articles"), n)


def approx_active_user_count(spark: SparkSession, tables_dir: str,
                             as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    return sketches.approx_active_user_count(read_table(use_utc(spark), tables_dir, "sessions"), as_of)


def approx_distinct_viewers_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_viewers_post(read_table(use_utc(spark), tables_dir, "events"))


def approx_score_quantiles(spark: SparkSession, tables_dir: str,
                           as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, tables_dir)
    return sketches.approx_score_quantiles(views.post_scores(t.events, t.articles, as_of))


def approx_heavy_hitter_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitter_posts(read_table(use_utc(spark), tables_dir, "events"))


# Models

def _scored_comments(spark: SparkSession, tables_dir: str, model_dir: str | None) -> DataFrame:
    """Spam scores of all comments; the models and their held-out quality are stored."""
    scored, quality, fitted = models.spam_comment_classifier(read_table(use_utc(spark), tables_dir, "comments"))
    run_folder = f"{model_dir or shared_root(spark) + '/models/spam'}/{run_id()}"
    for part, model in enumerate(fitted):
        model.write().save(f"{run_folder}/model-{part}")
    spark.createDataFrame(
        [(quality.rows, quality.auc, quality.accuracy)],
        "held_out_rows BIGINT, auc DOUBLE, accuracy DOUBLE",
    ).write.json(f"{run_folder}/quality")
    return scored


def spam_comment_classifier(spark: SparkSession, tables_dir: str,
                            model_dir: str | None = None) -> DataFrame:
    """Score every comment for spam, each by a model that never saw its verdict."""
    return _scored_comments(spark, tables_dir, model_dir).select("comment_id", "spam_score", "is_spam")


def comment_spam_rate_by_article(spark: SparkSession, tables_dir: str,
                                 model_dir: str | None = None) -> DataFrame:
    """Share of each article's comments scored as spam, beside the share that moderators flagged."""
    return models.comment_spam_rate_by_article(_scored_comments(spark, tables_dir, model_dir))


def tag_suggestion(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return models.tag_suggestion(read_table(use_utc(spark), tables_dir, "articles"), k)


def view_forecast(spark: SparkSession, tables_dir: str,
                  as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, tables_dir)
    return models.view_forecast(t.events, t.articles, as_of)


def like_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return models.like_propensity(t.events, t.articles)[0]


def article_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = _tables(spark, tables_dir)
    return models.article_recommendations(t.events, t.articles, k)


def reader_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    t = _tables(spark, tables_dir)
    return models.reader_segments(t.events, t.comments, t.accounts, k)
