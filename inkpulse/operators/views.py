"""The seven engagement views: counts by post, author, user and tag, the two
comment counts and the time-decayed trending score of every article.

Every view is a function from DataFrames to a DataFrame. Engagement is always
aggregated to one row per post before it meets the articles table, so the joins
see one row per post however skewed the log is (a single viral post can hold a
large share of all events), and the aggregation itself runs as a partial
aggregate on each map task followed by a merge of those partial rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.functions.columns import (
    hours_since,
    kind_counts,
    trending_score,
    zero_if_null,
)


def event_counts_post(events: DataFrame) -> DataFrame:
    """views, likes, shares for every post id in the log; null is its own row."""
    return events.groupBy("post_id").agg(*kind_counts())


def event_counts_author(events: DataFrame, articles: DataFrame) -> DataFrame:
    """The counts each author received, summed over their articles' post counts.

    Events on null or unknown posts drop out at the inner join; a null author
    forms one row of its own.
    """
    per_post = event_counts_post(events)
    authored = articles.select(F.col("_id").alias("post_id"), F.col("author.id").alias("user_id"))
    return (
        per_post.join(authored, "post_id")
        .groupBy("user_id")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("views", "likes", "shares")])
    )


def event_counts_user(events: DataFrame) -> DataFrame:
    """The counts each user made; anonymous readers (null user) form one row."""
    return events.groupBy("user_id").agg(*kind_counts())


def comment_counts_received(articles: DataFrame) -> DataFrame:
    """Sum of the articles' own comment counters per author (nulls skipped)."""
    return articles.groupBy(F.col("author.id").alias("user_id")).agg(
        F.sum("commentsCount").cast("long").alias("user_comments_received")
    )


def comment_counts_made(comments: DataFrame) -> DataFrame:
    """Number of comment documents each user wrote, replies included."""
    return comments.groupBy(F.col("author.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("user_comments_made")
    )


def counts_tag(events: DataFrame, articles: DataFrame) -> DataFrame:
    """Counts and comment counters per tag, over articles with at least one event.

    A tag repeated in one article counts each time; tags are compared exactly.
    """
    per_post = event_counts_post(events)
    tagged = articles.select(
        F.col("_id").alias("post_id"), "commentsCount", F.explode("tags").alias("category")
    )
    return (
        per_post.join(tagged, "post_id")
        .groupBy("category")
        .agg(
            F.sum("views").cast("long").alias("views"),
            F.sum("likes").cast("long").alias("likes"),
            F.sum("shares").cast("long").alias("shares"),
            F.sum("commentsCount").cast("long").alias("comments"),
        )
    )


def scores_from_counts(articles: DataFrame, per_post: DataFrame,
                       as_of: datetime | str | None = None) -> DataFrame:
    """post_scores given the per-post counts (as event_counts_post returns them)."""
    counts = per_post.withColumnRenamed("post_id", "_id")
    joined = articles.join(counts, "_id", "left")
    views, likes, shares = (zero_if_null(c) for c in ("views", "likes", "shares"))
    hours = hours_since("createdAt", as_of)
    return joined.select(
        F.col("_id").alias("post_id"),
        F.col("author.id").alias("author_id"),
        "title",
        views.alias("views"),
        likes.alias("likes"),
        shares.alias("shares"),
        F.col("commentsCount").alias("comments"),
        hours.alias("hours_since_publication"),
        trending_score(views, likes, shares, F.col("commentsCount"), hours).alias("score"),
        "tags",
    )


def post_scores(events: DataFrame, articles: DataFrame,
                as_of: datetime | str | None = None) -> DataFrame:
    """Every article with its counts, age in whole hours and trending score.

    Articles without events keep zero counts; a null comment counter or a
    publication at or after as_of - 2 hours gives a null score.
    """
    return scores_from_counts(articles, event_counts_post(events), as_of)


# Reference SQL (DuckDB) for each view, over the tables registered under their
# warehouse names; the evaluation instant is 2026-01-01 00:00:00 UTC.

EVENT_COUNTS_POST_SQL = """
SELECT post_id,
       count(*) FILTER (WHERE kind = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE kind = 'like')::BIGINT AS likes,
       count(*) FILTER (WHERE kind = 'share')::BIGINT AS shares
FROM engagement_events
GROUP BY post_id
"""

EVENT_COUNTS_AUTHOR_SQL = """
SELECT a.author.id AS user_id,
       count(*) FILTER (WHERE e.kind = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE e.kind = 'like')::BIGINT AS likes,
       count(*) FILTER (WHERE e.kind = 'share')::BIGINT AS shares
FROM engagement_events e JOIN blog_articles a ON a._id = e.post_id
GROUP BY a.author.id
"""

EVENT_COUNTS_USER_SQL = """
SELECT user_id,
       count(*) FILTER (WHERE kind = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE kind = 'like')::BIGINT AS likes,
       count(*) FILTER (WHERE kind = 'share')::BIGINT AS shares
FROM engagement_events
GROUP BY user_id
"""

COMMENT_COUNTS_RECEIVED_SQL = """
SELECT author.id AS user_id, sum(commentsCount)::BIGINT AS user_comments_received
FROM blog_articles
GROUP BY author.id
"""

COMMENT_COUNTS_MADE_SQL = """
SELECT author.id AS user_id, count(*)::BIGINT AS user_comments_made
FROM blog_comments
GROUP BY author.id
"""

COUNTS_TAG_SQL = """
WITH ecp AS (
  SELECT post_id,
         count(*) FILTER (WHERE kind = 'view') AS views,
         count(*) FILTER (WHERE kind = 'like') AS likes,
         count(*) FILTER (WHERE kind = 'share') AS shares
  FROM engagement_events GROUP BY post_id
)
SELECT t.tag AS category,
       sum(ecp.views)::BIGINT AS views,
       sum(ecp.likes)::BIGINT AS likes,
       sum(ecp.shares)::BIGINT AS shares,
       sum(a.commentsCount)::BIGINT AS comments
FROM ecp JOIN blog_articles a ON a._id = ecp.post_id,
     unnest(a.tags) AS t(tag)
GROUP BY t.tag
"""

POST_SCORES_SQL = """
WITH ecp AS (
  SELECT post_id,
         count(*) FILTER (WHERE kind = 'view') AS views,
         count(*) FILTER (WHERE kind = 'like') AS likes,
         count(*) FILTER (WHERE kind = 'share') AS shares
  FROM engagement_events GROUP BY post_id
), base AS (
  SELECT a._id AS post_id, a.author.id AS author_id, a.title,
         coalesce(ec.views, 0)::BIGINT AS views,
         coalesce(ec.likes, 0)::BIGINT AS likes,
         coalesce(ec.shares, 0)::BIGINT AS shares,
         a.commentsCount AS comments,
         date_sub('hour', a.createdAt, TIMESTAMPTZ '2026-01-01 00:00:00+00')::BIGINT
           AS hours_since_publication,
         a.tags
  FROM blog_articles a LEFT JOIN ecp ec ON ec.post_id = a._id
)
SELECT post_id, author_id, title, views, likes, shares, comments, hours_since_publication,
       CASE WHEN hours_since_publication + 2 > 0 THEN
         ((views + 10 * likes + 20 * shares + 15 * comments)::DOUBLE / 10.0)
         / pow((hours_since_publication + 2)::DOUBLE, 1.5) END AS score,
       tags
FROM base
"""
