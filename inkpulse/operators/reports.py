"""The platform's six reports and the conformance of report rows to their types.

Reports take the views they read as arguments, so a caller answering several
reports at one instant can compute (and persist) post_scores once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkpulse.functions.columns import by_tag, look_up, now, top_k, zero_if_null
from inkpulse.operators.views import comment_counts_received, event_counts_author


def _ranked_tags(post_scores: DataFrame, metric, k: int) -> DataFrame:
    per_tag = by_tag(post_scores.select("tags", "score")).groupBy("tag").agg(
        metric(F.col("score")).alias("metric")
    )
    return top_k(per_tag, k, F.desc_nulls_last("metric"), F.asc("tag")).select("rank", "tag")


def top_tags(post_scores: DataFrame, k: int = 10) -> DataFrame:
    """The k tags whose articles have the highest total score (nulls skipped)."""
    return _ranked_tags(post_scores, F.sum, k)


def top_tags_avg(post_scores: DataFrame, k: int = 10) -> DataFrame:
    """The k tags whose articles have the highest mean score, any article count."""
    return _ranked_tags(post_scores, F.avg, k)


def top_articles(post_scores: DataFrame, accounts: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring articles with the author's username (null if gone).

    The top k are taken before the author lookup, so the join sees k rows.
    """
    best = top_k(
        post_scores.select("post_id", "author_id", "title", "score"),
        k,
        F.desc_nulls_last("score"),
        F.asc("post_id"),
    )
    names = accounts.select(F.col("id").alias("author_id"), "username")
    return look_up(best, names, "author_id").select(
        "rank",
        F.col("post_id").alias("article_id"),
        "author_id",
        "username",
        "title",
    )


def unexpired(sessions: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Sessions that expire strictly after the instant; a null expiry never does."""
    return sessions.filter(F.col("expires_at") > now(as_of))


def active_users(accounts: DataFrame, sessions: DataFrame,
                 as_of: datetime | str | None = None) -> DataFrame:
    """One row per unexpired session of a known account, with its email and username.

    Adaptive execution splits the sessions of an account that holds a large
    share of them over several tasks.
    """
    live = unexpired(sessions, as_of).select("user_id", "expires_at")
    known = accounts.select(F.col("id").alias("user_id"), "email", "username")
    return live.join(known, "user_id").select(
        "user_id", "email", "username", F.col("expires_at").alias("expiration_time")
    )


def active_user_count(sessions: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Exact number of distinct user ids holding an unexpired session."""
    return unexpired(sessions, as_of).agg(
        F.count_distinct("user_id").cast("long").alias("user_count")
    )


def received_by_account(accounts: DataFrame, events: DataFrame, articles: DataFrame) -> DataFrame:
    """Every account with the engagement and comment counters its articles received."""
    received = event_counts_author(events, articles)
    comments = comment_counts_received(articles)
    return (
        accounts.select(F.col("id").alias("user_id"), "email", "username")
        .join(received, "user_id", "left")
        .join(comments, "user_id", "left")
        .select(
            "user_id",
            "email",
            "username",
            zero_if_null("views").cast("long").alias("views_received"),
            zero_if_null("likes").cast("long").alias("likes_received"),
            zero_if_null("shares").cast("long").alias("shares_received"),
            zero_if_null("user_comments_received").cast("long").alias("comments_received"),
        )
    )


def top_users(accounts: DataFrame, events: DataFrame, articles: DataFrame,
              k: int = 20) -> DataFrame:
    """The k accounts with the most views received; ties by user id."""
    ranked = top_k(
        received_by_account(accounts, events, articles),
        k,
        F.desc("views_received"),
        F.asc("user_id"),
    )
    return ranked.select(
        "rank",
        "user_id",
        "email",
        "username",
        "views_received",
        "likes_received",
        "shares_received",
        "comments_received",
    )


_COUNT_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def conform(df: DataFrame, schema: T.StructType, strict: bool = False,
            required: tuple[str, ...] = ()) -> DataFrame:
    """Cast text result rows to a report's declared types.

    Whole-number fields are parsed and a missing count (null or empty text)
    becomes 0; text that is not a number fails the job. When strict,
    a null in any required field fails the job (raise_error runs on the
    executors, so nothing is collected to check it).
    """
    columns = []
    for field in schema.fields:
        col = F.col(field.name)
        is_text = isinstance(df.schema[field.name].dataType, T.StringType)
        if isinstance(field.dataType, _COUNT_TYPES):
            if is_text:
                col = F.when(F.trim(col) != "", col)
            value = F.coalesce(col.cast(field.dataType), F.lit(0).cast(field.dataType))
        else:
            value = col.cast(field.dataType)
        if strict and field.name in required:
            value = F.when(
                value.isNull(),
                F.raise_error(F.lit(f"required field {field.name} is missing")),
            ).otherwise(value)
        columns.append(value.alias(field.name))
    return df.select(*columns)


# Reference SQL (DuckDB) for each report at 2026-01-01 00:00:00 UTC with the
# default k, over the tables registered under their warehouse names.

POST_SCORES_CTE = """
WITH ecp AS (
  SELECT post_id,
         count(*) FILTER (WHERE kind = 'view') AS views,
         count(*) FILTER (WHERE kind = 'like') AS likes,
         count(*) FILTER (WHERE kind = 'share') AS shares
  FROM engagement_events GROUP BY post_id
), hrs AS (
  SELECT a.*, coalesce(ec.views, 0) AS v, coalesce(ec.likes, 0) AS l,
         coalesce(ec.shares, 0) AS s,
         date_sub('hour', a.createdAt, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS h
  FROM blog_articles a LEFT JOIN ecp ec ON ec.post_id = a._id
), ps AS (
  SELECT _id AS post_id, author.id AS author_id, title, tags,
         CASE WHEN h + 2 > 0 THEN ((v + 10 * l + 20 * s + 15 * commentsCount)::DOUBLE / 10.0)
              / pow((h + 2)::DOUBLE, 1.5) END AS score
  FROM hrs
)
"""

TOP_TAGS_SQL = POST_SCORES_CTE + """
, per_tag AS (SELECT t.tag, sum(score) AS m FROM ps, unnest(ps.tags) AS t(tag) GROUP BY t.tag)
SELECT row_number() OVER (ORDER BY m DESC NULLS LAST, tag)::BIGINT AS rank, tag
FROM per_tag ORDER BY m DESC NULLS LAST, tag LIMIT 10
"""

TOP_TAGS_AVG_SQL = POST_SCORES_CTE + """
, per_tag AS (SELECT t.tag, avg(score) AS m FROM ps, unnest(ps.tags) AS t(tag) GROUP BY t.tag)
SELECT row_number() OVER (ORDER BY m DESC NULLS LAST, tag)::BIGINT AS rank, tag
FROM per_tag ORDER BY m DESC NULLS LAST, tag LIMIT 10
"""

TOP_ARTICLES_SQL = POST_SCORES_CTE + """
, best AS (
  SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, post_id)::BIGINT AS rank,
         post_id, author_id, title
  FROM ps ORDER BY score DESC NULLS LAST, post_id LIMIT 10
)
SELECT b.rank, b.post_id AS article_id, b.author_id, u.username, b.title
FROM best b LEFT JOIN blog_accounts u ON u.id = b.author_id
ORDER BY b.rank
"""

ACTIVE_USERS_SQL = """
SELECT s.user_id, u.email, u.username, s.expires_at AS expiration_time
FROM blog_sessions s JOIN blog_accounts u ON u.id = s.user_id
WHERE s.expires_at > TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

ACTIVE_USER_COUNT_SQL = """
SELECT count(DISTINCT user_id)::BIGINT AS user_count
FROM blog_sessions WHERE expires_at > TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

RECEIVED_BY_ACCOUNT_CTE = """
WITH ecp AS (
  SELECT post_id,
         count(*) FILTER (WHERE kind = 'view') AS views,
         count(*) FILTER (WHERE kind = 'like') AS likes,
         count(*) FILTER (WHERE kind = 'share') AS shares
  FROM engagement_events GROUP BY post_id
), eca AS (
  SELECT a.author.id AS user_id, sum(views) AS views, sum(likes) AS likes, sum(shares) AS shares
  FROM ecp JOIN blog_articles a ON a._id = ecp.post_id GROUP BY a.author.id
), ccr AS (
  SELECT author.id AS user_id, sum(commentsCount) AS c FROM blog_articles GROUP BY author.id
), recv AS (
  SELECT u.id AS user_id, u.email, u.username,
         coalesce(eca.views, 0)::BIGINT AS views_received,
         coalesce(eca.likes, 0)::BIGINT AS likes_received,
         coalesce(eca.shares, 0)::BIGINT AS shares_received,
         coalesce(ccr.c, 0)::BIGINT AS comments_received
  FROM blog_accounts u LEFT JOIN eca ON eca.user_id = u.id LEFT JOIN ccr ON ccr.user_id = u.id
)
"""

TOP_USERS_SQL = RECEIVED_BY_ACCOUNT_CTE + """
SELECT row_number() OVER (ORDER BY views_received DESC, user_id)::BIGINT AS rank,
       user_id, email, username, views_received, likes_received, shares_received,
       comments_received
FROM recv ORDER BY views_received DESC, user_id LIMIT 20
"""
