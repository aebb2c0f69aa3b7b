"""Per-article and per-account summaries, searches and leaderboards.

All of them build on the engagement views, so the log is aggregated to one row
per post or per user before it meets the articles and accounts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkpulse.functions.columns import look_up, now, top_k, zero_if_null
from inkpulse.operators.reports import POST_SCORES_CTE, received_by_account
from inkpulse.operators.views import (
    comment_counts_made,
    event_counts_author,
    event_counts_post,
    event_counts_user,
)


def post_summary(events: DataFrame, articles: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per article with its author's username and engagement counts."""
    counts = event_counts_post(events).withColumnRenamed("post_id", "_id")
    names = accounts.select(F.col("id").alias("author_id"), F.col("username").alias("author_username"))
    return (
        articles.select("_id", "title", F.col("author.id").alias("author_id"), "commentsCount")
        .join(counts, "_id", "left")
        .join(names, "author_id", "left")
        .select(
            F.col("_id").alias("post_id"),
            "title",
            "author_id",
            "author_username",
            zero_if_null("views").cast("long").alias("views"),
            zero_if_null("likes").cast("long").alias("likes"),
            zero_if_null("shares").cast("long").alias("shares"),
            F.col("commentsCount").alias("comments"),
        )
    )


def user_articles_summary(accounts: DataFrame, events: DataFrame, articles: DataFrame) -> DataFrame:
    """Every account with the engagement and comment counters its articles received."""
    return received_by_account(accounts, events, articles).drop("email")


def user_activity_summary(accounts: DataFrame, events: DataFrame, comments: DataFrame) -> DataFrame:
    """Every account with the views, likes, shares and comments it made."""
    made = event_counts_user(events)
    wrote = comment_counts_made(comments)
    return (
        accounts.select(F.col("id").alias("user_id"), "username")
        .join(made, "user_id", "left")
        .join(wrote, "user_id", "left")
        .select(
            "user_id",
            "username",
            zero_if_null("views").cast("long").alias("views_made"),
            zero_if_null("likes").cast("long").alias("likes_made"),
            zero_if_null("shares").cast("long").alias("shares_made"),
            zero_if_null("user_comments_made").cast("long").alias("comments_made"),
        )
    )


def _posts_and_categories(articles: DataFrame) -> DataFrame:
    authored = articles.select(F.col("author.id").alias("user_id"), "tags")
    posts = authored.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_posts"))
    categories = (
        authored.select("user_id", F.explode("tags").alias("tag"))
        .filter(F.col("tag").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("tag")).alias("categories"))
    )
    return posts.join(categories, "user_id", "left")


def user_public_profile(accounts: DataFrame, articles: DataFrame, events: DataFrame) -> DataFrame:
    """Public profile: username, posts, views received and the tags written in."""
    views = event_counts_author(events, articles).select("user_id", "views")
    return (
        accounts.select(F.col("id").alias("user_id"), "username")
        .join(_posts_and_categories(articles), "user_id", "left")
        .join(views, "user_id", "left")
        .select(
            "user_id",
            "username",
            zero_if_null("total_posts").cast("long").alias("total_posts"),
            zero_if_null("views").cast("long").alias("total_views"),
            F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        )
    )


def user_search(accounts: DataFrame, articles: DataFrame, events: DataFrame, query: str = "",
                min_posts: int = 0, min_views: int = 0, min_likes: int = 0) -> DataFrame:
    """Accounts whose username contains query (any case) with minimum activity."""
    posts = articles.groupBy(F.col("author.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("total_posts")
    )
    received = event_counts_author(events, articles)
    matched = accounts.filter(F.lower("username").contains(query.lower())).select(
        F.col("id").alias("user_id"), "username"
    )
    return (
        matched.join(posts, "user_id", "left")
        .join(received, "user_id", "left")
        .select(
            "user_id",
            "username",
            zero_if_null("total_posts").cast("long").alias("total_posts"),
            zero_if_null("views").cast("long").alias("views_received"),
            zero_if_null("likes").cast("long").alias("likes_received"),
        )
        .filter(
            (F.col("total_posts") >= min_posts)
            & (F.col("views_received") >= min_views)
            & (F.col("likes_received") >= min_likes)
        )
    )


def article_search(events: DataFrame, articles: DataFrame, accounts: DataFrame,
                   query: str | None = None, category: str | None = None,
                   username: str | None = None, min_likes: int = 0, min_views: int = 0,
                   order_by: str = "views", first: int = 1, last: int = 20) -> DataFrame:
    """One ordered page (ranks first..last) of articles matching the filters."""
    if order_by not in ("views", "likes"):
        raise ValueError("order_by must be 'views' or 'likes'")
    summary = post_summary(events, articles, accounts)
    tags = articles.select(F.col("_id").alias("post_id"), "tags")
    candidates = summary.join(tags, "post_id", "left").filter(
        (F.col("likes") >= min_likes) & (F.col("views") >= min_views)
    )
    if query is not None:
        candidates = candidates.filter(F.lower("title").contains(query.lower()))
    if category is not None:
        candidates = candidates.filter(F.array_contains("tags", category))
    if username is not None:
        candidates = candidates.filter(F.col("author_username") == username)
    page = top_k(candidates, last, F.desc(order_by), F.asc("post_id")).filter(F.col("rank") >= first)
    return page.select("rank", "post_id", "title", "author_id", "author_username", "views", "likes")


def read_history(events: DataFrame, user_id: str, min_date: datetime | str,
                 max_date: datetime | str, first: int = 1, last: int = 20) -> DataFrame:
    """One page of the posts a user viewed between two instants, newest first."""
    views = events.filter(
        (F.col("user_id") == user_id)
        & (F.col("kind") == "view")
        & (F.col("created_at") >= now(min_date))
        & (F.col("created_at") <= now(max_date))
    ).distinct()
    page = top_k(views, last, F.desc("created_at"), F.desc("event_id")).filter(F.col("rank") >= first)
    return page.select("rank", "user_id", "post_id", F.col("created_at").alias("read_at"), "event_id")


def top_commenters(comments: DataFrame, accounts: DataFrame, k: int = 10) -> DataFrame:
    """The k users who wrote the most comments, with their usernames."""
    made = comment_counts_made(comments).filter(F.col("user_id").isNotNull())
    best = top_k(made, k, F.desc("user_comments_made"), F.asc("user_id"))
    names = accounts.select(F.col("id").alias("user_id"), "username")
    return look_up(best, names, "user_id").select(
        "rank", "user_id", "username", F.col("user_comments_made").alias("comments_made")
    )


def author_leaderboard(post_scores: DataFrame, k: int = 20) -> DataFrame:
    """Authors ranked by the total trending score of their articles."""
    per_author = (
        post_scores.filter(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.count("score").alias("scored"),
            F.sum("score").alias("total_score"),
        )
    )
    return top_k(per_author, k, F.desc_nulls_last("total_score"), F.asc("author_id")).select(
        "rank", "author_id", "articles", "scored", "total_score"
    )


def top_articles_per_tag(post_scores: DataFrame, n: int = 3) -> DataFrame:
    """For every tag, the n highest-scoring articles carrying it.

    The rank filter lets Spark keep only the n best rows per tag on each map
    task before the shuffle, so a popular tag never gathers all its articles
    in one task.
    """
    tagged = post_scores.filter(F.col("score").isNotNull()).select(
        "post_id", "score", F.explode(F.array_distinct("tags")).alias("tag")
    ).filter(F.col("tag").isNotNull())
    order = Window.partitionBy("tag").orderBy(F.desc("score"), F.asc("post_id"))
    ranked = tagged.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.filter(F.col("rank") <= n).select("tag", "rank", "post_id", "score")


# Reference SQL (DuckDB) over the tables registered under their warehouse names,
# with each job's default parameters.

_ECP = """
ecp AS (
  SELECT post_id,
         count(*) FILTER (WHERE kind = 'view') AS views,
         count(*) FILTER (WHERE kind = 'like') AS likes,
         count(*) FILTER (WHERE kind = 'share') AS shares
  FROM engagement_events GROUP BY post_id
)"""

POST_SUMMARY_SQL = "WITH" + _ECP + """
SELECT a._id AS post_id, a.title, a.author.id AS author_id, u.username AS author_username,
       coalesce(ecp.views, 0)::BIGINT AS views, coalesce(ecp.likes, 0)::BIGINT AS likes,
       coalesce(ecp.shares, 0)::BIGINT AS shares, a.commentsCount AS comments
FROM blog_articles a LEFT JOIN ecp ON ecp.post_id = a._id
LEFT JOIN blog_accounts u ON u.id = a.author.id
"""

USER_ARTICLES_SUMMARY_SQL = "WITH" + _ECP + """,
eca AS (
  SELECT a.author.id AS user_id, sum(views) AS views, sum(likes) AS likes, sum(shares) AS shares
  FROM ecp JOIN blog_articles a ON a._id = ecp.post_id GROUP BY a.author.id
), ccr AS (
  SELECT author.id AS user_id, sum(commentsCount) AS c FROM blog_articles GROUP BY author.id
)
SELECT u.id AS user_id, u.username,
       coalesce(eca.views, 0)::BIGINT AS views_received,
       coalesce(eca.likes, 0)::BIGINT AS likes_received,
       coalesce(eca.shares, 0)::BIGINT AS shares_received,
       coalesce(ccr.c, 0)::BIGINT AS comments_received
FROM blog_accounts u LEFT JOIN eca ON eca.user_id = u.id LEFT JOIN ccr ON ccr.user_id = u.id
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH ecu AS (
  SELECT user_id,
         count(*) FILTER (WHERE kind = 'view') AS views,
         count(*) FILTER (WHERE kind = 'like') AS likes,
         count(*) FILTER (WHERE kind = 'share') AS shares
  FROM engagement_events GROUP BY user_id
), ccm AS (SELECT author.id AS user_id, count(*) AS n FROM blog_comments GROUP BY author.id)
SELECT u.id AS user_id, u.username,
       coalesce(ecu.views, 0)::BIGINT AS views_made, coalesce(ecu.likes, 0)::BIGINT AS likes_made,
       coalesce(ecu.shares, 0)::BIGINT AS shares_made, coalesce(ccm.n, 0)::BIGINT AS comments_made
FROM blog_accounts u LEFT JOIN ecu ON ecu.user_id = u.id LEFT JOIN ccm ON ccm.user_id = u.id
"""

USER_PUBLIC_PROFILE_SQL = "WITH" + _ECP + """,
eca AS (
  SELECT a.author.id AS user_id, sum(views) AS views
  FROM ecp JOIN blog_articles a ON a._id = ecp.post_id GROUP BY a.author.id
), posts AS (
  SELECT author.id AS user_id, count(*) AS n FROM blog_articles GROUP BY author.id
), cats AS (
  SELECT user_id, list_sort(list(DISTINCT tag)) AS categories
  FROM (SELECT author.id AS user_id, unnest(tags) AS tag FROM blog_articles)
  WHERE tag IS NOT NULL GROUP BY user_id
)
SELECT u.id AS user_id, u.username, coalesce(posts.n, 0)::BIGINT AS total_posts,
       coalesce(eca.views, 0)::BIGINT AS total_views,
       coalesce(cats.categories, []::VARCHAR[]) AS categories
FROM blog_accounts u LEFT JOIN posts ON posts.user_id = u.id
LEFT JOIN eca ON eca.user_id = u.id LEFT JOIN cats ON cats.user_id = u.id
"""

USER_SEARCH_SQL = "WITH" + _ECP + """,
eca AS (
  SELECT a.author.id AS user_id, sum(views) AS views, sum(likes) AS likes
  FROM ecp JOIN blog_articles a ON a._id = ecp.post_id GROUP BY a.author.id
), posts AS (
  SELECT author.id AS user_id, count(*) AS n FROM blog_articles GROUP BY author.id
)
SELECT u.id AS user_id, u.username, coalesce(posts.n, 0)::BIGINT AS total_posts,
       coalesce(eca.views, 0)::BIGINT AS views_received,
       coalesce(eca.likes, 0)::BIGINT AS likes_received
FROM blog_accounts u LEFT JOIN posts ON posts.user_id = u.id LEFT JOIN eca ON eca.user_id = u.id
WHERE u.username IS NOT NULL
"""

ARTICLE_SEARCH_SQL = "WITH" + _ECP + """
SELECT row_number() OVER (ORDER BY coalesce(ecp.views, 0) DESC, a._id)::BIGINT AS rank,
       a._id AS post_id, a.title, a.author.id AS author_id, u.username AS author_username,
       coalesce(ecp.views, 0)::BIGINT AS views, coalesce(ecp.likes, 0)::BIGINT AS likes
FROM blog_articles a LEFT JOIN ecp ON ecp.post_id = a._id
LEFT JOIN blog_accounts u ON u.id = a.author.id
ORDER BY rank LIMIT 20
"""

TOP_COMMENTERS_SQL = """
WITH ccm AS (
  SELECT author.id AS user_id, count(*) AS n FROM blog_comments
  WHERE author.id IS NOT NULL GROUP BY author.id
), best AS (
  SELECT row_number() OVER (ORDER BY n DESC, user_id)::BIGINT AS rank, user_id, n
  FROM ccm ORDER BY n DESC, user_id LIMIT 10
)
SELECT best.rank, best.user_id, u.username, best.n::BIGINT AS comments_made
FROM best LEFT JOIN blog_accounts u ON u.id = best.user_id
"""

AUTHOR_LEADERBOARD_SQL = POST_SCORES_CTE + """
, per_author AS (
  SELECT author_id, count(*) AS articles, count(score) AS scored, sum(score) AS total_score
  FROM ps WHERE author_id IS NOT NULL GROUP BY author_id
)
SELECT row_number() OVER (ORDER BY total_score DESC NULLS LAST, author_id)::BIGINT AS rank,
       author_id, articles::BIGINT AS articles, scored::BIGINT AS scored, total_score
FROM per_author ORDER BY total_score DESC NULLS LAST, author_id LIMIT 20
"""

TOP_ARTICLES_PER_TAG_SQL = POST_SCORES_CTE + """
, tagged AS (
  SELECT DISTINCT post_id, score, t.tag FROM ps, unnest(ps.tags) AS t(tag)
  WHERE score IS NOT NULL AND t.tag IS NOT NULL
), ranked AS (
  SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY score DESC, post_id)::BIGINT AS rank,
         post_id, score
  FROM tagged
)
SELECT tag, rank, post_id, score FROM ranked WHERE rank <= 3
"""

READ_HISTORY_SQL = """
WITH reader AS (
  SELECT user_id FROM engagement_events
  WHERE kind = 'view' AND user_id IS NOT NULL
  GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
), views AS (
  SELECT DISTINCT e.event_id, e.user_id, e.post_id, e.created_at
  FROM engagement_events e JOIN reader r ON r.user_id = e.user_id
  WHERE e.kind = 'view'
    AND e.created_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    AND e.created_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT row_number() OVER (ORDER BY created_at DESC, event_id DESC)::BIGINT AS rank,
       user_id, post_id, created_at AS read_at, event_id
FROM views ORDER BY rank LIMIT 20
"""
