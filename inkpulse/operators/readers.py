"""Where readers come from, what they open next and which apps they use."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkpulse.operators.reports import unexpired


def read_next_articles(events: DataFrame, articles: DataFrame, n: int = 5,
                       gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """For every article, the n articles that most readers opened right after it.

    A reader's view and next view form a step when they are at most gap apart
    and on different articles. Views are put in order within slices of time no
    shorter than the gap, so that a step leads at most into the next slice:
    only the first and last view of a slice meet those of its neighbours, and
    one tireless reader is the work of many tasks.
    """
    longest = int(gap / timedelta(microseconds=1))
    slice_micros = max(longest, 3_600_000_000)
    views = (
        events.filter("kind = 'view' AND user_id IS NOT NULL AND created_at IS NOT NULL")
        .select("user_id", "post_id", "event_id", F.unix_micros("created_at").alias("at"))
        .join(articles.select(F.col("_id").alias("post_id")), "post_id", "left_semi")
        .withColumn("slice", F.floor(F.col("at") / slice_micros))
    )
    order = Window.partitionBy("user_id", "slice").orderBy("at", "event_id")
    copies = F.lag("event_id").over(order).eqNullSafe(F.col("event_id"))
    following = F.lead(F.struct("at", "post_id")).over(order)
    ordered = views.withColumn("copy", copies).filter("NOT copy").withColumn("next", following)
    inside = ordered.filter("next IS NOT NULL").select("user_id", "post_id", "at", "next")
    view = F.struct("at", "event_id", "post_id")
    ends = views.groupBy("user_id", "slice").agg(F.min(view).alias("first"), F.max(view).alias("last"))
    across = ends.select("user_id", "slice", "last").join(
        ends.select("user_id", (F.col("slice") - 1).alias("slice"), "first"), ["user_id", "slice"]
    ).select("user_id", "last.post_id", "last.at", F.struct("first.at", "first.post_id").alias("next"))
    steps = inside.unionByName(across).filter(
        (F.col("next.at") - F.col("at") <= longest) & (F.col("next.post_id") != F.col("post_id"))
    )
    readers = steps.select("user_id", "post_id", F.col("next.post_id").alias("next_id")).distinct().groupBy(
        "post_id", "next_id"
    ).agg(F.count(F.lit(1)).alias("readers"))
    best = Window.partitionBy("post_id").orderBy(F.desc("readers"), "next_id")
    return readers.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= n).select(
        "post_id", "rank", "next_id", "readers"
    )


READ_NEXT_ARTICLES_SQL = """
WITH views AS (
  SELECT DISTINCT e.user_id, e.post_id, e.event_id, e.created_at
  FROM engagement_events e
  WHERE e.kind = 'view' AND e.user_id IS NOT NULL AND e.post_id IN (SELECT _id FROM blog_articles)
), steps AS (
  SELECT user_id, post_id, created_at,
         lead(post_id) OVER w AS next_id, lead(created_at) OVER w AS next_at
  FROM views WINDOW w AS (PARTITION BY user_id ORDER BY created_at, event_id)
), counted AS (
  SELECT post_id, next_id, count(DISTINCT user_id) AS readers
  FROM steps WHERE next_id <> post_id AND next_at - created_at <= INTERVAL 30 MINUTE
  GROUP BY post_id, next_id
)
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY readers DESC, next_id) AS rank, next_id, readers
FROM counted QUALIFY rank <= 5
"""


def traffic_sources(events: DataFrame) -> DataFrame:
    """Views and distinct readers per article and referring site.

    The site is the host of the referrer, lower-cased; views without one have
    a null source. Unknown and null posts are counted like any other.
    """
    host = F.lower(F.regexp_extract("context.referrer", r"(?s)^.*?://([^/?#]*)", 1))
    return events.filter("kind = 'view'").groupBy("post_id", F.nullif(host, F.lit("")).alias("source")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("readers")
    )


TRAFFIC_SOURCES_SQL = """
SELECT post_id, nullif(lower(regexp_extract(context.referrer, '^.*?://([^/?#]*)', 1, 's')), '') AS source,
       count(*) AS views, count(DISTINCT user_id) AS readers
FROM engagement_events WHERE kind = 'view'
GROUP BY ALL
"""


def session_device_mix(sessions: DataFrame, devices: DataFrame, accounts: DataFrame,
                       as_of: datetime | str | None = None) -> DataFrame:
    """Active sessions and their accounts per device platform and app version.

    A session counts once for every kind of device its account has. Sessions
    are added up per account and devices reduced to distinct kinds before they
    meet, so nothing has to be counted apart afterwards.
    """
    active = unexpired(sessions, as_of).groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    known = active.join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    kinds = devices.select("user_id", "platform", "app_version").distinct()
    return known.join(kinds, "user_id").groupBy("platform", "app_version").agg(
        F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("users")
    )


SESSION_DEVICE_MIX_SQL = """
SELECT d.platform, d.app_version, count(DISTINCT s.id) AS sessions, count(DISTINCT s.user_id) AS users
FROM blog_sessions s JOIN blog_devices d ON d.user_id = s.user_id
WHERE s.expires_at > TIMESTAMP '2026-01-01 00:00:00' AND s.user_id IN (SELECT id FROM blog_accounts)
GROUP BY ALL
"""
