"""Data-quality jobs over the engagement log and the document collections.

No store enforces the platform's cross-table references and the log holds
retried copies, late rows and unknown kinds; these operators measure and
separate all of that. Wherever a per-row table meets a lookup table, the rows
are first aggregated to one per distinct key, so a hot key (the viral post,
the automated reader) reaches the join as a single row.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkpulse.functions.columns import kind_counts
from inkpulse.schemas import COUNTED_KINDS


def surface_form(col: str | Column) -> Column:
    """Text without surrounding white space (Unicode), lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def is_counted(kind: str | Column = "kind") -> Column:
    """True exactly for the counted kinds; false for other and null kinds."""
    c = F.col(kind) if isinstance(kind, str) else kind
    return F.coalesce(c.isin(*COUNTED_KINDS), F.lit(False))


def event_dedup(events: DataFrame) -> DataFrame:
    """One row per event_id: retried inserts left identical copies behind.

    Rows sharing an event_id are whole copies, so removing repeated rows is
    removing repeated ids; as a distinct over all columns it runs as a hash
    aggregate that drops copies on each map task before the shuffle.
    """
    return events.distinct()


QUARANTINE_REASONS = ("null_post", "unknown_post", "unknown_kind", "unknown_user")


def classify_events(events: DataFrame, articles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every distinct event with a status: the first failed check, or 'ok'.

    Checks in order: null post, unknown post, kind not counted, non-null user
    unknown. Adaptive execution splits the viral post's and the automated
    reader's events over several tasks.
    """
    posts = articles.select(F.col("_id").alias("post_id"), F.lit(True).alias("_known_post"))
    users = accounts.select(F.col("id").alias("user_id"), F.lit(True).alias("_known_user"))
    checked = event_dedup(events).join(posts, "post_id", "left").join(users, "user_id", "left")
    status = (
        F.when(F.col("post_id").isNull(), "null_post")
        .when(F.col("_known_post").isNull(), "unknown_post")
        .when(~is_counted("kind"), "unknown_kind")
        .when(F.col("user_id").isNotNull() & F.col("_known_user").isNull(), "unknown_user")
        .otherwise("ok")
    )
    return checked.select(*events.columns, status.alias("status"))


def event_quarantine(events: DataFrame, articles: DataFrame, accounts: DataFrame) -> DataFrame:
    """event_id and status of every distinct event."""
    return classify_events(events, articles, accounts).select("event_id", "status")


# Each reference between tables: (relation name, child table, child column,
# parent table, parent key).
REFERENCES = (
    ("engagement_events.post_id->blog_articles._id", "events", "post_id", "articles", "_id"),
    ("engagement_events.user_id->blog_accounts.id", "events", "user_id", "accounts", "id"),
    ("engagement_events.device_id->blog_devices.id", "events", "device_id", "devices", "id"),
    ("blog_articles.author.id->blog_accounts.id", "articles", "author.id", "accounts", "id"),
    ("blog_articles.edits.by->blog_accounts.id", "articles", "edits.by", "accounts", "id"),
    ("blog_sessions.user_id->blog_accounts.id", "sessions", "user_id", "accounts", "id"),
    ("blog_devices.user_id->blog_accounts.id", "devices", "user_id", "accounts", "id"),
    ("blog_comments.article_id->blog_articles._id", "comments", "article_id", "articles", "_id"),
    ("blog_comments.parent_id->blog_comments._id", "comments", "parent_id", "comments", "_id"),
    ("blog_comments.author.id->blog_accounts.id", "comments", "author.id", "accounts", "id"),
)


_TAGGED = "array<struct<relation:string,value:string>>"


def _tagged(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One scan of a table giving a (relation, value) row per referenced value.

    An array-valued column (edits.by) gives one row per element.
    """
    cells = []
    for relation, column in columns:
        value = F.col(column)
        values = value if column == "edits.by" else F.array(value)
        tagged = F.transform(values, _tag_with(relation))
        cells.append(F.coalesce(tagged, F.array().cast(_TAGGED)))
    return df.select(F.explode(F.flatten(F.array(*cells))).alias("c")).select("c.*")


def _tag_with(relation: str):
    """A one-argument function that pairs a value with its relation name."""

    def tag(value: Column) -> Column:
        return F.struct(F.lit(relation).alias("relation"), value.cast("string").alias("value"))

    return tag


def orphan_references(events: DataFrame, articles: DataFrame, accounts: DataFrame,
                      sessions: DataFrame, comments: DataFrame, devices: DataFrame) -> DataFrame:
    """For each cross-table reference, the child rows that point at nothing.

    Every table is scanned once as a child (all of its reference columns at
    once) and once as a parent; the child values are counted per relation and
    value before a single anti-join on (relation, value) against the tagged
    parent keys, so a hot value reaches the join as one row.
    """
    tables = {"events": events, "articles": articles, "accounts": accounts,
              "sessions": sessions, "comments": comments, "devices": devices}
    children, parents = [], []
    for name, table in tables.items():
        as_child = [(rel, col) for rel, child, col, _, _ in REFERENCES if child == name]
        if as_child:
            children.append(_tagged(table, as_child))
        as_parent = [(rel, key) for rel, _, _, parent, key in REFERENCES if parent == name]
        if as_parent:
            parents.append(_tagged(table, as_parent))
    child_values = children[0]
    for part in children[1:]:
        child_values = child_values.unionByName(part)
    parent_keys = parents[0]
    for part in parents[1:]:
        parent_keys = parent_keys.unionByName(part)
    per_value = child_values.filter(F.col("value").isNotNull()).groupBy("relation", "value").agg(
        F.count(F.lit(1)).alias("n"))
    missing = per_value.join(parent_keys.filter(F.col("value").isNotNull()).distinct(),
                             ["relation", "value"], "left_anti")
    found = missing.groupBy("relation").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_values"))
    # Relations without orphans still report zeros: one row per known relation.
    every = F.explode(F.array(*[F.lit(rel) for rel, *_ in REFERENCES])).alias("relation")
    names = per_value.sparkSession.range(1).select(every)
    return names.join(found, "relation", "left").select(
        "relation",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
    )


def event_kind_profile(events: DataFrame) -> DataFrame:
    """Rows and distinct events per stored kind, and whether the counts see it."""
    return events.groupBy("kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").cast("long").alias("events"),
    ).select("kind", "rows", "events", is_counted("kind").alias("counted"))


def comment_counter_drift(articles: DataFrame, comments: DataFrame) -> DataFrame:
    """Each article's stored comment counter against the comment documents on it."""
    actual = comments.groupBy(F.col("article_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("actual")
    )
    return articles.select("_id", "commentsCount").join(actual, "_id", "left").select(
        F.col("_id").alias("post_id"),
        F.col("commentsCount").alias("stored"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
        (F.coalesce("actual", F.lit(0)) - F.col("commentsCount")).cast("long").alias("drift"),
    )


def tag_variants(articles: DataFrame) -> DataFrame:
    """Tags written in several spellings that differ only in case or padding."""
    tags = articles.select("_id", F.explode("tags").alias("tag")).filter(F.col("tag").isNotNull())
    return (
        tags.groupBy(surface_form("tag").alias("tag_key"))
        .agg(
            F.array_sort(F.collect_set("tag")).alias("variants"),
            F.count_distinct("_id").cast("long").alias("articles"),
        )
        .filter(F.size("variants") >= 2)
    )


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Email addresses held by two or more accounts, ignoring case and padding."""
    keyed = accounts.select("id", surface_form("email").alias("email_key")).filter(
        F.col("email_key").isNotNull()
    )
    return (
        keyed.groupBy("email_key")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.array_sort(F.collect_list("id")).alias("account_ids"),
        )
        .filter(F.col("accounts") >= 2)
    )


def late_event_report(events: DataFrame, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """Distinct events stored more than threshold after they happened."""
    lateness = F.unix_micros("received_at") - F.unix_micros("created_at")
    limit = int(threshold / timedelta(microseconds=1))
    late = events.filter(lateness > F.lit(limit)).select(
        "event_id", "post_id", "created_at", "received_at",
        (lateness / F.lit(1_000_000)).cast("long").alias("lateness_seconds"),
    )
    return late.distinct()


def self_engagement(events: DataFrame, articles: DataFrame) -> DataFrame:
    """Engagement authors gave their own articles.

    Events are first counted per (post, user) pair, so the join to the
    articles is on a two-part key and a hot post is spread over its readers.
    """
    per_pair = (
        events.filter(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
        .groupBy("post_id", "user_id")
        .agg(*kind_counts(), F.count(F.lit(1)).alias("events"))
    )
    authored = articles.select(F.col("_id").alias("post_id"), F.col("author.id").alias("user_id"))
    return (
        per_pair.join(authored, ["post_id", "user_id"])
        .groupBy("user_id")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("views", "likes", "shares", "events")])
    )


def comment_moderation_by_article(comments: DataFrame) -> DataFrame:
    """Per article: comments, those a moderator reviewed, those flagged as spam,
    and the flagged share of the reviewed ones (null when none was reviewed)."""
    per_article = comments.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count("flagged").alias("reviewed"),
        F.count_if(F.col("flagged")).alias("flagged"),
    )
    return per_article.withColumn(
        "flagged_share",
        F.when(F.col("reviewed") > 0, F.col("flagged").cast("double") / F.col("reviewed")),
    )


# Reference SQL (DuckDB) over the tables registered under their warehouse names.

EVENT_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM engagement_events
) WHERE rn = 1
"""

EVENT_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT event_id, post_id, user_id, kind FROM engagement_events)
SELECT d.event_id,
  CASE WHEN d.post_id IS NULL THEN 'null_post'
       WHEN a._id IS NULL THEN 'unknown_post'
       WHEN d.kind IS NULL OR d.kind NOT IN ('view', 'like', 'share') THEN 'unknown_kind'
       WHEN d.user_id IS NOT NULL AND u.id IS NULL THEN 'unknown_user'
       ELSE 'ok' END AS status
FROM d LEFT JOIN blog_articles a ON a._id = d.post_id
       LEFT JOIN blog_accounts u ON u.id = d.user_id
"""

ORPHAN_REFERENCES_SQL = """
WITH rel(relation, value, found) AS (
  SELECT 'engagement_events.post_id->blog_articles._id', e.post_id, a._id IS NOT NULL
  FROM engagement_events e LEFT JOIN blog_articles a ON a._id = e.post_id WHERE e.post_id IS NOT NULL
  UNION ALL
  SELECT 'engagement_events.user_id->blog_accounts.id', e.user_id, u.id IS NOT NULL
  FROM engagement_events e LEFT JOIN blog_accounts u ON u.id = e.user_id WHERE e.user_id IS NOT NULL
  UNION ALL
  SELECT 'engagement_events.device_id->blog_devices.id', e.device_id::VARCHAR, d.id IS NOT NULL
  FROM engagement_events e LEFT JOIN blog_devices d ON d.id = e.device_id WHERE e.device_id IS NOT NULL
  UNION ALL
  SELECT 'blog_articles.author.id->blog_accounts.id', a.author.id, u.id IS NOT NULL
  FROM blog_articles a LEFT JOIN blog_accounts u ON u.id = a.author.id WHERE a.author.id IS NOT NULL
  UNION ALL
  SELECT 'blog_articles.edits.by->blog_accounts.id', x.by, u.id IS NOT NULL
  FROM (SELECT unnest(edits, recursive := true) FROM blog_articles) x
  LEFT JOIN blog_accounts u ON u.id = x.by WHERE x.by IS NOT NULL
  UNION ALL
  SELECT 'blog_sessions.user_id->blog_accounts.id', s.user_id, u.id IS NOT NULL
  FROM blog_sessions s LEFT JOIN blog_accounts u ON u.id = s.user_id WHERE s.user_id IS NOT NULL
  UNION ALL
  SELECT 'blog_devices.user_id->blog_accounts.id', d.user_id, u.id IS NOT NULL
  FROM blog_devices d LEFT JOIN blog_accounts u ON u.id = d.user_id WHERE d.user_id IS NOT NULL
  UNION ALL
  SELECT 'blog_comments.article_id->blog_articles._id', c.article_id, a._id IS NOT NULL
  FROM blog_comments c LEFT JOIN blog_articles a ON a._id = c.article_id WHERE c.article_id IS NOT NULL
  UNION ALL
  SELECT 'blog_comments.parent_id->blog_comments._id', c.parent_id, p._id IS NOT NULL
  FROM blog_comments c LEFT JOIN blog_comments p ON p._id = c.parent_id WHERE c.parent_id IS NOT NULL
  UNION ALL
  SELECT 'blog_comments.author.id->blog_accounts.id', c.author.id, u.id IS NOT NULL
  FROM blog_comments c LEFT JOIN blog_accounts u ON u.id = c.author.id WHERE c.author.id IS NOT NULL
)
SELECT relation,
       count(*) FILTER (WHERE NOT found)::BIGINT AS rows,
       count(DISTINCT value) FILTER (WHERE NOT found)::BIGINT AS distinct_values
FROM rel GROUP BY relation
"""

EVENT_KIND_PROFILE_SQL = """
SELECT kind, count(*)::BIGINT AS rows, count(DISTINCT event_id)::BIGINT AS events,
       coalesce(kind IN ('view', 'like', 'share'), false) AS counted
FROM engagement_events GROUP BY kind
"""

COMMENT_COUNTER_DRIFT_SQL = """
WITH c AS (SELECT article_id, count(*) AS n FROM blog_comments GROUP BY article_id)
SELECT a._id AS post_id, a.commentsCount AS stored, coalesce(c.n, 0)::BIGINT AS actual,
       (coalesce(c.n, 0) - a.commentsCount)::BIGINT AS drift
FROM blog_articles a LEFT JOIN c ON c.article_id = a._id
"""

TAG_VARIANTS_SQL = """
WITH t AS (
  SELECT _id, unnest(tags) AS tag FROM blog_articles
)
SELECT lower(trim(tag)) AS tag_key, list_sort(list_distinct(list(tag))) AS variants,
       count(DISTINCT _id)::BIGINT AS articles
FROM t WHERE tag IS NOT NULL
GROUP BY lower(trim(tag))
HAVING count(DISTINCT tag) >= 2
"""

DUPLICATE_ACCOUNTS_SQL = """
SELECT lower(trim(email)) AS email_key, count(*)::BIGINT AS accounts,
       list_sort(list(id)) AS account_ids
FROM blog_accounts WHERE email IS NOT NULL
GROUP BY lower(trim(email)) HAVING count(*) >= 2
"""

LATE_EVENT_REPORT_SQL = """
SELECT DISTINCT event_id, post_id, created_at, received_at,
       ((epoch_us(received_at) - epoch_us(created_at)) // 1000000)::BIGINT AS lateness_seconds
FROM engagement_events
WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000
"""

SELF_ENGAGEMENT_SQL = """
SELECT e.user_id,
       count(*) FILTER (WHERE e.kind = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE e.kind = 'like')::BIGINT AS likes,
       count(*) FILTER (WHERE e.kind = 'share')::BIGINT AS shares,
       count(*)::BIGINT AS events
FROM engagement_events e JOIN blog_articles a ON a._id = e.post_id AND a.author.id = e.user_id
WHERE e.user_id IS NOT NULL
GROUP BY e.user_id
"""

COMMENT_MODERATION_BY_ARTICLE_SQL = """
SELECT article_id, count(*)::BIGINT AS comments, count(flagged)::BIGINT AS reviewed,
       count(*) FILTER (WHERE flagged)::BIGINT AS flagged,
       CASE WHEN count(flagged) > 0 THEN
         (count(*) FILTER (WHERE flagged))::DOUBLE / count(flagged) END AS flagged_share
FROM blog_comments GROUP BY article_id
"""
