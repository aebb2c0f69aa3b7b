"""Declared schemas of the platform's tables, its reports and the lake layout.

Base tables are read with these schemas wherever the storage format does not
carry one (JSON snapshots), so that a misspelt or missing field is caught
instead of being inferred away.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# The instant at which the platform's data set is evaluated when a job is run
# without an explicit as_of.
DEFAULT_AS_OF = datetime(2026, 1, 1, 0, 0, 0, tzinfo=timezone.utc)

# The engagement kinds that the counts recognise, matched exactly (case and
# surrounding spaces matter).
COUNTED_KINDS = ("view", "like", "share")

AUTHOR = T.StructType([T.StructField("id", T.StringType())])

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("password_hash", T.StringType()),
        T.StructField("is_verified", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("last_login_at", T.TimestampType()),
    ]
)

SESSIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

DEVICES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("os_version", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("push_token", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("last_seen_at", T.TimestampType()),
    ]
)

EDIT = T.StructType(
    [T.StructField("by", T.StringType()), T.StructField("at", T.TimestampType())]
)

ARTICLES = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("author", AUTHOR),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("commentsCount", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("createdAt", T.TimestampType()),
        T.StructField("updatedAt", T.TimestampType()),
        T.StructField("edits", T.ArrayType(EDIT)),
    ]
)

COMMENTS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("author", AUTHOR),
        T.StructField("content", T.StringType()),
        T.StructField("createdAt", T.TimestampType()),
        T.StructField("flagged", T.BooleanType()),
    ]
)

EVENT_CONTEXT = T.StructType(
    [
        T.StructField("referrer", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("locale", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("context", EVENT_CONTEXT),
    ]
)

# Upstream name of each table, the lake folder it lands in and its schema.
LAKE_LAYOUT = {
    "users": ("users/users", ACCOUNTS),
    "sessions": ("users/sessions", SESSIONS),
    "articles": ("articles/articles", ARTICLES),
    "comments": ("articles/comments", COMMENTS),
    "events": ("engagement/events", EVENTS),
    "devices": ("engagement/devices", DEVICES),
}

# Reports: declared result types, every field required by the report's users.
TAG_REPORT = T.StructType(
    [T.StructField("rank", T.LongType()), T.StructField("tag", T.StringType())]
)

ARTICLE_REPORT = T.StructType(
    [
        T.StructField("rank", T.LongType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

ACTIVE_USER_REPORT = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("expiration_time", T.TimestampType()),
    ]
)

USER_COUNT_REPORT = T.StructType([T.StructField("user_count", T.LongType())])

TOP_USER_REPORT = T.StructType(
    [
        T.StructField("rank", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("views_received", T.LongType()),
        T.StructField("likes_received", T.LongType()),
        T.StructField("shares_received", T.LongType()),
        T.StructField("comments_received", T.LongType()),
    ]
)

# Fields of each report that its consumers require to be present.
REQUIRED_FIELDS = {
    "top_articles": ("article_id", "author_id", "username", "title"),
    "active_users": ("user_id", "email", "username", "expiration_time"),
    "top_users": ("user_id", "email", "username"),
}


def field_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
