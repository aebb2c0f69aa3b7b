"""Column expressions shared by the views and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkpulse.schemas import COUNTED_KINDS


def kind_counts(kind: str | Column = "kind") -> list[Column]:
    """views, likes and shares: rows whose kind equals each counted kind exactly.

    Rows of any other kind, or of a null kind, add zero but still belong to
    their group, so nothing is filtered before grouping.
    """
    kind_col = F.col(kind) if isinstance(kind, str) else kind
    return [F.count_if(kind_col == k).alias(f"{k}s") for k in COUNTED_KINDS]


def zero_if_null(col: str | Column) -> Column:
    """A count that is absent after an outer join counts as zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def as_instant(value: datetime | str) -> datetime:
    """A zone-aware instant; text and naive datetimes are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value


def now(as_of: datetime | str | None = None) -> Column:
    """The evaluation instant: the given as_of, or the time the query runs."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_instant(as_of))


def hours_since(col: str | Column, as_of: datetime | str | None = None) -> Column:
    """Whole hours elapsed from col to the instant, truncated toward zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("HOUR", c, now(as_of))


def decay(hours: Column) -> Column:
    """(hours + 2) ^ 1.5, undefined (null) where the base is not positive."""
    base = hours + F.lit(2)
    return F.when(base > 0, F.pow(base.cast("double"), F.lit(1.5)))


def trending_score(views: Column, likes: Column, shares: Column,
                   comments: Column, hours: Column) -> Column:
    """(0.1*views + likes + 2*shares + 1.5*comments) / (hours + 2) ^ 1.5.

    The weights are applied in whole tenths so that the numerator is exact;
    a null comment counter or age gives a null score.
    """
    tenths = views + F.lit(10) * likes + F.lit(20) * shares + F.lit(15) * comments
    return (tenths.cast("double") / F.lit(10.0)) / decay(hours)


def format_ts(col: str | Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss' text in the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def parse_ts(col: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.ffffff]' text, or ISO-8601 text, to a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_timestamp(c)


def by_tag(df: DataFrame, tags: str = "tags", alias: str = "tag") -> DataFrame:
    """One row per element of the tags array: null or empty arrays give none."""
    return df.select("*", F.explode(tags).alias(alias))


def with_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in the given order.

    Use only on a result already cut to a bounded size (a top-k), since a
    window without partitions runs in a single task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k(df: DataFrame, k: int, *order: Column, name: str = "rank") -> DataFrame:
    """The first k rows in the given order with their rank.

    ``orderBy(...).limit(k)`` plans as a partial top-k per partition followed
    by a merge of k rows each, never a full sort.
    """
    return with_rank(df.orderBy(*order).limit(k), *order, name=name)


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a small, bounded result (a top-k) to a large lookup table.

    The result's keys are broadcast (their number is bounded by the result)
    and matched while the table is scanned, so the large table is never
    shuffled; the matches then join back to the result, keeping rows without
    a match.
    """
    keys = rows.select(key).filter(F.col(key).isNotNull()).distinct()
    matched = table.join(F.broadcast(keys), key)
    return rows.join(matched, key, "left")
