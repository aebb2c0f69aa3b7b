"""Column expressions shared across the views, reports and jobs."""

from inkpulse.functions.columns import (
    as_instant,
    by_tag,
    decay,
    format_ts,
    hours_since,
    kind_counts,
    now,
    parse_ts,
    top_k,
    trending_score,
    with_rank,
    zero_if_null,
)

__all__ = [
    "as_instant",
    "by_tag",
    "decay",
    "format_ts",
    "hours_since",
    "kind_counts",
    "now",
    "parse_ts",
    "top_k",
    "trending_score",
    "with_rank",
    "zero_if_null",
]
