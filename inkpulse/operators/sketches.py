"""Approximate answers in bounded memory: distinct counts (HyperLogLog++),
score quantiles (Greenwald-Khanna) and heavy-hitter posts (Misra-Gries).

Every sketch is built per partition and merged, so no task ever holds more
than its own sketch, whatever the skew of the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.operators.reports import unexpired

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 100_000


def approx_active_user_count(sessions: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Estimated distinct users holding an unexpired session."""
    return unexpired(sessions, as_of).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("long").alias("user_count")
    )


def approx_distinct_viewers_post(events: DataFrame) -> DataFrame:
    """Estimated distinct signed-in viewers per post."""
    views = events.filter(
        (F.col("kind") == "view") & F.col("post_id").isNotNull() & F.col("user_id").isNotNull()
    )
    return views.groupBy("post_id").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("long").alias("viewers")
    )


def approx_score_quantiles(post_scores: DataFrame,
                           quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of the non-null trending scores; no rows when there are none."""
    sketch = post_scores.filter(F.col("score").isNotNull()).agg(
        F.percentile_approx("score", list(quantiles), QUANTILE_ACCURACY).alias("s"),
        F.count(F.lit(1)).alias("n"),
    )
    return sketch.filter(F.col("n") > 0).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]), "s")).alias("z")
    ).select(F.col("z.0").alias("q"), F.col("z.s").alias("score"))


def _misra_gries(counters: int):
    """Per partition: a Misra-Gries summary of at most `counters` keys, plus the row count.

    Each Arrow batch is counted with value_counts and folded into the
    summary; whenever it holds more than `counters` keys, the (counters+1)-th
    largest count is subtracted from all and non-positive keys are dropped.
    Every kept estimate undercounts its key by at most n / (counters + 1).
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            summary = summary.add(batch["post_id"].value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        rows = pd.DataFrame(
            {"post_id": summary.index.astype(str), "n": summary.values.astype("int64")}
        )
        rows["seen"] = 0
        total = pd.DataFrame({"post_id": [None], "n": [0], "seen": [seen]})
        yield pd.concat([rows, total], ignore_index=True)

    return summarise


def approx_heavy_hitter_posts(events: DataFrame, share: float = 0.01,
                              error: float = 0.001) -> DataFrame:
    """Posts holding more than share of all views, with estimated view counts.

    One pass of per-partition Misra-Gries summaries; summing them gives
    estimates that undercount by at most V / (k + 1) with k = ceil(2 / error),
    half the allowed error. A post is reported when its estimate exceeds
    (share - error / 2) * V: every post above share is, none below share - error.
    """
    counters = math.ceil(2.0 / error)
    views = events.filter((F.col("kind") == "view") & F.col("post_id").isNotNull()).select("post_id")
    summaries = views.mapInPandas(
        _misra_gries(counters), "post_id string, n long, seen long"
    ).persist()
    try:
        total = summaries.agg(F.sum("seen")).first()[0] or 0
        threshold = (share - error / 2.0) * total
        return (
            summaries.filter(F.col("post_id").isNotNull())
            .groupBy("post_id")
            .agg(F.sum("n").cast("long").alias("views"))
            .filter(F.col("views") > F.lit(threshold))
            .checkpoint()
        )
    finally:
        summaries.unpersist()


# Reference SQL (DuckDB) for the exact values the estimates approximate.

EXACT_ACTIVE_USER_COUNT_SQL = """
SELECT count(DISTINCT user_id)::BIGINT AS user_count
FROM blog_sessions WHERE expires_at > TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

EXACT_DISTINCT_VIEWERS_POST_SQL = """
SELECT post_id, count(DISTINCT user_id)::BIGINT AS viewers
FROM engagement_events
WHERE kind = 'view' AND post_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY post_id
"""

EXACT_POST_VIEWS_SQL = """
SELECT post_id, count(*)::BIGINT AS views
FROM engagement_events WHERE kind = 'view' AND post_id IS NOT NULL
GROUP BY post_id
"""
