"""Comment threads: the root and depth of every comment, and per-thread stats.

Reply chains have no length limit, so roots are found by pointer jumping:
each round every unresolved comment replaces its ancestor by its ancestor's
ancestor, doubling the distance it has covered. A chain of length L resolves
in about log2(L) rounds, each a join of the unresolved comments with the
current state. Only the comments stepped in a round are checkpointed, so the
lineage stays short and resolved rows are written once. Comments on or above
a cycle never resolve and keep null roots.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _initial_state(comments: DataFrame) -> DataFrame:
    ids = comments.select(F.col("_id").alias("parent_id"), F.lit(True).alias("parent_exists"))
    base = comments.select("_id", "parent_id").join(ids, "parent_id", "left")
    top = F.col("parent_id").isNull() | F.col("parent_exists").isNull()
    return base.select(
        F.col("_id").alias("id"),
        F.when(top, F.col("_id")).otherwise(F.col("parent_id")).alias("anc"),
        F.when(top, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        top.alias("resolved"),
    )


def _jump(pending: DataFrame, state: DataFrame) -> DataFrame:
    """One round: every unresolved comment looks at its ancestor's state."""
    ancestor = state.alias("a")
    return pending.alias("p").join(ancestor, F.col("p.anc") == F.col("a.id"), "left").select(
        F.col("p.id").alias("id"),
        F.col("a.anc").alias("anc"),
        (F.col("p.dist") + F.col("a.dist")).alias("dist"),
        F.coalesce(F.col("a.resolved"), F.lit(False)).alias("resolved"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def comment_thread_roots(comments: DataFrame) -> DataFrame:
    """Every comment with its thread's root comment and its depth below it.

    A comment whose parent is null or missing is a root at depth 0. Comments
    on or above a cycle get a null root and depth. Resolved comments never
    change again, so each round steps and checkpoints only the unresolved
    ones; the resolved rows of every round are kept as they were written.
    """
    state = _initial_state(comments).checkpoint()
    total = state.count()
    settled = [state.filter("resolved")]
    pending = state.filter(~F.col("resolved"))
    waiting = pending.count()
    rounds = 0
    max_rounds = max(1, math.ceil(math.log2(total + 1))) + 1
    while waiting > 0 and rounds < max_rounds:
        stepped = _jump(pending, _union(settled + [pending])).checkpoint()
        settled.append(stepped.filter("resolved"))
        pending = stepped.filter(~F.col("resolved"))
        waiting = pending.count()
        rounds += 1
    resolved = _union(settled).select(
        "id", F.col("anc").alias("root_id"), F.col("dist").alias("depth")
    ).unionByName(
        pending.select("id", F.lit(None).cast("string").alias("root_id"),
                       F.lit(None).cast("long").alias("depth"))
    )
    return comments.select(F.col("_id").alias("comment_id"), "article_id").join(
        resolved.withColumnRenamed("id", "comment_id"), "comment_id"
    )


def comment_thread_stats(comments: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Size, depth, participants and latest activity of every resolved thread."""
    roots = roots if roots is not None else comment_thread_roots(comments)
    threads = roots.filter(F.col("root_id").isNotNull()).join(
        comments.select(
            F.col("_id").alias("comment_id"), F.col("author.id").alias("author_id"), "createdAt"
        ),
        "comment_id",
    )
    stats = threads.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.max("depth").cast("long").alias("max_depth"),
        F.count_distinct("author_id").cast("long").alias("participants"),
        F.max("createdAt").alias("last_at"),
    )
    root_article = comments.select(F.col("_id").alias("root_id"), "article_id")
    return stats.join(root_article, "root_id").select(
        "root_id", "article_id", "comments", "max_depth", "participants", "last_at"
    )


# Reference SQL (DuckDB): a recursive walk up the reply chains.

COMMENT_THREAD_ROOTS_SQL = """
WITH RECURSIVE c AS (
  SELECT x._id, x.article_id,
         CASE WHEN p._id IS NULL THEN NULL ELSE x.parent_id END AS parent_id
  FROM blog_comments x LEFT JOIN blog_comments p ON p._id = x.parent_id
), walk(id, cur, depth) AS (
  SELECT _id, _id, 0 FROM c
  UNION ALL
  SELECT w.id, c.parent_id, w.depth + 1
  FROM walk w JOIN c ON c._id = w.cur
  WHERE c.parent_id IS NOT NULL AND w.depth < (SELECT count(*) FROM c)
), ends AS (
  SELECT w.id, w.cur, w.depth FROM walk w JOIN c ON c._id = w.cur WHERE c.parent_id IS NULL
)
SELECT c._id AS comment_id, c.article_id, ends.cur AS root_id, ends.depth::BIGINT AS depth
FROM c LEFT JOIN ends ON ends.id = c._id
"""

COMMENT_THREAD_STATS_SQL = """
WITH RECURSIVE c AS (
  SELECT x._id, x.article_id, x.author.id AS author_id, x.createdAt,
         CASE WHEN p._id IS NULL THEN NULL ELSE x.parent_id END AS parent_id
  FROM blog_comments x LEFT JOIN blog_comments p ON p._id = x.parent_id
), walk(id, cur, depth) AS (
  SELECT _id, _id, 0 FROM c
  UNION ALL
  SELECT w.id, c.parent_id, w.depth + 1
  FROM walk w JOIN c ON c._id = w.cur
  WHERE c.parent_id IS NOT NULL AND w.depth < (SELECT count(*) FROM c)
), ends AS (
  SELECT w.id, w.cur AS root_id, w.depth FROM walk w JOIN c ON c._id = w.cur
  WHERE c.parent_id IS NULL
)
SELECT e.root_id, r.article_id, count(*)::BIGINT AS comments, max(e.depth)::BIGINT AS max_depth,
       count(DISTINCT c.author_id)::BIGINT AS participants, max(c.createdAt) AS last_at
FROM ends e JOIN c ON c._id = e.id JOIN c r ON r._id = e.root_id
GROUP BY e.root_id, r.article_id
"""
