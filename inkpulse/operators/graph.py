"""Graphs over the platform's users: influence through likes and shares, and
communities through comments and replies.

Both run as iterative DataFrame jobs: each round is a join and an aggregation
over edge and node tables, checkpointed into the shared folder so the lineage
stays one round long. Edges are aggregated to one row per pair before the
rounds start, so a very active reader or a very popular author contributes
one row per partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def influence_edges(events: DataFrame, articles: DataFrame) -> DataFrame:
    """Weighted reader -> author edges from likes and shares on known articles.

    Copies of an event count once; self-engagement and anonymous events
    give no edge.
    """
    acts = (
        events.filter(F.col("kind").isin("like", "share") & F.col("user_id").isNotNull())
        .select("event_id", "post_id", "user_id")
        .distinct()
        .groupBy("post_id", "user_id")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    authors = articles.select(F.col("_id").alias("post_id"), F.col("author.id").alias("dst"))
    return (
        acts.join(authors, "post_id")
        .filter(F.col("dst").isNotNull() & (F.col("dst") != F.col("user_id")))
        .groupBy(F.col("user_id").alias("src"), "dst")
        .agg(F.sum("w").cast("double").alias("w"))
    )


def author_influence_rank(events: DataFrame, articles: DataFrame, damping: float = 0.85,
                          tolerance: float = 1e-9, max_rounds: int = 1000) -> DataFrame:
    """PageRank over the weighted reader -> author graph.

    r(v) = (1-d)/N + d * (sum over u->v of r(u) w(u,v) / W(u) + D/N), where D
    is the rank held by nodes without out-edges. Rounds stop when no rank
    moves by more than tolerance relative to its value; since each round
    shrinks the distance to the fixed point by the damping factor, the ranks
    are then within tolerance * d / (1 - d) of it.

    Every round is one job: the new ranks are checkpointed (cutting the
    lineage, which would otherwise double each round) while an observation
    collects the largest move and the dangling mass for the next round.
    """
    edges = influence_edges(events, articles)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("w") / F.col("out_w")).alias("share")
    ).checkpoint()
    nodes = (
        norm.select(F.col("src").alias("user_id"))
        .union(norm.select(F.col("dst").alias("user_id")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("user_id"), F.lit(False).alias("dangling")),
              "user_id", "left")
        .select("user_id", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("user_id", F.lit(None).cast("double").alias("influence"))
    ranks = nodes.select("user_id", "dangling", F.lit(1.0 / n).alias("influence"))
    dangling_mass = ranks.filter("dangling").count() / n
    for rounds in range(1, max_rounds + 1):
        flows = (
            norm.join(ranks.select(F.col("user_id").alias("src"), "influence"), "src")
            .groupBy(F.col("dst").alias("user_id"))
            .agg(F.sum(F.col("influence") * F.col("share")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        updated = (
            ranks.select("user_id", "dangling", F.col("influence").alias("previous"))
            .join(flows, "user_id", "left")
            .select(
                "user_id",
                "dangling",
                "previous",
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("influence"),
            )
        )
        observed = Observation(f"pagerank_round_{rounds}_{id(updated)}")
        ranks = updated.observe(
            observed,
            F.max(F.abs(F.col("influence") - F.col("previous")) / F.col("influence")).alias("moved"),
            F.sum(F.when(F.col("dangling"), F.col("influence"))).alias("dangling_mass"),
        ).drop("previous").checkpoint()
        summary = observed.get
        dangling_mass = summary.get("dangling_mass") or 0.0
        moved = summary.get("moved")
        if moved is not None and moved <= tolerance:
            return ranks.select("user_id", "influence")
    raise RuntimeError(f"ranks still move by more than {tolerance} after {max_rounds} rounds")


def interaction_edges(comments: DataFrame, articles: DataFrame) -> DataFrame:
    """Undirected user pairs: commenter with article author, replier with parent author.

    One row per pair (smaller id first); unresolved references give none.
    """
    article_authors = articles.select(F.col("_id").alias("article_id"), F.col("author.id").alias("b"))
    parent_authors = comments.select(F.col("_id").alias("parent_id"), F.col("author.id").alias("b"))
    writers = comments.select("article_id", "parent_id", F.col("author.id").alias("a"))
    on_articles = writers.join(article_authors, "article_id").select("a", "b")
    on_replies = writers.filter(F.col("parent_id").isNotNull()).join(parent_authors, "parent_id").select("a", "b")
    pairs = on_articles.union(on_replies).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    return pairs.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = _both_ways(edges)
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("m", "u").alias("m")
    )
    return (
        both.join(smallest, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .filter(F.col("u") != F.col("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach u and its smaller neighbours to the smallest of them."""
    both = _both_ways(edges).filter(F.col("v") < F.col("u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    moved = both.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return moved.union(own).filter(F.col("u") != F.col("v"))


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Alternates the large-star and small-star operations (Kiveris et al.,
    2014) until the edge set stops changing; the graph then consists of stars
    centred on each component's smallest node. Rounds grow logarithmically
    with the component diameter.
    """
    current = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        after = _canonical(_small_star(_canonical(_large_star(current)))).checkpoint()
        changed = (
            after.withColumn("new", F.lit(True))
            .join(current.withColumn("old", F.lit(True)), ["u", "v"], "full_outer")
            .filter(F.col("new").isNull() | F.col("old").isNull())
            .limit(1)
            .count()
        )
        current = after
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    both = _both_ways(current)
    return both.groupBy(F.col("u").alias("user_id")).agg(F.min("v").alias("m")).select(
        "user_id", F.least("m", "user_id").alias("component")
    )


def user_interaction_components(comments: DataFrame, articles: DataFrame) -> DataFrame:
    """Communities of users linked by comments on articles and replies to comments."""
    return connected_components(interaction_edges(comments, articles))


# Reference SQL (DuckDB): components by recursive label propagation.

USER_INTERACTION_COMPONENTS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT c.author.id AS a, ar.author.id AS b
  FROM blog_comments c JOIN blog_articles ar ON ar._id = c.article_id
  UNION ALL
  SELECT c.author.id, p.author.id
  FROM blog_comments c JOIN blog_comments p ON p._id = c.parent_id
), e AS (
  SELECT DISTINCT a AS u, b AS v FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
  UNION
  SELECT DISTINCT b, a FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
), walk(node, reach) AS (
  SELECT DISTINCT u, u FROM e
  UNION
  SELECT w.node, e.v FROM walk w JOIN e ON e.u = w.reach
)
SELECT node AS user_id, min(reach) AS component FROM walk GROUP BY node
"""
