"""Related articles by tag overlap (Jaccard similarity of tag sets), exact top n.

Pairing articles through each shared tag would emit every pair inside a
popular tag. Instead every article is looked up through the subsets of its tag
set in a superset index:

* for every non-empty subset C of every article's tag set, the index keeps only
  the n + 1 articles containing C with the smallest (set size, id);
* an article A probes the index with each subset of its own set.

This finds A's exact top n. Let T be in A's top n with overlap C = A ∩ T. Any
other article T' that contains C and comes before T in (size, id) order is at
least as similar to A (its overlap contains C and its set is no larger), and
wins a tie on id. So if T were not among the first n + 1 supersets of C, A would
have n better candidates (A itself being the one extra), a contradiction.

The index keeps n + 1 rows per subset, cut on every map task before the
shuffle (a rank filter over a window), so a tag carried by half of all
articles adds n + 1 rows. The subsets of a set with s tags number 2^s - 1;
articles with more than `max_enumerated` distinct tags are compared exactly by
pairing them through their tags instead (only those articles pair that way).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tag_sets(articles: DataFrame) -> DataFrame:
    """Each article with a non-empty set of distinct non-null tags, sorted."""
    present = F.filter(F.coalesce("tags", F.array()), lambda t: t.isNotNull())
    tags = F.array_sort(F.array_distinct(present))
    return (
        articles.select(F.col("_id").alias("id"), tags.alias("tags"))
        .filter(F.size("tags") > 0)
        .withColumn("size", F.size("tags"))
    )


def _subsets(tags: Column) -> Column:
    """Every non-empty subset of a sorted array, each kept sorted."""
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size(tags)).cast("int") - 1)
    return F.transform(
        masks,
        lambda mask: F.filter(
            tags, lambda tag, i: mask.bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0
        ),
    )


def _jaccard(a: Column, b: Column) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared.cast("double") / (F.size(a) + F.size(b) - shared).cast("double")


def similar_articles(articles: DataFrame, n: int = 5, max_enumerated: int = 12) -> DataFrame:
    """For every tagged article, the n other articles whose tag sets overlap it most.

    Ranked by Jaccard similarity (greater than zero) descending, ties by id.
    """
    sets = tag_sets(articles)
    small = sets.filter(F.col("size") <= max_enumerated)
    large = sets.filter(F.col("size") > max_enumerated)

    by_subset = small.select("id", "tags", "size", F.explode(_subsets(F.col("tags"))).alias("subset"))
    first = Window.partitionBy("subset").orderBy("size", "id")
    index = (
        by_subset.withColumn("pos", F.row_number().over(first))
        .filter(F.col("pos") <= n + 1)
        .select("subset", F.col("id").alias("other"), F.col("tags").alias("other_tags"))
    )
    probes = by_subset.select("id", "tags", "subset")
    from_index = probes.join(index, "subset").select("id", "tags", "other", "other_tags")

    postings = sets.select("id", "tags", F.explode("tags").alias("tag"))
    large_postings = large.select(
        F.col("id").alias("big"), F.col("tags").alias("big_tags"), F.explode("tags").alias("tag")
    )
    paired = postings.join(large_postings, "tag")
    from_large = paired.select(
        "id", "tags", F.col("big").alias("other"), F.col("big_tags").alias("other_tags")
    ).unionByName(
        paired.select(
            F.col("big").alias("id"), F.col("big_tags").alias("tags"),
            F.col("id").alias("other"), F.col("tags").alias("other_tags"),
        )
    )

    candidates = (
        from_index.unionByName(from_large)
        .filter(F.col("id") != F.col("other"))
        .dropDuplicates(["id", "other"])
        .select(
            F.col("id").alias("post_id"),
            F.col("other").alias("similar_id"),
            _jaccard(F.col("tags"), F.col("other_tags")).alias("similarity"),
        )
        .filter(F.col("similarity") > 0)
    )
    best = Window.partitionBy("post_id").orderBy(F.desc("similarity"), F.asc("similar_id"))
    return (
        candidates.withColumn("rank", F.row_number().over(best).cast("long"))
        .filter(F.col("rank") <= n)
        .select("post_id", "rank", "similar_id", "similarity")
    )


# Reference SQL (DuckDB): every pair of articles sharing a tag, ranked.

SIMILAR_ARTICLES_SQL = """
WITH s AS (
  SELECT _id AS id, list_sort(list_distinct(coalesce(tags, []))) AS tags
  FROM blog_articles
), s2 AS (SELECT * FROM s WHERE len(tags) > 0),
pairs AS (
  SELECT a.id AS post_id, b.id AS similar_id,
         len(list_intersect(a.tags, b.tags))::DOUBLE
           / (len(a.tags) + len(b.tags) - len(list_intersect(a.tags, b.tags)))::DOUBLE AS similarity
  FROM s2 a JOIN s2 b ON a.id <> b.id AND len(list_intersect(a.tags, b.tags)) > 0
), ranked AS (
  SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, similar_id)::BIGINT
           AS rank, similar_id, similarity
  FROM pairs
)
SELECT post_id, rank, similar_id, similarity FROM ranked WHERE rank <= 5
"""
