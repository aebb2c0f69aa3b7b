"""Exact duplicates: documents with the same text apart from the case of A-Z."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkpulse.llm.storage import corpus_table, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: str | Column) -> Column:
    """The text with A-Z in lower case; null becomes empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(column.cast("string"), F.lit("")), UPPER, LOWER)


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id",
                     text_column: str = "text",
                     hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Which document of each group of equal texts stays.

    Documents are grouped by a 128-bit hash of their text. The texts of hashes
    that occur more than once are then compared as they are: they are grouped
    by hash and text, which Spark does within each task first, so of many
    copies one text per task is moved. Different texts under one hash become
    groups of their own, told apart by their SHA-256.

    Returns one row per input row: the id, keep_id (the smallest or largest id
    of the group), group_size, kept (true for exactly one row of a group, also
    when rows are repeated or ids are null) and text_sha256 of the normalised
    text. Null texts count as empty.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    texts = docs.select(F.col(id_column).alias("id"), normalised(text_column).alias("body"))
    rows = saved(
        texts.select("id", hashed(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256"),
                     F.monotonically_increasing_id().alias("row")),
        "content-hashes",
    )
    repeated = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    compared = (
        texts.select(hashed(F.col("body")).alias("hash"), "body")
        .join(repeated, "hash", "left_semi")
        .groupBy("hash", "body").agg(F.count(F.lit(1)).alias("group_size"))
        .groupBy("hash", F.sha2("body", 256).alias("text_sha256"))
        .agg(F.sum("group_size").alias("group_size"), F.count(F.lit(1)).alias("texts"))
    )
    checked = compared.select(
        "hash", "text_sha256",
        F.when(F.col("texts") > 1, F.raise_error(F.lit("two texts share their SHA-256")).cast("long"))
        .otherwise(F.col("group_size")).alias("group_size"),
    ).filter("group_size > 1")
    best, row_of_best = (F.min, F.min_by) if keep == "smallest" else (F.max, F.max_by)
    keepers = rows.groupBy("hash", "text_sha256").agg(
        best("id").alias("keep_id"),
        F.coalesce(row_of_best("row", "id"), F.min("row")).alias("keep_row"),
    )
    groups = saved(checked.join(keepers, ["hash", "text_sha256"]), "duplicate-groups")
    single = F.col("group_size").isNull()
    return rows.join(groups, ["hash", "text_sha256"], "left").select(
        F.col("id").alias(id_column),
        F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """The documents with one row of every group of equal texts, all columns kept, whatever their names."""
    decisions = saved(exact_duplicates(docs, keep, id_column, text_column), "duplicate-decisions")
    key = [F.col(id_column).alias("of_id"), F.col("text_sha256").alias("of_text")]
    rows = docs.select(F.struct(docs.columns).alias("doc"), F.col(id_column).alias("id"),
                       F.sha2(normalised(text_column), 256).alias("sha"))
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("sha") == F.col("of_text"))
    dropped = decisions.filter("not kept").select(*key).distinct()
    # Repeated rows share id and text, so one of them may stay while the others go.
    partly = decisions.filter("kept").select(*key).join(dropped, ["of_id", "of_text"], "left_semi")
    rest = rows.join(dropped, same, "left_anti").select("doc")
    one_each = rows.join(partly, same).dropDuplicates(["of_id", "of_text"]).select("doc")
    return rest.union(one_each).select("doc.*")


def equal_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts of the documents table; the largest id of each group stays."""
    return exact_duplicates(corpus_table(spark, tables_dir, "documents"), keep="largest")


# Reference SQL (DuckDB). lower() also changes letters outside A-Z, so translate() is used.

EQUAL_TEXT_GROUPS_SQL = """
WITH d AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
  doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
