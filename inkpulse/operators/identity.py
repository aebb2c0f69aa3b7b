"""Changing account ids wherever the tables name them: erasure and merged accounts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkpulse.operators.quality import surface_form
from inkpulse.sources.tables import BlogTables

# Where each table names the account that a row belongs to.
OWNER = {"sessions": "user_id", "devices": "user_id", "events": "user_id", "comments": "author.id", "articles": "author.id"}


def _with_owner(df: DataFrame, path: str, value: Column) -> DataFrame:
    """Set the owner's id, leaving a null struct around it null."""
    column, _, name = path.partition(".")
    return df.withColumn(column, F.col(column).withField(name, value) if name else value)


def move_owner(df: DataFrame, path: str, moves: DataFrame) -> DataFrame:
    """Replace owner ids by the moves (old_id once each, new_id) and add `moved`, 1 where that happened and else 0."""
    joined = df.join(moves, F.col(path) == F.col("old_id"), "left")
    found = F.col("old_id").isNotNull()
    return (
        _with_owner(joined, path, F.when(found, F.col("new_id")).otherwise(F.col(path)))
        .withColumn("moved", found.cast("int")).drop("old_id", "new_id")
    )


def move_editors(articles: DataFrame, moves: DataFrame) -> DataFrame:
    """Replace the ids in the edit history and add `edits_moved`, how many elements that changed.

    Only distinct pairs of article and editor meet the moves; each article gets
    back a map of those of its editors that change.
    """
    editors = articles.select("_id", F.explode(F.array_distinct("edits.by")).alias("old_id")).distinct()
    changes = editors.join(moves, "old_id").groupBy("_id").agg(
        F.map_from_entries(F.collect_list(F.struct("old_id", "new_id"))).alias("_changes")
    )

    def changes_one(edit: Column) -> Column:
        return F.coalesce(F.map_contains_key("_changes", edit["by"]), F.lit(False))

    def changed(edit: Column) -> Column:
        return F.when(changes_one(edit), edit.withField("by", F.col("_changes")[edit["by"]])).otherwise(edit)

    return (
        articles.join(changes, "_id", "left")
        .withColumn("edits_moved", F.coalesce(F.size(F.filter("edits", changes_one)), F.lit(0)))
        .withColumn("edits_moved", F.greatest("edits_moved", F.lit(0)))
        .withColumn("edits", F.transform("edits", changed))
        .drop("_changes")
    )


def marked_for_erasure(tables: BlogTables, ids: DataFrame) -> dict[str, DataFrame]:
    """Every table without the listed accounts (a column id), with flags `removed` and `cleared`.

    Rows that only exist for a listed account are flagged as removed; articles,
    comments and events stay, with the id nulled and flagged as cleared.
    """
    moves = ids.filter("id IS NOT NULL").select(F.col("id").alias("old_id")).distinct().withColumn(
        "new_id", F.lit(None).cast("string")
    )
    accounts = tables.accounts.join(moves.drop("new_id"), F.col("id") == F.col("old_id"), "left")
    out = {"users": accounts.withColumn("moved", F.col("old_id").isNotNull().cast("int")).drop("old_id")}
    for table, path in OWNER.items():
        df = getattr(tables, table)
        out[table] = move_owner(move_editors(df, moves) if table == "articles" else df, path, moves)
    for table, df in out.items():
        gone = table in ("users", "sessions", "devices")
        touched = F.col("moved") + (F.col("edits_moved") if table == "articles" else F.lit(0)) > 0
        out[table] = df.withColumns({"removed": touched if gone else F.lit(False), "cleared": F.lit(False) if gone else touched}).drop(
            "moved", "edits_moved"
        )
    return out


def duplicate_account_moves(accounts: DataFrame) -> DataFrame:
    """Verified accounts to merge (old_id) into the oldest one with their email address (new_id).

    Addresses are compared without surrounding white space and case; null and
    blank ones do not count. Of equally old accounts the smallest id stays.
    """
    known = accounts.filter("is_verified").select("id", "created_at", surface_form("email").alias("email")).filter("email <> ''")
    kept = known.groupBy("email").agg(F.min(F.struct("created_at", "id")).alias("kept"), F.count(F.lit(1)).alias("n"))
    return known.join(kept.filter("n > 1"), "email").filter(F.col("id") != F.col("kept.id")).select(
        F.col("id").alias("old_id"), F.col("kept.id").alias("new_id")
    )


def merged_accounts(tables: BlogTables, moves: DataFrame) -> BlogTables:
    """All tables after the moves: merged accounts are gone, and what they owned names the account that stays."""
    moved = {table: move_owner(getattr(tables, table), path, moves).drop("moved") for table, path in OWNER.items()}
    moved["articles"] = move_editors(moved["articles"], moves).drop("edits_moved")
    gone = moves.select(F.col("old_id").alias("id"))
    return replace(tables, accounts=tables.accounts.join(gone, "id", "left_anti"), **moved)


def moved_references(tables: BlogTables, moves: DataFrame) -> DataFrame:
    """Per merged account, the rows (for edits: elements) that named it, as merged_id, kept_id and a count per table."""
    named = {table: getattr(tables, table).select(F.col(path).alias("old_id")) for table, path in OWNER.items()}
    named["edits"] = tables.articles.select(F.explode("edits.by").alias("old_id"))
    out = moves
    for table in ("sessions", "devices", "articles", "edits", "comments", "events"):
        out = out.join(named[table].groupBy("old_id").agg(F.count(F.lit(1)).alias(table)), "old_id", "left")
    return out.select(F.col("old_id").alias("merged_id"), F.col("new_id").alias("kept_id"),
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in out.columns[2:]])
