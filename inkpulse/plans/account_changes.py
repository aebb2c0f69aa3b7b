"""Jobs that change accounts in all six tables of the lake at once.

They write every table anew beside the one it replaces, so the lines are compressed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from inkpulse.operators.identity import duplicate_account_moves, marked_for_erasure, merged_accounts, moved_references
from inkpulse.plans.landing import JOURNAL
from inkpulse.plans.lake import lake_tables, write_table
from inkpulse.schemas import LAKE_LAYOUT
from inkpulse.session import lake_root, run_id, use_utc
from inkpulse.sources import storage
from inkpulse.sources.lake import publish
from inkpulse.sources.tables import BlogTables, read_tables
from inkpulse.sources.versions import current_version, replaced_folders, retire

FOLDERS = [folder for folder, _ in LAKE_LAYOUT.values()]
COMPRESSION = "gzip"


def _clear_out(spark: SparkSession, root: str) -> None:
    """Take everything out of the lake but the current version: replaced data and notes of landed key ranges."""
    retire(spark, root, FOLDERS)
    if storage.exists(spark, f"{root}/{JOURNAL}"):
        storage.rename(spark, f"{root}/{JOURNAL}", f"{root.rstrip('/')}-retired/{JOURNAL}/{run_id()}")


def erase_accounts(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Erase accounts (a column id) from the lake; one row per table with rows removed, cleared and remaining.

    Accounts, sessions and devices go; articles, comments and events stay
    without the id. All tables change together, so a stop before that leaves
    the lake as it was. Afterwards every replaced folder leaves the lake; a run
    with the same list finishes that if it was stopped, and returns the counts
    of the run that did the work. **The replaced data lies under
    ``<root>-retired`` until the lake's operator deletes it**, as this library
    deletes nothing; the erasure is complete only then.
    """
    spark = use_utc(spark)
    listed = ids.filter("id IS NOT NULL").select("id").distinct().agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("id")), F.bit_xor(F.xxhash64(F.reverse("id")))
    ).first()
    digest, schema = "/".join(map(str, listed)), "table STRING, removed BIGINT, cleared BIGINT, remaining BIGINT"
    version = current_version(spark, root)
    if version and version.note.get("erased") == digest and replaced_folders(spark, root, FOLDERS):
        _clear_out(spark, root)
        return spark.createDataFrame([tuple(row) for row in version.note["counts"]], schema)
    landed, counts = [], []
    for table, marked in marked_for_erasure(lake_tables(spark, root, version), ids).items():
        seen = Observation(f"erased_{uuid.uuid4().hex}")
        counted = marked.observe(seen, F.count_if("removed").alias("removed"), F.count_if("cleared").alias("cleared"))
        kept = counted.filter("NOT removed").drop("removed", "cleared")
        landed.append(write_table(spark, kept, table, root, exact=True, compression=COMPRESSION))
        counts.append((table, seen.get["removed"], seen.get["cleared"], landed[-1].rows))
    publish(spark, root, landed, note={"erased": digest, "counts": counts}, keep_replaced=True)
    _clear_out(spark, root)
    return spark.createDataFrame(counts, schema)


def write_lake(spark: SparkSession, tables: BlogTables, root: str) -> None:
    """Publish all six tables together, timestamps as they are."""
    publish(spark, root, [write_table(spark, df, table, root, exact=True, compression=COMPRESSION)
                          for table, df in tables.by_upstream_name().items()])


def merge_accounts(spark: SparkSession, tables: BlogTables, root: str) -> DataFrame:
    """Merge verified accounts that share an email address and publish all tables in the lake.

    Returns one row per merged account with the rows that named it. The tables
    may come from the lake itself; they are read in full before they are replaced.
    """
    spark = use_utc(spark)
    moves = duplicate_account_moves(tables.accounts).checkpoint()
    moved = moved_references(tables, moves).checkpoint()
    write_lake(spark, merged_accounts(tables, moves), root)
    return moved


def merge_duplicate_accounts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the duplicate accounts of the platform's tables and land the result in the lake."""
    spark = use_utc(spark)
    return merge_accounts(spark, read_tables(spark, tables_dir), root or lake_root(spark))
