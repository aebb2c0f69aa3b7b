"""Maintaining lake tables: incremental appends that land each event once,
merges of account change feeds, and diffs between two snapshots.

Progress is recorded in marker files beside the data, and data folders are
published by a single move once complete, so a job stopped at any point can be
run again with the same outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkpulse.session import run_id
from inkpulse.sources import storage
from inkpulse.sources.ingest import key_bounds


def read_append_table(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All published batches of an append-only table (hidden folders skipped)."""
    if not storage.list_names(spark, table_path):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(table_path)
    )


def append_new_events(spark: SparkSession, batch: DataFrame, table_path: str,
                      batch_id: str) -> int:
    """Append the events of one batch that the table does not hold yet.

    A batch whose progress marker exists was applied before and is skipped.
    Otherwise the batch's copies collapse to one row per event_id, events
    already landed (looked up only within the batch's event_id range, so
    Parquet statistics skip older files) are removed, and the rest is written
    sorted by event_id into a staging folder that is then published. The
    marker is written last; a stop before it only means the batch is
    re-checked, and finds nothing new, on the next run.
    """
    marker = f"{table_path}/_progress/{batch_id}"
    if storage.exists(spark, marker):
        return 0
    schema = batch.schema
    bounds = key_bounds(batch, "event_id")
    if bounds is None:
        storage.write_text(spark, marker, "0")
        return 0
    landed = read_append_table(spark, table_path, schema).select("event_id").filter(
        F.col("event_id").between(bounds[0], bounds[1])
    )
    fresh = (
        batch.distinct()
        .join(landed, "event_id", "left_anti")
        .select(*schema.fieldNames())
    )
    run = run_id()
    staged = f"{table_path}/_staging/{batch_id}-{run}"
    observed = Observation(f"appended_{run.replace('-', '_')}")
    fresh.sortWithinPartitions("event_id").observe(
        observed, F.count(F.lit(1)).alias("rows")
    ).write.parquet(staged)
    written = int(observed.get.get("rows", 0))
    storage.rename(spark, staged, f"{table_path}/batch-{batch_id}-{run}")
    storage.write_text(spark, marker, str(written))
    return written


def _latest_change(feed: DataFrame, key: str) -> DataFrame:
    """Per key, the change with the greatest changed_at; a delete wins a tie."""
    columns = [c for c in feed.columns if c != key]
    order = F.struct(F.col("changed_at"), (F.col("op") == "delete").alias("is_delete"))
    return feed.groupBy(key).agg(
        F.max_by(F.struct(*columns), order).alias("change")
    ).select(key, "change.*")


def merge_changes(target: DataFrame, feed: DataFrame, key: str = "id") -> DataFrame:
    """Apply a change feed (op 'upsert' or 'delete', changed_at, row columns) by key.

    Only the winning change of each key meets the target, so a key changed
    many times reaches the join as one row. Upserts replace every column
    (nulls included), deletes remove the key, untouched keys keep their row.
    Applying the same feed again gives the same table.
    """
    columns = target.columns
    winners = _latest_change(feed, key)
    merged = target.alias("t").join(winners.alias("w"), key, "full_outer")
    has_change = F.col("w.op").isNotNull()
    kept = merged.filter(~has_change | (F.col("w.op") == "upsert"))
    return kept.select(
        *[
            (F.col(key) if c == key else F.when(has_change, F.col(f"w.{c}")).otherwise(F.col(f"t.{c}")))
            .cast(target.schema[c].dataType)
            .alias(c)
            for c in columns
        ]
    )


def _differs(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def diff_snapshots(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Keys added, removed or changed between two snapshots of one table.

    Values compare exactly, with two nulls equal; keys with identical rows
    are absent.
    """
    columns = [c for c in old.columns if c != key]
    joined = old.select(key, F.struct(*columns).alias("o"), F.lit(True).alias("in_old")).join(
        new.select(key, F.struct(*columns).alias("n"), F.lit(True).alias("in_new")),
        key,
        "full_outer",
    )
    changed = F.lit(False)
    for c in columns:
        changed = changed | _differs(F.col(f"o.{c}"), F.col(f"n.{c}"))
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(changed, "changed")
    )
    return joined.select(key, change.alias("change")).filter(F.col("change").isNotNull())
