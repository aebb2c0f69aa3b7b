"""Landing whole tables in key ranges, so that they load in parallel and a stopped run can resume.

The ranges of a run are written down before the first is read, under
``<root>/_landings``, and every finished range is noted there with its folder.
A run that finds an unfinished one carries on with it. Nothing is published
before all ranges of all tables are there.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkpulse.plans.lake import write_table
from inkpulse.session import lake_root, run_id, use_utc
from inkpulse.sources import storage
from inkpulse.sources.ingest import cut_predicates, key_cuts
from inkpulse.sources.lake import Landed, publish
from inkpulse.sources.tables import read_table
from inkpulse.sources.versions import all_versions

JOURNAL = "_landings"
# Ranges read at the same time; each is a Spark job of its own.
AT_ONCE = 4


def _unfinished(spark: SparkSession, root: str, tables: list[str]) -> str | None:
    """The last run, if it was for the same tables and never published."""
    runs = storage.list_names(spark, f"{root}/{JOURNAL}")
    if not runs:
        return None
    plan = storage.read_text(spark, f"{root}/{JOURNAL}/{runs[-1]}/plan.json")
    if any(version.note.get("landing") == runs[-1] for version in all_versions(spark, root).values()):
        return None
    try:
        return runs[-1] if plan and sorted(json.loads(plan)) == sorted(tables) else None
    except ValueError:
        return None


def land_by_key_range(spark: SparkSession, sources: dict[str, tuple[DataFrame, str]], root: str,
                      ranges: int = 16) -> dict[str, list[Landed]]:
    """Land tables, each given with its key column, in up to `ranges` ranges of about equal size.

    Returns the landed ranges of every table in key order, with the smallest
    and greatest key of each; empty ranges are left out. A resumed run keeps the
    ranges and the finished data of the one that stopped.
    """
    run = _unfinished(spark, root, list(sources))
    if run is None:
        run = run_id()
        cuts = {table: key_cuts(df, key, ranges) for table, (df, key) in sources.items()}
        storage.write_text(spark, f"{root}/{JOURNAL}/{run}/plan.json", json.dumps(cuts))
    else:
        cuts = json.loads(storage.read_text(spark, f"{root}/{JOURNAL}/{run}/plan.json"))

    def land_range(table: str, number: int, predicate: str) -> Landed:
        note = f"{root}/{JOURNAL}/{run}/{table}-{number:05d}.json"
        try:
            done = Landed(**json.loads(storage.read_text(spark, note) or ""))
            if storage.exists(spark, done.path):
                return done
        except ValueError:
            pass  # Not landed yet, or stopped while this was written down.
        df, key = sources[table]
        landed = write_table(
            spark, df.filter(predicate), table, root, run=f"{run}-{number:05d}-{uuid.uuid4().hex[:8]}",
            metrics={"first_key": F.min(key).cast("string"), "last_key": F.max(key).cast("string")},
        )
        storage.write_text(spark, note, json.dumps(vars(landed)))
        return landed

    with ThreadPoolExecutor(max_workers=AT_ONCE) as pool:
        jobs = {
            table: [pool.submit(land_range, table, i, p) for i, p in enumerate(cut_predicates(key, cuts[table]))]
            for table, (_, key) in sources.items()
        }
        landed = {table: [job.result() for job in parts] for table, parts in jobs.items()}
    publish(spark, root, [part for parts in landed.values() for part in parts], note={"landing": run})
    return {table: [part for part in parts if part.rows] for table, parts in landed.items()}


def land_tables_by_key_range(spark: SparkSession, tables_dir: str, root: str | None = None,
                             ranges: int = 16) -> DataFrame:
    """Land the four relational tables by ranges of their first column; one row per range."""
    spark = use_utc(spark)
    keys = {"users": ("accounts", "id"), "sessions": ("sessions", "id"), "events": ("events", "event_id"),
            "devices": ("devices", "id")}
    sources = {table: (read_table(spark, tables_dir, role), key) for table, (role, key) in keys.items()}
    landed = land_by_key_range(spark, sources, root or lake_root(spark), ranges)
    rows = [(table, i, part.metrics["first_key"], part.metrics["last_key"], part.rows)
            for table, parts in landed.items() for i, part in enumerate(parts, 1)]
    return spark.createDataFrame(rows, "table STRING, range_no BIGINT, first_key STRING, last_key STRING, rows BIGINT")
