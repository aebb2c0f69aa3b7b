"""The JSON lake: snapshots as newline-delimited JSON, reports as CSV.

A snapshot is written into a folder of its own and counts once a version record
names it (see `versions`), so a failed or stopped run leaves the previous
snapshot readable and never a partial file set. The folder it replaces is moved
out of the lake, to ``<root>-retired``, rather than deleted, so nothing under the
lake root holds columns that a newer snapshot left out; retention of retired
snapshots is left to the lake's operator.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkpulse.operators.normalize import normalize_timestamps
from inkpulse.session import run_id
from inkpulse.sources import versions

# Text form of every timestamp in the lake: whole seconds, UTC.
LAKE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Merged tables keep microseconds; snapshots of both forms can be read.
EXACT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
READ_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Stands for null while a stored report is read; no stored text holds it.
ABSENT = "\u0000"
# Text form of timestamps in stored reports: microseconds kept, UTC.
RESULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_ndjson(df: DataFrame, path: str, mode: str = "errorifexists",
                 timestamps: str = LAKE_TIMESTAMP_FORMAT, compression: str = "none") -> None:
    """One UTF-8 JSON object per row, null fields written as explicit nulls."""
    (
        df.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("timestampFormat", timestamps)
        .option("timestampNTZFormat", timestamps)
        .option("timeZone", "UTC")
        .option("encoding", "UTF-8")
        .option("compression", compression)
        .json(path)
    )


def read_ndjson(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema, failing on any malformed line."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampFormat", READ_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", READ_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("encoding", "UTF-8")
        .json(path)
    )


@dataclass(frozen=True)
class Landed:
    """A table's data written to the lake: its folder, where the lines are and how many."""

    folder: str
    path: str
    rows: int
    metrics: dict = field(default_factory=dict)


def write_snapshot(spark: SparkSession, df: DataFrame, root: str, folder: str,
                   run: str | None = None, exact: bool = False,
                   metrics: dict[str, Column] | None = None, compression: str = "none") -> Landed:
    """Write df as JSON lines into a new folder of a table, which no reader sees yet.

    Timestamps are cut to whole seconds unless exact. Readers also take files
    written with gzip as compression, which are several times smaller. The line count and any further
    aggregates asked for are observed while writing, so the data is read once.
    """
    run = run or run_id()
    path = f"{root}/{folder}/run={run}"
    observed = Observation(f"landed_{uuid.uuid4().hex}")
    rows_to_land = df if exact else normalize_timestamps(df)
    asked = [value.alias(name) for name, value in (metrics or {}).items()]
    counted = rows_to_land.observe(observed, F.count(F.lit(1)).alias("rows"), *asked)
    write_ndjson(counted, path, timestamps=EXACT_TIMESTAMP_FORMAT if exact else LAKE_TIMESTAMP_FORMAT, compression=compression)
    found = dict(observed.get)
    return Landed(folder, path, int(found.pop("rows", 0)), found)


def publish(spark: SparkSession, root: str, landed: list[Landed], note: dict | None = None,
            keep_replaced: bool = False) -> versions.LakeVersion:
    """Make written data the current snapshots of their tables, all at once.

    A table's snapshot is everything written for it here. What it replaces
    leaves the lake, unless earlier versions are to stay readable.
    """
    tables: dict[str, list[str]] = {}
    for item in landed:
        tables.setdefault(item.folder, []).append(item.path.removeprefix(f"{root}/"))
    version = versions.commit(spark, root, tables, note)
    if not keep_replaced:
        versions.retire(spark, root, list(tables))
    return version


def refresh_snapshot(spark: SparkSession, df: DataFrame, root: str, folder: str,
                     run: str | None = None, exact: bool = False) -> Landed:
    """Replace the snapshot of one table by all rows of df."""
    landed = write_snapshot(spark, df, root, folder, run, exact)
    publish(spark, root, [landed])
    return landed


def read_snapshot(spark: SparkSession, root: str, folder: str, schema: T.StructType,
                  version: versions.LakeVersion | None = None) -> DataFrame:
    """A landed snapshot as a typed table (declared schema, fail on bad lines), by default the current one."""
    version = version or versions.current_version(spark, root)
    if version is None or folder not in version.tables:
        raise FileNotFoundError(f"no snapshot of {folder} under {root}")
    return read_ndjson(spark, [f"{root}/{path}" for path in version.tables[folder]], schema)


def _csv_options(io):
    return (
        io.option("header", "true")
        .option("timestampFormat", RESULT_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", RESULT_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
    )


def write_result(df: DataFrame, root: str, name: str, run: str | None = None) -> tuple[str, int]:
    """Store a report as CSV with a header in a new folder; returns (path, rows).

    Every run gets its own folder under ``<root>/query-results/<name>/`` and an
    existing folder is never overwritten.
    """
    run = run or run_id()
    path = f"{root}/query-results/{name}/{run}"
    observed = Observation(f"result_{name}_{run.replace('-', '_')}")
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    _csv_options(counted.write.mode("errorifexists")).csv(path)
    return path, int(observed.get.get("rows", 0))


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored report read back with its declared types.

    The files write a null as an empty field and an empty text as ``""``. The
    reader tells them apart only if its sign for null is not the empty text.
    """
    return _csv_options(spark.read.schema(schema)).option("multiLine", "true").option(
        "mode", "FAILFAST"
    ).option("nullValue", ABSENT).csv(path)
