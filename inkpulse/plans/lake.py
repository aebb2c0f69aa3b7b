"""Jobs that land full snapshots of the operational tables in the JSON lake and
read them back.

Every snapshot is a full refresh: written complete into a folder of its own and
then published by a version record, so readers see either the previous snapshot
or the new one, and a rerun after a stop produces the same lake.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from inkpulse.operators.lakeops import merge_changes
from inkpulse.operators.normalize import normalize_documents, normalize_timestamps
from inkpulse.schemas import ACCOUNTS, ARTICLES, LAKE_LAYOUT
from inkpulse.session import lake_root, use_utc
from inkpulse.sources.ingest import read_document_export, read_in_ranges
from inkpulse.sources.lake import Landed, publish, read_snapshot, refresh_snapshot, write_snapshot
from inkpulse.sources.tables import BlogTables, read_table
from inkpulse.sources.versions import LakeVersion, current_version

# Columns of the accounts table that may reach the lake; credentials never do.
PUBLIC_ACCOUNT_COLUMNS = ("id", "email", "username", "is_verified", "created_at", "last_login_at")


# Upstream name of the table that each lake folder holds.
TABLE_OF_FOLDER = {folder: table for table, (folder, _) in LAKE_LAYOUT.items()}


def _landed_rows(spark: SparkSession, landed: list[Landed]) -> DataFrame:
    return spark.createDataFrame(
        [(TABLE_OF_FOLDER[item.folder], item.rows) for item in landed], "table STRING, rows BIGINT"
    )


def write_table(spark: SparkSession, df: DataFrame, table: str, root: str, **options) -> Landed:
    """Write one upstream table's data to its lake folder without publishing it yet."""
    return write_snapshot(spark, df, root, LAKE_LAYOUT[table][0], **options)


def land(spark: SparkSession, df: DataFrame, table: str, root: str,
         run: str | None = None, exact: bool = False) -> Landed:
    """Full refresh of one upstream table's lake folder; exact keeps microseconds."""
    folder, _ = LAKE_LAYOUT[table]
    return refresh_snapshot(spark, df, root, folder, run, exact)


def write_users_sessions(spark: SparkSession, tables_dir: str, root: str,
                         account_columns: tuple[str, ...] | None = None, compression: str = "none") -> list[Landed]:
    accounts = read_table(spark, tables_dir, "accounts")
    if account_columns is not None:
        accounts = accounts.select(*account_columns)
    return [write_table(spark, accounts, "users", root, compression=compression),
            write_table(spark, read_table(spark, tables_dir, "sessions"), "sessions", root, compression=compression)]


def write_articles_comments(spark: SparkSession, tables_dir: str, root: str, compression: str = "none") -> list[Landed]:
    return [write_table(spark, normalize_documents(read_table(spark, tables_dir, name)), name, root, compression=compression)
            for name in ("articles", "comments")]


def write_events_devices(spark: SparkSession, tables_dir: str, root: str, ranges: int = 8,
                         compression: str = "none") -> list[Landed]:
    events = read_in_ranges(read_table(spark, tables_dir, "events"), "event_id", ranges)
    return [write_table(spark, events, "events", root, compression=compression),
            write_table(spark, read_table(spark, tables_dir, "devices"), "devices", root, compression=compression)]


def land_articles_comments(spark: SparkSession, tables_dir: str, root: str) -> list[Landed]:
    landed = write_articles_comments(spark, tables_dir, root)
    publish(spark, root, landed)
    return landed


def land_events_devices(spark: SparkSession, tables_dir: str, root: str, ranges: int = 8) -> list[Landed]:
    landed = write_events_devices(spark, tables_dir, root, ranges)
    publish(spark, root, landed)
    return landed


def snapshot_users_sessions(spark: SparkSession, tables_dir: str, root: str | None = None,
                            account_columns: tuple[str, ...] | None = None) -> DataFrame:
    """Land users/users and users/sessions; one row per table with lines written."""
    spark = use_utc(spark)
    root = root or lake_root(spark)
    landed = write_users_sessions(spark, tables_dir, root, account_columns)
    publish(spark, root, landed)
    return _landed_rows(spark, landed)


def snapshot_articles_comments(spark: SparkSession, tables_dir: str,
                               root: str | None = None) -> DataFrame:
    """Land articles/articles and articles/comments with nesting kept."""
    spark = use_utc(spark)
    root = root or lake_root(spark)
    return _landed_rows(spark, land_articles_comments(spark, tables_dir, root))


def snapshot_events_devices(spark: SparkSession, tables_dir: str, root: str | None = None,
                            ranges: int = 8) -> DataFrame:
    """Land engagement/events (read in event_id ranges) and engagement/devices."""
    spark = use_utc(spark)
    root = root or lake_root(spark)
    return _landed_rows(spark, land_events_devices(spark, tables_dir, root, ranges))


def lake_refresh_all(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Refresh all six snapshots; one row per table with its folder and lines written.

    The three source systems are read concurrently (their Spark jobs share the
    cluster), and all tables are published together once the last is written.
    Restarting after a stop leaves every table with exactly one whole snapshot.
    """
    spark = use_utc(spark)
    landed = refresh_lake(spark, tables_dir, root or lake_root(spark))
    return spark.createDataFrame(
        [(TABLE_OF_FOLDER[item.folder], item.folder, item.rows) for item in landed],
        "table STRING, path STRING, rows BIGINT",
    )


def refresh_lake(spark: SparkSession, tables_dir: str, root: str, keep_replaced: bool = False,
                 compression: str = "none") -> list[Landed]:
    jobs = (write_users_sessions, write_articles_comments, write_events_devices)
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job, spark, tables_dir, root, compression=compression) for job in jobs]
        landed = [item for future in futures for item in future.result()]
    publish(spark, root, landed, keep_replaced=keep_replaced)
    return landed


def lake_tables(spark: SparkSession, root: str, version: LakeVersion | None = None) -> BlogTables:
    """All six tables of one version, by default of the current one.

    The version is looked up once, so the tables belong together whatever is
    published meanwhile.
    """
    version = version or current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no snapshots under {root}")
    return BlogTables(**{
        "accounts" if table == "users" else table: read_snapshot(spark, root, folder, schema, version)
        for table, (folder, schema) in LAKE_LAYOUT.items()
    })


# Paths of the object ids in an exported article.
ARTICLE_OBJECT_IDS = {"_id", "author.id", "edits.by"}


def land_article_export(spark: SparkSession, export: str, root: str | None = None) -> DataFrame:
    """Land the article collection from its Extended JSON export and return the snapshot read back.

    Object ids become hex text and dates timestamps of whole seconds wherever
    they stand in a document. A malformed line fails the run, and the previous
    snapshot stays.
    """
    spark = use_utc(spark)
    root = root or lake_root(spark)
    land(spark, read_document_export(spark, export, ARTICLES, ARTICLE_OBJECT_IDS), "articles", root)
    return scan_lake_table(spark, root, "articles")


def scan_lake_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed table read back with its declared schema."""
    folder, schema = LAKE_LAYOUT[table]
    return read_snapshot(use_utc(spark), root, folder, schema)


def normalize_article_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The articles collection with every timestamp cut to whole seconds."""
    return normalize_timestamps(read_table(use_utc(spark), tables_dir, "articles"))


def privacy_safe_accounts_snapshot(spark: SparkSession, tables_dir: str,
                                   root: str | None = None) -> DataFrame:
    """Land users/users with only the public columns and return it read back."""
    spark = use_utc(spark)
    root = root or lake_root(spark)
    accounts = read_table(spark, tables_dir, "accounts").select(*PUBLIC_ACCOUNT_COLUMNS)
    land(spark, accounts, "users", root)
    public = T.StructType([f for f in ACCOUNTS.fields if f.name in PUBLIC_ACCOUNT_COLUMNS])
    return read_snapshot(spark, root, LAKE_LAYOUT["users"][0], public)


def merge_into_lake_table(spark: SparkSession, root: str, table: str, feed: DataFrame,
                          key: str = "id") -> DataFrame:
    """Merge a change feed into a landed table and publish the result as its snapshot.

    The merged table is written complete before it replaces the folder it was
    read from, so a stop leaves the previous snapshot in place and a replay of
    the same feed yields the same table. Timestamps keep their microseconds.
    """
    folder, schema = LAKE_LAYOUT[table]
    current = read_snapshot(use_utc(spark), root, folder, schema)
    land(spark, merge_changes(current, feed, key), table, root, exact=True)
    return read_snapshot(spark, root, folder, schema)
