"""Reading the platform's tables from a warehouse folder.

Each table is one Parquet dataset named after the table. Reads are lazy:
Catalyst prunes the columns and pushes the filters of whatever query uses them
into the scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inkpulse.session import shared_root

BATCH_BYTES = 4_000_000

# File names of the six operational tables in a warehouse folder.
TABLE_NAMES = {
    "accounts": "blog_accounts",
    "sessions": "blog_sessions",
    "devices": "blog_devices",
    "articles": "blog_articles",
    "comments": "blog_comments",
    "events": "engagement_events",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, role: str) -> DataFrame:
    """One table by its role: accounts, sessions, devices, articles, comments or events."""
    return spark.read.parquet(table_path(tables_dir, TABLE_NAMES[role]))


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table into a new folder on the shared storage and read it back.

    This cuts the lineage: what it took to make the rows is not done again for
    each use or after the loss of an executor. Readers take only the columns
    they need.
    """
    path = f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """mapInArrow with batches of about BATCH_BYTES instead of 10,000 rows.

    Ten thousand long texts would fill the memory of a task several times over.
    The session keeps the setting, since the job may run later.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


@dataclass(frozen=True)
class BlogTables:
    """The six operational tables of the platform as DataFrames."""

    accounts: DataFrame
    sessions: DataFrame
    devices: DataFrame
    articles: DataFrame
    comments: DataFrame
    events: DataFrame

    def by_upstream_name(self) -> dict[str, DataFrame]:
        """The tables under the names the platform's SQL uses."""
        return {
            "users": self.accounts,
            "sessions": self.sessions,
            "articles": self.articles,
            "comments": self.comments,
            "events": self.events,
            "devices": self.devices,
        }


def read_tables(spark: SparkSession, tables_dir: str) -> BlogTables:
    """All six tables of a warehouse folder (lazily; nothing is scanned yet)."""
    return BlogTables(**{role: read_table(spark, tables_dir, role) for role in TABLE_NAMES})
