"""Reading the operational stores: relational tables over JDBC, document
collections from Extended JSON exports (or the MongoDB connector where it is
installed), and any table in parallel ranges of a numeric key.

Relational reads are split into ranges of a key so that many tasks read at
once; a single JDBC query would run as one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkpulse.operators.normalize import conform_to, extended_json_schema, normalize_documents


def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """SQL predicates that split a key into parts ranges covering every value.

    The first range also takes values below lower and nulls, the last one
    values above upper, so each row matches exactly one predicate.
    """
    parts = max(1, int(parts))
    if upper < lower:
        lower, upper = upper, lower
    step = max(1, -(-(upper - lower + 1) // parts))
    cuts = [lower + i * step for i in range(1, parts) if lower + i * step <= upper]
    if not cuts:
        return [f"{column} IS NOT NULL OR {column} IS NULL"]
    predicates = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    predicates += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    predicates.append(f"{column} >= {cuts[-1]}")
    return predicates


def key_bounds(df: DataFrame, column: str) -> tuple[int, int] | None:
    """Smallest and largest value of a numeric key (one aggregate over one column)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_in_ranges(df: DataFrame, column: str, parts: int) -> DataFrame:
    """The table as the union of parts scans, each over one range of the key.

    Each range filter is pushed into its scan; on a log written in key order
    the scans touch disjoint row groups, and together they read every row
    exactly once.
    """
    bounds = key_bounds(df, column)
    if bounds is None:
        return df
    scans = [df.filter(p) for p in range_predicates(column, bounds[0], bounds[1], parts)]
    out = scans[0]
    for scan in scans[1:]:
        out = out.unionByName(scan)
    return out


def key_cuts(df: DataFrame, column: str, parts: int, sample_rows: int = 100_000) -> list:
    """Keys that cut a table into up to `parts` ranges of about equal size, for keys of any type.

    They are quantiles of a random sample of `sample_rows` keys (of all keys in
    a smaller table), so gaps between keys do not matter. Text is ordered by
    code point. Keys with quotes or backslashes are not chosen, so that every
    SQL dialect reads the predicates alike.
    """
    keys = df.select(F.col(column).alias("key")).filter(F.col("key").isNotNull())
    rows = keys.count()
    if rows > sample_rows:
        keys = keys.sample(sample_rows / rows, seed=17)
    ordered = sorted(row["key"] for row in keys.collect())
    cuts = [ordered[i * len(ordered) // parts] for i in range(1, parts)] if ordered else []
    return sorted({c for c in cuts if c > ordered[0] and not ("'" in str(c) or "\\" in str(c))})


def cut_predicates(column: str, cuts: list) -> list[str]:
    """SQL predicates for the ranges between cuts; each row, nulls included, matches exactly one.

    Every range also excludes the ones before it, so this holds even in a
    database that orders text in another way than the cuts.
    """
    quoted = [f"'{c}'" if isinstance(c, str) else str(c) for c in cuts]
    below = [f"{column} < {c}" for c in quoted]
    beyond = [f"{column} >= {c}" for c in quoted]
    ranges = [" AND ".join([*beyond[:i], *below[i:i + 1]]) for i in range(len(cuts) + 1)]
    return [f"({ranges[0] or '1 = 1'}) OR {column} IS NULL", *ranges[1:]]


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                    parts: int = 1) -> DataFrame:
    """A relational table over JDBC, read in parallel ranges of partition_column.

    Without explicit bounds they are asked of the database first. Spark's
    ranged read leaves the first and last range open, so no row is missed.
    """
    properties = dict(properties or {})
    if partition_column is None or parts <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    if bounds is None:
        probe = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=properties,
        ).first()
        if probe is None or probe["lo"] is None:
            return spark.read.jdbc(url, table, properties=properties)
        bounds = (int(probe["lo"]), int(probe["hi"]) + 1)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
        numPartitions=parts, properties=properties,
    )


def read_jdbc_by_text_key(spark: SparkSession, url: str, table: str, key: str, parts: int,
                          properties: dict | None = None) -> DataFrame:
    """A relational table over JDBC whose key is text, read in `parts` ranges at once.

    The key column is read first, in one task, to choose the ranges.
    """
    properties = dict(properties or {})
    keys = spark.read.jdbc(url, f"(SELECT {key} FROM {table}) k", properties=properties)
    return spark.read.jdbc(url, table, predicates=cut_predicates(key, key_cuts(keys, key, parts)), properties=properties)


def read_document_export(spark: SparkSession, path: str, schema: T.StructType,
                         object_ids: set[str]) -> DataFrame:
    """An Extended JSON export of a collection as flat typed rows.

    object_ids are the paths of all object ids, such as ``_id`` or ``author.id``.

    ``{"$oid": ...}`` wrappers become hex text and ``{"$date": ...}`` wrappers
    timestamps cut to whole seconds; malformed lines fail the read.
    """
    raw = spark.read.schema(extended_json_schema(schema, object_ids)).option(
        "mode", "FAILFAST"
    ).json(path)
    return conform_to(normalize_documents(raw), schema)


def read_mongodb(spark: SparkSession, uri: str, database: str, collection: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """A collection through the MongoDB Spark connector, when it is installed."""
    reader = spark.read.format("mongodb").option("connection.uri", uri).option(
        "database", database
    ).option("collection", collection)
    if schema is not None:
        reader = reader.schema(schema)
    return normalize_documents(reader.load())
