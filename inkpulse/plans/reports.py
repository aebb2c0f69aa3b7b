"""Jobs that answer the platform's reports and store each result as CSV under
``query-results``, plus the batch that runs all six at one instant.

Each report job materialises its result once, stores it and returns the typed
rows, so the data is computed once.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkpulse.functions.columns import as_instant
from inkpulse.operators import reports, views
from inkpulse.operators.normalize import conform_to
from inkpulse.plans.lake import lake_tables, refresh_lake
from inkpulse.plans.views import register_views
from inkpulse.schemas import (
    ACTIVE_USER_REPORT,
    ARTICLE_REPORT,
    DEFAULT_AS_OF,
    LAKE_LAYOUT,
    REQUIRED_FIELDS,
    TAG_REPORT,
    TOP_USER_REPORT,
    USER_COUNT_REPORT,
)
from inkpulse.session import lake_root, results_root, run_id, use_utc
from inkpulse.sources.lake import read_result, write_result
from inkpulse.sources.tables import BlogTables, read_tables


def _store(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType,
           results: str | None, run: str | None = None,
           strict: bool = False) -> tuple[DataFrame, str, int]:
    """Materialise a report once (checkpointed into the shared folder), store
    it as CSV from there and return the typed rows.

    When strict, a row missing one of the report's required fields fails the
    job before anything is stored."""
    if strict:
        df = reports.conform(df, schema, strict=True, required=REQUIRED_FIELDS.get(name, ()))
    report = conform_to(df, schema).checkpoint()
    path, rows = write_result(report, results or results_root(spark), name, run)
    return report, path, rows


def _report(spark: SparkSession, t: BlogTables, name: str, as_of, scores: DataFrame | None,
            k: int | None = None):
    size = {} if k is None else {"k": k}
    if name in ("top_tags", "top_tags_avg", "top_articles") and scores is None:
        scores = views.post_scores(t.events, t.articles, as_of)
    if name == "top_tags":
        return reports.top_tags(scores, **size), TAG_REPORT
    if name == "top_tags_avg":
        return reports.top_tags_avg(scores, **size), TAG_REPORT
    if name == "top_articles":
        return reports.top_articles(scores, t.accounts, **size), ARTICLE_REPORT
    if name == "active_users":
        return reports.active_users(t.accounts, t.sessions, as_of), ACTIVE_USER_REPORT
    if name == "active_user_count":
        return reports.active_user_count(t.sessions, as_of), USER_COUNT_REPORT
    if name == "top_users":
        return reports.top_users(t.accounts, t.events, t.articles, **size), TOP_USER_REPORT
    raise ValueError(f"unknown report {name}")


def _stored_report(spark: SparkSession, tables_dir: str, name: str, as_of,
                   results: str | None, strict: bool = False, k: int | None = None) -> DataFrame:
    spark = use_utc(spark)
    df, schema = _report(spark, read_tables(spark, tables_dir), name, as_of, None, k)
    return _store(spark, df, name, schema, results, strict=strict)[0]


def top_tags(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
             results: str | None = None, k: int = 10) -> DataFrame:
    return _stored_report(spark, tables_dir, "top_tags", as_of, results, k=k)


def top_tags_avg(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                 results: str | None = None, k: int = 10) -> DataFrame:
    return _stored_report(spark, tables_dir, "top_tags_avg", as_of, results, k=k)


def top_articles(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                 results: str | None = None, strict: bool = False, k: int = 10) -> DataFrame:
    """The top articles report; strict fails it when an author's username is missing."""
    return _stored_report(spark, tables_dir, "top_articles", as_of, results, strict, k)


def active_users(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                 results: str | None = None) -> DataFrame:
    return _stored_report(spark, tables_dir, "active_users", as_of, results)


def active_user_count(spark: SparkSession, tables_dir: str,
                      as_of: datetime | str = DEFAULT_AS_OF,
                      results: str | None = None) -> DataFrame:
    return _stored_report(spark, tables_dir, "active_user_count", as_of, results)


def top_users(spark: SparkSession, tables_dir: str, results: str | None = None,
              k: int = 20) -> DataFrame:
    return _stored_report(spark, tables_dir, "top_users", DEFAULT_AS_OF, results, k=k)


REPORT_NAMES = (
    "top_tags",
    "top_tags_avg",
    "top_articles",
    "active_users",
    "active_user_count",
    "top_users",
)


def _listed(name: str, rows: int, stored: DataFrame) -> DataFrame:
    """A stored report as (report, rank, item)."""
    item = {"top_tags": "tag", "top_tags_avg": "tag", "top_articles": "article_id", "top_users": "user_id",
            "active_user_count": "user_count"}.get(name)
    rank = F.col("rank") if "rank" in stored.columns else F.lit(1).cast("bigint")
    if name == "active_users":
        stored, value = stored.sparkSession.range(1), F.lit(rows)
    else:
        value = F.col(item)
    return stored.select(F.lit(name).alias("report"), rank.alias("rank"), value.cast("string").alias("item"))


def reports_over_lake(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                      root: str | None = None, results: str | None = None) -> DataFrame:
    """Land all six tables, publish the views over them and answer the six reports from what was landed.

    All reports read one version of the lake, whatever is published meanwhile.
    Each is stored under query-results. Returns one row per report and rank
    with the tag, article or user there; the active users appear as their number.
    """
    spark = use_utc(spark)
    root = root or lake_root(spark)
    refresh_lake(spark, tables_dir, root)
    session = spark.newSession()
    use_utc(session)
    register_views(session, lake_tables(session, root), as_of)
    tables = BlogTables(**{"accounts" if name == "users" else name: session.table(name) for name in LAKE_LAYOUT})
    stored = _run_batch(session, tables, as_of, results or results_root(spark), session.table("post_scores"))
    parts = [_listed(name, rows, read_result(spark, path, schema)) for name, rows, path, schema in stored]
    return reduce(DataFrame.unionByName, parts)


def report_batch(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                 results: str | None = None) -> DataFrame:
    """Run the six reports at one instant and store each in a new folder.

    post_scores is shared by three reports, so it is computed once and kept
    for the batch; each report is written straight from its plan, its rows
    counted while writing. Returns one row per report: report, rows, path.
    """
    spark = use_utc(spark)
    as_of = as_instant(as_of)
    t = read_tables(spark, tables_dir)
    stored = _run_batch(spark, t, as_of, results or results_root(spark), views.post_scores(t.events, t.articles, as_of))
    return spark.createDataFrame([row[:3] for row in stored], "report STRING, rows BIGINT, path STRING")


def _run_batch(spark: SparkSession, t: BlogTables, as_of, root: str,
               scores: DataFrame) -> list[tuple[str, int, str, T.StructType]]:
    """Store the six reports; returns name, rows, path and schema of each."""
    scores = scores.persist()
    run, outcome = run_id(), []
    try:
        for name in REPORT_NAMES:
            df, schema = _report(spark, t, name, as_of, scores)
            path, rows = write_result(conform_to(df, schema), root, name, run)
            outcome.append((name, rows, path, schema))
    finally:
        scores.unpersist()
    return outcome
