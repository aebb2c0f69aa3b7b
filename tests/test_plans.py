"""Physical plans stay inside the JVM, never pair every row with every row,
and answer global top-k reports with a partial top-k instead of a full sort."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from inkpulse.operators import profiles, quality, reports, views as view_ops
from inkpulse.plans import analytics, views
from inkpulse.plans import reports as report_jobs
from inkpulse.sources.tables import read_tables

LAZY_JOBS = [
    views.event_counts_post, views.event_counts_author, views.event_counts_user,
    views.comment_counts_received, views.comment_counts_made, views.counts_tag, views.post_scores,
    analytics.event_dedup, analytics.orphan_references, analytics.event_kind_profile,
    analytics.comment_counter_drift, analytics.tag_variants, analytics.duplicate_accounts,
    analytics.late_event_report, analytics.self_engagement, analytics.post_summary,
    analytics.user_articles_summary, analytics.user_activity_summary,
    analytics.user_public_profile, analytics.user_search, analytics.article_search,
    analytics.top_commenters, analytics.author_leaderboard, analytics.top_articles_per_tag,
    analytics.daily_engagement_post, analytics.hourly_kind_counts, analytics.tag_trend_daily,
    analytics.rolling_7day_views, analytics.daily_trending_snapshots,
    analytics.first_engagement_latency, analytics.user_reading_sessions,
    analytics.user_retention_cohorts, analytics.device_platform_engagement,
    analytics.post_engagement_funnel, analytics.inactive_authors, analytics.similar_articles,
    analytics.approx_distinct_viewers_post, analytics.approx_active_user_count,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_rows_or_cross_products(spark, sf_dir, job):
    plan = physical_plan(job(spark, sf_dir))
    for node in FORBIDDEN:
        assert node not in plan, f"{job.__name__} plans a {node}"


def test_global_top_k_is_a_partial_top_k(spark, sf_dir):
    t = read_tables(spark, sf_dir)
    scores = view_ops.post_scores(t.events, t.articles, "2026-01-01")
    for df in (reports.top_tags(scores), reports.top_tags_avg(scores),
               reports.top_articles(scores, t.accounts),
               reports.top_users(t.accounts, t.events, t.articles),
               profiles.author_leaderboard(scores)):
        plan = physical_plan(df)
        assert "TakeOrderedAndProject" in plan
        assert "Sort [" not in plan.split("TakeOrderedAndProject")[0]


def formatted_plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scans_read_only_needed_columns(spark, sf_dir):
    formatted = formatted_plan(views.event_counts_post(spark, sf_dir))
    assert "ReadSchema: struct<post_id:string,kind:string>" in formatted


def test_expiry_filter_reaches_the_scan(spark, sf_dir):
    t = read_tables(spark, sf_dir)
    formatted = formatted_plan(reports.active_users(t.accounts, t.sessions, "2026-01-01"))
    assert "GreaterThan(expires_at" in formatted
    assert "ReadSchema: struct<user_id:string,expires_at:timestamp>" in formatted


def test_reports_take_their_size(spark, small_dir, scratch_dir):
    assert report_jobs.top_tags(spark, small_dir, results=scratch_dir, k=3).count() == 3
    assert report_jobs.top_users(spark, small_dir, results=scratch_dir, k=4).count() == 4


@pytest.fixture()
def small_skew(spark):
    """Settings under which a test's few rows count as a skewed partition of a large join."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_a_hot_account_is_joined_by_several_tasks(spark, small_skew):
    accounts = spark.range(1000).selectExpr("cast(id as string) as id", "'e' as email", "'n' as username")
    sessions = spark.range(0, 40_000, 1, 16).selectExpr(
        "if(id % 2 = 0, '7', cast(id % 1000 as string)) as user_id",
        "timestamp '2026-02-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id) as expires_at")
    rows = reports.active_users(accounts, sessions, "2026-01-01").withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 40_000
    assert len({r.task for r in rows if r.user_id == "7"}) >= 4


def test_a_hot_reader_is_checked_by_several_tasks(spark, small_skew):
    articles = spark.range(500).selectExpr("concat('p', id) as _id")
    accounts = spark.range(1000).selectExpr("cast(id as string) as id")
    events = spark.range(0, 40_000, 1, 16).selectExpr(
        "id as event_id", "concat('p', id % 500) as post_id", "'view' as kind",
        "if(id % 2 = 0, '7', cast(id % 1000 as string)) as user_id")
    rows = quality.classify_events(events, articles, accounts).withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 40_000 and {r.status for r in rows} == {"ok"}
    assert len({r.task for r in rows if r.user_id == "7"}) >= 4
