"""The JSON lake: round trips, full refreshes, failures, malformed lines,
credentials, stored reports and lake table maintenance."""

from __future__ import annotations

import glob
import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from inkpulse.operators.lakeops import (
    append_new_events,
    diff_snapshots,
    merge_changes,
    read_append_table,
)
from inkpulse.operators.normalize import normalize_documents, normalize_timestamps
from inkpulse.plans import analytics, lake
from inkpulse.schemas import ACCOUNTS, ARTICLES, COMMENTS, EVENTS, LAKE_LAYOUT
from inkpulse.sources.ingest import read_document_export, read_in_ranges
from inkpulse.sources.lake import read_ndjson, read_result, refresh_snapshot, write_result
from inkpulse.sources.tables import read_table


def as_json_rows(df):
    return sorted(df.select(F.to_json(F.struct(*df.columns)).alias("j")).toPandas().j)


@pytest.mark.parametrize("table,role", [
    ("users", "accounts"), ("sessions", "sessions"), ("articles", "articles"),
    ("comments", "comments"), ("events", "events"), ("devices", "devices"),
])
def test_snapshot_round_trip(spark, odd_dir, scratch_dir, table, role):
    source = read_table(spark, odd_dir, role)
    landed = lake.land(spark, source, table, scratch_dir)
    back = lake.scan_lake_table(spark, scratch_dir, table)
    assert landed.rows == source.count()
    assert as_json_rows(back) == as_json_rows(normalize_timestamps(source))


def test_refresh_replaces_and_never_duplicates(spark, odd_dir, scratch_dir):
    accounts = read_table(spark, odd_dir, "accounts")
    lake.land(spark, accounts, "users", scratch_dir)
    lake.land(spark, accounts, "users", scratch_dir)
    assert lake.scan_lake_table(spark, scratch_dir, "users").count() == accounts.count()
    fewer = accounts.filter(F.col("is_verified"))
    lake.land(spark, fewer, "users", scratch_dir)
    assert lake.scan_lake_table(spark, scratch_dir, "users").count() == fewer.count()


def test_failed_run_keeps_previous_snapshot(spark, odd_dir, scratch_dir):
    sessions = read_table(spark, odd_dir, "sessions")
    lake.land(spark, sessions, "sessions", scratch_dir)
    broken = sessions.withColumn("token", F.raise_error(F.lit("source read failed")))
    with pytest.raises(Exception):
        lake.land(spark, broken, "sessions", scratch_dir)
    assert lake.scan_lake_table(spark, scratch_dir, "sessions").count() == sessions.count()


def test_malformed_line_fails_the_read(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "engagement", "events")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write('{"event_id": 1, "post_id": "p"}\n{"event_id": 2, "post_id": \n')
    with pytest.raises(Exception):
        read_ndjson(spark, folder, EVENTS).collect()
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write('{"event_id": "not a number"}\n')
    with pytest.raises(Exception):
        read_ndjson(spark, folder, EVENTS).collect()


def test_nested_nulls_and_empty_arrays_survive(spark, scratch_dir):
    # Made-up documents covering a null author, null and empty tags, edits.
    at = datetime(2024, 1, 30, 22, 0, 0, 500000, tzinfo=timezone.utc)
    docs = spark.createDataFrame(
        [
            ("a1", None, 'Line one\nsaid "hi"  ', None, None, None, None, None, None, None),
            ("a2", ("u1",), "Año nuevo", [], 3, "draft", at, at, [], None),
            ("a3", (None,), "x", ["x", None, "x"], None, None, None, None, [("u1", at)], None),
        ],
        "_id STRING, author STRUCT<id: STRING>, title STRING, tags ARRAY<STRING>, "
        "commentsCount BIGINT, status STRING, createdAt TIMESTAMP, updatedAt TIMESTAMP, "
        "edits ARRAY<STRUCT<by: STRING, at: TIMESTAMP>>, body STRING",
    ).select(*[f.name for f in ARTICLES.fields])
    lake.land(spark, docs, "articles", scratch_dir)
    lines = []
    for path in glob.glob(os.path.join(scratch_dir, "articles", "articles", "*", "part-*")):
        with open(path, encoding="utf-8") as f:
            lines += [json.loads(line) for line in f if line.strip()]
    by_id = {d["_id"]: d for d in lines}
    assert len(lines) == 3
    assert by_id["a1"]["author"] is None and by_id["a1"]["tags"] is None
    assert by_id["a2"]["tags"] == [] and by_id["a2"]["createdAt"] == "2024-01-30 22:00:00"
    assert by_id["a3"]["author"] == {"id": None}
    assert by_id["a3"]["edits"] == [{"by": "u1", "at": "2024-01-30 22:00:00"}]
    assert by_id["a1"]["title"] == 'Line one\nsaid "hi"  '


def test_extended_json_documents(spark, scratch_dir):
    # Made-up export line in the document store's Extended JSON form.
    line = ('{"_id": {"$oid": "65b000000000000000000001"}, "article_id": {"$oid": '
            '"65B000000000000000000002"}, "parent_id": null, "author": {"id": "u1"}, '
            '"content": "Año nuevo 🎉", "createdAt": {"$date": "2024-01-30T21:01:00.999Z"}, '
            '"flagged": null}\n'
            '{"_id": {"$oid": "65b000000000000000000003"}, "article_id": null, "parent_id": '
            '{"$oid": "65b000000000000000000001"}, "author": null, "content": "x", '
            '"createdAt": {"$date": {"$numberLong": "1706650860999"}}, "flagged": true}\n')
    with open(os.path.join(scratch_dir, "export.json"), "w", encoding="utf-8") as f:
        f.write(line)
    rows = read_document_export(spark, scratch_dir, COMMENTS, {"_id", "article_id", "parent_id"}).collect()
    first, second = sorted(rows, key=lambda r: r._id)
    assert first._id == "65b000000000000000000001"
    assert first.article_id == "65b000000000000000000002"
    assert first.parent_id is None and first.content == "Año nuevo 🎉"
    assert first.createdAt == datetime(2024, 1, 30, 21, 1, 0)
    assert second.author is None and second.parent_id == "65b000000000000000000001"
    assert second.createdAt == datetime(2024, 1, 30, 21, 41, 0)


def test_object_ids_and_dates_unwrapped_at_any_depth(spark, scratch_dir):
    # Made-up export lines with object ids inside structs and arrays, and both forms of dates.
    line = ('{"_id": {"$oid": "65b000000000000000000001"}, "author": {"id": {"$oid": "65B000000000000000000002"}}, '
            '"title": " a\\n\\"b\\" ", "tags": ["x", null], "commentsCount": 3, "createdAt": {"$date": "2024-01-30T21:01:00.999Z"}, '
            '"updatedAt": {"$date": {"$numberLong": "1706650860999"}}, "edits": [{"by": {"$oid": "65b000000000000000000003"}, '
            '"at": {"$date": "1969-12-31T23:59:58.500Z"}}, {"by": null, "at": null}]}\n'
            '{"_id": {"$oid": "65b000000000000000000004"}, "author": null, "tags": [], "edits": null}\n')
    with open(os.path.join(scratch_dir, "export.json"), "w", encoding="utf-8") as f:
        f.write(line)
    first, second = read_document_export(spark, scratch_dir, ARTICLES, {"_id", "author.id", "edits.by"}).orderBy("_id").collect()
    assert first.author.id == "65b000000000000000000002" and first.title == ' a\n"b" ' and first.tags == ["x", None]
    assert (first.createdAt, first.updatedAt) == (datetime(2024, 1, 30, 21, 1), datetime(2024, 1, 30, 21, 41))
    assert [tuple(e) for e in first.edits] == [("65b000000000000000000003", datetime(1969, 12, 31, 23, 59, 58)), (None, None)]
    assert (second.author, second.tags, second.edits, second.createdAt) == (None, [], None, None)


def test_normalize_is_idempotent(spark, odd_dir):
    articles = read_table(spark, odd_dir, "articles")
    once = normalize_documents(articles)
    assert as_json_rows(once) == as_json_rows(normalize_timestamps(once))


def test_credentials_never_reach_the_lake(spark, odd_dir, scratch_dir):
    back = lake.privacy_safe_accounts_snapshot(spark, odd_dir, scratch_dir)
    assert back.columns == list(lake.PUBLIC_ACCOUNT_COLUMNS)
    hashes = {r.password_hash for r in read_table(spark, odd_dir, "accounts").collect()}
    files = glob.glob(os.path.join(scratch_dir, "users", "users", "*", "*"))
    assert files
    for path in files:
        with open(path, encoding="utf-8", errors="replace") as f:
            text = f.read()
        assert "password_hash" not in text
        assert not any(h and h in text for h in hashes)


def test_ranges_read_every_row_once(spark, odd_dir):
    events = read_table(spark, odd_dir, "events")
    ranged = read_in_ranges(events, "event_id", 7)
    assert ranged.count() == events.count()
    assert as_json_rows(ranged) == as_json_rows(events)


def test_stored_report_round_trip(spark, scratch_dir):
    # Made-up report rows with awkward text.
    df = spark.createDataFrame(
        [(1, "u1", "ana ", 'say "hi",\nbye', datetime(2025, 1, 1, 0, 0, 0, 123456)),
         (2, "u2", None, "", None)],
        "rank BIGINT, user_id STRING, username STRING, title STRING, at TIMESTAMP",
    )
    path, rows = write_result(df, scratch_dir, "awkward")
    assert rows == 2
    back = read_result(spark, path, df.schema).orderBy("rank").collect()
    assert tuple(back[0]) == tuple(df.orderBy("rank").collect()[0])
    assert tuple(back[1]) == (2, "u2", None, "", None)
    text = "".join(
        open(p, encoding="utf-8").read()
        for p in glob.glob(os.path.join(path.replace("file:", ""), "part-*"))
    )
    assert '2,u2,,"",' in text
    _, again = write_result(df, scratch_dir, "awkward")
    assert len(os.listdir(os.path.join(scratch_dir, "query-results", "awkward"))) == 2


def test_incremental_append_lands_each_event_once(spark, odd_dir, scratch_dir):
    events = read_table(spark, odd_dir, "events")
    table = os.path.join(scratch_dir, "events")
    day = F.to_date("received_at")
    days = sorted(r.d for r in events.select(day.alias("d")).distinct().collect())
    weeks = {}
    for d in days:
        weeks.setdefault(d.isocalendar()[:2], []).append(d)
    for key, members in sorted(weeks.items()):
        batch = events.filter(day.isin(members))
        append_new_events(spark, batch, table, f"{key[0]}-{key[1]}")
    first = read_append_table(spark, table, EVENTS)
    # Offering a batch again, under its own id or a new one, adds nothing.
    key, members = sorted(weeks.items())[3]
    assert append_new_events(spark, events.filter(day.isin(members)), table, f"{key[0]}-{key[1]}") == 0
    assert append_new_events(spark, events.filter(day.isin(members)), table, "replayed") == 0
    final = read_append_table(spark, table, EVENTS)
    assert final.count() == events.select("event_id").distinct().count()
    assert as_json_rows(final) == as_json_rows(first)
    assert as_json_rows(final) == as_json_rows(events.dropDuplicates(["event_id"]))


def test_merge_applies_latest_change_and_is_idempotent(spark):
    # Made-up accounts and change feed.
    cols = [f.name for f in ACCOUNTS.fields]
    t0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    target = spark.createDataFrame(
        [("a", "a@x", "ann", "h", True, t0, None), ("b", "b@x", "bob", "h", False, t0, None),
         ("c", "c@x", "cat", "h", True, t0, None)], ACCOUNTS)
    feed = spark.createDataFrame(
        [("upsert", datetime(2025, 2, 1), "a", "A@X", None, "h", True, t0, None),
         ("upsert", datetime(2025, 3, 1), "a", "a@new", "ann2", "h", True, t0, None),
         ("delete", datetime(2025, 2, 1), "b", None, None, None, None, None, None),
         ("upsert", datetime(2025, 2, 1), "b", "b@new", "bob", "h", False, t0, None),
         ("upsert", datetime(2025, 2, 1), "d", "d@x", "dan", "h", False, t0, None)],
        "op STRING, changed_at TIMESTAMP, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in ACCOUNTS.fields),
    )
    once = merge_changes(target, feed)
    twice = merge_changes(once, feed)
    got = {r.id: (r.email, r.username) for r in once.collect()}
    assert got == {"a": ("a@new", "ann2"), "c": ("c@x", "cat"), "d": ("d@x", "dan")}
    assert as_json_rows(once) == as_json_rows(twice)
    assert once.columns == cols


def test_diff_reports_added_removed_changed(spark):
    old = spark.createDataFrame([("a", "x", None), ("b", "y", 1), ("c", "z", 2)],
                                "id STRING, email STRING, n INT")
    new = spark.createDataFrame([("a", "x", None), ("b", "Y", 1), ("d", "w", 3)],
                                "id STRING, email STRING, n INT")
    got = {r.id: r.change for r in diff_snapshots(old, new).collect()}
    assert got == {"b": "changed", "c": "removed", "d": "added"}


def test_refresh_counts_lines_written(spark, odd_dir, scratch_dir):
    devices = read_table(spark, odd_dir, "devices")
    landed = refresh_snapshot(spark, devices, scratch_dir, LAKE_LAYOUT["devices"][0])
    lines = 0
    for path in glob.glob(os.path.join(landed.path.replace("file:", ""), "part-*")):
        with open(path, encoding="utf-8") as f:
            lines += sum(1 for _ in f)
    assert landed.rows == lines == devices.count()


def test_refresh_all_rerun_leaves_one_snapshot_per_table(spark, odd_dir, scratch_dir):
    first = {r.table: (r.path, r.rows) for r in lake.lake_refresh_all(spark, odd_dir, scratch_dir).collect()}
    second = {r.table: (r.path, r.rows) for r in lake.lake_refresh_all(spark, odd_dir, scratch_dir).collect()}
    assert first == second
    roles = {"users": "accounts", "sessions": "sessions", "articles": "articles",
             "comments": "comments", "events": "events", "devices": "devices"}
    for table, (path, rows) in second.items():
        assert path == LAKE_LAYOUT[table][0]
        assert rows == read_table(spark, odd_dir, roles[table]).count()
        assert lake.scan_lake_table(spark, scratch_dir, table).count() == rows


def test_report_batch_writes_new_folders_each_run(spark, odd_dir, scratch_dir):
    from inkpulse.plans import reports as report_jobs

    first = {r.report: (r.path, r.rows) for r in report_jobs.report_batch(spark, odd_dir, results=scratch_dir).collect()}
    second = {r.report: (r.path, r.rows) for r in report_jobs.report_batch(spark, odd_dir, results=scratch_dir).collect()}
    assert set(first) == set(report_jobs.REPORT_NAMES)
    for name in first:
        assert first[name][0] != second[name][0]
        assert first[name][1] == second[name][1]
    assert first["active_user_count"][1] == 1
    assert first["top_tags"][1] <= 10 and first["top_users"][1] <= 20


def test_public_snapshot_leaves_no_credentials_in_the_lake(spark, odd_dir, scratch_dir):
    root = f"{scratch_dir}/lake"
    lake.snapshot_users_sessions(spark, odd_dir, root)
    lake.privacy_safe_accounts_snapshot(spark, odd_dir, root)
    files = [os.path.join(d, f) for d, _, names in os.walk(root) for f in names]
    assert files and not any(b"password_hash" in open(f, "rb").read() for f in files)


def test_quarantine_writes_every_event_once(spark, odd_dir, scratch_dir):
    status = analytics.event_quarantine(spark, odd_dir, scratch_dir)
    folder = os.path.join(scratch_dir, os.listdir(scratch_dir)[0])
    assert status.inputFiles() and all(folder in path for path in status.inputFiles())
    events = read_table(spark, odd_dir, "events").distinct()
    clean, held = (spark.read.parquet(os.path.join(folder, name)) for name in ("clean_events", "quarantined_events"))
    assert clean.columns == events.columns and held.columns == [*events.columns, "reason"]
    assert as_json_rows(clean.union(held.drop("reason"))) == as_json_rows(events)
    assert held.groupBy("reason").count().collect() and held.filter("reason = 'ok'").isEmpty()
