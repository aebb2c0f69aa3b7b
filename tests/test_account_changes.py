"""Erasing and merging accounts in a lake, against plain Python over the same tables."""

from __future__ import annotations

import gzip
import os
from collections import Counter, defaultdict

import pytest

from inkpulse.plans import account_changes, lake
from inkpulse.sources.tables import read_tables
from tests.compare import assert_same_rows
from tests.stops import Stopped, stop_at

OWNED = ("sessions", "devices", "events")


def rows_of(tables) -> dict[str, list[dict]]:
    return {table: [r.asDict(True) for r in df.collect()] for table, df in tables.by_upstream_name().items()}


def with_ids(rows: dict[str, list[dict]], change) -> dict[str, list[dict]]:
    """Copies of all rows with every reference to an account changed."""
    out = {table: [dict(r) for r in found] for table, found in rows.items()}
    for table in OWNED:
        for r in out[table]:
            r["user_id"] = change(r["user_id"])
    for table in ("articles", "comments"):
        for r in out[table]:
            r["author"] = r["author"] and {"id": change(r["author"]["id"])}
    for r in out["articles"]:
        r["edits"] = r["edits"] and [e and e | {"by": change(e["by"])} for e in r["edits"]]
    return out


def assert_same_tables(got, expected) -> None:
    for table in expected:
        assert_same_rows([tuple(r.values()) for r in got[table]], [tuple(r.values()) for r in expected[table]])


def all_text(folder: str) -> bytes:
    """What all files hold, compressed ones unpacked."""
    paths = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names]
    return b"".join((gzip.open if path.endswith(".gz") else open)(path, "rb").read() for path in paths)


def written_bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)


def test_erasure_leaves_no_id_in_any_file(spark, odd_dir, scratch_dir):
    root = f"{scratch_dir}/lake"
    lake.refresh_lake(spark, odd_dir, root)
    lake.refresh_lake(spark, odd_dir, root, keep_replaced=True)
    before = rows_of(lake.lake_tables(spark, root))
    gone = {r["id"] for r in before["users"] if r["last_login_at"] is None}
    ids = spark.createDataFrame([(i,) for i in [*gone, None, "unknown"]] * 2, "id string")
    counts = {r.table: tuple(r)[1:] for r in account_changes.erase_accounts(spark, root, ids).collect()}

    expected = with_ids(before, lambda i: None if i in gone else i)
    cleared = {t: sum(a != b for a, b in zip(before[t], expected[t])) for t in ("articles", "comments", "events")}
    expected["users"] = [r for r in before["users"] if r["id"] not in gone]
    for table in ("sessions", "devices"):
        expected[table] = [r for r in before[table] if r["user_id"] not in gone]
    assert_same_tables(rows_of(lake.lake_tables(spark, root)), expected)
    assert counts == {t: (len(before[t]) - len(expected[t]), cleared.get(t, 0), len(expected[t])) for t in before}
    text = all_text(root)
    assert text and not any(i.encode() in text for i in gone)

    again = {r.table: tuple(r)[1:] for r in account_changes.erase_accounts(spark, root, ids).collect()}
    assert again == {t: (0, 0, len(expected[t])) for t in expected}
    nobody = account_changes.erase_accounts(spark, root, ids.limit(0)).collect()
    assert {r.table: tuple(r)[1:] for r in nobody} == again


def test_an_erasure_writes_a_fraction_of_the_text(spark, sf_dir, scratch_dir):
    root = f"{scratch_dir}/lake"
    lake.refresh_lake(spark, sf_dir, root)
    account_changes.erase_accounts(spark, root, read_tables(spark, sf_dir).accounts.filter("last_login_at IS NULL"))
    assert 0 < 3 * written_bytes(root) < len(all_text(root))


def test_a_stopped_erasure_is_finished_by_the_next_run(spark, small_dir, scratch_dir):
    # Steps 0 to 5 write the tables, 6 publishes them, the others take the replaced ones out of the lake.
    for step in (3, 6, 7, 10):
        root = f"{scratch_dir}/lake-{step}"
        lake.refresh_lake(spark, small_dir, root)
        users = lake.lake_tables(spark, root).accounts
        gone = [r.id for r in users.filter("last_login_at IS NULL").collect()]
        before, ids = users.count(), spark.createDataFrame([(i,) for i in gone], "id string")
        with pytest.MonkeyPatch.context() as patch:
            stop_at(patch, step)
            with pytest.raises(Stopped):
                account_changes.erase_accounts(spark, root, ids)
        assert lake.lake_tables(spark, root).accounts.count() == before - (len(gone) if step > 6 else 0)
        counts = {r.table: r for r in account_changes.erase_accounts(spark, root, ids).collect()}
        assert (counts["users"].removed, counts["users"].remaining) == (len(gone), before - len(gone))
        assert gone and not any(i.encode() in all_text(root) for i in gone)


def test_duplicate_accounts_are_merged_into_the_oldest(spark, odd_dir, scratch_dir):
    root = f"{scratch_dir}/lake"
    tables = read_tables(spark, odd_dir)
    before = rows_of(tables)
    groups = defaultdict(list)
    for r in before["users"]:
        if r["is_verified"] and r["email"] and r["email"].strip():
            groups[r["email"].strip().lower()].append((r["created_at"], r["id"]))
    moves = {i: min(group)[1] for group in groups.values() for _, i in group if i != min(group)[1]}
    named = {t: Counter(r["user_id"] for r in before[t]) for t in OWNED}
    named |= {t: Counter(r["author"] and r["author"]["id"] for r in before[t]) for t in ("articles", "comments")}
    named["edits"] = Counter(e["by"] for r in before["articles"] for e in r["edits"] or () if e)

    got = account_changes.merge_accounts(spark, tables, root)
    assert got.columns == ["merged_id", "kept_id", "sessions", "devices", "articles", "edits", "comments", "events"]
    assert_same_rows(got.collect(), [(old, new, *[named[t][old] for t in got.columns[2:]]) for old, new in moves.items()])
    expected = with_ids(before, lambda i: moves.get(i, i))
    expected["users"] = [r for r in before["users"] if r["id"] not in moves]
    written = lake.lake_tables(spark, root)
    assert moves and len(moves) == len(before["users"]) - len(expected["users"])
    assert_same_tables(rows_of(written), expected)
    assert account_changes.merge_accounts(spark, written, root).count() == 0
    assert_same_tables(rows_of(lake.lake_tables(spark, root)), expected)


def test_merging_writes_a_fraction_of_the_text(spark, sf_dir, scratch_dir):
    account_changes.merge_accounts(spark, read_tables(spark, sf_dir), f"{scratch_dir}/lake")
    assert 0 < 3 * written_bytes(scratch_dir) < len(all_text(scratch_dir))
