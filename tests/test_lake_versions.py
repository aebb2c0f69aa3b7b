"""Publishing snapshots: a stop at any step leaves whole tables, versions stay readable."""

from __future__ import annotations

import os

import pytest

from inkpulse.plans import lake
from inkpulse.sources import lake as lake_files
from inkpulse.sources import storage, versions
from inkpulse.sources.tables import read_table
from tests.stops import Stopped, stop_at

@pytest.mark.parametrize("half_written", [False, True])
def test_a_stop_at_any_step_leaves_one_whole_snapshot_of_every_table(spark, scratch_dir, half_written):
    root = f"{scratch_dir}/lake"

    def refresh(rows):
        landed = [lake_files.write_snapshot(spark, spark.range(rows), root, table) for table in ("a/x", "a/y")]
        lake_files.publish(spark, root, landed)

    def sizes():
        return {lake_files.read_snapshot(spark, root, t, spark.range(1).schema).count() for t in ("a/x", "a/y")}

    refresh(1)
    before, step = 1, 0
    while True:
        with pytest.MonkeyPatch.context() as patch:
            made = stop_at(patch, step, half_written)
            try:
                refresh(step + 2)
            except Stopped:
                pass
            else:
                break
        committed = "write_new_text" in made
        assert sizes() == {step + 2 if committed else before}
        before = step + 2 if committed else before
        step += 1
    assert step >= 5 and sizes() == {step + 2}
    for table in ("a/x", "a/y"):
        assert len(os.listdir(f"{root}/{table}")) == 1


def test_earlier_versions_stay_readable_and_can_be_restored(spark, scratch_dir):
    root, schema = f"{scratch_dir}/lake", spark.range(1).schema
    for rows in (1, 2, 3):
        landed = [lake_files.write_snapshot(spark, spark.range(rows), root, t) for t in ("a/x", "a/y")[:rows]]
        lake_files.publish(spark, root, landed, keep_replaced=True)
    assert versions.restore(spark, root, 2).number == 2
    assert versions.current_version(spark, root).number == 2
    known = versions.all_versions(spark, root)
    assert [lake_files.read_snapshot(spark, root, "a/x", schema, known[n]).count() for n in (1, 2, 3)] == [1, 2, 3]
    assert "a/y" not in known[1].tables
    new = lake_files.publish(spark, root, [lake_files.write_snapshot(spark, spark.range(9), root, "a/x")])
    assert new.number == 4 and lake_files.read_snapshot(spark, root, "a/y", schema).count() == 2
    with pytest.raises(FileNotFoundError):
        versions.restore(spark, root, 1)


def test_two_writers_at_once_both_publish(spark, scratch_dir, monkeypatch):
    root, schema = f"{scratch_dir}/lake", spark.range(1).schema
    first, second = (lake_files.write_snapshot(spark, spark.range(n), root, t) for n, t in ((4, "a/x"), (5, "a/y")))
    write, late = storage.write_new_text, [second]

    def overtaken(*args):
        if late:
            lake_files.publish(spark, root, [late.pop()])
        return write(*args)

    monkeypatch.setattr(storage, "write_new_text", overtaken)
    lake_files.publish(spark, root, [first])
    assert [lake_files.read_snapshot(spark, root, t, schema).count() for t in ("a/x", "a/y")] == [4, 5]
    assert versions.current_version(spark, root).number == 2


def test_tables_of_one_version_belong_together(spark, odd_dir, scratch_dir):
    root = f"{scratch_dir}/lake"
    lake.refresh_lake(spark, odd_dir, root, keep_replaced=True)
    tables = lake.lake_tables(spark, root)
    lake.refresh_lake(spark, os.path.join(os.path.dirname(odd_dir), "sf0.001"), root, keep_replaced=True)
    for role in ("accounts", "comments", "events"):
        assert getattr(tables, role).count() == read_table(spark, odd_dir, role).count()
