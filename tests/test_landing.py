"""Landing tables by key range: every row once, balanced ranges, resuming after a stop."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from inkpulse.operators.normalize import normalize_timestamps
from inkpulse.plans import lake, landing
from inkpulse.schemas import SESSIONS
from inkpulse.sources.ingest import cut_predicates, key_cuts
from inkpulse.sources.tables import read_table
from tests.compare import assert_same_rows

ROLES = {"users": "accounts", "sessions": "sessions", "events": "events", "devices": "devices"}


@pytest.mark.parametrize("ranges", [1, 16])
def test_ranges_hold_every_row_once(spark, odd_dir, scratch_dir, ranges):
    rows = landing.land_tables_by_key_range(spark, odd_dir, scratch_dir, ranges).collect()
    for table, role in ROLES.items():
        source = read_table(spark, odd_dir, role)
        parts = sorted((r for r in rows if r.table == table), key=lambda r: r.range_no)
        total, whole = source.count(), (lambda k: k if table == "users" else int(k))
        assert [p.range_no for p in parts] == list(range(1, len(parts) + 1)) and len(parts) <= ranges
        assert sum(p.rows for p in parts) == total
        assert all(whole(a.last_key) < whole(b.first_key) for a, b in zip(parts, parts[1:]))
        assert all(p.rows <= math.ceil(2 * total / ranges) for p in parts if p.first_key != p.last_key)
        assert_same_rows(lake.scan_lake_table(spark, scratch_dir, table).collect(), normalize_timestamps(source).collect())


def test_a_stopped_run_resumes_where_it_was(spark, odd_dir, scratch_dir, monkeypatch):
    sessions = read_table(spark, odd_dir, "sessions")
    lake.land(spark, sessions.limit(5), "sessions", scratch_dir)
    write, written = landing.write_table, []

    def failing(spark, df, table, root, **options):
        if len(written) == 3:
            raise RuntimeError("the source went away")
        written.append(options["run"])
        return write(spark, df, table, root, **options)

    monkeypatch.setattr(landing, "AT_ONCE", 1)
    monkeypatch.setattr(landing, "write_table", failing)
    with pytest.raises(RuntimeError):
        landing.land_by_key_range(spark, {"sessions": (sessions, "id")}, scratch_dir, 8)
    assert lake.scan_lake_table(spark, scratch_dir, "sessions").count() == 5
    monkeypatch.setattr(landing, "write_table", lambda *a, **o: written.append(o["run"]) or write(*a, **o))
    parts = landing.land_by_key_range(spark, {"sessions": (sessions, "id")}, scratch_dir, 8)["sessions"]
    assert len(written) == len(parts) == 8
    assert_same_rows(lake.scan_lake_table(spark, scratch_dir, "sessions").collect(), normalize_timestamps(sessions).collect())
    # The next run starts afresh.
    landing.land_by_key_range(spark, {"sessions": (sessions, "id")}, scratch_dir, 8)
    assert len(written) == 16


def test_empty_table(spark, scratch_dir):
    nothing = spark.createDataFrame([], SESSIONS)
    assert landing.land_by_key_range(spark, {"sessions": (nothing, "id")}, scratch_dir) == {"sessions": []}
    assert lake.scan_lake_table(spark, scratch_dir, "sessions").count() == 0


# Made-up keys with quotes, backslashes, accents and nulls.
@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("ab'\\é😀Z", max_size=3)), max_size=25), st.integers(1, 6))
def test_each_text_key_matches_one_predicate(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    predicates = cut_predicates("k", key_cuts(df, "k", parts))
    assert len(predicates) <= parts
    hits = sum((F.coalesce(F.expr(p).cast("int"), F.lit(0)) for p in predicates), F.lit(0))
    assert df.filter(hits != 1).count() == 0
