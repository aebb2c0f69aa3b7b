"""Steps from raw documents to packed sequences on awkward tables: clashing column names, no rows, no ratings.

All texts are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from inkpulse.llm import mixing
from inkpulse.llm.exact_duplicates import without_duplicates
from inkpulse.llm.mixing import mix, repeating_weights
from inkpulse.llm.near_duplicates import near_duplicates
from inkpulse.llm.packing import pack

CLASHING = ("_id", "grade", "_dropped", "_copies", "_copy", "_sha", "id", "sha", "doc", "row", "copies", "of_id", "of_text", "hash",
            "body", "node", "group", "size", "target", "kept", "_order", "_part", "_nth", "length_", "piece", "component_id")


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "one two three four five six seven"] * 3 + ["eight nine ten eleven twelve " * 300, "Eight"]
    rows = [(i, t, f"s{i % 2}" if i % 5 else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    return df.select("*", *[F.lit(c).alias(c) for c in CLASHING])


def test_pieces_with_clashing_names(spark):
    pieces = spark.createDataFrame([(i, 1 + i * 37 % 100, "x", 7, 8) for i in range(200)],
                                   "doc_id int, length int, _order string, sequence_id int, offset int")
    got = pack(pieces, 100).collect()
    places = {}
    for r in got:
        assert r["_order"] == "x"
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        ends = [0] + [a + n for a, n in sorted(held)]
        assert [a for a, _ in sorted(held)] == ends[:-1] and ends[-1] <= 100
    assert sorted(r.doc_id for r in got) == list(range(200))


def test_many_short_and_few_long_documents_fill_a_source_in_few_steps(spark, monkeypatch):
    texts = ["a b c"] * 3000 + ["word " * 20_000] * 20
    docs = spark.createDataFrame([(i, t, "s" if i % 3 else "t") for i, t in enumerate(texts)], "doc_id int, text string, source string")
    save, steps_taken = mixing.saved, []
    monkeypatch.setattr(mixing, "saved", lambda df, name: steps_taken.append(name) or save(df, name))
    rows = mix(docs, repeating_weights(docs)).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    assert steps_taken.count("top-up") <= 12
    assert all(abs(r.taken - r.target) <= 0.02 * r.target + 20_000 for r in rows)


def test_near_copies_that_only_join_through_each_other(spark):
    # Each text differs from the next in one word more, so the ends are far apart; all are one group.
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[:i] + ["x"] + words[i + 1:] if i % 7 else words[:59])) for i in range(60)]
    rows += [(100 + i, " ".join([f"v{(i + k) % 300}" for k in range(80)])) for i in range(0, 300)]
    df = spark.createDataFrame(rows, "doc_id int, text string")

    def shingles(text):
        w = text.split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    sets, part = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    assert {r.doc_id: r.component_id for r in near_duplicates(df).collect()} == part
