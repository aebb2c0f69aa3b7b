"""Spelling variants against all pairs compared in plain Python. Texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, strategies as st

from inkpulse.llm.spelling import neighbour_keys, own_keys, spelling_variants, word_counts

TEXTS = (
    ["Separate SEPARATE separate recieve receive"] * 30 + ["seperate separat sepparate recieve"] * 5
    + ["séparate Éclair éclair ÉCLAIR"] * 5 + ["seperat"] * 5 + [None, "", "!!! 12", "receive" * 3000, "receive " * 20_000]
)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(n: dict[str, int], ratio: int) -> set[tuple]:
    form, near = {}, {}
    for w in n:
        near[w] = [v for v in n if one_edit(w, v)]
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


def test_counts_and_variants_equal_plain_ones(spark):
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id bigint, text string, n bigint, word string").repartition(4)
    counts = word_counts(docs)
    plain = Counter(re.sub("[A-Z]", lambda m: m.group().lower(), w) for t in TEXTS for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    plain = {w: n for w, n in plain.items() if len(w) >= 6 and n >= 5}
    assert {r.word: r.n for r in counts.collect()} == plain
    got = spelling_variants(counts)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == plain_variants(plain, 5)


def test_chains_of_variants_lead_to_the_last_form(spark):
    # Each word is one edit from the next, which is at least twice as common.
    words = ["a" * (20 - i) + "b" * i for i in range(20)]
    n = {w: 3 ** i for i, w in enumerate(words)}
    counts = spark.createDataFrame(list(n.items()), "word string, n bigint")
    got = {tuple(r) for r in spelling_variants(counts, ratio=2).collect()}
    assert got == plain_variants(n, 2)
    assert {r[2] for r in got} == {words[-1]}


def test_no_words(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert spelling_variants(word_counts(docs)).count() == 0


@given(st.text("abcÀÿ", min_size=1, max_size=9), st.integers(0, 9), st.sampled_from("abÿ"), st.integers(-1, 1))
def test_words_one_edit_apart_share_a_key(word, at, letter, change):
    at = min(at, len(word) - (change < 1))
    other = word[:at] + ("" if change < 0 else letter) + word[at + (change < 1):]
    if other and one_edit(word, other):
        assert set(neighbour_keys(word)) & set(own_keys(other))
        assert set(neighbour_keys(other)) & set(own_keys(word))


@pytest.mark.parametrize("text", ["ßß", "×÷"])
def test_all_letters_of_the_range_have_a_symbol(text):
    assert all(c.isdigit() for c in own_keys(text * 3)[0][3:])
