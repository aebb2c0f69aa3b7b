"""Document operators against plain Python on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inkpulse.llm import exact_duplicates as exact
from inkpulse.llm import language_model, licenses, mixing, near_duplicates, packing, personal_data
from inkpulse.llm.bin_completion import lower_bound, pack_lengths
from inkpulse.llm.license_templates import LICENSE_TEMPLATES
from inkpulse.llm.tokens import token_pieces

LONG = " ".join(f"word{i % 997}x{i % 13}" for i in range(6000))
TEXTS = [None, "", "  \n", "One two", "one TWO", "É one", "é one", LONG, LONG + " end", LONG.upper(),
         "a b c d e f g h i j k l m n o p q r s t", "a b c d e f g h i j k l m n o p q r s u", "One two"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x") for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, "one two", "s1", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, kept string").repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_exact_groups(docs):
    rows = exact.exact_duplicates(docs).collect()
    groups = {}
    for r in docs.collect():
        groups.setdefault(lower(r.text), []).append(r.doc_id)
    assert len(rows) == docs.count() and sum(r.kept for r in rows) == len(groups)
    for r in rows:
        ids = next(v for k, v in groups.items() if hashlib.sha256(k.encode()).hexdigest() == r.text_sha256)
        assert (r.keep_id, r.group_size) == (min(i for i in ids if i is not None), len(ids))
    assert exact.without_duplicates(docs).count() == len(groups)


def test_colliding_hashes_are_told_apart(docs):
    weak = exact.exact_duplicates(docs, hashed=lambda text: F.length(text)).select("doc_id", "keep_id", "group_size")
    strong = exact.exact_duplicates(docs).select("doc_id", "keep_id", "group_size")
    assert sorted(weak.collect(), key=str) == sorted(strong.collect(), key=str)


def jaccard_groups(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = words(text)
        sets[i] = {tuple(w[j:j + n]) for j in range(max(len(w) - n + 1, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if sets[a] and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, n, percent):
    rng = np.random.default_rng(n)
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    for base in range(12):
        text = [f"w{x}" for x in rng.integers(0, 400, rng.integers(5, 300))]
        for _ in range(12):
            copy = list(text)
            for at in rng.integers(0, len(copy), rng.integers(0, max(2, len(copy) // 25))):
                copy[at] = f"n{rng.integers(1000)}"
            rows.append((len(rows), " ".join(copy)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), n, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == jaccard_groups(rows, n, percent)


def test_packing_round_trip(docs):
    capacity = 500
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    unique = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack(token_pieces(unique, packing.default_tokenizer(), capacity), capacity).collect()
    texts, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(texts.setdefault(r.doc_id, [])) and len(ids) == r.length
        texts[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in unique.collect():
        assert texts[r.doc_id] == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_bin_completion_packs_all_items_near_the_bound():
    counts = np.bincount(np.random.default_rng(1).integers(1, 100, 3000), minlength=101)
    counts[0] = 0
    patterns, held = pack_lengths(counts, 100), np.zeros(101, int)
    for lengths, repeat in patterns:
        assert sum(lengths) <= 100
        np.add.at(held, list(lengths), repeat)
    assert (held == counts).all()
    assert sum(n for _, n in patterns) <= 1.01 * lower_bound(counts, 100)


def test_mix_reaches_targets_and_repeats(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(1, 60)), f"s{min(i % 7, 3)}" if i % 11 else None) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, "s1")], "doc_id int, text string, source string")
    mixed = mixing.mix(docs, mixing.repeating_weights(docs)).collect()
    taken, target, size = {}, {}, {}
    for r in mixed:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    again = mixing.mix(docs.repartition(5), mixing.repeating_weights(docs)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in mixed}


def test_personal_data_spans_and_revealing_term(spark):
    texts = ["a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1", "é 4111 1111 1111 1111, +49 (30) 123-45-67", None, "",
             "our gardener zelda answers zq@a.org on mondays", "blue paint orders go to zq@a.org where zelda sits",
             "winter maps: ask zelda, zq@a.org"] + [f"blue gardener paints winter maps on mondays, orders go {i}" for i in range(50)]
    rows = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    found = {r.doc_id: r for r in rows.select("*", personal_data.span_list("spans").alias("list")).collect()}
    assert found[0].list == "email:0:5,email:5:11,ip:12:19,ip:20:27"
    assert found[1].list == "card:2:21,phone:23:41"
    assert found[5].list == "email:24:32,term:39:44"
    assert found[6].sanitised == "winter maps: ask , [email]"
    assert all(found[i].list == "" for i in (2, 3, *range(7, len(texts))))


def revealed(spark, texts):
    """The terms removed from each text, among others that share no word with them."""
    texts = [*texts, *(f"filler{i} about{i} nothing{i}" for i in range(60))]
    rows = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    return [{s.value for s in r.spans if s.kind == "term"} for r in sorted(rows, key=lambda r: r.doc_id)]


def test_revealing_terms_are_removed_where_the_entity_is_missing(spark):
    found = revealed(spark, ["zelda answers zq@a.org promptly", "orders go to zq@a.org where zelda sits",
                             "winter maps: ask zelda, zq@a.org", "Zelda was seen at noon"])
    assert all(f & {"zelda", "Zelda"} for f in found[:4]) and not any(found[4:])


def test_a_constant_signature_and_many_copies_leave_the_evidence(spark):
    signature = "zelda head gardener greenhouse limited elm street zq@a.org"
    found = revealed(spark, [f"{body} {signature}" for body in ("blue paint dries slowly outside", "winter maps cost nothing today")])
    assert all("zelda" in f for f in found[:2])
    letter = "dear customer number{} please note that our shop closes early this week regards yorick yo@b.org"
    copies = [letter.format(i) for i in range(8)]
    assert not any(revealed(spark, copies))
    assert all("yorick" in f for f in revealed(spark, [*copies, "lunch with yorick was moved, tell yo@b.org about it"])[:9])


def test_distant_short_and_numbered_terms_reveal(spark):
    far = [" ".join(f"{word}{i}" for i in range(40)) for word in ("maple", "birch", "cedar")]
    found = revealed(spark, [f"Bo k4711 {text} bo@c.org" for text in far])
    assert all({"Bo", "k4711"} <= f for f in found[:3])


def test_licence_notices(spark):
    mit = next(t for _, t in LICENSE_TEMPLATES if t.startswith("Permission is hereby"))
    texts = ["é Released under the MIT License. x", None, "", "the mit licence", mit.replace("rights to use, ", "rights to "),
             "This work was licensed under the very GNU General Public License, version 3"]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "MIT"), (4, "MIT"), (5, "GPL-3.0-only")}
    assert next(texts[0][r.start:r.end] for r in found if r.doc_id == 0) == "Released under the MIT License"


def test_related_licences_are_told_apart(spark):
    of = {name: text for name, text in LICENSE_TEMPLATES}
    line = "This work is licensed under the GNU {} Public License, version {}."
    bsd = next(t for n, t in LICENSE_TEMPLATES if n == "BSD-3-Clause" and "Neither" in t)
    wanted = [("LGPL-3.0-only", line.format("Lesser General", 3)), ("GPL-2.0-only", line.format("General", 2)),
              ("AGPL-3.0-only", line.format("Affero General", 3)), ("BSD-3-Clause", bsd), ("BSD-2-Clause", bsd[:bsd.index("Neither")]),
              ("GPL-2.0-only", of["GPL-2.0-only"].replace("Everyone is permitted", "All are permitted")),
              ("CC0-1.0", of["CC0-1.0"]), (None, line.format("General", 7))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(wanted)], "doc_id int, text string")
    found = {(r.doc_id, r.license) for r in licenses.license_notices(docs).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(wanted) if name}


def test_language_model_beats_word_counts(spark, sf_dir):
    rows = language_model.held_out_scores(spark, sf_dir).filter("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 10 == 0 for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def ppm_chances(seen, before, order):
    """Plain prediction by partial matching: the chance of every byte after a text, without those excluded by a longer context."""
    chances, excluded, escape = np.zeros(256), set(), 1.0
    for length in range(order, -1, -1):
        after = {s: n for s, n in seen.get(before[len(before) - length:], {}).items() if s not in excluded}
        total = sum(after.values())
        for symbol, n in after.items():
            chances[symbol] = escape * (n - 0.5) / total
        escape *= len(after) / 2 / total if after else 1
        excluded |= set(after)
    for symbol in set(range(256)) - excluded:
        chances[symbol] = escape / (256 - len(excluded))
    assert chances.sum() == pytest.approx(1)
    return chances


def ppm_score(training, text, order):
    def steps(text):
        spelled = b" " * order + "".join(w + " " for w in words(text)).encode() + b" "
        return [(spelled[i - order:i], spelled[i]) for i in range(order, len(spelled))]
    seen = {}
    for learnt in training:
        for before, symbol in steps(learnt):
            for length in range(order + 1):
                after = seen.setdefault(before[order - length:], {})
                after[symbol] = after.get(symbol, 0) + 1
    return sum(np.log10(ppm_chances(seen, before, order)[symbol]) for before, symbol in steps(text))


def test_language_model_reads_across_words_and_escapes_through_every_order(spark):
    training = ["the gardener paints winter maps", "Every gardener  answers orders on mondays", "winter maps are blue", ""]
    fluent, shuffled, misspelt = "the gardener paints winter maps", "maps winter the paints gardener", "the gxrdener paints"
    texts = [*training, fluent, shuffled, misspelt, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    rows = {r.doc_id: r for r in language_model.language_model_scores(docs, "doc_id >= 4", parts=4).collect()}
    assert rows[4].score > rows[5].score + 1 and rows[4].base_score == pytest.approx(rows[5].base_score)
    for order in (3, 7):
        found = language_model.language_model_scores(docs, "doc_id >= 4", order=order).collect()
        assert all(r.score == pytest.approx(ppm_score(training, texts[r.doc_id], order), rel=1e-5) for r in found)
    for i, text in enumerate(texts):
        assert rows[i].score == pytest.approx(ppm_score(training, text, language_model.ORDER), rel=1e-5)
        assert rows[i].n_tokens == len(words(text)) + 1 and rows[i].train_tokens == 19
    assert (rows[5].n_known, rows[6].n_known) == (6, 3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert exact.exact_duplicates(docs).isEmpty()
    assert near_duplicates.near_duplicates(docs).isEmpty()
    assert packing.pack(token_pieces(docs, packing.default_tokenizer(), 100), 100).isEmpty()
    assert mixing.mix(docs, mixing.repeating_weights(docs)).isEmpty()
    assert personal_data.personal_data(docs).isEmpty()
    assert licenses.license_notices(docs).isEmpty()
    assert language_model.language_model_scores(docs, "false").isEmpty()
