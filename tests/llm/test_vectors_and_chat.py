"""Vector search against brute force, and dialogues from every point of view (made-up turns)."""

from __future__ import annotations

import random

import numpy as np
from inkpulse.llm.nearest_vectors import nearest_vectors


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 16))
    vectors[50:150] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (None, [1.0] * 16), (904, [1.0])]
    table = spark.createDataFrame([*rows, *odd, rows[7]], "vec_id bigint, embedding array<double>")
    got = {}
    for r in nearest_vectors(table, table.filter("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(got[q]) & set(np.lexsort((np.arange(400), -scores))[:5].tolist()))
    assert len(got) == 20 and hits >= 0.95 * 100
    assert nearest_vectors(table.limit(0), table).isEmpty()


def plainly_rendered(rows, size, repeated):
    """All dialogues of a list of turns, part by part in plain Python."""
    dialogues = {}
    for conversation, turn, speaker, text in set(rows):
        if conversation is not None:
            dialogues.setdefault(conversation, []).append((turn is None, turn or 0, speaker or "", text or "", speaker))
    rendered = {}
    for conversation, turns in dialogues.items():
        turns.sort(key=lambda t: t[:4])
        for begin in range(0, len(turns), size):
            told = [i for i in range(begin) if turns[i][4] == "system"]
            context = sorted({*told[:1], *told[-1:], *range(max(0, begin - repeated), begin)})
            fresh = range(begin, min(begin + size, len(turns)))
            for speaker in {t[4] for t in turns} - {None, "system"}:
                dialogue, learnt = "", []
                for i in [*context, *fresh]:
                    who, text = turns[i][4], turns[i][3]
                    dialogue += {speaker: "<|assistant|>\n", "system": "<|system|>\n"}.get(who, f"<|user|>\n{who or 'unknown'}: ")
                    if who == speaker and i >= begin:
                        learnt.append((len(dialogue), len(dialogue) + len(text) + len("<|end|>\n")))
                    dialogue += text + "<|end|>\n"
                rendered[conversation, speaker, begin // size] = (len(fresh), dialogue, learnt)
    return rendered
