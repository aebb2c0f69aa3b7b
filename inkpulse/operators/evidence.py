"""The best tags of every text by the weights of its words.

Weights lie in blocks of tags and texts in groups. Each block meets each group in
one task, which adds up the weights and keeps only the best tags of a text, so the
many (text, word, tag) matches never leave the task that finds them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.sources.tables import saved_table

#: Weights of a block and words of a group, about.
BLOCK_WEIGHTS, GROUP_WORDS = 1_000_000, 250_000
#: Matches that are in memory at a time, about; a single text may have more.
MATCHES = 2_000_000


def _best_of_block(weights: pa.Table, texts: pa.Table, k: int) -> pa.Table:
    """The k best tags of one block for each text of one group, ties to the smaller tag."""
    words, tags = pc.unique(weights["word"]), pc.unique(weights["tag"])
    tags = tags.take(pc.sort_indices(tags))
    word, tag = (pc.index_in(weights[name], value_set=values).to_numpy() for name, values in (("word", words), ("tag", tags)))
    order = np.argsort(word, kind="stable")
    first = np.searchsorted(word[order], np.arange(len(words) + 1))
    tag, lift = tag[order], weights["lift"].to_numpy()[order]
    prior = np.empty(len(tags))
    prior[tag] = weights["prior"].to_numpy()[order]

    lists = texts["words"].combine_chunks()
    known = pc.index_in(lists.flatten(), value_set=words).fill_null(-1).to_numpy()
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[known >= 0]
    known = known[known >= 0]
    matches = first[known + 1] - first[known]
    turn = np.cumsum(np.bincount(text, matches, len(lists)))[text] // MATCHES
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for some in np.split(np.arange(len(text)), np.flatnonzero(np.diff(turn)) + 1):
        n = matches[some]
        at = np.repeat(first[known[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pairs, pair = np.unique(np.repeat(text[some], n) * len(tags) + tag[at], return_inverse=True)
        own, named = np.divmod(pairs, len(tags))
        score = prior[named] + np.bincount(pair, lift[at], len(pairs))
        # Pairs are in the order of the texts, so sorting within each leaves them in place.
        order = np.lexsort((named, -score, own))
        order = order[np.arange(len(order)) - np.searchsorted(own, own) < k]
        found.append((own[order], named[order], score[order]))
    own, named, score = map(np.concatenate, zip(*found))
    return pa.table({"id": texts["id"].take(pa.array(own)), "tag": tags.take(pa.array(named)), "score": score})


def best_tags(texts: DataFrame, weights: DataFrame, k: int, block_weights: int = BLOCK_WEIGHTS,
              group_words: int = GROUP_WORDS) -> DataFrame:
    """Up to k tags of each block for every text (id, words), as id, tag and score; a text's k best are among them.

    weights holds word, tag, lift and the tag's prior. A score is the prior plus
    the lifts of the text's words; tags without any of them are left out.
    """
    weights = saved_table(weights, "tag-weights")
    texts = saved_table(
        texts.groupBy("id").agg(F.flatten(F.collect_list("words")).alias("words")).filter(F.size("words") > 0), "texts-to-tag"
    )
    blocks = weights.count() // block_weights + 1
    groups = (texts.agg(F.sum(F.size("words"))).first()[0] or 0) // group_words + 1

    def dealt(df: DataFrame, key: str, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint")))
        ).groupBy("block", "group")

    def best(weights: pa.Table, texts: pa.Table) -> pa.Table:
        if not (len(weights) and len(texts)):
            return pa.table({"id": texts["id"].slice(0, 0), "tag": weights["tag"].slice(0, 0), "score": pa.array([], pa.float64())})
        return _best_of_block(weights, texts, k)

    return dealt(weights, "tag", "block", blocks, "group", groups).cogroup(
        dealt(texts, "id", "group", groups, "block", blocks)
    ).applyInArrow(best, f"id {texts.schema['id'].dataType.simpleString()}, tag string, score double")
