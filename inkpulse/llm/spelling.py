"""Grouping spelling variants: rare words one edit away from a far more common one.

Comparing all words with each other is out of the question, and so is a list of
all strings one edit away from each word. Instead letters are mapped to a few
symbols. Words one edit apart stay so in the reduced alphabet, where a word has
only a few dozen neighbours, and these are looked up among the reduced words.

One edit also leaves one half of a word as it was. So only the other half is
reduced and edited; the exact half keeps different words apart that would look
alike when reduced. Every pair found is verified on the original strings.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkpulse.llm.storage import saved

# Latin letters as in ISO 8859-1; case is only known for A to Z.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Symbols of the reduced alphabet; no word holds a digit.
SYMBOLS = "012"
# Which symbol stands for a letter: a hash of its code point.
REDUCED = {c: SYMBOLS[(c * 2654435761 >> 16) % len(SYMBOLS)] for c in range(0x41, 0x100)}
WORDS_PER_TASK = 10_000


def words_of(text: Column) -> Column:
    """All words of a text in order, A-Z lower-cased; none for a null text."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD_PATTERN), F.lit(0))


def word_counts(documents: DataFrame, min_length: int = 6, min_count: int = 5,
                text_column: str = "text") -> DataFrame:
    """How often every word stands in all texts, as (word, n).

    Words of fewer than min_length letters or min_count occurrences are left
    out. Repeated documents count each time, null and empty texts hold no
    words, and further columns are not read. Counts are added up before the
    shuffle, so a frequent word does not load one task.
    """
    words = documents.select(F.explode(words_of(F.col(text_column))).alias("word"))
    return (
        words.filter(F.length("word") >= min_length)
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_count)
    )


def reduced(word: str) -> str:
    """The word with each letter replaced by one of the few symbols."""
    return word.translate(REDUCED)


def own_keys(word: str) -> list[str]:
    """The word with its second, then with its first half reduced."""
    half, code = len(word) // 2, reduced(word)
    return [word[:half] + code[half:], code[:half] + word[half:]]


@lru_cache(maxsize=100_000)
def _edited(code: str, change: int) -> list[str]:
    """All strings that one symbol removed (-1), replaced (0) or inserted (1) makes of a reduced half."""
    if change < 0:
        return sorted({code[:i] + code[i + 1:] for i in range(len(code))})
    skip = 1 - change
    return sorted({code[:i] + s + code[i + skip:] for i in range(len(code) + change) for s in SYMBOLS})


def neighbour_keys(word: str) -> list[str]:
    """Keys of which every word one edit away has at least one: all edits of one half, the other left exact."""
    code, size, keys = reduced(word), len(word), []
    for change in (-1, 0, 1):
        half = (size + change) // 2
        other = half - change
        keys += [word[:half] + end for end in _edited(code[half:], change)]
        keys += [start + word[other:] for start in _edited(code[:other], change)]
    return keys


def _keys(keys_of: Callable[[str], list[str]]) -> Callable[[str], Column]:
    """A column function for the keys of words, which come in batches."""
    def run(words: pd.Series) -> pd.Series:
        return words.map(keys_of)

    return F.pandas_udf(run, "array<string>")


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words that differ by one letter inserted, deleted or replaced.

    Takes (word, n) with each word once and returns (word, near, near_n), each
    pair in both directions.
    """

    tasks = max(1, counts.count() // WORDS_PER_TASK)
    words = counts.select("word", F.col("n").alias("near_n")).repartition(tasks, "word")
    known = words.select(F.explode(_keys(own_keys)("word")).alias("key"), F.col("word").alias("near"), "near_n")
    asked = words.select(F.explode(_keys(neighbour_keys)("word")).alias("key"), "word")
    return (
        asked.join(known, "key")
        .filter(F.levenshtein("word", "near", 1) == 1)
        .select("word", "near", "near_n").distinct()
    )


def spelling_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """Every word with the more common word it is a variant of, as (word, form, root, n, n_near, form_n).

    counts holds (word, n), each word once. A word's form is the most common
    word one edit away (ties: the first in code-point order) if that stands at
    least `ratio` times as often (2 or more), else null. root follows forms to
    the last; it is the word itself where there is none. n_near is the number of words one
    edit away. An empty table gives an empty result.
    """
    counts = saved(counts.select("word", F.col("n").cast("bigint").alias("n")), "word-counts")
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"),
    )
    form_n = -F.col("best.rank")
    is_variant = form_n >= ratio * F.col("n")
    forms = saved(
        counts.join(best, "word", "left").select(
            "word",
            F.when(is_variant, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(is_variant, form_n).alias("form_n"),
        ),
        "word-forms",
    )
    return forms.join(_roots(forms, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame, ratio: int) -> DataFrame:
    """The last form of every word that has one.

    Counts grow by the ratio with every step, which bounds the number of steps;
    each round doubles the distance covered.
    """
    top = forms.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(top, ratio)))
    roots = forms.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return roots
