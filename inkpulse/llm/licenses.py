"""Licence notices in documents, found by fingerprints and confirmed by alignment.

Every run of three words of the templates is hashed, and of each three runs in
a row the smallest hash is kept (winnowing, Schleimer et al., 2003). Documents
are treated alike, so a shared passage of five words has a fingerprint in
common. An inverted index of the templates turns common fingerprints into
candidates: a template and where in the document it would begin. There it is
aligned with the document word by word, within a band that allows for words
added, left out or changed. Words that tell related licences apart, such as
version numbers and "Lesser", must agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from inkpulse.llm.license_templates import LICENSE_TEMPLATES
from inkpulse.llm.storage import corpus_table, map_texts
from inkpulse.llm.words import LOWER, hash_spans, shingle_hashes, slices, word_spans

RUN_WORDS = 3
WINDOW = 3
#: A notice has these as often as its template, or it is that of a related licence.
TELLING = ("lesser", "affero", "sharealike", "noncommercial", "noderivatives", "noderivs", "neither", "sa", "nc", "nd")
NAMES = ("mit", "apache", "gnu", "mozilla", "boost", "eclipse", "bsd", "cc", "cc0", "by", "commons")
#: In templates of up to so many words every number is a version or a part of the name; it must be found, as NAMES must.
SHORT_WORDS = 60

_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1), *range(128, 256)]] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of letters and digits, and each text's first word."""
    low = LOWER[data]
    starts, ends, first = word_spans(np.where(_WORD[low], low, 0x20).astype(np.uint8), offsets)
    return hash_spans(low, starts, ends), starts, ends, first


def fingerprints(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnowed hashes of runs of words: the hash, its text and the run's first word within the text."""
    runs, begin = shingle_hashes(words, first, RUN_WORDS)
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    inner = np.arange(len(runs)) - begin[text]
    left = np.diff(begin)[text] - inner
    smallest = np.arange(len(runs))
    for step in range(1, WINDOW):
        other = np.minimum(np.arange(len(runs)) + step, max(len(runs) - 1, 0))
        smaller = (left > step) & (runs[other] < runs[smallest])
        smallest = np.where(smaller, other, smallest)
    # A window that runs over the end of its text counts only if the text has no whole one.
    chosen = np.unique(smallest[(left >= WINDOW) | (inner == 0)])
    return runs[chosen], text[chosen], inner[chosen]


@dataclass(frozen=True)
class Match:
    template: int
    coverage: float
    first: int
    last: int


class TemplateIndex:
    """Inverted index of the fingerprints of licence templates."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.words, self.required = [], []
        telling = " ".join(TELLING).encode()
        self.telling = _words(np.frombuffer(telling, np.uint8), np.array([0, len(telling)]))[0]
        hashes, template, place = [], [], []
        for i, (_, text) in enumerate(templates):
            data = np.frombuffer(text.encode(), np.uint8)
            words, starts, ends, first = _words(data, np.array([0, len(data)]))
            spelled = [data[a:b].tobytes().decode().lower() for a, b in zip(starts, ends)]
            telling = np.array([word.isdigit() or word in NAMES for word in spelled], bool)
            self.required.append(words[telling] if len(words) <= SHORT_WORDS else words[:0])
            self.words.append(words)
            found, _, at = fingerprints(words, first)
            hashes.append(found), template.append(np.full(len(at), i)), place.append(at)
        order = np.argsort(np.concatenate(hashes), kind="stable")
        self.hashes, self.template, self.place = (np.concatenate(x)[order] for x in (hashes, template, place))

    def candidates(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, template and the word of the text at which the template would begin."""
        hashes, text, at = fingerprints(words, first)
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        hit = np.repeat(np.arange(len(hashes)), high - low)
        entry = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[hit]
        rows = np.stack([text[hit], self.template[entry], at[hit] - self.place[entry]], axis=1)
        last = None
        for row in np.unique(rows, axis=0).tolist():
            # Places within one band belong to one alignment.
            if last is None or row[:2] != last[:2] or row[2] - last[2] > self.band(row[1]):
                yield tuple(row)
                last = row

    def band(self, template: int) -> int:
        return 2 + len(self.words[template]) // 10

    def agrees(self, words: np.ndarray, match: Match) -> bool:
        """Whether the matched words have the numbers, names and telling words of the template."""
        found, wanted = words[match.first:match.last + 1], self.words[match.template]
        more = (found[:, None] == self.telling).sum(0) > (wanted[:, None] == self.telling).sum(0)
        fewer = (found[:, None] == self.telling).sum(0) < (wanted[:, None] == self.telling).sum(0)
        short = len(wanted) <= 2 * SHORT_WORDS
        return bool(np.isin(self.required[match.template], found).all() and not more.any() and not (short and fewer.any()))

    def align(self, words: np.ndarray, template: int, begin: int, least: float = 0.0) -> Match | None:
        """Best banded alignment of the whole template from word `begin` on, if it can cover the share `least`."""
        wanted, band = self.words[template], self.band(template)
        if begin >= 0 and np.array_equal(words[begin:begin + len(wanted)], wanted):
            return Match(template, 1.0, begin, begin + len(wanted) - 1)
        width = 2 * band + 2
        origin = begin - band
        near = words[max(origin, 0):max(origin + len(wanted) + width, 0)]
        if np.isin(wanted, near).sum() < least * len(wanted) or len(near) < least * len(wanted):
            return None
        # Each entry is one number: most common words, then the shortest stretch, then its first word.
        # best[j] is for texts up to word origin + i + j; places count from the origin.
        bits, mask = 20, (1 << 20) - 1
        padded = np.zeros(len(wanted) + width, np.uint64)
        inside = np.zeros(len(padded), bool)
        padded[max(-origin, 0):max(-origin, 0) + len(near)] = near
        inside[max(-origin, 0):max(-origin, 0) + len(near)] = True
        best = np.full(width, mask << bits, np.int64)
        for i, word in enumerate(wanted):
            row = best.copy()
            row[:-1] = np.maximum(row[:-1], best[1:])
            j = np.flatnonzero((padded[i:i + width] == word) & inside[i:i + width])
            common, at = best[j] >> 2 * bits, i + j
            start = np.where(common > 0, best[j] & mask, at)
            row[j] = np.maximum(row[j], (common + 1 << 2 * bits) | (mask - (at - start) << bits) | start)
            best = np.maximum.accumulate(row)
        common, start = int(best[-1]) >> 2 * bits, int(best[-1]) & mask
        end = start + mask - (int(best[-1]) >> bits & mask)
        return Match(template, common / len(wanted), origin + start, origin + end) if common else None


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least_coverage: float = 0.8,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All licence notices of the documents.

    Returns one row per notice: the id, license, coverage (share of the
    template's words that the document has in order), start and end (code
    points, end exclusive). Where wordings of several templates overlap, the one
    with the most matched words is reported. Null texts and texts without
    notices give no row.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates or LICENSE_TEMPLATES))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, data, offsets in slices(batch.column(1)):
                words, starts, ends, first = _words(data, offsets)
                matches: dict[int, list[Match]] = {}
                for text, template, begin in index.value.candidates(words, first):
                    match = index.value.align(words[first[text]:first[text + 1]], template, begin, least_coverage)
                    if match and match.coverage >= least_coverage and index.value.agrees(words[first[text]:first[text + 1]], match):
                        matches.setdefault(text, []).append(match)
                for text, of_text in matches.items():
                    for match in _without_overlaps(of_text, index.value):
                        start, end = starts[first[text] + match.first], ends[first[text] + match.last]
                        before = _characters(data[offsets[text]:start])
                        rows.append(row + text)
                        found.append((index.value.names[match.template], match.coverage, before,
                                      before + _characters(data[start:end])))
            columns = list(zip(*found)) or [[]] * 4
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[id_column, "license", "coverage", "start", "end"],
            )

    texts = docs.select(id_column, docs[text_column].cast("string").alias("_text"))
    id_type = texts.schema[id_column].dataType.simpleString()
    return map_texts(
        texts, scan, f"`{id_column}` {id_type}, license string, coverage double, start bigint, `end` bigint"
    )


def _characters(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes: all bytes but those that continue one."""
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def _without_overlaps(matches: list[Match], index: TemplateIndex) -> list[Match]:
    kept: list[Match] = []
    for match in sorted(matches, key=lambda m: (-m.coverage * len(index.words[m.template]), m.first, m.template)):
        if all(match.last < other.first or match.first > other.last for other in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: m.first)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents table."""
    return license_notices(corpus_table(spark, tables_dir, "documents"))
