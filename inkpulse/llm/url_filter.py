"""Judging pages by their address alone, before anything else is read of them.

Rules for hosts and paths come first. An address without a rule is searched for
a weighted vocabulary in one pass (Aho and Corasick, 1975), whatever the number
of terms: one strict term rejects it, and so do several different soft ones.
A term counts only where no letter touches it, so "bet" is not found in
"alphabet".
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkpulse.llm.storage import corpus_table
from inkpulse.llm.url_terms import SOFT_TERMS, STRICT_TERMS

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Rules of the registered job: a top-level domain with an exception for one
# site's English pages, one site's German pages, and French pages of another domain.
DEFAULT_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def default_weights(limit: int = 2) -> dict[str, int]:
    """Strict terms weigh the whole limit, soft ones 1."""
    return dict.fromkeys(SOFT_TERMS, 1) | dict.fromkeys(STRICT_TERMS, limit)


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty when it is null or has no '://'."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(UPPER_TO_LOWER), slash + path


@dataclass(frozen=True)
class AddressRules:
    """Verdicts for hosts with all their subdomains, from a path on."""

    rules: Sequence[tuple[str, str]]
    by_host: dict[str, list[tuple[str, str, str]]] = field(default_factory=dict, init=False)

    def __post_init__(self) -> None:
        for verdict, rule in self.rules:
            host, _, path = rule.partition("/")
            self.by_host.setdefault(host.translate(UPPER_TO_LOWER), []).append((f"/{path}", rule, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict; of equally long ones that of the longer host, then a block."""
        labels = host.split(".")
        fitting = [
            (len(rule), len(labels) - i, verdict == "block", rule, verdict)
            for i in range(len(labels))
            for start, rule, verdict in self.by_host.get(".".join(labels[i:]), ())
            if path.startswith(start)
        ]
        return max(fitting)[3:] if fitting else None


class Vocabulary:
    """Finds all weighted terms of a text at once."""

    def __init__(self, weights: Mapping[str, int]) -> None:
        self.weights = dict(weights)
        self.automaton = ahocorasick.Automaton()
        for term in self.weights:
            self.automaton.add_word(term, term)
        if self.weights:
            self.automaton.make_automaton()

    def terms(self, text: str) -> list[str]:
        """The different terms that stand in a lower-cased text with no letter on either side, sorted."""
        if not self.weights:
            return []
        return sorted({
            term for end, term in self.automaton.iter(text)
            if not text[end + 1:end + 2].isalpha() and not text[:end - len(term) + 1][-1:].isalpha()
        })


def judged_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]] = (),
                     weights: Mapping[str, int] | None = None, limit: int = 2,
                     id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Every page with its host, path, rule, the terms found, and the verdict: allow or block.

    rules are pairs of a verdict and `host/path`; the longest that fits decides.
    Without one, the page is blocked when its different terms weigh `limit` or
    more together. Terms are looked for in host and path after %-escapes are
    decoded; the query string says how a page was reached, not what it holds.
    Both lists are given by the caller and stay in memory whole. A null address
    or one without '://' has an empty host and path and is allowed. Repeated
    rows are judged one by one, and further columns of the table are not read.
    """
    weights = default_weights(limit) if weights is None else dict(weights)
    rules = tuple(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, vocabulary = AddressRules(rules), Vocabulary(weights)
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = host_and_path(url)
                rule, verdict = listed.find(host, path) or (None, None)
                terms = vocabulary.terms(unquote(host + path).lower())
                if verdict is None:
                    verdict = "block" if sum(map(vocabulary.weights.get, terms)) >= limit else "allow"
                rows.append((host, path, rule, verdict, terms))
            host, path, rule, verdict, terms = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.string()) for x in (host, path, rule, verdict)),
                 pa.array(terms, pa.list_(pa.string()))],
                names=["id", "host", "path", "rule", "verdict", "terms"],
            )

    asked = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"))
    kind = asked.schema["id"].dataType.simpleString()
    judged = asked.mapInArrow(
        judge, f"id {kind}, host string, path string, rule string, verdict string, terms array<string>"
    )
    return judged.withColumnRenamed("id", id_column)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every address of the pages table."""
    return judged_addresses(corpus_table(spark, tables_dir, "pages"), DEFAULT_RULES)
