"""Token ids of documents, cut into pieces of bounded length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inkpulse.llm.storage import map_texts
from inkpulse.llm.words import LOWER, hash_spans, slices, word_spans

END_OF_DOCUMENT = 0
CACHED_WORDS = 700_000
BETWEEN = b"\x01"


class WordEncoder:
    """Encodes texts through their different words and remembers words it has seen.

    The tokenizer lower-cases, drops white space and never joins what stands on
    both sides of it, nor a letter or digit with a full stop or comma after it.
    So the ids of a text are those of its words in a row, and a word that
    occurs often is encoded once.
    """

    def __init__(self, tokenizer: str, cached_words: int = CACHED_WORDS):
        """tokenizer: the content of its JSON file."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.between = self._ids(BETWEEN)[0]
        self.cached_words = cached_words
        # Sorted hashes of the known words, and where the ids of each begin and how many there are.
        self.keys = np.zeros(0, np.uint64)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice, and where each text's begin."""
        # Special tokens are told apart by case, so texts that may hold one keep theirs.
        low = data if b"<|" in data.tobytes() else LOWER[data]
        starts, ends, first = word_spans(low, offsets, _before_stops(low))
        keys, at, number = np.unique(hash_spans(low, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        new, old = np.flatnonzero(~known), place[known]
        begin, size = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        begin[known], size[known] = self.begin[old], self.size[old]
        ids = self.ids
        if len(new):
            raw = low.tobytes()
            encoded = self._encode_words([raw[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
            size[new] = np.fromiter(map(len, encoded), np.int64, len(new))
            begin[new] = len(ids) + np.cumsum(size[new]) - size[new]
            ids = np.concatenate([ids, *encoded])
            if len(self.keys) + len(new) <= self.cached_words:
                self.keys = np.insert(self.keys, place[new], keys[new])
                self.begin = np.insert(self.begin, place[new], begin[new])
                self.size = np.insert(self.size, place[new], size[new])
                self.ids = ids
        of_word = size[number]
        end = np.cumsum(of_word)
        shift = begin[number] - (end - of_word)
        return ids[np.arange(len(of_word) and end[-1]) + np.repeat(shift, of_word)], np.concatenate(([0], end))[first]

    def _encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Some hundred words in one text, with a mark between them that none of them holds."""
        together = 1 if any(BETWEEN in w for w in words) else 400
        encoded = []
        for i in range(0, len(words), together):
            ids = self._ids((b" " + BETWEEN + b" ").join(words[i:i + together]))
            marks = np.flatnonzero(ids == self.between).tolist() if together > 1 else []
            encoded += [ids[a:b] for a, b in zip([0, *(m + 1 for m in marks)], [*marks, len(ids)])]
        return encoded

    def _ids(self, text: bytes) -> np.ndarray:
        # The batch call is the one that leaves out the places of tokens.
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, dtype="<u4")


def _before_stops(low: np.ndarray) -> np.ndarray:
    """Full stops and commas that follow a letter a-z or a digit."""
    stop = np.flatnonzero((low == ord(".")) | (low == ord(",")))
    stop = stop[stop > 0]
    before = low[stop - 1]
    return stop[((before >= ord("a")) & (before <= ord("z"))) | ((before >= ord("0")) & (before <= ord("9")))]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder per Python worker, so later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The token ids of every document, each ended by id 0.

    Documents longer than `capacity` are cut into pieces of that length; the
    last may be shorter. Returns the id, piece (from 0), start (the document's
    ids before the piece), length and ids (little-endian unsigned 32-bit). A
    null text is empty and gives the one id 0. The tokenizer file is read once,
    where the job is started, and sent to the tasks.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                ids, begin = encoder.encode(data, offsets)
                raw = np.insert(ids, begin[1:], END_OF_DOCUMENT).astype("<u4").tobytes()
                lengths = np.diff(begin) + 1
                count = -(-lengths // capacity)
                text = np.repeat(np.arange(len(lengths)), count)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
                length = np.minimum(lengths[text] - piece * capacity, capacity)
                end = 4 * np.cumsum(length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + text)), pa.array(piece.astype(np.int32)),
                     pa.array(piece * capacity), pa.array(length),
                     pa.array([raw[a:b] for a, b in zip((end - 4 * length).tolist(), end.tolist())], pa.binary())],
                    names=[id_column, "piece", "start", "length", "ids"],
                )

    texts = docs.select(id_column, F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("_text"))
    id_type = texts.schema[id_column].dataType.simpleString()
    return map_texts(
        texts, pieces, f"`{id_column}` {id_type}, piece int, start bigint, length bigint, ids binary"
    )
