"""Scoring of documents by prediction by partial matching (PPM).

The model spells a text byte by byte, its words parted by single spaces. The
context of a byte is what stands before it, across words: the last `order`
bytes. A byte that was never seen after this context is looked for after the
next shorter one, and so on down to none. Each such step costs an escape, whose
chance is half the share of different bytes among all that followed the context
(method D). Bytes that the longer context has seen are excluded from the
shorter one, since they would not have needed the escape; so the chances of all
bytes add up to one.

The contexts grow with the corpus and are never in one place. Documents are
read in blocks; each block sends its different contexts, dealt by hash, to the
part that counts them over all training texts, and gets their chances back. The
number of parts grows with that of the blocks. Only counts of contexts of up to
two bytes are gathered for all tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkpulse.llm.storage import corpus_table, map_texts, saved
from inkpulse.llm.words import LOWER, hash_spans, mix, slices, word_spans

#: A block is worked on in pieces, so that its different contexts take more memory than the steps to them.
BLOCK_BYTES, PIECE_BYTES = 8_000_000, 1_000_000
#: Contexts of so many blocks make one part; a small corpus has LEAST_PARTS.
BLOCKS_PER_PART, LEAST_PARTS = 2, 128
SPACE = 0x20
ORDER = 6
SYMBOLS = 256
COUNTED = "block string, part int, found binary, known bigint"


def language_model_scores(docs: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text",
                          parts: int | None = None, order: int = ORDER) -> DataFrame:
    """Score every document with a model trained on those for which `held_out` is not true.

    held_out is an SQL condition. The tokens of a text are its lower-cased
    words and one end. Returns one row per input row: the id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability by smoothed counts of whole tokens) and score (log10 probability
    by the PPM model). Null and empty texts have the end as their only token.

    order (3 to 7) is the longest context in bytes. parts is the number of
    pieces that the contexts are counted in; one must fit into a task. By default
    it grows with the corpus.
    """
    if not 3 <= order <= 7:
        raise ValueError("order must be from 3 to 7")
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
        F.col(text_column).cast("string").alias("text"),
    )
    id_type = texts.schema["id"].dataType.simpleString()
    blocks = saved(map_texts(
        texts, _read_blocks,
        f"block string, ids array<{id_type}>, held_out array<boolean>, text binary, sizes binary, keys binary, counts binary, "
        "ends bigint, words bigint",
    ), "text-blocks")
    n_blocks, ends, trained = blocks.agg(F.count(F.lit(1)), F.sum("ends"), F.sum("words")).first()
    ends, trained = ends or 0, trained or 0
    parts = parts or max(LEAST_PARTS, n_blocks // BLOCKS_PER_PART)
    spelled = blocks.select("block", "held_out", "text", "sizes")
    words = saved(_by_part(spelled, _word_keys, True, parts).applyInArrow(_count_words, COUNTED), "word-counts")
    total, distinct = trained + ends, (words.agg(F.sum("known")).first()[0] or 0) + (ends > 0)
    smoothed = float(np.log10(total + 0.1 * (distinct + 1)))
    low = docs.sparkSession.sparkContext.broadcast(_low_orders(blocks))
    chances = _by_part(spelled, _byte_keys(order), False, parts).applyInArrow(_count_contexts(low, order), COUNTED)
    counted = words.withColumn("words", F.lit(True)).unionByName(chances.withColumn("words", F.lit(False)))
    scored = (
        blocks.select("block", "ids", "held_out", "text", "sizes").groupBy("block")
        .cogroup(counted.select("block", "words", "part", "found").groupBy("block"))
        .applyInArrow(_score_documents(parts, order),
                      f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, logs double, score double")
    )
    return scored.select(
        F.col("id").alias(id_column), "held_out",
        (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 0.1)) - (F.col("n_tokens") + 1) * smoothed).alias("base_score"),
        "score",
    )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks: their spelled texts, and the counts of their short contexts."""
    for batch in _joined(batches):
        for row, data, offsets in slices(batch.column(2), BLOCK_BYTES):
            n = len(offsets) - 1
            text, sizes, words = _spell(LOWER[data], offsets)
            held_out = batch.column(1).slice(row, n)
            training = ~held_out.to_numpy(zero_copy_only=False)
            short = _last_bytes(text, sizes, 2)[np.repeat(training, sizes)]
            keys, counts = np.unique(short, return_counts=True)
            whole = pa.array([0, n], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex]),
                pa.ListArray.from_arrays(whole, batch.column(0).slice(row, n)),
                pa.ListArray.from_arrays(whole, held_out),
                pa.array([packed(text)], pa.binary()), pa.array([packed(sizes.astype("<i8"))], pa.binary()),
                pa.array([keys.astype("<i8").tobytes()], pa.binary()), pa.array([counts.astype("<i8").tobytes()], pa.binary()),
                pa.array([int(training.sum())], pa.int64()), pa.array([int(words[training].sum())], pa.int64()),
            ], names=["block", "ids", "held_out", "text", "sizes", "keys", "counts", "ends", "words"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches put together until the next one could make more than a block."""
    held, size = [], 0
    for batch in batches:
        if held and size + batch.nbytes > BLOCK_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def _spell(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in a row, their sizes and numbers of words: a space after each word, and one more, an empty word, as the end."""
    starts, ends, first = word_spans(data, offsets)
    size = ends - starts + 1
    at = np.concatenate(([0], np.cumsum(size)))
    source = np.arange(at[-1]) + np.repeat(starts - at[:-1], size)
    text = np.append(data, np.uint8(SPACE))[source]
    text[at[1:] - 1] = SPACE
    return np.insert(text, at[first[1:]], SPACE), np.diff(at[first]) + 1, np.diff(first)


def _last_bytes(text: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the `order` bytes before it as one number; before a text there are spaces."""
    inner = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = text.astype(np.uint64)
    for back in range(1, order + 1):
        before = np.full(len(text), SPACE, np.uint64)
        before[back:] = text[:-back]
        before[inner < back] = SPACE
        keys |= before << np.uint64(8 * back)
    return keys


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: the first bytes of all, then the second ones and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _word_keys(text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the place of the space after it."""
    space = text == SPACE
    fresh = np.concatenate(([True], space[:-1]))
    starts, ends = np.flatnonzero(~space & fresh), np.flatnonzero(space & ~fresh)
    return hash_spans(text, starts, ends), ends


def _byte_keys(order: int):
    """Each byte with its context, and its place."""
    return lambda text, sizes: (_last_bytes(text, sizes, order), np.arange(len(text)))


def _pieces(text: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Whole texts of about PIECE_BYTES at a time: which they are, their bytes and sizes."""
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        begin = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + PIECE_BYTES, side="right")))
        yield slice(first, last), text[begin:ends[last - 1]], sizes[first:last]
        first = last


def _different(keys: list[np.ndarray]) -> np.ndarray:
    ordered = np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]))
    return ordered[np.diff(ordered, prepend=~ordered[:1]) != 0]


def _dealt(keys: np.ndarray, words: bool, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of different keys by part, and those parts. Contexts that end in the same three bytes are together."""
    dealt_by = keys if words else keys >> np.uint64(8) & np.uint64(0xFFFFFF)
    part = (mix(dealt_by + np.uint64(1)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    return order, part[order]


def _by_part(blocks: DataFrame, keys_of, words: bool, parts: int):
    """The different keys of each block with their training counts, grouped by part."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, held_out, text, sizes in zip(*batch.columns):
                text, sizes = unpacked(text.as_py(), "u1"), unpacked(sizes.as_py(), "<i8")
                training = ~held_out.values.to_numpy(zero_copy_only=False)
                learnt, others = [], []
                for which, piece, lengths in _pieces(text, sizes):
                    keys, at = keys_of(piece, lengths)
                    learn = np.repeat(training[which], lengths)[at]
                    learnt.append(np.unique(keys[learn], return_counts=True))
                    others.append(_different([keys[~learn]]))
                keys = _different([*others, *(k for k, _ in learnt)])
                counts = np.zeros(len(keys), "<u4")
                for k, n in learnt:
                    counts[np.searchsorted(keys, k)] += n.astype("<u4")
                order, part = _dealt(keys, words, parts)
                keys, counts = keys[order], counts[order]
                edges = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
                groups = list(zip(edges[:-1], edges[1:]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([block.as_py()] * len(groups), pa.string()), pa.array(part[edges[:-1]], pa.int32()),
                    pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in groups], pa.binary()),
                    pa.array([packed(counts[a:b]) for a, b in groups], pa.binary()),
                ], names=["block", "part", "keys", "counts"])

    return map_texts(blocks, read, "block string, part int, keys binary, counts binary").groupBy("part")


def _added_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different keys of a part, their counts over all blocks, where each block's keys are among them, and where each block ends."""
    blobs = [np.cumsum(unpacked(k, "<u8"), dtype=np.uint64) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpacked(c, "<u4") for c in table["counts"].to_pylist()])
    keys, number = np.unique(np.concatenate(blobs), return_inverse=True)
    return keys, np.bincount(number, counts, minlength=len(keys)), number, np.cumsum([len(b) for b in blobs])


def _returned(table: pa.Table, found: np.ndarray, ends: np.ndarray, known: int) -> pa.Table:
    """What was found for each block's keys, in their order."""
    return pa.table({
        "block": table["block"], "part": table["part"],
        "found": pa.array([packed(x) for x in np.split(found, ends[:-1])], pa.binary()),
        "known": (np.arange(len(ends)) == 0) * known,
    })


def _count_words(table: pa.Table) -> pa.Table:
    """How often the words of a part stand in the training texts."""
    _, seen, number, ends = _added_up(table)
    return _returned(table, seen.astype("<u8")[number], ends, int((seen > 0).sum()))


def chance(n: np.ndarray, total: np.ndarray, kinds: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chance of a byte seen n times among `total` of `kinds` different ones; an unseen byte has that of an escape times `shorter`."""
    twice = 2 * np.maximum(total, 1)
    return np.where(n > 0, (2 * n - 1) / twice, np.where(kinds > 0, kinds / twice, 1) * shorter)


class LowOrders:
    """Counts after two bytes, and the chances of a byte after an escape from there.

    Pairs of bytes never seen have a row for each last byte, without counts.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        contexts, row = np.unique(keys >> 8, return_inverse=True)
        pairs = np.zeros((len(contexts) + SYMBOLS, SYMBOLS))
        pairs[row, keys & 255] = counts
        last = np.concatenate((contexts & 255, np.arange(SYMBOLS)))
        singles = np.zeros((SYMBOLS, SYMBOLS))
        np.add.at(singles, last, pairs)
        none = np.broadcast_to(singles.sum(0), singles.shape)
        unseen = 1 / max(SYMBOLS - np.count_nonzero(none[0]), 1)
        after_one = self._escaped(singles, none, unseen)
        self.counts, self.shorter = pairs, self._escaped(pairs, singles[last], after_one[last])
        self.total, self.kinds = pairs.sum(1), (pairs > 0).sum(1)
        self.row = len(contexts) + (np.arange(1 << 16) & 255)
        self.row[contexts] = np.arange(len(contexts))

    @staticmethod
    def _escaped(longer: np.ndarray, counts: np.ndarray, shorter: np.ndarray | float) -> np.ndarray:
        """Chances by the counts of a context, without the bytes that the longer one has seen."""
        left = np.where(longer > 0, 0, counts)
        return chance(counts, left.sum(1, keepdims=True), (left > 0).sum(1, keepdims=True), shorter)


def _low_orders(blocks: DataFrame) -> LowOrders:
    """Sum up the short contexts: at most 2^24 different keys whatever the corpus, in practice some ten thousand."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = (np.frombuffer(b"".join(c.to_pylist()), "<i8") for c in batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "n"])

    rows = blocks.select("keys", "counts").mapInArrow(unpack, "key bigint, n bigint")
    table = rows.groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return LowOrders(table["key"].to_numpy(), table["n"].to_numpy())


def byte_chances(keys: np.ndarray, seen: np.ndarray, low: LowOrders, order: int) -> np.ndarray:
    """Chance of the last byte of each key after its context.

    keys are different and hold all contexts that end in the same three bytes, seen are their counts.
    """
    # From the longest contexts to those of three bytes: keys, counts, and where each is among the next shorter ones.
    levels = [(keys, seen, None)]
    for length in range(order - 1, 2, -1):
        shorter, parent = np.unique(levels[-1][0] & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
        levels.append((shorter, np.bincount(parent, levels[-1][1], minlength=len(shorter)), parent))
    keys = levels[-1][0]
    row, symbol = low.row[(keys >> np.uint64(8) & np.uint64(0xFFFF)).astype(np.int64)], (keys & np.uint64(255)).astype(np.int64)
    # Of the next shorter context: the byte's count, all counts, different bytes, and the byte's chance after an escape.
    n, total, kinds, escaped = low.counts[row, symbol], low.total[row], low.kinds[row], low.shorter[row, symbol]
    for place in range(len(levels) - 1, -1, -1):
        keys, seen, _ = levels[place]
        context = np.cumsum(np.diff(keys >> np.uint64(8), prepend=keys[:1] >> np.uint64(8)) != 0)
        known = seen > 0
        all_seen, all_kinds = np.bincount(context, seen)[context], np.bincount(context, known)[context]
        excluded = np.bincount(context, n * known)[context]
        escaped = chance(n, total - excluded, kinds - all_kinds, escaped)
        if place:
            parent = levels[place][2]
            n, total, kinds, escaped = seen[parent], all_seen[parent], all_kinds[parent], escaped[parent]
    return chance(seen, all_seen, all_kinds, escaped)


def _count_contexts(low, order: int):
    """Add up the training counts of a part over all blocks and return the chances of its bytes."""

    def count(table: pa.Table) -> pa.Table:
        keys, seen, number, ends = _added_up(table)
        # The last of four bytes is rounded away: it hardly compresses and changes a score by less than a hundred-thousandth.
        bits = byte_chances(keys, seen, low.value, order).astype("<f4").view("<u4")
        rounded = (bits + np.uint32(0x80)) & np.uint32(0xFFFFFF00)
        return _returned(table, rounded.view("<f4")[number], ends, 0)

    return count


def _score_documents(parts: int, order: int):
    """Add up the chances of all bytes of each document of a block."""

    def score(block: pa.Table, counted: pa.Table) -> pa.Table:
        text, sizes = unpacked(block["text"][0].as_py(), "u1"), unpacked(block["sizes"][0].as_py(), "<i8")
        rows = counted.sort_by("part").select(["words", "found"]).to_pylist()

        def sums(words: bool, kind: str, keys_of, *values_of) -> list[np.ndarray]:
            """For each document, the sums of some values of what was found for its keys."""
            pieces = []
            for which, piece, lengths in _pieces(text, sizes):
                keys, at = keys_of(piece, lengths)
                document = np.repeat(np.arange(which.start, which.stop), lengths)[at]
                pieces.append((document.astype(np.int32), *np.unique(keys, return_inverse=True)))
            keys = _different([k for _, k, _ in pieces])
            values = np.zeros(len(keys), kind)
            values[_dealt(keys, words, parts)[0]] = np.concatenate(
                [np.zeros(0, kind), *(unpacked(r["found"], kind) for r in rows if r["words"] == words)]
            )
            totals = [np.zeros(len(sizes)) for _ in values_of]
            for document, k, number in pieces:
                found = values[np.searchsorted(keys, k)]
                for total, value_of in zip(totals, values_of):
                    total += np.bincount(document, value_of(found)[number], minlength=len(sizes))
            return totals

        n_tokens, n_known, logs = sums(True, "<u8", _word_keys, np.ones_like, lambda n: n > 0, lambda n: np.log10(n + 0.1))
        chances, = sums(False, "<f4", _byte_keys(order), lambda c: np.log10(c.astype(np.float64)))
        return pa.table({
            "id": block["ids"].combine_chunks().flatten(), "held_out": block["held_out"].combine_chunks().flatten(),
            "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64), "logs": logs, "score": chances,
        })

    return score


def held_out_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by a model that has not seen a tenth of them."""
    docs = corpus_table(spark, tables_dir, "documents")
    return language_model_scores(docs, "crc32(cast(doc_id as string)) % 10 = 0")
