"""Near-duplicate documents: an exact Jaccard join of word shingles.

The join finds the links of all different texts through parity sketches (see
parity_sketch) in two steps, so that a large group of near copies never turns
into all its pairs:

1. Within each set of documents that share a signature, only the pairs with
   its smallest member are compared. Most copies link here.
2. Members that the first links left in different components are compared by
   the Hamming distance of 512-bit parity sketches, in blocks of bounded size.
   This only says which documents may belong together. Each such group is then
   compared once more, now on whole shingle sets.

A block emits a pair only if it joins two of its parts, so at most one for each
member. All links are verified on whole shingle sets. Documents with equal sets
are one node of the graph from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkpulse.llm.parity_sketch import Threshold, signatures
from inkpulse.llm.storage import corpus_table, map_texts, saved
from inkpulse.llm.words import distinct_shingles, mix
from inkpulse.operators.graph import connected_components

SKETCH_WORDS = 8
BITS = [f"bits{i}" for i in range(SKETCH_WORDS)]
BLOCK_ROWS = 1024
# Shingles of a block whose sets are compared, 8 bytes each.
BLOCK_SHINGLES = 2_000_000
SIGNATURE_ROWS = 200_000


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Two documents link when 100 * intersection >= percent * union of their
    distinct shingles of `shingle_words` lower-cased words; a shorter document
    has its whole word sequence as its only shingle. Returns one row per input
    row: the id, n_shingles and component_id, the smallest id reachable by
    links. Null texts and texts without words have no shingles and link with
    nothing: their component_id is their own id. Rows with a null id take part;
    a group with no other ids has a null component_id.
    """
    threshold = Threshold(percent)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = saved(_sketch(texts, shingle_words, threshold), "sketches")
    nodes = saved(
        rows.filter("signatures is not null").select("node", "n_shingles", *BITS).dropDuplicates(["node"]),
        "sketch-nodes",
    )
    shared = saved(_shared_signatures(rows), "shared-signatures")
    verify = _Verifier(texts, rows, nodes, shingle_words, threshold)
    links = verify.linked(shared.select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct())
    groups = saved(connected_components(links), "components")
    components = groups.toDF("node", "component")
    possible = saved(_joining_pairs(shared.select(F.col("signature").alias("group"), "node"), components, nodes, threshold), "possible-links")
    if not possible.isEmpty():
        together = saved(connected_components(possible).toDF("node", "group"), "possible-groups")
        sets = verify.sets(together.select("node"))
        rest = saved(_joining_pairs(together, components, nodes, threshold, sets), "further-links")
        groups = saved(connected_components(links.unionByName(rest)), "components")
    return _label(rows, groups).select(
        F.col("id").alias(id_column), F.col("n_shingles").cast("long").alias("n_shingles"),
        F.col("component_id"),
    )


def _sketch(texts: DataFrame, shingle_words: int, threshold: Threshold) -> DataFrame:
    """Per document: its set size, set key (node), 512-bit parity sketch and signatures.

    Signatures are kept once per set and task, so a large group of copies does
    not repeat them.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for row, shingles, begin in distinct_shingles(batch.column(1), shingle_words):
                sizes = np.diff(begin)
                ids = batch.column(0).slice(row, len(sizes))
                words, bits = _set_words(shingles, begin)
                signed, first = signatures(shingles, begin, threshold)
                packed = [None] * len(sizes)
                for i, key in enumerate(words.tolist()):
                    if sizes[i] and key not in seen:
                        seen.add(key)
                        packed[i] = signed[first[i]:first[i + 1]].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), pa.array(words.view(np.int64)),
                     *(pa.array(b.view(np.int64)) for b in bits), pa.array(packed, pa.binary())],
                    names=["id", "n_shingles", "node", *BITS, "signatures"],
                )

    id_type = texts.schema["id"].dataType.simpleString()
    fields = ", ".join(f"{b} bigint" for b in BITS)
    return map_texts(
        texts, sketch, f"id {id_type}, n_shingles bigint, node bigint, {fields}, signatures binary"
    )


def _set_words(shingles: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key of each set, and the words of its parity sketch."""
    sizes = np.diff(begin)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    mixed = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    full = np.flatnonzero(sizes)
    keys = np.zeros(len(sizes), dtype=np.uint64)
    if len(full):
        keys[full] = np.add.reduceat(mixed, begin[:-1][full])
    place = owner * (64 * SKETCH_WORDS) + (mixed % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    odd = (np.bincount(place, minlength=len(sizes) * 64 * SKETCH_WORDS) & 1).astype(bool)
    bits = np.packbits(odd).view(np.uint64).reshape(len(sizes), SKETCH_WORDS)
    return mix(keys + sizes.astype(np.uint64)), np.ascontiguousarray(bits.T)


def _shared_signatures(rows: DataFrame) -> DataFrame:
    """Nodes that share a signature with a smaller node, with the smallest as pivot."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            packed = batch.column(1)
            lengths = np.array([len(x) // 8 for x in packed.to_pylist()], dtype=np.int64)
            ends = np.cumsum(lengths)
            first = 0
            while first < len(nodes):
                last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SIGNATURE_ROWS)) + 1
                words = np.frombuffer(b"".join(packed.slice(first, last - first).to_pylist()), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words), pa.array(np.repeat(nodes[first:last], lengths[first:last]))],
                    names=["signature", "node"],
                )
                first = last

    exploded = rows.filter("signatures is not null").select("node", "signatures").mapInArrow(
        unpack, "signature bigint, node bigint"
    )
    smallest_first = Window.partitionBy("signature").orderBy("node")
    return (
        exploded.withColumn("pivot", F.first("node").over(smallest_first))
        .filter("node > pivot")
        .select("signature", "pivot", "node")
    )


class _Verifier:
    """Compares pairs of nodes, first by their parity sketches, then by their whole shingle sets."""

    def __init__(self, texts: DataFrame, rows: DataFrame, nodes: DataFrame, shingle_words: int,
                 threshold: Threshold):
        self.texts, self.rows, self.nodes = texts, rows, nodes
        self.shingle_words, self.threshold = shingle_words, threshold

    def linked(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that link, as columns u and v."""
        near = saved(self._near(pairs), "near-pairs")
        sets = self.sets(near.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        both = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        percent = self.threshold.percent

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                same = np.array([sets_link(a, b, percent) for a, b in zip(batch.column(2), batch.column(3))], dtype=bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1)], names=["u", "v"]
                ).filter(pa.array(same))

        return saved(map_texts(both.select("a", "b", "set_a", "set_b"), compare, "u bigint, v bigint"), "links")

    def _near(self, pairs: DataFrame) -> DataFrame:
        sides = [self.nodes.select(*(F.col(c).alias(f"{c}_{s}") for c in self.nodes.columns)) for s in "ab"]
        distance = sum(F.bit_count(F.col(f"{b}_a").bitwiseXOR(F.col(f"{b}_b"))) for b in BITS)
        percent = self.threshold.percent
        return (
            pairs.join(sides[0], F.col("a") == F.col("node_a")).join(sides[1], F.col("b") == F.col("node_b"))
            .filter(distance * (100 + percent) <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b")))
            .select("a", "b")
        )

    def sets(self, wanted: DataFrame) -> DataFrame:
        """The sorted shingle hashes of the wanted nodes, from one of their documents each."""
        ids = self.rows.filter("signatures is not null").join(wanted, "node", "left_semi").groupBy("node").agg(
            F.min("id").alias("wanted_id")
        )
        texts = self.texts.join(ids, F.col("id").eqNullSafe(F.col("wanted_id"))).select("node", "text")
        shingle_words = self.shingle_words

        def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes = batch.column(0).to_numpy()
                for row, shingles, begin in distinct_shingles(batch.column(1), shingle_words):
                    words, _ = _set_words(shingles, begin)
                    keep = [i for i, w in enumerate(words.view(np.int64)) if w == nodes[row + i]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes[row + np.array(keep, dtype=np.int64)]),
                         pa.array([shingles[begin[i]:begin[i + 1]].tobytes() for i in keep], pa.binary())],
                        names=["node", "shingles"],
                    )

        return saved(
            map_texts(texts, shingle, "node bigint, shingles binary").dropDuplicates(["node"]), "shingle-sets"
        )


def _joining_pairs(members: DataFrame, components: DataFrame, nodes: DataFrame, threshold: Threshold,
                   sets: DataFrame | None = None) -> DataFrame:
    """Pairs (u, v) within each group that join members of different components.

    members holds (group, node) and components those known so far. Pairs are
    near by their sketches; with sets, (node, shingles), they also link. The
    members of a group are compared in blocks, each pair of blocks on its own,
    so one large group is spread over many tasks. Of all pairs that join the
    same parts of a block only one is returned.
    """
    known = members.join(components, "node", "left").join(nodes, "node").withColumn(
        "component", F.coalesce("component", "node")
    )
    split = known.groupBy("group").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"),
        F.sum("n_shingles").alias("shingles"),
    ).filter("low < high")
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_ROWS), F.ceil(F.col("shingles") / BLOCK_SHINGLES) if sets else F.lit(1))
    keys = ["group", "i", "j"]
    columns = [*keys, "block", "node", "component", "n_shingles", *BITS]
    placed = (
        known.join(split.select("group", blocks.alias("blocks")), "group")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .select(*columns)
    )
    if sets:
        placed = placed.join(sets, "node").select(*columns, "shingles")
    compare = _BlockJoin(threshold, len(columns)).run
    return map_texts(placed.repartition(*keys).sortWithinPartitions(*keys), compare, "u bigint, v bigint").distinct()


class _BlockJoin:
    """Joins the components of each block of rows (group, i, j, block, node, component, size, sketch and perhaps set)."""

    def __init__(self, threshold: Threshold, width: int):
        self.percent, self.width = threshold.percent, width

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut sorted batches into blocks, which may go on in the next batch."""
        rest, rest_sets = np.zeros((self.width, 0), np.int64), pa.array([], pa.binary())
        for batch in batches:
            table = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns[:self.width]])], axis=1)
            sets = pa.concat_arrays([rest_sets, batch.column(self.width)]) if batch.num_columns > self.width else None
            edges = [0, *(np.flatnonzero((np.diff(table[:3], axis=1) != 0).any(axis=0)) + 1), table.shape[1]]
            yield from self._batch(
                self._pairs(table[:, a:b], sets and sets.slice(a, b - a)) for a, b in zip(edges[:-2], edges[1:-1]) if b > a + 1
            )
            rest = table[:, edges[-2]:]
            rest_sets = sets.slice(edges[-2]) if sets is not None else rest_sets
        if rest.shape[1] > 1:
            yield from self._batch([self._pairs(rest, rest_sets if len(rest_sets) else None)])

    @staticmethod
    def _batch(found) -> Iterator[pa.RecordBatch]:
        pairs = [pair for block in found for pair in block]
        if pairs:
            u, v = np.sort(np.array(pairs, np.int64), axis=1).T
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

    def _pairs(self, table: np.ndarray, sets: pa.Array | None) -> Iterator[tuple[int, int]]:
        i, j, block, node, part, size = table[1:7]
        part, bits = part.copy(), table[7:].view(np.uint64)
        own = i[0] == j[0]
        for x in range(len(node)):
            y = np.flatnonzero((part != part[x]) & (own | (block != block[x])))
            y = y[y > x]
            if not len(y):
                continue
            distance = np.bitwise_count(bits[:, y] ^ bits[:, x:x + 1]).sum(axis=0, dtype=np.int64)
            near = distance * (100 + self.percent) <= (100 - self.percent) * (size[y] + size[x])
            for k in y[near][np.argsort(distance[near], kind="stable")]:
                if part[k] != part[x] and (sets is None or sets_link(sets[x], sets[int(k)], self.percent)):
                    part[part == part[k]] = part[x]
                    yield node[x], node[k]


def sets_link(a: pa.Scalar, b: pa.Scalar, percent: int) -> bool:
    """Whether two sets, packed as sorted 64-bit hashes, are similar enough."""
    x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _label(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with the smallest id of its component."""
    full = rows.filter("n_shingles > 0")
    smallest = full.groupBy("node").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("rows"))
    grouped = smallest.join(groups.toDF("node", "component"), "node", "left")
    linked = grouped.filter("component is not null")
    of_component = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = saved(
        linked.select("node", "component").join(of_component, "component").select("node", "component_id")
        .union(grouped.filter("component is null and rows > 1").select("node", "id")),
        "labels",
    )
    labelled = rows.join(labels.withColumn("found", F.lit(True)), "node", "left")
    own = F.when(F.col("found") & (F.col("n_shingles") > 0), F.col("component_id")).otherwise(F.col("id"))
    return labelled.select("id", "n_shingles", own.alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The documents without near duplicates, all columns kept: of each group the one with the smallest id stays.

    Documents are told apart by their id. Rows without an id stay unless they
    belong to a group with ids. Further columns may have any names.
    """
    groups = near_duplicates(docs, shingle_words, percent, id_column, text_column)
    dropped = saved(groups.filter(~F.col(id_column).eqNullSafe(F.col("component_id"))).select(id_column).distinct(), "near-duplicates")
    return docs.join(dropped, docs[id_column].eqNullSafe(dropped[id_column]), "left_anti")


def three_word_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped at a similarity of 0.9 of their three-word shingles."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents"), shingle_words=3, percent=90)
