"""Hard negatives for contrastive training: close to the anchor, but of another label.

For each anchor and each of its best positives, negatives are wanted whose
inner product with the anchor lies in a window below that of the positive: not
so close that they may be positives without the label, not so far that they
teach nothing.

With one more coordinate all vectors get the same length, and a window of inner
products becomes a ring around the anchor. A tree of split points
(`split_tree`) tells which leaves a ring can touch; these are searched in full.
The sample that the tree is built from also gives a first lower bound for the
best rows of a window, which narrows the ring before anything is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkpulse.llm.split_tree import SplitTree
from inkpulse.llm.storage import map_texts, saved

LEAF_ROWS = 2048
#: Anchors that meet one leaf's rows at a time.
ANCHOR_ROWS = 1024
ROW = "id bigint, label string, vector array<double>"
HIT = "anchor_id bigint, window int, id bigint, score bigint"


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class VectorIndex:
    """The tree, the sample it came from, and how many blocks the rows of each leaf fill."""

    tree: SplitTree
    #: Square of the greatest length of any vector.
    square: float
    ids: np.ndarray
    labels: np.ndarray
    sample: np.ndarray
    blocks: dict[int, int]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with a coordinate that gives all of them the greatest length."""
        rest = np.sqrt(np.maximum(self.square - (vectors ** 2).sum(1), 0))
        return np.hstack([vectors, rest[:, None]])

    def leaves_for(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                   same_label: bool, k: int) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray]]]:
        """For windows of inner products, one a row: their narrowed lower ends, and the leaves to search for each."""
        scores = vectors @ self.sample.T
        wanted = (labels[:, None] == self.labels) == same_label
        wanted &= (ids[:, None] != self.ids) & (scores >= low[:, None]) & (scores <= high[:, None])
        if scores.shape[1] >= k:
            known = np.partition(np.where(wanted, scores, -np.inf), -k, axis=1)[:, -k]
            low = np.maximum(low, known)
        both = (vectors ** 2).sum(1) + self.square
        slack = 1e-6 * (1 + np.sqrt(both))
        inner = np.sqrt(np.maximum(both - 2 * high, 0)) - slack
        outer = np.sqrt(np.maximum(both - 2 * low, 0)) + slack
        queries = np.hstack([vectors, np.zeros((len(vectors), 1))])
        return low, self.tree.reached(queries, inner, outer)


def usable_rows(vectors: DataFrame, id_column: str, label_column: str, vector_column: str, scale: int) -> DataFrame:
    """One row per id with finite numbers and a label; components are cut to whole steps of 1 / scale."""
    steps = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall(F.col(vector_column).cast("array<double>"),
                      lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.filter(
        F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull() & finite
    )
    row = F.struct(F.col(label_column).cast("string").alias("label"), steps.alias("vector"))
    return rows.select(F.col(id_column).cast("bigint").alias("id"), row.alias("row")).groupBy("id").agg(
        F.min("row").alias("row")
    ).select("id", "row.*")


def indexed(rows: DataFrame, sample_rows: int) -> tuple[VectorIndex, DataFrame] | None:
    """An index over all rows, and the rows in blocks of about LEAF_ROWS; None without rows."""
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    known = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width"), F.max(length).alias("square")).first()
    if not known["n"]:
        return None
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(known["width"]) - F.size("vector"))))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    vectors = matrix(sample["vector"].combine_chunks())
    index = VectorIndex(None, known["square"], sample["id"].to_numpy(), np.array(sample["label"].to_pylist()), vectors, {})
    tree = SplitTree(index.lifted(vectors), leaf_rows=max(16, len(vectors) * LEAF_ROWS // known["n"]))
    context = rows.sparkSession.sparkContext
    shared = context.broadcast((tree, index))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, index = shared.value
        for batch in batches:
            leaf = tree.leaf_of(index.lifted(matrix(batch.column("vector"))))
            yield batch.append_column("leaf", pa.array(leaf))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, index = shared.value
        for batch in batches:
            found = list(tree.ranges(index.lifted(matrix(batch.column("vector")))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["node", "i", "j", "near", "far"])

    placed = saved(map_texts(rows, place, f"{ROW}, leaf bigint"), "placed-vectors")
    ranges = map_texts(placed, measure, "node bigint, i bigint, j bigint, near double, far double")
    # As many rows as the tree has pairs of siblings, however many vectors there are.
    for r in ranges.groupBy("node", "i", "j").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
        tree.take_in(r["node"], r["i"], r["j"], r["near"], r["far"])
    sizes = {r["leaf"]: -(-r["count"] // LEAF_ROWS) for r in placed.groupBy("leaf").count().collect()}
    index = VectorIndex(tree, index.square, index.ids, index.labels, index.sample, sizes)
    parts = F.create_map(*[F.lit(x) for item in sizes.items() for x in item])[F.col("leaf")]
    blocks = placed.groupBy("leaf", F.pmod(F.xxhash64("id"), parts).alias("part")).agg(
        F.collect_list(F.struct("id", "label", "vector")).alias("rows")
    )
    return index, saved(blocks, "vector-leaves")


def search(index: VectorIndex, blocks: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Rows within windows of inner products, with at least the k best of every window.

    anchors holds id, label, vector and windows, a list of (window, low, high).
    A row is never its own partner; partners have the same label or all have another one.
    """
    shared = anchors.sparkSession.sparkContext.broadcast(index)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            windows = batch.column("windows")
            of = np.repeat(np.arange(len(batch)), windows.value_lengths().to_numpy())
            window, low, high = (x.to_numpy() for x in windows.flatten().flatten())
            ids, labels = batch.column("id").to_numpy(), np.array(batch.column("label").to_pylist())
            low, leaves = index.leaves_for(ids[of], labels[of], matrix(batch.column("vector"))[of], low, high, same_label, k)
            for leaf, at in leaves:
                for part in range(index.blocks.get(leaf, 0)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), leaf)), pa.array(np.full(len(at), part)), batch.column("id").take(of[at]),
                         batch.column("label").take(of[at]), batch.column("vector").take(of[at]),
                         pa.array(window[at]), pa.array(low[at]), pa.array(high[at])],
                        names=["leaf", "part", "id", "label", "vector", "window", "low", "high"],
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, rows in zip(batch.column("asked"), batch.column("rows")):
                asked, rows = pa.RecordBatch.from_struct_array(asked.values), pa.RecordBatch.from_struct_array(rows.values)
                ids = rows.column("id").to_numpy()
                scores = matrix(asked.column("vector")) @ matrix(rows.column("vector")).T
                labels = np.array(rows.column("label").to_pylist())
                fits = (np.array(asked.column("label").to_pylist())[:, None] == labels) == same_label
                fits &= asked.column("id").to_numpy()[:, None] != ids
                fits &= scores >= asked.column("low").to_numpy()[:, None]
                fits &= scores <= asked.column("high").to_numpy()[:, None]
                for i in np.flatnonzero(fits.any(axis=1)):
                    at = np.flatnonzero(fits[i])
                    at = at[np.lexsort((ids[at], -scores[i, at]))[:k]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), asked.column("id")[i].as_py())),
                         pa.array(np.full(len(at), asked.column("window")[i].as_py(), np.int32)),
                         pa.array(ids[at]), pa.array(scores[i, at].astype(np.int64))],
                        names=["anchor_id", "window", "id", "score"],
                    )

    visits = map_texts(
        anchors, route, f"leaf bigint, part bigint, {ROW}, window int, low double, high double"
    )
    groups = max(1, anchors.count() // ANCHOR_ROWS)
    asked = visits.groupBy("leaf", "part", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct("id", "label", "vector", "window", "low", "high")).alias("asked")
    )
    # Files of whole steps are a small part of what their vectors take in memory, so Spark would broadcast them by file size.
    return map_texts(asked.join(blocks.hint("merge"), ["leaf", "part"]).select("asked", "rows"), compare, HIT)


def best(hits: DataFrame, k: int) -> DataFrame:
    """The k rows of every window with the highest scores, ties to the smaller id, numbered from 1."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256, id_column: str = "vec_id",
                   label_column: str = "label", vector_column: str = "embedding",
                   sample_rows: int = 10_000) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a window below.

    anchors holds ids of the table. An anchor's positives are the rows of its
    label with the highest inner products; negatives have another label and an
    inner product between the two percentages of the positive's. Ties go to
    the smaller id. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Components are cut down to whole steps of 1 / scale, so scores are whole
    numbers and exact below 2^53. Rows with a null id, label or vector, or with
    a null or non-finite component, take no part. Of rows with equal ids the
    smallest by label and vector counts. A shorter vector counts as ending in
    zeros. Further columns are not read; an empty table gives an empty result.
    The tree is fitted on at most `sample_rows` rows, chosen by a hash of the
    id, and holds all of them.
    """
    spark = vectors.sparkSession
    rows = saved(usable_rows(vectors, id_column, label_column, vector_column, scale), "whole-vectors")
    built = indexed(rows, sample_rows)
    if built is None:
        return spark.createDataFrame(
            [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
        )
    index, blocks = built
    ids = anchors.select(F.col(id_column).cast("bigint").alias("id")).distinct()
    members = blocks.select(F.explode("rows").alias("row")).select("row.*")
    asked = saved(members.join(ids, "id", "left_semi"), "anchor-vectors")
    everything = F.array(F.struct(F.lit(0).alias("window"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = saved(best(search(index, blocks, asked.withColumn("windows", everything), True, positives), positives), "positives")
    low, high = (F.col("score") * p / 100 for p in percent)
    windows = near.filter(F.ceil(low) <= F.floor(high)).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("rank").alias("window"), F.ceil(low).cast("double").alias("low"), F.floor(high).cast("double").alias("high")
    )).alias("windows"))
    found = best(search(index, blocks, asked.hint("merge").join(windows, "id"), False, negatives), negatives)
    return found.select("anchor_id", "window", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        near.select("anchor_id", F.col("rank").alias("window"), F.col("id").alias("positive_id"),
                    F.col("score").alias("positive_score")).hint("merge"),
        ["anchor_id", "window"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
