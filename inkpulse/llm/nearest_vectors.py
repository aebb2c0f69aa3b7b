"""Nearest neighbours by inner product, through randomly rotated one-bit codes.

A vector is stored as its cluster centre, the distance to it, and the signs of
the randomly rotated direction from the centre. From the signs and one
correction factor follows an unbiased estimate of any inner product with that
direction, with an error bound that holds with high probability (RaBitQ, Gao
and Long, 2024). A query compares itself with the codes first; only vectors
whose upper bound reaches the k-th best lower bound are compared exactly.

Queries and vectors meet in blocks of bounded size. Equal vectors are indexed
once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkpulse.llm.storage import corpus_table, saved

QUERY_BLOCK = 512
VECTOR_BLOCK = 16_384


@dataclass(frozen=True)
class OneBitIndex:
    """What codes need besides the vectors: a rotation and the cluster centres."""

    rotation: np.ndarray
    centres: np.ndarray
    #: Standard deviations of the estimate that its bounds allow for.
    width: float = 3.0

    @classmethod
    def fit(cls, sample: np.ndarray, clusters: int = 32, rounds: int = 10, seed: int = 7) -> OneBitIndex:
        rng = np.random.default_rng(seed)
        rotation, _ = np.linalg.qr(rng.standard_normal((sample.shape[1], sample.shape[1])))
        centres = sample[rng.choice(len(sample), min(clusters, len(sample)), replace=False)]
        for _ in range(rounds):
            nearest = cls(rotation, centres).nearest_centre(sample)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, sample)
            sizes = np.bincount(nearest, minlength=len(centres))[:, None]
            centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
        return cls(rotation, centres)

    def nearest_centre(self, vectors: np.ndarray) -> np.ndarray:
        return np.argmin((self.centres ** 2).sum(1) - 2 * vectors @ self.centres.T, axis=1)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cluster, packed signs, distance to the centre, and the code's inner product with the true direction."""
        cluster = self.nearest_centre(vectors)
        rest = (vectors - self.centres[cluster]) @ self.rotation
        distance = np.linalg.norm(rest, axis=1)
        fit = np.abs(rest).sum(1) / np.sqrt(rest.shape[1]) / np.where(distance > 0, distance, 1)
        return cluster, np.packbits(rest > 0, axis=1), distance, np.where(distance > 0, fit, 1)

    def bounds(self, queries: np.ndarray, cluster: np.ndarray, signs: np.ndarray, distance: np.ndarray,
               fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner product of every query with every code, and how far off it may be."""
        size = queries.shape[1]
        codes = np.unpackbits(signs, axis=1, count=size).astype(np.float32) * 2 - 1
        turned = (queries @ self.rotation).astype(np.float32)
        scale = (distance / fit / np.sqrt(size)).astype(np.float32)
        estimate = turned @ codes.T * scale + (queries @ self.centres.T).astype(np.float32)[:, cluster]
        spread = distance * np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit / np.sqrt(max(size - 1, 1))
        return estimate, np.linalg.norm(queries, axis=1)[:, None] * (self.width * spread + 1e-6 * (1 + distance))

    def search(self, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: tuple[np.ndarray, ...],
               k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per query: the ids and scores of its k best vectors, ties to the smaller id."""
        estimate, off = self.bounds(queries, *codes)
        lower = estimate - off
        kth = np.partition(lower, -k, axis=1)[:, -k] if lower.shape[1] > k else np.full(len(queries), -np.inf)
        hopeful = estimate + off >= kth[:, None]
        for query, chosen in zip(queries, hopeful):
            at = np.flatnonzero(chosen)
            scores = vectors[at] @ query
            best = np.lexsort((ids[at], -scores))[:k]
            yield ids[at[best]], scores[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding", sample_rows: int = 10_000, clusters: int = 32) -> DataFrame:
    """The k nearest vectors of every query by largest inner product, in double precision.

    queries holds ids of the table; a row is never its own neighbour. Rows
    whose id or vector is null, or whose vector is all zero, holds a null or
    non-finite component or differs in length from most, take no part; repeated
    rows count once. Returns query_id, rank (from 1, ties to the smaller id),
    the id and score. Centres are fitted on at most `sample_rows` rows, chosen
    by a hash of the id; every vector is indexed.
    """
    spark = vectors.sparkSession
    values = F.col(vector_column).cast("array<double>")
    usable = vectors.select(F.col(id_column).cast("bigint").alias("id"), values.alias("vector")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    ).distinct()
    schema = "query_id bigint, rank int, vec_id bigint, score double".replace("vec_id", f"`{id_column}`")
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], schema)
    # Of equal vectors only the k + 1 smallest ids can be anyone's neighbours.
    in_group = Window.partitionBy("vector").orderBy("id")
    rows = saved(
        usable.filter(F.size("vector") == common["n"])
        .withColumn("group", F.min("id").over(Window.partitionBy("vector")))
        .withColumn("nth", F.row_number().over(in_group)),
        "vector-groups",
    )
    distinct = rows.filter("nth = 1").select("id", "vector")
    wanted = rows.join(queries.select(F.col(id_column).cast("bigint").alias("id")).distinct(), "id", "left_semi")
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()
    index = OneBitIndex.fit(np.array([r["vector"] for r in sample]), clusters)
    asked = wanted.select(F.col("group").alias("id")).distinct().join(distinct, "id")
    found = saved(_search(asked, distinct, index, k + 1), "near-vectors")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "near")
    groups = found.withColumn("nth", F.row_number().over(best)).filter(F.col("nth") <= k + 1).drop("nth")
    members = rows.filter(F.col("nth") <= k + 1).select(F.col("group").alias("near"), F.col("id").alias("member"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "member")
    return (
        wanted.select(F.col("id").alias("query_id"), F.col("group").alias("query"))
        # Queries with equal vectors share their lists, which differ only in the query itself.
        .join(groups.join(members, "near").withColumn("nth", F.row_number().over(best.orderBy(F.desc("score"), "member")))
              .filter(F.col("nth") <= k + 1).select("query", "member", "score"), "query")
        .filter("member <> query_id")
        .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("member").alias(id_column), "score")
    )


def _search(queries: DataFrame, vectors: DataFrame, index: OneBitIndex, k: int) -> DataFrame:
    """The k best of each block of vectors for every query, as (query, near, score)."""
    shared = queries.sparkSession.sparkContext.broadcast(index)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(1))
            cluster, signs, distance, fit = shared.value.encode(matrix)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cluster), pa.array([s.tobytes() for s in signs], pa.binary()),
                 pa.array(distance), pa.array(fit)],
                names=["id", "vector", "cluster", "signs", "distance", "fit"],
            )

    codes = saved(vectors.mapInArrow(
        encode, "id bigint, vector array<double>, cluster bigint, signs binary, distance double, fit double"
    ), "one-bit-codes")
    asked = saved(queries, "query-vectors")
    code_blocks = max(1, -(-codes.count() // VECTOR_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    width = len(index.rotation)
    both = (
        codes.withColumn("i", F.pmod(F.xxhash64("id"), F.lit(code_blocks)))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
        .unionByName(
            asked.withColumn("j", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
            .withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(code_blocks - 1).cast("bigint")))),
            allowMissingColumns=True,
        )
    )

    def compare(block: pa.Table) -> pa.Table:
        asks = pa.compute.is_null(block["signs"])
        ask, have = block.filter(asks), block.filter(pa.compute.invert(asks))
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(ask) and len(have):
            signs = np.frombuffer(b"".join(have["signs"].to_pylist()), np.uint8).reshape(len(have), -(-width // 8))
            code = (have["cluster"].to_numpy(), signs, have["distance"].to_numpy(), have["fit"].to_numpy())
            names = ask["id"].to_numpy()
            hits = list(shared.value.search(_matrix(ask["vector"]), _matrix(have["vector"]), have["id"].to_numpy(), code, k))
            out = [np.repeat(names, [len(i) for i, _ in hits]), *(np.concatenate(x) for x in zip(*hits))]
        return pa.table(dict(zip(("query", "near", "score"), map(pa.array, out))))

    return both.groupBy("i", "j").applyInArrow(compare, "query bigint, near bigint, score double")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sampled_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th row of the embeddings table."""
    vectors = corpus_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
