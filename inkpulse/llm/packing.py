"""Packing of tokenised documents into training sequences of a fixed length.

How to pack depends only on how many pieces there are of each length: a
histogram with at most `capacity` rows, whatever the size of the corpus. Bin
completion turns it into patterns (see bin_completion). The pieces of each
length are numbered, and a piece finds its sequence and its place there by
length and number.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkpulse.llm.bin_completion import Pattern, pack_lengths
from inkpulse.llm.storage import corpus_table, saved
from inkpulse.llm.tokens import token_pieces

CAPACITY = 2048


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces of given `length` (1 to capacity) into as few sequences as can be found.

    Adds sequence_id and offset, the piece's first place in its sequence; the
    pieces of a sequence leave no gaps from 0 on. All other columns are kept,
    whatever their names; columns called sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(F.struct(columns).alias("piece"), "length", F.xxhash64(*columns).alias("_order"))
    # One length can be that of a third of all pieces, so each is numbered in several parts.
    stored = saved(
        pieces.withColumn("_part", F.pmod("_order", F.lit(parts))),
        "pieces",
    )
    sizes = stored.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))), "piece-counts")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in starts.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    places = spark.createDataFrame(
        _places(pack_lengths(histogram, capacity)),
        "_length bigint, _first bigint, _last bigint, _in_each bigint, _sequence bigint, _offset bigint",
    )
    in_part = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_order"))
    numbered = (
        stored.withColumn("_nth", in_part - 1)
        .join(starts.select("length", "_part", "_before"), ["length", "_part"])
        .withColumn("_nth", F.col("_nth") + F.col("_before"))
    )
    nth = F.col("_nth") - F.col("_first")
    # At most capacity patterns of at most 64 different lengths each: a bounded table.
    return numbered.join(
        F.broadcast(places), (F.col("length") == F.col("_length")) & F.col("_nth").between(F.col("_first"), F.col("_last"))
    ).select(
        "piece.*",
        (F.col("_sequence") + F.floor(nth / F.col("_in_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_in_each") * F.col("length")).alias("offset"),
    )


def _places(patterns: list[Pattern]) -> list[tuple[int, ...]]:
    """Which numbers of each length go to which sequences: (length, first, last, in each, sequence, offset)."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, repeat in patterns:
        offset = 0
        for length, in_each in Counter(lengths).items():
            first = used[length]
            used[length] += in_each * repeat
            rows.append((length, first, used[length] - 1, in_each, sequence, offset))
            offset += length * in_each
        sequence += repeat
    return rows


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of the documents table goes, with a checksum of its ids."""
    docs = corpus_table(spark, tables_dir, "documents")
    pieces = token_pieces(docs, tokenizer_file or default_tokenizer(), CAPACITY)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
