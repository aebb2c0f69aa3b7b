"""Mixing of sources to target weights by Pareto order sampling.

Every document gets an expected number of copies, so that each source adds up
to its target. Whole copies are certain. For the remainder each document has
an inclusion probability, and documents are taken in the order of their random
odds u / (1 - u) divided by their inclusion odds, until the words that the
source still lacks are filled: a sample of fixed size with unequal
probabilities (Rosen, 1997).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkpulse.llm.storage import corpus_table, saved

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
ORDER_BUCKETS = 1 << 14
CLOSE_ENOUGH = 0.001


def source_targets(sizes: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share out all words among the sources by weight.

    sizes has source_key and source_size, weights source_key and weight. A
    target stops at max_copies times its source's size; the excess is shared
    out again by weight until no target is above. That is a common level per
    unit of weight, found by fixing the sources that lie below it.
    """
    stored = saved(sizes.join(weights, "source_key"), "source-weights")
    capacity = F.col("source_size") * max_copies
    total = stored.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = capacity <= F.col("weight") * level
        held, free = stored.agg(
            F.sum(F.when(full, capacity)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        raised = (total - (held or 0)) / free if free else level
        if raised <= level:
            break
        level = raised
    return stored.select(
        "source_key", "source_size",
        F.least(capacity.cast("double"), F.col("weight") * F.lit(float(level))).alias("target"),
    )


def mix(docs: DataFrame, weights: DataFrame, seed: int = 1, max_copies: int = MAX_COPIES,
        id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
        preference: str | None = None) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    weights has source and weight, one row per source; documents of other
    sources are not taken. Returns one row per document: the id, source, size
    (words of the whole text; null texts have none), source_size, target (of
    its source, in words), copies and taken (size * copies). No document is
    taken more than max_copies times. With `preference`, the name of a column
    of positive numbers, expected copies within a source are proportional to
    it (as far as max_copies allows); null counts as 1. A rerun with the same
    seed gives the same mix.
    """
    liking = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    key = F.struct(F.col(source_column).isNull().alias("missing"),
                   F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("name"))
    rows = saved(
        docs.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.to_json(key).alias("source_key"),
            F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            liking.alias("liking"),
            F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "document-sizes",
    )
    source_key = F.to_json(F.struct(F.col("source").isNull().alias("missing"),
                                    F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name")))
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights.select(source_key.alias("source_key"), "weight"), max_copies), "targets")
    expected = _expected_copies(rows, targets, max_copies)
    sampled = _pareto_sample(expected, targets)
    return sampled.select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), "size",
        F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.col("copies").cast("long").alias("copies"),
        (F.col("size") * F.col("copies")).cast("long").alias("taken"),
    )


def _expected_copies(rows: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Adds the whole copies of each row and the inclusion probability of one more.

    Expected copies are the row's liking times a level per source, found like
    the level of the sources: rows that reach max_copies are fixed and the
    others raised, until the source's target is met.
    """
    joined = rows.join(targets, "source_key", "left")
    levels = targets.select("source_key", F.lit(0.0).alias("level"))
    while True:
        full = F.col("liking") * F.col("level") >= max_copies
        raised = saved(
            rows.join(levels, "source_key").groupBy("source_key", "level").agg(
                F.coalesce(F.sum(F.when(full, F.col("size") * max_copies)), F.lit(0)).alias("held"),
                F.sum(F.when(~full, F.col("size") * F.col("liking"))).alias("free"),
            ).join(targets, "source_key").select(
                "source_key", F.col("level").alias("before"),
                F.greatest("level", F.when(F.col("free") > 0, (F.col("target") - F.col("held")) / F.col("free"))
                           .otherwise(F.col("level"))).alias("level"),
            ),
            "copy-levels",
        )
        levels = raised.select("source_key", "level")
        if raised.filter("level > before * (1 + 1e-12)").isEmpty():
            break
    copies = F.least(F.lit(float(max_copies)), F.coalesce(F.col("liking") * F.col("level"), F.lit(0.0)))
    # A hair below a whole number is that number: levels are quotients of sums.
    whole = F.floor(copies + 1e-9)
    return (
        joined.join(levels, "source_key", "left")
        .withColumn("whole", whole)
        .withColumn("chance", F.greatest(copies - whole, F.lit(0.0)))
    )


def _pareto_sample(expected: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds the copies of each row: the whole ones, and one more for the sampled rows."""
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    odds = uniform / (1 - uniform) / (F.col("chance") / (1 - F.col("chance")))
    # Order by odds / (1 + odds), which lies between 0 and 1 and ranks alike.
    rows = saved(
        expected.withColumn("place", F.when((F.col("chance") > 0) & (F.col("size") > 0), odds / (1 + odds)))
        .withColumn("bucket", F.floor(F.col("place") * ORDER_BUCKETS).cast("int")),
        "expected-copies",
    )
    lacking = saved(
        rows.groupBy("source_key").agg(F.sum(F.col("size") * F.col("whole")).alias("certain"))
        .join(targets, "source_key").select("source_key", (F.col("target") - F.col("certain")).alias("lack")),
        "lacking-words",
    )
    # Whole buckets come before the one in which the source fills up; only that one is sorted.
    up_to = Window.partitionBy("source_key").orderBy("bucket")
    filled = (
        rows.filter("place is not null").groupBy("source_key", "bucket").agg(F.sum("size").alias("words"))
        .withColumn("filled", F.sum("words").over(up_to))
        .join(lacking, "source_key").filter("filled > lack")
        .groupBy("source_key").agg(F.min("bucket").alias("last"), F.min_by(F.col("filled") - F.col("words"), "bucket").alias("before"))
    )
    last = saved(filled, "last-buckets")
    placed = rows.filter("place is not null").join(last, "source_key", "left")
    in_last = placed.filter("bucket = last").join(lacking, "source_key").withColumn(
        "filled", F.col("before") + F.sum("size").over(
            Window.partitionBy("source_key").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, 0))
    ).filter("filled <= lack").select("row", "source_key", "size")
    extra = saved(
        placed.filter("last is null or bucket < last").select("row", "source_key", "size").unionByName(in_last),
        "sampled",
    )
    extra = _top_up(rows, extra, lacking)
    return rows.join(extra.select("row", F.lit(1).alias("one")), "row", "left").withColumn(
        "copies", F.col("whole") + F.coalesce("one", F.lit(0))
    )


def _top_up(rows: DataFrame, extra: DataFrame, lacking: DataFrame) -> DataFrame:
    """Fill what a source still lacks with its other rows, the largest first.

    The next document in order is often longer than the gap it would fill.
    Each step takes, in order of size, all rows that fit together. So it at
    least halves the gap of a source or finds no row that fits, and the number
    of steps does not depend on the number of rows.
    """
    larger_first = Window.partitionBy("source_key").orderBy(F.desc("size"))
    of_size = Window.partitionBy("source_key", "size").orderBy("place", "row")
    while True:
        gaps = (
            lacking.join(extra.groupBy("source_key").agg(F.sum("size").alias("words")), "source_key", "left")
            .withColumn("gap", F.col("lack") - F.coalesce("words", F.lit(0)))
            .filter(F.col("gap") > F.lit(CLOSE_ENOUGH) * F.col("lack")).select("source_key", "gap")
        )
        left = rows.filter("place is not null").select("row", "source_key", "size", "place").join(gaps, "source_key").filter(
            "size <= gap").join(extra.select("row"), "row", "left_anti")
        sizes = left.groupBy("source_key", "size", "gap").agg(F.count(F.lit(1)).alias("n"))
        room = F.col("gap") - (F.sum(F.col("n") * F.col("size")).over(larger_first) - F.col("n") * F.col("size"))
        takes = sizes.select("source_key", "size", F.least("n", F.floor(room / F.col("size"))).alias("takes")).filter("takes > 0")
        more = saved(
            left.join(takes, ["source_key", "size"]).withColumn("nth", F.row_number().over(of_size))
            .filter("nth <= takes").select("row", "source_key", "size"),
            "top-up",
        )
        if more.isEmpty():
            return extra
        extra = extra.unionByName(more)


def mixed_documents(docs: DataFrame, weights: DataFrame, seed: int = 1, id_column: str = "doc_id",
                    source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The documents of the mix, all columns kept, each row as often as the mix takes it.

    Rows that share an id are taken equally often. Further columns may have any names.
    """
    taken = mix(docs, weights, seed, id_column=id_column, source_column=source_column, text_column=text_column)
    copies = saved(taken.groupBy(F.col(id_column).alias("of_id")).agg(F.max("copies").alias("copies")).filter("copies > 0"), "copies")
    rows = docs.select(F.struct(docs.columns).alias("doc"), F.col(id_column).alias("id"))
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return rows.join(copies, F.col("id").eqNullSafe(F.col("of_id"))).select("doc", each.alias("copy")).select("doc.*")


def repeating_weights(docs: DataFrame, cycle: int = 3, source_column: str = "source") -> DataFrame:
    """Weights 1, 2, ... cycle and again from 1 for the sources in code point order, null last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    order = Window.orderBy(F.col("source").isNull(), "source")
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes when sources weigh 1, 2, 3 in turn."""
    docs = corpus_table(spark, tables_dir, "documents")
    return mix(docs, repeating_weights(docs)).select("doc_id", "size", "source_size", "target", "taken", "source")
