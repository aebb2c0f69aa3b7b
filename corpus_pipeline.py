"""From raw documents to packed training sequences.

Documents of poor quality go first, then exact and near copies; what is left is
mixed by source and packed. Each stage takes (session, documents, folder of the
tables) and works on all that the one before it kept; `run` writes every
stage's result to shared storage before the next begins, so a stage can be
repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkpulse.llm.exact_duplicates import without_duplicates
from inkpulse.llm.mixing import mixed_documents, repeating_weights
from inkpulse.llm.near_duplicates import one_of_each_group
from inkpulse.llm.packing import CAPACITY, default_tokenizer, pack
from inkpulse.llm.quality import fit_grades, good_documents, ratings_of
from inkpulse.llm.storage import corpus_table, saved
from inkpulse.llm.tokens import token_pieces


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model grades as good; the model learns from the rated ones."""
    model, threshold = fit_grades(docs, ratings_of(corpus_table(spark, sf_dir, "labels")), levels=3)
    return good_documents(docs, model, least=2, threshold=threshold)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 of their five-word shingles."""
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled and repeated so that the sources reach their weights."""
    return mixed_documents(docs, repeating_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack(token_pieces(docs, default_tokenizer(), CAPACITY))


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents table of a folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
