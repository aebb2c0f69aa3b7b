"""Intermediate tables of the corpus jobs and their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkpulse.sources.tables import map_batches as map_texts
from inkpulse.sources.tables import saved_table as saved
from inkpulse.sources.tables import table_path

__all__ = ["corpus_table", "map_texts", "saved"]


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder: documents, labels, conversations or embeddings."""
    return spark.read.parquet(table_path(tables_dir, name))
