"""Cleaning a document table for language-model training, in five stages.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and applies the
stages in order. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm import decontamination, line_dedup, mixing, ngram_join, toxicity
from lexiclass.llm.queries import documents
from lexiclass.llm.storage import stored
from lexiclass.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier chain judges toxic."""
    chain = toxicity.train_chain(docs, read_table(spark, folder, "labels"), ("quality", "toxic"))
    return toxicity.without_toxic(docs, chain)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the earliest of lines that nearly repeat each other."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its runs of five words."""
    return ngram_join.without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose how often each document is read, so that sources reach their weights."""
    return mixing.mixed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents to train on, with ``repeats``, how often each is to be read."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
