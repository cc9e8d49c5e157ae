"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that it keeps; the last one returns token pieces.  Stages meet only through
Parquet tables, so a run can go on from any of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waitlens.llm.corpus import read_table, stored
from waitlens.llm.decontaminate import drop_leaks
from waitlens.llm.exact import drop_copies
from waitlens.llm.near_copies import drop_near_copies
from waitlens.llm.packing import pack
from waitlens.llm.toxicity import drop_toxic, learn_lexicon

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labels scores as toxic."""
    return drop_toxic(docs, learn_lexicon(docs, read_table(spark, folder, "labels")))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of all documents with the same text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their 5-word sequences."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens, with their ids."""
    return pack(docs, with_ids=True)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", toxicity),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
