"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps; the last one packs them. Stages
are written to the cluster's shared folder, so a lost executor costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportburst.llm.decontamination import drop_contaminated
from reportburst.llm.near_duplicates import drop_near_duplicates
from reportburst.llm.packing import pack_documents
from reportburst.llm.repeated_passages import drop_repeated_passages
from reportburst.llm.storage import read_table, stored
from reportburst.llm.tokens import tokenizer_definition
from reportburst.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't read like those labelled toxic."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passages of 50 words or more that several share left in the first only."""
    return drop_repeated_passages(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents with their places in training sequences."""
    return pack_documents(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
