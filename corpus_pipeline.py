"""From raw documents to packed training sequences.

Toxic documents go, passages that repeat across documents are cut, one document
of each class of near-duplicates stays, documents with benchmark items go, and
what is left is packed. Every stage is written to the shared checkpoint folder
and read back as the input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagspark.llm import decontamination, jobs, line_chunks, near_duplicates, packing, toxicity
from tagspark.llm.tables import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, jobs.toxicity_classifier(docs, jobs.table(spark, sf_dir, "labels")))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_chunks.remove_repeated_passages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, jobs.vocabulary_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_passages),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of `sf_dir`; returns the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
