"""Corpus jobs over the tables of one folder.

Each job takes a session and the folder holding documents, labels, benchmark
and pages, and applies one operator of this package with the parameters used in
production. Jobs that tokenise read their vocabularies from the folder that
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.llm import (
    chat_format,
    decontamination,
    languages,
    licenses,
    line_chunks,
    near_duplicates,
    ngram_quality,
    packing,
    sharding,
    source_divergence,
    token_alignment,
    tokens,
    toxicity,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A quarter of all documents, by id, whose labels the toxicity classifier never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_classifier(docs: DataFrame, labels: DataFrame) -> toxicity.Classifier:
    return toxicity.fit_classifier(docs, labels.where(~held_out()))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2048."""
    return tokens.count_tokens(table(spark, tables_dir, "documents"), vocabulary_file())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.find_benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("text_key")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page."""
    return languages.identify_languages(table(spark, tables_dir, "pages"), table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that an earlier document has too."""
    return line_chunks.find_repeated_passages(table(spark, tables_dir, "documents")).drop("text_key", "first_key")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdict of every document; documents labelled as good are the trusted text."""
    trusted = table(spark, tables_dir, "labels").where("quality = 1")
    return ngram_quality.score_quality(table(spark, tables_dir, "documents"), trusted)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.find_near_duplicates(table(spark, tables_dir, "documents")).drop("text_key")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the fold that evaluates the classifier."""
    docs = table(spark, tables_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_classifier(docs, table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), vocabulary_file())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, of eight equal ones, and the place in it of every document."""
    return sharding.shard_documents(table(spark, tables_dir, "documents"), [1.0] * 8)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What every conversation says and which of its text is learned, read back from its token ids."""
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    return chat_format.conversation_digests(chat_format.format_conversations(turns, vocabulary), vocabulary)


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the ids of two tokenizers fall together in every document."""
    files = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    return token_alignment.link_strengths(token_alignment.align_tokens(table(spark, tables_dir, "documents"), *files), *files)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language diverge in their words."""
    return source_divergence.audit_sources(table(spark, tables_dir, "documents"))
