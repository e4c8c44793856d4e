"""Quality of documents by a likelihood ratio between trusted text and the whole corpus.

Words and word pairs are hashed into a fixed number of buckets and counted
over all documents, once for the trusted ones and once for all. A document's
score is the mean log-ratio of the two smoothed multinomials over its words
and pairs, so it does not grow with its length. Everything at or above a fixed
threshold is kept, unless simple counts already rule the document out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tagspark.llm.arrays import NOT_SPACE, STEP, Slice, Spans, mix, owners, runs, span_hashes, text_slices, windows
from tagspark.llm.tables import map_batches
from tagspark.operators.joins import join_small

BUCKETS = 1 << 16
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CHARACTER = (np.arange(256) & 0xC0) != 0x80
REPEAT_WORDS = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def grams(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and word pairs, and the text of each."""
    pairs, at = windows(hashes, first, 2)
    text = owners(first)
    return (np.concatenate([hashes, pairs]) >> np.uint64(48)).astype(np.int64), np.concatenate([text, text[at]])


def text_counts(part: Slice, words: Spans, hashes: np.ndarray) -> np.ndarray:
    """The columns COUNTS of each text."""
    texts = len(part.offsets) - 1
    text = owners(words.first)
    within = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[part.offsets])

    breaks = np.flatnonzero(part.data == 10)
    bounds = np.union1d(part.offsets, breaks + 1)
    starts, ends = bounds[:-1], bounds[1:] - np.isin(bounds[1:] - 1, breaks)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_text = np.searchsorted(part.offsets, starts, "right") - 1
    lines = mix(span_hashes(part.data, starts, ends) ^ (line_text.astype(np.uint64) * STEP))
    _, new = np.unique(lines, return_index=True)
    repeated_lines = np.bincount(line_text, minlength=texts) - np.bincount(line_text[new], minlength=texts)

    found, at = windows(hashes, words.first, REPEAT_WORDS)
    found = mix(found ^ (text[at].astype(np.uint64) * STEP))
    ordered = np.sort(found)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(hashes) + 1, np.int64)
    if len(again):
        begins = at[again[np.minimum(np.searchsorted(again, found), len(again) - 1)] == found]
        np.add.at(change, begins, 1)
        np.add.at(change, begins + REPEAT_WORDS, -1)
    covered = np.bincount(text[np.cumsum(change[:-1]) > 0], minlength=texts)
    counts = [np.diff(words.first), within(NOT_SPACE[part.data] & CHARACTER[part.data]), within(SYMBOLS[part.data]), repeated_lines, covered]
    return np.stack(counts, axis=1)


def count_grams(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """How often every bucket occurs in trusted documents (row 0) and in all (row 1); only sums per bucket leave Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            marks = batch.column("trusted").to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column("text")):
                words = runs(part, NOT_SPACE)
                bucket, text = grams(span_hashes(part.data, words.starts, words.ends), words.first)
                total[1] += np.bincount(bucket, minlength=BUCKETS)
                total[0] += np.bincount(bucket[marks[part.lo + text]], minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total[0]), pa.array(total[1])], ["bucket", "trusted", "everything"])

    ids = trusted.select(F.col("doc_id").alias("_trusted")).where("_trusted is not null").distinct()
    rows = join_small(docs.select("doc_id", "text"), ids, F.col("doc_id") == F.col("_trusted"), "left")
    rows = rows.select("text", F.col("_trusted").isNotNull().alias("trusted"))
    sums = map_batches(rows, count, "bucket long, trusted long, everything long").groupBy("bucket").agg(F.sum("trusted"), F.sum("everything"))
    counts = np.zeros((2, BUCKETS), np.int64)
    for bucket, own, everything in sums.collect():  # at most BUCKETS rows
        counts[:, bucket] = own, everything
    return counts


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """The log-ratio of the two multinomials for every bucket; buckets seen seldom stay near 0."""
    share = (counts[1] + 1) / (counts[1].sum() + BUCKETS)
    weight = 10 * BUCKETS * share.clip(max=1 / BUCKETS)
    return np.log((counts[0] + weight) / (counts[0].sum() + weight.sum())) - np.log((counts[1] + weight) / (counts[1].sum() + weight.sum()))


def score_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.2) -> DataFrame:
    """One row per document with its counts, score and verdict.

    `trusted` holds the doc_id of documents known to be good. Returns doc_id,
    n_words (separated by white space), word_chars, n_symbols, n_dup_lines,
    n_repeat_words (words in eight-word windows that occur again in the text),
    score, base_failed (under 20 words, or over 30 % repeated words) and kept.
    A null text counts as empty and fails; repeated rows each get their row.
    Without trusted documents all scores are 0. Other columns are ignored.
    """
    counts = count_grams(docs, trusted)
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(counts) if counts[0].any() else np.zeros(BUCKETS))
    schema = StructType([docs.schema["doc_id"], *(StructField(c, LongType()) for c in COUNTS), StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = runs(part, NOT_SPACE)
                hashes = span_hashes(part.data, words.starts, words.ends)
                bucket, text = grams(hashes, words.first)
                texts = part.hi - part.lo
                mean = np.bincount(text, ratios.value[bucket], texts) / np.maximum(np.bincount(text, minlength=texts), 1)
                columns = [pa.array(column.astype(np.int64)) for column in text_counts(part, words, hashes).T]
                yield pa.record_batch([batch.column("doc_id").slice(part.lo, texts), *columns, pa.array(mean)], schema.names)

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    scored = map_batches(docs.select("doc_id", "text"), score, schema).withColumn("base_failed", failed)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
