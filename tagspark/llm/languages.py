"""The language of web pages, from all the evidence at hand.

Four kinds of evidence are combined by Bayes' rule. The text speaks through
word likelihoods, counted over documents of known language. The language that
the markup declares and the suffix of the address weigh as much as they have
proven to: grouped counts say how often each goes with each language. The host
gives the prior: what its other pages are written in, smoothed towards its
suffix and that towards all pages, so a host with few pages says little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.llm.arrays import ALNUM, FOLDED_VALUES, owners, runs, span_hashes, text_slices
from tagspark.llm.tables import map_batches, stage
from tagspark.operators.joins import join_small

BUCKETS = 1 << 16
TEXT_WORDS = 20


def word_likelihoods(docs: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """The log-likelihood of every word bucket in each language, from all documents that state their language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            known = np.array([languages.index(x) if x in languages else -1 for x in batch.column("lang").to_pylist()])
            for part in text_slices(batch.column("text")):
                words = runs(part, ALNUM)
                bucket = (span_hashes(part.data, words.starts, words.ends, FOLDED_VALUES) >> np.uint64(48)).astype(np.int64)
                language = known[part.lo + owners(words.first)]
                total += np.bincount((language * BUCKETS + bucket)[language >= 0], minlength=total.size).reshape(total.shape)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(list(total.T))], ["bucket", "counts"])

    rows = map_batches(docs.select("text", "lang"), count, "bucket long, counts array<long>")
    sums = rows.groupBy("bucket").agg(*(F.sum(F.col("counts")[k]) for k in range(len(languages)))).collect()  # at most BUCKETS rows
    counts = np.full((len(languages), BUCKETS), 0.5)
    for bucket, *own in sums:
        counts[:, bucket] += own
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def visible_text(html: Column) -> Column:
    """The text of a page without markup, scripts and styles."""
    return F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>|&\w+;", " ")


def smoothed(own: Column, wider: Column, weight: float) -> Column:
    """Counts as shares, with `weight` pages' worth of the wider group's shares added."""
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(own, wider, lambda a, b: (a + b * weight) / (total + weight))


def sums_of(column: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(column)[k]) for k in range(size)))


def identify_languages(pages: DataFrame, docs: DataFrame, languages: tuple[str, ...] | None = None, weight: float = 5.0) -> DataFrame:
    """One row per page with its language.

    Returns page_id, host, suffix, declared (the two-letter language that the
    markup names, or null), text_language (by the text alone, null without
    words), language and probability. `docs` (text, lang) teaches the words of
    the languages, by default of all that it names ("und" if it names none). Null addresses share one empty host, a page without text is
    judged by the other evidence, ties go to the first language by name, and
    repeated rows each get their row. Other columns are ignored.
    """
    if languages is None:
        named = docs.where("trim(lang) <> '' and trim(text) <> ''").select("lang").distinct()
        languages = tuple(sorted(row["lang"] for row in named.collect())) or ("und",)  # one row per language
    size = len(languages)
    likelihoods = pages.sparkSession.sparkContext.broadcast(word_likelihoods(docs, languages))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = runs(part, ALNUM)
                bucket = (span_hashes(part.data, words.starts, words.ends, FOLDED_VALUES) >> np.uint64(48)).astype(np.int64)
                counts = np.diff(words.first)
                total = np.stack([np.bincount(owners(words.first), own[bucket], len(counts)) for own in likelihoods.value], axis=1)
                total *= (np.minimum(counts, TEXT_WORDS) / np.maximum(counts, 1))[:, None]  # words of a text are not independent
                share = np.exp(total - total.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                columns = [batch.column(c).slice(part.lo, len(counts)) for c in ("page_id", "host", "declared")]
                yield pa.record_batch([*columns, pa.array(counts > 0), pa.array(list(share))], ["page_id", "host", "declared", "has_words", "text_share"])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2})", 1))
    rows = pages.select("page_id", host.alias("host"), F.nullif(declared, F.lit("")).alias("declared"), visible_text(F.col("html")).alias("text"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    seen = stage(map_batches(rows, read, f"page_id {id_type}, host string, declared string, has_words boolean, text_share array<double>"), "page-texts")
    seen = seen.withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))

    hosts = seen.groupBy("host", "suffix").agg(sums_of("text_share", size).alias("host_counts"))
    suffixes = hosts.groupBy("suffix").agg(sums_of("host_counts", size).alias("suffix_counts"))
    marks = seen.groupBy("declared").agg(sums_of("text_share", size).alias("declared_counts"))
    overall = suffixes.agg(sums_of("suffix_counts", size)).first()[0]
    total = sum(x or 0 for x in overall)
    shares = F.array(*(F.lit((x or 0) / total if total else 1 / size) for x in overall))

    even = F.array(*(F.lit(1 / size) for _ in languages))
    prior = hosts.join(suffixes, "suffix").select("host", "host_counts", smoothed(F.col("suffix_counts"), shares, weight).alias("suffix_share"))
    # What a declared language says beyond the overall shares.
    ratio = F.zip_with(smoothed(F.col("declared_counts"), shares, weight), smoothed(shares, even, 0.01), lambda a, b: a / b)
    marks = marks.select(F.col("declared").alias("mark"), ratio.alias("declared_ratio"))
    joined = join_small(join_small(seen, prior, "host"), marks, F.col("declared").eqNullSafe(F.col("mark")))
    others = F.zip_with("host_counts", "text_share", lambda a, b: F.greatest(a - b, F.lit(0.0)))
    evidence = F.zip_with(F.zip_with(smoothed(others, F.col("suffix_share"), weight), "declared_ratio", lambda a, b: a * b), "text_share", lambda a, b: a * b + 1e-12)
    judged = joined.withColumn("evidence", evidence)
    best = lambda column: F.element_at(F.array(*map(F.lit, languages)), F.array_position(column, F.array_max(column)).cast("int"))
    return judged.select(
        "page_id",
        "host",
        "suffix",
        "declared",
        F.when(F.col("has_words"), best(F.col("text_share"))).alias("text_language"),
        best(F.col("evidence")).alias("language"),
        (F.array_max("evidence") / F.aggregate("evidence", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
    )
