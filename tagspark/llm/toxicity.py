"""Toxicity scores from a small convolutional text classifier.

Words enter by hashed embeddings: one for the word and one for each of two
prefixes, so that inflected and compound forms of a known word are recognised.
Filters over one, two and three neighbouring words are max-pooled over the
whole text and feed a logistic output. All labelled documents are dealt into
parts of bounded size. In every round, each part trains a copy of the network in
its own task, and the copies are averaged (iterative parameter mixing, McDonald
et al. 2010). Every fifth labelled document is kept for the decision threshold of
its language instead. Scores depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tagspark.llm.arrays import ALNUM, FOLDED_VALUES, Slice, runs, span_hashes, text_slices
from tagspark.llm.tables import map_batches, stage
from tagspark.operators.joins import join_small

BUCKETS = 1 << 16
SIZE = 8
FILTERS = 4
WIDTHS = (1, 2, 3)
PREFIX_BYTES = (4, 6)
#: Texts by which a word part counts as already seen, in both classes alike, so that rare parts tell little.
PRIOR_TEXTS = 5
PARTS = 1 + len(PREFIX_BYTES)
SHAPES = [(BUCKETS + 1, SIZE), *((width, SIZE, FILTERS) for width in WIDTHS), (FILTERS * len(WIDTHS),), (1,)]
#: Bytes of text, about, that one task trains on.
PART_BYTES = 8 << 20
#: Steps between the thresholds that are tried.
STEPS = 1000


def word_parts(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word, two padding words after each text, and where each text begins."""
    words = runs(part, ALNUM)
    texts = len(words.first) - 1
    first = words.first + 2 * np.arange(texts + 1)
    rows = np.full((int(first[-1]), PARTS), BUCKETS, np.int32)
    at = np.arange(len(words.starts)) + 2 * np.repeat(np.arange(texts), np.diff(words.first))
    for k, most in enumerate((None, *PREFIX_BYTES)):
        ends = words.ends if most is None else np.minimum(words.ends, words.starts + most)
        hashes = span_hashes(part.data, words.starts, ends, FOLDED_VALUES)
        rows[at, k] = (hashes + np.uint64(k)) % np.uint64(BUCKETS)
    return rows, first


class Network(NamedTuple):
    """Embeddings (the last row is the padding word's, all 0), filters for each width, and the output weights and bias."""

    words: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def taps(self) -> list[list[np.ndarray]]:
        """For each width and place in the window, what every embedding row adds to the filters."""
        return [[self.words @ place for place in kernel] for kernel in self.filters]

    def score(self, part: Slice, taps: list[list[np.ndarray]]) -> np.ndarray:
        """The probability that each text is toxic."""
        rows, first = word_parts(part)
        pooled = []
        for places in taps:
            total = np.zeros((len(rows), FILTERS), np.float32)
            for k, table in enumerate(places):
                for column in rows.T:
                    total[: len(rows) - k] += table[column[k:]]
            total[first[1:] - 1] = -np.inf  # windows begin at words, or at the first padding word
            pooled.append(np.maximum.reduceat(total, first[:-1], axis=0))
        return sigmoid(np.maximum(np.hstack(pooled), 0) @ self.output + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def packed(arrays: list[np.ndarray]) -> np.ndarray:
    """All values in rows of SIZE, those of the embeddings first."""
    flat = np.concatenate([x.ravel() for x in arrays]).astype(np.float32)
    return np.append(flat, np.zeros(-len(flat) % SIZE, np.float32)).reshape(-1, SIZE)


def unpacked(rows: np.ndarray) -> list[np.ndarray]:
    """The arrays that `packed` put into rows."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES])
    return [x.reshape(shape).copy() for x, shape in zip(np.split(rows.ravel(), ends), SHAPES)]


def initial_values(odds: np.ndarray, seed: int = 7) -> list[np.ndarray]:
    """Embeddings, filters, output weights and bias before training.

    The first embedding value starts as the log-odds of the word part in
    toxic against other texts, which points the filters at telling words from
    the first epoch on.
    """
    rng = np.random.default_rng(seed)
    words = rng.normal(0, 0.05, SHAPES[0])
    words[:, 0] = odds / PARTS
    words[BUCKETS] = 0
    filters = [rng.normal(0, 0.1, shape) for shape in SHAPES[1:-2]]
    for kernel in filters:
        kernel[0, 0, :] += 0.5
    return [words, *filters, np.full(SHAPES[-2], 0.3), np.array([-2.0])]


def train(texts: pa.Array, labels: np.ndarray, values: list[np.ndarray], squares: list[np.ndarray], epochs: int, rate: float = 0.05, seed: int = 7) -> None:
    """Move the values, and their sums of squared gradients, towards texts with labels 0 and 1."""
    rng = np.random.default_rng(seed)
    words, *filters, output, bias = values
    parts = [(rows[a:b]) for piece in text_slices(texts) for rows, first in [word_parts(piece)] for a, b in zip(first[:-1], first[1:])]

    def step(values: np.ndarray, square: np.ndarray, gradient: np.ndarray, at: object = slice(None)) -> None:
        square[at] += gradient**2
        values[at] -= rate * gradient / np.sqrt(square[at])

    for _ in range(epochs):
        order = rng.permutation(len(parts))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            rows = np.concatenate([parts[i] for i in batch])
            first = np.concatenate([[0], np.cumsum([len(parts[i]) for i in batch])])
            inputs = np.vstack([words[rows].sum(1), np.zeros((max(WIDTHS), SIZE), np.float32)])
            pooled, places = [], []
            for kernel in filters:
                total = sum(inputs[k : k + len(rows)] @ kernel[k] for k in range(len(kernel)))
                total[first[1:] - 1] = -np.inf
                top = np.maximum.reduceat(total, first[:-1], axis=0)
                hit, column = np.nonzero(total == np.repeat(top, np.diff(first), axis=0))
                text = np.searchsorted(first, hit, "right") - 1
                _, one = np.unique(text * FILTERS + column, return_index=True)
                places.append(hit[one].reshape(len(batch), FILTERS))
                pooled.append(top)
            features = np.hstack(pooled)
            active = np.maximum(features, 0)
            error = (sigmoid(active @ output + bias) - labels[batch]) / len(batch)
            back = np.outer(error, output) * (features > 0)
            step(output, squares[-2], active.T @ error)
            step(bias, squares[-1], np.array([error.sum()]))
            touched = np.zeros((len(inputs), SIZE))
            for n, (kernel, at) in enumerate(zip(filters, places)):
                own = back[:, n * FILTERS : (n + 1) * FILTERS]
                gradient = np.zeros(kernel.shape)
                for k in range(len(kernel)):
                    gradient[k] = np.einsum("tfs,tf->sf", inputs[at + k], own)
                    for column in range(FILTERS):
                        np.add.at(touched, at[:, column] + k, np.outer(own[:, column], kernel[k, :, column]))
                step(kernel, squares[1 + n], gradient)
            moved = np.flatnonzero(touched[: len(rows)].any(1))
            ids, same = np.unique(rows[moved], return_inverse=True)
            total = np.zeros((len(ids), SIZE))
            for column in same.reshape(-1, PARTS).T:
                np.add.at(total, column, touched[moved])
            total[ids == BUCKETS] = 0
            step(words, squares[0], total, ids)


def best_threshold(steps: np.ndarray, toxic: np.ndarray, texts: np.ndarray, usual: float) -> float:
    """The threshold of the best F1 score; the one nearest to the usual threshold among equals.

    `toxic` and `texts` count the toxic and all texts with a score of so many STEPS.
    """
    if not 0 < toxic.sum() < texts.sum():
        return usual
    hits, flags = (np.cumsum(np.bincount(steps, counts, STEPS + 1)[::-1])[::-1] for counts in (toxic, texts))
    quality = 2 * hits / (flags + toxic.sum())
    best = np.flatnonzero(quality >= quality.max() - 1e-9) / STEPS
    return float(best[np.abs(best - usual).argmin()])


class Classifier(NamedTuple):
    network: Network
    thresholds: dict[str, float]


def fit_classifier(docs: DataFrame, labels: DataFrame, rounds: int = 5, epochs: int = 3, usual: float = 0.3) -> Classifier:
    """Train on all labelled documents and calibrate a threshold for each language.

    A fifth of the documents, chosen by a hash of doc_id, serves the thresholds
    and the others the network. Parts and their order depend on the documents
    alone, so every run learns the same. Languages without both labels in that
    fifth keep the usual threshold.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = join_small(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("lang").cast("string")), known, "doc_id")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4
    network = fit_network(rows.where(~held), rounds, epochs)

    def steps(scores: np.ndarray) -> pa.Array:
        return pa.array(np.floor(scores * STEPS).astype(np.int32))

    scored = map_batches(rows.where(held), scorer(network, docs.sparkSession, ["lang", "toxic"], steps), "lang string, toxic int, steps int")
    counts = scored.where("lang is not null").groupBy("lang", "steps").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    by_language = counts.toPandas().groupby("lang")  # at most STEPS + 1 rows for each language
    return Classifier(network, {language: best_threshold(*(own[c].to_numpy() for c in ("steps", "toxic", "texts")), usual) for language, own in by_language})


def fit_network(rows: DataFrame, rounds: int, epochs: int) -> Network:
    """Train the network on all rows (doc_id, text, toxic): `epochs` passes over each part between the averages of `rounds`."""
    context = rows.sparkSession.sparkContext
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // PART_BYTES + 1
    dealt = rows.select(F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(count)).cast("int").alias("part"), F.struct(F.xxhash64("doc_id").alias("order"), "text", "toxic").alias("doc"))
    parts = stage(dealt.repartition(count, "part").groupBy("part").agg(F.sort_array(F.collect_list("doc")).alias("docs")), "labelled-parts")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, toxic in labelled(batches):
            seen = np.zeros((2, BUCKETS + 1), np.int64)
            for piece in text_slices(texts):
                found, first = word_parts(piece)
                for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    seen[toxic[piece.lo + k], np.unique(found[a:b])] += 1
            at = np.append(np.flatnonzero(seen.any(0)), -1)  # -1 counts the texts
            columns = [np.append(own[at[:-1]], (toxic == label).sum()) for label, own in enumerate(seen)]
            yield pa.record_batch([pa.array(at), *map(pa.array, columns)], ["at", "other", "toxic"])

    counts = map_batches(parts, count_words, "at long, other long, toxic long").groupBy("at").agg(F.sum("other"), F.sum("toxic")).toArrow()
    at, *columns = (column.to_numpy() for column in counts.columns)
    seen = np.zeros((2, BUCKETS + 2))
    seen[:, at] = columns
    totals = seen[:, -1:] + 1
    shares = (seen[:, :-1] + PRIOR_TEXTS * totals / totals.sum()) / totals
    values = packed(initial_values(np.log(shares[1]) - np.log(shares[0])))
    state = np.hstack([values, np.full(values.shape, 1e-4, np.float32)])

    names = [f"v{k}" for k in range(2 * SIZE)]
    for number in range(rounds):
        start = context.broadcast(state)

        def train_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts, toxic in labelled(batches):
                values, squares = (unpacked(half) for half in np.hsplit(start.value, 2))
                train(texts, toxic, values, squares, epochs, seed=number)
                own = np.hstack([packed(values), packed(squares)])
                moved = np.flatnonzero((own != start.value).any(1))
                yield pa.record_batch([pa.array(moved), *(pa.array(column) for column in own[moved].T.copy())], ["at", *names])

        trained = map_batches(parts, train_parts, ", ".join(["at long", *(f"{name} float" for name in names)]))
        # A word part that few parts of the documents have is averaged over these alone.
        mean = trained.groupBy("at").agg(*(F.avg(name) for name in names)).toArrow()
        at, *columns = (column.to_numpy() for column in mean.columns)
        state = state.copy()
        state[at] = np.column_stack(columns)
        start.unpersist()
    words, *filters, output, bias = unpacked(state[:, :SIZE])
    return Network(words, filters, output, bias)


def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The texts and labels of each part."""
    for batch in batches:
        for docs in batch.column("docs"):
            yield docs.values.field("text"), docs.values.field("toxic").to_numpy()


def scorer(network: Network, spark: SparkSession, kept: list[str], convert: Callable[[np.ndarray], pa.Array]) -> Callable:
    """A function for `map_batches` that returns the columns `kept` and the converted score of each text."""
    shared = spark.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taps = shared.value.taps()
        for batch in batches:
            for part in text_slices(batch.column("text")):
                columns = [batch.column(c).slice(part.lo, part.hi - part.lo) for c in kept]
                yield pa.record_batch([*columns, convert(shared.value.score(part, taps))], [*kept, convert.__name__])

    return score


def score_toxicity(docs: DataFrame, classifier: Classifier, usual: float = 0.3) -> DataFrame:
    """One row per document: doc_id, text_key (a hash of id and text), score and toxic.

    The score, from 0 to 1, depends on the text alone; a null text counts as
    empty and gets a score too. toxic holds where the score reaches the
    threshold of the document's language (`usual` if that is null or new).
    Repeated rows each get their row; other columns are ignored.
    """
    schema = StructType([docs.schema["doc_id"], StructField("text_key", LongType()), StructField("lang", StringType()), StructField("score", DoubleType())])

    def score(scores: np.ndarray) -> pa.Array:
        return pa.array(scores.astype(float))

    find = scorer(classifier.network, docs.sparkSession, ["doc_id", "text_key", "lang"], score)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), F.col("lang").cast("string"), "text")
    threshold = F.lit(usual)
    for language, own in classifier.thresholds.items():
        threshold = F.when(F.col("lang") == language, own).otherwise(threshold)
    return map_batches(rows, find, schema).select("doc_id", "text_key", "score", (F.col("score") >= threshold).alias("toxic"))


def drop_toxic(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The documents that are not toxic, with their columns."""
    found = stage(score_toxicity(docs, classifier).where("toxic").select(F.col("text_key").alias("_toxic")).distinct(), "toxic-documents")
    return join_small(docs, found, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_toxic"), "left_anti")
