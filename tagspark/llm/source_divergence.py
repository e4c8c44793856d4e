"""How the sources of a language differ in their words, priced exactly.

A term's probability within a source depends only on how often it occurs there,
its count level. So the divergence of two sources follows from their joint
table: how many terms have level i in one and level j in the other. Joint
tables come from indicator matrices with a row per term and a column per
(source, level): their transpose times themselves holds the tables of all
pairs of sources at once. Terms are dealt into blocks of similar frequency,
which have few levels, so the matrices stay small; every block is multiplied
and priced by itself, and the prices add up.

Everything is integer arithmetic: probabilities are scaled to a billion, and
the products count at most a block's terms, which floating point holds exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagspark.llm.arrays import FOLDED_VALUES, LOWER, STEP, mix, owners, ragged, runs, span_hashes, text_slices
from tagspark.llm.tables import map_batches, stage

#: Letters A-Z and a-z, and every byte of a non-ASCII character.
TERM_BYTES = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
SCALE = 1_000_000_000
BLOCK_TERMS = 512
#: Indicator columns multiplied at once; one source's levels are never split.
BLOCK_COLUMNS = 2048
#: Bytes of text whose terms are counted together before they leave the task.
GATHERED_BYTES = 8 << 20


def _count_slice(texts: pa.Array, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Distinct (group, term) of some texts: the group, occurrences, texts with the term, and the term."""
    (part,) = text_slices(texts, most=1 << 62)
    words = runs(part, TERM_BYTES)
    text = owners(words.first)
    hashes = span_hashes(part.data, words.starts, words.ends, FOLDED_VALUES)
    _, once, times = np.unique(mix(hashes + text.astype(np.uint64) * STEP), return_index=True, return_counts=True)
    keys = mix(hashes[once] ^ mix(group[text[once]].astype(np.uint64) + STEP))
    _, first, same, documents = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    total = np.zeros(len(first), np.int64)
    np.add.at(total, same, times)
    at = once[first]
    sizes = words.ends[at] - words.starts[at]
    letters = LOWER[part.data[ragged(words.starts[at], sizes)]]
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(letters))
    return group[text[at]], total, documents, terms


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        pairs = list(zip(table["lang"].to_pylist(), table["source"].to_pylist()))
        numbers = {pair: i for i, pair in enumerate(dict.fromkeys(pairs))}
        group, n, documents, terms = _count_slice(table["text"], np.array([numbers[pair] for pair in pairs], np.int64))
        langs, sources = (pa.array([pair[k] for pair in numbers], pa.string()).take(pa.array(group)) for k in (0, 1))
        return pa.record_batch([langs, sources, terms, pa.array(n), pa.array(documents)], ["lang", "source", "term", "n", "documents"])

    held, size = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            size += batch.nbytes
        if size > GATHERED_BYTES:
            yield counted(held)
            held, size = [], 0
    if held:
        yield counted(held)


def count_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """Terms that at least `least_documents` documents of their language have: lang, term, total, and counts by source."""
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    parts = map_batches(rows, _count_terms, "lang string, source string, term string, n long, documents long")
    # dealt by language and term alone, so that both aggregates below need no further shuffle
    by_source = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    return by_term.where(F.col("documents") >= least_documents).drop("documents")


def levels_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indicator columns of a terms x sources table of counts: the matrix, and each column's source and level."""
    columns, sources, levels = [], [], []
    for source in range(counts.shape[1]):
        found, place = np.unique(counts[:, source], return_inverse=True)
        matrix = np.zeros((len(counts), len(found)), np.float32)
        matrix[np.arange(len(counts)), place] = 1
        columns.append(matrix)
        sources.append(np.full(len(found), source))
        levels.append(found)
    return np.concatenate(columns, axis=1), np.concatenate(sources), np.concatenate(levels)


def block_divergences(counts: np.ndarray, totals: list[int], terms: int) -> np.ndarray:
    """Divergence of every pair of sources over the terms of one block.

    `counts` has a row per term and a column per source; `totals` are the
    sources' counts over all kept terms, of which the language has `terms`.
    """
    matrix, source, level = levels_of(counts)
    price = np.array([1 + SCALE * (n + 2) // (totals[s] + 2 * terms) for s, n in zip(source.tolist(), level.tolist())], np.int64)
    firsts = np.flatnonzero(np.diff(source, prepend=-1))
    edges, out = [0], np.zeros((len(totals), len(totals)), np.int64)
    for at, after in zip(firsts, np.append(firsts[1:], len(source))):
        if after - edges[-1] > BLOCK_COLUMNS and at > edges[-1]:
            edges.append(int(at))
    spans = list(zip(edges, [*edges[1:], len(source)]))
    for lo, hi in spans:
        for low, high in spans:
            joint = (matrix[:, lo:hi].T @ matrix[:, low:high]).astype(np.int64)
            p, q = price[lo:hi, None], price[None, low:high]
            value = joint * ((p - q) ** 2 // (p + q))
            rows, columns = (np.flatnonzero(np.diff(source[a:b], prepend=-1)) for a, b in ((lo, hi), (low, high)))
            out[np.ix_(source[lo:hi][rows], source[low:high][columns])] = np.add.reduceat(np.add.reduceat(value, rows, axis=0), columns, axis=1)
    return out


def _price_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            lang, sources, totals, terms, block = (batch.column(c)[row].as_py() for c in ("lang", "sources", "totals", "terms", "block"))
            number = {source: i for i, source in enumerate(sources)}
            counts = np.zeros((len(block or ()), len(sources)), np.int64)
            for i, term in enumerate(block or ()):
                for held in term:
                    counts[i, number[held["source"]]] = held["n"]
            values = block_divergences(counts, totals, terms) if block else np.zeros((len(sources), len(sources)), np.int64)
            left, right = np.nonzero(~np.eye(len(sources), dtype=bool))
            names = pa.array(sources, pa.string())
            yield pa.record_batch(
                [pa.array([lang] * len(left), pa.string()), names.take(pa.array(left)), names.take(pa.array(right)), pa.array(values[left, right])],
                ["lang", "source", "item", "value"],
            )


def audit_sources(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """How far the sources of each language diverge, and by which terms.

    Returns lang, source, part, item, value and rank. Part `pair` has a row for
    every other source of the language, ranked by the divergence over all terms
    that at least `least_documents` documents of the language have. Part `term`
    has the `top_terms` terms that the source uses more than its language does.
    Ranks begin at 1; equal values are ranked by item.

    Null languages, sources and texts count as empty text. A source without
    terms still has its pairs; in a language without kept terms all values are
    0. Repeated rows count as documents of their own, other columns are
    ignored, and an empty table gives no rows.
    """
    kept = stage(count_terms(docs, least_documents), "kept-terms")
    group = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    sources = group.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    sources = stage(sources.na.fill(0, ["n", "terms", "lang_total"]), "sources")

    banded = kept.withColumn("band", F.floor(F.log2("total")))
    bands = banded.groupBy("lang", "band").agg(F.ceil(F.count("*") / BLOCK_TERMS).alias("blocks"))
    blocks = banded.join(bands, ["lang", "band"]).withColumn("number", F.pmod(F.xxhash64("term"), "blocks"))
    blocks = blocks.groupBy("lang", "band", "number").agg(F.collect_list("counts").alias("block"))
    langs = sources.groupBy("lang", "terms").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("groups"))
    langs = langs.select("lang", "terms", F.col("groups.source").alias("sources"), F.col("groups.n").alias("totals"))
    priced = map_batches(langs.join(blocks.drop("band", "number"), "lang", "left"), _price_blocks, "lang string, source string, item string, value long")
    pairs = priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    price = "1 + (cast({n} + 2 as decimal(28, 0)) * 1000000000) div ({total} + 2 * terms)"
    terms = kept.select("lang", "term", "total", F.inline("counts")).join(sources.withColumnRenamed("n", "source_total"), ["lang", "source"])
    terms = terms.withColumn("p", F.expr(price.format(n="n", total="source_total"))).withColumn("q", F.expr(price.format(n="total", total="lang_total")))
    terms = terms.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part)) for part, rows in (("pair", pairs), ("term", terms))]
    result = ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
    return result.select("lang", "source", "part", "item", "value", "rank")
