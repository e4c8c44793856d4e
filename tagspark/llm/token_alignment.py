"""Alignment of two tokenizers' ids on the same text, and how firmly ids are linked.

Both tokenizers cut a text at byte offsets. Offsets at which tokens of both end
are found by intersecting two dictionaries from end to index; between two such
offsets lies a group: the fewest tokens of either side that cover the same
bytes. The two tokens that close a group end together and are linked.

Of two tokens that end together, one is a suffix of the other. So the pairs of
ids that can ever be linked follow from the vocabularies alone: about half a
million, however large the corpus is. Their counts fit every task.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagspark.llm.arrays import ragged
from tagspark.llm.tables import map_batches, stage
from tagspark.llm.tokens import read_tokenizer
from tagspark.llm.vocabularies import ByteLevelEncoder, PieceEncoder, worker_encoder

NO_IDS = np.empty(0, np.int32)


def common_cuts(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[list[int], list[int]]:
    """How many tokens of either side lie before each offset at which tokens of both end."""
    a_at = dict(zip(np.cumsum(a_sizes).tolist(), range(1, len(a_sizes) + 1)))
    b_at = dict(zip(np.cumsum(b_sizes).tolist(), range(1, len(b_sizes) + 1)))
    ends = sorted(a_at.keys() & b_at.keys())
    return list(map(a_at.__getitem__, ends)), list(map(b_at.__getitem__, ends))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """One row per document with both tokenisations and their groups: doc_id, a_ids, b_ids, a_cuts and b_cuts.

    Group i has the ids from `a_cuts[i - 1]` to `a_cuts[i]` of `a_ids`, and
    likewise of `b_ids`. Side a is a byte-level vocabulary and reads the text
    with a space before it, side b a sentencepiece model, which adds that space
    itself. All lists are empty for a null or empty text, and for one whose
    bytes either tokenizer does not keep. Repeated rows and null ids each keep
    their row; other columns of `docs` are ignored.
    """
    context = docs.sparkSession.sparkContext
    with open(piece_file, "rb") as file:
        pieces = context.broadcast(file.read())
    vocabulary = context.broadcast(read_tokenizer(byte_level_file))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = worker_encoder(ByteLevelEncoder, vocabulary.value), worker_encoder(PieceEncoder, pieces.value)
        for batch in batches:
            columns = [], [], [], []
            for text in batch.column("text").to_pylist():
                row = [NO_IDS] * 4
                if text:
                    spaced = " " + text
                    a_ids, b_ids = a.encode(spaced), b.encode(text)
                    if all(b"".join(map(side.tokens.__getitem__, ids)) == spaced.encode() for side, ids in ((a, a_ids), (b, b_ids))):
                        a_ids, b_ids = np.array(a_ids, np.int32), np.array(b_ids, np.int32)
                        row = [a_ids, b_ids, *(np.array(cuts, np.int32) for cuts in common_cuts(a.sizes[a_ids], b.sizes[b_ids]))]
                for column, values in zip(columns, row):
                    column.append(values)
            lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, column)], dtype=np.int32)), pa.array(np.concatenate([NO_IDS, *column]))) for column in columns]
            yield pa.record_batch([batch.column("doc_id"), *lists], ["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])

    return map_batches(docs.select("doc_id", "text"), align, f"doc_id {id_type}, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>")


def linkable_pairs(a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
    """All pairs of ids (a, b), as a * len(b_tokens) + b, of which one token is a suffix of the other; ascending."""
    ids = [defaultdict(list), defaultdict(list)]
    for known, tokens in zip(ids, (a_tokens, b_tokens)):
        for number, token in enumerate(tokens):
            known[token].append(number)
    pairs = [a * len(b_tokens) + b for a, token in enumerate(a_tokens) for k in range(len(token)) for b in ids[1].get(token[k:], ())]
    pairs += [a * len(b_tokens) + b for b, token in enumerate(b_tokens) for k in range(1, len(token)) for a in ids[0].get(token[k:], ())]
    return np.unique(np.array(pairs, np.int64))


def groups_text(a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, names: np.ndarray) -> str:
    """The groups as `a1,a2|b1;a3|b2,b3`. `names` has every id followed by a comma, a bar and a semicolon in turn."""
    third = len(names) // 3
    out = np.empty(len(a_ids) + len(b_ids), np.int64)
    a_ends, b_ends = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_ends[a_cuts - 1], b_ends[b_cuts - 1] = third, 2 * third
    a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    starts = a_cuts - a_sizes + b_cuts - b_sizes
    out[ragged(starts, a_sizes)] = a_ids + a_ends
    out[ragged(starts + a_sizes, b_sizes)] = b_ids + b_ends
    return "".join(names[out].tolist())[:-1]


def link_strengths(aligned: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """One row per document of `align_tokens` with its counts of tokens, groups and links.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and
    groups_sha256. The count of a pair of ids is how often it is linked in all
    documents. `n_best` are the links whose count is the highest that their b
    id has with any a id, ties included; `count_sum` adds up the counts of the
    document's links. `groups_sha256` digests the groups' ids. A document
    without tokens has zeros and an empty digest.
    """
    context = aligned.sparkSession.sparkContext
    with open(piece_file, "rb") as file:
        b_tokens = PieceEncoder(file.read()).tokens
    a_tokens = ByteLevelEncoder(read_tokenizer(byte_level_file)).tokens
    pairs, width = linkable_pairs(a_tokens, b_tokens), len(b_tokens)
    known = context.broadcast(pairs)
    highest = max(len(a_tokens), width)
    id_type = aligned.schema["doc_id"].dataType.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(highest)], object)
        for batch in batches:
            sizes, digests, links = [], [], []
            for row in range(len(batch)):
                a_ids, b_ids, a_cuts, b_cuts = (batch.column(c)[row].values.to_numpy() for c in ("a_ids", "b_ids", "a_cuts", "b_cuts"))
                sizes.append((len(a_ids), len(b_ids), len(a_cuts)))
                digests.append(hashlib.sha256(groups_text(a_ids, b_ids, a_cuts, b_cuts, names).encode()).hexdigest() if len(a_ids) else "")
                links.append(np.searchsorted(known.value, a_ids[a_cuts - 1].astype(np.int64) * width + b_ids[b_cuts - 1]).astype(np.int32))
            offsets = pa.array(np.cumsum([0, *map(len, links)], dtype=np.int32))
            counts = map(pa.array, np.array(sizes, np.int64).reshape(-1, 3).T)
            yield pa.record_batch([batch.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([NO_IDS, *links])))], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    linked = stage(map_batches(aligned, link, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"), "token-links")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value), np.int64)
        for batch in batches:
            total += np.bincount(batch.column("links").flatten().to_numpy(), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["pair", "n"])

    totals = map_batches(linked.select("links"), count, "pair long, n long").groupBy("pair").sum("n").toArrow()  # at most len(pairs) rows
    counts = np.zeros(len(pairs), np.int64)
    counts[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    highest_of_b = np.zeros(width, np.int64)
    np.maximum.at(highest_of_b, pairs % width, counts)
    strengths = context.broadcast((counts, counts == highest_of_b[pairs % width]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = strengths.value
        for batch in batches:
            links = batch.column("links")
            ends = np.cumsum(batch.column("n_groups").to_numpy())
            at = links.flatten().to_numpy()
            sums = [np.append(0, np.cumsum(values[at]))[np.append(0, ends)] for values in (best, counts)]
            columns = {c: batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")}
            columns |= {"n_links": batch.column("n_groups")} | {c: pa.array(np.diff(s)) for c, s in zip(("n_best", "count_sum"), sums)}
            yield pa.record_batch(columns | {"groups_sha256": batch.column("groups_sha256")})

    return map_batches(linked, weigh, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
