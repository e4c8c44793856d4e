"""Removal of passages that repeat across documents, found by content-defined chunks of lines.

Texts are cut into lines at their line ends and, as a line can be longer than a
passage, at every word whose hash says so, on average every other one. A hash
rolls over the hashes of the lines, taking in as many as hold ten words. Of all
such chunks within a passage of the least length, the one with the smallest
rolling hash is taken.
The choice depends on the passage alone, so every copy of it holds the same
chunk, whatever stands around it or was inserted before. A chunk found in
several documents is first compared at its first place: the texts are compared
byte by byte, in both directions as far as they agree. Later documents can share
more with each other than with that place. So runs of the least length around
repeated chunks, as far as they are not explained yet, are looked up as a whole
and compared too. The first document (smallest doc_id) keeps the passage, the
others lose it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from tagspark.llm.arrays import NOT_SPACE, Slice, Spans, mix, owners, runs, span_hashes, text_slices
from tagspark.llm.near_duplicates import verified
from tagspark.llm.tables import map_batches, stage
from tagspark.operators.joins import join_small

#: The fewest words in a chunk, and one in how many words breaks a line.
CHUNK_WORDS = 10
BREAK_WORDS = 2
#: Documents that one task compares with the same first document, about.
PARTNERS = 200
WORD = re.compile(rb"\S+")
SPACES = (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")


class Chunks(NamedTuple):
    """Chunks in text order: rolling hash, first word, and the word after the last."""

    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def line_starts(part: Slice, words: Spans, hashes: np.ndarray) -> np.ndarray:
    """The words that begin a line: those after a line end, a text's first, and those whose hash breaks a line."""
    begins = hashes % np.uint64(BREAK_WORDS) == 0
    line = np.searchsorted(np.flatnonzero(part.data == ord("\n")), words.starts)
    begins[1:] |= line[1:] != line[:-1]
    begins[words.first[words.first < len(begins)]] = True
    return np.flatnonzero(begins)


def roll(sums: np.ndarray, lines: np.ndarray, least_words: int) -> Chunks:
    """From each line on, the fewest whole lines with at least `least_words` words.

    `sums` adds up the words' hashes. The hash of a line mixes the sum of its
    words' hashes, that of a chunk the sum of its lines' hashes, so both roll
    on at the cost of one subtraction.
    """
    edges = np.append(lines, len(sums) - 1)
    line_sums = np.append(np.uint64(0), np.cumsum(mix(np.diff(sums[edges]))))
    last = np.minimum(np.searchsorted(edges, lines + least_words), len(lines))
    keys, ends = mix(line_sums[last] - line_sums[:-1]), edges[last]
    enough = ends - lines >= least_words
    return Chunks(keys[enough], lines[enough], ends[enough])


def least_in(keys: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """The place of the smallest key (the first of equal ones) in each range from `lo` to before `hi`; no range is empty."""
    out, best, width = np.empty(len(lo), np.int64), np.arange(len(keys)), 1
    while True:
        now = (hi - lo >= width) & (hi - lo < 2 * width)
        left, right = best[lo[now]], best[hi[now] - width]
        out[now] = np.where(keys[left] <= keys[right], left, right)
        if not (hi - lo >= 2 * width).any():
            return out
        left, right = best[:-width], best[width:]
        best, width = np.where(keys[left] <= keys[right], left, right), 2 * width


def chosen_chunks(sums: np.ndarray, lines: np.ndarray, passages: np.ndarray, least_words: int) -> Iterator[Chunks]:
    """For each passage, given by its first word, the chunk within it that has the smallest hash.

    What stands before a passage decides whether its first word begins a line,
    and what follows whether its last line ends, so chunks keep clear of both.
    In a passage with too few lines for a chunk, each word is taken as a line.
    """
    size = min(CHUNK_WORDS, least_words)
    for starts, margin in ((lines, 1), (np.arange(len(sums) - 1), 0)):
        chunks = roll(sums, starts, size)
        lo = np.searchsorted(chunks.starts, passages + margin)
        hi = np.searchsorted(chunks.ends, passages + least_words - margin, "right")
        some = hi > lo
        if some.any():
            at = np.unique(least_in(chunks.keys, lo[some], hi[some]))
            yield Chunks(*(values[at] for values in chunks))
        passages = passages[~some]
        if not len(passages):
            return


def chunk_keys(texts: pa.Array, least_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, byte position and hash of each text's chunks, and short hashes of the words beside them.

    A passage of `least_words` that holds a chunk reaches half of the missing
    words beyond it on one side at least; these words are hashed on either
    side (-1 where the text has too few).
    """
    for part in text_slices(texts):
        words = runs(part, NOT_SPACE)
        text = owners(words.first)
        passages = np.arange(len(text) - least_words + 1)
        passages = passages[text[passages] == text[passages + least_words - 1]]
        if not len(passages):
            continue
        hashes = span_hashes(part.data, words.starts, words.ends)
        sums = np.append(np.uint64(0), np.cumsum(hashes))
        for keys, at, ends in chosen_chunks(sums, line_starts(part, words, hashes), passages, least_words):
            reach = (least_words - (ends - at) + 1) // 2
            left, right, last = at - reach, ends - 1 + reach, len(text) - 1
            before = (sums[at] - sums[np.maximum(left, 0)]) >> np.uint64(49)
            after = (sums[np.minimum(right, last) + 1] - sums[ends]) >> np.uint64(49)
            before = np.where(left >= words.first[text[at]], before.astype(np.int16), -1)
            after = np.where(right < words.first[text[at] + 1], after.astype(np.int16), -1)
            yield part.lo + text[at], words.starts[at] - part.offsets[text[at]], keys, before, after


def open_passages(text: np.ndarray, chunks: np.ndarray, spans: list[tuple[int, int]], least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and hash of each run of `least_words` words that holds one of the chunks and lies in none of the spans."""
    (part,) = text_slices(pa.array([text.tobytes()], pa.binary()))
    words = runs(part, NOT_SPACE)
    count = len(words.starts) - least_words + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    first = np.searchsorted(words.starts, chunks)
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, np.maximum(first - least_words + min(CHUNK_WORDS, least_words), 0), 1)
    np.add.at(edges, first + 1, -1)
    wanted = np.cumsum(edges)[:count] > 0
    starts, ends = words.starts[:count], words.ends[least_words - 1 :]
    for start, end in spans:
        wanted[np.searchsorted(starts, start) : np.searchsorted(ends, end, "right")] = False
    return starts[wanted], span_hashes(part.data, starts[wanted], ends[wanted])


def agreement(a: bytes, b: bytes, at: int, there: int, step: int) -> int:
    """How many bytes of `a` from `at` on agree with those of `b` from `there` on (step 1), or the bytes before (step -1)."""
    most = min(len(a) - at, len(b) - there) if step > 0 else min(at, there)

    def agree(lo: int, hi: int) -> bool:
        if step > 0:
            return a[at + lo : at + hi] == b[there + lo : there + hi]
        return a[at - hi : at - lo] == b[there - hi : there - lo]

    same, size = 0, 64
    while same < most and agree(same, min(same + size, most)):
        same, size = min(same + size, most), 4 * size
    end = min(same + size, most)
    while end - same > 1:  # the first byte that differs lies from `same` to before `end`
        middle = (same + end) // 2
        same, end = (middle, end) if agree(same, middle) else (same, middle)
    return same


def inside_word(text: bytes, at: int) -> bool:
    return 0 < at < len(text) and not text[at - 1 : at].isspace() and not text[at : at + 1].isspace()


def shared_spans(text: bytes, other: bytes, places: Iterable[tuple[int, int]], least_words: int) -> list[tuple[int, int]]:
    """Byte spans of `text` that stand in `other` too, around the given places (in order), of whole words and at least `least_words` of them."""
    spans, reached = [], {}
    enough = re.compile(rb"\s*+(?:\S++\s++){%d}\S" % (least_words - 1))
    for at, there in places:
        if at < reached.get(at - there, 0):
            continue
        end = at + agreement(text, other, at, there, 1)
        start = at - agreement(text, other, at, there, -1)
        reached[at - there] = end
        if spans and spans[-1][0] <= start and end <= spans[-1][1]:
            continue
        if inside_word(text, start) or inside_word(other, there - at + start):
            start = WORD.match(text, start, end).end()
        start = end - len(text[start:end].lstrip())  # the space before the passage keeps its neighbours apart
        if inside_word(text, end) or inside_word(other, there - at + end):
            end = max(start, *(text.rfind(space, start, end) for space in SPACES))
        if enough.match(text, start, end):
            spans.append((start, end))
    return spans


def find_repeated_passages(docs: DataFrame, least_words: int = 30) -> DataFrame:
    """Passages of at least `least_words` words that an earlier document has too.

    Returns one row per passage: doc_id, text_key (a hash of id and text),
    first_doc_id and first_key (the document that keeps the passage), start and
    end (bytes of the UTF-8 text) and text_bytes. Passages shared with different documents
    may overlap. Null and empty texts have none; of rows equal in doc_id and
    text, all count as one document; a null doc_id comes before all others.
    Text that repeats only within its own document is left alone. Other columns
    of `docs` are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")
    id_kind = docs.schema["doc_id"].dataType
    id_type = id_kind.simpleString()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, at, key, before, after in chunk_keys(batch.column("text"), least_words):
                ids = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "text_key")]
                rest = [pa.array(at.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(before.astype(np.int16)), pa.array(after.astype(np.int16))]
                yield pa.record_batch([*ids, *rest], ["doc_id", "text_key", "at", "chunk", "before", "after"])

    def look_closer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text, chunks, spans = (batch.column(c)[row].as_py() for c in ("text", "chunks", "spans"))
                own = [(s["start"], s["end"]) for s in spans or []]
                at, key = open_passages(np.frombuffer(text, np.uint8), np.array(chunks), own, least_words)
                ids = [batch.column(c).take(pa.array(np.full(len(at), row))) for c in ("doc_id", "text_key")]
                yield pa.record_batch([*ids, pa.array(at.astype(np.int32)), pa.array(key.view(np.int64))], ["doc_id", "text_key", "at", "chunk"])

    chunks = stage(map_batches(texts, choose, f"doc_id {id_type}, text_key long, at int, chunk long, before short, after short"), "line-chunks")
    shared, firsts = _shared_chunks(chunks)
    places = join_small(shared, firsts, "chunk")
    reaches = "(before >= 0 and before = first.before) or (after >= 0 and after = first.after)"
    found = stage(_compare(places.where(reaches), texts, id_kind, least_words), "passages")

    others = places.where("text_key <> first.text_key or at <> first.at").groupBy("text_key").agg(F.collect_set("at").alias("chunks"))
    spans = found.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    open_texts = stage(others.join(spans, "text_key", "left"), "open-texts")
    rows = join_small(texts, open_texts, "text_key", limit=100_000).withColumn("text", F.col("text").cast("binary"))
    runs_left = stage(map_batches(rows, look_closer, f"doc_id {id_type}, text_key long, at int, chunk long"), "open-passages")
    shared, firsts = _shared_chunks(runs_left)
    return found.union(_compare(join_small(shared, firsts, "chunk"), texts, id_kind, least_words))


def _shared_chunks(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The chunks that several texts have, and the first place of each.

    The repeated chunks grow with the texts, so they are merged with all chunks
    at every size; adaptive execution splits a chunk that very many texts have.
    """
    repeated = chunks.groupBy("chunk").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a <> b").select("chunk")
    shared = stage(chunks.join(stage(repeated, "repeated-chunks").hint("merge"), "chunk"), "shared-chunks")
    place = F.struct("doc_id", "text_key", "at", *(c for c in chunks.columns if c in ("before", "after")))
    return shared, stage(shared.groupBy("chunk").agg(F.min(place).alias("first")), "first-chunks")


def _compare(places: DataFrame, texts: DataFrame, id_kind: DataType, least_words: int) -> DataFrame:
    """The passages around places that texts share with the first text there."""
    pairs = stage(
        places.where("text_key <> first.text_key").groupBy("text_key", F.col("first.text_key").alias("first_key")).agg(
            F.first("first.doc_id").alias("first_doc_id"), F.collect_set(F.struct("at", F.col("first.at").alias("there"))).alias("places")
        ),
        "chunk-pairs",
    )
    wanted = pairs.select("text_key").union(pairs.select("first_key")).distinct()
    involved = stage(join_small(texts, wanted, "text_key").dropDuplicates(["text_key"]), "chunk-texts")
    other = involved.select(F.col("text_key").alias("first_key"), F.col("text").alias("other"))

    numbers = [StructField(c, LongType()) for c in ("start", "end", "text_bytes")]
    schema = StructType([StructField("doc_id", id_kind), StructField("text_key", LongType()), StructField("first_doc_id", id_kind), StructField("first_key", LongType()), *numbers])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends, sizes = [], [], [], []
            first = batch.column("places").offsets.to_numpy()
            at, there = (batch.column("places").values.field(c).to_numpy() for c in ("at", "there"))
            for row in range(len(batch)):
                text, other = (batch.column(c)[row].as_py() for c in ("text", "other"))
                own = slice(first[row], first[row + 1])
                order = np.lexsort((there[own], at[own]))
                places = zip(at[own][order].tolist(), there[own][order].tolist())
                for start, end in shared_spans(text, other, places, least_words):
                    rows.append(row)
                    starts.append(start)
                    ends.append(end)
                    sizes.append(len(text))
            ids = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "text_key", "first_doc_id", "first_key")]
            yield pa.record_batch([*ids, *(pa.array(x, pa.int64()) for x in (starts, ends, sizes))], schema.names)

    # A first document that thousands of others share is copied, so that each task compares a part of them.
    parts = F.ceil(F.count(F.lit(1)) / PARTNERS).cast("long").alias("parts")
    crowded = stage(pairs.groupBy("first_key").agg(parts).where("parts > 1"), "crowded-firsts")
    pairs = join_small(pairs, crowded, "first_key", "left").withColumn("part", F.coalesce(F.expr("pmod(text_key, parts)"), F.lit(0)))
    other = join_small(other, crowded, "first_key", "left")
    other = other.select("first_key", "other", F.explode(F.expr("sequence(0L, coalesce(parts, 1L) - 1)")).alias("part"))
    both = pairs.join(involved, "text_key").join(other, ["first_key", "part"])
    both = both.select("doc_id", "text_key", "first_doc_id", "first_key", F.col("text").cast("binary").alias("text"), F.col("other").cast("binary").alias("other"), "places")
    return map_batches(both, compare, schema)


def near_copies(found: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The text_key of each document with at least the similarity `least` to one earlier document without repeated passages.

    `found` are the repeated passages of `docs`. An earlier document that loses
    passages itself doesn't count, as the two may be less similar afterwards.
    """
    # Edits that leave less than a quarter in long passages also leave too few word shingles for 0.8.
    shared = found.groupBy("text_key", "first_key").agg(F.sum(F.col("end") - F.col("start")).alias("shared"), F.max("text_bytes").alias("size"))
    cut = found.select(F.col("text_key").alias("first_key")).distinct()
    likely = shared.where("4 * shared > size").join(cut, "first_key", "left_anti")
    pairs = stage(likely.select(F.col("text_key").alias("a"), F.col("first_key").alias("b")), "likely-copies")
    keys = pairs.select(F.col("a").alias("words")).union(pairs.select("b")).distinct()
    texts = docs.select(F.xxhash64("doc_id", "text").alias("words"), "text")
    texts = stage(join_small(texts, keys, "words").dropDuplicates(["words"]), "likely-copy-texts")
    return verified(pairs, texts, least).select(F.col("a").alias("text_key")).distinct()


def remove_repeated_passages(docs: DataFrame, least_words: int = 30, copy_similarity: float = 0.8) -> DataFrame:
    """The documents, with their columns, without passages that an earlier document has.

    A document that as a whole is at least `copy_similarity` similar to a single
    earlier one, which keeps all of its text, stays whole, for the search for
    near-duplicates to drop. Documents without such passages stay as they
    are, and so do null and empty texts; a document of nothing but such passages
    becomes empty. If there is a column n_chars, it follows the text.
    """

    @F.pandas_udf("array<struct<start: int, length: int>>")
    def kept_parts(spans: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([parts_outside(own, total) for own, total in zip(spans, size)], dtype=object)

    found = stage(find_repeated_passages(docs, least_words), "repeated-passages")
    copies = stage(near_copies(found, docs, copy_similarity), "near-copies")
    spans = found.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.max("text_bytes").alias("size"))
    spans = spans.join(copies, "text_key", "left_anti")
    parts = stage(spans.select("text_key", kept_parts("spans", "size").alias("parts")), "kept-parts")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.xxhash64("doc_id", "text").alias("text_key"))
    marked = join_small(rows, parts, "text_key", "left", limit=100_000)
    data = F.col("doc.text").cast("binary")
    joined = F.aggregate("parts", F.lit("").cast("binary"), lambda text, part: F.concat(text, F.substring(data, part["start"] + 1, part["length"])))
    new = {"text": joined.cast("string")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(new["text"]).cast(docs.schema["n_chars"].dataType)
    whole = F.col("parts").isNull()
    return marked.select(*(F.when(whole, F.col("doc")[c]).otherwise(new[c]).alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns))


def parts_outside(spans: list, size: int) -> list:
    """The byte ranges of a text outside the given spans."""
    parts, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at:
            parts.append({"start": at, "length": start - at})
        at = max(at, end)
    if size > at:
        parts.append({"start": at, "length": size - at})
    return parts
