"""Documents that contain benchmark items, also with small edits.

By the q-gram lemma, a passage within e edits of an item of m bytes shares at
least m + 1 - q - q * e of the item's q-grams with it, all within e diagonals.
Shared q-grams are therefore counted in overlapping bands of diagonals; only
bands that reach the bound are aligned, by a dynamic program that never leaves
the band. The benchmark is taken in blocks of a bounded size, and every block
is held against all documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagspark.llm.arrays import NOT_SPACE, STEP, Slice, mix, ragged, text_slices
from tagspark.llm.tables import map_batches, stage
from tagspark.operators.joins import join_small

GRAM = 12
FILTER_BITS = 22
BLOCK_BYTES = 4 << 20
#: The kind of white space does not count.
SPACED = np.where(NOT_SPACE, np.arange(256), 32).astype(np.uint8)


def fold(text: bytes) -> bytes:
    """The text without letter case, by the rules of Unicode; its length may change."""
    return text.lower() if text.isascii() else text.decode(errors="surrogateescape").casefold().encode(errors="surrogateescape")


def unfolded_end(text: bytes, end: int) -> int:
    """The position in `text` that `end` in the folded text stands for."""
    if text.isascii():
        return end
    letters = text.decode(errors="surrogateescape")
    before = lambda count: letters[:count].encode(errors="surrogateescape")
    return len(before(bisect_left(range(len(letters)), end, key=lambda count: len(fold(before(count))))))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 12 bytes from each position on."""
    padded = np.concatenate([data, np.zeros(24, np.uint8)])
    eight = np.empty(len(data) + 8, np.uint64)
    for k in range(8):
        own = eight[k::8]
        own[:] = padded[k : k + 8 * len(own)].view("<u8")[: len(own)]
    hashes = eight[: len(data)] * STEP
    hashes ^= eight[4 : len(data) + 4] * np.uint64(0xD6E8FEB86659FD93)
    return hashes


class Items(NamedTuple):
    """A block of benchmark items and the index of their q-grams."""

    texts: list[bytes]
    edits: np.ndarray
    least: np.ndarray
    known: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray


def index_items(texts: list[str], edit_share: float, least_bytes: int = 0) -> Items:
    """Index items of at least `GRAM` bytes; those shorter than `least_bytes` allow no edits."""
    data = [SPACED[np.frombuffer(fold(text.encode()), np.uint8)] for text in texts]
    sizes = np.array([len(x) for x in data])
    edits = np.where(sizes < least_bytes, 0, (sizes * edit_share).astype(np.int64))
    hashes = np.concatenate([mix(gram_hashes(x)[: max(0, len(x) - GRAM + 1)]) for x in data])
    grams_held = np.maximum(sizes - GRAM + 1, 0)
    item = np.repeat(np.arange(len(data)), grams_held)
    place = ragged(np.zeros(len(data), np.int64), grams_held)
    order = np.argsort(hashes, kind="stable")
    grams, first = np.unique(hashes[order], return_index=True)
    known = np.zeros(1 << FILTER_BITS, bool)
    known[grams >> np.uint64(64 - FILTER_BITS)] = True
    return Items([x.tobytes() for x in data], edits, sizes + 1 - GRAM - GRAM * edits, known, grams, np.append(first, len(order)), item[order], place[order])


def banded_edits(item: bytes, text: bytes, shift: int, edits: int) -> tuple[int, int]:
    """The fewest edits between `item` and a passage of `text`, and where that passage ends.

    The passage begins within `shift` and `shift` + 2 * `edits` + 2; only
    alignments that stay on these diagonals count.
    """
    found = text.find(item, max(0, shift), max(0, shift) + len(item) + 2 * edits + 2)
    if found >= 0:
        return 0, found + len(item)
    width = 3 * edits + 4
    lanes = np.arange(width)
    pad = 300
    padded = np.concatenate([np.zeros(pad, np.uint8), np.frombuffer(text, np.uint8), np.zeros(len(item) + width + pad, np.uint8)])
    begin = max(shift - edits // 2, -pad) + pad
    costs = np.zeros(width, np.int64)
    for row, letter in enumerate(item):
        same = costs + (padded[begin + row : begin + row + width] != letter)
        same[:-1] = np.minimum(same[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(same - lanes) + lanes
    best = int(costs.argmin())
    return int(costs[best]), begin - pad + len(item) + best


def leaks(part: Slice, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, end of the passage, edits) of every benchmark item found in a slice of texts."""
    originals = [part.data[a:b].tobytes() for a, b in zip(part.offsets[:-1], part.offsets[1:])]
    folded = [fold(text) for text in originals]
    data = SPACED[np.frombuffer(b"".join(folded), np.uint8)]
    offsets = np.cumsum([0, *map(len, folded)])
    hashes = mix(gram_hashes(data))
    at = np.flatnonzero(items.known[hashes >> np.uint64(64 - FILTER_BITS)])
    gram = np.minimum(np.searchsorted(items.grams, hashes[at]), len(items.grams) - 1)
    text = np.searchsorted(offsets, at, "right") - 1
    true = (items.grams[gram] == hashes[at]) & (at + GRAM <= offsets[text + 1])
    at, gram, text = at[true], gram[true], text[true]
    many = items.first[gram + 1] - items.first[gram]
    entry = ragged(items.first[gram], many)
    item = items.item[entry]
    diagonal = np.repeat(at - offsets[text], many) - items.place[entry] + (1 << 24)
    band = diagonal // (items.edits[item] + 1)
    pairs, pair = np.unique(np.repeat(text, many) * len(items.texts) + item, return_inverse=True)
    keys = pair << 32  # above the band, as text and item themselves may not fit there
    keys, counts = np.unique(np.concatenate([keys + band, keys + band - 1]), return_counts=True)
    number, item = np.divmod(pairs[keys >> 32], len(items.texts))
    enough = np.flatnonzero(counts >= items.least[item])
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for k in enough.tolist():
        one, which = int(number[k]), int(item[k])
        edits = int(items.edits[which])
        shift = (int(keys[k]) & ((1 << 32) - 1)) * (edits + 1) - (1 << 24)
        if best.get((one, which), (1, 0))[0] == 0:
            continue
        own = data[offsets[one] : offsets[one + 1]]
        low = max(0, shift - edits - 1)
        high = max(0, shift) + len(items.texts[which]) + 4 * edits + 8
        cost, end = banded_edits(items.texts[which], own[low:high].tobytes(), shift - low, edits)
        if cost <= edits and cost < best.get((one, which), (edits + 1, 0))[0]:
            best[one, which] = cost, low + end
    for (one, which), (cost, end) in best.items():
        yield part.lo + one, which, unfolded_end(originals[one], end), cost


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.04, least_bytes: int = 40) -> DataFrame:
    """One row for every benchmark item that a document contains.

    Returns doc_id, text_key (a hash of id and text), item_id, edits (at most
    `edit_share` of the item's bytes) and passage_end (bytes of the UTF-8
    text). Letter case and the kind of white space do not count. Items
    shorter than `least_bytes` count only where they stand without any edit;
    null items and those under 12 bytes are passed over, as they occur by
    chance. An `edit_share` of up to 0.05 loses no passage; repeated items are reported under each of their ids. Documents
    without text or without a leak have no row. Other columns are ignored.
    """
    if edit_share > 0.05:
        raise ValueError("with more edits a passage need not share any 12 bytes with its item")
    items = benchmark.where(F.octet_length("text") >= GRAM).select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")
    schema = StructType([docs.schema["doc_id"], StructField("text_key", LongType()), benchmark.schema["item_id"], StructField("edits", LongType()), StructField("passage_end", LongType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()  # about BLOCK_BYTES
        if len(own):
            found = found.union(_scan(rows, own, edit_share, least_bytes, schema))
    return found


def _scan(rows: DataFrame, own: pa.Table, edit_share: float, least_bytes: int, schema: StructType) -> DataFrame:
    context = rows.sparkSession.sparkContext
    ids = context.broadcast(own["item_id"].combine_chunks())
    texts = context.broadcast(own["text"].to_pylist())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index_items(texts.value, edit_share, least_bytes)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                if len(part.data) < GRAM:
                    continue
                row, item, end, edits = np.array([*leaks(part, items)], np.int64).reshape(-1, 4).T
                columns = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "text_key")]
                yield pa.record_batch([*columns, ids.value.take(pa.array(item)), pa.array(edits), pa.array(end)], schema.names)

    return map_batches(rows, scan, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Documents with a null or empty text stay. Of rows that repeat a doc_id only
    those whose own text has an item go. An empty benchmark drops nothing.
    """
    found = stage(find_benchmark_leaks(docs, benchmark).select(F.col("text_key").alias("_leak")).distinct(), "benchmark-leaks")
    return join_small(docs, found, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_leak"), "left_anti")
