"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised, closed with an end token and, only where longer than
a sequence, cut. Sequences are then planned on the histogram of piece lengths,
which has at most one entry per length however large the corpus is: starting
from the longest pieces, the gap that a piece leaves is looked up among the
single lengths and the sums of two and three lengths still available, and the
exact fill is used as often as the counts allow. Gaps without an exact fill get
the longest piece that fits. Pieces find their places in the plan by number.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tagspark.llm.tables import map_batches, number_rows, stage
from tagspark.llm.tokens import encoder_for, read_tokenizer


class LengthSums:
    """Which available lengths, or sums of two or three of them, fill a gap exactly."""

    def __init__(self, available: np.ndarray) -> None:
        self.pair = np.zeros(len(available), np.int64)
        lengths = np.flatnonzero(available)
        for a in lengths:
            sums = a + lengths[lengths < len(available) - a]
            self.pair[sums] = a

    def _pair(self, total: int, left: np.ndarray, held: int = 0) -> list[int]:
        """Two lengths that add up to `total`; `held` is a length of which one more piece was there a moment ago."""
        a = int(self.pair[total])
        if not a:
            return []
        b = total - a
        if left[a] > (a == b) and left[b] > (a == b):
            return [a, b]
        both = (left[1:total] > 0) & (left[total - 1 : 0 : -1] > 0)
        if total % 2 == 0:
            both[total // 2 - 1] = left[total // 2] > 1
        found = np.flatnonzero(both)
        if len(found):
            self.pair[total] = found[-1] + 1
            return [int(found[-1]) + 1, total - int(found[-1]) - 1]
        if left[held] > 1 or not held:
            self.pair[total] = 0  # lengths only run out, so this sum will not come back
        return []

    def fill(self, gap: int, left: np.ndarray) -> list[int]:
        """Up to three lengths that add up to `gap`, given how many pieces of each are left."""
        if left[gap] > 0:
            return [gap]
        if found := self._pair(gap, left):
            return found
        firsts = np.flatnonzero(left[:gap] > 0)[::-1]
        for a in firsts[self.pair[gap - firsts] > 0].tolist():
            left[a] -= 1
            found = self._pair(gap - a, left, a)
            left[a] += 1
            if found:
                return [a, *found]
        return []


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for `counts[n]` pieces of each length n, in few sequences of `capacity`.

    Rows (length, first, repeat, sequence, offset), sorted: the pieces of a
    length numbered from `first` on go to `sequence` and the following ones,
    `repeat` pieces side by side in each, starting at `offset`.
    """
    left = counts.astype(np.int64).copy()
    taken = np.zeros_like(left)
    sums = LengthSums(left)
    places, sequence, longest = [], 0, capacity
    while longest:
        if not left[longest]:
            longest -= 1
            continue
        need, gap = Counter([longest]), capacity - longest
        left[longest] -= 1
        while gap:
            chosen = sums.fill(gap, left)
            if not chosen:
                fitting = np.flatnonzero(left[: gap + 1])
                if not len(fitting):
                    break
                chosen = [int(fitting[-1])]
            need.update(chosen)
            np.subtract.at(left, chosen, 1)
            gap -= sum(chosen)
        times = 1 + min(int(left[n]) // k for n, k in need.items())
        offset = 0
        for n, k in sorted(need.items(), reverse=True):
            places.append((n, int(taken[n]), k, sequence, offset))
            offset += n * k
            taken[n] += times * k
            left[n] -= (times - 1) * k
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_token: int) -> DataFrame:
    """The documents' pieces: doc_id, piece, start, length and the CRC-32 of the little-endian 32-bit ids."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()), *(StructField(c, LongType()) for c in ("start", "length", "ids_crc32"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(vocabulary.value), end_token.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for row, (count, ids) in enumerate(encoder.encode(batch.column("text").to_pylist(), with_ids=True)):
                data = ids.astype("<u4").tobytes() + end
                for piece, start in enumerate(range(0, count + 1, capacity)):
                    rows.append((row, piece, start, min(capacity, count + 1 - start), zlib.crc32(data[4 * start : 4 * (start + capacity)])))
            row, piece, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, rest)], schema.names)

    return map_batches(docs.select("doc_id", "text"), cut, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_token: int = 1) -> DataFrame:
    """Pack whole documents into few sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start (tokens of the document
    before it), length, ids_crc32, sequence_id and offset (place in the
    sequence; the pieces of a sequence leave no gap). A null or empty text is
    its end token alone. Repeated rows and null ids are packed like any other;
    other columns of `docs` are ignored. An empty table gives no rows.
    """
    pieces = stage(tokenize_pieces(docs, tokenizer_file, capacity, end_token), "token-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = count
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first, repeat, sequence, offset = plan.value.T
        keys = (lengths << 48) + first
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            at = np.searchsorted(keys, (length << 48) + number, "right") - 1
            steps, side = np.divmod(number - first[at], repeat[at])
            columns = [batch.column(c) for c in schema.names[:-2]]
            yield pa.record_batch([*columns, pa.array(sequence[at] + steps), pa.array(offset[at] + side * length)], schema.names)

    return map_batches(number_rows(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_number"), place, schema)
