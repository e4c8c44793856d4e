"""Array helpers for whole columns of text.

Tasks receive texts as Arrow batches. These helpers find words in the UTF-8
bytes of many texts at once and hash them, so no Python code runs per word.
A batch is worked through in slices of a few megabytes, whatever the number
or the length of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
BLOCK = 1 << 18
STEP = np.uint64(0x9E3779B97F4A7C15)
PRIME = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def value_table(size: int) -> np.ndarray:
    """One pseudo-random value for each character code."""
    return mix(np.arange(1, size + 1, dtype=np.uint64) * STEP)


POWERS = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(BLOCK, PRIME, np.uint64))])
BYTE_VALUES = value_table(256)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Hash values that treat A-Z as a-z.
FOLDED_VALUES = BYTE_VALUES[LOWER]
#: Bytes of words split at white space, and of words of letters and digits (any non-ASCII byte counts as a letter).
NOT_SPACE = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ALNUM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


class Slice(NamedTuple):
    """Consecutive texts: rows `lo` to `hi` of the batch, their bytes, and where each text begins and the last ends."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Byte spans in text order; text i has the spans from `first[i]` to `first[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of an Arrow column (null: empty) as slices of about `most` bytes, at least one text each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        yield Slice(lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def runs(part: Slice, member: np.ndarray) -> Spans:
    """The longest runs of bytes that `member` marks; none reaches across two texts."""
    inside = member[part.data]
    size = len(inside)
    edges = part.offsets[(part.offsets > 0) & (part.offsets < size)]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Spans(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, part.offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each span's content, the same wherever it stands. Starts and ends ascend."""
    out = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        base = int(starts[lo])
        hi = int(np.searchsorted(ends, base + BLOCK, "right"))
        if hi <= lo:  # one span longer than a block: its blocks' sums, each shifted to its place
            total = 0
            for k, at in enumerate(range(base, int(ends[lo]), BLOCK)):
                block = values[data[at : min(at + BLOCK, int(ends[lo]))]]
                total += int((block * POWERS[: len(block)]).sum(dtype=np.uint64)) * pow(PRIME, k * BLOCK + BLOCK, 1 << 64)
            out[lo] = total % (1 << 64)
            lo += 1
            continue
        sums = np.zeros(int(ends[hi - 1]) - base + 1, np.uint64)
        block = values[data[base : int(ends[hi - 1])]]
        block *= POWERS[: len(block)]
        np.cumsum(block, out=sums[1:])
        at = starts[lo:hi] - base
        out[lo:hi] = (sums[ends[lo:hi] - base] - sums[at]) * POWERS[BLOCK - at]
        lo = hi
    return mix(out)


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `width` consecutive spans of one text, and the index of each window's first span."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total += hashes[k : k + count] * POWERS[k + 1]
    whole = np.ones(count, bool)
    for k in range(1, width):
        cut = first[1:-1] - k
        whole[cut[(cut >= 0) & (cut < count)]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each span belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every run, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(int(ends[-1]) if len(ends) else 0)
