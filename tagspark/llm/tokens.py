"""Token counts of whole texts under a byte-level BPE vocabulary with word ends.

Pre-tokens of many texts are held as one ragged array of symbols. In each round
every pre-token that can still merge applies its lowest-ranking pair, all
pre-tokens at once, until no pair is left; the surviving symbols are the tokens.
A bounded table remembers pre-tokens met before, so only new ones are merged.

Counts and ids equal those of the `tokenizers` library for the same file,
without added special tokens. A text in which a special token is spelled out,
or whose characters change length when lower-cased, goes to the library itself.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tagspark.llm.arrays import ragged, span_hashes, value_table
from tagspark.llm.tables import map_batches

CODE_POINTS = 0x110000
UNKNOWN, SPACE, LETTER, DIGIT, OTHER, ODD = range(6)
NO_RANK = np.int64(1 << 40)
SLICE_CHARS = 1 << 18
TABLE_BITS = 20
POOL_IDS = 6_000_000
#: Endings that are pre-tokens of their own after an apostrophe.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PairMerger:
    """Merges ragged symbol arrays by the ranks of a BPE vocabulary."""

    def __init__(self, model: dict) -> None:
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        characters = byte_characters()
        self.size = max(vocab.values()) + 1
        self.inner = np.array([vocab[c] for c in characters])
        self.final = np.array([vocab[c + end] for c in characters])
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs])
        right = np.array([vocab[b] for _, b in pairs])
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        keys = left * self.size + right
        self.rank_at = np.argsort(keys)
        self.keys = keys[self.rank_at]
        ranks = np.arange(len(pairs))
        earliest = np.full(self.size, NO_RANK)
        np.minimum.at(earliest, left, ranks)
        np.minimum.at(earliest, right, ranks)
        #: Merges after which a lower rank can appear: only one place of them may merge in a round.
        self.single = earliest[self.merged] < ranks

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank_at[at], NO_RANK)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words given as bytes and byte lengths (all above 0); returns ids and the count of each word."""
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[data[ends]]
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(symbols), NO_RANK)
        fresh = np.flatnonzero(word[:-1] == word[1:])
        done_words, done_symbols = [], []
        while len(symbols):
            rank[fresh] = self.ranks(symbols[fresh], symbols[fresh + 1])
            opens = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(opens, len(word)))
            lowest = np.minimum.reduceat(rank, opens)
            going = np.repeat(lowest < NO_RANK, sizes)
            if not going.all():
                done_words.append(word[~going])
                done_symbols.append(symbols[~going])
                symbols, word, rank = symbols[going], word[going], rank[going]
                lowest, sizes = lowest[lowest < NO_RANK], sizes[lowest < NO_RANK]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(rank == np.repeat(lowest, sizes))
            begins = np.concatenate([[True], np.diff(chosen) != 1])
            run = np.maximum.accumulate(np.where(begins, np.arange(len(chosen)), 0))
            new_word = np.concatenate([[True], word[chosen[1:]] != word[chosen[:-1]]])
            place = chosen[((np.arange(len(chosen)) - run) % 2 == 0) & (new_word | ~self.single[rank[chosen]])]
            symbols[place] = self.merged[rank[place]]
            keep = np.ones(len(symbols), bool)
            keep[place + 1] = False
            moved = np.cumsum(keep) - 1
            rank[place] = NO_RANK
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            fresh = np.unique(np.concatenate([moved[place], moved[place] - 1]))
            fresh = fresh[(fresh >= 0) & (fresh < len(word) - 1)]
            rank[fresh] = NO_RANK
            fresh = fresh[word[fresh] == word[fresh + 1]]
        words = np.concatenate(done_words) if done_words else np.empty(0, np.int64)
        ids = np.concatenate(done_symbols) if done_symbols else np.empty(0, np.int64)
        return ids[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))


class TextEncoder:
    """Token ids of many texts at once, for vocabularies that lower-case and split words from digits and signs."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.merger = PairMerger(config["model"])
        self.special = [token["content"] for token in config["added_tokens"]]
        self.kinds = np.zeros(CODE_POINTS, np.uint8)
        self.lower = np.arange(CODE_POINTS, dtype=np.uint32)
        self.values = value_table(CODE_POINTS)
        self.known = np.zeros(1 << TABLE_BITS, np.uint64)
        self.begin = np.zeros(1 << TABLE_BITS, np.int64)
        self.count = np.zeros(1 << TABLE_BITS, np.int64)
        self.pool = np.empty(1 << 16, np.int32)
        self.used = 0

    def _learn(self, codes: np.ndarray) -> None:
        """Ask the library how it treats characters met for the first time."""
        for code in codes.tolist():
            normal = self.library.normalizer.normalize_str(chr(code))
            split = self.library.pre_tokenizer.pre_tokenize_str
            if not split(normal):
                self.kinds[code] = SPACE
            elif len(normal) != 1 or unicodedata.normalize("NFC", normal) != normal:
                self.kinds[code] = ODD
            else:
                self.lower[code] = ord(normal)
                self.kinds[code] = LETTER if len(split("a" + normal)) == 1 else DIGIT if len(split(normal * 2)) == 2 else OTHER

    def _words(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lower-cased characters, the pre-tokens' starts and ends, and the character kinds."""
        kinds = self.kinds[codes]
        if not kinds.all():
            self._learn(np.unique(codes[kinds == UNKNOWN]))
            kinds = self.kinds[codes]
        lower = self.lower[codes]
        breaks = np.ones(len(codes) + 1, bool)
        breaks[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        breaks[offsets] = True
        marks = np.flatnonzero(lower == ord("'"))
        marks = marks[breaks[marks]]
        if len(marks):
            room = offsets[np.searchsorted(offsets, marks, "right")] - marks
            padded = np.append(lower, np.zeros(2, np.uint32))
            for ending in ENDINGS:
                fits = room > len(ending)
                for k, letter in enumerate(ending, 1):
                    fits = fits & (padded[np.minimum(marks + k, len(padded) - 1)] == ord(letter))
                for k in range(1, len(ending) + 1):
                    breaks[marks[fits] + k] = False
                breaks[marks[fits] + len(ending) + 1] = True
        bounds = np.flatnonzero(breaks)
        starts, ends = bounds[:-1], bounds[1:]
        word = kinds[starts] != SPACE
        return lower, starts[word], ends[word], kinds

    def _look_up(self, lower: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pre-token's ids stand in the pool, and how many they are."""
        if self.used > POOL_IDS:
            self.known[:] = 0
            self.used = 0
        hashes = span_hashes(lower, starts, ends, self.values)
        slot = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        begin, count = self.begin[slot], self.count[slot]
        new = np.flatnonzero(self.known[slot] != hashes)
        if len(new):
            _, one, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            sizes = ends[one] - starts[one]
            codes = lower[ragged(starts[one], sizes)]
            data = np.frombuffer(codes.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
            wide = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
            ids, counts = self.merger.merge(data, np.add.reduceat(wide, np.cumsum(sizes) - sizes))
            at = self.used + np.cumsum(counts) - counts
            if self.used + len(ids) > len(self.pool):
                self.pool = np.concatenate([self.pool[: self.used], np.empty(self.used + 2 * len(ids), np.int32)])
            self.pool[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            begin[new], count[new] = at[same], counts[same]
            self.known[slot[one]], self.begin[slot[one]], self.count[slot[one]] = hashes[one], at, counts
        return begin, count

    def encode(self, texts: list[str | None], with_ids: bool = False) -> Iterator[tuple[int, np.ndarray | None]]:
        """(number of tokens, ids if asked for) of each text, in order."""
        texts = [t if t.isascii() or unicodedata.is_normalized("NFC", t) else unicodedata.normalize("NFC", t) for t in (t or "" for t in texts)]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        lo = 0
        while lo < len(texts):
            hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] - sizes[lo] + SLICE_CHARS, "right")))
            yield from self._encode(texts[lo:hi], sizes[lo:hi], with_ids)
            lo = hi

    def _encode(self, texts: list[str], sizes: np.ndarray, with_ids: bool) -> Iterator[tuple[int, np.ndarray | None]]:
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        lower, starts, ends, kinds = self._words(codes, offsets)
        begin, count = self._look_up(lower, starts, ends) if len(starts) else (starts, starts)
        first = np.searchsorted(starts, offsets)
        total = np.concatenate([[0], np.cumsum(count)])[first]
        ids = self.pool[ragged(begin, count)] if with_ids else None
        odd = set(np.searchsorted(offsets, np.flatnonzero(kinds == ODD), "right") - 1)
        if any(token in joined for token in self.special):
            odd |= {i for i, text in enumerate(texts) if any(token in text for token in self.special)}
        for i, text in enumerate(texts):
            if i in odd:
                found = self.library.encode(text, add_special_tokens=False).ids
                yield len(found), np.array(found, np.int32) if with_ids else None
            else:
                yield int(total[i + 1] - total[i]), ids[total[i] : total[i + 1]] if with_ids else None


_encoders: dict[int, TextEncoder] = {}


def encoder_for(tokenizer_json: str) -> TextEncoder:
    """This worker's encoder for a vocabulary; its tables serve all the tasks that the worker runs."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file on the driver; tasks get it with their code, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """One row per document with its size in tokens.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit`
    tokens). A null text counts as empty: 0 bytes, 0 tokens. Repeated rows and
    null ids each keep their row; other columns of `docs` are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        for batch in batches:
            counts = [n for n, _ in encoder.encode(batch.column("text").to_pylist())]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    schema = StructType([rows.schema["doc_id"], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return map_batches(rows, count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
