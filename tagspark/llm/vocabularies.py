"""Byte-exact encoders: what each token id stands for, and how long it is in bytes.

Vocabulary files are read on the driver and travel with the tasks' code, so
executors need no copy of them. Each Python worker builds an encoder once.
"""

from __future__ import annotations

import json

import numpy as np
import sentencepiece
import tiktoken

#: How byte-level vocabularies split text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def printable_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabulary files write the 256 byte values."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Ids of a byte-level BPE vocabulary; names of special tokens inside texts are plain text."""

    def __init__(self, tokenizer_json: str) -> None:
        content = json.loads(tokenizer_json)
        model = content["model"]
        values = printable_bytes()
        ranks = {bytes(values[c] for c in token): rank for token, rank in model["vocab"].items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        if [model["vocab"][a + b] for a, b in merges] != list(range(256, 256 + len(merges))):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(t) for t in self.tokens])
        self.free_id = max([len(self.tokens)] + [token["id"] + 1 for token in content["added_tokens"]])

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text)


class PieceEncoder:
    """Ids of a sentencepiece model, which puts a space before every text."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.library.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, self.library.id_to_piece(list(ids)))
        ]
        self.sizes = np.array([len(t) for t in self.tokens])

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text)


_encoders: dict[tuple[type, int], ByteLevelEncoder | PieceEncoder] = {}


def worker_encoder(kind: type, content: str | bytes) -> ByteLevelEncoder | PieceEncoder:
    """This worker's encoder of the given kind for the content of a vocabulary file."""
    key = (kind, hash(content))
    if key not in _encoders:
        _encoders[key] = kind(content)
    return _encoders[key]
