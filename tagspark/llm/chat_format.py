"""Chat formatting on token level, and digests read back from the result.

Every turn becomes `<|im_start|>` role `<|im_sep|>` text `<|im_end|>`. Role and
text are encoded by themselves and the three marks are spliced in as reserved
ids, so no text can produce a mark. Control strings inside texts, those of
other chat templates too, get a backslash after their first character, so that
the result stays unambiguous when it is written out as text; one backslash
more is added where there are some already, which makes the escape reversible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspark.llm.tables import map_batches
from tagspark.llm.tokens import read_tokenizer
from tagspark.llm.vocabularies import ByteLevelEncoder, worker_encoder

MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
CONTROL_STRINGS = (*MARKS, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: The place after a control string's first character, with the backslashes that stand there.
INSIDE = "|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROL_STRINGS)
ESCAPE = re.compile(INSIDE)
UNESCAPE = re.compile(INSIDE.replace(r"\\*", r"\\+"))
REPLY = "assistant"
#: Bytes of one conversation that a task gathers before it hands them on.
PIECE_BYTES = 1 << 20
#: Columns, after conv_id, of what is handed on and of the finished digests.
PIECE = {"place": pa.int64(), "whole": pa.bool_(), "n_turns": pa.int64(), "loss_chars": pa.int64(), "formatted_chars": pa.int64(), "said": pa.binary(), "learned": pa.binary()}
DIGEST = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}


def escape(text: str) -> str:
    return ESCAPE.sub(lambda found: found[0] + "\\", text) if any(c[1:] in text for c in CONTROL_STRINGS) else text


def unescape(text: str) -> str:
    return UNESCAPE.sub(lambda found: found[0][1:], text) if "\\" in text else text


def assemble(segments: list[tuple[list[int], list[int], bool]], first_mark: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all turns in a row, their loss mask, and where each turn ends.

    A segment holds the ids of the role, those of the text, and whether the
    text is learned. The mask is the running sum of +1 where learned text
    begins and -1 where it ends.
    """
    roles, texts = (np.array([len(s[k]) for s in segments], np.int64) for k in (0, 1))
    learned = np.array([s[2] for s in segments], np.int64)
    ends = np.cumsum(roles + texts + len(MARKS))
    ids = np.empty(int(ends[-1]) if len(ends) else 0, np.int32)
    places = ends - texts - 1
    content = np.ones(len(ids), bool)
    for mark, at in enumerate((places - roles - 2, places - 1, ends - 1)):
        ids[at] = first_mark + mark
        content[at] = False
    ids[content] = np.fromiter((i for s in segments for part in s[:2] for i in part), np.int32, int(content.sum()))
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, places, learned)
    np.add.at(change, ends - 1, -learned)
    return ids, np.cumsum(change)[:-1] > 0, ends


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per turn with its token ids and loss mask: conv_id, place, ids and loss.

    `place` ascends in the order of the output: by conv_id, turn, role and text.
    `ids` are those of a byte-level vocabulary; the three marks take the
    first ids that it leaves free. `loss` is true for the text of assistant turns. A null role or
    text counts as empty, a null conv_id is a conversation of its own, and
    repeated rows are turns like any other. Other columns are ignored. An empty
    table gives no rows. A conversation may spread over many tasks.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ByteLevelEncoder, vocabulary.value)
        for batch in batches:
            roles, texts = (batch.column(c).to_pylist() for c in ("role", "text"))
            segments = [(encoder.encode(escape(r)), encoder.encode(escape(t)), r == REPLY) for r, t in zip(roles, texts)]
            ids, loss, ends = assemble(segments, encoder.free_id)
            offsets = pa.array(np.append(0, ends).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (ids, loss)]
            yield pa.record_batch([batch.column("conv_id"), batch.column("place"), *lists], ["conv_id", "place", "ids", "loss"])

    said = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = said.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = ordered.select("conv_id", F.monotonically_increasing_id().alias("place"), "role", "text")
    return map_batches(rows, encode, f"conv_id {id_type}, place long, ids array<int>, loss array<boolean>")


class Reading:
    """What was read back of one conversation since its last hand-over."""

    def __init__(self, conv_id, place: int) -> None:
        self.conv_id, self.place = conv_id, place
        self.turns = self.learned_chars = self.chars = 0
        self.said, self.learned = bytearray(), bytearray()

    def row(self, whole: bool) -> tuple:
        parts = [hashlib.sha256(part).digest() if whole else bytes(part) for part in (self.said, self.learned)]
        return self.conv_id, self.place, whole, self.turns, self.learned_chars, self.chars, *parts


def batch_of(rows: list[tuple], source: pa.RecordBatch, columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    """Rows that begin with a conv_id, whose type is that of `source`."""
    types = {"conv_id": source.schema.field("conv_id").type} | columns
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), types.values())], list(types))


def finished(conv_id, numbers: np.ndarray, said, learned) -> tuple:
    turns, learned_chars, chars = numbers.tolist()
    return conv_id, turns, said.hexdigest(), learned_chars, learned.hexdigest(), chars


def conversation_digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per conversation, read back from the result of `format_conversations`.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of
    every turn), loss_chars and loss_sha256 (all text under the loss mask) and
    formatted_chars (length when written out with marks and escapes). Texts
    are decoded from the ids and unescaped.

    Tasks read the turns in the order in which they were formatted. A
    conversation that lies within one task is finished there; only those at a
    task's edges, and very long ones, are handed on in pieces of a megabyte
    and digested piece by piece.
    """
    vocabulary = formatted.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ByteLevelEncoder, vocabulary.value)
        first_mark, marks = encoder.free_id, sum(map(len, MARKS))
        text_of = lambda ids: b"".join(map(encoder.tokens.__getitem__, ids.tolist())).decode()
        now, edge = None, True  # the first conversation may have begun in another task
        for batch in batches:
            rows = []
            conversations, places = batch.column("conv_id").to_pylist(), batch.column("place").to_pylist()
            for row, (conv_id, place) in enumerate(zip(conversations, places)):
                if now is None or now.conv_id != conv_id:
                    if now:
                        rows.append(now.row(whole=not edge))
                        edge = False
                    now = Reading(conv_id, place)
                ids, loss = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("ids", "loss"))
                middle = int(np.flatnonzero(ids == first_mark + 1)[0])
                role, text = text_of(ids[1:middle]), text_of(ids[middle + 1 : -1])
                learned = unescape(text_of(ids[loss]))
                now.turns += 1
                now.chars += len(role) + len(text) + marks
                now.learned_chars += len(learned)
                now.said += f"{unescape(role)}\n{unescape(text)}\n".encode()
                now.learned += learned.encode()
                if len(now.said) > PIECE_BYTES:
                    rows.append(now.row(whole=False))
                    now, edge = Reading(conv_id, place + 1), True
            if rows:
                yield batch_of(rows, batch, PIECE)
        if now:
            yield batch_of([now.row(whole=False)], batch, PIECE)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                conv_id, _, whole, *numbers, said, learned = row.values()
                if whole:
                    done.append((conv_id, numbers[0], said.hex(), numbers[1], learned.hex(), numbers[2]))
                    continue
                if now is None or now[0] != conv_id:
                    if now:
                        done.append(finished(*now))
                    now = conv_id, np.zeros(3, np.int64), hashlib.sha256(), hashlib.sha256()
                now[1][:] += numbers
                now[2].update(said)
                now[3].update(learned)
            if done:
                yield batch_of(done, batch, DIGEST)
        if now:
            yield batch_of([finished(*now)], batch, DIGEST)

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    pieces = map_batches(formatted, read, f"conv_id {id_type}, place long, whole boolean, n_turns long, loss_chars long, formatted_chars long, said binary, learned binary")
    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return map_batches(ordered, digest, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
