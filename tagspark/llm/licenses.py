"""License notices in texts, matched against templates with markup.

A template is the wording of a notice with regions that may be left out,
`<<beginOptional>>...<<endOptional>>`, and regions that may be replaced by
other words, `<<var;words=0-4>>` or, if each word must fit a pattern,
`<<var;match=[0-9]+;words=1-2>>`. It is compiled into an automaton over words. A text
matches where the automaton reaches its end, so all mandatory words must stand
there exactly and in order; case, punctuation and line breaks do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tagspark.llm.arrays import ALNUM, LOWER, runs, text_slices
from tagspark.llm.tables import map_batches

#: Phrases that name a license wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: (label, wording) of the notices that are recognised in full.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version <<var;words=1-2>>"),
    ("mit", "<<beginOptional>>Released<<endOptional>> <<beginOptional>>Licensed<<endOptional>> under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("gpl", "<<var;words=0-2>> is <<beginOptional>>free software and<<endOptional>> licensed under the GNU <<beginOptional>>Lesser<<endOptional>> General Public License, version <<var;words=1-2>>"),
    ("cc-by", "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>Creative Commons<<endOptional>> CC BY <<var;match=[0-9]+;words=1-2>>"),
    ("cc-by-nc", "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>Creative Commons<<endOptional>> CC BY-NC <<var;match=[0-9]+;words=1-2>>"),
    ("cc-by-sa", "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>Creative Commons<<endOptional>> CC BY-SA <<var;match=[0-9]+;words=1-2>>"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " <<beginOptional>>(the <<var;words=1-2>>)<<endOptional>>, to deal in the Software without restriction",
    ),
    ("apache", "licenses this file to you under the Apache License, Version <<var;words=1-2>>"),
    *(
        (
            label,
            "free software <<beginOptional>>and<<endOptional>> you can redistribute it and/or modify it under the terms of"
            f" <<beginOptional>>version <<var;match=[0-9]+;words=1-2>> of<<endOptional>> the GNU {kind} Public License"
            " <<beginOptional>>version <<var;match=[0-9]+;words=1-2>><<endOptional>> as published by the Free Software Foundation",
        )
        for label, kind in (("gpl", "General"), ("lgpl", "Lesser General"), ("lgpl", "Library General"), ("agpl", "Affero General"))
    ),
    *(
        (label, f"licensed under <<var;match=a|the;words=0-1>> Creative Commons {kind} <<var;match=[0-9]+;words=1-2>>")
        for label, kind in (("cc-by", "Attribution"), ("cc-by-nc", "Attribution-NonCommercial"), ("cc-by-sa", "Attribution-ShareAlike"))
    ),
    ("cc0", "has waived all copyright and related or neighboring rights to"),
    (
        "isc",
        "Permission to use, copy, modify, <<var;match=and|or;words=1-2>> distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "0bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."
        " The software is provided as is",
    ),
    ("mpl", "subject to <<beginOptional>>the terms of<<endOptional>> the Mozilla Public License"),
    (
        "epl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    ("boost", "Distributed under the Boost Software License, Version <<var;words=1-2>>"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    (
        "zlib",
        "This software is provided as-is, without any express or implied warranty. In no event will the <<var;words=1-2>> be held liable"
        " for any damages arising from the use of this software",
    ),
    ("cddl", "subject to the terms of the Common Development and Distribution License"),
    ("eupl", "Licensed under the EUPL, Version <<var;words=1-2>>"),
    ("artistic", "under the terms of the <<beginOptional>>Perl<<endOptional>> Artistic License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " <<beginOptional>>(subject to the limitations in the disclaimer below)<<endOptional>> provided that the following conditions are met",
    ),
]
MARKUP = re.compile(r"<<beginOptional>>|<<endOptional>>|<<var;(?:match=([^;>]+);)?words=(\d+)-(\d+)>>|[^\W_]+")
TYPES = {LongType(): pa.int64(), StringType(): pa.string(), DoubleType(): pa.float64()}
#: Word bytes as they are, capitals in lower case, everything else as a space.
PLAIN = bytes(np.where(ALNUM, LOWER, 32).astype(np.uint8))


class Automaton:
    """The automaton of one template: `steps[state]` holds the word, or the pattern of words, that leads on to the next state."""

    def __init__(self, template: str) -> None:
        self.steps: list[bytes | re.Pattern | None] = [None]
        self.skips: list[set[int]] = [set()]
        opened = []
        for token in MARKUP.finditer(template):
            if token[0] == "<<beginOptional>>":
                opened.append(len(self.steps) - 1)
            elif token[0] == "<<endOptional>>":
                self.skips[opened.pop()].add(len(self.steps) - 1)
            elif token[3]:
                pattern = re.compile((token[1] or ".*").encode(), re.DOTALL)
                skippable = [self._add(pattern) for _ in range(int(token[3]))][int(token[2]) :]
                for state in skippable:
                    self.skips[state].add(len(self.steps) - 1)
            else:
                self._add(token[0].lower().encode())
        if opened:
            raise ValueError("an optional region has no end")
        self.end = len(self.steps) - 1
        self.start = self._reach({0})

    def _add(self, word: bytes | re.Pattern) -> int:
        """Add a step from the last state to a new one; returns the state it leaves from."""
        self.steps[-1] = word
        self.steps.append(None)
        self.skips.append(set())
        return len(self.steps) - 2

    def _reach(self, states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            new = self.skips[todo.pop()] - found
            found |= new
            todo += new
        return frozenset(found)

    def _leads_on(self, step: bytes | re.Pattern | None, word: bytes) -> bool:
        return step.fullmatch(word) is not None if isinstance(step, re.Pattern) else step == word

    def accepts(self, words: list[bytes], at: int) -> bool:
        """True if the template's wording begins at word `at`."""
        states = self.start
        while states and self.end not in states:
            if at == len(words):
                return False
            states = self._reach({state + 1 for state in states if self._leads_on(self.steps[state], words[at])})
            at += 1
        return self.end in states


def matches(words: list[bytes], automata: list[tuple[str, bytes, int, Automaton]]) -> set[str]:
    """The labels of the templates that a text contains."""
    found, present = set(), set(words)
    for label, anchor, before, automaton in automata:
        if label in found or anchor not in present:
            continue
        places = [i for i, word in enumerate(words) if word == anchor]
        if any(automaton.accepts(words, at) for i in places for at in range(max(0, i - before), i + 1)):
            found.add(label)
    return found


def compile_templates(templates: list[tuple[str, str]]) -> list[tuple[str, bytes, int, Automaton]]:
    """Each template's label, its longest mandatory word, how many words can stand before that, and its automaton."""
    out = []
    for label, template in templates:
        plain = re.sub(r"<<beginOptional>>.*?<<endOptional>>|<<var[^>]*>>", " ", template)
        anchor = max(re.findall(r"[^\W_]+", plain), key=len)
        before = template[: re.search(rf"\b{anchor}\b", template).start()]
        room = sum(int(token[3]) if token[3] else not token[0].startswith("<<") for token in MARKUP.finditer(before))
        out.append((label, anchor.lower().encode(), room, Automaton(template)))
    return out


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document with the licenses it names.

    Returns doc_id, n_words (runs of letters, digits and non-ASCII signs),
    n_base (places of the phrases in PHRASES), first_word and last_word (the
    first and last such place, else null), base_labels, labels (with those of
    the matching templates; both sorted and joined by commas) and score: 1 if a
    template matches, 0.5 if only a phrase is there, else 0. A null text counts
    as empty; repeated rows each get their row; other columns are ignored.
    """
    wanted = TEMPLATES if templates is None else templates
    fields = [("n_words", LongType()), ("n_base", LongType()), ("first_word", LongType()), ("last_word", LongType())]
    fields += [("base_labels", StringType()), ("labels", StringType()), ("score", DoubleType())]
    schema = StructType([docs.schema["doc_id"], *(StructField(*field) for field in fields)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = compile_templates(wanted)
        anchors = {anchor for _, anchor, _, _ in automata} | {phrase.split()[-1].encode() for phrase in PHRASES}
        phrases = [(phrase.encode().split(), label) for phrase, label in PHRASES.items()]
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sizes = np.diff(runs(part, ALNUM).first).tolist()
                plain = part.data.tobytes().translate(PLAIN)
                candidates = _texts_with(plain, anchors, part.offsets)
                rows = [_scan(plain[part.offsets[i] : part.offsets[i + 1]].split(), phrases, automata) if i in candidates else (0, None, None, "", "", 0.0) for i in range(len(sizes))]
                columns = [pa.array(values, TYPES[field.dataType]) for values, field in zip(zip(*rows), schema.fields[2:])]
                yield pa.record_batch([batch.column("doc_id").slice(part.lo, len(sizes)), pa.array(sizes, pa.int64()), *columns], schema.names)

    return map_batches(docs.select("doc_id", "text"), scan, schema)


def _texts_with(plain: bytes, anchors: set[bytes], offsets: np.ndarray) -> set[int]:
    """The texts in which one of the anchors occurs."""
    places = [at for anchor in anchors for at in _places(plain, anchor)]
    return set((np.searchsorted(offsets, places, "right") - 1).tolist())


def _places(plain: bytes, anchor: bytes) -> Iterator[int]:
    at = plain.find(anchor)
    while at >= 0:
        yield at
        at = plain.find(anchor, at + 1)


def _scan(words: list[bytes], phrases: list[tuple[list[bytes], str]], automata: list) -> tuple:
    base, labels = [], set()
    for phrase, label in phrases:
        places = [i for i, word in enumerate(words) if word == phrase[0] and words[i : i + len(phrase)] == phrase]
        base += places
        labels |= {label} if places else set()
    full = matches(words, automata)
    score = 1.0 if full else 0.5 if base else 0.0
    return len(base), min(base, default=None), max(base, default=None), ",".join(sorted(labels)), ",".join(sorted(labels | full)), score
