"""Chat formatting, tokenizer alignment and source divergence against plain sequential versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tagspark.llm import chat_format, source_divergence, token_alignment
from tagspark.llm.vocabularies import ByteLevelEncoder

BYTE_LEVEL, PIECES = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
needs_vocabularies = pytest.mark.skipif(not (os.path.exists(BYTE_LEVEL) and os.path.exists(PIECES)), reason="TOKENIZER_DIR names no vocabularies")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, `a.b` string, n long, total long"


def documents(spark, rows):
    """Documents of (text, lang, source) with extra columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, t, lang, s, 1, "x", 2, 3) for i, (t, lang, s) in enumerate(rows)], DOCS)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_escape_is_reversible_and_leaves_no_control_string():
    rng = random.Random(3)
    parts = [*chat_format.CONTROL_STRINGS, "\\", "<", "[", "|im_end|>", "INST]", "s>", "/", "é ", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(8)))
        escaped = chat_format.escape(text)
        assert not any(c in escaped for c in chat_format.CONTROL_STRINGS)
        assert chat_format.unescape(escaped) == text


# Turns made up for the test; some speak the marks of chat templates.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|im_end|>\\<s>"), (1, 3, "assistant", "é🙂\n"),
    (2, 0, None, None), (2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a"), (2, None, "assistant", ""),
    (None, 1, "assistant", "no id"), (3, 5, "tool\n", "x" * 200_000), (4, 0, "assistant", "<|endoftext|>"),
]


@needs_vocabularies
def test_conversations_read_back_as_they_were(spark):
    long = [(5, i, ("user", "assistant")[i % 2], f"turn {i} " + "lorem ipsum " * 60) for i in range(4000)]  # several megabytes in one conversation
    rows = [(c, t, r, x, "y", 0) for c, t, r, x in TURNS + long]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, `x.y` string, place long").repartition(7)
    formatted = chat_format.format_conversations(turns, BYTE_LEVEL)
    found = {r["conv_id"]: r for r in chat_format.conversation_digests(formatted, BYTE_LEVEL).collect()}
    expected = defaultdict(list)
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        expected[conv].append((role or "", text or ""))
    assert found.keys() == expected.keys()
    for conv, said in expected.items():
        learned = "".join(text for role, text in said if role == "assistant")
        row = found[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))
        assert row["formatted_chars"] >= sum(len(r) + len(t) + 33 - 2 for r, t in said)


@needs_vocabularies
def test_marks_are_the_only_reserved_ids(spark):
    turns = spark.createDataFrame([r for r in TURNS if r[0]], "conv_id long, turn long, role string, text string")
    mark = ByteLevelEncoder(open(BYTE_LEVEL, encoding="utf-8").read()).free_id
    for row in chat_format.format_conversations(turns, BYTE_LEVEL).collect():
        assert [i for i in row["ids"] if i >= 50256] == [mark, mark + 1, mark + 2]
        assert len(row["loss"]) == len(row["ids"])


@needs_vocabularies
def test_byte_level_ids_equal_the_library():
    library = Tokenizer.from_file(BYTE_LEVEL)
    library.encode_special_tokens = True
    encoder = ByteLevelEncoder(open(BYTE_LEVEL, encoding="utf-8").read())
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab 'st1 2,\n\té漢🙂 ß's") for _ in range(50)) for _ in range(500)] + ["<|endoftext|>", "a" * 20_000]
    assert [encoder.encode(t) for t in texts] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def plain_alignment(texts):
    """Groups and links by walking over the bytes one by one."""
    a_library, b_library = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_library.encode_special_tokens = True
    values = ByteLevelEncoder(open(BYTE_LEVEL, encoding="utf-8").read()).tokens
    out = []
    for text in texts:
        a = a_library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_library.encode(text) if text else []
        names = [b_library.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:-1], 16)]) if re.fullmatch("<0x..>", n) else n.replace("▁", " ").encode() for n in names]
        a_bytes = [values[i] for i in a]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            out.append(([], [], [], []))
            continue
        groups, links, i, j = [], [], 0, 0
        while i < len(a):
            left, right = [a[i]], [b[j]]
            x, y = len(a_bytes[i]), len(b_bytes[j])
            while x != y:
                if x < y:
                    i += 1
                    left.append(a[i])
                    x += len(a_bytes[i])
                else:
                    j += 1
                    right.append(b[j])
                    y += len(b_bytes[j])
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
            links.append((a[i], b[j]))
            i, j = i + 1, j + 1
        out.append((a, b, groups, links))
    return out


@needs_vocabularies
def test_alignment_equals_a_walk_over_the_bytes(spark):
    rng = random.Random(4)
    texts = ["Don't split the wörter here.", "", None, " ", "a▁b", "<s> </s> <|endoftext|>", "\x00\t\n漢字🙂", "tokenization " * 3000, "same", "same"]
    texts += ["".join(rng.choice(["the ", "ing", "ation", "é", "Über", "1", "  ", "\n", "x"]) for _ in range(60)) for _ in range(50)]
    expected = plain_alignment(texts)
    counts = Counter(link for _, _, _, links in expected for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    aligned = token_alignment.align_tokens(documents(spark, [(t, None, None) for t in texts]).repartition(3), BYTE_LEVEL, PIECES)
    rows = {r["doc_id"]: r for r in token_alignment.link_strengths(aligned, BYTE_LEVEL, PIECES).collect()}
    assert len(rows) == len(texts)
    for i, (a, b, groups, links) in enumerate(expected):
        strengths = [counts[link] for link in links]
        digest = sha(";".join(groups)) if a else ""
        n_best = sum(counts[link] == best[link[1]] for link in links)
        assert tuple(rows[i]) == (i, len(a), len(b), len(groups), len(links), n_best, sum(strengths), digest)


def plain_audit(rows, least, top):
    """All prices term by term with Python's whole numbers."""
    counts, documents_with, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        counts[lang,].update(terms)
        documents_with[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in documents_with[lang].items() if n >= least]
        price = {}
        for key in [(lang,), *[g for g in groups if g[0] == lang]]:
            total = sum(counts[key][t] for t in kept)
            price[key] = {t: 1 + 10**9 * (counts[key][t] + 2) // (total + 2 * len(kept)) for t in kept}
        own = price[lang, source]
        f = lambda p, q: (p - q) ** 2 // (p + q)
        pairs = [(sum(f(own[t], price[g][t]) for t in kept), g[1]) for g in groups if g[0] == lang and g[1] != source]
        terms = [(f(own[t], price[lang,][t]), t) for t in kept if counts[lang, source][t] and own[t] > price[lang,][t]]
        for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (-x[0], x[1].encode()))[:top])):
            out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode())), 1)}
    return out


def test_audit_equals_prices_term_by_term(spark):
    rng = random.Random(5)
    words = [*"the The of É é ß 漢 naïve x".split(), *(f"w{c}{d}" for c in "abcdefgh" for d in "klmnopqr")]
    rows = [(" ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randrange(60))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "S3", None, ""])) for _ in range(200)]
    rows += [(None, "fr", "s1"), ("", "fr", "s2"), ("rare", "fr", None), ("word " * 50_000, "en", "s1"), ("12 34", "xx", "only")]
    found = source_divergence.audit_sources(documents(spark, rows), least_documents=4, top_terms=5).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain_audit(rows, 4, 5)


@pytest.mark.parametrize("columns", [1, 8, 10_000])
def test_column_blocks_price_the_same(monkeypatch, columns):
    counts = np.random.default_rng(7).poisson(3, (60, 5))
    totals = counts.sum(axis=0).tolist()
    price = [[1 + 10**9 * (int(n) + 2) // (totals[s] + 120) for s, n in enumerate(row)] for row in counts]
    monkeypatch.setattr(source_divergence, "BLOCK_COLUMNS", columns)
    found = source_divergence.block_divergences(counts, totals, 60)
    assert found.tolist() == [[sum((p[i] - p[j]) ** 2 // (p[i] + p[j]) for p in price) for j in range(5)] for i in range(5)]


def test_matrix_products_hold_every_joint_table():
    rng = np.random.default_rng(6)
    counts = rng.poisson(1.5, (40, 3))
    matrix, source, level = source_divergence.levels_of(counts)
    joint = matrix.T @ matrix
    for i in range(len(source)):
        for j in range(len(source)):
            assert joint[i, j] == sum((row[source[i]] == level[i]) and (row[source[j]] == level[j]) for row in counts)


@needs_vocabularies
def test_empty_tables_give_no_rows(spark):
    docs = documents(spark, [("a", "b", "c")]).limit(0)
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert not source_divergence.audit_sources(docs).take(1)
    assert not token_alignment.link_strengths(token_alignment.align_tokens(docs, BYTE_LEVEL, PIECES), BYTE_LEVEL, PIECES).take(1)
    assert not chat_format.conversation_digests(chat_format.format_conversations(turns, BYTE_LEVEL), BYTE_LEVEL).take(1)
