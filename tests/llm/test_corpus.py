"""Corpus operators against brute force, the tokenizer library and rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagspark.llm import decontamination, languages, licenses, line_chunks, near_duplicates, ngram_quality, packing, sharding, tokens, toxicity
from tagspark.llm.arrays import text_slices

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, text_key long, score double, words string"
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Invented words in sentences of about eight words."""
    rng = random.Random(seed)
    out = ["".join(rng.choice(["ba", "ko", "ri", "su", "ten", "mol"]) for _ in range(3)) + str(rng.randrange(vocabulary)) for _ in range(words)]
    return " ".join(w + "." if i % 8 == 7 else w for i, w in enumerate(out))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and extra columns with clashing names."""
    rows = [(1, None), (2, ""), (2, ""), (3, "a" * 300_000), (4, "word " * 60_000), (None, "some text"), (None, None), (5, " \n\t\n "), (6, "é’漢🙂 İ ß")]
    return spark.createDataFrame([(i, t, None, None, None, 7, 0.5, "x") for i, t in rows], COLUMNS)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t), 7, 0.5, "x") for i, t in enumerate(texts)], COLUMNS)


@needs_vocabulary
def test_token_ids_equal_the_library():
    rng = random.Random(1)
    texts = ["don't YOU'LL we've ''s 's's 12'd", "<|endoftext|>a<|startoftext|> b", "İstanbul ΣΑΣ ς", "", "a" * 5000, "ẞ ½ ² Ⅷ 한국어 é́\x85x", "!!'t'"]
    texts += ["".join(rng.choice("abcstremlvd'' 's .,!01éÉßΣ漢\n\t—") for _ in range(40)) for _ in range(500)]
    library = Tokenizer.from_file(VOCABULARY)
    encoder = tokens.TextEncoder(tokens.read_tokenizer(VOCABULARY))
    for _ in range(2):  # the second time from the table of known words
        for text, (count, ids) in zip(texts, encoder.encode(texts, with_ids=True)):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
            assert count == len(ids)


@needs_vocabulary
def test_packing_is_whole_gapless_and_tight(spark, odd_docs):
    docs = documents(spark, [prose(i, 5 + 37 * i % 900) for i in range(60)]).union(odd_docs)
    rows = packing.pack_documents(docs, VOCABULARY, capacity=512).collect()
    library, expected = Tokenizer.from_file(VOCABULARY), Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 512)):
            own = np.array(ids[start : start + 512], "<u4")
            expected[doc_id, piece, start, len(own), zlib.crc32(own.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 512 + 1


def test_exact_fills_use_singles_pairs_and_triples():
    counts = np.zeros(101, np.int64)
    counts[[60, 40, 70, 20, 10, 55, 5, 15, 25]] = 1
    assert packing.plan_sequences(counts, 100)[:, 3].max() == 2


def test_shards_are_balanced_stable_and_gapless(spark, odd_docs):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    rows = sharding.shard_documents(docs, [1.0, 1.0, 2.0]).collect()
    sizes = Counter(r.shard for r in rows)
    assert abs(sizes[2] - 2000) < 150 and abs(sizes[0] - 1000) < 120
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    assert sharding.shard_documents(odd_docs, [1.0, 1.0]).count() == odd_docs.count()


def test_written_shards_hold_every_row(spark, scratch_dir):
    docs = documents(spark, ["a", "b", "c", "d"])
    sharding.write_shards(docs, [1.0, 1.0], f"{scratch_dir}/shards")
    assert sorted(spark.read.parquet(f"{scratch_dir}/shards").select(docs.columns).collect()) == sorted(docs.collect())


def test_signatures_estimate_multiset_similarity():
    base = [f"w{i}" for i in range(300)]
    pairs = [(base, base[:240] + [f"x{i}" for i in range(40)]), (base[:40] * 6, base[:40] * 4), (base, base)]
    left, right = (pa.array([" ".join(p[k]) for p in pairs]) for k in (0, 1))

    def brute(a, b):
        a, b = (Counter(tuple(x[i : i + 5]) for i in range(len(x) - 4)) for x in (a, b))
        return sum((a & b).values()) / sum((a | b).values())

    true = [brute(*p) for p in pairs]
    assert near_duplicates.overlaps(left, right) == pytest.approx(true)
    signed = [near_duplicates.signatures(*near_duplicates.shingles(next(text_slices(x)))[:2], 3, 8000) for x in (left, right)]
    assert (signed[0] == signed[1]).mean(axis=1) == pytest.approx(true, abs=0.03)


def test_near_duplicate_classes(spark, odd_docs):
    base = prose(1, 200).split()
    copies = [base[:k] + ["edited"] + base[k + 1 :] for k in (20, 90, 150)]
    texts = [" ".join(x) for x in (base, *copies)] + [" ".join(base).upper(), prose(2, 200), prose(3, 3), prose(3, 3), ""]
    classes = dict(near_duplicates.find_near_duplicates(documents(spark, texts)).select("doc_id", "class_id").collect())
    assert classes == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 5, 6: 6, 7: 6, 8: 8}
    kept = near_duplicates.drop_near_duplicates(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {0, 5, 6, 8}
    assert near_duplicates.find_near_duplicates(odd_docs).count() == odd_docs.count()


def test_components_of_a_chain_and_a_ring(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(30, 31), (31, 32), (32, 30)], "a long, b long")
    labels = dict(near_duplicates.connect(links).collect())
    assert labels == {**{i: 1 for i in range(2, 21)}, 31: 30, 32: 30}


def test_repeated_passages_go_from_later_documents(spark, odd_docs):
    passage = prose(50, 64)
    own = [prose(i, 160) for i in range(4)]
    texts = [own[0] + " " + passage, own[1][:300] + " " + passage + " " + own[1][301:], "Intro.\n" + passage + "\n" + own[2], own[3]]
    rows = {r.doc_id: r for r in line_chunks.remove_repeated_passages(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[3].text == texts[3]
    for i in (1, 2):
        assert passage[20:-20] not in rows[i].text
        assert len(set(own[i].split()) & set(rows[i].text.split())) >= 155
        assert rows[i].n_chars == len(rows[i].text)
    whole = line_chunks.remove_repeated_passages(odd_docs)
    assert whole.columns == odd_docs.columns and whole.count() == odd_docs.count()


def missed_runs(texts: list[str], found: list, size: int = 30) -> list[tuple[int, int]]:
    """Runs of `size` words that an earlier text has too and no passage found in the text covers."""
    seen, missed = {}, []
    for i, text in enumerate(texts):
        words = [(m.start(), m.end()) for m in re.finditer(r"\S+", text)]
        spans = [(r.start, r.end) for r in found if r.doc_id == i]
        for (start, _), (_, end) in zip(words, words[size - 1 :]):
            first = seen.setdefault(text[start:end], i)
            if first < i and not any(s <= start and end <= e for s, e in spans):
                missed.append((i, start))
    return missed


def test_only_near_copies_of_one_document_stay_whole(spark):
    one, two = prose(1, 200), prose(2, 200)
    copy = one.split()
    copy[90] = "changed"
    patched = " ".join(one.split()[20:100] + two.split()[40:120])
    excerpt = " ".join(["Own", "words", *one.split()[50:120], "around", "it"])
    texts = [one, two, " ".join(copy), patched, excerpt, one]
    rows = {r.doc_id: r.text for r in line_chunks.remove_repeated_passages(documents(spark, texts)).collect()}
    assert [rows[i] for i in (0, 1, 2, 5)] == [texts[i] for i in (0, 1, 2, 5)]
    assert rows[3].split() == []
    assert rows[4].split() == ["Own", "words", "around", "it"]


def test_repeated_passages_without_line_ends_are_found(spark):
    plain = lambda seed, words: prose(seed, words).replace(".", "")
    texts = []
    for i in range(40):  # every passage stands in two documents
        passage = plain(1000 + i // 2, 31 + i // 2)
        texts.append(f"{plain(i, 50)} {passage} {plain(100 + i, 50)}")
    found = line_chunks.find_repeated_passages(documents(spark, texts)).collect()
    assert missed_runs(texts, found) == []
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(i, i - 1) for i in range(1, 40, 2)}


@pytest.mark.parametrize("line_ends", [0, 0.1, 0.9])
def test_copies_of_a_passage_hold_the_same_chunk(line_ends):
    rng = random.Random(3)
    write = lambda words: "".join(f"w{rng.randrange(300)}" + ("\n" if rng.random() < line_ends else " ") for _ in range(words)).strip()
    for _ in range(200):
        passage, found = write(30), []
        for gap in " \n":
            text = gap.join([write(rng.randrange(40)), passage, write(rng.randrange(40))])
            start = text.index(passage)
            chunks = line_chunks.chunk_keys(pa.array([None, text]), 30)
            found.append({(at - start, key) for _, places, keys, *_ in chunks for at, key in zip(places.tolist(), keys.tolist()) if 0 <= at - start < len(passage)})
        assert found[0] & found[1]


def test_a_first_document_with_many_partners_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "PARTNERS", 2)
    passage = prose(5, 40)
    found = line_chunks.find_repeated_passages(documents(spark, [f"{prose(10 + i, 20)} {passage} {prose(50 + i, 20)}" for i in range(9)])).collect()
    assert sorted((r.doc_id, r.first_doc_id, r.end - r.start) for r in found) == [(i, 0, len(passage + " ")) for i in range(1, 9)]


def test_later_documents_are_compared_around_common_words(spark):
    common, texts = prose(7, 16), []
    texts.append(f"{prose(1, 60)} {common} {prose(2, 60)}")  # the first document has the common words alone
    for i in range(30):
        group = i % 10
        texts.append(f"{prose(20 + i, 40)} {prose(200 + group, 3 + group)} {common} {prose(300 + group, 16 - group)} {prose(60 + i, 40)}")
    found = line_chunks.find_repeated_passages(documents(spark, texts)).collect()
    assert missed_runs(texts, found) == []
    assert {r.doc_id for r in found} == set(range(11, 31))


def test_benchmark_items_are_found_with_small_edits(spark, odd_docs):
    items = [prose(70 + i, 30) for i in range(5)]
    edited = items[1][:50] + "x" + items[1][51:120] + items[1][121:]
    texts = [prose(1, 100) + " " + items[0].upper().replace(" ", "\n") + " " + prose(2, 50), edited, prose(3, 200), items[2][: len(items[2]) // 2]]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "yes")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 0): 0, (1, 1): 2}
    assert {r.doc_id for r in decontamination.drop_contaminated(documents(spark, texts), benchmark).collect()} == {2, 3}
    assert decontamination.find_benchmark_leaks(odd_docs, benchmark).count() == 0
    assert decontamination.find_benchmark_leaks(odd_docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", [40, 100, 150, 200, 250, 400])
def test_leaks_with_all_allowed_edits_are_found(size):
    rng = random.Random(size)
    items = [prose(rng.randrange(10**6), 80)[:size] for _ in range(60)]
    texts = []
    for item in items:
        letters = list(item)
        for place in rng.sample(range(size), int(size * 0.04)):
            letters[place] = "#"
        texts.append(f"{prose(rng.randrange(10**6), 30)} {''.join(letters)} {prose(rng.randrange(10**6), 30)}")
    (part,) = text_slices(pa.array(texts))
    found = {(text, item) for text, item, _, _ in decontamination.leaks(part, decontamination.index_items(items, 0.04))}
    assert found >= {(i, i) for i in range(60)}


def test_short_items_need_an_exact_occurrence(spark):
    benchmark = spark.createDataFrame([(1, "What is 17 + 25?"), (2, "too short")], "item_id int, text string")
    texts = [f"{prose(1, 9)} what is 17 + 25? {prose(2, 9)}", "What is 17 + 26?", "too short", ""]
    found = decontamination.find_benchmark_leaks(documents(spark, texts), benchmark)
    assert found.schema["item_id"].dataType == benchmark.schema["item_id"].dataType
    assert [(r.doc_id, r.item_id, r.edits) for r in found.collect()] == [(0, 1, 0)]


def test_another_text_under_a_dropped_id_stays(spark):
    copy, other = prose(5, 80), prose(6, 80)
    docs = spark.createDataFrame([(1, copy), (2, copy), (2, other)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.drop_near_duplicates(docs).collect())) == [(1, copy), (2, other)]


def test_benchmark_items_are_found_in_capitals(spark):
    items = ["¿Cuántos años después llegó él a la última estación?", "Où étaient passés les élèves âgés de l'école fermée ?", "Die Größe der Straße überrascht sämtliche Fußgänger."]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    texts = [f"İstanbul É {item.upper()} {prose(i, 20)}" for i, item in enumerate(items)]
    found = decontamination.find_benchmark_leaks(documents(spark, texts), benchmark).collect()
    ends = [len(f"İstanbul É {item.upper()}".encode()) for item in items]
    assert sorted((r.doc_id, r.item_id, r.edits, r.passage_end) for r in found) == [(i, i, 0, ends[i]) for i in range(3)]


def test_leaks_in_many_short_texts_with_a_full_block_of_items():
    rng = random.Random(3)
    items = [rng.randbytes(25).hex() for _ in range(84_000)]  # made-up items of 50 bytes
    texts = [f"text {i} {items[i * 40]}" for i in range(2000)]
    (part,) = text_slices(pa.array(texts))
    found = {(text, item, edits) for text, item, _, edits in decontamination.leaks(part, decontamination.index_items(items, 0.04))}
    assert found == {(i, i * 40, 0) for i in range(2000)}


def test_license_phrases_and_templates(spark, odd_docs):
    texts = [
        "Code: Licensed under the Apache License, Version 2.0.\nReleased under the MIT\nLicense.",
        "This is licensed under CC BY-NC 4.0.",
        "the mit-license, the mit license",
        "licensed under the Apache Licence, version 2.0",
    ]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[0].base_labels, rows[0].labels, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].score) == ("apache,mit", "apache,mit", 2, 4, 12, 1.0)
    assert (rows[1].base_labels, rows[1].labels, rows[1].first_word) == ("", "cc-by-nc", None)
    assert (rows[2].labels, rows[2].n_base, rows[2].score) == ("mit", 2, 0.5)
    assert (rows[3].labels, rows[3].score) == ("", 0.0)
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count()


def test_quality_counts_equal_brute_force(spark, odd_docs):
    repeated = prose(4, 12)
    texts = [prose(i, 100) for i in range(8)] + [f"{repeated}\n{prose(9, 60)}\n{repeated}\n\n\n{repeated}", "%%% a|b <c> ### " * 10, "short"]
    docs = documents(spark, texts).union(odd_docs)
    trusted = spark.createDataFrame([(i,) for i in range(8)], "doc_id long")
    rows = ngram_quality.score_quality(docs, trusted).collect()
    expected = Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(grams)
        covered = {i + k for i, gram in enumerate(grams) if often[gram] > 1 for k in range(8)}
        expected[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)] += 1
    assert Counter((r.doc_id, *(r[c] for c in ngram_quality.COUNTS)) for r in rows) == expected
    kept = {r.doc_id for r in rows if r.kept}
    assert set(range(8)) - {2, 4, 5, 6} <= kept and not kept & {9, 10}


def test_toxic_documents_are_recognised_by_unseen_forms(spark, odd_docs):
    """Made-up insults that share a stem; the scored texts use endings that training never showed."""
    texts = [prose(i, 60) + (f" vilgor{'abcdef'[i % 6]}e {prose(i + 900, 20)}" if i % 4 == 0 else "") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
    classifier = toxicity.fit_classifier(documents(spark, texts), labels)
    new = documents(spark, [f"{prose(i + 5000, 80)} {'vilgorzu' if i % 2 else ''} {prose(i, 9)}" for i in range(40)])
    right = sum(r.toxic == (r.doc_id % 2 == 1) for r in toxicity.score_toxicity(new, classifier).collect())
    assert right >= 36
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd_docs, classifier).collect())
    assert toxicity.drop_toxic(new, classifier).columns == new.columns
    untrained = toxicity.fit_classifier(new.limit(0), labels.limit(0))
    assert toxicity.score_toxicity(odd_docs, untrained).count() == odd_docs.count()


def test_repeated_chunks_are_merged_at_every_size(spark, monkeypatch):
    plans, stage = {}, line_chunks.stage

    def recorded(df, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        return stage(df, name)

    monkeypatch.setattr(line_chunks, "stage", recorded)
    shared = prose(1, 60)
    found = line_chunks.find_repeated_passages(documents(spark, [f"{prose(i + 2, 50)} {shared}" for i in range(3)])).collect()
    assert sorted((r.doc_id, r.first_doc_id, r.end - r.start) for r in found) == [(i, 0, len(shared)) for i in (1, 2)]
    assert "SortMergeJoin" in plans["shared-chunks"] and "BroadcastHashJoin" not in plans["shared-chunks"]


def test_agreement_of_texts_in_both_directions():
    a, b = b"x" + b"ab" * 400 + b"c" + b"q" * 300, b"yy" + b"ab" * 400 + b"d" + b"q" * 300
    assert line_chunks.agreement(a, b, 101, 102, 1) == 700 and line_chunks.agreement(a, b, 101, 102, -1) == 100
    assert line_chunks.agreement(a, b, 802, 803, 1) == 300 and line_chunks.agreement(a, b, 802, 803, -1) == 0
    assert line_chunks.agreement(a, b, 0, 0, -1) == line_chunks.agreement(a, b, len(a), len(b), 1) == 0


def test_toxicity_is_learned_from_every_labelled_document(spark, monkeypatch):
    """Made-up insults that only long documents show; the documents are dealt into several parts."""
    monkeypatch.setattr(toxicity, "PART_BYTES", 1 << 20)
    texts = [prose(i, 4000) + (" vilgorae" if i % 3 == 0 else "") for i in range(150)]
    assert min(len(text.encode()) for text in texts) > 20_000
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int")
    classifiers = [toxicity.fit_classifier(documents(spark, texts).repartition(n), labels) for n in (2, 5)]
    assert np.array_equal(classifiers[0].network.words, classifiers[1].network.words)
    new = documents(spark, [f"{prose(i + 5000, 80)} {'vilgorae' if i % 2 else ''} {prose(i, 9)}" for i in range(40)])
    assert sum(r.toxic == (r.doc_id % 2 == 1) for r in toxicity.score_toxicity(new, classifiers[0]).collect()) >= 36


def test_page_languages_combine_text_markup_and_host(spark):
    german, french = "der die und das nicht ein ist auch", "le la et les des un est aussi"
    docs = spark.createDataFrame([(german, "de"), (french, "fr"), (None, None)], "text string, lang string")
    page = lambda text, lang: f"<html lang='{lang}'><script>le la et</script><p>{text}</p></html>"
    rows = [(i, "http://a.example.de/x", page(german, "de")) for i in range(12)] + [(20 + i, "http://b.example.fr/", page(french, "fr")) for i in range(12)]
    rows += [(40, "http://a.example.de/y", "<html></html>"), (41, None, None), (42, "http://b.example.fr/z", page("", "fr"))]
    found = {r.page_id: r for r in languages.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs, ("de", "fr")).collect()}
    assert len(found) == len(rows)
    assert {found[i].language for i in (*range(12), 40)} == {"de"}
    assert {found[i].language for i in (*range(20, 32), 42)} == {"fr"}
    assert found[40].text_language is None and found[41].host == ""


def test_page_languages_are_those_of_the_documents(spark):
    words = {"it": "il gatto dorme sulla sedia della cucina", "en": "the cat sleeps on the chair in the kitchen"}
    docs = spark.createDataFrame([(text, lang) for lang, text in words.items()] * 20, "text string, lang string")
    pages = spark.createDataFrame([(i, f"https://{lang}.example/{i}", f"<p>{text}</p>") for i, (lang, text) in enumerate(words.items())], "page_id long, url string, html string")
    assert {r.page_id: r.language for r in languages.identify_languages(pages, docs).collect()} == {0: "it", 1: "en"}


@needs_vocabulary
def test_empty_tables_give_no_rows(spark, odd_docs):
    none = odd_docs.limit(0)
    results = [
        tokens.count_tokens(none, VOCABULARY),
        packing.pack_documents(none, VOCABULARY),
        sharding.shard_documents(none, [1.0]),
        near_duplicates.find_near_duplicates(none),
        line_chunks.remove_repeated_passages(none),
        licenses.scan_licenses(none),
        ngram_quality.score_quality(none, none.select("doc_id")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert tokens.count_tokens(odd_docs, VOCABULARY).count() == odd_docs.count()
