"""The corpus pipeline, stage by stage, on the small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tagspark.llm import decontamination, jobs, near_duplicates
from tagspark.llm.tables import stage

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")
def test_every_stage_takes_effect_on_what_the_one_before_kept(spark, small_dir):
    docs = jobs.table(spark, small_dir, "documents")
    labels = jobs.table(spark, small_dir, "labels").where(~jobs.held_out())
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    clean = {r.doc_id for r in labels.where("toxic = 0").collect()}
    before, columns = {r.doc_id: r.text or "" for r in docs.collect()}, docs.columns
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = stage(function(spark, docs, small_dir), "test")
        assert docs.columns == columns
        rows = {r.doc_id: r.text or "" for r in docs.collect()}
        assert rows.keys() <= before.keys()
        if name == "toxicity":
            assert len(toxic & rows.keys()) <= 0.2 * len(toxic)
            assert len(clean & rows.keys()) >= 0.9 * len(clean)
        if name == "line dedup":
            assert rows.keys() == before.keys()
            assert all(len(text) <= len(before[doc]) for doc, text in rows.items())
        else:
            assert all(text == before[doc] for doc, text in rows.items())
        before = rows
    assert near_duplicates.find_near_duplicates(docs).where("doc_id <> class_id").isEmpty()
    assert decontamination.find_benchmark_leaks(docs, jobs.table(spark, small_dir, "benchmark")).isEmpty()
    packed = corpus_pipeline.pack_sequences(spark, docs, small_dir).collect()
    assert {r.doc_id for r in packed} == before.keys()
