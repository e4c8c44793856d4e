"""Stored catalogs and catalog reports compared with the sequential model."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from tagspark.model import CATALOG_NODE_SCHEMA
from tagspark.plans import graph_jobs, model_jobs
from tests.graph_model import Model


def _load(folder, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return folder, Model(_load(folder, "address_refs"), _load(folder, "address_nodes"))


def test_type_instance_counts(spark, case):
    folder, m = case
    ids, _ = m.dfs()
    td = m.type_def_reftypes()
    by_id = {i: n for n, i in ids.items()}
    want = Counter()
    for n in ids:
        cands = [r for r in m.by_source[n] if r["reftype"] in td]
        if cands:
            t = ids.get(max(cands, key=lambda r: r["ordinal"])["target"])
            if t is not None:
                want[t] += 1
    got = {r.typeid: (r.type_nodeid, r.instances) for r in graph_jobs.type_instance_counts(spark, folder).collect()}
    assert got == {t: (by_id[t], c) for t, c in want.items()}


def test_duplicate_edges(spark, case):
    folder, m = case
    ids, _ = m.dfs()
    pairs = Counter((a, b) for a, b, _ in m.closure(m.edges(ids)))
    got = {(r.parentid, r.childid): r.n for r in graph_jobs.catalog_duplicate_edges(spark, folder).collect()}
    assert got == {k: v for k, v in pairs.items() if v > 1}


def test_written_catalog(spark, case, scratch_dir):
    folder, m = case
    ids, parent = m.dfs()
    built = graph_jobs.crawl_to_catalog(spark, folder, out_dir=scratch_dir)
    assert built.nodes.schema.fieldNames() == CATALOG_NODE_SCHEMA.fieldNames()
    rows = built.nodes.collect()
    assert {r.nodeid: (r.id, r.parentid) for r in rows} == {n: (ids[n], parent[n]) for n in ids}
    edges = m.edges(ids)
    reach = m.reach(edges)
    assert {r.id: (list(r.descendants) if r.descendants is not None else None) for r in rows} == {
        i: (sorted(reach[i]) if reach.get(i) else None) for i in ids.values()
    }
    assert Counter(tuple(r) for r in built.edges.collect()) == Counter(m.closure(edges))


def test_model_file_catalog_matches_model_of_loaded_documents(spark, small_dir, scratch_dir):
    nodes, refs = model_jobs.model_address_space(spark, small_dir)
    m = Model([r.asDict() for r in refs.collect()], [r.asDict() for r in nodes.collect()])
    ids, parent = m.dfs()
    built = model_jobs.model_catalog(spark, small_dir, out_dir=scratch_dir)
    assert {r.nodeid: (r.id, r.parentid) for r in built.nodes.collect()} == {n: (ids[n], parent[n]) for n in ids}
    assert Counter(tuple(r) for r in built.edges.collect()) == Counter(m.closure(m.edges(ids)))
