"""Address-space jobs compared with a sequential model on real tables."""

from __future__ import annotations

import json
import os
from collections import Counter

import duckdb
import pytest

from tagspark.plans import graph_jobs
from tests.graph_model import Model


def _load(folder, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    model = Model(_load(folder, "address_refs"), _load(folder, "address_nodes"))
    return folder, model


def test_reference_subtypes(spark, case):
    folder, m = case
    got = {(r.root, r.subtype) for r in graph_jobs.reference_subtypes(spark, folder).collect()}
    want = {(root, s) for root in ("i=31", "i=33", "i=40", "i=47") for s in m.subtypes(root)}
    assert got == want


def test_crawl_reachable(spark, case):
    folder, m = case
    ids, _ = m.dfs()
    got = [r.nodeid for r in graph_jobs.crawl_reachable(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == set(ids)


def test_crawl_skip_types(spark, case):
    folder, m = case
    ids, _ = m.dfs(skip={"ns=1;s=ValveType"})
    got = {r.nodeid for r in graph_jobs.crawl_skip_types(spark, folder).collect()}
    assert got == set(ids)


def test_crawl_tree_is_depth_first(spark, case):
    folder, m = case
    ids, parent = m.dfs()
    got = {r.nodeid: (r.id, r.parentid) for r in graph_jobs.crawl_tree(spark, folder).collect()}
    assert got == {n: (ids[n], parent[n]) for n in ids}


def test_edges_descendants_closure(spark, case):
    folder, m = case
    ids, _ = m.dfs()
    edges = m.edges(ids)
    got_edges = Counter(tuple(r) for r in graph_jobs.build_edges(spark, folder).collect())
    assert got_edges == Counter(edges)
    reach = m.reach(edges)
    got_desc = {r.nodeid: r.descendants for r in graph_jobs.descendants(spark, folder).collect()}
    assert got_desc == {n: (sorted(reach[i]) if reach.get(i) else None) for n, i in ids.items()}
    got_closure = Counter(tuple(r) for r in graph_jobs.transitive_closure(spark, folder).collect())
    assert got_closure == Counter(m.closure(edges))
    top = m.top(edges)
    got_top = [tuple(r) for r in graph_jobs.top_reference_type(spark, folder).collect()]
    assert got_top == ([top] if top else [])
    counts = graph_jobs.catalog_counts(spark, folder).collect()[0]
    closure = m.closure(edges)
    assert tuple(counts) == (len(ids), len(edges), len(closure), sum(1 for a, b, _ in closure if a == b))


def test_resolve_types(spark, case):
    folder, m = case
    ids, _ = m.dfs()
    td = m.type_def_reftypes()
    want = {}
    for n, i in ids.items():
        cands = [r for r in m.by_source[n] if r["reftype"] in td]
        last = max(cands, key=lambda r: r["ordinal"])["target"] if cands else None
        want[n] = (i, ids.get(last))
    got = {r.nodeid: (r.id, r.typeid) for r in graph_jobs.resolve_types(spark, folder).collect()}
    assert got == want


def test_fold_properties(spark, case):
    folder, m = case
    ids, _ = m.dfs()
    want = m.properties(ids)
    got = {r.nodeid: (json.loads(r.properties) if r.properties else None) for r in graph_jobs.fold_properties(spark, folder).collect()}
    assert got == want
    rows = graph_jobs.catalog_node_properties(spark, folder).collect()
    unfolded = {(r.nodeid, r.name): (r.prop_nodeid, None if r.value is None else json.loads(r.value)) for r in rows}
    expected = {(n, k): (v["nodeid"], v["value"]) for n, p in want.items() if p for k, v in p.items()}
    assert unfolded == expected


def test_cyclic_and_paths(spark, case):
    folder, m = case
    ids, parent = m.dfs()
    reach = m.reach(m.edges(ids))
    want = {}
    for n, i in ids.items():
        if i in reach.get(i, set()):
            want[n] = (i, sum(1 for c in reach[i] if i in reach.get(c, set())))
    got = {r.nodeid: (r.id, r.cycle_size) for r in graph_jobs.cyclic_nodes(spark, folder).collect()}
    assert got == want
    by_id = {i: n for n, i in ids.items()}

    def name(n):
        node = m.nodes.get(n)
        b = node["browsename"] if node else None
        bare = b.split(":", 1)[1] if b and ":" in b else b
        return bare or n

    def path(n):
        p = parent[n]
        return name(n) if p is None else path(by_id[p]) + "/" + name(n)

    got_paths = {r.nodeid: (r.depth, r.path) for r in graph_jobs.node_browse_paths(spark, folder).collect()}
    assert got_paths == {n: (path(n).count("/") if False else _depth(n, parent, by_id), path(n)) for n in ids}


def _depth(n, parent, by_id):
    d = 0
    while parent[n] is not None:
        n = by_id[parent[n]]
        d += 1
    return d


def test_browse_until(spark, case):
    folder, m = case
    starts = [n for n, v in m.nodes.items() if v["nodeclass"] == 1]
    visited = {n for n, v in m.nodes.items() if v["nodeclass"] == 2}
    want = set()
    for s in starts:
        seen = set()
        for r in m.by_source[s]:
            if r["target"] in visited or r["target"] in seen:
                break
            seen.add(r["target"])
            want.add((s, r["ordinal"], r["reftype"], r["target"]))
    got = {tuple(r) for r in graph_jobs.browse_until(spark, folder).collect()}
    assert got == want


def test_folder_tag_counts(spark, case):
    folder, m = case
    ids, _ = m.dfs()
    reach = m.reach(m.edges(ids))
    by_id = {i: n for n, i in ids.items()}
    want = {}
    for n, i in ids.items():
        node = m.nodes.get(n)
        if node and node["nodeclass"] == 1:
            kids = [m.nodes.get(by_id[c]) for c in reach.get(i, set())]
            var = [k for k in kids if k and k["nodeclass"] == 2]
            want[n] = (len(var), sum(1 for k in var if (k["accesslevel"] or 0) & 2))
    got = {r.nodeid: (r.variables, r.writable) for r in graph_jobs.folder_tag_counts(spark, folder).collect()}
    assert got == want
