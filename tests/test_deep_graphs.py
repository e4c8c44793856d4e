"""Searches and closures on deep graphs: few rounds, and the results of a sequential search."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tagspark.operators import depth_first, graph

REFS = "source string, target string, reftype string, ordinal int"


@pytest.fixture()
def rounds(monkeypatch):
    """Counts the tables that a loop writes."""
    count, cut = [0], graph.stored

    def counted(df):
        count[0] += 1
        return cut(df)

    monkeypatch.setattr(graph, "stored", counted)
    monkeypatch.setattr(depth_first, "stored", counted)
    return count


def reach(edges, starts):
    children = defaultdict(list)
    for a, b in edges:
        children[a].append(b)
    seen, stack = set(starts), list(starts)
    while stack:
        for child in children[stack.pop()]:
            if child not in seen:
                seen.add(child)
                stack.append(child)
    return seen


def refs_of(spark, edges):
    return spark.createDataFrame([(a, b, "i=35", i) for i, (a, b) in enumerate(edges)], REFS)


def test_long_chain_is_searched_in_few_rounds(spark, rounds):
    chain = [("i=86", "n0"), *((f"n{i}", f"n{i + 1}") for i in range(1000))]
    leaves = [(f"n{i}", f"leaf{i}") for i in range(0, 1000, 3)]  # chains count although their nodes have leaves too
    back = [("n900", "n10"), ("lost", "n5"), ("lost", "lost2")]
    edges = chain + leaves + back
    found = [r.nodeid for r in graph.reachable(refs_of(spark, edges), ["i=86"], follow=refs_of(spark, edges)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == reach(edges, ["i=86"])
    assert rounds[0] <= 2 * 20 + 4  # twenty rounds of a step and a jump


@pytest.mark.parametrize("seed", range(4))
def test_search_equals_a_sequential_one(spark, monkeypatch, seed):
    monkeypatch.setattr(graph, "SHALLOW_ROUNDS", 1)  # jump from the first round on
    rng = random.Random(seed)
    names = [f"n{i}" for i in range(60)]
    edges = list({(rng.choice(names), rng.choice(names)) for _ in range(62)})
    roots = ["n0", "n1", "absent"]
    found = [r.nodeid for r in graph.reachable(refs_of(spark, edges), roots, follow=refs_of(spark, edges)).collect()]
    assert sorted(found) == sorted(reach(edges, roots))


def pairs_of(edges):
    return {(a, c) for a in {a for a, _ in edges} for c in reach(edges, [b for x, b in edges if x == a])}


def test_closure_of_a_long_chain_takes_few_rounds(spark, rounds):
    edges = [(i, i + 1) for i in range(300)] + [(150, 150), (290, 280), (5, 5000), (5, 5000)]
    found = [tuple(r) for r in graph.reachable_pairs(spark.createDataFrame(edges, "parentid long, childid long")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == pairs_of(edges)
    assert rounds[0] <= 12


@pytest.mark.parametrize("seed", range(4))
def test_closure_equals_a_sequential_one(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(25), rng.randrange(25)) for _ in range(30)]
    found = [tuple(r) for r in graph.reachable_pairs(spark.createDataFrame(edges, "parentid long, childid long")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == pairs_of(edges)


def numbered(edges, roots):
    """Depth-first numbers and parents' numbers; edges in the order of their ordinals."""
    children = defaultdict(list)
    for a, b in edges:
        children[a].append(b)
    ids, parents, stack = {}, {}, [(r, None) for r in reversed(roots)]
    while stack:
        node, parent = stack.pop()
        if node not in ids:
            ids[node], parents[node] = len(ids) + 1, parent
            stack += [(child, ids[node]) for child in reversed(children[node])]
    return {n: (ids[n], parents[n]) for n in ids}


def tangled(graphs: int) -> tuple[list[tuple[str, str]], list[str]]:
    """Several random graphs side by side, with two roots each."""
    rng = random.Random(8)
    edges = [(f"{g}.{rng.randrange(14)}", f"{g}.{rng.randrange(14)}") for g in range(graphs) for _ in range(24)]
    return edges, [f"{g}.{root}" for g in range(graphs) for root in (0, 1)]


def numbers_of(refs, roots):
    return {r.nodeid: (r.id, r.parentid) for r in depth_first.spanning_tree(refs, roots, follow=refs).collect()}


def test_short_paths_number_like_a_sequential_search(spark):
    edges, roots = tangled(20)
    assert numbers_of(refs_of(spark, edges), roots) == numbered(edges, roots)


def test_deep_graph_is_numbered_in_few_rounds(spark, monkeypatch, rounds):
    monkeypatch.setattr(depth_first, "PATH_LEVELS", 2)
    monkeypatch.setattr(depth_first, "SUMMED_ORDINALS", 4)
    edges, roots = tangled(2)
    edges += [(f"n{i}", f"n{i + 1}") for i in range(60)] + [(f"n{i}", f"leaf{i}") for i in range(0, 60, 7)]
    assert numbers_of(refs_of(spark, edges), [*roots, "n0", "absent"]) == numbered(edges, [*roots, "n0", "absent"])
    assert rounds[0] <= 75
