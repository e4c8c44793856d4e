"""Depth-first numbering of an address space without a sequential search.

A depth-first search enters a node along the smallest path of reference
ordinals that leads to it. `short_paths` finds these paths directly, one level
per round, and is all that most address spaces need. What is deeper is settled
by `number_deep`: it starts from any spanning tree, numbers it, and moves each
node to the reference that comes first in this numbering, until no node moves.
A numbering takes about twice as many rounds as the tree's depth has binary
digits, and no column grows with the depth.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagspark.operators import graph
from tagspark.session import stored

# Longest paths that are stored and compared as such.
PATH_LEVELS = 16
# The node above the roots, with the roots as its children; no node id looks like it.
ABOVE = "(roots)"
# References of one node that are summed up in one task.
SUMMED_ORDINALS = 4096


def first_edges(refs: DataFrame, roots: list[str], skip_types: list[str], follow: DataFrame | None) -> DataFrame:
    """`parent, nodeid, ordinal`: the first followed reference between each two nodes, and one to each root."""
    if follow is None:
        follow = graph.followed_references(refs)
    starts = refs.sparkSession.createDataFrame([(ABOVE, r, i) for i, r in enumerate(roots)], "source string, target string, ordinal int")
    edges = follow.select("source", "target", "ordinal").unionByName(starts)
    if skip_types:
        edges = graph.prune_nodes(edges, graph.skipped_nodes(refs, skip_types))
    return stored(edges.groupBy(F.col("source").alias("parent"), F.col("target").alias("nodeid")).agg(F.min("ordinal").alias("ordinal")))


def short_paths(edges: DataFrame) -> DataFrame | None:
    """`nodeid, parent, path`: smallest ordinal path to each node, or None if that takes more than `PATH_LEVELS` rounds."""
    state = changed = None
    for _ in range(PATH_LEVELS):
        if changed is None:
            found = edges.where(F.col("parent") == ABOVE).select("nodeid", "parent", F.array("ordinal").alias("path"))
        else:
            found = changed.select(F.col("nodeid").alias("parent"), "path").join(edges, "parent")
            found = found.select("nodeid", "parent", F.concat("path", F.array("ordinal")).alias("path"))
        best = found.groupBy("nodeid").agg(F.min(F.struct("path", "parent")).alias("b")).select("nodeid", "b.parent", "b.path")
        if changed is None:
            state = changed = stored(best)
            continue
        old = state.select("nodeid", F.col("path").alias("_old"))
        changed = best.join(old, "nodeid", "left").where(F.col("_old").isNull() | (F.col("path") < F.col("_old"))).drop("_old")
        changed = stored(changed)
        if changed.isEmpty():
            return state
        state = stored(state.join(changed.select("nodeid"), "nodeid", "left_anti").unionByName(changed))
    return None


def nearest_tree(edges: DataFrame) -> DataFrame:
    """`nodeid, parent`: a tree of fewest steps from the roots. Chains are crossed in jumps."""
    links = edges.select(F.col("parent").alias("nodeid"), F.col("nodeid").alias("target"))
    onward = stored(links.join(edges.select(F.col("parent").alias("target")).distinct(), "target", "left_semi").select("nodeid", "target"))
    ways, jumps = onward.withColumn("length", F.lit(1).cast("long")), []
    frontier = stored(edges.sparkSession.createDataFrame([(ABOVE, 0)], "nodeid string, steps long"))
    found = graph.Accumulated(frontier)
    while True:
        reached = frontier.join(ways, "nodeid").groupBy(F.col("target").alias("nodeid")).agg(F.min(F.col("steps") + F.col("length")).alias("steps"))
        known = found.frame().groupBy("nodeid").agg(F.min("steps").alias("_known"))
        nearer = reached.join(known, "nodeid", "left").where(F.col("_known").isNull() | (F.col("steps") < F.col("_known"))).drop("_known")
        frontier = stored(nearer)
        if frontier.isEmpty():
            break
        found.add(frontier)
        if not (jumps and jumps[-1].isEmpty()):
            jumps.append(graph.longer_jump(onward, jumps))
            ways = ways.unionByName(jumps[-1].withColumn("length", F.lit(2 ** len(jumps)).cast("long")))
    steps = found.frame().groupBy(F.col("nodeid").alias("parent")).agg(F.min("steps").alias("steps"))
    return edges.join(steps, "parent").groupBy("nodeid").agg(F.min_by("parent", F.struct("steps", "ordinal", "parent")).alias("parent"))


def along_tree(tree: DataFrame, value: str, upwards: bool) -> DataFrame:
    """Sum `value` over each node's subtree (`upwards`) or over its path from the root; `tree` has nodeid, parent and `value`.

    Each round reaches twice as far: a node takes over what the node 1, 2, 4,
    ... levels above it (below it) has summed up so far.
    """
    state = tree.select("nodeid", F.col("parent").alias("far"), value)
    while True:
        above = state.select(F.col("nodeid").alias("far"), F.col("far").alias("_farther"), F.col(value).alias("_more"))
        linked = state.join(above, "far", "left")
        if upwards:
            more = state.groupBy(F.col("far").alias("nodeid")).agg(F.sum(value).alias("_sum"))
            linked = linked.drop("_more").join(more, "nodeid", "left").withColumnRenamed("_sum", "_more")
        state = stored(linked.select("nodeid", F.col("_farther").alias("far"), (F.col(value) + F.coalesce("_more", F.lit(0))).alias(value)))
        if state.where(F.col("far").isNotNull()).isEmpty():
            return state.select("nodeid", value)


def nodes_before(edges: DataFrame) -> DataFrame:
    """Adds `before`: the sum of `size` over the same parent's references with smaller ordinals."""
    blocks = edges.withColumn("_block", F.floor(F.col("ordinal") / SUMMED_ORDINALS))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = blocks.groupBy("parent", "_block").agg(F.sum("size").alias("size"))
    sums = sums.select("parent", "_block", before(Window.partitionBy("parent").orderBy("_block")).alias("_earlier"))
    within = blocks.withColumn("_within", before(Window.partitionBy("parent", "_block").orderBy("ordinal")))
    return within.join(sums, ["parent", "_block"]).withColumn("before", F.col("_within") + F.col("_earlier")).drop("_block", "_within", "_earlier")


def number_deep(edges: DataFrame) -> DataFrame:
    """`nodeid, id, parent`: depth-first numbers from 1 of all nodes below `ABOVE`, at any depth."""
    tree = stored(nearest_tree(edges))
    reached = tree.select(F.col("nodeid").alias("parent")).unionByName(edges.sparkSession.createDataFrame([(ABOVE,)], "parent string"))
    edges = stored(edges.join(reached, "parent", "left_semi"))
    while True:
        sizes = along_tree(tree.withColumn("size", F.lit(1).cast("long")), "size", upwards=True)
        held = tree.join(sizes, "nodeid")
        weighed = edges.join(held, ["nodeid", "parent"], "left").withColumn("in_tree", F.col("size").isNotNull()).na.fill(0, ["size"])
        placed = stored(nodes_before(weighed))
        steps = placed.where("in_tree").select("nodeid", "parent", (F.col("before") + 1).alias("id"))
        numbers = along_tree(steps, "id", upwards=False)
        # A reference's place is where its target would come if it were a leaf there. At
        # equal places the leaf of the deeper node, which has the higher number, is first.
        starts = numbers.select(F.col("nodeid").alias("parent"), F.col("id").alias("_from"))
        place = F.struct((F.coalesce("_from", F.lit(0)) + F.col("before")).alias("at"), (-F.coalesce("_from", F.lit(0))).alias("depth"), "ordinal")
        first = placed.join(starts, "parent", "left").groupBy("nodeid").agg(F.min_by(F.struct("parent", "in_tree"), place).alias("f"))
        moved = stored(first.select("nodeid", "f.parent", "f.in_tree"))
        if moved.where(~F.col("in_tree")).isEmpty():
            return numbers.join(tree, "nodeid").select("nodeid", "id", "parent")
        tree = moved.select("nodeid", "parent")


def spanning_tree(
    refs: DataFrame, roots: Iterable[str] = graph.CRAWL_ROOTS, skip_types: Iterable[str] = (), follow: DataFrame | None = None
) -> DataFrame:
    """`nodeid, id, parentid`: depth-first pre-order numbering from 1 and the id
    of the node each one was first entered from (NULL for the roots).

    `follow` may pass in already computed `followed_references(refs)`.
    """
    edges = first_edges(refs, list(roots), list(skip_types), follow)
    paths = short_paths(edges)
    numbered = number_deep(edges) if paths is None else graph.rank_rows(paths, "path")
    parents = numbered.select(F.col("nodeid").alias("parent"), F.col("id").alias("parentid"))
    return stored(numbered.join(parents, "parent", "left").select("nodeid", "id", "parentid"))
