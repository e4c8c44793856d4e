"""Traversals of the address space as iterated joins.

The address space is a directed multigraph: `refs` rows (source, target,
reftype, ordinal), where `ordinal` orders the references of one source and
reference types are nodes themselves. Every traversal here is a frontier loop
held by the Spark driver: each round joins the newly reached nodes with the
references, removes what is already known with an anti-join, and cuts the
lineage with a checkpoint in the shared checkpoint folder; rows found in
earlier rounds are never rewritten, and no round collects data to the driver.
Searches jump along chains and closures double their reach, so that a deep
graph takes few rounds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagspark.model import (
    HAS_PROPERTY,
    HAS_SUBTYPE,
    HAS_TYPE_DEFINITION,
    HIERARCHICAL_REFERENCES,
    OBJECTS_FOLDER,
    TYPES_FOLDER,
)
from tagspark.operators.joins import join_small
from tagspark.session import cut_lineage, stored

CRAWL_ROOTS = (TYPES_FOLDER, OBJECTS_FOLDER)
NUMERIC_STANDARD_ID = r"^i=[0-9]+$"
# Rounds whose results are kept as separate checkpointed parts before they
# are compacted into one; bounds the width of the plans a loop builds.
PARTS_BEFORE_COMPACTION = 32
# Rounds after which a search begins to build jumps along chains; most
# address spaces are searched by then.
SHALLOW_ROUNDS = 6


class Accumulated:
    """Rows found by a frontier loop, kept as the checkpointed result of each round.

    Each round adds only its new rows, so nothing already found is rewritten;
    every `PARTS_BEFORE_COMPACTION` rounds the parts are merged into one.
    """

    def __init__(self, first: DataFrame):
        self.parts = [first]

    def add(self, part: DataFrame) -> None:
        self.parts.append(part)
        if len(self.parts) >= PARTS_BEFORE_COMPACTION:
            self.parts = [stored(self.frame())]

    def frame(self) -> DataFrame:
        out = self.parts[0]
        for part in self.parts[1:]:
            out = out.unionByName(part)
        return out


def _ids_frame(refs: DataFrame, ids: Iterable[str], column: str) -> DataFrame:
    spark = refs.sparkSession
    return spark.createDataFrame([(i,) for i in ids], f"{column} string")


def subtypes(refs: DataFrame, roots: DataFrame | Iterable[str]) -> DataFrame:
    """`root, subtype`: each root with itself and everything below it along HasSubtype.

    Cycles end; a subtype reached twice appears once.
    """
    if not isinstance(roots, DataFrame):
        roots = _ids_frame(refs, roots, "root")
    down = stored(
        refs.where(F.col("reftype") == HAS_SUBTYPE).select(F.col("source").alias("subtype"), F.col("target").alias("child")).distinct()
    )
    frontier = stored(roots.select("root", F.col("root").alias("subtype")).distinct())
    found = Accumulated(frontier)
    while True:
        step = frontier.join(down, "subtype").select("root", F.col("child").alias("subtype")).distinct()
        step = stored(step.join(found.frame(), ["root", "subtype"], "left_anti"))
        if step.isEmpty():
            return found.frame()
        found.add(step)
        frontier = step


def subtype_set(refs: DataFrame, root: str) -> DataFrame:
    """`reftype`: the root reference type and all its subtypes."""
    return subtypes(refs, [root]).select(F.col("subtype").alias("reftype"))


def type_definition_reftypes(refs: DataFrame) -> DataFrame:
    """Reference types that carry a type definition: HasTypeDefinition and its
    numeric namespace-0 subtypes (subtypes in other namespaces are ordinary)."""
    return subtype_set(refs, HAS_TYPE_DEFINITION).where(F.col("reftype").rlike(NUMERIC_STANDARD_ID))


def followed_references(refs: DataFrame, type_reftypes: DataFrame | None = None) -> DataFrame:
    """References a crawl follows: all but HasProperty and type definitions."""
    if type_reftypes is None:
        type_reftypes = type_definition_reftypes(refs)
    return join_small(refs.where(F.col("reftype") != HAS_PROPERTY), type_reftypes, "reftype", "left_anti")


def browse(refs: DataFrame, starts: DataFrame) -> DataFrame:
    """One hop of forward hierarchical references (HierarchicalReferences and
    its subtypes) from each start node (`node_id` column); targets of any class,
    with or without a node row."""
    hierarchical = subtype_set(refs, HIERARCHICAL_REFERENCES)
    from_starts = refs.join(starts.select(F.col("node_id").alias("source")).distinct(), "source", "left_semi")
    return join_small(from_starts, hierarchical, "reftype", "left_semi").select("source", "ordinal", "reftype", "target")


def browse_until(refs: DataFrame, starts: DataFrame, visited: DataFrame) -> DataFrame:
    """Each start's references in ordinal order, cut at the first rejected one.

    A reference is rejected when its target is in `visited` (`nodeid` column)
    or repeats the target of an earlier reference of the same start. Only the
    accepted prefix is returned. The cut is a minimum per start, so a start
    with very many references is never sorted in one task.
    """
    rows = refs.join(starts.select(F.col("nodeid").alias("source")).distinct(), "source", "left_semi")
    seen = visited.select(F.col("nodeid").alias("target")).distinct().withColumn("_visited", F.lit(True))
    rows = rows.join(seen, "target", "left")
    by_target = Window.partitionBy("source", "target").orderBy("ordinal")
    rows = rows.withColumn("_repeat", F.row_number().over(by_target) > 1)
    rejected = rows.where(F.col("_visited").eqNullSafe(True) | F.col("_repeat"))
    cuts = rejected.groupBy("source").agg(F.min("ordinal").alias("_cut"))
    accepted = join_small(rows, cuts, "source", "left").where(F.col("_cut").isNull() | (F.col("ordinal") < F.col("_cut")))
    return accepted.select("source", "ordinal", "reftype", "target")


def node_types(refs: DataFrame) -> DataFrame:
    """`nodeid, typeid`: target of each node's smallest-ordinal reference whose
    type is HasTypeDefinition or any subtype of it."""
    any_type_ref = subtype_set(refs, HAS_TYPE_DEFINITION)
    return (
        refs.join(any_type_ref, "reftype", "left_semi")
        .groupBy("source")
        .agg(F.min_by("target", "ordinal").alias("type_nodeid"))
        .select(F.col("source").alias("nodeid"), "type_nodeid")
    )


def skipped_nodes(refs: DataFrame, skip_types: Iterable[str]) -> DataFrame:
    """`nodeid`: nodes whose type (see `node_types`) is one of `skip_types`."""
    skip = _ids_frame(refs, skip_types, "type_nodeid")
    return node_types(refs).join(skip, "type_nodeid", "left_semi").select("nodeid")


def prune_nodes(edges: DataFrame, skipped: DataFrame) -> DataFrame:
    """Drop references into and out of skipped nodes, so a traversal neither
    keeps nor follows them."""
    return edges.join(skipped.select(F.col("nodeid").alias("target")), "target", "left_anti").join(
        skipped.select(F.col("nodeid").alias("source")), "source", "left_anti"
    )


def reachable(
    refs: DataFrame, roots: Iterable[str] = CRAWL_ROOTS, skip_types: Iterable[str] = (), follow: DataFrame | None = None
) -> DataFrame:
    """`nodeid`: every node reachable from the roots along followed references,
    roots included, each once; targets without a node row count.

    `follow` may pass in already computed `followed_references(refs)`.
    """
    roots = list(roots)
    skip_types = list(skip_types)
    if follow is None:
        follow = followed_references(refs)
    root_df = _ids_frame(refs, roots, "nodeid")
    if skip_types:
        skipped = skipped_nodes(refs, skip_types)
        follow = prune_nodes(follow, skipped)
        root_df = root_df.join(skipped, "nodeid", "left_anti")
    edges = stored(follow.select(F.col("source").alias("nodeid"), "target").distinct())
    # Most nodes lead nowhere; they are attached at the end and take no part in the rounds.
    onward = stored(edges.join(edges.select(F.col("nodeid").alias("target")).distinct(), "target", "left_semi").select("nodeid", "target"))
    frontier = stored(root_df.distinct())
    found = Accumulated(frontier)
    jumps, rounds = [], 0
    while True:
        ways = onward
        for jump in jumps:
            ways = ways.unionByName(jump)
        step = frontier.join(ways, "nodeid").select(F.col("target").alias("nodeid")).distinct()
        step = stored(step.join(found.frame(), "nodeid", "left_anti"))
        if step.isEmpty():
            last = edges.join(found.frame(), "nodeid", "left_semi").select(F.col("target").alias("nodeid"))
            return found.frame().unionByName(last).distinct()
        found.add(step)
        frontier = step
        rounds += 1
        if rounds >= SHALLOW_ROUNDS and not (jumps and jumps[-1].isEmpty()):
            jumps.append(longer_jump(onward, jumps))


def longer_jump(onward: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """`nodeid, target`: where each node's chain of single successors leads in 2, 4, 8, ... steps.

    The n-th jump joins the one before with itself. Followed together, the
    jumps of n rounds reach everything within 2^n steps along a chain.
    """
    if jumps:
        half = jumps[-1]
    else:
        half = onward.groupBy("nodeid").agg(F.min("target").alias("target"), F.count("*").alias("n")).where("n = 1").drop("n")
    then = half.select(F.col("nodeid").alias("target"), F.col("target").alias("_end"))
    return stored(half.join(then, "target").select("nodeid", F.col("_end").alias("target")))


def rank_rows(df: DataFrame, order: str, name: str = "id") -> DataFrame:
    """Add a 1-based rank by a unique ordering column, without a global window.

    Rows are range-partitioned and sorted, materialised once, and each
    partition adds the row counts of the partitions before it (one small row
    per partition reaches the driver).
    """
    return number_ordered(df.repartitionByRange(order).sortWithinPartitions(order), name)


def number_ordered(df: DataFrame, name: str = "id") -> DataFrame:
    """Number the rows of a range-partitioned and sorted DataFrame from 1, in its order."""
    ordered = cut_lineage(df)
    pid = F.spark_partition_id()
    counts = ordered.groupBy(pid.alias("pid")).count().collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["pid"]):
        offsets[row["pid"]] = running
        running += row["count"]
    if not offsets:
        return ordered.withColumn(name, F.lit(None).cast("long"))
    offset_map = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return ordered.withColumn(name, (offset_map[pid] + position + 1).cast("long"))


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """`parentid, childid`: every pair joined by one or more edges (types ignored).

    Each round doubles the distance that is covered: pairs exactly 2^n steps
    apart are joined with all pairs found so far, which gives every pair up to
    2^(n+1) steps apart, in a tree exactly once. A graph of any depth takes
    about as many rounds as its depth has binary digits. A node on a cycle
    pairs with itself.
    """
    direct = stored(edges.select("parentid", "childid").distinct().withColumn("steps", F.lit(1).cast("long")))
    found, covered = Accumulated(direct), 1
    last = direct
    while True:
        halves = last.where(F.col("steps") == covered).select("parentid", F.col("childid").alias("mid"))
        rest = found.frame().select(F.col("parentid").alias("mid"), "childid", "steps")
        longer = halves.join(rest, "mid").groupBy("parentid", "childid").agg((F.min("steps") + covered).alias("steps"))
        longer = stored(longer.join(found.frame(), ["parentid", "childid"], "left_anti"))
        if longer.isEmpty():
            return found.frame().select("parentid", "childid")
        found.add(longer)
        last, covered = longer, 2 * covered
