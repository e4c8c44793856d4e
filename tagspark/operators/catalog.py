"""The node catalog and edge table built from a crawl of the address space.

A crawl numbers the reachable nodes in depth-first order (`depth_first.spanning_tree`),
moves type definitions into `typeid`, folds HasProperty children into a JSON
`properties` column, turns the other followed references into integer edges,
and optionally adds descendant lists and the transitive closure.

Lookups by reference type touch only a handful of distinct keys, while the
reference table has many rows per key; those lookups broadcast the small side
after checking its row count, and fall back to a shuffle join above the limit.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspark.functions.nodeid import bare_name
from tagspark.model import (
    ACCESS_WRITE_BIT,
    CATALOG_EDGE_SCHEMA,
    CATALOG_NODE_SCHEMA,
    HAS_PROPERTY,
    NODECLASS_OBJECT,
    NODECLASS_VARIABLE,
    RAW_NODE_SCHEMA,
)
from tagspark.operators import depth_first, graph
from tagspark.operators.joins import join_small
from tagspark.session import cut_lineage

def crawl_tree(refs: DataFrame, skip_types: Iterable[str] = (), follow: DataFrame | None = None) -> DataFrame:
    """`nodeid, id, parentid`: depth-first numbering from Types, then Objects."""
    return depth_first.spanning_tree(refs, graph.CRAWL_ROOTS, skip_types, follow)


def resolve_types(tree: DataFrame, refs: DataFrame, type_reftypes: DataFrame | None = None) -> DataFrame:
    """`nodeid, id, typeid`: crawl id of the target of each node's greatest-ordinal
    type-definition reference; NULL when none or the target was not crawled.

    `type_reftypes` may pass in already computed `graph.type_definition_reftypes(refs)`.
    """
    if type_reftypes is None:
        type_reftypes = graph.type_definition_reftypes(refs)
    type_refs = join_small(refs, type_reftypes, "reftype", "left_semi")
    last_type = type_refs.groupBy("source").agg(F.max_by("target", "ordinal").alias("type_nodeid"))
    ids = tree.select(F.col("nodeid").alias("type_nodeid"), F.col("id").alias("typeid"))
    typed = last_type.join(ids, "type_nodeid", "inner").select(F.col("source").alias("nodeid"), "typeid")
    return tree.select("nodeid", "id").join(typed, "nodeid", "left").select("nodeid", "id", "typeid")


def fold_properties(tree: DataFrame, refs: DataFrame, nodes: DataFrame) -> DataFrame:
    """`nodeid, properties`: JSON object name -> {"nodeid", "value"} of each node's
    HasProperty children that have a node row; the greatest ordinal wins a
    repeated name; NULL when a node has none."""
    props = (
        refs.where(F.col("reftype") == HAS_PROPERTY)
        .join(tree.select(F.col("nodeid").alias("source")), "source", "left_semi")
        .join(nodes.select(F.col("nodeid").alias("target"), "browsename", "value"), "target", "inner")
        .select("source", "ordinal", "target", bare_name(F.col("browsename")).alias("name"), "value")
    )
    one_per_name = props.groupBy("source", "name").agg(
        F.max_by(F.struct("target", "value"), "ordinal").alias("p")
    )
    entry = F.struct(
        F.col("name"),
        F.struct(F.col("p.target").alias("nodeid"), F.try_parse_json(F.col("p.value")).alias("value")),
    )
    folded = one_per_name.groupBy("source").agg(
        F.to_json(F.map_from_entries(F.collect_list(entry)), {"ignoreNullFields": "false"}).alias("properties")
    )
    return tree.select("nodeid").join(folded.withColumnRenamed("source", "nodeid"), "nodeid", "left")


def build_edges(tree: DataFrame, refs: DataFrame, follow: DataFrame | None = None) -> DataFrame:
    """`parentid, childid, referenceid`: one edge per followed reference between
    crawled nodes; parallel edges and edges back to earlier nodes are kept.

    `follow` may pass in already computed `graph.followed_references(refs)`.
    """
    if follow is None:
        follow = graph.followed_references(refs)
    ids = tree.select("nodeid", "id")
    with_ends = follow.join(ids.select(F.col("nodeid").alias("source"), F.col("id").alias("parentid")), "source").join(
        ids.select(F.col("nodeid").alias("target"), F.col("id").alias("childid")), "target"
    )
    reftype_ids = (
        follow.select("reftype").distinct().join(ids.select(F.col("nodeid").alias("reftype"), F.col("id").alias("referenceid")), "reftype")
    )
    return join_small(with_ends, reftype_ids, "reftype", "left").select("parentid", "childid", "referenceid")


def descendants(tree: DataFrame, pairs: DataFrame) -> DataFrame:
    """`nodeid, id, descendants`: sorted ids reachable from each node; NULL for leaves."""
    lists = pairs.groupBy("parentid").agg(F.sort_array(F.collect_list("childid")).alias("descendants"))
    return tree.select("nodeid", "id").join(lists.withColumnRenamed("parentid", "id"), "id", "left").select(
        "nodeid", "id", "descendants"
    )


def top_reference_type(edges: DataFrame) -> DataFrame:
    """`referenceid, edge_count`: the most frequent non-NULL reference type of the
    direct edges (ties: smallest id); no row when all are NULL."""
    return (
        edges.where(F.col("referenceid").isNotNull())
        .groupBy("referenceid")
        .agg(F.count(F.lit(1)).alias("edge_count"))
        .orderBy(F.desc("edge_count"), F.asc("referenceid"))
        .limit(1)
    )


def transitive_closure(edges: DataFrame, pairs: DataFrame, top: DataFrame) -> DataFrame:
    """Direct edges plus one edge labelled with the top reference type for every
    reachable pair that has no direct edge (self pairs on cycles included)."""
    direct = edges.select("parentid", "childid", "referenceid")
    missing = pairs.join(direct.select("parentid", "childid").distinct(), ["parentid", "childid"], "left_anti")
    label = top.select("referenceid").first()
    if label is None:
        return direct
    added = missing.select("parentid", "childid", F.lit(label["referenceid"]).cast("long").alias("referenceid"))
    return direct.unionByName(added)


def catalog_counts(tree: DataFrame, edges: DataFrame, closure: DataFrame) -> DataFrame:
    """One row: nodes, direct edges, edges after closure, and self-edges."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    parts = (
        tree.select(one.alias("nodes"), zero.alias("direct_edges"), zero.alias("closure_edges"), zero.alias("self_edges"))
        .unionByName(edges.select(zero.alias("nodes"), one.alias("direct_edges"), zero.alias("closure_edges"), zero.alias("self_edges")))
        .unionByName(
            closure.select(
                zero.alias("nodes"),
                zero.alias("direct_edges"),
                one.alias("closure_edges"),
                (F.col("parentid") == F.col("childid")).cast("long").alias("self_edges"),
            )
        )
    )
    return parts.agg(*[F.coalesce(F.sum(c), zero).cast("long").alias(c) for c in ["nodes", "direct_edges", "closure_edges", "self_edges"]])


def duplicate_edges(closure: DataFrame) -> DataFrame:
    """(parentid, childid) pairs that occur more than once, with their count."""
    return closure.groupBy("parentid", "childid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def node_properties(folded: DataFrame) -> DataFrame:
    """One row per node and property: nodeid, name, prop_nodeid, value (compact JSON; NULL for JSON null)."""
    entries = folded.where(F.col("properties").isNotNull()).select(
        "nodeid",
        F.explode(F.from_json("properties", "map<string, struct<nodeid: string, value: variant>>")).alias("name", "p"),
    )
    value = F.col("p.value")
    return entries.select(
        "nodeid",
        "name",
        F.col("p.nodeid").alias("prop_nodeid"),
        F.when(value.isNull() | F.is_variant_null(value), F.lit(None)).otherwise(F.to_json(value)).alias("value"),
    )


def cyclic_nodes(tree: DataFrame, pairs: DataFrame) -> DataFrame:
    """Nodes that reach themselves, with the size of their strongly connected set."""
    back = pairs.select(F.col("childid").alias("parentid"), F.col("parentid").alias("childid"))
    mutual = pairs.join(back, ["parentid", "childid"], "inner")
    sizes = mutual.groupBy("parentid").agg(F.count(F.lit(1)).alias("cycle_size"))
    return tree.select("nodeid", F.col("id").alias("parentid")).join(sizes, "parentid", "inner").select(
        "nodeid", F.col("parentid").alias("id"), "cycle_size"
    )


def type_instance_counts(types: DataFrame) -> DataFrame:
    """Per non-NULL typeid: the type's nodeid and its number of instances."""
    counts = types.where(F.col("typeid").isNotNull()).groupBy("typeid").agg(F.count(F.lit(1)).alias("instances"))
    names = types.select(F.col("id").alias("typeid"), F.col("nodeid").alias("type_nodeid"))
    return counts.join(names, "typeid", "left").select("typeid", "type_nodeid", "instances")


def browse_paths(tree: DataFrame, nodes: DataFrame) -> DataFrame:
    """`nodeid, depth, path`: browse names from the crawl root joined by '/'.

    Built level by level down the crawl tree (one round per level).
    """
    names = nodes.select("nodeid", bare_name(F.col("browsename")).alias("_name"))
    labelled = tree.join(names, "nodeid", "left").select(
        "nodeid",
        "id",
        "parentid",
        F.when(F.col("_name").isNull() | (F.col("_name") == ""), F.col("nodeid")).otherwise(F.col("_name")).alias("name"),
    )
    labelled = cut_lineage(labelled)
    level = labelled.where(F.col("parentid").isNull()).select("nodeid", "id", F.lit(0).alias("depth"), F.col("name").alias("path"))
    level = cut_lineage(level)
    done = graph.Accumulated(level)
    while True:
        children = labelled.where(F.col("parentid").isNotNull()).alias("c").join(
            level.alias("p"), F.col("c.parentid") == F.col("p.id")
        )
        nxt = cut_lineage(
            children.select(
                F.col("c.nodeid").alias("nodeid"),
                F.col("c.id").alias("id"),
                (F.col("p.depth") + 1).alias("depth"),
                F.concat(F.col("p.path"), F.lit("/"), F.col("c.name")).alias("path"),
            )
        )
        if nxt.isEmpty():
            return done.frame().select("nodeid", F.col("depth").cast("int").alias("depth"), "path")
        done.add(nxt)
        level = nxt


def folder_tag_counts(desc_pairs: DataFrame, tree: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per crawled Object node: its descendant variables and the writable ones."""
    attrs = tree.select("nodeid", "id").join(nodes.select("nodeid", "nodeclass", "accesslevel"), "nodeid", "left")
    objects = attrs.where(F.col("nodeclass") == NODECLASS_OBJECT).select("nodeid", F.col("id").alias("parentid"))
    variables = attrs.where(F.col("nodeclass") == NODECLASS_VARIABLE).select(
        F.col("id").alias("childid"),
        (F.coalesce(F.col("accesslevel"), F.lit(0)).bitwiseAND(ACCESS_WRITE_BIT) != 0).alias("writable"),
    )
    counted = (
        desc_pairs.join(variables, "childid", "inner")
        .groupBy("parentid")
        .agg(F.count(F.lit(1)).alias("variables"), F.count_if("writable").alias("writable"))
    )
    return objects.join(counted, "parentid", "left").select(
        "nodeid",
        F.coalesce(F.col("variables"), F.lit(0)).cast("long").alias("variables"),
        F.coalesce(F.col("writable"), F.lit(0)).cast("long").alias("writable"),
    )


def _flag(c: str):
    return F.col(c).cast("int")


def build_nodes(tree: DataFrame, nodes: DataFrame, types: DataFrame, properties: DataFrame, desc: DataFrame | None = None) -> DataFrame:
    """The 30-column node catalog.

    Attributes come from the node table (left join: a crawled target without a
    row still gets a catalog row); flags become 0/1, the value attribute UTF-8
    JSON bytes, array dimensions text such as `[2, 3]`, and the sampling
    interval a truncated integer. Numbers that exceed 32 bits become NULL;
    unused columns are typed NULLs.
    """
    raw = nodes.select(*RAW_NODE_SCHEMA.fieldNames())
    base = tree.select("nodeid", "id", "parentid").join(raw, "nodeid", "left")
    base = base.join(types.select("nodeid", "typeid"), "nodeid", "left").join(properties.select("nodeid", "properties"), "nodeid", "left")
    if desc is not None:
        base = base.join(desc.select("nodeid", "descendants"), "nodeid", "left")
    else:
        base = base.withColumn("descendants", F.lit(None).cast("array<bigint>"))
    dims = F.col("arraydimensions")
    columns = {
        "id": F.col("id"),
        "nodeid": F.col("nodeid"),
        "nodeclass": F.col("nodeclass"),
        "browsename": F.col("browsename"),
        "displayname": F.col("displayname"),
        "description": F.col("description"),
        "writemask": F.col("writemask").try_cast("int"),
        "isabstract": _flag("isabstract"),
        "symmetric": _flag("symmetric"),
        "inversename": F.col("inversename"),
        "containsnoloops": _flag("containsnoloops"),
        "eventnotifier": F.col("eventnotifier"),
        "datavalue": F.encode(F.col("value"), "UTF-8"),
        "datatype": F.col("datatype"),
        "valuerank": F.col("valuerank"),
        "arraydimensions": F.when(F.size(dims) > 0, F.concat(F.lit("["), F.array_join(dims, ", "), F.lit("]"))),
        "accesslevel": F.col("accesslevel"),
        "minimumsamplinginterval": F.col("minimumsamplinginterval").try_cast("int"),
        "historizing": _flag("historizing"),
        "executable": _flag("executable"),
        "typeid": F.col("typeid"),
        "parentid": F.col("parentid"),
        "properties": F.col("properties"),
        "descendants": F.col("descendants"),
    }
    return base.select(
        *[
            (columns[f.name] if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in CATALOG_NODE_SCHEMA.fields
        ]
    )


@dataclass
class Catalog:
    """A finished crawl: the node catalog and the edge table."""

    nodes: DataFrame
    edges: DataFrame


def crawl(nodes: DataFrame, refs: DataFrame, skip_types: Iterable[str] = (), closure: bool = True, with_descendants: bool = True) -> Catalog:
    """The whole crawl, from an exported address space to a finished catalog."""
    skip_types = list(skip_types)
    # The reference-type expansion and the followed references serve the
    # tree, the types and the edges; each is computed once.
    type_reftypes = cut_lineage(graph.type_definition_reftypes(refs))
    follow = cut_lineage(graph.followed_references(refs, type_reftypes))
    tree = cut_lineage(crawl_tree(refs, skip_types, follow))
    types = resolve_types(tree, refs, type_reftypes)
    props = fold_properties(tree, refs, nodes)
    edges = cut_lineage(build_edges(tree, refs, follow))
    desc = None
    pairs = None
    if with_descendants or closure:
        pairs = graph.reachable_pairs(edges)
    if with_descendants:
        desc = descendants(tree, pairs)
    catalog_nodes = build_nodes(tree, nodes, types, props, desc)
    catalog_edges = transitive_closure(edges, pairs, top_reference_type(edges)) if closure else edges
    return Catalog(catalog_nodes, catalog_edges.select(*CATALOG_EDGE_SCHEMA.fieldNames()))


def write_catalog(catalog: Catalog, path: str, mode: str = "overwrite") -> None:
    """Persist both tables as Parquet below `path` (`nodes/`, `edges/`).

    Each call replaces the previous snapshot; never point it at a folder the
    catalog was read from.
    """
    root = path.rstrip("/")
    catalog.nodes.write.mode(mode).parquet(f"{root}/nodes")
    catalog.edges.write.mode(mode).parquet(f"{root}/edges")


def read_catalog(spark, path: str) -> Catalog:
    root = path.rstrip("/")
    return Catalog(
        spark.read.schema(CATALOG_NODE_SCHEMA).parquet(f"{root}/nodes"),
        spark.read.schema(CATALOG_EDGE_SCHEMA).parquet(f"{root}/edges"),
    )


def register_catalog(spark, catalog: Catalog, prefix: str = "") -> None:
    """Expose the catalog to SQL as temporary views `nodes` and `edges`."""
    catalog.nodes.createOrReplaceTempView(f"{prefix}nodes")
    catalog.edges.createOrReplaceTempView(f"{prefix}edges")
