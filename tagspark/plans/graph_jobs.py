"""Named address-space jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding `address_nodes` and
`address_refs` (plus `tag_requests` for browsing) and returns a DataFrame.
Jobs that need the crawl tree, the edges or the reachable pairs compute them
once per call and checkpoint them in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.model import HAS_COMPONENT, HAS_TYPE_DEFINITION, HIERARCHICAL_REFERENCES, NODECLASS_OBJECT, NODECLASS_VARIABLE, REFERENCES
from tagspark.operators import catalog, graph, stored_catalog
from tagspark.session import cut_lineage
from tagspark.sinks import store
from tagspark.sources.tables import Tables, requested_ids

SUBTYPE_ROOTS = (REFERENCES, HIERARCHICAL_REFERENCES, HAS_TYPE_DEFINITION, HAS_COMPONENT)
SKIP_TYPES = ("ns=1;s=ValveType",)


def reference_subtypes(spark: SparkSession, tables_dir: str, roots: Iterable[str] = SUBTYPE_ROOTS) -> DataFrame:
    return graph.subtypes(Tables(spark, tables_dir).address_refs, list(roots))


def browse(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return graph.browse(t.address_refs, requested_ids(t.tag_requests))


def browse_until(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    nodes = t.address_nodes
    starts = nodes.where(F.col("nodeclass") == NODECLASS_OBJECT).select("nodeid")
    visited = nodes.where(F.col("nodeclass") == NODECLASS_VARIABLE).select("nodeid")
    return graph.browse_until(t.address_refs, starts, visited)


def crawl_reachable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.reachable(Tables(spark, tables_dir).address_refs)


def crawl_skip_types(spark: SparkSession, tables_dir: str, skip_types: Iterable[str] = SKIP_TYPES) -> DataFrame:
    return graph.reachable(Tables(spark, tables_dir).address_refs, graph.CRAWL_ROOTS, list(skip_types))


class _Crawl:
    """Intermediate results of one crawl, each computed at most once."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        t = Tables(spark, tables_dir)
        self.refs = t.address_refs
        self.nodes = t.address_nodes
        self._type_reftypes = self._follow = self._tree = self._edges = self._pairs = None

    @property
    def type_reftypes(self) -> DataFrame:
        if self._type_reftypes is None:
            self._type_reftypes = cut_lineage(graph.type_definition_reftypes(self.refs))
        return self._type_reftypes

    @property
    def follow(self) -> DataFrame:
        if self._follow is None:
            self._follow = cut_lineage(graph.followed_references(self.refs, self.type_reftypes))
        return self._follow

    @property
    def tree(self) -> DataFrame:
        if self._tree is None:
            self._tree = cut_lineage(catalog.crawl_tree(self.refs, follow=self.follow))
        return self._tree

    @property
    def edges(self) -> DataFrame:
        if self._edges is None:
            self._edges = cut_lineage(catalog.build_edges(self.tree, self.refs, self.follow))
        return self._edges

    @property
    def pairs(self) -> DataFrame:
        if self._pairs is None:
            self._pairs = graph.reachable_pairs(self.edges)
        return self._pairs

    def closure(self) -> DataFrame:
        return catalog.transitive_closure(self.edges, self.pairs, catalog.top_reference_type(self.edges))


def crawl_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _Crawl(spark, tables_dir).tree


def resolve_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _Crawl(spark, tables_dir)
    return catalog.resolve_types(c.tree, c.refs, c.type_reftypes)


def fold_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _Crawl(spark, tables_dir)
    return catalog.fold_properties(c.tree, c.refs, c.nodes)


def build_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _Crawl(spark, tables_dir).edges


def build_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-column node catalog without descendant lists."""
    c = _Crawl(spark, tables_dir)
    types = catalog.resolve_types(c.tree, c.refs, c.type_reftypes)
    props = catalog.fold_properties(c.tree, c.refs, c.nodes)
    return catalog.build_nodes(c.tree, c.nodes, types, props)


def descendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _Crawl(spark, tables_dir)
    return catalog.descendants(c.tree, c.pairs)


def top_reference_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.top_reference_type(_Crawl(spark, tables_dir).edges)


def transitive_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _Crawl(spark, tables_dir).closure()


def catalog_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _Crawl(spark, tables_dir)
    return catalog.catalog_counts(c.tree, c.edges, c.closure())


def catalog_duplicate_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.duplicate_edges(_Crawl(spark, tables_dir).closure())


def catalog_node_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.node_properties(fold_properties(spark, tables_dir))


def cyclic_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _Crawl(spark, tables_dir)
    return catalog.cyclic_nodes(c.tree, c.pairs)


def type_instance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.type_instance_counts(resolve_types(spark, tables_dir))


def node_browse_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _Crawl(spark, tables_dir)
    return catalog.browse_paths(c.tree, c.nodes)


def folder_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _Crawl(spark, tables_dir)
    return catalog.folder_tag_counts(c.pairs, c.tree, c.nodes)


def crawl_to_catalog(
    spark: SparkSession, tables_dir: str, skip_types: Iterable[str] = (), out_dir: str | None = None
) -> catalog.Catalog:
    """Crawl the stored address space and write the catalog (`nodes/`, `edges/`) to `out_dir`.

    Returns both tables read back from the written folder.
    """
    t = Tables(spark, tables_dir)
    target = store.output_folder(spark, out_dir, "catalog")
    catalog.write_catalog(catalog.crawl(t.address_nodes, t.address_refs, skip_types), target)
    return catalog.read_catalog(spark, target)


def crawl_catalog(spark: SparkSession, tables_dir: str, skip_types: Iterable[str] = (), out_dir: str | None = None) -> DataFrame:
    """The finished node catalog (with descendants) of the stored address space, as written."""
    return crawl_to_catalog(spark, tables_dir, skip_types, out_dir).nodes


def crawl_catalog_edges(
    spark: SparkSession, tables_dir: str, skip_types: Iterable[str] = (), out_dir: str | None = None
) -> DataFrame:
    """The finished edge table (direct edges plus closure) of the stored address space, as written."""
    return crawl_to_catalog(spark, tables_dir, skip_types, out_dir).edges


def equipment_register(spark: SparkSession, tables_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """Register of all equipment, answered from the stored catalog at `catalog_dir`.

    Without a stored catalog the address space is crawled and stored first.
    """
    if catalog_dir:
        stored = catalog.read_catalog(spark, catalog_dir)
    else:
        stored = crawl_to_catalog(spark, tables_dir)
    return stored_catalog.equipment_register(stored)


def catalog_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Differences between the stored address space and its revision.

    Both are crawled once into catalogs of direct edges, stored in `old/` and
    `new/` below `out_dir`, and compared from there.
    """
    t = Tables(spark, tables_dir)
    root = store.output_folder(spark, out_dir, "catalog-changes")

    def stored(name: str, nodes: DataFrame, refs: DataFrame) -> catalog.Catalog:
        catalog.write_catalog(catalog.crawl(nodes, refs, closure=False, with_descendants=False), f"{root}/{name}")
        return catalog.read_catalog(spark, f"{root}/{name}")

    old = stored("old", t.address_nodes, t.address_refs)
    return stored_catalog.catalog_changes(old, stored("new", t.revised_address_nodes, t.revised_address_refs))
