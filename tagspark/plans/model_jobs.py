"""Named jobs over plant model documents (`model_files`: file_name, xml)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagspark.operators import catalog
from tagspark.session import cut_lineage
from tagspark.sinks import store
from tagspark.sources import model_check, nodeset
from tagspark.sources.tables import Tables


def nodeset_nodes(spark: SparkSession, tables_dir: str, namespace_uris: Sequence[str] = ()) -> DataFrame:
    return nodeset.read_nodeset_nodes(Tables(spark, tables_dir).model_files, namespace_uris)


def nodeset_references(spark: SparkSession, tables_dir: str, namespace_uris: Sequence[str] = ()) -> DataFrame:
    return nodeset.read_nodeset_refs(Tables(spark, tables_dir).model_files, namespace_uris)


def model_namespace_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nodeset.namespace_inventory(Tables(spark, tables_dir).model_files)


def model_tag_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plant's tags with data type, write access and initial value, to set up recording before start-up."""
    return nodeset.tag_list(Tables(spark, tables_dir).model_files)


def model_file_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed documents, nodes defined twice and references to undefined nodes."""
    return model_check.model_problems(Tables(spark, tables_dir).model_files)


def model_address_space(spark: SparkSession, tables_dir: str, namespace_uris: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Nodes and references of the model documents on top of the standard
    namespace-0 nodes of the exported address space."""
    t = Tables(spark, tables_dir)
    base_nodes, base_refs = nodeset.standard_part(t.address_nodes, t.address_refs)
    documents = nodeset.parse_documents(t.model_files)
    model_nodes = nodeset.read_nodeset_nodes(t.model_files, namespace_uris, documents)
    model_refs = nodeset.read_nodeset_refs(t.model_files, namespace_uris, documents)
    nodes, refs = nodeset.merge_address_spaces(base_nodes, base_refs, model_nodes, model_refs)
    # Parsed once: the crawl reads both tables in every round of its loops.
    return cut_lineage(nodes), cut_lineage(refs)


def model_catalog(
    spark: SparkSession, tables_dir: str, namespace_uris: Sequence[str] = (), out_dir: str | None = None
) -> catalog.Catalog:
    """Crawl the model documents into a catalog written to `out_dir` (`nodes/`, `edges/`).

    Documents that are not well-formed XML are named in `rejected/` beside it.
    Returns both tables read back from the written folder.
    """
    nodes, refs = model_address_space(spark, tables_dir, namespace_uris)
    target = store.output_folder(spark, out_dir, "model-catalog")
    catalog.write_catalog(catalog.crawl(nodes, refs), target)
    rejected = nodeset.malformed_documents(Tables(spark, tables_dir).model_files)
    store.write_snapshot(rejected, f"{target}/rejected")
    return catalog.read_catalog(spark, target)


def load_model_files(
    spark: SparkSession, tables_dir: str, namespace_uris: Sequence[str] = (), out_dir: str | None = None
) -> DataFrame:
    """Node catalog crawled from the model documents (with descendants), as written."""
    return model_catalog(spark, tables_dir, namespace_uris, out_dir).nodes


def load_model_files_edges(
    spark: SparkSession, tables_dir: str, namespace_uris: Sequence[str] = (), out_dir: str | None = None
) -> DataFrame:
    """Edge table (direct edges and closure) crawled from the model documents, as written."""
    return model_catalog(spark, tables_dir, namespace_uris, out_dir).edges
