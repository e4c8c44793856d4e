"""Reports answered from stored catalogs, without crawling again.

A catalog is the pair of tables that `catalog.write_catalog` stores: nodes with
integer ids, folded properties and descendants, and integer edges. Ids differ
from crawl to crawl, so two catalogs are compared by node id text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.model import ACCESS_WRITE_BIT, NODECLASS_OBJECT, NODECLASS_VARIABLE, RAW_NODE_SCHEMA
from tagspark.operators.catalog import Catalog

FOLDER_TYPE = "i=61"
# Attributes compared between catalogs: all but the value, which is a live reading.
COMPARED_ATTRIBUTES = [c for c in RAW_NODE_SCHEMA.fieldNames() if c not in ("nodeid", "value")]
_NUMBER = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _type_names(nodes: DataFrame) -> DataFrame:
    return nodes.select(F.col("id").alias("typeid"), F.col("nodeid").alias("type_nodeid"))


def _property(name: str) -> Column:
    """Value of one folded property as a variant; names are case-sensitive."""
    return F.from_json("properties", "map<string, struct<value: variant>>")[name]["value"]


def equipment_register(catalog: Catalog) -> DataFrame:
    """One row per equipment: type, tag name, alarm limit, tags and dependent equipment.

    Equipment is every object with a type other than that of folders.
    `tag_name` is its Tag property if that is text, `high_alarm` its HighAlarm
    property if that is a number; `dependent_equipment` counts the other
    equipment among its descendants.
    """
    nodes = catalog.nodes
    equipment = (
        nodes.where(F.col("nodeclass") == NODECLASS_OBJECT)
        .join(_type_names(nodes), "typeid")
        .where(F.col("type_nodeid") != FOLDER_TYPE)
        .select("id", "nodeid", "type_nodeid", "properties", "descendants")
    )
    writable = F.coalesce(F.col("accesslevel"), F.lit(0)).bitwiseAND(ACCESS_WRITE_BIT) != 0
    tags = (
        nodes.where((F.col("nodeclass") == NODECLASS_VARIABLE) & F.col("parentid").isNotNull())
        .groupBy(F.col("parentid").alias("id"))
        .agg(F.count(F.lit(1)).alias("tags"), F.count_if(writable).alias("writable_tags"))
    )
    below = equipment.select("id", F.explode("descendants").alias("below")).where(F.col("id") != F.col("below"))
    dependent = (
        below.join(equipment.select(F.col("id").alias("below")), "below", "left_semi")
        .groupBy("id")
        .agg(F.count_distinct("below").alias("dependent_equipment"))
    )
    described = equipment.select(
        "id", "nodeid", "type_nodeid", _property("Tag").alias("tag"), _property("HighAlarm").alias("alarm")
    ).select(
        "id",
        "nodeid",
        "type_nodeid",
        F.when(F.schema_of_variant("tag") == "STRING", F.try_variant_get("tag", "$", "string")).alias("tag_name"),
        F.when(F.schema_of_variant("alarm").rlike(_NUMBER), F.try_variant_get("alarm", "$", "double")).alias("high_alarm"),
    )
    counts = ["tags", "writable_tags", "dependent_equipment"]
    return (
        described.join(tags, "id", "left")
        .join(dependent, "id", "left")
        .select("nodeid", "type_nodeid", "tag_name", "high_alarm", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    )


def _comparable_nodes(catalog: Catalog) -> DataFrame:
    """`nodeid, a`: the compared columns of each node, free of crawl ids."""
    # Parsing and printing again gives equal properties equal text.
    properties = F.coalesce(F.to_json(F.try_parse_json("properties")), F.col("properties"))
    typed = catalog.nodes.join(_type_names(catalog.nodes), "typeid", "left")
    return typed.select(
        "nodeid",
        F.struct(*COMPARED_ATTRIBUTES, F.col("type_nodeid").alias("typeid"), properties.alias("properties")).alias("a"),
    )


def _named_edges(catalog: Catalog) -> DataFrame:
    """`nodeid, child, reference`: the edges with node ids in place of crawl ids."""

    def names(key: str, name: str) -> DataFrame:
        return catalog.nodes.select(F.col("id").alias(key), F.col("nodeid").alias(name))

    return (
        catalog.edges.join(names("parentid", "nodeid"), "parentid")
        .join(names("childid", "child"), "childid")
        .join(names("referenceid", "reference"), "referenceid", "left")
        .select("nodeid", "child", "reference")
    )


def catalog_changes(old: Catalog, new: Catalog) -> DataFrame:
    """Nodes and edges added, removed or changed from `old` to `new`.

    Columns: element ('node' or 'edge'), change, nodeid (of an edge: its
    parent), child, reference, changed_columns (sorted; only for 'changed').
    Parallel edges of one type count once. Catalogs stored without the
    transitive closure compare the direct edges alone.
    """
    none = F.lit(None)
    pairs = _comparable_nodes(old).withColumnRenamed("a", "old").join(_comparable_nodes(new).withColumnRenamed("a", "new"), "nodeid", "full")
    compared = sorted([*COMPARED_ATTRIBUTES, "typeid", "properties"])
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared])
    )
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    nodes = pairs.select(
        F.lit("node").alias("element"),
        F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed")).alias("change"),
        "nodeid",
        none.cast("string").alias("child"),
        none.cast("string").alias("reference"),
        F.when(in_both, differing).alias("changed_columns"),
    ).where(F.col("changed_columns").isNull() | (F.size("changed_columns") > 0))

    both = _named_edges(old).withColumn("is_new", F.lit(False)).unionByName(_named_edges(new).withColumn("is_new", F.lit(True)))
    edges = (
        both.groupBy("nodeid", "child", "reference")
        .agg(F.bool_and("is_new").alias("added"), F.bool_or("is_new").alias("kept_or_added"))
        .where(F.col("added") | ~F.col("kept_or_added"))
        .select(
            F.lit("edge").alias("element"),
            F.when(F.col("added"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
            "nodeid",
            "child",
            "reference",
            none.cast("array<string>").alias("changed_columns"),
        )
    )
    return nodes.unionByName(edges)
