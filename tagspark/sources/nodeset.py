"""Plant model documents in the XML node-set format, read into node and reference tables.

Documents are rows of a table (`file_name`, `xml`) and are parsed in the JVM
with `from_xml` and an explicit schema, one task per group of documents.

Node ids inside a document use file-local namespace indexes: index k means
the k-th `<Uri>` of that document's `NamespaceUris`. Loading maps each URI to
one global index, so that ids from different documents line up: namespace 0
is the standard namespace, then URIs are numbered in order of first
appearance (documents by file name, then their own order), unless an explicit
namespace array is given. Aliases (`HasComponent` -> `i=47`) are resolved per
document before the namespace mapping.

References are stated on both ends in node-sets; a reference with
`IsForward="false"` on a child is the parent's forward reference and is
flipped. After resolution a reference stated twice (by alias and by id)
collapses to one, and each source's references are numbered by
(target, reftype), since documents carry no browse order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagspark.operators.graph import rank_rows
from tagspark.operators.joins import join_small
from tagspark.session import cut_lineage
from tagspark.sources.model_check import is_well_formed
from tagspark.model import (
    ACCESS_WRITE_BIT,
    NODECLASS_DATA_TYPE,
    NODECLASS_METHOD,
    NODECLASS_OBJECT,
    NODECLASS_OBJECT_TYPE,
    NODECLASS_REFERENCE_TYPE,
    NODECLASS_VARIABLE,
    NODECLASS_VARIABLE_TYPE,
    NODECLASS_VIEW,
    RAW_NODE_SCHEMA,
    RAW_REF_SCHEMA,
)

# Node element names of the node-set format and the node class each one holds.
NODE_ELEMENTS = {
    "UAObject": NODECLASS_OBJECT,
    "UAVariable": NODECLASS_VARIABLE,
    "UAMethod": NODECLASS_METHOD,
    "UAObjectType": NODECLASS_OBJECT_TYPE,
    "UAVariableType": NODECLASS_VARIABLE_TYPE,
    "UAReferenceType": NODECLASS_REFERENCE_TYPE,
    "UADataType": NODECLASS_DATA_TYPE,
    "UAView": NODECLASS_VIEW,
}

# Attributes read from each node element.
NODE_ATTRIBUTES = [
    "NodeId",
    "BrowseName",
    "DataType",
    "AccessLevel",
    "IsAbstract",
    "Symmetric",
    "EventNotifier",
    "WriteMask",
    "ValueRank",
    "ArrayDimensions",
    "MinimumSamplingInterval",
    "Historizing",
    "Executable",
    "ContainsNoLoops",
]

_REFERENCE = T.StructType(
    [
        T.StructField("_ReferenceType", T.StringType()),
        T.StructField("_IsForward", T.StringType()),
        T.StructField("_VALUE", T.StringType()),
    ]
)
# Built-in value types of the format; a value is one of them or a `ListOf` them.
VALUE_TYPES = [
    "Boolean",
    "SByte",
    "Byte",
    "Int16",
    "UInt16",
    "Int32",
    "UInt32",
    "Int64",
    "UInt64",
    "Float",
    "Double",
    "String",
    "DateTime",
    "Guid",
    "ByteString",
    "XmlElement",
    "NodeId",
    "ExpandedNodeId",
    "StatusCode",
    "QualifiedName",
    "LocalizedText",
    "ExtensionObject",
    "Variant",
]
# Value types that the format writes as elements of their own, with the parts that are read.
STRUCTURED_TYPES = {
    "Guid": ["String"],
    "NodeId": ["Identifier"],
    "ExpandedNodeId": ["Identifier"],
    "StatusCode": ["Code"],
    "QualifiedName": ["NamespaceIndex", "Name"],
    "LocalizedText": ["Text"],
}


def _value_type(name: str) -> T.DataType:
    parts = STRUCTURED_TYPES.get(name)
    return T.StructType([T.StructField(part, T.StringType()) for part in parts]) if parts else T.StringType()


_VALUE = T.StructType(
    [T.StructField(t, _value_type(t)) for t in VALUE_TYPES]
    + [T.StructField(f"ListOf{t}", T.StructType([T.StructField(t, T.ArrayType(_value_type(t)))])) for t in VALUE_TYPES]
)
# Names and descriptions may be given in several languages; the first one counts.
_TEXTS = T.ArrayType(T.StringType())
_NODE = T.StructType(
    [T.StructField(f"_{a}", T.StringType()) for a in NODE_ATTRIBUTES]
    + [
        T.StructField("DisplayName", _TEXTS),
        T.StructField("Description", _TEXTS),
        T.StructField("InverseName", _TEXTS),
        T.StructField("Value", _VALUE),
        T.StructField("References", T.StructType([T.StructField("Reference", T.ArrayType(_REFERENCE))])),
    ]
)
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("NamespaceUris", T.StructType([T.StructField("Uri", T.ArrayType(T.StringType()))])),
        T.StructField(
            "Aliases",
            T.StructType(
                [
                    T.StructField(
                        "Alias",
                        T.ArrayType(T.StructType([T.StructField("_Alias", T.StringType()), T.StructField("_VALUE", T.StringType())])),
                    )
                ]
            ),
        ),
        *[T.StructField(name, T.ArrayType(_NODE)) for name in NODE_ELEMENTS],
    ]
)

_LOCAL_NS = r"^ns=([0-9]+);(.*)$"
_LOCAL_NAME = r"^([0-9]+):(.*)$"
_JSON_NUMBER = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$"
_XML_INTEGER = r"^[+-]?[0-9]+$"
_XML_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_INTEGER_NAMES = ("SByte", "Byte", "Int16", "UInt16", "Int32", "UInt32", "Int64", "UInt64")
_FLOAT_NAMES = ("Float", "Double")


def parse_documents(models: DataFrame, keep_spaces: bool = False) -> DataFrame:
    """`file_name, uris, aliases, nodes`: the content of each well-formed document.

    `aliases` maps alias to node id text and `nodes` holds all node elements
    with their class. Every document is parsed once; the result is kept in the
    shared checkpoint folder for the tables derived from it. Malformed
    documents are left out; `malformed_documents` names them. Spaces around
    a text are dropped unless `keep_spaces` is set.
    """
    spaces = "false" if keep_spaces else "true"
    doc = F.from_xml(F.col("xml"), DOCUMENT_SCHEMA, {"ignoreNamespace": "true", "ignoreSurroundingSpaces": spaces})
    docs = models.where(is_well_formed("xml")).select("file_name", doc.alias("doc"))
    stated = F.coalesce(F.col("doc.Aliases.Alias"), F.array())
    names = F.array_distinct(F.filter(F.transform(stated, lambda a: a["_Alias"]), lambda name: name.isNotNull()))

    def meaning(name: Column) -> Column:
        return F.array_max(F.transform(F.filter(stated, lambda a: a["_Alias"] == name), lambda a: F.trim(a["_VALUE"])))

    def elements(name: str, nodeclass: int) -> Column:
        with_class = F.transform(F.col(f"doc.{name}"), lambda n: F.struct(F.lit(nodeclass).alias("nodeclass"), n.alias("n")))
        return F.coalesce(with_class, F.array())

    return cut_lineage(
        docs.select(
            "file_name",
            F.col("doc.NamespaceUris.Uri").alias("uris"),
            F.map_from_arrays(names, F.transform(names, meaning)).alias("aliases"),
            F.concat(*[elements(name, nodeclass) for name, nodeclass in NODE_ELEMENTS.items()]).alias("nodes"),
        )
    )


def malformed_documents(models: DataFrame) -> DataFrame:
    """`file_name`: documents that are not well-formed XML and give no nodes."""
    return models.where(~is_well_formed("xml")).select("file_name")


def namespace_inventory(models: DataFrame, documents: DataFrame | None = None) -> DataFrame:
    """`file_name, ns_index, uri`: the namespace URIs each document declares,
    numbered from 1 in document order."""
    docs = parse_documents(models) if documents is None else documents
    return docs.select("file_name", F.posexplode("uris").alias("pos", "uri")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("ns_index"), F.trim(F.col("uri")).alias("uri")
    )


def global_namespaces(
    models: DataFrame, namespace_uris: Sequence[str] = (), documents: DataFrame | None = None
) -> DataFrame:
    """`uri, global_index`: one index per URI across all documents.

    URIs listed in `namespace_uris` take indexes 1, 2, ... in that order; any
    other URI follows, ordered by its first appearance.
    """
    spark = models.sparkSession
    inventory = namespace_inventory(models, documents)
    known = spark.createDataFrame([(u, i + 1) for i, u in enumerate(namespace_uris)], "uri string, fixed int")
    first_seen = inventory.groupBy("uri").agg(F.min(F.struct("file_name", "ns_index")).alias("first"))
    listed = F.col("fixed").isNotNull()
    order = F.struct(
        F.when(listed, F.lit(0)).otherwise(F.lit(1)).alias("group"),
        F.coalesce(F.col("fixed"), F.lit(0)).alias("fixed"),
        F.col("first").alias("first"),
    )
    ranked = rank_rows(first_seen.join(known, "uri", "full").select("uri", order.alias("order")), "order", "global_index")
    return ranked.select("uri", F.col("global_index").cast("int").alias("global_index"))


def _global_id(text: Column) -> Column:
    """Resolve an alias, then rewrite a file-local `ns=<k>;` to the global index.

    Needs `ns_map` and `aliases` columns in scope. Namespace 0 is omitted
    from canonical ids; an index without a URI is kept as written.
    """
    raw = F.trim(text)
    resolved = F.coalesce(F.element_at(F.col("aliases"), raw), raw)
    local = F.regexp_extract(resolved, _LOCAL_NS, 1)
    rest = F.regexp_extract(resolved, _LOCAL_NS, 2)
    mapped = F.element_at(F.col("ns_map"), local.cast("int"))
    return (
        F.when(~resolved.rlike(_LOCAL_NS), resolved)
        .when(local.cast("int") == 0, rest)
        .when(mapped.isNotNull(), F.concat(F.lit("ns="), mapped.cast("string"), F.lit(";"), rest))
        .otherwise(resolved)
    )


def _global_name(text: Column) -> Column:
    """Browse name `<k>:<name>` with k mapped to the global namespace index."""
    local = F.regexp_extract(text, _LOCAL_NAME, 1)
    name = F.regexp_extract(text, _LOCAL_NAME, 2)
    mapped = F.element_at(F.col("ns_map"), local.cast("int"))
    return (
        F.when(~text.rlike(_LOCAL_NAME), text)
        .when(local.cast("int") == 0, F.concat(F.lit("0:"), name))
        .when(mapped.isNotNull(), F.concat(mapped.cast("string"), F.lit(":"), name))
        .otherwise(text)
    )


def _json_string(text: Column) -> Column:
    quoted = F.to_json(F.array(text))
    return quoted.substr(F.lit(2), F.length(quoted) - 2)


def _plain_text(type_name: str, value: Column, local: bool) -> Column:
    """Text form of a value; ids and names have global namespace indexes unless `local`, bytes are written in hex digits."""
    if local and type_name in ("NodeId", "ExpandedNodeId"):
        return F.trim(value["Identifier"])
    if type_name in ("NodeId", "ExpandedNodeId"):
        return _global_id(value["Identifier"])
    if type_name == "QualifiedName":
        name = F.concat(F.coalesce(F.trim(value["NamespaceIndex"]), F.lit("0")), F.lit(":"), F.coalesce(value["Name"], F.lit("")))
        return name if local else _global_name(name)
    if type_name in STRUCTURED_TYPES:
        return value[STRUCTURED_TYPES[type_name][0]]
    if type_name == "ByteString":
        return F.lower(F.hex(F.try_to_binary(F.regexp_replace(value, r"\s", ""), F.lit("base64"))))
    return value


def _number_json(text: Column) -> Column:
    """A number as JSON; forms that only XML allows (`+5`, `.5`, `007`) are rewritten, NaN and infinities have none."""
    exact = F.when(text.rlike(_XML_INTEGER), text.try_cast("decimal(38,0)").cast("string"))
    rewritten = F.coalesce(exact, F.when(text.rlike(_XML_NUMBER), text.try_cast("double").cast("string")))
    return F.when(text.rlike(_JSON_NUMBER), text).when(rewritten.rlike(_JSON_NUMBER), rewritten)


def _scalar_json(type_name: str, value: Column, local: bool) -> Column:
    text = F.coalesce(_plain_text(type_name, value, local), F.lit(""))
    trimmed = F.trim(text)
    if type_name == "Boolean":
        return F.when(F.lower(trimmed).isin("true", "1"), F.lit("true")).otherwise(F.lit("false"))
    if type_name in (*_INTEGER_NAMES, *_FLOAT_NAMES, "StatusCode"):
        return _number_json(trimmed)
    return _json_string(text)


def _list_json(type_name: str, items: Column, local: bool) -> Column:
    texts = F.transform(
        F.coalesce(items, F.array()),
        lambda item: F.coalesce(_scalar_json(type_name, item, local), F.lit("null")),
    )
    return F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]"))


def value_json(value: Column, local: bool = False) -> Column:
    """JSON text of a parsed `<Value>` element, NULL when absent or of no built-in type.

    Scalars become JSON numbers, booleans or strings; `ListOf<Type>` becomes a
    JSON array of its items, in order and with empty texts kept. A localized
    text gives its text, ids and qualified names their text form: as written
    if `local`, else with global namespace indexes, which needs `ns_map` and
    `aliases` in scope.
    """
    forms = []
    for name in VALUE_TYPES:
        forms.append(F.when(value[name].isNotNull(), _scalar_json(name, value[name], local)))
        forms.append(F.when(value[f"ListOf{name}"].isNotNull(), _list_json(name, value[f"ListOf{name}"][name], local)))
    return F.coalesce(*forms)


def _node_rows(models: DataFrame, namespace_uris: Sequence[str], documents: DataFrame | None) -> DataFrame:
    """`file_name, aliases, ns_map, nodeclass, n`: one row per node element, with
    its document's aliases and local -> global namespace indexes."""
    docs = parse_documents(models) if documents is None else documents
    namespaces = global_namespaces(models, namespace_uris, docs)
    ns_map = (
        namespace_inventory(models, docs)
        .join(namespaces, "uri")
        .groupBy("file_name")
        .agg(F.map_from_entries(F.collect_list(F.struct("ns_index", "global_index"))).alias("ns_map"))
    )
    return docs.join(ns_map, "file_name", "left").select("file_name", "aliases", "ns_map", F.inline("nodes"))


def _bool(text: Column) -> Column:
    return F.when(F.lower(F.trim(text)) == "true", F.lit(True)).when(F.lower(F.trim(text)) == "false", F.lit(False))


def read_nodeset_nodes(
    models: DataFrame, namespace_uris: Sequence[str] = (), documents: DataFrame | None = None
) -> DataFrame:
    """Raw node table (`nodeid` plus 18 attributes) of a table of model documents.

    A missing attribute is NULL. A node id defined in several documents is
    taken from the first document by file name. `documents` may pass in an
    already computed `parse_documents(models)`.
    """
    n = F.col("n")
    dims = F.when(
        F.trim(n["_ArrayDimensions"]) != "",
        F.transform(F.split(n["_ArrayDimensions"], ","), lambda x: F.trim(x).try_cast("int")),
    )
    rows = _node_rows(models, namespace_uris, documents).select(
        "file_name",
        _global_id(n["_NodeId"]).alias("nodeid"),
        F.col("nodeclass").cast("int").alias("nodeclass"),
        _global_name(n["_BrowseName"]).alias("browsename"),
        F.get(n["DisplayName"], F.lit(0)).alias("displayname"),
        F.get(n["Description"], F.lit(0)).alias("description"),
        n["_WriteMask"].try_cast("long").alias("writemask"),
        _bool(n["_IsAbstract"]).alias("isabstract"),
        _bool(n["_Symmetric"]).alias("symmetric"),
        F.get(n["InverseName"], F.lit(0)).alias("inversename"),
        _bool(n["_ContainsNoLoops"]).alias("containsnoloops"),
        n["_EventNotifier"].try_cast("int").alias("eventnotifier"),
        value_json(n["Value"]).alias("value"),
        F.when(n["_DataType"].isNotNull(), _global_id(n["_DataType"])).alias("datatype"),
        n["_ValueRank"].try_cast("int").alias("valuerank"),
        dims.alias("arraydimensions"),
        n["_AccessLevel"].try_cast("int").alias("accesslevel"),
        n["_MinimumSamplingInterval"].try_cast("double").alias("minimumsamplinginterval"),
        _bool(n["_Historizing"]).alias("historizing"),
        _bool(n["_Executable"]).alias("executable"),
    )
    first = rows.groupBy("nodeid").agg(F.min_by(F.struct(*RAW_NODE_SCHEMA.fieldNames()[1:]), F.col("file_name")).alias("a"))
    return first.select("nodeid", *[F.col(f"a.{c}").alias(c) for c in RAW_NODE_SCHEMA.fieldNames()[1:]])


def tag_list(models: DataFrame) -> DataFrame:
    """Every variable that the documents define, with what a recorder needs to know before start-up.

    Returns file_name, nodeid (as written), display_name (the first one),
    datatype (an alias gives its id), writable (false without an access level)
    and initial_value as JSON text. A variable without an id is left out, one
    defined twice gives two rows, and malformed documents give none.
    """
    n = F.col("n")
    variables = parse_documents(models, keep_spaces=True).select("file_name", "aliases", F.inline("nodes"))
    datatype = F.trim(n["_DataType"])
    return variables.where((F.col("nodeclass") == NODECLASS_VARIABLE) & n["_NodeId"].isNotNull()).select(
        "file_name",
        F.trim(n["_NodeId"]).alias("nodeid"),
        F.get(n["DisplayName"], F.lit(0)).alias("display_name"),
        F.coalesce(F.element_at("aliases", datatype), datatype).alias("datatype"),
        F.coalesce(F.trim(n["_AccessLevel"]).try_cast("long").bitwiseAND(ACCESS_WRITE_BIT) != 0, F.lit(False)).alias("writable"),
        value_json(n["Value"], local=True).alias("initial_value"),
    )


def read_nodeset_refs(
    models: DataFrame, namespace_uris: Sequence[str] = (), documents: DataFrame | None = None
) -> DataFrame:
    """Forward references (source, target, reftype, ordinal) of a table of model documents."""
    rows = _node_rows(models, namespace_uris, documents)
    refs = rows.select(
        "ns_map", "aliases", _global_id(F.col("n._NodeId")).alias("node"), F.explode("n.References.Reference").alias("r")
    )
    forward = F.coalesce(F.lower(F.trim(F.col("r._IsForward"))) != "false", F.lit(True))
    other = _global_id(F.col("r._VALUE"))
    resolved = refs.select(
        F.when(forward, F.col("node")).otherwise(other).alias("source"),
        F.when(forward, other).otherwise(F.col("node")).alias("target"),
        _global_id(F.col("r._ReferenceType")).alias("reftype"),
    ).distinct()
    return number_references(resolved)


def number_references(refs: DataFrame) -> DataFrame:
    """Give each source's references an `ordinal` from 0.

    Rows that already carry an ordinal keep their relative order first; the
    rest follow, ordered by (target, reftype). All references are ranked
    together over range partitions and each source's first rank is taken off,
    so the references of one large folder spread over many tasks.
    """
    if "ordinal" not in refs.columns:
        refs = refs.withColumn("ordinal", F.lit(None).cast("int"))
    order = F.struct("source", F.col("ordinal").isNull().alias("new"), "ordinal", "target", "reftype")
    ranked = rank_rows(refs.withColumn("_order", order), "_order", "_rank")
    firsts = ranked.groupBy("source").agg(F.min("_rank").alias("_first"))
    numbered = join_small(ranked, firsts, "source")
    return numbered.select("source", "target", "reftype", (F.col("_rank") - F.col("_first")).cast("int").alias("ordinal")).select(
        *RAW_REF_SCHEMA.fieldNames()
    )


def standard_part(nodes: DataFrame, refs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Namespace-0 nodes and the references among them, from an exported address space.

    Model documents reference standard nodes (Objects, Types, reference types)
    without defining them; loading adds these from an existing export.
    """
    standard = r"^i=[0-9]+$"
    base_nodes = nodes.where(F.col("nodeid").rlike(standard)).select(*RAW_NODE_SCHEMA.fieldNames())
    base_refs = refs.where(F.col("source").rlike(standard) & F.col("target").rlike(standard)).select(
        *RAW_REF_SCHEMA.fieldNames()
    )
    return base_nodes, base_refs


def merge_address_spaces(
    nodes: DataFrame, refs: DataFrame, more_nodes: DataFrame, more_refs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Union two address spaces; `nodes` wins a repeated node id, repeated
    references collapse, and ordinals are renumbered per source."""
    names = RAW_NODE_SCHEMA.fieldNames()
    all_nodes = nodes.select(*names).withColumn("_rank", F.lit(0)).unionByName(
        more_nodes.select(*names).withColumn("_rank", F.lit(1))
    )
    first = all_nodes.groupBy("nodeid").agg(F.min_by(F.struct(*names[1:]), F.col("_rank")).alias("a"))
    merged_nodes = first.select("nodeid", *[F.col(f"a.{c}").alias(c) for c in names[1:]])
    all_refs = refs.select(*RAW_REF_SCHEMA.fieldNames()).unionByName(
        more_refs.select("source", "target", "reftype", F.lit(None).cast("int").alias("ordinal"))
    )
    deduped = all_refs.groupBy("source", "target", "reftype").agg(F.min("ordinal").alias("ordinal"))
    return merged_nodes, number_references(deduped)
