"""Schemas, type names and status codes shared by every job.

A stored sample is a typed value plus quality and source time. The value is a
type tag (`value_type`) and four slots, of which only the one matching the tag
is filled; `Null` leaves all four empty.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Status codes (32-bit OPC UA StatusCode values stored as longs).
GOOD = 0
BAD_NODE_ID_UNKNOWN = 0x80340000  # 2150891520
BAD_NO_DATA = 0x809B0000  # 2157641728
UNCERTAIN_DATA_SUB_NORMAL = 0x40A40000  # 1084489728

# Text statuses reported by the write jobs.
STATUS_OK = "OK"
STATUS_NODE_ID_UNKNOWN = "Error: BadNodeIdUnknown"
STATUS_NOT_WRITABLE = "Error: BadNotWritable"
STATUS_TYPE_MISMATCH = "Error: BadTypeMismatch"
STATUS_NO_ENTRY_EXISTS = "Error: BadNoEntryExists"

# Value type tags, and the slot each one fills.
BOOLEAN_TYPES = ("Boolean",)
INTEGER_TYPES = ("Int32", "Int64", "UInt16", "UInt32", "UInt64")
FLOAT_TYPES = ("Float", "Double")
STRING_TYPES = ("String",)
VALUE_TYPES = BOOLEAN_TYPES + INTEGER_TYPES + FLOAT_TYPES + STRING_TYPES
NULL_TYPE = "Null"

# Inclusive value range of each integer type.
INTEGER_RANGES = {
    "Int32": (-(2**31), 2**31 - 1),
    "Int64": (-(2**63), 2**63 - 1),
    "UInt16": (0, 2**16 - 1),
    "UInt32": (0, 2**32 - 1),
    "UInt64": (0, 2**64 - 1),
}

# Standard data type node ids and the value type each one means.
DATATYPE_VALUE_TYPES = {
    "i=1": "Boolean",
    "i=5": "UInt16",
    "i=6": "Int32",
    "i=7": "UInt32",
    "i=8": "Int64",
    "i=9": "UInt64",
    "i=10": "Float",
    "i=11": "Double",
    "i=12": "String",
}

# Standard node ids of the address space.
OBJECTS_FOLDER = "i=85"
TYPES_FOLDER = "i=86"
HIERARCHICAL_REFERENCES = "i=33"
REFERENCES = "i=31"
HAS_TYPE_DEFINITION = "i=40"
HAS_SUBTYPE = "i=45"
HAS_PROPERTY = "i=46"
HAS_COMPONENT = "i=47"

# Node classes.
NODECLASS_OBJECT = 1
NODECLASS_VARIABLE = 2
NODECLASS_METHOD = 4
NODECLASS_OBJECT_TYPE = 8
NODECLASS_VARIABLE_TYPE = 16
NODECLASS_REFERENCE_TYPE = 32
NODECLASS_DATA_TYPE = 64
NODECLASS_VIEW = 128

# Access level bit that marks a writable variable.
ACCESS_WRITE_BIT = 2

VALUE_FIELDS = [
    T.StructField("value_type", T.StringType()),
    T.StructField("v_bool", T.BooleanType()),
    T.StructField("v_int", T.DecimalType(20, 0)),
    T.StructField("v_double", T.DoubleType()),
    T.StructField("v_string", T.StringType()),
]
VALUE_COLUMNS = [f.name for f in VALUE_FIELDS]
SLOT_COLUMNS = ["v_bool", "v_int", "v_double", "v_string"]

SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("quality", T.LongType()),
        *VALUE_FIELDS,
        T.StructField("seq", T.LongType()),
    ]
)
SAMPLE_COLUMNS = SAMPLE_SCHEMA.fieldNames()

NUMERIC_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("gateway", T.StringType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_type", T.StringType()),
        T.StructField("quality", T.LongType()),
        T.StructField("source_time", T.StringType()),
    ]
)

WRITE_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("quality", T.LongType()),
        *VALUE_FIELDS,
    ]
)

WRITE_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

RAW_NODE_SCHEMA = T.StructType(
    [
        T.StructField("nodeid", T.StringType()),
        T.StructField("nodeclass", T.IntegerType()),
        T.StructField("browsename", T.StringType()),
        T.StructField("displayname", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("writemask", T.LongType()),
        T.StructField("isabstract", T.BooleanType()),
        T.StructField("symmetric", T.BooleanType()),
        T.StructField("inversename", T.StringType()),
        T.StructField("containsnoloops", T.BooleanType()),
        T.StructField("eventnotifier", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("valuerank", T.IntegerType()),
        T.StructField("arraydimensions", T.ArrayType(T.IntegerType())),
        T.StructField("accesslevel", T.IntegerType()),
        T.StructField("minimumsamplinginterval", T.DoubleType()),
        T.StructField("historizing", T.BooleanType()),
        T.StructField("executable", T.BooleanType()),
    ]
)

RAW_REF_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("reftype", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

# The stored node catalog: 30 columns in table order.
CATALOG_NODE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nodeid", T.StringType()),
        T.StructField("nodeclass", T.IntegerType()),
        T.StructField("browsename", T.StringType()),
        T.StructField("displayname", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("writemask", T.IntegerType()),
        T.StructField("isabstract", T.IntegerType()),
        T.StructField("symmetric", T.IntegerType()),
        T.StructField("inversename", T.StringType()),
        T.StructField("containsnoloops", T.IntegerType()),
        T.StructField("eventnotifier", T.IntegerType()),
        T.StructField("datavalue", T.BinaryType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("valuerank", T.IntegerType()),
        T.StructField("arraydimensions", T.StringType()),
        T.StructField("accesslevel", T.IntegerType()),
        T.StructField("minimumsamplinginterval", T.IntegerType()),
        T.StructField("historizing", T.IntegerType()),
        T.StructField("executable", T.IntegerType()),
        T.StructField("itemname", T.StringType()),
        T.StructField("aclid", T.IntegerType()),
        T.StructField("serialized", T.IntegerType()),
        T.StructField("valsrc", T.IntegerType()),
        T.StructField("eusrc", T.StringType()),
        T.StructField("defsrc", T.StringType()),
        T.StructField("typeid", T.LongType()),
        T.StructField("parentid", T.LongType()),
        T.StructField("properties", T.StringType()),
        T.StructField("descendants", T.ArrayType(T.LongType())),
    ]
)

CATALOG_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("parentid", T.LongType()),
        T.StructField("childid", T.LongType()),
        T.StructField("referenceid", T.LongType()),
    ]
)
