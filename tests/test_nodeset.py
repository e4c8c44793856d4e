"""Loading XML node-set documents into node and reference tables.

The two documents below are made up for the test. They list their namespace
URIs in different orders, use aliases, state one reference three times (by
alias, by id and as an inverse reference on the child), give a parent link
only as an inverse reference, omit optional attributes and carry a list value.
"""

from __future__ import annotations

import json

import pytest

from tagspark.sources import model_check, nodeset

HEADER = (
    '<?xml version="1.0" encoding="utf-8"?>\n'
    '<UANodeSet xmlns="http://example.org/schemas/nodeset/2011/03" '
    'xmlns:uax="http://example.org/schemas/types/2008/02">'
)

DOC_A = HEADER + """
  <NamespaceUris><Uri>urn:t</Uri><Uri>urn:a</Uri></NamespaceUris>
  <Aliases>
    <Alias Alias="HasComponent">i=47</Alias>
    <Alias Alias="Organizes">i=35</Alias>
    <Alias Alias="Double">i=11</Alias>
  </Aliases>
  <UAObject NodeId="ns=2;s=A" BrowseName="2:A">
    <DisplayName>Unit A</DisplayName>
    <References>
      <Reference ReferenceType="Organizes" IsForward="false">i=85</Reference>
      <Reference ReferenceType="HasComponent">ns=2;s=A.X</Reference>
      <Reference ReferenceType="i=47">ns=2;s=A.X</Reference>
    </References>
  </UAObject>
  <UAVariable NodeId="ns=2;s=A.X" BrowseName="1:X" DataType="Double" AccessLevel="3">
    <DisplayName>X</DisplayName>
    <Value><uax:Double>1.5</uax:Double></Value>
    <References>
      <Reference ReferenceType="HasComponent" IsForward="false">ns=2;s=A</Reference>
    </References>
  </UAVariable>
</UANodeSet>
"""

DOC_B = HEADER + """
  <NamespaceUris><Uri>urn:b</Uri><Uri>urn:t</Uri></NamespaceUris>
  <UAObjectType NodeId="ns=2;s=T" BrowseName="2:T" IsAbstract="true">
    <DisplayName>T</DisplayName>
  </UAObjectType>
  <UAVariable NodeId="ns=1;s=B.Y" BrowseName="1:Y" ArrayDimensions="2">
    <DisplayName>Y</DisplayName>
    <Value><uax:ListOfInt32><uax:Int32>1</uax:Int32><uax:Int32>2</uax:Int32></uax:ListOfInt32></Value>
    <References>
      <Reference ReferenceType="i=35" IsForward="false">i=85</Reference>
      <Reference ReferenceType="i=40">ns=2;s=T</Reference>
    </References>
  </UAVariable>
</UANodeSet>
"""


@pytest.fixture()
def models(spark):
    return spark.createDataFrame([("b.xml", DOC_B), ("a.xml", DOC_A)], "file_name string, xml string")


def test_namespaces_numbered_by_first_appearance(spark, models):
    got = {r["uri"]: r["global_index"] for r in nodeset.global_namespaces(models).collect()}
    assert got == {"urn:t": 1, "urn:a": 2, "urn:b": 3}


def test_inventory_keeps_each_documents_own_order(spark, models):
    got = sorted(tuple(r) for r in nodeset.namespace_inventory(models).collect())
    assert got == [("a.xml", 1, "urn:t"), ("a.xml", 2, "urn:a"), ("b.xml", 1, "urn:b"), ("b.xml", 2, "urn:t")]


def test_nodes_use_global_ids_and_missing_attributes_are_null(spark, models):
    nodes = {r["nodeid"]: r for r in nodeset.read_nodeset_nodes(models).collect()}
    assert set(nodes) == {"ns=2;s=A", "ns=2;s=A.X", "ns=1;s=T", "ns=3;s=B.Y"}
    x = nodes["ns=2;s=A.X"]
    assert (x["nodeclass"], x["browsename"], x["datatype"], x["accesslevel"]) == (2, "1:X", "i=11", 3)
    assert json.loads(x["value"]) == 1.5
    t = nodes["ns=1;s=T"]
    assert (t["nodeclass"], t["browsename"], t["isabstract"], t["value"]) == (8, "1:T", True, None)
    y = nodes["ns=3;s=B.Y"]
    assert (y["browsename"], y["datatype"], y["accesslevel"]) == ("3:Y", None, None)
    assert json.loads(y["value"]) == [1, 2]
    assert list(y["arraydimensions"]) == [2]
    assert nodes["ns=2;s=A"]["displayname"] == "Unit A"


def test_references_are_forward_resolved_and_once(spark, models):
    got = sorted(tuple(r) for r in nodeset.read_nodeset_refs(models).collect())
    assert got == [
        ("i=85", "ns=2;s=A", "i=35", 0),
        ("i=85", "ns=3;s=B.Y", "i=35", 1),
        ("ns=2;s=A", "ns=2;s=A.X", "i=47", 0),
        ("ns=3;s=B.Y", "ns=1;s=T", "i=40", 0),
    ]


# Made up for the test: list items with markup characters, an empty item and
# spaces, and a document cut off in the middle.
DOC_LIST = HEADER + """
  <NamespaceUris><Uri>urn:t</Uri></NamespaceUris>
  <UAVariable NodeId="ns=1;s=L" BrowseName="1:L">
    <Value><uax:ListOfString><uax:String>A &lt; B</uax:String><uax:String></uax:String><uax:String>c &amp; d</uax:String></uax:ListOfString></Value>
  </UAVariable>
  <UAVariable NodeId="ns=1;s=S" BrowseName="1:S"><Value><uax:String>x &lt;y&gt;</uax:String></Value></UAVariable>
  <UAVariable NodeId="ns=1;s=E" BrowseName="1:E"><Value><uax:ListOfInt32></uax:ListOfInt32></Value></UAVariable>
</UANodeSet>
"""
DOC_CUT = DOC_A[: DOC_A.index("<UAVariable")]


def test_values_keep_markup_characters_and_empty_items(spark):
    models = spark.createDataFrame([("l.xml", DOC_LIST)], "file_name string, xml string")
    values = {r["nodeid"]: r["value"] for r in nodeset.read_nodeset_nodes(models).collect()}
    assert json.loads(values["ns=1;s=L"]) == ["A < B", "", "c & d"]
    assert json.loads(values["ns=1;s=S"]) == "x <y>"
    assert json.loads(values["ns=1;s=E"]) == []


def test_malformed_documents_are_named_and_give_no_nodes(spark):
    rows = [("cut.xml", DOC_CUT), ("two.xml", "<a/><b/>"), ("l.xml", DOC_LIST)]
    models = spark.createDataFrame(rows, "file_name string, xml string")
    assert sorted(r[0] for r in nodeset.malformed_documents(models).collect()) == ["cut.xml", "two.xml"]
    assert {r["nodeid"] for r in nodeset.read_nodeset_nodes(models).collect()} == {"ns=1;s=L", "ns=1;s=S", "ns=1;s=E"}


def test_problems_of_model_documents(spark):
    again = HEADER + """
  <NamespaceUris><Uri>urn:x</Uri><Uri>urn:a</Uri></NamespaceUris>
  <Aliases><Alias Alias="Gone"> ns=1;s=G </Alias></Aliases>
  <UAObject NodeId=" ns=2;s=A "><References>
    <Reference ReferenceType="i=35">Gone</Reference>
    <Reference ReferenceType="i=35">Gone</Reference>
    <Reference ReferenceType="i=35" IsForward="false">ns=0;i=85</Reference>
    <Reference ReferenceType="i=35">ns=2;s=A.X</Reference>
    <Reference ReferenceType="i=35">ns=7;s=A</Reference>
  </References></UAObject>
</UANodeSet>"""
    rows = [("a.xml", DOC_A), ("again.xml", again), ("cut.xml", DOC_CUT)]
    models = spark.createDataFrame(rows, "file_name string, xml string")
    assert sorted(map(tuple, model_check.model_problems(models).collect()), key=repr) == [
        ("a.xml", "duplicate_node", "ns=2;s=A", None),
        ("again.xml", "duplicate_node", "ns=2;s=A", None),
        ("again.xml", "missing_target", "ns=2;s=A", "Gone"),
        ("again.xml", "missing_target", "ns=2;s=A", "ns=7;s=A"),
        ("cut.xml", "malformed", None, None),
    ]


# Made up for the test: every structured value type, alone and in lists, and names in two languages.
DOC_STRUCTURED = HEADER + """
  <NamespaceUris><Uri>urn:later</Uri></NamespaceUris>
  <UAVariable NodeId="ns=1;s=T" BrowseName="1:T">
    <DisplayName Locale="en">Pump</DisplayName><DisplayName Locale="de">Pumpe</DisplayName>
    <Description>first</Description><Description>second</Description>
    <Value><uax:LocalizedText><uax:Locale>en</uax:Locale><uax:Text>hi &lt;there&gt;</uax:Text></uax:LocalizedText></Value>
  </UAVariable>
  <UAVariable NodeId="ns=1;s=TL" BrowseName="1:TL"><Value><uax:ListOfLocalizedText>
    <uax:LocalizedText><uax:Text>b</uax:Text></uax:LocalizedText><uax:LocalizedText><uax:Locale>en</uax:Locale></uax:LocalizedText>
    <uax:LocalizedText><uax:Locale>en</uax:Locale><uax:Text>a</uax:Text></uax:LocalizedText></uax:ListOfLocalizedText></Value></UAVariable>
  <UAVariable NodeId="ns=1;s=N" BrowseName="1:N"><Value><uax:NodeId><uax:Identifier>ns=1;s=T</uax:Identifier></uax:NodeId></Value></UAVariable>
  <UAVariable NodeId="ns=1;s=Q" BrowseName="1:Q"><Value><uax:QualifiedName><uax:NamespaceIndex>1</uax:NamespaceIndex><uax:Name>Speed</uax:Name></uax:QualifiedName></Value></UAVariable>
  <UAVariable NodeId="ns=1;s=G" BrowseName="1:G"><Value><uax:Guid><uax:String>72962b91-fa75-4ae6-8d28-b404dc7daf63</uax:String></uax:Guid></Value></UAVariable>
  <UAVariable NodeId="ns=1;s=C" BrowseName="1:C"><Value><uax:StatusCode><uax:Code>2147483648</uax:Code></uax:StatusCode></Value></UAVariable>
  <UAVariable NodeId="ns=1;s=B" BrowseName="1:B"><Value><uax:ByteString>AP9
    h</uax:ByteString></Value></UAVariable>
</UANodeSet>
"""


def test_structured_values_give_plain_text(spark):
    models = spark.createDataFrame([("a.xml", DOC_A), ("s.xml", DOC_STRUCTURED)], "file_name string, xml string")
    nodes = {r["nodeid"].removeprefix("ns=3;s="): r for r in nodeset.read_nodeset_nodes(models).collect()}
    values = {name: json.loads(nodes[name]["value"]) for name in ("T", "TL", "N", "Q", "G", "C", "B")}
    assert values == {
        "T": "hi <there>",
        "TL": ["b", "", "a"],
        "N": "ns=3;s=T",
        "Q": "3:Speed",
        "G": "72962b91-fa75-4ae6-8d28-b404dc7daf63",
        "C": 2147483648,
        "B": "00ff61",
    }
    assert (nodes["T"]["displayname"], nodes["T"]["description"]) == ("Pump", "first")


def test_references_of_a_large_folder_are_numbered_over_many_tasks(spark):
    rows = [("hub", f"t{i:04}", "i=35", None) for i in range(500)] + [("hub", "z", "i=35", 7), ("hub", "y", "i=35", 9), ("a", "x", "i=47", None)]
    refs = spark.createDataFrame(rows, "source string, target string, reftype string, ordinal int")
    found = {(r.source, r.target): r.ordinal for r in nodeset.number_references(refs).collect()}
    assert found == {("hub", "z"): 0, ("hub", "y"): 1, ("a", "x"): 0} | {("hub", f"t{i:04}"): i + 2 for i in range(500)}
