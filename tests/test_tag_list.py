"""The tag list of model documents; the document below is made up for the test."""

from __future__ import annotations

import json
from xml.etree import ElementTree

from tagspark.sources import nodeset
from tagspark.sources.tables import table_path

TYPES = 'xmlns:m="http://example.org/model" xmlns:t="http://example.org/types"'
# (attributes, content of Value, expected JSON value)
VARIABLES = [
    ('NodeId=" ns=1;s=A " DataType="Number" AccessLevel="3"', "<t:Double>1.5</t:Double>", 1.5),
    ('NodeId="ns=1;s=A" DataType="i=12" AccessLevel="1"', "<t:String>  a b </t:String>", "  a b "),
    ('NodeId="i=1"', "<t:String/>", ""),
    ('NodeId="i=2"', "<t:ListOfString><t:String> x</t:String><t:String/></t:ListOfString>", [" x", ""]),
    ('NodeId="i=3"', "<t:Boolean>true</t:Boolean>", True),
    ('NodeId="i=4"', "<t:UInt64>18446744073709551615</t:UInt64>", 18446744073709551615),
    ('NodeId="i=5"', "<t:Double>.5</t:Double>", 0.5),
    ('NodeId="i=6"', "<t:Int32>+007</t:Int32>", 7),
    ('NodeId="i=7"', "<t:ByteString>\nAP8=\n</t:ByteString>", "00ff"),
    ('NodeId="i=8"', "<t:LocalizedText><t:Locale>en</t:Locale><t:Text>Flow</t:Text></t:LocalizedText>", "Flow"),
    ('NodeId="i=9"', "<t:QualifiedName><t:NamespaceIndex>2</t:NamespaceIndex><t:Name>Pump</t:Name></t:QualifiedName>", "2:Pump"),
    ('NodeId="i=10"', "<t:NodeId><t:Identifier>ns=0;i=5</t:Identifier></t:NodeId>", "ns=0;i=5"),
    ('NodeId="i=11"', "<t:ListOfInt32><t:Int32>2</t:Int32><t:Int32>1</t:Int32></t:ListOfInt32>", [2, 1]),
]


def test_tag_list_of_a_document(spark):
    variables = "".join(
        f'<m:UAVariable {attributes}><m:DisplayName Locale="en">Tag {i}</m:DisplayName><m:DisplayName>Zweiter</m:DisplayName><m:Value>{value}</m:Value></m:UAVariable>'
        for i, (attributes, value, _) in enumerate(VARIABLES)
    )
    bare = '<m:UAVariable NodeId="i=99"/><m:UAVariable BrowseName="no id"/><m:UAObject NodeId="i=98"/>'
    aliases = '<m:Aliases><m:Alias Alias="Number"> i=11 </m:Alias></m:Aliases>'
    document = f"<m:UANodeSet {TYPES}>{aliases}{variables}{bare}</m:UANodeSet>"
    models = spark.createDataFrame([("a.xml", document), ("broken.xml", document[:-5])], "file_name string, xml string")
    rows = {r.display_name: r for r in nodeset.tag_list(models).collect()}
    assert len(rows) == len(VARIABLES) + 1
    assert [json.loads(rows[f"Tag {i}"].initial_value) for i in range(len(VARIABLES))] == [value for _, _, value in VARIABLES]
    assert tuple(rows["Tag 0"]) == ("a.xml", "ns=1;s=A", "Tag 0", "i=11", True, "1.5")
    assert tuple(rows["Tag 1"])[1:5] == ("ns=1;s=A", "Tag 1", "i=12", False)
    assert tuple(rows[None]) == ("a.xml", "i=99", None, None, False, None)


def test_tag_list_of_stored_documents(spark, odd_dir):
    """Ids and first names equal those that another XML parser finds."""
    models = spark.read.parquet(table_path(odd_dir, "model_files"))
    expected = []
    for row in models.collect():
        try:
            root = ElementTree.fromstring(row.xml)
        except ElementTree.ParseError:
            continue
        for node in root.findall("{*}UAVariable[@NodeId]"):
            name = node.find("{*}DisplayName")
            expected.append((row.file_name, node.get("NodeId").strip(), None if name is None else name.text or ""))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:3]) for r in nodeset.tag_list(models).collect())
