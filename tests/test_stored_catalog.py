"""Reports on stored catalogs, over small hand-made catalogs."""

from __future__ import annotations

from tagspark.model import CATALOG_EDGE_SCHEMA, CATALOG_NODE_SCHEMA
from tagspark.operators.catalog import Catalog, read_catalog, register_catalog, write_catalog
from tagspark.operators.stored_catalog import catalog_changes, equipment_register


def _catalog(spark, nodes, edges):
    rows = [tuple(n.get(f.name) for f in CATALOG_NODE_SCHEMA.fields) for n in nodes]
    return Catalog(spark.createDataFrame(rows, CATALOG_NODE_SCHEMA), spark.createDataFrame(edges, CATALOG_EDGE_SCHEMA))


NODES = [
    {"id": 0, "nodeid": "i=61", "nodeclass": 8},
    {"id": 1, "nodeid": "T", "nodeclass": 8},
    {"id": 2, "nodeid": "folder", "nodeclass": 1, "typeid": 0, "descendants": [3, 4]},
    {
        "id": 3,
        "nodeid": "pump",
        "nodeclass": 1,
        "typeid": 1,
        "parentid": 2,
        "properties": '{"Tag":{"nodeid":"a","value":" P-1 "},"HighAlarm":{"nodeid":"b","value":7.5}}',
        "descendants": [3, 4, 5, 6],
    },
    {"id": 4, "nodeid": "valve", "nodeclass": 1, "typeid": 1, "parentid": 3,
     "properties": '{"Tag":{"nodeid":"c","value":5},"HighAlarm":{"nodeid":"d","value":"9"}}'},
    {"id": 5, "nodeid": "pump.X", "nodeclass": 2, "parentid": 3, "accesslevel": 3},
    {"id": 6, "nodeid": "pump.Y", "nodeclass": 2, "parentid": 3},
]
EDGES = [(2, 3, None), (3, 4, 1), (3, 4, 1), (3, 5, 1)]


def test_equipment_register_from_a_stored_catalog(spark, scratch_dir):
    write_catalog(_catalog(spark, NODES, EDGES), scratch_dir)
    stored = read_catalog(spark, scratch_dir)
    register_catalog(spark, stored, "kept_")
    assert spark.sql("SELECT count(*) FROM kept_nodes n JOIN kept_edges e ON n.id = e.parentid").first()[0] == 4
    assert sorted(map(tuple, equipment_register(stored).collect())) == [
        ("pump", "T", " P-1 ", 7.5, 2, 1, 1),
        ("valve", "T", None, None, 0, 0, 0),
    ]


def test_changes_between_catalogs(spark):
    old = _catalog(spark, NODES, EDGES)
    # The revision has other crawl ids, reordered JSON, a renamed valve, a new node and no pump.Y.
    revised = []
    for node in NODES[:-1]:
        moved = {k: v + 10 if k in ("id", "typeid", "parentid") else v for k, v in node.items()}
        revised.append(moved)
    revised[3]["properties"] = '{"HighAlarm": {"value": 7.5, "nodeid": "b"}, "Tag": {"nodeid": "a", "value": " P-1 "}}'
    revised[4] |= {"displayname": "V", "typeid": 10}
    revised.append({"id": 17, "nodeid": "new", "nodeclass": 1})
    new = _catalog(spark, revised, [(12, 13, None), (13, 14, 11), (13, 17, None)])
    assert catalog_changes(old, old).count() == 0
    assert sorted(map(tuple, catalog_changes(old, new).collect()), key=repr) == [
        ("edge", "added", "pump", "new", None, None),
        ("edge", "removed", "pump", "pump.X", "T", None),
        ("node", "added", "new", None, None, None),
        ("node", "changed", "valve", None, None, ["displayname", "typeid"]),
        ("node", "removed", "pump.Y", None, None, None),
    ]
