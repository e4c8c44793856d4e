"""Checks of plant model documents before they are loaded.

Each document is read once by a streaming XML parser inside a task, which
states what it defines and refers to; comparing the statements of all
documents is left to Spark joins and aggregates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOCAL_ID = re.compile(r"ns=([0-9]+);(.*)", re.DOTALL)
_STATEMENTS = "file_name string, kind string, nodeid string, target string, uri string, rest string"
MALFORMED, NODE, REFERENCE = "malformed", "node", "reference"


class _Document:
    """What one document states: namespace URIs, aliases, nodes and references."""

    def __init__(self, xml: str):
        self.uris: list[str] = []
        self.aliases: dict[str, str] = {}
        self.nodes: list[str] = []
        self.references: list[tuple[str, str]] = []
        self._path: list[str] = []
        self._node: str | None = None
        self._alias = ""
        self._text: list[str] = []
        parser = expat.ParserCreate()
        parser.StartElementHandler = self._start
        parser.EndElementHandler = self._end
        parser.CharacterDataHandler = self._text.append
        parser.Parse(xml, True)

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        self._path.append(name.rpartition(":")[2])
        self._text.clear()
        if len(self._path) == 2:
            self._node = attributes["NodeId"].strip() if "NodeId" in attributes else None
            if self._node is not None:
                self.nodes.append(self._node)
        self._alias = attributes.get("Alias", "")

    def _end(self, name: str) -> None:
        inside = self._path[1:]
        text = "".join(self._text).strip()
        if inside == ["NamespaceUris", "Uri"]:
            self.uris.append(text)
        elif inside == ["Aliases", "Alias"]:
            self.aliases[self._alias] = max(text, self.aliases.get(self._alias, ""))
        elif inside[1:] == ["References", "Reference"] and self._node is not None:
            self.references.append((self._node, text))
        self._path.pop()
        self._text.clear()

    def identity(self, node_id: str) -> tuple[str | None, str]:
        """(namespace URI, rest of the id): '' for the standard namespace, None for an undeclared one."""
        local = _LOCAL_ID.fullmatch(node_id)
        if local is None:
            return "", node_id
        index = int(local[1])
        if index == 0:
            return "", local[2]
        return (self.uris[index - 1] if index <= len(self.uris) else None), local[2]


def _statements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in _STATEMENTS.split(", ")]
    for batch in batches:
        for file_name, xml in zip(batch["file_name"], batch["xml"]):
            try:
                doc = _Document(xml or "")
            except expat.ExpatError:
                yield pd.DataFrame([(file_name, MALFORMED, None, None, None, None)], columns=columns)
                continue
            rows = [(file_name, NODE, n, None, *doc.identity(n)) for n in doc.nodes]
            rows += [(file_name, REFERENCE, n, t, *doc.identity(doc.aliases.get(t, t))) for n, t in doc.references]
            yield pd.DataFrame(rows, columns=columns)


@F.pandas_udf(T.BooleanType())
def is_well_formed(xml: pd.Series) -> pd.Series:
    """Whether a text is one well-formed XML document; a missing or empty text is not."""

    def parses(text: str | None) -> bool:
        try:
            expat.ParserCreate().Parse(text or "", True)
        except expat.ExpatError:
            return False
        return True

    return xml.map(parses).astype(bool)


def model_problems(models: DataFrame) -> DataFrame:
    """`file_name, problem, nodeid, target`: one row per distinct problem.

    * malformed: the document is not well-formed XML; nothing else in it counts.
    * duplicate_node: a node of the document is defined again, in any document.
    * missing_target: a reference names a node that no document defines.
      Nodes of the standard namespace are never missing.

    Ids are shown as written and compared by namespace URI and the rest of the
    id; an id whose namespace index the document does not declare equals none.
    """
    stated = models.select("file_name", "xml").mapInPandas(_statements, _STATEMENTS)
    key = ["uri", "rest"]
    # Both checks look at one group per node id: its definitions are counted
    # first, so a target that many documents refer to is joined with one row.
    defined = stated.where((F.col("kind") == NODE) & F.col("uri").isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("times"))
    checked = stated.where(F.col("kind") != MALFORMED).join(defined, key, "left")
    problem = (
        F.when((F.col("kind") == NODE) & (F.col("times") > 1), F.lit("duplicate_node"))
        .when((F.col("kind") == REFERENCE) & F.col("times").isNull() & ~F.col("uri").eqNullSafe(""), F.lit("missing_target"))
    )
    found = checked.select("file_name", problem.alias("problem"), "nodeid", "target").where(F.col("problem").isNotNull())
    malformed = stated.where(F.col("kind") == MALFORMED).select("file_name", F.col("kind").alias("problem"), "nodeid", "target")
    return found.unionByName(malformed).distinct()
