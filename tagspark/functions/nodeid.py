"""Node id text as Column expressions.

Canonical form: surrounding white space trimmed and a leading `ns=0;` dropped;
case is kept. A canonical id is well-formed when it reads `i=<digits>`,
`ns=<digits>;i=<digits>` or `ns=<digits>;s=<one or more characters>`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WELL_FORMED_PATTERN = r"(?s)^(?:i=[0-9]+|ns=[0-9]+;i=[0-9]+|ns=[0-9]+;s=.+)$"
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_node_id(c) -> Column:
    """The id as written, without white space around it."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def canonical_node_id(c) -> Column:
    """Trimmed id with a leading `ns=0;` removed (NULL stays NULL)."""
    return F.regexp_replace(trimmed_node_id(c), r"^ns=0;", "")


def is_well_formed(canonical: Column) -> Column:
    """True when a canonical id has one of the accepted shapes; NULL for NULL."""
    return canonical.rlike(WELL_FORMED_PATTERN)


def valid_node_id(c) -> Column:
    """Canonical id when it is well-formed, else NULL."""
    canon = canonical_node_id(c)
    return F.when(is_well_formed(canon), canon)


def bare_name(browsename) -> Column:
    """Browse name without its `<namespace>:` prefix (the text after the first ':')."""
    b = _col(browsename)
    pos = F.instr(b, ":")
    return F.when(pos > 0, b.substr(pos + 1, F.length(b))).otherwise(b)
