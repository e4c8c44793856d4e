"""Reference SQL for the named jobs, as plain DuckDB queries.

Each `<name>.sql` file sits beside the code of its job and states the job's
result over tables registered as views under their stored names. They serve
as independent checks of the Spark plans.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def names() -> list[str]:
    return sorted(_index())


def reference_sql(name: str) -> str:
    """The reference SQL text of one job."""
    try:
        return _index()[name].read_text()
    except KeyError:
        raise KeyError(f"no reference SQL for {name!r}") from None
