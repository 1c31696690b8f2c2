"""Reference SQL (DuckDB dialect) stating what each named query returns.

``warehouse_tables.sql`` defines staging, cleaned staging, dimensions, facts
and views as one ``WITH`` list over the raw exports; each ``<query>.sql`` holds
the final ``SELECT`` of one query.  The tests run these statements in DuckDB
over the same exports and compare the results with the Spark queries.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE = "warehouse_tables.sql"


@cache
def warehouse_tables_sql() -> str:
    """The shared ``WITH`` list defining staging, dimensions, facts and views."""
    return (_HERE / _PRELUDE).read_text()


@cache
def reference_sql(name: str) -> str:
    """The complete reference statement for query ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    return f"{warehouse_tables_sql()}\n{body}"


def reference_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name != _PRELUDE)
