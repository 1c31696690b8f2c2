"""Every query with reference SQL returns the same rows in Spark as in DuckDB."""

from __future__ import annotations

import pytest

from emporium.plans import registry
from emporium.plans.sql import reference_names, reference_sql
from tests.compare import diff, duck

# Queries whose Spark code lives outside the library registry (stand-in input
# or streaming) are compared in their own tests.
NAMES = [n for n in reference_names() if hasattr(registry, n)]


_CONNECTIONS: dict[str, object] = {}


def _con(raw_dir: str):
    if raw_dir not in _CONNECTIONS:
        _CONNECTIONS[raw_dir] = duck(raw_dir)
    return _CONNECTIONS[raw_dir]


# sf0.01 is a regular scale; "odd" is a small copy with nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, tables_root, dataset, name):
    raw_dir = f"{tables_root}/{dataset}"
    con = _con(raw_dir)
    df = getattr(registry, name)(spark, raw_dir)
    got = df.collect()
    cursor = con.execute(reference_sql(name))
    expected = cursor.fetchall()
    assert len(df.columns) == len(cursor.description)
    problem = diff(got, expected)
    assert not problem, problem
