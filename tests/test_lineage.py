"""Lineage and change capture checked against brute force over the raw export."""

from __future__ import annotations

import pyarrow.parquet as pq

from emporium.plans import registry


def _raw_orders(raw_dir: str):
    return pq.read_table(f"{raw_dir}/raw_orders.parquet").to_pylist()


def test_lineage_points_at_first_raw_row(spark, tables_root):
    raw_dir = f"{tables_root}/odd"
    rows = _raw_orders(raw_dir)
    first, count = {}, {}
    for i, r in enumerate(rows):
        key = r["order_id"] or ""
        first.setdefault(key, i)
        count[key] = count.get(key, 0) + 1
    lineage = registry.record_lineage(spark, raw_dir).where("table_name = 'fact_orders'").collect()
    assert len(lineage) == len(first)
    for r in lineage:
        assert r["raw_row"] == first[r["natural_key"]]
        assert r["raw_rows"] == count[r["natural_key"]]
        assert r["raw_table"] == "raw_orders"


def test_latest_state_takes_last_row(spark, tables_root):
    raw_dir = f"{tables_root}/odd"
    rows = _raw_orders(raw_dir)
    last, count = {}, {}
    for r in rows:
        key = r["order_id"] or ""
        last[key] = r
        count[key] = count.get(key, 0) + 1
    got = {r["order_id"]: r for r in registry.order_latest_state(spark, raw_dir).collect()}
    assert set(got) == set(last)
    for key, r in got.items():
        status = (last[key]["order_status"] or "").lower().strip(" ")
        assert r["order_status"] == status
        assert r["changes"] == count[key]
