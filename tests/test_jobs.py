"""End-to-end jobs: a rebuild is repeatable and a rerun keeps keyed staging."""

from __future__ import annotations

import pytest

from emporium import schemas as S
from emporium.plans import jobs, quality
from tests.compare import diff


@pytest.fixture(scope="module")
def built(spark, tables_root):
    return jobs.full_build(spark, f"{tables_root}/odd")


def _snapshot(wh):
    return {n: wh.table(n).collect() for n in S.DIMENSION_NAMES + S.FACT_NAMES}


def test_rebuild_from_staging_is_repeatable(built):
    wh = built.warehouse
    first = _snapshot(wh)
    counts = {r["tbl"]: r["row_count"] for r in jobs.rebuild_from_staging(wh).collect()}
    second = _snapshot(wh)
    for name in first:
        assert not diff(first[name], second[name]), name
        assert counts[name] == len(first[name])


def test_facts_keep_staging_counts(built):
    counts = {r["tbl"]: r["row_count"] for r in quality.warehouse_row_counts(built.warehouse).collect()}
    staged = {r["tbl"]: r["row_count"] for r in quality.staging_row_counts(built.warehouse).collect()}
    assert counts["fact_orders"] == staged["stg_orders"]
    assert counts["fact_order_items"] == staged["stg_order_items"]
    assert counts["fact_payments"] == staged["stg_order_payments"]
    assert counts["fact_reviews"] == staged["stg_order_reviews"]
    assert counts["dim_customers"] == staged["stg_customers"]
    assert counts["dim_date"] == 1096


def test_rerun_keeps_keyed_staging_and_doubles_geolocation(spark, built, tables_root):
    wh = built.warehouse
    before = {n: wh.read(n).collect() for n in S.STAGING_NAMES}
    geo_dim = wh.table("dim_geography").collect()
    views = {n: wh.view(n).collect() for n in S.VIEW_NAMES}
    again = jobs.full_build(spark, f"{tables_root}/odd", warehouse=wh)
    for name in S.STAGING_NAMES:
        after = again.warehouse.read(name).collect()
        if name == "stg_geolocation":
            assert len(after) == 2 * len(before[name])
        else:
            assert not diff(before[name], after), name
    assert not diff(geo_dim, again.warehouse.table("dim_geography").collect())
    for name in S.VIEW_NAMES:
        assert not diff(views[name], again.warehouse.view(name).collect()), name
