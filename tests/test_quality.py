"""Quality checks fire on damaged input and stay silent on a clean build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.plans import quality
from emporium.plans.jobs import full_build
from tests.builders import write_exports


@pytest.fixture(scope="module")
def damaged(spark):
    # Made-up exports: scores 0, 6 and text, a payment of -1, an item of an unknown product.
    ts = "2017-01-10 10:00:00"
    rows = {
        "raw_customers": [("c1", "u1", "01001", "x", "SP")],
        "raw_orders": [("o1", "c1", "delivered", ts, "", "", "", "2017-01-20 00:00:00"),
                       ("o2", "c1", "delivered", ts, "", "", "", "2017-01-20 00:00:00")],
        "raw_order_items": [("o1", "1", "p1", "s1", "", "1.00", "1.00"),
                            ("o1", "2", "p9", "s1", "", "1.00", "1.00")],
        "raw_order_payments": [("o1", "1", "voucher", "1", "-1.00"), ("o2", "1", "voucher", "1", "5.00")],
        "raw_order_reviews": [("r1", "o1", "", "", "", ts, ts), ("r2", "o1", "6", "", "", ts, ts),
                              ("r3", "o2", "5 estrelas", "", "", ts, ts)],
        "raw_products": [("p1", "casa", "1", "1", "1", "1", "1", "1", "1")],
        "raw_sellers": [("s1", "01001", "x", "SP")],
        "raw_geolocation": [("01001", "-1", "-1", "x", "SP")],
        "raw_category_translation": [("casa", "home")],
    }
    return full_build(spark, write_exports(spark, rows))


def _as_dict(df):
    return {r[0]: r[-1] for r in df.collect()}


def test_business_rules(damaged):
    t = damaged.warehouse.table
    got = _as_dict(quality.business_rules(t("fact_orders"), t("fact_payments"), t("fact_reviews")))
    assert got == {"orders with negative total_amount": 0, "payments with negative value": 1,
                   "reviews with score out of range (1-5)": 2}


def test_null_keys_count_unknown_product(damaged):
    t = damaged.warehouse.table
    got = _as_dict(quality.null_keys(t("fact_orders"), t("fact_order_items")))
    assert got["fact_order_items.product_key IS NULL"] == 1
    assert got["fact_order_items.seller_key IS NULL"] == 0


def test_referential_integrity_after_dimension_damage(damaged):
    t = damaged.warehouse.table
    clean = _as_dict(quality.referential_integrity(t("fact_orders"), t("fact_order_items"), t("dim_customers"),
                                                   t("dim_products"), t("dim_sellers")))
    assert set(clean.values()) == {0}
    broken_sellers = t("dim_sellers").where(F.col("seller_id") != "s1")
    got = _as_dict(quality.referential_integrity(t("fact_orders"), t("fact_order_items"), t("dim_customers"),
                                                 t("dim_products"), broken_sellers))
    assert got["order_items with missing seller_key"] == 2


def test_assertions_fail_on_damage(damaged):
    rows = quality.assertions(damaged.warehouse)
    got = {r["check_name"]: r for r in rows.collect()}
    assert len(got) == 26
    assert not got["No negative payment values"]["passed"]
    assert not got["All review scores 1-5"]["passed"]
    assert got["dim_date has rows"]["passed"]
    assert not quality.suite_passed(rows)


def test_key_constraints_clean(damaged):
    wh = damaged.warehouse
    names = list(quality.STAGING_KEYS) + list(quality.WAREHOUSE_PRIMARY_KEYS)
    rows = quality.key_constraints({n: wh.table(n) for n in names}).collect()
    assert len(rows) == 8 * 2 + 9 * 2 + 8
    assert all(r["violations"] == 0 for r in rows)


def test_key_constraints_fire(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    v = quality.key_violations(df, ["k"]).first()
    assert (v["duplicates"], v["nulls"]) == (1, 1)


def test_layer_status_and_sizes(damaged):
    status = {r["layer"]: r for r in quality.layer_status(damaged.warehouse).collect()}
    assert status["overall"]["found"] == 14 and status["overall"]["complete"]
    assert status["staging"]["found"] == 9
    sizes = quality.table_sizes(damaged.warehouse).collect()
    assert len(sizes) == 18
    assert all(r["size_mb"] >= 0 for r in sizes)
    counts = [r["row_count"] for r in sizes]
    assert counts == sorted(counts, reverse=True)


def test_table_sizes_match_files_on_disk(damaged):
    import glob
    import os
    from decimal import ROUND_HALF_UP, Decimal

    root = damaged.warehouse.root.replace("file:", "")
    for r in quality.table_sizes(damaged.warehouse).collect():
        files = glob.glob(os.path.join(root, r["table_name"], "**", "*.parquet"), recursive=True)
        size = sum(os.path.getsize(f) for f in files)
        expected = (Decimal(size) / Decimal(1048576)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r["size_mb"] == expected, r["table_name"]
        assert r["row_count"] == damaged.warehouse.read(r["table_name"]).count()
