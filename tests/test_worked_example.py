"""A hand-worked example through the whole warehouse, checking the five views and further reports.

All rows below are made up for the test.  They exercise: a padded, re-cased
status and city; rounding of 20.005 up to 20.01; an order outside the
calendar; lateness on the estimate's own day; a delivered order without a
delivery time; an order with two reviews doubling its items in the seller and
category views; a review id reused on a later order (dropped); a product with
no category; two customer ids of one person; a category without a translation;
a malformed weight; a seller exported twice; a zip prefix with two cities.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporium import schemas as S
from emporium.plans import insights, quality
from emporium.plans.warehouse import Warehouse
from tests.builders import write_exports

D = Decimal


@pytest.fixture(scope="module")
def warehouse(spark):
    ts = "{} 00:00:00".format
    rows = {
        "raw_customers": [
            ("c1", "u1", "20000", " rio ", "rj"),
            ("c2", "u1", "20000", "rio", "RJ"),
            ("c3", "u2", "01001", "", "sp"),
            ("c4", "u2", "01001", "", "SP"),
        ],
        "raw_orders": [
            ("o1", "c1", " Delivered", "2017-01-10 10:00:00", "", "", "2017-01-20 09:00:00", ts("2017-01-20")),
            ("o2", "c2", "delivered", "2017-01-31 23:00:00", "", "", "", ts("2017-02-15")),
            ("o3", "c3", "canceled", "2017-02-01 08:00:00", "", "", "", ts("2017-02-11")),
            ("o4", "c4", "shipped", "2019-01-02 08:00:00", "", "", "", ts("2019-01-12")),
        ],
        "raw_order_items": [
            ("o1", "1", "p1", "s1", "", "10.00", "1.00"),
            ("o1", "2", "p2", "s1", "", "20.00", "2.00"),
            ("o3", "1", "p1", "s1", "", "5.00", "0.50"),
        ],
        "raw_order_payments": [
            ("o1", "1", "credit_card", "1", "30.00"),
            ("o1", "2", "voucher", "1", "3.00"),
            ("o2", "1", "boleto", "1", "7.01"),
        ],
        "raw_order_reviews": [
            ("r1", "o1", "5", "", "", ts("2017-01-21"), "2017-01-22 10:00:00"),
            ("r2", "o1", "2", "", "", ts("2017-01-21"), "2017-01-23 10:00:00"),
            ("r1", "o2", "1", "", "", ts("2017-02-16"), "2017-02-17 10:00:00"),
        ],
        "raw_products": [
            ("p1", "casa", "10", "100", "1", "500", "10", "10", "10"),
            ("p2", "", "10", "100", "1", "500", "10", "10", "10"),
            ("p3", "moveis", "10", "100", "1", "12x", "10", "10", "10"),
        ],
        "raw_sellers": [("s1", "11000", "santos", "SP"), ("s1", "11000", "santos", "SP")],
        "raw_geolocation": [("20000", "-22.9", "-43.2", "rio", "RJ"), ("20000", "-22.9", "-43.2", "RIO", "RJ"),
                            ("20000", "-22.9", "-43.2", "niteroi", "RJ")],
        "raw_category_translation": [("casa", "home")],
    }
    folder = write_exports(spark, rows)
    wh = Warehouse.fresh(spark, folder)
    wh.load_all_staging()
    wh.rebuild_model()
    return wh


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_revenue(warehouse):
    assert _rows(warehouse.view("vw_monthly_revenue")) == [
        (2017, 1, "January", 2, D("30.00"), D("3.00"), D("40.01"), D("20.01"), 2)]


def test_delivery_performance(warehouse):
    assert _rows(warehouse.view("vw_delivery_performance")) == [
        ("RJ", 2017, 1, 2, D("10.0"), D("12.5"), 1, D("50.0"))]


def test_seller_performance_counts_reviews_per_item(warehouse):
    assert _rows(warehouse.view("vw_seller_performance")) == [
        (1, "s1", "santos", "SP", 2, D("65.00"), D("13.00"), D("6.50"), 5, D("3.50"))]


def test_category_performance(warehouse):
    assert _rows(warehouse.view("vw_product_category_performance")) == [
        ("unknown", 1, 2, D("40.00"), D("20.00"), D("3.50")),
        ("home", 2, 3, D("25.00"), D("8.33"), D("3.50"))]


def test_customer_segments(warehouse):
    assert _rows(warehouse.view("vw_customer_segments")) == [
        ("u1", "rio", "RJ", 2, D("40.01"), D("20.01"), dt.date(2017, 1, 10), dt.date(2017, 1, 31), 21, "returning")]


def test_reused_review_id_keeps_first_row(warehouse):
    reviews = _rows(warehouse.table("fact_reviews").select("review_id", "order_id", "review_score").orderBy("review_id"))
    assert reviews == [("r1", "o1", 5), ("r2", "o1", 2)]


def test_payment_type_mix(warehouse):
    assert _rows(insights.payment_type_mix(warehouse.table("fact_payments"))) == [
        ("credit_card", 1, 1, D("30.00"), D("30.00"), D("1.00")),
        ("boleto", 1, 1, D("7.01"), D("7.01"), D("1.00")),
        ("voucher", 1, 1, D("3.00"), D("3.00"), D("1.00"))]


def test_payment_reconciliation(warehouse):
    assert sorted(_rows(insights.payment_reconciliation(warehouse.table("fact_orders")))) == [
        ("o2", "delivered", D("0.00"), D("0.00"), D("7.01"), D("7.01")),
        ("o3", "canceled", D("5.00"), D("0.50"), D("0.00"), D("-5.50"))]


def test_orders_without_items(warehouse):
    found = insights.orders_without_items(warehouse.clean("stg_orders"), warehouse.staging("stg_order_items"))
    assert sorted(_rows(found)) == [("o2", "delivered", dt.datetime(2017, 1, 31, 23)), ("o4", "shipped", dt.datetime(2019, 1, 2, 8))]


def test_orders_by_zip(warehouse):
    t = warehouse.table
    assert sorted(_rows(insights.orders_by_zip(t("fact_orders"), t("dim_customers"), t("dim_geography")))) == [
        ("01001", 1, D("0.00"), None, None), ("20000", 2, D("40.01"), D("-22.90000000"), D("-43.20000000"))]


def test_untranslated_categories(warehouse):
    t = warehouse.table
    found = insights.untranslated_categories(t("dim_products"), warehouse.clean("stg_category_translation"), t("fact_order_items"))
    assert _rows(found) == [("moveis", 1, 0)]


def test_review_reports(warehouse):
    reviews = warehouse.table("fact_reviews")
    assert sorted(_rows(insights.review_score_distribution(reviews))) == [(2017, 1, 2, 1, 1), (2017, 1, 5, 1, 1)]
    # Answered after 34 and 58 hours.
    assert _rows(insights.review_response_times(reviews)) == [(2017, 1, 2, 46.0, 58.0, 0)]


def test_seller_and_category_reports(warehouse):
    t = warehouse.table
    assert _rows(insights.seller_delivery_performance(t("fact_orders"), t("fact_order_items"), t("dim_sellers"))) == [
        ("s1", "SP", 1, 1, D("100.0"), D("10.0"))]
    assert _rows(insights.seller_monthly_revenue(t("fact_order_items"), t("dim_sellers"), t("fact_orders"), t("dim_date"))) == [
        ("s1", "SP", 2017, 1, 1, 2, D("30.00"), D("3.00"))]
    by_category = insights.category_monthly_revenue(t("fact_order_items"), t("dim_products"), t("fact_orders"), t("dim_date"))
    assert sorted(_rows(by_category)) == [("home", 2017, 1, 1, 1, D("10.00"), D("1.00")), ("unknown", 2017, 1, 1, 1, D("20.00"), D("2.00"))]


def test_state_reports(warehouse):
    t = warehouse.table
    assert _rows(insights.late_delivery_alerts(warehouse.view("vw_delivery_performance"), threshold=49.9)) == [("RJ", 2017, 1, 2, 1, D("50.0"))]
    assert _rows(insights.late_delivery_alerts(warehouse.view("vw_delivery_performance"), threshold=50.0)) == []
    assert _rows(insights.freight_share_by_state(t("fact_orders"), t("dim_customers"), t("dim_date"))) == [
        ("RJ", 2017, 1, 2, D("30.00"), D("3.00"), D("10.00"))]
    assert _rows(insights.geolocation_zip_conflicts(warehouse.staging("stg_geolocation"))) == [("20000", 3, 1, 2, 3)]


def test_load_audits(warehouse):
    raws = {spec: warehouse.raw(spec) for spec in S.ALL_TABLES}
    audit = {row[0]: tuple(row)[1:] for row in quality.dedup_summary(raws).collect()}
    # One review id was reused with other values; one seller row was repeated exactly.
    assert audit == {"stg_customers": (4, 4, 0, 0), "stg_orders": (4, 4, 0, 0), "stg_order_items": (3, 3, 0, 0),
                     "stg_order_payments": (3, 3, 0, 0), "stg_order_reviews": (3, 2, 1, 0), "stg_products": (3, 3, 0, 0),
                     "stg_sellers": (2, 1, 1, 1), "stg_geolocation": (3, 3, 0, 0), "stg_category_translation": (1, 1, 0, 0)}
    assert [r for r in _rows(quality.rejected_values(raws)) if r[2]] == [("stg_products", "product_weight_g", 1)]
