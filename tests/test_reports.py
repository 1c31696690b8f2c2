"""Report edge cases on small frames built by the tests (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporium.plans import dimensions, reports

ORDERS = ("order_key long, order_id string, customer_key long, order_status string, purchase_date_key int, "
          "total_items int, total_amount decimal(12,2), total_freight decimal(12,2), "
          "total_payment decimal(12,2), actual_delivery_days int, estimated_delivery_days int, "
          "is_late_delivery int")
CUSTOMERS = ("customer_key long, customer_id string, customer_unique_id string, customer_city string, "
             "customer_state string, customer_zip_code_prefix string")


@pytest.fixture(scope="module")
def calendar(spark):
    return dimensions.dim_date(spark, dt.date(2017, 1, 1), dt.date(2017, 12, 31))


def _order(key, status, day, payment):
    return (key, f"o{key}", key, status, day, 1, Decimal("1.00"), Decimal("0.00"), Decimal(payment), 3, 5, 0)


def test_city_spellings_group_but_different_cities_do_not(spark, calendar):
    customers = spark.createDataFrame([
        (1, "c1", "u1", "São Paulo", "SP", "01001"),
        (2, "c2", "u1", "sao paulo", "SP", "01001"),
        (3, "c3", "u1", "Campinas", "SP", "13000"),
        (4, "c4", "u2", None, "RJ", "20000"),
    ], CUSTOMERS)
    orders = spark.createDataFrame([
        _order(1, "delivered", 20170105, "10.00"),
        _order(2, "shipped", 20170301, "20.00"),
        _order(3, "delivered", 20170401, "5.00"),
        _order(4, None, 20170401, "7.00"),
    ], ORDERS)
    rows = {(r["customer_unique_id"], r["customer_city"]): r
            for r in reports.customer_segments(orders, customers, calendar).collect()}
    assert set(rows) == {("u1", "São Paulo"), ("u1", "Campinas")}
    grouped = rows[("u1", "São Paulo")]
    assert grouped["order_count"] == 2 and grouped["customer_segment"] == "returning"
    assert grouped["lifetime_value"] == Decimal("30.00") and grouped["avg_order_value"] == Decimal("15.00")
    assert grouped["customer_tenure_days"] == (dt.date(2017, 3, 1) - dt.date(2017, 1, 5)).days
    assert rows[("u1", "Campinas")]["customer_segment"] == "one-time"


def test_null_status_is_not_live(spark, calendar):
    orders = spark.createDataFrame([_order(1, None, 20170105, "10.00"), _order(2, "", 20170105, "4.00")], ORDERS)
    rows = reports.monthly_revenue(orders, calendar).collect()
    assert [(r["total_orders"], r["total_payments"]) for r in rows] == [(1, Decimal("4.00"))]


def test_top_sellers_break_ties_by_seller_id(spark):
    scoreboard = spark.createDataFrame(
        [(i, sid, "x", "SP", 1, Decimal(rev), Decimal("1.00"), Decimal("0.00"), 1, None)
         for i, (sid, rev) in enumerate([("s9", "50.00"), ("s2", "50.00"), ("s5", "70.00"), ("s1", "10.00"),
                                         ("s3", "50.00"), ("s4", "50.00")], start=1)],
        "seller_key long, seller_id string, seller_city string, seller_state string, total_orders long, "
        "total_revenue decimal(20,2), avg_item_price decimal(20,2), total_freight decimal(20,2), "
        "total_items_sold long, avg_review_score decimal(20,2)")
    top = [r["seller_id"] for r in reports.sample_top_sellers(scoreboard).collect()]
    assert top == ["s5", "s2", "s3", "s4", "s9"]


def test_calendar_rejects_reversed_range(spark):
    with pytest.raises(ValueError):
        dimensions.dim_date(spark, dt.date(2018, 1, 2), dt.date(2018, 1, 1))
    assert dimensions.dim_date(spark).count() == 1096


def test_repeat_gaps_with_one_person_holding_a_third_of_orders(spark):
    from emporium.plans import insights

    # Made-up orders: person "hot" places every third order, the others one or two each.
    customers, orders, by_person = [], [], {}
    for k in range(1, 601):
        person = "hot" if k % 3 == 0 else f"p{k % 250}"
        day = 20170101 + (k % 28)
        customers.append((k, f"c{k}", person, "x", "SP" if k % 2 else "RJ", "01001"))
        orders.append(_order(k, "delivered", day, "1.00"))
        by_person.setdefault(person, []).append((day, f"o{k}", "SP" if k % 2 else "RJ"))
    got = {r["state"]: r for r in insights.customer_repeat_gaps(
        spark.createDataFrame(orders, ORDERS), spark.createDataFrame(customers, CUSTOMERS)).collect()}
    expected: dict[str, list[int]] = {}
    buyers: dict[str, set[str]] = {}
    for person, rows in by_person.items():
        rows.sort()
        for (d0, _, _), (d1, _, state) in zip(rows, rows[1:]):
            gap = (dt.date(2017, 1, d1 - 20170100) - dt.date(2017, 1, d0 - 20170100)).days
            expected.setdefault(state, []).append(gap)
            buyers.setdefault(state, set()).add(person)
    assert set(got) == set(expected)
    for state, gaps in expected.items():
        assert got[state]["gaps"] == len(gaps)
        assert got[state]["repeat_buyers"] == len(buyers[state])
        assert got[state]["max_gap_days"] == max(gaps)
        assert got[state]["within_30_days"] == sum(1 for g in gaps if g <= 30)
        mean = (Decimal(sum(gaps)) / Decimal(len(gaps))).quantize(Decimal("0.1"), rounding="ROUND_HALF_UP")
        assert got[state]["avg_gap_days"] == mean


def test_geography_with_one_zip_holding_a_third_of_points(spark):
    from emporium import schemas as S

    # Made-up points: zip "01001" gets every third point, spelled several ways.
    spellings = ["São Paulo", "sao paulo", "SAO PAULO", "Santos"]
    rows = []
    for i in range(3000):
        zip_code = "01001" if i % 3 == 0 else f"{i % 97:05d}"
        lat = Decimal(-(i % 1000)) / Decimal(1000) - Decimal("0.000000005")
        rows.append((zip_code, lat.quantize(Decimal("0.00000001")), Decimal("-46.5"), spellings[i % 4], "sp"))
    geo = spark.createDataFrame(rows, S.GEOLOCATION.staging_schema)
    got = {r["zip_code_prefix"]: r for r in dimensions.dim_geography(geo).collect()}
    hot = [r for r in rows if r[0] == "01001"]
    mean = (sum(r[1] for r in hot) / Decimal(len(hot))).quantize(Decimal("0.00000001"), rounding="ROUND_HALF_UP")
    assert got["01001"]["avg_latitude"] == mean
    assert got["01001"]["city"] == "SAO PAULO"
    assert got["01001"]["state"] == "sp"
    assert sorted(r["geo_key"] for r in got.values()) == list(range(1, len(got) + 1))
