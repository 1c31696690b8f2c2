"""Approximate reports stay within their stated accuracy of exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from emporium.plans import registry


def test_distinct_buyers_within_five_percent(spark, sf001):
    approx = registry.distinct_buyers_monthly_approx(spark, sf001).collect()
    wh = registry.session_warehouse(spark, sf001)
    fo, dc, dd = wh.table("fact_orders"), wh.table("dim_customers"), wh.table("dim_date")
    live = fo.where(F.col("order_status").isNotNull() & ~F.col("order_status").isin("canceled", "unavailable"))
    exact = (live.join(dc, "customer_key").join(dd, F.col("purchase_date_key") == F.col("date_key"))
             .groupBy("year", "month").agg(F.count_distinct("customer_unique_id").alias("n"), F.count("*").alias("o")))
    truth = {(r["year"], r["month"]): (r["n"], r["o"]) for r in exact.collect()}
    assert len(approx) == len(truth)
    for r in approx:
        n, orders = truth[(r["year"], r["month"])]
        assert r["orders"] == orders
        assert abs(r["buyers_estimate"] - n) <= 0.05 * n


def test_delivery_quantiles_rank_error(spark, sf001):
    got = {r["state"]: r for r in registry.delivery_days_quantiles_approx(spark, sf001).collect()}
    wh = registry.session_warehouse(spark, sf001)
    rows = (wh.table("fact_orders").where((F.col("order_status") == "delivered")
                                          & F.col("actual_delivery_days").isNotNull())
            .join(wh.table("dim_customers"), "customer_key")
            .select("customer_state", "actual_delivery_days").collect())
    by_state: dict[str, list[int]] = {}
    for r in rows:
        by_state.setdefault(r[0], []).append(r[1])
    assert set(got) == set(by_state)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state]["delivered_orders"] == n
        for q, col in ((0.5, "median_days"), (0.9, "p90_days")):
            target = math.ceil(q * n)
            v = got[state][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n, (state, q)
