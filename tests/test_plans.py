"""Physical plans: no Python UDFs, no Cartesian products, scans pruned and filters pushed."""

from __future__ import annotations

import pytest

from emporium.plans import insights
from emporium.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf0001):
    w = Warehouse.fresh(spark, sf0001)
    w.load_all_staging()
    w.rebuild_model()
    return w


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("view", ["vw_monthly_revenue", "vw_delivery_performance", "vw_seller_performance",
                                  "vw_product_category_performance", "vw_customer_segments"])
def test_views_stay_in_the_jvm(wh, view):
    plan = _plan(wh.view(view))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_live_filter_reaches_the_scan(wh):
    text = wh.view("vw_monthly_revenue")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "order_status" in text


def test_reports_read_only_needed_columns(wh):
    df = insights.payment_reconciliation(wh.table("fact_orders"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "purchase_date_key" not in text.split("ReadSchema")[-1]


def test_dedup_combines_before_the_shuffle(wh):
    from emporium import schemas as S
    from emporium.plans.staging import load
    text = _plan(load(wh.raw(S.ORDERS), S.ORDERS))
    assert "partial_min" in text


REPORTS = ["load_dedup_summary", "load_rejected_values", "dq_key_constraints", "dq_null_keys",
           "dq_referential_integrity", "dq_business_rules", "record_lineage", "order_latest_state",
           "late_delivery_alerts", "distinct_buyers_monthly_approx", "delivery_days_quantiles_approx",
           "seller_delivery_performance", "category_monthly_revenue", "payment_type_mix", "orders_by_zip",
           "orders_without_items", "payment_reconciliation", "untranslated_categories",
           "review_score_distribution", "review_response_times", "seller_monthly_revenue",
           "geolocation_zip_conflicts", "freight_share_by_state", "customer_repeat_gaps"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, sf0001, name):
    from emporium.plans import registry

    plan = _plan(getattr(registry, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_small_appends_do_not_shuffle_the_stored_table(wh):
    """Only the few stored keys that a batch shares are shuffled; the stored table is read where it lies."""
    from emporium.operators.dedup import not_stored
    from emporium.operators.storage import materialize

    stored = wh.staging("stg_orders")
    batch = materialize(stored.limit(20), "batch")
    plan = _plan(not_stored(batch, stored, ["order_id"]))
    scan = plan[plan.index("LeftSemi"):]
    assert "BroadcastHashJoin" in plan and scan.index("FileScan") < scan.index("Exchange")
    assert not_stored(batch, stored, ["order_id"]).isEmpty()


def test_surrogate_key_check_shuffles_bitmaps(wh):
    from emporium.plans.quality import surrogate_key_violations

    plan = _plan(surrogate_key_violations(wh.table("fact_orders"), "order_key"))
    assert "partial_bitmap_construct_agg" in plan
    orders = wh.table("fact_orders").select("order_key")
    repeated = orders.union(orders.where("order_key <= 7")).union(orders.where("order_key <= 3").selectExpr("null"))
    assert tuple(surrogate_key_violations(repeated, "order_key").first()) == (7 + 2, 3)


def test_load_shuffles_whole_rows_once(wh):
    from emporium import schemas as S
    from emporium.operators.dedup import first_in_key_order
    from emporium.plans.staging import typed

    loaded = first_in_key_order(typed(wh.raw(S.ORDER_ITEMS), S.ORDER_ITEMS), S.ORDER_ITEMS.key)
    plan = _plan(loaded)
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1


def test_order_fact_shuffles_no_timestamps(spark, wh):
    from emporium.plans import facts

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(facts.fact_orders(wh.clean("stg_orders"), wh.table("dim_customers"), wh.staging("stg_order_items"),
                                       wh.staging("stg_order_payments")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    top = plan[:plan.index("Exchange")]
    assert "order_purchase_timestamp" not in top and "customer_id" not in top
