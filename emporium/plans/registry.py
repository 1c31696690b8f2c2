"""Named queries: each takes ``(spark, raw_dir)`` and returns a DataFrame.

``raw_dir`` is a folder holding the nine exports as ``raw_<table>.parquet``.
Within one Spark application, the queries over one ``raw_dir`` share a
warehouse in the shared folder: a table is loaded or built the first time a
query needs it and read from storage afterwards, as the stored tables of a
warehouse are.  Jobs that must start from an empty warehouse (the full build
and its rerun) create their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium import schemas as S
from emporium.operators.storage import listed
from emporium.plans import buying, comments, insights, jobs, lineage, quality, reports, risk
from emporium.plans.warehouse import Warehouse
from emporium.session import fresh_folder
from emporium.streaming.orders import OrderStreamJob, run_order_stream
from emporium.streaming.refresh import RefreshedWarehouse, order_overview

_WAREHOUSES: dict[tuple, Warehouse] = {}


def warehouse_key(spark: SparkSession, raw_dir: str) -> tuple:
    """What a shared warehouse stands for: the application, the folder and its export files as they are now."""
    raw_dir = raw_dir.rstrip("/")
    files = [tuple(listed(spark, f"{raw_dir}/{spec.raw_name}.parquet")) for spec in S.ALL_TABLES]
    return spark.sparkContext.applicationId, raw_dir, tuple(files)


def session_warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The warehouse shared by this application's queries over ``raw_dir``, while its exports stay the same."""
    key = warehouse_key(spark, raw_dir)
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = Warehouse.fresh(spark, raw_dir)
    return _WAREHOUSES[key]


def _raws(wh: Warehouse, specs=S.ALL_TABLES) -> dict[S.TableSpec, DataFrame]:
    return {spec: wh.raw(spec) for spec in specs}


# ---------------------------------------------------------------- staging loads

def load_stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).staging("stg_customers")


def load_stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).staging("stg_orders")


def load_stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).staging("stg_order_items")


def load_stg_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).staging("stg_order_payments")


def load_stg_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).staging("stg_order_reviews")


def load_stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).staging("stg_products")


def load_stg_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).staging("stg_sellers")


def load_stg_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).staging("stg_geolocation")


def load_stg_category_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).staging("stg_category_translation")


# ---------------------------------------------------------------- cleaning

def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).clean("stg_customers")


def clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).clean("stg_orders")


def clean_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).clean("stg_products")


def clean_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).clean("stg_sellers")


def clean_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).clean("stg_order_reviews")


def clean_category_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).clean("stg_category_translation")


# ---------------------------------------------------------------- dimensions and facts

def dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).table("dim_customers")


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).table("dim_products")


def dim_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).table("dim_sellers")


def dim_geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).table("dim_geography")


def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).table("fact_orders")


def fact_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).table("fact_order_items")


def fact_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).table("fact_payments")


def fact_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).table("fact_reviews")


# ---------------------------------------------------------------- views and samples

def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).view("vw_monthly_revenue")


def delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).view("vw_delivery_performance")


def seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).view("vw_seller_performance")


def category_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).view("vw_product_category_performance")


def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).view("vw_customer_segments")


def sample_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.sample_monthly_revenue(monthly_revenue(spark, raw_dir))


def sample_delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.sample_delivery_performance(delivery_performance(spark, raw_dir))


def sample_top_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.sample_top_sellers(seller_performance(spark, raw_dir))


def sample_top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.sample_top_categories(category_performance(spark, raw_dir))


# ---------------------------------------------------------------- quality

def dq_staging_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.staging_row_counts(session_warehouse(spark, raw_dir))


def dq_warehouse_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.warehouse_row_counts(session_warehouse(spark, raw_dir))


def dq_null_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = session_warehouse(spark, raw_dir)
    return quality.null_keys(wh.table("fact_orders"), wh.table("fact_order_items"))


def dq_referential_integrity(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return quality.referential_integrity(t("fact_orders"), t("fact_order_items"), t("dim_customers"),
                                         t("dim_products"), t("dim_sellers"))


def dq_business_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return quality.business_rules(t("fact_orders"), t("fact_payments"), t("fact_reviews"))


def dq_key_constraints(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = session_warehouse(spark, raw_dir)
    names = [n for n in S.STAGING_NAMES if n != "stg_geolocation"] + S.DIMENSION_NAMES + S.FACT_NAMES
    return quality.key_constraints({n: wh.table(n) for n in names})


def dq_assertions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.assertions(session_warehouse(spark, raw_dir))


def validate_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.validate(session_warehouse(spark, raw_dir)).report


def monitor_table_sizes(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = session_warehouse(spark, raw_dir)
    for name in S.STAGING_NAMES + S.DIMENSION_NAMES + S.FACT_NAMES:
        wh.table(name)
    return quality.table_sizes(wh)


def monitor_layer_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = session_warehouse(spark, raw_dir)
    for name in S.STAGING_NAMES + S.DIMENSION_NAMES + S.FACT_NAMES:
        wh.table(name)
    for name in S.VIEW_NAMES:
        wh.view(name)
    return quality.layer_status(wh)


# ---------------------------------------------------------------- jobs

def full_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.full_build(spark, raw_dir).report


def full_build_rerun(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build, then build again into the same warehouse: staging keeps its stored keys."""
    first = jobs.full_build(spark, raw_dir)
    return jobs.full_build(spark, raw_dir, warehouse=first.warehouse).report


def rebuild_from_staging(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = session_warehouse(spark, raw_dir)
    for name in S.STAGING_NAMES:
        wh.staging(name)
    return jobs.rebuild_from_staging(wh)


# ---------------------------------------------------------------- load audits and lineage

def load_dedup_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.dedup_summary(_raws(session_warehouse(spark, raw_dir)))


def load_rejected_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    specs = (S.ORDERS, S.ORDER_ITEMS, S.ORDER_PAYMENTS, S.ORDER_REVIEWS, S.PRODUCTS, S.GEOLOCATION)
    return quality.rejected_values(_raws(session_warehouse(spark, raw_dir), specs))


def record_lineage(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = session_warehouse(spark, raw_dir)
    tables = {name: wh.table(name) for name in lineage.LINEAGE}
    return lineage.record_lineage(tables, _raws(wh))


def order_latest_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lineage.order_latest_state(session_warehouse(spark, raw_dir).raw(S.ORDERS))


# ---------------------------------------------------------------- further reports

def late_delivery_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.late_delivery_alerts(delivery_performance(spark, raw_dir), threshold=10.0)


def distinct_buyers_monthly_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return insights.distinct_buyers_monthly_approx(t("fact_orders"), t("dim_customers"), t("dim_date"))


def delivery_days_quantiles_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return insights.delivery_days_quantiles_approx(t("fact_orders"), t("dim_customers"))


def seller_delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return insights.seller_delivery_performance(t("fact_orders"), t("fact_order_items"), t("dim_sellers"))


def category_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return insights.category_monthly_revenue(t("fact_order_items"), t("dim_products"), t("fact_orders"),
                                             t("dim_date"))


def payment_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.payment_type_mix(session_warehouse(spark, raw_dir).table("fact_payments"))


def orders_by_zip(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return insights.orders_by_zip(t("fact_orders"), t("dim_customers"), t("dim_geography"))


def orders_without_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = session_warehouse(spark, raw_dir)
    return insights.orders_without_items(wh.clean("stg_orders"), wh.staging("stg_order_items"))


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.payment_reconciliation(session_warehouse(spark, raw_dir).table("fact_orders"))


def untranslated_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = session_warehouse(spark, raw_dir)
    return insights.untranslated_categories(wh.table("dim_products"), wh.clean("stg_category_translation"),
                                            wh.table("fact_order_items"))


def review_score_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.review_score_distribution(session_warehouse(spark, raw_dir).table("fact_reviews"))


def review_response_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.review_response_times(session_warehouse(spark, raw_dir).table("fact_reviews"))


def seller_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return insights.seller_monthly_revenue(t("fact_order_items"), t("dim_sellers"), t("fact_orders"), t("dim_date"))


def geolocation_zip_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.geolocation_zip_conflicts(session_warehouse(spark, raw_dir).staging("stg_geolocation"))


def freight_share_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return insights.freight_share_by_state(t("fact_orders"), t("dim_customers"), t("dim_date"))


def customer_repeat_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return insights.customer_repeat_gaps(t("fact_orders"), t("dim_customers"))


def seller_customer_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return insights.seller_customer_distance(t("fact_orders"), t("fact_order_items"), t("dim_customers"), t("dim_sellers"),
                                             t("dim_geography"))


def review_comment_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.review_comment_coverage(session_warehouse(spark, raw_dir).table("fact_reviews"))


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return buying.customer_cohort_retention(t("fact_orders"), t("dim_customers"), t("dim_date"))


def categories_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return buying.categories_bought_together(t("fact_order_items"), t("dim_products"), t("fact_orders"))


def late_delivery_stages(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = session_warehouse(spark, raw_dir)
    return buying.late_delivery_stages(wh.clean("stg_orders"), wh.table("fact_orders"), wh.staging("stg_order_items"))


def order_backlog_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = session_warehouse(spark, raw_dir)
    return buying.order_backlog_daily(wh.clean("stg_orders"), wh.table("dim_customers"), wh.table("dim_date"))


def late_delivery_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = session_warehouse(spark, raw_dir).table
    return risk.late_delivery_risk(t("fact_orders"), t("fact_order_items"), t("dim_customers"), t("dim_sellers"))


def review_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    return comments.review_words(session_warehouse(spark, raw_dir).table("fact_reviews"))


# ---------------------------------------------------------------- streaming

def warehouse_incremental_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All orders of a warehouse that takes the exports in as streams: orders and their lines first, what they refer to later."""
    wh = RefreshedWarehouse.fresh(spark)
    # A one-character class turns a file's name into a glob, which a stream accepts where it rejects a file.
    sources = {spec: f"{raw_dir.rstrip('/')}/ra[w]{spec.raw_name[3:]}.parquet" for spec in S.ALL_TABLES}
    early = [S.ORDERS, S.ORDER_ITEMS, S.ORDER_REVIEWS, S.GEOLOCATION, S.PRODUCTS]
    wh.take({spec: source for spec, source in sources.items() if spec in early})
    wh.take({spec: source for spec, source in sources.items() if spec not in early})
    return order_overview(wh)


def _stream_orders(spark: SparkSession, raw_dir: str) -> OrderStreamJob:
    wh = session_warehouse(spark, raw_dir)
    root = fresh_folder(spark, "order-stream")
    # A one-character class turns the export's file name into a glob, which the
    # streaming file source accepts where it rejects a plain file path.
    source = f"{raw_dir.rstrip('/')}/raw_order[s].parquet"
    return run_order_stream(wh, source, root, f"{root}/_checkpoint")


def orders_incremental_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stream_orders(spark, raw_dir).store.staging()


def monthly_revenue_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stream_orders(spark, raw_dir).monthly_revenue()


def delivery_performance_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stream_orders(spark, raw_dir).delivery_performance()


def late_delivery_alerts_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The late-delivery alerts over the delivery report the order stream keeps current."""
    return insights.late_delivery_alerts(_stream_orders(spark, raw_dir).delivery_performance(), threshold=10.0)
