"""The four facts.

The order fact carries per-order totals.  Items and payments are each
aggregated per order before they meet the orders, so the two child tables never
multiply each other, and the aggregation is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.scalars import date_key
from emporium.operators.joins import join_child_totals, resolve_key
from emporium.operators.keys import POSITION_COLUMNS, dense_key


def _positions(df: DataFrame) -> list[str]:
    """The position columns ``df`` carries from stored staging, if any."""
    return [c for c in POSITION_COLUMNS if c in df.columns]


def fact_orders(orders: DataFrame, customers: DataFrame, items: DataFrame,
                payments: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """One row per order of any status, with keys, totals and delivery measures.

    ``orders`` is cleaned staging, ``customers`` the customer dimension,
    ``items`` and ``payments`` staged rows.  Totals are 0 when nothing is
    summed; day counts are calendar days from the purchase date and NULL when a
    date is missing; the late flag compares full timestamps.
    """
    # The key comes from the row's stored place, which need not travel through the joins;
    # nor need timestamps and, once it is resolved, the customer id.
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    orders = dense_key(orders, ["order_id"], "order_key", offsets).select(
        "order_key", "order_id", "customer_id", "order_status",
        date_key(purchase).alias("purchase_date_key"),
        date_key(F.col("order_approved_at")).alias("approved_date_key"),
        date_key(F.col("order_delivered_carrier_date")).alias("delivered_carrier_date_key"),
        date_key(delivered).alias("delivered_customer_date_key"),
        date_key(estimate).alias("estimated_delivery_date_key"),
        F.datediff(F.to_date(delivered), F.to_date(purchase)).alias("actual_delivery_days"),
        F.datediff(F.to_date(estimate), F.to_date(purchase)).alias("estimated_delivery_days"),
        F.when(delivered > estimate, 1).otherwise(0).cast("int").alias("is_late_delivery"))
    keyed = resolve_key(orders, customers, "customer_id", "customer_key").drop("customer_id")
    with_items = join_child_totals(
        keyed, items, ["order_id"],
        {"total_items": F.count(F.lit(1)).cast("int"),
         "total_amount": F.sum("price"),
         "total_freight": F.sum("freight_value")},
        zero_fill=["total_items", "total_amount", "total_freight"])
    with_totals = join_child_totals(with_items, payments, ["order_id"],
                                    {"total_payment": F.sum("payment_value")},
                                    zero_fill=["total_payment"])
    return with_totals.select(
        "order_key", "order_id", "customer_key", "order_status", "purchase_date_key", "approved_date_key",
        "delivered_carrier_date_key", "delivered_customer_date_key", "estimated_delivery_date_key",
        F.col("total_items").cast("int").alias("total_items"),
        F.col("total_amount").cast("decimal(12,2)").alias("total_amount"),
        F.col("total_freight").cast("decimal(12,2)").alias("total_freight"),
        F.col("total_payment").cast("decimal(12,2)").alias("total_payment"),
        "actual_delivery_days", "estimated_delivery_days", "is_late_delivery")


def fact_order_items(items: DataFrame, products: DataFrame, sellers: DataFrame,
                     offsets: DataFrame | None = None) -> DataFrame:
    """One row per staged item; product and seller ids become nullable keys."""
    items = dense_key(items, ["order_id", "order_item_id"], "item_key", offsets)
    # Sellers are few, so their ids are gone before the rows meet the products.
    with_seller = resolve_key(items, sellers, "seller_id", "seller_key")
    with_product = resolve_key(with_seller, products, "product_id", "product_key")
    return with_product.select("item_key", "order_id", "order_item_id", "product_key", "seller_key",
                              "shipping_limit_date", "price", "freight_value")


def fact_payments(payments: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """One row per staged payment line, with ``payment_key``."""
    rows = payments.select("order_id", "payment_sequential", "payment_type", "payment_installments",
                           "payment_value", *_positions(payments))
    return dense_key(rows, ["order_id", "payment_sequential"], "payment_key", offsets)


def fact_reviews(reviews: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """One row per cleaned review, with ``review_key``."""
    rows = reviews.select("review_id", "order_id", "review_score", "review_comment_title",
                          "review_comment_message", "review_creation_date", "review_answer_timestamp",
                          *_positions(reviews))
    return dense_key(rows, ["review_id"], "review_key", offsets)
