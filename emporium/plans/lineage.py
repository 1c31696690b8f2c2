"""Record lineage and change capture over the raw exports.

:func:`record_lineage` traces every dimension and fact row back to the export
row it was loaded from: the first row of its key in file order, which is the
row that staging kept.  :func:`order_latest_state` reads the same export the
other way round, as a change log in which the last row per order wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium import schemas as S
from emporium.functions.scalars import convert
from emporium.operators.aggregates import union_all
from emporium.operators.dedup import first_per_key, last_per_key
from emporium.plans.staging import clean_orders, typed
from emporium.sources.exports import ORDER, SOURCE_FILE

# Warehouse table -> (export, natural key in the table, natural key in the export, steps).
LINEAGE = {
    "dim_customers": (S.CUSTOMERS, ["customer_id"], ["customer_id"], "load_stg_customers > clean_customers"),
    "dim_products": (S.PRODUCTS, ["product_id"], ["product_id"], "load_stg_products > clean_products"),
    "dim_sellers": (S.SELLERS, ["seller_id"], ["seller_id"], "load_stg_sellers > clean_sellers"),
    "dim_geography": (S.GEOLOCATION, ["zip_code_prefix"], ["geolocation_zip_code_prefix"],
                      "load_stg_geolocation > aggregate per zip"),
    "fact_orders": (S.ORDERS, ["order_id"], ["order_id"], "load_stg_orders > clean_orders"),
    "fact_order_items": (S.ORDER_ITEMS, ["order_id", "order_item_id"], ["order_id", "order_item_id"],
                         "load_stg_order_items"),
    "fact_payments": (S.ORDER_PAYMENTS, ["order_id", "payment_sequential"], ["order_id", "payment_sequential"],
                      "load_stg_order_payments"),
    "fact_reviews": (S.ORDER_REVIEWS, ["review_id"], ["review_id"], "load_stg_order_reviews > clean_reviews"),
}

SURROGATE = {"dim_customers": "customer_key", "dim_products": "product_key", "dim_sellers": "seller_key",
             "dim_geography": "geo_key", "fact_orders": "order_key", "fact_order_items": "item_key",
             "fact_payments": "payment_key", "fact_reviews": "review_key"}


def first_positions(raw: DataFrame, spec: S.TableSpec, key: list[str]) -> DataFrame:
    """Per key of the export: the file position of its first row and how many rows carry it."""
    rows = raw.select(*[convert(F.col(k), spec.column(k)).alias(k) for k in key], ORDER, SOURCE_FILE)
    return first_per_key(rows, key, keep_order=True, count_as="raw_rows")


def record_lineage(tables: dict[str, DataFrame], raws: dict[S.TableSpec, DataFrame]) -> DataFrame:
    """One row per stored dimension and fact row with the export row it came from.

    Columns: ``table_name``, ``row_key`` (the surrogate key), ``natural_key``
    (key parts joined by ``|``), ``raw_table``, ``raw_file``, ``raw_row`` (row
    number in file order for Parquet exports), ``raw_rows`` (export rows that
    carry the key: repeats dropped by the load, or the points of a zip) and
    ``load_step``.
    """
    parts = []
    for name, (spec, key, raw_key, steps) in LINEAGE.items():
        positions = first_positions(raws[spec], spec, raw_key)
        positions = positions.select(*[F.col(r).alias(k) for r, k in zip(raw_key, key)], ORDER, SOURCE_FILE,
                                     "raw_rows")
        table = tables[name].select(SURROGATE[name], *key)
        joined = table.join(positions, key, "left")
        parts.append(joined.select(
            F.lit(name).alias("table_name"),
            F.col(SURROGATE[name]).alias("row_key"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("natural_key"),
            F.lit(spec.raw_name).alias("raw_table"),
            F.col(SOURCE_FILE).alias("raw_file"),
            F.col(f"{ORDER}.row").alias("raw_row"),
            F.col("raw_rows"),
            F.lit(f"{steps} > {name}").alias("load_step")))
    return union_all(parts)


def order_latest_state(raw_orders: DataFrame) -> DataFrame:
    """The latest exported row per order id, converted and with its status cleaned.

    ``changes`` counts every raw row of the order, exact repeats included.
    """
    rows = typed(raw_orders, S.ORDERS)
    latest = last_per_key(rows, ["order_id"], count_as="changes")
    return clean_orders(latest).select(*S.ORDERS.column_names, F.col("changes").cast("long"))
