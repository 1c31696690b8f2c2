"""Declared layouts of the nine raw exports and their staging tables.

Each export arrives as text.  A :class:`TableSpec` says, per column, which type
the staging table stores and what an empty field (null or ``''``) becomes:

* ``blank`` -- the empty string ``''`` (text columns that carry no NULL handling);
* ``null``  -- SQL NULL;
* ``zero``  -- 0 or 0.00 (numbers loaded without NULL handling).

Non-empty text that does not convert to the declared type becomes NULL and the
load continues; the lenient conversions live in :mod:`emporium.functions.scalars`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TEXT = "text"
INT = "int"
DECIMAL = "decimal"
TIMESTAMP = "timestamp"

BLANK = "blank"
NULL = "null"
ZERO = "zero"
KEEP = "keep"  # copied unchanged, null stays null


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str = TEXT
    empty: str = BLANK
    precision: int = 10
    scale: int = 2

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == INT:
            return T.IntegerType()
        if self.kind == DECIMAL:
            return T.DecimalType(self.precision, self.scale)
        if self.kind == TIMESTAMP:
            return T.TimestampNTZType()
        return T.StringType()


@dataclass(frozen=True)
class TableSpec:
    """One raw export and the staging table it loads into."""

    raw_name: str
    staging_name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def raw_schema(self) -> T.StructType:
        """Every raw field is text and binds by position."""
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])

    @property
    def staging_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def converted_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.kind != TEXT]


def _text(name: str, empty: str = BLANK) -> ColumnSpec:
    return ColumnSpec(name, TEXT, empty)


def _ts(name: str) -> ColumnSpec:
    return ColumnSpec(name, TIMESTAMP, NULL)


def _money(name: str) -> ColumnSpec:
    return ColumnSpec(name, DECIMAL, ZERO, 10, 2)


CUSTOMERS = TableSpec(
    "raw_customers", "stg_customers",
    (_text("customer_id"), _text("customer_unique_id"), _text("customer_zip_code_prefix"),
     _text("customer_city"), _text("customer_state")),
    ("customer_id",))

ORDERS = TableSpec(
    "raw_orders", "stg_orders",
    (_text("order_id"), _text("customer_id"), _text("order_status"),
     _ts("order_purchase_timestamp"), _ts("order_approved_at"), _ts("order_delivered_carrier_date"),
     _ts("order_delivered_customer_date"), _ts("order_estimated_delivery_date")),
    ("order_id",))

ORDER_ITEMS = TableSpec(
    "raw_order_items", "stg_order_items",
    (_text("order_id"), ColumnSpec("order_item_id", INT, ZERO), _text("product_id"), _text("seller_id"),
     _ts("shipping_limit_date"), _money("price"), _money("freight_value")),
    ("order_id", "order_item_id"))

ORDER_PAYMENTS = TableSpec(
    "raw_order_payments", "stg_order_payments",
    (_text("order_id"), ColumnSpec("payment_sequential", INT, ZERO), _text("payment_type"),
     ColumnSpec("payment_installments", INT, ZERO), _money("payment_value")),
    ("order_id", "payment_sequential"))

ORDER_REVIEWS = TableSpec(
    "raw_order_reviews", "stg_order_reviews",
    (_text("review_id", KEEP), _text("order_id", KEEP), ColumnSpec("review_score", INT, ZERO),
     _text("review_comment_title", NULL), _text("review_comment_message", NULL),
     _ts("review_creation_date"), _ts("review_answer_timestamp")),
    ("review_id",))

# The two ``lenght`` spellings are the export's own; the product dimension fixes them.
PRODUCTS = TableSpec(
    "raw_products", "stg_products",
    (_text("product_id", KEEP), _text("product_category_name", NULL),
     ColumnSpec("product_name_lenght", INT, NULL), ColumnSpec("product_description_lenght", INT, NULL),
     ColumnSpec("product_photos_qty", INT, NULL), ColumnSpec("product_weight_g", INT, NULL),
     ColumnSpec("product_length_cm", INT, NULL), ColumnSpec("product_height_cm", INT, NULL),
     ColumnSpec("product_width_cm", INT, NULL)),
    ("product_id",))

SELLERS = TableSpec(
    "raw_sellers", "stg_sellers",
    (_text("seller_id"), _text("seller_zip_code_prefix"), _text("seller_city"), _text("seller_state")),
    ("seller_id",))

GEOLOCATION = TableSpec(
    "raw_geolocation", "stg_geolocation",
    (_text("geolocation_zip_code_prefix"), ColumnSpec("geolocation_lat", DECIMAL, ZERO, 12, 8),
     ColumnSpec("geolocation_lng", DECIMAL, ZERO, 12, 8), _text("geolocation_city"),
     _text("geolocation_state")),
    ())

CATEGORY_TRANSLATION = TableSpec(
    "raw_category_translation", "stg_category_translation",
    (_text("product_category_name", KEEP), _text("product_category_name_english")),
    ("product_category_name",))

ALL_TABLES: tuple[TableSpec, ...] = (
    CUSTOMERS, ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, PRODUCTS, SELLERS,
    GEOLOCATION, CATEGORY_TRANSLATION)

BY_STAGING_NAME = {t.staging_name: t for t in ALL_TABLES}

STAGING_NAMES = [t.staging_name for t in ALL_TABLES]
DIMENSION_NAMES = ["dim_customers", "dim_products", "dim_sellers", "dim_date", "dim_geography"]
FACT_NAMES = ["fact_orders", "fact_order_items", "fact_payments", "fact_reviews"]
VIEW_NAMES = ["vw_monthly_revenue", "vw_delivery_performance", "vw_seller_performance",
              "vw_product_category_performance", "vw_customer_segments"]
