"""Staging: typed loads of the raw exports, and the cleaning rules.

Loading converts every field leniently (:func:`typed`) and keeps the first row
per primary key in file order (:func:`load`).  Cleaning is a pure projection of
a staging table that rewrites the cleaned columns and passes every other column
through; the stored staging stays as loaded, so cleaning can be redone at any
time and is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium import schemas as S
from emporium.functions.scalars import convert, nullif_empty, trim_spaces
from emporium.operators.dedup import first_per_key
from emporium.sources.exports import ORDER


def typed(raw: DataFrame, spec: S.TableSpec, keep_order: bool = True) -> DataFrame:
    """Convert each raw text column to its declared type (no row is dropped)."""
    cols = [convert(F.col(c.name), c).alias(c.name) for c in spec.columns]
    if keep_order:
        cols.append(F.col(ORDER))
    return raw.select(*cols)


def load(raw: DataFrame, spec: S.TableSpec) -> DataFrame:
    """The staging rows of an export: converted, then the first row per key.

    Keys compare after conversion and exactly (case and spaces count).  A
    keyless table (geolocation) keeps every row, repeats included.
    """
    rows = typed(raw, spec)
    if spec.key:
        rows = first_per_key(rows, spec.key)
    return rows.select(*spec.column_names)


def clean_customers(stg: DataFrame) -> DataFrame:
    """Trim city and zip; upper-case and trim state; then an empty city becomes NULL."""
    return stg.withColumns({
        "customer_zip_code_prefix": trim_spaces(F.col("customer_zip_code_prefix")),
        "customer_city": nullif_empty(trim_spaces(F.col("customer_city"))),
        "customer_state": trim_spaces(F.upper(F.col("customer_state"))),
    })


def clean_orders(stg: DataFrame) -> DataFrame:
    """Lower-case and trim the status; an empty status stays ``''``."""
    return stg.withColumn("order_status", trim_spaces(F.lower(F.col("order_status"))))


def clean_products(stg: DataFrame) -> DataFrame:
    """Lower-case and trim the category; an empty result becomes NULL."""
    return stg.withColumn("product_category_name",
                          nullif_empty(trim_spaces(F.lower(F.col("product_category_name")))))


def clean_sellers(stg: DataFrame) -> DataFrame:
    """Trim city; upper-case and trim state.  Zip and an empty city stay as they are."""
    return stg.withColumns({
        "seller_city": trim_spaces(F.col("seller_city")),
        "seller_state": trim_spaces(F.upper(F.col("seller_state"))),
    })


def clean_reviews(stg: DataFrame) -> DataFrame:
    """An empty title or message becomes NULL; other text is kept byte for byte."""
    return stg.withColumns({
        "review_comment_title": nullif_empty(F.col("review_comment_title")),
        "review_comment_message": nullif_empty(F.col("review_comment_message")),
    })


def clean_category_translation(stg: DataFrame) -> DataFrame:
    """Lower-case and trim both category names."""
    return stg.withColumns({
        "product_category_name": trim_spaces(F.lower(F.col("product_category_name"))),
        "product_category_name_english": trim_spaces(F.lower(F.col("product_category_name_english"))),
    })


CLEANERS = {
    "stg_customers": clean_customers,
    "stg_orders": clean_orders,
    "stg_products": clean_products,
    "stg_sellers": clean_sellers,
    "stg_order_reviews": clean_reviews,
    "stg_category_translation": clean_category_translation,
}


def cleaned(name: str, stg: DataFrame) -> DataFrame:
    """The cleaned form of a staging table (items, payments and geolocation are not cleaned)."""
    cleaner = CLEANERS.get(name)
    return cleaner(stg) if cleaner else stg
