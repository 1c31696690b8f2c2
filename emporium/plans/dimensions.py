"""The five dimensions.

Surrogate keys are dense, 1..n in ascending binary order of the natural key
(:mod:`emporium.operators.keys`), so rebuilding from the same staging gives the
same keys whatever the partitioning.  Dimensions built row for row from staging
take the key from the row's stored position; the zip geography, an aggregate,
numbers its rows after sorting them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.scalars import ci_ai, date_key, day_name, month_name
from emporium.operators.aggregates import greatest_ci
from emporium.operators.joins import lookup_with_fallback
from emporium.operators.keys import POSITION_COLUMNS, dense_key, with_dense_key
from emporium.operators.storage import materialize

DEFAULT_CALENDAR = (dt.date(2016, 1, 1), dt.date(2018, 12, 31))


def _positions(df: DataFrame) -> list[str]:
    """The position columns ``df`` carries from stored staging, if any."""
    return [c for c in POSITION_COLUMNS if c in df.columns]


def dim_customers(customers: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """One row per customer id with ``customer_key``; persons are not merged.

    ``offsets`` (from :func:`emporium.operators.keys.file_offsets`) lets the key
    come from the rows' positions in staging stored in key order.
    """
    rows = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state",
                            "customer_zip_code_prefix", *_positions(customers))
    return dense_key(rows, ["customer_id"], "customer_key", offsets)


def category_lookup(translations: DataFrame) -> DataFrame:
    """One English name per category, matching case- and accent-insensitively.

    When several cleaned names collide under that comparison, the
    binary-smallest English name is taken.
    """
    return (translations.groupBy(ci_ai(F.col("product_category_name")).alias("category_ci"))
            .agg(F.min("product_category_name_english").alias("english")))


def dim_products(products: DataFrame, translations: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """One row per product with its English category (the original on a miss).

    The two ``lenght`` columns of the export are renamed ``length``.
    """
    translated = lookup_with_fallback(
        products, category_lookup(translations), ci_ai(F.col("product_category_name")), "category_ci",
        "english", "product_category_english", F.col("product_category_name"))
    rows = translated.select(
        "product_id", "product_category_name", "product_category_english",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm", *_positions(translated))
    return dense_key(rows, ["product_id"], "product_key", offsets)


def dim_sellers(sellers: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """One row per seller with ``seller_key``."""
    rows = sellers.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix", *_positions(sellers))
    return dense_key(rows, ["seller_id"], "seller_key", offsets)


def date_series(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    bounds = spark.range(1).select(F.lit(start).alias("s"), F.lit(end).alias("e"))
    return bounds.select(F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 DAY"))).alias("full_date"))


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_CALENDAR[0],
             end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """The calendar: ten columns per day, keyed by ``yyyymmdd``."""
    d = F.col("full_date")
    return date_series(spark, start, end).select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        month_name(d).alias("month_name"), F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"), day_name(d).alias("day_name"),
        F.weekofyear(d).alias("week_of_year"))


def zip_spellings(geolocation: DataFrame) -> DataFrame:
    """Sums and counts of the coordinates per zip prefix and spelling of its city and state; those of several batches add up."""
    zip_col, lat, lng = "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    return geolocation.groupBy(zip_col, "geolocation_city", "geolocation_state").agg(
        F.sum(lat).alias("lat"), F.count(lat).alias("lat_n"), F.sum(lng).alias("lng"), F.count(lng).alias("lng_n"))


def dim_geography(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: mean coordinates and the greatest city and state names.

    Means are exact over all non-NULL points, repeats included, rounded to 8
    places.  City and state are each the greatest under case- and
    accent-insensitive order, chosen independently.
    """
    # The points are read once, into one row per zip and spelling; the rest works on those.
    return geography_of(materialize(zip_spellings(geolocation), "geography"))


def geography_of(spelled: DataFrame) -> DataFrame:
    """The geography dimension from the rows of :func:`zip_spellings`."""
    zip_col = "geolocation_zip_code_prefix"
    coords = spelled.groupBy(zip_col).agg(*[
        F.round(F.try_divide(F.sum(c).cast("decimal(28,8)"), F.sum(f"{c}_n").cast("decimal(20,0)")), 8)
        .cast("decimal(12,8)").alias(name) for c, name in (("lat", "avg_latitude"), ("lng", "avg_longitude"))])
    city = greatest_ci(spelled, [zip_col], "geolocation_city", "city")
    state = greatest_ci(spelled, [zip_col], "geolocation_state", "state")
    rows = (coords.join(city, zip_col).join(state, zip_col)
            .select(F.col(zip_col).alias("zip_code_prefix"), "city", "state", "avg_latitude",
                    "avg_longitude"))
    return with_dense_key(rows, ["zip_code_prefix"], "geo_key")
