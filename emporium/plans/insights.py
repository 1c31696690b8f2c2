"""Further reports over the star schema: alerts, approximations and reconciliations.

These answer questions the five views leave open -- which state-months are
running late, how delivery times are distributed, which orders do not add up,
which categories lack a translation -- with the same live-order, calendar and
collation rules as the views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.scalars import ci_ai, exact_mean, exact_ratio
from emporium.operators.keys import with_dense_key
from emporium.plans.dimensions import category_lookup
from emporium.plans.reports import calendar_lookup, category_label, is_live

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# monthly estimate well inside 5% of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def late_delivery_alerts(delivery_performance: DataFrame, threshold: float = 10.0) -> DataFrame:
    """State-months whose late percentage is strictly above ``threshold``."""
    return (delivery_performance.where(F.col("late_pct") > F.lit(threshold))
            .select("state", "year", "month", "total_orders", "late_deliveries", "late_pct")
            .orderBy(F.desc("late_pct"), "year", "month", "state"))


def distinct_buyers_monthly_approx(fact_orders: DataFrame, dim_customers: DataFrame,
                                   dim_date: DataFrame) -> DataFrame:
    """Approximate distinct persons buying per purchase month, with exact order counts.

    A HyperLogLog++ sketch per month merges map-side, so a busy month costs a
    fixed-size sketch rather than a set of every person.
    """
    live = fact_orders.where(is_live(F.col("order_status")))
    joined = (live.join(dim_customers.select("customer_key", "customer_unique_id"), "customer_key")
              .join(calendar_lookup(dim_date, "year", "month"), F.col("purchase_date_key") == F.col("date_key")))
    return (joined.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("double").alias("buyers_estimate"))
        .orderBy("year", "month"))


def delivery_days_quantiles_approx(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    delivered = fact_orders.where((F.col("order_status") == "delivered") & F.col("actual_delivery_days").isNotNull())
    joined = delivered.join(dim_customers.select("customer_key", F.col("customer_state").alias("state")),
                            "customer_key")
    q = F.percentile_approx("actual_delivery_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (joined.groupBy("state").agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q"))
            .select("state", "delivered_orders", F.col("_q")[0].cast("int").alias("median_days"),
                    F.col("_q")[1].cast("int").alias("p90_days"))
            .orderBy("state"))


def seller_delivery_performance(fact_orders: DataFrame, fact_items: DataFrame,
                                dim_sellers: DataFrame) -> DataFrame:
    """Late-delivery rate per seller over delivered orders, each order once per seller."""
    pairs = fact_items.where(F.col("seller_key").isNotNull()).select("seller_key", "order_id").distinct()
    delivered = fact_orders.where(F.col("order_status") == "delivered").select(
        "order_id", "is_late_delivery", "actual_delivery_days")
    joined = pairs.join(delivered, "order_id")
    late = F.sum("is_late_delivery")
    n = F.count(F.lit(1))
    return (joined.groupBy("seller_key").agg(
        n.alias("delivered_orders"),
        late.cast("long").alias("late_orders"),
        F.round(F.try_divide(late.cast("decimal(20,0)") * 100, n.cast("decimal(20,0)")), 1)
        .cast("decimal(22,1)").alias("late_pct"),
        exact_mean(F.col("actual_delivery_days"), 1).cast("decimal(22,1)").alias("avg_delivery_days"))
        .join(dim_sellers.select("seller_key", "seller_id", "seller_state"), "seller_key")
        .select("seller_id", "seller_state", "delivered_orders", "late_orders", "late_pct", "avg_delivery_days")
        .orderBy("seller_id"))


def category_monthly_revenue(fact_items: DataFrame, dim_products: DataFrame, fact_orders: DataFrame,
                             dim_date: DataFrame) -> DataFrame:
    """Item revenue per English category and purchase month over live orders in the calendar."""
    live = (fact_orders.where(is_live(F.col("order_status"))).select("order_id", "purchase_date_key")
            .join(calendar_lookup(dim_date, "year", "month"), F.col("purchase_date_key") == F.col("date_key")))
    items = (fact_items.join(dim_products.select("product_key", "product_category_english"), "product_key")
             .join(live, "order_id")
             .withColumn("category", category_label(F.col("product_category_english"))))
    return (items.groupBy(ci_ai(F.col("category")).alias("_ci"), "year", "month").agg(
        F.min("category").alias("category"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"))
        .select("category", "year", "month", "orders", "items", "revenue", "freight")
        .orderBy("year", "month", F.desc("revenue"), "category"))


def payment_type_mix(fact_payments: DataFrame) -> DataFrame:
    """Payment lines, orders, value and instalments per payment type as stored."""
    return (fact_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(20,2)").alias("total_value"),
        exact_mean(F.col("payment_value"), 2, 2).cast("decimal(20,2)").alias("avg_value"),
        exact_mean(F.col("payment_installments"), 2).cast("decimal(20,2)").alias("avg_installments"))
        .orderBy(F.desc("total_value"), "payment_type"))


def orders_by_zip(fact_orders: DataFrame, dim_customers: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Live orders and payments per customer zip prefix, with the zip's mean coordinates.

    Orders are aggregated per zip before the geography is attached, so the
    join sees one row per zip.
    """
    live = fact_orders.where(is_live(F.col("order_status")))
    per_zip = (live.join(dim_customers.select("customer_key", F.col("customer_zip_code_prefix")
                                              .alias("zip_code_prefix")), "customer_key")
               .groupBy("zip_code_prefix").agg(
                   F.count(F.lit(1)).alias("orders"),
                   F.sum("total_payment").cast("decimal(22,2)").alias("payments")))
    geo = dim_geography.select("zip_code_prefix", "avg_latitude", "avg_longitude")
    return (per_zip.join(geo, "zip_code_prefix", "left")
            .select("zip_code_prefix", "orders", "payments", "avg_latitude", "avg_longitude")
            .orderBy(F.desc("orders"), "zip_code_prefix"))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Cleaned orders with no staged item line at all."""
    return (orders.join(items.select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_status", "order_purchase_timestamp"))


def payment_reconciliation(fact_orders: DataFrame) -> DataFrame:
    """Orders whose payments differ from item price plus freight, with the signed difference."""
    expected = F.col("total_amount") + F.col("total_freight")
    return (fact_orders.where(F.col("total_payment") != expected)
            .select("order_id", "order_status", "total_amount", "total_freight", "total_payment",
                    (F.col("total_payment") - expected).cast("decimal(14,2)").alias("difference")))


def untranslated_categories(dim_products: DataFrame, translations: DataFrame,
                            fact_items: DataFrame) -> DataFrame:
    """Cleaned categories that no translation matched, with their products and items.

    ``translations`` are the cleaned translation rows; a category translated
    to its own name counts as translated.
    """
    lookup = category_lookup(translations).select("category_ci")
    untranslated = (dim_products.where(F.col("product_category_name").isNotNull())
                    .join(lookup, ci_ai(F.col("product_category_name")) == F.col("category_ci"), "left_anti")
                    .select("product_key", "product_id", "product_category_name"))
    item_counts = (fact_items.where(F.col("product_key").isNotNull())
                   .groupBy("product_key").agg(F.count(F.lit(1)).alias("_items")))
    return (untranslated.join(item_counts, "product_key", "left")
            .groupBy("product_category_name").agg(
                F.count_distinct("product_id").alias("products"),
                F.coalesce(F.sum("_items"), F.lit(0)).cast("long").alias("items"))
            .orderBy("product_category_name"))


def review_score_distribution(fact_reviews: DataFrame) -> DataFrame:
    """Reviews and orders per score and creation month; invalid and NULL scores included."""
    created = F.col("review_creation_date")
    return (fact_reviews.groupBy(F.year(created).alias("year"), F.month(created).alias("month"), "review_score")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct("order_id").alias("orders"))
            .orderBy("year", "month", "review_score"))


def review_response_times(fact_reviews: DataFrame) -> DataFrame:
    """How quickly reviews are answered, per creation month (hours, 2 places)."""
    answered = fact_reviews.where(F.col("review_creation_date").isNotNull()
                                  & F.col("review_answer_timestamp").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.col("review_creation_date"), F.col("review_answer_timestamp"))
    with_seconds = answered.withColumn("_s", seconds)
    s = F.col("_s")
    # Both operands at 20 digits keep 18 fractional digits in the quotient, so
    # the single rounding to 2 places is exact.
    avg_hours = F.round(F.try_divide(F.sum(s).cast("decimal(20,0)"),
                                     (F.count(s) * 3600).cast("decimal(20,0)")), 2).cast("double")
    max_hours = F.round(F.max(s).cast("decimal(20,0)") / F.lit(3600), 2).cast("double")
    created = F.col("review_creation_date")
    return (with_seconds.groupBy(F.year(created).alias("year"), F.month(created).alias("month")).agg(
        F.count(F.lit(1)).alias("answered"), avg_hours.alias("avg_hours"), max_hours.alias("max_hours"),
        F.count_if(s <= 86400).alias("within_24h"))
        .orderBy("year", "month"))


__all__ = [
    "late_delivery_alerts", "distinct_buyers_monthly_approx", "delivery_days_quantiles_approx",
    "seller_delivery_performance", "category_monthly_revenue", "payment_type_mix", "orders_by_zip",
    "orders_without_items", "payment_reconciliation", "untranslated_categories",
    "review_score_distribution", "review_response_times", "seller_monthly_revenue",
    "geolocation_zip_conflicts", "freight_share_by_state", "customer_repeat_gaps",
]


def seller_monthly_revenue(fact_items: DataFrame, dim_sellers: DataFrame, fact_orders: DataFrame,
                           dim_date: DataFrame) -> DataFrame:
    """Item revenue per seller and purchase month over live orders in the calendar.

    Unlike the seller scoreboard, reviews are not joined, so every item counts
    once: a trend line of what each seller actually sold.
    """
    live = (fact_orders.where(is_live(F.col("order_status"))).select("order_id", "purchase_date_key")
            .join(calendar_lookup(dim_date, "year", "month"), F.col("purchase_date_key") == F.col("date_key")))
    items = fact_items.where(F.col("seller_key").isNotNull()).join(live, "order_id")
    return (items.groupBy("seller_key", "year", "month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"))
        .join(dim_sellers.select("seller_key", "seller_id", "seller_state"), "seller_key")
        .select("seller_id", "seller_state", "year", "month", "orders", "items", "revenue", "freight")
        .orderBy("seller_id", "year", "month"))


def geolocation_zip_conflicts(geolocation: DataFrame) -> DataFrame:
    """Zip prefixes whose points disagree on the state or on the city beyond case and accents.

    ``cities`` counts names that differ case- and accent-insensitively;
    ``city_spellings`` counts exact spellings.  Useful to see where the
    geography dimension had to pick one name among several.
    """
    zip_col = F.col("geolocation_zip_code_prefix")
    per_zip = geolocation.groupBy(zip_col.alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("geolocation_state").alias("states"),
        F.count_distinct(ci_ai(F.col("geolocation_city"))).alias("cities"),
        F.count_distinct("geolocation_city").alias("city_spellings"))
    return (per_zip.where((F.col("states") > 1) | (F.col("cities") > 1))
            .orderBy(F.desc("points"), "zip_code_prefix"))


def freight_share_by_state(fact_orders: DataFrame, dim_customers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Freight as a percentage of item value per customer state and purchase month (live orders)."""
    live = fact_orders.where(is_live(F.col("order_status")))
    joined = (live.join(dim_customers.select("customer_key", F.col("customer_state").alias("state")), "customer_key")
              .join(calendar_lookup(dim_date, "year", "month"), F.col("purchase_date_key") == F.col("date_key")))
    value = F.sum("total_amount")
    freight = F.sum("total_freight")
    share = F.round(F.try_divide(freight.cast("decimal(22,2)") * 100, F.nullif(value, F.lit(0)).cast("decimal(22,2)")), 2)
    return (joined.groupBy("state", "year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        value.cast("decimal(22,2)").alias("item_value"),
        freight.cast("decimal(22,2)").alias("freight"),
        share.cast("decimal(22,2)").alias("freight_share_pct"))
        .orderBy("year", "month", "state"))


def customer_repeat_gaps(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Days between consecutive live orders of one person, summarised per customer state.

    Each order is compared with the same person's previous order (by purchase
    date, then order id).  Instead of a window per person -- which would put a
    person with a huge share of the orders on one task -- all orders are
    numbered 1..n in (person, date, order id) order with dense keys, and each
    order is joined to number n - 1: an equi-join on unique integers, balanced
    whatever the distribution of persons.  A gap belongs to the state of the
    later order.
    """
    live = fact_orders.where(is_live(F.col("order_status")) & F.col("purchase_date_key").isNotNull())
    rows = (live.join(dim_customers.select("customer_key", "customer_unique_id",
                                           F.col("customer_state").alias("state")), "customer_key")
            .select("customer_unique_id", "state", "order_id",
                    F.to_date(F.col("purchase_date_key").cast("string"), "yyyyMMdd").alias("purchase_date")))
    numbered = with_dense_key(rows, ["customer_unique_id", "purchase_date", "order_id"], "_seq")
    previous = numbered.select((F.col("_seq") + 1).alias("_seq"),
                               F.col("customer_unique_id").alias("_prev_person"),
                               F.col("purchase_date").alias("_prev_date"))
    gaps = (numbered.join(previous, "_seq")
            .where(F.col("customer_unique_id") == F.col("_prev_person"))
            .select("state", "customer_unique_id",
                    F.datediff("purchase_date", "_prev_date").alias("gap_days")))
    return (gaps.groupBy("state").agg(
        F.count_distinct("customer_unique_id").alias("repeat_buyers"),
        F.count(F.lit(1)).alias("gaps"),
        exact_mean(F.col("gap_days"), 1).cast("decimal(22,1)").alias("avg_gap_days"),
        F.max("gap_days").alias("max_gap_days"),
        F.count_if(F.col("gap_days") <= 30).alias("within_30_days"))
        .orderBy("state"))


EARTH_RADIUS_KM = 6371


def great_circle_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """The distance between two points on a sphere of the earth's size; the same either way round."""
    a, b = F.radians(lat.cast("double")), F.radians(other_lat.cast("double"))
    across = F.radians((lng - other_lng).cast("double"))
    half_chord = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half_chord > 1, 1.0).otherwise(half_chord)))


def seller_customer_distance(fact_orders: DataFrame, fact_items: DataFrame, dim_customers: DataFrame,
                             dim_sellers: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """How far each order travels from each of its sellers, and whether distance explains delivery time.

    One row per order and seller.  Points are the mean coordinates of the zip
    prefixes; a zip without any gives no distance.  Every row also carries its
    customer state's number of measured deliveries and the correlation of
    distance and delivery days over them, null where either never varies.
    """
    def points(prefix: str) -> DataFrame:
        return dim_geography.select(F.col("zip_code_prefix").alias(f"{prefix}_zip"), F.col("avg_latitude").alias(f"{prefix}_lat"),
                                    F.col("avg_longitude").alias(f"{prefix}_lng"))

    # Points are looked up per seller and per customer, not per item.
    sellers = (dim_sellers.select("seller_key", "seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"))
               .join(points("seller"), "seller_zip", "left").drop("seller_zip"))
    customers = (dim_customers.select("customer_key", "customer_state", F.col("customer_zip_code_prefix").alias("customer_zip"))
                 .join(points("customer"), "customer_zip", "left").drop("customer_zip"))
    orders = fact_orders.select("order_id", "customer_key", "order_status", "actual_delivery_days").join(customers, "customer_key")
    sold = fact_items.where(F.col("seller_key").isNotNull()).select("order_id", "seller_key").distinct()
    distance = great_circle_km(F.col("seller_lat"), F.col("seller_lng"), F.col("customer_lat"), F.col("customer_lng"))
    rows = (sold.join(orders, "order_id").join(sellers, "seller_key")
            .select("order_id", "seller_id", "customer_state", distance.alias("distance_km"), "actual_delivery_days", "order_status"))

    km, days = F.col("distance_km"), F.col("actual_delivery_days").cast("double")
    measured = (F.col("order_status") == "delivered") & km.isNotNull() & days.isNotNull()
    x, y = F.when(measured, km), F.when(measured, days)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    states = rows.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(x).alias("state_deliveries"), F.when(varies, F.covar_pop(x, y) / F.nullif(F.stddev_pop(x) * F.stddev_pop(y), F.lit(0.0)))
        .alias("state_correlation"))
    return (rows.join(states, F.col("customer_state").eqNullSafe(F.col("state")))
            .select("order_id", "seller_id", "customer_state", "distance_km", "actual_delivery_days", "state_deliveries", "state_correlation"))


def review_comment_coverage(fact_reviews: DataFrame) -> DataFrame:
    """Per month and score: how many reviews say something, and how long their messages are.

    A title or a message counts, even a single space.  Reviews without a date or
    a score are groups of their own.
    """
    created, message = F.col("review_creation_date"), F.col("review_comment_message")
    written = F.count(F.coalesce("review_comment_title", message))
    return (fact_reviews.groupBy(F.year(created).alias("year"), F.month(created).alias("month"), "review_score")
            .agg(F.count("*").alias("reviews"), written.alias("with_comment"),
                 exact_ratio(written, F.count("*"), 1, factor=100).cast("decimal(22,1)").alias("comment_pct"),
                 exact_mean(F.length(message), 2).cast("decimal(22,2)").alias("avg_message_length"))
            .orderBy("year", "month", "review_score"))
