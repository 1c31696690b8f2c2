"""Analytical views over the star schema, their samples, and further reports.

"Live" orders have a status that is set and is neither ``canceled`` nor
``unavailable`` (an empty status is live).  Views that join the calendar drop
orders purchased outside it.  Means are exact decimals rounded half away from
zero (:func:`emporium.functions.scalars.exact_mean`).

The seller and category scoreboards pair every item with every review of its
order, so an order with two reviews counts its items, revenue and freight
twice and weights scores by items.  Those pairs are never materialised:
reviews are first reduced to one row per order (count, score sum, score
count) and each item is weighted by its order's review count.  The result is
the same as the pairwise join, but the work stays linear even for an order
with very many reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.scalars import ci_ai, exact_mean

DEAD_STATUSES = ("canceled", "unavailable")


def is_live(status: Column) -> Column:
    return status.isNotNull() & ~status.isin(*DEAD_STATUSES)


def calendar_lookup(dim_date: DataFrame, *cols: str) -> DataFrame:
    """The calendar's ``date_key`` and ``cols``; Spark broadcasts it by its size."""
    return dim_date.select("date_key", *cols)


def _sum_dec(c: Column, precision: int, scale: int = 2) -> Column:
    return F.sum(c).cast(f"decimal({precision},{scale})")


def monthly_revenue(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, freight, payments and items of live orders per purchase month."""
    live = fact_orders.where(is_live(F.col("order_status")))
    joined = live.join(calendar_lookup(dim_date, "year", "month", "month_name"),
                       F.col("purchase_date_key") == F.col("date_key"))
    # order_id is the fact's primary key, so counting rows counts distinct orders.
    return (joined.groupBy("year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("total_orders"),
        _sum_dec(F.col("total_amount"), 22).alias("gross_revenue"),
        _sum_dec(F.col("total_freight"), 22).alias("total_freight_revenue"),
        _sum_dec(F.col("total_payment"), 22).alias("total_payments"),
        exact_mean(F.col("total_payment"), 2, 2).cast("decimal(22,2)").alias("avg_order_value"),
        F.sum("total_items").cast("long").alias("total_items_sold"))
        .orderBy("year", "month"))


def delivery_performance(fact_orders: DataFrame, dim_customers: DataFrame,
                         dim_date: DataFrame) -> DataFrame:
    """Speed and lateness of delivered orders per customer state and purchase month.

    A delivered order with no delivery time counts in ``total_orders`` (and so
    in the late percentage's denominator) but in no day mean.
    """
    delivered = fact_orders.where(F.col("order_status") == "delivered")
    joined = (delivered.join(dim_customers.select("customer_key", F.col("customer_state").alias("state")),
                             "customer_key")
              .join(calendar_lookup(dim_date, "year", "month"), F.col("purchase_date_key") == F.col("date_key")))
    return (joined.groupBy("state", "year", "month").agg(*delivery_measures())
            .orderBy("year", "month", "state"))


def delivery_measures() -> list[Column]:
    late = F.sum("is_late_delivery")
    return [
        F.count(F.lit(1)).alias("total_orders"),
        exact_mean(F.col("actual_delivery_days"), 1).cast("decimal(22,1)").alias("avg_delivery_days"),
        exact_mean(F.col("estimated_delivery_days"), 1).cast("decimal(22,1)").alias("avg_estimated_days"),
        late.cast("long").alias("late_deliveries"),
        F.round(F.try_divide(late.cast("decimal(20,0)") * 100, F.count(F.lit(1)).cast("decimal(20,0)")), 1)
        .cast("decimal(22,1)").alias("late_pct"),
    ]


def review_weights(fact_reviews: DataFrame) -> DataFrame:
    """Per order: how many reviews it has and the sum and count of their scores."""
    return fact_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.sum("review_score").alias("_score_sum"),
        F.count("review_score").alias("_score_n"))


def _weighted_item_measures() -> dict[str, Column]:
    """Aggregates over items weighted by their order's review count (at least 1)."""
    w = F.coalesce(F.col("_reviews"), F.lit(1)).cast("long")
    price_sum = F.sum(F.col("price") * w)
    price_n = F.sum(F.when(F.col("price").isNotNull(), w))
    score_sum = F.sum("_score_sum").cast("decimal(20,0)")
    score_n = F.sum("_score_n").cast("decimal(20,0)")
    return {
        "pairs": F.sum(w).cast("long"),
        "revenue": price_sum.cast("decimal(20,2)"),
        "avg_price": F.round(F.try_divide(price_sum.cast("decimal(22,2)"), price_n.cast("decimal(20,0)")), 2)
        .cast("decimal(20,2)"),
        "freight": F.sum(F.col("freight_value") * w).cast("decimal(20,2)"),
        "avg_score": F.round(F.try_divide(score_sum, score_n), 2).cast("decimal(20,2)"),
    }


_SELLER_COLUMNS = ("seller_key", "seller_id", "seller_city", "seller_state")


def seller_performance(fact_items: DataFrame, dim_sellers: DataFrame,
                       fact_reviews: DataFrame) -> DataFrame:
    """Seller scoreboard over items of every order status (reviews multiply items)."""
    items = fact_items.where(F.col("seller_key").isNotNull()).join(review_weights(fact_reviews), "order_id", "left")
    sellers = dim_sellers.select("seller_key", "seller_id", "seller_city", "seller_state")
    m = _weighted_item_measures()
    sums = items.groupBy("seller_key").agg(
        F.count_distinct("order_id").alias("total_orders"),
        m["revenue"].alias("total_revenue"),
        m["avg_price"].alias("avg_item_price"),
        m["freight"].alias("total_freight"),
        m["pairs"].alias("total_items_sold"),
        m["avg_score"].alias("avg_review_score"))
    return (sums.join(sellers, "seller_key").select(*_SELLER_COLUMNS, *sums.columns[1:])
            .orderBy(F.desc("total_revenue"), F.asc("seller_id")))


def category_label(english: Column) -> Column:
    """English category with NULL shown as ``unknown``."""
    return F.coalesce(english, F.lit("unknown"))


def category_performance(fact_items: DataFrame, dim_products: DataFrame,
                         fact_reviews: DataFrame) -> DataFrame:
    """Sales and review scores per English category over items of every status.

    Categories equal case- and accent-insensitively form one group, shown by
    its binary-smallest spelling.
    """
    items = (fact_items.join(dim_products.select("product_key", "product_category_english"), "product_key")
             .join(review_weights(fact_reviews), "order_id", "left")
             .withColumn("category", category_label(F.col("product_category_english"))))
    m = _weighted_item_measures()
    return (items.groupBy(ci_ai(F.col("category")).alias("_category_ci")).agg(
        F.min("category").alias("category"),
        F.count_distinct("order_id").alias("total_orders"),
        m["pairs"].alias("total_items_sold"),
        m["revenue"].alias("total_revenue"),
        m["avg_price"].alias("avg_price"),
        m["avg_score"].alias("avg_review_score"))
        .drop("_category_ci")
        .orderBy(F.desc("total_revenue"), F.asc("category")))


def customer_segments(fact_orders: DataFrame, dim_customers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lifetime value, tenure and frequency segment per person and place.

    One row per (person, city, state); cities equal case- and
    accent-insensitively are one group, shown by the binary-smallest spelling.
    Only the order count decides the segment.
    """
    live = fact_orders.where(is_live(F.col("order_status")))
    joined = (live.join(dim_customers.select("customer_key", "customer_unique_id", "customer_city",
                                             "customer_state"), "customer_key")
              .join(calendar_lookup(dim_date, "full_date"), F.col("purchase_date_key") == F.col("date_key")))
    grouped = joined.groupBy("customer_unique_id", ci_ai(F.col("customer_city")).alias("_city_ci"),
                             "customer_state").agg(
        F.min("customer_city").alias("customer_city"),
        F.count(F.lit(1)).alias("order_count"),
        _sum_dec(F.col("total_payment"), 22).alias("lifetime_value"),
        exact_mean(F.col("total_payment"), 2, 2).cast("decimal(22,2)").alias("avg_order_value"),
        F.min("full_date").alias("first_order_date"),
        F.max("full_date").alias("last_order_date"))
    n = F.col("order_count")
    return grouped.select(
        "customer_unique_id", "customer_city", "customer_state", "order_count", "lifetime_value",
        "avg_order_value", "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("customer_tenure_days"),
        F.when(n >= 3, "loyal").when(n == 2, "returning").otherwise("one-time").alias("customer_segment"))


# ---------------------------------------------------------------- samples

def sample_monthly_revenue(v: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` months of the monthly revenue report."""
    return v.orderBy("year", "month").limit(k)


def sample_delivery_performance(v: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` state-months of the delivery report."""
    return v.orderBy("year", "month", "state").limit(k)


def sample_top_sellers(v: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` sellers by revenue, ties by seller id."""
    return (v.orderBy(F.desc("total_revenue"), F.asc("seller_id")).limit(k)
            .select("seller_id", "seller_city", "seller_state", "total_orders", "total_revenue",
                    "avg_review_score"))


def sample_top_categories(v: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` categories by revenue, ties by category."""
    return v.orderBy(F.desc("total_revenue"), F.asc("category")).limit(k)
