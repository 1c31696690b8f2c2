"""How people buy and how their orders move along: cohorts, baskets, delays and the daily backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.scalars import ci_ai, exact_ratio
from emporium.operators.storage import materialize
from emporium.plans.reports import calendar_lookup, category_label, is_live


def customer_cohort_retention(fact_orders: DataFrame, dim_customers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of its persons bought, and what they paid.

    Orders are first summed up per person and month, so a person with very
    many orders is a few rows from then on.
    """
    month = (F.col("year") * 12 + F.col("month") - 1).alias("bought")
    orders = (fact_orders.where(is_live(F.col("order_status")))
              .join(dim_customers.select("customer_key", "customer_unique_id"), "customer_key")
              .join(calendar_lookup(dim_date, "year", "month"), F.col("purchase_date_key") == F.col("date_key")))
    months = orders.groupBy("customer_unique_id", month).agg(F.sum("total_payment").alias("payments"))
    months = months.withColumn("first", F.min("bought").over(Window.partitionBy("customer_unique_id")))
    active = months.groupBy("first", (F.col("bought") - F.col("first")).alias("months_since")).agg(
        F.count("*").alias("active_persons"), F.sum("payments").cast("decimal(22,2)").alias("payments"))
    # Everyone in a cohort is active in its first month.
    size = F.first("active_persons").over(Window.partitionBy("first").orderBy("months_since"))
    return active.withColumn("cohort_size", size).select(
        F.floor(F.col("first") / 12).cast("int").alias("cohort_year"), (F.col("first") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"), "cohort_size", "active_persons",
        exact_ratio(F.col("active_persons"), F.col("cohort_size"), 1, factor=100).cast("decimal(22,1)").alias("retention_pct"), "payments")


def categories_bought_together(fact_items: DataFrame, dim_products: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Pairs of categories that share orders, and how much more often they do than by chance.

    An order is reduced to its set of categories, so its pairs are bounded by
    the number of categories and not by its items.
    """
    lines = (fact_items.join(dim_products.select("product_key", "product_category_english"), "product_key")
             .join(fact_orders.where(is_live(F.col("order_status"))).select("order_id"), "order_id", "left_semi")
             .groupBy("order_id", category_label(F.col("product_category_english")).alias("category")).agg(F.lit(1).alias("found")))
    lines = materialize(lines, "baskets")
    names = lines.groupBy(ci_ai(F.col("category")).alias("same")).agg(F.min("category").alias("name"))
    baskets = lines.join(names, ci_ai(F.col("category")) == F.col("same")).groupBy("order_id").agg(F.sort_array(F.collect_set("name")).alias("c"))
    # Each order counts for every pair (a, b) with a <= b, and once for the pair without names.
    pairs = F.flatten(F.transform("c", lambda a: F.transform(F.filter("c", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    order = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counts = materialize(baskets.select(F.inline(F.concat(pairs, order))).groupBy("a", "b").agg(F.count("*").alias("n")), "pairs")
    alone = counts.where("a = b")
    whole = counts.where("a is null").select(F.col("n").alias("orders"))
    both = (counts.where("a < b").withColumnRenamed("n", "orders_both")
            .join(alone.select("a", F.col("n").alias("orders_a")), "a").join(alone.select("b", F.col("n").alias("orders_b")), "b")
            .withColumn("one", F.lit(1)).join(whole.withColumn("one", F.lit(1)), "one"))
    lift = F.col("orders_both").cast("double") * F.col("orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def _hours(start: str, end: str) -> Column:
    """Hours between two timestamps; NULL if either is missing."""
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)) / F.lit(3600.0)


def late_delivery_stages(orders: DataFrame, fact_orders: DataFrame, items: DataFrame) -> DataFrame:
    """For each late delivery, the hours that approval, handover and transit took, and the items handed over past their limit.

    ``orders`` is cleaned staging, ``items`` staged rows.
    """
    carrier, customer = "order_delivered_carrier_date", "order_delivered_customer_date"
    late = fact_orders.where("order_status = 'delivered' and is_late_delivery = 1").select("order_id")
    late = orders.join(late, "order_id", "left_semi")
    lines = items.join(late.select("order_id", carrier), "order_id").groupBy("order_id").agg(
        F.count("*").alias("items"), F.count_if(F.col("shipping_limit_date") < F.col(carrier)).alias("past"))
    return late.join(lines, "order_id", "left").select(
        "order_id", _hours("order_estimated_delivery_date", customer).alias("hours_late"),
        _hours("order_purchase_timestamp", "order_approved_at").alias("approval_hours"),
        _hours("order_approved_at", carrier).alias("handover_hours"), _hours(carrier, customer).alias("transit_hours"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.when(F.col(carrier).isNotNull(), F.coalesce("past", F.lit(0))).cast("long").alias("items_past_limit"))


def order_backlog_daily(orders: DataFrame, dim_customers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Open orders at the end of each day and customer state, by what they wait for.

    Each order only adds one where a wait begins and takes it away where it
    ends; the days in between come from running sums over days and states.
    """
    days = {n: F.to_date(f"order_{c}") for n, c in {
        "bought": "purchase_timestamp", "approved": "approved_at", "sent": "delivered_carrier_date", "done": "delivered_customer_date", "due": "estimated_delivery_date"}.items()}
    live = orders.where(is_live(F.col("order_status")) & F.col("order_purchase_timestamp").isNotNull()
                        & ~((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull()))
    placed = live.join(dim_customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id").select("state", *(d.alias(n) for n, d in days.items()))
    c, never = F.col, F.lit("9999-12-31").cast("date")

    def end(*names: str) -> Column:
        return F.least(never, *names)

    # Each measure counts the days from the first date to before the second.
    waits = {"open_orders": (c("bought"), end("done")), "awaiting_approval": (c("bought"), end("approved", "sent", "done")),
             "awaiting_handover": (F.when(c("approved").isNotNull(), F.greatest("bought", "approved")), end("sent", "done")),
             "in_transit": (F.when(c("sent").isNotNull(), F.greatest("bought", "sent")), end("done")),
             "overdue": (F.when(c("due").isNotNull(), F.greatest("bought", "due")), end("done"))}
    steps = F.flatten(F.array(*(F.when(start < stop, F.array(*(F.struct(day.alias("day"), *(F.lit(sign if n == name else 0).cast("long").alias(n) for n in waits))
                                                              for day, sign in ((start, 1), (stop, -1))))).otherwise(F.array())
                                for name, (start, stop) in waits.items())))
    calendar = dim_date.agg(F.min("full_date").alias("first"), F.max("full_date").alias("last")).withColumn("one", F.lit(1))
    changes = placed.select("state", F.inline(steps)).groupBy("state", "day").agg(*(F.sum(n).alias(n) for n in waits))
    changes = changes.withColumn("one", F.lit(1)).join(calendar, "one").where("day <= last").withColumn("day", F.greatest("day", "first"))
    every_day = changes.select("state", "first", "last").distinct().select(
        "state", F.explode(F.sequence("first", "last")).alias("day"), *(F.lit(0).cast("long").alias(n) for n in waits))
    daily = changes.select("state", "day", *waits).unionByName(every_day).groupBy("state", "day").agg(*(F.sum(n).alias(n) for n in waits))
    so_far = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.select("day", "state", *(F.sum(n).over(so_far).alias(n) for n in waits)).where("open_orders > 0")
            .join(dim_date.select(F.col("full_date").alias("day")), "day", "left_semi")
            .select("day", "state", "open_orders", "awaiting_approval", "awaiting_handover", "in_transit", "overdue"))
