"""The risk that an order arrives late, learnt from earlier deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.storage import materialize
from emporium.plans.reports import is_live

LEARN_UNTIL = dt.date(2018, 7, 1)
#: A state's or seller's share of late orders counts as if so many average orders came on top.
PRIOR_ORDERS = 50


def _late_shares(learnt: DataFrame, key: str) -> DataFrame:
    """Per ``key``, its late orders and all its orders among those learnt from."""
    return learnt.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("late").alias(f"{key}_late"), F.count("*").alias(f"{key}_orders"))


def late_delivery_risk(fact_orders: DataFrame, fact_items: DataFrame, dim_customers: DataFrame, dim_sellers: DataFrame,
                       learn_until: dt.date = LEARN_UNTIL) -> DataFrame:
    """The probability of a late delivery for each live order bought from ``learn_until`` on.

    A logistic regression on what is known at the purchase: the promised days,
    the order's size, price, freight and season, whether seller and customer
    are in one state, and how often orders to that state and from that seller
    came late before.  Approval, carrier and delivery times of the returned
    orders aren't used.
    """
    first_day = learn_until.year * 10000 + learn_until.month * 100 + learn_until.day
    sellers = fact_items.join(dim_sellers.select("seller_key", "seller_state"), "seller_key").groupBy("order_id").agg(
        F.min(F.struct("seller_key", "seller_state")).alias("seller")).select("order_id", "seller.*")
    orders = (fact_orders.join(dim_customers.select("customer_key", "customer_state"), "customer_key", "left").join(sellers, "order_id", "left")
              .withColumn("delivered", (F.col("order_status") == "delivered") & F.col("delivered_customer_date_key").isNotNull())
              .withColumn("late", F.col("is_late_delivery").cast("double")))
    is_past = F.col("purchase_date_key") < first_day
    orders = materialize(orders.where((is_past & F.col("delivered")) | (~is_past & is_live(F.col("order_status")))), "orders")
    learnt, asked = orders.where(is_past), orders.where(~is_past)
    late, known = learnt.agg(F.coalesce(F.sum("late"), F.lit(0.0)), F.count("*")).first()
    result = [F.col("order_id"), F.col("estimated_delivery_days"), F.when(F.col("delivered"), F.col("is_late_delivery")).cast("int").alias("was_late")]
    if not 0 < late < known:
        return asked.select(*result, F.lit(late / known if known else 0.5).alias("late_risk"))

    def described(df: DataFrame, leave_out: bool) -> DataFrame:
        """``df`` with the model's features; an order that is learnt from doesn't count in its own shares."""
        own = (F.col("late"), F.lit(1)) if leave_out else (F.lit(0), F.lit(0))
        shares = {}
        for key in ("customer_state", "seller_key"):
            df = df.join(_late_shares(learnt, key), key, "left")
            n, of = F.coalesce(F.col(f"{key}_late") - own[0], F.lit(0.0)), F.coalesce(F.col(f"{key}_orders") - own[1], F.lit(0))
            shares[f"{key}_share"] = (n + PRIOR_ORDERS * late / known) / (of + PRIOR_ORDERS)
        days, month = F.coalesce(F.col("estimated_delivery_days"), F.lit(0)).cast("double"), F.floor(F.col("purchase_date_key") / 100) % 100
        features = {**shares, "days": days, "log_days": F.log1p(F.greatest(days, F.lit(0.0))), "no_days": F.col("estimated_delivery_days").isNull().cast("double"),
                    "items": F.log1p(F.greatest("total_items", F.lit(0))), "amount": F.log1p(F.greatest(F.col("total_amount").cast("double"), F.lit(0.0))),
                    "freight": F.log1p(F.greatest(F.col("total_freight").cast("double"), F.lit(0.0))),
                    "near": F.coalesce((F.col("seller_state") == F.col("customer_state")).cast("double"), F.lit(0.0)),
                    "season_x": F.coalesce(F.cos(month * 0.5235987755982988), F.lit(0.0)), "season_y": F.coalesce(F.sin(month * 0.5235987755982988), F.lit(0.0))}
        named = df.withColumns({f"_{n}": value for n, value in features.items()})
        return VectorAssembler(inputCols=[f"_{n}" for n in features], outputCol="_features").transform(named)

    model = LogisticRegression(featuresCol="_features", labelCol="late", probabilityCol="_risk", regParam=0.001, maxIter=25).fit(described(learnt, True))
    return model.transform(described(asked, False)).select(*result, vector_to_array("_risk")[1].alias("late_risk"))
