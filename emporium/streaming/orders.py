"""Orders arriving as a stream: incremental staging and reports kept up to date.

New export rows of orders are read with Structured Streaming (any number of
files per micro-batch) and handled in ``foreachBatch``:

1. convert the rows as the batch load does, keep the first row per order id in
   file order, and drop ids already stored by earlier batches (stored keys win);
2. store those new rows as the batch's own slice of staging,
   ``<root>/stg_orders/batch=<id>``.  Files can arrive against the order of
   their names.  An order that then turns out to stand earlier in the export
   than the stored row replaces it; the old row is noted in
   ``<root>/replaced_orders/batch=<id>`` and taken out of the reports;
3. turn the new orders into order-fact rows (totals come from the static item
   and payment staging, state from the customer dimension) and store their
   partial aggregates per report group in ``<root>/<report>/batch=<id>``.

Every write replaces exactly the slice of its batch id and is computed only
from slices of earlier batches, so a batch that is re-run after a stop (Spark
replays it from the checkpoint's offset log) rewrites the same slice: nothing is
lost or counted twice.  The reports are the partials summed per group, with
means and percentages derived from the sums -- no month is ever closed, so
late rows for an old month still land in it.

Per batch, the conversion, the report partials and the writes grow with the
batch only.  "Stored keys win" needs the ids already stored: the batch's new
ids are anti-joined with those of the earlier slices, which are first cut down
to the ids that the batch has.  Report partials hold one row per group and batch, so reading a
report costs (groups x batches), independent of the order volume; compacting
the partials of committed batches (:meth:`OrderStreamJob.compact`) keeps that
bounded on a long-running stream.  A compaction is read only once its write has
committed, so one stopped half way changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium import schemas as S
from emporium.functions.scalars import date_key, exact_ratio
from emporium.operators.dedup import first_per_key
from emporium.operators.storage import is_complete, listed, materialize
from emporium.plans.reports import is_live
from emporium.plans.staging import clean_orders, typed
from emporium.plans.warehouse import Warehouse
from emporium.sources.exports import ORDER, export_stream

BATCH = "batch"
THROUGH = "through"
COMPACTED = "_compacted"
REPLACED = "replaced_orders"
MONTHLY_KEYS = ["year", "month", "month_name"]
DELIVERY_KEYS = ["state", "year", "month"]


def order_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order export rows as a stream, with the file order of the batch load.

    ``source`` is a folder (or glob) of Parquet export files; new files are
    picked up as they arrive, oldest first.
    """
    return export_stream(spark, source, S.ORDERS, max_files_per_trigger)


@dataclass
class OrderStreamStore:
    """Where a stream keeps its staging slices and report partials."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def slices(self, name: str, before: int | None = None) -> DataFrame | None:
        if not any(is_complete(self.spark, f"{self.path(name)}/{entry}") for entry, *_ in listed(self.spark, self.path(name))):
            return None
        df = self.spark.read.parquet(self.path(name))
        return df.where(F.col(BATCH) < before) if before is not None else df

    def write_slice(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{BATCH}={batch_id}")

    # ------------------------------------------------------------ report partials

    def compacted_through(self, name: str) -> int | None:
        """The newest batch id up to which partials of ``name`` were compacted, if any.

        Only compactions whose write committed count, so a compaction stopped
        half way is never read.
        """
        folder = self.path(f"{name}{COMPACTED}")
        done = [int(entry.removeprefix(f"{THROUGH}=")) for entry, *_ in listed(self.spark, folder)
                if entry.startswith(f"{THROUGH}=") and is_complete(self.spark, f"{folder}/{entry}")]
        return max(done, default=None)

    def partials(self, name: str) -> DataFrame | None:
        """Report partials of ``name``: the newest compaction plus every later batch slice."""
        through = self.compacted_through(name)
        slices = self.slices(name)
        if through is None:
            return slices
        compacted = (self.spark.read.parquet(f"{self.path(name + COMPACTED)}/{THROUGH}={through}")
                     .withColumn(BATCH, F.lit(through)))
        if slices is None:
            return compacted
        return compacted.unionByName(slices.where(F.col(BATCH) > through))

    def compact(self, name: str, keys: list[str], through_batch: int) -> None:
        """Sum the partials of ``name`` up to ``through_batch`` into one committed folder.

        Call it only for batches the stream has committed (they are never
        replayed).  Readers switch to the compaction once its write commits;
        the slices it covers are then simply no longer read.
        """
        parts = self.partials(name)
        if parts is None:
            return
        covered = parts.where(F.col(BATCH) <= through_batch).drop(BATCH)
        measures = [c for c in covered.columns if c not in keys]
        summed = covered.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])
        summed.write.mode("overwrite").parquet(f"{self.path(name + COMPACTED)}/{THROUGH}={through_batch}")

    def orders(self, before: int | None = None) -> DataFrame | None:
        """The valid row of every order, with its place in the export and its batch."""
        rows, replaced = self.slices("stg_orders", before), self.slices(REPLACED, before)
        if rows is None or replaced is None:
            return rows
        gone = replaced.select(F.col("order_id").alias("_id"), F.col(BATCH).alias("_by"))
        return rows.join(gone, F.col("order_id").eqNullSafe(F.col("_id")) & (F.col(BATCH) < F.col("_by")), "left_anti")

    def staging(self) -> DataFrame:
        """The streamed ``stg_orders``: the rows that a batch load of the same files would have."""
        rows = self.orders()
        if rows is None:
            return self.spark.createDataFrame([], S.ORDERS.staging_schema)
        return rows.select(*S.ORDERS.column_names)


def _monthly_partials(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    live = facts.where(is_live(F.col("order_status")))
    joined = live.join(calendar.select("date_key", "year", "month", "month_name"),
                       F.col("purchase_date_key") == F.col("date_key"))
    return joined.groupBy("year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("amount"), F.sum("total_freight").alias("freight"),
        F.sum("total_payment").alias("payment"), F.count("total_payment").alias("payment_n"),
        F.sum("total_items").cast("long").alias("items"))


def _delivery_partials(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    delivered = facts.where((F.col("order_status") == "delivered") & F.col("state").isNotNull())
    joined = delivered.join(calendar.select("date_key", "year", "month"),
                            F.col("purchase_date_key") == F.col("date_key"))
    return joined.groupBy("state", "year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("actual_delivery_days").cast("long").alias("actual_sum"),
        F.count("actual_delivery_days").alias("actual_n"),
        F.sum("estimated_delivery_days").cast("long").alias("estimated_sum"),
        F.count("estimated_delivery_days").alias("estimated_n"),
        F.sum("is_late_delivery").cast("long").alias("late"))


def _taken_out(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Partials that cancel the given ones when summed."""
    return partials.select(*keys, *[(-F.col(c)).alias(c) for c in partials.columns if c not in keys])


class OrderStreamJob:
    """Incremental load of streamed orders into staging, with the two order reports."""

    def __init__(self, warehouse: Warehouse, store: OrderStreamStore):
        self.wh = warehouse
        self.store = store
        self._context: dict[str, DataFrame] = {}

    def _static(self) -> dict[str, DataFrame]:
        """Per-order totals, customer states and the calendar, stored once before the stream runs."""
        if not self._context:
            items = self.wh.staging("stg_order_items").groupBy("order_id").agg(
                F.count(F.lit(1)).alias("total_items"), F.sum("price").alias("total_amount"),
                F.sum("freight_value").alias("total_freight"))
            payments = self.wh.staging("stg_order_payments").groupBy("order_id").agg(
                F.sum("payment_value").alias("total_payment"))
            totals = items.join(payments, "order_id", "full")
            self._context = {
                "totals": materialize(totals, "stream-order-totals"),
                "customers": self.wh.table("dim_customers").select(
                    "customer_id", F.col("customer_state").alias("state")),
                "calendar": self.wh.table("dim_date"),
            }
        return self._context

    def order_facts(self, orders: DataFrame) -> DataFrame:
        """Order-fact measures for newly staged orders (no surrogate key is needed here).

        The large static tables are first reduced to the batch's own ids by an
        inner join, whose small side (the batch) adaptive execution can
        broadcast; only that reduced result is left-joined to the batch, so no
        batch shuffles the whole history.
        """
        ctx = self._static()
        orders = clean_orders(orders)
        totals = ctx["totals"].join(orders.select("order_id"), "order_id")
        states = ctx["customers"].join(orders.select("customer_id").distinct(), "customer_id")
        joined = orders.join(totals, "order_id", "left").join(states, "customer_id", "left")
        purchase = F.col("order_purchase_timestamp")
        delivered = F.col("order_delivered_customer_date")
        estimate = F.col("order_estimated_delivery_date")
        return joined.select(
            "order_id", "order_status", "state",
            date_key(purchase).alias("purchase_date_key"),
            F.coalesce("total_items", F.lit(0)).alias("total_items"),
            F.coalesce("total_amount", F.lit(0)).cast("decimal(12,2)").alias("total_amount"),
            F.coalesce("total_freight", F.lit(0)).cast("decimal(12,2)").alias("total_freight"),
            F.coalesce("total_payment", F.lit(0)).cast("decimal(12,2)").alias("total_payment"),
            F.datediff(F.to_date(delivered), F.to_date(purchase)).alias("actual_delivery_days"),
            F.datediff(F.to_date(estimate), F.to_date(purchase)).alias("estimated_delivery_days"),
            F.when(delivered > estimate, 1).otherwise(0).alias("is_late_delivery"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stage the batch's new order ids and store its report partials."""
        firsts = first_per_key(typed(batch, S.ORDERS), ["order_id"], keep_order=True).select(*S.ORDERS.column_names, ORDER)
        earlier = self.store.orders(before=batch_id)
        replaced = None
        if earlier is not None:
            firsts = materialize(firsts, "batch-orders")
            places = firsts.select(F.col("order_id").alias("_id"), F.col(ORDER).alias("_place"))
            same_id = F.col("order_id").eqNullSafe(F.col("_id"))
            known = materialize(earlier.drop(BATCH).join(places, same_id), "known-orders")
            stays = known.where(F.col(ORDER) <= F.col("_place")).select("_id")
            replaced = known.where(F.col(ORDER) > F.col("_place")).select(*S.ORDERS.column_names)
            firsts = firsts.join(stays, same_id, "left_anti")
        self.store.write_slice(firsts, "stg_orders", batch_id)
        if replaced is not None and not replaced.isEmpty():
            self.store.write_slice(replaced, REPLACED, batch_id)
        else:
            replaced = None
        new_orders = self.store.slices("stg_orders").where(F.col(BATCH) == batch_id).select(*S.ORDERS.column_names)
        calendar = self._static()["calendar"]
        for name, keys, partials in (("monthly_revenue", MONTHLY_KEYS, _monthly_partials),
                                     ("delivery_performance", DELIVERY_KEYS, _delivery_partials)):
            found = partials(self.order_facts(new_orders), calendar)
            if replaced is not None:
                found = found.unionByName(_taken_out(partials(self.order_facts(replaced), calendar), keys))
            self.store.write_slice(found, name, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Start the query; ``checkpoint`` records progress so a restart resumes after the last batch."""
        self._static()
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def compact(self, through_batch: int) -> None:
        """Compact both reports' partials up to a committed batch id."""
        self.store.compact("monthly_revenue", MONTHLY_KEYS, through_batch)
        self.store.compact("delivery_performance", DELIVERY_KEYS, through_batch)

    def merge_into_warehouse(self) -> DataFrame:
        """Add every streamed order to the warehouse's own ``stg_orders``, so that the next rebuild includes it.

        Orders stored there already win.  It can be called again at any time.
        """
        return self.wh.merge_staging(S.ORDERS, self.store.staging())

    # ------------------------------------------------------------ current reports

    def monthly_revenue(self) -> DataFrame:
        """The monthly revenue report over every order staged so far."""
        parts = self.store.partials("monthly_revenue")
        if parts is None:
            parts = _monthly_partials(self.order_facts(self.store.staging()), self._static()["calendar"])
        sums = parts.groupBy(*MONTHLY_KEYS).agg(
            F.sum("orders").alias("orders"), F.sum("amount").alias("amount"), F.sum("freight").alias("freight"),
            F.sum("payment").alias("payment"), F.sum("payment_n").alias("payment_n"), F.sum("items").alias("items"))
        return sums.where("orders > 0").select(
            "year", "month", "month_name", F.col("orders").cast("long").alias("total_orders"),
            F.col("amount").cast("decimal(22,2)").alias("gross_revenue"),
            F.col("freight").cast("decimal(22,2)").alias("total_freight_revenue"),
            F.col("payment").cast("decimal(22,2)").alias("total_payments"),
            F.round(F.try_divide(F.col("payment").cast("decimal(22,2)"), F.col("payment_n").cast("decimal(20,0)")), 2)
            .cast("decimal(22,2)").alias("avg_order_value"),
            F.col("items").cast("long").alias("total_items_sold")).orderBy("year", "month")

    def delivery_performance(self) -> DataFrame:
        """The delivery performance report over every order staged so far."""
        parts = self.store.partials("delivery_performance")
        if parts is None:
            parts = _delivery_partials(self.order_facts(self.store.staging()), self._static()["calendar"])
        sums = parts.groupBy(*DELIVERY_KEYS).agg(
            *[F.sum(c).alias(c) for c in ("orders", "actual_sum", "actual_n", "estimated_sum", "estimated_n", "late")])
        return sums.where("orders > 0").select(
            "state", "year", "month", F.col("orders").cast("long").alias("total_orders"),
            exact_ratio(F.col("actual_sum"), F.col("actual_n"), 1).cast("decimal(22,1)").alias("avg_delivery_days"),
            exact_ratio(F.col("estimated_sum"), F.col("estimated_n"), 1).cast("decimal(22,1)")
            .alias("avg_estimated_days"),
            F.col("late").cast("long").alias("late_deliveries"),
            exact_ratio(F.col("late"), F.col("orders"), 1, factor=100).cast("decimal(22,1)").alias("late_pct"),
        ).orderBy("year", "month", "state")


def run_order_stream(warehouse: Warehouse, source: str, root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> OrderStreamJob:
    """Process every order export file available under ``source`` and return the job."""
    job = OrderStreamJob(warehouse, OrderStreamStore(warehouse.spark, root))
    query = job.start(order_stream(warehouse.spark, source, max_files_per_trigger), checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return job
