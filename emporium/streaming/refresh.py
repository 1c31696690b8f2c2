"""A warehouse that is kept up to date while export rows arrive.

Each export is read as a stream.  A batch adds its new rows to staging as a
slice of its own, ``<root>/<table>/batch=<id>``; stored keys win, and the
keyless geolocation gains every row.  :meth:`RefreshedWarehouse.refresh` then
passes on what is new:

* customers, sellers, payments and reviews gain a row per new staged row;
* products are also renewed when a translation of their category arrives;
* items are also renewed when their product or seller arrives after them;
* orders are also renewed when items, payments or their customer arrive;
* the geography is put together from sums that each batch adds to.

Renewed rows are written as a slice of the refresh, and the newest row of a key
is the valid one.  Stored tables are read for the keys that changed and never
rewritten.  Surrogate keys count staged rows in the order of their arrival, so a
row keeps its key.

A slice holds only what follows from earlier slices, and is replaced when its
batch or refresh is repeated after a stop.  A refresh counts once its note in
``<root>/_refreshed`` is written; until then readers don't see its slices.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import schemas as S
from emporium.functions.scalars import ci_ai
from emporium.operators.dedup import first_per_key, last_per_key, not_stored
from emporium.operators.keys import with_positions
from emporium.operators.storage import is_complete, listed, materialize, write_table
from emporium.plans import dimensions, facts
from emporium.plans.dimensions import DEFAULT_CALENDAR
from emporium.plans.staging import cleaned, typed
from emporium.plans.warehouse import Warehouse, run_concurrently
from emporium.session import fresh_folder
from emporium.sources.exports import export_stream

BATCH = "batch"
NOTES = "_refreshed"
SPELLINGS = "_zip_spellings"
#: Tables whose rows can be renewed, with the key of a row.
RENEWED = {"dim_products": ["product_id"], "fact_orders": ["order_id"], "fact_order_items": ["order_id", "order_item_id"]}
#: Tables that each refresh replaces, if it writes them at all.
REPLACED = ("dim_date", "dim_geography")


class RefreshedWarehouse(Warehouse):
    """Tables under ``root`` that follow the exports' streams; reports and checks work on it as on any warehouse."""

    def __init__(self, spark: SparkSession, root: str, calendar: tuple[dt.date, dt.date] = DEFAULT_CALENDAR):
        super().__init__(spark, root, calendar=calendar)
        self.refreshes = max(self._batches(NOTES), default=-1)

    @classmethod
    def fresh(cls, spark: SparkSession, **kwargs) -> "RefreshedWarehouse":
        """A new, empty warehouse in the shared folder."""
        return cls(spark, fresh_folder(spark, "warehouse"), **kwargs)

    # ------------------------------------------------------------ storage

    def _batches(self, name: str) -> list[int]:
        """The batches of a table whose writes were completed."""
        entries = [entry for entry, *_ in listed(self.spark, f"{self.root}/{name}") if entry.startswith(f"{BATCH}=")]
        return sorted(int(e.removeprefix(f"{BATCH}=")) for e in entries if is_complete(self.spark, f"{self.root}/{name}/{e}"))

    def _slices(self, name: str, batches: Sequence[int]) -> DataFrame:
        folders = [f"{self.root}/{name}/{BATCH}={b}" for b in batches]
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*folders)

    def _write_slice(self, df: DataFrame, name: str, batch: int) -> None:
        write_table(df, f"{self.root}/{name}/{BATCH}={batch}")

    def exists(self, name: str) -> bool:
        return bool(self._batches(name))

    def staging(self, name: str) -> DataFrame:
        return self._slices(name, self._batches(name)).drop(BATCH)

    def table(self, name: str) -> DataFrame:
        """The valid rows of a table, as of the last refresh."""
        if name in S.BY_STAGING_NAME:
            return self.staging(name)
        batches = [b for b in self._batches(name) if b <= self.refreshes]
        if not batches:
            raise ValueError(f"{self.root} was never refreshed")
        rows = self._slices(name, batches[-1:] if name in REPLACED else batches)
        if name in RENEWED and len(batches) > 1:
            return last_per_key(rows, RENEWED[name], BATCH).select(*[c for c in rows.columns if c != BATCH])
        return rows.drop(BATCH)

    read = table

    # ------------------------------------------------------------ staging

    def take(self, sources: dict[S.TableSpec, str], max_files_per_trigger: int | None = None) -> None:
        """Take in the new files of some exports, each a folder or glob, and refresh all that depends on them.

        A stream's progress is kept under ``<root>/_progress``, so each file is taken once, also after a stop.
        """
        def stream(spec: S.TableSpec, source: str) -> None:
            query = (export_stream(self.spark, source, spec, max_files_per_trigger).writeStream.trigger(availableNow=True)
                     .option("checkpointLocation", f"{self.root}/_progress/{spec.staging_name}")
                     .foreachBatch(lambda batch, batch_id: self.stage(spec, batch, batch_id)).start())
            query.awaitTermination()

        # A table starts with an empty slice, so it can be read before anything has arrived for it.
        for spec in S.ALL_TABLES:
            if not self.exists(spec.staging_name):
                self._write_slice(self.spark.createDataFrame([], spec.staging_schema), spec.staging_name, -1)
        run_concurrently([lambda spec=spec, source=source: stream(spec, source) for spec, source in sources.items()])
        self.refresh()

    def stage(self, spec: S.TableSpec, batch: DataFrame, batch_id: int) -> None:
        """Add a batch's new rows to staging."""
        name = spec.staging_name
        rows = typed(batch, spec)
        if spec.key:
            rows = first_per_key(rows, spec.key)
            stored = self._slices(name, [b for b in self._batches(name) if b < batch_id])
            # Written first, so that Spark knows how few rows a later batch has; the first one has nothing to meet.
            if not stored.isEmpty():
                rows = not_stored(materialize(rows, f"batch-{name}"), stored, spec.key)
        self._write_slice(rows.select(*spec.column_names), name, batch_id)

    def _arrivals(self, name: str) -> DataFrame:
        """Per staged file, the number of rows that arrived before it: one row per file."""
        files = self._slices(name, self._batches(name)).groupBy(BATCH, F.col("_metadata.file_path").alias("file")).count().collect()
        files = sorted(files, key=lambda r: (r[BATCH], r["file"]))
        before = accumulate((r["count"] for r in files), initial=0)
        return self.spark.createDataFrame([(r["file"], n) for r, n in zip(files, before)], "_file string, _offset long")

    # ------------------------------------------------------------ refresh

    def refresh(self) -> None:
        """Pass on everything staged since the last refresh."""
        noted = {r["tbl"]: r["through"] for r in self._slices(NOTES, [self.refreshes]).collect()} if self.refreshes >= 0 else {}
        staged = {name: max(self._batches(name)) for name in S.STAGING_NAMES}
        if staged == noted:
            return
        first, number = self.refreshes < 0, self.refreshes + 1
        self.refreshes = number
        try:
            self._pass_on(number, {n for n in S.STAGING_NAMES if first or staged[n] > noted.get(n, -1)}, noted)
            notes = self.spark.createDataFrame(list(staged.items()), "tbl string, through int")
            self._write_slice(notes.coalesce(1), NOTES, number)
        except BaseException:
            self.refreshes = number - 1
            raise
        self.views.clear()
        for name in S.VIEW_NAMES:
            self.view(name)

    def _pass_on(self, number: int, changed: set[str], noted: dict[str, int]) -> None:
        is_new = {n: F.col(BATCH) > noted.get(n, -1) for n in S.STAGING_NAMES}
        rows = {n: self._slices(n, self._batches(n)) for n in S.STAGING_NAMES}
        new = {n: df.where(is_new[n]) for n, df in rows.items()}

        def placed(name: str, df: DataFrame) -> DataFrame:
            """Cleaned staged rows with their places, from which keys are counted."""
            return cleaned(name, with_positions(df)).drop(BATCH)

        def keys(*parts: DataFrame) -> DataFrame:
            """The distinct values of one column each, written so that their number is known."""
            found = parts[0]
            for part in parts[1:]:
                found = found.union(part)
            return materialize(found.toDF("_wanted").distinct(), "changed")

        def having(df: DataFrame, column, wanted: DataFrame) -> DataFrame:
            return df.join(wanted, column == F.col("_wanted"), "left_semi")

        def write(name: str, df: DataFrame) -> None:
            self._write_slice(df, name, number)

        def products() -> None:
            category = ci_ai(F.lower(F.trim("product_category_name")))
            late = having(rows["stg_products"].where(~is_new["stg_products"]), category, keys(new["stg_category_translation"].select(category)))
            touched = placed("stg_products", new["stg_products"]).unionByName(placed_again("stg_products", late, ["product_id"]))
            write("dim_products", dimensions.dim_products(touched, self.clean("stg_category_translation"), self._arrivals("stg_products")))

        def placed_again(name: str, late: DataFrame, key: list[str]) -> DataFrame:
            """Earlier staged rows that are renewed, found by their keys."""
            late = materialize(late.select(*[F.col(k).alias(f"_{k}") for k in key]).distinct(), "renewed")
            earlier = placed(name, rows[name].where(~is_new[name]))
            return earlier.join(late, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key], "left_semi")

        def geography() -> None:
            self._write_slice(dimensions.zip_spellings(new["stg_geolocation"]), SPELLINGS, number)
            write("dim_geography", dimensions.geography_of(self._slices(SPELLINGS, [b for b in self._batches(SPELLINGS) if b <= number])))

        def items() -> None:
            earlier = placed("stg_order_items", rows["stg_order_items"].where(~is_new["stg_order_items"]))
            for column, source in (("product_id", "stg_products"), ("seller_id", "stg_sellers")):
                late = keys(new[source].select(column)).toDF(f"_{column}")
                earlier = earlier.join(late, F.col(column) == F.col(f"_{column}"), "left")
            late = earlier.where("_product_id IS NOT NULL OR _seller_id IS NOT NULL").drop("_product_id", "_seller_id")
            touched = placed("stg_order_items", new["stg_order_items"]).unionByName(late)
            write("fact_order_items", facts.fact_order_items(touched, self.table("dim_products"), self.table("dim_sellers"), self._arrivals("stg_order_items")))

        def orders() -> None:
            with_customer = having(rows["stg_orders"], F.col("customer_id"), keys(new["stg_customers"].select("customer_id")))
            wanted = keys(*[df.select("order_id") for df in (new["stg_orders"], new["stg_order_items"], new["stg_order_payments"], with_customer)])
            touched = with_positions(rows["stg_orders"]).join(wanted, F.col("order_id") == F.col("_wanted"), "left_semi").drop(BATCH)
            write("fact_orders", facts.fact_orders(
                cleaned("stg_orders", touched), self.table("dim_customers"), having(rows["stg_order_items"], F.col("order_id"), wanted),
                having(rows["stg_order_payments"], F.col("order_id"), wanted), self._arrivals("stg_orders")))

        def added(name: str, source: str, build) -> None:
            write(name, build(placed(source, new[source]), self._arrivals(source)))

        steps = {
            "dim_customers": ({"stg_customers"}, lambda: added("dim_customers", "stg_customers", dimensions.dim_customers)),
            "dim_sellers": ({"stg_sellers"}, lambda: added("dim_sellers", "stg_sellers", dimensions.dim_sellers)),
            "fact_payments": ({"stg_order_payments"}, lambda: added("fact_payments", "stg_order_payments", facts.fact_payments)),
            "fact_reviews": ({"stg_order_reviews"}, lambda: added("fact_reviews", "stg_order_reviews", facts.fact_reviews)),
            "dim_products": ({"stg_products", "stg_category_translation"}, products),
            "dim_geography": ({"stg_geolocation"}, geography),
            "fact_order_items": ({"stg_order_items", "stg_products", "stg_sellers"}, items),
            "fact_orders": ({"stg_orders", "stg_order_items", "stg_order_payments", "stg_customers"}, orders),
        }
        if number == 0:
            write("dim_date", dimensions.dim_date(self.spark, *self.calendar))
        due = [name for name, (sources, _) in steps.items() if sources & changed]
        last = [name for name in due if name in self.FROM_DIMENSIONS]
        for names in ([name for name in due if name not in last], last):
            if names:
                run_concurrently([steps[name][1] for name in names])


def order_overview(wh: Warehouse) -> DataFrame:
    """Every order with the person who placed it, its totals and its delivery."""
    people = wh.table("dim_customers").select("customer_key", "customer_unique_id")
    return wh.table("fact_orders").join(people, "customer_key", "left").select(
        "order_id", "customer_unique_id", "order_status", "total_items", "total_amount", "total_freight", "total_payment",
        "actual_delivery_days", "estimated_delivery_days", "is_late_delivery")
