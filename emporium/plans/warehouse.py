"""A warehouse: a folder of Parquet tables plus the views published over them.

Layout: ``<root>/<table name>/build-<n>/part-*.parquet`` for the nine staging
tables (``stg_*``), five dimensions (``dim_*``) and four facts (``fact_*``).
Replacing a table writes its next build; the newest complete build is the
table, so frames read from an earlier one stay valid.  Views (``vw_*``) are not
stored; they are published as session views, and every stored table is also
registered under its own name for ad-hoc SQL.  :meth:`Warehouse.open` does both
for a warehouse stored by an earlier session.

Tables are built on demand: :meth:`Warehouse.table` returns a stored table,
building it (and whatever it is built from) first only if none is stored.  Staging loads never truncate: loading into an existing staging
table appends only keys not yet stored (the keyless geolocation table takes
every row again).  Dimensions and facts are replaced in full.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import schemas as S
from emporium.operators.dedup import first_in_key_order, not_stored, with_new_keys
from emporium.operators.keys import file_offsets, in_key_order, with_positions
from emporium.operators.storage import is_complete, listed, materialize, write_table
from emporium.plans import dimensions, facts, reports
from emporium.plans.dimensions import DEFAULT_CALENDAR
from emporium.plans.staging import cleaned, typed
from emporium.session import fresh_folder
from emporium.sources.exports import read_export


def run_concurrently(tasks: Iterable[Callable[[], object]], max_workers: int = 8) -> list[object]:
    """Run independent Spark actions from several driver threads.

    Spark schedules jobs from different threads side by side, so small table
    writes overlap instead of leaving executors idle between them.  The first
    failure is re-raised after every task has finished.
    """
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


class Warehouse:
    """Tables under ``root``, loaded from the exports in ``raw_dir``."""

    def __init__(self, spark: SparkSession, root: str, raw_dir: str | None = None,
                 calendar: tuple[dt.date, dt.date] = DEFAULT_CALENDAR, fmt: str = "parquet",
                 export_paths: dict[str, object] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_dir = raw_dir.rstrip("/") if raw_dir else None
        self.calendar = calendar
        self.fmt = fmt
        self.export_paths = dict(export_paths or {})
        self._built: set[str] = set()
        self.views: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.RLock] = {}
        self._guard = threading.Lock()
        self._offsets: dict[str, DataFrame | None] = {}

    def _lock(self, name: str) -> threading.RLock:
        """One lock per table, so a table is never built twice at once by concurrent callers."""
        with self._guard:
            return self._locks.setdefault(name, threading.RLock())

    @classmethod
    def fresh(cls, spark: SparkSession, raw_dir: str | None = None, **kwargs) -> "Warehouse":
        """A new, empty warehouse in the shared folder."""
        return cls(spark, fresh_folder(spark, "warehouse"), raw_dir, **kwargs)

    @classmethod
    def open(cls, spark: SparkSession, root: str, raw_dir: str | None = None, **kwargs) -> "Warehouse":
        """A stored warehouse, with its tables and the analytical views published in this session."""
        wh = cls(spark, root, raw_dir, **kwargs)
        missing = [n for n in S.DIMENSION_NAMES + S.FACT_NAMES if not wh.exists(n)]
        if missing:
            raise ValueError(f"{root} is not a built warehouse: it has no {', '.join(missing)}")
        for name in S.STAGING_NAMES + S.DIMENSION_NAMES + S.FACT_NAMES:
            if wh.exists(name):
                wh.read(name).createOrReplaceTempView(name)
        for name in S.VIEW_NAMES:
            wh.view(name)
        return wh

    # ------------------------------------------------------------ storage

    def _builds(self, name: str) -> list[str]:
        """The folders of a table's builds, oldest first."""
        return [f"{self.root}/{name}/{entry}" for entry, *_ in listed(self.spark, f"{self.root}/{name}") if entry.startswith("build-")]

    def path(self, name: str) -> str | None:
        """The folder of the table's newest complete build; None if it was never stored."""
        return next((folder for folder in reversed(self._builds(name)) if is_complete(self.spark, folder)), None)

    def exists(self, name: str) -> bool:
        return self.path(name) is not None

    def read(self, name: str) -> DataFrame:
        folder = self.path(name)
        if folder is None:
            raise ValueError(f"{self.root} has no table {name}")
        return self.spark.read.parquet(folder)

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
        """Store a table: as its next build, or appended to the current one."""
        current = self.path(name) if mode == "append" else None
        write_table(df, current or f"{self.root}/{name}/build-{len(self._builds(name)):06d}", mode)
        self._built.add(name)
        stored = self.read(name)
        stored.createOrReplaceTempView(name)
        return stored

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Publish ``df`` as the named view ``name``."""
        df.createOrReplaceTempView(name)
        self.views[name] = df
        return df

    # ------------------------------------------------------------ exports

    def export_location(self, spec: S.TableSpec):
        if spec.raw_name in self.export_paths:
            return self.export_paths[spec.raw_name]
        if self.raw_dir is None:
            raise ValueError(f"no export location for {spec.raw_name}")
        suffix = "parquet" if self.fmt == "parquet" else "csv"
        return f"{self.raw_dir}/{spec.raw_name}.{suffix}"

    def raw(self, spec: S.TableSpec) -> DataFrame:
        """The export of ``spec`` as text with its file order."""
        multiline = spec is S.ORDER_REVIEWS
        return read_export(self.spark, self.export_location(spec), spec, self.fmt, multiline)

    # ------------------------------------------------------------ staging

    def create_if_absent(self, spec: S.TableSpec) -> DataFrame:
        """Create the empty, typed staging table of ``spec``; an existing table is left alone.

        The table counts as not loaded: its export is loaded when it is first used.
        """
        name = spec.staging_name
        with self._lock(name):
            if not self.exists(name):
                self.write(self.spark.createDataFrame([], spec.staging_schema), name)
                self._built.discard(name)
            return self.read(name)

    def load_staging(self, spec: S.TableSpec, raw: DataFrame | None = None) -> DataFrame:
        """Load an export into its staging table without ever truncating it.

        A new table receives the first row per key.  An existing keyed table
        keeps its stored rows and gains the first row of each new key; the
        keyless geolocation table gains every row again.  New keys are found
        before the append, whose job doesn't read the stored table.
        """
        with self._lock(spec.staging_name):
            return self._load_staging(spec, raw)

    def _load_staging(self, spec: S.TableSpec, raw: DataFrame | None) -> DataFrame:
        raw = raw if raw is not None else self.raw(spec)
        name = spec.staging_name
        self._offsets.pop(name, None)
        mode = "append" if self.exists(name) else "overwrite"
        if not spec.key:
            return self.write(typed(raw, spec, keep_order=False), name, mode)
        rows = typed(raw, spec)
        if mode == "append":
            rows = with_new_keys(self.read(name), rows, spec.key)
        # Stored in key order, so keys of tables built row for row from it come from
        # row positions (see emporium.operators.keys); appended files are sorted alike.
        return self.write(first_in_key_order(rows, spec.key).select(*spec.column_names), name, mode)

    def merge_staging(self, spec: S.TableSpec, rows: DataFrame) -> DataFrame:
        """Add converted ``rows``, one per key, to a stored staging table; rows whose key is stored are left out.

        Merging the same rows again adds nothing, so a merge that was stopped can be repeated.
        """
        name = spec.staging_name
        with self._lock(name):
            batch = materialize(rows.select(*spec.column_names), f"batch-{name}")
            staged = materialize(not_stored(batch, self.staging(name), spec.key), f"merge-{name}")
            self._offsets.pop(name, None)
            return self.write(in_key_order(staged, spec.key), name, mode="append")

    def staging(self, name: str) -> DataFrame:
        """Stored staging table ``name``, loaded from its export first if absent."""
        with self._lock(name):
            spec = S.BY_STAGING_NAME[name]
            has_export = self.raw_dir is not None or spec.raw_name in self.export_paths
            if name not in self._built and (not self.exists(name) or (has_export and self.read(name).isEmpty())):
                self.load_staging(spec)
            self._built.add(name)
        return self.read(name)

    def clean(self, name: str) -> DataFrame:
        """The cleaned form of stored staging table ``name``."""
        return cleaned(name, self.staging(name))

    def positioned(self, name: str, clean: bool = False) -> DataFrame:
        """Staging table ``name`` (cleaned if asked) with each row's file and row number."""
        rows = with_positions(self.staging(name))
        return cleaned(name, rows) if clean else rows

    def offsets(self, name: str) -> DataFrame | None:
        """Per-file row offsets of staging table ``name`` when it is stored in key order, else None."""
        with self._lock(name):
            if name not in self._offsets:
                spec = S.BY_STAGING_NAME[name]
                self._offsets[name] = file_offsets(self.staging(name), spec.key) if spec.key else None
            return self._offsets[name]

    # ------------------------------------------------------------ model

    def _builders(self) -> dict[str, Callable[[], DataFrame]]:
        return {
            "dim_customers": lambda: dimensions.dim_customers(
                self.positioned("stg_customers", clean=True), self.offsets("stg_customers")),
            "dim_products": lambda: dimensions.dim_products(
                self.positioned("stg_products", clean=True), self.clean("stg_category_translation"),
                self.offsets("stg_products")),
            "dim_sellers": lambda: dimensions.dim_sellers(
                self.positioned("stg_sellers", clean=True), self.offsets("stg_sellers")),
            "dim_date": lambda: dimensions.dim_date(self.spark, *self.calendar),
            "dim_geography": lambda: dimensions.dim_geography(self.staging("stg_geolocation")),
            "fact_orders": lambda: facts.fact_orders(
                self.positioned("stg_orders", clean=True), self.table("dim_customers"),
                self.staging("stg_order_items"), self.staging("stg_order_payments"), self.offsets("stg_orders")),
            "fact_order_items": lambda: facts.fact_order_items(
                self.positioned("stg_order_items"), self.table("dim_products"), self.table("dim_sellers"),
                self.offsets("stg_order_items")),
            "fact_payments": lambda: facts.fact_payments(
                self.positioned("stg_order_payments"), self.offsets("stg_order_payments")),
            "fact_reviews": lambda: facts.fact_reviews(
                self.positioned("stg_order_reviews", clean=True), self.offsets("stg_order_reviews")),
        }

    def build(self, name: str) -> DataFrame:
        """(Re)build dimension or fact ``name`` from the stored staging, replacing it."""
        with self._lock(name):
            return self.write(self._builders()[name](), name)

    def table(self, name: str) -> DataFrame:
        """Stored table ``name``, built first only if it is not stored; see :meth:`build` to replace it."""
        if name.startswith("stg_"):
            return self.staging(name)
        with self._lock(name):
            if name not in self._built and not self.exists(name):
                self.build(name)
        return self.read(name)

    # ------------------------------------------------------------ views

    def view(self, name: str) -> DataFrame:
        """Analytical view ``name``; its name in SQL stands for this warehouse from now on."""
        if name in self.views:
            return self.publish(self.views[name], name)
        t = self.table
        definitions = {
            "vw_monthly_revenue": lambda: reports.monthly_revenue(t("fact_orders"), t("dim_date")),
            "vw_delivery_performance": lambda: reports.delivery_performance(
                t("fact_orders"), t("dim_customers"), t("dim_date")),
            "vw_seller_performance": lambda: reports.seller_performance(
                t("fact_order_items"), t("dim_sellers"), t("fact_reviews")),
            "vw_product_category_performance": lambda: reports.category_performance(
                t("fact_order_items"), t("dim_products"), t("fact_reviews")),
            "vw_customer_segments": lambda: reports.customer_segments(
                t("fact_orders"), t("dim_customers"), t("dim_date")),
        }
        return self.publish(definitions[name](), name)

    # ------------------------------------------------------------ whole layers

    def load_all_staging(self) -> None:
        """Load the nine exports into staging; the loads are independent and run side by side."""
        run_concurrently([lambda spec=spec: self.load_staging(spec) for spec in S.ALL_TABLES])
        self._built.update(S.STAGING_NAMES)

    # Dimensions that facts are built from; the facts that need them; and tables
    # that nothing else in the build reads.
    SHARED_DIMENSIONS = ["dim_customers", "dim_products", "dim_sellers"]
    FROM_DIMENSIONS = ["fact_orders", "fact_order_items"]
    STANDALONE = ["dim_geography", "dim_date", "fact_payments", "fact_reviews"]

    def rebuild_model(self) -> None:
        """Replace all dimensions and facts from stored staging; then republish the views.

        Orders and items are built once the customer, product and seller
        dimensions are stored; the standalone tables are built alongside both
        steps, since no other table of the build reads them.
        """
        with ThreadPoolExecutor(max_workers=len(self.STANDALONE)) as side:
            standalone = [side.submit(self.build, name) for name in self.STANDALONE]
            run_concurrently([lambda name=name: self.build(name) for name in self.SHARED_DIMENSIONS])
            run_concurrently([lambda name=name: self.build(name) for name in self.FROM_DIMENSIONS])
            for future in standalone:
                future.result()
        self.views.clear()
        for name in S.VIEW_NAMES:
            self.view(name)

    def stored_files(self) -> DataFrame:
        """``(table_name, path, length)`` for every data file of the current tables."""
        folders = [f for f in map(self.path, S.STAGING_NAMES + S.DIMENSION_NAMES + S.FACT_NAMES) if f]
        if not folders:
            return self.spark.createDataFrame([], "table_name string, path string, length long")
        files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                 .load(folders).select("path", "length"))
        table = F.element_at(F.split(F.col("path"), "/"), -3)
        return files.select(table.alias("table_name"), "path", "length")
