"""The order stream: batch boundaries do not matter, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emporium import schemas as S
from emporium.plans import reports
from emporium.plans.staging import load
from emporium.plans.warehouse import Warehouse
from emporium.session import fresh_folder
from emporium.sources.exports import read_parquet_export
from emporium.streaming.orders import OrderStreamJob, OrderStreamStore, order_stream


def _split_orders(spark, raw_dir: str, parts: int) -> list[str]:
    """Copy the order export into ``parts`` files that keep the file order, as separate deliveries."""
    raw = spark.read.parquet(f"{raw_dir}/raw_orders.parquet").withColumn("_i", F.monotonically_increasing_id())
    rows = raw.orderBy("_i").drop("_i").collect()
    size = -(-len(rows) // parts)
    folder = tempfile.mkdtemp(prefix="order-parts-", dir="/tmp")
    paths = []
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        path = f"{folder}/part-{p:03d}.parquet"
        spark.createDataFrame(chunk, S.ORDERS.raw_schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run(job, spark, source_glob, checkpoint):
    q = job.start(order_stream(spark, source_glob, max_files_per_trigger=1), checkpoint)
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def setting(spark, tables_root):
    raw_dir = f"{tables_root}/odd"
    wh = Warehouse.fresh(spark, raw_dir)
    parts = _split_orders(spark, raw_dir, 4)
    return wh, parts


def test_restart_resumes_after_last_batch(spark, setting):
    wh, parts = setting
    root = fresh_folder(spark, "order-stream-test")
    checkpoint = f"{root}/_checkpoint"
    store = OrderStreamStore(spark, root)
    # First run sees only the first two deliveries; the restart sees all four.
    import shutil
    arrivals = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    for p in parts[:2]:
        shutil.copytree(p, os.path.join(arrivals, os.path.basename(p)))
    _run(OrderStreamJob(wh, store), spark, f"{arrivals}/*", checkpoint)
    first = store.staging().count()
    for p in parts[2:]:
        shutil.copytree(p, os.path.join(arrivals, os.path.basename(p)))
    job = OrderStreamJob(wh, store)
    _run(job, spark, f"{arrivals}/*", checkpoint)

    batch = load(wh.raw(S.ORDERS), S.ORDERS)
    streamed = store.staging()
    assert 0 < first < streamed.count()
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert sorted(job.monthly_revenue().collect()) == sorted(wh.view("vw_monthly_revenue").collect())
    assert sorted(job.delivery_performance().collect()) == sorted(wh.view("vw_delivery_performance").collect())


def test_files_that_arrive_against_their_names_load_as_in_a_batch(spark, setting, tables_root):
    wh, _ = setting
    folder = tempfile.mkdtemp(prefix="against-names-", dir="/tmp")
    # The whole export comes first by name and last by time; before it, its orders came with other states and months.
    raw = spark.read.schema(S.ORDERS.raw_schema).parquet(f"{tables_root}/odd/raw_orders.parquet")
    changed = raw.withColumns({"order_status": F.lit("shipped"), "order_purchase_timestamp": F.lit("2018-03-05 10:00:00")})
    for name, rows, time in [("c", changed, 1_600_000_000), ("b", changed.limit(50), 1_600_000_100), ("a", raw, 1_600_000_200)]:
        rows.coalesce(1).write.parquet(f"{folder}/{name}")
        for file in Path(folder, name).glob("*.parquet"):
            os.utime(file, (time, time))
    store = OrderStreamStore(spark, fresh_folder(spark, "order-stream-names"))
    job = OrderStreamJob(wh, store)
    _run(job, spark, f"{folder}/*", f"{store.root}/_checkpoint")
    assert store.slices("replaced_orders").count() > 0
    loaded = load(read_parquet_export(spark, f"{folder}/*", S.ORDERS), S.ORDERS)
    assert sorted(store.staging().collect(), key=str) == sorted(loaded.collect(), key=str)
    assert sorted(job.monthly_revenue().collect()) == sorted(wh.view("vw_monthly_revenue").collect())
    assert sorted(job.delivery_performance().collect()) == sorted(wh.view("vw_delivery_performance").collect())


def test_replayed_batch_is_not_counted_twice(spark, setting):
    wh, parts = setting
    store = OrderStreamStore(spark, fresh_folder(spark, "order-stream-replay"))
    job = OrderStreamJob(wh, store)
    batch = spark.read.schema(S.ORDERS.raw_schema).parquet(parts[0])
    batch = batch.select(*S.ORDERS.column_names, F.struct(
        F.lit(0).alias("part"), F.col("_metadata.file_path").alias("file"), F.lit(0).cast("long").alias("block"),
        F.col("_metadata.row_index").alias("row")).alias("_order"))
    job.process_batch(batch, 0)
    once = sorted(job.monthly_revenue().collect())
    job.process_batch(batch, 0)
    assert sorted(job.monthly_revenue().collect()) == once
    assert store.staging().count() == store.staging().select("order_id").distinct().count()


def test_streamed_orders_join_the_stored_ones(spark, sf0001):
    """The warehouse's own rows win, and merging twice changes nothing."""
    wh = Warehouse.fresh(spark, sf0001)
    stored = wh.staging("stg_orders")
    kept = stored.count()
    known = stored.where("order_id is not null").limit(1).withColumn("order_status", F.lit("changed"))
    new = known.withColumn("order_id", F.lit("an order made up for the test"))
    store = OrderStreamStore(spark, fresh_folder(spark, "order-stream-merge"))
    store.write_slice(known.union(new), "stg_orders", 0)
    job = OrderStreamJob(wh, store)
    job.merge_into_warehouse()
    merged = job.merge_into_warehouse()
    assert merged.count() == kept + 1
    assert [r.order_id for r in merged.where("order_status = 'changed'").collect()] == ["an order made up for the test"]
    facts = wh.build("fact_orders")
    assert facts.where("order_id = 'an order made up for the test'").count() == 1
    assert facts.select("order_key").distinct().count() == kept + 1


def test_monthly_report_function_is_shared(spark, setting):
    wh, _ = setting
    assert reports.monthly_revenue(wh.table("fact_orders"), wh.table("dim_date")).columns == \
        wh.view("vw_monthly_revenue").columns


def test_compaction_keeps_reports_and_ignores_unfinished_writes(spark, setting):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    wh, parts = setting
    root = fresh_folder(spark, "order-stream-compact")
    store = OrderStreamStore(spark, root)
    job = OrderStreamJob(wh, store)
    source = os.path.commonpath(parts) + "/*"
    _run(job, spark, source, f"{root}/_checkpoint")
    monthly = sorted(job.monthly_revenue().collect())
    delivery = sorted(job.delivery_performance().collect())
    job.compact(1)
    assert store.compacted_through("monthly_revenue") == 1
    assert sorted(job.monthly_revenue().collect()) == monthly
    job.compact(3)
    assert sorted(job.monthly_revenue().collect()) == monthly
    assert sorted(job.delivery_performance().collect()) == delivery
    # A compaction folder without its commit marker, as a stopped write would leave it.
    unfinished = f"{root.replace('file:', '')}/monthly_revenue_compacted/through=9"
    os.makedirs(unfinished)
    pq.write_table(pa.table({"year": [2017], "month": [1], "month_name": ["January"], "orders": [10 ** 6]}),
                   f"{unfinished}/part-00000.parquet")
    assert store.compacted_through("monthly_revenue") == 3
    assert sorted(job.monthly_revenue().collect()) == monthly
