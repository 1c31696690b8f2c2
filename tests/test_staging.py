"""Staging loads: file order, first row wins, CSV fidelity, reloads and cleaning laws."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from emporium import schemas as S
from emporium.operators.dedup import first_per_key
from emporium.plans import staging
from emporium.plans.warehouse import Warehouse
from emporium.sources.exports import read_csv_export, read_parquet_export
from tests.builders import write_exports


def _write_text(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_first_row_wins_across_splits(spark):
    # Made-up orders: key k<i % 500> repeats; the earliest row of each key must stay.
    folder = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    rows = [(f"k{i % 500}", f"c{i}", "delivered", "", "", "", "", "") for i in range(20000)]
    spark.createDataFrame(rows, S.ORDERS.raw_schema).coalesce(1).write.parquet(f"{folder}/raw_orders.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        raw = read_parquet_export(spark, f"{folder}/raw_orders.parquet", S.ORDERS)
        assert raw.rdd.getNumPartitions() > 1
        got = dict((r[0], r[1]) for r in staging.load(raw, S.ORDERS).select("order_id", "customer_id").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {f"k{i}": f"c{i}" for i in range(500)}


def test_csv_quotes_crlf_and_multiline(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Made-up reviews: quoted comma, doubled quote and a quoted line break, CRLF line ends.
    text = ('review_id,order_id,review_score,review_comment_title,review_comment_message,'
            'review_creation_date,review_answer_timestamp\r\n'
            'r1,o1,5,"a, b","he said ""ok""\r\nthen left",2017-01-01 00:00:00,2017-01-02 00:00:00\r\n'
            'r2,o2,4,, ,2017-01-01 00:00:00,\r\n')
    crlf = _write_text(folder, "reviews.csv", text)
    lf = _write_text(folder, "reviews_lf.csv", text.replace("\r\n", "\n"))
    loaded = [staging.load(read_csv_export(spark, p, S.ORDER_REVIEWS, multiline=True), S.ORDER_REVIEWS)
              for p in (crlf, lf)]
    # CRLF and LF files load alike: line ends, also inside quoted text, arrive as LF.
    assert sorted(loaded[0].collect()) == sorted(loaded[1].collect())
    rows = {r["review_id"]: r for r in loaded[0].collect()}
    assert rows["r1"]["review_comment_title"] == "a, b"
    assert rows["r1"]["review_comment_message"] == 'he said "ok"\nthen left'
    assert rows["r2"]["review_comment_title"] is None
    assert rows["r2"]["review_comment_message"] == " "
    assert rows["r2"]["review_answer_timestamp"] is None


def test_csv_parts_each_with_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    header = "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state\n"
    paths = [_write_text(folder, f"geo_part_{i}.csv", header + f"0100{i},-23.5,-46.6,sao paulo,SP\n")
             for i in range(1, 12)]
    raw = read_csv_export(spark, paths, S.GEOLOCATION)
    rows = staging.load(raw, S.GEOLOCATION).collect()
    assert len(rows) == 11
    assert all(r["geolocation_zip_code_prefix"].startswith("0100") for r in rows)
    # File order follows the list: part 10 comes after part 9, not after part 1.
    ordered = [r["geolocation_zip_code_prefix"] for r in raw.orderBy("_order").collect()]
    assert ordered == [f"0100{i}" for i in range(1, 12)]


def test_reload_keeps_stored_keys_and_doubles_geolocation(spark):
    # Made-up exports with a repeated key whose later row differs.
    rows = {
        "raw_customers": [("c1", "u1", "01001", "a", "SP"), ("c1", "u1", "01001", "b", "SP"),
                          ("c2", "u2", "01002", "c", "RJ")],
        "raw_geolocation": [("01001", "-1.0", "-2.0", "x", "SP"), ("01001", "-1.0", "-2.0", "x", "SP")],
    }
    wh = Warehouse.fresh(spark, write_exports(spark, rows))
    wh.load_staging(S.CUSTOMERS)
    wh.load_staging(S.GEOLOCATION)
    before = sorted(tuple(r) for r in wh.read("stg_customers").collect())
    dim_before = sorted(tuple(r) for r in wh.build("dim_geography").collect())
    wh.load_staging(S.CUSTOMERS)
    wh.load_staging(S.GEOLOCATION)
    assert sorted(tuple(r) for r in wh.read("stg_customers").collect()) == before
    assert [r[0] for r in before] == ["c1", "c2"] and before[0][3] == "a"
    assert wh.read("stg_geolocation").count() == 4
    assert sorted(tuple(r) for r in wh.build("dim_geography").collect()) == dim_before


def test_cleaning_is_idempotent_and_keeps_counts(spark):
    # Made-up rows with padding, capitals and tabs.
    cust = spark.createDataFrame([("c1", "u1", " 01001 ", "  Rio\t ", " rj "), ("c2", "u2", "", " ", "sp")],
                                 S.CUSTOMERS.staging_schema)
    once = staging.clean_customers(cust)
    twice = staging.clean_customers(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    rows = {r["customer_id"]: r for r in once.collect()}
    assert rows["c1"]["customer_city"] == "Rio\t"
    assert rows["c1"]["customer_zip_code_prefix"] == "01001"
    assert rows["c1"]["customer_state"] == "RJ"
    assert rows["c2"]["customer_city"] is None
    sellers = spark.createDataFrame([("s1", "01001", " ", " sp")], S.SELLERS.staging_schema)
    cleaned = staging.clean_sellers(sellers).first()
    assert cleaned["seller_city"] == "" and cleaned["seller_state"] == "SP"


def test_first_per_key_counts_rows(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 0, 20), ("b", 5, 30)], "k string, o int, v int")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], order_col="o", count_as="n").collect())
    assert got == [("a", 20, 2), ("b", 30, 1)]


def test_load_statistics_match_law(spark, sf0001):
    wh = Warehouse.fresh(spark, sf0001)
    loaded = wh.staging("stg_orders")
    distinct_ids = wh.raw(S.ORDERS).select(F.coalesce("order_id", F.lit(""))).distinct().count()
    assert loaded.count() == distinct_ids


def test_hot_key_holding_a_third_of_rows_keeps_its_first_row(spark):
    # Made-up orders: every third row repeats id "hot" with a different customer.
    folder = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    rows = [("hot" if i % 3 == 0 else f"k{i}", f"c{i}", "delivered", "", "", "", "", "") for i in range(30000)]
    spark.createDataFrame(rows, S.ORDERS.raw_schema).coalesce(1).write.parquet(f"{folder}/raw_orders.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        raw = read_parquet_export(spark, f"{folder}/raw_orders.parquet", S.ORDERS)
        assert raw.rdd.getNumPartitions() > 4
        got = {r[0]: r[1] for r in staging.load(raw, S.ORDERS).select("order_id", "customer_id").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got["hot"] == "c0"
    assert len(got) == 1 + sum(1 for i in range(30000) if i % 3)
