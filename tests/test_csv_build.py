"""A warehouse built from CSV exports (three part files each) equals the one built from Parquet."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from emporium import schemas as S
from emporium.plans.jobs import full_build
from emporium.plans.warehouse import Warehouse
from tests.compare import diff

PARTS = 3


@pytest.fixture(scope="module")
def csv_exports(spark, tables_root):
    """The odd tables re-delivered as CSV in three consecutive parts, each with its header."""
    source = f"{tables_root}/odd"
    folder = tempfile.mkdtemp(prefix="csv-exports-", dir="/tmp")
    paths = {}
    for spec in S.ALL_TABLES:
        df = spark.read.parquet(f"{source}/{spec.raw_name}.parquet").withColumn("_i", F.col("_metadata.row_index"))
        n = df.count()
        size = -(-n // PARTS)
        parts = []
        for p in range(PARTS):
            part = df.where((F.col("_i") >= p * size) & (F.col("_i") < (p + 1) * size)).orderBy("_i").drop("_i")
            path = f"{folder}/{spec.raw_name}/part{p}"
            # The CSV writer trims outer spaces unless told not to; exports keep them.
            (part.coalesce(1).write.option("header", True).option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
            parts.append(path)
        paths[spec.raw_name] = parts
    return source, paths


def test_csv_build_matches_parquet_build(spark, csv_exports):
    source, paths = csv_exports
    from_csv = full_build(spark, fmt="csv", export_paths=paths).warehouse
    from_parquet = Warehouse.fresh(spark, source)
    from_parquet.load_all_staging()
    from_parquet.rebuild_model()
    for name in S.VIEW_NAMES:
        problem = diff(from_csv.view(name).collect(), from_parquet.view(name).collect())
        assert not problem, (name, problem)
    for name in ("stg_orders", "stg_customers", "dim_products", "fact_order_items", "dim_geography"):
        problem = diff(from_csv.table(name).collect(), from_parquet.table(name).collect())
        assert not problem, (name, problem)


def test_create_if_absent_leaves_existing_table(spark, csv_exports):
    source, _ = csv_exports
    wh = Warehouse.fresh(spark, source)
    empty = wh.create_if_absent(S.SELLERS)
    assert empty.count() == 0 and empty.schema == S.SELLERS.staging_schema
    wh.load_staging(S.SELLERS)
    loaded = wh.read("stg_sellers").count()
    assert wh.create_if_absent(S.SELLERS).count() == loaded > 0
