"""A warehouse refreshed delivery by delivery holds what one full build makes of all exports."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporium import schemas as S
from emporium.plans import jobs, quality
from emporium.streaming.refresh import RefreshedWarehouse

NATURAL = {"customer_key": ("dim_customers", "customer_id"), "product_key": ("dim_products", "product_id"), "seller_key": ("dim_sellers", "seller_id")}
OWN_KEYS = {"order_key", "item_key", "payment_key", "review_key", "geo_key"}


def rows(wh, name) -> Counter:
    """A table's rows with natural keys in place of surrogate ones, or a view's rows."""
    df = wh.view(name) if name.startswith("vw_") else wh.table(name)
    for key, (dimension, natural) in NATURAL.items():
        if key in df.columns:
            names = wh.table(dimension).select(key, F.col(natural).alias(f"_{natural}"))
            df = df.join(names, key, "left").drop(key)
    df = df.drop(*OWN_KEYS)
    return Counter(tuple(map(str, r)) for r in df.select(*sorted(df.columns)).collect())


@pytest.fixture(scope="module")
def built(spark, sf0001):
    wh = jobs.full_build(spark, sf0001).warehouse
    return {name: rows(wh, name) for name in S.STAGING_NAMES + S.DIMENSION_NAMES + S.FACT_NAMES + S.VIEW_NAMES}


@pytest.fixture(scope="module")
def parts(spark, sf0001):
    """Every export cut into three files, with times in the order of its rows."""
    folder = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    for spec in S.ALL_TABLES:
        table = spark.read.parquet(f"{sf0001}/{spec.raw_name}.parquet").toPandas()
        for k in range(3):
            part = table.iloc[len(table) * k // 3:len(table) * (k + 1) // 3]
            os.makedirs(f"{folder}/{k}/{spec.raw_name}")
            path = f"{folder}/{k}/{spec.raw_name}/part-{k}.parquet"
            part.to_parquet(path, index=False)
            os.utime(path, (1_000_000 + k, 1_000_000 + k))
    return folder


def compare(wh, built):
    for name, expected in built.items():
        found = rows(wh, name)
        assert found == expected, (name, list((found - expected).items())[:2], list((expected - found).items())[:2])


def test_parents_that_arrive_last(spark, parts, built):
    wh = RefreshedWarehouse.fresh(spark)
    late = [S.CUSTOMERS, S.ORDER_PAYMENTS, S.PRODUCTS, S.SELLERS]
    everything = {spec: f"{parts}/*/{spec.raw_name}" for spec in S.ALL_TABLES}
    wh.take({spec: source for spec, source in everything.items() if spec not in late and spec is not S.CATEGORY_TRANSLATION})
    assert wh.table("fact_orders").where("customer_key is not null").isEmpty()
    wh.take({spec: everything[spec] for spec in late})
    wh.take({S.CATEGORY_TRANSLATION: everything[S.CATEGORY_TRANSLATION]}, max_files_per_trigger=1)
    compare(wh, built)
    keys = quality.key_constraints({n: wh.table(n) for n in S.STAGING_NAMES + S.DIMENSION_NAMES + S.FACT_NAMES if n != "stg_geolocation"})
    assert keys.where("violations > 0").count() == 0


def test_deliveries_with_a_stop_between(spark, parts, built, monkeypatch):
    inbox = tempfile.mkdtemp(prefix="inbox-", dir="/tmp")
    root = RefreshedWarehouse.fresh(spark).root
    sources = {spec: f"{inbox}/*/{spec.raw_name}" for spec in S.ALL_TABLES}
    for k in range(3):
        shutil.copytree(f"{parts}/{k}", f"{inbox}/{k}")
        wh = RefreshedWarehouse(spark, root)
        if k == 1:
            # The refresh stops before its note is written: nothing of it may show or count twice.
            with monkeypatch.context() as patched:
                patched.setattr(RefreshedWarehouse, "_write_slice", failing_notes(RefreshedWarehouse._write_slice))
                with pytest.raises(OSError):
                    wh.take(sources)
            assert RefreshedWarehouse(spark, root).refreshes == 0
        else:
            wh.take(sources)
    before = wh.refreshes
    wh.take(sources)
    assert wh.refreshes == before
    compare(RefreshedWarehouse(spark, root), built)


def failing_notes(write):
    def failing(self, df, name, batch):
        if name == "_refreshed":
            raise OSError("made-up stop")
        write(self, df, name, batch)

    return failing
