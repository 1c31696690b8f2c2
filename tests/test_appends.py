"""What an append, a stored table and a first refresh write."""

from __future__ import annotations

import pyarrow.dataset as ds

from emporium import schemas as S
from emporium.operators.dedup import with_new_keys
from emporium.plans.warehouse import Warehouse
from emporium.streaming import refresh
from emporium.streaming.refresh import RefreshedWarehouse
from tests.builders import write_exports

#: Made-up sellers, one of them twice.
SELLERS = [(f"s{i}", "01001", "x", "SP") for i in (1, 2, 2)]


def test_only_rows_with_new_keys_are_appended(spark):
    stored = spark.createDataFrame([("a", 1), (None, 1)], "k string, n int")
    batch = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), (None, 1, "x"), (None, 2, "y"), (None, 2, "z"), ("b", None, "x")], "k string, n int, v string")
    found = with_new_keys(stored, batch, ["k", "n"]).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [("a", 2, "x"), (None, 2, "y"), (None, 2, "z"), ("b", None, "x")]))


def test_stored_tables_are_compressed_with_zstandard(spark):
    wh = Warehouse.fresh(spark, write_exports(spark, {"raw_sellers": SELLERS}))
    wh.staging("stg_sellers")
    files = list(ds.dataset(wh.path("stg_sellers").removeprefix("file:"), format="parquet").get_fragments())
    assert {f.metadata.row_group(0).column(0).compression for f in files if f.metadata.num_row_groups} == {"ZSTD"}


def test_first_batch_is_written_once(spark, monkeypatch):
    copies = []
    monkeypatch.setattr(refresh, "materialize", lambda df, label: copies.append(label) or df)
    wh = RefreshedWarehouse.fresh(spark)
    wh._write_slice(spark.createDataFrame([], S.SELLERS.staging_schema), "stg_sellers", -1)
    raw = Warehouse.fresh(spark, write_exports(spark, {"raw_sellers": SELLERS})).raw(S.SELLERS)
    wh.stage(S.SELLERS, raw, 0)
    assert wh.staging("stg_sellers").count() == 2 and not copies
    wh.stage(S.SELLERS, raw, 1)
    assert wh.staging("stg_sellers").count() == 2 and copies == ["batch-stg_sellers"]
