"""Dense surrogate keys: 1..n in natural-key order, independent of partitioning."""

from __future__ import annotations

from emporium.operators.keys import with_dense_key


def test_keys_are_dense_and_ordered(spark):
    ids = [f"id{i:05d}" for i in range(3000)]
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "natural string")
    keyed = with_dense_key(df, ["natural"], "k")
    rows = sorted((r["k"], r["natural"]) for r in keyed.collect())
    assert rows == [(n + 1, v) for n, v in enumerate(ids)]


def test_keys_do_not_depend_on_partitioning(spark):
    rows = [(f"o{i % 997}", i % 7) for i in range(2000)]
    df = spark.createDataFrame(rows, "order_id string, line int").distinct()
    one = with_dense_key(df.coalesce(1), ["order_id", "line"], "k")
    seven = with_dense_key(df.repartition(7), ["order_id", "line"], "k")
    assert sorted(one.collect()) == sorted(seven.collect())


def test_empty_input_gives_empty_table(spark):
    df = spark.createDataFrame([], "natural string")
    assert with_dense_key(df, ["natural"], "k").count() == 0


def test_position_keys_match_sorted_keys_and_fall_back_after_append(spark):
    from emporium import schemas as S
    from emporium.operators.keys import file_offsets
    from emporium.plans.warehouse import Warehouse
    from tests.builders import write_exports

    # Made-up sellers, delivered in two exports: the second adds ids that sort between stored ones.
    first = [(f"s{i:03d}", "01001", "x", "SP") for i in range(0, 200, 2)]
    second = first + [(f"s{i:03d}", "01001", "y", "RJ") for i in range(1, 200, 2)]
    wh = Warehouse.fresh(spark, write_exports(spark, {"raw_sellers": first}))
    wh.load_staging(S.SELLERS)
    assert file_offsets(wh.staging("stg_sellers"), ["seller_id"]) is not None
    keys = sorted((r["seller_key"], r["seller_id"]) for r in wh.build("dim_sellers").collect())
    assert keys == [(n + 1, f"s{i:03d}") for n, i in enumerate(range(0, 200, 2))]

    wh.load_staging(S.SELLERS, Warehouse(spark, wh.root, write_exports(spark, {"raw_sellers": second})).raw(S.SELLERS))
    assert wh.offsets("stg_sellers") is None
    keys = sorted((r["seller_key"], r["seller_id"]) for r in wh.build("dim_sellers").collect())
    assert keys == [(n + 1, f"s{i:03d}") for n, i in enumerate(range(200))]
