"""Warehouses that outlive the object, the export or the session state that built them."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from emporium import schemas as S
from emporium.__main__ import main
from emporium.functions.scalars import lenient_decimal, lenient_int
from emporium.plans import jobs, registry
from emporium.plans.warehouse import Warehouse
from tests.builders import write_exports


def sellers(ids, city="x"):
    """Made-up seller rows."""
    return [(f"s{i:03d}", "01001", city, "SP") for i in ids]


@pytest.fixture(scope="module")
def built(spark, sf0001):
    return jobs.full_build(spark, sf0001).warehouse


def files_below(root: str) -> dict[str, float]:
    root = root.removeprefix("file:")
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}


def test_keys_stay_in_order_after_an_append(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        wh = Warehouse.fresh(spark, write_exports(spark, {"raw_sellers": sellers(range(0, 100))}))
        wh.load_staging(S.SELLERS)
        more = write_exports(spark, {"raw_sellers": sellers(reversed(range(100, 300)))})
        wh.load_staging(S.SELLERS, Warehouse(spark, wh.root, more).raw(S.SELLERS))
        keys = sorted((r["seller_key"], r["seller_id"]) for r in wh.build("dim_sellers").collect())
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert keys == [(i + 1, f"s{i:03d}") for i in range(300)]


def test_validation_reports_damage_and_writes_nothing(spark, built, sf0001):
    damaged = built.read("dim_sellers").where("seller_key > 3")
    built.write(damaged, "dim_sellers")
    before = files_below(built.root)
    report = jobs.validate(Warehouse(spark, built.root, sf0001)).report.collect()
    assert files_below(built.root) == before
    assert any("seller" in str(r).lower() and any(isinstance(v, int) and v > 0 for v in r) for r in report)
    lost = built.read("fact_order_items").where("seller_key <= 3").count()
    assert lost and any(lost in tuple(r) for r in report)
    built.build("dim_sellers")


def test_frames_survive_a_rebuild(spark, built):
    earlier = built.table("dim_customers")
    jobs.rebuild_from_staging(built)
    assert earlier.count() == built.table("dim_customers").count() > 0


def test_changed_export_gives_new_rows(spark):
    folder = write_exports(spark, {"raw_sellers": sellers(range(3))})
    assert registry.load_stg_sellers(spark, folder).count() == 3
    write_exports(spark, {"raw_sellers": sellers(range(5))}, folder)
    assert registry.load_stg_sellers(spark, folder).count() == 5


def test_view_names_follow_the_last_query(spark, built, sf0001):
    other = jobs.full_build(spark, write_exports(spark, {})).warehouse
    mine = built.view("vw_monthly_revenue").count()
    assert other.view("vw_monthly_revenue").count() == spark.table("vw_monthly_revenue").count() == 0
    assert built.view("vw_monthly_revenue").count() == spark.table("vw_monthly_revenue").count() == mine > 0


def test_commands_for_a_stored_warehouse(spark, built, capsys):
    for name in S.VIEW_NAMES:
        spark.catalog.dropTempView(name)
    assert main(["monitor", built.root]) == 0
    assert "view" in capsys.readouterr().out and spark.table("vw_seller_performance").count() > 0
    assert main(["rebuild", built.root]) == 0
    assert main(["validate", built.root]) in (0, 1)
    assert "fact_orders" in capsys.readouterr().out
    with pytest.raises(ValueError):
        Warehouse.open(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_created_table_is_loaded_on_first_use(spark):
    wh = Warehouse.fresh(spark, write_exports(spark, {"raw_sellers": sellers(range(4))}))
    assert wh.create_if_absent(S.SELLERS).count() == 0
    assert wh.table("dim_sellers").count() == 4


def test_failing_step_stops_the_build(spark, sf0001, monkeypatch):
    wh = Warehouse.fresh(spark, sf0001)
    monkeypatch.setattr(wh, "rebuild_model", lambda: 1 / 0)
    monkeypatch.setattr(jobs, "validate", lambda _: pytest.fail("validation ran after a failed step"))
    with pytest.raises(ZeroDivisionError):
        jobs.full_build(spark, warehouse=wh)
    assert wh.exists("stg_orders") and not wh.exists("fact_orders")


def test_line_break_after_a_number_is_malformed(spark):
    row = spark.createDataFrame([("12\n",)], "t string").select(lenient_int(F.col("t")), lenient_decimal(F.col("t"), 10, 2)).first()
    assert tuple(row) == (None, None)


def test_review_comments_and_seller_distance(spark):
    at = "2018-01-0{} 10:00:00"
    # Made-up orders: two of one seller's to customers 0 and about 111 km away, one to a zip without a point.
    exports = {
        "raw_customers": [(f"c{i}", f"u{i}", z, "x", "SP") for i, z in enumerate(["01001", "01002", "09999"])],
        "raw_sellers": sellers([1]),
        "raw_geolocation": [("01001", "0", "10", "x", "SP"), ("01002", "1", "10", "x", "SP")],
        "raw_orders": [(f"o{i}", f"c{i}", "delivered", at.format(1), "", "", at.format(2 + i), at.format(9)) for i in range(3)],
        "raw_order_items": [(f"o{i}", str(k), "p", "s001", "", "1.00", "1.00") for i in range(3) for k in (1, 2)],
        "raw_order_reviews": [("r1", "o0", "5", "", "é!", at.format(1), ""), ("r2", "o1", "5", " ", "", at.format(1), ""),
                              ("r3", "o2", "5", "", "", at.format(1), ""), ("r4", "o2", "1", "", "", "", "")],
    }
    folder = write_exports(spark, exports)
    rows = {r.order_id: r for r in registry.seller_customer_distance(spark, folder).collect()}
    assert len(rows) == 3 and rows["o0"].distance_km == 0 and abs(rows["o1"].distance_km - 111.1949) < 0.001
    assert rows["o2"].distance_km is None and rows["o2"].state_deliveries == 2 and abs(rows["o2"].state_correlation - 1) < 1e-9
    found = {(r.year, r.month, r.review_score): tuple(map(str, r[3:])) for r in registry.review_comment_coverage(spark, folder).collect()}
    assert found == {(2018, 1, 5): ("3", "2", "66.7", "2.00"), (None, None, 1): ("1", "0", "0.0", "None")}
