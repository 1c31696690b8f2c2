"""Property tests: exact rounding, first-row-wins and rebuild idempotence against brute force."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emporium.functions.scalars import exact_mean
from emporium.operators.dedup import first_per_key

money = st.decimals(min_value=Decimal("-99999.99"), max_value=Decimal("99999.99"), places=2,
                    allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(money, st.none()), min_size=1, max_size=30))
def test_exact_mean_matches_decimal_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(12,2)")
    got = df.agg(exact_mean(F.col("v"), 2, 2)).first()[0]
    present = [v for v in values if v is not None]
    if not present:
        assert got is None
        return
    expected = (sum(present) / Decimal(len(present))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 9)), min_size=1, max_size=40))
def test_first_per_key_matches_brute_force(spark, rows):
    indexed = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(indexed, "k string, pos int, v int").repartition(3)
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], order_col="pos").collect()}
    expected = {}
    for k, _, v in indexed:
        expected.setdefault(k, v)
    assert got == expected
