"""Data-quality checks, the validation report, assertions and table monitoring.

Every check is an aggregate DataFrame; only the small report reaches the
driver when it is shown.  Checks over one table share one pass (``count_if``
per rule) instead of one query per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium import schemas as S
from emporium.functions.scalars import convert, rejected
from emporium.operators.aggregates import labelled_counts, union_all
from emporium.operators.joins import anti_orphans


def _one_pass(df: DataFrame, checks: dict[str, Column], label: str, value: str) -> DataFrame:
    """Count several predicates over ``df`` in one scan, as ``(label, value)`` rows."""
    counts = df.agg(*[F.count_if(pred).cast("long").alias(f"c{i}") for i, pred in enumerate(checks.values())])
    stacked = ", ".join(f"'{name}', c{i}" for i, name in enumerate(checks))
    return counts.select(F.expr(f"stack({len(checks)}, {stacked}) as ({label}, {value})"))


def staging_row_counts(wh) -> DataFrame:
    """``(tbl, row_count)`` for the nine staging tables."""
    return labelled_counts({n: wh.staging(n) for n in S.STAGING_NAMES}, "tbl", "row_count")


def warehouse_row_counts(wh) -> DataFrame:
    """``(tbl, row_count)`` for the five dimensions and four facts."""
    return labelled_counts({n: wh.table(n) for n in S.DIMENSION_NAMES + S.FACT_NAMES}, "tbl", "row_count")


def null_keys(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Fact rows whose dimension key lookup missed."""
    orders = _one_pass(fact_orders, {"fact_orders.customer_key IS NULL": F.col("customer_key").isNull()},
                       "check_name", "null_count")
    items = _one_pass(fact_items, {
        "fact_order_items.product_key IS NULL": F.col("product_key").isNull(),
        "fact_order_items.seller_key IS NULL": F.col("seller_key").isNull(),
    }, "check_name", "null_count")
    return orders.unionAll(items)


def referential_integrity(fact_orders: DataFrame, fact_items: DataFrame, dim_customers: DataFrame,
                          dim_products: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Facts whose non-NULL key is absent from its dimension."""
    return labelled_counts({
        "orders with missing customer_key": anti_orphans(fact_orders.select("customer_key"), dim_customers,
                                                         "customer_key"),
        "order_items with missing product_key": anti_orphans(fact_items.select("product_key"), dim_products,
                                                             "product_key"),
        "order_items with missing seller_key": anti_orphans(fact_items.select("seller_key"), dim_sellers,
                                                            "seller_key"),
    }, "check_name", "violations")


def business_rules(fact_orders: DataFrame, fact_payments: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Negative order amounts, negative payments and scores outside 1-5 (NULL passes)."""
    score = F.col("review_score")
    return union_all([
        _one_pass(fact_orders, {"orders with negative total_amount": F.col("total_amount") < 0},
                  "check_name", "violations"),
        _one_pass(fact_payments, {"payments with negative value": F.col("payment_value") < 0},
                  "check_name", "violations"),
        _one_pass(fact_reviews, {"reviews with score out of range (1-5)": (score < 1) | (score > 5)},
                  "check_name", "violations"),
    ])


# Primary and natural keys of the stored tables.
STAGING_KEYS = {t.staging_name: list(t.key) for t in S.ALL_TABLES if t.key}
WAREHOUSE_PRIMARY_KEYS = {
    "dim_customers": ["customer_key"], "dim_products": ["product_key"], "dim_sellers": ["seller_key"],
    "dim_date": ["date_key"], "dim_geography": ["geo_key"], "fact_orders": ["order_key"],
    "fact_order_items": ["item_key"], "fact_payments": ["payment_key"], "fact_reviews": ["review_key"],
}
WAREHOUSE_NATURAL_KEYS = {
    "dim_customers": ["customer_id"], "dim_products": ["product_id"], "dim_sellers": ["seller_id"],
    "dim_geography": ["zip_code_prefix"], "fact_orders": ["order_id"],
    "fact_order_items": ["order_id", "order_item_id"], "fact_payments": ["order_id", "payment_sequential"],
    "fact_reviews": ["review_id"],
}


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``(duplicates, nulls)``: rows beyond the first per key value, rows with a NULL key part.

    One shuffle of the key columns; NULL key values group together.
    """
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.count_if(any_null).alias("_nulls"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates"),
                       F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("nulls"))


def surrogate_key_violations(df: DataFrame, key: str) -> DataFrame:
    """As :func:`key_violations`, for one integer key.

    Each task marks the values it sees in bitmaps of 32,768 bits, and only those
    are shuffled.  Surrogate keys are dense, so there are few bitmaps.
    """
    value = F.col(key).cast("long")
    maps = df.groupBy(F.bitmap_bucket_number(value).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("_map"), F.count(value).alias("_n"), F.count_if(value.isNull()).alias("_nulls"))
    nulls = F.coalesce(F.sum("_nulls"), F.lit(0))
    repeated = F.coalesce(F.sum(F.col("_n") - F.bitmap_count("_map")), F.lit(0))
    return maps.agg((repeated + F.greatest(nulls - 1, F.lit(0))).cast("long").alias("duplicates"), nulls.cast("long").alias("nulls"))


def key_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """``(tbl, constraint_name, violations)`` for primary, unique and not-null rules."""
    parts = []

    def add(name: str, key: list[str], unique_only: bool) -> None:
        v = surrogate_key_violations(tables[name], key[0]) if WAREHOUSE_PRIMARY_KEYS.get(name) == key else key_violations(tables[name], key)
        if unique_only:
            parts.append(v.select(F.lit(name).alias("tbl"), F.lit("unique duplicates").alias("constraint_name"),
                                  F.col("duplicates").alias("violations")))
        else:
            parts.append(v.select(F.lit(name).alias("tbl"), F.expr(
                "stack(2, 'primary key duplicates', duplicates, 'primary key nulls', nulls) "
                "as (constraint_name, violations)")))

    for name, key in STAGING_KEYS.items():
        add(name, key, False)
    for name, key in WAREHOUSE_PRIMARY_KEYS.items():
        add(name, key, False)
    for name, key in WAREHOUSE_NATURAL_KEYS.items():
        add(name, key, True)
    return union_all(parts)


def validation_report(wh) -> DataFrame:
    """``(section, check_name, value)``: counts, null keys, orphans and business rules."""
    fo, fi = wh.table("fact_orders"), wh.table("fact_order_items")

    def section(name: str, df: DataFrame) -> DataFrame:
        label, value = df.columns
        return df.select(F.lit(name).alias("section"), F.col(label).alias("check_name"),
                         F.col(value).cast("long").alias("value"))

    return union_all([
        section("staging row counts", staging_row_counts(wh)),
        section("warehouse row counts", warehouse_row_counts(wh)),
        section("null checks", null_keys(fo, fi)),
        section("referential integrity", referential_integrity(
            fo, fi, wh.table("dim_customers"), wh.table("dim_products"), wh.table("dim_sellers"))),
        section("business rules", business_rules(fo, wh.table("fact_payments"), wh.table("fact_reviews"))),
    ])


def assertions(wh) -> DataFrame:
    """``(check_name, actual, expected, passed)``: 23 non-empty rules and 3 zero-violation rules."""
    non_empty = {}
    for name in S.STAGING_NAMES + S.DIMENSION_NAMES + S.FACT_NAMES:
        non_empty[name] = wh.table(name)
    for name in S.VIEW_NAMES:
        non_empty[name] = wh.view(name)
    rows_rules = labelled_counts(
        {(f"{n} rows" if n in ("stg_category_translation", "vw_product_category_performance")
          else f"{n} has rows"): df for n, df in non_empty.items()},
        "check_name", "actual").withColumn("expected", F.lit("> 0"))
    score = F.col("review_score")
    zero_rules = union_all([
        labelled_counts({"No orphan fact_orders.customer_key": anti_orphans(
            wh.table("fact_orders").select("customer_key"), wh.table("dim_customers"), "customer_key")},
            "check_name", "actual"),
        _one_pass(wh.table("fact_payments"), {"No negative payment values": F.col("payment_value") < 0},
                  "check_name", "actual"),
        _one_pass(wh.table("fact_reviews"), {"All review scores 1-5": (score < 1) | (score > 5)},
                  "check_name", "actual"),
    ]).withColumn("expected", F.lit("= 0"))
    rules = rows_rules.unionByName(zero_rules)
    passed = F.when(F.col("expected") == "> 0", F.col("actual") > 0).otherwise(F.col("actual") == 0)
    return rules.select("check_name", F.col("actual").cast("long").alias("actual"), "expected",
                        passed.alias("passed"))


def suite_passed(assertion_rows: DataFrame) -> bool:
    """The overall verdict: every rule passed."""
    return bool(assertion_rows.agg(F.bool_and("passed")).first()[0])


def table_sizes(wh) -> DataFrame:
    """``(table_name, row_count, size_mb)`` for the stored tables, most rows first.

    Rows are counted exactly (Parquet footers answer a plain count); the size
    is the total length of each table's data files.
    """
    sizes = (wh.stored_files().groupBy("table_name")
             .agg(F.round(F.sum("length") / F.lit(1048576), 2).cast("decimal(20,2)").alias("size_mb")))
    names = [n for n in S.STAGING_NAMES + S.DIMENSION_NAMES + S.FACT_NAMES if wh.exists(n)]
    counts = labelled_counts({n: wh.read(n) for n in names}, "table_name", "row_count")
    return (counts.join(sizes, "table_name", "left")
            .select("table_name", "row_count", F.coalesce("size_mb", F.lit(0).cast("decimal(20,2)")).alias("size_mb"))
            .orderBy(F.desc("row_count"), F.asc("table_name")))


LAYERS = [("staging", "stg_", 9), ("dimension", "dim_", 5), ("fact", "fact_", 4), ("view", "vw_", 5)]


def layer_status(wh) -> DataFrame:
    """Objects per layer against those expected, rows per layer, and the verdict.

    Stored tables are found from the files under the warehouse root; views
    from those this warehouse has published.  Staging is reported but is not
    part of the overall verdict.
    """
    spark = wh.spark
    stored = wh.stored_files().select("table_name").distinct()
    objects = stored.unionByName(spark.createDataFrame([(n,) for n in wh.views], "table_name string"))
    names = [r[0] for r in objects.collect()]  # one row per table or view: bounded by the catalog size
    frames = {n: (wh.views[n] if n in wh.views else wh.read(n)) for n in names}
    counts = (labelled_counts(frames, "name", "rows") if frames
              else spark.createDataFrame([], "name string, rows long"))
    layers = spark.createDataFrame(LAYERS, "layer string, prefix string, expected int")
    counts = counts.withColumn("prefix", F.regexp_extract("name", "^([a-z]+_)", 1))
    per_layer = (layers.join(counts, "prefix", "left")
                 .groupBy("layer", "expected")
                 .agg(F.count("name").alias("found"), F.sum("rows").cast("long").alias("total_rows")))
    per_layer = per_layer.withColumn("complete", F.col("found") >= F.col("expected"))
    judged = per_layer.where(F.col("layer") != "staging")
    overall = judged.agg(
        F.lit("overall").alias("layer"), F.lit(14).alias("expected"),
        F.sum("found").cast("long").alias("found"), F.lit(None).cast("long").alias("total_rows"),
        F.bool_and("complete").alias("complete"))
    order = F.expr("array_position(array('staging','dimension','fact','view','overall'), layer)")
    return (per_layer.select("layer", "expected", "found", "total_rows", "complete")
            .unionByName(overall).orderBy(order))


# ---------------------------------------------------------------- load audits

def dedup_summary(raw_by_spec: dict[S.TableSpec, DataFrame]) -> DataFrame:
    """Per export: rows read, rows kept, rows dropped as repeated keys, and exact repeats.

    ``exact_repeats`` counts dropped rows equal in every raw column to an
    earlier row: the rows beyond the first of each distinct raw row.  Keys
    compare after conversion, as the load compares them.
    """
    parts = []
    for spec, raw in raw_by_spec.items():
        if spec.key:
            # One scan: equal raw rows are counted first, and only distinct ones grouped by key.
            distinct = raw.groupBy(*spec.column_names).agg(F.count(F.lit(1)).alias("_copies"))
            keys = [convert(F.col(c.name), c).alias(c.name) for c in spec.columns if c.name in spec.key]
            per_key = (distinct.select(*keys, "_copies").groupBy(*spec.key)
                       .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")))
            counts = per_key.agg(F.sum("_rows").alias("raw"), F.count(F.lit(1)).alias("loaded"), F.sum("_distinct").alias("distinct"))
        else:
            counts = raw.agg(F.count(F.lit(1)).alias("raw")).select("raw", F.col("raw").alias("loaded"), F.col("raw").alias("distinct"))
        parts.append(counts.na.fill(0).select(
            F.lit(spec.staging_name).alias("tbl"), F.col("raw").alias("raw_rows"), F.col("loaded").alias("loaded_rows"),
            (F.col("raw") - F.col("loaded")).alias("dropped_rows"), (F.col("raw") - F.col("distinct")).alias("exact_repeats")))
    return union_all(parts)


def rejected_values(raw_by_spec: dict[S.TableSpec, DataFrame]) -> DataFrame:
    """``(tbl, column_name, rejected)``: non-empty raw values that became NULL on conversion.

    One scan per export, over all raw rows (before repeated keys are dropped).
    """
    parts = []
    for spec, raw in raw_by_spec.items():
        checks = {c.name: rejected(F.col(c.name), c) for c in spec.converted_columns}
        if not checks:
            continue
        parts.append(_one_pass(raw, checks, "column_name", "rejected")
                     .select(F.lit(spec.staging_name).alias("tbl"), "column_name", "rejected"))
    return union_all(parts)
