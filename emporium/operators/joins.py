"""Join patterns of the warehouse.

No side is broadcast by hint: adaptive execution broadcasts what it measures to
be small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup_with_fallback(df: DataFrame, lookup: DataFrame, df_key: Column, lookup_key: str,
                         value: str, out: str, fallback: Column) -> DataFrame:
    """Translate through ``lookup``; a miss keeps ``fallback``.

    ``lookup`` must hold one row per ``lookup_key``.  Left join, so no row of
    ``df`` is lost.
    """
    small = lookup.select(F.col(lookup_key).alias("_lk"), F.col(value).alias("_lv"))
    joined = df.join(small, df_key == F.col("_lk"), "left")
    return joined.withColumn(out, F.when(F.col("_lk").isNotNull(), F.col("_lv")).otherwise(fallback)) \
        .drop("_lk", "_lv")


def resolve_key(df: DataFrame, dim: DataFrame, natural: str, surrogate: str,
                dim_natural: str | None = None) -> DataFrame:
    """Replace nothing, add ``surrogate``: the dimension key of ``natural``, NULL on a miss."""
    dim_natural = dim_natural or natural
    keys = dim.select(F.col(dim_natural).alias(f"_nk_{surrogate}"), F.col(surrogate))
    return df.join(keys, df[natural] == F.col(f"_nk_{surrogate}"), "left").drop(f"_nk_{surrogate}")


def join_child_totals(parent: DataFrame, child: DataFrame, key: Sequence[str],
                      totals: Mapping[str, Column], zero_fill: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``child`` per key first, then left-join onto ``parent``.

    Aggregating before the join keeps children of different kinds from
    multiplying each other, and is combined map-side before the shuffle.
    Columns in ``zero_fill`` become 0 for a parent without children.
    """
    agg = child.groupBy(*key).agg(*[expr.alias(name) for name, expr in totals.items()])
    joined = parent.join(agg, on=list(key), how="left")
    for name in zero_fill:
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast(agg.schema[name].dataType)))
    return joined


def anti_orphans(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose non-NULL ``key`` is absent from the dimension."""
    dim_key = dim_key or key
    present = dim.select(F.col(dim_key).alias("_dk"))
    return fact.where(F.col(key).isNotNull()).join(present, F.col(key) == F.col("_dk"), "left_anti")
