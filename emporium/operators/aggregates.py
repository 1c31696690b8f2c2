"""Aggregation patterns: collation-aware grouping and labelled count tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.scalars import ci_ai


def greatest_ci(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """Per group, the greatest ``value`` under case- and accent-insensitive order.

    Spellings equal under that order are one candidate, shown by its
    binary-smallest spelling.  Two aggregation levels: first one row per
    (group, collated value) with its smallest spelling, then the greatest
    collated value per group.  Both levels combine map-side, so a group with
    very many rows (a hot zip prefix) is reduced before any shuffle.
    """
    group = list(group)
    spellings = (df.groupBy(*group, ci_ai(F.col(value)).alias("_ci"))
                 .agg(F.min(F.col(value)).alias("_spelling")))
    best = spellings.groupBy(*group).agg(F.max(F.struct(F.col("_ci"), F.col("_spelling"))).alias("_best"))
    return best.select(*group, F.col("_best._spelling").alias(out))


def labelled_counts(counts: Mapping[str, DataFrame], label: str, value: str) -> DataFrame:
    """One ``(label, value)`` row per named frame: its row count.

    Each count is a global aggregate, so an empty frame still yields 0.
    """
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias(value)).select(F.lit(name).alias(label), value)
             for name, df in counts.items()]
    return reduce(DataFrame.unionAll, parts)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Positional union keeping duplicates; the first frame names the columns."""
    return reduce(DataFrame.union, frames)
