"""Keeping one row per key: the first (staging) or the last (change capture).

Both are written as a grouped ``min``/``max`` over a struct whose first field
is the row's file order.  Unlike a ``row_number()`` window, an aggregate is
combined map-side before the shuffle, so a key that holds a third of the rows
is reduced to one row per input split and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.storage import materialize
from emporium.sources.exports import ORDER


def _pick_per_key(df: DataFrame, key: Sequence[str], pick, order_col: str,
                  count_as: str | None, keep_order: bool) -> DataFrame:
    key = list(key)
    others = [c for c in df.columns if c not in key and c != order_col]
    packed = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in others])
    aggs = [pick(packed).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_row.{c}").alias(c) for c in others]
    if keep_order:
        cols.append(F.col("_row._o").alias(order_col))
    if count_as:
        cols.append(F.col(count_as))
    return grouped.select(*cols)


def first_per_key(df: DataFrame, key: Sequence[str], order_col: str = ORDER,
                  count_as: str | None = None, keep_order: bool = False) -> DataFrame:
    """One row per key: the earliest in ``order_col``; later rows are dropped.

    ``count_as`` adds the number of input rows that carried the key.
    """
    return _pick_per_key(df, key, F.min, order_col, count_as, keep_order)


def last_per_key(df: DataFrame, key: Sequence[str], order_col: str = ORDER,
                 count_as: str | None = None, keep_order: bool = False) -> DataFrame:
    """One row per key: the latest in ``order_col`` (change-capture semantics)."""
    return _pick_per_key(df, key, F.max, order_col, count_as, keep_order)


def not_stored(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """The ``rows`` whose key ``stored`` doesn't hold; a NULL key equals a NULL key.

    ``stored`` is first reduced to the keys that ``rows`` have.  Give ``rows``
    as read from files: Spark then knows its size and, while it is small, sends
    its keys to the stored table, which is read where it lies instead of being
    shuffled.
    """
    names = {k: f"_{k}" for k in key}
    same = [F.col(k).eqNullSafe(F.col(name)) for k, name in names.items()]
    known = stored.select(*key).join(rows.select(*[F.col(k).alias(name) for k, name in names.items()]), same, "left_semi")
    return rows.join(known.withColumnsRenamed(names), same, "left_anti")


def first_in_key_order(df: DataFrame, key: Sequence[str], order_col: str = ORDER) -> DataFrame:
    """:func:`first_per_key`, ranged and sorted by ``key`` so that written files hold consecutive key ranges.

    The ranges already bring a key's rows together, so whole rows are shuffled once.
    """
    key = list(key)
    return first_per_key(df.repartitionByRange(*key), key, order_col).sortWithinPartitions(*key)


def with_new_keys(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of ``batch`` whose key ``stored`` doesn't hold.

    Only keys are compared.  Those that are new are written, so Spark knows how
    many there are, and while they are few the other columns of ``batch`` are
    read where they lie.
    """
    names = {k: f"_{k}" for k in key}
    new = materialize(not_stored(batch.select(*key), stored, key), "new-keys").withColumnsRenamed(names)
    return batch.join(new, [F.col(k).eqNullSafe(F.col(name)) for k, name in names.items()], "left_semi")
