"""Dense surrogate keys numbered 1..n in natural-key order.

Staging tables are stored in key order (:func:`in_key_order`): file ``part-k``
holds the k-th range of keys, sorted.  A dimension or fact built row for row
from such a table gets its key from the row's position, ``rows in earlier
files + row number in its file + 1`` (:func:`dense_key`), which needs neither
a shuffle nor an extra write.  Where that order does not hold, or for tables
that are not row-for-row copies of staging (the zip geography), the general
method below is used.

A global ``row_number()`` would pull the whole table into one partition.  Instead:

1. range-partition on the natural key and sort within partitions, so partition
   ``p`` holds a contiguous, sorted slice of the keys;
2. tag each row with ``monotonically_increasing_id()``, whose upper bits are the
   partition index and lower 33 bits the position inside the partition;
3. write that result to the shared folder, so the slices are fixed (range
   bounds come from sampling and must not be recomputed differently);
4. count rows per partition -- one row per partition, a size bounded by the
   partition count, not by the data -- and turn the counts into offsets;
5. broadcast the offsets and add them to the in-partition positions.

The key therefore depends only on the natural-key order, never on how the
input happened to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.storage import materialize

_POS = "_pos"
_PART = "_part"
_LOW_BITS = (1 << 33) - 1


def with_dense_key(df: DataFrame, order_by: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name`` (bigint), numbering rows 1..n in ascending ``order_by``.

    Rows must be unique on ``order_by`` for the numbering to be deterministic.
    The new column comes first.
    """
    order_by = list(order_by)
    columns = df.columns
    ranged = (df.repartitionByRange(*order_by)
              .sortWithinPartitions(*order_by)
              .withColumn(_POS, F.monotonically_increasing_id()))
    stored = materialize(ranged, f"keys-{name}")
    part = F.shiftright(F.col(_POS), 33)
    counts = stored.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = stored.join(F.broadcast(offsets), part == F.col(_PART), "inner")
    key = (F.col("_offset") + F.col(_POS).bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)).cast("long")
    return keyed.select(key.alias(name), *columns)


# ---------------------------------------------------------------- keys from stored order

POSITION_COLUMNS = ("_file", "_row")


def in_key_order(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition on ``key`` and sort within partitions, so written files hold consecutive key ranges."""
    key = list(key)
    return df.repartitionByRange(*key).sortWithinPartitions(*key)


def with_positions(stored: DataFrame) -> DataFrame:
    """A stored table's rows with their file and row number inside the file."""
    return stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def file_offsets(stored: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Per file of a table written in key order: the number of rows in earlier files.

    Files are taken in the order of their first keys; rows inside a file are
    sorted, as every staging write leaves them.  Key ranges must not overlap;
    when they do (an append added keys between stored ones), ``None`` is
    returned and callers sort the rows with :func:`with_dense_key` instead.
    Both ways give the same keys.
    Reads only the key columns; the result has one row per file, collected and
    broadcast, so its size is bounded by the file listing.
    """
    spark = stored.sparkSession
    located = stored.select(F.col("_metadata.file_path").alias("_file"), F.struct(*key).alias("_k"))
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"), F.min("_k").alias("_lo"),
                                            F.max("_k").alias("_hi"))
    w = Window.orderBy("_lo", "_file")
    checked = per_file.select(
        "_file", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"), (F.lag("_hi").over(w) >= F.col("_lo")).alias("_overlap"))
    rows = checked.collect()
    if any(r["_overlap"] for r in rows):
        return None
    return spark.createDataFrame([(r["_file"], r["_offset"]) for r in rows], "_file string, _offset long")


def dense_key(df: DataFrame, order_by: Sequence[str], name: str, offsets: DataFrame | None = None) -> DataFrame:
    """Add ``name`` numbering rows 1..n in ``order_by`` order.

    When ``df`` carries its position in a table stored in that order
    (``_file``, ``_row``) and ``offsets`` for that table are known, the key is
    ``offset of the file + row + 1``: no shuffle and nothing written.
    Otherwise :func:`with_dense_key` sorts and numbers the rows.
    """
    columns = [c for c in df.columns if c not in POSITION_COLUMNS]
    if offsets is None or not all(c in df.columns for c in POSITION_COLUMNS):
        return with_dense_key(df.select(*columns), order_by, name)
    keyed = df.join(F.broadcast(offsets), "_file")
    key = (F.col("_offset") + F.col("_row") + F.lit(1)).cast("long")
    return keyed.select(key.alias(name), *columns)
