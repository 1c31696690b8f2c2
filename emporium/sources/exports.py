"""Reading raw exports with a declared all-text schema and their file order.

An export is one or more files (Parquet or CSV with a header).  Fields bind by
position and are read as text; typing happens later, leniently.  Besides the
data, every row carries ``_order``, a sortable struct that reproduces the order
in which the rows appear in the export:

    (position of the path in the list, path of the file, block start, row in block)

For Parquet the row comes from ``_metadata.row_index``; CSV has no row index,
so the split's start offset plus ``monotonically_increasing_id()`` (which rises
within one split) gives the same order.  Capturing the order on the scan keeps
"the first row wins" deterministic however the file is split into tasks.

Files are ordered by path.  The path also stays available as ``_src_file`` for
lineage; column pruning drops it everywhere else.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.schemas import TableSpec

ORDER = "_order"
SOURCE_FILE = "_src_file"


def _with_order(df: DataFrame, spec: TableSpec, position: int, block, row) -> DataFrame:
    """Add ``_order`` (and ``_src_file``) to one path's rows; ``block`` and ``row`` are columns."""
    located = df.select(*spec.column_names, F.col("_metadata.file_path").alias(SOURCE_FILE),
                        block.alias("_block"), row.alias("_row"))
    order = F.struct(F.lit(position).alias("part"), F.col(SOURCE_FILE).alias("file"),
                     F.col("_block").alias("block"), F.col("_row").alias("row"))
    return located.select(*spec.column_names, order.alias(ORDER), SOURCE_FILE)


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_parquet_export(spark: SparkSession, paths: str | Sequence[str], spec: TableSpec) -> DataFrame:
    """Read a Parquet export (one path or several parts) in file order."""
    parts = []
    for position, path in enumerate(_as_list(paths)):
        df = spark.read.schema(spec.raw_schema).parquet(path)
        parts.append(_with_order(df, spec, position, F.lit(0).cast("long"), F.col("_metadata.row_index")))
    return reduce(DataFrame.unionAll, parts)


def read_csv_export(spark: SparkSession, paths: str | Sequence[str], spec: TableSpec,
                    multiline: bool = False) -> DataFrame:
    """Read a CSV export with one header per file, in file order.

    Fields may be double-quoted and hold commas; doubled quotes escape a quote.
    CRLF and LF line ends load alike.  ``multiline`` keeps quoted line breaks
    inside a field (free-text columns); such files are read by one task each,
    so it is only switched on where it is needed.
    """
    parts = []
    for position, path in enumerate(_as_list(paths)):
        df = (spark.read.schema(spec.raw_schema)
              .option("header", True)
              .option("quote", '"')
              .option("escape", '"')
              .option("multiLine", multiline)
              .option("mode", "PERMISSIVE")
              .csv(path))
        parts.append(_with_order(df, spec, position, F.col("_metadata.file_block_start"),
                                 F.monotonically_increasing_id()))
    return reduce(DataFrame.unionAll, parts)


def read_export(spark: SparkSession, paths: str | Sequence[str], spec: TableSpec,
                fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Read an export in either supported format."""
    if fmt == "parquet":
        return read_parquet_export(spark, paths, spec)
    if fmt == "csv":
        return read_csv_export(spark, paths, spec, multiline=multiline)
    raise ValueError(f"unsupported export format: {fmt}")


def export_stream(spark: SparkSession, source: str, spec: TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of Parquet export files as a stream, with the order that :func:`read_parquet_export` gives them.

    ``source`` is a folder or glob; new files are picked up as they arrive,
    oldest first.  So a later batch can hold rows that come before those of an
    earlier one.
    """
    reader = spark.readStream.schema(spec.raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_order(reader.parquet(source), spec, 0, F.lit(0).cast("long"), F.col("_metadata.row_index")).drop(SOURCE_FILE)
