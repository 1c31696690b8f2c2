"""Writing small export folders for tests.

Rows are given per export as tuples of text (or None), in file order; each
export is written as one Parquet file so its row order is the file order.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from emporium import schemas as S

EMPTY_EXPORTS = {spec.raw_name: [] for spec in S.ALL_TABLES}


def write_exports(spark: SparkSession, rows_by_export: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write every export (missing ones empty) under a new folder and return it."""
    folder = folder or tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    for spec in S.ALL_TABLES:
        rows = rows_by_export.get(spec.raw_name, [])
        df = spark.createDataFrame(rows, spec.raw_schema)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{spec.raw_name}.parquet")
    return folder
