"""Small helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has the name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
