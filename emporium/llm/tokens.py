"""Splitting whole text columns into tokens with Arrow's own string functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text split at once; a longer single text is split alone.
SLICE_BYTES = 1 << 24


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) for consecutive parts of a text column of about ``size`` bytes; nulls become empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(column).to_numpy())
    first = 0
    while first < len(column):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield first, column.slice(first, last - first)
        first = last


def split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The tokens between ASCII white space of every text, in order, and the number of the text each one is from."""
    lists = pc.ascii_split_whitespace(texts)
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    tokens = lists.flatten()
    filled = pc.not_equal(tokens, "")
    return row[filled.to_numpy(zero_copy_only=False)], tokens.filter(filled)
