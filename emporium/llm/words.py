"""Words of whole text columns, found and hashed on Arrow's buffers.

Texts never become Python strings here: a column's bytes are classified,
folded and hashed with array operations, a few megabytes at a time, so the
memory used follows the longest single text and not the size of a batch.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z.  A missing text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[0x80:] = True
_IN_WORD[ord("0"):ord("9") + 1] = True
_IN_WORD[ord("a"):ord("z") + 1] = True
_IN_WORD[ord("A"):ord("Z") + 1] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed one-to-one scramble)."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


_LETTER = mix(_FOLD.astype(np.uint64) + np.uint64(1))


@dataclass
class Words:
    """The words of the texts ``first_row .. last_row`` of a column, in order.

    ``row`` numbers the texts from 0 within the slice; ``start`` and ``end``
    are byte positions in ``data``, where text i begins at ``offsets[i]``;
    ``bounds[i]`` is the index of text i's first word.
    """

    first_row: int
    last_row: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    bounds: np.ndarray
    hash: np.ndarray

    def folded(self, first: int, last: int) -> bytes:
        """The words ``first .. last`` (exclusive) in lower case, joined by spaces."""
        return b" ".join(_FOLD[self.data[s:e]].tobytes() for s, e in zip(self.start[first:last], self.end[first:last]))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets (nulls are empty)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8), offsets


def split_words(column: pa.Array, in_word: np.ndarray = _IN_WORD) -> Iterator[Words]:
    """The words of every text of a column, slice by slice; ``in_word`` tells for each byte whether words have it."""
    if not len(column):
        return
    data, offsets = text_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield _slice_words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first, last, in_word)
        first = last


def _slice_words(data: np.ndarray, offsets: np.ndarray, first: int, last: int, in_word: np.ndarray) -> Words:
    inside = in_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A text's first and last bytes bound its words even where the next text touches.
    filled = offsets[:-1] < offsets[1:]
    opens[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    closes[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    bounds = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(last - first), np.diff(bounds))
    return Words(first, last, data, offsets, start, end, row, bounds, hash_spans(_LETTER[data], start, end))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_ODD, SLICE_BYTES + 1), _powers(_INVERSE, SLICE_BYTES + 1)


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in each span, from one running sum over all of them."""
    n = len(values)
    up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_ODD, n + 1), _powers(_INVERSE, n + 1))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * up[:n], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def run_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words of one text, and the index of each run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * _ODD + words.hash[k:k + n]
    at = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    return mix(total[at]), at


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each one's text; a shorter text, but not an empty one, is one run."""
    counts = np.diff(words.bounds)
    hashes, at = run_hashes(words, size)
    rows = words.row[at]
    for short in np.unique(counts[(counts > 0) & (counts < size)]).tolist():
        more, at = run_hashes(words, short)
        whole = counts[words.row[at]] == short
        hashes, rows = np.concatenate([hashes, more[whole]]), np.concatenate([rows, words.row[at][whole]])
    order = np.argsort(rows, kind="stable")
    return hashes[order], rows[order]
