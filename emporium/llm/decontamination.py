"""Finding and removing benchmark passages in training documents.

The n-grams of the benchmark's items are hashed into a set that every task
receives; documents are scanned window by window against it, and each hit is
verified on the words themselves.  A document word is *hit* when it lies
inside an occurrence of a window.  An item shorter than the window is one
window by itself; an item without words has none.

The set is sent to the tasks only in blocks of at most ``BLOCK_WINDOWS``
windows (about 200 MB in a task at ten words a window).  A larger benchmark
is scanned block after block in the same pass over the documents, so its size
never decides what is found.

Missing and empty texts, and texts without words, have no hits.  Repeated
rows are judged alike.  Items with the same id count as one item; an item
without an id still marks words but is not listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.rows import unused_name
from emporium.llm.words import Words, run_hashes, split_words

WINDOW = 10
BLOCK_WINDOWS = 1_000_000
_FILTER_BITS = np.uint64(64 - 22)

HITS = T.ArrayType(T.StructType([
    T.StructField("word", T.LongType()), T.StructField("words", T.LongType()),
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
]))
_ARROW_HITS = pa.list_(pa.struct([
    ("word", pa.int64()), ("words", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
    ("items", pa.list_(pa.string())),
]))


class WindowSet:
    """Benchmark windows by hash, with their words (to verify) and item ids."""

    def __init__(self, windows: list[tuple[int, int, bytes, list[str]]]):
        self.items: dict[bytes, list[str]] = {}
        by_size = defaultdict(set)
        for value, size, text, ids in windows:
            self.items[text] = ids
            by_size[size].add(value & (2**64 - 1))
        self.hashes = {size: np.array(sorted(values), dtype=np.uint64) for size, values in by_size.items()}
        self.maybe = {}
        for size, values in self.hashes.items():
            self.maybe[size] = np.zeros(1 << 22, dtype=bool)
            self.maybe[size][values >> _FILTER_BITS] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, int, list[str]]]:
        """(row, first word, number of words, items) of every verified window in a slice of texts."""
        for size, known in self.hashes.items():
            found, at = run_hashes(words, size)
            some = np.flatnonzero(self.maybe[size][found >> _FILTER_BITS])
            some = some[known[np.minimum(np.searchsorted(known, found[some]), len(known) - 1)] == found[some]]
            for first in at[some].tolist():
                ids = self.items.get(words.folded(first, first + size))
                if ids is not None:
                    yield int(words.row[first]), first, size, ids


def _windows_of(size: int):
    """Arrow function: (item, text) rows to their windows."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0).to_pylist()
            for words in split_words(batch.column(1)):
                rows = []
                for row in range(words.last_row - words.first_row):
                    first, last = int(words.bounds[row]), int(words.bounds[row + 1])
                    n = min(size, last - first)
                    rows += [(items[words.first_row + row], n, words.folded(i, i + n)) for i in range(first, last - n + 1) if n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()),
                     pa.array([r[2].decode() for r in rows], pa.string())], ["item", "words", "window"])

    return windows


def benchmark_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                     window: int = WINDOW, block_windows: int = BLOCK_WINDOWS) -> Iterator[WindowSet]:
    """The benchmark's distinct windows in blocks of bounded size; one empty block if there are none."""
    rows = (benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
            .mapInArrow(_windows_of(window), "item string, words bigint, window string")
            .groupBy("words", "window").agg(F.sort_array(F.collect_set("item")).alias("items")))
    block: list[tuple[int, int, bytes, list[str]]] = []
    full = False
    for row in rows.toLocalIterator():
        alone = next(split_words(pa.array([row.window])))
        block.append((int(run_hashes(alone, row.words)[0][0]), row.words, row.window.encode(), row["items"]))
        if len(block) >= block_windows:
            yield WindowSet(block)
            block, full = [], True
    if block or not full:
        yield WindowSet(block)


def _scan(text_at: int, known, first_block: bool):
    """Arrow function: fills the last two columns, the number of words and the hits of all blocks so far."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            counts = np.zeros(batch.num_rows, dtype=np.int64)
            hits = [[] for _ in range(batch.num_rows)] if first_block else columns[-1].to_pylist()
            for words in split_words(batch.column(text_at)):
                counts[words.first_row:words.last_row] = np.diff(words.bounds)
                for row, first, size, items in known.value.hits(words):
                    start, end = (_code_points(words, row, at) for at in (words.start[first], words.end[first + size - 1]))
                    hits[words.first_row + row].append({"word": first - int(words.bounds[row]), "words": size,
                                                        "start": start, "end": end, "items": items})
            columns = (columns if first_block else columns[:-2]) + [pa.array(counts), pa.array(hits, _ARROW_HITS)]
            yield pa.RecordBatch.from_arrays(columns, [f"c{i}" for i in range(len(columns))])

    return scan


def _code_points(words: Words, row: int, byte: int) -> int:
    """The code points of a text before one of its bytes."""
    return int(np.count_nonzero((words.data[words.offsets[row]:byte] & 0xC0) != 0x80))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        benchmark_text: str = "text", window: int = WINDOW, block_windows: int = BLOCK_WINDOWS,
                        words_as: str = "n_words", hits_as: str = "hits") -> DataFrame:
    """``docs`` with two more columns: the number of words, and every window found.

    Each hit has its first word and number of words, its span in code points
    (end exclusive), and the ids of the items that hold the window.
    """
    spark = docs.sparkSession
    schema = T.StructType([*docs.schema.fields, T.StructField(words_as, T.LongType()), T.StructField(hits_as, HITS)])
    out = docs
    for block in benchmark_blocks(benchmark, item_id, benchmark_text, window, block_windows):
        scan = _scan(docs.columns.index(text), spark.sparkContext.broadcast(block), out is docs)
        out = out.mapInArrow(scan, schema)
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         **options) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items found."""
    found = find_benchmark_text(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")),
                                benchmark, **options)
    covered = F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.sequence(h["word"], h["word"] + h["words"] - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    return found.select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), items.alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", spans_only: bool = False,
                        **options) -> DataFrame:
    """``docs`` without benchmark text: whole documents go, or only the spans that match."""
    words, hits = unused_name(docs, "n_words"), unused_name(docs, "hits")
    found = find_benchmark_text(docs, benchmark, text, words_as=words, hits_as=hits, **options)
    if not spans_only:
        return found.where(F.size(hits) == 0).select(*docs.columns)
    # Walk the hits in order and keep the text between them.
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at"))
    walked = F.aggregate(
        F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end")))), start,
        lambda acc, h: F.struct(
            F.concat(acc["kept"], F.substring(F.col(text), (acc["at"] + 1).cast("int"),
                                              F.greatest(h["start"] - acc["at"], F.lit(0)).cast("int"))).alias("kept"),
            F.greatest(acc["at"], h["end"]).alias("at")),
        lambda acc: F.concat(acc["kept"], F.substring(F.col(text), (acc["at"] + 1).cast("int"), F.length(text))))
    return found.withColumn(text, F.when(F.size(hits) > 0, walked).otherwise(F.col(text))).select(*docs.columns)
