"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word's form is the most frequent of its near words, if that is
much more frequent than the word itself; following forms leads to its root.

Near words are found in a trie over letter counts.  The letters are dealt to
groups, and a word's path through the trie is how many of its letters are in
the first group, in the second, and so on.  One edit changes these counts by at
most one surplus and one deficit, so a search may leave its own path once
upwards and once downwards.  The words at the leaves it reaches are then
compared letter by letter.  A search takes a surplus before a deficit, so each
pair is found once, from the word that is shorter or has the later surplus.

The trie is shared out by its top levels.  Every word is stored below one top
node and searched for below all that its budget allows.  Large top nodes are
cut into blocks of stored and of searched words, so a task's share is bounded
however many words look alike.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z count as a-z.
A missing or empty text has none.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.tokens import split, text_slices
from emporium.operators.storage import materialize

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form is at least this many times as frequent as its variant.
RATIO = 5
#: Letters are dealt to the groups in this order, round and round: frequent ones come first and apart.
LETTERS = "etaoinsrhdlucmfwygpbvkxqjz"
GROUPS = 16
TOP_LEVELS = 4
#: Stored words in a block of a top node; searched words come in blocks four times as large.
BLOCK = 20_000
#: Searches that go down the trie together, and pairs compared at once.
_TOGETHER = 1 << 14
_PAIRS = 1 << 18
#: Letters of a word that are compared as a table; longer words are compared one by one after that.
_WIDTH = 48

_GROUP = np.arange(256) % GROUPS
_GROUP[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS)) % GROUPS


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n): how often each word of enough letters occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                _, words = split(_letters_only(part))
                words = words.filter(pc.greater_equal(pc.utf8_length(words), least_letters))
                counts = words.value_counts()
                yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])

    return (docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _letters_only(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with a blank for every byte that isn't part of a letter."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.zeros(0, np.uint8) if texts.buffers()[2] is None else np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    capital = (data >= ord("A")) & (data <= ord("Z"))
    data = data + capital.astype(np.uint8) * np.uint8(32)
    # U+00C0 to U+00FF are the byte C3 and one more.
    lead = data == 0xC3
    keep = ((data >= ord("a")) & (data <= ord("z"))) | lead
    keep[1:] |= lead[:-1]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(np.where(keep, data, np.uint8(32)).tobytes())])


def _table(words: list[bytes], reverse: bool = False) -> np.ndarray:
    """One row of letters per word, cut or filled with zeros to a common width."""
    width = min(max(map(len, words), default=1), _WIDTH)
    return np.frombuffer(b"".join((w[::-1] if reverse else w)[:width].ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(len(words), width)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """Per word, how many of its letters are in each group."""
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    group = _GROUP[np.frombuffer(b"".join(words), dtype=np.uint8)]
    return np.bincount(row * GROUPS + group, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


class CountTrie:
    """Words arranged by their letter counts, one level per group of letters."""

    def __init__(self, words: list[bytes]):
        counts = letter_counts(words)
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.most = int(counts.max(initial=0))
        node, self.levels = np.zeros(len(words), dtype=np.int64), []
        for level in range(GROUPS):
            # Each node has a slot for every count from -1 to one more than the highest.
            slots, node = np.unique(node * (self.most + 3) + counts[:, level] + 1, return_inverse=True)
            child = np.full((slots[-1] // (self.most + 3) + 1) * (self.most + 3), -1, dtype=np.int32)
            child[slots] = np.arange(len(slots))
            self.levels.append(child)
        self.first = np.searchsorted(node, np.arange(len(slots) + 1))

    def _child(self, level: int, node: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The child of each node with the given count, or -1."""
        return self.levels[level][node * (self.most + 3) + np.minimum(count, self.most + 1) + 1]

    def search(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(search, word) for all words at the leaves that each search reaches, some searches at a time.

        The search is depth first: the searches that are furthest down go on first, so few wait.
        """
        waiting = [(0, np.arange(at, min(at + _TOGETHER, len(counts))), None, None) for at in range(0, len(counts), _TOGETHER)]
        while waiting:
            level, search, node, spent = waiting.pop()
            if node is None:
                node, spent = np.zeros(len(search), dtype=np.int64), np.zeros(len(search), dtype=np.int8)
            if level == GROUPS:
                yield from self._leaves(search, node)
                continue
            # Spent is 0, then 1 after the surplus, then 2 after the deficit too.
            step = []
            for change, allowed in ((0, None), (1, 0), (-1, 1)):
                may = np.arange(len(search)) if allowed is None else np.flatnonzero(spent == allowed)
                child = self._child(level, node[may], counts[search[may], level] + change)
                may, child = may[child >= 0], child[child >= 0]
                step.append((search[may], child, spent[may] + np.int8(abs(change))))
            search, node, spent = (np.concatenate(part) for part in zip(*step))
            for at in range(0, len(search), 8 * _TOGETHER):
                part = slice(at, at + 8 * _TOGETHER)
                waiting.append((level + 1, search[part], node[part], spent[part]))

    def _leaves(self, search: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = self.first[leaf + 1] - self.first[leaf]
        ends = np.cumsum(size)
        low = 0
        while low < len(search):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _PAIRS, side="right")))
            n = size[low:high]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first[leaf[low:high]], n)
            yield np.repeat(search[low:high], n), self.order[at]
            low = high


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns one word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def near_pairs(searched: list[bytes], stored: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(searched, stored) positions of near words; the search's order of surplus and deficit gives each pair once.

    Two words with equal letter counts reach each other, so of them only the pair in letter order is kept.
    """
    trie, counts = CountTrie(stored), letter_counts(searched)
    own = letter_counts(stored)
    left, right = _table(searched), _table(stored)
    left_end, right_end = _table(searched, True), _table(stored, True)
    left_size, right_size = np.array([len(w) for w in searched]), np.array([len(w) for w in stored])
    width = min(left.shape[1], right.shape[1])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for a, b in trie.search(counts):
        longest = np.maximum(left_size[a], right_size[b])
        # Letters that agree from the front and from the back must cover all but one.
        agree = _agreeing(left[a, :width], right[b, :width]) + _agreeing(left_end[a, :width], right_end[b, :width])
        near = agree >= np.minimum(longest - 1, width)
        a, b = a[near], b[near]
        exact = [one_edit(searched[i], stored[j]) for i, j in zip(a.tolist(), b.tolist())]
        a, b = a[exact], b[exact]
        twice = (counts[a] == own[b]).all(axis=1)
        once = [not t or searched[i] < stored[j] for t, i, j in zip(twice.tolist(), a.tolist(), b.tolist())]
        found.append((a[once], b[once]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _agreeing(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many letters two rows have in common before the first that differs."""
    differ = one != other
    return np.where(differ.any(axis=1), differ.argmax(axis=1), one.shape[1])


def _top_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) to (top, stored, word, n): the top node that a word is stored below, and all that a search for it reaches."""
    surplus = np.eye(TOP_LEVELS, dtype=np.int64)
    stay = np.zeros(TOP_LEVELS, dtype=np.int64)
    changes = [stay, *surplus, *(surplus[i] - surplus[j] for i in range(TOP_LEVELS) for j in range(i + 1, TOP_LEVELS))]
    for batch in batches:
        words = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
        if not words:
            continue
        top = letter_counts(words)[:, :TOP_LEVELS]
        for change, stored in [(stay, True), *((c, False) for c in changes)]:
            reached = top + change
            real = np.flatnonzero((reached >= 0).all(axis=1))
            ends = np.arange(0, TOP_LEVELS * len(real) + 1, TOP_LEVELS, dtype=np.int32)
            names = pa.ListArray.from_arrays(pa.array(ends), pa.array(reached[real].astype(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays([names, pa.array([stored] * len(real), pa.bool_()), *(c.take(pa.array(real)) for c in batch.columns)],
                                             ["top", "stored", "word", "n"])


def _search_block(group: pa.Table) -> pa.Table:
    """Near words (word, n, near, near_n) among the stored and searched words of one block."""
    stored, searched = group.filter(group["stored"]), group.filter(pc.invert(group["stored"]))
    a, b = near_pairs(*([w.encode("latin-1") for w in part["word"].to_pylist()] for part in (searched, stored))) if len(stored) and len(searched) else ([], [])
    a, b = searched.take(pa.array(a, pa.int64())), stored.take(pa.array(b, pa.int64()))
    return pa.table({"word": a["word"], "n": a["n"], "near": b["word"], "near_n": b["n"]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every pair of near words once, from distinct (word, n)."""
    placed = materialize(words.select("word", "n").mapInArrow(_top_nodes, "top array<int>, stored boolean, word string, n bigint"), "nodes")
    sizes = placed.groupBy("top").agg(F.count_if("stored").alias("kept"), F.count_if(~F.col("stored")).alias("sought")).where("kept > 0 and sought > 0")
    blocks = sizes.select("top", F.ceil(F.col("kept") / BLOCK).alias("rows"), F.ceil(F.col("sought") / (4 * BLOCK)).alias("columns"))
    own = F.pmod(F.xxhash64("word"), F.when(F.col("stored"), F.col("rows")).otherwise(F.col("columns")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("stored"), F.col("columns")).otherwise(F.col("rows")) - 1))
    shared = placed.join(blocks, "top").withColumn("own", own).withColumn("other", other)
    row, column = (F.when(F.col("stored"), F.col(x)).otherwise(F.col(y)) for x, y in (("own", "other"), ("other", "own")))
    return (shared.select("top", row.alias("row"), column.alias("column"), "stored", "word", "n").groupBy("top", "row", "column")
            .applyInArrow(_search_block, "word string, n bigint, near string, near_n bigint"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form), which never lead in a circle: each step doubles the way that a link spans."""
    links = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = materialize(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def variant_report(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                   ratio: float = RATIO) -> DataFrame:
    """Per word: its count, its near words, and the form and root it is a variant of.

    Of near words with equal counts, the first in code-point order is the form.
    """
    words = materialize(count_words(docs, text, least_letters).where(F.col("n") >= least_count), "words")
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    found = words.join(both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "word", "left")
    enough = -F.col("best.n") >= ratio * F.col("n")
    found = materialize(found.select("word", F.when(enough, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     F.when(enough, -F.col("best.n")).alias("form_n")), "forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
