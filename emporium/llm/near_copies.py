"""Joining documents by the Jaccard similarity of their word n-grams.

MinHash banding finds the candidates.  The number of rows per band and of
bands follows from the similarity asked for and the share of such pairs to be
found (:func:`banding`).  Documents that agree on a whole band share a bucket,
and pairs from a bucket are verified on their full n-gram sets.

A bucket may hold a large part of all documents, so its pairs are never listed
in full.  Each document is first compared with one document of each of its
buckets, another one in every band.  That joins nearly all copies into classes.  Only
pairs from one bucket that are still in different classes are then compared one
by one, and of these only the ones whose parity sketches leave room for the
similarity.  The classes are those that comparing all pairs gives.

Links are counted after that, between all texts of a class.  A class is cut
into blocks, and every two blocks are compared by one matrix product that gives
a number per text, so that a large class is shared out and its pairs are never
listed either.

Equal texts are one text from the start.  Documents of fewer words than an
n-gram have one n-gram of all their words; without words, only equal texts are
copies.  A missing or empty text is a copy of nothing.  Repeated rows are
copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import components
from emporium.llm.rows import unused_name
from emporium.llm.words import mix, shingles, split_words
from emporium.operators.storage import materialize

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
#: The most hash functions to use; more make buckets purer and cost more time.
MOST_HASHES = 256
#: The texts of a class are compared in blocks of about this many texts, or of this many n-grams if they are long.
BLOCK_TEXTS = 256
BLOCK_GRAMS = 1 << 19
#: Columns of a block's matrix that are held at once.
_COLUMNS = 4096


def banding(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows per band): the most rows with which pairs of the given similarity still share a band that often."""
    best = (1, 1)
    for rows in range(1, most_hashes + 1):
        alike = similarity ** rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-alike)) if alike < 1 else 1
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def text_id(text: str) -> Column:
    """A 128-bit digest that stands for a text; null where there is none."""
    body = F.col(text).cast("string")
    return F.when(body != "", F.unhex(F.md5(body)))


def _signatures(bands: int, rows: int, size: int):
    """Arrow function: (node, text) to (node, one hash per band); texts without words are left out."""
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                hashes, row = shingles(words, size)
                if not len(hashes):
                    continue
                texts, first = np.unique(row, return_index=True)
                narrow = (hashes >> np.uint64(32)).astype(np.uint32)
                keys = np.zeros((len(texts), bands), dtype=np.uint64)
                for k in range(bands * rows):
                    least = np.minimum.reduceat(narrow * factors[k] + shifts[k], first)
                    keys[:, k // rows] = mix(keys[:, k // rows] + least.astype(np.uint64) + np.uint64(k))
                nodes = batch.column(0).take(pa.array(texts + words.first_row))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)),
                                                 pa.array(keys.astype(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([nodes, lists], ["node", "bands"])

    return signatures


#: Bits of a parity sketch, held in this many 64-bit columns.
_SKETCH = [f"sketch{i}" for i in range(4)]


def _parity(grams: np.ndarray) -> np.ndarray:
    """For each of 256 groups of n-grams, whether the set has an odd number of them.

    Two sketches differ in no more bits than the sets have n-grams that the other lacks.
    """
    odd = np.bincount((grams & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _gram_sets(size: int):
    """Arrow function: (node, text) to (node, its set of n-gram hashes, their parity sketch)."""

    def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                hashes, row = shingles(words, size)
                texts, first = np.unique(row, return_index=True)
                sets = [np.unique(part) for part in np.split(hashes, first[1:])] if len(texts) else []
                sketches = np.array([_parity(grams) for grams in sets], dtype=np.int64).reshape(-1, len(_SKETCH))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(texts + words.first_row, pa.int64())),
                                                  pa.array([grams.astype(np.int64) for grams in sets], pa.list_(pa.int64())),
                                                  *map(pa.array, sketches.T.copy())], ["node", "grams", *_SKETCH])

    return gram_sets


def _alike(pairs: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose n-gram sets are similar enough."""
    left = grams.select(F.col("node").alias("a"), F.col("grams").alias("grams_a"))
    right = grams.select(F.col("node").alias("b"), F.col("grams").alias("grams_b"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - shared
    return pairs.join(left, "a").join(right, "b").where(shared / union >= similarity).select("a", "b")


def _shared_grams(grams: pa.ListArray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many n-grams each text of ``one`` has in common with each text of ``other``."""
    values = grams.flatten().to_numpy()
    text = np.repeat(np.arange(len(grams)), grams.value_lengths().to_numpy())
    order = np.argsort(values, kind="stable")
    values, text = values[order], text[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    # N-grams that the same texts have make one column, which counts for all of them.
    holders = np.add.reduceat(mix(text.astype(np.uint64) + np.uint64(1)), first)
    _, chosen, weight = np.unique(holders, return_index=True, return_counts=True)
    count = np.diff(np.append(first, len(text)))[chosen]
    first, weight, count = first[chosen][count > 1], weight[count > 1].astype(float), count[count > 1]
    shared = np.zeros((len(one), len(other)))
    for k in range(0, len(first), _COLUMNS):
        n = count[k:k + _COLUMNS]
        column = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(column)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[k:k + _COLUMNS], n)
        has = np.zeros((len(grams), len(n)))
        has[text[at], column] = 1
        shared += (has[one] * weight[k:k + _COLUMNS]) @ has[other].T
    return shared


def _block_links(similarity: float):
    """Arrow function: the texts of two blocks, or of one, to (node, links): the similar texts it has in the other block."""

    def block_links(group: pa.Table) -> pa.Table:
        block, low, high = (group[c].to_numpy() for c in ("block", "low", "high"))
        one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
        grams = group["grams"].combine_chunks()
        sizes = grams.value_lengths().to_numpy()
        shared = _shared_grams(grams, one, other)
        alike = shared / (sizes[one][:, None] + sizes[other] - shared) >= similarity
        links = np.zeros(len(block), dtype=np.int64)
        links[one] = alike.sum(axis=1)
        if low[0] == high[0]:
            links -= 1  # a text is no link of its own
        else:
            links[other] = alike.sum(axis=0)
        return pa.table({"node": group["node"], "links": links})

    return block_links


def count_links(classes: DataFrame, grams: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(node, links): with how many other texts of its class each text is similar."""
    sizes = classes.join(grams.select("node", F.size("grams").alias("n")), "node").groupBy("root").agg(F.count("*").alias("texts"), F.sum("n").alias("n"))
    blocks = F.least("texts", F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("n") / BLOCK_GRAMS)))
    placed = classes.join(sizes.select("root", "texts", blocks.alias("blocks")), "root")
    # Two texts that make a class are similar to each other.
    pairs = placed.where("texts = 2").select("node", F.lit(1).cast("long").alias("links"))
    placed = (placed.where("texts > 2").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("node", "root", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    counted = placed.join(grams.select("node", "grams"), "node").groupBy("root", "low", "high").applyInArrow(_block_links(similarity), "node binary, links long")
    return pairs.union(counted.groupBy("node").agg(F.sum("links").alias("links")))


def similar_texts(texts: DataFrame, size: int = WORDS, similarity: float = SIMILARITY,
                  recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """Classes (node, root) of distinct similar texts, and their n-gram sets (node, grams), from rows of (node, text)."""
    bands, rows = banding(similarity, recall)
    signed = texts.mapInArrow(_signatures(bands, rows, size), "node binary, bands array<bigint>")
    keys = signed.select("node", F.posexplode("bands").alias("band", "value")).distinct()
    # Buckets of one text lead nowhere.
    leader = F.min(F.struct(F.xxhash64("node", "band").alias("rank"), "node"))["node"]
    shared = keys.groupBy("band", "value").agg(leader.alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = materialize(keys.join(shared, ["band", "value"]), "buckets")

    wanted = members.select("node").distinct()
    grams = materialize(texts.join(wanted, "node", "left_semi").mapInArrow(_gram_sets(size), "node binary, grams array<bigint>, " + ", ".join(f"{c} bigint" for c in _SKETCH))
                        .dropDuplicates(["node"]), "grams")

    def ordered(one: str, other: str) -> list[Column]:
        return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]

    compared = materialize(members.where("node != leader").select(*ordered("node", "leader")).distinct(), "pairs")
    links = materialize(_alike(compared, grams, similarity), "similar")
    classes = components(links)

    # What one comparison per bucket has not joined: pairs whose classes still differ.
    placed = members.where("n > 2").join(classes, "node", "left").select("band", "value", "node", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("band", "value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    sketches = grams.select("node", F.size("grams").alias("n"), *_SKETCH)
    placed = materialize(placed.join(mixed, ["band", "value"], "left_semi").join(sketches, "node"), "mixed")
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in _SKETCH])
    room = (F.col("x.n") + F.col("y.n")) * (1 - similarity) / (1 + similarity) + 1e-9
    same_bucket = (F.col("x.band") == F.col("y.band")) & (F.col("x.value") == F.col("y.value"))
    rest = (placed.alias("x").join(placed.alias("y"), same_bucket & (F.col("x.root") < F.col("y.root")) & (differ <= room))
            .select(*ordered("x.node", "y.node")).distinct().join(compared, ["a", "b"], "left_anti"))
    late = materialize(_alike(rest, grams, similarity), "similar")
    if late.isEmpty():
        return classes, grams
    return components(links.union(late)), grams


def near_copy_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Per document: its class, named after the least id in it, and its number of links.

    A document's links are the other documents with an equal text, if any, and
    all different texts that are similar to its own.  A document has links
    exactly if its class has other documents.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_id(text).alias("node"))
    classes, grams = similar_texts(docs.select(text_id(text).alias("node"), F.col(text).cast("string").alias("text")).where("text != ''"),
                                   **options)
    degree = materialize(count_links(classes, grams, options.get("similarity", SIMILARITY)), "links")
    texts = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    texts = (texts.join(classes, "node", "left").join(degree, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    named = texts.groupBy("root").agg(F.min("first").alias("class_id"))
    texts = texts.join(named, "root").select("node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.join(texts, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class of near copies: the one with the least id."""
    node, root, first, ties = (unused_name(docs, n) for n in ("_node", "_root", "_first", "_ties"))
    marked = docs.withColumn(node, text_id(text))
    texts = marked.where(F.col(node).isNotNull())
    classes, _ = similar_texts(texts.select(F.col(node).alias("node"), F.col(text).cast("string").alias("text")), **options)
    least = F.struct(F.col(doc_id).isNull(), doc_id)
    found = (texts.groupBy(F.col(node).alias("node"), least.alias("id")).agg(F.count("*").alias("rows"))
             .join(classes, "node", "left").withColumn("root", F.coalesce("root", "node")))
    best = found.groupBy("root").agg(F.min(F.struct("id", "node")).alias("best"), F.count("*").alias("texts"), F.sum("rows").alias("rows"))
    # Only texts with copies need a decision: (text, the id that stays, rows that share both).
    decided = (found.join(best.where("rows > 1").select("root", "best"), "root")
               .select(F.col("node").alias(node), F.when(F.col("best.node") == F.col("node"), F.col("best.id")).alias(first),
                       F.when(F.col("best") == F.struct("id", "node"), F.col("rows")).alias(ties))
               .groupBy(node).agg(F.max(first).alias(first), F.max(ties).alias(ties)))
    decided = materialize(decided, "decided")
    joined = marked.join(decided.withColumn(root, F.lit(True)), node, "left")
    chosen = joined.where(F.col(root) & (F.col(first) == least))
    once = joined.where(F.col(root).isNull()).unionByName(chosen.where(F.col(ties) == 1))
    return once.unionByName(chosen.where(F.col(ties) > 1).dropDuplicates([node])).select(*docs.columns)
