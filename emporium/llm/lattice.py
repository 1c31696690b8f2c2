"""Scoring documents by a unigram model over subword pieces.

The pieces come from an existing vocabulary, which is never changed.  Their
probabilities are learnt here from the training documents.  A word can be cut
into pieces in many ways; its probability is the sum over all of them, found
from left to right in log space (:meth:`Lattice.forward`).  A word of the
training documents is also a piece by itself, weighted by its count; the
smaller pieces share what new words can expect, which is the number of
distinct words for the number of all.  They are therefore fitted to each
distinct word once.  A document's probability is the product of those of its
words and of one end.

A word's segmentations don't depend on its neighbours, as no piece that is used
continues past white space.  So the model is fitted to, and applied to, the
corpus's distinct words, and a document only adds up what its words have got.
The most frequent words' scores travel to the documents; what documents hold of
the other words travels to the scores.

A-Z count as a-z and a run of white space as one blank.  A missing or empty
text has no words but an end.  Every single byte counts as a piece, so that
every text has a probability.  Repeated rows count, and are scored, each on its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.encoding import read_model
from emporium.llm.tokens import split, text_slices
from emporium.operators.storage import materialize

#: Passes over the corpus's words in which the pieces' probabilities are fitted.
ROUNDS = 3
#: Added to every piece's count, and to every token's count in the plain word model.
SMOOTHING = 0.1
#: Words that make up at least one part in so many of all tokens are sent to the documents: never more words than this.
FREQUENT = 100_000
#: Bytes of text that a task splits at once.
SLICE_BYTES = 1 << 21
_SPACE = 32
#: What folded text can contain: a piece without capitals or inner white space.
_USABLE = re.compile(rb" ?[^\x20\x09-\x0DA-Z]+")


def vocabulary(model: bytes) -> list[bytes]:
    """The pieces of a sentencepiece model that folded text can contain, a leading blank for a word's start; all bytes come first."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = {processor.id_to_piece(i).replace("▁", " ").encode() for i in range(processor.vocab_size())
              if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))}
    return [bytes([b]) for b in range(256)] + sorted(p for p in pieces if len(p) > 1 and _USABLE.fullmatch(p))


class Lattice:
    """All ways to cut words into pieces."""

    def __init__(self, pieces: list[bytes]):
        inner = {b"": 0}
        for piece in pieces:
            for k in range(1, len(piece)):
                inner.setdefault(piece[:k], len(inner))
        nodes = dict(inner)
        for piece in pieces:
            nodes.setdefault(piece, len(nodes))
        #: Where each byte leads from a node that has children; 0 is nowhere.
        self.child = np.zeros((len(inner), 256), dtype=np.int32)
        for prefix, node in nodes.items():
            if prefix:
                self.child[inner[prefix[:-1]], prefix[-1]] = node
        self.piece = np.full(len(nodes), -1, dtype=np.int32)
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))
        self.end = len(pieces)

    def edges(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(from, to, piece) for every piece that fits somewhere in a word, and each word's first place.

        A word of n bytes has n + 2 places: around its leading blank and its bytes.
        """
        lengths = pc.binary_length(words).to_numpy().astype(np.int64) + 1
        last = np.cumsum(lengths)
        row = np.repeat(np.arange(len(words)), lengths)
        text = np.full(len(row), _SPACE, dtype=np.uint8)
        body = np.ones(len(row), dtype=bool)
        body[last - lengths] = False
        text[body] = np.frombuffer(b"".join(words.cast(pa.large_binary()).to_pylist()), dtype=np.uint8)
        at = np.arange(len(text))
        node, width, found = np.zeros(len(text), dtype=np.int32), 0, []
        while len(at):
            node = self.child[node, text[at + width]]
            at, node = at[node > 0], node[node > 0]
            width += 1
            fits = self.piece[node] >= 0
            found.append((at[fits], np.full(int(fits.sum()), width), self.piece[node[fits]]))
            more = (at + width < last[row[at]]) & (node < len(self.child))
            at, node = at[more], node[more]
        start, width, piece = (np.concatenate(part) for part in zip(*found))
        places = start + row[start]
        return places, places + width, piece, last - lengths + np.arange(len(words))

    def forward(self, places: int, first: np.ndarray, start: np.ndarray, end: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Log of the summed weight of all paths from its word's first place to each place."""
        total = np.full(places, -np.inf)
        total[first] = 0
        step = end - first[np.searchsorted(first, end, side="right") - 1]
        order = np.lexsort((end, step))
        start, end, step, score = start[order], end[order], step[order], score[order]
        group = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
        size = np.diff(np.append(group, len(end)))
        for low, high in _runs(step[group]):
            edges = slice(group[low], group[high - 1] + size[high - 1])
            paths, begin = total[start[edges]] + score[edges], group[low:high] - group[low]
            most = np.maximum.reduceat(paths, begin)
            total[end[group[low:high]]] = most + np.log(np.add.reduceat(np.exp(paths - np.repeat(most, size[low:high])), begin))
        return total

    def log_probability(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability under all its segmentations."""
        start, end, piece, first = self.edges(words)
        last = first + pc.binary_length(words).to_numpy() + 1
        return self.forward(int(last[-1]) + 1, first, start, end, weights[piece])[last]

    def expected(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each segmentation counting by its probability."""
        start, end, piece, first = self.edges(words)
        last = first + pc.binary_length(words).to_numpy() + 1
        places = int(last[-1]) + 1
        before = self.forward(places, first, start, end, weights[piece])
        # From the right, a word is its mirror image.
        mirrored = first + last
        row = np.searchsorted(first, start, side="right") - 1
        after = self.forward(places, first, mirrored[row] - end, mirrored[row] - start, weights[piece])
        share = np.exp(before[start] + weights[piece] + after[mirrored[row] - end] - before[last[row]])
        return np.bincount(piece, weights=share, minlength=self.end + 1)


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, last + 1) of every run of equal values."""
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    return zip(edges[:-1].tolist(), edges[1:].tolist())


@lru_cache(maxsize=2)
def _lattice(model: bytes) -> Lattice:
    return Lattice(vocabulary(model))


def count_tokens(texts: DataFrame) -> DataFrame:
    """(word, trained, total) from rows of (text, whether it is for training): each token's count; the end is the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for first, part in text_slices(batch.column(0), SLICE_BYTES):
                row, tokens = split(pc.ascii_lower(part))
                coded, learnt = tokens.dictionary_encode(), training[first:first + len(part)]
                index, n = coded.indices.to_numpy(), len(coded.dictionary)
                words = pa.concat_arrays([coded.dictionary.cast(pa.string()), pa.array([""])])
                trained = np.append(np.bincount(index[learnt[row]], minlength=n), learnt.sum())
                total = np.append(np.bincount(index, minlength=n), len(part))
                yield pa.RecordBatch.from_arrays([words, pa.array(trained), pa.array(total)], ["word", "trained", "total"])

    return texts.mapInArrow(count, "word string, trained bigint, total bigint").groupBy("word").agg(
        F.sum("trained").alias("trained"), F.sum("total").alias("total"))


def fit(words: DataFrame, model: bytes, rounds: int = ROUNDS) -> np.ndarray:
    """Natural-log probabilities of the vocabulary's pieces and, last, of the end, from the distinct training words.

    Each round weighs all segmentations of every word by the probabilities so
    far and counts the pieces anew.  Only one sum per piece reaches the driver.
    """
    size = len(vocabulary(model)) + 1
    weights = np.full(size, -math.log(size))
    shared = words.sparkSession.sparkContext.broadcast(model)
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            lattice, sums = _lattice(shared.value), np.zeros(size)
            for batch in batches:
                if batch.num_rows:
                    sums += lattice.expected(batch.column(0), weights)
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["piece", "n"])

        found = (words.where("trained > 0 and word != ''").select("word").mapInArrow(expect, "piece bigint, n double")
                 .groupBy("piece").agg(F.sum("n").alias("n")).toArrow())
        counts = np.full(size, SMOOTHING)
        counts[found["piece"].to_numpy()] += found["n"].to_numpy()
        counts[-1] += 1
        weights = np.log(counts / counts.sum())
    return weights


def score_words(words: DataFrame, model: bytes, weights: np.ndarray) -> DataFrame:
    """``words`` (word, ...) with the natural log of each one's probability by the vocabulary's pieces, ``lattice``."""
    shared = words.sparkSession.sparkContext.broadcast((model, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, weights = shared.value
        lattice = _lattice(model)
        for batch in batches:
            if batch.num_rows:
                found = lattice.log_probability(batch.column(0), weights)
                found[pc.equal(batch.column(0), "").to_numpy(zero_copy_only=False)] = weights[-1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "lattice"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return words.mapInArrow(score, f"{fields}, lattice double")


def _document_sums(frequent):
    """Arrow function: (doc_id, held_out, text) to sums over a document's frequent tokens, and its other words with their counts."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        words, values = table["word"].combine_chunks(), [table[c].to_numpy() for c in ("known", "base", "score")]
        end = pc.index(words, "").as_py()
        for batch in batches:
            for first, part in text_slices(batch.column(2), SLICE_BYTES):
                row, tokens = split(pc.ascii_lower(part))
                coded, n = tokens.dictionary_encode(), len(part)
                code = coded.indices.to_numpy()
                place = pc.index_in(coded.dictionary.cast(pa.string()), value_set=words).fill_null(-1).to_numpy()[code]
                near = place >= 0
                added = [np.bincount(row[near], weights=v[place[near]], minlength=n) + v[end] for v in values]
                pairs, counts = np.unique(row[~near] * max(len(coded.dictionary), 1) + code[~near], return_counts=True)
                text, word = np.divmod(pairs, max(len(coded.dictionary), 1))
                rest = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(word)).cast(pa.string()), pa.array(counts)], ["word", "n"])
                rest = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)), rest)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, n) for c in batch.columns[:2]), pa.array(np.bincount(row, minlength=n) + 1), *map(pa.array, added), rest],
                    ["doc_id", "held_out", "n_tokens", "known", "base", "score", "rest"])

    return sums


def score_report(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", model_path: str | None = None,
                 rounds: int = ROUNDS) -> DataFrame:
    """Per document: its tokens, the ones known from training, and its log10 probability by words and by subword pieces.

    Documents for which ``held_out`` is true are scored but not learnt from.
    ``base_score`` takes each token by its smoothed share of the training tokens.
    """
    spark, model = docs.sparkSession, read_model(model_path)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("string").alias("text"))
    words = materialize(count_tokens(rows.select("text", ~F.col("held_out"))), "tokens")
    tokens, distinct, everything = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0), F.coalesce(F.sum("total"), F.lit(0))).first()

    base = F.log10((F.col("trained") + SMOOTHING) / F.lit(tokens + SMOOTHING * (distinct + 1)))
    # A word by itself, or one cut into pieces; without training there are only pieces.
    new = distinct / (tokens + distinct) if tokens else 1.0
    whole, cut = F.log(F.col("trained") / F.lit(max(tokens + distinct, 1))), F.col("lattice") + math.log(new)
    most = F.greatest(whole, cut)
    score = F.when(F.col("trained") > 0, most + F.log1p(F.exp(F.least(whole, cut) - most))).otherwise(cut) / math.log(10)
    scored = materialize(score_words(words, model, fit(words, model, rounds)).select(
        "word", "total", (F.col("trained") > 0).cast("double").alias("known"), base.alias("base"), score.alias("score")), "scores")
    often = (F.col("total") * FREQUENT >= everything) | (F.col("word") == "")
    frequent = spark.sparkContext.broadcast(scored.where(often).toArrow())

    fields = rows.select("doc_id", "held_out").schema.simpleString()[len("struct<"):-1]
    sums = materialize(rows.mapInArrow(_document_sums(frequent), f"{fields}, n_tokens bigint, known double, base double, score double, rest array<struct<word:string,n:bigint>>")
                       .withColumn("row", F.monotonically_increasing_id()), "sums")
    rest = (sums.select("row", F.inline("rest")).join(scored.where(~often), "word").groupBy("row")
            .agg(*(F.sum(F.col("n") * F.col(c)).alias(f"more_{c}") for c in ("known", "base", "score"))))
    total = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0)) for c in ("known", "base", "score")}
    return sums.drop("rest").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", total["known"].cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        total["base"].alias("base_score"), total["score"].alias("score"))
