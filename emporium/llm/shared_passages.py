"""Passages that documents share, word for word or nearly.

A passage is ``PASSAGE_WORDS`` words or more.  Documents are read as sequences
of five-word runs, and two passages are nearly equal if every stretch of that
length has enough runs in common with the other.  That leaves room for so few
changed words that a long sequence between them is equal word for word
(:class:`Likeness`).

Under a hash function, all stretches of that sequence's length with the same
least seed, a shorter sequence, form one group, a *compact window*: these are the nodes of
the Cartesian tree over the hashes that are wide enough.  Two documents with a
common passage share the seed of a window in it, always.

Documents that share a seed are all compared with each other if they are few.
Around a frequent line or passage they are many, and are told apart by longer
keys: a sequence that makes two passages nearly equal by itself, and, where the
documents go on in different ways, the words on both sides of one that is changed
or missing.  Documents with such a key are a class of nearly equal passages, and each is
compared with the first of them.  So their number stays in proportion to the
documents, and nearly equal passages are always linked, if not to each other then
through the first documents of such classes.

Documents with equal texts are reported as a whole and take no further part.
Missing and short texts share nothing.  Ids are whole numbers; rows with the
same id, or without one, are one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.near_copies import text_id
from emporium.llm.words import Words, hash_spans, mix, run_hashes, split_words
from emporium.operators.storage import materialize

RUN_WORDS = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
#: Up to this many documents with the same seed are all compared with each other.
FEW_DOCUMENTS = 32
_LAST = (1 << 63) - 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

PASSAGE = "doc long, start long, end long, first_doc long, first_start long, first_end long"
_FIRST = ["first_doc", "first_lo", "first_hi"]


class Likeness(NamedTuple):
    """What nearly equal passages have in common at least."""

    words: int
    #: Runs in a stretch of that many words.
    width: int
    #: Runs that two such stretches share.
    enough: int
    #: Words that may be missing from one of them.
    shift: int
    #: Words of the longest sequence they share.
    sequence: int
    #: Words they share around one changed word, if they aren't equal but for their ends.
    around: int

    @classmethod
    def of(cls, words: int, similarity: float) -> Likeness:
        width = words - RUN_WORDS + 1
        enough = math.ceil(2 * width * similarity / (1 + similarity) - 1e-9)
        # A change within a stretch costs it this many runs at least.
        changes = (width - enough) // (RUN_WORDS - 1)
        sequence = max(-(-(words - changes) // (changes + 1)), RUN_WORDS)
        return cls(words, width, enough, max(width - enough - RUN_WORDS + 1, 0), sequence,
                   -(-2 * (words - changes) // (changes + 1)) if changes else words)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, from running minima within blocks of that width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def compact_windows(hashes: np.ndarray, row: np.ndarray, width: int) -> np.ndarray:
    """The place of the least hash of each group of ``width``-long stretches of one text that have it in common."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    # The upper half of a value orders the hashes, the lower half tells where the least one is.
    ranked = mix(hashes) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    least = sliding_least(ranked, width)[row[:len(hashes) - width + 1] == row[width - 1:]]
    new = np.ones(len(least), dtype=bool)
    new[1:] = least[1:] != least[:-1]
    return (least[new] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a slice's five-word runs, each one's text, and the index of each text's first run."""
    hashes, at = run_hashes(words, RUN_WORDS)
    row = words.row[at]
    return hashes, row, np.searchsorted(row, np.arange(words.last_row - words.first_row + 1))


def _placed(batch: pa.RecordBatch, words: Words, keys: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Rows (key, doc, at) for keys that belong to the given words."""
    docs = batch.column(0).take(pa.array(words.row[at] + words.first_row))
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), docs, pa.array((at - words.bounds[words.row[at]]).astype(np.int32))],
                                      ["key", "doc", "at"])


def _seed_words(like: Likeness) -> int:
    return -(-like.sequence // 2) - 1


def _seeds(like: Likeness):
    """Arrow function: (doc, text) to the seeds (key, doc, at) of its compact windows; every shared sequence has one."""
    size = _seed_words(like)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                hashes, at = run_hashes(words, size)
                least = compact_windows(hashes, words.row[at], like.sequence - size + 1)
                yield _placed(batch, words, hashes[least], at[least])

    return seeds


def _around(words: Words, at: np.ndarray, lacks: np.ndarray | int, before: int, after: int) -> tuple[np.ndarray, np.ndarray]:
    """The places that have so many words before and after them, and a hash of these words.

    A place is a word, or if the text lacks one there, the gap before the word.
    """
    at, lacks = at[at < len(words.hash)], np.broadcast_to(lacks, at.shape)[at < len(words.hash)]
    behind = at + 1 - lacks
    whole = (at - before >= words.bounds[words.row[at]]) & (behind + after <= words.bounds[words.row[at] + 1])
    at, behind = at[whole], behind[whole]
    return at, mix(mix(hash_spans(words.hash, at - before, at) + np.uint64(before)) + hash_spans(words.hash, behind, behind + after))


def _sequences(like: Likeness):
    """Arrow function: (doc, text, ranges of seeds) to the longer sequences that have these seeds.

    With side 0, a sequence (key, doc, at, side, lacks, word, around) makes two passages nearly equal.  The others go on
    after (1) or before (2) a ``word`` that may be changed, or one that the text ``lacks``; ``around`` stands for all words
    that a passage may have around it.
    """
    size, alone = _seed_words(like), like.enough + RUN_WORDS - 1
    forms = [(side, lacks) for side in (1, 2) for lacks in (0, 1)]

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                ranges = batch.column(2).slice(words.first_row, words.last_row - words.first_row)
                text = np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())
                lo, hi = (words.bounds[text] + ranges.flatten().field(i).to_numpy() for i in (0, 1))
                # Count the ranges that a sequence from each word on reaches: up where one begins, down after its end.
                change = np.zeros(len(words.hash) + 1, dtype=np.int64)
                np.add.at(change, np.maximum(lo + size - like.sequence, words.bounds[text]), 1)
                np.add.at(change, hi + 1, -1)
                begin = np.flatnonzero(np.cumsum(change) > 0)
                found = [(0, 0, *_around(words, begin, 1, 0, alone))]
                for side, lacks in forms:
                    parts = (like.sequence, RUN_WORDS) if side == 1 else (RUN_WORDS, like.sequence)
                    places = begin + like.sequence if side == 1 else begin - 1 + lacks
                    found.append((side, lacks, *_around(words, places[places >= 0], lacks, *parts)))
                for side, lacks, at, keys in found:
                    rows = _placed(batch, words, keys, at)
                    word = np.zeros(len(at), np.int32) if lacks else (words.hash[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    reach = [like.around - RUN_WORDS, like.around - like.sequence + 1]
                    before, after = reach if side == 1 else reach[::-1]
                    first, last = words.bounds[words.row[at]], words.bounds[words.row[at] + 1]
                    around = hash_spans(words.hash, np.maximum(at - before, first), np.minimum(at + after + 1, last)) if side else np.zeros(len(at), np.uint64)
                    yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(np.full(len(at), x, dtype=np.int32)) for x in (side, lacks)), pa.array(word),
                                                      pa.array(around.astype(np.int64))], [*rows.schema.names, "side", "lacks", "word", "around"])

    return sequences


def _changes(like: Likeness):
    """Arrow function: (doc, text, places) to keys (key, doc, at) of all the words that nearly equal passages share around a place."""

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                places = batch.column(2).slice(words.first_row, words.last_row - words.first_row)
                text = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
                at, side, lacks = (places.flatten().field(i).to_numpy() for i in range(3))
                at = words.bounds[text] + at
                for before in range(RUN_WORDS, like.around - RUN_WORDS + 1):
                    # The longer part is the sequence that the place was found by.
                    here = ((side == 1) & (before >= like.sequence)) | ((side == 2) & (like.around - before >= like.sequence))
                    spots, keys = _around(words, at[here], lacks[here], before, like.around - before)
                    yield _placed(batch, words, keys, spots)

    return changes


def _stretches(reach: int):
    """Arrow function: (doc, text, lo, hi) to the runs from ``reach`` words before word lo to as many after word hi."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lows, highs = batch.column(0), batch.column(2).to_numpy(), batch.column(3).to_numpy()
            for words in split_words(batch.column(1)):
                hashes, _, bounds = _runs(words)
                part = slice(words.first_row, words.last_row)
                found = [hashes[b + max(lo - reach, 0):min(b + hi + reach, e)] for b, e, lo, hi in zip(bounds[:-1], bounds[1:], lows[part], highs[part])]
                # Half of a hash tells the runs of two texts apart.
                runs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32)),
                                                pa.array((np.concatenate(found) >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([ids[part], pa.array(lows[part]), pa.array(highs[part]), runs], ["doc", "lo", "hi", "runs"])

    return stretches


def _aligned(a: np.ndarray, b: np.ndarray, ahead: int, like: Likeness) -> np.ndarray:
    """For each stretch of ``a``, whether it is similar to the one of ``b`` that starts ``ahead`` runs later."""
    total = np.zeros(len(a) - like.width + 1, dtype=np.int64)
    left = np.ones(len(a), dtype=bool)
    for shift in sorted(range(-like.shift, like.shift + 1), key=abs):
        first, last = max(0, -ahead - shift), min(len(a), len(b) - ahead - shift)
        if first >= last:
            continue
        equal = np.zeros(len(a), dtype=bool)
        equal[first:last] = (a[first:last] == b[first + ahead + shift:last + ahead + shift]) & left[first:last]
        if not equal.any():
            continue
        left &= ~equal
        # A run that is shifted out of the other stretch doesn't count.
        sums = np.concatenate([[0], np.cumsum(equal)])
        skip, cut = max(-shift, 0), max(shift, 0)
        total += sums[like.width - cut:len(sums) - cut] - sums[skip:skip + len(total)]
    return total >= like.enough


def common_passages(a: np.ndarray, b: np.ndarray, like: Likeness) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, other start, other end), in runs, of the passages of ``a`` that are nearly equal to one of ``b``."""
    if min(len(a), len(b)) < like.width:
        return
    # These runs side by side are a whole shared sequence.
    offsets = [*range(0, like.sequence - RUN_WORDS, RUN_WORDS), like.sequence - RUN_WORDS]

    def sequences(runs: np.ndarray) -> np.ndarray:
        total = np.zeros(len(runs) - offsets[-1], dtype=np.uint64)
        for k in offsets:
            total = (total + runs[k:k + len(total)].view(np.uint32)) * _FACTOR
        return total

    mine, others = sequences(a), sequences(b)
    order = np.argsort(others, kind="stable")
    first, last = (np.searchsorted(others[order], mine, side=side) for side in ("left", "right"))
    none = len(a) + len(b)
    place = np.full(len(a) - like.width + 1, none, dtype=np.int64)
    left, tried = np.flatnonzero(last > first), set()
    while len(left) and (place == none).any():
        for ahead in sorted({*(order[first[left]] - left).tolist()} - tried, key=abs):
            tried.add(ahead)
            begin, end = max(0, -ahead), min(len(mine), len(others) - ahead)
            equal = np.flatnonzero(mine[begin:end] == others[begin + ahead:end + ahead]) + begin
            # Only stretches that have one of these sequences can be similar at this place.
            begin, end = max(int(equal[0]) + offsets[-1] + 1 - like.width, 0), min(int(equal[-1]) + 1, len(place))
            unplaced = place[begin:end] == none
            if unplaced.any():
                similar = _aligned(a[begin:end + like.width - 1], b, ahead + begin, like)
                place[begin:end][similar & unplaced] = ahead
        # A sequence may stand in the other text again.
        first[left] += 1
        left = left[last[left] > first[left]]
    # A passage goes on while the other one does, but for a word that one of them lacks.
    ends = np.flatnonzero(np.abs(np.diff(place, prepend=2 * none, append=2 * none)) > like.shift)
    for start, end in zip(ends[:-1].tolist(), (ends[1:] - 1).tolist()):
        if place[start] != none:
            ahead, end_ahead = int(place[start]), int(place[end])
            # The outer runs that differ aren't part of it, as far as it stays long enough.
            equal = np.arange(start, end + like.width)
            equal = equal[(a[equal] == b.take(equal + ahead, mode="clip")) | (a[equal] == b.take(equal + end_ahead, mode="clip"))].tolist() or [start, end + like.width - 1]
            begin = min(equal[0], end)
            stop = max(equal[-1] + 1, begin + like.width)
            other = min(max(begin + ahead, 0), len(b) - like.width)
            yield begin, stop, other, max(min(stop + end_ahead, len(b)), other + like.width)


def _compare(like: Likeness):
    """Arrow function: pairs with both stretches' runs to the passages they share, in words."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            docs, lows, firsts, first_lows = (column[c].to_pylist() for c in ("doc", "lo", "first_doc", "first_lo"))
            rows = []
            for i in range(batch.num_rows):
                at, first_at = max(lows[i] - like.words, 0), max(first_lows[i] - like.words, 0)
                runs = [column[c][i].values.to_numpy() for c in ("runs", "first_runs")]
                rows += [(docs[i], at + s, at + e + RUN_WORDS - 1, firsts[i], first_at + fs, first_at + fe + RUN_WORDS - 1)
                         for s, e, fs, fe in common_passages(*runs, like)]
            columns = [*zip(*rows)] or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc", "start", "end", "first_doc", "first_start", "first_end"])

    return compare


def shared_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = PASSAGE_WORDS,
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per passage of a document and earlier document that has it too.

    ``doc`` shares its words ``start`` to ``end`` (exclusive) with the words
    ``first_start`` to ``first_end`` of ``first_doc``.  Of more than
    ``FEW_DOCUMENTS`` with the same words, this is the one with the least id.
    """
    like = Likeness.of(words, similarity)
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)).alias("doc"), F.col(text).cast("string").alias("text"))
    copies = texts.select("doc", text_id("text").alias("same")).where("same is not null")
    firsts = copies.groupBy("same").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last")).where("first_doc < last")
    copies = materialize(copies.join(firsts, "same").where("doc != first_doc").select("doc", "first_doc").distinct(), "copies")

    # Dealt by key once, the seeds are counted and joined without another shuffle.
    seeds = texts.mapInArrow(_seeds(like), "key long, doc long, at int").join(copies, "doc", "left_anti").repartition("key")
    seeds = seeds.groupBy("key", "doc").agg(F.min("at").alias("lo"), F.max("at").alias("hi"))
    met = materialize(seeds.join(seeds.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"), "seeds")
    few = met.where(F.col("n") <= FEW_DOCUMENTS).select("key", "doc", "lo", "hi")
    few = few.join(few.toDF("key", *_FIRST), "key").where("first_doc < doc").drop("key")

    # A document has few windows, so its ranges fit one row and its text is read once.
    many = met.where(F.col("n") > FEW_DOCUMENTS).groupBy("doc").agg(F.collect_set(F.struct("lo", "hi")).alias("ranges"))
    sequences = texts.join(many, "doc").mapInArrow(_sequences(like), "key long, doc long, at int, side int, lacks int, word int, around long").repartition("key")
    heads = sequences.groupBy("key").agg(F.min(F.struct("doc", "at")).alias("head"), (F.min("word") < F.max("word")).alias("differ"))
    sequences = materialize(sequences.join(heads, "key").where("CASE WHEN side = 0 THEN head.doc < doc ELSE differ END")
                            .select("doc", "at", "side", "lacks", "around", "head"), "sequences")
    # Of documents that are equal there, the first stands for the others, which are linked to it.
    places = sequences.where("side > 0").groupBy("around", "side", "lacks").agg(F.min(F.struct("doc", "at")).alias("place")).select("place.*", "side", "lacks")
    places = places.groupBy("doc").agg(F.collect_set(F.struct("at", "side", "lacks")).alias("places"))
    changed = texts.join(places, "doc").mapInArrow(_changes(like), "key long, doc long, at int").repartition("key")
    heads = changed.groupBy("key").agg(F.min(F.struct("doc", "at")).alias("head"), F.max("doc").alias("last")).where("head.doc < last")
    changed = changed.join(heads, "key").where("head.doc < doc")
    many = (sequences.where("side = 0").select("doc", "at", "head").union(changed.select("doc", "at", "head"))
            .selectExpr("doc", "at AS lo", "at AS hi", "head.doc AS first_doc", "head.at AS first_lo", "head.at AS first_hi"))

    pairs = few.union(many).groupBy("doc", "first_doc").agg(*[f(c).alias(c) for f, c in (
        (F.min, "lo"), (F.max, "hi"), (F.min, "first_lo"), (F.max, "first_hi"))])
    pairs = materialize(pairs, "pairs")
    wanted = pairs.select("doc", "lo", "hi").union(pairs.select(*_FIRST)).distinct()
    runs = materialize(texts.join(wanted, "doc").mapInArrow(_stretches(words), "doc long, lo int, hi int, runs array<int>"), "runs")
    similar = pairs.join(runs, ["doc", "lo", "hi"]).join(runs.toDF(*_FIRST, "first_runs"), _FIRST).mapInArrow(_compare(like), PASSAGE)

    whole = texts.join(copies, "doc").mapInArrow(_whole_texts(words), PASSAGE)
    return similar.union(whole).distinct()


def _whole_texts(least: int):
    """Arrow function: (doc, text, first_doc) to the whole text as a passage, if it is long enough."""

    def whole_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                counts = np.diff(words.bounds)
                rows = np.flatnonzero(counts >= least)
                doc, first = (batch.column(i).take(pa.array(rows + words.first_row)) for i in (0, 2))
                start, end = pa.array(np.zeros(len(rows), dtype=np.int64)), pa.array(counts[rows])
                yield pa.RecordBatch.from_arrays([doc, start, end, first, start, end],
                                                 ["doc", "start", "end", "first_doc", "first_start", "first_end"])

    return whole_texts
