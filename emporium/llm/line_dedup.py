"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join over all lines.  A line is the set of its words,
in lower case.  Words are ordered from rare to frequent, so that two lines of
Jaccard similarity ``s`` must share one of their first few words; only lines
that do are compared, and only if their lengths and a parity sketch of both
sets leave room for ``s``.  What remains is
verified on the words themselves.  None of these filters loses a match.

The place of a shared word limits how many more there can be, so the shorter line
of a pair needs fewer of its first words than the longer one.
For lines of one length these are so few that either the lines are similar or
the words they differ in come first.  So the many lines of one template, which
share all of its frequent words, don't meet unless they are similar.

A line is removed when any earlier line is similar to it.  Lines are ordered
by document id, then by position.  Lines with equal sets are one line from the
start, and lines that match the first line of the corpus with the same opening
or closing words are settled before the join, so a passage copied, with
changes, into a large part of all documents is compared with a few lines
rather than with every other copy.  Nor does it need all the lines that might
match: it first meets those whose sketches are nearest, and the others only if
none of these settles it.

Everything runs as built-in expressions.  Blank lines are never removed.  A
missing text has no lines.  Ids are whole numbers; documents without one come
last.  Rows are one document only if both their id and their text are equal, so
texts with a missing or repeated id keep their own lines.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.rows import unused_name
from emporium.operators.storage import materialize

SIMILARITY = 0.8

#: Words are counted in this many groups; a group's count stands for its words' frequency.
FREQUENCY_GROUPS = 1 << 16
#: Broadcast at most this many lines or keys (under 50 bytes each); more are joined by shuffling.
BROADCAST_ROWS = 500_000
#: Lines of more words than this have a second sketch.
LONG_LINE = 48
#: Lines with the same opening or closing words are compared with the first of them if there are this many.
FREQUENT_ENDS = 16
#: A line is compared with this many lines that look most like it before it is compared with the others.
NEAREST = 16

#: Row numbers have the line's place in the corpus, roughly, above this bit.
_PLACE_BIT = 55
_BLANKS = "\t\x0b\f\r"
_LAST = (1 << 63) - 1


class _Set(NamedTuple):
    """The columns that describe one side of a pair of lines."""

    doc: Column
    line: Column
    n: Column
    low: Column
    high: Column


def _side(name: str) -> _Set:
    return _Set(*(F.col(f"{name}.{c}") for c in _Set._fields))


def _words(text: Column) -> Column:
    """The words between the spaces of a text."""
    return F.array_remove(F.split(text, " "), "")


def _folded(texts: DataFrame) -> DataFrame:
    """``texts`` in lower case, with spaces for all other blanks but line breaks; a single space is split by no pattern, which is faster."""
    blank = F.when(F.col("text").rlike(f"[{_BLANKS}]"), F.translate("text", _BLANKS, " " * len(_BLANKS))).otherwise(F.col("text"))
    return texts.withColumn("text", F.lower("text")).withColumn("text", blank)


def _small(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast if it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _document(doc_id: str, text: str) -> Column:
    """What tells documents apart and puts them in order: the id, then a hash of the text."""
    return F.struct(F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)).alias("id"), F.xxhash64(F.col(text).cast("string")).alias("text"))


def _lines(texts: DataFrame) -> DataFrame:
    """(doc, text) to (doc, line, text): every line with a word, folded."""
    return (_folded(texts).select("doc", F.posexplode(F.split("text", "\n")).alias("line", "text"))
            .where(F.ltrim("text") != ""))


def _rarity(docs: DataFrame, text: str) -> Column:
    """A constant array: for each group of words, how frequent they are, from 0 (rare) to 127."""
    texts = _folded(docs.select(F.col(text).cast("string").alias("text")))
    words = texts.select(F.explode(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")).alias("word")).where("word != ''")
    group = F.xxhash64("word").bitwiseAND(FREQUENCY_GROUPS - 1)
    counts = dict(words.groupBy(group.alias("group")).agg(F.count("*").alias("n")).collect())
    # Two steps for every doubling keep any count below 128.
    steps = ",".join(str(int(2 * math.log2(1 + counts.get(group, 0)))) for group in range(FREQUENCY_GROUPS))
    return F.split(F.lit(steps), ",").cast("array<bigint>")


def _described(lines: DataFrame, rarity: Column, similarity: float) -> DataFrame:
    """Each line's size, set digest, sketches, the rarest words to join on, and its opening and closing words."""
    def ranked(h: Column) -> Column:
        # The frequency in the top byte orders the words; the rest of the hash tells them apart.
        step = F.get(rarity, h.bitwiseAND(FREQUENCY_GROUPS - 1).cast("int"))
        return F.shiftleft(step, 56).bitwiseOR(F.shiftrightunsigned(h, 8))

    def sketch(tokens: Column) -> Column:
        return F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), t.bitwiseAND(63).cast("int"))))

    n = F.size("tokens")
    ends = F.when(F.size("hashes") > 8, F.array(*[F.xxhash64(F.slice("hashes", start, 4)) for start in (1, 5, -4, -8)]))
    return (lines.withColumn("hashes", F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)))
            .withColumn("tokens", F.sort_array(F.transform(F.array_distinct("hashes"), ranked)))
            .select("doc", "line", n.alias("n"), F.xxhash64("tokens").alias("set"), F.hash("tokens").alias("set_check"),
                    sketch(F.col("tokens")).alias("low"),
                    # A second sketch, of half the words, sharpens the comparison of long lines.
                    F.when(n > LONG_LINE, sketch(F.filter("tokens", lambda t: t.bitwiseAND(64) != 0))).alias("high"),
                    F.slice("tokens", F.lit(1), (n - F.ceil(n * similarity - 1e-9) + 1).cast("int")).alias("rarest"), ends.alias("ends")))


def _apart(x: _Set, y: _Set) -> Column:
    """How many words, at least, only one of two lines has, by their sketches."""
    plain = F.bit_count(x.low.bitwiseXOR(y.low))
    high = x.high.bitwiseXOR(y.high)
    return F.coalesce(F.bit_count(high) + F.bit_count(high.bitwiseXOR(x.low).bitwiseXOR(y.low)), plain)


def _may_match(x: _Set, y: _Set, similarity: float) -> Column:
    """False only for lines too different in length or sketch to be similar."""
    most = (x.n + y.n).cast("double") * (1 - similarity) / (1 + similarity) + 1e-9
    return (F.least(x.n, y.n) >= F.greatest(x.n, y.n) * similarity - 1e-9) & (_apart(x, y) <= most)


def _before(x: _Set, y: _Set) -> Column:
    return (x.doc < y.doc) | ((x.doc == y.doc) & (x.line < y.line))


_PAIR = ("y.doc AS doc", "y.line AS line", "x.doc AS first_doc", "x.line AS first_line")


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The later lines (doc, line) of pairs that are similar word by word."""
    pairs = materialize(pairs.distinct(), "line-pairs")
    places = pairs.select("doc", "line").union(pairs.select("first_doc", "first_line")).distinct()
    if places.count() <= BROADCAST_ROWS:
        # Split only the texts that have one of these lines.
        texts = texts.join(F.broadcast(places.select("doc").distinct()), "doc", "left_semi")
        places = F.broadcast(places)
    words = F.array_distinct(_words(F.col("text")))
    lines = materialize(_lines(texts).join(places, ["doc", "line"]).select("doc", "line", words.alias("words")), "line-words")
    firsts = lines.withColumnsRenamed({"doc": "first_doc", "line": "first_line", "words": "first_words"})
    shared = F.size(F.array_intersect("words", "first_words"))
    alike = shared / (F.size("words") + F.size("first_words") - shared) >= similarity
    return pairs.join(lines, ["doc", "line"]).join(firsts, ["first_doc", "first_line"]).where(alike).select("doc", "line").distinct()


def _rare_word_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Rows of ``sets`` side by side, as ``a`` and ``b``: b has one of its rarest words among a's, and a could be the shorter one."""
    # The joined rows are most of what is shuffled: small values stand together, where they compress best.
    rest = ["low", "row", "n", "settled", "high"]
    # Similar lines of n and m >= n words share at least 2ns / (1 + s), and one of these is among the shorter line's first.
    few = (F.col("n") - F.ceil(F.col("n") * 2 * similarity / (1 + similarity) - 1e-9) + 1).cast("int")
    shorter = sets.select(*rest, F.explode(F.slice("rarest", F.lit(1), few)).alias("word")).select("word", *rest)
    longer = sets.select(*rest, F.explode("rarest").alias("word")).select("word", *rest)
    return shorter.alias("a").join(longer.alias("b"), F.col("a.word") == F.col("b.word"))


def _row_number(docs: DataFrame, doc_id: str) -> Column:
    """A number for each row that has, in its upper bits, where between the least and the greatest id the row's ``doc`` is."""
    least, most = docs.agg(F.min(F.col(doc_id).cast("long")), F.max(F.col(doc_id).cast("long"))).first()
    share = (F.col("doc.id").cast("double") - float(least or 0)) / max(float(most or 0) - float(least or 0), 1.0)
    return F.shiftleft(F.least(F.floor(share * 254), F.lit(255)), _PLACE_BIT).bitwiseOR(F.monotonically_increasing_id())


def _sharing_a_rare_word(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of rows (a, b), a's line not the longer one, that may be similar, and how far they are apart.

    ``a_open`` and ``b_open`` tell whether the pair may settle that line: it isn't settled yet, and may be the later one.
    """
    a, b = ({c: F.col(f"{side}.{c}") for c in ("row", "n", "settled")} for side in "ab")
    ordered = (a["n"] < b["n"]) | ((a["n"] == b["n"]) & (a["row"] < b["row"]))
    a_place, b_place = (F.shiftright(side["row"], _PLACE_BIT) for side in (a, b))
    a_open, b_open = ~a["settled"] & (a_place >= b_place), ~b["settled"] & (b_place >= a_place)
    return (_rare_word_pairs(sets, similarity)
            .where(ordered & (a_open | b_open) & _may_match(_side("a"), _side("b"), similarity))
            .select(a["row"].alias("a"), b["row"].alias("b"), a_open.alias("a_open"), b_open.alias("b_open"),
                    _apart(_side("a"), _side("b")).alias("apart")))


def _nearest(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of each open row with the rows nearest to it."""
    open_rows = F.explode(F.array_compact(F.array(*[F.when(F.col(f"{side}_open"), F.col(side)) for side in "ab"])))
    place = F.row_number().over(Window.partitionBy("row").orderBy("apart", "a", "b"))
    return pairs.select("a", "b", "apart", open_rows.alias("row")).withColumn("place", place).where(F.col("place") <= NEAREST).select("a", "b").distinct()


def _similar_to_earlier(pairs: DataFrame, described: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The later lines (doc, line) of pairs of rows that are similar, without comparing a line further once it is settled."""
    pairs = materialize(pairs.distinct(), "row-pairs")
    rows = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
    places = materialize(described.select("row", F.struct("doc", "line").alias("place")).join(_small(rows), "row"), "places")
    nearest = materialize(_nearest(pairs), "nearest")
    found = materialize(_verified(_in_order(nearest, places), texts, similarity), "similar-to-nearest")

    settled = _small(materialize(places.join(found.select(F.struct("doc", "line").alias("place")), "place").select("row"), "settled-rows"))
    left = [pairs.where(f"{side}_open").join(settled, F.col(side) == F.col("row"), "left_anti").select("a", "b") for side in "ab"]
    left = left[0].union(left[1]).join(nearest, ["a", "b"], "left_anti")
    return found.union(_verified(_in_order(left, places), texts, similarity))


def _in_order(pairs: DataFrame, places: DataFrame) -> DataFrame:
    """Pairs of rows as places in the corpus, the later line first."""
    a, b = (_small(places).withColumnsRenamed({"row": side, "place": f"at_{side}"}) for side in "ab")
    later, first = F.greatest("at_a", "at_b"), F.least("at_a", "at_b")
    return (pairs.join(a, "a").join(b, "b").select(later.alias("later"), first.alias("first"))
            .selectExpr("later.doc AS doc", "later.line AS line", "first.doc AS first_doc", "first.line AS first_line"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(doc, line) of every line that is similar to an earlier one; ``doc`` has the id and a hash of the text, lines are numbered from 0."""
    texts = docs.select(_document(doc_id, text).alias("doc"), F.col(text).cast("string").alias("text"))
    described = _described(_lines(texts), _rarity(docs, text), similarity)
    described = materialize(described.withColumn("row", _row_number(docs, doc_id)), "lines")

    # Of lines with equal sets, only the first takes part; rows tell repeated documents apart.
    key = ["set", "set_check"]
    copied = described.groupBy(*key).agg(F.min(F.struct("doc", "line", "row")).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    copied = materialize(copied.select(*key, "first"), "copied-lines")
    few = copied.count() <= BROADCAST_ROWS
    firsts = copied.select(*key, F.col("first.row").alias("first_row"))
    sets = described.join(F.broadcast(firsts) if few else firsts, key, "left").where("first_row IS NULL OR row = first_row").drop("first_row")
    sets = sets if few else materialize(sets, "line-sets")

    # Settle lines that match the first line with the same opening or closing words.
    keyed = sets.select("doc", "line", "n", "low", "high", F.explode("ends").alias("key"))
    frequent = materialize(keyed.groupBy("key").count().where(F.col("count") >= FREQUENT_ENDS).select("key"), "frequent-ends")
    keyed = keyed.join(_small(frequent), "key")
    heads = materialize(keyed.groupBy("key").agg(F.min(F.struct("doc", "line", "n", "low", "high")).alias("head")).select("key", "head.*"), "heads")
    x, y = _side("x"), _side("y")
    early = _small(heads).alias("x").join(keyed.alias("y"), "key").where(_before(x, y) & _may_match(x, y, similarity)).selectExpr(*_PAIR)
    settled = materialize(_verified(early, texts, similarity), "settled")

    # The others are compared with every line that shares one of the rarest words.
    marked = sets.join(_small(settled).withColumn("settled", F.lit(True)), ["doc", "line"], "left")
    marked = marked.select("row", "n", "low", "high", F.col("settled").isNotNull().alias("settled"), "rarest")
    late = _similar_to_earlier(_sharing_a_rare_word(marked, similarity), described, texts, similarity)
    similar = settled.union(late)

    # Back from sets to lines: all lines of a similar set, and all but the first of any other.
    similar = described.select("doc", "line", *key).join(_small(materialize(similar, "similar")), ["doc", "line"], "left_semi")
    decided = copied.join(similar.select(*key).distinct().withColumn("similar", F.lit(True)), key, "full")
    if decided.count() <= BROADCAST_ROWS:
        decided = F.broadcast(decided)
    return (described.select("doc", "line", *key).join(decided, key)
            .where(F.col("similar").isNotNull() | (F.col("doc") != F.col("first.doc")) | (F.col("line") != F.col("first.line")))
            .select("doc", "line"))


def _removed_by_document(docs: DataFrame, doc_id: str, text: str, similarity: float) -> DataFrame:
    return repeated_lines(docs, doc_id, text, similarity).groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("removed"))


def repeated_lines_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Per document: its lines, how many repeat an earlier line, and which (from 0)."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), _document(doc_id, text).alias("doc"),
                       F.coalesce(F.size(F.split(F.col(text).cast("string"), "\n")), F.lit(0)).cast("long").alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return (rows.join(_removed_by_document(docs, doc_id, text, similarity), "doc", "left")
            .select("doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed")))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; documents that have no word left go."""
    key, removed = unused_name(docs, "_doc"), unused_name(docs, "_removed")
    found = _removed_by_document(docs, doc_id, text, similarity).select(F.col("doc").alias(key), F.col("removed").alias(removed))
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains(removed, i)), "\n")
    return (docs.withColumn(key, _document(doc_id, text)).join(found, key, "left")
            .withColumn(text, F.when(F.col(removed).isNull(), F.col(text)).otherwise(kept))
            .where(F.col(removed).isNull() | (F.translate(F.col(text), _BLANKS + " \n", "") != "")).select(*docs.columns))
