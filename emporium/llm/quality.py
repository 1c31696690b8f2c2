"""Document quality rules: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text: lengths, symbols, stop words and
repeated lines or words.  :func:`measures` computes the measures and
:func:`passes` turns the table into a single boolean expression, both from
built-in functions, so filtering is one scan of the documents with no shuffle.

Words are runs of characters other than space and the control characters
TAB to CR.  A missing text is an empty one: it has no words and fails.  Each
row is judged by its own text, so repeated rows are judged alike.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.rows import unused_name

_BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was on with as be by at this are from or an "
    "der die und das den von zu mit ist ein eine nicht auch für im dem auf des sich "
    "le la les de des et un une que qui est dans pour par sur au pas avec du en "
    "el los las y del se por con para una no es lo como más su al"
).split()


class Rule(NamedTuple):
    """Keep a text when ``low <= measure / per <= high``; a missing bound or divisor is left out."""

    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


#: Every text must pass these.
BASE_RULES = (
    Rule("n_words", low=50),
    Rule("n_repeat_words", per="n_words", high=0.5),
)

#: What running prose keeps to, whatever its language.
PROSE_RULES = (
    Rule("word_chars", per="n_words", low=2, high=15),
    Rule("n_symbols", per="n_words", high=0.1),
    Rule("n_stop_words", per="n_words", low=0.05),
    Rule("n_dup_lines", per="n_lines", high=0.5),
)


def measures(df: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """``df`` with every measure that rules may name, as columns ``prefix + measure``."""
    steps = [unused_name(df, f"_{n}") for n in ("body", "words", "hashes", "lines", "runs", "sorted", "repeated")]
    body, words, hashes, lines, runs, by_hash, repeated = steps
    found = (df.withColumn(body, F.coalesce(F.col(text).cast("string"), F.lit("")))
             .withColumn(words, F.filter(F.split(F.translate(body, _BLANKS, " " * len(_BLANKS)), " "), lambda w: w != ""))
             .withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
             .withColumn(lines, F.filter(F.split(body, "\n"), lambda line: F.translate(line, _BLANKS, "") != ""))
             .withColumn(runs, _runs_of_three(F.col(hashes)))
             .withColumn(by_hash, _by_hash(F.col(runs)))
             .withColumn(repeated, _repeated_positions(F.col(by_hash))))
    stop_words = F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))
    return found.withColumns({
        f"{prefix}n_words": F.size(words).cast("long"),
        f"{prefix}n_lines": F.size(lines).cast("long"),
        f"{prefix}word_chars": F.length(F.translate(body, _BLANKS, "")).cast("long"),
        f"{prefix}n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        f"{prefix}n_stop_words": F.size(stop_words).cast("long"),
        f"{prefix}n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        f"{prefix}n_repeat_words": _covered(F.col(repeated)).cast("long"),
    }).drop(*steps)


def _runs_of_three(hashes: Column) -> Column:
    """A hash of every three consecutive words."""
    return F.when(F.size(hashes) > 2, F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))).otherwise(F.array().cast("array<bigint>"))


def _by_hash(runs: Column) -> Column:
    """The runs with their positions, equal ones side by side; null where no run occurs twice."""
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs),
                  F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))


def _repeated_positions(sorted_runs: Column) -> Column:
    """In text order, the first words of the runs that equal a neighbour in hash order."""
    again = F.filter(sorted_runs, lambda r, k: r["h"].eqNullSafe(F.get(sorted_runs, k - 1)["h"])
                     | r["h"].eqNullSafe(F.get(sorted_runs, k + 1)["h"]))
    return F.sort_array(F.transform(again, lambda r: r["i"]))


def _covered(positions: Column) -> Column:
    """How many words the runs of three at these positions cover: each adds what the one before left."""
    gained = F.transform(positions, lambda i, k: F.least(F.coalesce(i - F.get(positions, k - 1), F.lit(3)), F.lit(3)))
    return F.coalesce(F.aggregate(gained, F.lit(0), lambda total, n: total + n), F.lit(0))


def passes(rules: tuple[Rule, ...], prefix: str = "") -> Column:
    """True where a text keeps to every rule; a measure per zero of something counts as 0."""
    def one(rule: Rule) -> Column:
        value = F.col(prefix + rule.measure)
        # Compare products rather than quotients: bounds hold exactly and nothing is divided by zero.
        whole = F.col(prefix + rule.per) if rule.per else F.lit(1)
        checks = [value >= whole * F.lit(rule.low)] if rule.low is not None else []
        return reduce(Column.__and__, checks + ([value <= whole * F.lit(rule.high)] if rule.high is not None else []))

    return reduce(Column.__and__, map(one, rules))


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   rules: tuple[Rule, ...] = PROSE_RULES) -> DataFrame:
    """Per document: its measures, whether the base rules reject it, and whether it is kept."""
    measured = measures(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    failed = ~passes(BASE_RULES)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "n_lines", "n_stop_words", failed.alias("base_failed"), (~failed & passes(rules)).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = PROSE_RULES) -> DataFrame:
    """The documents that pass the base rules and ``rules``, with their own columns only."""
    prefix, kept = unused_name(docs, "_measure_"), unused_name(docs, "_kept")
    # A filter would be moved below the measures and compute each of them anew for
    # every mention; exploding one element or none keeps them computed once.
    one = F.when(passes(BASE_RULES + tuple(rules), prefix), F.array(F.lit(True)))
    return measures(docs, text, prefix).select(*docs.columns, F.explode(one).alias(kept)).drop(kept)
