"""Finding credentials, and telling live ones from widely copied examples.

Patterns find the candidates.  Their values are then counted over the whole
corpus by distinct owner and repository: a value that many owners share is a
documentation example or a test fixture, one that stays with a single owner
looks live.  Opaque strings that no keyword or known format gives away are
reported only when they are owner-specific in that sense.

Everything runs as built-in expressions.  Text never leaves the scan: the
counts need only a hash of each candidate, and pairs of value and owner are
made distinct before they are counted, so an example copied into a third of
all documents is reduced where it is read.

A missing text counts as empty and has no findings.  Repeated rows get equal
results.  A missing owner or repository counts as one more owner or repository.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.storage import materialize


class Pattern(NamedTuple):
    """A kind of credential: where its value is in the match, and how long that must be."""

    kind: str
    regex: str
    value: int
    shortest: int


PATTERNS = (
    Pattern("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # Runs of one class of characters: asking for the length in the pattern finds the same ones.
    Pattern("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Pattern("hex", r"[0-9a-f]{24,}", 0, 24),
)

#: Letters of both cases and digits, mixed, in one long run.
OPAQUE = Pattern("opaque", r"[A-Za-z0-9+/_-]{32,}", 0, 32)

#: A value seen with more owners than this is an example.
MOST_OWNERS = 2


def _matches(text: Column, pattern: Pattern, rank: int) -> Column:
    """The leftmost, non-overlapping matches with their spans in code points.

    The text between matches and the matches themselves, alternating, give
    every position as a running sum of lengths.
    """
    between = F.split(text, pattern.regex, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.value))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string,size:int,value:bigint>>")
    steps = F.arrays_zip(F.slice(between, F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"), values.alias("value"))

    def add(acc: Column, step: Column) -> Column:
        start = acc["at"] + F.length(step["gap"])
        end = start + F.length(step["whole"])
        one = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(pattern.kind).alias("kind"),
                       F.length(step["value"]).alias("size"), F.xxhash64(step["value"]).alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(one)).alias("found"))

    found = F.aggregate(steps, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("found")), add, lambda acc: acc["found"])
    return F.when(text.rlike(pattern.regex), F.filter(found, lambda m: m["size"] >= pattern.shortest)).otherwise(none)


def _opaque(text: Column, rank: int) -> Column:
    """Matches of OPAQUE that mix digits with letters of both cases."""
    mixed = text.rlike(OPAQUE.regex) & text.rlike("[0-9]")
    found = _matches(text, OPAQUE, rank)
    return F.when(mixed, F.filter(found, lambda m: F.substring(text, (m["start"] + 1).cast("int"), (m["end"] - m["start"]).cast("int"))
                                  .rlike("^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"))).otherwise(found)


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: Column | None = None,
               repository: Column | None = None) -> DataFrame:
    """Per document: its key, owner and repository, and what the patterns find in it."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    base = F.concat(*[_matches(F.col("text"), p, rank) for rank, p in enumerate(PATTERNS)])
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"),
                       (owner if owner is not None else F.lit("")).alias("owner"),
                       (repository if repository is not None else F.lit("")).alias("repository"))
    return (rows.withColumn("base", base).withColumn("opaque", _opaque(F.col("text"), len(PATTERNS)))
            .select("doc_id", F.xxhash64("text", "owner", "repository").alias("content"), "owner", "repository", "base",
                    F.filter("opaque", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
                    .alias("opaque")))


def ownership(found: DataFrame) -> DataFrame:
    """How many owners and repositories each candidate value occurs with."""
    values = found.select("owner", "repository", F.explode(F.concat("base", "opaque")["value"]).alias("value"))
    return (values.distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: Column | None = None,
                 repository: Column | None = None, most_owners: int = MOST_OWNERS) -> DataFrame:
    """Per document: every finding in order of position, with how widely its value is shared.

    A finding has its kind, its span in code points (end exclusive), the number
    of owners and repositories with the same value, and whether it looks live.
    """
    found = materialize(candidates(docs, doc_id, text, owner, repository), "secrets")
    one = F.explode(F.concat("base", "opaque"))
    judged = (found.select("doc_id", "content", one.alias("m")).select("doc_id", "content", "m.*")
              .join(ownership(found), "value")
              .withColumn("live", F.col("owners") <= most_owners)
              .where((F.col("kind") != OPAQUE.kind) | F.col("live"))
              .groupBy("doc_id", "content")
              .agg(F.sort_array(F.collect_set(F.struct("start", "rank", "end", "kind", "owners", "repositories", "live"))).alias("findings"))
              .withColumnsRenamed({"doc_id": "same_id", "content": "same_content"}))
    same = F.col("doc_id").eqNullSafe(F.col("same_id")) & (F.col("content") == F.col("same_content"))
    nothing = F.array().cast(judged.schema["findings"].dataType)
    return found.join(judged, same, "left").select("doc_id", F.coalesce("findings", nothing).alias("findings"))


def as_spans(findings: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(findings, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])))


def _count(kind: str) -> Column:
    return F.size(F.filter("findings", lambda m: m["kind"] == kind)).cast("long")


def secrets_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: Column | None = None,
                   repository: Column | None = None) -> DataFrame:
    """Per document: findings by kind, a digest of those the patterns give, all spans, and how many look live."""
    base = F.filter("findings", lambda m: m["kind"] != OPAQUE.kind)
    counts = [_count(p.kind).alias(f"n_{p.kind}") for p in PATTERNS]
    live = F.size(F.filter("findings", lambda m: m["live"])).cast("long")
    return find_secrets(docs, doc_id, text, owner, repository).select(
        "doc_id", *counts, F.sha2(as_spans(base), 256).alias("base_sha256"), as_spans(F.col("findings")).alias("spans"),
        live.alias("n_live"), (F.size("findings") - live).alias("n_example"))
