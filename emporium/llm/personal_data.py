"""Personal data in documents: patterns, and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are
written out in full.  The same number often returns further on without the
part that gave it away, such as a phone number without its country code.  A
conditional random field settles those mentions: every number or address in a
document is a node, neighbours are linked in a chain, and distant mentions
with the same or similar digits are linked by skip edges.  Loopy message
passing over all links makes labels agree across the document, and a mention
the field labels with confidence is added to what the patterns found.

The field is trained on mentions from a bounded sample of documents
(``TRAINING_DOCUMENTS``), labelled by the patterns; what the patterns leave
open but looks like a labelled mention is not used as a counter-example.

A missing text counts as empty and has no findings.  Repeated rows get equal
results.  Spans are in code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

TRAINING_DOCUMENTS = 5_000
#: Learn from this many mentions of a document at most, so that no document outweighs the others.
TRAINING_MENTIONS = 100
#: The least probability with which a label is accepted.
CONFIDENCE = 0.9

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Any other number long enough to identify someone, standing by itself.
_NUMBER = re.compile(r"(?<![\w.+-])(?:\([0-9]{1,4}\) ?)?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w-])")
_WORD_BEFORE = re.compile(r"([^\W\d_]+)\W*\Z")


class Mention(NamedTuple):
    """A number or address in a text, with the label a pattern gives it (0: none)."""

    start: int
    end: int
    label: int
    key: str
    features: tuple[int, ...]


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, label, end) of everything the patterns accept, in order of position, then kind."""
    found, end = [], 0
    for host in _HOST.finditer(text) if "@" in text else ():
        # The address begins with the run of permitted characters before the @ sign.
        at = host.start()
        size = 64
        while at - size > end and len(_LOCAL.search(text[at - size:at])[0]) == size:
            size *= 2
        begin = at - len(_LOCAL.search(text[max(at - size, end):at])[0])
        if begin < at:
            end = host.end()
            found.append((begin, 1, end))
    found += [(m.start(), 2, m.end()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() <= 40 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 3, m.end()))
    found += [(m.start(), 4, m.end()) for m in _PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


N_FEATURES = 96


def _features(text: str, start: int, end: int) -> tuple[int, ...]:
    """Numbers of the properties a mention has: its digits and separators, and the word before it."""
    mention = text[start:end]
    digits = re.sub("[^0-9]", "", mention)
    before = _WORD_BEFORE.search(text[max(0, start - 24):start])
    on = [0, 1 + min(len(digits), 20), 22 + min(len(re.findall("[0-9]+", mention)), 6)]
    on += [29 + i for i, sign in enumerate("@.-( ") if sign in mention]
    on += [35] if len(digits) > 11 and passes_luhn(digits) else []
    on += [36 + sum(before[1].lower().encode()) % 60] if before else []
    return tuple(on)


def mentions(text: str) -> list[Mention]:
    """Every pattern match and every other long number of a text, in order."""
    base = pattern_spans(text)
    taken = sorted((start, end) for start, _, end in base)
    found, next_base, reach = list(base), 0, 0
    for m in _NUMBER.finditer(text):
        while next_base < len(taken) and taken[next_base][0] < m.end():
            reach = max(reach, taken[next_base][1])
            next_base += 1
        if reach <= m.start():
            found.append((m.start(), 0, m.end()))
    return [Mention(start, end, label, text[start:end].lower() if label == 1 else re.sub("[^0-9]", "", text[start:end])[-7:],
                    _features(text, start, end)) for start, label, end in sorted(found)]


@dataclass
class Field:
    """Trained potentials: label scores per feature, and scores of label pairs along both kinds of edge."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def probabilities(self, documents: list[list[Mention]], rounds: int = 12) -> np.ndarray:
        """Label probabilities of all mentions of some documents, by loopy message passing."""
        nodes = [m for document in documents for m in document]
        scores = np.array([self.unary[list(m.features)].sum(axis=0) for m in nodes]).reshape(-1, len(LABELS))
        for i, m in enumerate(nodes):
            if m.label:
                scores[i] = -50.0
                scores[i, m.label] = 0.0
        chain, skip = edges(documents)
        pairs = np.array(chain + skip, dtype=np.int64).reshape(-1, 2)
        tables = np.concatenate([np.repeat(self.chain[None], len(chain), 0), np.repeat(self.skip[None], len(skip), 0)])
        # Each edge carries a message both ways; message k and k + half go in opposite directions.
        source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        messages, half = np.zeros((len(source), len(LABELS))), len(pairs)
        belief = scores.copy()
        for _ in range(rounds if half else 0):
            sent = belief[source] - np.roll(messages, half, axis=0)
            new = _log_sum(sent[:, :, None] + tables, axis=1)
            messages = (messages + new - _log_sum(new, axis=1)[:, None]) / 2
            belief = scores.copy()
            np.add.at(belief, target, messages)
        return np.exp(belief - _log_sum(belief, axis=1)[:, None]) if len(belief) else belief


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def edges(documents: list[list[Mention]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Links between neighbours, and between each mention and one that stands for its key, over all documents' nodes.

    The first labelled mention of a key stands for it, or else the first, so evidence reaches every repeat at once.
    """
    chain, skip, first = [], [], 0
    for document in documents:
        chief: dict[str, int] = {}
        for i, m in enumerate(document, first):
            if m.key not in chief or m.label and not document[chief[m.key] - first].label:
                chief[m.key] = i
        for i, m in enumerate(document, first):
            if i > first:
                chain.append((i - 1, i))
            if chief[m.key] != i:
                skip.append((chief[m.key], i))
        first += len(document)
    return chain, skip


def train(documents: list[list[Mention]], steps: int = 300) -> Field:
    """Fit the field to mentions labelled by the patterns."""
    n, nodes = len(LABELS), [m for document in documents for m in document]
    labels = np.array([m.label for m in nodes], dtype=np.int64)
    open_, chain, skip = np.zeros(len(nodes), dtype=bool), *edges(documents)
    first = 0
    for document in documents:
        known = {m.key for m in document if m.label}
        open_[first:first + len(document)] = [not m.label and m.key in known for m in document]
        first += len(document)
    x = np.zeros((len(nodes), N_FEATURES))
    for i, m in enumerate(nodes):
        x[i, list(m.features)] = 1
    x, y = x[~open_], np.eye(n)[labels[~open_]]
    weights = np.zeros((N_FEATURES, n))
    for _ in range(steps if len(x) else 0):
        score = x @ weights
        p = np.exp(score - _log_sum(score, axis=1)[:, None])
        weights += 1.0 * (x.T @ (y - p) / len(x) - 1e-4 * weights)

    def association(pairs: list[tuple[int, int]]) -> np.ndarray:
        """How much more often two labels meet on an edge than by chance, as a logarithm."""
        met = np.full((n, n), 1.0)
        for a, b in pairs:
            if not (open_[a] or open_[b]):
                met[labels[a], labels[b]] += 1
                met[labels[b], labels[a]] += 1
        return np.log(met * met.sum() / np.outer(met.sum(axis=1), met.sum(axis=0)))

    # Same or similar digits in one document name the same thing, however rare that is in the sample.
    return Field(weights, association(chain) / 2, association(skip) + 4 * np.eye(n))


_SOME = "[0-9@]"


def fit(docs: DataFrame, text: str = "text", documents: int = TRAINING_DOCUMENTS, most_mentions: int = TRAINING_MENTIONS) -> Field:
    """Train on a bounded sample of the documents that have any digits or @ signs, on the first ``most_mentions`` of each."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(str(k), m.start, m.end, m.label, m.key, list(m.features)) for k, t in zip(batch.id, batch.text) for m in mentions(t)[:most_mentions]]
            yield pd.DataFrame(rows, columns=["id", "start", "end", "label", "key", "features"])

    body = F.col(text).cast("string")
    # One document in twenty with a number is enough to fill the sample from this share of the rows.
    share = min(1.0, 20 * documents / max(docs.count(), 1))
    drawn = (docs.select(body.alias("text")).sample(fraction=share, seed=7).where(F.col("text").rlike(_SOME)).limit(documents)
             .select(F.xxhash64("text").alias("id"), "text"))
    rows = drawn.mapInPandas(read, "id string, start long, end long, label int, key string, features array<int>").collect()
    by_document: dict[str, list[Mention]] = {}
    for row in sorted(rows, key=lambda r: (r.id, r.start, r.label)):
        by_document.setdefault(row.id, []).append(Mention(row.start, row.end, row.label, row.key, tuple(row.features)))
    return train([*by_document.values()])


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", field: Field | None = None) -> DataFrame:
    """Per document: ``base``, what the patterns find, and ``spans``, with what the field adds (kind:start:end, by position)."""
    model = docs.sparkSession.sparkContext.broadcast(field or fit(docs, text))

    def written(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{LABELS[label]}:{start}:{end}" for start, label, end in sorted(spans))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            documents = [mentions(t) if t else [] for t in batch.pop("text")]
            chances, at, base, spans = model.value.probabilities(documents), 0, [], []
            for document in documents:
                own = chances[at:at + len(document)]
                at += len(document)
                base.append(written([(m.start, m.label, m.end) for m in document if m.label]))
                spans.append(written([(m.start, m.label or int(p.argmax()), m.end) for m, p in zip(document, own)
                                      if m.label or (p.argmax() and p.max() >= CONFIDENCE)]))
            yield batch.assign(base=base, spans=spans)

    body = F.col(text).cast("string")
    # Texts without a digit or @ sign have no findings and need not be sent to Python.
    rows = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.when(body.rlike(_SOME), body).otherwise("").alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.mapInPandas(read, "doc_id string, base string, spans string").withColumn("doc_id", F.col("doc_id").cast(kind))


def personal_data_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", field: Field | None = None) -> DataFrame:
    """Per document: pattern findings by kind with their digest, and all spans."""
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs, doc_id, text, field).select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
