"""Scoring, prefix tries and spelling variants against plain versions on small made-up input."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emporium.llm import lattice, prefix_trie, spelling

LATTICE = lattice.Lattice([bytes([b]) for b in range(256)] + [b" a", b" ab", b"ab", b"ba", b"bab", "é".encode()])


def all_segmentations(word: bytes, pieces: dict[bytes, float]) -> dict[tuple, float]:
    """Every way to cut a word into pieces, with its probability."""
    if not word:
        return {(): 1.0}
    return {(piece, *rest): p * q for piece, p in pieces.items() if word.startswith(piece)
            for rest, q in all_segmentations(word[len(piece):], pieces).items()}


def test_lattice_sums_all_segmentations():
    draw = np.random.default_rng(1)
    weights = draw.random(LATTICE.end + 1)
    weights /= weights.sum()
    names = [bytes([b]) for b in range(256)] + [b" a", b" ab", b"ab", b"ba", b"bab", "é".encode()]
    pieces = dict(zip(names, weights))
    words = ["abab", "b", "", "xéab", "a" * 9, "babab"]
    found = LATTICE.log_probability(pa.array(words), np.log(weights))
    expected = np.zeros(len(weights))
    for word, value in zip(words, found):
        ways = all_segmentations(b" " + word.encode(), pieces)
        total = sum(ways.values())
        assert math.isclose(value, math.log(total), rel_tol=1e-9)
        for way, p in ways.items():
            for piece in way:
                expected[names.index(piece)] += p / total
    assert np.allclose(LATTICE.expected(pa.array(words), np.log(weights)), expected)


def test_long_word_has_a_probability():
    found = LATTICE.log_probability(pa.array(["ab" * 5000]), np.full(LATTICE.end + 1, -5.0))
    assert np.isfinite(found).all() and found[0] < -5000


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(80)]
    rows = [" ".join(draw.choices(words, k=draw.randint(1, 40))) + draw.choice(["", "\n", "  X\tY"]) for _ in range(60)]
    return [*enumerate(rows), (60, None), (61, ""), (62, " \n "), (3, rows[3]), (None, "a a A"), (64, "never\x1cseen here")]


@pytest.mark.parametrize("frequent", [lattice.FREQUENT, 8])
def test_document_scores(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(lattice, "FREQUENT", frequent)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts], "doc_id long, text string, word string, score long")
    found = lattice.score_report(docs, held_out=F.col("doc_id") % 4 == 0, rounds=1).collect()
    tokens = {(i, t): [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in texts}
    counts = Counter(w for i, t in texts if i is None or i % 4 for w in tokens[i, t])
    total = sum(counts.values())
    expected = Counter()
    for i, t in texts:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[i, t])
        expected[i, i is not None and i % 4 == 0, len(tokens[i, t]), sum(w in counts for w in tokens[i, t]), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)


def test_known_text_is_more_probable(spark):
    docs = spark.createDataFrame([(i, "the cat sat on the mat") for i in range(1, 9)] + [(0, "the cat sat"), (10, "qzx wvk jjq")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in lattice.score_report(docs, held_out=F.col("doc_id") % 10 == 0).collect()}
    assert scores[0] > scores[10] + 3
    empty = lattice.score_report(docs.limit(0), held_out=F.lit(False))
    assert empty.count() == 0
    nothing_learnt = lattice.score_report(docs, held_out=F.lit(True)).collect()
    assert all(r.train_tokens == r.n_known == 0 and math.isfinite(r.score) for r in nothing_learnt)


def test_subtree_sums_of_random_forests():
    draw = np.random.default_rng(2)
    for n in (1, 2, 7, 200):
        for reach in (1, 3, n):
            parent = np.array([-1 if i == 0 or draw.random() < 0.05 else draw.integers(max(0, i - reach), i) for i in range(n)])
            depth, weight, values = np.zeros(n, np.int64), np.ones(n, np.int64), draw.integers(-5, 9, (n, 2))
            wanted = values.copy()
            for i in range(n):
                depth[i] = 0 if parent[i] < 0 else depth[parent[i]] + 1
            for i in reversed(range(n)):
                if parent[i] >= 0:
                    weight[parent[i]] += weight[i]
                    wanted[parent[i]] += wanted[i]
            assert (prefix_trie.subtree_sums(parent, depth, weight, values) == wanted).all()


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The rows of the trie's report, from every prefix of every conversation."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(n) == len(node) + 1 for n in below), len(leaves),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("piece", [prefix_trie.PIECE, 5])
def test_prefix_trie(spark, monkeypatch, piece):
    # Made-up chat turns; a small piece size makes even this trie fall into many pieces.
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 4)
    draw = random.Random(4)
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["hi", "é", ""])) for _ in range(draw.choice([0, 1, 2, 5]))] for c in range(40)}
    conversations |= {c: [("user", "same"), ("assistant", "again")] * 6 for c in range(100, 115)}
    rows = [(c, None if i == 0 else i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_report(turns, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)
    assert prefix_trie.prefix_report(turns.limit(0)).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("block", [spelling.BLOCK, 3])
def test_spelling_variants(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    draw = random.Random(6)
    words = {"".join(draw.choices("abé", k=draw.randint(5, 8))) for _ in range(120)} | {"x" * 60, "x" * 61, "x" * 30 + "y" + "x" * 29}
    counts = {w: draw.choice([1, 4, 5, 6, 30, 160, 900]) for w in sorted(words)}
    texts = [*("1" + w.replace("a", draw.choice("aA")) + "," for w, n in counts.items() for _ in range(n)), "şabababż", "", None]
    counts["ababab"] = counts.get("ababab", 0) + 1
    draw.shuffle(texts)
    docs = spark.createDataFrame([("".join(t or "" for t in texts[i:i + 50]), "n") for i in range(1, len(texts), 50)] + [(texts[0], ""), (None, "")], "text string, word string")
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if edits(w, v) == 1] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: v if v and known[v] >= 5 * known[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = [tuple(r) for r in spelling.variant_report(docs).collect()]
    assert len(found) == len(known)
    assert set(found) == {(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}
    assert spelling.variant_report(docs.limit(0)).count() == 0
