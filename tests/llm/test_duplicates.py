"""Duplicate searches over small corpora, against comparing everything with everything."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import line_dedup, near_copies, shared_passages
from emporium.llm.components import components

SCHEMA = "doc_id long, text string, node string, doc long"


def made_up_corpus(seed: int = 3) -> list[tuple[int, str | None]]:
    """Random prose with exact and edited copies, frequent lines and passages, and empty rows."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    texts: list[str | None] = []
    for i in range(60):
        if i % 3 == 1:
            words = texts[draw.randrange(0, i, 3)].split(" ")
            for _ in range(draw.choice([0, 1, 2, 12])):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            lines = [" ".join(draw.choices(vocabulary, k=draw.choice([4, 9, 30]))) for _ in range(8)]
            texts.append("\n".join([*lines, "the same line in every text", *([passage] if i % 12 == 2 else [])]))
    texts += [None, "", "word", "word", "...", "..."]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def corpus():
    return made_up_corpus()


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in corpus + corpus[:2]], SCHEMA)


def grams(text: str | None, size: int = 5) -> set:
    words = re.findall("[a-z0-9]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 0.0


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (102, 101), (7, 7)] + [(200, 200 + i) for i in range(1, 30)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 102: 100} | {200 + i: 200 for i in range(30)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_banding_reaches_the_recall():
    bands, rows = near_copies.banding(0.8, 0.99)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.99 and bands * rows <= near_copies.MOST_HASHES


def test_near_copy_classes(corpus, docs):
    expected = {i: i for i, _ in corpus}
    for i, a in corpus:
        for j, b in corpus[:i]:
            if a and b and (a == b or jaccard(grams(a), grams(b)) >= 0.8):
                old, new = sorted((expected[i], expected[j]), reverse=True)
                expected = {k: new if v == old else v for k, v in expected.items()}
    found = near_copies.near_copy_classes(docs).collect()
    assert len(found) == len(corpus) + 2
    assert {r.doc_id: r.class_id for r in found} == expected
    alone = {i for i, c in expected.items() if list(expected.values()).count(c) == 1}
    assert {r.doc_id for r in found if not r.n_links} == alone - {0, 1}
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_every_link_of_a_large_class_counts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_copies, "_COLUMNS", 50)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(90):
        words = list(base)
        for at in draw.sample(range(200), draw.choice([1, 2, 4])):
            words[at] = f"x{i}"
        texts.append(" ".join(words))
    sets = [grams(t) for t in texts]
    expected = {i: sum(jaccard(a, b) >= 0.8 for b in sets) - 1 for i, a in enumerate(sets)}
    assert len(set(expected.values())) > 5 and max(expected.values()) > 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_links for r in near_copies.near_copy_classes(docs).collect()} == expected


def test_near_copies_of_nothing(docs):
    assert near_copies.near_copy_classes(docs.limit(0)).count() == near_copies.keep_one_of_each(docs.limit(0)).count() == 0


def test_lines_of_one_template_do_not_meet_by_its_words(spark):
    # Only the names differ, which is too much for lines this short.
    lines = [(i, f"posted by user{i} on march") for i in range(3000)]
    docs = spark.createDataFrame(lines, "doc long, text string")
    described = line_dedup._described(line_dedup._lines(docs), line_dedup._rarity(docs, "text"), 0.8)
    sets = described.withColumn("row", F.monotonically_increasing_id()).withColumn("settled", F.lit(False))
    assert line_dedup._rare_word_pairs(sets, 0.8).count() < 2 * len(lines)
    assert line_dedup.repeated_lines(docs, "doc").count() == 0


def test_lines_are_described_by_built_in_expressions(spark):
    lines = ["One  two\tthree\r", " one two\x0bTHREE ", "\t\r", "four"]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, None)], "doc long, text string")
    described = line_dedup._described(line_dedup._lines(docs), line_dedup._rarity(docs, "text"), 0.8)
    plan = described._jdf.queryExecution().toString()
    assert "InArrow" not in plan and "Python" not in plan and "InPandas" not in plan
    found = {r.line: r for r in described.collect()}
    assert {i: r.n for i, r in found.items()} == {0: 3, 1: 3, 3: 1} and found[0].set == found[1].set != found[3].set


def test_near_copies_of_a_line_do_not_all_meet(spark, monkeypatch):
    draw = random.Random(4)
    lines = [" ".join(f"{'y' if draw.random() < 0.1 else 'x'}{k}" for k in range(40)) for _ in range(500)]
    sets = [set(line.split()) for line in lines]
    expected = [i for i, a in enumerate(sets) if any(5 * len(a & b) >= 4 * len(a | b) for b in sets[:i])]
    compared, verified = [], line_dedup._verified
    monkeypatch.setattr(line_dedup, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert sorted(r.doc.id for r in line_dedup.repeated_lines(docs).collect()) == expected
    assert sum(compared) < 20 * len(lines)


def test_repeated_lines(corpus, docs):
    earlier, expected = [], {}
    for i, text in corpus:
        expected[i] = []
        for k, line in enumerate((text or "").split("\n")):
            words = set(line.lower().split())
            if words:
                if any(Fraction(len(words & e), len(words | e)) >= Fraction(4, 5) for e in earlier):
                    expected[i].append(k)
                earlier.append(words)
    found = {r.doc_id: r.removed for r in line_dedup.repeated_lines_report(docs).collect()}
    assert found == expected
    kept = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    for i, text in corpus:
        left = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in expected[i]) if text is not None else None
        assert kept.get(i, "") == left if left is None or left.strip() or not expected[i] else i not in kept
    assert line_dedup.repeated_lines_report(docs.limit(0)).count() == 0


def test_lines_of_documents_with_missing_or_repeated_ids(spark):
    repeated = "a line that stands in several of the documents"
    texts = [(1, f"the first one\n{repeated}"), (None, f"something else\n{repeated}"), (None, "not like others\nonly this text says so"),
             (None, f"quite another start\n{repeated}"), (2, f"second document here\n{repeated}"), (2, "same id again\nbut with its own words")]
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    expected = [(i, t if i == 1 else t.removesuffix(f"\n{repeated}")) for i, t in texts]
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i!r}, text={t!r})" for i, t in expected)


def test_sliding_least():
    values = np.random.default_rng(2).integers(0, 1000, 157).astype(np.uint64)
    for width in (1, 2, 46, 157):
        assert shared_passages.sliding_least(values, width).tolist() == [min(values[i:i + width]) for i in range(len(values) - width + 1)]


def test_shared_passages(corpus, docs):
    words = {i: re.findall("[a-z0-9]+", (t or "").lower()) for i, t in corpus}
    stretches: dict[tuple, set] = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            stretches.setdefault(tuple(w[k:k + 50]), set()).add(i)
    repeated = {i for found in stretches.values() if len(found) > 1 for i in found}
    found = shared_passages.shared_passages(docs).collect()
    assert repeated and repeated <= {r.doc for r in found} | {r.first_doc for r in found}
    for r in found:
        a, b = words[r.doc][r.start:r.end], words[r.first_doc][r.first_start:r.first_end]
        assert r.first_doc < r.doc and len(a) >= 50 and jaccard(grams(" ".join(a)), grams(" ".join(b))) > 0.6
    assert shared_passages.shared_passages(docs.limit(0)).count() == 0


def test_a_second_passage_is_found_beside_one_shared_with_the_first_document(spark):
    draw = random.Random(8)

    def prose(n: int) -> list[str]:
        return [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]

    one, two = prose(60), prose(50)
    # The first document has every run of the second passage, but never the passage.
    parts = [w for _ in range(12) for w in [*prose(60), *two[:30], *prose(60), *two[26:]]]
    texts = {1: [*one, *parts], 2: [*prose(40), *one, *prose(70), *two, *prose(9)], 3: [*prose(80), *two, *prose(30)]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {(r.doc, r.start, r.end, r.first_doc, r.first_start, r.first_end) for r in shared_passages.shared_passages(docs).collect()}
    assert (3, 80, 130, 2, 170, 220) in found
    assert {(doc, first) for doc, _, _, first, _, _ in found} == {(2, 1), (3, 2)}


@pytest.mark.parametrize("few", [1, 32])
def test_near_passages_are_found_in_groups_whose_first_document_has_another_one(spark, monkeypatch, few):
    monkeypatch.setattr(shared_passages, "FEW_DOCUMENTS", few)
    draw = random.Random(11)

    def prose(n: int) -> list[str]:
        return [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]

    texts, expected = [], set()
    for group in range(60):
        passage, (one, other) = prose(50), draw.sample(range(50), 2)
        for k, changed in enumerate([one, None, other]):
            words = [w if i != changed else "changed" for i, w in enumerate(passage)]
            texts.append((3 * group + k, " ".join([*prose(30), *words, *prose(30)])))
        expected |= {(3 * group + 1, 3 * group), (3 * group + 2, 3 * group + 1)}
    found = shared_passages.shared_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    links = {(r.doc, r.first_doc) for r in found}
    # Of many documents, two may be linked through the first one that has the passage.
    through_first = {(a, b) for a, first in links for b in range(first + 1, a) if (b, first) in links} if few == 1 else set()
    assert expected <= links | through_first


def test_a_passage_is_found_after_text_that_the_other_document_has_in_pieces(spark):
    draw = random.Random(12)

    def prose(n: int) -> list[str]:
        return [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]

    passage, before = prose(60), prose(50)
    pieces = [w for k in range(0, 46) for w in [*before[k:k + 5], *prose(3)]]
    texts = [(1, [*pieces, *passage]), (2, [*before, *passage, *prose(20)])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    (found,) = shared_passages.shared_passages(docs).collect()
    assert (found.doc, found.start, found.end, found.first_doc, found.first_start, found.first_end) == (2, 50, 110, 1, len(pieces), len(pieces) + 60)
