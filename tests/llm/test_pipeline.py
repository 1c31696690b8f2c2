"""The whole preparation of documents, on a small made-up folder of tables."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string"
NOUNS = [a + b for a in ("ship", "gard", "riv", "mount", "lett", "wint", "marb") for b in ("en", "er", "ow", "ing", "al", "ity", "on")]


def prose(draw: random.Random, lines: int = 6) -> str:
    """Sentences of made-up words between common English ones."""
    return "\n".join(" ".join(f"{draw.choice(['the', 'of the', 'and a', 'in'])} {draw.choice(NOUNS)} {draw.choice(NOUNS)}" for _ in range(8)) + "." for _ in range(lines))


def test_stages_take_effect_and_rows_are_whole(spark, tmp_path):
    draw = random.Random(8)
    clean = {i: prose(draw) for i in range(10)}
    question = prose(draw, 1)
    shared = prose(draw, 1)
    rows = {**clean, 20: clean[3].replace("the", "The", 1), 21: clean[4] + "\n" + question, 22: None, 23: "", 24: "$$$ ### |||", 25: prose(draw) + "\n" + shared, 26: prose(draw) + "\n" + shared, None: prose(draw)}
    table = [(i, t, "en", None, None, "x") for i, t in rows.items()]
    spark.createDataFrame([*table, table[0]], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", question), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs.drop("ids") if name.startswith("SentencePiece") else docs, str(tmp_path))
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert not {22, 23, 24} & set(kept["quality rules"]) and {*clean, 25, 26, None} <= set(kept["quality rules"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {*clean, 25, 26, None} - {4} <= set(texts) and 20 not in texts and 21 not in texts
    assert len(kept["SentencePiece encoding"]) == len(texts)
    assert texts[25].endswith(shared) and not texts[26].endswith(shared)


def test_run_writes_every_stage(spark, tmp_path):
    draw = random.Random(9)
    rows = [(i, prose(draw), "en", "s", 1) for i in range(4)]
    fields = "doc_id long, text string, lang string, source string, n_chars long"
    for name, part in (("full", rows), ("empty", [])):
        spark.createDataFrame(part, fields).coalesce(1).write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
        found = corpus_pipeline.run(spark, str(tmp_path / name))
        assert {(r.doc_id, r.text) for r in found.collect()} == {r[:2] for r in part}
        assert set(found.columns) >= {"doc_id", "text", "lang", "source", "n_chars", "ids", "starts"}
