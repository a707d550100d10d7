"""Each stage of the corpus pipeline on made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "score", "lang_pred", "entities", "kept", "quality"]


def prose(seed: int, words: int = 90) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("ba ke lo mi nu ra so ti".split()) + rng.choice("ran lim tos ner vek dul".split()) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    copy = prose(1)
    texts = [(1, copy), (2, copy), (3, copy + " end"), (4, prose(4)), (4, prose(4)), (5, None), (6, ""), (None, prose(7)), (None, prose(7)), (None, copy),
             (8, "#$%| " * 80), (9, prose(9) + " Write to ann.lee@corp.example today.")]  # the address is made up for the test
    rows = [(i, t, "xx", "s", len(t or ""), 0.5, "p", "e", "k", "q") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score double, "
                                       "lang_pred string, entities string, kept string, quality string")


def ids(df) -> list:
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_quality_stage(spark, docs):
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert kept.columns == COLUMNS and ids(kept) == [1, 2, 3, 4, 4, 9, None, None, None]
    assert {(r.kept, r.quality) for r in kept.collect()} == {("k", "q")}


def test_language_stage(spark, docs):
    kept = corpus_pipeline.language_id(spark, docs, "")
    assert kept.columns == COLUMNS and {(r.lang, r.score, r.lang_pred) for r in kept.collect()} == {("xx", 0.5, "p")}
    assert ids(kept) == [1, 2, 3, 4, 4, 9, None, None, None]


def test_join_stage_keeps_one_of_each_group(spark, docs):
    kept = corpus_pipeline.ngram_jaccard_join(spark, docs, "")
    assert kept.columns == COLUMNS and ids(kept) == [1, 4, 5, 6, 8, 9, None, None]


def test_surrogate_stage(spark, docs):
    kept = corpus_pipeline.pii(spark, docs, "")
    rows = kept.collect()
    assert kept.columns == COLUMNS and len(rows) == docs.count() and {r.entities for r in rows} == {"e"}
    changed = next(r for r in rows if r.doc_id == 9)
    assert "ann.lee" not in changed.text and changed.n_chars == len(changed.text)
    assert next(r for r in rows if r.doc_id == 1).text == prose(1)


def test_stages_run_on_no_documents(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("doc_id < 0"), "").count() == 0
