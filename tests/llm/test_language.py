"""Language identification: held-out accuracy, odd texts and n-gram counts."""

from __future__ import annotations

import pytest

from ccikit.llm.language import document_languages, gram_counts, identify_languages, train_language_model, with_known_language


def test_held_out_accuracy(spark, sf001):
    got = document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = got.join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    held = [r for r in rows if r.held_out and r.lang]
    assert len(held) > 200
    assert sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_long_texts_are_counted_whole():
    text = "aÉz " * 150_000
    counts = gram_counts(text)
    assert counts.sum() == 3 * len(text) - 3
    assert set(counts.nonzero()[0]) == set(gram_counts("aéz aéz").nonzero()[0])


def test_odd_rows(spark):
    rows = [(i, "the cat and the dog" if i % 2 else "der hund und die katze", "en" if i % 2 else "de", i) for i in range(60)]
    rows += [(100, None, "en", 0), (101, "", None, 0), (102, "123 !?", "de", 0), (None, "the dog", "en", 0), (103, "THE DOG and the", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in identify_languages(docs, train_language_model(docs)).collect()}
    assert len(got) == len(rows)
    assert [got[i].lang_pred for i in (0, 1, 100, 101, 102, 103)] == ["de", "en", "und", "und", "und", "en"]
    assert {r.doc_id for r in with_known_language(docs).collect()} == {*range(60), None, 103}
    nothing = identify_languages(docs, train_language_model(docs.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {"und"} and max(r.score for r in nothing) == pytest.approx(0)
    assert with_known_language(docs.limit(0)).count() == 0
