"""All stages together on documents whose fate is known."""

from __future__ import annotations

import random

import corpus_pipeline
from ccikit.llm.decontamination import without_benchmark
from ccikit.llm.language import with_known_language
from ccikit.llm.mixing import mixed_documents
from ccikit.llm.simhash import keep_one_of_each
from ccikit.llm.substrings import without_repeats


def test_stages_take_effect(spark, tmp_path):
    random.seed(12)
    text = lambda n: " ".join("".join(random.choices("abcdefghij", k=random.randint(2, 8))) for _ in range(n))
    own = [text(80) for _ in range(40)]
    leak, passage = text(14), text(60)
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(own)]
    rows += [(100, own[3], "en", "s0", 0), (101, "12345 !!", None, "s0", 0), (102, None, "en", "s1", 0), (103, text(50) + " " + leak, "en", "s1", 0),
             (104, text(40) + " " + passage, "en", "s0", 0), (105, passage + " " + text(40), "en", None, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        docs.write.parquet(f"{tmp_path}/stage{k}")
        docs = spark.read.parquet(f"{tmp_path}/stage{k}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    everything = {r[0] for r in rows}
    assert set(kept["language"]) == everything - {101, 102}
    assert set(kept["near_duplicates"]) == everything - {100, 101, 102}
    assert passage in kept["repeated_passages"][104] and passage not in kept["repeated_passages"][105]
    assert set(kept["decontamination"]) == everything - {100, 101, 102, 103}
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == documents.columns and {r.doc_id for r in mix.collect()} <= set(kept["decontamination"])


def test_rows_that_share_an_id_or_have_none(spark):
    leak = "one two three four five six seven eight nine ten"
    rows = [(1, "clean text", "en", "a"), (1, leak, "en", "a"), (None, leak, "en", "a"), (None, "more clean text", "en", "b"), (1, "12 !", "en", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    texts = lambda df: sorted(r.text for r in df.collect())
    assert texts(without_benchmark(documents, benchmark)) == ["12 !", "clean text", "more clean text"]
    letters = [(None if k % 2 else k, "the cat and the dog", "en", "a") for k in range(20)]
    known = with_known_language(documents.unionAll(spark.createDataFrame(letters, documents.schema)))
    assert known.count() == len(letters) + 4 and "12 !" not in texts(known)
    mix = mixed_documents(documents, weights=[1], volume=2, max_repeat=2)
    assert texts(mix) == sorted(2 * [r[1] for r in rows])


def test_without_labels_every_text_stays(spark):
    texts = [(k, f"the cat and the dog number {k}", None) for k in range(20)] + [(50, "17 + 4", None)]
    kept = with_known_language(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    assert sorted(tuple(r) for r in kept.collect()) == texts[:20]


def test_missing_languages_are_filled_in(spark):
    samples = {"en": "the cat and the dog with this thing", "de": "der Hund und die Katze mit dem Ding"}
    rows = [(k, f"{samples[lang]} {k}", lang) for k in range(60) for lang in samples] + [(100, samples["de"], None), (None, samples["en"], None)]
    kept = with_known_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(kept) == len(rows) and {(r.doc_id, r.lang) for r in kept if r.doc_id in (None, 100)} == {(None, "en"), (100, "de")}


def test_stages_tell_apart_rows_with_the_same_or_no_id(spark):
    random.seed(13)
    text = lambda n: " ".join("".join(random.choices("abcdefghij", k=random.randint(2, 8))) for _ in range(n))
    copy, passage = text(60), text(20)
    # The column _row is the input's own and must come through unchanged.
    rows = [(7, copy, "en", "a", "r0"), (7, text(60), "de", "b", "r1"), (None, copy, "fr", "c", "r2"), (None, text(60), "es", "d", "r3"), (3, copy, "en", "e", "r4"),
            (3, copy, "en", "e", "r5"), (None, text(9) + " " + passage, "it", "f", "r6"), (9, text(9) + " " + passage, "nl", "g", "r7"), (2, passage, "pt", "h", "r8")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row string")
    kept = sorted(tuple(r) for r in keep_one_of_each(documents).select("_row", "doc_id", "lang", "source", "text").collect())
    one = {r[0] for r in kept} & {"r4", "r5"}
    assert len(one) == 1 and [r[0] for r in kept] == sorted({"r1", "r3", "r6", "r7", "r8"} | one)
    cut = {r._row: r for r in without_repeats(documents).collect()}
    for doc_id, old, lang, source, name in rows:
        assert name not in cut or (cut[name].doc_id, cut[name].lang, cut[name].source) == (doc_id, lang, source)
    assert set(cut) == {f"r{k}" for k in range(9)} - {"r0"} and passage not in cut["r7"].text and passage in cut["r6"].text
