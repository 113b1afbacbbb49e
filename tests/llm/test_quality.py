"""Quality classification: held-out accuracy and odd rows."""

from __future__ import annotations

import random

from ccikit.llm.quality import score_quality, text_features, train_quality_model


def made_up_documents(n):
    """Documents with labels; junk has odd marks, toxic ones an invented slur."""
    random.seed(9)
    for i in range(n):
        words = random.choices([f"w{k}" for k in range(80)], k=random.randint(5, 60))
        good, toxic = i % 4 != 0, i % 7 == 0
        if not good:
            words = [w + "###" for w in words]
        if toxic:
            words.insert(random.randrange(len(words)), "zorgblat" + random.choice(["", "s", "ish"]))
        yield i, " ".join(words), f"src{i % 5}", "en", int(good), int(toxic)


def test_unlabelled_documents_are_told_apart(spark):
    rows = list(made_up_documents(1600))
    schema = "doc_id long, text string, source string, lang string, quality int, toxic int"
    docs = spark.createDataFrame(rows, schema)
    models = train_quality_model(docs, docs.where("doc_id < 1000").select("doc_id", "quality", "toxic"))
    got = {r.doc_id: r for r in score_quality(docs, models).collect()}
    assert len(got) == 1600
    held = rows[1000:]
    assert sum((got[r[0]].score >= 0.5) == bool(r[4]) for r in held) > 0.97 * len(held)
    assert sum((got[r[0]].toxicity >= 0.5) == bool(r[5]) for r in held) > 0.97 * len(held)
    assert all(got[r[0]].keep == (got[r[0]].score >= 0.5 and got[r[0]].toxicity < 0.5) for r in rows)


def test_rare_words_without_labels_are_learned(spark):
    random.seed(4)
    words = [f"w{k}" for k in range(60)]
    rows = []
    for i in range(14_000):
        bad = i < 300 or i % 500 == 0
        text = random.choices(words, k=12) + (["junk###"] if bad and i < 1000 else ["flimflam"] if bad else [])
        rows.append((i, " ".join(text), "spam" if bad else f"s{i % 3}", "en"))
    schema = "doc_id long, text string, source string, lang string"
    labels = spark.createDataFrame([(r[0], int(r[2] != "spam"), None) for r in rows[:1000]], "doc_id long, quality int, toxic int")
    models = train_quality_model(spark.createDataFrame(rows, schema), labels)
    fresh = [(k, " ".join(random.choices(words, k=12) + ["flimflam"] * (k % 2)), "s1", "en") for k in range(100)]
    view = models["quality"].text
    odds = [float(view[text_features(r[1].encode())].sum() + view[-1]) for r in fresh]
    assert sum((x < 0) == bool(r[0] % 2) for x, r in zip(odds, fresh)) > 0.9 * len(fresh)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "a", "en"), (None, "x " * 90_000, "a", None), (2, "", "a", "en")],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1, None), (2, 0, None), (2, 0, None), (9, None, 1)], "doc_id long, quality int, toxic int")
    models = train_quality_model(docs, labels)
    assert set(models) == {"quality"}
    got = score_quality(docs, models).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 and r.toxicity is None for r in got)
    nothing = score_quality(docs, train_quality_model(docs.limit(0), labels.limit(0))).collect()
    assert all(r.keep and r.score is None for r in nothing)
    assert len(text_features(None)) == 1
