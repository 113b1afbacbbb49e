"""Repeated passages against a plain search for every run of bytes."""

from __future__ import annotations

import random

import pytest

from ccikit.llm import substrings
from ccikit.llm.substrings import remove_repeats, without_repeats


def plain_removal(rows, length=50):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1 if doc is not None else 0):
            run = data[i:i + length]
            first[run] = min(doc, first.get(run, doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1 if doc is not None else 0):
            if first[data[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def made_up_texts():
    random.seed(8)
    word = lambda: "".join(random.choices("abcdé \n", k=random.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(random.randint(8, 60)) for _ in range(12)]
    rows = []
    for i in range(260):
        parts = [text(random.randint(0, 30))]
        for _ in range(random.randint(0, 3)):
            passage = random.choice(passages)
            a = random.randint(0, len(passage) // 2)
            parts += [passage[a:random.randint(a, len(passage))], text(random.randint(0, 12))]
        rows.append((random.randint(0, 10_000) * 2, "".join(parts)))
    rows += [(1, "a" * 3000), (3, "b" + "a" * 400), (5, "xy" * 900), (7, "xy" * 30 + "z"), (9, None), (11, ""), (13, "a" * 49),
             (15, "\x00" * 200), (17, "q" + "\x00" * 60), (19, rows[0][1]), (21, rows[0][1] + "!"), (21, rows[0][1] + "!"), (None, rows[0][1]), (None, "a" * 60)]
    return rows


def test_removal_equals_a_plain_search(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, pack string").repartition(5)
    got = sorted(((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(docs, group_bytes=3000).collect()), key=str)
    assert got == plain_removal(rows)


@pytest.mark.parametrize("in_pack, in_all", [(0, 1 << 14), (6, 1 << 14), (64, 5), (6, 20)])
def test_crowded_anchors_are_compared_run_by_run(spark, in_pack, in_all):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted(((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(docs, crowded_in_pack=in_pack, crowded_in_all=in_all).collect()), key=str)
    assert got == plain_removal(rows)


def test_anchors_do_not_depend_on_slices(monkeypatch):
    pack = substrings.Pack.of([(0, i, t.encode()) for i, (_, t) in enumerate(made_up_texts()) if t], 50)
    whole = pack.anchors()
    for size in (97, 1000, 4096):
        monkeypatch.setattr(substrings, "SLICE", size)
        assert (pack.anchors() == whole).all()


def test_cleaned_documents(spark):
    passage = "A passage that several documents share, in full and to the letter, é and all."
    rows = [(1, "one " + passage, "s", 0), (2, passage + " two", "s", 0), (3, passage, "s", 0), (4, None, "s", 0), (5, "own", None, 0)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long"))
    assert got.columns == ["doc_id", "text", "source", "n_chars"]
    assert {r.doc_id: (r.text, r.n_chars) for r in got.collect()} == {1: ("one " + passage, 4 + len(passage)), 2: (" two", 4), 5: ("own", 3)}
    assert without_repeats(got.limit(0)).count() == 0
