"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import random
import re

from ccikit.llm import decontamination
from ccikit.llm.decontamination import benchmark_matches, without_benchmark


def words_of(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_matches(docs, items, window=10):
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            have = words_of(passage)
            for i in range(max(1, len(have) - window + 1) if have else 0):
                want = have[i:i + window]
                for at in range(len(words) - len(want) + 1):
                    if words[at:at + len(want)] == want:
                        hit.update(range(at, at + len(want)))
                        found |= {item} - {None}
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def made_up_tables():
    random.seed(3)
    vocabulary = ["the", "of", "a", "to", "é", "x1", "B"]
    items = [(i, " ".join(random.choices(vocabulary, k=random.randint(10, 25)))) for i in range(12)]
    items += [(50, "tiny item"), (51, ""), (52, None), (53, "..."), (3, items[4][1]), (None, "no id but two words more")]
    docs = []
    for i in range(120):
        parts = [" ".join(random.choices(vocabulary + ["other"], k=random.randint(0, 40)))]
        if i % 3 == 0:
            passage = items[i % 12][1].split()
            parts.insert(random.randint(0, 1), ", ".join(passage[random.randint(0, 3):]).upper())
        docs.append((i, "\n".join(parts)))
    docs += [(200, None), (201, ""), (202, "a tiny-item here"), (203, "tiny"), (204, "no id but two words more"), (205, "of " * 3000)]
    docs += [(206, "tiny item"), (206, "another text"), (206, "tiny item"), (None, "a tiny item"), (None, None)]
    return docs, items


def as_rows(frame):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in frame.collect()), key=str)


def test_matches_equal_a_plain_search(spark, monkeypatch):
    docs, items = made_up_tables()
    documents = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_matches(docs, items)
    assert as_rows(benchmark_matches(documents, benchmark)) == expected
    clean = [(d, t) for d, t in docs if not plain_matches([(d, t)], items)[0][2]]
    assert sorted(((r.doc_id, r.text) for r in without_benchmark(documents, benchmark).collect()), key=str) == sorted(clean, key=str)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    assert as_rows(benchmark_matches(documents, benchmark)) == expected


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert as_rows(benchmark_matches(documents, nothing)) == [(1, 2, 0, [])]
    assert benchmark_matches(documents.limit(0), nothing).count() == 0
