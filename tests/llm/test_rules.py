"""Quality rules against plain counting, and on made-up prose and junk."""

from __future__ import annotations

import random
import re
from collections import Counter

from ccikit.llm.rules import judge_documents


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_counts_equal_plain_counting(spark):
    random.seed(5)
    # Made-up texts with repeated runs, lines, odd spaces and characters beyond the basic plane.
    pieces = ["a", "b", "c d", "e#", "<f>", "\n", "\n\n", " \t", " x", "😀y", "ß", "g\rh", "A1", "\x0b", "a b c d e f g h i\n"]
    texts = ["", None, " \n ", "one", "same line\nsame line\n same line", "w " * 9, "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x" * 100_000]
    texts += [" ".join(random.choices(pieces, k=random.randint(1, 60))) for _ in range(150)]
    rows = [(k if k % 9 else None, t, "en" if k % 4 else None, "kept") for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, shares string")
    found = judge_documents(documents, least_total=10**6)
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found.collect()]
    assert sorted(got, key=str) == sorted(((r[0], *plain_counts(r[1])) for r in rows), key=str)
    assert found.where("kept = base_failed").count() == 0  # too few words to know any language
    assert judge_documents(documents.limit(0)).count() == 0


def test_texts_far_from_their_language_go(spark):
    random.seed(6)
    common, rare = ["the", "of", "and", "to", "in", "is"], ["".join(random.choices("abcdefgh", k=7)) for _ in range(3000)]
    prose = lambda n: " ".join(random.choice(common) if random.random() < 0.4 else random.choice(rare) for _ in range(n)).capitalize() + "."
    rows = [(k, prose(random.randint(60, 300)), "en") for k in range(120)]
    junk = [prose(150).upper(), " | ".join(prose(150).split()), " ".join(random.choices(rare, k=150)), "17 203 9 " * 60 + prose(60)]
    rows += [(1000 + k, t, "en") for k, t in enumerate(junk)] + [(2000, prose(25).upper(), "en"), (2001, prose(100), None), (2002, prose(100), "xx")]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), least_words=50)
    kept = {r.doc_id for r in found.where("kept").collect()}
    assert kept == {r[0] for r in rows} - {1000, 1001, 1002, 1003}  # 25 words are too few to judge 2000 by
    assert found.where("class_distance NOT BETWEEN 0 AND 1 OR word_distance NOT BETWEEN 0 AND 1").count() == 0
