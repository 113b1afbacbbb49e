"""Every order of the filters against applying them one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

from ccikit.llm.filters import audit_text_filters


def plain_failures(rows):
    out = {}
    for k, (doc, text, _) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": smaller}
        out[k] = {name for name, failed in tests.items() if failed}
    return out


def plain_audit(rows, good, toxic):
    failures, out, shapley = plain_failures(rows), {}, {}
    for part in {r[2] or "" for r in rows}:
        members = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [k for k in left if name in failures[k]]
                redundant = sum(name in failures[k] for k in members) - len(gone)
                left = [k for k in left if name not in failures[k]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), redundant, sum(failures[k] == {name} for k in members),
                                                   sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone)]
    return {key: (*v, shapley[key[0], key[1][key[2] - 1]]) for key, v in out.items()}


def test_every_order_equals_filtering_in_turn(spark):
    random.seed(9)
    # Made-up texts: few or many words, repeats, capitals, symbols and copies; ids missing or shared.
    text = lambda: " ".join(random.choices(["w%d" % k for k in range(random.choice([5, 400]))] + ["UP"] * random.choice([0, 90]) + ["a|b"] * random.choice([0, 0, 9]),
                                           k=random.choice([10, 49, 50, 80])))
    texts = [text() for _ in range(60)] + [None, "", " \t", "É" * 60]
    rows = [(k, random.choice(texts), random.choice(["x", "y", None, ""])) for k in range(160)]
    rows += [(None, texts[0], "x"), (None, texts[0], "z"), (3, texts[1], "x"), (3, texts[1], "x"), (900, rows[0][1], "only a copy")]
    good, toxic = set(range(0, 160, 2)), {1, 2, 3, 900}
    labels = [(d, int(d in good), int(d in toxic), "extra") for d in good | toxic | {5000}] + [(None, 1, 1, ""), (7, None, None, "")]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, row string")
    found = audit_text_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part string"))
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in found.collect()}
    assert got == plain_audit(rows, good, toxic)


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_text_filters(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
