"""Licence scans against a plain search for the phrases and the longest known runs."""

from __future__ import annotations

import random
import re

from ccikit.llm.licenses import PHRASES, TEMPLATES, LicenseAutomaton, document_licenses, scan_licenses
from ccikit.llm.words import plain_words


def test_walk_gives_matching_statistics():
    random.seed(2)
    texts = {"x": [" ".join(random.choices("abc", k=random.randint(1, 14))) for _ in range(12)]}
    automaton = LicenseAutomaton({"a b a": "p", "c c": "q"}, texts)
    known = [t.split() for t in texts["x"]] + [["a", "b", "a"], ["c", "c"]]
    runs = {tuple(k[i:j]) for k in known for i in range(len(k)) for j in range(i + 1, len(k) + 1)}
    for _ in range(60):
        words = random.choices("abc", k=40)
        numbers = [automaton.vocabulary[w.encode()] for w in words]
        for place, state, length in automaton.walk(numbers, 0):
            expected = max((n for n in range(1, place + 2) if tuple(words[place - n + 1:place + 1]) in runs), default=0)
            assert length == expected
            ended = {automaton.phrases[k] for size, k in automaton.phrase_at[state] if size <= length}
            assert ended == {p for p in ("a b a", "c c") if words[:place + 1][-len(p.split()):] == p.split()}
            run = words[place - length + 1:place + 1]
            for text, at in automaton.ends[state].items():
                assert known[text][at - length + 1:at + 1] == run


def test_neighbouring_licences_are_told_apart():
    automaton = LicenseAutomaton(PHRASES, TEMPLATES)
    found = lambda text: [s["label"] for s in automaton.scan(text.encode(), 3, 4, 0.8)[2]]
    for label, texts in TEMPLATES.items():
        for text in texts:
            assert found(text) == found(f"see below. {text}. All of it") == [label]
    notice = TEMPLATES["gpl-3"][1]
    assert found(notice.replace("version 3", "version 2")) == ["gpl-2"]
    assert found(notice.replace("program", "library").replace("General", "Lesser General")) == ["lgpl-3"]
    assert found(notice.replace("version 3", "version 9")) == []
    assert found("This work is licensed under a Creative Commons Attribution-Other 4.0 International License") == []
    assert found(f"{notice}. {TEMPLATES['mit'][1]}") == ["gpl-3", "mit"]


def test_short_names_and_identifiers():
    automaton = LicenseAutomaton(PHRASES, TEMPLATES)
    found = lambda text: [s["label"] for s in automaton.scan(text.encode(), 3, 4, 0.8)[2]]
    for text, label in {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: MIT-0": "mit-0", "SPDX-License-Identifier: Apache-2.0": "apache-2",
        "SPDX-License-Identifier: GPL-2.0-only": "gpl-2", "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
        "SPDX-License-Identifier: CC-BY-SA-3.0": "cc-by-sa", "it is GPL-3.0-or-later": "gpl-3", "licensed under the GPLv3": "gpl-3",
        "licensed under the LGPLv2.1": "lgpl-2.1", "under the terms of the MIT license": "mit", "GNU General Public License v3.0": "gpl-3",
        "GNU Lesser General Public License v2.1": "lgpl-2.1", "the Apache License 2.0": "apache-2", "released under CC0": "cc0",
        "Creative Commons Attribution 3.0 Unported License": "cc-by", "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa",
        "CC BY-NC-SA 4.0": "cc-by-nc-sa", "the ISC license": "isc", "The BSD 3-Clause License": "bsd", "Mozilla Public License 2.0": "mpl-2",
    }.items():
        assert found(text) == [label], text
    for text in ("SPDX-License-Identifier: GPL-1.0", "SPDX-License-Identifier: Apache-1.1", "Apache 2.0.54 serves the pages", "the GPL", "a license from the MIT",
                 "Creative Commons Attribution", "SPDX-License-Identifier: MPL-1.1", "Mozilla Public License 1.1", "GNU General Public License v1"):
        assert found(text) == [], text


def test_phrases_and_templates(spark, tmp_path):
    grant = TEMPLATES["mit"][1]
    rows = [
        (1, "Released under the MIT License."), (2, "x under the mit-license under THE MIT license"), (3, None), (4, ""),
        (5, "Licensed under the Apache License, Version 2.0.\nalso CC BY-NC 4.0"), (6, "cc cc by nc nc"), (7, "the and of this work"),
        (8, "start " + grant.replace("free of charge", "wholly free of charge") + " end"), (9, "general public license " * 50),
        (10, "This work is licensed under the GNU General Public License, version 3."), (11, "word " * 50_000 + "cc by nc"),
        (12, "éunder the mit license"), (13, "Permission is hereby granted, said the clerk."), (None, "cc by nc"),
    ]
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, labels string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        words = [w.decode() for w in plain_words(text.encode() if text else None)]
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        r = got[doc]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert [got[d].labels for d in (1, 5, 7, 8, 10, 13)] == ["mit", "apache-2,cc-by-nc", "", "mit", "gpl-3", ""]
    assert got[8].spans[0].start == 1 and re.match("mit", got[8].spans[0].label)
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
