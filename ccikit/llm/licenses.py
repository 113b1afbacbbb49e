"""Finding licences in files with a generalised suffix automaton of licence texts.

The automaton holds every run of words of all templates. Streaming a file through it gives,
at each word, the longest run ending there that some template contains. Long runs that
follow a template's order are chained into spans; a template is recognised when a span
covers enough of it. Exact phrases are read off the same walk.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import plain_words

# Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices, opening sentences and names by which the licences themselves ask to be recognised.
TEMPLATES = {
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "the MIT License",
    ),
    "apache-2": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
    ),
    "mpl-2": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License 2.0",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "the ISC License",
    ),
    "cc0": ("CC0 1.0 Universal", "Creative Commons Zero", "released under CC0", "licensed under CC0"),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
}
# Runs of words that tell a licence from its neighbours; a template that has one is found only with it.
TELLING = {
    "mit": ["MIT License"], "apache-2": ["Apache License, Version 2", "apache.org/licenses"],
    "mpl-2": ["Mozilla Public License, v. 2", "License 2"],
}

for _label, _name, _short, _version in (
        ("gpl-2", "General", "GPL", "2"), ("gpl-3", "General", "GPL", "3"), ("lgpl-2", "Library General", "LGPL", "2"),
        ("lgpl-2.1", "Lesser General", "LGPL", "2.1"), ("lgpl-3", "Lesser General", "LGPL", "3"), ("agpl-3", "Affero General", "AGPL", "3")):
    _full = _version if "." in _version else f"{_version}.0"
    TEMPLATES[_label] = (
        f"This work is licensed under the GNU {_name} Public License, version {_version}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} "
        f"Public License as published by the Free Software Foundation, either version {_version} of the License",
        f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License version {_version} "
        "as published by the Free Software Foundation",
        f"GNU {_name} Public License version {_version}",
        f"GNU {_name} Public License v{_version}",
        f"under the {_short}v{_version}",
        f"{_short}-{_full}-only",
        f"{_short}-{_full}-or-later",
    )
    TELLING[_label] = [f"GNU {_name} Public License", f"version {_version}", f"License v{_version}", f"{_short}-{_full}"]

for _label, _name in (
        ("cc-by", "Attribution"), ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-nd", "Attribution-NoDerivatives"),
        ("cc-by-nc", "Attribution-NonCommercial"), ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
        ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives")):
    TEMPLATES[_label] = tuple(text for version in ("4.0", "3.0", "2.5", "2.0") for text in (
        f"Licensed under {_label} {version}", f"{_label} {version}", f"Creative Commons {_name} {version}",
        f"This work is licensed under a Creative Commons {_name} {version} International License"))
    TELLING[_label] = [f"{start} {version}" for start in (_label, f"Commons {_name}") for version in ("4.0", "3.0", "2.5", "2.0")]

# Identifiers of the SPDX licence list, by label.
SPDX = {
    "mit": ["MIT"], "mit-0": ["MIT-0"], "apache-2": ["Apache-2.0"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "mpl-2": ["MPL-2.0"],
    "isc": ["ISC"], "cc0": ["CC0-1.0"], "unlicense": ["Unlicense"], "gpl-2": ["GPL-2.0"], "gpl-3": ["GPL-3.0"], "lgpl-2": ["LGPL-2.0"],
    "lgpl-2.1": ["LGPL-2.1"], "lgpl-3": ["LGPL-3.0"], "agpl-3": ["AGPL-3.0"],
}
for _label, _names in SPDX.items():
    TEMPLATES[_label] = (*TEMPLATES.get(_label, ()), *(f"SPDX-License-Identifier: {name}" for name in _names))
    TELLING[_label] = [*TELLING.get(_label, ()), *(f"Identifier: {name}" for name in _names)]

FOUND = ("n_words long, places array<struct<start: long, phrase: string>>, "
         "spans array<struct<start: long, end: long, label: string, coverage: double>>")


class LicenseAutomaton:
    """Every run of words of the templates and phrases, with where it stands in them."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, Sequence[str]],
                 telling: Mapping[str, Sequence[str]] = TELLING):
        self.phrases = list(phrases)
        self.labels = [label for label, texts in templates.items() for _ in texts]
        texts = [plain_words(t.encode()) for t in [*(t for ts in templates.values() for t in ts), *phrases]]
        self.sizes = [len(t) for t in texts]
        self.telling: list[set[tuple[int, int]]] = []  # by template, first and last word of the runs that must be found
        for label, words in zip(self.labels, texts):
            runs = [plain_words(t.encode()) for t in telling.get(label, ())]
            self.telling.append({(i, i + len(r) - 1) for r in runs for i in range(len(words)) if words[i:i + len(r)] == r})
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # by text, the last word of one occurrence
        for text, words in enumerate(texts):
            state = 0
            for place, word in enumerate(words):
                state = self._extend(state, self.vocabulary.setdefault(word, len(self.vocabulary) + 1))
                self.ends[state].setdefault(text, place)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            for text, place in self.ends[state].items():
                self.ends[self.link[state]].setdefault(text, place)
        first = len(self.labels)
        self.phrase_at: list[list[tuple[int, int]]] = [[] for _ in self.link]  # (length, phrase) that a state ends with
        for k, words in enumerate(texts[first:]):
            state = 0
            for word in words:
                state = self.next[state][self.vocabulary[word]]
            self.phrase_at[state].append((len(words), k))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.phrase_at[state] = self.phrase_at[state] + self.phrase_at[self.link[state]]
        self.ends = [{t: p for t, p in e.items() if t < first} for e in self.ends]
        self.shortest = min([*self.sizes, 3]) if self.sizes else 1

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the runs that are ``state``'s longest run and ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.ends[copy] = dict(self.ends[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._add(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def walk(self, words: list[int], start: int) -> Iterator[tuple[int, int, int]]:
        """(place, state, length) of the longest known run that ends at each word."""
        state = length = 0
        for place, word in enumerate(words, start):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield place, state, length

    def scan(self, text: bytes | None, least_run: int, largest_gap: int, least_cover: float) -> tuple[int, list, list]:
        """(number of words, phrase places, recognised template spans) of a whole text."""
        words = plain_words(text)
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, numbers > 0, False])).reshape(-1, 2)
        places, runs = [], []
        for start, end in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():
            last = (0, 0, 0)
            for now in self.walk(numbers[start:end].tolist(), start):
                place, state, length = now
                places += [{"start": place - size + 1, "phrase": self.phrases[k]}
                           for size, k in self.phrase_at[state] if size <= length]
                if length <= last[2] and last[2] >= least_run:
                    runs.append(last)
                last = now
            if last[2] >= least_run:
                runs.append(last)
        return len(words), places, self._chain(runs, largest_gap, least_cover) if runs else []

    def _chain(self, runs: list[tuple[int, int, int]], largest_gap: int, least_cover: float) -> list[dict]:
        """Runs of one template, in its order and close together, as spans that cover enough of it.

        Of spans that overlap only the best covered stays, the one with more words if equal.
        """
        open_: dict[int, tuple[int, int, int, int, set]] = {}  # first and last word, last template word, words covered, telling runs
        spans = []

        def close(text: int) -> None:
            start, last, _, covered, told = open_.pop(text)
            if covered >= least_cover * self.sizes[text] and told == self.telling[text]:
                spans.append((min(1.0, covered / self.sizes[text]), covered, start, last + 1, self.labels[text]))

        for place, state, length in runs:
            for text, at in self.ends[state].items():
                chain = open_.get(text)
                if chain and (place - length - chain[1] > largest_gap or at <= chain[2]):
                    close(text)
                    chain = None
                told = {(a, b) for a, b in self.telling[text] if at - length < a and b <= at}
                if chain:
                    fresh = min(length, place - chain[1], at - chain[2])
                    open_[text] = chain[0], place, at, chain[3] + fresh, chain[4] | told
                else:
                    open_[text] = place - length + 1, place, at, length, told
        for text in list(open_):
            close(text)
        kept: list[tuple[int, int, str, float]] = []  # sorted and disjoint
        for coverage, _, start, end, label in sorted(spans, key=lambda s: (-s[0], -s[1], *s[2:])):
            k = bisect_left(kept, (start,))
            if (not k or kept[k - 1][1] <= start) and (k == len(kept) or end <= kept[k][0]):
                kept.insert(k, (start, end, label, coverage))
        return [dict(zip(("start", "end", "label", "coverage"), s)) for s in kept]


def scan_licenses(files: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, Sequence[str]] = TEMPLATES, least_run: int = 3, largest_gap: int = 4,
                  least_cover: float = 0.8) -> DataFrame:
    """Licence phrases and licence texts in every row of ``files`` (doc_id, text).

    Returns doc_id, n_words, places (each place of a phrase, in words) and spans (start, end,
    label and the covered share of the template). A null text has no words. ``least_run``
    is the shortest run of template words that counts, ``largest_gap`` the number of foreign
    words bridged between runs.
    """
    automaton = LicenseAutomaton(phrases, templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("coverage", pa.float64())])
        place = pa.struct([("start", pa.int64()), ("phrase", pa.string())])
        for batch in batches:
            found = defaultdict(list)
            for text in batch.column(1):
                for k, x in enumerate(automaton.scan(text.as_py(), least_run, largest_gap, least_cover)):
                    found[k].append(x)
            yield pa.record_batch([batch.column(0), pa.array(found[0], pa.int64()), pa.array(found[1], pa.list_(place)),
                                   pa.array(found[2], pa.list_(span))], names=["doc_id", "n_words", "places", "spans"])

    return files.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, "doc_id long, " + FOUND)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document of the ``documents`` table.

    ``score`` is 1 where a phrase stands, else the covered share of the best template span.
    """
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    label = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    named = F.transform("places", lambda p: label[p["phrase"]])
    starts = F.transform("places", lambda p: p["start"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    covered = F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, F.transform("spans", lambda s: s["label"]))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(covered).alias("score"), "spans")
