"""Embedding links against all pairs, and the recall of the index."""

from __future__ import annotations

import math

import numpy as np

from ccikit.llm import embeddings
from ccikit.llm.embeddings import ProductIndex, index_size, near_duplicates


def plain_links(rows):
    ok = [label is not None and bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v, label in rows]
    links = {i: set() for i in range(len(rows))}
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows[:i]):
            if ok[i] and ok[j] and la == lb and len(a) == len(b):
                x, y = np.array(a, float), np.array(b, float)
                if x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.98:
                    links[i].add(j)
                    links[j].add(i)
    out = []
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        smallest = min(rows[k][0] for k in seen)
        out.append((rows[i][0], len(links[i]), smallest, smallest == rows[i][0]))
    return sorted(out)


def made_up_vectors(n, width, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        if rows and rng.random() < 0.5:  # near a former one, at a cosine around the limit
            v = np.array(rows[rng.integers(len(rows))][1]) * rng.uniform(0.5, 3)
            v = v + rng.normal(size=width) * np.linalg.norm(v) / math.sqrt(width) * rng.choice([0.0, 0.1, 0.19, 0.22])
        else:
            v = rng.normal(size=width)
        rows.append((i * 2 + 1, [float(np.float32(x)) for x in v], int(rng.integers(3))))
    return rows


SCHEMA = "vec_id long, embedding array<float>, label int"


def test_all_links_are_found(spark, monkeypatch):
    rows = made_up_vectors(500, 16)
    rows += [(2000 + i, v, label) for i, (v, label) in enumerate([
        (None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] + [1.0] * 15, 1), ([None] + [1.0] * 15, 1), ([math.inf] * 16, 1),
        ([1.0] * 16, None), ([1.0] * 16, None), ([1.0] * 5, 1), ([2.0] * 5, 1), (rows[0][1], rows[0][2]), ([-0.0, 1.0], 2), ([0.0, 1.0], 2)])]
    monkeypatch.setattr(embeddings, "PIECE_ROWS", 20)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), lists=8, margin=1.0)
    assert sorted(map(tuple, got.collect())) == plain_links(rows)


def test_recall_with_the_usual_probes(spark):
    rows = made_up_vectors(1500, 64, seed=4)
    expected = sum(r[1] for r in plain_links(rows))
    found = sum(r.n_links for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert 0.99 * expected <= found <= expected


def test_comparisons_per_vector_stay_level_as_a_label_grows(monkeypatch):
    monkeypatch.setattr(embeddings, "PIECE_ROWS", 200)
    rng = np.random.default_rng(3)
    compared = []
    for n in (6_400, 64_000):  # ten times the topics, each of like size
        topics = rng.normal(size=(n // 40, 32))
        vectors = topics[rng.integers(len(topics), size=n)] + rng.normal(size=(n, 32)) * 0.15
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        lists, sample = index_size(n, 32, 64)
        index = ProductIndex(vectors[:sample], lists, 8)
        held = np.bincount(embeddings._nearest(vectors, index.centres), minlength=len(index.centres))
        compared.append((index.probes(vectors[:500], 0.2 * 0.5) @ held).mean())
    assert compared[1] < 2 * compared[0]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in near_duplicates(spark.createDataFrame([(3, None, 1)], SCHEMA)).collect()] == [(3, 0, 3, True)]
