"""SimHash fingerprints and links against a plain reading of their definition."""

from __future__ import annotations

import numpy as np
import xxhash

from ccikit.llm.simhash import close_links, divide, fingerprint, keep_one_of_each, near_duplicates
from ccikit.llm.workspace import Workspace


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(codes, reach=3):
    found = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i in range(len(codes)):
            for j in range(len(codes)):
                if (codes[i] ^ codes[j]).bit_count() <= reach and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


TEXTS = [None, "", " \n\t", "one", "ONE", "one two", "É é É", "a b c d e f g", "a  b\nc d e f g",
         "nbsp stays in words here", "x " * 5000, "w" * 50_000]


def test_fingerprints_follow_the_definition():
    for text in TEXTS:
        assert fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_links_join_what_chains_of_close_codes_join():
    rng = np.random.default_rng(1)
    codes = [int(x) for x in rng.integers(0, 2**63, 900)]
    for _ in range(900):  # chains and dense groups of near copies
        codes.append(codes[rng.integers(len(codes))] ^ int(sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 4), False))))
    codes = np.unique(np.array(codes, np.uint64))
    a, b = close_links(codes, 3)
    parent = list(range(len(codes)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        parent[max(root(x), root(y))] = min(root(x), root(y))
    near = np.bitwise_count(codes[:, None] ^ codes) <= 3
    seen = np.full(len(codes), -1)
    for start in range(len(codes)):
        todo = [start] if seen[start] < 0 else []
        while todo:
            x = todo.pop()
            if seen[x] < 0:
                seen[x] = start
                todo += np.flatnonzero(near[x] & (seen < 0)).tolist()
    assert [root(i) for i in range(len(codes))] == seen.tolist()


def test_components_over_small_shards(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(150)]
    texts += [t + " tail" for t in texts[:40]] + texts[:30] + TEXTS
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    codes = [plain_fingerprint(t) for _, t in rows]
    expected = [3 * i for i in plain_components(codes)]
    docs = spark.createDataFrame([(*r, "other", "x") for r in rows], "doc_id long, text string, fingerprint string, component string")
    got = {r.doc_id: r for r in near_duplicates(docs, shard_size=40).collect()}
    assert len(got) == len(rows)
    assert [got[i].component_id for i, _ in rows] == expected
    assert [got[i].fingerprint for i, _ in rows] == [f"{c:016x}" for c in codes]
    kept = {r.doc_id for r in keep_one_of_each(docs).collect()}
    assert kept == set(expected)


def test_shards_stay_small_as_rows_grow(spark):
    rng = np.random.default_rng(8)
    largest = []
    for n in (3_000, 30_000):
        codes = rng.integers(-2**63, 2**63, n)
        codes[n // 2:] = codes[:n - n // 2] ^ (1 << rng.integers(0, 63, n - n // 2))
        classes = spark.createDataFrame([(int(c), i) for i, c in enumerate(codes)], "fingerprint long, first_doc long").repartition(4)
        shards = divide(classes, Workspace(spark, "simhash"), 3, 500, sample_rows=512).toPandas()
        assert not shards.whole.any()
        largest.append(shards.groupby("shard").size().max())
        held = shards.groupby("first_doc").shard.agg(set)
        assert len(held) == n and all(held[i] & held[i + n // 2] for i in range(n - n // 2))
    assert max(largest) <= 1000


def test_a_shard_that_cannot_be_divided_stays_whole(spark):
    codes = [sum(1 << b for b in range(12) if i >> b & 1) & 0b111 | (i >> 3 & 1) << 40 for i in range(16)] * 40
    classes = spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "fingerprint long, first_doc long")
    shards = divide(classes, Workspace(spark, "simhash"), 3, 50)
    assert shards.count() == shards.select("first_doc").distinct().count() == len(codes)


def test_missing_ids_and_empty_table(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "only without an id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert near_duplicates(docs.limit(0)).count() == 0
