"""The mix of sources against its targets."""

from __future__ import annotations

from pyspark.sql import functions as F

from ccikit.llm.mixing import UNIT_BITS, copies_at, mix_sources, mixed_documents


def expected_targets(totals, weights=(3, 1, 2), volume=1.5):
    names = sorted(totals, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, volume * sum(totals.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * totals[s]}
        for s in full or open_:
            target[s] = 2 * totals[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), ["b", "a", None, "hot", "hot", "hot"][i % 6], i) for i in range(3000)]
    rows += [(5000, None, "a", 0), (5001, "", "empty source", 0), (5002, "word " * 9000, "hot", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part int")
    got = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    totals, taken = {}, {}
    for r in got:
        totals[r.source] = totals.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.copies <= 2 and r.taken == r.copies * r.size
    targets = expected_targets(totals)
    for r in got:
        assert r.source_size == totals[r.source]
        assert abs(r.target - targets[r.source]) < 1e-6 * (1 + targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= (9000 if source == "hot" else 80)
    again = {(r.doc_id, r.copies) for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.copies) for r in got}
    assert mixed_documents(docs).count() == sum(r.copies for r in got)


def test_everything_repeats_when_the_volume_allows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "c", "y"), (None, "d", None)], "doc_id long, text string, source string")
    assert {r.copies for r in mix_sources(docs, volume=5.0).collect()} == {2}
    assert mix_sources(docs.limit(0)).count() == 0


def test_copies_in_a_source_of_billions_of_documents(spark):
    units, offset = int(1.37 * 2**UNIT_BITS), 12345
    places = [1, 2, 3, 10**6, 2**32, 2**32 + 1, 10**11, 10**11 + 1]
    frame = spark.createDataFrame([(p,) for p in places], "place long")
    got = {r.place: r.copies for r in frame.select("place", copies_at(F.col("place"), F.lit(units), F.lit(offset)).alias("copies")).collect()}
    assert got == {p: (p * units + offset >> UNIT_BITS) - ((p - 1) * units + offset >> UNIT_BITS) for p in places}
