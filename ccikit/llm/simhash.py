"""Near-duplicate documents by SimHash fingerprints, linked through a vantage-point tree.

A fingerprint holds one bit per position in which most shingle hashes agree, so similar
texts differ in few bits. A tree of vantage points divides the distinct fingerprints:
at each node those within ``radius`` bits of a vantage point go inside, those beyond it
outside, and those up to ``max_distance`` past the border go both ways. By the triangle
inequality every close pair then meets in at least one shard, and nothing else needs
comparing. Shards that are still too large get trees of their own, and every shard is
divided further in the same way where it is compared, down to small blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .words import spaced_words
from .workspace import Workspace

HASH_SEED = 42
SAMPLE = 8192
BLOCK = 256
GROUP_LOTS = 32


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no words.

    A text of fewer words than a shingle counts as one shingle. A bit is set if it is
    set in over half of the shingles' XXH64 hashes, repeated shingles included.
    """
    words = spaced_words(text)
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    if len(words) < shingle_words:
        columns = [[w] for w in words]
    n = len(columns[-1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in map(b" ".join, zip(*columns))), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 65536):
        part = hashes[start:start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
        yield pa.record_batch([batch.column(0), pa.array(codes.view(np.int64))], names=["doc_id", "fingerprint"])


def _split(codes: np.ndarray, vantage: np.uint64, reach: int) -> tuple[int, float, np.ndarray]:
    """The radius around ``vantage`` that leaves the smaller larger side, that side's share, the distances."""
    far = np.bitwise_count(codes ^ vantage)
    below = np.cumsum(np.bincount(far, minlength=65 + reach))
    larger = np.maximum(below[reach:65 + reach], len(codes) - below[:65])
    radius = int(np.argmin(larger))
    return radius, float(larger[radius]) / len(codes), far


def build_tree(sample: np.ndarray, total: int, leaf_size: int, reach: int, seed: int = 7):
    """Nested (vantage point, radius, inside, outside), with shard numbers as leaves.

    Built from a sample; ``total`` fingerprints are expected to be divided into shards
    of about ``leaf_size``. A node whose points cannot be told apart stays one shard.
    """
    rng = np.random.default_rng(seed)
    scale, leaves = total / max(1, len(sample)), iter(range(1 << 60))

    def grow(codes: np.ndarray):
        if len(codes) * scale <= leaf_size or len(codes) < 16:
            return next(leaves)
        tried = [(*_split(codes, v, reach), v) for v in rng.choice(codes, 8)]
        radius, share, far, vantage = min(tried, key=lambda x: x[1])
        if share > 0.9:
            return next(leaves)
        return vantage, radius, grow(codes[far <= radius + reach]), grow(codes[far > radius])

    return grow(sample)


def _shards(tree, codes: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard's number with the positions in ``codes`` that belong there."""
    todo = [(tree, np.arange(len(codes)))]
    while todo:
        node, rows = todo.pop()
        if not isinstance(node, tuple):
            yield node, rows
            continue
        vantage, radius, inside, outside = node
        far = np.bitwise_count(codes[rows] ^ vantage)
        todo += [(inside, rows[far <= radius + reach]), (outside, rows[far > radius])]


def _deal(batches: Iterable[pa.RecordBatch], tree, reach: int) -> Iterator[pa.RecordBatch]:
    """Each row once for every part of its shard that it belongs to; ``whole`` if the tree has but one."""
    for batch in batches:
        for part, rows in _shards(tree, batch.column("fingerprint").to_numpy().view(np.uint64), reach):
            if len(rows):
                own = batch.select(["shard", "fingerprint", "first_doc"]).take(pa.array(rows))
                yield pa.record_batch([*own.columns, pa.array(np.full(len(rows), part)), pa.array(np.full(len(rows), not isinstance(tree, tuple)))],
                                      names=[*own.schema.names, "part", "whole"])


def divide(classes: DataFrame, work: Workspace, reach: int, shard_size: int, sample_rows: int = SAMPLE) -> DataFrame:
    """(shard, fingerprint, first_doc, whole): overlapping shards of ``classes`` (fingerprint, first_doc).

    Fingerprints that differ in at most ``reach`` bits meet in at least one shard. The first
    tree is built from ``sample_rows`` of all fingerprints. A shard of more than twice
    ``shard_size`` rows then gets a tree from as many of its own, which its rows stream
    through, and so on until every shard is small or, if ``whole``, cannot be divided.
    """
    total = classes.count()
    sample = classes.sample(fraction=min(0.125, sample_rows / max(1, total)), seed=11).select("fingerprint").collect()
    tree = build_tree(np.array([r[0] for r in sample], np.int64).view(np.uint64), total, shard_size, reach)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _deal(batches, tree, reach)

    def deal_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, first, size = iter(batches), [], 0
        while size < sample_rows and (batch := next(batches, None)) is not None:
            first.append(batch)
            size += len(batch)
        codes = np.concatenate([b.column("fingerprint").to_numpy() for b in first])[:sample_rows].view(np.uint64)
        own = build_tree(codes, first[0].column("n")[0].as_py(), shard_size, reach)
        yield from _deal(chain(first, batches), own, reach)

    dealt = "shard long, fingerprint long, first_doc long, part long, whole boolean"
    # Should two shards get the same number they are compared as one, which finds the same links.
    numbered = lambda rows: work.store(rows.select(F.xxhash64("shard", "part").alias("shard"), "fingerprint", "first_doc", "whole"), "shards")
    shards = numbered(classes.select(F.lit(0).cast("long").alias("shard"), "fingerprint", "first_doc").mapInArrow(deal, dealt))
    done = []
    while True:
        large = work.store(shards.where("NOT whole").groupBy("shard").agg(F.count("*").alias("n"))
                           .where(F.col("n") > 2 * shard_size), "large")
        done.append(shards.join(large, "shard", "left_anti"))
        if large.isEmpty():
            break
        shards = numbered(shards.join(large, "shard").groupBy("shard").applyInArrow(deal_again, dealt))
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionAll(more)
    return rows


def _block_links(codes: np.ndarray, rows: np.ndarray, reach: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is close within one block, at most one for each row."""
    if len(rows) <= 2 * BLOCK:
        own = codes[rows]
        rows = rows[(np.bitwise_count(own[:, None] ^ own) <= reach).sum(axis=1) > 1]
    found = []
    while len(rows):
        start, rows = rows[0], rows[1:]
        queue = [start]
        while queue and len(rows):
            near = np.bitwise_count(codes[rows] ^ codes[queue.pop()]) <= reach
            if near.any():
                hits, rows = rows[near], rows[~near]
                found.append((np.full(len(hits), start), hits))
                queue.extend(hits)
    return found


def close_links(codes: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of links that join exactly what chains of close codes join."""
    rng = np.random.default_rng(len(codes))
    found, todo = [], [np.arange(len(codes))]
    while todo:
        rows = todo.pop()
        share = 1.0
        if len(rows) > BLOCK:
            own = codes[rows]
            for vantage in rng.choice(own, 4):
                radius, share, far = _split(own, vantage, reach)
                if share <= 0.75:
                    break
        if share > 0.9:
            found += _block_links(codes, rows, reach)
        else:
            todo += [rows[far <= radius + reach], rows[far > radius]]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*found)], axis=1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                    shard_size: int = 50_000) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest doc_id reachable over links. A null or empty text has
    fingerprint 0 and is linked like any other. A row without a doc_id takes part in no
    link of its own and gets the component of its fingerprint, null if it has none.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "simhash")
    reach = max_distance

    def take(batches):
        yield from _fingerprints(batches, shingle_words)

    marked = work.store(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
                        .mapInArrow(take, "doc_id long, fingerprint long"), "fingerprints")
    classes = work.store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "classes")
    def link(shard: pa.Table) -> pa.Table:
        docs = shard.column("first_doc").to_numpy()
        a, b = close_links(shard.column("fingerprint").to_numpy().view(np.uint64), reach)
        return pa.table({"a": docs[a], "b": docs[b]})

    links = (divide(classes.where("first_doc IS NOT NULL"), work, reach, shard_size)
             .groupBy("shard").applyInArrow(link, "a long, b long"))
    joined = connected_components(links, work)
    members = work.store(classes.join(joined, classes.first_doc == joined.node, "left")
                         .select("fingerprint", F.coalesce("component", "first_doc").alias("component_id")), "members")
    return (marked.join(members, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(documents: DataFrame, **options) -> DataFrame:
    """The documents without all near-duplicates but one of each group: that with the smallest doc_id.

    Each row stands for itself, whatever its doc_id: of rows that share the smallest one, one
    stays, and a row without a doc_id stays only where no row of its group has one.
    """
    work = Workspace(documents.sparkSession, "simhash")
    numbered, row = work.number_rows(documents, "rows")
    found = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), **options).select(F.col("doc_id").alias("row"), "component_id")
    ids = numbered.select(F.col(row).alias("row"), "doc_id")
    members = work.store(found.join(ids, "row"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))["row"]
    # A group may be a large part of all rows: its rows meet the one that stays in lots.
    firsts = (members.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
              .select("component_id", "first", F.explode(F.sequence(F.lit(0), F.lit(GROUP_LOTS - 1))).alias("lot")))
    spare = (members.withColumn("lot", F.pmod(F.xxhash64("row"), F.lit(GROUP_LOTS)).cast("int")).join(firsts, ["component_id", "lot"])
             .where("row <> first").select(F.col("row").alias(row)))
    return numbered.join(spare, row, "left_anti").select(*documents.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
