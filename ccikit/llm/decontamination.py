"""Finding benchmark passages in training documents through suffix arrays.

Each task sorts the word suffixes of its share of the documents and looks up every
benchmark suffix by binary search, which yields all places of a passage at once. Only
words that occur in the benchmark can begin or continue a match, so everything else is
cut out before sorting. The benchmark is read in blocks of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .suffixes import sort_by_doubling
from .words import plain_words
from .workspace import Workspace

BLOCK_BYTES = 8 << 20
SHARD_WORDS = 2_000_000
HITS = "doc_id long, n_words long, starts array<long>, lengths array<long>, items array<long>"


class Passages:
    """The distinct windows of a block of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[int | None, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        number = self.vocabulary.setdefault
        for item, text in items:
            words = [number(w, len(self.vocabulary) + 1) for w in plain_words(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owner = owners.setdefault(tuple(words[i:i + window]), set())
                if item is not None:
                    owner.add(item)
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for row, words in zip(self.rows, owners):
            row[:len(words)] = words
        self.owners = [sorted(x) for x in owners.values()]


def find_places(text: np.ndarray, order: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """(first, last + 1): the range in the suffix array ``order`` that starts with each passage."""
    width = passages.rows.shape[1]
    padded = np.r_[text, np.zeros(width, np.int64)]

    def search(after: bool) -> np.ndarray:
        low, high = np.zeros(len(passages.rows), np.int64), np.full(len(passages.rows), len(order))
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            sign, live = np.zeros(len(open_), np.int64), np.arange(len(open_))
            for k in range(width):
                live = live[(sign[live] == 0) & (passages.lengths[open_[live]] > k)]
                if not len(live):
                    break
                sign[live] = np.sign(padded[order[middle[live]] + k] - passages.rows[open_[live], k])
            right = (sign < 0) | (after & (sign == 0))
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low

    return search(False), search(True)


def _search_shard(docs: list[tuple[int | None, int, np.ndarray]], passages: Passages) -> pa.RecordBatch:
    """Matches in a group of documents: (doc_id, number of words, word numbers with 0 for foreign words)."""
    shortest = int(passages.lengths.min()) if len(passages.lengths) else 1
    pieces, origin = [], []
    for k, (_, _, numbers) in enumerate(docs):
        edges = np.flatnonzero(np.diff(np.r_[False, numbers > 0, False]))
        for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= shortest]:
            pieces += [numbers[start:end], np.zeros(1, np.int64)]
            origin.append((k, start, end - start + 1))
    found: list[list] = [[[], [], set()] for _ in docs]
    if pieces and len(passages.rows):
        text = np.concatenate(pieces)
        of, at, sizes = np.array(origin).T
        doc_of = np.repeat(of, sizes)
        word_of = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(at, sizes)
        order = sort_by_doubling(text, passages.rows.shape[1])
        first, last = find_places(text, order, passages)
        for p in np.flatnonzero(last > first):
            places = order[first[p]:last[p]]
            for doc in np.unique(doc_of[places]):
                found[doc][2].update(passages.owners[p])
            for doc, word in zip(doc_of[places].tolist(), word_of[places].tolist()):
                found[doc][0].append(word)
                found[doc][1].append(int(passages.lengths[p]))
    return pa.record_batch([
        pa.array([d[0] for d in docs], pa.int64()), pa.array([d[1] for d in docs], pa.int64()),
        *(pa.array([sorted(f[i]) if i == 2 else f[i] for f in found], pa.list_(pa.int64())) for i in range(3)),
    ], names=["doc_id", "n_words", "starts", "lengths", "items"])


def _find_passages(documents: DataFrame, passages: Passages) -> DataFrame:
    """For every document the places of benchmark passages, in words, and the items they belong to."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, size = passages.vocabulary.get, [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = plain_words(text.as_py())
                docs.append((doc, len(words), np.fromiter(map(known, words, repeat(0)), np.int64, len(words))))
                size += len(words)
                if size >= SHARD_WORDS:
                    yield _search_shard(docs, passages)
                    docs, size = [], 0
        if docs:
            yield _search_shard(docs, passages)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(search, HITS)


def merge_spans(starts, lengths) -> list[tuple[int, int]]:
    """Sorted, disjoint (start, end) runs covered by the given places."""
    runs: list[tuple[int, int]] = []
    for start, length in sorted(zip(starts, lengths)):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], start + length))
        else:
            runs.append((start, start + length))
    return runs


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that repeat ``window`` consecutive words of a benchmark item.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. An item of fewer words
    counts as one window; one without words never matches. Returns one row per document:
    doc_id, n_words, spans (start and end in words), n_hit, longest (words of the longest
    run) and items (ids of the items found, distinct and sorted). A null text has no words;
    an item without an id marks words but is not listed. Rows that
    share a doc_id, or have none, each get a row of their own.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES
    rows = None
    if blocks > 1:  # each block reads every row: numbers tell apart rows that share a doc_id
        work = Workspace(documents.sparkSession, "decontamination")
        numbered = work.store(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "documents")
        documents = numbered.select(F.col("row").alias("doc_id"), "text")
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        part = _find_passages(documents, Passages([(r[0], bytes(r[1])) for r in block], window))
        rows = part if rows is None else rows.unionAll(part)
    if blocks > 1:  # put each row's matches together again
        rows = work.store(rows, "matches").groupBy(F.col("doc_id").alias("row")).agg(F.max("n_words").alias("n_words"), *(
            F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "lengths", "items")))
        rows = (numbered.select("row", F.col("doc_id").cast("long")).join(rows, "row")
                .select("doc_id", "n_words", "starts", "lengths", "items"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, n_words, starts, lengths, found = (c.to_pylist() for c in batch.columns)
            spans = [merge_spans(s, n) for s, n in zip(starts, lengths)]
            sizes = [[b - a for a, b in s] for s in spans]
            yield pa.record_batch([
                pa.array(doc, pa.int64()), pa.array(n_words, pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in s] for s in spans],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array([sum(s) for s in sizes], pa.int64()), pa.array([max(s, default=0) for s in sizes], pa.int64()),
                pa.array([sorted(set(x)) for x in found], pa.list_(pa.int64())),
            ], names=["doc_id", "n_words", "spans", "n_hit", "longest", "items"])

    return rows.mapInArrow(finish, "doc_id long, n_words long, spans array<struct<start: long, end: long>>, "
                                   "n_hit long, longest long, items array<long>")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that repeat no benchmark passage."""
    numbered, row = Workspace(documents.sparkSession, "decontamination").number_rows(documents, "rows")
    found = benchmark_matches(numbered.select(F.col(row).alias("doc_id"), "text"), benchmark, window)
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias(row))
    return numbered.join(hit, row, "left_anti").select(*documents.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document of the ``documents`` table, in numbers."""
    found = benchmark_matches(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest")
