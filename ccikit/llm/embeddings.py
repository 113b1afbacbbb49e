"""Near-duplicate embeddings through product quantisation.

Unit vectors are dealt to the nearest of some coarse centroids; what remains is coded in
subspaces, one byte each. There are more centroids where a label has more rows, so lists
stay short. A vector looks into the lists whose border is near enough for a partner to lie
beyond it. In a list, distances to all codes come from small tables. A
code's own error is known, so a pair is dropped only when even the most favourable vector
behind the code is too far; the rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, smallest_reachable
from .workspace import Workspace

SAMPLE_ROWS = 4096
SAMPLE_BYTES = 64 << 20
SAMPLE_PER_LIST = 16
MOST_LISTS = 2048
PIECE_ROWS = 4096
BLOCK_ROWS = 512
SLACK = 1e-5  # covers rounding in single-precision tables


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sizes = (centres**2).sum(1)
    return np.concatenate([np.argmin(sizes - 2 * points[k:k + BLOCK_ROWS] @ centres.T, axis=1)
                           for k in range(0, max(1, len(points)), BLOCK_ROWS)])


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.unique(centres, axis=0)


class ProductIndex:
    """Coarse centroids and residual codebooks, fitted on a bounded sample."""

    def __init__(self, sample: np.ndarray, lists: int, subspaces: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.centres = _k_means(sample, min(lists, len(sample)), rng)
        rest = sample - self.centres[_nearest(sample, self.centres)]
        edges = np.linspace(0, sample.shape[1], min(subspaces, sample.shape[1]) + 1).astype(int)
        self.parts = [slice(a, b) for a, b in zip(edges, edges[1:])]
        self.books = [_k_means(rest[:, p], min(256, len(rest)), rng) for p in self.parts]

    def encode(self, vectors: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, errors): a byte per subspace, and the distance from each vector to its code."""
        rest = vectors - self.centres[lists]
        codes = np.stack([_nearest(rest[:, p], b) for p, b in zip(self.parts, self.books)], axis=1).astype(np.uint8)
        gaps = [((rest[:, p] - b[codes[:, k]])**2).sum(1) for k, (p, b) in enumerate(zip(self.parts, self.books))]
        return codes, np.sqrt(np.sum(gaps, axis=0))

    def probes(self, vectors: np.ndarray, reach: float) -> np.ndarray:
        """Which lists can hold a vector within ``reach`` of each of ``vectors``."""
        far = (vectors**2).sum(1)[:, None] + (self.centres**2).sum(1) - 2 * vectors @ self.centres.T
        own = far.argmin(axis=1)
        mine, sizes = self.centres[own], (self.centres**2).sum(1)
        apart = np.sqrt(np.maximum(0, sizes[own][:, None] + sizes - 2 * mine @ self.centres.T))
        return far - far[np.arange(len(far)), own][:, None] <= 2 * reach * apart + SLACK

    def distances(self, queries: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Distances from each query to each code of list ``home``, summed from one table per subspace."""
        rest = queries - self.centres[home]
        total = np.zeros((len(queries), len(codes)), np.float32)
        for k, (p, book) in enumerate(zip(self.parts, self.books)):
            table = (rest[:, p]**2).sum(1)[:, None] + (book**2).sum(1) - 2 * rest[:, p] @ book.T
            total += table.astype(np.float32)[:, codes[:, k]]
        return np.sqrt(np.maximum(total, 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def _links_in_list(index: ProductIndex, group: pa.Table, least_cosine: float, reach: float) -> pa.Table:
    """Links from the vectors that look into a list (``stored`` false) to those it holds."""
    stored = group.column("stored").to_numpy()
    vectors, nodes, copies = _unit(_matrix(group.column("vector"))), group.column("node").to_numpy(), group.column("copies").to_numpy()
    held, asking = np.flatnonzero(stored), np.flatnonzero(~stored)
    others, ties = np.zeros(len(nodes), np.int64), []
    if len(held) and len(asking):
        home = int(group.column("list")[0].as_py())
        codes, errors = index.encode(vectors[held], np.full(len(held), home))
        for start in range(0, len(asking), BLOCK_ROWS):
            block = asking[start:start + BLOCK_ROWS]
            q, r = np.nonzero(index.distances(vectors[block], home, codes) <= reach + errors + SLACK)
            q, r = block[q], held[r]
            close = np.concatenate([np.einsum("ij,ij->i", vectors[q[k:k + 65536]], vectors[r[k:k + 65536]])
                                    for k in range(0, max(1, len(q)), 65536)]) >= least_cosine
            close &= nodes[q] != nodes[r]
            q, r = q[close], r[close]
            np.add.at(others, q, copies[r])
            if len(q):
                root = smallest_reachable(q, r, len(nodes))
                tied = np.flatnonzero(root != np.arange(len(root)))
                ties.append((tied, root[tied]))
    linked = np.flatnonzero(others)
    a, b = (np.concatenate(x) for x in zip(*ties)) if ties else (linked[:0], linked[:0])
    return pa.table({"node": nodes[np.r_[linked, a]], "others": np.r_[others[linked], np.zeros(len(a), np.int64)],
                     "tie": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(nodes[b], pa.int64())])})


def _find_links(vectors: DataFrame, index: ProductIndex, least_cosine: float, margin: float, work: Workspace) -> DataFrame:
    """(node, others, tie): rows linked directly to a node, and links that join what is connected."""
    reach = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = _unit(_matrix(batch.column("vector")))
                home, lists = _nearest(points, index.centres), []
                for start in range(0, len(points), BLOCK_ROWS):
                    near = index.probes(points[start:start + BLOCK_ROWS], reach * margin)
                    near[np.arange(len(near)), home[start:start + BLOCK_ROWS]] = True
                    lists += [np.flatnonzero(x) for x in near]
                yield pa.record_batch([*batch.columns, pa.array(home), pa.array(lists, pa.list_(pa.int64()))],
                                      names=[*batch.schema.names, "home", "lists"])

    dealt = work.store(vectors.select("part", "node", "copies", "vector").mapInArrow(
        deal, "part long, node long, copies long, vector array<double>, home long, lists array<long>"), "dealt")
    # A long list is compared in pieces: each piece of what it holds with each piece of what looks into it.
    pieces = lambda rows: F.ceil(F.sum(rows) / PIECE_ROWS).cast("int")
    plan = work.store(
        dealt.select("part", F.col("home").alias("list"), F.lit(1).alias("held"), F.lit(0).alias("asking"))
        .unionAll(dealt.select("part", F.explode("lists"), F.lit(0), F.lit(1)))
        .groupBy("part", "list").agg(pieces("held").alias("held"), pieces("asking").alias("asking")).where("held > 0"), "plan")
    rows = lambda side, stored, own, other: (side.join(plan, ["part", "list"]).select(
        "part", "list", "node", "copies", "vector", F.lit(stored).alias("stored"),
        F.pmod(F.xxhash64("node"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)))
    held = rows(dealt.withColumnRenamed("home", "list"), True, "held", "asking")
    asking = rows(dealt.withColumn("list", F.explode("lists")), False, "asking", "held")
    return (held.unionByName(asking).groupBy("part", "list", "held", "asking")
            .applyInArrow(lambda group: _links_in_list(index, group, least_cosine, reach), "node long, others long, tie long"))


def index_size(largest: int, length: int, least_lists: int) -> tuple[int, int]:
    """(lists, sample rows) of an index whose most frequent label has ``largest`` vectors of ``length`` components."""
    affordable = max(SAMPLE_ROWS, SAMPLE_BYTES // (8 * length))
    lists = max(least_lists, min(2 * largest // PIECE_ROWS, MOST_LISTS, affordable // SAMPLE_PER_LIST))
    return lists, max(SAMPLE_ROWS, min(lists * SAMPLE_PER_LIST, affordable))


def near_duplicates(embeddings: DataFrame, least_cosine: float = 0.98, lists: int = 64, subspaces: int = 8,
                    margin: float = 0.5) -> DataFrame:
    """Links between rows of ``embeddings`` (vec_id, embedding, label) with equal labels.

    Two vectors are linked when their cosine, in double precision, is at least
    ``least_cosine``. Returns one row per row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable) and kept (vec_id = component_id). Rows with a
    null label, or with a vector that is null, empty, zero or has a null or non-finite
    component, link with nothing, as do vectors of unequal length. A row without a vec_id
    counts as a link but names no component.

    The index has at least ``lists`` lists, and more where the most frequent label would
    overfill them, up to ``MOST_LISTS``. It is fitted on a sample of ``SAMPLE_PER_LIST`` vectors
    a list, at least ``SAMPLE_ROWS`` and otherwise within ``SAMPLE_BYTES``, and holds every vector. With
    ``margin`` 1 a vector looks into every list that can hold a partner at all; 0.5 leaves out
    partners that differ almost only in the direction of one border between lists.
    """
    spark = embeddings.sparkSession
    work = Workspace(spark, "embeddings")
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists("embedding", lambda x: x != 0))
    vector = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))  # makes -0.0 equal to 0.0
    rows = work.store(embeddings.select(F.col("vec_id").cast("long"), F.when(usable, F.xxhash64("label", F.size("embedding"))).alias("part"),
                                        F.when(usable, vector).alias("vector"))
                      .withColumn("digest", F.when(F.col("part").isNotNull(), F.sha2(F.to_json(F.struct("vector")), 256))), "rows")
    # Equal vectors are compared once and counted with their number.
    classes = work.store(rows.where("part IS NOT NULL").groupBy("part", "digest")
                         .agg(F.any_value("vector").alias("vector"), F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                         .withColumn("node", F.monotonically_increasing_id()), "classes")
    links = spark.createDataFrame([], "node long, others long, tie long")
    labels = classes.groupBy("part", F.size("vector").alias("length")).count()
    for length, largest in labels.groupBy("length").agg(F.max("count")).collect():
        same = classes.where(F.size("vector") == length)
        n_lists, n_sample = index_size(largest, length, lists)
        sample = same.orderBy(F.xxhash64("digest")).limit(n_sample).select("vector").toArrow().column(0)
        index = ProductIndex(_unit(_matrix(sample)), n_lists, subspaces)
        links = links.unionAll(work.store(_find_links(same, index, least_cosine, margin, work), "found"))
    joined = connected_components(links.where("tie IS NOT NULL").select("node", "tie"), work)
    counts = links.groupBy("node").agg(F.sum("others").alias("others"))
    named = work.store(classes.drop("vector").join(joined, "node", "left").join(counts, "node", "left")
                       .withColumn("component", F.coalesce("component", "node")), "named")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    members = work.store(named.join(smallest, "component")
                         .select("part", "digest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
                                 F.col("component_id").alias("smallest")), "members")
    return (rows.join(members, ["part", "digest"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("smallest", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``embeddings`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
