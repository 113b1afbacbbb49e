"""The tree of conversation beginnings: which turns conversations share, and what that saves.

Conversations that begin alike share a path from the root, so a model can read the shared
turns once. Each turn gets a fixed-width number, and a conversation is the string of its
turns' numbers. Every task puts its conversations into a radix tree and sends one row per
turn-deep node, however many conversations pass it; rows of the same node are then added up.

Conversations are cut into pieces of ``PIECE`` turns. A piece starts at the node where the
one before it ended, so no conversation is too long for a task.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .radix import Node, insert
from .workspace import Workspace

WIDTH = 16
PIECE = 4096
TASK_TURNS = 200_000
LIST_IDS = 500
BRANCH_LOTS = 32
NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("convs", pa.int64()),
                   ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.bool_())])
NODE_COLUMNS = "node binary, parent binary, depth long, conv_id long, convs long, leaves long, saved long, ends boolean"


def number_turns(turns: DataFrame, work: Workspace, ties: Sequence[str] = ("role", "text")) -> DataFrame:
    """Rows of ``turns`` with their ``position`` in their conversation, from 0.

    ``turns`` has conv_id and turn, and may have more columns. Turns stand in the order of
    ``turn``, null first; those that share it in the order of the columns ``ties``. Rows without
    a conv_id are left out. A conversation may fill many tasks.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first()]
    schema = turns.schema.add("part", "long").add("place", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in (b for b in batches if len(b)):
            ids = batch.column(conv).to_numpy()
            at = np.arange(len(ids))
            place = at - np.maximum.accumulate(np.where(np.r_[last is None or ids[0] != last, ids[1:] != ids[:-1]], at, -seen))
            last, seen = ids[-1], int(place[-1]) + 1
            yield pa.record_batch([*batch.columns, pa.array(np.full(len(ids), part)), pa.array(place)], names=schema.names)

    conv = turns.columns.index("conv_id")
    dealt = turns.where("conv_id IS NOT NULL").repartitionByRange(*order).sortWithinPartitions(*order, *ties)
    placed = work.store(dealt.mapInArrow(count, schema), "turns")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A border between two parts cuts at most one conversation, so few rows have turns before their part.
    earlier = (placed.groupBy("conv_id", "part").agg(F.count("*").alias("n")).withColumn("earlier", F.sum("n").over(before))
               .where("earlier > 0").drop("n"))
    return (placed.join(F.broadcast(earlier), ["conv_id", "part"], "left")
            .withColumn("position", F.col("place") + F.coalesce("earlier", F.lit(0))).select(*turns.columns, "position"))


def cut_pieces(turns: DataFrame, members: DataFrame, work: Workspace) -> DataFrame:
    """Each conversation in pieces: conv_id, piece, turns (number, size), last, and where a piece starts and ends."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    number = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, WIDTH)
    narrow = number_turns(turns.select(F.col("conv_id").cast("long"), "turn", role.alias("role"), number.alias("number"),
                                       F.octet_length(text).cast("long").alias("size")), work, ties=("role", "number"))
    rows = narrow.select("conv_id", F.floor(F.col("position") / PIECE).alias("piece"), F.struct("position", "number", "size").alias("turn"))
    silent = members.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").select("conv_id", F.lit(0).cast("long"), F.lit(None))
    pieces = rows.unionAll(silent).groupBy("conv_id", "piece").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    # What came before a piece is the sum of two numbers for each full piece, drawn from its place and turns.
    digest = F.sha2(F.concat_ws(":", "piece", F.transform("turns", lambda t: F.hex(t["number"]))), 256)
    lane = lambda k: F.when(F.size("turns") == PIECE, F.conv(F.substring(digest, 1 + 15 * k, 15), 16, 10).cast("decimal(20,0)")).otherwise(0)
    order = Window.partitionBy("conv_id").orderBy("piece")
    total = lambda c, frame: F.coalesce(F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, frame)), F.lit(0)) % (1 << 60)
    return work.store(
        pieces.withColumn("a", lane(0)).withColumn("b", lane(1))
        .select("conv_id", "piece", F.col("turns.number").alias("numbers"), F.col("turns.size").alias("sizes"), F.lead("piece").over(order).isNull().alias("last"),
                *[total(c, frame).cast("long").alias(f"{c}{side}") for side, frame in (("_from", -1), ("_to", 0)) for c in "ab"]), "pieces")


class Member(NamedTuple):
    """What one conversation adds at the end of a piece. ``leaves`` and ``later`` are those of its later pieces too."""

    conv_id: int
    end: bytes | None  # what the next piece calls the node where this one ends, if it is full
    ends: bool
    leaves: int
    later: int


def _node_rows(root: Node, sizes: dict[bytes, int], starts: dict[bytes, int]) -> pa.RecordBatch:
    """One row for each node a whole number of turns deep, with what its subtree adds up to, and one for each end."""
    names, parents, depths, above, sums, ends = [], [], [], [], [], []
    todo = [(root, b"", -1)]
    while todo:
        node, path, at = todo.pop()
        path += node.prefix
        while len(path) >= WIDTH:
            turn, path = path[:WIDTH], path[WIDTH:]
            if at < 0:  # the first number is the node where the piece starts
                name, parent, depth = turn, None, starts[turn]
            else:
                parent, depth = names[at], depths[at] + 1
                name = hashlib.blake2b(parent + turn, digest_size=WIDTH).digest()
            above.append(at)
            at = len(names)
            for column, value in zip((names, parents, depths), (name, parent, depth)):
                column.append(value)
            sums.append([None, 0, 0, 0, 0, sizes.get(turn, 0)])
        for member in node.values or ():
            total = sums[at]
            if member is None:  # marks the last turn that a conversation has in common with a smaller one
                total[4] += 1
                continue
            total[0] = member.conv_id if total[0] is None else min(total[0], member.conv_id)
            total[1:4] = total[1] + 1, total[2] + member.leaves, total[3] + member.later
            names[at] = member.end or names[at]
            if member.ends:
                ends.append((at, member.conv_id))
        todo += [(child, path + bytes([byte]), at) for byte, child in node.items()]
    for total, up in zip(reversed(sums), reversed(above)):  # children come after their parents
        total[3] += total[4] * total[5]
        if up >= 0:
            first = sums[up][0]
            sums[up][0] = total[0] if first is None else min(first, total[0] if total[0] is not None else first)
            for i in range(1, 5):
                sums[up][i] += total[i]
    shown = [k for k, up in enumerate(above) if up >= 0 or depths[k] == 0]  # other starts are the last node of an earlier piece
    none = [None] * len(ends)
    columns = [[names[k] for k in shown] + [names[k] for k, _ in ends], [parents[k] for k in shown] + none, [depths[k] for k in shown] + none,
               [sums[k][0] for k in shown] + [c for _, c in ends], *[[sums[k][i] for k in shown] + none for i in (1, 2, 3)],
               [False] * len(shown) + [True] * len(ends)]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, NODES)], schema=NODES)


def combine_pieces(pieces: DataFrame) -> DataFrame:
    """Rows of nodes and ends, from one radix tree for each ``TASK_TURNS`` turns of a task."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, sizes, starts, turns = Node(b""), {}, {}, 0
        for row in (r for b in batches for k in range(0, len(b), 256) for r in b.slice(k, 256).to_pylist()):
            numbers, start = row["numbers"], struct.pack(">QQ", row["a_from"], row["b_from"])
            key = start + b"".join(numbers)
            starts[start] = row["piece"] * PIECE
            sizes.update(zip(numbers, row["sizes"]))
            end = struct.pack(">QQ", row["a_to"], row["b_to"]) if len(numbers) == PIECE else None
            insert(root, key, Member(row["conv_id"], end, row["last"], row["leaves"], row["later"]))
            if row["shared"]:
                insert(root, key[:WIDTH * (row["shared"] + 1)], None)
            turns += len(numbers) + 1
            if turns >= TASK_TURNS:
                yield _node_rows(root, sizes, starts)
                root, sizes, starts, turns = Node(b""), {}, {}, 0
        if turns:
            yield _node_rows(root, sizes, starts)

    return pieces.mapInArrow(grow, NODE_COLUMNS)


def id_list_digests(ends: DataFrame) -> DataFrame:
    """(node, digest): SHA-256 of each node's conv_ids, in rising order, joined by commas.

    A digest must read its list in order, which one task does from prepared stretches of text;
    it holds one stretch at a time, however many conversations end at the node.
    """
    def runs(nodes: pa.Array) -> list[int]:
        new = [0] + [k for k in range(1, len(nodes)) if nodes[k] != nodes[k - 1]]
        return [at for a, b in zip(new, [*new[1:], len(nodes)]) for at in range(a, b, LIST_IDS)] + [len(nodes)]

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            cuts = runs(nodes)
            yield pa.record_batch([pa.array([nodes[k] for k in cuts[:-1]], pa.binary()), pa.array([ids[k] for k in cuts[:-1]], pa.int64()),
                                   pa.array([",".join(map(str, ids[a:b])) for a, b in zip(cuts, cuts[1:])])], names=["node", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if node == last:
                    state.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((last, state.hexdigest()))
                last, state = node, hashlib.sha256(ids.encode())
            yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], names=["node", "digest"])
        if last is not None:
            yield pa.record_batch([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], names=["node", "digest"])

    order = ["node", "conv_id"]
    packed = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(stretches, "node binary, first long, ids string")
    return packed.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, "node binary, digest string")


def prefix_tree(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one on.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as empty, and turns of
    a conversation stand in the order of ``turn``, null first. ``members`` may name conversations
    (conv_id) that count even if they have no turn. Repeated rows are turns of their own; rows
    without a conv_id are left out. No conversations give no rows.

    A node's id is (conv_id, depth): the smallest conversation that begins so, and the number of
    turns. Further columns: parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (childless nodes in the subtree, the node itself included), saved_tokens (bytes of turns in
    the subtree that need not be read again, one reading per node) and ends_sha256 (digest of
    the conv_ids that end here, in rising order, joined by commas).
    """
    work = Workspace(turns.sparkSession, "conversations")
    pieces = cut_pieces(turns, members if members is not None else turns, work)
    none = F.lit(0).cast("long")
    found = work.store(combine_pieces(pieces.select("*", *[none.alias(c) for c in ("leaves", "later", "shared")])), "found")
    nodes = found.where("NOT ends").groupBy("node").agg(*[f(c).alias(c) for f, c in ((F.max, "parent"), (F.max, "depth"), (F.min, "conv_id"))])
    nodes = work.store(nodes, "nodes")
    below = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.min("conv_id").alias("_least"))
    shape = work.store(nodes.join(below, "node", "left").fillna(0, ["n_children"]), "shape")

    # From some depth on a conversation is the smallest one at its nodes. The turns before that it shares with a smaller one.
    first = F.min_by(F.struct("node", "parent", "depth"), "depth")
    heads = work.store(shape.groupBy("conv_id").agg(first.alias("first"), F.max((F.col("n_children") == 0).cast("long")).alias("leaves")), "heads")
    shared = F.least(F.greatest(F.coalesce(F.col("first.depth") - 1, F.lit(1 << 60)) - F.col("piece") * PIECE, F.lit(0)), F.size("sizes")).cast("int")
    later = Window.partitionBy("conv_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    told = (pieces.join(heads, "conv_id", "left").withColumn("shared", shared)
            .withColumn("bytes", F.aggregate(F.slice("sizes", 1, F.col("shared")), F.lit(0).cast("long"), lambda a, b: a + b))
            .select(*pieces.columns, F.coalesce("leaves", none).alias("leaves"), F.coalesce(F.sum("bytes").over(later), none).alias("later"), "shared"))
    sums = (combine_pieces(told).where("NOT ends").groupBy("node")
            .agg(F.sum("convs").alias("n_convs"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    # Nodes where another conversation branches off; one may have very many branches, which meet it in lots.
    forks = shape.where("n_children > 1 OR _least <> conv_id").select(
        F.col("node").alias("fork"), F.col("conv_id").alias("parent_conv_id"), F.explode(F.sequence(F.lit(0), F.lit(BRANCH_LOTS - 1))).alias("lot"))
    branches = (heads.select("first.node", F.col("first.parent").alias("fork"), F.pmod(F.xxhash64("conv_id"), F.lit(BRANCH_LOTS)).cast("int").alias("lot"))
                .join(forks, ["fork", "lot"]).select("node", "parent_conv_id"))
    nothing = hashlib.sha256(b"").hexdigest()
    return (shape.join(sums, "node").join(branches, "node", "left").join(id_list_digests(found.where("ends")), "node", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", F.when(F.col("parent").isNotNull(), F.col("conv_id"))).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("digest", F.lit(nothing)).alias("ends_sha256")))
