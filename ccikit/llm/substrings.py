"""Removing passages that repeat from document to document, through suffix arrays.

Texts are stored in packs. In every run of ``length`` bytes the short string with the
smallest hash is its anchor, so equal runs have equal anchors, and only documents that
share an anchor can share a run. Anchors meet in shards by their hash. Where even the
surroundings of an anchor are equal, all but the first document lose what they have in
common. Where surroundings differ, they are gathered once each, and a suffix array of the
shard, with the prefixes neighbours share, tells exactly which runs are equal.

An anchor that stands in a large part of all documents would fill one task. Each pack reports
such a crowded anchor once, and its runs are dealt out by their own hashes instead: a pack sends
each distinct run once, with the first document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .suffixes import permuted_prefixes, suffix_array
from .workspace import Workspace

GRAM = 20
PACK_BYTES = 2 << 20
SLICE = 1 << 19
NOTHING, REPEATED, COMPARE, CROWDED = range(4)  # what is to be done about an anchor
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)  # the first k bytes of a number
OPEN = pa.schema([*((c, pa.int64()) for c in ("pack", "shard", "number", "high", "low", "doc")),
                  *((c, pa.binary()) for c in ("keys", "owners", "first", "size", "text"))])
PACK = "pack long, rows array<long>, docs array<long>, missing array<boolean>, sizes array<long>, text binary, gaps binary"
SHARD_BYTES = 64 << 20


def _squeeze(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(values).tobytes())


def _expand(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _words_at(data: np.ndarray, width: int) -> np.ndarray:
    """The little-endian number of ``width`` bytes that starts at each byte."""
    return np.ndarray((len(data) - width + 1,), f"<u{width}", data, strides=(1,))


def _mix(total: np.ndarray, more: np.ndarray, k: int) -> np.ndarray:
    total = (total + more) * _ODD[k % 3]
    return total ^ (total >> np.uint64(31))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    n = len(data) - GRAM + 1
    eight, four = _words_at(data, 8), _words_at(data, 4)
    total = _mix(eight[:n], np.uint64(1), 0)
    total = _mix(total, eight[8:8 + n], 1)
    return _mix(total, four[16:16 + n].astype(np.uint64), 2)


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` neighbours."""
    n, span = len(values) - width + 1, 1
    while span * 2 <= width:
        values, span = pick(values[:-span], values[span:]), span * 2
    return pick(values[:n], values[width - span:width - span + n])


class Pack(NamedTuple):
    """Texts one after the other, each followed by ``length`` zero bytes, as is the start."""

    rows: np.ndarray  # what the caller calls each document
    docs: np.ndarray
    missing: np.ndarray  # documents without an id
    sizes: np.ndarray
    data: np.ndarray
    length: int

    @property
    def starts(self) -> np.ndarray:
        return self.length + np.cumsum(self.sizes + self.length) - self.sizes - self.length

    @staticmethod
    def of(texts: list[tuple[int, int | None, bytes]], length: int) -> "Pack":
        gap, (rows, docs, parts) = bytes(length), zip(*texts)
        return Pack(np.array(rows, np.int64), np.array([d or 0 for d in docs], np.int64), np.array([d is None for d in docs], bool),
                    np.array([len(t) for t in parts], np.int64), np.frombuffer(gap + b"".join(t + gap for t in parts), np.uint8), length)

    def anchors(self) -> np.ndarray:
        """Places of all anchors, in order. Documents without an id have none."""
        reach, found = self.length - GRAM, []
        ends = (self.starts + self.sizes)[:, None]
        barred = np.zeros(len(self.data), bool)  # no whole run starts here
        barred[(ends + np.arange(1 - self.length, self.length)).ravel()] = True
        barred[:self.length] = True
        for start, size in zip(self.starts[self.missing], self.sizes[self.missing]):
            barred[start:start + size] = True
        for start in range(0, len(self.data), SLICE):
            first = max(0, start - reach)
            part = self.data[first:start + SLICE + reach + self.length]
            if len(part) <= self.length + reach:
                first = max(0, first - 2 * self.length)
                part = self.data[first:]
            hashes = _gram_hashes(part)
            lowest = _sliding(np.minimum, hashes, reach + 1)
            lowest = np.where(barred[first:first + len(lowest)], np.uint64(0), lowest)
            lowest = np.concatenate([np.zeros(reach, np.uint64), lowest, np.zeros(reach, np.uint64)])
            near = _sliding(np.maximum, lowest, reach + 1)[:len(hashes)]
            places = first + np.flatnonzero(near == hashes[:len(near)])
            found.append(places[(places >= start) & (places < start + SLICE)])
        places = np.concatenate(found)
        _, first, last = self.rooms(places, self.keys(places))
        return places[last - first >= self.length]

    def keys(self, places: np.ndarray) -> np.ndarray:
        """The hash of each anchor."""
        eight, four = _words_at(self.data, 8), _words_at(self.data, 4)
        total = _mix(eight[places], np.uint64(1), 0)
        return _mix(_mix(total, eight[places + 8], 1), four[places + 16].astype(np.uint64), 2)

    def rooms(self, places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, first, last + 1) of the surroundings of each anchor: what its own runs cover.

        A run that also holds a smaller anchor, or an equal one further left, belongs to that one.
        """
        doc = np.searchsorted(self.starts, places, side="right") - 1
        start = self.starts[doc]
        first, last = np.maximum(start, places - self.length + GRAM), np.minimum(start + self.sizes[doc], places + self.length)
        active, k = np.arange(len(places)), 0
        while len(active := active[active > k]):
            k += 1
            active = active[places[active - k] >= first[active]]
            stops = keys[active - k] <= keys[active]
            first[active[stops]] = places[active[stops] - k] + 1
            active = active[~stops]
        active, k = np.arange(len(places)), 0
        while len(active := active[active + k + 1 < len(places)]):
            k += 1
            active = active[places[active + k] + GRAM <= last[active]]
            stops = keys[active + k] < keys[active]
            last[active[stops]] = places[active[stops] + k] + GRAM - 1
            active = active[~stops]
        return doc, first, last

    def surroundings(self, places: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A hash of the surroundings of each anchor and of where it stands in them."""
        total = _mix((places - first).astype(np.uint64), ((last - places) << 8).astype(np.uint64), 0)
        eight = _words_at(np.r_[self.data, np.zeros(8, np.uint8)], 8)
        for k, at in enumerate(range(GRAM - self.length, self.length, 8)):
            here = places + at
            inside = _BYTES[np.clip(last - here, 0, 8)] & ~_BYTES[np.clip(first - here, 0, 8)]
            total = _mix(total, eight[np.maximum(here, 0)] & inside, k)
        return total

    def runs(self, first: np.ndarray, last: np.ndarray) -> "Runs":
        """All runs inside the given surroundings, equal ones grouped."""
        count = last - first - self.length + 1
        starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        eight = _words_at(self.data, 8)
        high, low = np.full(len(starts), 1, np.uint64), np.full(len(starts), 2, np.uint64)
        for k, at in enumerate([*range(0, self.length - 8, 8), self.length - 8]):
            part = eight[starts + at]
            high, low = _mix(high, part, k), _mix(low, part, k + 1)
        order = np.argsort(high)
        starts, high, low = starts[order], high[order], low[order]
        new = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])][:len(starts)])
        group = np.repeat(np.arange(len(new)), np.diff(np.r_[new, len(starts)]))
        doc = self.docs[np.searchsorted(self.starts, starts, side="right") - 1]
        return Runs(starts, group, doc, high[new], low[new], np.minimum.reduceat(doc, new) if len(new) else doc)

    def row(self, number: int, places: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([
            pa.array([number]), pa.array([self.rows]), pa.array([self.docs]), pa.array([self.missing]), pa.array([self.sizes]),
            pa.array([_squeeze(self.data)], pa.binary()), pa.array([_squeeze(np.diff(places, prepend=0).astype(np.uint32))], pa.binary()),
        ], names=["pack", "rows", "docs", "missing", "sizes", "text", "gaps"])

    @staticmethod
    def read(row: dict, length: int) -> tuple["Pack", np.ndarray]:
        pack = Pack(np.array(row["rows"], np.int64), np.array(row["docs"], np.int64), np.array(row["missing"], bool), np.array(row["sizes"], np.int64),
                    _expand(row["text"], np.uint8), length)
        return pack, np.cumsum(_expand(row["gaps"], np.uint32), dtype=np.int64)


class Runs(NamedTuple):
    """Runs of a pack with the number of their group, and each group's hash and first document."""

    starts: np.ndarray
    group: np.ndarray
    doc: np.ndarray
    high: np.ndarray
    low: np.ndarray
    first_doc: np.ndarray


def _reported(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(crowded, reported): which anchors stand in a pack more than ``most`` times, and positions of all others and one of each of these."""
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    crowded = count[which] > most
    reported = ~crowded
    reported[first] = True
    return crowded, np.flatnonzero(reported)


def _by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard's number with the positions of its anchors, in order."""
    shard = (keys >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    for k in range(shards):
        if edges[k] < edges[k + 1]:
            yield k, order[edges[k]:edges[k + 1]]


def _first_of(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The smallest value of each run of equal neighbours in ``groups``, for each element."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    return np.repeat(np.minimum.reduceat(values, starts), np.diff(np.r_[starts, len(groups)]))


def _judge_anchors(shard: pa.Table, most: int) -> pa.Table:
    """For each pack's anchors: whether an earlier document has equal surroundings, or which way to compare them.

    Surroundings of 0 mark an anchor that is crowded in some pack; one reported more than ``most`` times is crowded too.
    """
    packs = shard.column("pack").to_pylist()
    keys = [np.frombuffer(x.as_py(), np.uint32) for x in shard.column("keys")]
    around = [np.frombuffer(x.as_py(), np.uint64) for x in shard.column("around")]
    docs = [np.cumsum(_expand(x.as_py(), np.int64)) for x in shard.column("owners")]
    sizes = [len(k) for k in keys]
    key, context, doc = np.concatenate(keys), np.concatenate(around), np.concatenate(docs)
    order = np.lexsort((context, key))
    key, context, doc = key[order], context[order], doc[order]
    group = np.cumsum(np.r_[True, (key[1:] != key[:-1]) | (context[1:] != context[:-1])])
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    repeat = np.diff(np.r_[starts, len(key)])
    many = np.repeat(np.maximum.reduceat(group, starts) != np.minimum.reduceat(group, starts), repeat)
    shared = np.repeat(np.maximum.reduceat(doc, starts) != np.minimum.reduceat(doc, starts), repeat)
    crowded = np.repeat(np.minimum.reduceat(context, starts) == 0, repeat)
    way = np.where(crowded | (many & shared & (np.repeat(repeat, repeat) > most)), CROWDED, np.where(many & shared, COMPARE, NOTHING))
    verdict = np.empty(len(key), np.uint8)
    verdict[order] = np.where((context > 0) & (doc > _first_of(group, doc)), REPEATED, way)
    parts = np.split(verdict, np.cumsum(sizes)[:-1])
    return pa.table({"pack": pa.array(packs, pa.int64()), "shard": shard.column("shard"), "verdict": pa.array([p.tobytes() for p in parts], pa.binary())})


def _compare_surroundings(shard: pa.Table, length: int, group_bytes: int) -> pa.Table:
    """Runs that also stand in an earlier document, as (pack, start) of their first bytes."""
    rows = shard.to_pylist()
    key = np.concatenate([np.frombuffer(r["keys"], np.uint32) for r in rows])
    doc = np.concatenate([np.frombuffer(r["owners"], np.int64) for r in rows])
    first = np.concatenate([np.frombuffer(r["first"], np.int64) for r in rows])
    size = np.concatenate([np.frombuffer(r["size"], np.uint8) for r in rows]).astype(np.int64)
    text = np.concatenate([np.frombuffer(r["text"], np.uint8) for r in rows])
    source = np.repeat(np.arange(len(rows)), [len(r["size"]) for r in rows])
    at = np.cumsum(size) - size
    order = np.argsort(key, kind="stable")
    found: list[tuple[np.ndarray, np.ndarray]] = []
    # Anchors are taken in groups whose texts fit one suffix array; equal anchors stay together.
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    filled = (np.cumsum(size[order] + 1) // group_bytes)[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    for part in np.split(order, np.flatnonzero(np.diff(filled)) + 1):
        sizes = size[part] + 1
        owner = np.repeat(np.arange(len(part)), sizes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        inside = place < size[part][owner]
        symbols = np.where(inside, text[np.minimum(at[part][owner] + place, len(text) - 1)].astype(np.int64) + 1, 0)
        suffixes = suffix_array(symbols, length)
        equal = permuted_prefixes(symbols, suffixes, length)[suffixes] >= length
        owners = doc[part][owner[suffixes]]
        again = suffixes[owners > _first_of(np.cumsum(~equal), owners)]
        again = again[place[again] + length <= size[part][owner[again]]]
        found.append((source[part][owner[again]], first[part][owner[again]] + place[again]))
    origin, start = (np.concatenate(x) for x in zip(*found))
    return pa.table({"pack": pa.array([r["pack"] for r in rows], pa.int64()),
                     "runs": pa.array([np.unique(start[origin == k]).tobytes() for k in range(len(rows))], pa.binary())})


def remove_repeats(documents: DataFrame, length: int = 50, crowded_in_pack: int = 64, crowded_in_all: int = 1 << 14,
                   group_bytes: int = 1 << 20, row: str | None = None) -> DataFrame:
    """Each document without the bytes it shares with an earlier one, in runs of ``length`` bytes or more.

    ``documents`` has doc_id and text; text counts as UTF-8 bytes, null as empty. A byte goes
    if some run of ``length`` bytes that covers it also stands in a document with a smaller
    doc_id, judged on the texts as given. Returns doc_id, n_bytes, spans (start and end of
    each removed stretch), kept (the remaining bytes) and row (the column named so, else 0). Rows without a doc_id, and rows with
    the same doc_id among themselves, lose nothing to each other.

    An anchor that stands more than ``crowded_in_pack`` times in one pack, or in more than
    ``crowded_in_all`` reports, is compared run by run. Suffix arrays take about ``group_bytes``
    of surroundings at a time. Neither changes the result.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "substrings")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, texts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc, text, row in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                texts.append((row, doc, text.as_py() or b""))
                size += len(texts[-1][2]) + length
                if size >= PACK_BYTES:
                    full = Pack.of(texts, length)
                    yield full.row(number, full.anchors())
                    number, texts, size = number + 1, [], 0
        if texts:
            full = Pack.of(texts, length)
            yield full.row(number, full.anchors())

    name = F.col(row) if row else F.lit(0)
    packs = work.store(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), name.cast("long")).mapInArrow(pack, PACK), "packs")
    total = packs.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_BYTES)  # so that what one task holds does not grow

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in _single_rows(b)):
            own, places = Pack.read(row, length)
            keys = own.keys(places)
            doc, first, last = own.rooms(places, keys)
            crowded, reported = _reported(keys, crowded_in_pack)
            around = np.where(crowded, np.uint64(0), own.surroundings(places, first, last))[reported]
            keys, doc = keys[reported], own.docs[doc[reported]]
            for shard, at in _by_shard(keys, shards):
                yield pa.record_batch([
                    pa.array([shard]), pa.array([row["pack"]]), pa.array([keys[at].astype(np.uint32).tobytes()], pa.binary()),
                    pa.array([around[at].tobytes()], pa.binary()), pa.array([_squeeze(np.diff(doc[at], prepend=0))], pa.binary()),
                ], names=["shard", "pack", "keys", "around", "owners"])

    judged = work.store(packs.mapInArrow(send_anchors, "shard long, pack long, keys binary, around binary, owners binary")
                        .groupBy("shard").applyInArrow(lambda shard: _judge_anchors(shard, crowded_in_all), "pack long, shard long, verdict binary"), "judged")
    verdicts = judged.groupBy("pack").agg(F.map_from_entries(F.collect_list(F.struct("shard", "verdict"))).alias("verdicts"))

    def verdict_of(row: dict, keys: np.ndarray) -> np.ndarray:
        verdict, known = np.zeros(len(keys), np.uint8), dict(row["verdicts"] or ())
        crowded, reported = _reported(keys, crowded_in_pack)
        for shard, at in _by_shard(keys[reported], shards):
            verdict[reported[at]] = np.frombuffer(known[shard], np.uint8)
        verdict[crowded] = CROWDED
        return verdict

    def crowded_runs(own: Pack, places: np.ndarray, keys: np.ndarray, verdict: np.ndarray) -> Runs:
        _, first, last = own.rooms(places, keys)
        return own.runs(first[verdict == CROWDED], last[verdict == CROWDED])

    def send_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Surroundings to compare, by shard, and the distinct runs of crowded anchors, by number."""
        def rows(count: int, **columns: pa.Array) -> pa.RecordBatch:
            return pa.record_batch([columns.get(c.name, pa.nulls(count, c.type)) for c in OPEN], schema=OPEN)

        for row in (r for b in batches for r in _single_rows(b)):
            own, places = Pack.read(row, length)
            keys = own.keys(places)
            verdict = verdict_of(row, keys)
            if (verdict == CROWDED).any():
                found = crowded_runs(own, places, keys, verdict)
                n = len(found.high)
                yield rows(n, pack=pa.array(np.full(n, row["pack"])), number=pa.array(np.arange(n)), high=pa.array(found.high.view(np.int64)),
                           low=pa.array(found.low.view(np.int64)), doc=pa.array(found.first_doc))
            doc, first, last = (x[verdict == COMPARE] for x in own.rooms(places, keys))
            keys = keys[verdict == COMPARE]
            for shard, at in _by_shard(keys, shards):
                size = last[at] - first[at]
                bytes_at = np.repeat(first[at] - np.cumsum(size) + size, size) + np.arange(size.sum())
                parts = {"keys": keys[at].astype(np.uint32), "owners": own.docs[doc[at]], "first": first[at], "size": size.astype(np.uint8),
                         "text": own.data[bytes_at]}
                yield rows(1, pack=pa.array([row["pack"]]), shard=pa.array([shard]),
                           **{name: pa.array([x.tobytes()], pa.binary()) for name, x in parts.items()})

    kinds = ", ".join(f"{c.name} {'long' if c.type == pa.int64() else 'binary'}" for c in OPEN)
    sent = work.store(packs.join(verdicts, "pack").mapInArrow(send_open, kinds), "open")
    compared = work.store(
        sent.where("shard IS NOT NULL").select("shard", "pack", "keys", "owners", "first", "size", "text")
        .groupBy("shard").applyInArrow(lambda shard: _compare_surroundings(shard, length, group_bytes), "pack long, runs binary"), "compared")
    runs = compared.groupBy("pack").agg(F.collect_list("runs").alias("runs"))
    # Both sides of the join are stored tables, so Spark can split a run that most packs hold.
    crowds = sent.where("number IS NOT NULL").select("pack", "number", "high", "low", "doc")
    origins = work.store(crowds.groupBy("high", "low").agg(F.min("doc").alias("origin"), F.max("doc").alias("latest"))
                         .where("latest > origin").drop("latest"), "origins")
    later = (crowds.join(origins, ["high", "low"]).where("doc > origin")
             .groupBy("pack").agg(F.collect_list("number").alias("later")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for row in (r for b in batches for r in _single_rows(b)):
            own, places = Pack.read(row, length)
            keys = own.keys(places)
            verdict = verdict_of(row, keys)
            _, first, last = (x[verdict == REPEATED] for x in own.rooms(places, keys))
            starts = np.concatenate([np.frombuffer(r, np.int64) for r in row["runs"] or ()] or [np.empty(0, np.int64)])
            if (verdict == CROWDED).any():
                found = crowded_runs(own, places, keys, verdict)
                elsewhere = np.zeros(len(found.high), bool)
                elsewhere[row["later"] or []] = True
                starts = np.r_[starts, found.starts[elsewhere[found.group] | (found.doc > found.first_doc[found.group])]]
            change = np.zeros(len(own.data) + 1, np.int32)
            np.add.at(change, np.r_[first, starts], 1)
            np.add.at(change, np.r_[last, starts + length], -1)
            gone = np.cumsum(change[:-1]) > 0
            spans, kept = [], []
            for start, size in zip(own.starts.tolist(), own.sizes.tolist()):
                part = gone[start:start + size]
                edges = np.flatnonzero(np.diff(np.r_[False, part, False])).reshape(-1, 2).tolist()
                spans.append([{"start": a, "end": b} for a, b in edges])
                kept.append(own.data[start:start + size][~part].tobytes())
            yield pa.record_batch([pa.array(own.docs, mask=own.missing), pa.array(own.sizes), pa.array(spans, kind), pa.array(kept, pa.binary()),
                                   pa.array(own.rows)], names=["doc_id", "n_bytes", "spans", "kept", "row"])

    return (packs.join(verdicts, "pack", "left").join(runs, "pack", "left").join(later, "pack", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary, row long"))


def _single_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, one at a time, so that only one pack is unfolded in memory."""
    for k in range(len(batch)):
        yield batch.slice(k, 1).to_pylist()[0]


def without_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """The documents with repeated passages cut out of their texts; those with nothing left go.

    A character of which only some bytes repeat is cut out whole. Needs the columns doc_id and
    text; ``n_chars``, where there is one, follows the new text. Each row keeps its own other
    columns, whatever its doc_id.
    """
    numbered, row = Workspace(documents.sparkSession, "substrings").number_rows(documents, "rows")
    left = remove_repeats(numbered, length, row=row).select("row", "kept")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py().decode("utf-8", "ignore") for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["_of", "_new"])

    texts = left.where(F.octet_length("kept") > 0).mapInArrow(decode, "_of long, _new string").where("_new <> ''")
    new = {"text": texts["_new"], "n_chars": F.char_length(texts["_new"]).cast(dict(documents.dtypes).get("n_chars", "long"))}
    return (numbered.drop("text").join(texts, numbered[row] == texts["_of"])
            .select(*(new[c].alias(c) if c in new else numbered[c] for c in documents.columns)))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document of the ``documents`` table repeats from earlier ones."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
