"""Suffix arrays of integer or byte sequences, built with array operations."""

from __future__ import annotations

import numpy as np


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by ``keys`` and each element's rank from 1, equal for equal keys."""
    order = np.argsort(keys)
    placed = keys[order]
    new = np.ones(len(order), bool)
    new[1:] = placed[1:] != placed[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return order, ranks


def sort_by_doubling(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Suffixes in order of their first ``depth`` symbols (all, if None), by doubling the compared length.

    Suits large alphabets and sequences with few long repeats.
    """
    order, ranks = _ranks(np.asarray(symbols, np.int64))
    length, n = 1, len(order)
    while length < (depth or n) and n and ranks[order[-1]] < n:
        pairs = ranks * (n + 1)
        pairs[:n - length] += ranks[length:]
        order, ranks = _ranks(pairs)
        length *= 2
    return order


def _group_places(groups: np.ndarray) -> np.ndarray:
    """The place of each element within its run of equal neighbours."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.empty(0, np.int64)
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort all suffixes from ``seeds``, the sorted leftmost-smaller ones.

    ``smaller`` marks suffixes below their successor; ``starts`` has each symbol's first place.
    Buckets are filled in one pass upwards (larger suffixes) and one downwards (smaller ones).
    """
    n, symbols = len(text), len(starts) - 1
    order = np.full(n, -1, np.int64)
    bounds = np.searchsorted(text[seeds], np.arange(symbols + 1))
    present = np.flatnonzero(np.diff(starts))

    def before(items: np.ndarray, kind: bool) -> np.ndarray:
        items = items[items > 0] - 1
        return items[smaller[items] == kind]

    fill = starts[:-1].copy()
    for c in present:
        scanned, at = [], starts[c]
        while at < fill[c]:  # a run of one symbol fills its own bucket wave by wave
            wave = before(order[at:fill[c]], False)
            at = fill[c]
            own = text[wave] == c
            order[at:at + own.sum()] = wave[own]
            fill[c] += own.sum()
            scanned.append(wave[~own])
        scanned.append(before(seeds[bounds[c]:bounds[c + 1]], False))
        found = np.concatenate(scanned)
        if len(found):
            found = found[np.argsort(text[found], kind="stable")]
            to = text[found]
            order[fill[to] + _group_places(to)] = found
            fill += np.bincount(to, minlength=symbols)
    larger_end = fill
    fill = starts[1:].copy()
    for c in present[::-1]:
        scanned, at = [], starts[c + 1]
        while at > fill[c]:
            wave = before(order[fill[c]:at][::-1], True)
            at = fill[c]
            own = text[wave] == c
            order[at - own.sum():at] = wave[own][::-1]
            fill[c] -= own.sum()
            scanned.append(wave[~own])
        scanned.append(before(order[starts[c]:larger_end[c]][::-1], True))
        found = np.concatenate(scanned)
        if len(found):
            found = found[np.argsort(text[found], kind="stable")]
            to = text[found]
            order[fill[to] - 1 - _group_places(to)] = found
            fill -= np.bincount(to, minlength=symbols)
    return order


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """All suffixes of ``symbols`` (non-negative integers below 65535) in order, by induced sorting.

    Suffixes are classified as smaller or larger than their successor. The leftmost of each
    smaller run are sorted first: inducing once sorts the pieces between them, equal pieces
    get equal names, and the sequence of names is sorted in turn. Inducing again from their
    final order places every other suffix. With ``depth``, suffixes that agree in so many
    symbols may stand in any order.
    """
    text = np.r_[np.asarray(symbols, np.int64) + 1, 0].astype(np.uint16)  # short numbers sort in linear time
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int32)))
    change = np.minimum.accumulate(np.where(step != 0, np.arange(n - 1), n - 1)[::-1])[::-1]
    smaller = np.r_[np.r_[step, -1][change] > 0, True]
    first = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    starts = np.r_[0, np.cumsum(np.bincount(text))]
    if len(first) > 1:
        rough = _induce(text, smaller, first[np.argsort(text[first], kind="stable")], starts)
        marked = np.zeros(n, bool)
        marked[first] = True
        pieces = rough[marked[rough]]
        length = np.zeros(n, np.int64)
        length[first] = np.diff(np.r_[first, n - 1]) + 1
        a, b = pieces[:-1], pieces[1:]
        same = length[a] == length[b]
        active, k = np.flatnonzero(same), 0
        while len(active):
            equal = text[a[active] + k] == text[b[active] + k]
            same[active[~equal]] = False
            k += 1
            active = active[equal & (length[a[active]] > k)]
        names = np.zeros(n, np.int64)
        names[pieces] = np.cumsum(np.r_[True, ~same])
        # A piece advances by two symbols at least.
        first = first[sort_by_doubling(names[first], depth and depth // 2 + 1)]
    return _induce(text, smaller, first, starts)[1:]


def permuted_prefixes(symbols: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix, in text order, how many symbols it shares with the one sorted before it.

    Symbols are below 65535. Counting stops at ``limit``. The first suffix in order shares none.
    """
    n = len(order)
    previous = np.full(n, -1, np.int64)
    previous[order[1:]] = order[:-1]
    padded = np.r_[np.asarray(symbols, np.int64), np.full(limit + 4, 65535)].astype("<u2")
    four = np.ndarray((len(padded) - 3,), "<u8", padded, strides=(2,))  # four symbols from each place on
    shared = np.zeros(n, np.int64)
    active = np.flatnonzero(previous >= 0)
    for k in range(0, limit, 4):
        unequal = four[active + k] ^ four[previous[active] + k]
        lowest = unequal & (~unequal + np.uint64(1))
        shared[active] += np.where(unequal == 0, 4, np.bitwise_count(lowest - np.uint64(1)) // 16)
        active = active[unequal == 0]
        if not len(active):
            break
    return np.minimum(shared, limit)
