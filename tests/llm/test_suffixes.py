"""Suffix arrays against plain sorting."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ccikit.llm.suffixes import permuted_prefixes, sort_by_doubling, suffix_array

SEQUENCES = st.one_of(st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(0, 255), max_size=40),
                      st.builds(lambda a, n: (a * n)[:70], st.lists(st.integers(0, 3), min_size=1, max_size=6),
                                st.integers(1, 30)))


@settings(max_examples=400, deadline=None)
@given(SEQUENCES)
def test_orders_equal_plain_sorting(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    text = np.array(symbols, np.int64)
    order = suffix_array(text)
    assert order.tolist() == expected
    assert sort_by_doubling(text).tolist() == expected
    shared = permuted_prefixes(text, order, 5)
    for a, b in zip(expected, expected[1:]):
        n = 0
        while n < 5 and max(a, b) + n < len(symbols) and symbols[a + n] == symbols[b + n]:
            n += 1
        assert shared[b] == n


def test_long_runs_of_one_symbol():
    text = np.zeros(3000, np.int64)
    assert suffix_array(text).tolist() == list(range(2999, -1, -1))
