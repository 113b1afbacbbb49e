"""Sample sizes for small and very large tables."""

from __future__ import annotations

import pytest

from ccikit.llm.sampling import PLACES, hash_limit, hash_place


def test_large_tables_give_their_rows():
    for rows in (5_000, 10**8, 10**10, 10**13):
        assert hash_limit(40, rows) / PLACES * rows == pytest.approx(40, rel=0.001)
    assert hash_limit(40, 7) == hash_limit(40, 0) == PLACES


def test_places_are_spread_evenly(spark):
    rows = spark.range(20_000).where(hash_place("id") < hash_limit(2_000, 20_000)).count()
    assert 1_800 < rows < 2_200
    assert spark.range(1000).where((hash_place("id") >= 0) & (hash_place("id") < PLACES)).count() == 1000
