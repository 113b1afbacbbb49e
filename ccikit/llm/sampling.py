"""Samples of a wanted size, chosen by a hash, from tables of any size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACES = 1 << 62


def hash_place(*keys: str) -> Column:
    """A number below ``PLACES`` for each row, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 2)


def hash_limit(wanted: float, rows: int) -> int:
    """The place below which about ``wanted`` of ``rows`` rows lie; all of them if there are fewer."""
    return int(PLACES * min(1.0, wanted / max(1, rows)))
