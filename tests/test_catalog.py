"""The catalogue: sizes, overlaps, the pinned checksum and validation."""

from __future__ import annotations

from collections import Counter

import pytest

from ccikit.functions.catalog import (CATALOG_SHA256, Catalog, CatalogError, Category, default_catalog,
                                      expand_codes)


def test_counts_and_checksum():
    cat = default_catalog()
    pairs = cat.pairs()
    prefixes = {p[3] for p in pairs}
    assert len(pairs) == 503
    assert len(prefixes) == 500
    assert Counter(len(p) for p in prefixes) == {3: 252, 4: 223, 5: 25}
    assert cat.checksum() == CATALOG_SHA256


def test_weights():
    w = default_catalog().weights
    assert [w[c] for c in range(1, 18)] == [1] * 10 + [2] * 4 + [3, 6, 6]


def test_overlaps():
    assert default_catalog().overlaps() == {"40403": [2, 13], "40413": [2, 13], "40493": [2, 13], "4373": [3, 4]}
    assert default_catalog().dual_categories() == [("40403", 13), ("40413", 13), ("40493", 13), ("4373", 4)]


def test_ranges_keep_width():
    assert expand_codes("042-044 B20-B22 B24") == ["042", "043", "044", "B20", "B21", "B22", "B24"]
    assert expand_codes("I425-I427") == ["I425", "I426", "I427"]
    with pytest.raises(CatalogError):
        expand_codes("I25-I3")


@pytest.mark.parametrize("prefix", ["I2", "I25211", "", "I2.5"])
def test_rejects_unmatchable_prefixes(prefix):
    with pytest.raises(CatalogError):
        Catalog((Category(1, "x", 1, (prefix,)),))


def test_rejects_too_many_categories():
    cats = tuple(Category(i, f"c{i}", 1, (f"A{i:02d}",)) for i in range(64))
    with pytest.raises(CatalogError):
        Catalog(cats)


def test_rejects_redundant_prefix():
    with pytest.raises(CatalogError):
        Catalog((Category(1, "x", 1, ("I25", "I252")),))


def test_custom_weights():
    cat = default_catalog().with_weights({c: 0 for c in range(1, 18)})
    assert set(cat.weights.values()) == {0}
    with pytest.raises(CatalogError):
        default_catalog().with_weights({1: 1})
