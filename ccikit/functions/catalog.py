"""The comorbidity catalogue: categories, weights, ICD prefixes and their validation.

The catalogue is plain data. It is small and of fixed size (17 categories, 503
category/prefix pairs), so every job ships it to executors as a broadcast side
of a hash join; :func:`Catalog.broadcastable` guards that assumption for
caller-supplied catalogues.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 17 categories of Quan et al. (2005) with the Charlson et al. (1987) weights.
# Ids 1 to 17 in the usual order. Each code list is written as published: ICD-9-CM
# and ICD-10-CM prefixes without dots, and "a-b" is an inclusive range at fixed
# width ("042-044" is 042, 043, 044).
CATEGORY_DEFINITIONS: tuple[tuple[int, str, int, str], ...] = (
    (1, "myocardial_infarction", 1, "410 412 I21 I22 I252"),
    (2, "congestive_heart_failure", 1,
     "39891 40201 40211 40291 40401 40403 40411 40413 40491 40493 4254-4259 428 "
     "I099 I110 I130 I132 I255 I420 I425-I429 I43 I50 P290"),
    (3, "peripheral_vascular", 1,
     "0930 4373 440 441 4431-4439 4471 5571 5579 V434 "
     "I70 I71 I731 I738 I739 I771 I790 I792 K551 K558 K559 Z958 Z959"),
    (4, "cerebrovascular", 1, "36234 430-438 G45 G46 H340 I60-I69"),
    (5, "dementia", 1, "290 29410 29411 3312 F00-F03 F051 G30 G311"),
    (6, "chronic_pulmonary", 1,
     "4168 4169 490-496 500-505 5064 5081 5088 I278 I279 J40-J47 J60-J67 J684 J701 J703"),
    (7, "connective_tissue", 1, "4465 7100-7104 7140-7142 7148 725 M05 M06 M315 M32-M34 M351 M353 M360"),
    (8, "peptic_ulcer", 1, "531-534 K25-K28"),
    (9, "mild_liver", 1,
     "07022 07023 07032 07033 07044 07054 0706 0709 570 571 5733 5734 5738 5739 V427 "
     "B18 K700-K703 K709 K713-K715 K717 K73 K74 K760 K762-K764 K768 K769 Z944"),
    (10, "diabetes_uncomplicated", 1,
     "2500-2503 2508 2509 E100 E101 E106 E108 E109 E110 E111 E116 E118 E119 E120 E121 E126 "
     "E128 E129 E130 E131 E136 E138 E139 E140 E141 E146 E148 E149"),
    (11, "diabetes_complicated", 2,
     "2504-2507 E102-E105 E107 E112-E115 E117 E122-E125 E127 E132-E135 E137 E142-E145 E147"),
    (12, "hemiplegia_paraplegia", 2, "3341 342 343 3440-3446 3449 G041 G114 G801 G802 G81 G82 G830-G834 G839"),
    (13, "renal", 2,
     "40301 40311 40391 40402 40403 40412 40413 40492 40493 582 5830-5832 5834 5836 5837 585 586 "
     "5880 V420 V451 V56 I120 I131 N032-N037 N052-N057 N18 N19 N250 Z490-Z492 Z940 Z992"),
    (14, "cancer", 2,
     "140-165 170-172 174-176 179-195 200-208 2386 "
     "C00-C26 C30-C34 C37-C41 C43 C45-C58 C60-C76 C81-C85 C88 C90-C97"),
    (15, "severe_liver", 3, "4560-4562 5722-5724 5728 I850 I859 I864 I982 K704 K711 K721 K729 K765-K767"),
    (16, "metastatic_cancer", 6, "196-199 C77-C80"),
    (17, "aids", 6, "042-044 B20-B22 B24"),
)

# ICD-9-CM V prefixes that collide with ICD-10-CM external-cause codes. The default
# rule drops a match on one of them when the row is labelled exactly ICD10CM.
GUARDED_PREFIXES: tuple[str, ...] = ("V434", "V427", "V420", "V451", "V56")

# The ``sql`` profile's form of the same guard: code prefixes it tests, including its
# "V4276" spelling, applied when the label is ICD10CM or missing.
SQL_GUARDED_PREFIXES: tuple[str, ...] = ("V434", "V4276", "V420", "V451", "V56")

# The vocabulary label the guard rejects.
ICD10CM = "ICD10CM"

# Pinned SHA-256 of the expanded catalogue, one "<category_id>:<prefix>" line per pair
# sorted by id, then prefix.
CATALOG_SHA256 = "64ebd2ccb79ae4042822ac6453fd3e0d08929d5630c6e55dc25132c3618ec4be"

# The score state keeps one bit per category in a signed 64-bit long.
MAX_CATEGORIES = 63
VALID_PREFIX_LENGTHS = (3, 4, 5)
# Upper bound on pairs shipped as a broadcast side; beyond it the match becomes a
# shuffled join.
MAX_BROADCAST_PAIRS = 200_000


class CatalogError(ValueError):
    """Raised for a catalogue that the matching rule cannot use."""


def expand_codes(text: str) -> list[str]:
    """Expand a code list such as ``"042-044 B20-B22 B24"`` into single prefixes."""
    prefixes: list[str] = []
    for token in text.split():
        if "-" not in token:
            prefixes.append(token)
            continue
        low, high = token.split("-")
        stem_len = len(low) - len(low.lstrip("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        stem = low[:stem_len]
        if len(low) != len(high) or high[:stem_len] != stem:
            raise CatalogError(f"range {token!r} must keep its width and letter stem")
        width = len(low) - stem_len
        first, last = int(low[stem_len:]), int(high[stem_len:])
        if last < first:
            raise CatalogError(f"range {token!r} runs backwards")
        prefixes.extend(f"{stem}{n:0{width}d}" for n in range(first, last + 1))
    return prefixes


@dataclass(frozen=True)
class Category:
    category_id: int
    name: str
    weight: int
    prefixes: tuple[str, ...]


@dataclass(frozen=True)
class Catalog:
    """A validated set of categories, each with a weight and distinct prefixes."""

    categories: tuple[Category, ...]

    def __post_init__(self) -> None:
        validate(self.categories)

    # -- construction -------------------------------------------------------------
    @classmethod
    def from_definitions(cls, definitions: Iterable[tuple[int, str, int, str]]) -> "Catalog":
        cats = tuple(
            Category(cid, name, weight, tuple(sorted(set(expand_codes(codes)))))
            for cid, name, weight, codes in definitions
        )
        return cls(cats)

    def with_weights(self, weights: Mapping[int, int]) -> "Catalog":
        """The same categories and prefixes with weights replaced by ``weights``."""
        missing = {c.category_id for c in self.categories} - set(weights)
        if missing:
            raise CatalogError(f"no weight for categories {sorted(missing)}")
        for cid, w in weights.items():
            if not isinstance(w, int) or w < 0:
                raise CatalogError(f"weight of category {cid} must be a non-negative integer")
        cats = tuple(
            Category(c.category_id, c.name, int(weights[c.category_id]), c.prefixes)
            for c in self.categories
        )
        return Catalog(cats)

    # -- views ----------------------------------------------------------------------
    @property
    def weights(self) -> dict[int, int]:
        return {c.category_id: c.weight for c in self.categories}

    @property
    def names(self) -> dict[int, str]:
        return {c.category_id: c.name for c in self.categories}

    @property
    def category_ids(self) -> list[int]:
        return sorted(c.category_id for c in self.categories)

    def pairs(self) -> list[tuple[int, str, int, str, int]]:
        """Long form: (category_id, category, weight, prefix, prefix_len), checksum order."""
        rows = [
            (c.category_id, c.name, c.weight, p, len(p))
            for c in self.categories
            for p in c.prefixes
        ]
        return sorted(rows, key=lambda r: (r[0], r[3]))

    def checksum(self) -> str:
        text = "".join(f"{cid}:{p}\n" for cid, _, _, p, _ in self.pairs())
        return hashlib.sha256(text.encode("ascii")).hexdigest()

    def bit(self, category_id: int) -> int:
        """Bit of a category in the per-person category mask."""
        return 1 << (self.category_ids.index(category_id))

    def overlaps(self) -> dict[str, list[int]]:
        """Prefixes that place one code in several categories.

        For each prefix p, C(p) holds the categories owning p or a leading part of
        p; only prefixes with more than one category are returned.
        """
        owners: dict[str, set[int]] = {}
        for cid, _, _, p, _ in self.pairs():
            owners.setdefault(p, set()).add(cid)
        result = {}
        for p in owners:
            cats = set()
            for n in range(1, len(p) + 1):
                cats |= owners.get(p[:n], set())
            if len(cats) > 1:
                result[p] = sorted(cats)
        return dict(sorted(result.items()))

    def dual_categories(self) -> list[tuple[str, int]]:
        """(prefix, extra category) rows the ``sql`` profile adds after a first match.

        A code starting with an overlapping prefix is classified to its lowest
        category; each other category of that prefix becomes an extra row.
        """
        return [(p, c) for p, cats in self.overlaps().items() for c in cats[1:]]

    def broadcastable(self) -> bool:
        return len(self.pairs()) <= MAX_BROADCAST_PAIRS

    # -- DataFrames -----------------------------------------------------------------
    def pairs_frame(self, spark: SparkSession) -> DataFrame:
        """The long form as a local relation; built once per session and catalogue."""
        return _pairs_frame(spark, self)

    def categories_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (c.category_id, c.name, c.weight, list(c.prefixes))
            for c in sorted(self.categories, key=lambda c: c.category_id)
        ]
        from .local import local_frame
        return local_frame(spark, rows, CATEGORIES_DDL)


@functools.lru_cache(maxsize=32)
def _pairs_frame(spark: SparkSession, catalog: "Catalog") -> DataFrame:
    from .local import local_frame
    return local_frame(spark, catalog.pairs(), PAIRS_DDL)


PAIRS_DDL = "category_id int, category string, weight int, prefix string, prefix_len int"
CATEGORIES_DDL = "category_id int, category string, weight int, prefixes array<string>"

PAIRS_SCHEMA = T.StructType([
    T.StructField("category_id", T.IntegerType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("weight", T.IntegerType(), False),
    T.StructField("prefix", T.StringType(), False),
    T.StructField("prefix_len", T.IntegerType(), False),
])

CATEGORIES_SCHEMA = T.StructType([
    T.StructField("category_id", T.IntegerType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("weight", T.IntegerType(), False),
    T.StructField("prefixes", T.ArrayType(T.StringType(), False), False),
])


def validate(categories: Iterable[Category]) -> None:
    """Reject catalogues the matching and scoring rules cannot represent."""
    cats = list(categories)
    if not cats:
        raise CatalogError("a catalogue needs at least one category")
    if len(cats) > MAX_CATEGORIES:
        raise CatalogError(f"at most {MAX_CATEGORIES} categories fit the score state, got {len(cats)}")
    ids = [c.category_id for c in cats]
    if len(set(ids)) != len(ids):
        raise CatalogError("category ids must be distinct")
    for c in cats:
        if c.weight < 0:
            raise CatalogError(f"category {c.category_id} has a negative weight")
        for p in c.prefixes:
            if not p:
                raise CatalogError(f"category {c.category_id} has an empty prefix")
            if len(p) not in VALID_PREFIX_LENGTHS:
                raise CatalogError(
                    f"prefix {p!r} of category {c.category_id} has length {len(p)}; "
                    f"only {VALID_PREFIX_LENGTHS} are matched"
                )
            if "." in p:
                raise CatalogError(f"prefix {p!r} must be written without dots")
        own = set(c.prefixes)
        for p in c.prefixes:
            for n in range(1, len(p)):
                if p[:n] in own:
                    raise CatalogError(
                        f"prefix {p!r} of category {c.category_id} is redundant: {p[:n]!r} already covers it")


def default_catalog() -> Catalog:
    """The published catalogue with the 1987 weights."""
    return _DEFAULT


_DEFAULT = Catalog.from_definitions(CATEGORY_DEFINITIONS)


def catalog_values_sql(catalog: Catalog | None = None) -> str:
    """The catalogue's long form as a SQL ``VALUES`` relation named ``catalog``.

    Reference SQL written against the raw tables uses it in place of ``{catalog}``.
    """
    cat = catalog or default_catalog()
    rows = ",\n    ".join(f"({cid}, '{name}', {w}, '{p}')" for cid, name, w, p, _ in cat.pairs())
    return f"(VALUES\n    {rows}\n) AS catalog(category_id, category, weight, prefix)"


def render_sql(template: str, catalog: Catalog | None = None) -> str:
    """Fill the ``{catalog}`` placeholder of a reference SQL text."""
    return template.replace("{catalog}", catalog_values_sql(catalog))
