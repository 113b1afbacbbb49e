"""Matching diagnosis codes to catalogue categories.

Prefix matching is turned into equality: each row gets three keys (its first 3, 4
and 5 characters, per profile), the keys are exploded, and one hash join against
the broadcast catalogue finds every (category, prefix) pair a code matches. A
``startswith`` condition would instead need a nested-loop join. The catalogue has
a fixed, validated size, so broadcasting it is always safe; the join drops most
rows before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.catalog import Catalog, default_catalog
from ..functions.codes import DEFAULT, Profile, get_profile
from ..functions.local import local_frame

CODE = "condition_source_value"
VOCAB = "condition_source_concept_vocabulary_id"


def catalog_side(spark, catalog: Catalog | None = None) -> DataFrame:
    """(prefix, category_id, weight), broadcast when its checked size allows it."""
    cat = catalog or default_catalog()
    side = cat.pairs_frame(spark).select("prefix", "category_id", "weight")
    return F.broadcast(side) if cat.broadcastable() else side


def normalize_codes(df: DataFrame, code_col: str = CODE) -> DataFrame:
    """Adds ``code``: the raw code without any full stop."""
    return df.withColumn("code", codes.strip_dots(F.col(code_col)))


def match_categories(df: DataFrame, catalog: Catalog | None = None, profile: str | Profile = DEFAULT,
                     guard: bool = True, code_col: str = CODE, vocab_col: str = VOCAB) -> DataFrame:
    """Every catalogue pair each row matches, as extra columns prefix, category_id, weight.

    Rows matching nothing disappear; a row matching two pairs appears twice. With
    ``guard`` the profile's vocabulary guard is applied (row- or match-level).
    """
    prof = get_profile(profile)
    spark = df.sparkSession
    raw = F.col(code_col)
    # The dot-free code is computed once per row and shared by all keys and the guard.
    src = df.withColumn("_code", codes.strip_dots(raw))
    code = F.col("_code")
    if guard:
        src = src.where(codes.row_guard(raw, F.col(vocab_col), prof, code))
    keys = codes.keys_array(raw, prof, code)
    keyed = src.select("*", F.explode(keys).alias("_key")).where(F.col("_key").isNotNull()).drop("_code")
    side = catalog_side(spark, catalog)
    out = keyed.join(side, keyed["_key"] == side["prefix"], "inner").drop("_key")
    if guard:
        out = out.where(codes.match_guard(F.col("prefix"), F.col(vocab_col), prof))
    return out


def match_profiles(df: DataFrame, profiles, catalog: Catalog | None = None, code_col: str = CODE,
                   vocab_col: str = VOCAB) -> DataFrame:
    """Matches under several profiles from one pass over ``df``, tagged with ``_profile``.

    Each row's keys for every profile go through a single generator and hash
    join, so comparing profiles never reads the diagnoses twice. ``_profile``
    is the position of the profile in ``profiles``; each profile's guard applies.
    """
    profs = [get_profile(p) for p in profiles]
    spark = df.sparkSession
    raw, vocab = F.col(code_col), F.col(vocab_col)
    src = df.withColumn("_code", codes.strip_dots(raw))
    code = F.col("_code")
    entries = []
    for i, prof in enumerate(profs):
        keep = codes.row_guard(raw, vocab, prof, code)
        for key in codes.match_keys(raw, prof, code):
            entries.append(F.struct(F.lit(i).alias("_profile"), F.when(keep, key).alias("_key")))
    keyed = (src.select("*", F.inline(F.array(*entries))).where(F.col("_key").isNotNull()).drop("_code"))
    side = catalog_side(spark, catalog)
    out = keyed.join(side, keyed["_key"] == side["prefix"], "inner").drop("_key")
    guard = None
    for i, prof in enumerate(profs):
        g = F.when(F.col("_profile") == i, codes.match_guard(F.col("prefix"), vocab, prof))
        guard = g if guard is None else F.coalesce(guard, g)
    return out.where(guard)


def matches_any(raw: Column, vocabulary: Column, catalog: Catalog | None = None, guard: bool = True) -> Column:
    """True when some default key of the code equals a catalogue prefix surviving the guard."""
    cat = catalog or default_catalog()
    by_len: dict[int, set[str]] = {}
    for _, _, _, p, n in cat.pairs():
        by_len.setdefault(n, set()).add(p)
    out = F.lit(False)
    for n, key in zip(codes.KEY_LENGTHS, codes.match_keys(raw, DEFAULT)):
        hit = key.isin(*sorted(by_len.get(n, ())))
        if guard:
            hit = hit & codes.match_guard(key, vocabulary, DEFAULT)
        out = out | F.coalesce(hit, F.lit(False))
    return out


def filter_comorbid_codes(df: DataFrame, catalog: Catalog | None = None, code_col: str = CODE) -> DataFrame:
    """Rows with at least one default key equal to a catalogue prefix of its length, once each."""
    return df.where(matches_any(F.col(code_col), F.lit(None), catalog, guard=False))


def canonical_prefix(df: DataFrame, catalog: Catalog | None = None, code_col: str = CODE) -> DataFrame:
    """Adds ``prefix``: the one catalogue prefix the default profile reports, or null."""
    cat = catalog or default_catalog()
    by_len: dict[int, list[str]] = {}
    for _, _, _, p, n in cat.pairs():
        by_len.setdefault(n, []).append(p)
    by_len = {n: sorted(set(v)) for n, v in by_len.items()}
    return df.withColumn("prefix", codes.canonical_prefix(F.col(code_col), by_len))


def classify_diagnoses(df: DataFrame, catalog: Catalog | None = None, code_col: str = CODE) -> DataFrame:
    """Adds ``category_id``: the lowest category matched under the ``sql`` profile, 0 if none.

    One lookup table per key length maps a prefix to its lowest category; three
    broadcast left joins keep every input row exactly once.
    """
    cat = catalog or default_catalog()
    spark = df.sparkSession
    lowest = (cat.pairs_frame(spark).groupBy("prefix").agg(F.min("category_id").alias("cid")))
    keys = codes.match_keys(F.col(code_col), codes.SQL)
    out = df
    names = []
    for n, key in zip(codes.KEY_LENGTHS, keys):
        k, c = f"_k{n}", f"_c{n}"
        out = out.withColumn(k, key)
        side = lowest.select(F.col("prefix").alias(k), F.col("cid").alias(c))
        side = F.broadcast(side) if cat.broadcastable() else side
        out = out.join(side, k, "left").drop(k)
        names.append(c)
    return (out.withColumn("category_id", F.coalesce(F.least(*[F.col(c) for c in names]), F.lit(0)))
               .drop(*names))


def expand_dual_categories(df: DataFrame, catalog: Catalog | None = None, code_col: str = CODE) -> DataFrame:
    """Adds a second row for codes whose prefix belongs to two categories (``sql`` profile).

    The extra rows come from the catalogue's overlaps: a code starting with an
    overlapping prefix gets one more row per category beyond its first.
    """
    code = codes.strip_dots(F.col(code_col))
    extra = [F.when(code.startswith(prefix), F.lit(cid)) for prefix, cid in (catalog or default_catalog()).dual_categories()]
    if not extra:
        return df
    added = F.filter(F.array(*extra), lambda c: c.isNotNull())
    return df.withColumn("category_id", F.explode(F.concat(F.array("category_id"), added)))


def expand_parent_prefix(df: DataFrame, profile: str | Profile = DEFAULT, distinct: bool = False) -> DataFrame:
    """Appends a parent-prefix row (``437``) for each child-prefix row (``4373``)."""
    prof = get_profile(profile)
    parents = [F.when(F.col("prefix") == child, F.lit(parent)) for child, parent in prof.parent_prefixes]
    added = F.filter(F.array(*parents), lambda p: p.isNotNull()) if parents else F.array().cast("array<string>")
    out = df.withColumn("prefix", F.explode(F.concat(F.array("prefix"), added)))
    return out.distinct() if distinct else out


def filter_vocabulary_collisions(df: DataFrame, profile: str | Profile = DEFAULT,
                                 vocab_col: str = "vocabulary") -> DataFrame:
    """Drops matches on the guarded V prefixes labelled exactly ICD10CM (default rule)."""
    return df.where(codes.match_guard(F.col("prefix"), F.col(vocab_col), get_profile(profile)))


def anti_join_collisions(df: DataFrame, profile: str | Profile = DEFAULT, vocab_col: str = "vocabulary") -> DataFrame:
    """The same guard as removal of rows found in a list of (prefix, vocabulary) pairs."""
    prof = get_profile(profile)
    spark = df.sparkSession
    pairs = local_frame(spark, [(p, codes.ICD10CM) for p in prof.guard_prefixes], "_p string, _v string")
    cond = (F.col("prefix") == F.col("_p")) & (F.col(vocab_col) == F.col("_v"))
    return df.join(F.broadcast(pairs), cond, "left_anti")
