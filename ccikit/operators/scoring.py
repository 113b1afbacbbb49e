"""Counting categories once per person and adding up their weights.

The main path never joins raw diagnosis rows to persons. Matched rows are first
aggregated per person (or per person and period) to the latest start date of
each category; partial aggregation runs before the shuffle, so a person holding
a large share of all rows costs one row per map task, not a hot partition. The
birth test then runs on that small state: a category counts when its latest
matched start date is on or after the person's earliest birth date, which is
exactly "some eligible row matches it". The per-person result is a bit mask of
categories in one ``long`` (at most 63 categories, checked by the catalogue).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.catalog import Catalog, default_catalog
from ..functions.codes import DEFAULT, Profile
from . import eligibility, matching
from .eligibility import DEFAULT_TYPE_IDS, START

MASK = "category_mask"
SCORE = "comorbidity_score"


def _last(cid: int) -> str:
    return f"_last_{cid}"


def matched_rows(conditions: DataFrame, catalog: Catalog | None = None, profile: str | Profile = DEFAULT,
                 type_ids=DEFAULT_TYPE_IDS, start=None, end=None, guard: bool = True) -> DataFrame:
    """Candidate rows (type, window, known start) with every pair they match, guard applied.

    No birth test yet: callers aggregate first and test births on the aggregate.
    """
    cands = eligibility.candidate_rows(conditions, type_ids, start, end)
    return matching.match_categories(cands, catalog, profile, guard=guard)


def latest_dates(matches: DataFrame, catalog: Catalog | None = None,
                 by: Sequence[str] = ("person_id",)) -> DataFrame:
    """Per group, the latest matched start date of each category (null when unmatched)."""
    cat = catalog or default_catalog()
    aggs = [F.max(F.when(F.col("category_id") == cid, F.col(START))).alias(_last(cid))
            for cid in cat.category_ids]
    return matches.groupBy(*by).agg(*aggs)


def _mask_expr(cat: Catalog, present) -> Column:
    mask = F.lit(0).cast("bigint")
    for cid in cat.category_ids:
        mask = mask.bitwiseOR(F.when(present(cid), F.lit(cat.bit(cid)).cast("bigint"))
                              .otherwise(F.lit(0).cast("bigint")))
    return mask


def masks_after_birth(state: DataFrame, persons: DataFrame, catalog: Catalog | None = None,
                      by: Sequence[str] = ("person_id",), keep_empty: bool = False) -> DataFrame:
    """Apply the birth test to per-group latest dates, giving (by..., category_mask)."""
    cat = catalog or default_catalog()
    # Accept persons, or births already reduced to one (person_id, birth_date) row each.
    births = persons if "birth_date" in persons.columns else eligibility.birth_dates(persons)
    j = state.join(births, "person_id", "inner")
    mask = _mask_expr(cat, lambda cid: F.col(_last(cid)) >= F.col("birth_date"))
    out = j.select(*by, mask.alias(MASK))
    return out if keep_empty else out.where(F.col(MASK) != 0)


def category_masks(conditions: DataFrame, persons: DataFrame, catalog: Catalog | None = None,
                   profile: str | Profile = DEFAULT, type_ids=DEFAULT_TYPE_IDS, start=None, end=None,
                   by: Mapping[str, Column] | None = None) -> DataFrame:
    """(person_id, [extra groups], category_mask) for every group with a matched category.

    ``by`` adds grouping columns computed from each diagnosis row, such as its year.
    """
    cat = catalog or default_catalog()
    m = matched_rows(conditions, cat, profile, type_ids, start, end)
    keys = ["person_id"]
    for name, expr in (by or {}).items():
        m = m.withColumn(name, expr)
        keys.append(name)
    return masks_after_birth(latest_dates(m, cat, keys), persons, cat, keys)


def has_category(mask: Column, cat: Catalog, cid: int) -> Column:
    return mask.bitwiseAND(F.lit(cat.bit(cid)).cast("bigint")) != 0


def score_expr(mask: Column, catalog: Catalog | None = None) -> Column:
    """Sum of the weights of the categories set in ``mask``, as a bigint."""
    cat = catalog or default_catalog()
    total = F.lit(0).cast("bigint")
    for cid in cat.category_ids:
        w = cat.weights[cid]
        if w:
            total = total + F.when(has_category(mask, cat, cid), F.lit(w).cast("bigint")).otherwise(0)
    return total


def scores(masks: DataFrame, catalog: Catalog | None = None, by: Sequence[str] = ("person_id",)) -> DataFrame:
    """(by..., comorbidity_score) from category masks."""
    return masks.select(*by, score_expr(F.col(MASK), catalog).alias(SCORE))


def mask_categories(masks: DataFrame, catalog: Catalog | None = None,
                    by: Sequence[str] = ("person_id",)) -> DataFrame:
    """One row per group and category set in its mask: (by..., category_id)."""
    cat = catalog or default_catalog()
    ids = F.array(*[F.when(has_category(F.col(MASK), cat, cid), F.lit(cid)) for cid in cat.category_ids])
    return (masks.select(*by, F.explode(ids).alias("category_id"))
                 .where(F.col("category_id").isNotNull()))


def lifetime_scores(conditions: DataFrame, persons: DataFrame, catalog: Catalog | None = None,
                    profile: str | Profile = DEFAULT, type_ids=DEFAULT_TYPE_IDS,
                    start=None, end=None) -> DataFrame:
    """(person_id, comorbidity_score) for every person with a matched eligible diagnosis."""
    cat = catalog or default_catalog()
    return scores(category_masks(conditions, persons, cat, profile, type_ids, start, end), cat)


def person_categories(conditions: DataFrame, persons: DataFrame, catalog: Catalog | None = None,
                      profile: str | Profile = DEFAULT, type_ids=DEFAULT_TYPE_IDS,
                      start=None, end=None) -> DataFrame:
    """Distinct (person_id, category_id) pairs with at least one eligible match."""
    cat = catalog or default_catalog()
    return mask_categories(category_masks(conditions, persons, cat, profile, type_ids, start, end), cat)


def category_weights(person_cats: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """Attach each category's weight to (person_id, category_id) rows."""
    cat = catalog or default_catalog()
    w = F.create_map(*[x for cid in cat.category_ids for x in (F.lit(cid), F.lit(cat.weights[cid]))])
    return person_cats.withColumn("weight", w[F.col("category_id")].cast("int"))


def sum_weights(weighted: DataFrame) -> DataFrame:
    """(person_id, comorbidity_score) as the sum of weights per person."""
    return weighted.groupBy("person_id").agg(F.sum("weight").cast("bigint").alias(SCORE))


def person_code_lists(matches: DataFrame) -> DataFrame:
    """(person_id, prefixes): each person's matched prefixes, distinct and sorted.

    A list holds at most the catalogue's prefixes, so its size is bounded by the
    catalogue, not by how many rows a person has.
    """
    return matches.groupBy("person_id").agg(F.sort_array(F.collect_set("prefix")).alias("prefixes"))


def score_code_lists(prefixes: Column, catalog: Catalog | None = None) -> Column:
    """Score of an array of matched prefixes: the weight of each category it overlaps."""
    cat = catalog or default_catalog()
    total = F.lit(0).cast("bigint")
    for c in sorted(cat.categories, key=lambda c: c.category_id):
        lst = F.array(*[F.lit(p) for p in c.prefixes])
        total = total + F.when(F.arrays_overlap(prefixes, lst), F.lit(c.weight).cast("bigint")).otherwise(0)
    return total


def hierarchical_mask(mask: Column, catalog: Catalog | None = None,
                      pairs: Sequence[tuple[int, int]] = ((10, 11), (9, 15), (14, 16))) -> Column:
    """Clear a mild category's bit when its severe form (mild, severe) is also set."""
    cat = catalog or default_catalog()
    out = mask
    for mild, severe in pairs:
        both = has_category(out, cat, mild) & has_category(out, cat, severe)
        out = F.when(both, out.bitwiseAND(F.lit(~cat.bit(mild)).cast("bigint"))).otherwise(out)
    return out


def bit_expr(category: Column, catalog: Catalog | None = None) -> Column:
    """The mask bit of a category id column, as a bigint."""
    cat = catalog or default_catalog()
    bits = F.create_map(*[x for cid in cat.category_ids for x in (F.lit(cid), F.lit(cat.bit(cid)).cast("bigint"))])
    return bits[category]


def day_masks(conditions: DataFrame, persons: DataFrame, catalog: Catalog | None = None,
              profile: str | Profile = DEFAULT, type_ids=DEFAULT_TYPE_IDS) -> DataFrame:
    """(person_id, condition_start_date, category_mask) of eligible matched rows.

    One row per person and distinct start date: the birth test runs on these
    aggregated days, and a person's rows are bounded by the calendar, not by
    how many diagnoses they have.
    """
    cat = catalog or default_catalog()
    m = matched_rows(conditions, cat, profile, type_ids)
    per_day = m.groupBy("person_id", START).agg(F.bit_or(bit_expr(F.col("category_id"), cat)).alias(MASK))
    births = eligibility.birth_dates(persons)
    return (per_day.join(births, "person_id").where(F.col(START) >= F.col("birth_date"))
                   .select("person_id", START, MASK))
