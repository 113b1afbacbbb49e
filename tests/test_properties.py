"""Laws the jobs must obey, and agreement between alternative formulations of the same index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ccikit.functions.codes import DEFAULT
from ccikit.operators import eligibility, matching, scoring
from ccikit.plans import cohorts, scores, steps, temporal
from ccikit.sources.readers import ClinicalTables

from .conftest import as_dict


def _tables(spark, sf):
    t = ClinicalTables(spark, sf)
    return t.conditions(), t.persons()


def test_repeats_and_order_change_nothing(spark, sf001):
    conds, persons = _tables(spark, sf001)
    base = as_dict(scoring.lifetime_scores(conds, persons))
    doubled = conds.unionByName(conds).orderBy(F.rand(7))
    assert as_dict(scoring.lifetime_scores(doubled, persons.unionByName(persons))) == base


def test_scores_in_range(spark, sf001):
    conds, persons = _tables(spark, sf001)
    s = scoring.lifetime_scores(conds, persons).agg(F.min("comorbidity_score"), F.max("comorbidity_score")).first()
    assert 1 <= s[0] and s[1] <= 33


def test_widening_window_never_lowers(spark, sf001):
    conds, persons = _tables(spark, sf001)
    narrow = as_dict(scoring.lifetime_scores(conds, persons, start=dt.date(2015, 1, 3), end=dt.date(2016, 1, 3)))
    wide = as_dict(scoring.lifetime_scores(conds, persons, start=dt.date(2010, 1, 1), end=dt.date(2020, 1, 1)))
    life = as_dict(scoring.lifetime_scores(conds, persons))
    for p, s in narrow.items():
        assert wide[p] >= s and life[p] >= s


def test_adjacent_windows_partition_rows(spark, sf001):
    conds, _ = _tables(spark, sf001)
    a, b, c = dt.date(2014, 1, 1), dt.date(2015, 1, 1), dt.date(2016, 6, 1)

    def n(s, e):
        return eligibility.filter_date_window(conds, s, e).count()

    assert n(a, b) + n(b, c) == n(a, c)


def test_chain_of_list_scoring_equals_lifetime(spark, sf001):
    """Person prefixes, parent expansion, guard, lists, then list scoring equal the main path."""
    conds, persons = _tables(spark, sf001)
    prefixes = steps.person_prefixes(conds, persons)
    guarded = matching.filter_vocabulary_collisions(matching.expand_parent_prefix(prefixes, DEFAULT))
    lists = guarded.groupBy("person_id").agg(F.collect_set("prefix").alias("prefixes"))
    scored = lists.select("person_id", scoring.score_code_lists(F.col("prefixes")).alias("comorbidity_score"))
    assert as_dict(scored) == as_dict(scoring.lifetime_scores(conds, persons))


def test_chain_of_anti_join_and_first_match_equals_lifetime(spark, sf001):
    """Set union, anti join, category lookup, first row per category and a weight sum."""
    conds, persons = _tables(spark, sf001)
    prefixes = matching.expand_parent_prefix(steps.person_prefixes(conds, persons), DEFAULT, distinct=True)
    kept = matching.anti_join_collisions(prefixes)
    side = matching.catalog_side(spark)
    looked_up = kept.join(side, "prefix")
    first = scoring.category_weights(looked_up.groupBy("person_id", "category_id").agg(F.min("prefix")))
    assert as_dict(scoring.sum_weights(first)) == as_dict(scoring.lifetime_scores(conds, persons))


def test_chain_of_classification_equals_sql_profile(spark, sf001):
    """Classify, deduplicate, add dual categories, guard, count once, weigh and sum."""
    from ccikit.functions import codes
    conds, persons = _tables(spark, sf001)
    eligible = eligibility.eligible_rows(conds, persons)
    classified = matching.classify_diagnoses(eligible).select(
        "person_id", "condition_start_date", "condition_end_date", "condition_source_value",
        "condition_source_concept_vocabulary_id", "category_id").distinct()
    expanded = matching.expand_dual_categories(classified)
    kept = expanded.where(codes.row_guard(F.col("condition_source_value"),
                                          F.col("condition_source_concept_vocabulary_id"), codes.SQL))
    cats = kept.where(F.col("category_id") > 0).select("person_id", "category_id").distinct()
    got = as_dict(scoring.sum_weights(scoring.category_weights(cats)))
    assert got == as_dict(scoring.lifetime_scores(conds, persons, profile="sql"))


def test_with_codes_score_equals_lifetime(spark, sf001):
    conds, persons = _tables(spark, sf001)
    rows = scores.with_codes(conds, persons).collect()
    life = as_dict(scoring.lifetime_scores(conds, persons))
    assert {r["person_id"]: r["comorbidity_score"] for r in rows} == life
    for r in rows:
        assert r["prefixes"] == sorted(set(r["prefixes"])) and all("." not in p for p in r["prefixes"])


def test_cumulative_ends_at_lifetime(spark, sf001):
    rows = temporal.cci_cumulative_by_year(spark, sf001).collect()
    life = as_dict(scores.lifetime(spark, sf001))
    last: dict[int, tuple[int, int]] = {}
    for r in sorted(rows, key=lambda r: (r["person_id"], r["year"])):
        prev = last.get(r["person_id"])
        assert prev is None or r["comorbidity_score"] >= prev[1]
        last[r["person_id"]] = (r["year"], r["comorbidity_score"])
    assert {p: s for p, (_, s) in last.items()} == life


def test_change_log_rises_to_lifetime(spark, sf001):
    rows = temporal.cci_change_log(spark, sf001).collect()
    life = as_dict(scores.lifetime(spark, sf001))
    last = {}
    for r in sorted(rows, key=lambda r: (r["person_id"], r["load_date"])):
        assert r["comorbidity_score"] > last.get(r["person_id"], 0)
        last[r["person_id"]] = r["comorbidity_score"]
    assert last == life


def test_hierarchical_never_above_lifetime(spark, sf001):
    h = as_dict(scores.cci_hierarchical(spark, sf001))
    life = as_dict(scores.lifetime(spark, sf001))
    assert h.keys() == life.keys() and all(h[p] <= life[p] for p in h)


def test_groups_of_two_are_the_pairs(spark, sf001):
    pairs = {f"{r.category_a},{r.category_b}": r.n_persons for r in cohorts.category_cooccurrence(spark, sf001).collect()}
    groups = cohorts.category_groups(spark, sf001).where("n_categories = 2").collect()
    assert {r.categories: r.n_persons for r in groups} == pairs


def test_cooccurrence_bounded_by_prevalence(spark, sf001):
    prev = {r["category_id"]: r["n_persons"] for r in cohorts.category_prevalence(spark, sf001).collect()}
    for r in cohorts.category_cooccurrence(spark, sf001).collect():
        assert r["n_persons"] <= min(prev[r["category_a"]], prev[r["category_b"]])


def test_approximate_prevalence_within_bound(spark, sf001):
    exact = {r["category_id"]: r["n_persons"] for r in cohorts.category_prevalence(spark, sf001).collect()}
    for r in cohorts.approx_category_prevalence(spark, sf001).collect():
        n = exact[r["category_id"]]
        if n == 0:
            assert r["n_persons_est"] == 0
        else:
            assert abs(r["n_persons_est"] - n) <= 0.05 * n


def test_approximate_quantiles_within_bound(spark, sf001):
    values = sorted(r["comorbidity_score"] for r in scores.lifetime(spark, sf001).collect())
    n = len(values)
    for r in cohorts.approx_score_quantiles(spark, sf001).collect():
        q, v = r["quantile"], r["comorbidity_score"]
        assert v in values
        assert sum(x <= v for x in values) >= (q - 0.01) * n
        assert sum(x < v for x in values) <= (q + 0.01) * n


def test_custom_weights(spark, sf001):
    zero = scores.cci_custom_weights(spark, sf001, {c: 0 for c in range(1, 18)})
    assert zero.where("comorbidity_score <> 0").count() == 0
    assert zero.count() == scores.lifetime(spark, sf001).count()
