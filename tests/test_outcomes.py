"""Outcome jobs on a small cohort built by the test, where the answer is known by construction."""

from __future__ import annotations

import datetime as dt
import tempfile

from ccikit.plans import outcomes
from ccikit.sources import schemas


def _write_cohort(spark, root):
    # Made-up persons: half carry metastatic cancer, and deaths are far more frequent among them.
    persons, conds, deaths = [], [], []
    for pid in range(1, 401):
        persons.append((pid, dt.datetime(1950, 1, 1)))
        sick = pid <= 200
        if sick:
            conds.append((pid, 32840, dt.date(2020, 5, 1), None, "C78.0", "ICD10CM"))
        else:
            conds.append((pid, 32840, dt.date(2020, 5, 1), None, "R05", "ICD10CM"))
        died = (pid % 10 < 6) if sick else (pid % 20 == 0)
        if died:
            deaths.append((pid, dt.date(2024, 6, 1)))
    # An odd row: a death recorded before the index date removes the person from the cohort.
    persons.append((999, dt.datetime(1950, 1, 1)))
    deaths.append((999, dt.date(2023, 1, 1)))
    spark.createDataFrame(persons, schemas.struct_of("person", schemas.SCORING_PERSON_COLUMNS)) \
        .write.parquet(f"{root}/person.parquet")
    spark.createDataFrame(conds, schemas.struct_of("condition_occurrence", schemas.SCORING_CONDITION_COLUMNS)) \
        .write.parquet(f"{root}/condition_occurrence.parquet")
    spark.createDataFrame(deaths, schemas.struct_of("death", ("person_id", "death_date"))) \
        .write.parquet(f"{root}/death.parquet")


def test_refit_finds_the_deadly_category(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_cohort(spark, root)
    rows = {r["category_id"]: r for r in outcomes.mortality_weight_refit(spark, root).collect()}
    assert rows[16]["n_persons"] == 200 and rows[16]["n_died"] == 120
    assert rows[16]["odds_ratio"] > 6 and rows[16]["refit_weight"] == 6
    assert all(rows[c]["refit_weight"] == 0 for c in rows if c != 16)


def test_mortality_bands_and_concordance(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_cohort(spark, root)
    bands = {r["band"]: r for r in outcomes.mortality_by_score(spark, root).collect()}
    assert set(bands) == {"0", "1-2", "3-4", "5+"}
    assert (bands["0"]["n_persons"], bands["0"]["n_died"]) == (200, 10)
    assert (bands["5+"]["n_persons"], bands["5+"]["n_died"]) == (200, 120)
    assert bands["1-2"]["n_persons"] == 0 and bands["1-2"]["death_rate"] is None
    c = outcomes.cci_concordance(spark, root).first()
    assert (c["n_died"], c["n_survived"]) == (130, 270)
    # Brute force over all died/survived pairs.
    scores = [6] * 200 + [0] * 200
    died = [pid % 10 < 6 for pid in range(1, 201)] + [pid % 20 == 0 for pid in range(201, 401)]
    d = [s for s, x in zip(scores, died) if x]
    s = [s for s, x in zip(scores, died) if not x]
    conc = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in d for b in s) / (len(d) * len(s))
    assert abs(c["c_statistic"] - conc) < 1e-12


def test_weights_of_2011(spark, sf0001):
    from ccikit.plans import scores, steps

    # Categories by their weight.
    weights = {c: w for w, ids in {0: (1, 3, 4, 8, 10), 1: (6, 7, 11, 13), 2: (2, 5, 9, 12, 14), 4: (15, 17), 6: (16,)}.items() for c in ids}
    expected = {}
    for row in steps.person_categories(spark, sf0001).collect():
        expected[row.person_id] = expected.get(row.person_id, 0) + weights[row.category_id]
    assert {r.person_id: r.comorbidity_score for r in scores.cci_2011_weights(spark, sf0001).collect()} == expected
    assert 0 in expected.values()
    old = scores.lifetime(spark, sf0001).collect()
    assert sorted(scores.cci_2011_weights(spark, sf0001, weights="1987").collect()) == sorted(old)
