"""The hazard model against a plain fit that lists who is at risk at each death."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from ccikit.plans import studies, survival

from .test_reference_sql import run_reference


def plain_fit(rows):
    """(coefficients, standard errors) from rows of (score, age, first day, last day, died)."""
    data = np.array(rows, float)
    x, first, last = data[:, :2] - data[:, :2].mean(axis=0), data[:, 2], data[:, 3]
    beta = np.zeros(2)
    for _ in range(50):
        slope, curve = np.zeros(2), np.zeros((2, 2))
        for k in np.flatnonzero(data[:, 4]):
            risk = (first <= last[k]) & (last[k] <= last)
            w = np.exp(x[risk] @ beta)
            mean = w @ x[risk] / w.sum()
            slope += x[k] - mean
            curve += (x[risk].T * w) @ x[risk] / w.sum() - np.outer(mean, mean)
        step = np.linalg.solve(curve, slope)
        beta = beta + step
    return beta, np.sqrt(np.diag(np.linalg.inv(curve)))


def frame(spark, rows):
    return spark.createDataFrame(rows, "comorbidity_score long, age double, _first int, _last int, died boolean")


def test_fit_equals_a_plain_one(spark):
    random.seed(8)
    # Made-up follow-up: higher scores and ages die sooner; many deaths fall on the same day.
    rows = []
    for _ in range(300):
        score, age, start, day = random.randint(0, 3), random.randint(30, 90) / 10, 0, random.randint(0, 9)
        end = min(40, int(random.expovariate(0.01 * 1.5 ** (score + age / 3))))
        if day < end:
            rows.append((score, age, 0, day, False))
            score, start = score + 2, day + 1
        rows.append((score, age, start, end, end < 40))
    fit = survival.fit_hazards(frame(spark, rows))
    beta, error = plain_fit(rows)
    assert [fit[t][0] for t in survival.TERMS] == pytest.approx(beta, rel=1e-6)
    assert [fit[t][1] for t in survival.TERMS] == pytest.approx(error, rel=1e-6)


@pytest.mark.parametrize("rows", [
    [(1, 5.0, 0, 9, False), (2, 6.0, 0, 9, False)],  # nobody dies
    [(1, 5.0, 0, 3, True), (1, 6.0, 0, 9, False), (1, 5.5, 0, 5, True)],  # all scores are equal
    [(k, 5.0 + k % 3, 0, 20 - k, True) for k in range(9)],  # the highest score always dies first
    []])
def test_no_finite_maximum_gives_no_estimate(spark, rows):
    assert survival.fit_hazards(frame(spark, rows)) == {"comorbidity_score": None, "age": None}


def test_model_of_the_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    intervals = run_reference(folder, studies.SURVIVAL_INTERVALS_SQL)
    born = run_reference(folder, "SELECT person_id, MIN(year_of_birth) AS born FROM person GROUP BY person_id")
    table = intervals.merge(born, on="person_id")
    start = table.groupby("observation_period_id")["interval_start"].transform("min")
    rows = [(r.comorbidity_score, (s.year - r.born) / 10, (r.interval_start - s).days, (r.interval_end - s).days, r.died)
            for r, s in zip(table.itertuples(), start)]
    found = {r.term: r for r in survival.cci_survival_model(spark, folder).collect()}
    beta, error = plain_fit(rows)
    assert [found[t].coefficient for t in survival.TERMS] == pytest.approx(beta, rel=1e-6)
    assert [found[t].standard_error for t in survival.TERMS] == pytest.approx(error, rel=1e-6)
    assert found["age"].hazard_ratio == pytest.approx(np.exp(beta[1]))


def test_a_curve_worked_by_hand(spark, tmp_path):
    # Made-up cohort of five without diagnoses: deaths on days 2 and 4, one leaves on day 3, two stay to day 9.
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    tables = {
        "cohort": ([(1, p, day(0)) for p in range(5)], "cohort_definition_id long, subject_id long, cohort_start_date date"),
        "observation_period": ([(p, p, day(-9), day({2: 3}.get(p, 9))) for p in range(5)],
                               "observation_period_id long, person_id long, observation_period_start_date date, observation_period_end_date date"),
        "death": ([(0, day(2)), (1, day(4))], "person_id long, death_date date"),
        "person": ([(p, dt.datetime(1960, 1, 1)) for p in range(5)], "person_id long, birth_datetime timestamp_ntz"),
        "condition_occurrence": ([], "person_id long, condition_type_concept_id int, condition_start_date date, condition_end_date date, "
                                     "condition_source_value string, condition_source_concept_vocabulary_id string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = sorted(tuple(r) for r in survival.survival_curves(spark, str(tmp_path)).collect())
    assert found == [("0", 2, 5, 1, pytest.approx(0.8)), ("0", 4, 3, 1, pytest.approx(0.8 * 2 / 3))]
