"""Study designs on a few made-up persons whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from ccikit.plans import studies
from ccikit.sources import schemas

D = dt.date


@pytest.fixture(scope="module")
def clinic(spark):
    """Person 1 gets C78.0 (weight 6) and then I50.9 (weight 1); 2 to 5 may be its controls."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def save(table, columns, rows):
        (spark.createDataFrame(rows, schemas.struct_of(table, columns)).write.parquet(f"{root}/{table}.parquet"))

    save("person", ("person_id", "birth_datetime", "gender_concept_id", "year_of_birth"),
         [(p, dt.datetime(1950, 1, 1), 8507, 1950) for p in (1, 2, 3, 4, 5, 5)])
    sick = [(1, D(2020, 3, 1), "C78.0"), (1, D(2021, 3, 1), "I50.9"), (2, D(2020, 5, 31), "C78.0"),
            (3, D(2020, 6, 1), "C78.0"), (4, D(2019, 1, 1), "C78.0"), (5, D(2019, 1, 1), "C78.0")]
    save("condition_occurrence", schemas.SCORING_CONDITION_COLUMNS,
         [(p, 32840, day, None, code, "ICD10CM") for p, day, code in sick])
    save("death", ("person_id", "death_date"), [(4, D(2020, 5, 31)), (5, D(2020, 6, 1)), (1, D(2021, 6, 1))])
    save("cohort", ("cohort_definition_id", "subject_id", "cohort_start_date"),
         [(1, 1, D(2020, 6, 1)), (1, 1, D(2020, 6, 1)), (2, 1, D(2021, 3, 1)), (2, 1, D(2021, 3, 2)), (2, 9, D(2020, 1, 1))])
    save("observation_period", ("observation_period_id", "person_id", "observation_period_start_date",
                                "observation_period_end_date"),
         [(10, 1, D(2020, 1, 1), D(2022, 1, 1)), (11, 1, D(2021, 3, 1), D(2021, 3, 1)), (12, 1, D(2021, 7, 1), D(2022, 1, 1)),
          (13, 9, D(2020, 1, 1), D(2020, 1, 2))])
    return root


def test_entry_day_is_outside_the_window_before_it(spark, clinic):
    got = {(r[0], r[1], r[2]): r[3] for r in studies.cci_person_windows(spark, clinic).collect()}
    assert got == {(1, 1, D(2020, 6, 1)): 6, (2, 1, D(2021, 3, 1)): 6, (2, 1, D(2021, 3, 2)): 1, (2, 9, D(2020, 1, 1)): 0}
    wider = {r[2]: r[3] for r in studies.cci_person_windows(spark, clinic, 366, 1).where("person_id = 1").collect()}
    assert wider == {D(2020, 6, 1): 6, D(2021, 3, 1): 7, D(2021, 3, 2): 7}


def test_intervals_end_at_rises_and_at_death(spark, clinic):
    got = sorted(tuple(r) for r in studies.cci_survival_intervals(spark, clinic).collect())
    assert got == [(10, 1, D(2020, 1, 1), D(2020, 2, 29), 0, False), (10, 1, D(2020, 3, 1), D(2021, 2, 28), 6, False),
                   (10, 1, D(2021, 3, 1), D(2021, 6, 1), 7, True), (11, 1, D(2021, 3, 1), D(2021, 3, 1), 7, False),
                   (13, 9, D(2020, 1, 1), D(2020, 1, 2), 0, False)]


def test_controls_live_at_entry_with_the_same_index(spark, clinic):
    """Person 3 falls ill on the entry day, which is too late; 4 died the day before; 5 dies that day."""
    row = studies.cohort_matched_controls(spark, clinic).collect()
    assert [tuple(r)[:4] for r in row] == [(1, D(2020, 6, 1), 6, 2)] and row[0]["control_id"] in (2, 5)


def test_a_case_without_candidates_has_no_control(spark, clinic):
    row = studies.cohort_matched_controls(spark, clinic, 2).collect()
    assert [tuple(r) for r in row] == [(1, D(2021, 3, 1), 6, 2, row[0]["control_id"])] and row[0]["control_id"] in (2, 3)
