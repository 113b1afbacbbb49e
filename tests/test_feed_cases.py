"""Feed reports and scores over time on a few made-up rows whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from ccikit.plans import temporal
from ccikit.sources import schemas

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def ward(spark):
    """Person 1 has I50.9 and J44.0 (weight 1 each); record 1 is repeated, then sent again as C78.0 (weight 6)."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def save(table, columns, rows):
        (spark.createDataFrame(rows, schemas.struct_of(table, columns)).write.parquet(f"{root}/{table}.parquet"))

    save("person", schemas.SCORING_PERSON_COLUMNS, [(p, T(1950, 1, 1)) for p in (1, 2, 3)])
    first = (1, 1, D(2020, 1, 10), 100, "I50.9", T(2020, 1, 15, 8))
    sent = [first, first, (2, 1, D(2019, 1, 10), 999, "J44.0", T(2020, 1, 15, 20)),
            (1, 1, D(2020, 1, 10), 100, "C78.0", T(2020, 3, 1, 9)), (3, 2, None, 100, "R05", T(2020, 3, 31, 23, 59)),
            (4, 2, D(2020, 4, 2), None, "C78.0", T(2020, 3, 1)), (5, 2, D(2020, 3, 1), 105, "R05", T(2020, 3, 31))]
    save("condition_occurrence", ("condition_occurrence_id", "visit_occurrence_id", "etl_loaded_at", *schemas.SCORING_CONDITION_COLUMNS),
         [(record, visit, loaded, person, 32840, start, None, code, "ICD10CM") for record, person, start, visit, code, loaded in sent])
    save("visit_occurrence", ("visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date"),
         [(100, 1, 9201, D(2020, 1, 10)), (101, 1, 9201, D(2021, 1, 9)), (101, 1, 9201, D(2021, 1, 9)), (102, 1, 262, D(2021, 1, 10)),
          (103, 1, 9202, D(2020, 1, 10)), (104, 3, 262, D(2020, 1, 10)), (105, None, 9202, D(2020, 3, 1))])
    return root


def rows_of(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_score_rises_on_the_day_a_diagnosis_is_loaded(spark, ward):
    assert rows_of(temporal.cci_change_log(spark, ward)) == [(1, D(2020, 1, 15), 2), (1, D(2020, 3, 1), 8), (2, D(2020, 3, 1), 6)]


def test_both_ends_of_the_look_back_count(spark, ward):
    assert rows_of(temporal.cci_visit_lookback(spark, ward)) == [
        (100, 1, D(2020, 1, 10), 8), (101, 1, D(2021, 1, 9), 7), (102, 1, D(2021, 1, 10), 0), (104, 3, D(2020, 1, 10), 0)]
