"""Golden cases: single codes under both profiles, and whole persons, with known scores.

All codes, persons and dates here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ccikit.operators import scoring

from .conftest import DEFAULT_BIRTH, DEFAULT_START, as_dict, conditions_frame, persons_frame

# (code, vocabulary, default score, sql score); None means the person gets no row.
SINGLE_CODES = [
    ("I21.4", "ICD10CM", 1, 1), ("I5022", "ICD10CM", 1, 1), ("404.03", "ICD9CM", 3, 3),
    ("404.02", "ICD9CM", 2, 2), ("404.01", "ICD9CM", 1, 1), ("437.3", "ICD9CM", 2, 2),
    ("437.1", "ICD9CM", 1, 1), ("4.373", "ICD9CM", 2, 2), ("V42.7", "ICD9CM", 1, 1),
    ("V42.7XXA", "ICD10CM", None, 1), ("V42.76", "ICD10CM", None, None), ("V42.7", None, 1, 1),
    ("V43.4XXA", "ICD10CM", None, None), ("V42.0XXA", "ICD10CM", None, None),
    ("V45.1XXA", "ICD10CM", None, None), ("V56.0XXA", "ICD10CM", None, None),
    ("V56.0", "ICD9CM", 2, 2), ("V56.0", None, 2, None), ("V42.0", "ICD10", 2, 2),
    ("362.34", "ICD9CM", 1, 1), ("362.341", "ICD9CM", 1, None), ("42.8", "ICD9CM", None, 1),
    ("294.1", "ICD9CM", None, None), ("C44.91", "ICD10CM", None, None), ("I25", "ICD10CM", None, None),
    ("i21.4", "ICD10CM", None, None), (" I21.4", "ICD10CM", None, None), ("", "ICD10CM", None, None),
    (None, "ICD10CM", None, None), ("I21.4", "ICD9CM", 1, 1),
]

# Default-profile categories of the dual-listed and nested codes.
CATEGORIES = {"404.03": {2, 13}, "437.3": {3, 4}, "4.373": {3, 4}, "404.02": {13}, "437.1": {4}}


@pytest.fixture(scope="module")
def single_code_tables(spark):
    conds = [(i + 1, 32840, DEFAULT_START, None, code, vocab) for i, (code, vocab, _, _) in enumerate(SINGLE_CODES)]
    persons = [(i + 1, DEFAULT_BIRTH) for i in range(len(SINGLE_CODES))]
    return conditions_frame(spark, conds), persons_frame(spark, persons)


@pytest.mark.parametrize("profile, column", [("default", 2), ("sql", 3)])
def test_single_codes(single_code_tables, profile, column):
    conds, persons = single_code_tables
    got = as_dict(scoring.lifetime_scores(conds, persons, profile=profile))
    want = {i + 1: case[column] for i, case in enumerate(SINGLE_CODES) if case[column] is not None}
    assert got == want


def test_dual_and_nested_categories(single_code_tables):
    conds, persons = single_code_tables
    rows = scoring.person_categories(conds, persons).collect()
    got: dict[int, set[int]] = {}
    for r in rows:
        got.setdefault(r["person_id"], set()).add(r["category_id"])
    for i, (code, *_rest) in enumerate(SINGLE_CODES):
        if code in CATEGORIES and SINGLE_CODES[i][1] == "ICD9CM":
            assert got[i + 1] == CATEGORIES[code], code


def _vocab(code: str) -> str:
    return "ICD9CM" if code[0].isdigit() else "ICD10CM"


PERSON_106 = ("I21.4 I50.9 I70.0 I63.9 G30.9 J44.9 M05.9 K25.9 K73.9 E11.9 E11.22 G81.90 N18.3 C50.911 "
              "K72.10 C78.00 B20").split()


@pytest.fixture(scope="module")
def person_tables(spark):
    d = DEFAULT_START
    conds = []
    for pid, codes in [(101, "I50.9 I50.22 428.0"), (102, "E11.9 E11.22"), (103, "K70.30 K72.10"),
                       (104, "C50.911 C78.00"), (105, "437.3 437.1 I70.0"), (106, " ".join(PERSON_106)),
                       (116, "I21.4"), (117, "R05"), (110, "I21.4"), (111, "I21.4")]:
        conds += [(pid, 32840, d, None, c, _vocab(c)) for c in codes.split()]
    conds += [(107, 0, d, None, "I21.4", "ICD10CM"),
              (108, 32840, dt.date(1960, 6, 14), None, "I21.4", "ICD10CM"),
              (109, 32840, dt.date(1960, 6, 15), None, "I21.4", "ICD10CM"),
              (112, 32840, None, None, "I21.4", "ICD10CM"),
              (115, 32840, dt.date(2010, 1, 1), dt.date(2015, 6, 1), "I21.4", "ICD10CM")]
    for code, start in zip(["I21.4", "N18.3", "K72.10", "B20"],
                           [dt.date(2015, 1, 2), dt.date(2015, 1, 3), dt.date(2016, 1, 2), dt.date(2016, 1, 3)]):
        conds.append((114, 32840, start, None, code, "ICD10CM"))
    persons = [(p, DEFAULT_BIRTH) for p in range(101, 118) if p not in (110, 111)]
    persons += [(110, None), (116, DEFAULT_BIRTH)]
    return conditions_frame(spark, conds), persons_frame(spark, persons)


LIFETIME = {101: 1, 102: 3, 103: 4, 104: 8, 105: 2, 106: 33, 109: 1, 114: 12, 115: 1, 116: 1}
WINDOW = {101: 1, 102: 3, 103: 4, 104: 8, 105: 2, 106: 33, 114: 5, 116: 1}


@pytest.mark.parametrize("profile", ["default", "sql"])
def test_person_lifetime(person_tables, profile):
    conds, persons = person_tables
    assert as_dict(scoring.lifetime_scores(conds, persons, profile=profile)) == LIFETIME


@pytest.mark.parametrize("profile", ["default", "sql"])
def test_person_window(person_tables, profile):
    conds, persons = person_tables
    got = scoring.lifetime_scores(conds, persons, profile=profile, start=dt.date(2015, 1, 3), end=dt.date(2016, 1, 3))
    assert as_dict(got) == WINDOW


# Lowest category under the sql profile, 0 when none; the guard plays no part here.
CLASSIFIED = {"I21.4": 1, "I5022": 2, "404.03": 2, "404.02": 13, "404.01": 2, "437.3": 3, "437.1": 4,
              "4.373": 3, "V42.7XXA": 9, "362.34": 4, "362.341": 0, "42.8": 2, "294.1": 0, "C44.91": 0,
              "I25": 0, "i21.4": 0, " I21.4": 0, "": 0, None: 0}


def test_classification_of_single_codes(spark):
    from ccikit.operators import matching
    rows = [(i, 32840, DEFAULT_START, None, code, "ICD10CM") for i, code in enumerate(CLASSIFIED)]
    got = matching.classify_diagnoses(conditions_frame(spark, rows)).select("person_id", "category_id").collect()
    codes = list(CLASSIFIED)
    assert {codes[r["person_id"]]: r["category_id"] for r in got} == CLASSIFIED
