"""Which diagnosis rows may count: provenance type, birth test and date window.

A row is eligible when its type is on the problem list, its start date is known
and some person row with the same ``person_id`` has a birth date on or before it.
Repeated person rows never multiply diagnoses: persons are reduced to one
earliest birth date each before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBLEM_LIST = 32840
DEFAULT_TYPE_IDS = (PROBLEM_LIST,)

START = "condition_start_date"


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def filter_problem_list(conditions: DataFrame, type_ids=DEFAULT_TYPE_IDS) -> DataFrame:
    """Rows whose provenance type is listed; a null type never is."""
    return conditions.where(F.col("condition_type_concept_id").isin(*type_ids))


def window_predicate(start, end, column: str = START) -> Column:
    """Start inclusive, end exclusive; a null date is outside every window."""
    d = F.col(column)
    return (d >= _date(start)) & (d < _date(end))


def filter_date_window(conditions: DataFrame, start, end, column: str = START) -> DataFrame:
    return conditions.where(window_predicate(start, end, column))


def birth_dates(persons: DataFrame) -> DataFrame:
    """One row per person: the earliest calendar date among non-null birth times.

    The birth time is zone-free, so its date is the wall-clock date; comparing
    dates (not timestamps) keeps a diagnosis recorded on the day of birth.
    """
    return (persons.where(F.col("birth_datetime").isNotNull())
            .groupBy("person_id")
            .agg(F.min(F.to_date("birth_datetime")).alias("birth_date")))


def filter_since_birth(conditions: DataFrame, persons: DataFrame) -> DataFrame:
    """Rows starting on or after their person's birth date; unknown persons are dropped.

    A semi-join never multiplies rows, so persons need no reduction first; both sides are
    then plain shuffles, and Spark can split a person who holds a large part of all rows.
    """
    births = (persons.where(F.col("birth_datetime").isNotNull())
              .select(F.col("person_id").alias("_bp"), F.to_date("birth_datetime").alias("birth_date")))
    cond = (F.col("person_id") == F.col("_bp")) & (F.col(START) >= F.col("birth_date"))
    return conditions.join(births, cond, "left_semi")


def join_person_birth(conditions: DataFrame, persons: DataFrame) -> DataFrame:
    """Every diagnosis row with the birth time of each person row of its person_id."""
    p = persons.select("person_id", "birth_datetime")
    return conditions.join(p, "person_id", "left")


def candidate_rows(conditions: DataFrame, type_ids=DEFAULT_TYPE_IDS, start=None, end=None) -> DataFrame:
    """Rows passing the type and window filters, which need no person data."""
    out = filter_problem_list(conditions, type_ids).where(F.col(START).isNotNull())
    if start is not None or end is not None:
        if start is None or end is None:
            raise ValueError("a date window needs both start and end")
        out = filter_date_window(out, start, end)
    return out


def eligible_rows(conditions: DataFrame, persons: DataFrame, type_ids=DEFAULT_TYPE_IDS,
                  start=None, end=None) -> DataFrame:
    """Row-level eligibility: type, optional window and the birth test."""
    return filter_since_birth(candidate_rows(conditions, type_ids, start, end), persons)
