"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from ccikit.functions.catalog import render_sql
from ccikit.plans import  scores, vocabulary
from ccikit.streaming import scores as streams

TABLES = ("condition_occurrence", "person", "visit_occurrence", "observation_period", "death", "concept",
          "visit_admission", "cohort")


def normalise(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(normalise(x) for x in list(v))
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return int(f) if f.is_integer() else round(f, 9)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def rows_of(pdf: pd.DataFrame):
    out = [tuple(normalise(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=repr)


def run_reference(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t)}.parquet')")
    return con.execute(render_sql(sql)).fetchdf()


def test_onset_reference_matches_batch_equivalent(spark, sf001):
    """The stream's final state equals onsets computed in one batch over on-time rows."""
    from pyspark.sql import functions as F

    from ccikit.operators import eligibility, scoring
    from ccikit.sources.readers import ClinicalTables

    t = ClinicalTables(spark, sf001)
    rows = t.conditions(extra=["etl_loaded_at"])
    deadline = F.date_add(F.col("condition_start_date"), 30).cast("timestamp_ntz")
    on_time = rows.where(F.col("etl_loaded_at") <= deadline)
    m = eligibility.filter_since_birth(scoring.matched_rows(on_time), t.persons())
    firsts = m.groupBy("person_id", "category_id").agg(F.min("condition_start_date").alias("onset_date"))
    got = streams.onset_counts(firsts).toPandas()
    want = run_reference(sf001, streams.ONSET_COUNTS_SQL)
    assert rows_of(got) == rows_of(want)


# The core jobs again on the small copy with nulls, repeated rows and repeated keys.
ODD_CASES = ["lifetime", "sql_profile", "date_window", "with_codes", "zero_filled", "profile_differences",
             "classify", "match", "canonical", "distinct_diagnoses", "guard", "onsets", "quarantine",
             "visit_lookback", "observation_period", "change_log", "latest_versions", "duplicates",
             "outside_observation", "monthly_volumes", "mortality", "age_adjusted", "catalog_coverage",
             "cooccurrence", "category_groups", "prevalence", "top_persons", "cumulative", "window_change", "by_code_system",
             "cdc_merge", "visit_type", "person_windows", "survival_intervals", "readmissions",
             "care_site_mortality", "matched_controls", "lace", "characteristics", "survival_curves",
             "incidence", "suggestions", "standard_concepts"]
