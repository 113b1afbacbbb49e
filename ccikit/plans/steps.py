"""Jobs exposing each step of the scoring pipeline on its own.

They let a data team inspect or reuse one stage: the scans, the eligibility
filters, code normalisation, category matching, the vocabulary guard and the
per-person deduplication. Row-level steps keep every input row they pass;
person-level steps pre-aggregate before any join with persons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.catalog import default_catalog
from ..functions.codes import DEFAULT
from ..operators import eligibility, matching, scoring
from ..operators.eligibility import START
from ..sources import schemas
from ..sources.readers import ClinicalTables
from . import reference

SCAN_COLUMNS = list(schemas.SCORING_CONDITION_COLUMNS)
VOCAB = "condition_source_concept_vocabulary_id"


def _t(spark: SparkSession, data_dir: str) -> ClinicalTables:
    return ClinicalTables(spark, data_dir)


def scan_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six diagnosis columns scoring reads, with declared and checked types."""
    return _t(spark, data_dir).conditions()


def scan_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with their zone-free birth times."""
    return _t(spark, data_dir).persons()


def filter_problem_list(spark: SparkSession, data_dir: str, type_ids=eligibility.DEFAULT_TYPE_IDS) -> DataFrame:
    """Diagnosis rows whose provenance type is in ``type_ids``."""
    return eligibility.filter_problem_list(_t(spark, data_dir).conditions(), type_ids)


def filter_since_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis rows starting on or after their person's birth date (no type filter)."""
    t = _t(spark, data_dir)
    return eligibility.filter_since_birth(t.conditions(), t.persons())


def join_person_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis rows left-joined to every person row of the same person_id."""
    t = _t(spark, data_dir)
    return eligibility.join_person_birth(t.conditions(), t.persons())


def filter_date_window(spark: SparkSession, data_dir: str, start=dt.date(2015, 1, 3),
                       end=dt.date(2016, 1, 3)) -> DataFrame:
    """Diagnosis rows with start date in [start, end)."""
    return eligibility.filter_date_window(_t(spark, data_dir).conditions(), start, end)


def _eligible(t: ClinicalTables, extra=()) -> DataFrame:
    return eligibility.eligible_rows(t.conditions(extra=extra), t.persons())


def filter_comorbid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rows whose code matches at least one catalogue prefix (before the guard)."""
    t = _t(spark, data_dir)
    matched = matching.filter_comorbid_codes(eligibility.candidate_rows(t.conditions()))
    return eligibility.filter_since_birth(matched, t.persons()).select(*SCAN_COLUMNS)


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diagnosis row's code with every dot removed."""
    df = _t(spark, data_dir).read("condition_occurrence", ["condition_occurrence_id", "condition_source_value"])
    return matching.normalize_codes(df)


def canonical_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diagnosis row's single default-profile catalogue prefix, or null."""
    df = _t(spark, data_dir).read("condition_occurrence", ["condition_occurrence_id", "condition_source_value"])
    return matching.canonical_prefix(df)


def classify_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible row with its first SQL-profile category, 0 if none."""
    df = _eligible(_t(spark, data_dir), extra=["condition_occurrence_id"])
    return matching.classify_diagnoses(df).select(
        "condition_occurrence_id", "person_id", "condition_source_value", "category_id")


def match_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (eligible row, catalogue pair) match, many to many, without the guard.

    Codes are matched first, so only rows with a match are shuffled for the birth test.
    """
    t = _t(spark, data_dir)
    matched = scoring.matched_rows(t.conditions(extra=["condition_occurrence_id"]), guard=False)
    m = eligibility.filter_since_birth(matched, t.persons())
    return m.select("condition_occurrence_id", "person_id", "condition_source_value",
                    F.col(VOCAB).alias("vocabulary"), "prefix", "category_id", "weight")


def person_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (person_id, category_id) with an eligible, guarded match."""
    t = _t(spark, data_dir)
    return scoring.person_categories(t.conditions(), t.persons())


def category_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's distinct categories with their weights."""
    return scoring.category_weights(person_categories(spark, data_dir))


def distinct_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct classified eligible rows: the ``sql`` profile's deduplication before expansion.

    Rows are classified and deduplicated before the birth test, which then runs
    on the (usually much smaller) distinct rows.
    """
    t = _t(spark, data_dir)
    cands = eligibility.candidate_rows(t.conditions())
    classified = matching.classify_diagnoses(cands).select(
        "person_id", START, "condition_end_date", "condition_source_value",
        F.col(VOCAB).alias("vocabulary"), "category_id").distinct()
    return eligibility.filter_since_birth(classified, t.persons())


def expand_dual_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct classified rows plus a second-category row for dual-listed codes."""
    return matching.expand_dual_categories(distinct_diagnoses(spark, data_dir))


def person_prefixes(conditions: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct (person_id, prefix, vocabulary) of eligible rows, with the canonical prefix.

    Deduplication runs before the birth test: per (person, prefix, label) only the
    latest start date matters for it.
    """
    cands = matching.canonical_prefix(eligibility.candidate_rows(conditions))
    state = (cands.where(F.col("prefix").isNotNull())
             .groupBy("person_id", "prefix", F.col(VOCAB).alias("vocabulary"))
             .agg(F.max(START).alias("_last")))
    births = eligibility.birth_dates(persons)
    return (state.join(births, "person_id").where(F.col("_last") >= F.col("birth_date"))
                 .select("person_id", "prefix", "vocabulary"))


def distinct_person_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person, canonical prefix and vocabulary label among eligible rows."""
    t = _t(spark, data_dir)
    return person_prefixes(t.conditions(), t.persons())


def expand_parent_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person prefixes plus a ``437`` copy of each ``4373`` row, duplicates kept."""
    return matching.expand_parent_prefix(distinct_person_prefixes(spark, data_dir), DEFAULT)


def expand_parent_prefix_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person prefixes with the parent prefix added, as a set."""
    return matching.expand_parent_prefix(distinct_person_prefixes(spark, data_dir), DEFAULT, distinct=True)


def filter_vocabulary_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanded person prefixes without guarded V prefixes labelled ICD10CM."""
    return matching.filter_vocabulary_collisions(expand_parent_prefix_distinct(spark, data_dir))


def anti_join_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary guard as an anti join against the offending (prefix, label) pairs."""
    return matching.anti_join_collisions(expand_parent_prefix_distinct(spark, data_dir))


def _prefix_state(t: ClinicalTables) -> DataFrame:
    """(person_id, category_id, prefix) matched by an eligible row after the guard."""
    cat = default_catalog()
    m = scoring.matched_rows(t.conditions(), cat)
    state = m.groupBy("person_id", "category_id", "prefix").agg(F.max(START).alias("_last"))
    births = eligibility.birth_dates(t.persons())
    return state.join(births, "person_id").where(F.col("_last") >= F.col("birth_date"))


def first_match_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person and category with its lowest matched prefix and the weight."""
    state = _prefix_state(_t(spark, data_dir))
    firsts = state.groupBy("person_id", "category_id").agg(F.min("prefix").alias("prefix"))
    return scoring.category_weights(firsts).select("person_id", "category_id", "weight", "prefix")


def first_onset_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last eligible start date and row count per person and category.

    Rows are counted per (person, category, start date) first, so the birth test
    and the final aggregate see at most one row per distinct date.
    """
    t = _t(spark, data_dir)
    # The catalogue has no prefix nested in another of the same category, so a row
    # matches each of its categories exactly once.
    m = scoring.matched_rows(t.conditions(), default_catalog())
    per_day = m.groupBy("person_id", "category_id", START).agg(F.count("*").alias("_n"))
    births = eligibility.birth_dates(t.persons())
    kept = per_day.join(births, "person_id").where(F.col(START) >= F.col("birth_date"))
    return kept.groupBy("person_id", "category_id").agg(
        F.min(START).alias("first_date"), F.max(START).alias("last_date"), F.sum("_n").cast("bigint").alias("n_rows"))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many person/prefix rows were matched and how many persons were scored.

    Both numbers come from one state per person, prefix and label: its latest start date, and
    the latest one that also scores, since the guard takes some matches out of the score.
    """
    t = _t(spark, data_dir)
    matched = matching.canonical_prefix(matching.filter_comorbid_codes(eligibility.candidate_rows(t.conditions())))
    scores = matching.matches_any(F.col("condition_source_value"), F.col(VOCAB))
    state = matched.groupBy("person_id", "prefix", VOCAB).agg(
        F.max(START).alias("_last"), F.max(F.when(scores, F.col(START))).alias("_last_scored"))
    per_person = (state.join(eligibility.birth_dates(t.persons()), "person_id").groupBy("person_id")
                  .agg(F.count_if((F.col("_last") >= F.col("birth_date")) & F.col("prefix").isNotNull()).alias("_rows"),
                       F.max(F.col("_last_scored") >= F.col("birth_date")).alias("_scored")))
    return per_person.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                          F.count_if("_scored").alias("n_persons"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) for the jobs above
# ---------------------------------------------------------------------------------------

_SCAN = ("person_id, condition_type_concept_id, condition_start_date, condition_end_date, "
         "condition_source_value, condition_source_concept_vocabulary_id")

SCAN_CONDITIONS_SQL = f"SELECT {_SCAN} FROM condition_occurrence"

SCAN_PERSONS_SQL = "SELECT person_id, birth_datetime FROM person"

PROBLEM_LIST_ROWS_SQL = f"SELECT {_SCAN} FROM condition_occurrence WHERE condition_type_concept_id IN (32840)"

ROWS_SINCE_BIRTH_SQL = f"""
SELECT {_SCAN} FROM condition_occurrence c
WHERE c.condition_start_date IS NOT NULL
  AND EXISTS (SELECT 1 FROM person p WHERE p.person_id = c.person_id AND p.birth_datetime IS NOT NULL
              AND CAST(p.birth_datetime AS DATE) <= c.condition_start_date)
"""

ROWS_WITH_BIRTH_SQL = """
SELECT c.person_id, c.condition_type_concept_id, c.condition_start_date, c.condition_end_date,
       c.condition_source_value, c.condition_source_concept_vocabulary_id, p.birth_datetime
FROM condition_occurrence c LEFT JOIN person p ON p.person_id = c.person_id
"""

WINDOW_ROWS_SQL = f"""
SELECT {_SCAN} FROM condition_occurrence
WHERE condition_start_date >= DATE '2015-01-03' AND condition_start_date < DATE '2016-01-03'
"""

COMORBID_ROWS_SQL = reference.with_ctes(reference.CATALOG, reference.BIRTHS, reference.ELIGIBLE) + f"""
SELECT {_SCAN} FROM eligible e
WHERE EXISTS (SELECT 1 FROM catalog k WHERE {reference.DEFAULT_MATCH})
"""

NORMALIZED_CODES_SQL = """
SELECT condition_occurrence_id, condition_source_value, replace(condition_source_value, '.', '') AS code
FROM condition_occurrence
"""

_CANONICAL = """CASE
    WHEN starts_with(replace({v}, '.', ''), '4373') THEN '4373'
    WHEN substr({v}, 1, 3) IN (SELECT prefix FROM catalog WHERE length(prefix) = 3) THEN substr({v}, 1, 3)
    WHEN substr(replace({v}, '.', ''), 1, 4) IN (SELECT prefix FROM catalog WHERE length(prefix) = 4)
      THEN substr(replace({v}, '.', ''), 1, 4)
    WHEN substr(replace({v}, '.', ''), 1, 5) IN (SELECT prefix FROM catalog WHERE length(prefix) = 5)
      THEN substr(replace({v}, '.', ''), 1, 5)
  END"""

CANONICAL_PREFIXES_SQL = reference.with_ctes(reference.CATALOG) + f"""
SELECT condition_occurrence_id, condition_source_value,
  {_CANONICAL.replace("{v}", "condition_source_value")} AS prefix
FROM condition_occurrence
"""

_CLASSIFIED = """classified AS (
  SELECT e.*, CAST(COALESCE((SELECT MIN(k.category_id) FROM catalog k
                             WHERE starts_with(e.code, k.prefix)
                               AND (k.prefix <> '36234' OR e.code = '36234')), 0) AS INTEGER) AS category_id
  FROM eligible e)"""

CLASSIFIED_ROWS_SQL = reference.with_ctes(reference.CATALOG, reference.BIRTHS, reference.ELIGIBLE,
                                          _CLASSIFIED) + """
SELECT condition_occurrence_id, person_id, condition_source_value, category_id FROM classified
"""

MATCHED_PAIRS_SQL = reference.with_ctes(reference.CATALOG, reference.BIRTHS, reference.ELIGIBLE,
                                        reference.MATCHES) + """
SELECT condition_occurrence_id, person_id, condition_source_value,
       condition_source_concept_vocabulary_id AS vocabulary, prefix, category_id, weight
FROM matches
"""

PERSON_CATEGORIES_SQL = reference.default_chain() + "SELECT DISTINCT person_id, category_id FROM guarded"

CATEGORY_WEIGHTS_SQL = reference.default_chain() + "SELECT person_id, category_id, weight FROM person_cats"

_DISTINCT_DIAGNOSES = """dd AS (
  SELECT DISTINCT person_id, condition_start_date, condition_end_date, condition_source_value,
         condition_source_concept_vocabulary_id AS vocabulary, category_id
  FROM classified)"""

DISTINCT_DIAGNOSES_SQL = reference.with_ctes(reference.CATALOG, reference.BIRTHS, reference.ELIGIBLE,
                                             _CLASSIFIED, _DISTINCT_DIAGNOSES) + "SELECT * FROM dd"

DUAL_EXPANDED_SQL = reference.with_ctes(reference.CATALOG, reference.BIRTHS, reference.ELIGIBLE,
                                        _CLASSIFIED, _DISTINCT_DIAGNOSES) + """
SELECT * FROM dd
UNION ALL
SELECT person_id, condition_start_date, condition_end_date, condition_source_value, vocabulary,
       CAST(CASE WHEN starts_with(replace(condition_source_value, '.', ''), '4373') THEN 4 ELSE 13 END AS INTEGER)
FROM dd
WHERE starts_with(replace(condition_source_value, '.', ''), '40403')
   OR starts_with(replace(condition_source_value, '.', ''), '40413')
   OR starts_with(replace(condition_source_value, '.', ''), '40493')
   OR starts_with(replace(condition_source_value, '.', ''), '4373')
"""

_DPP = f"""dpp AS (
  SELECT DISTINCT person_id, prefix, vocabulary FROM (
    SELECT person_id, {_CANONICAL.replace("{v}", "condition_source_value")} AS prefix,
           condition_source_concept_vocabulary_id AS vocabulary
    FROM eligible) WHERE prefix IS NOT NULL)"""

_EPP = """epp AS (
  SELECT * FROM dpp
  UNION ALL
  SELECT person_id, '437', vocabulary FROM dpp WHERE prefix = '4373')"""

_PREFIX_CHAIN = (reference.CATALOG, reference.BIRTHS, reference.ELIGIBLE, _DPP, _EPP)

PERSON_PREFIXES_SQL = reference.with_ctes(*_PREFIX_CHAIN) + "SELECT * FROM dpp"

PARENT_EXPANDED_SQL = reference.with_ctes(*_PREFIX_CHAIN) + "SELECT * FROM epp"

PARENT_EXPANDED_SET_SQL = reference.with_ctes(*_PREFIX_CHAIN) + "SELECT DISTINCT * FROM epp"

GUARDED_PREFIXES_SQL = reference.with_ctes(*_PREFIX_CHAIN) + """
SELECT DISTINCT * FROM epp
WHERE NOT (prefix IN ('V434', 'V427', 'V420', 'V451', 'V56') AND vocabulary IS NOT DISTINCT FROM 'ICD10CM')
"""

ANTI_JOINED_PREFIXES_SQL = reference.with_ctes(*_PREFIX_CHAIN) + """
SELECT * FROM (SELECT DISTINCT * FROM epp) d
WHERE NOT EXISTS (
  SELECT 1 FROM (VALUES ('V434', 'ICD10CM'), ('V427', 'ICD10CM'), ('V420', 'ICD10CM'),
                        ('V451', 'ICD10CM'), ('V56', 'ICD10CM')) o(p, v)
  WHERE o.p = d.prefix AND o.v = d.vocabulary)
"""

FIRST_MATCHES_SQL = reference.default_chain() + """
SELECT person_id, category_id, weight, MIN(prefix) AS prefix FROM guarded GROUP BY person_id, category_id, weight
"""

ONSETS_SQL = reference.default_chain() + """
SELECT person_id, category_id, MIN(condition_start_date) AS first_date, MAX(condition_start_date) AS last_date,
       COUNT(*) AS n_rows
FROM guarded GROUP BY person_id, category_id
"""

COHORT_COUNTS_SQL = reference.with_ctes(*reference.DEFAULT_CHAIN, _DPP) + """
SELECT (SELECT COUNT(*) FROM dpp) AS n_rows, (SELECT COUNT(*) FROM lifetime) AS n_persons
"""
