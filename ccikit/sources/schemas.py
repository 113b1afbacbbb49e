"""Declared column types of the clinical tables, in a common-data-model layout."""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
DATE = T.DateType()
STRING = T.StringType()
TS_NTZ = T.TimestampNTZType()

# Every known column of each table with its declared type.
CONDITION_OCCURRENCE = {
    "condition_occurrence_id": BIGINT,
    "person_id": BIGINT,
    "condition_concept_id": BIGINT,
    "condition_start_date": DATE,
    "condition_start_datetime": TS_NTZ,
    "condition_end_date": DATE,
    "condition_type_concept_id": INT,
    "condition_status_concept_id": INT,
    "stop_reason": STRING,
    "provider_id": BIGINT,
    "visit_occurrence_id": BIGINT,
    "condition_source_value": STRING,
    "condition_source_concept_id": BIGINT,
    "condition_source_concept_vocabulary_id": STRING,
    "condition_status_source_value": STRING,
    "etl_loaded_at": TS_NTZ,
}

PERSON = {
    "person_id": BIGINT,
    "gender_concept_id": INT,
    "year_of_birth": INT,
    "month_of_birth": INT,
    "day_of_birth": INT,
    "birth_datetime": TS_NTZ,
    "race_concept_id": INT,
    "ethnicity_concept_id": INT,
    "care_site_id": BIGINT,
    "person_source_value": STRING,
    "gender_source_value": STRING,
}

VISIT_OCCURRENCE = {
    "visit_occurrence_id": BIGINT,
    "person_id": BIGINT,
    "visit_concept_id": INT,
    "visit_start_date": DATE,
    "visit_end_date": DATE,
    "visit_type_concept_id": INT,
    "care_site_id": BIGINT,
    "visit_source_value": STRING,
}

OBSERVATION_PERIOD = {
    "observation_period_id": BIGINT,
    "person_id": BIGINT,
    "observation_period_start_date": DATE,
    "observation_period_end_date": DATE,
    "period_type_concept_id": INT,
}

DEATH = {
    "person_id": BIGINT,
    "death_date": DATE,
    "death_datetime": TS_NTZ,
    "death_type_concept_id": INT,
    "cause_concept_id": BIGINT,
    "cause_source_value": STRING,
    "cause_source_concept_id": BIGINT,
}

CONCEPT = {
    "concept_id": BIGINT,
    "concept_name": STRING,
    "domain_id": STRING,
    "vocabulary_id": STRING,
    "concept_class_id": STRING,
    "standard_concept": STRING,
    "concept_code": STRING,
    "valid_start_date": DATE,
    "valid_end_date": DATE,
    "invalid_reason": STRING,
}

VISIT_ADMISSION = {
    "visit_occurrence_id": BIGINT,
    "admitting_source_concept_id": INT,
    "admitting_source_value": STRING,
    "discharge_to_concept_id": INT,
    "discharge_to_source_value": STRING,
}

COHORT = {
    "cohort_definition_id": BIGINT,
    "subject_id": BIGINT,
    "cohort_start_date": DATE,
    "cohort_end_date": DATE,
}

TABLES = {
    "condition_occurrence": CONDITION_OCCURRENCE,
    "person": PERSON,
    "visit_occurrence": VISIT_OCCURRENCE,
    "observation_period": OBSERVATION_PERIOD,
    "death": DEATH,
    "concept": CONCEPT,
    "visit_admission": VISIT_ADMISSION,
    "cohort": COHORT,
}

# The six diagnosis columns every scoring job reads.
SCORING_CONDITION_COLUMNS = (
    "person_id",
    "condition_type_concept_id",
    "condition_start_date",
    "condition_end_date",
    "condition_source_value",
    "condition_source_concept_vocabulary_id",
)

SCORING_PERSON_COLUMNS = ("person_id", "birth_datetime")

SCORE_SCHEMA = T.StructType([
    T.StructField("person_id", BIGINT, True),
    T.StructField("comorbidity_score", BIGINT, True),
])


def struct_of(table: str, columns: tuple[str, ...] | list[str]) -> T.StructType:
    spec = TABLES[table]
    return T.StructType([T.StructField(c, spec[c], True) for c in columns])
