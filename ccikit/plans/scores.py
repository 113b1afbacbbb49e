"""Score jobs: the comorbidity index per person under each profile and option.

Each job takes a Spark session and the folder holding the clinical tables,
reads only the columns it needs with declared types, and returns a DataFrame.
Jobs whose output is a stored table write it and return the stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.catalog import Catalog, default_catalog
from ..functions.codes import DEFAULT, SQL
from ..operators import eligibility, matching, scoring, versions
from ..operators.scoring import MASK, SCORE
from ..sources import sinks
from ..sources.readers import ClinicalTables
from ..sources.schemas import SCORE_SCHEMA
from . import reference

REFERENCE_WINDOW = (dt.date(2015, 1, 3), dt.date(2016, 1, 3))
NEXT_WINDOW = (dt.date(2016, 1, 3), dt.date(2017, 1, 3))

# Reference SQL for the lifetime scores of both profiles (DuckDB, raw tables as views).
LIFETIME_SCORES_SQL = reference.default_chain() + "SELECT person_id, comorbidity_score FROM lifetime"
SQL_PROFILE_SCORES_SQL = reference.sql_chain() + "SELECT person_id, comorbidity_score FROM sql_lifetime"

# Weights by category as re-derived in 2011 from in-hospital and one-year mortality.
WEIGHTS_2011 = {1: 0, 2: 2, 3: 0, 4: 0, 5: 2, 6: 1, 7: 1, 8: 0, 9: 2, 10: 0, 11: 1, 12: 2, 13: 1, 14: 2, 15: 4, 16: 6, 17: 4}
WEIGHT_SETS = {"1987": None, "2011": WEIGHTS_2011}


def _tables(spark: SparkSession, data_dir: str) -> ClinicalTables:
    return ClinicalTables(spark, data_dir)


def lifetime(spark: SparkSession, data_dir: str, catalog: Catalog | None = None, profile=DEFAULT,
             start=None, end=None) -> DataFrame:
    """Scores as a lazy DataFrame, without storing them."""
    t = _tables(spark, data_dir)
    return scoring.lifetime_scores(t.conditions(), t.persons(), catalog, profile, start=start, end=end)


def _store(df: DataFrame, table: str | None) -> DataFrame:
    """Store scores bucketed by person_id, so later joins on the person key need no shuffle."""
    if not table:
        return df
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sinks.write_table(df, table, bucket_by=(n, "person_id"))


def cci_lifetime(spark: SparkSession, data_dir: str, table: str | None = "cci") -> DataFrame:
    """Lifetime index per person (default profile), stored as the score table ``table``."""
    return _store(lifetime(spark, data_dir), table)


def cci_date_window(spark: SparkSession, data_dir: str, start=REFERENCE_WINDOW[0], end=REFERENCE_WINDOW[1],
                    table: str | None = "cci_window") -> DataFrame:
    """Index over one global window of start dates, [start, end)."""
    return _store(lifetime(spark, data_dir, start=start, end=end), table)


def cci_sql_profile(spark: SparkSession, data_dir: str, table: str | None = "cci") -> DataFrame:
    """Lifetime index under the ``sql`` profile, stored as table ``table``."""
    return _store(lifetime(spark, data_dir, profile=SQL), table)


def cci_sql_profile_window(spark: SparkSession, data_dir: str, start=REFERENCE_WINDOW[0],
                           end=REFERENCE_WINDOW[1], table: str | None = "cci") -> DataFrame:
    """SQL-profile index with the optional global window switched on."""
    return _store(lifetime(spark, data_dir, profile=SQL, start=start, end=end), table)


def cci_custom_weights(spark: SparkSession, data_dir: str, weights: Mapping[int, int] | None = None) -> DataFrame:
    """Lifetime index with a caller-supplied weight per category; zero weights allowed."""
    cat = default_catalog()
    if weights is not None:
        cat = cat.with_weights(weights)
    t = _tables(spark, data_dir)
    masks = scoring.category_masks(t.conditions(), t.persons(), cat)
    return scoring.scores(masks, cat)


def cci_2011_weights(spark: SparkSession, data_dir: str, weights: str = "2011") -> DataFrame:
    """Lifetime index with a weight set chosen by name, for every person with a matching diagnosis."""
    return cci_custom_weights(spark, data_dir, WEIGHT_SETS[weights])


def cci_hierarchical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in index in which a severe category replaces its mild form."""
    cat = default_catalog()
    t = _tables(spark, data_dir)
    masks = scoring.category_masks(t.conditions(), t.persons(), cat)
    return masks.select("person_id", scoring.score_expr(scoring.hierarchical_mask(F.col(MASK), cat), cat).alias(SCORE))


def zero_filled(scores: DataFrame, persons: DataFrame) -> DataFrame:
    """Every distinct person of ``persons`` with their score, 0 when unscored."""
    ids = persons.select("person_id").where(F.col("person_id").isNotNull()).distinct()
    return (ids.join(scores, "person_id", "left")
               .select("person_id", F.coalesce(F.col(SCORE), F.lit(0).cast("bigint")).alias(SCORE)))


def cci_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime score for every known person, zero for persons without a match."""
    t = _tables(spark, data_dir)
    persons = t.persons()
    return zero_filled(scoring.lifetime_scores(t.conditions(), persons), persons)


def cci_by_code_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime index computed separately from ICD9CM- and ICD10CM-labelled rows.

    Both scores come from one pass: the label picks which of two per-person
    states a match updates.
    """
    cat = default_catalog()
    t = _tables(spark, data_dir)
    persons = t.persons()
    m = scoring.matched_rows(t.conditions(), cat)
    vocab = F.col("condition_source_concept_vocabulary_id")
    m = m.withColumn("_system", F.when(vocab == "ICD9CM", F.lit(9)).when(vocab == "ICD10CM", F.lit(10)))
    m = m.where(F.col("_system").isNotNull())
    masks = scoring.masks_after_birth(scoring.latest_dates(m, cat, ["person_id", "_system"]), persons, cat,
                                      ["person_id", "_system"])
    s = scoring.scores(masks, cat, ["person_id", "_system"])
    out = s.groupBy("person_id").agg(
        F.coalesce(F.max(F.when(F.col("_system") == 9, F.col(SCORE))), F.lit(0).cast("bigint")).alias("score_icd9"),
        F.coalesce(F.max(F.when(F.col("_system") == 10, F.col(SCORE))), F.lit(0).cast("bigint")).alias("score_icd10"),
    )
    return out.where((F.col("score_icd9") > 0) | (F.col("score_icd10") > 0))


def with_codes(conditions: DataFrame, persons: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """(person_id, prefixes, comorbidity_score): sorted distinct matched prefixes and the score.

    Matched rows are reduced to the latest start date per (person, prefix)
    before the birth test; the prefix list per person is bounded by the
    catalogue's size, never by the data.
    """
    cat = catalog or default_catalog()
    m = scoring.matched_rows(conditions, cat)
    state = m.groupBy("person_id", "prefix").agg(F.max(eligibility.START).alias("_last"))
    births = eligibility.birth_dates(persons)
    kept = state.join(births, "person_id").where(F.col("_last") >= F.col("birth_date"))
    lists = scoring.person_code_lists(kept)
    return lists.select("person_id", "prefixes", scoring.score_code_lists(F.col("prefixes"), cat).alias(SCORE))


def cci_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime index next to the catalogue prefixes that earned it."""
    t = _tables(spark, data_dir)
    return with_codes(t.conditions(), t.persons())


def cci_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime index over the current version of each diagnosis record only."""
    t = _tables(spark, data_dir)
    current = versions.latest_versions(t.conditions(extra=["condition_occurrence_id", "etl_loaded_at"]))
    return scoring.lifetime_scores(current, t.persons())


def profile_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose lifetime score differs between the default and the SQL profile.

    Both profiles come from one scan: each key is tagged by the profile that
    produced it, one hash join matches them all, and one aggregation builds both
    states.
    """
    cat = default_catalog()
    t = _tables(spark, data_dir)
    conditions, persons = t.conditions(), t.persons()
    tagged = matching.match_profiles(eligibility.candidate_rows(conditions), [DEFAULT, SQL], cat)
    keys = ["person_id", "_profile"]
    masks = scoring.masks_after_birth(scoring.latest_dates(tagged, cat, keys), persons, cat, keys)
    s = scoring.scores(masks, cat, keys)
    both = s.groupBy("person_id").agg(
        F.max(F.when(F.col("_profile") == 0, F.col(SCORE))).alias("default_score"),
        F.max(F.when(F.col("_profile") == 1, F.col(SCORE))).alias("sql_score"),
    )
    return both.where(~F.col("default_score").eqNullSafe(F.col("sql_score")))


def cci_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lifetime scores written as comma-separated files with a header; returns them read back."""
    out = output_dir or sinks.scratch_dir(spark, "cci_csv_export")
    sinks.write_csv(lifetime(spark, data_dir), out)
    return sinks.read_csv(spark, out, SCORE_SCHEMA)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) for the jobs above
# ---------------------------------------------------------------------------------------

_WINDOW_2015 = "c.condition_start_date >= DATE '2015-01-03' AND c.condition_start_date < DATE '2016-01-03'"

DATE_WINDOW_SCORES_SQL = reference.default_chain(_WINDOW_2015) + "SELECT * FROM lifetime"

SQL_PROFILE_WINDOW_SCORES_SQL = reference.sql_chain(_WINDOW_2015) + "SELECT * FROM sql_lifetime"

HIERARCHICAL_SCORES_SQL = reference.default_chain() + """
, kept AS (
  SELECT p.* FROM person_cats p
  WHERE NOT ((p.category_id = 10 AND EXISTS (SELECT 1 FROM person_cats q
                                             WHERE q.person_id = p.person_id AND q.category_id = 11))
          OR (p.category_id = 9 AND EXISTS (SELECT 1 FROM person_cats q
                                            WHERE q.person_id = p.person_id AND q.category_id = 15))
          OR (p.category_id = 14 AND EXISTS (SELECT 1 FROM person_cats q
                                             WHERE q.person_id = p.person_id AND q.category_id = 16))))
SELECT person_id, CAST(SUM(weight) AS BIGINT) AS comorbidity_score FROM kept GROUP BY person_id
"""

ZERO_FILLED_SCORES_SQL = reference.default_chain() + """
SELECT p.person_id, CAST(COALESCE(l.comorbidity_score, 0) AS BIGINT) AS comorbidity_score
FROM (SELECT DISTINCT person_id FROM person WHERE person_id IS NOT NULL) p
LEFT JOIN lifetime l ON l.person_id = p.person_id
"""

SCORES_BY_CODE_SYSTEM_SQL = reference.default_chain() + """
, s9 AS (
  SELECT person_id, SUM(weight) AS s FROM (
    SELECT DISTINCT person_id, category_id, weight FROM guarded
    WHERE condition_source_concept_vocabulary_id = 'ICD9CM') GROUP BY person_id),
s10 AS (
  SELECT person_id, SUM(weight) AS s FROM (
    SELECT DISTINCT person_id, category_id, weight FROM guarded
    WHERE condition_source_concept_vocabulary_id = 'ICD10CM') GROUP BY person_id)
SELECT COALESCE(s9.person_id, s10.person_id) AS person_id,
       CAST(COALESCE(s9.s, 0) AS BIGINT) AS score_icd9, CAST(COALESCE(s10.s, 0) AS BIGINT) AS score_icd10
FROM s9 FULL OUTER JOIN s10 ON s9.person_id = s10.person_id
"""

SCORES_WITH_CODES_SQL = reference.default_chain() + """
SELECT g.person_id, list_sort(list(DISTINCT g.prefix)) AS prefixes, MAX(l.comorbidity_score) AS comorbidity_score
FROM guarded g JOIN lifetime l ON l.person_id = g.person_id
GROUP BY g.person_id
"""

_CURRENT = """current_rows AS (
  SELECT * FROM condition_occurrence
  QUALIFY row_number() OVER (PARTITION BY condition_occurrence_id ORDER BY etl_loaded_at DESC) = 1)"""

CURRENT_VERSION_SCORES_SQL = (reference.default_chain(source="current_rows", before=(_CURRENT,))
                              + "SELECT * FROM lifetime")

PROFILE_DIFFERENCES_SQL = reference.with_ctes(*reference.DEFAULT_CHAIN, reference.SQL_KEPT,
                                              reference.SQL_LIFETIME) + """
SELECT COALESCE(d.person_id, s.person_id) AS person_id,
       d.comorbidity_score AS default_score, s.comorbidity_score AS sql_score
FROM lifetime d FULL OUTER JOIN sql_lifetime s ON d.person_id = s.person_id
WHERE d.comorbidity_score IS DISTINCT FROM s.comorbidity_score
"""
