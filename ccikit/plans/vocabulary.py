"""Jobs that compare the feed's codes with the vocabulary: corrections, and scores from standard concepts."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.catalog import default_catalog
from ..operators import eligibility, matching, scoring
from ..operators.eligibility import START
from ..operators.scoring import MASK, SCORE
from ..sources import sinks
from ..sources.readers import ClinicalTables
from . import reference

VOCABULARIES = ("ICD9CM", "ICD10CM")
BROADCAST_ROWS = 1_000_000


def comparable(code: Column) -> Column:
    """A code without dots and white space, its letters a-z in upper case."""
    return F.translate(F.regexp_replace(code, r"[.\p{IsWhite_Space}]", ""), string.ascii_lowercase, string.ascii_uppercase)


def _traces(code: Column) -> Column:
    """The code and what is left of it without any one of its characters.

    Two codes that differ by one character inserted, deleted or replaced have a trace in common.
    """
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(code), F.lit(1))),
                      lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.char_length(code))))
    return F.array_distinct(F.concat(F.array(code), cut))


def code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary codes that differ by at most one character from a diagnosis code the vocabulary lacks.

    Distinct codes are compared, each by its traces, so codes meet only where they could be
    alike. Returns the nearest codes for each unknown one, with how many rows hold it.
    """
    t = ClinicalTables(spark, data_dir)
    codes = t.read("concept", ["concept_id", "vocabulary_id", "concept_code"]).where(F.col("vocabulary_id").isin(*VOCABULARIES))
    known = codes.select(F.explode(F.array("concept_code", F.translate("concept_code", ".", ""))).alias("condition_source_value")).distinct()
    values = (t.read("condition_occurrence", ["condition_source_value"]).where(F.col("condition_source_value").isNotNull())
              .groupBy("condition_source_value").agg(F.count("*").alias("n_rows")).join(known, "condition_source_value", "left_anti"))
    targets = codes.select("concept_id", "concept_code", comparable(F.col("concept_code")).alias("_target"))
    longest = targets.agg(F.max(F.char_length("_target"))).first()[0] or 0
    # Longer values, such as whole sentences, cannot be one character away from any code.
    asked = values.withColumn("_value", comparable(F.col("condition_source_value"))).where(F.char_length("_value") <= longest + 1)
    met = (asked.withColumn("_trace", F.explode(_traces(F.col("_value"))))
           .join(targets.withColumn("_trace", F.explode(_traces(F.col("_target")))), "_trace")
           .withColumn("distance", F.levenshtein("_value", "_target")).where("distance <= 1")
           .select("condition_source_value", "concept_id", "concept_code", "distance", "n_rows").distinct())
    nearest = met.groupBy(F.col("condition_source_value").alias("_of")).agg(F.min("distance").alias("_least"))
    return (met.join(nearest, (F.col("condition_source_value") == F.col("_of")) & (F.col("distance") == F.col("_least")))
            .select("condition_source_value", "concept_id", "concept_code", "distance", "n_rows"))


def concept_masks(t: ClinicalTables) -> DataFrame:
    """(condition_concept_id, category_mask): the categories of the source codes that occur with each standard concept."""
    cat = default_catalog()
    codes = t.read("concept", ["concept_id", "vocabulary_id", "concept_code"]).where(F.col("vocabulary_id").isin(*VOCABULARIES))
    matched = matching.match_categories(codes, cat, code_col="concept_code", vocab_col="vocabulary_id")
    bit = scoring.bit_expr(F.col("category_id"), cat)
    by_source = matched.groupBy(F.col("concept_id").alias("condition_source_concept_id")).agg(F.bit_or(bit).alias(MASK))
    pairs = (t.read("condition_occurrence", ["condition_concept_id", "condition_source_concept_id"])
             .where("condition_concept_id <> 0").distinct())
    return pairs.join(by_source, "condition_source_concept_id").groupBy("condition_concept_id").agg(F.bit_or(MASK).alias(MASK))


def cci_standard_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's index from source codes beside that from mapped standard concepts.

    A standard concept stands for the categories of every source code mapped to it, so it tends
    to give the higher index. Persons with neither have no row.
    """
    cat = default_catalog()
    t = ClinicalTables(spark, data_dir)
    path = sinks.scratch_dir(spark, f"concept_masks/{uuid.uuid4().hex}")
    concept_masks(t).write.parquet(path)
    concepts = spark.read.parquet(path)
    if concepts.count() <= BROADCAST_ROWS:
        concepts = F.broadcast(concepts)
    persons = t.persons()
    rows = eligibility.candidate_rows(t.conditions(extra=["condition_concept_id"]))
    days = rows.join(concepts, "condition_concept_id").groupBy("person_id", START).agg(F.bit_or(MASK).alias(MASK))
    masks = (days.join(eligibility.birth_dates(persons), "person_id").where(F.col(START) >= F.col("birth_date"))
             .groupBy("person_id").agg(F.bit_or(MASK).alias(MASK)))
    by_concept = masks.select("person_id", scoring.score_expr(F.col(MASK), cat).alias("concept_score"))
    by_source = scoring.lifetime_scores(t.conditions(), persons, cat).withColumnRenamed(SCORE, "source_score")
    zero = F.lit(0).cast("bigint")
    return by_source.join(by_concept, "person_id", "full").select(
        "person_id", F.coalesce("source_score", zero).alias("source_score"), F.coalesce("concept_score", zero).alias("concept_score"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) for the jobs above
# ---------------------------------------------------------------------------------------

CODE_SUGGESTIONS_SQL = r"""
WITH codes AS (SELECT concept_id, concept_code, upper(regexp_replace(concept_code, '[.\s\x{00A0}]', '', 'g')) AS target
               FROM concept WHERE vocabulary_id IN ('ICD9CM', 'ICD10CM')),
unknown AS (SELECT condition_source_value, COUNT(*) AS n_rows,
                   upper(regexp_replace(condition_source_value, '[.\s\x{00A0}]', '', 'g')) AS v
            FROM condition_occurrence WHERE condition_source_value IS NOT NULL
             AND condition_source_value NOT IN (SELECT concept_code FROM codes UNION ALL SELECT replace(concept_code, '.', '') FROM codes)
            GROUP BY condition_source_value),
near AS (SELECT u.*, concept_id, concept_code, levenshtein(v, target) AS distance
         FROM unknown u JOIN codes ON abs(length(v) - length(target)) <= 1 AND levenshtein(v, target) <= 1)
SELECT condition_source_value, concept_id, concept_code, CAST(distance AS INTEGER) AS distance, n_rows
FROM near QUALIFY distance = MIN(distance) OVER (PARTITION BY condition_source_value)
"""

STANDARD_CONCEPTS_SQL = reference.default_chain() + """
, code_rows AS (SELECT concept_id, concept_code AS raw, replace(concept_code, '.', '') AS code, vocabulary_id
                FROM concept WHERE vocabulary_id IN ('ICD9CM', 'ICD10CM')),
code_cats AS (
  SELECT DISTINCT c.concept_id, k.category_id, k.weight FROM code_rows c JOIN catalog k
    ON ((length(k.prefix) = 3 AND (CASE WHEN starts_with(c.code, '4373') THEN '437' ELSE substr(c.raw, 1, 3) END) = k.prefix)
        OR (length(k.prefix) > 3 AND starts_with(c.code, k.prefix)))
   AND NOT (k.prefix IN ('V434', 'V427', 'V420', 'V451', 'V56') AND c.vocabulary_id = 'ICD10CM')),
concept_cats AS (SELECT DISTINCT o.condition_concept_id, x.category_id, x.weight
                 FROM condition_occurrence o JOIN code_cats x ON x.concept_id = o.condition_source_concept_id
                 WHERE o.condition_concept_id <> 0),
by_concept AS (SELECT person_id, SUM(weight) AS s FROM (
                 SELECT DISTINCT e.person_id, x.category_id, x.weight FROM eligible e JOIN concept_cats x USING (condition_concept_id))
               GROUP BY person_id)
SELECT COALESCE(l.person_id, b.person_id) AS person_id, CAST(COALESCE(comorbidity_score, 0) AS BIGINT) AS source_score,
       CAST(COALESCE(s, 0) AS BIGINT) AS concept_score
FROM lifetime l FULL JOIN by_concept b ON b.person_id = l.person_id
"""
