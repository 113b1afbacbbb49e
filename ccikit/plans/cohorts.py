"""Population summaries of the lifetime index: prevalence, co-occurrence, distributions.

All of them start from the per-person category masks. Category counts are one
aggregation over the masks (no join back to the catalogue); co-occurrence first
counts persons per distinct mask, so pair expansion runs once per distinct
combination of categories rather than once per person.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.catalog import Catalog, default_catalog
from ..functions.local import local_frame
from ..operators import eligibility, scoring
from ..operators.scoring import MASK, SCORE
from ..sources.readers import ClinicalTables
from . import reference


def _masks(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    t = ClinicalTables(spark, data_dir)
    return scoring.category_masks(t.conditions(), t.persons(), catalog)


def _names(cat: Catalog):
    return F.create_map(*[x for cid in cat.category_ids for x in (F.lit(cid), F.lit(cat.names[cid]))])


def prevalence(masks: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """(category_id, category, n_persons, share) for every catalogue category."""
    cat = catalog or default_catalog()
    counts = [F.sum(F.when(scoring.has_category(F.col(MASK), cat, cid), 1).otherwise(0)).alias(f"_n{cid}")
              for cid in cat.category_ids]
    one = masks.agg(F.count("*").alias("_total"), *counts)
    rows = F.array(*[F.struct(F.lit(cid).alias("category_id"), F.col(f"_n{cid}").alias("n"))
                     for cid in cat.category_ids])
    long = one.select("_total", F.inline(rows))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    share = F.when(F.col("_total") > 0, n / F.col("_total")).otherwise(F.lit(0.0))
    return long.select("category_id", _names(cat)[F.col("category_id")].alias("category"),
                       n.alias("n_persons"), share.cast("double").alias("share"))


def category_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of scored persons having each category over their lifetime."""
    return prevalence(_masks(spark, data_dir))


def cooccurrence(masks: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """(category_a, category_b, n_persons) for each pair of categories held together."""
    cat = catalog or default_catalog()
    ids = cat.category_ids
    per_mask = masks.groupBy(MASK).agg(F.count("*").alias("_n"))
    held = F.array_compact(F.array(*[F.when(scoring.has_category(F.col(MASK), cat, c), F.lit(c)) for c in ids]))
    firsts = per_mask.select("_n", held.alias("_held")).select("_n", "_held", F.explode("_held").alias("category_a"))
    pairs = firsts.select("_n", "category_a", F.explode("_held").alias("category_b")).where("category_a < category_b")
    return pairs.groupBy("category_a", "category_b").agg(F.sum("_n").cast("bigint").alias("n_persons"))


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many persons have each pair of categories together."""
    return cooccurrence(_masks(spark, data_dir))


def held_together(masks: DataFrame, least_persons: int = 1, catalog: Catalog | None = None) -> DataFrame:
    """(categories, n_categories, n_persons) for each group of categories, of any size, held together.

    ``categories`` lists ids in ascending order, comma-joined; groups of fewer than
    ``least_persons`` persons are left out. Persons are counted per distinct mask first.
    Every count then also goes to the masks with one category less, category by category,
    so the work depends on the number of categories and not on that of persons.
    """
    cat = catalog or default_catalog()
    ids, mask = sorted(cat.category_ids), F.col(MASK)
    counts = masks.groupBy(MASK).agg(F.count("*").alias("n_persons"))
    for start in range(0, len(ids), 6):  # adding up after every sixth category keeps the rows in between few
        for cid in ids[start:start + 6]:
            without = mask.bitwiseXOR(F.lit(cat.bit(cid)).cast("bigint"))
            both = F.when(scoring.has_category(mask, cat, cid), F.array(mask, without)).otherwise(F.array(mask))
            counts = counts.select(F.explode(both).alias(MASK), "n_persons")
        counts = counts.groupBy(MASK).agg(F.sum("n_persons").cast("bigint").alias("n_persons"))
    held = F.array_compact(F.array(*[F.when(scoring.has_category(mask, cat, c), F.lit(c)) for c in ids]))
    return (counts.where((mask != 0) & (F.col("n_persons") >= least_persons))
            .select(F.array_join(held, ",").alias("categories"), F.size(held).alias("n_categories"), "n_persons"))


def category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many persons have each group of categories together, whatever its size."""
    return held_together(_masks(spark, data_dir))


def _lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scores(_masks(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many persons have each lifetime score."""
    return _lifetime(spark, data_dir).groupBy(SCORE).agg(F.count("*").alias("n_persons"))


def top_persons(scores: DataFrame, k: int = 100) -> DataFrame:
    """The k highest scores, ties broken by the smaller person_id, with a 1-based rank.

    ``limit`` after ``orderBy`` runs as a per-partition top-k and a merge of k rows
    per partition; only those k rows are ranked together.
    """
    order = [F.desc(SCORE), F.asc("person_id")]
    top = scores.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "person_id", SCORE)


def cci_top_persons(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k persons with the highest lifetime scores."""
    return top_persons(_lifetime(spark, data_dir), k)


def _zero_filled_with(spark: SparkSession, data_dir: str, attrs: Sequence) -> DataFrame:
    t = ClinicalTables(spark, data_dir)
    persons = t.persons(extra=["gender_concept_id", "year_of_birth", "care_site_id"])
    scores = scoring.lifetime_scores(t.conditions(), persons)
    per_person = persons.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(*attrs)
    return per_person.join(scores, "person_id", "left").withColumn(
        SCORE, F.coalesce(F.col(SCORE), F.lit(0).cast("bigint")))


def cci_by_gender_age(spark: SparkSession, data_dir: str, reference_year: int = 2025) -> DataFrame:
    """Mean lifetime index by gender and ten-year age band (zeros included)."""
    df = _zero_filled_with(spark, data_dir, [F.min("gender_concept_id").alias("gender_concept_id"),
                                             F.min("year_of_birth").alias("year_of_birth")])
    band = (F.floor((F.lit(reference_year) - F.col("year_of_birth")) / 10) * 10).cast("int")
    return (df.withColumn("age_band", band)
              .groupBy("gender_concept_id", "age_band")
              .agg(F.count("*").alias("n_persons"),
                   F.sum(F.when(F.col(SCORE) > 0, 1).otherwise(0)).cast("bigint").alias("n_scored"),
                   F.avg(SCORE).alias("mean_score")))


def cci_by_care_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime burden per primary care site: persons, mean and maximum score."""
    df = _zero_filled_with(spark, data_dir, [F.min("care_site_id").alias("care_site_id")])
    return df.groupBy("care_site_id").agg(F.count("*").alias("n_persons"), F.avg(SCORE).alias("mean_score"),
                                          F.max(SCORE).alias("max_score"))


def approx_category_prevalence(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate persons per category from HyperLogLog++ sketches.

    Codes are matched before the birth test, so only matched rows are shuffled. They go
    straight into one sketch per category: the aggregation state is 17 sketches, whatever
    the number of persons, and repeated or re-sent rows cannot inflate a distinct count.
    """
    cat = default_catalog()
    t = ClinicalTables(spark, data_dir)
    m = eligibility.filter_since_birth(scoring.matched_rows(t.conditions(), cat), t.persons())
    est = m.groupBy("category_id").agg(F.approx_count_distinct("person_id", rsd).alias("_est"))
    ids = local_frame(spark, [(c,) for c in cat.category_ids], "category_id int")
    return (ids.join(F.broadcast(est), "category_id", "left")
            .select("category_id", F.coalesce(F.col("_est"), F.lit(0)).cast("double").alias("n_persons_est")))


def approx_score_quantiles(spark: SparkSession, data_dir: str,
                           quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the lifetime score (relative rank error 1/accuracy)."""
    qs = [float(q) for q in quantiles]
    s = _lifetime(spark, data_dir)
    agg = s.agg(F.percentile_approx(SCORE, qs, accuracy).alias("_v"))
    picked = agg.select(F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "quantile"), "_v")
    return picked.select(F.col("quantile").cast("double").alias("quantile"),
                         F.col("_v")[F.col("_i")].cast("bigint").alias(SCORE))



# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) for the jobs above
# ---------------------------------------------------------------------------------------

CATEGORY_PREVALENCE_SQL = reference.default_chain() + """
, cats AS (SELECT DISTINCT category_id, category FROM catalog),
n AS (SELECT category_id, COUNT(*) AS n FROM person_cats GROUP BY category_id),
total AS (SELECT COUNT(*) AS t FROM lifetime)
SELECT c.category_id, c.category, CAST(COALESCE(n.n, 0) AS BIGINT) AS n_persons,
       CAST(CASE WHEN total.t > 0 THEN COALESCE(n.n, 0) / total.t ELSE 0.0 END AS DOUBLE) AS share
FROM cats c LEFT JOIN n ON n.category_id = c.category_id CROSS JOIN total
"""

CATEGORY_PAIRS_SQL = reference.default_chain() + """
SELECT a.category_id AS category_a, b.category_id AS category_b, COUNT(*) AS n_persons
FROM person_cats a JOIN person_cats b ON a.person_id = b.person_id AND a.category_id < b.category_id
GROUP BY a.category_id, b.category_id
"""

CATEGORY_GROUPS_SQL = reference.default_chain() + """,
person_bits AS (SELECT person_id, SUM(1 << (category_id - 1))::BIGINT AS held FROM person_cats GROUP BY person_id),
combinations AS (SELECT held, COUNT(*) AS n FROM person_bits GROUP BY held)
SELECT array_to_string(list_filter(range(1, 18), lambda i: (g >> (i - 1)) & 1 = 1), ',') AS categories,
       bit_count(g)::INTEGER AS n_categories, SUM(n)::BIGINT AS n_persons
FROM combinations JOIN range(1, 1 << 17) AS wanted(g) ON held & g = g
GROUP BY g
"""

SCORE_DISTRIBUTION_SQL = reference.default_chain() + """
SELECT comorbidity_score, COUNT(*) AS n_persons FROM lifetime GROUP BY comorbidity_score
"""

TOP_PERSONS_SQL = reference.default_chain() + """
SELECT CAST(row_number() OVER (ORDER BY comorbidity_score DESC, person_id) AS INTEGER) AS rank,
       person_id, comorbidity_score
FROM lifetime QUALIFY rank <= 100
"""

_ZERO_FILLED_PEOPLE = """, people AS (
  SELECT p.person_id, MIN(p.gender_concept_id) AS gender_concept_id, MIN(p.year_of_birth) AS year_of_birth,
         MIN(p.care_site_id) AS care_site_id
  FROM person p WHERE p.person_id IS NOT NULL GROUP BY p.person_id),
zf AS (
  SELECT people.*, COALESCE(l.comorbidity_score, 0) AS comorbidity_score
  FROM people LEFT JOIN lifetime l ON l.person_id = people.person_id)
"""

GENDER_AGE_SCORES_SQL = reference.default_chain() + _ZERO_FILLED_PEOPLE + """
SELECT gender_concept_id, CAST(floor((2025 - year_of_birth) / 10) * 10 AS INTEGER) AS age_band,
       COUNT(*) AS n_persons, CAST(SUM(CASE WHEN comorbidity_score > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_scored,
       AVG(comorbidity_score) AS mean_score
FROM zf GROUP BY 1, 2
"""

CARE_SITE_SCORES_SQL = reference.default_chain() + _ZERO_FILLED_PEOPLE + """
SELECT care_site_id, COUNT(*) AS n_persons, AVG(comorbidity_score) AS mean_score,
       CAST(MAX(comorbidity_score) AS BIGINT) AS max_score
FROM zf GROUP BY care_site_id
"""


# Age points of the combined age-comorbidity index: (lowest age in years, points).
AGE_POINTS = ((50, 1), (60, 2), (70, 3), (80, 4))


def cci_age_adjusted(spark: SparkSession, data_dir: str, reference_date=dt.date(2025, 1, 1)) -> DataFrame:
    """Lifetime index plus age points at a reference date, for every person with a known birth.

    Age is in completed years from the earliest birth date; 50-59 adds 1 point, 60-69 adds 2,
    70-79 adds 3, 80 and over adds 4. Persons without a matching diagnosis score 0 before the
    age points.
    """
    t = ClinicalTables(spark, data_dir)
    persons = t.persons()
    scores = scoring.lifetime_scores(t.conditions(), persons)
    births = eligibility.birth_dates(persons)
    ref = F.lit(reference_date)
    before_birthday = ((F.month(ref) < F.month("birth_date"))
                       | ((F.month(ref) == F.month("birth_date")) & (F.dayofmonth(ref) < F.dayofmonth("birth_date"))))
    age = (F.year(ref) - F.year("birth_date") - F.when(before_birthday, 1).otherwise(0)).cast("int")
    points = F.lit(0)
    for low, pts in AGE_POINTS:
        points = F.when(F.col("age_years") >= low, F.lit(pts)).otherwise(points)
    out = (births.join(scores, "person_id", "left")
           .select("person_id", F.coalesce(F.col(SCORE), F.lit(0).cast("bigint")).alias(SCORE),
                   age.alias("age_years"))
           .withColumn("age_points", points.cast("int")))
    return out.withColumn("combined_score", (F.col(SCORE) + F.col("age_points")).cast("bigint"))


AGE_ADJUSTED_SQL = reference.default_chain() + """
, ages AS (
  SELECT person_id, birth_date,
         CAST(year(DATE '2025-01-01') - year(birth_date)
              - CASE WHEN month(DATE '2025-01-01') < month(birth_date)
                       OR (month(DATE '2025-01-01') = month(birth_date)
                           AND day(DATE '2025-01-01') < day(birth_date)) THEN 1 ELSE 0 END AS INTEGER) AS age_years
  FROM births)
SELECT a.person_id, CAST(COALESCE(l.comorbidity_score, 0) AS BIGINT) AS comorbidity_score, a.age_years,
       CAST(CASE WHEN a.age_years >= 80 THEN 4 WHEN a.age_years >= 70 THEN 3 WHEN a.age_years >= 60 THEN 2
                 WHEN a.age_years >= 50 THEN 1 ELSE 0 END AS INTEGER) AS age_points,
       CAST(COALESCE(l.comorbidity_score, 0)
            + CASE WHEN a.age_years >= 80 THEN 4 WHEN a.age_years >= 70 THEN 3 WHEN a.age_years >= 60 THEN 2
                   WHEN a.age_years >= 50 THEN 1 ELSE 0 END AS BIGINT) AS combined_score
FROM ages a LEFT JOIN lifetime l ON l.person_id = a.person_id
"""
