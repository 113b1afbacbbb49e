"""The index over time: per year, cumulatively, before admissions, within observation periods.

Interval questions ("which categories were recorded in the year before this
admission?") are answered without pairing every diagnosis with every visit.
Diagnoses are first reduced to one mask per person and distinct day, then
merged with the visit (or period) days into one stream per person ordered by
day. A running window carries, for each category, the latest (or next) day it
was recorded; each visit reads off its answer. A person's stream holds at most
two rows per calendar day, however many rows the person has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.catalog import Catalog, default_catalog
from ..operators import eligibility, scoring
from ..operators.eligibility import START
from ..operators.scoring import MASK, SCORE
from ..sources.readers import ClinicalTables
from . import reference
from .scores import NEXT_WINDOW, REFERENCE_WINDOW

INPATIENT_VISITS = (9201, 262)


def cci_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index per person and calendar year, from that year's diagnoses only."""
    t = ClinicalTables(spark, data_dir)
    masks = scoring.category_masks(t.conditions(), t.persons(), by={"year": F.year(START)})
    return scoring.scores(masks, by=["person_id", "year"])


def cci_cumulative_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lifetime index at the end of each year with a new diagnosis.

    The yearly masks are OR-ed over a per-person window ordered by year; a
    person has at most one row per calendar year.
    """
    t = ClinicalTables(spark, data_dir)
    yearly = scoring.category_masks(t.conditions(), t.persons(), by={"year": F.year(START)})
    w = Window.partitionBy("person_id").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = yearly.withColumn(MASK, F.bit_or(MASK).over(w))
    return scoring.scores(cum, by=["person_id", "year"])


def _day(col: str) -> Column:
    return F.unix_date(F.col(col))


def lookback_masks(days: DataFrame, anchors: DataFrame, lookback_days: int,
                   catalog: Catalog | None = None) -> DataFrame:
    """For each (person_id, anchor_date), the categories recorded in [anchor - lookback, anchor].

    ``days`` is (person_id, condition_start_date, category_mask); ``anchors`` is
    (person_id, anchor_date), distinct.
    """
    cat = catalog or default_catalog()
    events = (days.select("person_id", _day(START).alias("_d"), F.col(MASK), F.lit(False).alias("_anchor"))
              .unionByName(anchors.select("person_id", _day("anchor_date").alias("_d"),
                                          F.lit(0).cast("bigint").alias(MASK), F.lit(True).alias("_anchor"))))
    w = Window.partitionBy("person_id").orderBy("_d").rangeBetween(Window.unboundedPreceding, 0)
    lasts = [F.max(F.when(scoring.has_category(F.col(MASK), cat, cid), F.col("_d"))).over(w).alias(f"_l{cid}")
             for cid in cat.category_ids]
    marked = events.select("person_id", "_d", "_anchor", *lasts).where(F.col("_anchor"))
    mask = F.lit(0).cast("bigint")
    for cid in cat.category_ids:
        mask = mask.bitwiseOR(F.when(F.col(f"_l{cid}") >= F.col("_d") - lookback_days,
                                     F.lit(cat.bit(cid)).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    return marked.select("person_id", F.date_from_unix_date("_d").alias("anchor_date"), mask.alias(MASK))


def inpatient(visits: DataFrame, visit_concepts=INPATIENT_VISITS) -> DataFrame:
    """Visits that admitted the patient."""
    return visits.where(F.col("visit_concept_id").isin(*visit_concepts))


def visit_lookback_scores(spark: SparkSession, data_dir: str, lookback_days: int = 365,
                          visit_concepts=INPATIENT_VISITS, keep: Sequence[str] = ()) -> DataFrame:
    """(visit_occurrence_id, person_id, visit_concept_id, visit_start_date, [keep], comorbidity_score).

    ``visit_concepts=None`` scores visits of every type; ``keep`` names more visit columns to return.
    """
    cat = default_catalog()
    t = ClinicalTables(spark, data_dir)
    visits = t.read("visit_occurrence", ["visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date",
                                         *keep])
    if visit_concepts is not None:
        visits = inpatient(visits, visit_concepts)
    visits = visits.dropDuplicates(["visit_occurrence_id"])
    anchors = visits.select("person_id", F.col("visit_start_date").alias("anchor_date")).distinct()
    days = scoring.day_masks(t.conditions(), t.persons(), cat)
    masks = lookback_masks(days, anchors, lookback_days, cat)
    scored = masks.select("person_id", "anchor_date", scoring.score_expr(F.col(MASK), cat).alias(SCORE))
    cond = ((visits["person_id"].eqNullSafe(scored["person_id"]))
            & (visits["visit_start_date"] == scored["anchor_date"]))
    joined = visits.join(scored, cond, "left")
    return joined.select("visit_occurrence_id", visits["person_id"], "visit_concept_id", "visit_start_date",
                         *keep, F.coalesce(F.col(SCORE), F.lit(0).cast("bigint")).alias(SCORE))


def cci_visit_lookback(spark: SparkSession, data_dir: str, lookback_days: int = 365,
                       visit_concepts=INPATIENT_VISITS) -> DataFrame:
    """Index as of each inpatient admission, from diagnoses in the preceding ``lookback_days``."""
    return visit_lookback_scores(spark, data_dir, lookback_days, visit_concepts).drop("visit_concept_id")


def cci_by_visit_type(spark: SparkSession, data_dir: str, lookback_days: int = 365) -> DataFrame:
    """Per visit type, how comorbid the patients are at their visits.

    Every distinct visit gets the index from diagnoses in the ``lookback_days``
    up to its start date; per visit_concept_id: visits, mean index and the shares
    of visits with an index of at least 1, 3 and 5.
    """
    v = visit_lookback_scores(spark, data_dir, lookback_days, visit_concepts=None)
    s = F.col(SCORE)

    def share(threshold: int):
        return F.avg(F.when(s >= threshold, 1.0).otherwise(0.0)).alias(f"share_{threshold}_plus")

    return v.groupBy("visit_concept_id").agg(F.count("*").alias("n_visits"), F.avg(s).alias("mean_score"),
                                             share(1), share(3), share(5))


def period_masks(days: DataFrame, periods: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """For each distinct (person_id, start, end), the categories recorded within [start, end].

    A descending running window gives, per category, the next day it was
    recorded on or after each period start; the category is in the period
    when that day is no later than the period end.
    """
    cat = catalog or default_catalog()
    starts = periods.select("person_id", F.col("period_start")).distinct()
    events = (days.select("person_id", _day(START).alias("_d"), F.col(MASK), F.lit(False).alias("_anchor"))
              .unionByName(starts.select("person_id", _day("period_start").alias("_d"),
                                         F.lit(0).cast("bigint").alias(MASK), F.lit(True).alias("_anchor"))))
    w = Window.partitionBy("person_id").orderBy(F.desc("_d")).rangeBetween(Window.unboundedPreceding, 0)
    nexts = [F.min(F.when(scoring.has_category(F.col(MASK), cat, cid), F.col("_d"))).over(w).alias(f"_n{cid}")
             for cid in cat.category_ids]
    at_start = (events.select("person_id", "_d", "_anchor", *nexts).where(F.col("_anchor"))
                .withColumn("period_start", F.date_from_unix_date("_d")).drop("_d", "_anchor"))
    joined = periods.join(at_start, ["person_id", "period_start"], "left")
    end = _day("period_end")
    mask = F.lit(0).cast("bigint")
    for cid in cat.category_ids:
        mask = mask.bitwiseOR(F.when(F.col(f"_n{cid}") <= end, F.lit(cat.bit(cid)).cast("bigint"))
                              .otherwise(F.lit(0).cast("bigint")))
    return joined.select(*periods.columns, mask.alias(MASK))


def cci_observation_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index within each observation period, from diagnoses starting inside it."""
    cat = default_catalog()
    t = ClinicalTables(spark, data_dir)
    periods = (t.read("observation_period", ["observation_period_id", "person_id", "observation_period_start_date",
                                             "observation_period_end_date"])
               .dropDuplicates(["observation_period_id"])
               .select("observation_period_id", "person_id",
                       F.col("observation_period_start_date").alias("period_start"),
                       F.col("observation_period_end_date").alias("period_end")))
    days = scoring.day_masks(t.conditions(), t.persons(), cat)
    masks = period_masks(days, periods, cat)
    return masks.select("observation_period_id", "person_id", scoring.score_expr(F.col(MASK), cat).alias(SCORE))


def windowed_scores(conditions: DataFrame, persons: DataFrame, windows: list[tuple[dt.date, dt.date]],
                    catalog: Catalog | None = None) -> DataFrame:
    """(person_id, _w, comorbidity_score) for several global windows in one pass.

    Each matched row is tagged with every window holding its start date, so
    overlapping windows work and the diagnoses are scanned once.
    """
    cat = catalog or default_catalog()
    m = scoring.matched_rows(conditions, cat)
    tags = F.array(*[F.when(eligibility.window_predicate(s, e), F.lit(i)) for i, (s, e) in enumerate(windows)])
    tagged = m.select("*", F.explode(tags).alias("_w")).where(F.col("_w").isNotNull())
    keys = ["person_id", "_w"]
    masks = scoring.masks_after_birth(scoring.latest_dates(tagged, cat, keys), persons, cat, keys)
    return scoring.scores(masks, cat, keys)


def cci_window_change(spark: SparkSession, data_dir: str, window_a=REFERENCE_WINDOW,
                      window_b=NEXT_WINDOW) -> DataFrame:
    """Change of each person's index between two global windows (0 where absent)."""
    t = ClinicalTables(spark, data_dir)
    s = windowed_scores(t.conditions(), t.persons(), [tuple(window_a), tuple(window_b)])
    zero = F.lit(0).cast("bigint")
    both = s.groupBy("person_id").agg(
        F.coalesce(F.max(F.when(F.col("_w") == 0, F.col(SCORE))), zero).alias("score_a"),
        F.coalesce(F.max(F.when(F.col("_w") == 1, F.col(SCORE))), zero).alias("score_b"))
    return both.withColumn("delta", F.col("score_b") - F.col("score_a"))


def cci_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of each person's lifetime score as the feed delivered rows, one row per rise.

    A category joins a person's score on the first load date of an eligible row
    matching it; load dates are reduced per (person, category, start date)
    before the birth test, and at most one row per category remains per person.
    """
    cat = default_catalog()
    t = ClinicalTables(spark, data_dir)
    m = scoring.matched_rows(t.conditions(extra=["etl_loaded_at"]), cat)
    per_day = m.groupBy("person_id", "category_id", START).agg(F.min(F.to_date("etl_loaded_at")).alias("_load"))
    births = eligibility.birth_dates(t.persons())
    kept = per_day.join(births, "person_id").where(F.col(START) >= F.col("birth_date"))
    first = kept.groupBy("person_id", "category_id").agg(F.min("_load").alias("load_date"))
    per_date = first.groupBy("person_id", "load_date").agg(
        F.bit_or(scoring.bit_expr(F.col("category_id"), cat)).alias(MASK))
    w = Window.partitionBy("person_id").orderBy("load_date")
    cum = per_date.withColumn(MASK, F.bit_or(MASK).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    scored = cum.select("person_id", "load_date", scoring.score_expr(F.col(MASK), cat).alias(SCORE))
    prev = F.coalesce(F.lag(SCORE).over(w), F.lit(0).cast("bigint"))
    return scored.withColumn("_prev", prev).where(F.col(SCORE) > F.col("_prev")).drop("_prev")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) for the jobs above
# ---------------------------------------------------------------------------------------

YEARLY_SCORES_SQL = reference.default_chain() + """
SELECT person_id, year, CAST(SUM(weight) AS BIGINT) AS comorbidity_score
FROM (SELECT DISTINCT person_id, CAST(year(condition_start_date) AS INTEGER) AS year, category_id, weight
      FROM guarded)
GROUP BY person_id, year
"""

CUMULATIVE_SCORES_SQL = reference.default_chain() + """
, years AS (SELECT DISTINCT person_id, CAST(year(condition_start_date) AS INTEGER) AS year FROM guarded),
firsts AS (SELECT person_id, category_id, weight, MIN(year(condition_start_date)) AS first_year
           FROM guarded GROUP BY person_id, category_id, weight)
SELECT y.person_id, y.year, CAST(SUM(f.weight) AS BIGINT) AS comorbidity_score
FROM years y JOIN firsts f ON f.person_id = y.person_id AND f.first_year <= y.year
GROUP BY y.person_id, y.year
"""

VISIT_LOOKBACK_SCORES_SQL = reference.default_chain() + """
, visits AS (SELECT DISTINCT visit_occurrence_id, person_id, visit_start_date
             FROM visit_occurrence WHERE visit_concept_id IN (9201, 262)),
hits AS (SELECT DISTINCT v.visit_occurrence_id, g.category_id, g.weight
         FROM visits v JOIN guarded g ON g.person_id = v.person_id
          AND g.condition_start_date BETWEEN v.visit_start_date - 365 AND v.visit_start_date)
SELECT v.visit_occurrence_id, v.person_id, v.visit_start_date,
       CAST(COALESCE(SUM(h.weight), 0) AS BIGINT) AS comorbidity_score
FROM visits v LEFT JOIN hits h ON h.visit_occurrence_id = v.visit_occurrence_id
GROUP BY v.visit_occurrence_id, v.person_id, v.visit_start_date
"""

OBSERVATION_PERIOD_SCORES_SQL = reference.default_chain() + """
, periods AS (SELECT DISTINCT observation_period_id, person_id, observation_period_start_date AS s,
                              observation_period_end_date AS e FROM observation_period),
hits AS (SELECT DISTINCT p.observation_period_id, g.category_id, g.weight
         FROM periods p JOIN guarded g ON g.person_id = p.person_id
          AND g.condition_start_date BETWEEN p.s AND p.e)
SELECT p.observation_period_id, p.person_id, CAST(COALESCE(SUM(h.weight), 0) AS BIGINT) AS comorbidity_score
FROM periods p LEFT JOIN hits h ON h.observation_period_id = p.observation_period_id
GROUP BY p.observation_period_id, p.person_id
"""

WINDOW_CHANGE_SQL = reference.default_chain() + """
, a AS (SELECT person_id, SUM(weight) AS s FROM (
          SELECT DISTINCT person_id, category_id, weight FROM guarded
          WHERE condition_start_date >= DATE '2015-01-03' AND condition_start_date < DATE '2016-01-03')
        GROUP BY person_id),
b AS (SELECT person_id, SUM(weight) AS s FROM (
          SELECT DISTINCT person_id, category_id, weight FROM guarded
          WHERE condition_start_date >= DATE '2016-01-03' AND condition_start_date < DATE '2017-01-03')
        GROUP BY person_id)
SELECT COALESCE(a.person_id, b.person_id) AS person_id, CAST(COALESCE(a.s, 0) AS BIGINT) AS score_a,
       CAST(COALESCE(b.s, 0) AS BIGINT) AS score_b, CAST(COALESCE(b.s, 0) - COALESCE(a.s, 0) AS BIGINT) AS delta
FROM a FULL OUTER JOIN b ON a.person_id = b.person_id
"""

CHANGE_LOG_SQL = reference.default_chain() + """
, firsts AS (SELECT person_id, category_id, weight, MIN(CAST(etl_loaded_at AS DATE)) AS d
             FROM guarded GROUP BY person_id, category_id, weight),
dates AS (SELECT DISTINCT person_id, d FROM firsts)
SELECT x.person_id, x.d AS load_date, CAST(SUM(f.weight) AS BIGINT) AS comorbidity_score
FROM dates x JOIN firsts f ON f.person_id = x.person_id AND f.d <= x.d
GROUP BY x.person_id, x.d
"""

VISIT_TYPE_SCORES_SQL = reference.default_chain() + """
, visits AS (SELECT DISTINCT visit_occurrence_id, person_id, visit_concept_id, visit_start_date
             FROM visit_occurrence),
hits AS (SELECT DISTINCT v.visit_occurrence_id, g.category_id, g.weight
         FROM visits v JOIN guarded g ON g.person_id = v.person_id
          AND g.condition_start_date BETWEEN v.visit_start_date - 365 AND v.visit_start_date),
scored AS (SELECT v.visit_occurrence_id, v.visit_concept_id, COALESCE(SUM(h.weight), 0) AS s
           FROM visits v LEFT JOIN hits h ON h.visit_occurrence_id = v.visit_occurrence_id
           GROUP BY v.visit_occurrence_id, v.visit_concept_id)
SELECT visit_concept_id, COUNT(*) AS n_visits, AVG(s) AS mean_score,
       AVG(CASE WHEN s >= 1 THEN 1.0 ELSE 0.0 END) AS share_1_plus,
       AVG(CASE WHEN s >= 3 THEN 1.0 ELSE 0.0 END) AS share_3_plus,
       AVG(CASE WHEN s >= 5 THEN 1.0 ELSE 0.0 END) AS share_5_plus
FROM scored GROUP BY visit_concept_id
"""
