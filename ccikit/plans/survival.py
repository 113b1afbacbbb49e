"""Survival after entry and the hazard of death, with the index as it changes over time.

All of it rests on counts per day: how many subjects are under observation on a day, and how
many of them die. Such counts are running sums over the calendar, so no job pairs a death
with the persons who were at risk.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.catalog import default_catalog
from ..functions.local import local_frame
from ..operators.scoring import SCORE
from ..sources import sinks
from ..sources.readers import ClinicalTables
from . import reference
from .outcomes import band
from .studies import death_dates, first_dates, score_through, survival_intervals

TERMS = (SCORE, "age")


def _risk_changes(intervals: DataFrame) -> DataFrame:
    """How many intervals of each (comorbidity_score, age) end their time at risk on a day, less those that begin after it."""
    return (intervals.select(*TERMS, F.inline(F.array(F.struct(F.col("_last").alias("day"), F.lit(1).alias("n")),
                                                      F.struct((F.col("_first") - 1).alias("day"), F.lit(-1).alias("n")))))
            .where("day >= 0").groupBy(*TERMS, "day").agg(F.sum("n").alias("n")).where("n <> 0"))


def _likelihood(changes: DataFrame, deaths: DataFrame, beta: tuple[float, float], centre: tuple[float, float]) -> dict[str, float]:
    """Log partial likelihood (Breslow), its gradient and its negated second derivatives at ``beta``."""
    x, y = (F.col(term) - c for term, c in zip(TERMS, centre))
    weight = F.col("n") * F.exp(x * beta[0] + y * beta[1])
    moments = {"s": weight, "sx": weight * x, "sy": weight * y, "sxx": weight * x * x, "sxy": weight * x * y, "syy": weight * y * y}
    # Summed from the last day back, so that the few who are followed longest are not lost in rounding.
    onwards = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = changes.groupBy("day").agg(*[F.sum(m).alias(name) for name, m in moments.items()]).unionByName(
        deaths.select("day", *[F.lit(0.0).alias(name) for name in moments])).groupBy("day").agg(*[F.sum(m).alias(m) for m in moments])
    at_risk = daily.select("day", *[F.sum(m).over(onwards).alias(m) for m in moments])  # one row per day of the longest period
    mx, my = F.col("sx") / F.col("s"), F.col("sy") / F.col("s")
    d = F.col("d")
    parts = {"value": F.col("dx") * beta[0] + F.col("dy") * beta[1] - d * F.log("s"), "gx": F.col("dx") - d * mx, "gy": F.col("dy") - d * my,
             "hxx": d * (F.col("sxx") / F.col("s") - mx * mx), "hxy": d * (F.col("sxy") / F.col("s") - mx * my), "hyy": d * (F.col("syy") / F.col("s") - my * my)}
    centred = deaths.select("day", "d", (F.col("tx") - F.col("d") * centre[0]).alias("dx"), (F.col("ty") - F.col("d") * centre[1]).alias("dy"))
    return centred.join(at_risk, "day").agg(*[F.sum(p).alias(name) for name, p in parts.items()]).first().asDict()


def fit_hazards(intervals: DataFrame, steps: int = 40, tolerance: float = 1e-9) -> dict[str, tuple[float, float] | None]:
    """{term: (coefficient, standard error)} of a proportional hazards model; None for both without a single finite maximum.

    ``intervals`` has comorbidity_score, age, first and last day at risk (``_first``, ``_last``,
    from 0) and ``died`` (on the last day). Newton steps on sums per day; each step reads a
    table with one row per day and pair of values, however many persons there are.
    """
    spark = intervals.sparkSession
    base = sinks.scratch_dir(spark, f"hazards/{uuid.uuid4().hex}")
    _risk_changes(intervals).write.parquet(f"{base}/changes")
    (intervals.where("died").groupBy(F.col("_last").alias("day"))
     .agg(F.count("*").alias("d"), F.sum(SCORE).cast("double").alias("tx"), F.sum("age").alias("ty")).write.parquet(f"{base}/deaths"))
    changes, deaths = spark.read.parquet(f"{base}/changes"), spark.read.parquet(f"{base}/deaths")
    nothing = dict.fromkeys(TERMS)
    total = deaths.agg(F.sum("d"), F.sum("tx"), F.sum("ty")).first()
    if not total[0]:
        return nothing
    centre = (total[1] / total[0], total[2] / total[0])
    beta, now = (0.0, 0.0), _likelihood(changes, deaths, (0.0, 0.0), centre)
    for _ in range(steps):
        determinant = now["hxx"] * now["hyy"] - now["hxy"] ** 2
        if not determinant > 1e-10 * max(now["hxx"] * now["hyy"], 1e-12):
            return nothing  # flat in some direction
        step = ((now["hyy"] * now["gx"] - now["hxy"] * now["gy"]) / determinant, (now["hxx"] * now["gy"] - now["hxy"] * now["gx"]) / determinant)
        if max(map(abs, step)) < tolerance:
            return {SCORE: (beta[0], math.sqrt(now["hyy"] / determinant)), "age": (beta[1], math.sqrt(now["hxx"] / determinant))}
        for _ in range(20):  # a full step may overshoot far from the maximum
            tried = (beta[0] + step[0], beta[1] + step[1])
            then = _likelihood(changes, deaths, tried, centre) if max(map(abs, tried)) < 50 else {"value": -math.inf}
            if then["value"] >= now["value"] - 1e-9 * abs(now["value"]):
                break
            step = (step[0] / 2, step[1] / 2)
        else:
            return nothing
        beta, now = tried, then
    return nothing  # without a finite maximum the steps never shrink


def cci_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the index, as it changes over time, and age raise the hazard of death: one row per term.

    The hazard ratio is per index point, and per ten years of age at the start of observation.
    """
    born = ClinicalTables(spark, data_dir).persons(extra=["year_of_birth"]).groupBy("person_id").agg(F.min("year_of_birth").alias("_born"))
    start = F.col("period_start")
    intervals = (survival_intervals(spark, data_dir).join(born, "person_id")
                 .select(SCORE, ((F.year(start) - F.col("_born")) / 10).alias("age"), F.datediff("interval_start", start).alias("_first"),
                         F.datediff("interval_end", start).alias("_last"), "died"))
    fit = fit_hazards(intervals)
    rows = [(term, *(found or (None, None)), math.exp(found[0]) if found else None) for term, found in fit.items()]
    return local_frame(spark, rows, "term string, coefficient double, standard_error double, hazard_ratio double")


def survival_curves(spark: SparkSession, data_dir: str, cohort_definition_id: int = 1) -> DataFrame:
    """Share of a cohort alive by days since entry (product limit), for each band of the index at entry.

    Subjects who leave observation alive count as at risk until then. One row per band and day
    with a death.
    """
    cat = default_catalog()
    t = ClinicalTables(spark, data_dir)
    entries = (t.read("cohort", ["cohort_definition_id", "subject_id", "cohort_start_date"])
               .where(F.col("cohort_definition_id") == cohort_definition_id)
               .groupBy(F.col("subject_id").alias("person_id")).agg(F.min("cohort_start_date").alias("entry")))
    periods = t.read("observation_period", ["person_id", "observation_period_start_date", "observation_period_end_date"])
    followed = (periods.join(entries, "person_id")
                .where(F.col("entry").between(F.col("observation_period_start_date"), F.col("observation_period_end_date")))
                .groupBy("person_id", "entry").agg(F.max("observation_period_end_date").alias("_seen"))
                .join(death_dates(t), "person_id", "left").where(F.coalesce(F.col("entry") <= F.col("death_date"), F.lit(True))))
    end = F.least("_seen", "death_date")
    scored = followed.join(first_dates(t.conditions(), t.persons(), cat), "person_id", "left").select(
        band(score_through(F.date_sub("entry", 1), cat)).alias("band"), F.datediff(end, "entry").alias("day"),
        F.coalesce(end == F.col("death_date"), F.lit(False)).cast("bigint").alias("_died"))
    daily = scored.groupBy("band", "day").agg(F.count("*").alias("_n"), F.sum("_died").alias("n_died"))
    later = Window.partitionBy("band").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy("band").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.withColumn("n_at_risk", F.sum("_n").over(later)).where("n_died > 0")
            .select("band", "day", "n_at_risk", "n_died", F.product(1 - F.col("n_died") / F.col("n_at_risk")).over(so_far).alias("survival")))


def category_incidence(spark: SparkSession, data_dir: str, washout_days: int = 365) -> DataFrame:
    """New cases of each category per 1000 person-years under observation, by calendar year.

    A person is at risk of a category while observed, from ``washout_days`` after the start of a
    period until its first diagnosis or death. Overlapping periods count each day once.
    """
    cat = default_catalog()
    t = ClinicalTables(spark, data_dir)
    persons = t.persons()
    periods = (t.read("observation_period", ["person_id", "observation_period_start_date", "observation_period_end_date"])
               .join(persons.select("person_id").distinct(), "person_id", "left_semi").join(death_dates(t), "person_id", "left")
               .select("person_id", F.date_add("observation_period_start_date", washout_days).alias("_from"),
                       F.least("observation_period_end_date", "death_date").alias("_to")).where("_from <= _to").distinct())
    earlier = Window.partitionBy("person_id").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    apart = periods.withColumn("_from", F.greatest("_from", F.date_add(F.max("_to").over(earlier), 1))).where("_from <= _to")
    years = (apart.select("*", F.explode(F.sequence(F.year("_from"), F.year("_to"))).alias("year"))
             .withColumn("_from", F.greatest("_from", F.make_date("year", F.lit(1), F.lit(1))))
             .withColumn("_to", F.least("_to", F.make_date("year", F.lit(12), F.lit(31)))))
    observed = years.join(first_dates(t.conditions(), persons, cat), "person_id", "left")

    def counts(cid: int):
        first = F.col(f"_first_{cid}")
        days = F.greatest(F.datediff(F.least("_to", first), "_from") + 1, F.lit(0)).cast("bigint")
        return F.struct(F.lit(cid).alias("category_id"), F.count_if(first.between(F.col("_from"), F.col("_to"))).alias("n_cases"),
                        F.sum(days).alias("person_days"))

    per_year = observed.groupBy("year").agg(F.array(*[counts(c) for c in cat.category_ids]).alias("_counts"))
    return (per_year.select("year", F.inline("_counts")).where("person_days > 0")
            .select("category_id", "year", "n_cases", "person_days", (1000 * F.col("n_cases") / (F.col("person_days") / 365.25)).cast("double").alias("rate")))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) for the jobs above
# ---------------------------------------------------------------------------------------

_FIRSTS = """, firsts AS (
  SELECT person_id, category_id, weight, MIN(condition_start_date) AS d FROM guarded GROUP BY ALL),
deaths AS (SELECT person_id, MIN(death_date) AS dd FROM death GROUP BY person_id)
"""

SURVIVAL_CURVES_SQL = reference.default_chain() + _FIRSTS + """
, entries AS (SELECT subject_id AS person_id, MIN(cohort_start_date) AS entry FROM cohort WHERE cohort_definition_id = 1 GROUP BY subject_id),
followed AS (
  SELECT e.person_id, entry, dd, LEAST(MAX(observation_period_end_date), COALESCE(dd, DATE '9999-12-31')) AS last_day,
         (SELECT COALESCE(SUM(weight), 0) FROM firsts f WHERE f.person_id = e.person_id AND f.d < entry) AS s
  FROM entries e JOIN observation_period o ON o.person_id = e.person_id
   AND entry BETWEEN observation_period_start_date AND observation_period_end_date
  LEFT JOIN deaths d ON d.person_id = e.person_id
  WHERE dd IS NULL OR entry <= dd GROUP BY e.person_id, entry, dd),
subjects AS (SELECT CASE WHEN s = 0 THEN '0' WHEN s <= 2 THEN '1-2' WHEN s <= 4 THEN '3-4' ELSE '5+' END AS band,
                    last_day - entry AS day, COALESCE(last_day = dd, false) AS died FROM followed),
days AS (SELECT DISTINCT band, day FROM subjects WHERE died),
counts AS (SELECT band, day, (SELECT COUNT(*) FROM subjects s WHERE s.band = d.band AND s.day >= d.day) AS n_at_risk,
                  (SELECT COUNT(*) FROM subjects s WHERE s.band = d.band AND s.day = d.day AND died) AS n_died FROM days d)
SELECT band, CAST(day AS INTEGER) AS day, n_at_risk, n_died,
       (SELECT PRODUCT(1 - e.n_died / e.n_at_risk) FROM counts e WHERE e.band = c.band AND e.day <= c.day) AS survival
FROM counts c
"""

# Day by day: every day under observation, once per person.
INCIDENCE_SQL = reference.default_chain() + _FIRSTS + """
, observed AS (
  SELECT DISTINCT o.person_id, CAST(UNNEST(generate_series(o.observation_period_start_date + 365,
         LEAST(o.observation_period_end_date, COALESCE(dd, DATE '9999-12-31')), INTERVAL 1 DAY)) AS DATE) AS day
  FROM observation_period o LEFT JOIN deaths USING (person_id) WHERE o.person_id IN (SELECT person_id FROM person)),
at_risk AS (
  SELECT k.category_id, CAST(year(o.day) AS INTEGER) AS year, COALESCE(f.d = o.day, false) AS new_case
  FROM observed o CROSS JOIN (SELECT DISTINCT category_id FROM catalog) k
  LEFT JOIN firsts f ON f.person_id = o.person_id AND f.category_id = k.category_id
  WHERE f.d IS NULL OR o.day <= f.d)
SELECT category_id, year, COUNT(*) FILTER (new_case) AS n_cases, COUNT(*) AS person_days,
       1000 * COUNT(*) FILTER (new_case) / (COUNT(*) / 365.25) AS rate
FROM at_risk GROUP BY category_id, year
"""
