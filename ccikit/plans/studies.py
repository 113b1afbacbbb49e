"""Study designs around the index: subject windows, survival intervals, controls, hospital outcomes.

Every comparison of dates is answered from per-person summaries of bounded size (the first
day of each category, or one row per person and day), so no job pairs a person's diagnoses
with their visits, or cases with candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.catalog import Catalog, default_catalog
from ..functions.local import local_frame
from ..operators import scoring
from ..operators.eligibility import START
from ..operators.scoring import MASK, SCORE
from ..sources.readers import ClinicalTables
from . import reference
from .outcomes import band
from .temporal import inpatient, period_masks, visit_lookback_scores

DIED_IN_HOSPITAL = 4216643
FEMALE = 8532
EMERGENCY_ROOM = 8870
EMERGENCY_THEN_INPATIENT = 262
EMERGENCY_VISITS = (9203, EMERGENCY_THEN_INPATIENT)


def cci_person_windows(spark: SparkSession, data_dir: str, days_before: int = 365, days_after: int = 0) -> DataFrame:
    """Index of each study subject over the subject's own window around cohort entry.

    The window holds the days from ``days_before`` before entry up to, but not including,
    ``days_after`` after it. Every distinct entry gets a row, with 0 where nothing matched.
    """
    t = ClinicalTables(spark, data_dir)
    entry = F.col("cohort_start_date")
    entries = (t.read("cohort", ["cohort_definition_id", "subject_id", "cohort_start_date"]).distinct()
               .select("cohort_definition_id", F.col("subject_id").alias("person_id"), "cohort_start_date",
                       F.date_sub(entry, days_before).alias("period_start"),
                       F.date_add(entry, days_after - 1).alias("period_end")))
    masks = period_masks(scoring.day_masks(t.conditions(), t.persons()), entries)
    return scoring.scores(masks, by=["cohort_definition_id", "person_id", "cohort_start_date"])


def _first(cid: int) -> str:
    return f"_first_{cid}"


def first_dates(conditions: DataFrame, persons: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """One row per person with the first eligible day of each category (null when never)."""
    cat = catalog or default_catalog()
    days = scoring.day_masks(conditions, persons, cat)
    return days.groupBy("person_id").agg(*[
        F.min(F.when(scoring.has_category(F.col(MASK), cat, cid), F.col(START))).alias(_first(cid))
        for cid in cat.category_ids])


def score_through(day: Column, catalog: Catalog | None = None) -> Column:
    """The index counting categories first recorded on or before ``day``, from :func:`first_dates`."""
    cat = catalog or default_catalog()
    total = F.lit(0).cast("bigint")
    for cid in cat.category_ids:
        total = total + F.when(F.col(_first(cid)) <= day, F.lit(cat.weights[cid]).cast("bigint")).otherwise(0)
    return total


def _rises(cat: Catalog) -> Column:
    """The days on which a person's index rises; an array of at most one day per category."""
    return F.array_distinct(F.array_compact(F.array(*[F.col(_first(c)) for c in cat.category_ids if cat.weights[c]])))


def death_dates(t: ClinicalTables) -> DataFrame:
    return t.read("death", ["person_id", "death_date"]).groupBy("person_id").agg(F.min("death_date").alias("death_date"))


def survival_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of :func:`cci_survival_intervals` with the first day of their period, ``period_start``."""
    cat = default_catalog()
    t = ClinicalTables(spark, data_dir)
    periods = (t.read("observation_period", ["observation_period_id", "person_id", "observation_period_start_date",
                                             "observation_period_end_date"])
               .dropDuplicates(["observation_period_id"])
               .join(death_dates(t), "person_id", "left")
               .withColumn("_from", F.col("observation_period_start_date"))
               .withColumn("_to", F.least("observation_period_end_date", "death_date"))
               .where(F.col("_from") <= F.col("_to")))
    scored = periods.join(first_dates(t.conditions(), t.persons(), cat), "person_id", "left")
    inside = F.filter(_rises(cat), lambda d: (d > F.col("_from")) & (d <= F.col("_to")))
    cuts = scored.withColumn("_cuts", F.array_sort(F.concat(F.array("_from"), inside)))
    each = cuts.select("*", F.posexplode("_cuts").alias("_i", "interval_start"))
    end = F.coalesce(F.date_sub(F.get("_cuts", F.col("_i") + 1), 1), F.col("_to"))
    return each.select("observation_period_id", "person_id", "interval_start", end.alias("interval_end"),
                       score_through(F.col("interval_start"), cat).alias(SCORE),
                       F.coalesce(end == F.col("death_date"), F.lit(False)).alias("died"), F.col("_from").alias("period_start"))


def cci_survival_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation periods cut where the index rises, with death as the closing event.

    A period ends at the person's earliest death date when that comes first; a period that
    would then end before it starts gives no row.
    """
    return survival_intervals(spark, data_dir).drop("period_start")


def cohort_matched_controls(spark: SparkSession, data_dir: str, cohort_definition_id: int = 1) -> DataFrame:
    """For every cohort member, comparison persons of the same sex, birth year and index at entry.

    Each candidate's index is a step function of time: it gives one span of days per score,
    the last one closed by death. Within a stratum (sex, birth year, score) the candidates at
    a day are those whose span has begun less those whose span has ended. Of the spans begun
    by then, the one that ends last holds the day if any does, which names a control. Spans are
    summed per stratum and day before the running totals, so no case meets a list of candidates.
    """
    cat = default_catalog()
    t = ClinicalTables(spark, data_dir)
    entries = (t.read("cohort", ["cohort_definition_id", "subject_id", "cohort_start_date"])
               .where(F.col("cohort_definition_id") == cohort_definition_id)
               .groupBy(F.col("subject_id").alias("person_id")).agg(F.min("cohort_start_date").alias("entry_date")))
    persons = t.persons(extra=["gender_concept_id", "year_of_birth"])
    people = (persons.groupBy("person_id")
              .agg(F.min("gender_concept_id").alias("gender_concept_id"), F.min("year_of_birth").alias("year_of_birth"))
              .join(first_dates(t.conditions(), persons, cat), "person_id", "left"))
    stratum = ["gender_concept_id", "year_of_birth", SCORE]

    cases = people.join(entries, "person_id").select(
        "person_id", "entry_date", "gender_concept_id", "year_of_birth",
        score_through(F.date_sub("entry_date", 1), cat).alias(SCORE))

    # Spans of entry days: a diagnosis counts from the day after it.
    candidates = people.join(entries, "person_id", "left_anti").join(death_dates(t), "person_id", "left")
    always, never = F.lit("0001-01-01").cast("date"), F.lit("9999-12-30").cast("date")
    last = F.coalesce(F.col("death_date"), never)
    starts = F.array_sort(F.concat(F.array(always), F.transform(_rises(cat), lambda d: F.date_add(d, 1))))
    spans = (candidates.withColumn("_starts", starts).withColumn("_last", last)
             .select("*", F.posexplode("_starts").alias("_i", "_from"))
             .withColumn("_to", F.least(F.coalesce(F.date_sub(F.get("_starts", F.col("_i") + 1), 1), never), "_last"))
             .where(F.col("_from") <= F.col("_to"))
             .withColumn(SCORE, score_through(F.date_sub("_from", 1), cat)))
    changes = spans.select(*stratum, F.inline(F.array(
        F.struct(F.col("_from").alias("_day"), F.lit(1).alias("_n"),
                 F.struct(F.col("_to"), F.col("person_id")).alias("_open")),
        F.struct(F.date_add("_to", 1).alias("_day"), F.lit(-1).alias("_n"),
                 F.lit(None).cast("struct<_to:date,person_id:bigint>").alias("_open")))))
    asked = cases.select(*stratum, F.col("entry_date").alias("_day"), F.lit(0).alias("_n"),
                         F.lit(None).cast("struct<_to:date,person_id:bigint>").alias("_open"), F.lit(True).alias("_ask"))
    per_day = (changes.withColumn("_ask", F.lit(False)).unionByName(asked)
               .groupBy(*stratum, "_day").agg(F.sum("_n").alias("_n"), F.max("_open").alias("_open"),
                                              F.max("_ask").alias("_ask")))
    w = Window.partitionBy(*stratum).orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (per_day.select(*[F.col(c).alias(f"_{c}") for c in stratum], "_day", "_ask",
                            F.sum("_n").over(w).alias("n_controls"), F.max("_open").over(w).alias("_open"))
             .where("_ask"))
    same = F.col("entry_date").eqNullSafe(F.col("_day"))
    for c in stratum:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return cases.join(found, same, "left").select(
        "person_id", "entry_date", SCORE, F.col("n_controls").cast("bigint").alias("n_controls"),
        F.when(F.col("n_controls") > 0, F.col("_open.person_id")).alias("control_id"))


def index_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient stays that a readmission could follow, with their admission source and one-year index.

    Stays without a valid end date, or that ended in death, are left out.
    """
    t = ClinicalTables(spark, data_dir)
    stays = visit_lookback_scores(spark, data_dir, keep=["visit_end_date"])
    admissions = (t.read("visit_admission", ["visit_occurrence_id", "admitting_source_concept_id",
                                             "discharge_to_concept_id"])
                  .groupBy("visit_occurrence_id")
                  .agg(F.min("admitting_source_concept_id").alias("admitting_source_concept_id"),
                       F.max(F.col("discharge_to_concept_id") == DIED_IN_HOSPITAL).alias("_died")))
    return (stays.where(F.col("visit_end_date") >= F.col("visit_start_date"))
            .join(admissions, "visit_occurrence_id", "left")
            .where(~F.coalesce(F.col("_died"), F.lit(False))).drop("_died"))


def readmission_by_admission_source(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Readmission within ``days`` of discharge, by where patients came from and their index.

    Stays without a valid end date, or that ended in death, cannot be readmitted and are left
    out; any later stay of the person counts as a readmission.
    """
    t = ClinicalTables(spark, data_dir)

    # One row per person and day with a discharge or an admission, so a frame holds few rows.
    visits = t.read("visit_occurrence", ["person_id", "visit_concept_id", "visit_start_date", "visit_end_date"])
    events = inpatient(visits).select("person_id", F.inline(F.array(
        F.struct(F.unix_date("visit_start_date").alias("_day"), F.lit(True).alias("_admitted")),
        F.struct(F.unix_date("visit_end_date").alias("_day"), F.lit(False).alias("_admitted")))))
    per_day = (events.where(F.col("_day").isNotNull()).groupBy("person_id", "_day")
               .agg(F.max("_admitted").alias("_admitted")))
    w = Window.partitionBy("person_id").orderBy("_day").rangeBetween(1, days)
    again = (per_day.withColumn("_again", F.max("_admitted").over(w)).where("_again")
             .select("person_id", F.date_from_unix_date("_day").alias("visit_end_date"), "_again"))
    return (index_stays(spark, data_dir).join(again, ["person_id", "visit_end_date"], "left")
            .groupBy("admitting_source_concept_id", band(F.col(SCORE)).alias("band"))
            .agg(F.count("*").alias("n_stays"), F.count("_again").alias("n_readmitted"))
            .withColumn("readmission_rate", F.col("n_readmitted") / F.col("n_stays")))


def lace_index(spark: SparkSession, data_dir: str, days_before: int = 183) -> DataFrame:
    """Points for the risk of early death or readmission after each stay: length, acuity, comorbidity, emergencies.

    Emergency visits count when they start up to ``days_before`` days before admission. They are
    first counted per person and day, so a person's window holds few rows however many visits they have.
    """
    t = ClinicalTables(spark, data_dir)
    stays = index_stays(spark, data_dir)
    day = F.unix_date("visit_start_date").alias("_day")
    visits = t.read("visit_occurrence", ["visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date"])
    emergencies = (visits.where(F.col("visit_concept_id").isin(*EMERGENCY_VISITS)).dropDuplicates(["visit_occurrence_id"])
                   .select("person_id", day, F.lit(1).alias("_n")))
    admitted = inpatient(visits).select("person_id", day, F.lit(0).alias("_n"))
    before = Window.partitionBy("person_id").orderBy("_day").rangeBetween(-days_before, -1)
    counts = (emergencies.unionAll(admitted).groupBy("person_id", "_day").agg(F.sum("_n").alias("_n"))
              .select("person_id", F.date_from_unix_date("_day").alias("visit_start_date"), F.sum("_n").over(before).alias("_emergencies")))
    length = F.datediff("visit_end_date", "visit_start_date")
    urgent = (F.col("visit_concept_id") == EMERGENCY_THEN_INPATIENT) | F.coalesce(F.col("admitting_source_concept_id") == EMERGENCY_ROOM, F.lit(False))
    points = {"length_points": F.when(length <= 3, length).when(length <= 6, 4).when(length <= 13, 5).otherwise(7),
              "acuity_points": F.when(urgent, 3).otherwise(0),
              "comorbidity_points": F.when(F.col(SCORE) <= 3, F.col(SCORE)).otherwise(5),
              "emergency_points": F.least(F.coalesce("_emergencies", F.lit(0)), F.lit(4))}
    scored = stays.join(counts, ["person_id", "visit_start_date"], "left").select(
        "visit_occurrence_id", "person_id", *[p.cast("int").alias(name) for name, p in points.items()])
    return scored.withColumn("lace_score", sum((F.col(name) for name in list(points)[1:]), F.col("length_points")))


def cohort_characteristics(spark: SparkSession, data_dir: str, cohort_a: int = 1, cohort_b: int = 2) -> DataFrame:
    """Age, sex, index and categories of two cohorts at entry, with standardised differences.

    A standardised difference is that of the means in units of the mean standard deviation; it
    does not grow with the size of the cohorts. Always one row per characteristic.
    """
    cat = default_catalog()
    t = ClinicalTables(spark, data_dir)
    entries = (t.read("cohort", ["cohort_definition_id", "subject_id", "cohort_start_date"])
               .where(F.col("cohort_definition_id").isin(cohort_a, cohort_b))
               .groupBy("cohort_definition_id", F.col("subject_id").alias("person_id")).agg(F.min("cohort_start_date").alias("entry")))
    persons = t.persons(extra=["gender_concept_id", "year_of_birth"])
    people = persons.groupBy("person_id").agg(F.min("gender_concept_id").alias("_gender"), F.min("year_of_birth").alias("_born"))
    members = entries.join(people, "person_id").join(first_dates(t.conditions(), persons, cat), "person_id", "left")
    yes = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    values = {"age": (F.year("entry") - F.col("_born")).cast("double"), "female": yes(F.col("_gender") == FEMALE),
              SCORE: score_through(F.date_sub("entry", 1), cat).cast("double"),
              **{cat.names[c]: yes(F.col(_first(c)) < F.col("entry")) for c in cat.category_ids}}
    stats = members.groupBy("cohort_definition_id").agg(*[
        F.struct(F.avg(v).alias("mean"), F.var_pop(v).alias("variance")).alias(name) for name, v in values.items()])
    rows = stats.select("cohort_definition_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("characteristic"), F.col(name)["mean"].alias("mean"), F.col(name)["variance"].alias("variance")) for name in values])))
    of = lambda cohort, column: F.max(F.when(F.col("cohort_definition_id") == cohort, F.col(column)))
    both = rows.groupBy("characteristic").agg(of(cohort_a, "mean").alias("mean_a"), of(cohort_b, "mean").alias("mean_b"),
                                              ((of(cohort_a, "variance") + of(cohort_b, "variance")) / 2).alias("_variance"))
    names = local_frame(spark, [(name,) for name in values], "characteristic string")
    difference = F.when(F.col("_variance") > 0, (F.col("mean_a") - F.col("mean_b")) / F.sqrt("_variance"))
    return names.join(both, "characteristic", "left").select("characteristic", "mean_a", "mean_b", difference.alias("difference"))


def care_site_adjusted_mortality(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Deaths after admission per care site, against those expected from age and comorbidity.

    A stay's risk is the share of deaths among all stays of its index band and ten-year age
    band. Stays are counted per site and stratum first; the strata are totalled over those counts.
    """
    t = ClinicalTables(spark, data_dir)
    people = (t.persons(extra=["year_of_birth"]).groupBy("person_id")
              .agg(F.min("year_of_birth").alias("year_of_birth")))
    start = F.col("visit_start_date")
    stays = (visit_lookback_scores(spark, data_dir, keep=["care_site_id"])
             .join(people, "person_id").join(death_dates(t), "person_id", "left")
             .where(F.coalesce(start <= F.col("death_date"), F.lit(True))))
    died = F.coalesce(F.datediff("death_date", start) < days, F.lit(False)).cast("bigint")
    age_band = F.floor((F.year(start) - F.col("year_of_birth")) / 10)
    counts = (stays.groupBy("care_site_id", band(F.col(SCORE)).alias("_band"), age_band.alias("_age"))
              .agg(F.count("*").alias("n"), F.sum(died).alias("d")))
    risks = counts.groupBy("_band", "_age").agg((F.sum("d") / F.sum("n")).alias("_risk"))
    risks = risks.select(F.col("_band").alias("_b"), F.col("_age").alias("_a"), "_risk")
    same = (F.col("_band") == F.col("_b")) & F.col("_age").eqNullSafe(F.col("_a"))
    per_site = (counts.join(risks, same).groupBy("care_site_id")
                .agg(F.sum("n").alias("n_stays"), F.sum("d").alias("n_died"),
                     F.sum(F.col("n") * F.col("_risk")).alias("expected_deaths")))
    return per_site.withColumn("ratio", F.when(F.col("expected_deaths") > 0,
                                               F.col("n_died") / F.col("expected_deaths")))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) for the jobs above
# ---------------------------------------------------------------------------------------

PERSON_WINDOW_SCORES_SQL = reference.default_chain() + """
, entries AS (SELECT DISTINCT cohort_definition_id, subject_id AS person_id, cohort_start_date FROM cohort),
hits AS (SELECT DISTINCT e.*, g.category_id, g.weight
         FROM entries e JOIN guarded g ON g.person_id = e.person_id
          AND g.condition_start_date >= e.cohort_start_date - 365 AND g.condition_start_date < e.cohort_start_date)
SELECT e.cohort_definition_id, e.person_id, e.cohort_start_date,
       CAST(COALESCE(SUM(h.weight), 0) AS BIGINT) AS comorbidity_score
FROM entries e LEFT JOIN hits h USING (cohort_definition_id, person_id, cohort_start_date)
GROUP BY ALL
"""

_FIRSTS = """, firsts AS (
  SELECT person_id, category_id, weight, MIN(condition_start_date) AS d FROM guarded GROUP BY ALL),
deaths AS (SELECT person_id, MIN(death_date) AS dd FROM death GROUP BY person_id)
"""

# Day by day: the score of every day of every period, then runs of equal scores.
SURVIVAL_INTERVALS_SQL = reference.default_chain() + _FIRSTS + """
, periods AS (
  SELECT DISTINCT o.observation_period_id, o.person_id, o.observation_period_start_date AS s,
         LEAST(o.observation_period_end_date, COALESCE(dd, DATE '9999-12-31')) AS e, dd
  FROM observation_period o LEFT JOIN deaths d ON d.person_id = o.person_id),
days AS (SELECT p.*, CAST(UNNEST(generate_series(p.s, p.e, INTERVAL 1 DAY)) AS DATE) AS day FROM periods p WHERE s <= e),
scored AS (
  SELECT x.observation_period_id, x.person_id, x.day, x.dd, CAST(COALESCE(SUM(f.weight), 0) AS BIGINT) AS score
  FROM days x LEFT JOIN firsts f ON f.person_id = x.person_id AND f.d <= x.day GROUP BY ALL)
SELECT observation_period_id, person_id, MIN(day) AS interval_start, MAX(day) AS interval_end,
       score AS comorbidity_score, COALESCE(MAX(day) = dd, false) AS died
FROM scored GROUP BY observation_period_id, person_id, score, dd
"""

# The control itself is any one of the candidates, so only their number is stated.
MATCHED_CONTROL_COUNTS_SQL = reference.default_chain() + _FIRSTS + """
, entries AS (SELECT subject_id AS person_id, MIN(cohort_start_date) AS entry_date FROM cohort
              WHERE cohort_definition_id = 1 GROUP BY subject_id),
people AS (SELECT person_id, MIN(gender_concept_id) AS g, MIN(year_of_birth) AS y FROM person GROUP BY person_id),
cases AS (SELECT p.*, e.entry_date, (SELECT COALESCE(SUM(weight), 0) FROM firsts f
                                     WHERE f.person_id = p.person_id AND f.d < e.entry_date) AS s
          FROM people p JOIN entries e USING (person_id)),
pairs AS (
  SELECT c.person_id, c.s, q.person_id AS control, COALESCE(SUM(f.weight), 0) AS qs
  FROM cases c JOIN people q ON q.g = c.g AND q.y = c.y AND q.person_id NOT IN (SELECT person_id FROM entries)
  LEFT JOIN deaths d ON d.person_id = q.person_id
  LEFT JOIN firsts f ON f.person_id = q.person_id AND f.d < c.entry_date
  WHERE dd IS NULL OR dd >= c.entry_date
  GROUP BY ALL)
SELECT c.person_id, c.entry_date, CAST(c.s AS BIGINT) AS comorbidity_score, COUNT(x.control) AS n_controls
FROM cases c LEFT JOIN pairs x ON x.person_id = c.person_id AND x.qs = x.s
GROUP BY ALL
"""

_STAYS = """, visits AS (SELECT DISTINCT * FROM visit_occurrence WHERE visit_concept_id IN (9201, 262)),
hits AS (SELECT DISTINCT v.visit_occurrence_id, g.category_id, g.weight
         FROM visits v JOIN guarded g ON g.person_id = v.person_id
          AND g.condition_start_date BETWEEN v.visit_start_date - 365 AND v.visit_start_date),
totals AS (SELECT visit_occurrence_id, SUM(weight) AS s FROM hits GROUP BY visit_occurrence_id),
stays AS (SELECT v.*, CASE WHEN s >= 5 THEN '5+' WHEN s >= 3 THEN '3-4' WHEN s >= 1 THEN '1-2' ELSE '0' END AS band
          FROM visits v LEFT JOIN totals USING (visit_occurrence_id))
"""

READMISSIONS_SQL = reference.default_chain() + _STAYS + """
, index_stays AS (
  SELECT s.*, a.admitting_source_concept_id,
         EXISTS (SELECT 1 FROM visits n WHERE n.person_id = s.person_id AND n.visit_start_date > s.visit_end_date
                 AND n.visit_start_date <= s.visit_end_date + 30) AS again
  FROM stays s LEFT JOIN (SELECT DISTINCT * FROM visit_admission) a USING (visit_occurrence_id)
  WHERE s.visit_end_date >= s.visit_start_date AND a.discharge_to_concept_id IS DISTINCT FROM 4216643)
SELECT admitting_source_concept_id, band, COUNT(*) AS n_stays, COUNT(*) FILTER (again) AS n_readmitted,
       COUNT(*) FILTER (again) / COUNT(*) AS readmission_rate
FROM index_stays GROUP BY ALL
"""

CARE_SITE_MORTALITY_SQL = reference.default_chain() + _STAYS + """
, people AS (SELECT person_id, MIN(year_of_birth) AS y FROM person GROUP BY person_id),
deaths AS (SELECT person_id, MIN(death_date) AS dd FROM death GROUP BY person_id),
judged AS (
  SELECT s.care_site_id, s.band, floor((year(s.visit_start_date) - p.y) / 10) AS age,
         CASE WHEN dd < s.visit_start_date + 365 THEN 1 ELSE 0 END AS died
  FROM stays s JOIN people p USING (person_id) LEFT JOIN deaths USING (person_id)
  WHERE dd IS NULL OR s.visit_start_date <= dd),
risky AS (SELECT *, AVG(died) OVER (PARTITION BY band, age) AS risk FROM judged)
SELECT care_site_id, COUNT(*) AS n_stays, CAST(SUM(died) AS BIGINT) AS n_died, SUM(risk) AS expected_deaths,
       CASE WHEN SUM(risk) > 0 THEN SUM(died) / SUM(risk) END AS ratio
FROM risky GROUP BY care_site_id
"""

LACE_SQL = reference.default_chain() + _STAYS + """
, index_stays AS (
  SELECT s.*, COALESCE(t.s, 0) AS score, s.visit_end_date - s.visit_start_date AS n,
         s.visit_concept_id = 262 OR COALESCE(a.admitting_source_concept_id = 8870, false) AS urgent
  FROM stays s LEFT JOIN totals t USING (visit_occurrence_id)
  LEFT JOIN (SELECT DISTINCT * FROM visit_admission) a USING (visit_occurrence_id)
  WHERE s.visit_end_date >= s.visit_start_date AND a.discharge_to_concept_id IS DISTINCT FROM 4216643),
points AS (
  SELECT visit_occurrence_id, person_id,
         CASE WHEN n <= 3 THEN n WHEN n <= 6 THEN 4 WHEN n <= 13 THEN 5 ELSE 7 END AS l,
         CASE WHEN urgent THEN 3 ELSE 0 END AS a, CASE WHEN score <= 3 THEN score ELSE 5 END AS c,
         LEAST(4, (SELECT COUNT(DISTINCT v.visit_occurrence_id) FROM visit_occurrence v
                   WHERE v.person_id = i.person_id AND v.visit_concept_id IN (9203, 262)
                     AND v.visit_start_date BETWEEN i.visit_start_date - 183 AND i.visit_start_date - 1)) AS e
  FROM index_stays i)
SELECT visit_occurrence_id, person_id, CAST(l AS INTEGER) AS length_points, CAST(a AS INTEGER) AS acuity_points,
       CAST(c AS INTEGER) AS comorbidity_points, CAST(e AS INTEGER) AS emergency_points, CAST(l + a + c + e AS INTEGER) AS lace_score
FROM points
"""

CHARACTERISTICS_SQL = reference.default_chain() + _FIRSTS + """
, people AS (SELECT person_id, MIN(gender_concept_id) AS g, MIN(year_of_birth) AS y FROM person GROUP BY person_id),
members AS (SELECT cohort_definition_id AS c, subject_id AS person_id, MIN(cohort_start_date) AS entry, g, y
            FROM cohort JOIN people ON person_id = subject_id WHERE cohort_definition_id IN (1, 2) GROUP BY ALL),
facts AS (
  SELECT c, 'age' AS characteristic, year(entry) - y AS v FROM members
  UNION ALL SELECT c, 'female', CASE WHEN g = 8532 THEN 1 ELSE 0 END FROM members
  UNION ALL SELECT c, 'comorbidity_score', (SELECT COALESCE(SUM(weight), 0) FROM firsts f WHERE f.person_id = m.person_id AND f.d < m.entry) FROM members m
  UNION ALL SELECT m.c, k.category, CASE WHEN f.d < m.entry THEN 1 ELSE 0 END
  FROM members m CROSS JOIN (SELECT DISTINCT category_id, category FROM catalog) k
  LEFT JOIN firsts f ON f.person_id = m.person_id AND f.category_id = k.category_id),
sides AS (SELECT characteristic, AVG(v) FILTER (c = 1) AS mean_a, AVG(v) FILTER (c = 2) AS mean_b,
                 (VAR_POP(v) FILTER (c = 1) + VAR_POP(v) FILTER (c = 2)) / 2 AS spread
          FROM facts GROUP BY characteristic)
SELECT characteristic, mean_a, mean_b, CASE WHEN spread > 0 THEN (mean_a - mean_b) / sqrt(spread) END AS difference FROM sides
"""
