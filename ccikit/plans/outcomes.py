"""Outcomes: the index against one-year mortality, its intended use.

The cohort is every person alive and born at an index date; scores use only
diagnoses starting before that date. The concordance statistic is computed
from per-score counts of deaths and survivors, never from explicit pairs.
The weight refit runs a logistic regression in Spark ML over the distinct
combinations of categories, weighted by how many persons have them.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.catalog import default_catalog
from ..functions.local import local_frame
from ..operators import scoring
from ..operators.eligibility import START
from ..operators.scoring import MASK, SCORE
from ..sources import sinks
from ..sources.readers import ClinicalTables
from . import reference

BANDS = (("0", 0, 0), ("1-2", 1, 2), ("3-4", 3, 4), ("5+", 5, None))


def cohort(spark: SparkSession, data_dir: str, index_date=dt.date(2024, 1, 1),
           horizon_days: int = 365) -> DataFrame:
    """(person_id, category_mask, comorbidity_score, died) for persons alive and born at the index.

    ``died`` is true when the person's earliest death date lies in
    [index, index + horizon_days).
    """
    cat = default_catalog()
    t = ClinicalTables(spark, data_dir)
    idx = F.lit(index_date)
    persons = t.persons()
    # A zone-free birth time lies before the index date's midnight exactly when its date does.
    born = persons.where(F.to_date("birth_datetime") < idx).select("person_id").distinct()
    deaths = (t.read("death", ["person_id", "death_date"]).groupBy("person_id")
              .agg(F.min("death_date").alias("death_date")))
    conditions = t.conditions().where(F.col(START) < idx)
    masks = scoring.category_masks(conditions, persons, cat)
    alive = born.join(deaths, "person_id", "left").where(F.col("death_date").isNull() | (F.col("death_date") >= idx))
    died = F.coalesce(F.col("death_date") < F.date_add(idx, horizon_days), F.lit(False))
    joined = alive.join(masks, "person_id", "left").withColumn(MASK, F.coalesce(F.col(MASK), F.lit(0).cast("bigint")))
    return joined.select("person_id", MASK, scoring.score_expr(F.col(MASK), cat).alias(SCORE), died.alias("died"))


def band(score):
    """The name of the score band ('0', '1-2', '3-4', '5+') that holds ``score``."""
    expr = None
    for name, lo, hi in BANDS:
        cond = (score >= lo) if hi is None else score.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def mortality_by_score(spark: SparkSession, data_dir: str, index_date=dt.date(2024, 1, 1)) -> DataFrame:
    """One-year mortality per score band '0', '1-2', '3-4', '5+' (always four rows)."""
    c = cohort(spark, data_dir, index_date)
    per_band = c.groupBy(band(F.col(SCORE)).alias("band")).agg(
        F.count("*").alias("n_persons"), F.sum(F.col("died").cast("bigint")).alias("n_died"))
    bands = local_frame(spark, [(b[0],) for b in BANDS], "band string")
    out = bands.join(F.broadcast(per_band), "band", "left")
    n = F.coalesce(F.col("n_persons"), F.lit(0)).cast("bigint")
    d = F.coalesce(F.col("n_died"), F.lit(0)).cast("bigint")
    return out.select("band", n.alias("n_persons"), d.alias("n_died"),
                      F.when(n > 0, d / n).cast("double").alias("death_rate"))


def concordance(cohort_df: DataFrame) -> DataFrame:
    """(n_died, n_survived, c_statistic) from (comorbidity_score, died) rows.

    Counts per score value are cumulated in score order: each death is
    concordant with every survivor of a lower score and half-concordant with
    survivors of the same score. The window runs over distinct score values
    only, which the catalogue bounds.
    """
    per_score = cohort_df.groupBy(SCORE).agg(
        F.sum(F.col("died").cast("bigint")).alias("_d"), F.sum((~F.col("died")).cast("bigint")).alias("_s"))
    w = Window.orderBy(SCORE).rowsBetween(Window.unboundedPreceding, -1)
    below = per_score.withColumn("_below", F.coalesce(F.sum("_s").over(w), F.lit(0)))
    agg = below.agg(
        F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("n_died"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("n_survived"),
        F.sum(F.col("_d") * (F.col("_below") + F.col("_s") * 0.5)).alias("_conc"))
    pairs = F.col("n_died") * F.col("n_survived")
    return agg.select("n_died", "n_survived",
                      F.when(pairs > 0, F.col("_conc") / pairs).cast("double").alias("c_statistic"))


def cci_concordance(spark: SparkSession, data_dir: str, index_date=dt.date(2024, 1, 1)) -> DataFrame:
    """How well the score ranks persons by one-year death (c statistic)."""
    return concordance(cohort(spark, data_dir, index_date))


def integer_weight(odds_ratio: float) -> int:
    """The 1987 rounding rule: ratios under 1.2 weigh 0, others round to 1..6."""
    if odds_ratio is None or math.isnan(odds_ratio) or odds_ratio < 1.2:
        return 0
    return int(min(6, max(1, math.floor(odds_ratio + 0.5))))


def mortality_weight_refit(spark: SparkSession, data_dir: str, index_date=dt.date(2024, 1, 1),
                           reg_param: float = 1e-4) -> DataFrame:
    """Refit integer category weights from one-year mortality.

    A logistic regression of death on the 17 category indicators (Spark ML, one row per
    distinct combination of categories and outcome, weighted by its persons) gives an odds ratio per category, rounded to an
    integer weight as the original index was derived. Returns one row per
    category with counts, the fitted coefficient, odds ratio and new weight.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    cat = default_catalog()
    c = cohort(spark, data_dir, index_date)
    ids = cat.category_ids
    groups = c.groupBy(MASK, "died").agg(F.count("*").cast("double").alias("n"))
    feats = groups.select("n", F.col("died").cast("double").alias("label"),
                          *[scoring.has_category(F.col(MASK), cat, cid).cast("double").alias(f"c{cid}") for cid in ids])
    # The optimiser passes over the features many times: write them once to the shared
    # checkpoint folder so each pass (and a lost executor) rereads files, not the lineage.
    path = sinks.scratch_dir(spark, f"mortality_weight_refit/{uuid.uuid4().hex}")
    feats.write.parquet(path)
    feats = spark.read.parquet(path)
    n = F.col("n")
    counts = feats.agg(*[F.sum(F.col(f"c{cid}") * n).alias(f"n{cid}") for cid in ids],
                       *[F.sum(F.col(f"c{cid}") * F.col("label") * n).alias(f"d{cid}") for cid in ids],
                       F.sum("n").alias("_n"), F.sum(F.col("label") * n).alias("_died")).collect()[0]
    coefs = [float("nan")] * len(ids)
    if counts["_n"] and counts["_died"] and counts["_died"] < counts["_n"]:
        data = VectorAssembler(inputCols=[f"c{cid}" for cid in ids], outputCol="features").transform(feats)
        model = LogisticRegression(regParam=reg_param, elasticNetParam=0.0, maxIter=100, weightCol="n",
                                   standardization=False).fit(data)
        coefs = [float(v) for v in model.coefficients.toArray()]
    rows = []
    for i, cid in enumerate(ids):
        coef = coefs[i]
        oratio = math.exp(coef) if not math.isnan(coef) else float("nan")
        rows.append((cid, cat.names[cid], cat.weights[cid], int(counts[f"n{cid}"] or 0), int(counts[f"d{cid}"] or 0),
                     None if math.isnan(coef) else coef, None if math.isnan(oratio) else oratio,
                     integer_weight(oratio)))
    schema = ("category_id int, category string, weight_1987 int, n_persons bigint, n_died bigint, "
              "coefficient double, odds_ratio double, refit_weight int")
    return local_frame(spark, rows, schema)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) for the jobs above
# ---------------------------------------------------------------------------------------

_COHORT = """, deaths AS (SELECT person_id, MIN(death_date) AS dd FROM death GROUP BY person_id),
cohort AS (
  SELECT p.person_id, COALESCE(l.comorbidity_score, 0) AS s,
         COALESCE(d.dd < DATE '2024-01-01' + 365, false) AS died
  FROM (SELECT DISTINCT person_id FROM person WHERE CAST(birth_datetime AS DATE) < DATE '2024-01-01') p
  LEFT JOIN deaths d ON d.person_id = p.person_id
  LEFT JOIN lifetime l ON l.person_id = p.person_id
  WHERE d.dd IS NULL OR d.dd >= DATE '2024-01-01')
"""

_BEFORE_INDEX = "c.condition_start_date < DATE '2024-01-01'"

MORTALITY_BY_BAND_SQL = reference.default_chain(_BEFORE_INDEX) + _COHORT + """
, banded AS (SELECT CASE WHEN s = 0 THEN '0' WHEN s <= 2 THEN '1-2' WHEN s <= 4 THEN '3-4' ELSE '5+' END AS band,
                    died FROM cohort)
SELECT b.band, CAST(COUNT(c.band) AS BIGINT) AS n_persons,
       CAST(COALESCE(SUM(CASE WHEN c.died THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_died,
       CAST(CASE WHEN COUNT(c.band) > 0 THEN SUM(CASE WHEN c.died THEN 1 ELSE 0 END) / COUNT(c.band) END
            AS DOUBLE) AS death_rate
FROM (VALUES ('0'), ('1-2'), ('3-4'), ('5+')) b(band) LEFT JOIN banded c ON c.band = b.band
GROUP BY b.band
"""

CONCORDANCE_SQL = reference.default_chain(_BEFORE_INDEX) + _COHORT + """
, pairs AS (SELECT SUM(CASE WHEN d.s > v.s THEN 1.0 WHEN d.s = v.s THEN 0.5 ELSE 0.0 END) AS conc
            FROM cohort d JOIN cohort v ON d.died AND NOT v.died)
SELECT CAST((SELECT COUNT(*) FROM cohort WHERE died) AS BIGINT) AS n_died,
       CAST((SELECT COUNT(*) FROM cohort WHERE NOT died) AS BIGINT) AS n_survived,
       CAST(CASE WHEN (SELECT COUNT(*) FROM cohort WHERE died) * (SELECT COUNT(*) FROM cohort WHERE NOT died) > 0
                 THEN (SELECT conc FROM pairs) / ((SELECT COUNT(*) FROM cohort WHERE died)
                                                  * (SELECT COUNT(*) FROM cohort WHERE NOT died)) END
            AS DOUBLE) AS c_statistic
"""
