"""The catalogue as tables, with the ICD-9-CM concepts of the vocabulary each prefix covers.

A concept is covered by prefix p when its vocabulary is exactly ``ICD9CM`` and its
code without dots starts with p. As in scoring, "starts with" becomes equality
of the code's first 3, 4 or 5 characters with a broadcast catalogue, so the
vocabulary is scanned once and joined by hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import codes
from ..functions.catalog import Catalog, CatalogError, VALID_PREFIX_LENGTHS, default_catalog
from ..functions.local import local_frame
from ..operators import eligibility, scoring
from ..operators.eligibility import START
from ..sources.readers import ClinicalTables
from . import reference



def _empty_ids():
    return F.array().cast(T.ArrayType(T.LongType()))


def concept_coverage(concepts: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """(category_id, prefix, prefix_len, concept_id) for every ICD9CM concept a pair covers."""
    cat = catalog or default_catalog()
    code = codes.strip_dots(F.col("concept_code"))
    keys = F.array(*[F.when(F.length(code) >= n, F.substring(code, 1, n)) for n in sorted(VALID_PREFIX_LENGTHS)])
    icd9 = (concepts.where(F.col("vocabulary_id") == "ICD9CM")
            .select("concept_id", F.explode(keys).alias("_key")).where(F.col("_key").isNotNull()))
    side = cat.pairs_frame(concepts.sparkSession).select("category_id", "prefix", "prefix_len")
    side = F.broadcast(side) if cat.broadcastable() else side
    return icd9.join(side, icd9["_key"] == side["prefix"]).select("category_id", "prefix", "prefix_len", "concept_id")


def _concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClinicalTables(spark, data_dir).read("concept", ["concept_id", "vocabulary_id", "concept_code"])


def catalog_categories(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    """One row per category: weight, sorted prefixes and the ICD-9 concepts they cover."""
    cat = catalog or default_catalog()
    cov = concept_coverage(_concepts(spark, data_dir), cat)
    ids = cov.groupBy("category_id").agg(F.sort_array(F.collect_set("concept_id")).alias("concept_ids"))
    cats = cat.categories_frame(spark)
    return (cats.join(ids, "category_id", "left")
                .select("category_id", "category", "weight", "prefixes",
                        F.coalesce(F.col("concept_ids"), _empty_ids()).alias("concept_ids")))


def catalog_prefixes(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    """One row per (category, prefix) pair with its length and covered concept count."""
    cat = catalog or default_catalog()
    cov = concept_coverage(_concepts(spark, data_dir), cat)
    n = cov.groupBy("category_id", "prefix").agg(F.countDistinct("concept_id").alias("n_concepts"))
    pairs = cat.pairs_frame(spark)
    return (pairs.join(F.broadcast(n), ["category_id", "prefix"], "left")
                 .select("category_id", "category", "weight", "prefix", "prefix_len",
                         F.coalesce(F.col("n_concepts"), F.lit(0)).cast("bigint").alias("n_concepts")))


def validate_lengths(catalog: Catalog) -> None:
    """Reject a catalogue with a prefix the three-key rule cannot match."""
    for _, _, _, p, n in catalog.pairs():
        if n not in VALID_PREFIX_LENGTHS:
            raise CatalogError(f"prefix {p!r} has length {n}; only {VALID_PREFIX_LENGTHS} are matched")


def catalog_by_length(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    """Prefixes grouped by length, with how many ICD-9 concepts each length covers."""
    cat = catalog or default_catalog()
    validate_lengths(cat)
    by_len: dict[int, set[str]] = {}
    for _, _, _, p, n in cat.pairs():
        by_len.setdefault(n, set()).add(p)
    rows = [(n, sorted(ps), len(ps)) for n, ps in sorted(by_len.items())]
    lengths = local_frame(spark, rows, "prefix_len int, prefixes array<string>, n_prefixes bigint")
    cov = concept_coverage(_concepts(spark, data_dir), cat)
    n = cov.groupBy("prefix_len").agg(F.countDistinct("concept_id").alias("n_concepts"))
    return (lengths.join(F.broadcast(n), "prefix_len", "left")
            .select("prefix_len", "prefixes", "n_prefixes",
                    F.coalesce(F.col("n_concepts"), F.lit(0)).cast("bigint").alias("n_concepts")))


def catalog_overlaps(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    """Prefixes placing one code in several categories, with the ICD-9 concepts they cover."""
    cat = catalog or default_catalog()
    overlaps = local_frame(spark, list(cat.overlaps().items()), "prefix string, category_ids array<int>")
    cov = concept_coverage(_concepts(spark, data_dir), cat)
    ids = cov.groupBy("prefix").agg(F.sort_array(F.collect_set("concept_id")).alias("concept_ids"))
    return (overlaps.join(ids, "prefix", "left")
            .select("prefix", "category_ids", F.coalesce(F.col("concept_ids"), _empty_ids()).alias("concept_ids")))


def catalog_coverage(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    """How many eligible rows and persons hit each catalogue pair (before the guard).

    Rows are counted per (person, pair, start date) before the birth test, so the
    join with persons sees at most one row per distinct date.
    """
    cat = catalog or default_catalog()
    t = ClinicalTables(spark, data_dir)
    m = scoring.matched_rows(t.conditions(), cat, guard=False)
    per_day = m.groupBy("person_id", "category_id", "prefix", START).agg(F.count("*").alias("_n"))
    births = eligibility.birth_dates(t.persons())
    kept = per_day.join(births, "person_id").where(F.col(START) >= F.col("birth_date"))
    hits = kept.groupBy("category_id", "prefix").agg(F.sum("_n").alias("n_rows"),
                                                     F.countDistinct("person_id").alias("n_persons"))
    pairs = cat.pairs_frame(spark).select("category_id", "prefix")
    return (pairs.join(F.broadcast(hits), ["category_id", "prefix"], "left")
                 .select("category_id", "prefix",
                         F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                         F.coalesce(F.col("n_persons"), F.lit(0)).cast("bigint").alias("n_persons")))



# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) for the jobs above
# ---------------------------------------------------------------------------------------

_COVERAGE = """cov AS (
  SELECT k.category_id, k.prefix, c.concept_id
  FROM catalog k JOIN concept c
    ON c.vocabulary_id = 'ICD9CM' AND starts_with(replace(c.concept_code, '.', ''), k.prefix))"""

CATALOG_CATEGORIES_SQL = reference.with_ctes(reference.CATALOG, _COVERAGE) + """
, cats AS (SELECT category_id, category, weight, list_sort(list(prefix)) AS prefixes
           FROM catalog GROUP BY category_id, category, weight),
ids AS (SELECT category_id, list_sort(list(DISTINCT concept_id)) AS concept_ids FROM cov GROUP BY category_id)
SELECT c.category_id, c.category, c.weight, c.prefixes,
       COALESCE(i.concept_ids, CAST([] AS BIGINT[])) AS concept_ids
FROM cats c LEFT JOIN ids i ON i.category_id = c.category_id
"""

CATALOG_PREFIXES_SQL = reference.with_ctes(reference.CATALOG, _COVERAGE) + """
SELECT k.category_id, k.category, k.weight, k.prefix, CAST(length(k.prefix) AS INTEGER) AS prefix_len,
       CAST((SELECT COUNT(DISTINCT v.concept_id) FROM cov v
             WHERE v.category_id = k.category_id AND v.prefix = k.prefix) AS BIGINT) AS n_concepts
FROM catalog k
"""

CATALOG_BY_LENGTH_SQL = reference.with_ctes(reference.CATALOG, _COVERAGE) + """
, lens AS (SELECT length(prefix) AS n, list_sort(list(DISTINCT prefix)) AS prefixes,
                  COUNT(DISTINCT prefix) AS n_prefixes FROM catalog GROUP BY length(prefix)),
covered AS (SELECT length(prefix) AS n, COUNT(DISTINCT concept_id) AS n_concepts FROM cov GROUP BY length(prefix))
SELECT CAST(l.n AS INTEGER) AS prefix_len, l.prefixes, CAST(l.n_prefixes AS BIGINT) AS n_prefixes,
       CAST(COALESCE(c.n_concepts, 0) AS BIGINT) AS n_concepts
FROM lens l LEFT JOIN covered c ON c.n = l.n
"""

CATALOG_OVERLAPS_SQL = reference.with_ctes(reference.CATALOG, _COVERAGE) + """
, owners AS (
  SELECT p.prefix, list_sort(list(DISTINCT k.category_id)) AS category_ids
  FROM (SELECT DISTINCT prefix FROM catalog) p JOIN catalog k ON starts_with(p.prefix, k.prefix)
  GROUP BY p.prefix HAVING COUNT(DISTINCT k.category_id) > 1)
SELECT o.prefix, o.category_ids,
       COALESCE((SELECT list_sort(list(DISTINCT v.concept_id)) FROM cov v WHERE v.prefix = o.prefix),
                CAST([] AS BIGINT[])) AS concept_ids
FROM owners o
"""

CATALOG_COVERAGE_SQL = reference.with_ctes(reference.CATALOG, reference.BIRTHS, reference.ELIGIBLE,
                                           reference.MATCHES) + """
, hits AS (SELECT category_id, prefix, COUNT(*) AS n_rows, COUNT(DISTINCT person_id) AS n_persons
           FROM matches GROUP BY category_id, prefix)
SELECT k.category_id, k.prefix, CAST(COALESCE(h.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(COALESCE(h.n_persons, 0) AS BIGINT) AS n_persons
FROM catalog k LEFT JOIN hits h ON h.category_id = k.category_id AND h.prefix = k.prefix
"""
