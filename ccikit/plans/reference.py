"""Shared pieces of the reference SQL that states what each job returns.

The reference statements run on DuckDB over the raw tables, registered as
views under their table names. They test prefixes with ``starts_with`` rather
than the key equality the Spark jobs use, so the two formulations check each
other. ``{catalog}`` stands for the catalogue's long form and is filled in by
:func:`ccikit.functions.catalog.render_sql`.
"""

from __future__ import annotations

from ..functions.catalog import SQL_GUARDED_PREFIXES

CATALOG = "catalog AS (SELECT * FROM {catalog})"

BIRTHS = """births AS (
  SELECT person_id, MIN(CAST(birth_datetime AS DATE)) AS birth_date
  FROM person WHERE birth_datetime IS NOT NULL GROUP BY person_id)"""

# Problem-list rows on or after birth, with the dot-free code.
ELIGIBLE = """eligible AS (
  SELECT c.*, replace(c.condition_source_value, '.', '') AS code
  FROM condition_occurrence c JOIN births b ON b.person_id = c.person_id
  WHERE c.condition_type_concept_id = 32840 AND c.condition_start_date >= b.birth_date)"""

# Every catalogue pair an eligible row matches under the default rule, before the guard.
MATCHES = """matches AS (
  SELECT e.*, k.category_id, k.weight, k.prefix
  FROM eligible e JOIN catalog k
    ON (length(k.prefix) = 3
        AND (CASE WHEN starts_with(e.code, '4373') THEN '437'
                  ELSE substr(e.condition_source_value, 1, 3) END) = k.prefix)
    OR (length(k.prefix) > 3 AND starts_with(e.code, k.prefix)))"""

# The default vocabulary guard applied to single matches.
GUARDED = """guarded AS (
  SELECT * FROM matches
  WHERE NOT (prefix IN ('V434', 'V427', 'V420', 'V451', 'V56')
             AND condition_source_concept_vocabulary_id IS NOT DISTINCT FROM 'ICD10CM'))"""

PERSON_CATEGORIES = """person_cats AS (
  SELECT DISTINCT person_id, category_id, weight FROM guarded)"""

LIFETIME = """lifetime AS (
  SELECT person_id, CAST(SUM(weight) AS BIGINT) AS comorbidity_score
  FROM person_cats GROUP BY person_id)"""

DEFAULT_CHAIN = (CATALOG, BIRTHS, ELIGIBLE, MATCHES, GUARDED, PERSON_CATEGORIES, LIFETIME)


# The default match of eligible row e and catalogue row k, as a join condition.
DEFAULT_MATCH = """((length(k.prefix) = 3
      AND (CASE WHEN starts_with(e.code, '4373') THEN '437'
                ELSE substr(e.condition_source_value, 1, 3) END) = k.prefix)
     OR (length(k.prefix) > 3 AND starts_with(e.code, k.prefix)))"""

# Row e has a default match that survives the guard.
GUARDED_MATCH_EXISTS = f"""EXISTS (SELECT 1 FROM catalog k WHERE {DEFAULT_MATCH}
      AND NOT (k.prefix IN ('V434', 'V427', 'V420', 'V451', 'V56')
               AND e.condition_source_concept_vocabulary_id IS NOT DISTINCT FROM 'ICD10CM'))"""

# The SQL profile: row guard on the code, every prefix by starts_with, 36234 whole.
# A guarded prefix counts only where the label is known not to be ICD-10-CM.
SQL_KEPT = f"""sql_kept AS (
  SELECT * FROM eligible
  WHERE NOT regexp_matches(code, '^({"|".join(SQL_GUARDED_PREFIXES)})')
     OR condition_source_concept_vocabulary_id <> 'ICD10CM')"""

SQL_LIFETIME = """sql_cats AS (
  SELECT DISTINCT e.person_id, k.category_id, k.weight
  FROM sql_kept e JOIN catalog k
    ON starts_with(e.code, k.prefix) AND (k.prefix <> '36234' OR e.code = '36234')),
sql_lifetime AS (
  SELECT person_id, CAST(SUM(weight) AS BIGINT) AS comorbidity_score
  FROM sql_cats GROUP BY person_id)"""

SQL_CHAIN = (CATALOG, BIRTHS, ELIGIBLE, SQL_KEPT, SQL_LIFETIME)


def with_ctes(*ctes: str, eligible_where: str | None = None, source: str = "condition_occurrence") -> str:
    """A ``WITH`` clause of the given pieces.

    ``eligible_where`` narrows the eligible rows; ``source`` replaces the
    diagnosis table they are read from (a CTE listed before them).
    """
    parts = []
    for c in ctes:
        if c is ELIGIBLE:
            if eligible_where:
                c = c[:-1] + f"\n    AND ({eligible_where}))"
            c = c.replace("FROM condition_occurrence c", f"FROM {source} c")
        parts.append(c)
    return "WITH " + ",\n".join(parts) + "\n"


def default_chain(eligible_where: str | None = None, source: str = "condition_occurrence",
                  before: tuple[str, ...] = ()) -> str:
    return with_ctes(*before, *DEFAULT_CHAIN, eligible_where=eligible_where, source=source)


def sql_chain(eligible_where: str | None = None) -> str:
    return with_ctes(*SQL_CHAIN, eligible_where=eligible_where)
