"""Incremental maintenance: merging new deliveries into score and record tables.

The score table keeps each person's category mask next to the score, because
two partial results combine by OR-ing masks, never by adding scores. Record
tables keep the latest version per id. Both merges are idempotent and
order-free, so a replayed or reordered batch leaves the table unchanged.
"""

from __future__ import annotations

import datetime as dt
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.catalog import Catalog, default_catalog
from ..functions.local import local_frame, sql_literal
from ..operators import scoring, versions
from ..operators.scoring import MASK, SCORE
from ..sources import merge, tables
from ..sources.readers import ClinicalTables

STATE_COLUMNS = ("person_id", MASK, SCORE)


def combine_masks(rows: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """One row per person: the OR of all masks and the score it implies."""
    merged = rows.groupBy("person_id").agg(F.bit_or(MASK).alias(MASK))
    return merged.select("person_id", MASK, scoring.score_expr(F.col(MASK), catalog).alias(SCORE))


def score_state(conditions: DataFrame, persons: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """(person_id, category_mask, comorbidity_score) of the given diagnosis rows."""
    masks = scoring.category_masks(conditions, persons, catalog)
    return masks.select("person_id", MASK, scoring.score_expr(F.col(MASK), catalog).alias(SCORE))


def upsert_scores(spark: SparkSession, table: str, conditions: DataFrame, persons: DataFrame,
                  catalog: Catalog | None = None) -> DataFrame:
    """Merge the scores of new diagnosis rows into score table ``table``.

    New persons are inserted, persons gaining a category are updated, all
    others are left alone; no row is deleted and no score decreases.
    """
    cat = catalog or default_catalog()
    batch = score_state(conditions, persons, cat)
    return merge.merge_keyed(spark, table, batch, "person_id", lambda rows: combine_masks(rows, cat))


def cci_upsert(spark: SparkSession, data_dir: str, cutoff=dt.datetime(2026, 1, 1),
               table: str = "cci_state") -> DataFrame:
    """Build the score table from rows loaded before ``cutoff``, then merge the later rows.

    Returns (person_id, comorbidity_score) of the table after the merge, which
    equals a full recomputation.
    """
    t = ClinicalTables(spark, data_dir)
    rows = t.conditions(extra=["etl_loaded_at"])
    persons = t.persons()
    before = F.col("etl_loaded_at") < F.expr(sql_literal(cutoff))  # a literal without a time zone
    merge.create_keyed_table(score_state(rows.where(before), persons), table, "person_id")
    merged = upsert_scores(spark, table, rows.where(~before), persons)
    return merged.select("person_id", SCORE)


def latest_per_id(rows: DataFrame) -> DataFrame:
    return versions.latest_versions(rows)


CDC_COLUMNS = ("condition_occurrence_id", "person_id", "condition_start_date", "condition_end_date",
               "condition_type_concept_id", "stop_reason", "condition_source_value",
               "condition_source_concept_vocabulary_id", "etl_loaded_at")


LOG_SCHEMA = "load_date date, last_loaded_at timestamp_ntz, n_rows bigint, digest bigint"


def applied_days(spark: SparkSession, log_table: str) -> set[tuple]:
    """(load date, latest load time, rows, digest of the rows) of every day as it was applied."""
    if not tables.table_exists(spark, log_table):
        return set()
    return {tuple(r) for r in spark.table(log_table).distinct().collect()}


def apply_deliveries(spark: SparkSession, deliveries: DataFrame, target: str, log_table: str,
                     days_per_step: int | None = None) -> DataFrame:
    """Apply each load day's deliveries to ``target`` keyed by condition_occurrence_id.

    ``log_table`` records what each day held when it was applied. A day that still holds the
    same is skipped, so a restarted run resumes after the last applied step; a day to which
    rows were added since is applied again. Latest-wins is order-free, so merging several days
    at once equals applying them one by one. All pending days are therefore merged at once:
    record ids spread over all buckets, so every further merge would rewrite the whole table.
    ``days_per_step`` divides a backlog into merges of so many days, in date order, each logged
    when it is done. Only one row per calendar day is collected.
    """
    load_date = F.to_date("etl_loaded_at")
    done = applied_days(spark, log_table)
    days = (deliveries.where("etl_loaded_at IS NOT NULL").groupBy(load_date.alias("load_date"))
            .agg(F.max("etl_loaded_at"), F.count("*"), F.bit_xor(F.xxhash64("condition_occurrence_id", "etl_loaded_at"))))
    pending = sorted({tuple(r) for r in days.collect()} - done)
    size = days_per_step or max(1, len(pending))
    for i in range(0, len(pending), size):
        step = pending[i:i + size]
        # The range lets the reader skip whole row groups; the list leaves out days between that are done.
        first, end = step[0][0], step[-1][0] + dt.timedelta(days=1)
        batch = deliveries.where((F.col("etl_loaded_at") >= F.lit(first).cast("timestamp_ntz"))
                                 & (F.col("etl_loaded_at") < F.lit(end).cast("timestamp_ntz"))
                                 & load_date.isin(*[d[0] for d in step]))
        merge.merge_keyed(spark, target, batch, "condition_occurrence_id", latest_per_id)
        tables.append_rows(local_frame(spark, step, LOG_SCHEMA), log_table)
    if not tables.table_exists(spark, target):
        empty = deliveries.where(F.lit(False))
        merge.create_keyed_table(empty, target, "condition_occurrence_id")
    return spark.table(target).drop(merge.BUCKET)


def condition_cdc_merge(spark: SparkSession, data_dir: str, target: str | None = None, rebuild: bool = False) -> DataFrame:
    """Apply every day's diagnosis deliveries to the current-version table; return the target.

    The target and its log stay between calls and sessions, so a call applies only what is new. Each feed
    folder has a target of its own unless ``target`` names one. ``rebuild`` starts afresh.
    """
    rows = ClinicalTables(spark, data_dir).read("condition_occurrence", list(CDC_COLUMNS))
    target = target or f"condition_current_{crc32(data_dir.rstrip('/').encode()):08x}"
    if rebuild:
        for table in (target, f"{target}_batches"):
            tables.drop_table(spark, table)
    return apply_deliveries(spark, rows, target, f"{target}_batches").select(*CDC_COLUMNS)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) for the jobs above
# ---------------------------------------------------------------------------------------

MERGED_RECORDS_SQL = f"""
SELECT {", ".join(CDC_COLUMNS)} FROM condition_occurrence
QUALIFY row_number() OVER (PARTITION BY condition_occurrence_id ORDER BY etl_loaded_at DESC) = 1
"""
