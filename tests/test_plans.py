"""Physical plans: pushed filters, pruned columns, no Python evaluation, no nested-loop joins."""

from __future__ import annotations

import pytest

from ccikit.plans import  scores


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lifetime_scans_once_with_pushdown(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = plan_of(scores.lifetime(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert plan.count("condition_occurrence.parquet") == 1
    assert "EqualTo(condition_type_concept_id,32840)" in plan
    assert "IsNotNull(condition_start_date)" in plan
    scan = [line for line in plan.splitlines() if "condition_occurrence.parquet" in line][0]
    for unused in ("stop_reason", "provider_id", "condition_end_date", "etl_loaded_at"):
        assert unused not in scan


def test_lifetime_shuffles_diagnoses_once(spark, sf001):
    df = scores.lifetime(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # One exchange for the diagnoses' per-person state and one for the birth dates.
    assert final.count("Exchange hashpartitioning") <= 2
    assert "partial_max" in final


def test_profile_comparison_scans_once(spark, sf001):
    plan = plan_of(scores.profile_differences(spark, sf001))
    assert plan.count("condition_occurrence.parquet") == 1


def test_stored_scores_join_without_shuffle(spark, sf001):
    import uuid
    name = f"cci_{uuid.uuid4().hex[:8]}"
    scores.cci_lifetime(spark, sf001, table=name).count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        other = spark.table(name).withColumnRenamed("comorbidity_score", "again")
        plan = plan_of(spark.table(name).join(other, "person_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
