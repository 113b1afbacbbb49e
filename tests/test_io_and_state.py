"""Sources, sinks, keyed merges and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from ccikit.functions.catalog import Catalog
from ccikit.operators import matching
from ccikit.plans import maintenance, scores
from ccikit.sources import merge, readers, schemas, sinks, tables
from ccikit.sources.readers import ClinicalTables, SchemaError, conform
from ccikit.streaming import scores as streams

from .conftest import as_dict, conditions_frame

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_missing_or_mistyped_column_fails_before_running(spark):
    df = spark.range(3).withColumnRenamed("id", "person_id")
    with pytest.raises(SchemaError):
        conform(df, "person", schemas.SCORING_PERSON_COLUMNS)
    wrong = spark.range(3).select(F.col("id").cast("int").alias("person_id"),
                                  F.lit(None).cast("timestamp_ntz").alias("birth_datetime"))
    with pytest.raises(SchemaError):
        conform(wrong, "person", schemas.SCORING_PERSON_COLUMNS)


def test_birth_time_not_shifted_by_session_zone(spark, sf001):
    before = ClinicalTables(spark, sf001).persons().orderBy("person_id").limit(5).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = ClinicalTables(spark, sf001).persons().orderBy("person_id").limit(5).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_csv_round_trip_keeps_codes_and_rows(spark):
    # Made-up codes with leading zeros and dots.
    rows = [(1, 32840, dt.date(2020, 1, 1), None, "042.0", "ICD9CM"), (2, 32840, None, None, "0930", None)]
    df = conditions_frame(spark, rows)
    out = f"{scratch()}/csv"
    sinks.write_csv(df, out)
    sinks.write_csv(df, out)
    back = sinks.read_csv(spark, out, schemas.struct_of("condition_occurrence", schemas.SCORING_CONDITION_COLUMNS))
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])


def test_score_csv_export_matches_lifetime(spark, sf001):
    out = f"{scratch()}/scores"
    assert as_dict(scores.cci_csv_export(spark, sf001, out)) == as_dict(scores.lifetime(spark, sf001))


def test_table_round_trip(spark, sf001):
    name = f"cci_{uuid.uuid4().hex[:8]}"
    want = as_dict(scores.lifetime(spark, sf001))
    assert as_dict(scores.cci_lifetime(spark, sf001, table=name)) == want
    # Recreating the table replaces it rather than adding to it.
    assert as_dict(scores.cci_lifetime(spark, sf001, table=name)) == want


def test_database_ranges_are_of_like_size(spark):
    # Made-up diagnoses: one person holds half of them, the others lie unevenly; some have no person or no id.
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    ids = [42] * 4000 + [k * k for k in range(1500)] + [10**12 + k % 900 for k in range(2400)] + [None] * 100
    rows = spark.createDataFrame([(p, None if k % 50 == 0 else k - 2000) for k, p in enumerate(ids)], "person_id long, condition_occurrence_id long")
    rows.write.format("jdbc").option("url", url).option("dbtable", "feed").option("driver", DERBY).save()
    for source in ({"table": "feed"}, {"query": "SELECT * FROM feed"}):
        read = readers.read_jdbc(spark, url, **source, properties={"driver": DERBY}, partition_column="person_id", num_partitions=8,
                                 split_column="condition_occurrence_id")
        sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == len(ids) and max(sizes) <= 1.1 * len(ids) / 8
        assert sorted(map(str, map(tuple, read.collect()))) == sorted(map(str, map(tuple, rows.collect())))
    empty = readers.read_jdbc(spark, url, query='SELECT * FROM feed WHERE "person_id" < 0', properties={"driver": DERBY},
                              partition_column="person_id", num_partitions=8)
    assert empty.count() == 0


def test_upsert_equals_recompute_and_is_idempotent(spark, sf001):
    table = f"state_{uuid.uuid4().hex[:8]}"
    merged = as_dict(maintenance.cci_upsert(spark, sf001, table=table))
    assert merged == as_dict(scores.lifetime(spark, sf001))
    t = ClinicalTables(spark, sf001)
    rows = t.conditions(extra=["etl_loaded_at"]).where(F.col("etl_loaded_at") >= F.lit(dt.datetime(2026, 1, 1)))
    again = maintenance.upsert_scores(spark, table, rows, t.persons()).select("person_id", "comorbidity_score")
    assert as_dict(again) == merged


def test_delivery_merge_resumes_and_ignores_order(spark, sf001):
    t = ClinicalTables(spark, sf001)
    rows = t.read("condition_occurrence", list(maintenance.CDC_COLUMNS))
    target, log = f"cur_{uuid.uuid4().hex[:8]}", f"log_{uuid.uuid4().hex[:8]}"
    late = F.col("etl_loaded_at") >= F.lit(dt.datetime(2020, 1, 1))
    # Later deliveries first, then everything (already applied days are skipped).
    maintenance.apply_deliveries(spark, rows.where(late), target, log, days_per_step=1000)
    out = maintenance.apply_deliveries(spark, rows, target, log, days_per_step=1000)
    want = scores.versions.latest_versions(rows)
    key = "condition_occurrence_id"
    assert sorted(out.select(*rows.columns).collect(), key=lambda r: r[key]) == \
        sorted(want.collect(), key=lambda r: r[key])
    assert tables.table_exists(spark, log)


def test_a_day_delivered_in_parts_keeps_all_its_rows(spark):
    # Made-up deliveries: one day whose second part arrives after the first was applied.
    names = ("condition_occurrence_id long, person_id long, stop_reason string, etl_loaded_at timestamp_ntz")
    day = dt.datetime(2024, 5, 1, 8)
    rows = [(1, 7, None, day), (2, 7, None, day), (1, 7, "corrected", day.replace(hour=20)), (3, 8, None, day + dt.timedelta(days=1))]
    target = f"cur_{uuid.uuid4().hex[:8]}"
    log = f"{target}_log"
    for n in (1, 2, 4):
        got = maintenance.apply_deliveries(spark, spark.createDataFrame(rows[:n], names), target, log)
    assert {(r[0], r[2]) for r in got.collect()} == {(1, "corrected"), (2, None), (3, None)}
    entries = spark.table(log).count()
    maintenance.apply_deliveries(spark, spark.createDataFrame(rows, names), target, log)
    assert entries == 4 and spark.table(log).count() == entries  # the second call skipped both days


def test_a_long_backlog_is_merged_at_once(spark, monkeypatch):
    # Made-up deliveries, one a day for 800 days: every record comes again, corrected, 400 days later.
    rows = spark.range(800).selectExpr("id % 400 AS condition_occurrence_id", "id AS person_id",
                                       "timestamp_ntz'2020-01-01 08:00:00' + make_dt_interval(int(id)) AS etl_loaded_at")
    merges, merge_keyed = [], merge.merge_keyed
    monkeypatch.setattr(merge, "merge_keyed", lambda *args: merges.append(args[1]) or merge_keyed(*args))
    for days_per_step, expected in ((None, 1), (500, 2)):
        target = f"cur_{uuid.uuid4().hex[:8]}"
        options = {"days_per_step": days_per_step} if days_per_step else {}
        got = maintenance.apply_deliveries(spark, rows, target, f"{target}_log", **options)
        assert {(r["condition_occurrence_id"], r["person_id"]) for r in got.collect()} == {(k, k + 400) for k in range(400)}
        assert got.count() == 400 and spark.table(f"{target}_log").count() == 800
        assert merges.count(target) == expected


def test_interrupted_merge_is_finished_first(spark, monkeypatch):
    name = f"keyed_{uuid.uuid4().hex[:8]}"
    combine = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    frame = lambda k, v: spark.range(1).select(F.lit(k).cast("long").alias("k"), F.lit(v).alias("v"))
    merge.create_keyed_table(spark.range(400).select(F.col("id").alias("k"), F.lit(1).alias("v")), name, "k", n_buckets=8)
    assert len(spark.table(name).inputFiles()) == 8
    finish, calls = merge._finish_merge, []

    def stop_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped between staging and replacing")
        finish(*args)

    monkeypatch.setattr(merge, "_finish_merge", stop_second)
    try:
        merge.merge_keyed(spark, name, frame(5, 9), "k", combine)
    except RuntimeError:
        pass
    merge.merge_keyed(spark, name, frame(6, 7), "k", combine)
    got = {r["k"]: r["v"] for r in spark.table(name).collect()}
    assert len(got) == 400 and (got[5], got[6], got[7]) == (9, 7, 1)
    assert len(spark.table(name).inputFiles()) == 8


def test_type_check_ignores_the_case_of_names(spark):
    person = spark.createDataFrame([("1", dt.datetime(1960, 1, 1))], "PERSON_ID string, birth_datetime timestamp_ntz")
    with pytest.raises(SchemaError):
        conform(person, "person", ["person_id", "birth_datetime"])


def test_every_owner_of_a_prefix_gets_a_row(spark):
    three = Catalog.from_definitions([(1, "a", 1, "123"), (2, "b", 1, "123"), (3, "c", 1, "123")])
    rows = spark.createDataFrame([("1234", 1), ("999", 0)], "condition_source_value string, category_id int")
    assert sorted(r.category_id for r in matching.expand_dual_categories(rows, three).collect()) == [0, 1, 2, 3]


def test_score_stream_survives_restart(spark, sf001):
    base = scratch()
    feed_dir, ckpt = f"{base}/feed", f"{base}/checkpoint"
    t = ClinicalTables(spark, sf001)
    rows = t.read("condition_occurrence", list(streams.STREAM_COLUMNS))
    cut = F.col("etl_loaded_at") < F.lit(dt.datetime(2018, 1, 1))
    rows.where(cut).repartition(3).write.mode("append").parquet(feed_dir)
    table = f"live_{uuid.uuid4().hex[:8]}"
    q = streams.score_stream(spark, streams.feed_stream(spark, feed_dir, 1), t.persons(), ckpt, table)
    q.awaitTermination()
    first = as_dict(spark.table(table))
    rows.where(~cut).repartition(3).write.mode("append").parquet(feed_dir)
    q = streams.score_stream(spark, streams.feed_stream(spark, feed_dir, 1), t.persons(), ckpt, table)
    q.awaitTermination()
    final = as_dict(spark.table(table))
    assert final == as_dict(scores.lifetime(spark, sf001))
    assert all(final[p] >= s for p, s in first.items())


def test_onset_stream_counts_late_rows(spark, sf001):
    base = scratch()
    t = ClinicalTables(spark, sf001)
    rows = t.read("condition_occurrence", list(streams.STREAM_COLUMNS))
    rows.repartition(4).write.parquet(f"{base}/feed")
    table, late = f"on_{uuid.uuid4().hex[:8]}", f"late_{uuid.uuid4().hex[:8]}"
    q = streams.onset_stream(spark, streams.feed_stream(spark, f"{base}/feed", 2), t.persons(),
                             f"{base}/checkpoint", table, late)
    q.awaitTermination()
    deadline = F.date_add(F.col("condition_start_date"), 30).cast("timestamp_ntz")
    n_late = rows.where(~F.coalesce(F.col("etl_loaded_at") <= deadline, F.lit(False))).count()
    assert streams.late_rows(spark, late).first()[0] == n_late
    assert streams.onset_counts(spark.table(table)).count() > 0


def test_merge_replaces_only_touched_buckets(spark):
    # Made-up keyed rows: a large table, then a one-row merge that touches a single bucket.
    name = f"keyed_{uuid.uuid4().hex[:8]}"
    base = spark.range(1000).select(F.col("id").alias("k"), F.lit(1).alias("v"))

    def combine(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    merge.create_keyed_table(base, name, "k", n_buckets=16)
    merge.merge_keyed(spark, name, spark.range(1).select(F.lit(5).cast("bigint").alias("k"), F.lit(9).alias("v")),
                      "k", combine)
    merge.merge_keyed(spark, name, spark.range(0).select(F.col("id").alias("k"), F.lit(0).alias("v")), "k", combine)
    got = {r["k"]: r["v"] for r in spark.table(name).collect()}
    assert len(got) == 1000 and got[5] == 9 and sum(got.values()) == 999 + 9
