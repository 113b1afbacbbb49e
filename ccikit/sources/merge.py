"""Keyed merges into plain Parquet tables, without a transactional table format.

A merge target is stored partitioned by a hash bucket of its key. Merging a
batch reads only the buckets the batch touches (partition pruning), combines
old and new rows per key, stages the result, and replaces just those buckets
with a dynamic partition overwrite. Untouched buckets are never read or
rewritten, so a merge costs in proportion to the batch, not the table. A stage that
was complete when a job stopped is put in place before the next merge begins.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables

BUCKET = "_bucket"


def with_bucket(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int"))


def default_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_keyed_table(df: DataFrame, name: str, key: str, n_buckets: int | None = None) -> None:
    """Replace ``name`` by the rows of ``df``, partitioned by the key's hash bucket."""
    n = n_buckets or default_buckets(df.sparkSession)
    tables.create_table(with_bucket(df, key, n).repartition(n, BUCKET), name, partition_by=[BUCKET],
                        properties={"merge.buckets": n, "merge.key": key})


def _buckets_of(spark: SparkSession, name: str) -> int:
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return int(props["merge.buckets"])


def _merges(spark: SparkSession, name: str) -> str:
    """The folder for merges in progress, beside the table's own files, where readers do not look."""
    return f"{tables.location(spark, name)}/_merges"


def _finish_merge(spark: SparkSession, name: str) -> None:
    """Replace the buckets of ``name`` that a complete stage holds; an incomplete stage is void."""
    for step in tables.children(spark, _merges(spark, name)):
        done = f"{step}/_done"
        if tables.file_exists(spark, done) or not tables.file_exists(spark, f"{step}/merged/_SUCCESS"):
            continue
        schema = spark.table(name).schema
        staged = spark.read.schema(schema).parquet(f"{step}/merged")
        if not staged.isEmpty():
            # insertInto honours only the session's overwrite mode: switch it to dynamic so that
            # just the buckets present in the stage are replaced, then restore it.
            key_conf = "spark.sql.sources.partitionOverwriteMode"
            before = spark.conf.get(key_conf, None)
            spark.conf.set(key_conf, "dynamic")
            try:
                staged.repartition(BUCKET).write.mode("overwrite").insertInto(name)
            finally:
                if before is None:
                    spark.conf.unset(key_conf)
                else:
                    spark.conf.set(key_conf, before)
        tables.write_note(spark, done)
        spark.catalog.refreshTable(name)


def merge_keyed(spark: SparkSession, name: str, updates: DataFrame, key: str,
                combine: Callable[[DataFrame], DataFrame], n_buckets: int | None = None) -> DataFrame:
    """Merge ``updates`` into table ``name`` keyed by ``key``; return the table.

    ``combine`` receives the touched old rows united with the updates (same
    columns) and returns one row per key. It must be idempotent and order-free
    (latest-wins, max, bitwise OR), so replaying a batch changes nothing. The
    updates are computed once: they are stored before they are compared and merged.
    A table that another session left is found and merged into.
    """
    if not tables.table_exists(spark, name):
        create_keyed_table(combine(updates), name, key, n_buckets)
        return spark.table(name).drop(BUCKET)
    _finish_merge(spark, name)
    n = _buckets_of(spark, name)
    cols = [c for c in spark.table(name).columns if c != BUCKET]
    step = f"{_merges(spark, name)}/{uuid.uuid4().hex}"
    incoming = with_bucket(updates.select(*cols), key, n)
    incoming.write.parquet(f"{step}/updates")
    upd = spark.read.schema(incoming.schema).parquet(f"{step}/updates")
    old = spark.table(name).join(upd.select(BUCKET).distinct(), BUCKET, "left_semi").select(*cols)
    with_bucket(combine(old.unionByName(upd.select(*cols))), key, n).write.parquet(f"{step}/merged")
    _finish_merge(spark, name)
    tables.remove_own(spark, step)
    return spark.table(name).drop(BUCKET)
