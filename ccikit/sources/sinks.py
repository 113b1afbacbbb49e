"""Sinks: score tables in the session catalog, delimited text files, and databases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from . import tables


def write_table(df: DataFrame, name: str, *, partition_by: list[str] | None = None,
                bucket_by: tuple[int, str] | None = None, n_parts: int | None = None) -> DataFrame:
    """Replace table ``name`` by one with the rows of ``df``; return the table.

    ``n_parts`` is the number of values of ``partition_by``, if they are few: rows are then not sorted by them.

    ``bucket_by=(n, "person_id")`` stores the table bucketed on the person key so a
    later join or merge on it reads co-located buckets without a shuffle.
    """
    return tables.create_table(df, name, partition_by or (), bucket_by, n_parts=n_parts)


def write_csv(df: DataFrame, path: str) -> None:
    """Write comma-separated files with one header line each, replacing ``path``'s contents."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("sep", ",")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read delimited files written by :func:`write_csv` back with declared types."""
    return spark.read.option("header", True).schema(schema).csv(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               mode: str = "overwrite") -> None:
    """Write a result through a JDBC connection, replacing the target table by default."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
       .options(**dict(properties or {})).mode(mode).save())


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder for intermediate tables, under the session's ``spark.checkpoint.dir``.

    That setting names storage every executor reads. Without it there is no folder that is
    sure to be shared, so an error says what to set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{str(base).rstrip('/')}/{name}"
