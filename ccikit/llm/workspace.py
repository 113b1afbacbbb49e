"""Intermediate tables of one run, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import scratch_dir


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` for the tables that one run writes.

    Storing a table cuts lineage: later steps survive lost executors without repeating
    earlier ones, and values that depend on how rows were dealt out stay fixed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{scratch_dir(spark, name)}/{uuid.uuid4().hex}"
        self._stored = 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a new table of this run and return it as read back."""
        path = f"{self.root}/{self._stored}-{name}"
        self._stored += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def number_rows(self, df: DataFrame, name: str) -> tuple[DataFrame, str]:
        """``df`` with a last column that tells apart rows with the same or no id; also that column's name.

        A row's number follows from its file and its place there, so it is the same on every read.
        A frame that is more than a plain read of files is stored first.
        """
        taken, column = {c.lower() for c in df.columns}, "_row"
        while {column, f"{column}_file"} & taken:
            column += "_"
        if df._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
            df = self.store(df, name)
        place = df.metadataColumn("_metadata")
        files = df.select(place["file_path"].alias(f"{column}_file")).distinct()
        numbers = self.store(files.withColumn("_number", F.row_number().over(Window.orderBy(f"{column}_file"))), f"{name}_files")
        placed = df.select("*", place["file_path"].alias(f"{column}_file"), place["row_index"].alias(column))
        # One short row per file.
        numbered = placed.join(F.broadcast(numbers.withColumnRenamed("_number", f"{column}_number")), f"{column}_file")
        return numbered.select(*[placed[c] for c in df.columns], (F.shiftleft(F.col(f"{column}_number").cast("long"), 40) + F.col(column)).alias(column)), column
