"""Row numbers that tell apart equal rows, whatever is read."""

from __future__ import annotations

from pyspark.sql import functions as F

from ccikit.llm.workspace import Workspace


def test_row_numbers_are_unique_and_stay(spark, tmp_path):
    rows = spark.range(1000).select(F.lit("same").alias("text"), (F.col("id") % 3).alias("_row"), F.lit(None).cast("string").alias("_metadata"))
    rows.repartition(7).write.parquet(f"{tmp_path}/table")
    stored = spark.read.parquet(f"{tmp_path}/table")
    for frame in (stored, stored.unionAll(stored), stored.where("_row > 0"), spark.createDataFrame([], stored.schema)):
        numbered, column = Workspace(spark, "rows").number_rows(frame, "rows")
        assert column not in frame.columns and numbered.columns == [*frame.columns, column]
        first = {r[-1] for r in numbered.collect()}
        assert len(first) == frame.count() and first == {r[0] for r in numbered.select(column).collect()}
