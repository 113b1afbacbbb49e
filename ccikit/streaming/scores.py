"""Structured Streaming jobs over the diagnosis feed.

``score_stream`` keeps every person's lifetime index current. The streaming
aggregation holds, per person, the latest matched start date of each category
in the checkpoint's state store; each micro-batch emits the persons whose
state changed, applies the birth test against the static person table, and
merges the scores into a keyed table. Latest dates only grow, so a score never
decreases and a person never loses their row; a restart resumes from the
checkpoint, and a replayed batch merges to the same table.

``onset_stream`` counts first onsets per category and day. Rows arriving later
than a delay after their start date are dropped and counted. Earliest onsets
per (person, category) are merged with ``min``, so replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.catalog import Catalog, default_catalog
from ..operators import eligibility, scoring
from ..operators.eligibility import START
from ..operators.scoring import MASK, SCORE
from ..plans import reference
from ..sources import merge, schemas, tables

STREAM_COLUMNS = (*schemas.SCORING_CONDITION_COLUMNS, "etl_loaded_at")


def feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The diagnosis feed as a stream of Parquet files, with declared types."""
    reader = spark.readStream.schema(schemas.struct_of("condition_occurrence", STREAM_COLUMNS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _births_table(persons: DataFrame, name: str) -> DataFrame:
    """Persist one birth date per person, bucketed by person_id for per-batch joins."""
    buckets = merge.default_buckets(persons.sparkSession)
    return tables.create_table(eligibility.birth_dates(persons), name, bucket_by=(buckets, "person_id"))


def score_stream(spark: SparkSession, stream: DataFrame, persons: DataFrame, checkpoint: str,
                 table: str = "cci_live", catalog: Catalog | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the streaming lifetime index; updates are merged into ``table`` keyed by person_id."""
    cat = catalog or default_catalog()
    births = _births_table(persons, f"{table}__births")
    state = scoring.latest_dates(scoring.matched_rows(stream, cat), cat)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        masks = scoring.masks_after_birth(batch, births, cat, keep_empty=False)
        scored = masks.select("person_id", scoring.score_expr(F.col(MASK), cat).alias(SCORE))
        merge.merge_keyed(spark, table, scored, "person_id",
                          lambda rows: rows.groupBy("person_id").agg(F.max(SCORE).alias(SCORE)))

    writer = (state.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def onset_stream(spark: SparkSession, stream: DataFrame, persons: DataFrame, checkpoint: str,
                 table: str = "category_onsets", late_table: str = "category_onsets_late",
                 delay_days: int = 30, catalog: Catalog | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the onset stream: earliest on-time onset per (person, category), late rows counted."""
    cat = catalog or default_catalog()
    births = _births_table(persons, f"{table}__births")
    deadline = F.to_timestamp_ntz(F.date_add(F.col(START), delay_days).cast("string"))
    on_time = F.coalesce(F.col("etl_loaded_at") <= deadline, F.lit(False))

    def apply(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_on_time", on_time)
        late = flagged.where(~F.col("_on_time")).agg(F.count("*").alias("n_late"))
        tables.append_rows(late.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "n_late"), late_table)
        m = scoring.matched_rows(flagged.where(F.col("_on_time")), cat)
        # The earliest start alone cannot pass the birth test: reduce per (person,
        # category, start) first, keep dates on or after birth, then take the minimum.
        per_start = m.select("person_id", "category_id", START).distinct()
        kept = (per_start.join(births, "person_id").where(F.col(START) >= F.col("birth_date"))
                .groupBy("person_id", "category_id").agg(F.min(START).alias("onset_date")))
        keyed = kept.withColumn("_key", F.concat_ws(":", "person_id", "category_id"))
        merge.merge_keyed(spark, table, keyed, "_key",
                          lambda rows: rows.groupBy("_key", "person_id", "category_id")
                                           .agg(F.min("onset_date").alias("onset_date")))

    writer = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def onset_counts(onsets: DataFrame) -> DataFrame:
    """(category_id, onset_date, n_persons) from the onset table."""
    return onsets.groupBy("category_id", "onset_date").agg(F.count("*").alias("n_persons"))


def late_rows(spark: SparkSession, late_table: str) -> DataFrame:
    """Late rows dropped so far; a replayed batch is counted once."""
    return (spark.table(late_table).groupBy("batch_id").agg(F.max("n_late").alias("n_late"))
                 .agg(F.coalesce(F.sum("n_late"), F.lit(0)).cast("bigint").alias("n_late")))



# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views): the final state of the onset stream
# ---------------------------------------------------------------------------------------

ONSET_COUNTS_SQL = reference.default_chain(
    "c.etl_loaded_at <= CAST(c.condition_start_date + 30 AS TIMESTAMP)") + """
, onsets AS (SELECT person_id, category_id, MIN(condition_start_date) AS onset_date
             FROM guarded GROUP BY person_id, category_id)
SELECT category_id, onset_date, COUNT(*) AS n_persons FROM onsets GROUP BY category_id, onset_date
"""
