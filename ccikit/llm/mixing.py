"""Mixing sources to target weights by systematic sampling.

Each document expects ``target / source size`` copies. Running sums of the expected
copies within a source, shifted by one random offset, cross a whole number as often as
the document is taken. Sorting a source by document size first spreads every size evenly
over the mix, so the words taken stay within about one large document of the target.
All sums are whole numbers of 2**-30 copies: exact, and the same on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .workspace import Workspace

UNIT_BITS = 30
WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights: Sequence[int], volume: float, max_repeat: int) -> DataFrame:
    """(source, source_size, target) from one row per document (source, size).

    Sources in order of their names (null last) weigh ``weights``, repeating, and share
    ``volume`` times all words. A target stops at ``max_repeat`` times its source; what that
    leaves over goes to the others by weight. Sorted by the level at which they stop, sources
    fill up one after the other, so running sums give the final level directly.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    filling = Window.orderBy("stops_at", "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levelled = (ranked.withColumn("weight", weight)
                .withColumn("cap", F.col("source_size") * float(max_repeat))
                .withColumn("stops_at", F.col("cap") / F.col("weight"))
                .withColumn("full", F.coalesce(F.sum("cap").over(filling), F.lit(0.0)))
                .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0)))
                .withColumn("level", (F.sum("source_size").over(everything) * float(volume) - F.col("full")) / F.col("open")))
    # The first source that the level does not fill sets it for all that follow.
    final = F.min(F.when(F.col("level") <= F.col("stops_at"), F.struct("stops_at", "rank", "level"))).over(everything)["level"]
    return (levelled.withColumn("final", final)
            .select("source", "source_size",
                    F.when(F.col("final").isNull(), F.col("cap"))
                    .otherwise(F.least("cap", F.col("final") * F.col("weight"))).alias("target")))


def copies_at(place: Column, units: Column, offset: Column) -> Column:
    """Whole copies crossed by the running sum at ``place`` (from 1) when each place adds ``units``.

    Only what the sum holds beyond whole copies matters, so nothing overflows in a source of any length.
    """
    one = F.lit(1 << UNIT_BITS)
    rest = F.pmod(units, one)
    start = F.pmod(F.pmod(place - 1, one) * rest + offset, one)
    return F.shiftright(units, UNIT_BITS) + F.shiftright(start + rest, UNIT_BITS)


def mix_sources(documents: DataFrame, weights: Sequence[int] = WEIGHTS, volume: float = 1.5, max_repeat: int = 2,
                seed: int = 42, also: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document: one row per row of ``documents`` (doc_id, text, source).

    Returns doc_id, source, size (words in the text, 0 if null), source_size, target (words
    wanted from its source), copies and taken (words the mix takes). A source without words
    has target 0 and is not taken. Repeated rows count as documents of their own; columns named
    in ``also`` are returned too and order rows that share size and doc_id.
    """
    work = Workspace(documents.sparkSession, "mixing")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = work.store(documents.select("doc_id", "source", words.alias("size"), *also), "sizes")
    targets = work.store(source_targets(sizes, weights, volume, max_repeat), "targets")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored in sorted parts, so that a source of any size is summed in pieces.
    dealt = work.store(sizes.repartitionByRange(parts, "source", "size", "doc_id", *also)
                       .withColumn("part", F.spark_partition_id()), "sorted")
    rate = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * 2**UNIT_BITS)).otherwise(0)
    rates = targets.withColumn("units", rate.cast("long"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("source", "part").agg(F.count("*").alias("rows"))
              .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows"))
    pieces = work.store(starts.alias("s").join(rates.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source")))
                        .select("part", F.col("s.source").alias("of"), "before", "source_size", "target", "units"), "pieces")
    within = Window.partitionBy("part", "source").orderBy("size", "doc_id", *also)
    placed = dealt.withColumn("place", F.row_number().over(within))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(2**UNIT_BITS))
    copies = copies_at(F.col("before") + F.col("place"), F.col("units"), offset)
    same = (placed["part"] == pieces["part"]) & F.col("source").eqNullSafe(F.col("of"))
    return (placed.join(pieces, same)
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), *also)
            .withColumn("taken", F.col("copies") * F.col("size")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each row as many times as it is taken, whatever its doc_id."""
    numbered, row = Workspace(documents.sparkSession, "mixing").number_rows(documents, "rows")
    taken = (mix_sources(numbered, also=[row], **options).where("copies > 0")
             .withColumn(row, F.explode(F.array_repeat(row, F.col("copies").cast("int")))).select(row))
    return numbered.join(taken, row).select(*documents.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the mix takes of each document of the ``documents`` table."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
