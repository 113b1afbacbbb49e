"""How filters that follow one another share the work, and what each costs in good documents.

Every filter has a table of the documents it fails. What a filter still removes after others
is that table without, by left anti joins, the tables of the filters before it; what it loses
of a label is the same with the labelled documents alone, kept by left semi joins. The order
of the filters before it does not matter, so a few sets of them answer every order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.local import local_frame
from .workspace import Workspace

COPY_PARTS = 32


def removed_after(failing: Mapping[str, DataFrame], labelled: Mapping[str, DataFrame]) -> DataFrame:
    """What each filter removes after each set of other filters: (part, filter, before, removed, one count per label).

    ``failing`` holds a table (row, part) of failing documents per filter, ``labelled`` a table
    (row) per label. ``before`` has one bit per earlier filter. Sets without removals have no row.
    """
    bits = {name: 1 << k for k, name in enumerate(failing)}
    tables = []
    for name, rows in failing.items():
        rows = rows.select("row", "part", F.lit(name).alias("filter"))
        tables.append(rows.withColumn("label", F.lit("")))
        tables += [rows.join(ids, "row", "left_semi").withColumn("label", F.lit(label)) for label, ids in labelled.items()]
    left = tables[0]
    for table in tables[1:]:
        left = left.unionAll(table)
    # Dealt out by row before it is repeated per set: the joins that follow need no further shuffle.
    own = F.element_at(F.create_map(*[x for name, bit in bits.items() for x in (F.lit(name), F.lit(bit))]), F.col("filter"))
    left = left.repartition("row").withColumn("own", own)
    left = left.withColumn("before", F.explode(F.filter(F.sequence(F.lit(0), F.lit((1 << len(bits)) - 1)), lambda s: s.bitwiseAND(F.col("own")) == 0)))
    for name, rows in failing.items():
        gone = rows.select(F.col("row").alias("gone"))
        left = left.join(gone, (F.col("row") == F.col("gone")) & (F.col("before").bitwiseAND(F.lit(bits[name])) != 0), "left_anti")
    count = lambda label: F.count_if(F.col("label") == label)
    return left.groupBy("part", "filter", "before").agg(count("").alias("removed"), *[count(label).alias(label) for label in labelled])


def audit_orders(parts: DataFrame, failing: Mapping[str, DataFrame], labelled: Mapping[str, DataFrame]) -> DataFrame:
    """Every order of the filters, step by step, for each part of the documents.

    ``parts`` is (part, documents); the other tables are as for :func:`removed_after`. Returns
    part, filter_order, step, filter, kept (after the step), removed (by it), redundant (failing
    its filter, but removed before), unique_fails (failing no other filter), ``<label>_lost``
    (removed documents with the label) and shapley (what its filter removes, over all orders).
    Every part has a row for every order and step.
    """
    names, count = list(failing), len(failing)
    bits = {name: 1 << k for k, name in enumerate(names)}
    everything = (1 << count) - 1
    work = Workspace(parts.sparkSession, "filters")
    removed = work.store(removed_after(failing, labelled), "removed")
    sets = F.array(*[F.struct(F.lit(name).alias("filter"), F.lit(before).alias("before"),
                              F.lit(math.factorial(before.bit_count()) * math.factorial(count - 1 - before.bit_count())).cast("long").alias("orders"))
                     for name in names for before in range(everything + 1) if not before & bits[name]])
    numbers = ["removed", *labelled]
    full = (parts.select("part", "documents", F.inline(sets)).join(removed, ["part", "filter", "before"], "left")
            .fillna(0, numbers))
    same = Window.partitionBy("part", "filter")
    alone = F.max(F.when(F.col("before") == 0, F.col("removed"))).over(same)
    last = F.max(F.when(F.col("before") == everything - F.element_at(
        F.create_map(*[x for name, bit in bits.items() for x in (F.lit(name), F.lit(bit))]), F.col("filter")), F.col("removed"))).over(same)
    full = (full.withColumn("redundant", alone - F.col("removed")).withColumn("unique_fails", last)
            .withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(same)))
    steps = [("".join(order), k + 1, name, sum(bits[x] for x in order[:k])) for order in permutations(names) for k, name in enumerate(order)]
    orders = local_frame(parts.sparkSession, steps, "filter_order string, step int, filter string, before int")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (full.join(F.broadcast(orders), ["filter", "before"])  # as long as the filters have orders, whatever the data
            .withColumn("kept", F.col("documents") - F.sum("removed").over(so_far))
            .select("part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails",
                    *[F.col(label).alias(f"{label}_lost") for label in labelled], "shapley"))


def audit_text_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The orders of five usual filters on ``documents`` (doc_id, text, source), with their cost in labelled documents.

    A document fails A with under 50 words, B with under 65% distinct words, C with over 5% of
    its characters in A-Z, D with a symbol of ``#$%&*|``, and E if a document with a smaller
    doc_id has the same text. A null text is empty, a null source the empty part. Rows without
    a doc_id fail E never. ``labels`` is (doc_id, quality, toxic): ``good`` is quality 1.
    """
    work = Workspace(documents.sparkSession, "filters")
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    counts = F.transform(F.array(words), lambda w: F.named_struct(F.lit("all"), F.size(w), F.lit("distinct"), F.size(F.array_distinct(w))))[0]
    facts = work.store(
        documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
                         counts.alias("words"), F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"), F.char_length(text).alias("characters"),
                         text.rlike(r"[#$%&*|]").alias("symbol"), F.unhex(F.sha2(text, 256)).alias("digest")), "facts")
    # Copies of one text may be a large part of all rows: each lot of them meets the first one on a key of its own.
    firsts = (facts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
              .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))).alias("lot")))
    copies = facts.withColumn("lot", F.pmod(F.xxhash64("row"), F.lit(COPY_PARTS)).cast("int")).join(firsts, ["digest", "lot"]).where("doc_id > first")
    failed = {"A": facts.where("words.all < 50"), "B": facts.where("100 * words.distinct < 65 * words.all"),
              "C": facts.where("100 * capitals > 5 * characters"), "D": facts.where("symbol"), "E": copies}
    failing = {name: work.store(rows.select("row", "part"), f"failing_{name}") for name, rows in failed.items()}
    wanted = {"good": labels.where("quality = 1"), "toxic": labels.where("toxic = 1")}
    labelled = {name: work.store(facts.join(rows.select("doc_id"), "doc_id", "left_semi").select("row"), name) for name, rows in wanted.items()}
    return audit_orders(facts.groupBy("part").agg(F.count("*").alias("documents")), failing, labelled)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes from the ``documents`` table, alone and after others, in every order."""
    return audit_text_filters(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")))
