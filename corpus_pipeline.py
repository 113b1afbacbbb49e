"""From raw documents to a training mix, one stored stage after the other.

Each stage takes what the stage before it kept, so a lost executor or a restart repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ccikit.llm import decontamination, language, mixing, simhash, substrings
from ccikit.llm.workspace import Workspace


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.with_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_distance=3)


def fresh_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one."""
    return substrings.without_repeats(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no passage of the ``benchmark`` table."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", fresh_passages),
    ("decontamination", clean_of_benchmarks),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored and read back."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, data_dir), name)
    return docs
