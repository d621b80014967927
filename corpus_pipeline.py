"""Turn a folder of raw documents into a training mix, one stage after the other.

Each stage takes (spark, docs, folder) and returns the documents that go on; ``run`` writes every
stage's result as Parquet to the cluster's checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse.llm.decontamination import remove_leaks
from feedhouse.llm.language_id import keep_identified
from feedhouse.llm.mixing import mix_sources, write_order
from feedhouse.llm.near_duplicates import keep_one_of_each
from feedhouse.llm.secret_scan import redact_secrets
from feedhouse.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mask; the documents stay."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the sources to their target weights: one row per copy, in random order within its shard."""
    return write_order(mix_sources(docs))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
