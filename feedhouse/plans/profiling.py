"""Profiling and quality jobs over the feed tables in a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators import profiling
from feedhouse.plans.feed import profile, staged
from feedhouse.sources import feed


def daily_feed_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily landing and record volume, and how much of it loads."""
    return profiling.daily_feed_volume(profile(spark, folder), feed.feed_rows(spark, folder))


def header_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts delivered, to catch schema drift."""
    return profiling.header_variants(profile(spark, folder))


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once within one file."""
    return profiling.duplicate_records(feed.feed_rows(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths that landed more than once and whether the copies match."""
    return profiling.redelivered_files(feed.feed_files(spark, folder), feed.feed_rows(spark, folder))


def title_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """When and in which landing each cleaned title first appeared."""
    return profiling.title_first_seen(profile(spark, folder), feed.feed_rows(spark, folder))


def feed_header_map(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised column names of every loaded landing's header cells."""
    return profiling.feed_header_map(profile(spark, folder)).drop("max_line")


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred storage type of each named, non-tail column per loaded landing."""
    return profiling.infer_column_types(profile(spark, folder), feed.feed_rows(spark, folder))


def pdl_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank median, p90 and p99 of staged head counts per staging table."""
    values = staged(spark, folder).where(F.col("pdl_count").isNotNull())
    return profiling.nearest_rank_quantiles(values, "table_name", "pdl_count")


def title_word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word occurs in cleaned staged titles."""
    return profiling.title_word_frequency(staged(spark, folder))


def related_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of related titles that at least three staged rows list together."""
    return profiling.related_pair_cooccurrence(staged(spark, folder))


def approx_distinct_titles_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct titles per staging table (HyperLogLog++), exact row counts."""
    return profiling.approx_distinct_titles(staged(spark, folder))


def approx_pdl_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of raw head counts over every loaded record."""
    return profiling.approx_quantiles(profiling.loaded_counts(profile(spark, folder), feed.feed_rows(spark, folder)))


def approx_top_related_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent related-title cells over loaded records."""
    return profiling.top_related_occurrences(profile(spark, folder), feed.feed_rows(spark, folder))


def sample_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """A one-percent Bernoulli sample of distinct loaded records."""
    return profiling.sample_records(profile(spark, folder), feed.feed_rows(spark, folder))


def near_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct cleaned titles whose 3-shingle Jaccard similarity is at least 0.8."""
    from feedhouse.operators.similarity import near_duplicates
    from feedhouse.operators.records import current_titles

    return near_duplicates(current_titles(profile(spark, folder), feed.feed_rows(spark, folder)))


def cast_feed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The named cells of all loaded records as typed values, in long form."""
    return profiling.cast_feed_columns(profile(spark, folder), feed.feed_rows(spark, folder))
