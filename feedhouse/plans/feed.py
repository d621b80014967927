"""Feed jobs: read the landed-feed tables under a folder and return one result DataFrame each.

Every function takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet`` (see ``feedhouse.sources.feed``). Nothing is collected; callers decide
whether to show, count or write the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse.operators import audit, records, staging
from feedhouse.session import stored, work_folder
from feedhouse.sources import feed
from feedhouse.sources.imports import add_file_profiles
from feedhouse.sources.versions import VersionedTables, written


def profile(spark: SparkSession, folder: str) -> DataFrame:
    """The per-landing dimension (status, counts, column positions), stored.

    Spark then knows how small it is and sends it to the records, instead of shuffling all records to join it.
    """
    return stored(audit.file_profile(feed.feed_files(spark, folder), feed.feed_rows(spark, folder)))


def staged(spark: SparkSession, folder: str, with_file: bool = False) -> DataFrame:
    """Staging rows of every current loaded landing."""
    return staging.stage_title_feed(profile(spark, folder), feed.feed_rows(spark, folder), with_file)


def feed_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the load accepts each landing, why not, and its record counts."""
    return audit.feed_load_audit(profile(spark, folder))


def clean_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw title cell of loaded landings with its cleaned title."""
    return records.clean_titles(profile(spark, folder), feed.feed_rows(spark, folder))


def pack_related_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded record's cleaned related-title list."""
    return records.pack_related_titles(profile(spark, folder), feed.feed_rows(spark, folder))


def stage_title_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned, merged staging row per current landing and title."""
    return staged(spark, folder)


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot load cleanly, with every reason that applies, written as a table of their own."""
    return written(records.quarantine_bad_records(profile(spark, folder), feed.feed_rows(spark, folder)), "quarantine")


def titles_lost_to_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Raw titles that cleaning blanks or strips of non-ASCII letters."""
    return records.titles_lost_to_cleaning(clean_titles(spark, folder))


def cleaned_title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned titles reached from several raw spellings."""
    return records.cleaned_title_collisions(clean_titles(spark, folder))


def merge_titles_across_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per staging table and title, merged across the table's files."""
    return staging.merge_titles_across_files(staged(spark, folder, with_file=True))


def title_count_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose head count differs between files."""
    return staging.title_count_conflicts(staged(spark, folder))


def staging_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The staging tables a full load creates and how much each holds."""
    prof = profile(spark, folder)
    return staging.staging_catalog(prof, staging.stage_title_feed(prof, feed.feed_rows(spark, folder)))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per staging table, the staged values that break NOT NULL rules."""
    return staging.not_null_violations(staged(spark, folder))


def staging_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all landed files and log the run beside the staging tables: per landing, records read and titles staged."""
    prof = profile(spark, folder)
    tables = VersionedTables(spark, work_folder(spark, "staging"))
    tables.commit(staged_titles=staging.stage_title_feed(prof, feed.feed_rows(spark, folder), with_file=True))
    tables.commit(load_log=staging.staging_load_log(prof, tables.read("staged_titles")))
    return tables.read("load_log")


def title_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which head count held for each title from when to when."""
    return staging.title_count_history(staged(spark, folder, with_file=True))


def delivery_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that each delivered file added, removed or changed against the delivery before it."""
    return staging.delivery_change_log(staged(spark, folder, with_file=True))


def title_vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles that each staging table had received by each month, from stored file profiles."""
    profiles = add_file_profiles(staged(spark, folder, with_file=True), work_folder(spark, "file-profiles"))
    return staging.vocabulary_growth(profiles)
