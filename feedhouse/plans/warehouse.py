"""Warehouse jobs: load checks, child ids, upsert and seeding, plus the published analysis views.

Each function takes ``(spark, folder)``; staging rows are computed from the feed tables in the
folder, the stored warehouse is read from its ``warehouse_titles`` and ``warehouse_related``
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.arrays import array_literal, split_array_literal
from feedhouse.functions.rows import content_uuid, row_json
from feedhouse.operators import graph, views, warehouse
from feedhouse.operators.warehouse import DEFAULT_TABLE
from feedhouse.plans.feed import staged
from feedhouse.session import work_folder
from feedhouse.sources import feed, runs
from feedhouse.sources.catalog import VIEW_SQL
from feedhouse.sources.imports import StagingStore
from feedhouse.sources.versions import VersionedTables


def job_titles(spark: SparkSession, folder: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Parent rows projected from one staging table, before key checks."""
    return warehouse.job_titles(staged(spark, folder), table)


def related_titles(spark: SparkSession, folder: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Child rows of one staging table with dense ids in (job_title, related_title) order."""
    return warehouse.related_titles(staged(spark, folder), table)


def related_titles_legacy_text(spark: SparkSession, folder: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Child rows as a naive text round trip produces them: lists written as array text and
    split again on every comma (so 'founder, ceo' yields 'founder' and ' ceo')."""
    rows = staged(spark, folder).where(F.col("table_name") == table)
    return rows.select(F.col("title").alias("job_title"),
                       F.explode(split_array_literal(array_literal("top_related_titles"))).alias("related_title"))


def array_literal_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged list written as brace-delimited array text."""
    return staged(spark, folder).select("source_file", "title",
                                        array_literal("top_related_titles").alias("literal"))


def primary_key_violations(spark: SparkSession, folder: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Titles that would break the parent key if the staging table were appended."""
    return warehouse.primary_key_violations(staged(spark, folder), feed.warehouse_titles(spark, folder), table)


def orphan_related_titles(spark: SparkSession, folder: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Staged child rows whose parent title is not stored."""
    return warehouse.orphan_related_titles(staged(spark, folder), feed.warehouse_titles(spark, folder), table)


def assign_related_ids(spark: SparkSession, folder: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """New child rows numbered after the largest stored id."""
    return warehouse.assign_related_ids(staged(spark, folder), feed.warehouse_related(spark, folder), table)


def load_warehouse(spark: SparkSession, folder: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Violations that reject loading one staging table; no rows means the load is accepted."""
    return warehouse.load_violations(staged(spark, folder), feed.warehouse_titles(spark, folder),
                                     feed.warehouse_related(spark, folder), table)


def upsert_warehouse_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The parent table after merging every staging table's titles into it, with actions."""
    source = warehouse.staged_upsert_source(staged(spark, folder, with_file=True))
    return warehouse.upsert_titles(source, feed.warehouse_titles(spark, folder))


def _refreshed(spark: SparkSession, folder: str) -> VersionedTables:
    """Both warehouse tables, brought up to date with all landed files."""
    tables = VersionedTables(spark, work_folder(spark, "warehouse"))
    runs.refresh_warehouse(tables, staged(spark, folder, with_file=True), feed.warehouse_titles(spark, folder),
                           feed.warehouse_related(spark, folder))
    return tables


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The stored child table, with the parent's head count, after merging all staged titles into both tables."""
    tables = _refreshed(spark, folder)
    return (tables.read("related_titles").join(tables.read("job_titles"), "job_title", "left")
            .select("id", "job_title", "related_title", "pdl_count"))


def refresh_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact table after a refresh of the warehouse; titles known before keep their ids."""
    tables = _refreshed(spark, folder)
    lookup = graph.title_lookup(feed.warehouse_titles(spark, folder), feed.warehouse_related(spark, folder))
    runs.refresh_star_schema(tables, lookup.checkpoint())
    return tables.read("title_facts")


def run_title_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all landed files, refresh the warehouse and publish its views, all readable by name.

    Returns every title of the parent table with its head count and the number of its related titles.
    """
    root = work_folder(spark, "run")
    name = root.rsplit("-", 1)[-1]
    store = StagingStore(spark, f"{root}/staging", f"staging_{name}")
    store.write(staged(spark, folder, with_file=True))
    tables = VersionedTables(spark, f"{root}/warehouse")
    runs.refresh_warehouse(tables, store.rows(), feed.warehouse_titles(spark, folder), feed.warehouse_related(spark, folder))
    tables.publish(f"warehouse_{name}", VIEW_SQL)
    titles, related = (spark.table(f"warehouse_{name}.{t}") for t in ("job_titles", "related_titles"))
    n_related = related.groupBy("job_title").agg(F.count(F.lit(1)).alias("n_related"))
    return titles.join(n_related, "job_title", "left").select(
        "job_title", "pdl_count", F.coalesce("n_related", F.lit(0).cast("bigint")).alias("n_related"))


def warehouse_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run all requested warehouse loads; returns the stored history with outcomes, row counts and violations."""
    tables = VersionedTables(spark, work_folder(spark, "loads"))
    runs.load_batches(tables, feed.read_table(spark, folder, "load_requests"), feed.read_table(spark, folder, "load_titles"),
                      feed.warehouse_titles(spark, folder), feed.warehouse_related(spark, folder))
    return tables.read("load_history")


def seed_default_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The parent table, seeded with the default titles only when it is empty."""
    return warehouse.seed_if_empty(feed.warehouse_titles(spark, folder), feed.seed_titles(spark, folder))


def top_related_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stored titles with the most related titles."""
    return views.top_related_titles(feed.warehouse_titles(spark, folder), feed.warehouse_related(spark, folder))


def title_pdl_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compatibility view equal to top_related_titles."""
    return views.title_pdl_count(feed.warehouse_titles(spark, folder), feed.warehouse_related(spark, folder))


def manager_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean head count of stored titles listing exactly 'manager'."""
    return views.manager_titles(feed.warehouse_titles(spark, folder), feed.warehouse_related(spark, folder))


def top_titles_by_pdl_count(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stored titles with the largest head count."""
    return views.top_titles_by_pdl_count(feed.warehouse_titles(spark, folder))


def rounded_avg_pdl_by_related(spark: SparkSession, folder: str) -> DataFrame:
    """Per related title, the rounded mean head count of the stored titles listing it."""
    return views.rounded_avg_pdl_by_related(feed.warehouse_titles(spark, folder),
                                            feed.warehouse_related(spark, folder))


def titles_with_related_like(spark: SparkSession, folder: str, pattern: str = "%manager%") -> DataFrame:
    """Stored child rows whose related title matches a LIKE pattern, with head counts."""
    return views.titles_with_related_like(feed.warehouse_titles(spark, folder),
                                          feed.warehouse_related(spark, folder), pattern)


def related_title_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty related titles listed by the most stored job titles."""
    return views.related_title_popularity(feed.warehouse_related(spark, folder))


def content_uuid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A content hash per stored parent row in UUID form."""
    titles = feed.warehouse_titles(spark, folder)
    return titles.select("job_title", "pdl_count", content_uuid("job_title", "pdl_count").alias("row_uuid"))


def rows_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """The stored parent table as one JSON object per row, nulls included."""
    titles = feed.warehouse_titles(spark, folder)
    return titles.select("job_title", row_json("job_title", "pdl_count").alias("json"))
