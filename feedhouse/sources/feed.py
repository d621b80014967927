"""Readers for the landed-feed and warehouse tables stored as Parquet under one folder.

A folder holds one ``<name>.parquet`` per table:

* ``feed_files``  - one row per file that landed in the import folder (path, name, arrival
                    and production time, the raw header cells, size in bytes);
* ``feed_rows``   - one row per CSV data record, already split into its cells;
* ``warehouse_titles`` / ``warehouse_related`` - the parent and child warehouse tables;
* ``seed_titles`` - default parent rows for an empty warehouse.

Readers select only the columns a job needs so Parquet column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_FILES = "feed_files"
FEED_ROWS = "feed_rows"
WAREHOUSE_TITLES = "warehouse_titles"
WAREHOUSE_RELATED = "warehouse_related"
SEED_TITLES = "seed_titles"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_FILES)


def feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_ROWS).select("file_id", "line_no", "cells")


def warehouse_titles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WAREHOUSE_TITLES).select("job_title", "pdl_count")


def warehouse_related(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WAREHOUSE_RELATED).select("id", "job_title", "related_title")


def seed_titles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEED_TITLES)
