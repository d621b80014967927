"""Rows of many source files in one place, where a file that is delivered again replaces its earlier rows.

Every write adds one folder of rows, and then a short list of the files in it. The rows of a file are those of
the last write that lists it. So no folder is needed for each file, replacing one rewrites nothing, and what a
failed write leaves behind is never read. Replaced rows stay on disk until their folders are removed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.sources.catalog import read_or_none

FILES_SCHEMA = "table_name string, source_file string, load bigint"
KEY = ["table_name", "source_file", "load"]


class DeliveredRows:
    """Rows with the columns of ``schema``, table_name and source_file under ``root``."""

    def __init__(self, root: str, schema: str):
        self.root = root
        self.schema = f"{schema}, table_name string, source_file string"

    def files(self, spark: SparkSession) -> DataFrame | None:
        """(table_name, source_file, load): the write that holds each file's rows; None before the first write."""
        listed = read_or_none(spark, f"{self.root}/files", FILES_SCHEMA)
        return None if listed is None else listed.groupBy("table_name", "source_file").agg(F.max("load").alias("load"))

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current rows; None before the first write."""
        files = self.files(spark)
        if files is None:
            return None
        rows = spark.read.schema(f"{self.schema}, load bigint").parquet(f"{self.root}/rows")
        return rows.join(files, KEY, "left_semi").drop("load")

    def write(self, rows: DataFrame) -> None:
        """Store rows; those of the same files in earlier writes no longer count."""
        spark = rows.sparkSession
        files = self.files(spark)
        newest = 0 if files is None else files.agg(F.max("load")).first()[0] or 0
        load = max(newest + 1, time.time_ns() // 1000)
        path = f"{self.root}/rows/load={load}"
        rows.write.parquet(path)
        (spark.read.schema(self.schema).parquet(path).select("table_name", "source_file").distinct()
         .coalesce(1).write.parquet(f"{self.root}/files/load={load}"))
