"""Keyed tables in which a change rewrites only the parts it touches.

Each table is split into buckets by the hash of its key. A commit writes the touched buckets of all its tables
anew, beside the stored ones, and then one small file that names the current version of every bucket. Readers
follow the newest such file, so all tables change in one step, and a run that fails half-way changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.sources.catalog import read_or_none


class BucketedTables:
    """The tables under ``root``; tables: name -> (key column, schema).

    Choose ``buckets`` so that one holds about as much as a task should write. It can't change later.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[str, str]], buckets: int = 64):
        self.spark = spark
        self.root = root
        self.tables = tables
        self.buckets = buckets

    def _current(self) -> tuple[int, dict[str, dict[int, int]]]:
        """The number of the newest commit (0: none yet) and the version of each table's filled buckets in it."""
        current = {name: {} for name in self.tables}
        commits = read_or_none(self.spark, f"{self.root}/commits", "name string, bucket int, current bigint, version bigint")
        newest = (commits.agg(F.max("version")).first()[0] or 0) if commits is not None else 0
        if newest:
            for row in commits.where((F.col("version") == newest) & F.col("name").isNotNull()).collect():
                current[row["name"]][row["bucket"]] = row["current"]
        return newest, current

    def is_new(self) -> bool:
        """Whether nothing was ever committed."""
        return self._current()[0] == 0

    def _bucket(self, name: str):
        return F.pmod(F.xxhash64(self.tables[name][0]), F.lit(self.buckets)).cast("int")

    def touched(self, name: str, rows: DataFrame) -> set[int]:
        """The buckets of a table in which the keys of ``rows`` lie."""
        return {row[0] for row in rows.select(self._bucket(name)).distinct().collect()}

    def read(self, name: str, buckets: set[int] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its buckets."""
        paths = [f"{self.root}/{name}/version={version}/bucket={bucket}"
                 for bucket, version in sorted(self._current()[1][name].items()) if buckets is None or bucket in buckets]
        schema = self.tables[name][1]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, **changes: tuple[DataFrame, set[int]]) -> None:
        """Replace buckets, all at once; changes: name = (all rows that these buckets now hold, the buckets)."""
        newest, current = self._current()
        version = max(newest + 1, time.time_ns() // 1000)
        for name, (rows, buckets) in changes.items():
            path, schema = f"{self.root}/{name}/version={version}", self.tables[name][1]
            (rows.withColumn("bucket", self._bucket(name)).hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(path))
            filled = self.spark.read.schema(f"{schema}, bucket int").parquet(path).select("bucket").distinct().collect()
            current[name] = ({b: v for b, v in current[name].items() if b not in buckets}
                             | {row["bucket"]: version for row in filled})
        # The row without a name keeps a commit of empty tables readable.
        rows = [(name, b, v) for name, versions in current.items() for b, v in versions.items()] + [(None, None, None)]
        (self.spark.createDataFrame(rows, "name string, bucket int, current bigint").coalesce(1)
         .write.parquet(f"{self.root}/commits/version={version}"))
