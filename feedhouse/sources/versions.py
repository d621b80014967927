"""Tables that change together: new versions are written beside the stored ones and switched in one step.

Each table is a folder with one subfolder per version. A commit is one small row file that names the current
version of every table. Readers, and the views in the catalog, follow the newest commit. So a run that fails
while it writes leaves all tables as they were, and what it wrote is never read.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from feedhouse.session import work_folder
from feedhouse.sources.catalog import read_or_none


class VersionedTables:
    """The tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _current(self) -> tuple[int, dict[str, int]]:
        """The number of the newest commit and each table's version in it."""
        commits = read_or_none(self.spark, f"{self.root}/commits", "table_name string, current bigint, version bigint")
        rows = commits.collect() if commits is not None else []
        newest = max((row["version"] for row in rows), default=0)
        return newest, {row["table_name"]: row["current"] for row in rows if row["version"] == newest}

    def read(self, name: str) -> DataFrame:
        """The current rows of a table."""
        return self.spark.read.parquet(f"{self.root}/{name}/version={self._current()[1][name]}")

    def commit(self, **tables: DataFrame) -> None:
        """Replace the rows of these tables; all of them change at once, and other tables stay as they are."""
        newest, current = self._current()
        version = max(newest + 1, time.time_ns() // 1000)
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/{name}/version={version}")
        rows = list((current | dict.fromkeys(tables, version)).items())
        (self.spark.createDataFrame(rows, "table_name string, current bigint").coalesce(1)
         .write.parquet(f"{self.root}/commits/version={version}"))

    def publish(self, database: str, views: dict[str, str] | None = None) -> None:
        """Name all tables in a database of the catalog, and create more views over them.

        ``views`` holds SQL text in which ``{db}`` stands before the name of a table. All names can be read in
        any session and follow every later commit.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/database'")
        for name in self._current()[1]:
            columns = ", ".join(f"`{c}`" for c in self.read(name).columns)
            self.spark.sql(f"""CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM parquet.`{self.root}/{name}`
                WHERE version = (SELECT max_by(current, version) FROM parquet.`{self.root}/commits` WHERE table_name = '{name}')""")
        for name, sql in (views or {}).items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql.format(db=f'{database}.')}")


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write a job's result as a table in a new folder of its own and return the stored rows."""
    tables = VersionedTables(rows.sparkSession, work_folder(rows.sparkSession, name))
    tables.commit(**{name: rows})
    return tables.read(name)
