"""Sinks: staging and warehouse tables as Parquet folders, validated loads, views and exports.

Staging is one Parquet folder partitioned by (table_name, source_file); a later landing of a
file overwrites only that file's partition (dynamic partition overwrite). The warehouse parent
and child tables are Parquet folders. Loads validate both tables before writing either. The parent
table is kept in versions: loads append to the newest, an upsert writes the next one beside it, and
readers take the newest, so a failed upsert leaves the stored rows as they were. Earlier versions
stay until their folders are removed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators import warehouse
from feedhouse.session import checkpoint_dir

TITLES_SCHEMA = "job_title string, pdl_count bigint"
RELATED_SCHEMA = "id bigint, job_title string, related_title string"


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet; other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def ensure_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Create an empty Parquet table at ``path`` if absent; keep existing rows."""
    if read_or_none(spark, path, schema) is None:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _newest_titles(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """The number of the parent table's newest version and its rows; created empty if absent."""
    versions = read_or_none(spark, path, f"{TITLES_SCHEMA}, version int")
    newest = versions.agg(F.max("version")).first()[0] or 0 if versions is not None else 0
    return newest, ensure_table(spark, f"{path}/version={newest}", TITLES_SCHEMA)


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """The parent table's current rows."""
    return _newest_titles(spark, path)[1]


def _write_titles(titles: DataFrame, path: str, version: int, mode: str) -> None:
    (titles.select("job_title", F.col("pdl_count").cast("bigint"))
     .write.mode(mode).parquet(f"{path}/version={version}"))


def write_staging(staged: DataFrame, root: str) -> None:
    """Write staging rows; each source file's rows replace that file's earlier rows only."""
    (staged.hint("rebalance", "table_name", "source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table_name", "source_file").parquet(root))


def read_staging(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Staging rows under ``root`` (optionally of one staging table)."""
    df = spark.read.parquet(root)
    return df.where(F.col("table_name") == table) if table else df


def write_load_log(log: DataFrame, path: str) -> None:
    """Append a staging run's log (``operators.staging.staging_load_log``) with the time of writing."""
    log.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(path)


def load_warehouse(spark: SparkSession, staged: DataFrame, titles_path: str, related_path: str,
                   table: str = warehouse.DEFAULT_TABLE) -> DataFrame:
    """Validate, then append parent rows and child rows; returns the violations found.

    With any violation nothing is written. Child ids continue after the stored maximum.
    """
    version, titles = _newest_titles(spark, titles_path)
    related = ensure_table(spark, related_path, RELATED_SCHEMA)
    checkpoint_dir(spark)
    violations = warehouse.load_violations(staged, titles, related, table).checkpoint(eager=True)
    if not violations.isEmpty():
        return violations
    children = warehouse.assign_related_ids(staged, related, table)
    _write_titles(warehouse.job_titles(staged, table), titles_path, version, "append")
    children.write.mode("append").parquet(related_path)
    return violations


def upsert_titles(spark: SparkSession, source: DataFrame, titles_path: str) -> DataFrame:
    """Merge (job_title, pdl_count, arrived_at, file_id) rows into the stored parent table."""
    version, stored = _newest_titles(spark, titles_path)
    checkpoint_dir(spark)
    merged = warehouse.upsert_titles(source, stored).checkpoint(eager=True)
    _write_titles(merged, titles_path, version + 1, "overwrite")
    return merged


def seed_if_empty(spark: SparkSession, titles_path: str, seeds: DataFrame) -> DataFrame:
    """Create the parent table if absent and write the seed rows only into an empty table."""
    version, stored = _newest_titles(spark, titles_path)
    if stored.isEmpty():
        _write_titles(seeds, titles_path, version, "append")
    return read_titles(spark, titles_path)


def register_warehouse(spark: SparkSession, titles_path: str, related_path: str) -> None:
    """Expose the stored parent and child tables as ``job_titles`` and ``related_titles``.

    The views name the folders, so each query lists the files anew and sees every later change.
    """
    titles, related = (f"parquet.`{path.replace('`', '``')}`" for path in (titles_path, related_path))
    spark.sql(f"""CREATE OR REPLACE TEMPORARY VIEW job_titles AS SELECT job_title, pdl_count FROM {titles}
                  WHERE version = (SELECT max(version) FROM {titles})""")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW related_titles AS SELECT * FROM {related}")


# The three published views, as SQL over the registered warehouse tables. They are stored as
# SQL text, so every read re-plans them against the tables' current contents. {db} stands for the
# database of the tables, with its dot.
VIEW_SQL = {
    "top_related_titles": """
        SELECT t.job_title, count(r.related_title) AS count
        FROM {db}job_titles t LEFT JOIN {db}related_titles r ON r.job_title = t.job_title
        GROUP BY t.job_title ORDER BY count DESC, t.job_title LIMIT 10""",
    "title_pdl_count": "SELECT * FROM {db}top_related_titles",
    "manager_titles": """
        SELECT CAST(sign(sum(CAST(t.pdl_count AS DECIMAL(38, 0))))
                    * ((2 * abs(sum(CAST(t.pdl_count AS DECIMAL(38, 0)))) + count(*)) div (2 * count(*)))
                    AS BIGINT) AS avg_pdl_count
        FROM {db}job_titles t JOIN {db}related_titles r ON r.job_title = t.job_title
        WHERE r.related_title = 'manager' GROUP BY r.related_title""",
}


def publish_views(spark: SparkSession, titles_path: str, related_path: str) -> None:
    """Register the warehouse tables and (re)create the three analysis views."""
    register_warehouse(spark, titles_path, related_path)
    for name, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql.format(db='')}")


def export_json_lines(titles: DataFrame, out: str) -> None:
    """Write the parent table as JSON lines, null values written as null."""
    from feedhouse.functions.rows import row_json

    titles.select(row_json("job_title", "pdl_count").alias("value")).write.mode("overwrite").text(out)
