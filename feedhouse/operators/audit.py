"""File-level audit of the feed: which landings the title load accepts, and why not.

``file_profile`` is the per-landing dimension every feed job starts from. It is computed from
``feed_files`` plus a tiny per-file histogram of record widths, so the large ``feed_rows``
table is scanned once, deduplicated map-side and reduced to (file_id, width, count) before
anything joins it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions import text as T

LOADED = "loaded"
SKIPPED_PATH = "skipped_path"
SKIPPED_NAME = "skipped_name"
REJECTED_ZERO_BYTES = "rejected_zero_bytes"
REJECTED_NO_TITLE = "rejected_no_title"
REJECTED_LONG_RECORD = "rejected_long_record"
SKIPPED_EMPTY = "skipped_empty"

# Folder, relative to the watched root, that the load reads; deeper files are skipped.
IMPORT_PREFIX = "imports/"

RECORDS_PER_TASK = 50_000
# Rows for up to so many tasks are sent as they come. For more, Spark sorts all rows of a sending task in memory
# (spark.shuffle.sort.bypassMergeThreshold), so tasks first take up to MOST_RECORDS_PER_TASK.
UNSORTED_TASKS = 200
MOST_RECORDS_PER_TASK = 250_000


def distinct_records(feed_rows: DataFrame) -> DataFrame:
    """One row per (file_id, line_no).

    Repeated deliveries of a record are exact copies, so a plain ``distinct`` over the three
    columns keeps one of each. Records are dealt out by their key first: few repeat, and a task
    would otherwise hold all cells of its part of the table in memory to look for copies. A task
    gets about ``RECORDS_PER_TASK`` of them, in long tables up to ``MOST_RECORDS_PER_TASK``, so
    its memory stays bounded however long the table is; counting reads no cells.
    """
    records = feed_rows.select("file_id", "line_no", "cells")
    usual = int(feed_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = feed_rows.select("file_id").count()
    tasks = max(usual, min(n // RECORDS_PER_TASK + 1, UNSORTED_TASKS), n // MOST_RECORDS_PER_TASK + 1)
    return records.repartition(tasks, "file_id", "line_no").distinct()


def record_width_histogram(feed_rows: DataFrame) -> DataFrame:
    """(file_id, n_cells, n, max_line): distinct records of each width a landing holds, and the
    largest line number among them.

    A task looks for copies among about ``MOST_RECORDS_PER_TASK`` records. Left to itself, Spark would give it many
    more in a long table, as it goes by the few bytes that they take when compressed.
    """
    tasks = feed_rows.select("file_id").count() // MOST_RECORDS_PER_TASK + 1
    return (feed_rows.select("file_id", "line_no", F.size("cells").alias("n_cells"))
            .repartition(tasks, "file_id", "line_no").distinct()
            .groupBy("file_id", "n_cells")
            .agg(F.count(F.lit(1)).alias("n"), F.max("line_no").alias("max_line")))


def load_status(max_cells, n_records):
    """Whether the load takes a landing and why not, as the first rule that applies.

    Needs path, file_name and header, and problem where a reader gives one; max_cells and n_records describe
    the landing's records.
    """
    name, header = F.col("file_name"), F.col("header")
    return (F.when(F.col("path") != F.concat(F.lit(IMPORT_PREFIX), name), F.lit(SKIPPED_PATH))
            .when(~name.endswith(".csv") | name.startswith("_") | name.startswith("."), F.lit(SKIPPED_NAME))
            .when(F.col("problem").isNotNull(), F.col("problem"))
            .when(header.isNull(), F.lit(REJECTED_ZERO_BYTES))
            .when(~F.exists(header, T.is_title_header), F.lit(REJECTED_NO_TITLE))
            .when(F.coalesce(max_cells > F.size(header), F.lit(False)), F.lit(REJECTED_LONG_RECORD))
            .when(n_records == 0, F.lit(SKIPPED_EMPTY))
            .otherwise(F.lit(LOADED)))


def column_positions(header) -> dict:
    title_at = F.array_position(F.transform(header, T.is_title_header), True)
    count_at = F.array_position(F.transform(header, T.is_count_header), True)
    return {
        "title_pos": F.when(title_at > 0, (title_at - 1).cast("int")),
        "count_pos": F.when(count_at > 0, (count_at - 1).cast("int")),
        "tail_pos": F.array_compact(F.transform(header, lambda h, i: F.when(T.is_tail_header(h), i))),
    }


def file_profile(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Every landing with its load status, record counts, staging target and column positions.

    Columns: file_id, path, file_name, arrived_at, produced_at, header, width, status,
    table_name, n_records, n_short, replaced, max_line, title_pos, count_pos, tail_pos.
    """
    # Readers of real files may add why one could not be read; that then is its status.
    problem = F.col("problem") if "problem" in feed_files.columns else F.lit(None).cast("string")
    files = feed_files.select(
        "file_id", "path", "file_name", "arrived_at", "produced_at", "header", problem.alias("problem"),
        F.when(F.col("header").isNotNull(), F.size("header")).alias("width"))

    stats = (record_width_histogram(feed_rows)
             .join(files.select("file_id", "width"), "file_id")
             .groupBy("file_id")
             .agg(F.sum("n").alias("n_records"),
                  F.sum(F.when(F.col("n_cells") < F.col("width"), F.col("n")).otherwise(0)).alias("n_short"),
                  F.max("n_cells").alias("max_cells"),
                  F.max("max_line").alias("max_line")))

    profile = (files.join(stats, "file_id", "left")
               .withColumn("n_records", F.coalesce("n_records", F.lit(0)).cast("bigint"))
               .withColumn("n_short", F.coalesce("n_short", F.lit(0)).cast("bigint"))
               .withColumn("status", load_status(F.col("max_cells"), F.col("n_records")))
               .withColumn("table_name", F.when(F.col("status") == LOADED, T.staging_table_name("file_name"))))

    # A landing is replaced when a later loaded landing of the same path exists: a window over
    # the per-landing rows of each path (never over records), looking at the following rows.
    later = (Window.partitionBy("path").orderBy("arrived_at", "file_id")
             .rowsBetween(1, Window.unboundedFollowing))
    replaced = F.coalesce(F.max((F.col("status") == LOADED).cast("int")).over(later) == 1, F.lit(False))
    positions = column_positions(F.col("header"))
    return profile.select("file_id", "path", "file_name", "arrived_at", "produced_at", "header", "width",
                          "status", "table_name", "n_records", "n_short", replaced.alias("replaced"),
                          F.coalesce("max_line", F.lit(0)).alias("max_line"),
                          *[c.alias(k) for k, c in positions.items()])


def feed_load_audit(profile: DataFrame) -> DataFrame:
    """One row per landing: status, staging table, record counts and whether a later copy replaced it."""
    return profile.select("file_id", "status", "table_name", "n_records", "n_short", "replaced")


def loaded_files(profile: DataFrame, include_replaced: bool = True) -> DataFrame:
    """Landings the title load accepts; with ``include_replaced=False`` only the current copy per path."""
    cond = F.col("status") == LOADED
    if not include_replaced:
        cond = cond & ~F.col("replaced")
    return profile.where(cond)
