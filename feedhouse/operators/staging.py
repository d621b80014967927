"""Staging: one cleaned, merged row per landing and title, routed to per-stem staging tables.

The merge is a single aggregation keyed by (landing, title). Each record's related list is
exploded so the list union becomes ``collect_set``; together with ``min_by`` for the first
record's count, every aggregate is idempotent and partially combined map-side. A hot title
(one title can be a tenth of all records) therefore reaches its reducer as one small partial
set per map task, never as one giant list, and repeated deliveries of a record need no
separate deduplication pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.operators.audit import loaded_files
from feedhouse.operators.records import FILE_COLUMNS, attach_files, packed_related, raw_count, raw_title
from feedhouse.functions import text as T
from feedhouse.session import stored

SKETCH_BITS = 14  # 2^14 registers, up to 16 KB a file
_STATE = "struct<pdl_count:bigint,top_related_titles:array<string>>"
STAGED_COLUMNS = ["table_name", "source_file", "title", "pdl_count", "top_related_titles"]


def stage_records(records: DataFrame, keys=("table_name", "file_name", "file_id")) -> DataFrame:
    """Merge loaded records into one row per landing and cleaned title.

    ``records`` carries cells plus the landing columns of ``file_profile``. pdl_count is the
    parsed count of the group's lowest line_no (null if that cell does not parse);
    top_related_titles is the sorted distinct union of the group's related lists ([] if none).
    """
    # Title and count are computed in a projection below the explode; expressions placed next
    # to a generator in one select would be evaluated once per generated row instead.
    fields = records.select(
        *keys, "line_no",
        T.clean_title(raw_title()).alias("title"),
        T.parse_whole_number(raw_count()).alias("pdl_count"),
        packed_related().alias("related"))
    exploded = fields.select(*keys, "line_no", "title", "pdl_count",
                             F.explode_outer("related").alias("related_title"))
    return (exploded.groupBy(*keys, "title")
            .agg(F.min_by("pdl_count", "line_no").alias("pdl_count"),
                 F.array_sort(F.collect_set("related_title")).alias("top_related_titles")))


def stage_title_feed(profile: DataFrame, feed_rows: DataFrame, with_file: bool = False) -> DataFrame:
    """Staging rows for the current copy of every loaded landing.

    Columns: table_name, source_file, title, pdl_count, top_related_titles (plus file_id and
    arrived_at with ``with_file=True``).
    """
    files = loaded_files(profile, include_replaced=False).select(*FILE_COLUMNS)
    records = attach_files(feed_rows.select("file_id", "line_no", "cells"), files)
    staged = (stage_records(records, keys=("table_name", "file_name", "file_id", "arrived_at"))
              .withColumnRenamed("file_name", "source_file"))
    return staged.select(*STAGED_COLUMNS, *(["file_id", "arrived_at"] if with_file else []))


def named_titles(staged: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the staged rows, which must include title, without those of the title 'no data'.

    Stored before they are filtered, as Spark would otherwise clean every record's title once more to drop it
    before the merge.
    """
    return stored(staged.select(*columns)).where(F.col("title") != T.NO_DATA)


def merge_titles_across_files(staged: DataFrame) -> DataFrame:
    """Merge a staging table's titles across its files: one row per (table_name, title).

    The count comes from the latest-arriving landing (arrived_at, then file_id), the list is
    the sorted distinct union. ``staged`` must carry file_id and arrived_at.
    """
    # posexplode_outer yields exactly one row with position 0 (or null for an empty list) per
    # staged row, so counting those rows counts files without a distinct aggregate.
    exploded = staged.select("table_name", "title", "file_id", "arrived_at", "pdl_count",
                             F.posexplode_outer("top_related_titles").alias("pos", "related_title"))
    first_of_row = F.coalesce(F.col("pos") == 0, F.lit(True))
    return (exploded.groupBy("table_name", "title")
            .agg(F.max_by("pdl_count", F.struct("arrived_at", "file_id")).alias("pdl_count"),
                 F.array_sort(F.collect_set("related_title")).alias("top_related_titles"),
                 F.count_if(first_of_row).alias("n_files")))


def summarize_titles(staged: DataFrame) -> DataFrame:
    """One row per title over all staging tables: staging rows, distinct related titles, latest head count.

    Rows without a count are passed over for the latest one; a title with none at all has a null count.
    """
    exploded = staged.select("title", "file_id", "arrived_at", "pdl_count",
                             F.posexplode_outer("top_related_titles").alias("pos", "related_title"))
    counted = F.when(F.col("pdl_count").isNotNull(), F.struct("arrived_at", "file_id"))
    return (exploded.groupBy("title")
            .agg(F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("n_files"),
                 F.count_distinct("related_title").alias("n_related"),
                 F.max_by("pdl_count", counted).alias("pdl_count")))


def title_count_conflicts(staged: DataFrame) -> DataFrame:
    """Titles staged with two or more different counts across all files."""
    return (staged.where(F.col("pdl_count").isNotNull())
            .groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.min("pdl_count").alias("min_count"),
                 F.max("pdl_count").alias("max_count"),
                 F.count_distinct("pdl_count").alias("n_values"))
            .where(F.col("n_values") >= 2)
            .drop("n_values"))


def staging_catalog(profile: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per staging table: the landing that created it, its file and row counts."""
    current = loaded_files(profile, include_replaced=False)
    first = (current.groupBy("table_name")
             .agg(F.min_by("file_name", F.struct("arrived_at", "file_id")).alias("first_file")))
    sizes = (staged.groupBy("table_name")
             .agg(F.count_distinct("source_file").alias("n_files"), F.count(F.lit(1)).alias("n_rows")))
    return sizes.join(first, "table_name").select("table_name", "first_file", "n_files", "n_rows")


def not_null_violations(staged: DataFrame) -> DataFrame:
    """Per staging table and warehouse column, how many staged values are null."""
    agg = staged.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("title").isNull()).alias("title"),
        F.count_if(F.col("pdl_count").isNull()).alias("pdl_count"),
        F.count_if(F.col("top_related_titles").isNull()).alias("top_related_titles"))
    return agg.select(
        "table_name",
        F.expr("stack(3, 'title', title, 'pdl_count', pdl_count, "
               "'top_related_titles', top_related_titles) as (column_name, n_null)"),
        "n_rows").select("table_name", "column_name", F.col("n_null").cast("bigint"), "n_rows")


def staging_load_log(profile: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per landing, loaded or not: its status, records read and titles staged.

    ``staged`` must carry file_id. A landing that a later copy replaced staged no titles.
    """
    titles = staged.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_titles"))
    return (profile.select("file_id", "file_name", "status", "table_name", "n_records")
            .join(titles, "file_id", "left")
            .withColumn("n_titles", F.coalesce("n_titles", F.lit(0).cast("bigint"))))


def title_count_history(staged: DataFrame) -> DataFrame:
    """The periods in which each title kept one head count, in order of arrival.

    ``staged`` must carry file_id and arrived_at. A title has at most one row per landing, so even
    the most common title sorts no more rows than there are files.
    """
    arrivals = Window.partitionBy("title").orderBy("arrived_at", "file_id")
    changed = F.coalesce(F.col("pdl_count") != F.lag("pdl_count").over(arrivals), F.lit(True))
    periods = (staged.where(F.col("pdl_count").isNotNull())
               .select("title", "file_id", "arrived_at", "pdl_count", changed.cast("int").alias("changed"))
               .withColumn("period", F.sum("changed").over(arrivals))
               .groupBy("title", "period")
               .agg(F.min_by("file_id", F.struct("arrived_at", "file_id")).alias("first_file_id"),
                    F.min("pdl_count").alias("pdl_count"),
                    F.min("arrived_at").alias("valid_from"),
                    F.count(F.lit(1)).alias("n_files")))
    following = F.lead("valid_from").over(Window.partitionBy("title").orderBy("period"))
    return periods.select("title", "first_file_id", "pdl_count", "valid_from", following.alias("valid_to"), "n_files")


def delivery_change_log(staged: DataFrame) -> DataFrame:
    """What each delivery of a staging table changed against the one before it: one row per title that differs.

    ``staged`` must carry file_id and arrived_at. Every row stands for its own delivery as the new state and for
    the next one as the old state, so both meet in one grouping by title and no table is joined to itself.
    """
    staged = stored(staged)
    order = Window.partitionBy("table_name").orderBy("arrived_at", "file_id")
    deliveries = (staged.select("table_name", "file_id", "arrived_at").distinct()
                  .select("file_id", F.lead("file_id").over(order).alias("next_id")))
    row = F.struct("pdl_count", "top_related_titles")
    states = F.array(F.struct(F.col("file_id").alias("delivery"), row.alias("new"), F.lit(None).cast(_STATE).alias("old")),
                     F.struct(F.col("next_id").alias("delivery"), F.lit(None).cast(_STATE).alias("new"), row.alias("old")))
    both = (staged.join(F.broadcast(deliveries), "file_id").select("table_name", "title", F.explode(states).alias("s"))
            .where(F.col("s.delivery").isNotNull())
            .groupBy("table_name", F.col("s.delivery").alias("file_id"), "title")
            .agg(F.first("s.new", ignorenulls=True).alias("new"), F.first("s.old", ignorenulls=True).alias("old")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("new").eqNullSafe(F.col("old")), "changed"))
    titles = lambda side: F.coalesce(F.col(f"{side}.top_related_titles"), F.array().cast("array<string>"))
    only = lambda a, b: F.array_sort(F.array_except(titles(a), titles(b)))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("table_name", "file_id", "title", "change", F.col("old.pdl_count").alias("old_count"),
                    F.col("new.pdl_count").alias("new_count"), only("new", "old").alias("related_added"),
                    only("old", "new").alias("related_removed")))


def file_profiles(staged: DataFrame) -> DataFrame:
    """One small row per staged file, with a sketch of its distinct titles. ``staged`` must carry file_id and arrived_at.

    Sketches of any files can be united, and the union's estimate is off by about 1%.
    """
    return (staged.groupBy("table_name", "file_id", "arrived_at")
            .agg(F.hll_sketch_agg("title", SKETCH_BITS).alias("titles")))


def vocabulary_growth(profiles: DataFrame) -> DataFrame:
    """Per staging table and month: the files and, about, the distinct titles received until its end."""
    month = F.trunc("arrived_at", "month")
    months = (profiles.groupBy("table_name", month.alias("month"))
              .agg(F.count(F.lit(1)).alias("n_files"), F.hll_union_agg("titles").alias("titles")))
    until = months.select("table_name", F.col("month").alias("until"))
    return (until.join(months, "table_name").where(F.col("month") <= F.col("until"))
            .groupBy("table_name", F.col("until").alias("month"))
            .agg(F.sum("n_files").alias("n_files"), F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("n_titles")))
