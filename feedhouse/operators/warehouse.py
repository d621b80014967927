"""Warehouse load: parent and child rows from a staging table, with the checks a relational
warehouse would enforce (primary key, NOT NULL, foreign key), dense child ids, upsert and
seeding.

All checks are aggregations over keys: candidate and stored keys are unioned and counted, so
no check joins a large table against itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.keys import dense_ids

DEFAULT_TABLE = "title_feed"


def job_titles(staged: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
    """Candidate parent rows: (job_title, pdl_count) of one staging table, repeats kept."""
    return (staged.where(F.col("table_name") == table)
            .select(F.col("title").alias("job_title"), F.col("pdl_count").cast("bigint")))


def child_rows(staged: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
    """Candidate child rows: one per staged row and element of its related list."""
    return (staged.where(F.col("table_name") == table)
            .select(F.col("title").alias("job_title"),
                    F.explode("top_related_titles").alias("related_title")))


def related_titles(staged: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
    """Child rows with dense ids 1..n in (job_title, related_title) order."""
    return (dense_ids(child_rows(staged, table), ["job_title", "related_title"])
            .select("id", "job_title", "related_title"))


def max_id(stored_related: DataFrame) -> DataFrame:
    """One row, one column: the largest stored child id, 0 for an empty table."""
    return stored_related.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("max_id"))


def assign_related_ids(staged: DataFrame, stored_related: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
    """New child rows numbered after the largest stored id, as a sequence would continue."""
    return (dense_ids(child_rows(staged, table), ["job_title", "related_title"], start=max_id(stored_related))
            .select("id", "job_title", "related_title"))


def primary_key_violations(staged: DataFrame, stored_titles: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
    """Keys that are null or repeated once the staging table's titles join the stored ones."""
    keys = (job_titles(staged, table).select("job_title", F.lit(1).alias("s"), F.lit(0).alias("w"))
            .unionByName(stored_titles.select("job_title", F.lit(0).alias("s"), F.lit(1).alias("w"))))
    return (keys.groupBy("job_title")
            .agg(F.sum("s").cast("bigint").alias("n_staged"), F.sum("w").cast("bigint").alias("n_stored"))
            .where(F.col("job_title").isNull() | (F.col("n_staged") + F.col("n_stored") > 1)))


def orphan_related_titles(staged: DataFrame, stored_titles: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
    """Child rows whose parent title is not stored, counted per (job_title, related_title)."""
    return (child_rows(staged, table)
            .join(stored_titles.select("job_title"), "job_title", "left_anti")
            .groupBy("job_title", "related_title").agg(F.count(F.lit(1)).alias("n")))


def load_violations(staged: DataFrame, stored_titles: DataFrame, stored_related: DataFrame,
                    table: str = DEFAULT_TABLE) -> DataFrame:
    """Every reason a load of one staging table must be rejected: (check, job_title, n).

    'duplicate_title': a title occurring more than once among candidate and stored parents;
    'null_count': a candidate title with null pdl_count (n = such candidate rows);
    'orphan': a candidate child whose title is neither a candidate nor stored.
    No rows means the load is accepted.
    """
    # One aggregation over candidate and stored keys answers all three checks. Children come from
    # the candidates' own rows, so a child lacks its parent only where the title is null.
    none = F.lit(0)
    candidates = staged.where(F.col("table_name") == table).select(
        F.col("title").alias("job_title"), F.col("pdl_count").isNull().cast("int").alias("nulls"),
        F.when(F.col("title").isNull() & F.col("top_related_titles").isNotNull(), F.size("top_related_titles"))
        .otherwise(none).alias("orphans"), F.lit(True).alias("staged"))
    stored = stored_titles.select("job_title", none.alias("nulls"), none.alias("orphans"), F.lit(False).alias("staged"))
    counts = (candidates.unionByName(stored).groupBy("job_title")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("nulls").alias("nulls"), F.sum("orphans").alias("orphans")))
    found = F.array(F.struct(F.lit("duplicate_title").alias("check"), F.when(F.col("rows") > 1, F.col("rows")).alias("n")),
                    F.struct(F.lit("null_count").alias("check"), F.when(F.col("nulls") > 0, F.col("nulls")).alias("n")),
                    F.struct(F.lit("orphan").alias("check"), F.when(F.col("orphans") > 0, F.col("orphans")).alias("n")))
    return (counts.select("job_title", F.explode(found).alias("v")).where(F.col("v.n").isNotNull())
            .select("v.check", "job_title", "v.n"))


def upsert_titles(source: DataFrame, stored_titles: DataFrame) -> DataFrame:
    """Merge (job_title, pdl_count, arrived_at, file_id) source rows into the parent table.

    Per title the source row of the latest landing wins. Output: the merged table with the
    action taken per title ('inserted', 'updated', 'unchanged', 'kept').
    """
    winners = (source.where(F.col("pdl_count").isNotNull())
               .groupBy("job_title")
               .agg(F.max_by("pdl_count", F.struct("arrived_at", "file_id")).alias("new_count")))
    merged = stored_titles.select("job_title", F.col("pdl_count").cast("bigint").alias("old_count")) \
        .join(winners, "job_title", "full_outer")
    action = (F.when(F.col("old_count").isNull(), F.lit("inserted"))
              .when(F.col("new_count").isNull(), F.lit("kept"))
              .when(F.col("new_count") == F.col("old_count"), F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    return merged.select("job_title", F.coalesce("new_count", "old_count").alias("pdl_count"),
                         action.alias("action"))


def staged_upsert_source(staged_with_file: DataFrame) -> DataFrame:
    """Upsert source rows from staging rows carrying their landing's arrival."""
    return staged_with_file.select(F.col("title").alias("job_title"), "pdl_count", "arrived_at", "file_id")


def seed_if_empty(stored_titles: DataFrame, seeds: DataFrame) -> DataFrame:
    """The parent table, or the seed rows when the parent table has no rows at all.

    The emptiness test is one cheap action (it stops at the first row).
    """
    if stored_titles.isEmpty():
        return seeds.select("job_title", F.col("pdl_count").cast("int"))
    return stored_titles.select("job_title", F.col("pdl_count").cast("int"))


def refresh_related(staged: DataFrame, titles: DataFrame, stored_related: DataFrame) -> DataFrame:
    """The child table with the staged pairs of all tables that it lacks, and the parent's head count.

    Only pairs whose title is in ``titles`` (the merged parent table) are added, with ids after the
    largest stored one. Stored rows keep their ids, so a second run over the same feed adds nothing.
    """
    pair = ["job_title", "related_title"]
    new = (staged.select(F.col("title").alias("job_title"), F.explode("top_related_titles").alias("related_title"))
           .distinct()
           .join(titles, "job_title", "left_semi")
           .join(stored_related.select(*pair), pair, "left_anti"))
    added = dense_ids(new, pair, start=max_id(stored_related))
    return (stored_related.select("id", *pair).unionByName(added.select("id", *pair))
            .join(titles.select("job_title", "pdl_count"), "job_title", "left")
            .select("id", *pair, "pdl_count"))
