"""The history of warehouse loads: which requested batches were accepted, one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.session import checkpoint_dir


def _accepted_titles(batches: DataFrame) -> DataFrame:
    """(title, taken_at): the titles of accepted batches, each with the turn of its batch.

    ``batches`` holds (turn, title) of the batches without a fault of their own. A batch that comes
    first for all its titles is accepted, and every other batch with one of these titles is rejected;
    what remains is decided in the next pass. The earliest open batch is decided in each, so it ends.
    """
    waiting, accepted = batches.checkpoint(), batches.limit(0)
    while not waiting.isEmpty():
        first = waiting.groupBy("title").agg(F.min("turn").alias("first"))
        now = (waiting.join(first, "title").groupBy("turn")
               .agg(F.bool_and(F.col("turn") == F.col("first")).alias("leads")).where("leads").select("turn"))
        taken = waiting.join(now, "turn", "left_semi").select("turn", "title").checkpoint()
        decided = waiting.join(taken.select("title"), "title", "left_semi").select("turn").distinct()
        accepted = accepted.unionByName(taken)
        waiting = waiting.join(decided, "turn", "left_anti").checkpoint()
    return accepted.select("title", F.col("turn").alias("taken_at"))


def warehouse_load_history(requests: DataFrame, titles: DataFrame, stored_titles: DataFrame) -> DataFrame:
    """One row per request: whether its batch was accepted, its row counts and its violations.

    Batches load in order of requested_at and load_id. One is rejected as a whole if a title is already
    stored, by the warehouse or an accepted batch before it, or occurs in several of its rows, or if a
    row lacks its head count. A rejected batch stores nothing and so never blocks a later one.
    """
    checkpoint_dir(requests.sparkSession)
    turns = requests.select("load_id", F.struct("requested_at", "load_id").alias("turn"))
    stored = stored_titles.select(F.col("job_title").alias("title")).distinct().withColumn("stored", F.lit(True))
    batches = (titles.groupBy("load_id", "title")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("pdl_count").isNull()).alias("nulls"),
                    F.sum(F.size("top_related_titles")).alias("related"))
               .join(turns, "load_id").join(stored, "title", "left")
               .withColumn("faulty", F.col("stored").isNotNull() | (F.col("n") > 1))
               .drop("stored").checkpoint())
    faults = batches.where(F.col("faulty") | (F.col("nulls") > 0)).select("turn").distinct()
    taken = _accepted_titles(batches.join(faults, "turn", "left_anti").select("turn", "title"))
    duplicate = F.col("faulty") | F.coalesce(F.col("taken_at") < F.col("turn"), F.lit(False))
    counts = (batches.join(taken, "title", "left").groupBy("load_id")
              .agg(F.sum("n").alias("n_titles"), F.sum("related").alias("n_related"),
                   F.count_if(duplicate).alias("n_duplicate_titles"), F.sum("nulls").alias("n_null_counts")))
    history = requests.join(counts, "load_id", "left").fillna(0, counts.columns[1:])
    accepted = (F.col("n_duplicate_titles") == 0) & (F.col("n_null_counts") == 0)
    return history.select("load_id", "table_name", "requested_at", accepted.alias("accepted"), *counts.columns[1:])
