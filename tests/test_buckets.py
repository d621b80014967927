"""Tables split by key: only touched buckets are rewritten, and summaries follow files that replace each other."""

from __future__ import annotations

import datetime as dt

import pytest
from feed_builder import FILES_SCHEMA, ROWS_SCHEMA, landing
from pyspark.sql import functions as F

from feedhouse.operators import audit
from feedhouse.operators.staging import stage_title_feed, summarize_titles
from feedhouse.streaming.live_summary import LiveTitleSummary

HEADER = ["title", "pdl count", "top related titles", ""]
DAY = dt.datetime(2026, 3, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_failed_commit_leaves_all_tables(spark, scratch):
    live = LiveTitleSummary(spark.createDataFrame([], ROWS_SCHEMA), scratch, buckets=4)
    everything = set(range(4))
    row = spark.createDataFrame([("clerk", 1, 2, 3)], live.summary().schema)
    live.tables.commit(summary=(row, everything))
    broken = row.withColumn("n_files", F.raise_error(F.lit("disk full")).cast("bigint"))
    with pytest.raises(Exception, match="disk full"):
        live.tables.commit(by_title=(live.tables.read("by_title"), everything), summary=(broken, everything))
    assert _rows(live.summary()) == [("clerk", 1, 2, 3)]
    live.tables.commit(summary=(row.limit(0), everything))
    assert _rows(live.summary()) == [] and not live.tables.is_new()


def test_summary_follows_replaced_files(spark, scratch):
    at = lambda hour: DAY + dt.timedelta(hours=hour)
    landings = [
        landing(1, "a.csv", HEADER, [["Engineer", "10", "Dev", "Lead"], ["Cook", "4", "Chef", ""]], arrived=at(0)),
        landing(2, "b.csv", HEADER, [["Engineer", "5", "Dev", "Boss"], ["Nurse", "NA", "", ""]], arrived=at(1)),
        landing(3, "a.csv", HEADER, [["Engineer", "x", "Dev", ""]], arrived=at(3)),  # takes back the cook
        landing(4, "a.csv", HEADER, [["Baker", "1", "", ""]], arrived=at(2)),        # comes late and is passed over
        landing(5, "c.csv", ["name"], [["x"]], arrived=at(4)),
    ]
    files = spark.createDataFrame([f for f, _ in landings], FILES_SCHEMA)
    rows = spark.createDataFrame([r for _, rs in landings for r in rs], ROWS_SCHEMA)
    live = LiveTitleSummary(rows, scratch, buckets=4)
    live(files.where("file_id = 1"), 0)
    assert _rows(live.summary()) == [("cook", 1, 1, 4), ("engineer", 1, 2, 10)]
    for batch, ids in enumerate([[2], [3, 5], [3, 5], [4]], 1):
        live(files.where(F.col("file_id").isin(ids)), batch)
    assert _rows(live.summary()) == [("engineer", 2, 2, 5), ("nurse", 1, 0, None)]
    recount = summarize_titles(stage_title_feed(audit.file_profile(files, rows), rows, with_file=True))
    assert _rows(recount) == _rows(live.summary())
