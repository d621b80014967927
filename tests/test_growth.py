"""What must not grow with the number of records, files or pairs. All rows are made up."""

from __future__ import annotations

import glob

from feed_builder import  landing, tables

from feedhouse.operators import audit, learning
from feedhouse.operators.staging import stage_title_feed


def test_more_records_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(audit, "RECORDS_PER_TASK", 10)
    rows = spark.range(200).selectExpr("id % 2 AS file_id", "cast(id div 2 AS int) AS line_no", "array('x') AS cells")
    found = audit.distinct_records(rows.union(rows))
    assert found.rdd.getNumPartitions() == 41 and found.count() == 200


def test_a_task_looks_for_copies_among_few_records(spark):
    rows = spark.range(400_000).selectExpr("id % 2 AS file_id", "cast(id AS int) AS line_no", "array('x') AS cells")
    assert audit.distinct_records(rows).rdd.getNumPartitions() >= 8


def test_records_for_many_tasks_are_sent_unsorted(spark, monkeypatch):
    monkeypatch.setattr(audit, "RECORDS_PER_TASK", 1)
    rows = spark.range(300).selectExpr("id % 2 AS file_id", "cast(id AS int) AS line_no", "array('x') AS cells")
    assert audit.distinct_records(rows).rdd.getNumPartitions() == 200
    monkeypatch.setattr(audit, "MOST_RECORDS_PER_TASK", 1)
    assert audit.distinct_records(rows).rdd.getNumPartitions() == 301


def test_record_widths_of_more_records_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(audit, "MOST_RECORDS_PER_TASK", 10)
    rows = spark.range(200).selectExpr("id % 2 AS file_id", "cast(id div 2 AS int) AS line_no", "array('x') AS cells")
    widths = audit.record_width_histogram(rows.union(rows))
    assert ", 41)" in widths._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, widths.collect())) == [(0, 1, 100, 99), (1, 1, 100, 99)]


def test_learning_does_not_clean_titles_again_to_drop_nameless_rows(spark):
    landings = [landing(1, "feed.csv", ["title", "top related titles"], [["Nurse", "aide"], ["", "aide"]])]
    files, rows = tables(spark, landings)
    profiles = learning.title_profiles(stage_title_feed(audit.file_profile(files, rows), rows))
    assert "regexp_replace" not in profiles._jdf.queryExecution().optimizedPlan().toString()
    assert [r["title"] for r in profiles.collect()] == ["nurse"]
