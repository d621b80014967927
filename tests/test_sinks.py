"""End to end through the sinks: staging folder, validated warehouse load, views, upsert, seed."""

from __future__ import annotations

import csv
import json
import os

import pytest
from feed_builder import tables
from pyspark.sql import functions as F
from test_golden_feed import _golden_tables

from feedhouse.operators import audit, warehouse
from feedhouse.operators.staging import stage_title_feed
from feedhouse.sources import catalog


def test_load_views_reload_and_upsert(spark, scratch):
    files, rows = _golden_tables(spark)
    staged_root = os.path.join(scratch, "staging")
    catalog.write_staging(stage_title_feed(audit.file_profile(files, rows), rows), staged_root)
    staged = catalog.read_staging(spark, staged_root)
    titles, related = os.path.join(scratch, "job_titles"), os.path.join(scratch, "related_titles")

    assert catalog.load_warehouse(spark, staged, titles, related).count() == 0
    catalog.publish_views(spark, titles, related)
    top = [(r["job_title"], r["count"]) for r in spark.table("top_related_titles").collect()]
    assert top[0] == ("sales manager", 4) and len(top) == 6
    assert spark.table("manager_titles").first()["avg_pdl_count"] == 75

    # A second load of the same table is rejected and writes nothing.
    again = catalog.load_warehouse(spark, staged, titles, related)
    assert again.count() == 6
    assert catalog.read_titles(spark, titles).count() == 6 and spark.read.parquet(related).count() == 10
    ids = sorted(r["id"] for r in spark.read.parquet(related).collect())
    assert ids == list(range(1, 11))

    # An upsert changes counts in place; the views follow the stored tables.
    source = spark.createDataFrame([("intern", 9, None, 1), ("new title", 3_000_000_000, None, 1)],
                                   "job_title string, pdl_count bigint, arrived_at timestamp, file_id bigint")
    merged = {r["job_title"]: r["action"] for r in catalog.upsert_titles(spark, source, titles).collect()}
    assert merged["intern"] == "updated" and merged["new title"] == "inserted" and merged["owner"] == "kept"
    assert spark.table("top_related_titles").count() == 7
    assert spark.table("job_titles").agg({"pdl_count": "max"}).first()[0] == 3_000_000_000


def test_failed_upsert_keeps_the_stored_rows(spark, scratch):
    path = os.path.join(scratch, "parent")
    seeds = spark.createDataFrame([("a", 1), ("b", 2)], "job_title string, pdl_count int")
    catalog.seed_if_empty(spark, path, seeds)
    source = spark.createDataFrame([("a", 5, None, 1)],
                                   "job_title string, pdl_count bigint, arrived_at timestamp, file_id bigint")
    broken = source.withColumn("pdl_count", F.raise_error(F.lit("unreadable count")).cast("bigint"))
    with pytest.raises(Exception, match="unreadable count"):
        catalog.upsert_titles(spark, broken, path)
    assert {tuple(r) for r in catalog.read_titles(spark, path).collect()} == {("a", 1), ("b", 2)}
    catalog.upsert_titles(spark, source, path)
    assert {tuple(r) for r in catalog.read_titles(spark, path).collect()} == {("a", 5), ("b", 2)}


def test_seed_only_into_empty_table(spark, scratch):
    seeds = spark.createDataFrame([(1, "seed a", 1), (2, "seed b", 2)], "seed_id int, job_title string, pdl_count int")
    path = os.path.join(scratch, "parent")
    assert catalog.seed_if_empty(spark, path, seeds).count() == 2
    assert catalog.seed_if_empty(spark, path, seeds).count() == 2


def test_json_export_keeps_nulls(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", None)], "job_title string, pdl_count int")
    out = os.path.join(scratch, "json")
    catalog.export_json_lines(df, out)
    got = sorted(json.loads(r["value"])["job_title"] for r in spark.read.text(out).collect())
    assert got == ["a", "b"]
    assert {json.dumps(json.loads(r["value"]), sort_keys=True) for r in spark.read.text(out).collect()} == {
        '{"job_title": "a", "pdl_count": 1}', '{"job_title": "b", "pdl_count": null}'}


# A made-up feed file: quoted commas and line breaks, doubled quotes, a cell of 20 KB, NA tokens,
# short and long records.
LONG_CELL = 'a "word", ' * 2000
RECORDS = [["title", "pdl count", "top related titles", "", ""],
           ["Founder, CEO", "12", 'say "hi"', "", ""],
           ["Two\nlines\r\n\n", "NA"],
           [LONG_CELL, "7"],
           ["Clerk", "3", "a", "b", "c", "d"],
           [" Café ", "", "N/A", "x", ""]]


def _write_csv(path, records, line_end="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        csv.writer(fh, lineterminator=line_end).writerows(records)


def test_load_log_keeps_every_run(spark, scratch):
    log = spark.createDataFrame([(1, "a.csv", "loaded", 3)], "file_id bigint, file_name string, status string, n_titles bigint")
    for _ in range(2):
        catalog.write_load_log(log, f"{scratch}/log")
    kept = spark.read.parquet(f"{scratch}/log")
    assert kept.count() == 2 and kept.where("logged_at is null").isEmpty()


def test_staging_writes_few_files_for_each_source(spark, scratch):
    rows = spark.range(4000).selectExpr("'t' AS table_name", "'f' || (id % 5) || '.csv' AS source_file", "'title ' || id AS title",
                                        "id AS pdl_count", "array('a') AS top_related_titles").repartition(16)
    catalog.write_staging(rows, f"{scratch}/staging")
    stored = spark.read.parquet(f"{scratch}/staging")
    assert stored.count() == 4000 and len(stored.inputFiles()) <= 10
