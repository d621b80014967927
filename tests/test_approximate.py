"""Approximate and sampling jobs checked against exact versions and their promised bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from feedhouse.operators import profiling
from feedhouse.plans import feed as feed_jobs
from feedhouse.plans import profiling as jobs
from feedhouse.sources import feed


def _folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = _folder(data_root)
    staged = feed_jobs.staged(spark, folder)
    exact = {r["table_name"]: r["n"] for r in staged.groupBy("table_name").agg(F.count_distinct("title").alias("n")).collect()}
    for r in jobs.approx_distinct_titles_by_table(spark, folder).collect():
        assert abs(r["n_titles"] - exact[r["table_name"]]) <= 0.05 * exact[r["table_name"]]


def test_approx_quantiles_rank_error(spark, data_root):
    folder = _folder(data_root)
    values = profiling.loaded_counts(feed_jobs.profile(spark, folder), feed.feed_rows(spark, folder))
    by_table = {}
    for r in values.collect():
        by_table.setdefault(r["table_name"], []).append(r["value"])
    for r in jobs.approx_pdl_count_quantiles(spark, folder).collect():
        vals = sorted(by_table[r["table_name"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (q, got)


def test_top_related_occurrences_are_exact(spark, data_root):
    folder = _folder(data_root)
    packed = feed_jobs.pack_related_titles(spark, folder)
    exact = {r["el"]: r["n"] for r in packed.select(F.explode("related").alias("el")).groupBy("el")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    top = jobs.approx_top_related_titles(spark, folder).collect()
    assert len(top) == min(20, len(exact))
    for r in top:
        assert r["n_est"] == exact[r["related_title"]]
    assert min(r["n_est"] for r in top) >= sorted(exact.values(), reverse=True)[len(top) - 1]


def test_sample_is_a_bernoulli_subset(spark, data_root):
    folder = _folder(data_root)
    population = {(r["file_id"], r["line_no"]) for r in feed_jobs.pack_related_titles(spark, folder).collect()}
    n, p = len(population), 0.01
    sample = [(r["file_id"], r["line_no"]) for r in jobs.sample_feed_records(spark, folder).collect()]
    assert len(sample) == len(set(sample)) and set(sample) <= population
    assert abs(len(sample) - n * p) <= 4 * math.sqrt(n * p * (1 - p))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_vocabulary_growth_is_close_to_exact(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    staged = feed_jobs.staged(spark, folder, with_file=True).select("table_name", "file_id", "arrived_at", "title").collect()
    got = feed_jobs.title_vocabulary_growth(spark, folder).collect()
    month = lambda r: r["arrived_at"].date().replace(day=1)
    assert {(r["table_name"], r["month"]) for r in got} == {(r["table_name"], month(r)) for r in staged}
    for r in got:
        until = [s for s in staged if s["table_name"] == r["table_name"] and month(s) <= r["month"]]
        assert r["n_files"] == len({s["file_id"] for s in until})
        assert abs(r["n_titles"] / len({s["title"] for s in until}) - 1) <= 0.05
