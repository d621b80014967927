"""Runs that write several tables: read back from disk, repeated, and stopped half-way."""

from __future__ import annotations

import os
import uuid

import pytest
from feed_builder import landing, tables
from pyspark.sql import functions as F

from feedhouse.operators import audit, profiling
from feedhouse.operators.graph import title_lookup
from feedhouse.operators.staging import stage_title_feed
from feedhouse.sources import runs
from feedhouse.sources.catalog import VIEW_SQL
from feedhouse.sources.versions import VersionedTables

HEADER = ["title", "pdl count", "top related titles"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _staged(spark, records, file_id=1):
    files, rows = tables(spark, [landing(file_id, "feed.csv", HEADER, records)])
    return stage_title_feed(audit.file_profile(files, rows), rows, with_file=True)


@pytest.fixture()
def warehouse(spark, scratch):
    stored = VersionedTables(spark, os.path.join(scratch, "warehouse"))
    stored.commit(job_titles=spark.createDataFrame([("clerk", 5), ("nurse", 1)], "job_title string, pdl_count bigint"),
                  related_titles=spark.createDataFrame([(4, "clerk", "typist")], "id bigint, job_title string, related_title string"))
    return stored


def _refresh(stored, staged):
    runs.refresh_warehouse(stored, staged, stored.read("job_titles"), stored.read("related_titles"))


def test_refresh_twice_changes_nothing_more(spark, warehouse):
    staged = _staged(spark, [["Nurse", "9", "Doctor"], ["Clerk", "x", "typist"], ["Owner", "2", "CEO"]])
    want = {"job_titles": [("clerk", 5), ("nurse", 9), ("owner", 2)],
            "related_titles": [(4, "clerk", "typist"), (5, "nurse", "doctor"), (6, "owner", "ceo")]}
    for _ in range(2):
        _refresh(warehouse, staged)
        assert {name: _rows(warehouse.read(name)) for name in want} == want


@pytest.mark.parametrize("broken", ["job_titles", "related_titles"])
def test_failed_refresh_leaves_both_tables(spark, warehouse, monkeypatch, broken):
    before = {name: _rows(warehouse.read(name)) for name in ("job_titles", "related_titles")}
    commit = warehouse.commit

    def half_way(**rows):
        failing = F.raise_error(F.lit("disk full")).cast("string")
        commit(**{name: df.withColumn("job_title", failing) if name == broken else df for name, df in rows.items()})

    monkeypatch.setattr(warehouse, "commit", half_way)
    with pytest.raises(Exception, match="disk full"):
        _refresh(warehouse, _staged(spark, [["Nurse", "9", "Doctor"]]))
    assert {name: _rows(warehouse.read(name)) for name in before} == before


def test_published_views_follow_commits_in_any_session(spark, warehouse):
    name = f"warehouse_{uuid.uuid4().hex}"
    warehouse.publish(name, VIEW_SQL)
    other = spark.newSession()
    assert _rows(other.table(f"{name}.top_related_titles")) == [("clerk", 1), ("nurse", 0)]
    _refresh(warehouse, _staged(spark, [["Nurse", "9", "Manager"], ["Owner", "4", "Manager"]]))
    assert _rows(other.table(f"{name}.top_related_titles")) == [("clerk", 1), ("nurse", 1), ("owner", 1)]
    assert _rows(other.table(f"{name}.manager_titles")) == [(7,)]


def test_star_schema_keeps_earlier_ids(spark, warehouse):
    first = title_lookup(warehouse.read("job_titles"), warehouse.read("related_titles"))
    runs.refresh_star_schema(warehouse, first.checkpoint())
    assert _rows(warehouse.read("title_lookup")) == [(1, "clerk"), (2, "nurse"), (3, "typist")]
    _refresh(warehouse, _staged(spark, [["Baker", "9", "Chef"]]))
    for _ in range(2):
        runs.refresh_star_schema(warehouse, warehouse.read("title_lookup"))
        assert _rows(warehouse.read("title_lookup")) == [(1, "clerk"), (2, "nurse"), (3, "typist"), (4, "baker"), (5, "chef")]
        assert _rows(warehouse.read("title_facts")) == [(4, 1, 3, 5), (5, 4, 5, 9)]


def test_only_accepted_batches_reach_the_warehouse(spark, warehouse):
    requests = spark.sql("""SELECT * FROM VALUES (1L, 'a', timestamp'2026-01-01'), (2L, 'a', timestamp'2026-01-02'),
                            (3L, 'b', timestamp'2026-01-03') AS t(load_id, table_name, requested_at)""")
    batches = spark.createDataFrame(
        [(1, 1, "owner", 3, ["ceo", "boss"]), (2, 2, "owner", 3, ["ceo"]), (3, 2, "baker", 1, []), (4, 3, "baker", 2, ["chef"])],
        "row_id bigint, load_id bigint, title string, pdl_count int, top_related_titles array<string>")
    runs.load_batches(warehouse, requests, batches, warehouse.read("job_titles"), warehouse.read("related_titles"))
    assert [(r["load_id"], r["accepted"]) for r in warehouse.read("load_history").orderBy("load_id").collect()] == [(1, True), (2, False), (3, True)]
    assert _rows(warehouse.read("job_titles")) == [("baker", 2), ("clerk", 5), ("nurse", 1), ("owner", 3)]
    assert _rows(warehouse.read("related_titles")) == [
        (4, "clerk", "typist"), (5, "baker", "chef"), (6, "owner", "boss"), (7, "owner", "ceo")]


def test_typed_columns_keep_every_value(spark):
    header = ["title", "pdl count", "share", "active", "", "share"]
    files, rows = tables(spark, [landing(1, "f.csv", header, [
        [" Nurse ", " 12", "1.5", "True", "x", "7"], ["NA", "-3", "2e3", " False", "", "8"], ["", "", "n/a"]])])
    got = {(r["line_no"], r["position"]): tuple(r)[4:] for r in
           profiling.cast_feed_columns(audit.file_profile(files, rows), rows).collect()}
    none = (None,) * 4
    assert got == {
        (1, 0): ("string", None, None, None, " Nurse "), (2, 0): ("string", *none), (3, 0): ("string", *none),
        (1, 1): ("bigint", 12, None, None, None), (2, 1): ("bigint", -3, None, None, None), (3, 1): ("bigint", *none),
        (1, 2): ("double", None, 1.5, None, None), (2, 2): ("double", None, 2000.0, None, None), (3, 2): ("double", *none),
        (1, 3): ("boolean", None, None, True, None), (2, 3): ("boolean", None, None, False, None), (3, 3): ("boolean", *none),
        (1, 5): ("bigint", 7, None, None, None), (2, 5): ("bigint", 8, None, None, None), (3, 5): ("bigint", *none)}
