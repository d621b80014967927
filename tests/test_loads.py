"""The load history must equal loading one request after another."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from feedhouse.plans import warehouse


def _one_by_one(requests, titles, stored):
    stored, history = set(stored), {}
    for request in sorted(requests, key=lambda r: (r["requested_at"], r["load_id"])):
        rows = [t for t in titles if t["load_id"] == request["load_id"]]
        copies = Counter(t["title"] for t in rows)
        duplicates = sum(n > 1 or title in stored for title, n in copies.items())
        nulls = sum(t["pdl_count"] is None for t in rows)
        accepted = duplicates == nulls == 0
        if accepted:
            stored |= set(copies)
        history[request["load_id"]] = (request["table_name"], request["requested_at"], accepted, len(rows),
                                       sum(len(t["top_related_titles"]) for t in rows), duplicates, nulls)
    return history


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_loading_one_by_one(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    requests, titles, stored = (spark.read.parquet(f"{folder}/{name}.parquet").collect()
                                for name in ("load_requests", "load_titles", "warehouse_titles"))
    want = _one_by_one(requests, titles, [r["job_title"] for r in stored])
    got = warehouse.warehouse_load_history(spark, folder).collect()
    assert {r["load_id"]: tuple(r)[1:] for r in got} == want
    assert len(got) == len(requests)
    assert {r["accepted"] for r in got} == {True, False}
