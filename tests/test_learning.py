"""Learned views on small built inputs: shape checks and held-out accuracy."""

from __future__ import annotations

import numpy as np

from feedhouse.operators import learning

STAGED = "table_name string, source_file string, title string, pdl_count bigint, top_related_titles array<string>"


def test_recommendations_recover_held_out_links(spark):
    # Two families of made-up titles; each title lists all of its family's related titles
    # except one, which is held out and should be recommended back.
    rows, held = [], {}
    for fam, items in (("nurse", [f"care {i}" for i in range(6)]), ("coder", [f"code {i}" for i in range(6)])):
        for t in range(8):
            title = f"{fam} {t}"
            held[title] = items[t % 6]
            rows += [(len(rows) + 1, title, it) for it in items if it != held[title]]
    related = spark.createDataFrame(rows, "id bigint, job_title string, related_title string")
    recs = learning.related_recommendations(related, k=2)
    got = {}
    for r in recs.collect():
        got.setdefault(r["job_title"], []).append(r["related_title"])
    hits = sum(held[t] in got.get(t, []) for t in held)
    assert hits >= 0.75 * len(held)
    listed = {(r[1], r[2]) for r in rows}
    assert not any((r["job_title"], r["related_title"]) in listed for r in recs.collect())


def test_clusters_and_embeddings_cover_every_title(spark):
    # Made-up titles: two families that share only their seniority words.
    levels = ["junior", "senior", "lead", "staff", "chief", "head"]
    rows = []
    for lv in levels:
        rows.append(("t", "f.csv", f"{lv} nurse", 1, ["ward aide", "charge nurse"]))
        rows.append(("t", "f.csv", f"{lv} engineer", 1, ["backend developer", "qa tester"]))
    rows.append(("t", "f.csv", "no data", 1, ["x"]))
    staged = spark.createDataFrame(rows, STAGED)
    clusters = {r["title"]: r["cluster"] for r in learning.title_clusters(staged, k=2).collect()}
    assert len(clusters) == 12 and "no data" not in clusters
    assert len({clusters[f"{lv} nurse"] for lv in levels}) == 1
    assert len({clusters[f"{lv} engineer"] for lv in levels}) == 1
    assert clusters["junior nurse"] != clusters["junior engineer"]
    vectors = learning.title_embeddings(staged, size=8).collect()
    assert len(vectors) == 12 and all(len(r["vector"]) == 8 for r in vectors)
    by_title = {r["title"]: np.array(r["vector"]) / np.linalg.norm(r["vector"]) for r in vectors}
    assert by_title["junior nurse"] @ by_title["head nurse"] > 0.9
    assert by_title["junior nurse"] @ by_title["head engineer"] < 0.5


def test_recommendations_beside_a_very_long_list(spark):
    # Made-up titles: one lists 300 related titles, the others two or three of five.
    rows = [("long", f"item {i}") for i in range(300)]
    rows += [(f"t{i}", f"item {(i + j) % 5}") for i in range(20) for j in range(2 + i % 2)]
    related = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                    "id bigint, job_title string, related_title string")
    recs = learning.related_recommendations(related, k=3).collect()
    assert not {(r["job_title"], r["related_title"]) for r in recs} & set(rows)
    per_title = {t: sum(r["job_title"] == t for r in recs) for t, _ in rows}
    assert per_title.pop("long") == 0 and set(per_title.values()) == {3}
