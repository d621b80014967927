"""Graph jobs on small built graphs, checked against brute-force versions."""

from __future__ import annotations

import numpy as np

from feedhouse.operators import graph


def _related(spark, edges):
    rows = [(i + 1, a, b) for i, (a, b) in enumerate(edges)]
    return spark.createDataFrame(rows, "id bigint, job_title string, related_title string")


def _brute_pagerank(nodes, edges, d=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = {v: sorted({b for a, b in edges if a == v and b != v}) for v in nodes}
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in nodes if not out[v])
        new += d * dangling / n
        for v in nodes:
            for w in out[v]:
                new[idx[w]] += d * r[idx[v]] / len(out[v])
        r = new
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a"), ("c", "e"), ("a", "a"), ("a", "b")]
    related = _related(spark, edges)
    titles = spark.createDataFrame([("a", 1), ("z", 2)], "job_title string, pdl_count int")
    got = {r["title"]: r["score"] for r in graph.pagerank(graph.vertices(titles, related),
                                                          graph.directed_edges(related, True)).collect()}
    expected = _brute_pagerank(sorted(got), edges)
    assert set(got) == {"a", "b", "c", "d", "e", "z"}
    for v, s in expected.items():
        assert abs(got[v] - s) <= 1e-6 * s, v
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_hops_and_reach(spark):
    edges = [("a", "b"), ("b", "c"), ("x", "y"), ("c", "a"), ("c", "d")]
    related = _related(spark, edges)
    titles = spark.createDataFrame([("lonely", 1)], "job_title string, pdl_count int")
    verts = graph.vertices(titles, related)
    comps = {r["title"]: (r["component"], r["size"])
             for r in graph.connected_components(verts, graph.directed_edges(related)).collect()}
    assert comps == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
                     "x": ("x", 2), "y": ("x", 2), "lonely": ("lonely", 1)}
    hops = {r["title"]: r["hops"] for r in graph.hop_distance(graph.directed_edges(related), "b").collect()}
    assert hops == {"b": 0, "c": 1, "a": 2, "d": 2}
    missing = graph.hop_distance(graph.directed_edges(related), "nowhere").collect()
    assert [(r["title"], r["hops"]) for r in missing] == [("nowhere", 0)]
    reach = {r["title"]: r["n_reachable"] for r in graph.reachable_counts(verts, graph.directed_edges(related)).collect()}
    assert reach == {"a": 3, "b": 3, "c": 3, "d": 0, "x": 1, "y": 0, "lonely": 0}


def test_components_of_a_long_chain(spark):
    chain = [(f"t{i:03d}", f"t{i + 1:03d}") for i in range(130)]
    edges = spark.createDataFrame(chain, "src string, dst string")
    verts = spark.createDataFrame([(f"t{i:03d}",) for i in range(131)], "title string")
    found = {(r["component"], r["size"]) for r in graph.connected_components(verts, edges).collect()}
    assert found == {("t000", 131)}


def test_communities_that_take_many_rounds(spark):
    """Along a chain labels move one title a round, so both ends meet after as many rounds as it has titles."""
    chain = spark.createDataFrame([(f"t{i:02d}", f"t{i + 1:02d}") for i in range(39)], "src string, dst string")
    verts = spark.createDataFrame([(f"t{i:02d}",) for i in range(40)], "title string")
    found = {r["title"]: r["community"] for r in graph.label_propagation(verts, chain).collect()}
    assert set(found.values()) == {"t00", "t01"}
    assert all((found[f"t{i:02d}"] == found["t00"]) == (i % 2 == 0) for i in range(40))
