"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedhouse.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def plain_search(docs, items, k=10):
    """[(item, rank, doc, score)] of (id, text) rows, by scoring everything."""
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, total, df = sum(map(bool, sizes)), sum(sizes), Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, terms in asked.items():
        scored = []
        for (doc, held), n in zip(counts, sizes):
            score = 0
            for t in terms & held.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * held[t] // (1000 * held[t] + 8 * (10 + 90 * n * n_docs // total)))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        rows += [(item, rank + 1, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored, key=lambda s: s[:3])[:k])]
    return sorted(rows, key=str)


def found(spark, docs, items, k=10):
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    queries = spark.createDataFrame(items, "item_id int, text string")
    return sorted(map(tuple, ranked_search.search(ranked_search.build_index(table), queries, k).collect()), key=str)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    text = lambda n: " ".join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.randint(1, 300))) for i in range(900)]
    docs += [(900 + i, docs[i][1]) for i in range(40)] + [(3, docs[3][1]), (None, docs[4][1]), (2000, None), (2001, " .,"),
                                                          (2002, "w399 " * 70_000), (2003, "É é W7 w7_w7 日本")]
    items = [(i, text(rng.randint(1, 30))) for i in range(30)]
    return docs, items + [(100, None), (101, "unknown"), (None, "w7 w300"), (5, "w250"), (102, "é É 日本 W399")]


@pytest.mark.parametrize("shard, block", [(4096, 128), (50, 4)])
def test_best_documents_match_plain_scoring(spark, corpus, monkeypatch, shard, block):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    assert found(spark, *corpus) == plain_search(*corpus)


def test_queries_in_several_passes(spark, corpus, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 9)
    assert found(spark, *corpus, k=3) == plain_search(*corpus, k=3)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == [] and found(spark, [(1, "a"), (2, "b")], []) == []
    assert found(spark, [(1, None)], [(1, "a")]) == []


def test_packed_numbers_return():
    values = np.array([0, 1, 127, 128, 16383, 16384, 3_000_000, 2**31, 5])
    assert ranked_search._unpack(ranked_search._pack(values)[0]).tolist() == values.tolist()


def test_blocks_that_cannot_matter_stay_packed():
    """A common word beside a rare one: only blocks with a document of the rare word are unpacked."""
    rng = random.Random(1)
    texts = [["common"] * rng.randint(1, 3) + ["filler"] * 9 + ["rare"] * (i in (700, 701)) for i in range(4000)]
    words = ["common", "filler", "rare"]
    places = [np.array([words.index(w) for w in t], np.int32) for t in texts]
    row = ranked_search._shard(list(range(4000)), places, [w.encode() for w in words])
    shard = ranked_search._Shard({n: row.column(n)[0] for n in row.schema.names}, ranked_search.pa.array(words), 4000, 48_000)
    unpacked, unpack = [], shard.unpack
    shard.unpack = lambda blocks: unpacked.append(len(blocks)) or unpack(blocks)
    scores, ids = shard.best(np.array([0, 2]), np.array([1, 8000]), 2, 1)
    assert sorted(ids.tolist()) == [700, 701] and unpacked == [1, 1]


def test_index_is_stored_in_small_groups(spark):
    docs = spark.range(3 * ranked_search.SHARD_DOCUMENTS).coalesce(1).selectExpr("id AS doc_id", "'word' || id AS text")
    (path,) = ranked_search.build_index(docs).inputFiles()
    stored = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert stored.num_rows == 3
    assert max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) <= ranked_search.ROWS_TOGETHER
