"""Periodic runs of words, against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedhouse.llm import periodic_runs


def _plain_runs(words):
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - i + q >= max(6, 4 * q):
                runs.setdefault((i - q, end), q)
            i = max(end, i + 1)
    return sorted(((s, e - s, q) for (s, e), q in runs.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    rng = random.Random(5)
    for _ in range(3000):
        kinds, words = rng.choice([1, 2, 3, 9]), []
        for _ in range(rng.randint(0, 6)):
            piece = [rng.randrange(kinds) for _ in range(rng.randint(1, 9))]
            words += (piece * 12)[:rng.randint(1, 60)]
        assert periodic_runs.runs_of(np.array(words, np.int32)) == _plain_runs(words), words


@pytest.mark.parametrize("block", [16, 64])
def test_runs_across_blocks(monkeypatch, block):
    monkeypatch.setattr(periodic_runs, "BLOCK", block)
    periodic_runs._comparisons.cache_clear()
    words = [7, 8] + [1, 2, 3, 2] * 40 + [9] * 50
    assert periodic_runs.runs_of(np.array(words, np.int32)) == _plain_runs(words)
    periodic_runs._comparisons.cache_clear()


def test_collapsed_texts(spark):
    texts = ["a b a b a b a b c", "x x x x x", "x x x x x x", "no\trepeats \n here", "", None, "word " * 40_000]
    table = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, `Runs` string")
    got = {r["doc_id"]: r for r in periodic_runs.find_runs(table).collect()}
    assert [got[i]["collapsed"] for i in range(7)] == ["a b c", "x x x x x", "x", "no repeats here", "", "", "word"]
    assert [tuple(r) for r in got[0]["runs"]] == [(0, 8, 2)] and got[5]["runs"] == []
    assert periodic_runs.find_runs(table.limit(0)).count() == 0
