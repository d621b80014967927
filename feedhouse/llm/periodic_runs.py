"""Find stretches of words that repeat with a fixed period, and collapse them to one period.

A text is compared with itself at every lag. The places where a word equals the one ``lag`` words
earlier form a diagonal, and a run of period ``lag`` is a long unbroken piece of it. Words are taken in
order: each earlier occurrence of the word makes the match on its lag longer, and a match that is long
enough gives its run at once. Since a run covers at least four periods, every diagonal need only be
looked at in places that its lag divides, and three hits in a row there lead to each run. So the work is
n log n for any text of n words, also for one word repeated throughout.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.common import text_of

PERIODS = 4           # a run covers its period at least so often
SHORTEST = 6          # and has at least so many words
BLOCK = 1 << 16       # words whose comparisons are listed at once
WORD = re.compile(r"[^ \t-\r]+")


@lru_cache(maxsize=2)
def _comparisons(block: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, lags), by place: all places of a block of words, with each lag that divides them."""
    first, end = block * BLOCK, (block + 1) * BLOCK
    root = math.isqrt(end)
    places, lags = [], []
    for lag in range(1, root + 1):
        at = np.arange(max(1, -(-first // lag)) * lag, end, lag)
        places.append(at)
        lags.append(np.full(len(at), lag))
    for times in range(1, (end - 1) // (root + 1) + 1):
        lag = np.arange(max(root + 1, -(-first // times)), -(-end // times))
        places.append(lag * times)
        lags.append(lag)
    place = np.concatenate(places)
    order = np.argsort(place, kind="stable")
    return place[order], np.concatenate(lags)[order]


def _match_around(words: np.ndarray, place: int, lag: int) -> tuple[int, int]:
    """The unbroken match on a lag that holds ``place``: its first place and the one after its last."""
    first, end, size = place, place + 1, 4 * lag
    while end < len(words):
        ahead = words[end:end + size]
        differ = ahead != words[end - lag:end - lag + len(ahead)]
        if differ.any():
            end += int(differ.argmax())
            break
        end, size = end + len(ahead), 2 * size
    size = 4 * lag
    while first > lag:
        low = max(lag, first - size)
        differ = words[low:first] != words[low - lag:first - lag]
        if differ.any():
            first -= int(differ[::-1].argmax())
            break
        first, size = low, 2 * size
    return first, end


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run among numbered words, by start, then period.

    A run is a stretch with smallest period p, of at least ``PERIODS`` periods and ``SHORTEST`` words,
    that no neighbouring word extends. Runs of different periods may overlap.
    """
    found: dict[tuple[int, int], int] = {}        # smallest period by start and length
    near: list[tuple[int, int, int]] = []         # runs that may still go on: start, end, period
    active: dict[int, tuple[int, int, int]] = {}  # by lag: last hit, hits in a row, end of what is settled
    for block in range(-(-len(words) // BLOCK)):
        places, lags = _comparisons(block)
        n = int(np.searchsorted(places, len(words)))
        places, lags = places[:n], lags[:n]
        hits = np.flatnonzero((words[places] == words[places - lags]) & (PERIODS * lags <= len(words)))
        for place, lag in zip(places[hits].tolist(), lags[hits].tolist()):
            last, times, settled = active.get(lag, (0, 0, 0))
            times = times + 1 if last == place - lag else 1
            if times >= PERIODS - 1 and place >= settled:
                # Within a run, a multiple of its period matches just as far and tells nothing new.
                settled = next((end for start, end, period in near
                                if lag % period == 0 and start <= place - lag and place < end), 0)
                if not settled:
                    first, settled = _match_around(words, place, lag)
                    length = settled - first + lag
                    if length >= max(SHORTEST, PERIODS * lag):
                        found[first - lag, length] = min(lag, found.get((first - lag, length), lag))
                        near = [r for r in near if r[1] > place] + [(first - lag, settled, lag)]
            active[lag] = place, times, settled
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def _runs_and_rest(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = WORD.findall(text)
        numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
        runs = runs_of(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        if runs:
            keep = np.ones(len(words), bool)
            for start, length, period in runs:
                keep[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(keep).tolist()]
        rows.append((*(([r[i] for r in runs]) for i in range(3)), " ".join(words)))
    return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` plus runs: array<struct<start, length, period>> in words, and collapsed: the text without repeats.

    Words are what white space separates. collapsed keeps the first period of every run and joins the
    words by single spaces. A missing or empty text has no runs and collapses to the empty text; repeated
    rows are treated alike; columns of these names are replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c.lower() not in ("runs", "collapsed")])
    scan = F.pandas_udf(_runs_and_rest, "start array<int>, length array<int>, period array<int>, collapsed string")
    found = kept.select(F.struct(*kept.columns).alias("doc"), scan(text_of()).alias("found"))
    runs = F.arrays_zip(F.col("found.start").alias("start"), F.col("found.length").alias("length"),
                        F.col("found.period").alias("period"))
    return found.select("doc.*", runs.alias("runs"), F.col("found.collapsed").alias("collapsed"))
